"""ledgerlens: card-statement analytics as Spark DataFrame jobs.

Invoice files go through three stored layers (raw text lines, typed bronze
lines, categorized silver lines).  Merchants are categorized from history,
an ordered term dictionary and an external classifier; the silver ledger is
then shaped once and feeds every spending report.  Every operation takes and
returns DataFrames and uses Spark's built-in functions, so the same code runs
on a laptop and on a cluster.
"""

__version__ = "0.1.0"
