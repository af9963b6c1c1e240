"""First-matching substring pattern per text, as a distributed equi-join.

Matching every text against every pattern is a theta join whose cost is the
product of both sides.  Instead each pattern is indexed by one of its
character n-grams (the one that occurs in the fewest texts), each text emits
its own n-grams, and the two sides meet in an equi-join on the n-gram; a
``contains`` check then confirms each candidate.  Any text containing a
pattern contains every n-gram of it, so no match is lost.  Patterns shorter
than the n-gram length are keyed by their whole text and met by the text's
substrings of that length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 3


def _substrings(text: str, size: int) -> F.Column:
    """Distinct substrings of ``size`` characters of the text column (empty for shorter texts)."""
    t = F.col(text)
    n = F.length(t) - size + 1
    return F.when(n >= 1, F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: F.substring(t, i, size))
    )).otherwise(F.array().cast("array<string>"))


def first_substring_match(texts: DataFrame, text_col: str, patterns: DataFrame,
                          pattern_col: str, order_cols: list[str]) -> DataFrame:
    """For each text, the pattern row with the least ``order_cols`` whose pattern occurs in it.

    ``texts`` should hold distinct texts; ``patterns`` rows carry the pattern
    text (compared exactly, so normalise case beforehand) and any payload.
    Returns ``text_col`` plus every column of the winning pattern row; texts
    without a match give no row.  Empty patterns never match.  ``order_cols``
    must identify a pattern row (they double as its join key).
    """
    pats = (patterns.filter(F.length(pattern_col) > 0)
            .withColumn("_pid", F.struct(*order_cols))
            .withColumn("_plen", F.length(pattern_col)))
    txt = texts.select(F.col(text_col).alias("_text")).filter(F.col("_text").isNotNull())

    # How many texts hold each n-gram: lets every pattern pick its rarest one.
    text_grams = txt.select("_text", F.explode(_substrings("_text", GRAM)).alias("_key"))
    gram_freq = text_grams.groupBy("_key").agg(F.count(F.lit(1)).alias("_freq"))

    long_pats = (pats.filter(F.col("_plen") >= GRAM)
                 .select("_pid", F.posexplode(_substrings(pattern_col, GRAM)).alias("_pos", "_key")))
    # A pattern with an n-gram found in no text can match nothing: the inner join drops it.
    long_keys = (long_pats.join(gram_freq, "_key")
                 .groupBy("_pid")
                 .agg(F.min_by("_key", F.struct("_freq", "_pos")).alias("_key")))
    short_keys = pats.filter(F.col("_plen") < GRAM).select("_pid", F.col(pattern_col).alias("_key"))
    keys = long_keys.unionByName(short_keys)

    short_lengths = range(1, GRAM)
    text_keys = text_grams
    for size in short_lengths:
        text_keys = text_keys.unionByName(
            txt.select("_text", F.explode(_substrings("_text", size)).alias("_key")))

    candidates = (text_keys.join(keys, "_key")
                  .join(pats, "_pid")
                  .filter(F.instr(F.col("_text"), F.col(pattern_col)) > 0))
    payload = [c for c in patterns.columns]
    best = (candidates.groupBy("_text")
            .agg(F.min_by(F.struct(*payload), F.struct(*order_cols)).alias("_best")))
    return best.select(F.col("_text").alias(text_col), "_best.*")
