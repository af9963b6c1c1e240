"""Reading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER = "card_ledger"
RAW_LINES = "raw_lines"
INVOICE_FILES = "invoice_files"
CLASSIFIER_REPLIES = "classifier_replies"
LEDGER_EDITS = "ledger_edits"
TERM_LISTS = "term_lists"
CATEGORY_LABELS = "category_labels"
MERCHANT_ALIASES = "merchant_aliases"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
