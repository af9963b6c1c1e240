"""Silver ledger → shaped ledger: the one input of every spending report.

Shaping drops repeated charges, normalises holder and category, collapses
merchant spelling variants to a canonical name and adds period, label and
payment/refund flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import lookups
from ledgerlens.operators.components import saved
from ledgerlens.operators.substring_match import first_substring_match
from ledgerlens.schemas import CHARGE_KEY, NOT_FOUND

SHAPED_COLUMNS = [
    "line_id", "date", "date_buy", "id", "holder", "cost", "installment", "total_installments",
    "source_file", "category", "category_label", "motivation", "categorized_by", "year", "month",
    "year_month", "buy_year_month", "is_installment", "is_payment", "is_refund", "day_of_week", "day",
]


TASK_LINES = 250_000  # lines that one task sorts in memory when repeats are dropped
MOST_TASK_LINES = 1_000_000
MOST_SHARED = 4_000_000  # numbers that every task may be sent to pick out rows by
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # the folder of rows without a value, which reads back as null
UNSORTED_PARTS = 200  # spark.shuffle.sort.bypassMergeThreshold: lines moved to more parts are buffered and sorted first


def tasks_for(lines: int) -> int:
    """Number of tasks that drop the repeats of ``lines`` lines without running out of memory."""
    return max(min(UNSORTED_PARTS, 1 + lines // TASK_LINES), 1 + lines // MOST_TASK_LINES)


def keep_first_copies(df: DataFrame, key: list[str], order: list[str], place: list[str] | None = None,
                      tasks: int | None = None) -> DataFrame:
    """Keep, per value of ``key`` (nulls equal), the row with the least ``order``.

    Rows are moved once and sorted afterwards, in parts of a bounded size: sorting whole input files first, to
    drop repeats before the move, spills more than it saves where most rows are no repeats.  Columns that
    are used nowhere else aren't moved.  ``place`` names columns that follow from the key: rows equal in them
    come to lie in one part, in their order.  ``tasks`` is the number of parts; without it Spark chooses, and parts grow with the rows.
    """
    w = Window.partitionBy(*(place or []), "_hash", *key).orderBy(*order)  # numbers first: they sort faster than texts
    moved = df.repartition(*([tasks] if tasks else []), *(place or key)).withColumn("_hash", F.xxhash64(*key))
    return moved.withColumn("_copy", F.row_number().over(w)).filter(F.col("_copy") == 1).drop("_copy", "_hash")


def drop_stored_repeats(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """As ``keep_first_copies`` for a stored table, which is cheap to read again: only rows that may have copies are moved.

    A first pass moves one number for each row and finds those that occur more than once.  Rows with other numbers stay
    where they are, in their stored order.  Should more than ``MOST_SHARED`` numbers repeat, all rows are moved.
    """
    numbered = df.withColumn("_number", F.xxhash64(*key))
    repeated = saved(numbered.groupBy("_number").count().where("count > 1"))
    numbers, rows = repeated.agg(F.count(F.lit(1)), F.coalesce(F.sum("count"), F.lit(0))).first()
    if numbers > MOST_SHARED:
        return keep_first_copies(df, key, order, tasks=tasks_for(df.count()))
    shared = F.broadcast(repeated.select("_number"))
    copies = keep_first_copies(numbered.join(shared, "_number", "left_semi"), key, order, tasks=tasks_for(rows))
    return numbered.join(shared, "_number", "left_anti").unionByName(copies).drop("_number")


def dedup_charges(ledger: DataFrame, place: list[str] | None = None, tasks: int | None = None) -> DataFrame:
    """Silver lines without repeats: per charge key the least (ingested_at, line_id) stays."""
    return keep_first_copies(ledger, CHARGE_KEY, ["ingested_at", "line_id"], place, tasks)


def with_canonical(df: DataFrame, aliases: DataFrame, id_col: str = "id",
                   out_col: str = "canonical") -> DataFrame:
    """Add ``out_col`` = canonical name of the first alias rule whose pattern occurs in
    ``id_col`` (any case), or null when none does.

    A bounded alias table becomes one CASE expression (no shuffle); a larger
    one is matched on the distinct merchant texts by an n-gram join and joined
    back on the merchant text.
    """
    rules = lookups.alias_rules(aliases)
    if rules is not None:
        upper = df.withColumn("_upper", F.upper(id_col))  # once for all rules
        return upper.withColumn(out_col, lookups.canonical_of(F.col(id_col), rules, F.col("_upper"))).drop("_upper")
    patterns = (aliases.select("canonical", "position", F.posexplode("patterns").alias("_ppos", "_pattern"))
                .withColumn("_pattern", F.upper("_pattern")))
    texts = df.select(F.upper(F.col(id_col)).alias("_upper")).distinct()
    best = first_substring_match(texts, "_upper", patterns, "_pattern", ["position", "_ppos"])
    mapping = best.select("_upper", F.col("canonical").alias(out_col))
    return (df.withColumn("_upper", F.upper(F.col(id_col)))
            .join(mapping, "_upper", "left")
            .drop("_upper"))


def canonical_merchant(df: DataFrame, aliases: DataFrame, id_col: str = "id") -> DataFrame:
    """Replace ``id_col`` by its canonical merchant name when an alias rule matches."""
    return (with_canonical(df, aliases, id_col, "_canonical")
            .withColumn(id_col, F.coalesce(F.col("_canonical"), F.col(id_col)))
            .drop("_canonical"))


def with_category_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Normalize ``category`` and add ``category_label``.

    The key is lower(trim(category)); null, empty or not in ``labels`` gives ``not_found``.
    ``labels`` holds each category once and may be of any size.
    """
    known = labels.select(F.col("category").alias("_key"), F.col("label").alias("_label"))
    other = known.where(F.col("_key") == NOT_FOUND).select(F.max("_label")).scalar()
    return (df.join(known, F.lower(F.trim("category")) == F.col("_key"), "left")
            .withColumn("category", F.coalesce("_key", F.lit(NOT_FOUND)))
            .withColumn("category_label", F.when(F.col("_key").isNull(), other).otherwise(F.col("_label")))
            .drop("_key", "_label"))


def shape_ledger(ledger: DataFrame, labels: DataFrame, aliases: DataFrame, month_parts: int | None = None,
                 tasks: int | None = None) -> DataFrame:
    """The shaped ledger (one row per kept silver line) with the columns of ``SHAPED_COLUMNS``.

    With ``month_parts`` the rows of an invoice month lie together, in that many parts, as a table stored by
    month needs them; ``tasks`` tasks share the parts of all months.  Each task's rows come in order of their month,
    which is never null then (``NO_MONTH``), so that storing them needs no second sort.

    The canonical merchant and its upper-case form are computed once per
    line in a projection below the repeat removal; payment flags then read
    that column, so the alias rules are never evaluated twice for a line.
    """
    rules = lookups.alias_rules(aliases)
    if rules is not None:
        df = ledger.withColumn("_uid", F.upper("id"))
        df = df.withColumn("_canon", F.coalesce(lookups.canonical_of(F.col("id"), rules, F.col("_uid")), F.col("id")))
    else:
        df = with_canonical(ledger, aliases, "id", "_canon").withColumn(
            "_canon", F.coalesce(F.col("_canon"), F.col("id")))
    df = df.withColumn("year_month", F.date_format("date", "yyyy-MM"))
    if month_parts is None:
        df = dedup_charges(df)
    else:
        df = df.withColumn("year_month", F.coalesce("year_month", F.lit(NO_MONTH)))
        df = dedup_charges(df.withColumn("_part", F.pmod(F.xxhash64(*CHARGE_KEY), F.lit(month_parts))), ["year_month", "_part"], tasks)
    df = with_category_label(df.withColumn("_cu", F.upper("_canon")), labels)
    payment = lookups.is_payment(F.col("_canon"), F.col("_cu"))
    shaped = df.select(
        "line_id", "date", "date_buy", F.col("_canon").alias("id"),
        F.coalesce(F.trim("source_debt"), F.lit("")).alias("holder"),
        "cost", "installment", "total_installments", "source_file",
        "category", "category_label",
        "motivation", "categorized_by",
        payment.alias("is_payment"), "year_month",
    )
    return shaped.select(
        "line_id", "date", "date_buy", "id", "holder", "cost", "installment", "total_installments",
        "source_file", "category", "category_label",
        "motivation", "categorized_by",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        "year_month",
        F.date_format("date_buy", "yyyy-MM").alias("buy_year_month"),
        ((F.col("total_installments") > 1) | (F.col("installment") > 0)).alias("is_installment"),
        "is_payment",
        ((F.col("cost") < 0) & ~F.col("is_payment")).alias("is_refund"),
        F.date_format("date_buy", "EEEE").alias("day_of_week"),
        F.dayofmonth("date_buy").alias("day"),
    )


def effective(shaped: DataFrame) -> DataFrame:
    """Rows that count as spending: payments excluded, refunds kept (negative)."""
    return shaped.filter(~F.col("is_payment"))


def purchases(shaped: DataFrame) -> DataFrame:
    """Positive purchases: not a payment and cost > 0."""
    return shaped.filter(~F.col("is_payment") & (F.col("cost") > 0))
