"""Layer schemas and the fixed vocabulary of the ledger."""

from __future__ import annotations

from pyspark.sql import types as T

NOT_FOUND = "not_found"

# Columns that identify one billed charge in the silver ledger; lines equal in
# all of them (nulls equal) are repeats of one charge.
CHARGE_KEY = ["date", "date_buy", "id", "source_debt", "cost", "installment",
              "total_installments", "source_file"]

# Words that mark a card payment (settlement) in a merchant text, any case.
PAYMENT_WORDS = ["PAGAMENTO", "PAGTO", "PAYMENT"]

MONEY = T.DecimalType(18, 2)

RAW_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("raw_date", T.StringType()),
    T.StructField("raw_id", T.StringType()),
    T.StructField("raw_portador", T.StringType()),
    T.StructField("raw_cost", T.StringType()),
    T.StructField("raw_installment", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("extra", T.MapType(T.StringType(), T.StringType())),
])

BRONZE_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("date_buy", T.DateType()),
    T.StructField("id", T.StringType()),
    T.StructField("source_debt", T.StringType()),
    T.StructField("cost", MONEY),
    T.StructField("installment", T.IntegerType()),
    T.StructField("total_installments", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("invoice_month", T.StringType()),
])

SILVER_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("date_buy", T.DateType()),
    T.StructField("id", T.StringType()),
    T.StructField("source_debt", T.StringType()),
    T.StructField("cost", MONEY),
    T.StructField("installment", T.IntegerType()),
    T.StructField("total_installments", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("motivation", T.StringType()),
    T.StructField("categorized_by", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LAYER_SCHEMAS = {"raw": RAW_SCHEMA, "bronze": BRONZE_SCHEMA, "silver": SILVER_SCHEMA}

CATEGORY_MAP_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("motivation", T.StringType()),
    T.StructField("categorized_by", T.StringType()),
])

DICTIONARY_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("cat_pos", T.IntegerType()),
    T.StructField("term_pos", T.IntegerType()),
])

# Silver rebuilt from bronze: bronze columns plus the category assignment.
REBUILT_SILVER_SCHEMA = T.StructType(
    [f for f in BRONZE_SCHEMA.fields if f.name not in ("row_key", "invoice_month")]
    + [T.StructField("category", T.StringType()), T.StructField("motivation", T.StringType()),
       T.StructField("categorized_by", T.StringType())])

INGEST_REPORT_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("inserted", T.LongType()),
    T.StructField("skipped", T.LongType()),
])

# Silver shaped for analysis, stored by invoice month.
SHAPED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("date", T.DateType()), T.StructField("date_buy", T.DateType()),
     T.StructField("id", T.StringType()), T.StructField("holder", T.StringType()), T.StructField("cost", MONEY),
     T.StructField("installment", T.IntegerType()), T.StructField("total_installments", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in ("source_file", "category", "category_label", "motivation", "categorized_by")]
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
       T.StructField("year_month", T.StringType()), T.StructField("buy_year_month", T.StringType())]
    + [T.StructField(c, T.BooleanType()) for c in ("is_installment", "is_payment", "is_refund")]
    + [T.StructField("day_of_week", T.StringType()), T.StructField("day", T.IntegerType())])

# Keys of the charges that a store holds, by invoice month.
CHARGE_KEYS_SCHEMA = T.StructType([T.StructField("row_key", T.StringType()), T.StructField("invoice_month", T.StringType())])
