"""Prepare a text corpus for training: filter, deduplicate, mix by source, tokenize.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)`` and returns a DataFrame
that is written as Parquet and read again as the next stage's ``docs``.  All but the last return
the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.byte_bpe import encode_documents
from ledgerlens.llm.jobs import tokenizer_path
from ledgerlens.llm.language_id import in_known_languages
from ledgerlens.llm.mixing import mixed_documents
from ledgerlens.llm.near_duplicates import without_near_duplicates
from ledgerlens.llm.toxicity import train_toxicity, without_toxic
from ledgerlens.session import new_work_dir
from ledgerlens.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on all labelled ones, finds clean."""
    return without_toxic(docs, train_toxicity(docs, read_table(spark, data_dir, "labels")))


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the corpus names; gibberish and texts without any letter go."""
    return in_known_languages(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return encode_documents(docs.select("doc_id", "source", "text"), tokenizer_path("byte_bpe_multi_50k.tiktoken"), keep=120_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result stays in a folder of this run."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
