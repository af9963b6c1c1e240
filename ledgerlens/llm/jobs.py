"""Corpus jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``.

Each job applies one operator to its whole table.  Rows that a model must not learn from are
chosen by a checksum of their id, so every run holds out the same ones.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.backoff_lm import score_texts
from ledgerlens.llm.byte_bpe import encode_documents
from ledgerlens.llm.exact_top_k import top_inner_products
from ledgerlens.llm.language_id import identify_languages, train_languages
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.projected_neighbours import nearest_neighbours
from ledgerlens.llm.simhash import simhash_groups
from ledgerlens.llm.token_shards import read_token_shards, write_token_shards
from ledgerlens.llm.toxicity import score_toxicity, train_toxicity
from ledgerlens.llm.url_templates import judge_urls
from ledgerlens.session import new_work_dir
from ledgerlens.tables import read_table

#: Hosts and paths that are decided by hand.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names; workers need it at the same path."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture by source weights takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest vectors by cosine for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score_texts(read_table(spark, data_dir, "documents").withColumn("held_out", held_out(7, 2)))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token shards and list what the files hold."""
    folder = new_work_dir(spark, "token-shards")
    write_token_shards(read_table(spark, data_dir, "documents"), folder, tokenizer_path("word_bpe_49k.json"))
    return read_token_shards(spark, folder, checksum=True)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out(5, 0).alias("held_out"))
    model = train_toxicity(docs.where("not held_out"), read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken")).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out(4, 2).alias("held_out"))
    return identify_languages(docs.drop("lang"), train_languages(docs.where("not held_out")))


def embedding_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty highest integer inner products for every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
