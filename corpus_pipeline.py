"""From raw documents to token ids, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame; ``root`` holds the
tables that a stage looks up. What a stage returns is stored as Parquet and read
again as the next one's documents. All but the last keep the documents' columns.
Rows without a document id pass every stage that decides by id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, leaks, queries, repeats, rules, simhash
from salesmart.session import checkpoint_dir
from salesmart.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return rules.judge(docs, queries.trusted_documents(spark, root)).filter("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id."""
    copies = simhash.near_duplicates(docs).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of earlier ones; those that held nothing else go. Untouched texts keep their blanks."""
    cut = repeats.drop_repeats(docs).filter("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = leaks.find_leaks(docs, read_table(spark, root, "benchmark", ["item_id", "text"])).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs, bpe.read_ranks(queries.vocabulary("byte_bpe_50k.tiktoken")), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_leaks),
    ("token_ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing each one's result in the shared checkpoint folder."""
    docs, folder = read_table(spark, root, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
