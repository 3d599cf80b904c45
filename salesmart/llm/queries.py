"""The text operators applied to stored tables, with production parameters.

Every job takes (spark, root), where ``root`` holds ``documents``, ``labels``,
``benchmark`` and ``pages`` as Parquet, and returns a DataFrame. Vocabulary
files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    bpe,
    language_model,
    leaks,
    near_vectors,
    repeats,
    rules,
    simhash,
    sites,
    token_files,
    toxicity,
    urls,
    vector_codes,
)
from salesmart.session import checkpoint_dir
from salesmart.sources.tables import read_table

#: Hosts with the start of a path, and what is done with their pages.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _fold(doc_id: str, folds: int) -> Column:
    """Which fold a document belongs to, by the CRC-32 of its id's digits."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def round_trip_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from these."""
    ranks = bpe.read_ranks(vocabulary("byte_bpe_50k.tiktoken"))
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return bpe.decode(bpe.encode(docs, ranks, keep=["doc_id"]), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; every fifth is held out of the fit."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    labels = read_table(spark, root, "labels", ["doc_id", "toxic"]).filter(_fold("doc_id", 5) != 0)
    scored = toxicity.score(docs, toxicity.fit_from(docs, labels), keep=["doc_id"])
    return scored.select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as ORC files and list where each document lies in them."""
    with open(vocabulary("word_bpe_49k.json")) as f:
        definition = f.read()
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4()}"
    token_files.write_tokens(read_table(spark, root, "documents", ["doc_id", "text"]), path, definition, end=1)
    return token_files.token_index(spark, path)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of all documents by a bigram model; every seventh is held out of it."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    scored = language_model.score_texts(docs, _fold("doc_id", 7) != 2)
    return scored.drop("text").withColumn("held_out", _fold("doc_id", 7) == 2)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has, as counts and a digest."""
    cut = repeats.drop_repeats(read_table(spark, root, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return read_table(spark, root, "labels", ["doc_id", "quality", "toxic"]).filter("quality = 1 and toxic = 0").select("doc_id")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts of all documents and whether each is kept."""
    judged = rules.judge(read_table(spark, root, "documents", ["doc_id", "text"]), trusted_documents(spark, root))
    return judged.drop("text")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return leaks.find_leaks(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))


def _page_number(path: Column) -> Column:
    """The number that ends a page's path: the id of the document it shows."""
    return F.regexp_extract(path, r"/(\d{1,18})(?:\.html)?/?$", 1).try_cast("long")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, learning from pages that show documents labelled as bad."""
    pages = read_table(spark, root, "pages", ["page_id", "url"])
    pages = pages.withColumn("doc_id", _page_number(urls.host_and_path(F.col("url"))[1]))
    labels = read_table(spark, root, "labels", ["doc_id", "quality"]).select("doc_id", (1 - F.col("quality")).alias("bad"))
    return urls.filter_urls(pages.join(labels, "doc_id", "left"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def site_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document from its text and its site: the page that shows it, or else its source and language."""
    host, path = urls.host_and_path(F.col("url"))
    pages = read_table(spark, root, "pages", ["page_id", "url"]).select(
        _page_number(path).alias("doc_id"), F.struct("page_id", host.alias("host"), F.get(urls.segments(path), F.lit(0)).alias("path")).alias("page")
    )
    pages = pages.filter("doc_id is not null").groupBy("doc_id").agg(F.min("page").alias("page"))
    docs = read_table(spark, root, "documents", ["doc_id", "text", "source", "lang"]).join(pages, "doc_id", "left")
    docs = docs.select("doc_id", "text", F.coalesce("page.host", "source").alias("host"), F.coalesce("page.path", "lang").alias("path"))
    return sites.score_quality(docs, read_table(spark, root, "labels", ["doc_id", "quality"]))


def near_vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near ones, its group, and whether it is the one to keep of it."""
    found = near_vectors.near_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of every embedding, with its label's total error and a digest of the codebooks."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding", "label"])
    codes, codebooks = vector_codes.compress(vectors)
    coded = codes.join(vectors.select("vec_id", "label"), "vec_id")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()).alias("codebooks_sha256"),
    )
