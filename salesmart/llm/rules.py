"""Quality rules for texts, all in built-in column expressions.

Counts of symbols, repeated lines and repeated words reject plain junk. The
rest is judged by the hashed n-grams of a text: their mean log-likelihood ratio
between trusted texts and the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.texts import BLANKS, filled, let, words

#: Words of a window; doubling sequences of one word three times makes them.
REPEAT = 8
BUCKETS = 1 << 14
#: Texts with a lower mean log-likelihood ratio for each n-gram are rejected.
THRESHOLD = -0.75
GRAM = 3


def repeated_words(parts: Column) -> Column:
    """How many of the words lie in a window of REPEAT words that the text holds twice or more."""

    def covered(windows: Column) -> Column:
        """Sort windows to find equal neighbours, then add up what their places cover."""
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda p: F.filter(
                p,
                lambda w, k: (F.get(p, k + 1)["h"] == w["h"]) | (F.when(k > 0, F.get(p, k - 1)["h"]) == w["h"]),
            ),
        )
        places = F.sort_array(F.transform(twice, lambda w: w["i"]))
        steps = let(places, lambda p: F.transform(p, lambda i, k: F.least(F.coalesce(F.get(p, k + 1) - i, F.lit(REPEAT)), F.lit(REPEAT))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def double(step: int) -> Callable[[Column], Column]:
        """Hashes of sequences twice as long. Those cut short by the end of the text equal no others."""
        return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    windows = let(let(let(parts, double(1)), double(2)), double(4))
    found = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(parts) > REPEAT, found).otherwise(0).cast("long")


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Add what the plain rules look at, and ``base_failed``.

    Added are ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words``. Texts of fewer than 20 words fail, and those with more
    than 30% of their words in repeated windows. Null texts have no words.
    """
    whole = filled(text)
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # One array carries the words, so that the text is split only once.
    counts = let(
        words(whole),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    return (
        df.withColumn("_counts", counts)
        .withColumns(
            {
                "n_words": F.col("_counts.n_words"),
                "word_chars": F.col("_counts.word_chars"),
                "n_symbols": F.length(F.regexp_replace(whole, r"[^#*$%&|<>]+", "")).cast("long"),
                "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": F.col("_counts.n_repeat_words"),
            }
        )
        .drop("_counts")
        .withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    )


def ngram_buckets(text: Column) -> Column:
    """Hash buckets of all character n-grams of a text, in order. All separators of words count as blanks, and so do both ends."""
    spaced = F.concat(F.lit(" "), F.regexp_replace(text, BLANKS, " "), F.lit(" "))
    # Looking ahead takes nothing away, so that matches overlap.
    grams = F.regexp_extract_all(spaced, F.lit(f"(?s)(?=(.{{{GRAM}}}))"), F.lit(1))
    return F.transform(grams, lambda g: F.pmod(F.xxhash64(g), F.lit(BUCKETS)).cast("int"))


def likelihood_ratios(
    df: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", most: int = 50_000
) -> np.ndarray:
    """For each bucket the log ratio of its share in trusted texts to that in all texts.

    ``trusted`` lists ids. At most ``most`` of them are used, chosen by hash, so
    that they can be broadcast; the corpus side counts every text. A text counts
    each of its n-grams once, so that long ones don't outweigh the rest. Without
    a trusted text all ratios are 0.
    """
    chosen = trusted.select(F.col(trusted.columns[0]).alias("_id")).filter("_id is not null").distinct()
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(most).withColumn("_good", F.lit(1))
    counted = (
        df.select(F.col(doc_id).alias("_id"), filled(text).alias("_text"))
        .join(F.broadcast(chosen), "_id", "left")
        .select("_good", F.explode(F.array_distinct(ngram_buckets(F.col("_text")))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.count("_good").alias("good"))
        .collect()
    )
    n = np.zeros((2, BUCKETS))
    for row in counted:
        n[:, row["bucket"]] = row["good"], row["n"]
    if not n[0].any():
        return np.zeros(BUCKETS)
    good, every = np.log((n + 1) / (n.sum(axis=1, keepdims=True) + BUCKETS))
    return np.round(good - every, 3)


def judge(df: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add the counts of ``text_counts``, ``ratio`` and ``kept``.

    ``ratio`` is the mean log-likelihood ratio of the text's n-grams (0 for an
    empty text). A text is kept if it passes the plain rules and its ratio is
    at least THRESHOLD.
    """
    ratios = F.lit(likelihood_ratios(df, trusted, doc_id, text))
    mean = let(
        ngram_buckets(filled(text)),
        lambda b: F.aggregate(b, F.lit(0.0), lambda a, x: a + F.get(ratios, x)) / F.greatest(F.size(b), F.lit(1)),
    )
    judged = text_counts(df, text).withColumn("ratio", mean)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= THRESHOLD))
