"""Document quality from a text classifier and from the quality of the document's site.

A logistic classifier judges each text. Its verdicts are averaged by host and by
path. Averages of small sites are pulled towards the next higher level, by as
much as sites differ over all (hierarchical empirical Bayes).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.logistic import fit_logistic
from salesmart.llm.texts import filled, let, words
from salesmart.session import checkpoint_dir


def features(text: Column) -> Column:
    """Shares of symbols, of A-Z and of exclamation marks; of words equal to the one before and of distinct words; log length."""

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))

    def of_words(w: Column) -> list[Column]:
        n = F.greatest(F.size(w), F.lit(1))
        same = F.size(F.filter(w, lambda x, i: x == F.get(w, i + 1)))
        return [same / n, F.size(F.array_distinct(w)) / n, F.log1p(F.size(w))]

    counted = let(words(text), lambda w: F.array(*of_words(w)))
    return F.concat(F.array(share(r"[^#*$%&|<>]+"), share("[^A-Z]+"), share("[^!]+")), counted)


def _logit(p: Column) -> Column:
    inside = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(inside / (1 - inside))


def _strength(groups: DataFrame, prior: Column) -> float:
    """How many documents the prior weighs, from how much the groups' means differ beyond chance."""
    spread = groups.filter("n > 1").agg(
        F.sum(F.col("n") * (F.col("p") / F.col("n") - prior) ** 2).alias("ss"),
        F.count("*").alias("groups"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * prior * (1 - prior)).alias("v"),
    ).first()
    if not spread["n"]:
        return 10.0
    chance = spread["v"] / spread["n"]
    between = (spread["ss"] - spread["groups"] * chance) / spread["n"]
    return float(np.clip(chance / between - 1 if between > 0 else 1e4, 1, 1e4))


def score_quality(
    df: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "host", path: str = "path", most: int = 20_000
) -> DataFrame:
    """For each row its id, ``text_score``, ``site_score``, ``score`` (chance of good quality) and ``kept`` (0.5 or more).

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1); at most ``most`` of
    them, chosen by hash, fit the text classifier. All rows count for the
    sites. A null host or path is a site of its own. Without labels of both
    kinds every text gets the same score.
    """
    checkpoint_dir(df.sparkSession)
    known = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("_good")).dropna()
    known = F.broadcast(known.orderBy(F.xxhash64("_id"), "_id").limit(most))
    sites = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((host, "_host"), (path, "_path"))]
    texts = df.select(F.col(doc_id).alias("doc_id"), *sites, features(filled(text)).alias("x")).checkpoint()
    sample = texts.join(known, F.col("doc_id") == F.col("_id")).select("doc_id", "x", "_good").collect()
    sample.sort(key=lambda r: (r["doc_id"], r["x"]))
    y = np.array([r["_good"] for r in sample])
    mean, scale, beta = np.zeros(6), np.ones(6), np.array([2.0, 0, 0, 0, 0, 0, 0])
    if y.size and 0 < y.mean() < 1:
        mean, scale, beta = fit_logistic(np.array([r["x"] for r in sample]), y, np.ones(y.size))
    logit = F.lit(float(beta[0]))
    for i in range(6):
        logit = logit + (F.col("x")[i] - float(mean[i])) / float(scale[i]) * float(beta[i + 1])
    judged = texts.select("doc_id", "_host", "_path", logit.alias("logit")).withColumn("p", 1 / (1 + F.exp(-F.col("logit"))))
    paths = judged.groupBy("_host", "_path").agg(F.count("*").alias("n"), F.sum("p").alias("p"))
    hosts = paths.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("p").alias("p")).first()
    prior = F.lit((total["p"] or 0.0) / max(total["n"] or 0, 1))
    weight = _strength(hosts, prior)
    hosts = hosts.select("_host", ((F.col("p") + weight * prior) / (F.col("n") + weight)).alias("host_score"))
    paths = paths.join(hosts, "_host")
    weight = _strength(paths, F.col("host_score"))
    paths = paths.select("_host", "_path", ((F.col("p") + weight * F.col("host_score")) / (F.col("n") + weight)).alias("site_score"))
    score = 1 / (1 + F.exp(-(F.col("logit") + _logit(F.col("site_score")) - _logit(prior))))
    return (
        judged.join(paths, ["_host", "_path"])
        .select("doc_id", F.col("p").alias("text_score"), "site_score", score.alias("score"))
        .withColumn("kept", F.col("score") >= 0.5)
    )
