"""URL filters: listed rules first, then path templates that mostly lead to bad pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_dir

#: A segment with fewer pages than this under its parent is taken for a variable.
BRANCH_PAGES = 20
#: Pages that the next higher level's share weighs in a template's.
PRIOR_PAGES = 10
#: Templates with a larger smoothed share of bad pages are rejected.
REJECT = 0.5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query and fragment; both empty without ``://`` or a URL."""
    parts = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. ``example.net/en/`` fits its host, all subdomains, and paths that begin so."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def segments(path: Column) -> Column:
    """The path's segments, those with a digit as ``*``."""
    return F.filter(F.split(F.regexp_replace(path, r"[^/]*[0-9][^/]*", "*"), "/"), lambda s: s != "")


def _replaced(parts: Column, at: Column) -> Column:
    return F.transform(parts, lambda s, i: F.when(i == at, F.lit("*")).otherwise(s))


def rejected_templates(pages: DataFrame) -> DataFrame:
    """Hosts and path segments (``host``, ``parts``) of templates that mostly lead to bad pages.

    ``pages`` has ``host``, ``parts`` and ``bad`` (0, 1 or null where unknown).
    Each host's paths form a tree. From its root down, rare segments become
    wildcards. A branch whose share of bad pages doesn't differ clearly from
    that of its siblings is merged with them. Shares are smoothed towards the
    host's, and these towards that of all pages.
    """
    checkpoint_dir(pages.sparkSession)
    sums = [F.sum(c).alias(c) for c in ("n", "known", "bad")]
    tree = pages.groupBy("host", "parts").agg(F.count("*").alias("n"), F.count("bad").alias("known"), F.sum(F.coalesce("bad", F.lit(0))).alias("bad"))
    # Each step joins the tree with sums over itself; without stored copies the plan would double every time.
    tree = tree.withColumn("shape", F.col("parts")).checkpoint()
    depth = 0
    while True:
        deeper = tree.filter(F.size("shape") > depth)
        # With fewer pages than this below any host, all segments from here on are rare.
        if deeper.groupBy("host").agg(F.sum("n").alias("pages")).filter(F.col("pages") >= BRANCH_PAGES).isEmpty():
            break
        branch = F.slice("shape", 1, depth + 1)
        sizes = deeper.groupBy("host", branch.alias("branch")).agg(F.sum("n").alias("pages"))
        rare = sizes.filter(F.col("pages") < BRANCH_PAGES).select("host", "branch", F.lit(True).alias("rare"))
        tree = tree.withColumn("branch", branch).join(rare, ["host", "branch"], "left")
        tree = tree.withColumn("shape", F.when(F.col("rare") & (F.size("shape") > depth), _replaced(F.col("shape"), F.lit(depth))).otherwise(F.col("shape"))).drop("rare", "branch").checkpoint()
        depth += 1
    tree = tree.withColumn("shape", F.transform("shape", lambda s, i: F.when(i >= depth, F.lit("*")).otherwise(s)))
    # The last literal segment tells a branch from its siblings.
    last = F.size("shape") - F.array_position(F.transform(F.reverse("shape"), lambda s: s != "*"), True)
    tree = tree.withColumn("above", _replaced(F.col("shape"), last))
    shapes = tree.groupBy("host", "shape", "above").agg(*sums)
    above = shapes.groupBy("host", "above").agg(F.sum("known").alias("all_known"), F.sum("bad").alias("all_bad"))
    share = F.col("all_bad") / F.greatest("all_known", F.lit(1))
    apart = F.abs(F.col("bad") - F.col("known") * share) > 1.96 * F.sqrt(F.col("known") * share * (1 - share))
    merged = shapes.join(above, ["host", "above"]).select("host", "shape", F.when(apart, F.col("shape")).otherwise(F.col("above")).alias("template"), "known", "bad").checkpoint()
    templates = merged.groupBy("host", "template").agg(F.sum("known").alias("known"), F.sum("bad").alias("bad"))
    hosts = templates.groupBy("host").agg(F.sum("known").alias("host_known"), F.sum("bad").alias("host_bad"))
    total = hosts.agg(F.sum("host_known").alias("k"), F.sum("host_bad").alias("b")).first()
    prior = (total["b"] or 0) / max(total["k"] or 0, 1)
    host_share = (F.col("host_bad") + PRIOR_PAGES * prior) / (F.col("host_known") + PRIOR_PAGES)
    purity = (F.col("bad") + PRIOR_PAGES * host_share) / (F.col("known") + PRIOR_PAGES)
    bad = templates.join(hosts, "host").filter(purity > REJECT).select("host", "template")
    return tree.join(merged.select("host", "shape", "template"), ["host", "shape"]).join(bad, ["host", "template"], "left_semi").select("host", "parts")


def filter_urls(df: DataFrame, rules: dict[str, str], url: str = "url", bad: str = "bad") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``rules`` maps ``host/path`` to a verdict; the longest that fits decides.
    Other URLs are blocked if their path template is rejected, judged by the
    column ``bad`` (1 for bad pages, 0 for good ones, null if unknown).
    """
    host, path = host_and_path(F.col(url))
    pages = df.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    pages = pages.withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules), "_parts": segments(F.col("path"))})
    rejected = rejected_templates(pages.select("host", F.col("_parts").alias("parts"), F.col(bad).cast("int").alias("bad")))
    rejected = rejected.select("host", F.col("parts").alias("_parts"), F.lit("block").alias("_judged"))
    listed = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(v)) for rule, v in rules.items()], F.lit(None).cast("string"))
    judged = pages.join(rejected, ["host", "_parts"], "left").withColumn("verdict", F.coalesce(listed, "_judged", F.lit("allow")))
    return judged.select(*[c for c in pages.columns if c != "_parts"], "verdict")
