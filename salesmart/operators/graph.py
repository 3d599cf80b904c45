"""Connected components of customer records linked by shared identity keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.reports import normalised_email
from salesmart.session import checkpoint_dir


def normalised_name(c):
    """Name trimmed, lower-cased, inner white space collapsed to one space."""
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def star_links(records: DataFrame, node: str, key: Column) -> DataFrame:
    """Edges from every record to the smallest node sharing its key.

    A group of m records sharing a key yields m edges to one hub instead
    of m * (m - 1) / 2 pairs, so a key shared by millions stays linear.
    """
    keyed = records.select(node, key.alias("_key")).filter(F.col("_key").isNotNull())
    hubs = keyed.groupBy("_key").agg(F.min(node).alias("_hub"))
    return keyed.join(hubs, "_key").select(F.col(node).alias("src"), F.col("_hub").alias("dst")).filter(
        F.col("src") != F.col("dst")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    Randomised contraction: each round, every node joins the neighbour (or
    itself) with the smallest hash, and the edges are rewritten between the
    chosen nodes until none is left. The hash changes with the round, so the
    nodes still linked shrink by a constant factor on any graph, long chains
    included, and the number of rounds grows with the logarithm of their
    number. ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst``. Null ids
    and links to them are ignored; a node without links is its own component.
    """
    checkpoint_dir(nodes.sparkSession)
    links = edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
    links = _both_ways(links).checkpoint(eager=True)
    steps = []
    while not links.isEmpty():
        seed = F.lit(len(steps))
        chosen = links.groupBy("src").agg(
            F.min(F.struct(F.xxhash64("dst", seed).alias("h"), F.col("dst").alias("v"))).alias("near")
        )
        own = F.struct(F.xxhash64("src", seed).alias("h"), F.col("src").alias("v"))
        chosen = chosen.select(F.col("src").alias("v"), F.least(own, "near")["v"].alias("to")).checkpoint(eager=True)
        steps.append(chosen)
        links = (
            links.join(chosen.select(F.col("v").alias("src"), F.col("to").alias("a")), "src")
            .join(chosen.select(F.col("v").alias("dst"), F.col("to").alias("b")), "dst")
            .filter(F.col("a") != F.col("b"))
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .distinct()
            .checkpoint(eager=True)
        )
    ids = nodes.select("id").filter(F.col("id").isNotNull()).distinct()
    if not steps:
        return ids.select("id", F.col("id").alias("label"))
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("v").alias("to"), F.col("to").alias("root"))
        roots = steps.pop().join(later, "to", "left").select("v", F.coalesce("root", "to").alias("to"))
    smallest = roots.groupBy("to").agg(F.min("v").alias("label"))
    found = roots.join(smallest, "to").select(F.col("v").alias("id"), "label")
    return ids.join(found, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def identity_groups(customers: DataFrame) -> DataFrame:
    """Customers linked by normalised email, or by normalised name plus postal code."""
    email_links = star_links(customers, "customer_id", normalised_email(F.col("customer_email")))
    name_key = F.when(
        F.col("customer_name").isNotNull() & F.col("postal_code").isNotNull(),
        F.concat_ws("\u0001", normalised_name(F.col("customer_name")), F.col("postal_code").cast("string")),
    )
    name_links = star_links(customers, "customer_id", name_key)
    nodes = customers.select(F.col("customer_id").alias("id"))
    labels = connected_components(nodes, email_links.unionByName(name_links))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("customer_id"), F.col("label").alias("group_id"), "group_size"
    )
