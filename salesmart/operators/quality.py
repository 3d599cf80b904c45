"""Data-quality audits across the landing, curated and dimension zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import specs as S
from salesmart.operators.curate import rule_flags


def duplicate_keys(landed: DataFrame, spec: S.EntitySpec) -> DataFrame:
    """Business keys landing in two or more records, with copies, versions and files.

    Rows of a reloaded file count once per (source_file, source_row).
    """
    once = landed.dropDuplicates(["source_file", "source_row"])
    keyed = once
    for k in spec.key:
        keyed = keyed.filter(F.col(k).isNotNull())
    key_text = F.concat_ws("|", *spec.key) if len(spec.key) > 1 else F.col(spec.key[0])
    grouped = keyed.groupBy(*spec.key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct(F.struct(*spec.names)).alias("versions"),
        F.countDistinct("source_file").alias("files"),
    )
    return grouped.filter(F.col("copies") >= 2).select(
        F.lit(spec.entity).alias("entity"), key_text.alias("key"), "copies", "versions", "files"
    )


def landing_violations(landed: DataFrame, spec: S.EntitySpec) -> DataFrame:
    """(zone, entity, rule, violations) for the landing zone of one entity.

    One scan: copies of a record (same source_file and source_row, hence the
    same content) collapse into one row carrying their count and rule flags;
    rule counts, exact repeats and duplicate keys all follow from that
    smaller table.
    """
    flags = rule_flags(spec)
    lineage = ["file_time", "source_file", "source_row"]
    copies = landed.groupBy(*spec.key, *lineage).agg(
        F.count(F.lit(1)).alias("_c"),
        *[F.max(flag.cast("int")).alias(f"_r_{rule}") for rule, flag in flags.items()],
    )
    sums = copies.agg(
        *[F.sum(F.col("_c") * F.col(f"_r_{rule}")).alias(rule) for rule in flags],
        F.sum(F.col("_c") - 1).alias("exact_repeat"),
    )
    rules = [*flags, "exact_repeat"]
    by_rule = sums.select(
        F.explode(
            F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in rules])
        ).alias("r")
    ).select("r.rule", "r.violations")
    # Landed rows whose key also arrives in another file or at another time.
    key_ok = None
    for k in spec.key:
        cond = F.col(k).isNotNull()
        key_ok = cond if key_ok is None else key_ok & cond
    arrivals = copies.filter(key_ok).groupBy(*spec.key).agg(
        F.sum("_c").alias("_rows"),
        F.countDistinct("file_time", "source_file").alias("_arrivals"),
    )
    duplicate = arrivals.filter(F.col("_arrivals") > 1).agg(F.sum("_rows").alias("violations"))
    found = by_rule.unionByName(duplicate.select(F.lit("duplicate_key").alias("rule"), "violations"))
    return found.select(F.lit("landing").alias("zone"), F.lit(spec.entity).alias("entity"), "rule", "violations")


def missing_members(lines: DataFrame, dim: DataFrame, column: str, rule: str) -> DataFrame:
    """Curated lines whose ``column`` matches no dimension row (NULL included).

    Lines are counted per key first, so the anti-join sees one row per key.
    """
    per_key = lines.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    missing = per_key.join(dim.select(column), column, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations")).select(
        F.lit("curated").alias("zone"), F.lit("orders").alias("entity"), F.lit(rule).alias("rule"), "violations"
    )


def inactive_members(dim: DataFrame, spec: S.EntitySpec) -> DataFrame:
    return dim.filter(F.col("active_flag") == "N").agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("dimension").alias("zone"), F.lit(spec.entity).alias("entity"), F.lit("inactive").alias("rule"), "violations"
    )


def quality_report(parts: list[DataFrame]) -> DataFrame:
    """Union of per-zone counts, keeping rules with at least one violation."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("violations") > 0).withColumn("violations", F.col("violations").cast("bigint"))
