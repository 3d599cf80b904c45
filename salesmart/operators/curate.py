"""Typing, validation and last-version selection for landed records.

``check`` types every landing column per the entity spec and attaches the
list of rules the record breaks. ``violations`` turns that list into one row
per broken rule (the quarantine report). ``latest_valid`` reduces the valid
records to the newest version per business key; it is an aggregation, so
Spark combines versions map-side before the shuffle and a key that lands
millions of times still costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart import specs as S
from salesmart.functions import convert as C

# Arrival order of versions: later file_time wins, then later record number;
# the file path only breaks exact ties between distinct files.
ARRIVAL = ("file_time", "source_row", "source_file")


def _typed(col: S.Column) -> Column:
    raw = F.col(col.name)
    if col.kind == S.MONEY:
        return C.to_money(raw)
    if col.kind == S.WHOLE:
        return C.to_whole(raw)
    if col.kind == S.TIMESTAMP:
        return C.parse_timestamp(raw)
    if col.kind == S.DATE:
        return C.parse_date(raw)
    return raw


def _rules(col: S.Column, typed: Column) -> list[tuple[str, Column]]:
    """(rule, broken-condition) pairs for one column; conditions never NULL.

    ``typed`` is the column's typed value, computed once by the caller.
    """
    raw = F.col(col.name)
    present = raw.isNotNull()
    rules: list[tuple[str, Column]] = []
    if col.required:
        rules.append(("not_null", raw.isNull()))
    if col.max_length is not None:
        rules.append(("max_length", present & (F.length(raw) > col.max_length)))
    if col.kind in (S.MONEY, S.WHOLE):
        numeric = C.is_number(raw)
        rules.append(("not_numeric", present & ~numeric))
        rules.append(("out_of_range", present & numeric & typed.isNull()))
    if col.kind == S.TIMESTAMP:
        rules.append(("bad_timestamp", present & typed.isNull()))
    if col.kind == S.DATE:
        rules.append(("bad_date", present & typed.isNull()))
    return rules


def _typed_name(col: S.Column) -> str:
    return col.name if col.kind == S.TEXT else f"_typed_{col.name}"


def _violation_items(spec: S.EntitySpec, typed_of) -> list[tuple[str, str, Column]]:
    return [(col.name, rule, cond) for col in spec.columns for rule, cond in _rules(col, typed_of(col))]


def _violation_array(spec: S.EntitySpec, typed_of) -> Column:
    """array of struct<column, rule>, NULL where a rule holds (no lambda, so
    it stays inside whole-stage code generation)."""
    return F.array(
        *[
            F.when(cond, F.struct(F.lit(name).alias("column"), F.lit(rule).alias("rule")))
            for name, rule, cond in _violation_items(spec, typed_of)
        ]
    )


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def violation_list(spec: S.EntitySpec) -> Column:
    """array<struct<column, rule>> over a raw landed record; NULL entries hold."""
    return _violation_array(spec, _typed)


def rule_flags(spec: S.EntitySpec) -> dict[str, Column]:
    """For each rule, whether a raw landed record breaks it on any column."""
    flags: dict[str, list[Column]] = {}
    for _, rule, cond in _violation_items(spec, _typed):
        flags.setdefault(rule, []).append(cond)
    return {rule: _any(conds) for rule, conds in flags.items()}


def is_broken(spec: S.EntitySpec, typed_of=_typed) -> Column:
    """Whether a raw landed record breaks any rule.

    Text that has no typed value breaks one of its type's rules, so this
    needs none of the tests that tell those rules apart.
    """
    broken = []
    for col in spec.columns:
        raw = F.col(col.name)
        if col.required:
            broken.append(raw.isNull())
        if col.max_length is not None:
            broken.append(raw.isNotNull() & (F.length(raw) > col.max_length))
        if col.kind != S.TEXT:
            broken.append(raw.isNotNull() & typed_of(col).isNull())
    return _any(broken)


def check(landing: DataFrame, spec: S.EntitySpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed entity columns, lineage columns, those in ``keep``, ``_violations`` and ``_valid``.

    Typed values are computed once in a first projection; the rules then
    read them, so no parse runs twice. ``_violations`` is NULL for a valid
    record, else it holds NULL for every rule that is kept.
    """
    lineage = [*[c for c in S.LINEAGE if c in landing.columns], *keep]
    parsed = landing.select(
        *spec.names,
        *[_typed(c).cast(c.spark_type).alias(_typed_name(c)) for c in spec.columns if c.kind != S.TEXT],
        *lineage,
    )

    def typed_of(c):
        return F.col(_typed_name(c))

    judged = parsed.withColumn("_valid", ~is_broken(spec, typed_of))
    return judged.select(
        *[F.col(_typed_name(c)).alias(c.name) for c in spec.columns],
        *lineage,
        F.when(~F.col("_valid"), _violation_array(spec, typed_of)).alias("_violations"),
        "_valid",
    )


def explode_violations(df: DataFrame, array_col: str, keep: list[str]) -> DataFrame:
    """One row per broken rule: ``keep`` columns plus column and rule."""
    exploded = df.select(*keep, F.explode(array_col).alias("v")).filter(F.col("v").isNotNull())
    return exploded.select(*keep, "v.column", "v.rule")


def violations(landing: DataFrame, spec: S.EntitySpec) -> DataFrame:
    """One row per landed record and broken rule: source_file, source_row, column, rule.

    A cheap boolean test keeps only records that break something; the list of
    broken rules is built for those alone.
    """
    listed = landing.filter(is_broken(spec)).select("source_file", "source_row", violation_list(spec).alias("_v"))
    return explode_violations(listed, "_v", ["source_file", "source_row"])


def latest_valid(checked: DataFrame, spec: S.EntitySpec, by: tuple = ()) -> DataFrame:
    """Newest valid version per business key (and per extra ``by`` columns).

    Output: key columns, ``by`` columns, the remaining typed columns, and
    ``first_time``/``last_time``: the file_time of the key's first and last
    valid version within the group.
    """
    attrs = [c for c in spec.names if c not in spec.key]
    group = [*spec.key, *by]
    # Invalid records get a NULL ordering, which max_by skips; keys with no
    # valid record come out NULL and are dropped after the (small) result.
    # Filtering first would make Spark evaluate every parse twice.
    valid_arrival = F.when(F.col("_valid"), F.struct(*ARRIVAL))
    valid_time = F.when(F.col("_valid"), F.col("file_time"))
    latest = checked.groupBy(*group).agg(
        F.max_by(F.struct(*attrs), valid_arrival).alias("_v"),
        F.min(valid_time).alias("first_time"),
        F.max(valid_time).alias("last_time"),
    )
    latest = latest.filter(F.col("first_time").isNotNull())
    return latest.select(*group, *[F.col(f"_v.{a}").alias(a) for a in attrs], "first_time", "last_time")


def curated_state(checked: DataFrame, spec: S.EntitySpec) -> DataFrame:
    """The curated table's rows without surrogate keys, in spec column order."""
    latest = latest_valid(checked, spec)
    return latest.select(*spec.names, "first_time")


#: A timestamp with two digits for each part below the year, and seconds.
ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"


def repair_orders(rejected: DataFrame) -> DataFrame:
    """Rejected order records that pass all rules once plain writing faults are mended, typed like ``check``.

    Money loses one leading dollar sign, and 'N/A' there is no value. Dates
    may also be written as ``ISO_FORMAT``; their seconds are kept.
    """
    spec = S.ORDERS
    mended, exact = rejected, {}
    for col in spec.columns:
        raw = F.col(col.name)
        if col.kind == S.MONEY:
            mended = mended.withColumn(col.name, F.when(raw != "N/A", F.regexp_replace(raw, r"^\$", "")))
        elif col.kind == S.TIMESTAMP:
            real = raw.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z") & F.try_to_timestamp(raw, F.lit(ISO_FORMAT)).isNotNull()
            exact[f"_exact_{col.name}"] = F.when(real, F.to_timestamp_ntz(raw, F.lit(ISO_FORMAT)))
    mended = mended.withColumns(exact)
    for name in exact:
        column = name.removeprefix("_exact_")
        mended = mended.withColumn(column, F.coalesce(F.date_format(name, C.TIMESTAMP_FORMAT), column))
    typed = check(mended, spec, keep=tuple(exact)).filter("_valid")
    for name in exact:
        column = name.removeprefix("_exact_")
        typed = typed.withColumn(column, F.coalesce(name, column))
    return typed.drop(*exact)
