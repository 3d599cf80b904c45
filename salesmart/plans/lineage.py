"""Audits that follow landed order records through the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart import specs as S
from salesmart.operators import lineage
from salesmart.plans import warehouse as W


def monthly_sales_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each purchase month's totals were restated, landing month by landing month."""
    return lineage.restatements(W.checked(spark, root, S.ORDERS))


def _members(spark: SparkSession, root: str, spec: S.EntitySpec) -> DataFrame:
    """Ids of all members a dimension ever had: it never loses one."""
    return W.changes(spark, root, spec).filter("change = 'INSERT'").select(*spec.key).distinct()


def order_record_fates(spark: SparkSession, root: str) -> DataFrame:
    """Every landed order record with what became of it and which sales facts it reaches."""
    return lineage.record_fates(W.checked(spark, root, S.ORDERS), _members(spark, root, S.CUSTOMERS), _members(spark, root, S.PRODUCTS))
