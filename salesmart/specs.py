"""Table specifications shared by every zone.

One ``EntitySpec`` describes an entity's landing text columns, how each is
typed and checked on its way to the curated zone, its business key and the
names of its surrogate keys. All operators are written against a spec, so a
single implementation serves customers, products and order lines.
"""

from __future__ import annotations

from dataclasses import dataclass

# Kinds of typed columns.
TEXT = "text"
MONEY = "money"  # decimal(7,2), rounded half away from zero, |v| < 100000
WHOLE = "whole"  # long, rounded half away from zero
TIMESTAMP = "timestamp"  # timestamp_ntz from M/d/yyyy H:mm
DATE = "date"  # date from M/d/yyyy

SPARK_TYPES = {
    TEXT: "string",
    MONEY: "decimal(7,2)",
    WHOLE: "bigint",
    TIMESTAMP: "timestamp_ntz",
    DATE: "date",
}

# Lineage columns every landing table carries.
LINEAGE = ("source_file", "source_row", "file_time")


@dataclass(frozen=True)
class Column:
    name: str
    kind: str = TEXT
    max_length: int | None = None
    required: bool = False

    @property
    def spark_type(self) -> str:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class EntitySpec:
    entity: str  # plural name used in paths and reports
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    surrogate_key: str
    dim_key: str | None = None
    removal_entity: str | None = None  # value of key_removals.entity

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def attributes(self) -> list[str]:
        """Columns compared to detect a change (all typed columns)."""
        return self.names

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


CUSTOMERS = EntitySpec(
    entity="customers",
    columns=(
        Column("customer_id", max_length=20, required=True),
        Column("customer_email", required=True),
        Column("customer_name", required=True),
        Column("segment", max_length=20),
        Column("country"),
        Column("city"),
        Column("state"),
        Column("postal_code", WHOLE),
        Column("region", max_length=10),
    ),
    key=("customer_id",),
    surrogate_key="customer_pk",
    dim_key="customer_dim_key",
    removal_entity="customer",
)

PRODUCTS = EntitySpec(
    entity="products",
    columns=(
        Column("product_id", max_length=20, required=True),
        Column("product_name", required=True),
        Column("colors", max_length=15),
        Column("category", max_length=20),
        Column("sub_category", max_length=20),
        Column("date_added", DATE),
        Column("manufacturer"),
    ),
    key=("product_id",),
    surrogate_key="product_pk",
    dim_key="product_dim_key",
    removal_entity="product",
)

ORDERS = EntitySpec(
    entity="orders",
    columns=(
        Column("order_id", max_length=20, required=True),
        Column("product_id", max_length=20, required=True),
        Column("sales", MONEY),
        Column("quantity", WHOLE),
        Column("discount", MONEY),
        Column("profit", MONEY),
        Column("customer_id", max_length=20),
        Column("ship_mode", max_length=20),
        Column("order_status", max_length=15),
        Column("purchase_date", TIMESTAMP),
        Column("delivered_date", TIMESTAMP),
    ),
    key=("order_id", "product_id"),
    surrogate_key="order_pk",
)

SPECS = {s.entity: s for s in (CUSTOMERS, PRODUCTS, ORDERS)}

# Dimension bookkeeping columns added after the entity's columns.
DIM_AUDIT = ("added_timestamp", "updated_timestamp", "active_flag")
