"""Schemas and storage layouts for the sales warehouse tables and their inputs."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyhouse.functions.time import month_sql

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
PRICE = DecimalType(18, 4)
MONEY = DecimalType(38, 4)


@dataclass(frozen=True)
class Table:
    """A table definition.

    `month` is a SQL expression giving a row's month as yyyymm. If set, the table is partitioned by month, so that
    months can be read and overwritten independently. `key` is the integer column that identifies rows in loads and
    upserts. Keyed tables are subpartitioned into ranges of `ids_per_block` ids; this value must not change once the
    table has been written. `sort_by` lists the lookup columns other than the date. If it is empty, the table is
    sorted by `packed_by`, columns that many other columns depend on, to improve compression.
    """

    name: str
    types: dict[str, DataType] = field(compare=False)
    month: str | None = None
    key: str | None = None
    ids_per_block: int = 2**18
    sort_by: tuple[str, ...] = ()
    packed_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    def extended(self, name: str, **extra_columns: DataType) -> Table:
        """Return a table definition with the same layout, a new name and any extra columns."""
        return replace(self, name=name, types={**self.types, **extra_columns})


_VALIDITY_TYPES = {"start_date": DATE, "end_date": DATE, "is_current": BOOLEAN}

RAW = Table(
    "sales_raw",
    {
        "saleid": LONG,
        "productid": LONG,
        "productname": TEXT,
        "brand": TEXT,
        "category": TEXT,
        "retailerid": LONG,
        "retailername": TEXT,
        "channel": TEXT,
        "location": TEXT,
        "quantity": LONG,
        "price": PRICE,
        "date": DATE,
    },
    month=month_sql("date"),
    key="saleid",
    sort_by=("retailerid", "productid"),
)
SALE_FIELDS = RAW.columns

STAGING = Table(
    "stg_sales",
    {
        "sale_id": LONG,
        "sale_date": DATE,
        "product_id": LONG,
        "product_name": TEXT,
        "brand": TEXT,
        "category": TEXT,
        "retailer_id": LONG,
        "retailer_name": TEXT,
        "channel": TEXT,
        "location": TEXT,
        "price": PRICE,
        "quantity": LONG,
        "total": MONEY,
    },
    month=month_sql("sale_date"),
    key="sale_id",
    packed_by=("product_id", "retailer_id"),
)
BRANDS = Table("dim_brands", {"brand_id": LONG, "brand_name": TEXT, **_VALIDITY_TYPES})
CATEGORIES = Table(
    "dim_categories", {"category_id": LONG, "category_name": TEXT, **_VALIDITY_TYPES}
)
PRODUCTS = Table(
    "dim_products",
    {
        "product_id": LONG,
        "product_name": TEXT,
        "category_id": LONG,
        "brand_id": LONG,
        "category_name": TEXT,
        **_VALIDITY_TYPES,
    },
)
PRODUCT_VERSIONS = Table(
    "dim_product_versions",
    {
        "product_key": LONG,
        "product_id": LONG,
        "product_name": TEXT,
        "brand": TEXT,
        "category": TEXT,
    },
)
RETAILERS = Table(
    "dim_retailers",
    {
        "retailer_id": LONG,
        "retailer_name": TEXT,
        "channel": TEXT,
        "location": TEXT,
        "end_date": DATE,
        "is_current": BOOLEAN,
    },
)
FACT = Table(
    "fact_sales",
    {
        "sale_id": LONG,
        "sale_date": DATE,
        "product_id": LONG,
        "retailer_id": LONG,
        "price": PRICE,
        "quantity": LONG,
        "total": MONEY,
    },
    month=month_sql("sale_date"),
    key="sale_id",
    sort_by=("retailer_id", "product_id"),
)
MONTHLY = Table(
    "monthly_product_sales",
    {
        "year": INT,
        "month": INT,
        "product_name": TEXT,
        "retailer_name": TEXT,
        "channel": TEXT,
        "total_quantity": LONG,
        "total_revenue": MONEY,
    },
    month="year * 100 + month",
    sort_by=("channel", "retailer_name", "product_name"),
)

# The twelve sale fields as raw strings, before type casting.
RECORDS = Table("sales_records", dict.fromkeys(SALE_FIELDS, TEXT))

# Input tables.
EXPORT_LINES = Table("export_lines", {"file_name": TEXT, "line_no": LONG, "line": TEXT})
FEED = Table("sales_feed", {"delivery_id": LONG, "line_no": LONG, **RECORDS.types})
DELIVERIES = Table(
    "deliveries",
    {
        "delivery_id": LONG,
        "file_name": TEXT,
        "received_at": TIMESTAMP,
        "replace_table": BOOLEAN,
        "filter_column": TEXT,
        "filter_value": TEXT,
    },
)
ARRIVALS = Table(
    "sales_arrivals",
    {"arrival_id": LONG, "batch_no": INT, "loaded_at": TIMESTAMP, **RAW.types},
)

# Dimension tables persisted by previous runs.
STORED_BRANDS = BRANDS.extended("stored_brands")
STORED_CATEGORIES = CATEGORIES.extended("stored_categories")
STORED_PRODUCTS = PRODUCTS.extended("stored_products")
STORED_RETAILERS = RETAILERS.extended("stored_retailers")
