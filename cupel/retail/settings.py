"""Configuration for the retail sources: formats, schemas, keys, rules and column policies."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, regexp_replace, trim, when

from cupel.functions.lineage import FILE_PATH
from cupel.operators.expectations import Expectation
from cupel.operators.integrity import ForeignKey
from cupel.operators.privacy import ColumnPolicy
from cupel.plans.silver import SilverSettings
from cupel.sources.settings import FORMATS, TableSettings

LINE_KEY = ("sales_order_number", "sales_order_line_number")

WEB_SALES_SCHEMA = """
    product_key bigint, order_date_key bigint, customer_key bigint, sales_order_number string,
    sales_order_line_number int, order_quantity int, sales_amount decimal(19,4),
    total_product_cost decimal(19,4), coupon_code string
"""
RESELLER_SALES_SCHEMA = """
    product_key bigint, order_date_key bigint, reseller_key bigint, sales_order_number string,
    sales_order_line_number int, order_quantity int, sales_amount decimal(19,4),
    total_product_cost decimal(19,4)
"""
CUSTOMER_SCHEMA = """
    customer_key bigint, full_name string, yearly_income bigint, address map<string,string>,
    tags array<string>
"""
PRODUCT_SCHEMA = """
    product_key bigint, product_subcategory_key bigint, product_code string,
    english_product_name string, description string, list_price decimal(19,4)
"""
RETURNS_SCHEMA = """
    return_id bigint, sales_order_number string, returned_on date, quantity int,
    refund_amount decimal(19,4), approved boolean, reason string
"""
DATE_SCHEMA = "date_key bigint, calendar_year int, month_number_of_year int"
SUBCATEGORY_SCHEMA = """
    product_subcategory_key bigint, english_product_subcategory_name string,
    product_category_key bigint
"""
CATEGORY_SCHEMA = "product_category_key bigint, english_product_category_name string"


def field_names(schema: str) -> list[str]:
    """Return the field names in a DDL schema string. Data types must not contain spaces."""
    return schema.split()[::2]


PIPE_DELIMITED_SETTINGS = TableSettings(read_options={"delimiter": "|"})
PRODUCT_SETTINGS = TableSettings(
    read_options={"delimiter": ";", "multiLine": True},
    infer_types=False,
    partition_by=(),
)
# Minimal overrides needed to read every source. Everything else is inferred.
OVERRIDES = {
    "factresellersales": PIPE_DELIMITED_SETTINGS,
    "dimproduct": PRODUCT_SETTINGS,
}

WEB_SALES_SETTINGS = TableSettings(
    formats=["csv"],
    column_types=WEB_SALES_SCHEMA,
    identity=field_names(WEB_SALES_SCHEMA),
)
FIXED_SCHEMA_RESELLER_SETTINGS = replace(
    PIPE_DELIMITED_SETTINGS,
    formats=["csv"],
    schema=RESELLER_SALES_SCHEMA,
    by_position=True,
    dedupe=False,
)
CUSTOMER_EXPORT_SETTINGS = TableSettings(formats=["json"], dedupe=False)
DEALER_RETURNS_SETTINGS = TableSettings(
    read_options={"nullValue": ""},
    formats=["csv", "json"],
    schema=RETURNS_SCHEMA,
    json_as_text=True,
    identity=field_names(RETURNS_SCHEMA),
    quarantine=["broken"],
)


def _with_enforced_schema(
    schema: str, base: TableSettings | None = None
) -> TableSettings:
    """Return settings for a source that feeds gold, enforcing ``schema`` across all file formats.

    Malformed records are quarantined instead of being loaded into bronze.
    """
    return replace(
        base or TableSettings(),
        formats=FORMATS,
        schema=schema,
        json_as_text=True,
        identity=field_names(schema),
        quarantine=["broken", "too_many_fields", "too_few_fields", "csv:bad_value"],
    )


STAR_SOURCES = {
    "FactInternetSales": _with_enforced_schema(WEB_SALES_SCHEMA),
    "FactResellerSales": _with_enforced_schema(
        RESELLER_SALES_SCHEMA, PIPE_DELIMITED_SETTINGS
    ),
    "DimDate": _with_enforced_schema(DATE_SCHEMA),
    "DimProduct": _with_enforced_schema(PRODUCT_SCHEMA, PRODUCT_SETTINGS),
    "DimProductSubcategory": _with_enforced_schema(SUBCATEGORY_SCHEMA),
    "DimProductCategory": _with_enforced_schema(CATEGORY_SCHEMA),
}
# File paths start with the export date, so the path that sorts last has the latest correction.
_DIMENSION_SILVER_SETTINGS = SilverSettings(newest_by=[FILE_PATH])
_SALES_LINE_SILVER_SETTINGS = replace(
    _DIMENSION_SILVER_SETTINGS, keys=LINE_KEY, sort_by=["order_date_key"]
)
STAR_SILVER_SETTINGS = {
    source.lower(): (
        _SALES_LINE_SILVER_SETTINGS
        if source.startswith("Fact")
        else _DIMENSION_SILVER_SETTINGS
    )
    for source in STAR_SOURCES
}

FACT_SILVER_SETTINGS = {
    "fact_internet_sales": SilverSettings(keys=LINE_KEY),
    "fact_reseller_sales": SilverSettings(keys=LINE_KEY),
}


def drop_closed_accounts(customers: DataFrame) -> DataFrame:
    return customers.filter("is_closed IS NOT TRUE")


def tidy_names(customers: DataFrame) -> DataFrame:
    return customers.withColumn(
        "full_name", trim(regexp_replace("full_name", " +", " "))
    )


def tidy_email_addresses(customers: DataFrame) -> DataFrame:
    return customers.withColumn("email_address", lower(trim("email_address")))


def blank_implausible_values(customers: DataFrame) -> DataFrame:
    name = col("full_name")
    email = col("email_address")
    income = col("yearly_income")
    return customers.withColumns(
        {
            "full_name": when(name != "", name),
            "email_address": when(email.contains("@"), email),
            "yearly_income": when(income >= 0, income),
        }
    )


CUSTOMER_RULES = (
    drop_closed_accounts,
    tidy_names,
    tidy_email_addresses,
    blank_implausible_values,
)

SALES_EXPECTATIONS = (
    Expectation("has_load_time", "_ingest_ts IS NOT NULL", "fail"),
    Expectation("has_order", "sales_order_number IS NOT NULL", "drop"),
    Expectation("nonzero_quantity", "order_quantity <> 0", "drop"),
    Expectation("covers_cost", "sales_amount >= total_product_cost", "warn"),
    Expectation("discount_in_range", "discount_pct BETWEEN 0 AND 100", "warn"),
)

# This salt is public and for sample data only. Keep production salts in a secret store.
DEMO_SALT = "demo:"
CUSTOMER_POLICIES = (
    ColumnPolicy("customer_key", "keep"),
    ColumnPolicy("geography_key", "keep"),
    ColumnPolicy("full_name", "mask_letters"),
    ColumnPolicy("email_address", "hash", publish_as="email_hash"),
    ColumnPolicy("phone", "mask_digits"),
    ColumnPolicy("birth_date", "year", publish_as="birth_year"),
    ColumnPolicy("is_closed", "keep"),
    ColumnPolicy("yearly_income", "drop"),
    ColumnPolicy("notes", "drop"),
)

FOREIGN_KEYS = (
    ForeignKey("fact_internet_sales", "product_key", "dim_product", "product_key"),
    ForeignKey("fact_internet_sales", "order_date_key", "dim_date", "date_key"),
    ForeignKey("fact_internet_sales", "customer_key", "dim_customer", "customer_key"),
    ForeignKey("fact_reseller_sales", "product_key", "dim_product", "product_key"),
    ForeignKey("fact_reseller_sales", "order_date_key", "dim_date", "date_key"),
    ForeignKey("dim_customer", "geography_key", "dim_geography", "geography_key"),
    ForeignKey(
        "dim_product",
        "product_subcategory_key",
        "dim_product_subcategory",
        "product_subcategory_key",
    ),
    ForeignKey(
        "dim_product_subcategory",
        "product_category_key",
        "dim_product_category",
        "product_category_key",
    ),
)

KEY_CANDIDATES = {
    "fact_internet_sales": ("product_key", "order_date_key", "customer_key", *LINE_KEY),
    "fact_reseller_sales": ("product_key", "order_date_key", "reseller_key", *LINE_KEY),
    "stock_counts": (
        "warehouse",
        "sku",
        "counted_on",
        "scanned_at",
        "pallet_serial",
        "shelf",
    ),
}
