"""Batch jobs that ingest files from the landing zone into bronze."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    from_json,
    lit,
    map_entries,
    nullif,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from cupel.frames import conform_to_schema, create_local_df, union_all
from cupel.functions import lineage
from cupel.functions.columns import column, utc_time
from cupel.operators.dedupe import deduplicate_records
from cupel.plans import bronze, outcomes
from cupel.plans.discovery import SOURCE_TABLES
from cupel.plans.loader import quarantine_table_name
from cupel.plans.silver import SilverSettings, load_silver
from cupel.retail import dataset, settings
from cupel.retail.landing_zone import LandingZone, early_and_late_filters
from cupel.retail.settings import field_names
from cupel.session import run_in_parallel
from cupel.sources import tables
from cupel.sources.json_files import BROKEN_RECORD
from cupel.sources.settings import (
    PARSE_ERROR_TYPES,
    FORMATS,
    PARSE_MODES,
    TableSettings,
)
from cupel.workspace import Workspace

_CUSTOMER_NUMERIC_SCHEMA = "customer_key bigint, yearly_income bigint"
_RAW_CUSTOMER_SCHEMA = """
    customer_key bigint, full_name string, yearly_income string,
    address struct<city: string, postal_code: string>, tags array<string>, loyalty_tier string
"""


def _rel_path() -> Column:
    return col(lineage.FILE_PATH).alias("rel_path")


def _rescued_items() -> Column:
    rescued_map = from_json(lineage.RESCUED_DATA, "map<string, string>")
    return explode(rescued_map).alias("field_name", "raw_value")


def _run_number() -> Column:
    """Return 1 for rows ingested at the start of 2024, and 2 for rows from the later load."""
    return when(
        col(lineage.INGEST_TIME) == utc_time(dataset.START_OF_2024), 1
    ).otherwise(2)


def _load_source(
    spark: SparkSession, data_dir: str, source: str, table_settings: TableSettings
) -> DataFrame:
    zone = (
        LandingZone(spark, data_dir)
        .loading_sources({source: table_settings}, method="batch")
        .land()
    )
    zone.ingest(load_time=dataset.END_OF_ARRIVALS)
    return zone.table(source.lower())


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest web sales into a deduplicated bronze table with lineage columns and a record hash."""
    return conform_to_schema(
        _load_source(spark, data_dir, "FactInternetSales", settings.WEB_SALES_SETTINGS),
        f"""{settings.WEB_SALES_SCHEMA}, _ingest_ts timestamp_ntz, _ingest_file_path string,
        _ingest_file_name string, _source_format string, _input_record_hash string,
        p_ingest_date date""",
    )


def ingest_all_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole landing folder with inferred schemas, and report on each table."""
    zone = LandingZone(spark, data_dir).land()
    return bronze.ingest(spark, replace(zone.job, mode="load", method="batch")).select(
        "table_name",
        "file_count",
        "format",
        "files_skipped",
        "rows_written",
        "status",
        "exception",
    )


def json_nested_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customer exports with their nested structure and return them flattened.

    The set of fields is inferred from the files. The returned fields keep their raw values.
    """
    table_settings = replace(
        settings.CUSTOMER_EXPORT_SETTINGS,
        column_types=_RAW_CUSTOMER_SCHEMA,
        quarantine=["broken"],
    )
    customers_df = conform_to_schema(
        _load_source(spark, data_dir, "DimCustomer", table_settings),
        f"_ingest_file_path string, {_RAW_CUSTOMER_SCHEMA}",
    )
    return customers_df.select(
        _rel_path(),
        "customer_key",
        "full_name",
        "yearly_income",
        "address.*",
        array_join("tags", "|").alias("tags"),
        "loyalty_tier",
    )


def csv_override_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the semicolon-delimited, multiline product CSVs as strings, without partitioning."""
    table_settings = replace(settings.PRODUCT_SETTINGS, formats=["csv"], dedupe=False)
    bronze_df = _load_source(spark, data_dir, "DimProduct", table_settings).select(
        "*", _rel_path()
    )
    column_names = ["rel_path", *field_names(settings.PRODUCT_SCHEMA)]
    return conform_to_schema(
        bronze_df, ", ".join(f"{name} string" for name in column_names)
    )


def pinned_schema_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reseller sales with a fixed schema, nulling bad values instead of changing types."""
    bronze_df = _load_source(
        spark, data_dir, "FactResellerSales", settings.FIXED_SCHEMA_RESELLER_SETTINGS
    )
    return bronze_df.select(_rel_path(), *field_names(settings.RESELLER_SALES_SCHEMA))


def rescue_csv_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reseller sales values rescued because they do not match the fixed schema."""
    bronze_df = _load_source(
        spark, data_dir, "FactResellerSales", settings.FIXED_SCHEMA_RESELLER_SETTINGS
    )
    return bronze_df.select(_rel_path(), "sales_order_number", _rescued_items())


def rescue_json_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every type mismatch, unknown field and corrupt record in the customer exports."""
    table_settings = replace(
        settings.CUSTOMER_EXPORT_SETTINGS, schema=settings.CUSTOMER_SCHEMA
    )
    bronze_df = _load_source(spark, data_dir, "DimCustomer", table_settings)
    field_name = nullif("field_name", lit(BROKEN_RECORD))
    error_type = (
        when(field_name.isNull(), "broken")
        .when(field_name.isin(field_names(settings.CUSTOMER_SCHEMA)), "mismatch")
        .otherwise("extra")
    )
    return bronze_df.select(_rel_path(), "customer_key", _rescued_items()).select(
        "rel_path",
        "customer_key",
        error_type.alias("kind"),
        field_name.alias("field_name"),
        "raw_value",
    )


def mixed_format_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dealer returns from CSV and JSON, deduplicating records across both formats."""
    zone = LandingZone(spark, data_dir).loading(
        {"dealer_returns": settings.DEALER_RETURNS_SETTINGS}
    )
    zone.land().ingest(method="batch")
    return zone.table("dealer_returns").select(
        *field_names(settings.RETURNS_SCHEMA),
        col(lineage.INGEST_COPIES).alias("copies"),
        lineage.FILE_PATH,
        lineage.SOURCE_FORMAT,
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined reseller sales and customer records with their rejection reasons."""
    sources = {
        "FactResellerSales": replace(
            settings.FIXED_SCHEMA_RESELLER_SETTINGS, quarantine=PARSE_ERROR_TYPES
        ),
        "DimCustomer": replace(
            settings.CUSTOMER_EXPORT_SETTINGS,
            column_types=_CUSTOMER_NUMERIC_SCHEMA,
            quarantine=PARSE_ERROR_TYPES,
        ),
    }
    zone = LandingZone(spark, data_dir).loading_sources(sources)
    zone.land().ingest(method="batch")
    raw_line = when(col("is_line"), col("raw_record")).alias("raw_line")
    quarantined_df = union_all(
        zone.table(quarantine_table_name(name)) for name in zone.job.tables
    )
    return quarantined_df.select("table_name", _rel_path(), "reason", raw_line)


def parse_mode_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest reseller sales and customers in each parse mode (keep, drop or fail on malformed
    records), and report the row count and the total sales amount or income."""
    sources = {
        "FactResellerSales": settings.FIXED_SCHEMA_RESELLER_SETTINGS,
        "DimCustomer": replace(
            settings.CUSTOMER_EXPORT_SETTINGS, column_types=_CUSTOMER_NUMERIC_SCHEMA
        ),
    }
    amount_columns = {
        "factresellersales": "sales_amount",
        "dimcustomer": "yearly_income",
    }
    job = (
        LandingZone(spark, data_dir).loading_sources(sources, method="batch").land().job
    )

    def ingest_with_mode(mode: str) -> DataFrame:
        schema, totals = Workspace(spark).bronze, []
        overrides = {
            name: replace(
                table_settings,
                read_options={**table_settings.read_options, "mode": mode},
            )
            for name, table_settings in job.overrides.items()
        }
        report = bronze.ingest(
            spark, replace(job, bronze_schema=schema, overrides=overrides)
        )
        for row in report.collect():
            bronze_df = tables.read_if_exists(
                spark, row.table_full_name
            ) or spark.range(0)
            amount_col = amount_columns[row.table_name]
            totals.append(
                conform_to_schema(bronze_df, f"{amount_col} decimal(28,4)").agg(
                    lit(mode).alias("mode"),
                    lit(row.table_name).alias("table_name"),
                    lit(row.status).alias("status"),
                    count("*").alias("rows_written"),
                    F.sum(amount_col).cast("double").alias("total"),
                )
            )
        return union_all(totals)

    return union_all(run_in_parallel(spark, ingest_with_mode, PARSE_MODES))


def silver_rescue_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reseller sales into silver, recovering rescued fractional and out-of-range quantities.

    No source file is reread. Remaining rescued values are listed as name=text, in field order.
    """
    sources = {"FactResellerSales": settings.FIXED_SCHEMA_RESELLER_SETTINGS}
    zone = LandingZone(spark, data_dir).loading_sources(sources, method="batch").land()
    zone.ingest()
    workspace, (name,) = zone.workspace, zone.job.tables
    silver_settings = SilverSettings(
        keys=(), wider_types="order_quantity decimal(19,4)", keep_rescued=True
    )
    outcomes.raise_on_error(
        load_silver(spark, workspace.bronze, workspace.silver, {name: silver_settings})
    )

    fields = field_names(settings.RESELLER_SALES_SCHEMA)

    def to_sortable_entry(entry: Column) -> Column:
        extra_position = substr(entry["key"], lit(3)).try_cast("int")
        position = coalesce(
            extra_position, array_position(lit(fields), entry["key"]) - 1
        )
        return struct(
            position, concat_ws("=", entry["key"], entry["value"]).alias("text")
        )

    entries = map_entries(from_json(lineage.RESCUED_DATA, "map<string, string>"))
    rescued_text = array_join(
        sort_array(transform(entries, to_sortable_entry))["text"], "|"
    )
    silver_df = workspace.read(f"{workspace.silver}.{name}")
    return silver_df.select(*fields, rescued_text.alias("still_rescued")).distinct()


def collision_safe_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest in two runs, archiving the first run's files in between, and report each source's
    table and rows per run. Sources whose normalized names collide keep their original tables.
    """
    early_zone, late_zone = (
        LandingZone(spark, data_dir).land(file_filter)
        for file_filter in early_and_late_filters()
    )
    load_all_options = {"formats": FORMATS, "dedupe": False}
    job = replace(
        early_zone.job,
        mode="load",
        method="batch",
        overrides={
            name: replace(table_settings, **load_all_options)
            for name, table_settings in settings.OVERRIDES.items()
        },
        defaults=TableSettings(**load_all_options),
        require_files=False,
        separate_collisions=True,
        arrivals=early_zone.archive,
    )
    statuses = {}
    for zone, load_time in (
        (early_zone, dataset.START_OF_2024),
        (late_zone, dataset.END_OF_ARRIVALS),
    ):
        report = bronze.ingest(
            spark, replace(job, root=zone.job.root, load_time=load_time)
        )
        statuses |= {row.table_name: row.status for row in report.collect()}

    loaded_tables = [name for name, status in statuses.items() if status == outcomes.OK]
    count_exprs = [
        count_if(_run_number() == run).alias(f"run{run}_rows") for run in (1, 2)
    ]
    count_dfs = [
        early_zone.table(name).agg(lit(name).alias("table_name"), *count_exprs)
        for name in loaded_tables
    ]
    empty_df = create_local_df(
        spark, [], "table_name string, run1_rows bigint, run2_rows bigint"
    )
    status = when(col("run1_rows").isNull(), outcomes.ERROR).otherwise(outcomes.OK)
    return (
        early_zone.table(SOURCE_TABLES)
        .join(union_all([empty_df, *count_dfs]), "table_name", "left")
        .select(
            "source", "table_name", status.alias("status"), "run1_rows", "run2_rows"
        )
        .fillna(0)
    )


def schema_evolution_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load web sales in two batches, and report when each column was added and its completeness."""
    string_settings = TableSettings(formats=["csv"], infer_types=False, dedupe=False)
    zone = LandingZone(spark, data_dir).loading_sources(
        {"FactInternetSales": string_settings}
    )
    load_times = dataset.START_OF_2024, dataset.END_OF_ARRIVALS
    row_counts, added_in = {}, {}
    for load_no, (file_filter, load_time) in enumerate(
        zip(early_and_late_filters(), load_times, strict=True), 1
    ):
        report = zone.land(file_filter).ingest(load_time=load_time)
        row_counts[load_no] = report.first().rows_written
        for name in lineage.payload_columns(zone.table("factinternetsales")):
            added_in.setdefault(name, load_no)

    load_columns = [
        {
            "load_no": load_no,
            "column_name": name,
            "added_in": first_load_no,
            "row_count": row_count,
        }
        for load_no, row_count in row_counts.items()
        for name, first_load_no in added_in.items()
    ]
    values_by_column = create_map(
        *[expr for name in added_in for expr in (lit(name), column(name))]
    )
    counts_df = (
        zone.table("factinternetsales")
        .select(
            _run_number().alias("load_no"),
            explode(values_by_column).alias("column_name", "text"),
        )
        .groupBy("load_no", "column_name")
        .agg(
            count("text").alias("filled"),
            count_distinct("text").alias("distinct_values"),
        )
    )
    schema = "load_no int, column_name string, added_in int, row_count bigint"
    load_columns_df = create_local_df(spark, load_columns, schema)
    return load_columns_df.join(counts_df, ["load_no", "column_name"], "left").fillna(0)


def reprocess_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload web sales in overwrite mode, and show that two other tables are unchanged."""
    table_names = ("factinternetsales", "factresellersales", "dimproduct")
    overrides = {
        name: replace(
            settings.OVERRIDES.get(name, TableSettings()), formats=["csv"], dedupe=False
        )
        for name in table_names
    }
    zone = LandingZone(spark, data_dir).loading(overrides, method="batch")
    early_filter, late_filter = early_and_late_filters()
    zone.land(early_filter).ingest(load_time=dataset.START_OF_2024)
    zone.land(late_filter).ingest(
        tables=["factinternetsales"], overwrite=True, load_time=dataset.END_OF_ARRIVALS
    )
    lineage_df = union_all(
        zone.table(name).select(
            lit(name).alias("table_name"), _rel_path(), _run_number().alias("run_no")
        )
        for name in table_names
    )
    return lineage_df.groupBy(lineage_df.columns).agg(count("*").alias("row_count"))


def record_hash_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate web sales by record hash within each load, and count each record's copies."""
    sales_df = dataset.read(spark, data_dir, "fact_internet_sales")
    hashed_df = sales_df.select(
        lineage.INGEST_TIME,
        lineage.record_hash(sales_df).alias(lineage.RECORD_HASH),
        lineage.FILE_PATH,
    )
    return deduplicate_records(hashed_df, within=[lineage.INGEST_TIME]).select(
        lineage.INGEST_TIME,
        lineage.RECORD_HASH,
        col(lineage.INGEST_COPIES).alias("copies"),
        lineage.FILE_PATH,
    )


def partition_override_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tables partitioned by ingest date, warehouse or nothing; count rows per partition."""
    settings_by_table = {
        "fact_internet_sales": TableSettings(),
        "stock_counts": TableSettings(partition_by=["warehouse"]),
        "dim_customer": TableSettings(partition_by=[]),
    }
    schema = Workspace(spark).bronze

    def write_and_count(name: str) -> DataFrame:
        table = f"{schema}.{name}"
        partition_by = settings_by_table[name].partition_by
        df = dataset.read(spark, data_dir, name)
        df = df.withColumn(lineage.INGEST_DATE, lineage.ingest_date())
        tables.append(
            tables.rebalance_for_write(df, partition_by),
            table,
            tables.TableSpec(partition_by),
        )
        partition_col = next(
            iter(tables.get_table_spec(spark, table).partition_by), None
        )
        return (
            spark.table(table)
            .groupBy(*partition_by)
            .count()
            .select(
                lit(name).alias("table_name"),
                lit(partition_col).cast("string").alias("partition_column"),
                (col(partition_col) if partition_col else lit(None))
                .cast("string")
                .alias("partition_value"),
                col("count").alias("row_count"),
            )
        )

    return union_all(run_in_parallel(spark, write_and_count, settings_by_table))
