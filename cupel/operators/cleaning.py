"""Generic bronze-to-silver cleaning transformations."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    from_json,
    inline,
    lit,
    map_filter,
    nullif,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructType

from cupel.frames import drop_null_rows
from cupel.functions.columns import all_of, any_of, column
from cupel.functions.lineage import RESCUED_DATA, payload_columns
from cupel.functions.text_types import LOSSLESS_TYPES, TYPES_BY_NAME, fit
from cupel.operators.dedupe import (
    distinct_rows,
    get_latest_per_key,
    get_version_order_columns,
)

RECOVERED = "_cupel_recovered"

_COPIES = "_cupel_copies"
_VERSIONS = "_cupel_versions"
_BLANK = "_cupel_blank"
_DUPLICATE_AMOUNT = "_cupel_amount_of_copies"
_VERSIONS_AMOUNT = "_cupel_amount_of_versions"


def find_key_candidates(names: Iterable[str]) -> list[str]:
    """Return the column names that end in 'key' or 'id' (case-insensitive)."""
    return [name for name in names if name.lower().endswith(("key", "id"))]


def detect_key(df: DataFrame) -> list[str]:
    """Return a list containing the first payload column with a key-like name, or an empty list."""
    return find_key_candidates(payload_columns(df))[:1]


def clean_records(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str] | None = None,
    observation: Observation | None = None,
) -> DataFrame:
    """Return the payload without all-null rows, duplicates, null keys or superseded versions.

    Keeps the entire row that ranks highest by ``order_cols`` for each key, in one shuffle. When keys
    are given, ``observation`` records ``distinct_rows``, the number of distinct payloads that are
    not all null, at the cost of a second shuffle.
    """
    payload_cols = payload_columns(df)
    if not keys:
        return distinct_rows(drop_null_rows(df, payload_cols, how="all"), payload_cols)
    order_cols = get_version_order_columns(df) if order_cols is None else order_cols
    if observation is None:
        latest = get_latest_per_key(
            drop_null_rows(_select_payload_and_order(df, order_cols), keys),
            keys,
            order_cols,
        )
    else:
        versions = _deduplicate_payloads(
            drop_null_rows(df, payload_cols, how="all"), order_cols
        )
        with_counts = get_latest_per_key(
            versions, keys, order_cols, totals=[_VERSIONS, _COPIES]
        )
        observed = with_counts.observe(
            observation, F.sum(_VERSIONS).alias("distinct_rows")
        )
        latest = drop_null_rows(observed, keys)
    return latest.select(*map(column, payload_cols))


def _select_payload_and_order(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Select only the payload and ordering columns to avoid shuffling other lineage columns."""
    return df.select(*map(column, dict.fromkeys([*payload_columns(df), *order_cols])))


def _deduplicate_payloads(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return one row per payload, with its latest ordering values and a version count of 1."""
    payload_cols = payload_columns(df)
    lineage_cols = [name for name in order_cols if name not in payload_cols]
    if len(lineage_cols) == 1:
        # max() on a plain timestamp uses a hash aggregate, whereas a struct requires a sort.
        latest_exprs = [F.max(column(name)).alias(name) for name in lineage_cols]
    else:
        latest_exprs = [
            F.max(struct(*map(column, lineage_cols)))[name].alias(name)
            for name in lineage_cols
        ]
    with_counts = distinct_rows(
        df, payload_cols, *latest_exprs, count("*").alias(_COPIES)
    )
    return with_counts.withColumn(_VERSIONS, lit(1))


def reconcile_row_counts(
    df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Return ``row_count`` and the sum of ``amount_col`` for each cleaning outcome (``fate``).

    In order of precedence, the outcomes are 'blank', 'copy', 'null_key', 'superseded' and 'kept'.
    They are derived from per-payload and per-key totals, which avoids a ``row_number`` window.
    """
    order_cols = get_version_order_columns(df)
    amount = coalesce(column(amount_col), lit(0))
    copy_count = col(_COPIES)
    version_count = col(_VERSIONS)
    with_amounts = _deduplicate_payloads(df, order_cols).withColumns(
        {
            _BLANK: all_of(column(name).isNull() for name in payload_columns(df)),
            _DUPLICATE_AMOUNT: amount * copy_count.cast("decimal(13, 0)"),
            _VERSIONS_AMOUNT: amount,
        }
    )
    sum_cols = [_COPIES, _VERSIONS, _DUPLICATE_AMOUNT, _VERSIONS_AMOUNT]
    per_key = get_latest_per_key(with_amounts, [*keys, _BLANK], order_cols, sum_cols)
    total_amount = col(_DUPLICATE_AMOUNT)
    versions_amount = col(_VERSIONS_AMOUNT)

    def build_outcome(outcome: str, row_count: Column, total: Column) -> Column:
        return struct(
            lit(outcome).alias("fate"), row_count.alias("rows"), total.alias("total")
        )

    duplicates = build_outcome(
        "copy", copy_count - version_count, total_amount - versions_amount
    )
    outcomes = (
        when(col(_BLANK), array(build_outcome("blank", copy_count, total_amount)))
        .when(
            any_of(column(key).isNull() for key in keys),
            array(
                duplicates, build_outcome("null_key", version_count, versions_amount)
            ),
        )
        .otherwise(
            array(
                duplicates,
                build_outcome(
                    "superseded", version_count - 1, versions_amount - amount
                ),
                build_outcome("kept", lit(1), amount),
            )
        )
    )
    return (
        per_key.select(inline(outcomes))
        .groupBy("fate")
        .agg(F.sum("rows").alias("row_count"), F.sum("total").alias(amount_col))
        .filter(col("row_count") > 0)
    )


def recover_rescued(bronze: DataFrame, widened_schema: StructType) -> DataFrame:
    """Widen column types and restore the rescued values that fit the new types.

    Adds a flag indicating whether any value in the row was recovered.
    """
    if RESCUED_DATA not in bronze.columns:
        bronze = bronze.withColumn(RESCUED_DATA, lit(None).cast("string"))
    rescued = from_json(RESCUED_DATA, "map<string, string>")
    original_names = {name.lower(): name for name in bronze.columns}
    widened_cols, recovered_names = {}, []
    for field in widened_schema:
        name, current_value = field.name.lower(), column(field.name)
        recovered = when(current_value.isNull(), fit(rescued[name], field.dataType))
        widened_cols[original_names[name]] = coalesce(
            current_value.cast(field.dataType), recovered
        )
        recovered_names.append(when(recovered.isNotNull(), name))
    unrecovered = map_filter(rescued, lambda name, _: ~array_contains(RECOVERED, name))
    return (
        bronze.withColumn(RECOVERED, array_compact(array(*recovered_names)))
        .withColumns(widened_cols)
        .withColumn(RESCUED_DATA, nullif(to_json(unrecovered), lit("{}")))
        .withColumn(RECOVERED, size(RECOVERED) > 0)
    )


def infer_narrowest_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest lossless type for each string column in the payload."""
    string_cols = [
        n for n in payload_columns(df) if isinstance(df.schema[n].dataType, StringType)
    ]
    if not string_cols:
        return {}
    masks = df.agg(*map(LOSSLESS_TYPES.agreement, string_cols)).collect()[0]
    return {
        name: LOSSLESS_TYPES.choose([mask])
        for name, mask in zip(string_cols, masks, strict=True)
    }


def cast_to_narrowest(df: DataFrame) -> DataFrame:
    """Cast string columns to their narrowest lossless type. Empty strings become null."""
    return df.withColumns(
        {
            name: nullif(column(name), lit("")).cast(TYPES_BY_NAME[type_name])
            for name, type_name in infer_narrowest_types(df).items()
        }
    )
