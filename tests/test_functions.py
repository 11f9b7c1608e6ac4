"""Tests for column expressions: naming, casting, type inference, record hashing and masking."""

import hashlib
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, col
from pyspark.sql.types import DataType

from cupel.frames import conform_to_schema
from cupel.functions import names
from cupel.functions.columns import null_safe_isin, sql_string_literal, utc_time
from cupel.functions.lineage import payload_columns, record_hash
from cupel.functions.text_types import FILE_TYPES, LOSSLESS_TYPES, fit
from cupel.operators.privacy import (
    ColumnPolicy,
    mask_digits,
    mask_letters,
    apply_column_policies,
)
from tests.support import make_df, collect_tuples


def apply_to_texts(spark, column_fn, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_table_name_normalization(spark):
    expected = {
        "Dealer__Returns!": "dealer_returns",
        "Store Visits (2.0)": "store_visits_2_0",
        "Zählung Süd": "zählung_süd",
        "---": "",
        "already_clean": "already_clean",
    }
    assert apply_to_texts(spark, names.table_name, expected) == expected


def test_extracts_extension_and_source_name_from_path(spark):
    def parse_path(path):
        source_names = [names.source_name(path, mode) for mode in names.NAMING_MODES]
        return array(names.extension(path), *source_names)

    expected = {
        "a.b/c.v2.CSV": ["csv", "a.b", "c.v2"],
        "a.b/plain": ["", "a.b", "plain"],
        "top.csv.bak": ["bak", "top.csv", "top.csv"],
    }
    assert apply_to_texts(spark, parse_path, expected) == expected


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfitting"),
    [
        (
            "int",
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", " 1", "1\n", "1.0", "١"],
        ),
        (
            "decimal(19,4)",
            {
                "1.00005": Decimal("1.0001"),
                "-1.00005": Decimal("-1.0001"),
                "3": Decimal(3),
            },
            ["12,50", "1e2", ".5", "5.", "1" + "0" * 15],
        ),
        ("double", {"1e3": 1000.0, "-.5": -0.5}, ["NaN", "Infinity", "1d", "0x1"]),
        ("boolean", {"TRUE": True, "False": False}, ["yes", "1", "t"]),
        ("date", {"2024-02-29": date(2024, 2, 29)}, ["2023-02-29", "2024-2-1", "2024"]),
        (
            "timestamp_ntz",
            {"2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30)},
            ["2024-01-01 24:00:00", "2024-01-01 10:00:60", "10:00:00"],
        ),
    ],
)
def test_fit_casts_valid_strings_and_nulls_invalid_ones(
    spark, data_type, fitting, unfitting
):
    expected = fitting | dict.fromkeys([*unfitting, "", None])
    target_type = DataType.fromDDL(data_type)
    assert (
        apply_to_texts(spark, lambda text: fit(text, target_type), expected) == expected
    )


@pytest.mark.parametrize(
    ("texts", "in_files", "lossless"),
    [
        (["1", "-2", "", None], "bigint", "int"),
        (["1", "2147483648"], "bigint", "bigint"),
        (["1", "007"], "bigint", "string"),
        (["0", "0.05"], "double", "double"),
        (["0.5", "1234567890123456"], "double", "string"),
        (["0.123456789012345"], "double", "string"),
        (["9223372036854775808"], "double", "string"),
        (["1e3"], "double", "string"),
        (["True", "false"], "boolean", "boolean"),
        (["true", "1"], "string", "string"),
        (["2024-01-01", "2024-01-01 10:00:00"], "timestamp", "timestamp"),
        (["2024-01-01", "2024-02-30"], "string", "string"),
        (["."], "string", "string"),
        ([None, ""], "string", "string"),
    ],
)
def test_type_inference(spark, texts, in_files, lossless):
    df = make_df(spark, "`a.b` string", [(text,) for text in texts])
    type_hierarchies = FILE_TYPES, LOSSLESS_TYPES
    masks = df.agg(
        *[hierarchy.agreement("a.b") for hierarchy in type_hierarchies]
    ).first()
    inferred_types = [
        hierarchy.choose([mask])
        for hierarchy, mask in zip(type_hierarchies, masks, strict=True)
    ]
    assert inferred_types == [in_files, lossless]


def collect_hashes(df):
    return [row[0] for row in df.select(record_hash(df)).collect()]


def test_hash_ignores_column_order_case_nulls_and_lineage(spark):
    base_df = make_df(spark, "a int, b string", [(1, "é")])
    evolved_df = make_df(
        spark, "B string, c int, a int, _ingest_file_path string", [("é", None, 1, "f")]
    )
    assert (
        collect_hashes(base_df)
        == collect_hashes(evolved_df)
        == [hashlib.sha1('{"a":1,"b":"é"}'.encode()).hexdigest()]
    )


def test_hash_distinguishes_microseconds_and_ignores_map_order(spark):
    timestamps = [(datetime(2024, 1, 1, microsecond=n),) for n in (1, 2)]
    assert len(set(collect_hashes(make_df(spark, "at timestamp_ntz", timestamps)))) == 2
    maps_df = make_df(
        spark, "m map<string, int>", [({"a": 1, "b": 2},), ({"b": 2, "a": 1},)]
    )
    assert len(set(collect_hashes(maps_df))) == 1


def test_payload_includes_underscore_prefixed_source_columns(spark):
    df = make_df(
        spark, "_id int, a int, _ingest_ts int, _bronze_x int, p_ingest_date int"
    )
    assert payload_columns(df) == ["_id", "a"]


def test_load_time_is_utc_in_any_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    noon = datetime(2024, 3, 10, 12, tzinfo=UTC)
    timestamps = noon.replace(tzinfo=None), noon.astimezone(
        timezone(timedelta(hours=5))
    )
    assert collect_tuples(spark.range(1).select(*map(utc_time, timestamps))) == [
        (timestamps[0], timestamps[0])
    ]


def test_sql_string_literal_round_trips(spark):
    text = "it's \\ ${spark.master} \n"
    assert spark.sql(f"SELECT {sql_string_literal(text)}").first()[0] == text


def test_null_safe_isin_handles_nulls_and_empty_list(spark):
    texts = ["a", "b", None]
    expected = {"a": True, "b": False, None: True}
    assert (
        apply_to_texts(spark, lambda t: null_safe_isin(t, ["a", None]), texts)
        == expected
    )
    assert apply_to_texts(
        spark, lambda t: null_safe_isin(t, []), texts
    ) == dict.fromkeys(texts, False)


def test_conform_matches_nested_fields_by_name(spark):
    df = make_df(
        spark, "s struct<b: int, z: int>, flat string", [({"b": 1, "z": 2}, "x")]
    )
    target_schema = "gone int, s struct<a: string, b: string>, flat array<string>"
    assert collect_tuples(conform_to_schema(df, target_schema)) == [
        (None, (None, "1"), None)
    ]


def test_masking(spark):
    # The names and phone numbers are synthetic.
    expected_names = {"Çağ O'Дра 3rd": "xxx x'xxx 3xx", None: None}
    expected_phones = {"(555) 01-23-4 x5": "(***) **-23-4 x5", "123": "123", None: None}
    assert apply_to_texts(spark, mask_letters, expected_names) == expected_names
    assert apply_to_texts(spark, mask_digits, expected_phones) == expected_phones


def test_columns_without_a_policy_are_dropped(spark):
    # The email addresses are synthetic.
    emails = [(" A@example.test", 1), ("a@example.test ", 2), ("  ", 3)]
    df = make_df(spark, "email string, added_later int", emails)
    policies = [ColumnPolicy("email", "hash")]
    digest = hashlib.sha256(b"salt:a@example.test").hexdigest()
    assert collect_tuples(apply_column_policies(df, policies, "salt:")) == [
        (None,),
        (digest,),
        (digest,),
    ]
    with pytest.raises(ValueError, match="salt"):
        apply_column_policies(df, policies)
