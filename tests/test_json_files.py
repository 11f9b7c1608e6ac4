"""Reading JSON. All file contents are made up for the tests, some deliberately corrupted."""

import json
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, to_json

from cupel.sources import records
from cupel.sources.json_files import BROKEN_RECORD, JsonReader
from cupel.sources.landing import FileSet
from cupel.sources.settings import TableSettings
from tests.support import collect_tuples, write_files

_TEXTS = st.text('aB É",:{}[]\\1.null', max_size=8)


def _objects(values):
    pairs = st.lists(
        st.tuples(_TEXTS, values), max_size=4, unique_by=lambda pair: pair[0].lower()
    )
    return pairs.map(dict)


_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-99, 99)
    | st.sampled_from([1.5, -0.25])
    | _TEXTS,
    lambda children: st.lists(children, max_size=3) | _objects(children),
    max_leaves=6,
)


def normalised(value):
    if isinstance(value, dict):
        return {
            name.lower(): normalised(item)
            for name, item in value.items()
            if item is not None
        }
    return list(map(normalised, value)) if isinstance(value, list) else value


def collect_rescued_data(df):
    return [json.loads(text) for (text,) in collect_tuples(df, "_rescued_data") if text]


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    objects=st.lists(_objects(_VALUES), min_size=60, max_size=80), escaped=st.booleans()
)
def test_canonical_json_matches_standard_library(
    spark, tmp_path_factory, objects, escaped
):
    content = "\n".join(json.dumps(value, ensure_ascii=escaped) for value in objects)
    files = FileSet.under(
        spark, write_files(tmp_path_factory.mktemp("json"), {"a.json": content})
    )
    with JsonReader(files, TableSettings(read_options={"multiLine": False})) as reader:
        typed_df = reader.typed(
            TableSettings(schema="a string, b array<string>").declared()
        )
        canonical_rows = typed_df.select(col(records.ORIGINAL_VALUES)[0]).collect()
    assert [json.loads(text) for (text,) in canonical_rows] == list(
        map(normalised, objects)
    )


@pytest.mark.parametrize("declared", ["schema", "column_types"])
def test_fast_path_matches_exact_parsing(spark, tmp_path, monkeypatch, declared):
    values = """
        1 -0 1.5 1.50 1.0 1e3 0.0000001 123456789.25 99999999999999999999 true null "7" "a" ""
        "a\\"b" "\\u00e9" "x:null" [] [1,null,"a"] [1.50] [[1]] {} {"x":1} {"X":1}
        {"x":null} {"x":"a"} {"y":1,"x":2}
    """.split()
    lines = [
        f'{{"{name}": {value}, "z": null}}' for name in "nstaNomvq" for value in values
    ]
    files = FileSet.under(spark, write_files(tmp_path, {"a.json": "\n".join(lines)}))
    nested_ddl = "a array<int>, o struct<x: int>, m map<string, string>, v variant"
    table_settings = TableSettings(
        **{declared: f"n int, s string, t double, {nested_ddl}"}
    )

    def read_rows():
        with JsonReader(files, table_settings) as reader:
            return (
                reader.typed(table_settings.declared())
                .withColumn("v", to_json("v"))
                .collect()
            )

    fast_path_rows = read_rows()
    with JsonReader(files, table_settings) as reader:
        assert (
            reader._with_texts(table_settings.declared()).filter("is_plain").count()
            > len(lines) / 5
        )
    monkeypatch.setattr(JsonReader, "_is_plain", lambda *_: lit(False))
    assert fast_path_rows == read_rows()


def test_trailing_content_marks_record_as_corrupt(landing):
    corrupt_line = '{"customer_key":2},"full_name":"LOST"'
    corrupt_array = '[{"customer_key":4}],"more":[{"customer_key":5}]'
    files = {
        "lines.json": f'{{"customer_key":1}}\n{corrupt_line}\n{{"a":1}},{{"a":2}}',
        "array.json": corrupt_array,
    }
    df = landing.load(files)
    assert collect_tuples(df, "customer_key") == [(None,), (None,), (None,), (1,)]
    assert collect_rescued_data(df) == [
        {BROKEN_RECORD: text}
        for text in (corrupt_array, '{"a":1},{"a":2}', corrupt_line)
    ]


def test_preserves_nested_scalars_and_unicode_noncharacters(landing):
    lines = '{"tags":["a",1.50],"at":{"code":12345}}\n{"at":{"code":1.5},"name":"\ufdd01.0"}'
    df = landing.load({"a.json": lines}, column_types="at struct<code: string>")
    assert collect_tuples(df, "at.code", "tags", "name", "_rescued_data") == [
        ("1.5", None, "\ufdd01.0", None),
        ("12345", ["a", "1.50"], None, None),
    ]


def test_infers_array_type_when_most_values_are_scalars(landing):
    df = landing.load(
        {"a.json": '{"tags":["a"]}\n' + '{"tags":"none"}\n' * 500}, dedupe=False
    )
    assert collect_tuples(df.groupBy("tags", "_rescued_data").count()) == [
        (None, '{"tags":"none"}', 500),
        (["a"], None, 1),
    ]


def test_comments_and_single_quotes_require_read_options(landing):
    files = {
        "lines.json": "// exported\n{'a': 'it\\u0027s // text'} // note\n/* gap */\n{'a': 'b'} c",
        "array.json": "[ /* first */ {'a': \"d\"},\n {\"a\": 'e'}] // end",
    }
    df = landing.load(
        files, read_options={"allowComments": True, "allowSingleQuotes": True}
    )
    assert collect_tuples(df, "a") == [(None,), ("d",), ("e",), ("it's // text",)]
    assert collect_rescued_data(df) == [{BROKEN_RECORD: "{'a': 'b'} c"}]
    comments_only_overrides = {"t": TableSettings(read_options={"allowComments": True})}
    landing.ingest(overrides=comments_only_overrides, overwrite=True)
    assert (
        len(collect_rescued_data(landing.table("t"))) == landing.table("t").count() == 2
    )


def test_json_lines_arrays_and_single_objects_load_together(landing, monkeypatch):
    monkeypatch.setattr("cupel.sources.landing.BROADCAST_FILES", 1)
    files = {
        "lines.json": '{"a":1,"b":2}\n{"a":3,"b":4}',
        "array.json": '\ufeff[{"a": 5},\n {"B": 6}]',
        "object.json": '{\n "a": 7\n}\n',
        "empty.json": "[]",
    }
    df = landing.load(files)
    assert collect_tuples(df, "a", "b") == [
        (None, 6),
        (1, 2),
        (3, 4),
        (5, None),
        (7, None),
    ]


def test_large_json_lines_file_is_split_across_partitions(landing, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = "".join(f'{{"n": {n}}}\n' for n in range(500))
    df = landing.load({"bulk.json": lines, "small.json": '[{"n": -1}]'})
    assert collect_tuples(df, "n") == [(n,) for n in range(-1, 500)]


def test_corrupt_lines_are_rescued_once_without_losing_valid_lines(landing):
    df = landing.load({"a.json": '{"a":1}\n{"a":\r\n{"a":\n{"a":2} x\n{"a":3}\n'})
    assert collect_tuples(df, "a") == [(None,), (None,), (1,), (3,)]
    assert collect_rescued_data(df) == [
        {BROKEN_RECORD: '{"a":'},
        {BROKEN_RECORD: '{"a":2} x'},
    ]


def test_loads_table_with_only_corrupt_records(landing):
    assert collect_rescued_data(landing.load({"a.json": "not json\n"})) == [
        {BROKEN_RECORD: "not json\n"}
    ]


def test_multiline_disabled_reads_json_lines_despite_corrupt_first_line(landing):
    df = landing.load({"a.json": '{"a":\n{"a":2}\n'}, read_options={"multiLine": False})
    assert collect_tuples(df, "a") == [(None,), (2,)]


def test_deduplicates_semantically_equal_records(landing):
    lines = [
        '{"a":18.4,"b":{"c":"é","d":1}}',
        '{ "B": {"D": 1, "c": "\\u00e9", "e": null}, "f": null, "a": 18.40 }',
        '{"a":"18.4","b":{"c":"é","d":1}}',
    ]
    assert collect_tuples(
        landing.load({"a.json": "\n".join(lines)}), "_ingest_copies"
    ) == [(1,), (2,)]


def test_preserves_number_formatting_in_string_column(landing):
    files = {
        "lines.json": '{"v":"word"}\n{"V":1.50}\n{"v":-0.0}\n{"v":123456789012345678901234567890}',
        "array.json": '[{"w": "1.0", "v": 1E3}]',
    }
    expected = ["-0.0", "1.50", "123456789012345678901234567890", "1E3", "word"]
    assert collect_tuples(landing.load(files), "v") == [(text,) for text in expected]


def test_schema_inference_prefers_nested_types_over_scalars(landing):
    df = landing.load(
        {"a.json": '{"at":{"x":1},"tags":[1]}\n{"at":"unknown","tags":2}\n'}
    )
    assert df.dtypes[:2] == [("at", "struct<x:bigint>"), ("tags", "array<bigint>")]
    assert collect_rescued_data(df) == [{"at": "unknown", "tags": "2"}]


def test_new_nested_fields_evolve_schema_without_rewriting_files(landing):
    files_before = set(
        landing.load({"a.json": '{"at":{"x":1},"items":[{"n":1}]}'}).inputFiles()
    )
    df = landing.load(
        {"b.json": '{"at":{"a":"new","x":"word"},"items":[{"m":true,"n":2}]}'}
    )
    assert files_before < set(df.inputFiles())
    assert collect_tuples(df, "at.x", "at.a", "items.n", "items.m") == [
        (None, "new", [2], [True]),
        (1, None, [1], [None]),
    ]
    assert collect_rescued_data(df) == [{"at": '{"a":"new","x":"word"}'}]


def test_explicit_schema_enforces_types_and_preserves_field_order(landing):
    line = '{"n":"7","price":0.10,"at":{"x":1,"y":2},"more":{"z":1.50,"a":null},"gone":null}'
    df = landing.load(
        {"a.json": line}, schema="n int, price decimal(9,2), at struct<x: int>"
    )
    assert collect_tuples(df, "n", "price", "at.x") == [(None, Decimal("0.10"), 1)]
    assert collect_rescued_data(df) == [
        {"n": "7", "at": '{"x":1,"y":2}', "more": '{"z":1.50,"a":null}'}
    ]


def test_supports_arbitrary_field_names(landing):
    names = ["1e5", "select", "a b.c`", "${x}", "é", "x<y>:", "object<a"]
    record = dict.fromkeys([*names, ""], 1) | {"none": {}, "list": [{}]}
    df = landing.load({"a.json": json.dumps(record)})
    assert df.columns[:9] == sorted([*names, "none", "list"])
    assert collect_rescued_data(df) == [{"": "1"}]


def test_infers_deeply_nested_fields(landing):
    nested_value = 1
    for _ in range(7):
        nested_value = {"in": nested_value}
    df = landing.load({"a.json": json.dumps(nested_value)})
    assert collect_tuples(df, ".".join(["in"] * 7), "_rescued_data") == [(1, None)]


def test_small_files_are_read_once_for_inference_and_parsing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cupel.sources.records.SMALL_FILE_BYTES", 10)
    small_files = {"lines.json": '{"n": 1}\n', "array.json": '[{"n": 2}]'}
    large_files = {"long.json": '[{"n": 3}]\n', "export.json": '{"n": 4}\n{"n": 5}\n'}
    files = FileSet.under(spark, write_files(tmp_path, small_files | large_files))
    with JsonReader(files, TableSettings()) as reader:
        schema = reader.discover()
        for name in small_files:
            (tmp_path / name).unlink()
        assert collect_tuples(reader.typed(schema), "n") == [(n,) for n in range(1, 6)]
