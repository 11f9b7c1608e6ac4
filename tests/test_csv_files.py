"""Reading CSV. All file contents are made up for the tests, some deliberately corrupted."""

import csv
import io
import json
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from cupel.functions.csv_text import Dialect
from cupel.sources import records
from cupel.sources.csv_files import CsvReader
from cupel.sources.landing import FileSet
from cupel.sources.settings import PARSE_ERROR_TYPES, TableSettings
from tests.support import make_df, sort_rows, collect_tuples, write_files

_FIELDS = st.text('ab ,|\t"\\$é\n\ufdd3\ufdd4')


def to_csv_text(rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def collect_rescued_data(df):
    return [json.loads(text) for (text,) in collect_tuples(df, "_rescued_data") if text]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(st.lists(_FIELDS, min_size=1, max_size=5), min_size=20),
    delimiter=st.sampled_from(",|\t$"),
    escape=st.sampled_from('"\\'),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_round_trips_csv_writer_output(spark, rows, delimiter, escape, quoting):
    writer_options = {"quoting": quoting}
    if escape != '"':
        writer_options = {
            "quoting": csv.QUOTE_ALL,
            "doublequote": False,
            "escapechar": escape,
        }
    texts = [
        (
            to_csv_text([row], delimiter=delimiter, **writer_options).removesuffix(
                "\r\n"
            ),
        )
        for row in rows
    ]
    fields = Dialect(delimiter, escape=escape).split(col("text"))
    assert [
        row[0] for row in make_df(spark, "text string", texts).select(fields).collect()
    ] == rows


def test_fields_are_mapped_by_per_file_header(landing):
    df = landing.load({"a.csv": "id,v\n1,x\n", "b.csv": "V,ID,w\r\ny,2,z\r\n"})
    assert collect_tuples(df, "id", "v", "w") == [(1, "x", None), (2, "y", "z")]


def test_records_matching_the_header_are_preserved(landing):
    files = {"a.csv": "q1,v\nq1,v\nv,q1\nq1,v\n", "b.csv": "v,q1\nx,y\n"}
    expected = [("q1", "v"), ("q1", "v"), ("v", "q1"), ("y", "x")]
    assert collect_tuples(landing.load(files, dedupe=False), "q1", "v") == expected


def test_large_file_is_split_across_partitions(spark, landing, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    rows = [(n, f"name, {n}") for n in range(1000)]
    df = landing.load(
        {"bulk.csv": to_csv_text([("id", "name"), *rows]), "b.csv": "name,id\nx,-1"}
    )
    assert collect_tuples(df, "id", "name") == [(-1, "x"), *rows]
    with CsvReader(FileSet.under(spark, landing.job.root), TableSettings()) as reader:
        partition_ids_df = (
            reader.typed(reader.discover()).select(spark_partition_id()).distinct()
        )
        assert partition_ids_df.count() > 5


def test_file_arriving_mid_load_is_deferred_to_next_load(spark, landing):
    landing.drop({"a.csv": "id,v\n1,2\n"})
    with CsvReader(FileSet.under(spark, landing.job.root), TableSettings()) as reader:
        schema = reader.discover(typed_already=["id", "v"])
        landing.drop({"b.csv": "v,id\n4,3\n"})
        assert collect_tuples(reader.typed(schema), "id", "v") == [("1", "2")]


def test_load_succeeds_when_file_count_exceeds_broadcast_limit(
    landing, configure, monkeypatch
):
    monkeypatch.setattr("cupel.sources.landing.BROADCAST_FILES", 1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = landing.load({"a.csv": "id,v\n1,x\n", "b.csv": "v,id\ny,2\n"})
    assert collect_tuples(df, "id", "v") == [(1, "x"), (2, "y")]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_records_round_trip(landing, monkeypatch, ending):
    monkeypatch.setattr(records, "LARGEST_TASK_BYTES", 1000)
    rng = random.Random(1)
    tokens = ["a", " ", ";", '"', "\n", "\r\n", "é", "\\", "#"]

    def random_field():
        return "".join(rng.choices(tokens, k=rng.choice([0, 1, 5, 300]))) or None

    rows = [(random_field(), random_field(), random_field()) for _ in range(3000)] + [
        ("x" * 200_000, None, "\n")
    ]
    df = landing.load(
        {
            "a.csv": to_csv_text(
                [("a", "b", "c"), *rows], delimiter=";", lineterminator=ending
            )
        },
        read_options={"sep": ";", "multiLine": True},
        dedupe=False,
    )
    assert collect_tuples(df, "a", "b", "c") == sort_rows(rows)


@pytest.mark.parametrize("multiline", [False, True])
def test_skips_blank_lines_but_keeps_records_with_empty_fields(landing, multiline):
    files = {"a.csv": '\na,b\n\n \t\r\n,\n""\na,b\n'}
    df = landing.load(files, read_options={"multiLine": multiline}, dedupe=False)
    assert collect_tuples(df, "a", "b") == [(None, None), (None, None), ("a", "b")]


@pytest.mark.parametrize("multiline", [False, True])
def test_control_and_special_unicode_characters_are_preserved(landing, multiline):
    special_chars = [
        chr(code_point)
        for code_point in (0, 1, 0x1F, 0x85, 0x2028, 0xFFFF, *range(0xFDD0, 0xFDD6))
    ]
    rows = [(f"{char}x{char}", f"a{char}b,", f"{char}y") for char in special_chars]
    files = {"a.csv": to_csv_text([("a", "b", "c"), *rows])}
    df = landing.load(files, read_options={"multiLine": multiline})
    assert collect_tuples(df, "a", "b", "c", "_rescued_data") == sort_rows(
        (*row, None) for row in rows
    )


def test_explicit_schema_rescues_extra_fields_and_type_mismatches(landing):
    body = "v,id,note\n10,1,\noops,2,\n30,3,kept,spare,\n"
    df = landing.load({"a.csv": body}, schema="Id int, v int")
    assert collect_tuples(df, "id", "v") == [(1, 10), (2, None), (3, 30)]
    assert collect_rescued_data(df) == [{"_c3": "spare", "note": "kept"}, {"v": "oops"}]


def test_values_under_invalid_header_names_are_rescued(landing):
    df = landing.load({"a.csv": "\ufeffa,,A,_ingest_ts\n1,2,3,4\n"})
    assert collect_tuples(df, "a") == [(1,)]
    assert collect_rescued_data(df) == [{"_c1": "2", "_c2": "3", "_ingest_ts": "4"}]


def test_source_columns_do_not_collide_with_internal_columns(landing):
    header = [
        "text",
        "fields",
        "uri",
        "binding",
        "value_0",
        "text_1",
        "rel_path",
        "first_copy",
    ]
    df = landing.load({"a.csv": to_csv_text([header, header])})
    assert collect_tuples(df, *header) == [tuple(header)]


def test_type_inference_scans_all_rows(landing):
    typical_rows = [
        (n, n, n, "2024-01-01", "2024-01-01", "true", None) for n in range(3000)
    ]
    outlier_rows = [(2**63, 1, 1, "2024-01-31", "2024-01-01", "TRUE", None)]
    outlier_rows += [(1, "1,5", 1, "2024-01-01", "2023-02-29", "true", 7)]
    df = landing.load(
        {"a.csv": to_csv_text([tuple("abcdefg"), *typical_rows, *outlier_rows])}
    )
    expected = "double string bigint date string boolean bigint"
    assert [data_type for _, data_type in df.dtypes[:7]] == expected.split()
    assert collect_rescued_data(df) == []


def test_existing_column_type_is_preserved_and_mismatches_are_rescued(landing):
    landing.load({"a.csv": "n\n1\n"})
    df = landing.load({"b.csv": "n\n1.5\n"}, quarantine=PARSE_ERROR_TYPES)
    assert dict(df.dtypes)["n"] == "bigint"
    assert collect_rescued_data(df) == [{"n": "1.5"}]


def test_valid_and_quarantined_records_reconcile_with_input(landing):
    files = {"a.csv": 'a,b\n1,2\n1,"x"\r\n1\n1\n1,2,\n'}
    for _ in range(2):
        df = landing.load(files, schema="a int, b int", quarantine=PARSE_ERROR_TYPES)
    assert collect_tuples(df, "a", "b") == [(1, 2)]
    assert collect_tuples(landing.table("t__quarantine"), "reason", "raw_record") == [
        ("bad_value", '1,"x"'),
        ("too_few_fields", "1"),
        ("too_few_fields", "1"),
        ("too_many_fields", "1,2,"),
    ]


@pytest.mark.parametrize(
    ("body", "options", "expected"),
    [
        ("a\tb\n1\t\n\t2\n", {"delimiter": "\\t"}, [(None, 2), (1, None)]),
        (
            "a::b\n1::'x::\\'y'\n",
            {"sep": "::", "quote": "'", "escape": "\\"},
            [(1, "x::'y")],
        ),
        ('a,b\n"x,y"\n', {"quote": ""}, [('"x', 'y"')]),
        (
            "# note\na,b\n# note\nNA,2\n",
            {"comment": "#", "nullValue": "NA"},
            [(None, 2)],
        ),
        ("a,b\né,1\n".encode("latin-1"), {"encoding": "ISO-8859-1"}, [("é", 1)]),
        ("a,b\r1,2\r", {"lineSep": "\r"}, [(1, 2)]),
        ('a,b\n"",\n', {"emptyValue": "(none)"}, [("(none)", None)]),
        ("a;b\n1.234,5;1.5\n", {"sep": ";", "locale": "de-DE"}, [(1234.5, "1.5")]),
        ("a;b\n1,234.5;1,5\n", {"sep": ";", "locale": "en-US"}, [(1234.5, "1,5")]),
        ("a,b\n1,2\n3\n4,5,6\n", {"mode": "dropMalformed"}, [(1, 2)]),
        ("a,b\n007,1\n", {"inferSchema": False}, [("007", "1")]),
        (
            ' a , b \n 1 , " x " \n 2 , y z \n',
            {"ignoreLeadingWhiteSpace": True, "ignoreTrailingWhiteSpace": True},
            [(1, " x "), (2, "y z")],
        ),
    ],
)
def test_read_options(landing, body, options, expected):
    assert (
        collect_tuples(landing.load({"a.csv": body}, read_options=options), "a", "b")
        == expected
    )


def test_files_without_a_header(landing):
    options = {"header": False, "dateFormat": "dd.MM.yyyy"}
    files = {"a.csv": "1,31.01.2024\n2,,x\n"}
    df = landing.load(files, read_options=options, column_types="_c1 date")
    assert collect_tuples(df, "_c0", "_c1") == [(1, date(2024, 1, 31)), (2, None)]
    assert collect_rescued_data(df) == [{"_C2": "x"}]


def test_settings_precedence_and_validation():
    table_settings = TableSettings(
        read_options={"SEP": ";", "inferSchema": True}, infer_types=False
    )
    assert table_settings.options("csv") == {
        "header": "true",
        "inferschema": "false",
        "multiline": "false",
        "delimiter": ";",
    }
    invalid_settings = (
        {"read_options": {"delimeter": ";"}},
        {"formats": ["xml"]},
        {"by_position": True},
    )
    for kwargs in (*invalid_settings, {"read_options": {"mode": "lenient"}}):
        with pytest.raises(ValueError):
            TableSettings(**kwargs)


def test_small_files_are_read_once_across_passes(spark, landing):
    landing.drop({"a.csv": "n,v\n1,x\n,\n", "b.csv": "v,n\ny,2"})
    with CsvReader(FileSet.under(spark, landing.job.root), TableSettings()) as reader:
        assert reader.headers().count() == 2
        for name in ("a.csv", "b.csv"):
            (landing.folder / name).unlink()
        typed_df = reader.typed(reader.discover())
        assert collect_tuples(typed_df, "n", "v") == [(None, None), (1, "x"), (2, "y")]


@pytest.mark.parametrize("small_bytes, named_files", [(100, 32), (5, 32), (5, 1)])
def test_line_splitting_is_consistent_for_small_and_large_files(
    spark, tmp_path, monkeypatch, small_bytes, named_files
):
    monkeypatch.setattr(records, "SMALL_FILE_BYTES", small_bytes)
    monkeypatch.setattr("cupel.sources.landing.NAMED_FILES", named_files)
    bom = "\N{BYTE ORDER MARK}".encode()
    bodies = [
        b"",
        b"\n",
        b"a",
        b"\na\n\n",
        b"a\r\nb\rc\r\n",
        b"\xff\xe9\n\xc3\n\x00\x85",
    ]
    bodies += [bom, bom + b"\n", bom + "é\n".encode() + bom + b"b"]
    root = write_files(tmp_path, {f"{n}:00.csv": body for n, body in enumerate(bodies)})

    def read_lines(**options):
        with CsvReader(
            FileSet.under(spark, root), TableSettings(read_options=options)
        ) as reader:
            lines_df = reader.scan_lines().withColumn("text", F.hex("text"))
            return collect_tuples(lines_df, "uri", "text"), collect_tuples(
                records.first_line_per_file(lines_df, col("text"))
            )

    assert read_lines() == read_lines(lineSep="\n")


def test_multiline_files_are_read_once_across_passes(spark, landing):
    landing.drop({"a.csv": 'n,v\n1,"x\ny"\n', "b.csv": "v,n\nz,2"})
    table_settings = TableSettings(read_options={"multiLine": True})
    with CsvReader(FileSet.under(spark, landing.job.root), table_settings) as reader:
        assert reader.headers().count() == 2
        for name in ("a.csv", "b.csv"):
            (landing.folder / name).unlink()
        assert collect_tuples(reader.typed(reader.discover()), "n", "v") == [
            (1, "x\ny"),
            (2, "z"),
        ]


def test_empty_record_does_not_trigger_duplicate_header_scan(spark, landing):
    landing.drop({"a.csv": "n,v\n,\n1,x", "b.csv": "n,v\nn,v", "c.csv": ",\n,"})
    with CsvReader(FileSet.under(spark, landing.job.root), TableSettings()) as reader:
        actual = collect_tuples(reader.headers(), "rel_path", "unique")
    assert actual == [("a.csv", True), ("b.csv", False), ("c.csv", False)]
