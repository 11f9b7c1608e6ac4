"""End-to-end ingestion tests: preflight, routing, idempotency, overwrites and file streaming."""

import os
import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameReader

from cupel import storage
from cupel.errors import LimitExceededError, PreflightError
from cupel.frames import METADATA_LIMIT_SETTING, materialize
from cupel.plans import appends, bronze, feeds, history
from cupel.plans.discovery import METHODS, IngestJob
from cupel.sources import tables
from cupel.sources.archive import extract_archive
from cupel.sources.landing import FileSet
from cupel.sources.settings import TableSettings
from tests.support import LandingZone, make_df, collect_tuples

NO_DEDUPE = {"t": TableSettings(dedupe=False)}


@pytest.fixture
def walks(monkeypatch):
    """Record the basename of every path that Spark is asked to list recursively."""
    listed_names = []
    original_load = DataFrameReader.load

    def spy_load(reader, paths, **options):
        listed_names.extend(path.rpartition("/")[2] for path in paths)
        return original_load(reader, paths, **options)

    monkeypatch.setattr(DataFrameReader, "load", spy_load)
    return listed_names


def test_preflight_fails_before_any_write(spark, landing):
    landing.drop({"notes.txt": "x", "_hidden/a.csv": "a\n1", "empty.csv": ""})
    error_cases = {
        "root is required": {"root": ""},
        "schema nowhere does not exist": {"bronze_schema": "nowhere"},
        "landing folder": {"root": landing.job.root + "-absent"},
        "no CSV or JSON": {},
    }
    for message, job_options in error_cases.items():
        with pytest.raises(PreflightError, match=message):
            landing.ingest(**job_options)
    with pytest.raises(ValueError, match="naming"):
        landing.ingest(naming="extension")
    assert tables.list_tables(spark, landing.job.bronze_schema) == []


def test_defaults_to_dry_run_and_writes_nothing(spark, workspace, landing):
    landing.drop(
        {"Sales-EU/2024/a.csv": "a\n1", "Sales-EU/b.JSON": "{}", "top.json": "{}"}
    )
    plan_df = bronze.ingest(spark, IngestJob(landing.job.root, workspace.bronze))
    assert collect_tuples(
        plan_df, "table_name", "file_count", "format", "files_skipped", "status"
    ) == [
        ("sales_eu", 2, "csv", 1, "SKIPPED"),
        ("top", 1, "json", 0, "SKIPPED"),
    ]
    assert storage.list_names(spark, workspace.path("bronze")) == []


@pytest.mark.parametrize("method", METHODS)
def test_routes_files_to_matching_table(landing, method):
    paths = ["x.csv", "xx.csv", "X/a b+[1].csv", "x.csv.d/a.csv"]
    landing.drop({path: f"n\n{n}" for n, path in enumerate(paths, start=1)})
    load_time = datetime(2025, 2, 1, 3)
    landing.ingest(method=method, tables=["x", "xx"], load_time=load_time)
    lineage_columns = (
        "_ingest_file_path",
        "_ingest_file_name",
        "_ingest_ts",
        "p_ingest_date",
    )
    assert collect_tuples(landing.table("x"), "n", *lineage_columns) == [
        (1, "x.csv", "x.csv", load_time, date(2025, 2, 1)),
        (3, "X/a b+[1].csv", "a b+[1].csv", load_time, date(2025, 2, 1)),
    ]
    assert collect_tuples(landing.table("xx"), "n") == [(2,)]


@pytest.mark.parametrize("method", METHODS)
def test_naming_by_filename(landing, method):
    landing.drop(
        {"a/0001.csv": "n\n1", "0001.CSV": "n\n2", "b/{From},.json": '{"n": 3}'}
    )
    report = landing.ingest(naming="filename", method=method)
    assert {name: row.table_rows for name, row in report.items()} == {
        "0001": 2,
        "from": 1,
    }


def test_table_failure_does_not_block_other_tables(spark, landing):
    landing.drop({"good.csv": "n\n1", "bad.csv": "n\n1", "---/a.csv": "n\n1"})
    report = landing.ingest(overrides={"bad": TableSettings(partition_by=["absent"])})
    statuses = {name: row.status for name, row in report.items()}
    assert statuses == {"": "ERROR", "bad": "ERROR", "good": "OK"}
    assert "absent" in report["bad"].exception
    assert tables.list_tables(spark, landing.job.bronze_schema) == ["good"]
    spec = tables.get_table_spec(spark, report["good"].table_full_name)
    assert spec.partition_by == ("p_ingest_date",) and "good" in spec.comment


def test_colliding_sources_get_separate_tables_and_count_toward_max_tables(landing):
    paths = ["a-b/1.csv", "A B/1.csv", "late.csv"]
    landing.drop({path: f"n\n{n}" for n, path in enumerate(paths)})
    for mtime, path in enumerate(paths):
        os.utime(landing.folder / path, (mtime, mtime))
    report = landing.ingest(separate_collisions=True, max_tables=2, method="stream")
    assert report["late"].status == "OVER_CAP"
    assert collect_tuples(landing.table("a_b"), "n") == [(0,)]
    assert collect_tuples(landing.table("a_b__2"), "n") == [(1,)]


def test_deduplicates_redelivered_records_after_schema_evolution(landing):
    landing.drop({"t/a.csv": "id,v\n1,x\n1,x\n"}).ingest()
    report = landing.drop({"t/b.csv": "new,V,id\n,x,1\n5,x,1\n"}).ingest()["t"]
    assert (report.rows_written, report.table_rows) == (1, 2)
    assert collect_tuples(landing.table("t"), "id", "v", "new") == [
        (1, "x", None),
        (1, "x", 5),
    ]


def test_completes_partially_loaded_file_without_deduplication(spark, landing):
    landing.drop({"t/a.csv": "n\n1\n1\n1\n2\n"})
    name = landing.ingest(overrides=NO_DEDUPE)["t"].table_full_name
    tables.replace(
        landing.table("t").filter("n = 1").limit(1),
        name,
        tables.get_table_spec(spark, name),
    )
    assert landing.ingest(overrides=NO_DEDUPE)["t"].rows_written == 3
    assert collect_tuples(landing.table("t"), "n") == [(1,), (1,), (1,), (2,)]


def test_stream_reads_each_file_once_regardless_of_modification_time(spark, landing):
    job = replace(landing.job, method="stream")
    batches = []

    def run_ingest(**job_options):
        bronze.ingest(
            spark, replace(job, **job_options), lambda *batch: batches.append(batch)
        )

    landing.drop({"t/a.csv": "n\n1\n2"})
    run_ingest()
    landing.drop({"T/old.csv": "n\n2\n3"})
    os.utime(landing.folder / "T/old.csv", (0, 0))
    run_ingest()
    run_ingest()
    assert batches == [("t", 0, 1), ("t", 1, 1)]
    assert collect_tuples(landing.table("t"), "n") == [(1,), (2,), (3,)]

    landing.drop({"t/a.csv": "n\nword"})
    run_ingest(overwrite=True)
    assert batches[2:] == [("t", 0, 2)]
    assert collect_tuples(landing.table("t"), "n") == [("2",), ("3",), ("word",)]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_backlog_result_is_independent_of_batch_size(landing, files_per_batch):
    landing.drop({"t/b.csv": "n\n10\n10.5", "t/a.csv": "n\n10"})
    os.utime(landing.folder / "t/b.csv", (0, 0))
    landing.ingest(method="stream", max_files_per_batch=files_per_batch)
    assert dict(landing.table("t").dtypes)["n"] == "double"
    assert collect_tuples(landing.table("t"), "n", "_ingest_file_name") == [
        (10, "a.csv"),
        (10.5, "b.csv"),
    ]


def test_backlog_is_listed_in_parallel_and_streamed_in_path_order(
    spark, landing, tmp_path
):
    landing.drop({f"t/{n:02}.csv": f"n\n{n}" for n in reversed(range(23))})
    checkpoint_dir = tmp_path / "checkpoints"
    snapshots = []
    job = replace(
        landing.job,
        method="stream",
        max_files_per_batch=5,
        checkpoint_root=str(checkpoint_dir),
    )
    bronze.ingest(
        spark, job, lambda *_: snapshots.append(collect_tuples(landing.table("t"), "n"))
    )
    assert snapshots == [[(n,) for n in range(end)] for end in (5, 10, 15, 20, 23)]
    manifests = checkpoint_dir.glob("t/*/arrivals/*.parquet")
    writer_task_ids = [re.search(r"part-(\d+)", path.name)[1] for path in manifests]
    assert len(writer_task_ids) == 5 and len(set(writer_task_ids)) > 1


def test_retry_completes_partially_published_backlog(landing, monkeypatch):
    landing.drop({f"t/{n}.csv": f"n\n{n}" for n in range(3)})
    landing.job = replace(
        landing.job, method="stream", overrides=NO_DEDUPE, max_files_per_batch=2
    )
    original_move = storage.move

    def move_and_crash(*args):
        original_move(*args)
        raise OSError("a failure made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(storage, "move", move_and_crash)
        assert landing.ingest()["t"].status == "ERROR"
    landing.ingest()
    assert collect_tuples(landing.table("t"), "n") == [(0,), (1,), (2,)]


@pytest.mark.parametrize("count", [2, 600])
def test_files_with_glob_characters_load_within_their_micro_batch(
    spark, landing, count
):
    landing.drop({f"t/part[{n}].csv": f"n\n{n}" for n in range(count)})
    batches = []

    def record_batch(_, batch_id, file_count):
        batches.append((batch_id, file_count, landing.table("t").count()))

    bronze.ingest(spark, replace(landing.job, method="stream"), record_batch)
    assert batches == [(0, count, count)]


def test_scan_skips_files_outside_selection_bounds(spark, landing):
    landing.drop({f"{name}.json": "{}" for name in "abcde"})
    os.utime(landing.folder / "b.json", (0, 0))
    all_files = FileSet.under(spark, landing.job.root)
    selected_files = all_files.only(
        materialize(all_files.listing().filter("rel_path IN ('a.json', 'd.json')"))
    )
    scan_df = selected_files.scan(spark.read.format("text"), "json")
    for excluded_name in ("b.json", "e.json"):
        (landing.folder / excluded_name).unlink()
    assert scan_df.count() == 3
    assert [
        uri[-6:]
        for (uri,) in collect_tuples(selected_files.keep_chosen(scan_df), "uri")
    ] == ["a.json", "d.json"]


@pytest.mark.parametrize("method", METHODS)
def test_supports_colon_in_file_name(landing, method):
    landing.drop({"t/2024-01-01T10:00:00.csv": "n\n1", "u/10:00.json": '[{"n": 2}]'})
    report = landing.ingest(method=method)
    assert [(row.exception, row.table_rows) for row in report.values()] == [
        (None, 1)
    ] * 2


def test_metadata_limit_applies_only_to_selected_tables(landing, configure):
    configure({METADATA_LIMIT_SETTING: "3"})
    landing.drop({f"s{n}.csv": "n\n1" for n in range(10)})
    assert landing.ingest(tables=["s7"])["s7"].table_rows == 1
    statuses = [
        row.status for row in landing.ingest(max_tables=2, mode="dry-run").values()
    ]
    assert statuses == ["SKIPPED"] * 2 + ["OVER_CAP"] * 8
    with pytest.raises(LimitExceededError, match=METADATA_LIMIT_SETTING):
        landing.ingest()


def test_colliding_sources_keep_table_names_after_redelivery(landing):
    landing.drop({"a-b/1.csv": "n\n1", "A B/1.csv": "n\n2"})
    os.utime(landing.folder / "a-b/1.csv", (1, 1))
    landing.ingest(separate_collisions=True)
    landing.drop({"a-b/1.csv": "n\n1", "a.b/1.csv": "n\n3"})
    os.utime(landing.folder / "a.b/1.csv", (0, 0))
    report = landing.ingest(separate_collisions=True)
    rows_by_table = {name: collect_tuples(landing.table(name), "n") for name in report}
    assert rows_by_table == {"a_b": [(1,)], "a_b__2": [(2,)], "a_b__3": [(3,)]}


@pytest.mark.parametrize("method", METHODS)
def test_failfast_writes_nothing_and_records_error_in_history(spark, landing, method):
    landing.drop({"t/a.csv": "n\n1", "t/b.csv": "n\nword", "u.csv": "n\n1"})
    failfast_settings = TableSettings(
        read_options={"mode": "FAILFAST"}, column_types="n int"
    )
    report = landing.ingest(
        defaults=failfast_settings, method=method, max_files_per_batch=1
    )
    assert "t/b.csv" in report["t"].exception
    assert tables.list_tables(spark, landing.job.bronze_schema) == ["u"]
    history_df = history.read_history(spark, landing.job.bronze_schema)
    assert collect_tuples(
        history_df, "table_name", "ingest_mode", "operation", "version", "status"
    ) == [
        ("t", method, None, None, "ERROR"),
        ("u", method, "Created", 0, "OK"),
    ]


def test_change_feed_catches_up_and_tracks_schema_evolution_and_overwrites(
    spark, landing
):
    load_time = datetime(2024, 1, 1)
    landing.drop({"t/a.csv": "n\n1"}).ingest(change_feeds=True, load_time=load_time)
    landing.drop({"t/b.csv": "n,v\n2,x"}).ingest(load_time=load_time)
    assert landing.ingest(change_feeds=True)["t"].feed_version == 1
    assert landing.ingest(change_feeds=True)["t"].feed_version is None
    report = landing.drop({"t/a.csv": "n\n3"}).ingest(
        change_feeds=True, overwrite=True
    )["t"]
    changes_df = feeds.read_changes(
        spark, feeds.feed_table_name(report.table_full_name), first=0
    )
    assert collect_tuples(changes_df, feeds.VERSION, "_change_type", "n", "v") == [
        (0, "insert", 1, None),
        (1, "insert", 2, "x"),
        (2, "delete", 1, None),
        (2, "delete", 2, "x"),
        (2, "insert", 2, "x"),
        (2, "insert", 3, None),
    ]
    bronze_df = landing.table("t")
    assert collect_tuples(
        feeds.replay_changes(changes_df, ["_input_record_hash"]), *bronze_df.columns
    ) == collect_tuples(bronze_df)


def test_large_batch_does_not_shuffle_existing_hashes(
    landing, monkeypatch, configure, capsys
):
    landing.load({"a.csv": "n\n1\n2"}, hash_buckets=3)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("cupel.operators.dedupe.BROADCAST_KEYS", 0)
    original_append = tables.append
    monkeypatch.setattr(
        tables, "append", lambda df, *args: df.explain() or original_append(df, *args)
    )
    assert collect_tuples(landing.load({"b.csv": "n\n2\n3"}), "n") == [(1,), (2,), (3,)]
    no_shuffle_pattern = (
        r"Sort .*\n(\W*(Project|Filter) .*\n)*\W*FileScan .*Bucketed: true"
    )
    assert re.search(no_shuffle_pattern, capsys.readouterr().out)


def test_micro_batch_replay_is_idempotent(spark, landing):
    landing.drop({"t/a.csv": "n\n1\n1", "t/b.csv": "n\n1\n1"})
    landing.job = replace(
        landing.job, method="stream", overrides=NO_DEDUPE, max_files_per_batch=1
    )

    def crash(*_):
        raise OSError("a failure made up for the test")

    assert bronze.ingest(spark, landing.job, crash).first().status == "ERROR"
    assert landing.table("t").count() == 2
    assert landing.ingest()["t"].table_rows == 4


def test_extract_archive_rejects_path_traversal(spark, landing):
    archive_df = make_df(
        spark, "rel_path string, body string", [("a/../../out.csv", "x")]
    )
    with pytest.raises(PythonException, match="leaves the landing folder"):
        extract_archive(archive_df, landing.job.root)


def test_csv_json_and_quarantine_share_one_listing(landing, walks):
    settings = {
        "formats": ["csv", "json"],
        "schema": "n int",
        "quarantine": ["bad_value"],
    }
    landing.load({"a.csv": "n\n1\nword"}, **settings)
    walks.clear()
    assert collect_tuples(landing.load({"b.json": '{"n": 2}'}, **settings), "n") == [
        (1,),
        (2,),
    ]
    assert collect_tuples(landing.table("t__quarantine"), "raw_record") == [("word",)]
    assert walks.count("t") == 1


def test_stream_discovers_and_loads_new_files_from_one_listing(landing, walks):
    landing.drop({"t/a.csv": "n\n1"}).ingest()
    walks.clear()
    report = landing.drop({"t/b.csv": "n\n1\n2"}).ingest(method="stream")["t"]
    assert (report.rows_written, report.table_rows, walks.count("t")) == (1, 2, 1)


def test_backlog_micro_batches_share_one_listing(landing, walks):
    landing.drop({"t/a.csv": "n\n1\n1", "t/b.csv": "n\n1"})
    report = landing.ingest(
        method="stream", overrides=NO_DEDUPE, max_files_per_batch=1
    )["t"]
    assert (report.table_rows, walks.count("t")) == (3, 1)


def test_append_without_deduplication_lists_each_source_once(landing, walks):
    landing.job = replace(landing.job, separate_collisions=True, overrides=NO_DEDUPE)
    landing.drop({"t/a.csv": "n\n1"}).ingest()
    walks.clear()
    report = landing.drop({"t/b.csv": "n\n1", "t!/a.csv": "n\n1"}).ingest()
    assert {name: row.table_rows for name, row in report.items()} == {"t": 2, "t__2": 1}
    assert (walks.count("t"), walks.count("t!")) == (1, 1)


def test_stream_of_json_lines_and_documents_lists_directory_once(landing, walks):
    landing.drop({"t/a.json": '{"n": 1}', "t/b.json": '[{"n": 2}]'}).ingest(
        method="stream"
    )
    assert collect_tuples(landing.table("t"), "n") == [(1,), (2,)]
    assert walks.count("t") == 1


def test_replay_shuffles_only_files_with_missing_records(landing, monkeypatch):
    compared_files = []
    original_missing_copies = appends.missing_copies

    def spy_missing_copies(incoming_df, existing_df):
        compared_files.append(
            collect_tuples(incoming_df.select("_ingest_file_name").distinct())
        )
        return original_missing_copies(incoming_df, existing_df)

    monkeypatch.setattr(appends, "missing_copies", spy_missing_copies)
    landing.load({"a.csv": "n\n1\n1", "b.csv": "n\n2", "c.csv": "n\n3"}, dedupe=False)
    for redelivered_files in (
        {"b.csv": "n\n2\n2", "c.csv": "n\n4"},
        {"a.csv": "n,v\n1,\n1,"},
    ):
        bronze_df = landing.load(redelivered_files, dedupe=False)
        assert collect_tuples(bronze_df, "n") == [(1,), (1,), (2,), (2,), (3,), (4,)]
    assert compared_files == [[("b.csv",), ("c.csv",)]]
    assert "v" in bronze_df.columns


def test_large_load_is_written_without_repartitioning(spark, landing, monkeypatch):
    def load_and_count_files(batch_id, **settings):
        files = {f"{batch_id}-{n}.csv": f"wave,n\n{batch_id},{n}" for n in range(20)}
        bronze_df = landing.load(files, dedupe=False, **settings)
        assert collect_tuples(bronze_df, "wave", "n") == [
            (i, n) for i in range(batch_id + 1) for n in range(20)
        ]
        return tables.count_files(spark, f"{landing.job.bronze_schema}.t")

    monkeypatch.setattr("cupel.sources.records.SMALL_FILES_TASK_BYTES", 50)
    landing.job = replace(landing.job, method="stream")
    assert load_and_count_files(0) == 1
    monkeypatch.setattr(appends, "WRITING_TASK_BYTES", 0)
    assert load_and_count_files(1) > 2
    landing.job = replace(landing.job, overwrite=True)
    assert load_and_count_files(2, partition_by=["wave"]) == 3


@pytest.mark.parametrize("method", METHODS)
def test_planning_and_loading_share_one_listing_per_source(landing, walks, method):
    landing.drop({"t/x/a.csv": "n\n1", "T!/b.csv": "n\n2", "u.json": '{"n": 3}'})
    landing.drop(
        dict.fromkeys(["_x/a.csv", "v._COPYING_/a.csv", "t/_k=1/a.csv"], "n\n9")
    )
    report = landing.ingest(method=method)
    assert {name: row.table_rows for name, row in report.items()} == {"t": 2, "u": 1}
    assert sorted(walks) == ["T!", "t", "u.json"]


def test_large_files_are_read_without_relisting_directory(landing, walks, monkeypatch):
    monkeypatch.setattr("cupel.sources.records.SMALL_FILE_BYTES", 3)
    plain_landing = LandingZone(landing.workspace, landing.folder.with_name("plain"))
    bronze_df = plain_landing.load({f"{n}.csv": f"n\n{n}" for n in range(50)})
    assert collect_tuples(bronze_df, "n") == [(n,) for n in range(50)]
    assert walks.count("t") == 1


@pytest.mark.parametrize("notes", [["10:00.txt"], [f"{n}.txt" for n in range(70)]])
def test_falls_back_to_root_listing_for_special_characters_or_many_entries(
    landing, walks, notes
):
    landing.drop(dict.fromkeys(notes, "x"))
    assert collect_tuples(landing.load({"a.csv": "n\n1"}), "n") == [(1,)]
    assert len(walks) == 2
