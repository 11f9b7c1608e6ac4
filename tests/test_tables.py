"""Test replacing, appending to and rewriting stored tables."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, when

from cupel.errors import PreflightError, QualityError
from cupel.operators.zorder import SLICE
from cupel.plans import audit, layout
from cupel.sources import tables
from cupel.sources.tables import TableSpec
from tests.support import make_df, collect_tuples


@pytest.fixture
def table(workspace):
    return f"{workspace.silver}.t"


def read_table_rows(spark, table, *columns):
    return collect_tuples(tables.read(spark, table), *columns)


def test_replace_overwrites_data_and_schema_and_supports_rollback(
    spark, workspace, table
):
    tables.replace(make_df(spark, "a int", [(1,)]), table)
    with pytest.raises(PreflightError):
        tables.roll_back(spark, table)
    spec = TableSpec(("p",), "it's new", {"owner.team": "sales"})
    tables.replace(
        tables.read(spark, table).selectExpr("a + 1 AS b", "'007' AS p"), table, spec
    )
    assert read_table_rows(spark, table) == [(2, "007")]
    assert tables.get_table_spec(spark, table) == spec
    assert tables.list_tables(spark, workspace.silver) == ["t"]

    tables.roll_back(spark, table)
    assert read_table_rows(spark, table) == [(1,)]
    assert collect_tuples(tables.read_previous(spark, table)) == [(2, "007")]


def test_failed_or_rejected_write_leaves_table_unchanged(spark, table):
    def reject(_):
        raise QualityError("made up for the test")

    tables.replace(spark.range(1), table)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        tables.replace(spark.range(9).select(1 / (col("id") - 5)).toDF("id"), table)
    with pytest.raises(QualityError):
        tables.replace(spark.range(5), table, accept=reject)
    assert read_table_rows(spark, table) == [(0,)]


def test_next_reader_completes_interrupted_swap(spark, workspace, table, monkeypatch):
    tables.replace(spark.range(1), table)
    with monkeypatch.context() as patch:
        patch.setattr(tables, "_finish_swap", lambda *_: None)
        tables.replace(spark.range(2), table)
    assert not spark.catalog.tableExists(table)
    assert tables.list_tables(spark, workspace.silver) == ["t"]
    assert read_table_rows(spark, table) == [(0,), (1,)]


def test_replace_preserves_original_managed_table_files(spark, table):
    spark.range(1).write.saveAsTable(table)
    for row_count in (2, 3):
        tables.replace(spark.range(row_count), table)
    assert read_table_rows(spark, table + tables.ORIGINAL_SUFFIX) == [(0,)]


def test_only_unreferenced_versions_are_listed_as_unused(spark, table):
    def make_partitions(*values):
        return make_df(spark, "n int, p int", [(1, value) for value in values])

    tables.replace(make_partitions(1, 2), table, TableSpec(["p"]))
    tables.replace_partitions(make_partitions(2), table)
    (second_version_file,) = (
        tables.read(spark, table).filter("p = 2").select("_metadata.file_path").first()
    )
    for _ in range(2):
        assert tables.list_unused_version_dirs(spark, table) == []
        tables.replace_partitions(make_partitions(2), table)
    (unused_dir,) = tables.list_unused_version_dirs(spark, table)
    assert second_version_file.startswith(unused_dir)


def test_replace_partitions_preserves_files_in_other_partitions(spark, tmp_path):
    tables.create_schema(spark, "odd_place", str(tmp_path / "a b+é%41"))
    table, day = "odd_place.t", date(2024, 1, 1)
    schema = "n int, p string, d date"
    values = ["a/b=c%41 é", "it's", None, "new", "gone"]
    initial_rows = [(1, value, day) for value in values] + [(1, "new", None)]
    tables.replace(make_df(spark, schema, initial_rows), table, TableSpec(["p", "d"]))
    files_before = set(tables.read(spark, table).inputFiles())

    tables.replace_partitions(
        make_df(spark, schema, [(2, "new", day)]), table, {("gone", str(day))}
    )
    tables.replace_partitions(make_df(spark, schema, [(3, None, day)]), table)
    assert read_table_rows(spark, table) == [
        (1, "a/b=c%41 é", day),
        (1, "it's", day),
        (1, "new", None),
        (2, "new", day),
        (3, None, day),
    ]
    assert len(files_before & set(tables.read(spark, table).inputFiles())) == 3


def test_append_once_is_idempotent_per_label(spark, table):
    appended = [
        tables.append_once(spark.range(1), table, "part", label) for label in (1, 2, 1)
    ]
    assert appended == [True, True, False]
    assert read_table_rows(spark, table) == [(0, 1), (0, 2)]


@pytest.mark.parametrize("partition_by", [(), ("p",)])
def test_compaction_splits_skewed_partition_of_identical_rows(
    spark, table, partition_by
):
    partition_col = when(col("id") % 10 == 0, "small").when(col("id") % 10 > 1, "hot")
    df = spark.range(0, 1000, numPartitions=10).select(
        lit(1).alias("n"), partition_col.alias("p")
    )
    spec = TableSpec(partition_by, "kept", {"also": "kept"})
    tables.replace(df, table, spec)
    layout.compact(spark, table, rows_per_file=300)

    assert read_table_rows(spark, table) == collect_tuples(df)
    assert tables.get_table_spec(spark, table) == spec
    compacted_df = tables.read(spark, table)
    for row in layout.file_counts(compacted_df, partition_by).collect():
        min_files = -(-row.row_count // 300)
        assert min_files <= row.files < 2 * min_files
    assert (
        compacted_df.groupBy("_metadata.file_path")
        .count()
        .filter("count > 300")
        .isEmpty()
    )


def test_clustering_supports_string_keys_partitions_and_reclustering(spark, table):
    df = spark.range(4000).selectExpr(
        "string(id % 61) AS a", "id % 67 AS b", "id % 2 AS p"
    )
    tables.replace(df, table, TableSpec(["p"]))
    layout.cluster(spark, table, ["b"], slices=2)
    layout.cluster(spark, table, ["a", "b"], slices=16)
    clustered_df = tables.read(spark, table)
    assert collect_tuples(clustered_df, "a", "b", "p") == collect_tuples(df)
    for condition in ("a = '11'", "b = 3"):
        assert clustered_df.filter(condition).select(SLICE).distinct().count() == 4


def test_check_error_does_not_affect_other_checks(spark, workspace, table, tmp_path):
    spark.range(1).coalesce(1).write.parquet(str(tmp_path / "t"))
    tables.register(spark, table, str(tmp_path / "t"))
    (tmp_path / "t" / "extra.parquet").write_text("corrupted on purpose for the test")
    checks = ["has_rows", "no_metadata"]
    results = audit.verify_tables(spark, workspace.silver, ["t", "gone"], checks)
    assert collect_tuples(results) == [
        ("gone", "exists", 0, False),
        ("t", "exists", 1, True),
        ("t", "has_rows", None, False),
        ("t", "no_metadata", 0, True),
    ]
