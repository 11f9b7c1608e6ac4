"""CLI tests on the example configuration, from a dry run through gold layer verification."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from cupel.cli import main
from cupel.config import load_pipeline_config
from cupel.errors import PreflightError
from cupel.plans.pipeline import Pipeline, run_pipeline
from cupel.retail import dataset, settings
from cupel.sources import tables
from cupel.sources.archive import extract_archive
from cupel.sources.settings import TableSettings
from tests.support import collect_tuples

EXAMPLE = str(Path(__file__).parent.parent / "examples" / "retail.toml")


def test_end_to_end_from_landing_to_verified_gold(spark, workspace, capsys):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    extract_archive(
        dataset.read(spark, data_dir, dataset.LANDING_ARCHIVE), workspace.landing
    )
    monthly_table = "retail_gold.gold_sales_monthly"

    def run_command(name, *flags):
        return main([name, EXAMPLE, "--root", workspace.landing, *flags], spark)

    assert run_command("plan") == 1
    assert run_command("plan", "--create-schemas") == 0
    assert run_command("sample", "--table", "dimdate") == 0
    assert "calendar_year:bigint" in capsys.readouterr().out
    assert tables.list_tables(spark, "retail_bronze") == []

    assert run_command("run") == 0
    published_rows = collect_tuples(tables.read(spark, monthly_table))
    run_log_df = tables.read(spark, "retail_gold.pipeline_runs")
    assert collect_tuples(run_log_df.groupBy("layer", "status").count()) == [
        ("bronze", "OK", 6),
        ("gold", "OK", 1),
        ("silver", "OK", 6),
    ]
    assert run_command("verify") == 0
    capsys.readouterr()
    assert run_command("history") == 0
    assert capsys.readouterr().out.count("Created") == 6

    assert main(["compact", "retail_bronze.factinternetsales"], spark) == 0
    assert (
        run_command("ingest", "--table", "factinternetsales", "--method", "batch") == 0
    )
    assert run_command("clean") == 0
    assert (
        main(
            ["cluster", "retail_silver.dimproduct", "product_key", "--slices=2"], spark
        )
        == 0
    )
    assert run_command("publish") == 0
    assert collect_tuples(tables.read(spark, monthly_table)) == published_rows
    for command in (
        ["roll-back", monthly_table],
        ["unused", monthly_table],
        ["inventory", "retail_gold"],
    ):
        assert main(command, spark) == 0


def test_gold_is_skipped_when_upstream_table_fails(spark, workspace, landing):
    landing.drop({"DimDate.csv": "date_key\n1", "other.csv": "n\n1"})
    job = replace(
        landing.job, overrides={"dimdate": TableSettings(partition_by=["absent"])}
    )
    pipeline = Pipeline(job, workspace.silver, workspace.gold, stop_on_failure=False)
    report_df = run_pipeline(spark, pipeline)
    assert collect_tuples(report_df, "layer", "table_name", "status") == [
        ("bronze", "dimdate", "ERROR"),
        ("bronze", "other", "OK"),
        ("gold", "gold_sales_monthly", "SKIPPED"),
        ("silver", "other", "OK"),
    ]


def test_watch_fails_if_a_stream_cannot_start(
    spark, workspace, landing, tmp_path, monkeypatch
):
    monkeypatch.setattr("signal.signal", lambda *_: None)
    path = tmp_path / "pipeline.toml"
    path.write_text(f'[schemas]\nbronze = "{workspace.bronze}"')
    root = landing.drop({"---/a.csv": "n\n1"}).job.root
    assert main(["watch", str(path), "--root", root], spark) == 1


def test_config_resolves_rules_by_import_path(spark, tmp_path):
    path = tmp_path / "pipeline.toml"
    path.write_text('[silver.people]\nrules = ["cupel.retail.settings:tidy_names"]')
    pipeline = load_pipeline_config(path, root="landing")
    assert pipeline.cleaning["people"].rules == [settings.tidy_names]
    assert pipeline.ingest.mode == "dry-run"


@pytest.mark.parametrize(
    "text", ["[bronz.t]", "[bronze.t]\ndedup = false", '[schemas]\nsilver = "bronze"']
)
def test_invalid_config_raises_preflight_error(tmp_path, text):
    path = tmp_path / "pipeline.toml"
    path.write_text(text)
    with pytest.raises(PreflightError):
        load_pipeline_config(path, root="landing")
