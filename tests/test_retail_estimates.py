"""Test that retail jobs with approximate or non-unique results stay within their stated bounds."""

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cupel.retail import (
    customers,
    customers_sql,
    discovery,
    gold,
    gold_sql,
    landing_zone_sql,
    maintenance,
    quality,
    quality_sql,
    silver_sql,
    streams,
    streams_sql,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_duckdb_query,
    sort_rows,
    collect_tuples,
)


def assert_close_counts(estimated, exact):
    """Assert that rows match, allowing nonzero counts in the last column to differ by 5% or 2."""
    for actual, expected in zip(
        collect_tuples(estimated), sort_rows(exact.fetchall()), strict=True
    ):
        assert actual[:-1] == expected[:-1]
        assert abs(actual[-1] - expected[-1]) <= (
            max(2, 0.05 * expected[-1]) if expected[-1] else 0
        )


def test_approx_order_counts(spark, sample_dir):
    exact = run_duckdb_query(sample_dir, gold_sql.EXACT_ORDERS_BY_YEAR)
    assert_close_counts(gold.approx_orders_rollup(spark, sample_dir), exact)


def test_approx_column_profiles(spark, sample_dir):
    profile = quality.approx_column_profile(spark, sample_dir)
    assert_close_counts(
        profile, run_duckdb_query(sample_dir, quality_sql.EXACT_COLUMN_PROFILES)
    )
    assert profile.where("approx_distinct > row_count - null_rows").isEmpty()


def test_cut_point_rank_error_is_within_one_percent(spark, sample_dir):
    measures = run_duckdb_query(sample_dir, customers_sql.RFM_MEASURES).df()
    cut_points = customers.approx_rfm_cut_points(spark, sample_dir).collect()
    assert len(cut_points) == 12
    for measure, pct, count, cut_point in cut_points:
        values = measures[measure]
        assert count == len(values)
        assert (values == cut_point).any()
        assert 100 * (values < cut_point).mean() <= pct + 1
        assert 100 * (values <= cut_point).mean() >= pct - 1


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_churn_model_generalizes_to_holdout_period(spark, sample_dir):
    result = customers.churn_model(spark, sample_dir)
    outcomes_sql = customers_sql.OUTCOMES_FROM_MID_2024
    expected_sql = f"SELECT customer_key, days_silent, churned FROM ({outcomes_sql})"
    assert_matches_sql(result.drop("churn_probability"), sample_dir, expected_sql)
    scored = result.toPandas()
    assert scored.churn_probability.between(0, 1).all()
    baseline_auc = area_under_curve(scored.days_silent, scored.churned)
    assert (
        area_under_curve(scored.churn_probability, scored.churned)
        >= baseline_auc - 0.04
    )
    assert abs(scored.churn_probability.mean() - scored.churned.mean()) <= 0.1


def test_revenue_forecast_generalizes_to_holdout_period(spark, sample_dir):
    result = customers.ltv_forecast(spark, sample_dir)
    expected_sql = f"SELECT * EXCLUDE (days_silent, churned) FROM ({customers_sql.OUTCOMES_FROM_MID_2024})"
    assert_matches_sql(result.drop("predicted_revenue"), sample_dir, expected_sql)
    scored = result.toPandas()
    assert (
        np.isfinite(scored.predicted_revenue).all()
        and (scored.predicted_revenue >= 0).all()
    )
    rank_correlation = scored.rank().corr().actual_revenue
    assert rank_correlation.predicted_revenue >= rank_correlation.last_purchase - 0.1
    assert 1 / 3 <= scored.predicted_revenue.sum() / scored.actual_revenue.sum() <= 3


def test_rfm_segments_have_low_within_cluster_variance(spark, sample_dir):
    result = customers.rfm_segments(spark, sample_dir)
    assert_matches_sql(result.drop("segment"), sample_dir, customers_sql.RFM_MEASURES)
    pdf = result.toPandas()
    points = np.log1p(
        pdf[["recency_days", "frequency", "monetary"]].clip(lower=0).to_numpy()
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(pdf.segment) == set(range(5))
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert ((points - centroids[pdf.segment]) ** 2).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_clustered_slices_are_balanced_with_low_key_overlap(spark, request, data):
    data_dir = request.getfixturevalue(data)
    result = maintenance.cluster_table(spark, data_dir)
    expected_sql = (
        f"SELECT {silver_sql.PAYLOADS['fact_internet_sales']} FROM fact_internet_sales"
    )
    assert_matches_sql(result.drop("slice_no"), data_dir, expected_sql)

    keys = ["customer_key", "order_date_key"]
    pdf = result.select("slice_no", *keys).toPandas()
    assert pdf.slice_no.between(0, 63).all()
    key_counts = pdf.value_counts(dropna=False).groupby("slice_no")
    assert (key_counts.sum() - key_counts.max()).max() <= len(pdf) / 16
    for key in keys:
        values = pdf[key].dropna().unique()[:, None]
        low, high = pdf.groupby("slice_no")[key].agg(["min", "max"]).to_numpy().T
        assert ((low <= values) & (values <= high)).sum(axis=1).mean() <= 10


def test_bounded_dedupe_keeps_all_records_and_reemits_only_after_eviction(
    spark, odd_dir
):
    emitted = collect_tuples(streams.stream_dedupe_bounded(spark, odd_dir))
    limits = sort_rows(
        run_duckdb_query(
            odd_dir, streams_sql.MAX_EMISSIONS_PER_RESELLER_RECORD
        ).fetchall()
    )
    assert_same_rows([row[:-1] for row in emitted], [row[:-1] for row in limits])
    assert all(
        1 <= actual[-1] <= limit[-1]
        for actual, limit in zip(emitted, limits, strict=True)
    )


def test_dry_run_samples_match_source_records(spark, odd_dir):
    valid_records_sql = f"""{landing_zone_sql.RECORDS}
        SELECT table_name, rel_path, names, texts
        FROM (FROM csv_records UNION ALL BY NAME FROM json_records WHERE NOT broken)
        NATURAL JOIN (SELECT table_name, min(ext) AS ext FROM data_files GROUP BY ALL)
    """

    def extract_scalars(pairs):
        serialized = (
            (name, v if isinstance(v, str) else json.dumps(v)) for name, v in pairs
        )
        return frozenset(
            pair for pair in serialized if pair[1] != "null" and pair[1][:1] not in "[{"
        )

    records = Counter(
        (table, path, extract_scalars(zip(names, values, strict=False)))
        for table, path, names, values in run_duckdb_query(
            odd_dir, valid_records_sql
        ).fetchall()
    )
    samples = discovery.dry_run_sample(spark, odd_dir).collect()
    sampled_records = [
        (s.table_name, s.rel_path, extract_scalars(json.loads(s.record).items()))
        for s in samples
    ]
    assert Counter(sampled_records) <= records
    row_counts = Counter(table for table, _, _ in records.elements())
    expected_ids = [
        (table, n + 1)
        for table, count in row_counts.items()
        for n in range(min(count, 3))
    ]
    assert sorted((s.table_name, s.sample_no) for s in samples) == sorted(expected_ids)
    assert all(name in s.table_schema for s in samples for name in json.loads(s.record))
