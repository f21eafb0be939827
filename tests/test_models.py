"""Tests for the models using brute-force references, held-out data and injected anomalies."""

import math
import random
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from starmart.models import anomalies, curves, growth, queries, revisions
from starmart.sources.datasets import read_dataset
from tests.support import make_dataframe, make_report, rows_of, update

LAST_TRAINING_DATE = date(2025, 1, 12)
FIRST_SCORED_DAY = datetime(2025, 2, 10)


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def brute_force_coverage(
    districts: list[dict[date, int]],
) -> dict[date, tuple[int, float]]:
    def safe_divide(numerator, denominator):
        return numerator / denominator if denominator else 0

    totals = Counter()
    for daily_counts in districts:
        totals.update(daily_counts)
    factors = dict.fromkeys(totals, 1)
    for _ in range(10):
        weighted = [
            (
                daily_counts,
                safe_divide(
                    sum(daily_counts.values()),
                    sum(factors[day] for day in daily_counts),
                ),
            )
            for daily_counts in districts
        ]
        factors = {
            day: safe_divide(
                totals[day],
                sum(weight for daily_counts, weight in weighted if day in daily_counts),
            )
            for day in totals
        }
    date_ranges = [
        (min(daily_counts), max(daily_counts), weight)
        for daily_counts, weight in weighted
    ]
    return {
        day: (
            totals[day],
            factors[day]
            * sum(w for first, last, w in date_ranges if first <= day <= last),
        )
        for day in totals
    }


def test_forecast_ignores_rows_after_cutoff(spark, sample_dir):
    feed_df = read_dataset(spark, sample_dir, "staged_counts")
    cutoff = date(2024, 6, 5)
    with_future_data, without_future_data = (
        rows_of(growth.forecast_week(df, cutoff))
        for df in (feed_df, feed_df.filter(f"tanggal <= '{cutoff}'"))
    )
    assert with_future_data and [row[2] for row in with_future_data] == pytest.approx(
        [row[2] for row in without_future_data], rel=1e-12
    )


def test_curves_cluster_by_shape_regardless_of_scale(spark):
    curve_params = {1: (3, 1), 2: (3, 7), 3: (9, 1)}
    rows = [
        make_report(
            f"2024-{month:02}-01",
            code,
            suspect_diisolasi=scale * (10 if month == peak_month else 1),
        )
        for code, (peak_month, scale) in curve_params.items()
        for month in range(1, 13)
    ]
    base_cluster, scaled_cluster, shifted_cluster = (
        row[3] for row in rows_of(curves.cluster_curves(make_dataframe(spark, rows)))
    )
    assert base_cluster == scaled_cluster != shifted_cluster


def test_revision_risk_has_no_target_leakage(spark, medium_dir):
    updates_df = read_dataset(spark, medium_dir, "feed_updates")
    with_future_data = rows_of(
        revisions.revision_risk(updates_df, FIRST_SCORED_DAY.date()),
        "update_id",
        "risk",
    )
    is_historical_or_scored = F.expr(
        "received_at < TIMESTAMP_NTZ '2025-02-10'"
    ) | F.col("update_id").isin([row[0] for row in with_future_data])
    without_future_data = rows_of(
        revisions.revision_risk(
            updates_df.filter(is_historical_or_scored), FIRST_SCORED_DAY.date()
        ),
        "update_id",
        "risk",
    )
    assert dict(without_future_data) == pytest.approx(dict(with_future_data), rel=1e-6)


def test_revision_window_is_end_inclusive_and_needs_no_history(spark):
    original = update(1, "2025-02-10")
    duplicate = update(5, "2025-02-16 23:59:59", kode_kab=103)
    other_updates = [
        update(2, "2025-02-17"),
        update(3, "2025-02-10", kode_kab=102),
        update(4, "2025-02-17 00:00:01", kode_kab=102),
    ]
    scored_df = revisions.revision_risk(
        make_dataframe(
            spark, [original, duplicate, duplicate, *other_updates], "feed_updates"
        ),
        FIRST_SCORED_DAY.date(),
    )
    assert rows_of(scored_df, "update_id", "revised", "risk") == [
        (1, True, 0.5),
        (3, False, 0.5),
        (5, False, 0.5),
    ]


def test_injected_anomalies_score_higher_than_province_wide_spike(spark):
    rng = random.Random(5)
    rows = {
        (code, day): make_report(
            f"2024-03-{day:02}",
            code,
            suspect_diisolasi=rng.randint(15, 25) * (20 if day == 20 else 1),
        )
        for code in range(12)
        for day in range(1, 32)
    }
    rows[3, 5]["suspect_diisolasi"] = 400
    rows[4, 9]["probable_meninggal"] = 60
    rows[5, 12]["closecontact_discarded"] = -3
    scored_df = anomalies.anomaly_scores(make_dataframe(spark, list(rows.values())))
    top_anomalies = sorted(scored_df.collect(), key=lambda row: -row.score)[:3]
    assert {
        (row.district_id, row.date.day, row.status_detail, row.reported)
        for row in top_anomalies
    } == {
        (3, 5, "suspect_diisolasi", 400),
        (4, 9, "probable_meninggal", 60),
        (5, 12, "closecontact_discarded", -3),
    }
    assert 15 < next(row.expected for row in top_anomalies if row.district_id == 3) < 25


def test_isolated_outliers_rank_highest(spark):
    rows = [
        make_report(f"2024-03-{day:02}", code, suspect_diisolasi=20)
        for code in range(4)
        for day in range(1, 11)
    ]
    report_without_history = make_report("2024-03-05", 9)
    report_after_gap = make_report("2024-08-01", 0)
    rows += [
        row | {"suspect_diisolasi": 3_000_000_000}
        for row in (report_without_history, report_after_gap)
    ]
    top_anomalies = sorted(
        anomalies.anomaly_scores(make_dataframe(spark, rows)).collect(),
        key=lambda row: -row.score,
    )[:2]
    assert {
        (row.district_id, row.date.month, round(row.expected)) for row in top_anomalies
    } == {(9, 3, 20), (0, 8, 20)}
