"""Predict which initial reports will soon be revised, so that their figures can be marked provisional."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.feed import ARRIVAL_ORDER
from starmart.functions.dates import reporting_lag_days, interval
from starmart.operators.keyed import top_per_key
from starmart.operators.totals import filter_dated_rows
from starmart.runtime import materialize
from starmart.star import DISTRICT

REVISION_WINDOW = timedelta(hours=168)

# Smoothing weight: a district's revision rate is shrunk toward the overall rate by this many pseudo-observations.
PRIOR_REPORTS = 4


def first_reports(updates: DataFrame) -> DataFrame:
    """Return the first update per district and day, flagged ``revised`` if another followed within the window."""
    report_key = ["district_id", "date"]
    arrivals = (
        filter_dated_rows(updates, [DISTRICT])
        .select(*report_key, *ARRIVAL_ORDER)
        .distinct()
    )
    first_two = top_per_key(
        arrivals, report_key, [F.col(name) for name in ARRIVAL_ORDER], 2, "turn"
    )
    within_window = F.max("received_at") <= F.min("received_at") + interval(
        REVISION_WINDOW
    )
    return first_two.groupBy(*report_key).agg(
        F.min_by("update_id", "turn").alias("update_id"),
        F.min("received_at").alias("received_at"),
        ((F.count("*") == 2) & within_window).alias("revised"),
    )


def revision_risk(updates: DataFrame, start_date: date, days: int = 7) -> DataFrame:
    """Return predicted risk and actual outcome for first reports received in the ``days`` days from ``start_date``.

    To avoid data leakage, the logistic regression is trained only on reports whose revision window closed
    before ``start_date``. Its features are whether a report arrived on the day it covers, whether that day
    falls on a weekend, and the district's historical revision rate.
    """
    start = F.lit(start_date).cast("timestamp_ntz")
    received = F.col("received_at")
    reports = materialize(first_reports(updates))
    training_df = reports.filter(received + interval(REVISION_WINDOW) < start)
    scoring_df = reports.filter(
        (received >= start) & (received < start + interval(timedelta(days=days)))
    )

    count_aggs = [F.count("*").alias("seen"), F.count_if("revised").alias("changed")]
    num_reports, num_revised = training_df.agg(*count_aggs).first()
    base_rate = (num_revised + 1) / (num_reports + 2)
    district_stats = training_df.groupBy("district_id").agg(*count_aggs)
    risk = (
        _fit(training_df.join(district_stats, "district_id"), base_rate)
        if 0 < num_revised < num_reports
        else F.lit(base_rate)
    )
    with_stats = scoring_df.join(district_stats, "district_id", "left").fillna(
        0, ["seen", "changed"]
    )
    return with_stats.select(
        "update_id", "district_id", "date", risk.alias("risk"), "revised"
    )


def _features(base_rate: float) -> list[Column]:
    smoothed_rate = (F.col("changed") + PRIOR_REPORTS * base_rate) / (
        F.col("seen") + PRIOR_REPORTS
    )
    is_same_day = reporting_lag_days() <= 0
    is_weekend = F.weekday("date") >= 5
    return [
        is_same_day.cast("double"),
        is_weekend.cast("double"),
        F.log(smoothed_rate / (1 - smoothed_rate)),
    ]


def _fit(training_df: DataFrame, base_rate: float) -> Column:
    """Fit the model and return its predicted probability as a column expression."""
    label = F.col("revised").cast("int")
    # Exclude each report's own outcome from its district's rate to avoid target leakage.
    leave_one_out = training_df.withColumns(
        {"seen": F.col("seen") - 1, "changed": F.col("changed") - label}
    )
    features = _features(base_rate)
    # Collapse reports with identical features and label into one weighted example to speed up solver iterations.
    weighted = materialize(
        leave_one_out.groupBy(
            F.array(*features).alias("features"), label.alias("label")
        ).count()
    )
    estimator = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
    model = estimator.fit(weighted.withColumn("features", array_to_vector("features")))
    logit = model.intercept + sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-logit))
