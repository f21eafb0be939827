"""Tests for URL parsing, rule matching and the n-gram model. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from starmart.llm.queries import URL_RULES
from starmart.llm.urls import (
    UrlModel,
    UrlRule,
    fit_url_model,
    classify_urls,
    generate_synthetic_urls,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import final_plan, rows_of

PAGES_SCHEMA = "page_id bigint, url string"
BLOCK_ALL_MODEL = UrlModel(1.0, [0.0])


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(generate_synthetic_urls(spark))


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    expected_by_url = {
        "https://Example.COM/en/A?x=/#y": (
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://a.com/": ("example.com", "", None, "block"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "block"),
        "x://net/fr/1\n2#z": ("net", "/fr/1\n2", "net/fr/", "block"),
        "://É.net/es": ("É.net", "/es", None, "block"),
        "http://com/" + "x" * 50_000: ("com", "/" + "x" * 50_000, "com/", "allow"),
        "example.com/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages_df = with_conflicting_columns(
        table(spark, [*enumerate(expected_by_url)] * 2, PAGES_SCHEMA),
        "host path rule verdict score",
    )
    actual = rows_of(classify_urls(pages_df, BLOCK_ALL_MODEL, URL_RULES))
    assert [row[1:5] for row in actual] == [
        expected for expected in expected_by_url.values() for _ in range(2)
    ]


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [UrlRule("block", "org", "/ab"), UrlRule("allow", "a.org")]
    rules += [UrlRule("allow", "b.org"), UrlRule("block", "b.org")]
    pages_df = table(
        spark, [(1, "http://a.org/ab"), (2, "http://b.org/")], PAGES_SCHEMA
    )
    assert rows_of(
        classify_urls(pages_df, BLOCK_ALL_MODEL, rules), "rule", "verdict"
    ) == [("a.org/", "allow"), ("b.org/", "block")]


def test_held_out_accuracy(spark, model):
    held_out_df = (
        generate_synthetic_urls(spark, 4000)
        .subtract(generate_synthetic_urls(spark))
        .withColumnRenamed("blocked", "page_id")
    )
    is_correct = (F.col("verdict") == "block") == (F.col("page_id") == 1)
    assert (
        classify_urls(held_out_df, model).agg(F.avg(is_correct.cast("int"))).first()[0]
        > 0.97
    )


def test_sample_spam_hosts_are_blocked_without_python_udf_or_shuffle(
    spark, model, medium_dir
):
    classified_df = classify_urls(
        spark.read.parquet(f"{medium_dir}/pages.parquet"), model
    )
    is_spam = F.col("host").rlike("casino|bets|pills|ads-|spam|adult")
    assert rows_of(classified_df.select(is_spam, "verdict").distinct()) == [
        (False, "allow"),
        (True, "block"),
    ]
    assert not any(
        operator in final_plan(classified_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


@pytest.mark.parametrize(
    "labelled, verdict", [([], "allow"), ([("http://a/", None), (None, 1)], "block")]
)
def test_handles_insufficient_labels_and_empty_input(spark, labelled, verdict):
    fitted_model = fit_url_model(table(spark, labelled, "url string, blocked int"))
    assert rows_of(
        classify_urls(table(spark, [(1, "http://b/")], PAGES_SCHEMA), fitted_model),
        "verdict",
    ) == [(verdict,)]
    assert classify_urls(table(spark, [], PAGES_SCHEMA), fitted_model).isEmpty()
