"""Allow or block URLs by rule, falling back to logistic regression on character n-grams.

Everything here is a DataFrame expression, so no Python runs on the executors. Classification is a single
projection without a shuffle: the rules and the weights are fixed-size literals.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.runtime import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NGRAM_SIZES = (3, 4, 5)

# Keywords for gambling, pharmacy spam, adult content, ad tracking, link farms and scams.
UNWANTED_WORDS = """
    casino poker bets betting slots jackpot roulette lottery pills viagra pharma steroids adult porn xxx escort
    ads adserver track tracker popunder clicks spam backlinks linkfarm warez keygen payday phishing replica
""".split()

# Keywords for benign sites.
BENIGN_WORDS = """
    news weather science history library museum journal research university health recipes garden travel theatre
    nature sports music books forum wiki docs education nation others northern learning online shelter table
    heritage station reading thinking island students internet general attention western handbook
""".split()


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """The log odds of blocking are ``intercept`` plus the weight of each hashed n-gram that is present."""

    intercept: float
    weights: list[float]


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), ASCII-lowercased; empty if absent."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1)
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``); empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def fit_url_model(
    labelled_urls: DataFrame, num_buckets: int = 1 << 15, reg_param: float = 0.001
) -> UrlModel:
    """Fit the model on rows of ``url`` and ``blocked`` (0 or 1).

    Unlabelled rows are skipped. If only one class is present, the model predicts it for every URL. With no
    labels, it allows every URL.
    """
    hashes = _ngram_hashes(url_host(F.col("url")), url_path(F.col("url"))).alias(
        "hashes"
    )
    label = F.col("blocked").cast("double").alias("label")
    examples = materialize(
        labelled_urls.filter("blocked IS NOT NULL").select(hashes, label)
    )
    classes = {
        row.label for row in examples.select("label").distinct().limit(3).collect()
    }
    if len(classes) < 2:
        return UrlModel(1.0 if classes == {1.0} else -1.0, [0.0])
    vectors = HashingTF(
        inputCol="hashes", outputCol="features", numFeatures=num_buckets
    ).transform(examples)
    model = LogisticRegression(
        family="binomial", regParam=reg_param, standardization=False, maxIter=25
    ).fit(vectors)
    return UrlModel(model.intercept, model.coefficients.toArray().round(6).tolist())


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each row of ``pages`` (page_id, url) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest match, or null), ``verdict`` (``allow`` or
    ``block``, from the matching rule or else the model) and ``score`` (the model's probability of blocking).

    Ties in rule length prefer the longer host, then a block rule. A URL that is null or lacks ``://`` has
    an empty host and path, matches no rule and is scored by the intercept alone. Duplicate rows are
    preserved.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule),
            reverse=True,
        )
    ]
    matched_rule = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
    parsed = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    scored = parsed.withColumns(
        {"rule": matched_rule, "score": _block_probability(host, path, model)}
    )
    verdict = F.coalesce(
        "rule.verdict", F.when(F.col("score") >= threshold, "block").otherwise("allow")
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        "score",
    )


def generate_synthetic_urls(spark: SparkSession, num_rows: int = 3000) -> DataFrame:
    """Generate training data (url, blocked) from the two keyword lists, for use when no labelled data exists.

    A third of the URLs have an unwanted word in their host or path. The rest use benign words, blends of
    them or pseudo-random strings, so that the model learns to allow unseen names.
    """

    def random_choice(options: Sequence[str | Column], salt: str) -> Column:
        return F.array(*map(F.lit, options))[
            F.pmod(F.xxhash64("id", F.lit(salt)), len(options))
        ]

    def make_benign_name(salt: str) -> Column:
        first_word = random_choice(BENIGN_WORDS, f"{salt} word")
        second_word = random_choice(BENIGN_WORDS, f"{salt} second")
        random_token = F.lower(
            F.conv(F.pmod(F.xxhash64("id", F.lit(salt)), 36**6), 10, 36)
        )
        return random_choice(
            [
                first_word,
                F.concat(first_word.substr(1, 4), second_word.substr(-3, 3)),
                random_token,
                random_token,
            ],
            f"{salt} kind",
        )

    is_blocked = F.col("id") % 3 == 0
    url_parts = {
        "topic": F.when(
            is_blocked, random_choice(UNWANTED_WORDS, "unwanted")
        ).otherwise(make_benign_name("topic")),
        "other": make_benign_name("other"),
        "domain": random_choice(
            ["example.com", "example.net", "example.org", "example", "test"], "domain"
        ),
        "section": random_choice(["", "en/", "de/", "fr/", "es/", "page/"], "section"),
    }
    templates = [
        "{0}.{2}/{3}",
        "{0}-{1}.{2}/{3}",
        "{1}-{0}.{2}/{3}",
        "{1}{0}.{2}/{3}",
        "{1}.{2}/{3}{0}/",
    ]
    candidates = [
        F.format_string(template.format("%1$s", "%2$s", "%3$s", "%4$s"), *url_parts)
        for template in templates
    ]
    url = F.concat(
        random_choice(
            ["https://", "https://www.", "http://m.", "https://blog."], "start"
        ),
        random_choice(candidates, "layout"),
        random_choice(["", "index.html", "1", "2024/"], "end"),
    )
    parts_df = spark.range(num_rows, numPartitions=1).withColumns(url_parts)
    return parts_df.select(url.alias("url"), is_blocked.cast("int").alias("blocked"))


def _ngram_hashes(host: Column, path: Column) -> Column:
    """Return the distinct character n-gram hashes of the host and path, using a different salt for each."""

    def hash_ngrams(text: Column, part: str, size: int) -> Column:
        ngrams = F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"))
        return F.transform(ngrams, lambda ngram: F.xxhash64(ngram, F.lit(part)))

    # Normalise host separators to dots, and prepend one so that the first word has the same boundary as the rest.
    texts = {
        "host": F.concat(F.lit("."), F.translate(host, "-_", "..")),
        "path": F.lower(path),
    }
    return F.array_distinct(
        F.concat(
            *(
                hash_ngrams(texts[part], part, size)
                for part in texts
                for size in _NGRAM_SIZES
            )
        )
    )


def _block_probability(host: Column, path: Column, model: UrlModel) -> Column:
    weights = F.from_json(F.lit(json.dumps(model.weights)), "array<double>")
    # HashingTF buckets numeric terms by their Murmur3 hash, which is what ``F.hash`` computes.
    log_odds = F.aggregate(
        _ngram_hashes(host, path),
        F.lit(float(model.intercept)),
        lambda acc, ngram_hash: acc
        + weights[F.pmod(F.hash(ngram_hash), len(model.weights))],
    )
    return 1 / (1 + F.exp(-log_odds))
