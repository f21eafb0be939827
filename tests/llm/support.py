"""Helpers that build small corpora for the corpus operator tests. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

# Covers null, empty and blank values, unusual whitespace, non-ASCII text, a very long word and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "One\x0btwo\x0cTHREE\x00four\x1ffive",
    "İstanbul ÉCOLE école\u00a0no\u2003break 😀 中文",
    "x" * 70_000,
    " ".join(f"w{i % 5003}" for i in range(40_000)),
]


def prose(rng: random.Random, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate a text of random words with one to three syllables each."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(column_names)
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, map(list, columns)))), schema
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(column_names.split(), F.lit("clash")))
