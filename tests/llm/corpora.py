"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "é😀 no break\x00\x1c\x85 ÉCOLE",
    "x" * 3000,
    "ha " * 900,
    "line one\n\nline one\n \n \nline one \nline one\r\nline one",
]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "key",
    "data",
    "_key",
    "_facts",
    "_source_0",
    "size",
    "count",
    "node",
    "label",
    "a.b",
]

_SYLLABLES = {
    "en": "th an er on re in ed nd ha at",
    "de": "sch ung ei ch ver ge ü ä tz be",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: Random, num_words: int, language: str = "en") -> str:
    syllables = _SYLLABLES[language].split()
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice("       \n")
        for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    words = split_words(text)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1).strip()
    return " ".join(words)


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text`, any `extra_schema` columns and `COLLIDING_COLUMNS`."""
    return with_colliding_columns(
        table(
            spark,
            f"doc_id long, text string{extra_schema and ', '}{extra_schema}",
            rows,
        )
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).select(
        "*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS)
    )


def make_rows_with_ids(texts: list[str | None]) -> list[tuple]:
    """Assign ids to `texts`, then append a null id, a duplicate id and a copy of the first row."""
    rows = list(enumerate(texts))
    return [
        *rows,
        (None, "a text without an id"),
        (1, "another text of id one"),
        rows[0],
    ]


def collect_records(result_df: DataFrame) -> list[dict]:
    """Collect an operator's result as dicts, asserting that `COLLIDING_COLUMNS` are unchanged."""
    rows = result_df.toArrow().to_pylist()
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
    return rows
