"""Small synthetic corpora and naive reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable, Mapping
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """a b bucket component copies count good kept key line node order rank row size
    target term weight""".split()
)


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of texts by ID, with extra conflicting columns."""
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return with_conflicting_columns(df)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate words with a Zipf-like distribution: a few are common and many are rare."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def random_text(rng: random.Random, num_sentences: int) -> str:
    """Generate text made of ten-word sentences."""
    return " ".join(" ".join(random_words(rng, 10)) + "." for _ in range(num_sentences))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with new words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def shingle_set(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to its connected component by checking all pairs."""
    labels = {node: node for node in nodes}
    for a, b in combinations(labels, 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted([labels[a], labels[b]])
            labels.update(
                {node: low for node, label in labels.items() if label == high}
            )
    return labels


def run_reference_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the documents table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(statement).to_arrow_table()
