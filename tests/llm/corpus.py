"""Test corpus builders and reference implementations of the corpus operators."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import read_reference_sql, sample_dir

# Column names that the operators use internally.
CLASHING_NAMES = (
    "anchor band block borrowed bytes cell content copies digest draw first hash host id key "
    "key_range kept length node offset owner path piece place rank row score secrets size start"
).split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names. They must not affect any result."""
    return df.withColumns({name: F.lit("other") for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang, source)` rows."""
    full_rows = [(*(*row, "en", "web")[:4], len(row[1] or "")) for row in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_clashing_columns(
        spark.createDataFrame(full_rows, schema).repartition(3)
    )


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words separated by single spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_sample_rows(scale: str, table: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(Path(sample_dir(scale), f"{table}.parquet")).to_pylist()


def fetch_reference_rows(scale: str, name: str) -> list[tuple]:
    """Run the reference query `name` against the sample documents and return the rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir(scale)}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(read_reference_sql("llm", name)).fetchall()


def brute_force_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Return each row's degree and its connected component's minimum ID by checking all pairs."""
    degrees, labels = [0] * len(ids), list(range(len(ids)))
    for i, j in combinations(range(len(ids)), 2):
        if has_edge(i, j):
            degrees[i] += 1
            degrees[j] += 1
            if labels[i] != labels[j]:
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    min_ids = {}
    for label, row_id in zip(labels, ids, strict=True):
        if row_id is not None:
            min_ids[label] = min(row_id, min_ids.get(label, row_id))
    return [
        (degree, min_ids.get(label))
        for degree, label in zip(degrees, labels, strict=True)
    ]
