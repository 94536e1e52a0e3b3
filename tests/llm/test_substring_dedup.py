"""Tests for suffix sorting, and for substring deduplication against brute-force window counts."""

import hashlib
import os.path
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from tapweave.llm import suffix_array
from tapweave.llm.queries import repeated_passages
from tapweave.llm.substring_dedup import SubstringDedup
from tapweave.session import session_options
from tests.comparison import assert_rows_equal, sample_dir
from tests.llm.corpus import documents, generate_text, read_sample_rows

FRAGMENTS = [b"a", b"b", b"\0", b"\xff", b"abaabaabab", b"c" * 9, b"ponmlkjihgfed"]


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[pos : pos + window] for t in texts for pos in range(len(t) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                mask[pos : pos + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        retained = bytes(
            byte for byte, removed in zip(text, mask, strict=True) if not removed
        )
        results.append((doc_id, len(text), spans, retained))
    return results


def make_repetitive_corpus(window: int) -> list[tuple]:
    rng = random.Random(window)
    passage = generate_text(rng, window, "abcé€😀")
    snippet = generate_text(rng, window)[:window]
    texts = [
        generate_text(rng, rng.randrange(window)) + passage[rng.randrange(window) :]
        for _ in range(9)
    ]
    texts += [
        passage[: rng.randrange(2 * window)] + generate_text(rng, window)
        for _ in range(30)
    ]
    texts += [
        f"<{snippet}>",
        f"[{snippet}]",
        f"({snippet[1:]})",
        snippet[:50],
        snippet[50:],
    ]
    texts += [
        "z" * window,
        "y" * (window + 1),
        "\0" * 3 * window,
        "xw" * 40_000,
        None,
        "",
    ]
    long_text = generate_text(rng, 30_000)
    texts += [long_text + long_text[65_300:66_000] + "!", "short", "short"]
    rows = list(enumerate(texts))
    dup_text = generate_text(rng, window)
    return [
        *rows,
        (99, dup_text),
        (99, dup_text),
        (None, passage),
        (0, generate_text(rng, window)),
    ]


def rows_per_scan_batch(df: DataFrame) -> float:
    """Execute the query and return the mean rows per columnar batch of its main input."""
    with session_options(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "ColumnarToRow":
        node = node.children().head()
    metrics = node.metrics()
    return (
        metrics.apply("numOutputRows").value()
        / metrics.apply("numInputBatches").value()
    )


@pytest.mark.parametrize(
    "dedup", [SubstringDedup(), SubstringDedup(60, anchor_bytes=300)]
)
def test_deduplication_matches_brute_force(spark, dedup):
    rows = make_repetitive_corpus(dedup.window)
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in dedup.apply(documents(spark, rows)).collect()
    ]
    assert Counter(actual) == Counter(brute_force(rows, dedup.window))


def test_sample_data_matches_brute_force(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows("sf0.001", "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force(rows, 400)
    ]
    assert_rows_equal(repeated_passages(spark, sample_dir("sf0.001")), expected)


def test_empty_input_returns_no_rows(spark):
    assert SubstringDedup().apply(documents(spark, [])).count() == 0


@pytest.mark.parametrize(("session_rows", "most_rows"), [(4096, 64), (8, 8)])
def test_scan_batch_size_is_capped(spark, tmp_path, session_rows, most_rows):
    rows = [
        (doc_id, generate_text(random.Random(doc_id % 500), 100))
        for doc_id in range(600)
    ]
    documents(spark, rows).coalesce(1).write.parquet(
        path := str(tmp_path / "documents")
    )
    with session_options(
        spark, {"spark.sql.parquet.columnarReaderBatchSize": str(session_rows)}
    ):
        result = (
            SubstringDedup().apply(spark.read.parquet(path)).select("doc_id", "kept")
        )
        assert rows_per_scan_batch(result) <= most_rows
        actual = {row.doc_id: bytes(row.kept) for row in result.collect()}
    assert actual == {
        doc_id: retained for doc_id, _, _, retained in brute_force(rows, 400)
    }


@pytest.mark.parametrize(
    ("broadcast_limit", "task_bytes", "join"),
    [
        ("-1", 8_000_000, "ShuffledHashJoin"),
        ("-1", 1, "SortMergeJoin"),
        ("10m", 8_000_000, "BroadcastHashJoin"),
    ],
)
def test_uses_sort_merge_join_only_when_spans_exceed_memory_budget(
    spark, monkeypatch, broadcast_limit, task_bytes, join
):
    monkeypatch.setattr("tapweave.llm.tables.STORED_BYTES_PER_TASK", task_bytes)
    rows = make_repetitive_corpus(60)
    with session_options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        result = SubstringDedup(60, anchor_bytes=300).apply(documents(spark, rows))
        assert join in result._jdf.queryExecution().executedPlan().toString()
        actual = [
            (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
            for row in result.collect()
        ]
    assert Counter(actual) == Counter(brute_force(rows, 60))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
def test_suffix_and_lcp_arrays_match_brute_force(parts):
    content = b"".join(parts) + b"\xff"
    text = np.frombuffer(content, np.uint8)
    order = suffix_array.sort_suffixes(text, len(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda start: content[start:])
    suffixes = [content[start:].partition(b"\xff")[0] for start in order]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        suffix_array.common_prefix_lengths(text, order, 0xFF).tolist() == expected_lcp
    )


def test_suffix_sort_reaches_requested_depth_with_small_memory_budget(monkeypatch):
    monkeypatch.setattr(suffix_array, "KEY_BYTES", 1)
    rng = random.Random(3)
    content = "".join(
        rng.choices([generate_text(rng, 9), generate_text(rng, 9), "m" * 70], k=80)
    ).encode()
    order = suffix_array.sort_suffixes(np.frombuffer(content, np.uint8), 100)
    prefixes = [content[start : start + 100] for start in order]
    assert prefixes == sorted(
        content[start : start + 100] for start in range(len(content))
    )
