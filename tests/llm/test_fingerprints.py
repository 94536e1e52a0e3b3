"""Tests for syncmer anchors against a brute-force reference that checks every k-mer."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tapweave.llm.fingerprints import (
    Syncmers,
    compare_edits,
    document_anchors,
    fingerprint_documents,
    locate_passage,
)
from tapweave.llm.ordering import range_partition_by_key
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, generate_text


def spark_hash(text: str) -> int:
    return int.from_bytes(xxh64_digest(text.encode("utf-32-be"), 42), signed=True)


def anchors(text: str | None, syncmers: Syncmers = Syncmers()) -> list[tuple[int, int]]:
    k, s = syncmers.k, syncmers.s
    if not text:
        return []
    smer_hashes = [spark_hash(text[pos : pos + s]) for pos in range(len(text) - s + 1)]
    return [
        (pos, spark_hash(text[pos : pos + k]))
        for pos in range(len(text) - k + 1)
        if min(smer_hashes[pos : pos + k - s + 1])
        in (smer_hashes[pos], smer_hashes[pos + k - s])
    ] or [(0, spark_hash(text))]


def fingerprint(text: str | None) -> list[int]:
    return sorted({value % 2**64 >> 32 for _, value in anchors(text)})


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    texts = [
        None,
        "",
        "x",
        "a" * 200,
        generate_text(rng, 300, "aé€😀﻿"),
        generate_text(rng, 5000),
    ]
    texts += [
        generate_text(rng, 2000)[:length] for length in (56, 57, 58, 4127, 4128, 4129)
    ]
    return [*enumerate(texts), (4, texts[4]), (None, generate_text(rng, 50))]


@pytest.mark.parametrize("syncmers", [Syncmers(), Syncmers(5, 2)])
def test_anchors_match_brute_force(spark, syncmers):
    rows = make_edge_case_rows()
    expected = [
        (doc_id, *anchor) for doc_id, text in rows for anchor in anchors(text, syncmers)
    ]
    assert_rows_equal(document_anchors(documents(spark, rows), syncmers), expected)


def test_duplicate_rows_produce_one_fingerprint(spark):
    actual = fingerprint_documents(documents(spark, make_edge_case_rows())).collect()
    assert dict(actual) == {
        doc_id: fingerprint(text) for doc_id, text in make_edge_case_rows()
    }
    assert len(actual) == len(set(make_edge_case_rows()))


def test_locates_passage_regardless_of_surrounding_text(spark):
    rng = random.Random(2)
    passage = generate_text(rng, 60)
    filler = generate_text(rng, 900)
    rows = [(1, filler + passage + "!"), (2, passage[100:] + filler), (3, filler)]
    actual = locate_passage(documents(spark, rows), passage)
    assert_rows_equal(actual.select("doc_id", "shift"), [(1, len(filler)), (2, -100)])


def test_short_texts_keep_their_syncmers(spark):
    rows = [
        (n, generate_text(random.Random(n), 100)[: 25 + n % 35]) for n in range(140)
    ]
    expected = [(doc_id, *anchor) for doc_id, text in rows for anchor in anchors(text)]
    assert_rows_equal(document_anchors(documents(spark, rows)), expected)


@pytest.mark.parametrize("length", [1, 10, 33, 45, 56])
def test_locates_short_passage_in_longer_text(spark, length):
    rng = random.Random(3)
    passage = ("😀(" + generate_text(rng, 60))[:length]
    filler = generate_text(rng, 100)
    rows = [(1, filler + passage + filler), (2, passage), (3, filler), (4, None)]
    actual = locate_passage(documents(spark, rows), passage)
    assert_rows_equal(actual.select("doc_id", "shift"), [(1, len(filler)), (2, 0)])


def test_compare_edits_matches_reference_without_extra_shuffle(spark):
    def jaccard_similarity(left_text: str, right_text: str) -> float:
        left = set(fingerprint(left_text))
        right = set(fingerprint(right_text))
        return len(left & right) / len(left | right) if left | right else 1.0

    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()[:-2]]
    docs = documents(spark, make_edge_case_rows()[:-2]).withColumn(
        "edited_text", F.substring("text", 1, 900)
    )
    actual = compare_edits(range_partition_by_key(docs, ["doc_id"], ring=True))
    expected = [
        (
            doc_id,
            len(text),
            hashlib.sha256(text[:900].encode()).hexdigest(),
            *(
                "".join(f"{value:08X}" for value in fingerprint(t))
                for t in (text, text[:900])
            ),
            jaccard_similarity(text, text[:900]),
            jaccard_similarity(text, rows[doc_id - 1][1]),
        )
        for doc_id, text in rows
    ]
    assert (
        actual._jdf.queryExecution().executedPlan().toString().count("hashpartitioning")
        == 0
    )
    assert_rows_equal(actual, expected)


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, []).withColumn("edited_text", F.col("text"))
    assert (
        compare_edits(range_partition_by_key(docs, ["doc_id"], ring=True)).count() == 0
    )
