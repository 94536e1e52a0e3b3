"""Tests for each stage of the corpus pipeline. The credential in the test data is fake."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tapweave.llm.encoding import TextEncoder
from tapweave.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpus import documents, read_sample_rows


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    sample = [
        tuple(row.values())[:4] for row in read_sample_rows("sf0.001", "documents")
    ]
    doc_id, text, lang, source = max(sample, key=lambda row: len(set(row[1].split())))
    reversed_text = " ".join(reversed(text.split()))
    injected_rows = [
        (1001, text + " and more", lang, source),
        *[(1002, f"{reversed_text} password=made-up-value", None, None)] * 2,
        (1003, "12345 67890", lang, source),
        (1004, "これは別の言語です", None, source),
        (1005, None, None, None),
        (None, " ".join(sorted(text.split()) * 20), lang, source),
    ]
    docs = documents(spark, sample + injected_rows)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or tuple(docs.columns) == DOCUMENT_COLUMNS
        results[name] = docs.collect()
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in results.items()}

    assert ids["language_id"].keys() == {row[0] for row in sample} | {1001, 1002, None}
    assert 1001 not in ids["jaccard_join"] and max(ids["jaccard_join"].values()) == 1
    assert ids["secret_scan"] == ids["jaccard_join"]
    masked = next(row for row in results["secret_scan"] if row.doc_id == 1002)
    assert masked == (
        1002,
        f"{reversed_text} password=[SECRET]",
        lang,
        None,
        len(masked.text),
    )
    assert ids["source_mix"].keys() < ids["secret_scan"].keys()
    assert max(ids["source_mix"].values()) == 3
    assert (
        Counter(row.doc_id for row in results["packing"] if row.piece == 0)
        == ids["source_mix"]
    )


def test_packing_preserves_all_tokens(spark, tmp_path):
    rows = [
        (1, "one short text"),
        (2, "a longer text " * 2000),
        (3, ""),
        (4, " a" * 4095),
    ]
    packed = corpus_pipeline.pack(spark, documents(spark, rows), str(tmp_path))
    pieces = packed.orderBy("start").collect()
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in pieces)
    for doc_id, text in rows:
        doc_pieces = [row for row in pieces if row.doc_id == doc_id]
        assert [row.piece for row in doc_pieces] == list(range(len(doc_pieces)))
        token_ids = np.frombuffer(
            b"".join(row.ids for row in doc_pieces), "<u4"
        ).tolist()
        assert token_ids == [*TextEncoder().encode(pa.array([text]))[0].tolist(), 0]


@pytest.mark.parametrize(
    ("rows", "pieces"), [([], 0), ([(1, "one short text"), (2, None)], 1)]
)
def test_pipeline_handles_empty_and_minimal_input(spark, tmp_path, rows, pieces):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == pieces
