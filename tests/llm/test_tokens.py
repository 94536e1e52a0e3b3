"""Test encoding, packing and token counts against tokenizing each full text directly."""

import json
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tapweave.llm import encoding
from tapweave.llm.packing import pack_sequences, packing_layout
from tapweave.llm.packing_plan import plan_packing
from tapweave.llm.queries import packed_pieces, sentence_tokens
from tapweave.llm.token_counts import (
    count_field_tokens,
    count_tokens,
    sentence_sections,
)
from tests.comparison import assert_rows_equal, measure_shuffle_bytes, sample_dir
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)

TOKENIZER_FILE = Path(os.environ["TOKENIZER_DIR"], encoding.DEFAULT_TOKENIZER)
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_FILE))
ENCODER = encoding.TextEncoder()
FRAGMENTS = [*" \t\n\x1c\x85\xa0  　aé1!'語😀", " ", "'s", "the", "<|endoftext|>"]


def ids_of(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5)
)
def test_word_level_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(["skipped", *texts], pa.string()).slice(1))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_BYTES", 500)
    for seed in range(5):
        text = generate_text(random.Random(seed), 40, "abc")
        assert ENCODER.encode(pa.array([text]))[0].tolist() == ids_of(text)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, *",._|<\0\r×àЖZ", "\n\n", "'ll"]), max_size=40
    )
)
def test_encoding_handles_punctuation_newlines_and_control_bytes(fragments):
    text = "".join(fragments)
    assert ENCODER.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_plain_word_is_tokenized_once_without_regex_regardless_of_delimiter():
    encoder, calls = encoding.TextEncoder(), []
    tokenizer = encoder._tokenizer

    def record_call(texts, **options):
        tokenizer.pre_tokenizer = spy.pre_tokenizer
        calls.extend([spy.pre_tokenizer.use_regex] * "".join(texts).count("tramway"))
        return tokenizer.encode_batch_fast(texts, **options)

    spy = SimpleNamespace(
        encode_batch_fast=record_call, pre_tokenizer=tokenizer.pre_tokenizer
    )
    encoder._tokenizer = spy
    text = "One tramway and a tramway, a tramway.\nA tramway\nor no tramway?"
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)
    assert calls == [False]


@pytest.mark.parametrize(
    "added", ["a,b", "a\nb", "b\0", "ram", AddedToken("a", single_word=True)]
)
def test_added_tokens_match_full_text_encoding(tmp_path, added):
    tokenizer = Tokenizer.from_file(str(TOKENIZER_FILE))
    tokenizer.add_tokens([added])
    tokenizer.save(str(tmp_path / "added.json"))
    text = "one a,b and a\nb tram b a_b a1 b\0"
    ids, _ = encoding.TextEncoder(str(tmp_path / "added.json")).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text).ids


def test_words_are_encoded_separately_when_ignore_merges_is_set(tmp_path):
    config = json.loads(TOKENIZER_FILE.read_text("utf-8"))
    config["model"] |= {"ignore_merges": True, "merges": []}
    (tmp_path / "whole.json").write_text(json.dumps(config))
    ids, _ = encoding.TextEncoder(str(tmp_path / "whole.json")).encode(
        pa.array(["the last stop"])
    )
    assert ids.tolist() == ids_of("the last stop")


def test_rejects_tokenizer_with_normalizer(tmp_path):
    config = json.loads(TOKENIZER_FILE.read_text("utf-8")) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        encoding.TextEncoder(str(tmp_path / "lower.json"))


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_packing_plan_uses_every_piece_once(histogram):
    piece_counts = Counter()
    for pattern in plan_packing(histogram, 40):
        assert sum(length * count for length, count in pattern.pieces.items()) <= 40
        piece_counts.update(
            {length: n * pattern.sequences for length, n in pattern.pieces.items()}
        )
    assert piece_counts == histogram


@pytest.mark.parametrize(
    "histogram",
    [{7: 1, 6: 1, 5: 2, 4: 1, 3: 1}, {6: 1, 5: 3, 3: 3}],
    ids=["pair", "triple"],
)
def test_complement_matching_finds_exact_fits_missed_by_best_fit(histogram):
    assert sum(pattern.sequences for pattern in plan_packing(histogram, 15)) == 2


def test_packing_preserves_all_document_tokens(spark):
    rng = random.Random(1)
    rows = [(n, generate_text(rng, rng.randrange(40))) for n in range(150)]
    rows += [
        (200, None),
        (201, ""),
        (202, generate_text(rng, 30_000)),
        (None, "no id"),
        rows[0],
        rows[0],
    ]
    rows += [(300 + length, " a" * length) for length in (62, 63, 64, 127)]
    sequences = pack_sequences(
        documents(spark, rows), encoding.TextEncoder(), 64, 0
    ).collect()
    actual, expected = Counter(), Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) <= 64
        for offset, doc_id, start, length in sequence.pieces:
            actual[doc_id, start, *ids[offset : offset + length]] += 1
    for doc_id, text in rows:
        ids = [*ids_of(text), 0]
        for end in range(len(ids), 0, -64):
            expected[doc_id, max(end - 64, 0), *ids[max(end - 64, 0) : end]] += 1
    assert actual == expected


@pytest.mark.parametrize(("tokens", "bytes_per_token"), [(1024, 5), (4096, 0.1)])
def test_packing_shuffles_only_short_pieces_with_compact_ids(
    spark, tokens, bytes_per_token
):
    docs_df = documents(spark, [(n, " a" * (tokens - 1)) for n in range(20)])
    sequences_df = pack_sequences(docs_df, encoding.TextEncoder(), 2048, 0)
    assert measure_shuffle_bytes(sequences_df) < 20 * tokens * bytes_per_token


def test_packing_assigns_contiguous_sequence_ids_and_preserves_token_ids_over_16_bits(
    spark,
):
    docs_df = documents(spark, [(n, " a" * n) for n in range(40)]).repartition(3)
    sequences = pack_sequences(docs_df, encoding.TextEncoder(), 8, 70_000).collect()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    ids = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert Counter(ids) == {70_000: 40, ids_of(" a")[0]: sum(range(40))}


def test_sample_packing_is_contiguous_and_near_optimal(spark):
    ids = {
        row["doc_id"]: [*ids_of(row["text"]), 0]
        for row in read_sample_rows("sf0.01", "documents")
    }
    sequences = defaultdict(list)
    token_counts = Counter()
    for piece in (
        packed_pieces(spark, sample_dir("sf0.01")).orderBy("doc_id", "piece").collect()
    ):
        piece_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            token_counts[piece.doc_id],
            zlib.crc32(piece_ids),
        )
        token_counts[piece.doc_id] += piece.length
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert token_counts == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= 2048
    assert len(sequences) <= 1.005 * token_counts.total() / 2048 + 1


def count_reference_tokens(
    text: str, spans: list[tuple[int, int]], rule: str
) -> Counter:
    """Count total and boundary-crossing tokens per section using the tokenizer's offsets."""
    counts = Counter()
    for start, end in TOKENIZER.encode(text, add_special_tokens=False).offsets:
        overlaps = {
            span: min(end, span[1]) - max(start, span[0]) for span in sorted(spans)
        }
        candidates = [span for span, overlap in overlaps.items() if overlap > 0] or [
            None
        ]
        majority = max(candidates, key=overlaps.get)
        section = {
            "first": candidates[0],
            "last": candidates[-1],
            "majority": majority,
        }[rule]
        counts[section, "tokens"] += 1
        counts[section, "crossing"] += (
            section is not None and overlaps[section] < end - start
        )
    return counts


@pytest.mark.parametrize("rule", ["majority", "first", "last"])
def test_section_counts_match_brute_force(spark, rule):
    rng, rows, expected = random.Random(2), [], []
    for doc_id, size in enumerate([*range(3, 60), 20_000]):
        text = "".join(rng.choices([*FRAGMENTS, " international"], k=size))
        boundaries = sorted(rng.sample(range(len(text) + 1), min(len(text), 12)))
        spans = rng.sample(
            list(zip(boundaries, boundaries[1:])), len(boundaries) * 2 // 3
        )
        rows.append((doc_id, text, [("part", *span) for span in spans]))
        counts = count_reference_tokens(text, spans, rule)
        sections = [*enumerate(spans), *[(None, None)] * bool(counts[None, "tokens"])]
        expected += [
            (doc_id, n, counts[s, "tokens"], counts[s, "crossing"]) for n, s in sections
        ]
    schema = "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
    docs_df = with_clashing_columns(spark.createDataFrame(rows, schema))
    actual_df = count_tokens(docs_df, F.col("parts"), encoding.TextEncoder(), rule)
    assert_rows_equal(
        actual_df.select("doc_id", "section", "n_tokens", "n_crossing"), expected
    )


def test_out_of_bounds_and_overlapping_sections_are_clipped(spark):
    parts = [("late", 2, 99), ("early", -5, 3), None, ("reversed", 4, 1), (None, 1, 2)]
    rows = [
        (1, "a b c", parts),
        (2, None, parts[:1]),
        (3, "a b", None),
        *[(None, "", [])] * 2,
    ]
    schema = "doc_id long, text string, parts array<struct<name: string, start: int, end: int>>"
    docs_df = spark.createDataFrame(rows, schema).coalesce(1)
    actual_df = count_tokens(docs_df, F.col("parts"), encoding.TextEncoder())
    expected = [
        (1, 0, 1),
        (1, 1, 2),
        (1, 2, 0),
        (1, 3, 0),
        (1, 4, 0),
        (2, 0, 0),
        (3, None, 2),
    ]
    assert_rows_equal(
        actual_df.select("doc_id", "section", "n_tokens"),
        expected + [(None, None, 0)] * 2,
    )


def test_field_token_counts_use_concatenated_text(spark):
    rows = [(1, "inter", "national law"), (2, None, "law")]
    docs_df = spark.createDataFrame(rows, "doc_id long, title string, text string")
    actual_df = count_field_tokens(
        docs_df, ["title", "text"], encoding.TextEncoder(), separator=""
    )
    expected = [
        (1, "title", 0, 0),
        (1, "text", 2, 1),
        (2, "title", 0, 0),
        (2, "text", 1, 0),
    ]
    assert_rows_equal(
        actual_df.select("doc_id", "name", "n_tokens", "n_crossing"), expected
    )


def test_sample_sentence_counts_sum_to_document_totals(spark):
    grouped = sentence_tokens(spark, sample_dir("sf0.001")).groupBy("doc_id")
    totals_df = grouped.agg(F.sum("n_tokens"), F.sum(F.col("end") - F.col("start")))
    rows = read_sample_rows("sf0.001", "documents")
    assert_rows_equal(
        totals_df, [(r["doc_id"], len(ids_of(r["text"])), len(r["text"])) for r in rows]
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert packing_layout(docs_df, encoding.TextEncoder(), 64, 0).count() == 0
    assert (
        count_tokens(
            docs_df, sentence_sections(F.col("text")), encoding.TextEncoder()
        ).count()
        == 0
    )
