"""Tests for source mixing: targets against a reference redistribution, and even interleaving."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapweave.llm.mixing import mix_sources, repeating_weights
from tapweave.llm.queries import source_mix
from tests.comparison import assert_rows_equal, sample_dir
from tests.llm.corpus import documents, generate_text, read_sample_rows, split_words


def compute_redistributed_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = (
        ["A"] * 600 + ["a"] * 3 + ["é"] * 80 + ["￿"] * 90 + ["😀"] * 200 + [None] * 60
    )
    rows = [
        (n, generate_text(rng, rng.randrange(30)), "en", source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, None, ""),
        (-2, " \n", "en", "a"),
        (None, "a\xa0b\x0bc", "en", None),
    ]
    return [*rows, *edge_cases, (-3, generate_text(rng, 9000), "en", "A")]


def assert_targets_met(actual: list, rows: list[tuple]) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    targets = compute_redistributed_targets(sizes)
    assert Counter(row[:2] for row in actual) == {
        (r[0], len(split_words(r[1]))): 1 for r in rows
    }
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.501)


def test_targets_are_met_regardless_of_row_order_partitioning_and_duplicates(spark):
    rows = make_skewed_corpus()
    actual = (
        mix_sources(documents(spark, rows), repeating_weights([1, 2, 3]))
        .taken()
        .collect()
    )
    assert_targets_met(actual, rows)
    reordered_docs = documents(spark, rows[::-1] + rows[:50]).repartition(5)
    assert_rows_equal(
        mix_sources(reordered_docs, repeating_weights([1, 2, 3])).taken(), actual
    )


def test_sample_data_meets_targets(spark):
    rows = [tuple(row.values())[:4] for row in read_sample_rows("sf0.001", "documents")]
    assert_targets_met(source_mix(spark, sample_dir("sf0.001")).collect(), rows)


def test_every_schedule_prefix_tracks_target_proportions(spark):
    docs = documents(spark, make_skewed_corpus())
    mix = mix_sources(docs, repeating_weights([1, 2, 3]), block_words=8)
    slots = mix.schedule.groupBy("slot", "source").agg(F.sum("words").alias("words"))
    slots = slots.orderBy("slot").collect()
    totals = Counter(slot.source for slot in slots)
    cumulative = Counter()
    assert len({slot.slot for slot in slots}) == len(slots) > 2000
    assert sum(slot.words != 8 for slot in slots) <= len(totals)
    for count, slot in enumerate(slots, 1):
        cumulative[slot.source] += 1
        assert all(
            abs(cumulative[src] - count * n / len(slots)) < 5
            for src, n in totals.items()
        )


def test_whole_documents_are_upsampled_or_dropped(spark):
    rows = [
        (1, "a b", "en", "small"),
        (2, "a b c d e f", "en", "large"),
        (3, "a b c d", "en", "x"),
    ]
    docs = documents(spark, rows + rows[:1])
    weight = F.when(F.col("source") == "small", 5).when(F.col("source") == "large", 1)
    mixed = mix_sources(docs, weight).whole_documents(docs)
    assert mixed.columns == docs.columns
    assert_rows_equal(
        mixed.select("doc_id", "text", "lang", "source"), rows[:1] * 3 + rows[1:2]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_has_zero_targets_and_counts(spark, rows):
    actual = mix_sources(documents(spark, rows), F.lit(1)).taken()
    assert_rows_equal(
        actual.select("doc_id", "target", "taken"), [(r[0], 0.0, 0) for r in rows]
    )
