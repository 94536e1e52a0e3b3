"""Tests for the Jaccard join and its prefix tree against a brute-force all-pairs reference."""

import random
import re

import numpy as np
import pytest

from tapweave.llm.jaccard_join import JaccardJoin
from tapweave.llm.prefix_tree import PrefixTree
from tapweave.llm.queries import jaccard_components
from tests.comparison import assert_rows_equal, sample_dir
from tests.llm.corpus import (
    documents,
    brute_force_components,
    generate_text,
    fetch_reference_rows,
    split_words,
)


def brute_force(rows: list[tuple], join: JaccardJoin) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - join.words + 1, bool(words)))
        return {tuple(words[start : start + join.words]) for start in starts}

    def is_similar(i: int, j: int) -> bool:
        overlap = len(sets[i] & sets[j])
        return overlap > 0 and 100 * overlap >= join.percent * len(sets[i] | sets[j])

    ids = [row[0] for row in rows]
    sets = [extract_shingles(row[1]) for row in rows]
    results = brute_force_components(ids, is_similar)
    return [
        (i, len(s), root, links, i == root)
        for i, s, (links, root) in zip(ids, sets, results)
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Generate edit chains with dissimilar endpoints, a near-duplicate cluster and edge cases."""
    rng, texts = random.Random(1), []
    passage = generate_text(rng, 70)
    for length in (12, 40, 90, 300):
        words = generate_text(rng, length).split()
        for _ in range(12):
            words[rng.randrange(length)] = generate_text(rng, 1)
            texts.append(" ".join(words))
    texts += [f"{passage} {generate_text(rng, rng.randint(1, 25))}" for _ in range(80)]
    long_text = generate_text(rng, 60_000)
    texts += [
        long_text,
        long_text + " more",
        generate_text(rng, 20_000) + long_text[:150_000],
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
    ]
    texts += [
        "a b",
        "a a a a a",
        "a a a a a a a",
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
    ]
    rows = list(zip(rng.sample(range(-50, 5000), len(texts)), texts, strict=True))
    return [
        *rows,
        rows[0],
        (rows[1][0], "an id used twice"),
        (None, "one two"),
        (None, "alone"),
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(tree_tokens=1500),
        JaccardJoin(2, 45, tree_tokens=4000),
    ],
)
def test_components_match_brute_force(spark, join):
    rows = make_near_duplicate_corpus()
    assert_rows_equal(join.components(documents(spark, rows)), brute_force(rows, join))


def test_sample_data_matches_reference_query(spark):
    actual = jaccard_components(spark, sample_dir("sf0.01"))
    assert_rows_equal(actual, fetch_reference_rows("sf0.01", "jaccard_components"))


def test_deduplicate_removes_duplicates_and_preserves_columns(spark):
    text = generate_text(random.Random(2), 80)
    docs = documents(
        spark, [(3, text), (3, text), (7, text + " end"), (8, None), (9, None)]
    )
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), [(3, text), (8, None), (9, None)]
    )


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_prefix_tree_matches_brute_force(percent):
    rng = np.random.default_rng(percent)
    bases = [np.flatnonzero(rng.random(400) < density) for density in (0.02, 0.2, 0.5)]
    sets = [base[rng.random(len(base)) < 0.93] for base in bases for _ in range(30)]
    sizes = np.array([len(tokens) + rng.integers(2) for tokens in sets])
    matches = PrefixTree(sets[::2], sizes[::2]).matches(sets, sizes, percent)
    overlaps = np.array([[len(np.intersect1d(a, b)) for b in sets] for a in sets[::2]])
    is_similar = 100 * overlaps >= percent * (sizes[::2, None] + sizes - overlaps)
    actual = sorted([indexed, probe] for indexed, probes in matches for probe in probes)
    assert actual == np.argwhere(is_similar).tolist()
