"""Word-based language identification with backoff to progressively shorter character n-grams.

A word in the model's vocabulary is scored by its log frequency in each language. Any other word is
scored by the mean log frequency of its longest known n-grams. A text's score is the mean over its
words (Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification", 2016).

A word is a lowercased run of letters. A text that is null or has no letters is labelled `und` with
score 0, as is every text if the model is empty. Ties go to the first language in code point order.
Each input row produces one output row, including duplicates and rows with a null id. Texts are
never truncated.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapweave.llm.batches import (
    Batches,
    to_list_array,
    extend_hashes,
    map_batches,
    map_each_batch,
    split_words,
    string_hashes,
)
from tapweave.llm.tables import materialize_and_free_shuffles, sanitize_text
from tapweave.operators.joins import broadcast_if_small

UNDETERMINED = "und"
# A feature's order is its n-gram length, or this value for a whole word.
WHOLE_WORD_ORDER = 0
# Pseudocount for a feature unseen in a language, relative to the largest language's total. It must
# be well below 1, or a word seen once in only one language would give almost no evidence for it.
SMOOTHING_PSEUDOCOUNT = 0.1

# Number of histogram bins covering the hash range expected to fill a language's sample.
BINS_PER_SAMPLE = 64

FEATURE_COUNTS_SCHEMA = "lang string, order int, feature long, count long"


@dataclass(frozen=True)
class _FrequencyTable:
    """Lookup table from the known features of one order to their per-language `entries`.

    An entry's gain is its log frequency minus that of an unseen feature.
    """

    features: pd.Index
    entries: pa.ListArray
    language: np.ndarray
    gain: np.ndarray

    def add_means(
        self, scores: np.ndarray, features: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Add the mean gain of each word's known features to `scores` in place.

        Return a mask of the words with at least one known feature.
        """
        feature_ids = self.features.get_indexer(features.view(np.int64))
        word_ids = word_ids[feature_ids >= 0]
        known_counts = np.bincount(word_ids, minlength=len(scores))
        matches = self.entries.take(feature_ids[feature_ids >= 0])
        entry_ids = matches.values.to_numpy()
        word_ids = word_ids[pc.list_parent_indices(matches).to_numpy()]
        flat_indices = word_ids * scores.shape[1] + self.language[entry_ids]
        gains = np.bincount(
            flat_indices,
            self.gain[entry_ids] / known_counts[word_ids],
            minlength=scores.size,
        )
        scores += gains.reshape(scores.shape)
        return known_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: its `languages` and their feature `frequencies`, indexed by order."""

    languages: list[str]
    frequencies: list[_FrequencyTable]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        documents_per_language: int = 5000,
        max_order: int = 4,
        max_entries: int = 1_000_000,
    ) -> LanguageModel:
        """Fit a model on the `text` of the rows in `docs` with a non-null `lang`.

        At most `documents_per_language` rows are sampled per language, by the hash of their id, or
        of their text if the id is null. The model is serialized with every task, so it is capped at
        `max_entries` frequencies. This budget is split evenly across languages and orders, each
        keeping its most frequent features.
        """
        sample, languages = _training_sample(docs, documents_per_language)
        feature_counts = (
            map_batches(
                sample,
                lambda batches: _count_features(batches, max_order),
                FEATURE_COUNTS_SCHEMA,
            )
            .groupBy("lang", "order", "feature")
            .agg(F.sum("count").alias("count"))
        )
        max_per_group = max_entries // ((max_order + 1) * max(len(languages), 1))
        entries = _entries(
            materialize_and_free_shuffles(feature_counts, "languages"),
            languages,
            max_per_group,
        ).toArrow()
        entries_by_order = (
            entries.filter(pc.equal(entries["order"], n)) for n in range(max_order + 1)
        )
        return cls(
            languages, [_build_frequency_table(table) for table in entries_by_order]
        )

    def predict(
        self, docs: DataFrame, keep_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return `keep_columns` plus `lang_pred` and its `score`, predicted from `text` alone.

        The score ranges from 0 to 1. It is the language's normalized likelihood for an average
        word, multiplied by the fraction of words with at least one known feature.
        """

        def predict_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            labels, scores = self._identify(batch["text"])
            return pa.record_batch(
                {"row": batch["row"], "lang_pred": labels, "score": scores}
            )

        inputs = docs.select(
            F.struct(*keep_columns).alias("row"), sanitize_text().alias("text")
        )
        schema = (
            f"{inputs.select('row').schema.toDDL()}, lang_pred string, score double"
        )
        return map_each_batch(inputs, predict_batch, schema).select(
            "row.*", "lang_pred", "score"
        )

    def _identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        tokens, token_ids, text_ids = split_words(texts)
        words, word_to_token = _extract_words(tokens)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            token_values = np.bincount(
                word_to_token, word_values, minlength=len(tokens)
            )
            return np.bincount(text_ids, token_values[token_ids], minlength=len(texts))

        word_scores, is_known = self._score_words(words)
        word_counts = sum_per_text(np.ones(len(words)))
        divisor = np.maximum(word_counts, 1)
        mean_scores = (
            np.array([sum_per_text(column) for column in word_scores.T]) / divisor
        )
        confidence = 1 / np.exp(mean_scores - mean_scores.max(axis=0)).sum(axis=0)
        label_ids = np.where(
            word_counts > 0, mean_scores.argmax(axis=0), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return labels, confidence * sum_per_text(is_known) / divisor

    def _score_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's per-language scores and a mask of the words with a known feature."""
        scores = np.zeros((len(words), len(self.languages)))
        word_ids = np.arange(len(words))
        is_known = self.frequencies[WHOLE_WORD_ORDER].add_means(
            scores, string_hashes(words), word_ids
        )
        for order in reversed(range(1, len(self.frequencies))):
            unknown_ids = word_ids[~is_known]
            ngrams, ngram_to_word = _hash_ngrams(words.take(unknown_ids), order)
            is_known |= self.frequencies[order].add_means(
                scores, ngrams, unknown_ids[ngram_to_word]
            )
        return scores, is_known


def _training_sample(
    docs: DataFrame, max_per_language: int
) -> tuple[DataFrame, list[str]]:
    """Return the sampled training texts and their languages. Sampling shuffles only a histogram."""

    def select_with_sampling_key(hash_column: str, condition: Column) -> DataFrame:
        return docs.where(F.col("lang").isNotNull() & condition).select(
            "lang",
            (F.xxhash64(hash_column) / 2.0**64 + 0.5).alias("draw"),
            sanitize_text().alias("text"),
        )

    # Scan rows with a null id separately so the histogram reads `text` only for those rows.
    has_id = F.col("doc_id").isNotNull()
    labelled = select_with_sampling_key("doc_id", has_id).union(
        select_with_sampling_key("text", ~has_id)
    )
    doc_counts = broadcast_if_small(
        materialize_and_free_shuffles(labelled.groupBy("lang").count(), "languages")
    )
    bin_index = F.floor(
        F.col("draw") * F.col("count") / max_per_language * BINS_PER_SAMPLE
    )
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy("lang").orderBy("grade")
    )
    cutoffs = (
        labelled.join(doc_counts, "lang")
        .withColumn("grade", bin_index)
        .where(F.col("grade") < 2 * BINS_PER_SAMPLE)
        .groupBy("lang", "count", "grade")
        .agg(cumulative_count.alias("rows"))
        .where(F.col("rows") <= max_per_language)
        .groupBy("lang", "count")
        .agg(F.max("grade").alias("cutoff"))
    )
    cutoffs = materialize_and_free_shuffles(cutoffs, "languages")
    sample = labelled.join(broadcast_if_small(cutoffs), "lang").where(
        bin_index <= F.col("cutoff")
    )
    return sample.select("lang", "text"), sorted(row.lang for row in cutoffs.collect())


def _entries(
    feature_counts: DataFrame, languages: list[str], max_per_group: int
) -> DataFrame:
    """Compute gains for up to `max_per_group` most frequent features per language and order."""
    group_keys = ["lang", "order"]
    count = F.col("count")
    frequency_window = Window.partitionBy(*group_keys).orderBy(count.desc())
    thresholds = (
        feature_counts.groupBy(*group_keys, "count")
        .agg(F.count("*").alias("features"))
        .withColumn("fits", F.sum("features").over(frequency_window) <= max_per_group)
        .groupBy(*group_keys)
        .agg(
            F.min(F.when(F.col("fits"), count)).alias("least"),
            F.sum(count * F.col("features")).alias("total"),
        )
        .withColumn(
            "unseen",
            SMOOTHING_PSEUDOCOUNT / F.max("total").over(Window.partitionBy("order")),
        )
    )
    labels = F.lit(languages).cast("array<string>")
    return (
        feature_counts.join(
            broadcast_if_small(materialize_and_free_shuffles(thresholds, "languages")),
            group_keys,
        )
        .where(count >= F.col("least"))
        .select(
            "order",
            "feature",
            (F.array_position(labels, F.col("lang")) - 1).cast("int").alias("language"),
            F.log(count / F.col("total") / F.col("unseen")).cast("float").alias("gain"),
        )
    )


def _count_features(batches: Batches, max_order: int) -> Batches:
    for lang, texts in _texts_by_language(batches):
        tokens, token_ids, _ = split_words(texts)
        words, word_to_token = _extract_words(tokens)
        word_counts = np.bincount(token_ids, minlength=len(tokens))[word_to_token]
        word_features = (string_hashes(words), np.arange(len(words)))
        for order in range(max_order + 1):
            features, word_ids = (
                word_features
                if order == WHOLE_WORD_ORDER
                else _hash_ngrams(words, order)
            )
            feature_ids, unique_features = pd.factorize(features.view(np.int64))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(unique_features)),
                    "order": np.full(len(unique_features), order, np.int32),
                    "feature": unique_features,
                    "count": np.bincount(feature_ids, word_counts[word_ids]).astype(
                        np.int64
                    ),
                }
            )


def _texts_by_language(batches: Batches) -> Iterator[tuple[pa.Scalar, pa.Array]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch["text"].filter(pc.equal(batch["lang"], lang))


def _build_frequency_table(entries: pa.Table) -> _FrequencyTable:
    entries = entries.sort_by([("feature", "ascending"), ("language", "ascending")])
    features, offsets = np.unique(entries["feature"].to_numpy(), return_index=True)
    return _FrequencyTable(
        pd.Index(features),
        to_list_array(
            np.arange(len(entries), dtype=np.int32), np.append(offsets, len(entries))
        ),
        entries["language"].to_numpy(),
        entries["gain"].to_numpy(),
    )


def _extract_words(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased runs of letters in `tokens` and the source token index of each."""
    is_word = pc.utf8_is_alpha(tokens).to_numpy(zero_copy_only=False)
    non_alpha_ids = np.flatnonzero(~is_word)
    runs = pc.split_pattern_regex(tokens.take(non_alpha_ids), r"\PL+")
    is_nonempty = pc.binary_length(runs.flatten()).to_numpy() > 0
    words = pa.concat_arrays(
        [tokens.filter(is_word), runs.flatten().filter(is_nonempty)]
    )
    run_to_token = non_alpha_ids[pc.list_parent_indices(runs).to_numpy()[is_nonempty]]
    return pc.utf8_lower(words), np.concatenate([np.flatnonzero(is_word), run_to_token])


def _hash_ngrams(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hashes and their word indices. Spaces mark word boundaries."""
    padding = " " * (order > 1)
    padded = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    word_ids = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2 * len(padding)
    )
    num_ngrams = max(len(word_ids) - order + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(order):
        hashes = extend_hashes(hashes, code_points[offset : offset + num_ngrams])
    within_word = word_ids[:num_ngrams] == word_ids[order - 1 :]
    return hashes[within_word], word_ids[:num_ngrams][within_word]
