"""Exact Jaccard similarity self-join on word n-grams (shingles), using prefix trees.

1. A prefilter counts about a third of all shingles. A text with more unique shingles than the
   threshold allows can only match its exact duplicates, which prunes most of a corpus.
2. The remaining distinct sets have their shingles sorted in one global order, rarest first.
3. Each set is indexed in one prefix tree of bounded size, along with likely matches. It also probes
   other trees that hold a set whose prefix overlaps its own, so no link is missed.
4. Each task builds one tree from its indexed sets and queries it with a bounded number of probes.

Shingles are compared by hash. A text that is null or has no words yields the empty set and has no
links. Each input row produces one output row; duplicate rows are linked as exact duplicates,
including rows with a null id. Other columns are ignored, and texts are never truncated.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tapweave.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_each_batch,
    map_groups,
)
from tapweave.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    collapse_exact_duplicates,
    with_components,
)
from tapweave.llm.prefix_tree import PrefixTree
from tapweave.llm.shingles import shingle_sets
from tapweave.llm.tables import (
    join_decisions,
    row_key,
    materialize_and_free_shuffles,
    sanitize_text,
)
from tapweave.operators.joins import join_null_safe

SHINGLE_SETS_SCHEMA = (
    "id long, content long, n_shingles long, digest binary, shingles array<long>"
)
# The prefilter samples this multiple of the largest unique-shingle fraction a linked text can have.
SCREENING_MARGIN = 1.6
# A token packs a shingle's hash into the low bits and its log2 frequency into the high bits.
HASH_BITS = 57
# Minimum load charged per set, which bounds the number of sets in a tree.
MIN_LOAD = 128
PROBES_PER_TRAVERSAL = 1024


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `words`-word shingle sets have at least `percent` Jaccard similarity.

    `tree_tokens` is the token budget for a task's tree and for its probes. It never affects the
    result.
    """

    words: int = 5
    percent: int = 80
    tree_tokens: int = 1 << 18

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent between 1 and 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's `n_shingles`, `n_links` and `component_id`.

        `component_id` is the smallest id in the connected component; `kept` flags that document.
        """
        columns = ("n_shingles", "component_id", "n_links", "kept")
        return self._link(docs).select(F.col("id").alias("doc_id"), *columns)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the full row of each component's representative document."""
        key = F.struct(F.col("id").alias("doc_id"), "content").alias("key")
        retained_keys = self._link(docs).where("kept").select(key).distinct()
        return join_decisions(docs, row_key(sanitize_text()), retained_keys).select(
            "document.*"
        )

    def _link(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            F.col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
        )
        texts = texts.withColumn("content", F.xxhash64("text"))
        texts_with_counts = texts.join(
            self._own_shingle_counts(texts), "content", "left"
        )
        doc_sets = materialize_and_free_shuffles(
            map_each_batch(texts_with_counts, self._sets, SHINGLE_SETS_SCHEMA),
            "jaccard",
        )
        distinct_sets = collapse_exact_duplicates(doc_sets, "n_shingles", "shingles")
        token_sets = self._in_global_order(
            distinct_sets.where(F.col("shingles").isNotNull())
        )
        routed_sets = self._routes(token_sets).join(token_sets, "node")
        link_counts = materialize_and_free_shuffles(
            map_groups(
                routed_sets, ["tree", "lane"], self._traverse, LINK_COUNTS_SCHEMA
            ),
            "jaccard",
        )
        return with_components(doc_sets.drop("shingles"), distinct_sets, link_counts)

    def _own_shingle_counts(self, texts: DataFrame) -> DataFrame:
        """Return a lower bound on the number of shingles unique to each `content` hash.

        Only shingles at the low end of the hash range are counted, across all texts.
        """
        sample_fraction = min(SCREENING_MARGIN * (100 - self.percent) / 100, 1)
        max_hash = max(int(sample_fraction * 2**64) - 1, 0) - 2**63

        def sample_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = [
                hashes[hashes <= max_hash]
                for hashes in shingle_sets(batch["text"], self.words)
            ]
            return pa.record_batch(
                {"content": batch["content"], "shingles": _sets_to_list_array(sets)}
            )

        sampled = map_each_batch(
            texts, sample_shingles, "content long, shingles array<long>"
        )
        unique_shingles = (
            sampled.select("content", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("content").alias("content"), F.max("content").alias("other"))
            .where(F.col("content") == F.col("other"))
        )
        return materialize_and_free_shuffles(
            unique_shingles.groupBy("content").agg(F.count("*").alias("n_own")),
            "jaccard",
        )

    def _sets(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each text's set size, digest and shingles (null if pruned by the prefilter)."""
        sets = list(shingle_sets(batch["text"], self.words))
        sizes = np.array([len(hashes) for hashes in sets], np.int64)
        is_pruned = (
            100 * (sizes - batch["n_own"].fill_null(0).to_numpy())
            < self.percent * sizes
        )
        candidates = _sets_to_list_array([sets[i] for i in np.flatnonzero(~is_pruned)])
        digests = [xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets]
        return pa.record_batch(
            {
                "id": batch["id"],
                "content": batch["content"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": candidates.take(
                    pa.array(np.cumsum(~is_pruned) - 1, mask=is_pruned)
                ),
            }
        )

    def _in_global_order(self, distinct_sets: DataFrame) -> DataFrame:
        """Return the `tokens` each set shares with at least one other set, rarest first.

        Prefix filtering: two similar sets must share a token among their first `prefix` tokens.
        """
        metadata_columns = ("node", "copies", "n_shingles")
        postings = distinct_sets.select("node", F.explode("shingles").alias("shingle"))
        shared_shingles = postings.groupBy("shingle").count().where(F.col("count") > 1)
        tokens = F.sort_array(
            F.collect_list(_magnitude_sort_key(F.col("count"), F.col("shingle")))
        )
        min_overlap = F.floor((F.col("n_shingles") * self.percent + 99) / 100)
        token_sets = (
            join_null_safe(postings, shared_shingles, ["shingle"])
            .groupBy("node")
            .agg(tokens.alias("tokens"))
            .join(distinct_sets.select(*metadata_columns), "node")
            .withColumn("prefix", (F.size("tokens") - min_overlap + 1).cast("int"))
        )
        return materialize_and_free_shuffles(
            token_sets.where(F.col("prefix") > 0), "jaccard"
        )

    def _routes(self, token_sets: DataFrame) -> DataFrame:
        """Assign each `node` to (`tree`, `lane`) tasks, as an indexed set or a probe (`visitor`).

        For each pair of trees, sets from the less loaded one probe the other. A tree with many
        probes is replicated across several `lane` values, which act as a salt against skew.
        """
        assignments = self._homes(token_sets)
        prefixes = assignments.select(
            "node", "load", "tree", F.explode("prefix").alias("token")
        )
        token_index = prefixes.select(
            "token", F.col("tree").alias("visited")
        ).distinct()
        probes = prefixes.join(token_index, "token").where(
            F.col("tree") < F.col("visited")
        )
        probes = probes.select(
            "node", "load", F.col("visited").alias("tree")
        ).distinct()
        probes = materialize_and_free_shuffles(probes, "jaccard")
        salt_counts = probes.groupBy("tree").agg(
            F.ceil(F.sum("load") / self.tree_tokens).alias("lanes")
        )
        probe_routes = join_null_safe(probes, salt_counts, ["tree"]).select(
            "node", "tree", F.pmod(F.xxhash64("node", "tree"), "lanes").alias("lane")
        )
        all_salts = F.sequence(F.lit(0), F.coalesce("lanes", F.lit(1)) - 1)
        index_routes = assignments.join(salt_counts, "tree", "left").select(
            "node", "tree", F.explode(all_salts).alias("lane")
        )
        return index_routes.withColumn("visitor", F.lit(False)).unionByName(
            probe_routes.withColumn("visitor", F.lit(True))
        )

    def _homes(self, token_sets: DataFrame) -> DataFrame:
        """Assign each set to a `tree` by its MinHash (`family`), which similar sets often share."""
        min_hash = F.array_min(
            F.transform("tokens", lambda token: token % (1 << HASH_BITS))
        )
        bucketed_sets = token_sets.select(
            "node",
            min_hash.alias("family"),
            F.greatest(F.size("tokens"), F.lit(MIN_LOAD)).alias("load"),
            F.slice("tokens", 1, F.col("prefix")).alias("prefix"),
        )
        bucket_loads = bucketed_sets.groupBy("family").agg(F.sum("load").alias("total"))
        salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("total") / self.tree_tokens))
        tree_id = _magnitude_sort_key(F.col("total"), F.xxhash64("family", salt)).alias(
            "tree"
        )
        assignments = join_null_safe(bucketed_sets, bucket_loads, ["family"]).select(
            "node", "load", "prefix", tree_id
        )
        return materialize_and_free_shuffles(assignments, "jaccard")

    def _traverse(self, group: pa.Table) -> pa.Table:
        """Match a tree's indexed sets against its probes and, if `lane` is 0, each other."""
        group = group.sort_by("visitor")
        num_indexed = len(group) - int(group["visitor"].to_numpy().sum())
        sets = group["tokens"].to_numpy()
        sizes = group["n_shingles"].to_numpy()
        tree = PrefixTree(sets[:num_indexed], sizes[:num_indexed])
        link_counter = LinkCounter(group)
        first_probe = num_indexed if group["lane"][0].as_py() else 1
        for start in range(first_probe, len(group), PROBES_PER_TRAVERSAL):
            chunk = slice(start, start + PROBES_PER_TRAVERSAL)
            for indexed_row, probe_rows in tree.matches(
                sets[chunk], sizes[chunk], self.percent
            ):
                link_counter.link(
                    indexed_row, probe_rows[probe_rows + start > indexed_row] + start
                )
        return link_counter.as_table()


def _magnitude_sort_key(count: Column, hash_value: Column) -> Column:
    """Build a single integer key that sorts by `ceil(log2(count))`, then by `hash_value`."""
    magnitude = F.ceil(F.log2(count))
    return F.shiftleft(magnitude, HASH_BITS) + F.pmod(hash_value, F.lit(1 << HASH_BITS))


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([np.zeros(0, np.int64), *sets])
    return to_list_array(values, lengths_to_offsets([len(hashes) for hashes in sets]))
