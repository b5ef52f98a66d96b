"""An exact Jaccard self-join on word shingles, using prefix filtering under multiple global token orderings.

Sufficiently similar sets share a prefix token under any token ordering. The first ordering puts rare shingles first,
and its prefixes are joined to generate candidate pairs. A candidate must also share a prefix token under every other
ordering before it is verified (Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).

Duplicate groups are never expanded into all pairs. Identical sets collapse into one node. Each node is then compared
with one leader per prefix token, which connects a group of near-duplicates in linear work. Finally, all remaining
candidates whose endpoints are not yet connected are verified, so the components exactly match those of the full join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaintlake.llm.batches import (
    sanitize_text,
    slice_by_bytes,
    hash_strings,
    splitmix64,
    sorted_unique,
    split_words,
    split_text_batches,
    apply_text_udf,
)
from plaintlake.llm.tables import (
    ROW_KEY,
    Store,
    aggregate_arrays,
    row_key,
    row_key_join_condition,
    materialize_shared,
    workspace,
)
from plaintlake.operators.components import connected_components
from plaintlake.operators.skew import broadcast_if_small


class JaccardJoinResult(NamedTuple):
    """The result of a Jaccard self-join.

    ``members`` has one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component), ``component_size``, ``leads`` (whether it is the component's representative), ``set_id`` (shared by
    documents with identical sets) and the row key. ``links`` has verified pairs ``set_a`` and ``set_b`` with their
    ``jaccard``: enough to connect each component or, with ``all_links``, every matching pair of distinct sets.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace, and shingles are compared as 64-bit hashes. A text with
    fewer than ``words`` words is a single shingle. Null or blank text has an empty set, which never matches. ``orders``
    and ``counter_bits`` (which sizes the frequency table for the first ordering) affect cost but never the result.

    Every input row is a document, even if its id is null or duplicated; a component with only null ids has a null
    ``component_id``. Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """

    words: int = 5
    threshold: float = 0.8
    orders: int = 3
    counter_bits: int = 21

    def __post_init__(self) -> None:
        if self.words < 1 or self.orders < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words and orders must be positive, and threshold above 0 and at most 1"
            )

    def run(self, docs: DataFrame, all_links: bool = False) -> JaccardJoinResult:
        """Self-join ``docs`` on Jaccard similarity.

        ``all_links`` also verifies candidates whose endpoints are already connected. The components are unchanged and
        identical sets remain one node, but the number of links in a near-duplicate group is quadratic in its size.
        """
        texts = docs.select(
            F.col("doc_id").cast("long"),
            *row_key(docs),
            sanitize_text("text").alias("text"),
        )
        num_files = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            docs.rdd.getNumPartitions() // 4,
        )
        with workspace(docs.sparkSession) as write:

            def store(rows: DataFrame) -> DataFrame:
                """Repartition and write a relatively small table, avoiding one tiny file per shuffle partition."""
                return write(rows.repartition(num_files))

            signatures = write(
                self._sign(texts).withColumn("row", F.monotonically_increasing_id())
            )
            duplicate_sets = (
                signatures.filter("size > 0")
                .groupBy("digest")
                .agg(F.min("row").alias("node"), F.count("*").alias("n"))
            )
            duplicate_sets = broadcast_if_small(
                store(duplicate_sets.filter("n > 1").drop("n"))
            )
            doc_nodes = signatures.join(duplicate_sets, "digest", "left").withColumn(
                "node", F.coalesce("node", "row")
            )
            sets = doc_nodes.filter("node = row")

            postings = sets.select(
                "node", "size", F.posexplode("prefix").alias("place", "token")
            )
            shared_tokens = store(
                postings.groupBy("token").count().filter("count > 1").select("token")
            )
            postings = store(postings.join(shared_tokens, "token", "semi"))

            leader_pairs = store(self._leader_pairs(postings, store))
            links = store(self._verify(leader_pairs, sets, texts, store))
            components = store(_find_components(links))
            known_components = components.limit(0) if all_links else components
            remaining_pairs = self._unconnected_pairs(
                _with_component(postings, known_components), store
            ).subtract(leader_pairs)
            new_links = store(self._verify(store(remaining_pairs), sets, texts, store))
            if not new_links.isEmpty():
                links = links.union(new_links)
                components = store(_find_components(links))

            members = store(
                _with_component(
                    doc_nodes.select("doc_id", *ROW_KEY, "size", "node"), components
                )
            )
            members = members.join(
                store(_select_representatives(members)), "component", "left"
            ).select(
                "doc_id",
                F.col("size").cast("long").alias("n_shingles"),
                F.coalesce("least_id", "doc_id").alias("component_id"),
                F.coalesce("documents", F.lit(1)).alias("component_size"),
                F.coalesce(
                    F.col("leader") == _representative_order(), F.lit(True)
                ).alias("leads"),
                F.col("node").alias("set_id"),
                *ROW_KEY,
            )
            return JaccardJoinResult(
                materialize_shared(members.repartition(num_files)),
                materialize_shared(links.toDF("set_a", "set_b", "jaccard")),
            )

    def keep_one_per_group(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs`` to exactly one row per component, the one with the smallest id, keeping all columns."""
        duplicate_members = self.run(docs).members.filter("component_size > 1")
        keys = materialize_shared(
            duplicate_members.groupBy(*ROW_KEY, "leads")
            .count()
            .filter("count > 1 OR NOT leads")
        )
        duplicate_keys, repeated_leader_keys = (
            broadcast_if_small(df.select(*ROW_KEY))
            for df in (keys, keys.filter("leads"))
        )
        unique_docs = docs.join(
            duplicate_keys, row_key_join_condition(docs, duplicate_keys), "anti"
        )
        if repeated_leader_keys.isEmpty():
            return unique_docs
        return unique_docs.union(
            docs.join(
                repeated_leader_keys,
                row_key_join_condition(docs, repeated_leader_keys),
                "semi",
            ).dropDuplicates(["doc_id", "text"])
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(pc.ascii_lower(texts))
        hashes = hash_strings(words.distinct)[words.codes]
        words_remaining = np.repeat(
            words.bounds[1:], np.diff(words.bounds)
        ) - np.arange(len(hashes))
        shingles = hashes
        for offset in range(1, self.words):
            shingles = splitmix64(shingles) + np.roll(hashes, -offset) * (
                words_remaining > offset
            )
        spans = pairwise(words.bounds.tolist())
        return [
            sorted_unique(
                shingles[start : min(end, max(start + 1, end - self.words + 1))]
            )
            for start, end in spans
        ]

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    @property
    def _other_prefixes(self) -> list[str]:
        return [f"prefix_{order}" for order in range(2, self.orders + 1)]

    def _enough(self, overlap: Column, size_a: Column, size_b: Column) -> Column:
        """Check whether an overlap meets the Jaccard threshold, using integer arithmetic."""
        numerator, denominator = self._ratio
        return (numerator + denominator) * overlap.cast("long") >= numerator * (
            size_a.cast("long") + size_b
        )

    def _could_link(self, a: Column, b: Column) -> Column:
        """Positional filter: check whether two sets can meet the threshold if this is their first shared token."""
        return self._enough(
            F.least(a["size"] - a["place"], b["size"] - b["place"]),
            a["size"],
            b["size"],
        )

    def _sign(self, texts: DataFrame) -> DataFrame:
        """Compute each set's signature: ``size``, ``digest``, the first ordering's ``prefix`` and the other prefixes."""
        shift, (numerator, denominator) = 64 - self.counter_bits, self._ratio
        multipliers = splitmix64(np.arange(1, self.orders, dtype=np.uint64)) | 1

        def count_shingles(counters: np.ndarray, batch: pa.RecordBatch) -> None:
            for chunk in slice_by_bytes(batch["text"]):
                np.add.at(
                    counters,
                    (
                        np.concatenate(self.shingle_sets(batch["text"][chunk])) >> shift
                    ).view(np.int64),
                    1,
                )

        counters = aggregate_arrays(
            texts.select("text"), count_shingles, (1 << self.counter_bits,), np.int64
        )
        frequency_bc = texts.sparkSession.sparkContext.broadcast(
            counters.astype(np.float32)
        )

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                sets = self.shingle_sets(batch["text"])
                sets_with_prefix_len = [
                    (
                        shingles,
                        len(shingles) * (denominator - numerator) // denominator + 1,
                    )
                    for shingles in sets
                ]
                rarest_prefixes = [
                    shingles[
                        np.argsort(
                            frequency_bc.value[shingles >> shift], kind="stable"
                        )[:n]
                    ]
                    for shingles, n in sets_with_prefix_len
                ]
                columns = {
                    **{name: batch[name] for name in ("doc_id", *ROW_KEY)},
                    "size": pa.array(map(len, sets), pa.int32()),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "prefix": pa.array(
                        [prefix.view(np.int64) for prefix in rarest_prefixes],
                        pa.list_(pa.int64()),
                    ),
                }
                for name, multiplier in zip(self._other_prefixes, multipliers):
                    prefixes = [
                        (np.sort(shingles * multiplier)[:n] >> 33).astype(np.int32)
                        for shingles, n in sets_with_prefix_len
                    ]
                    columns[name] = pa.array(prefixes, pa.list_(pa.int32()))
                yield pa.record_batch(columns)

        schema = "doc_id long, id_key long, text_key long, size int, digest binary, prefix array<long>"
        return texts.mapInArrow(
            compute_signatures,
            ", ".join(
                [schema, *(f"{name} array<int>" for name in self._other_prefixes)]
            ),
        )

    def _leader_pairs(self, postings: DataFrame, store: Store) -> DataFrame:
        """Pair each posting with its token's leader: the set with the fewest rarer shingles, hence the most typical."""
        posting = F.struct("place", "node", "size")
        leader = F.col("leader")
        with_leader = postings.join(
            store(postings.groupBy("token").agg(F.min(posting).alias("leader"))),
            "token",
        )
        return _canonical_pairs(
            with_leader.filter(self._could_link(posting, leader)),
            posting["node"],
            leader["node"],
        )

    def _unconnected_pairs(self, postings: DataFrame, store: Store) -> DataFrame:
        """Return all cross-component candidate pairs. Each has an endpoint outside its token's largest component."""
        prev_token = (
            F.lag("token")
            .over(Window.partitionBy("node").orderBy("place"))
            .alias("before")
        )
        postings = store(
            postings.select(
                "token",
                F.struct("node", "size", "place", "component", prev_token).alias("b"),
            )
        )
        component_counts = postings.groupBy("token", "b.component").count()
        cross_component_tokens = component_counts.groupBy("token").agg(
            F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("n")
        )
        cross_component_tokens = store(
            cross_component_tokens.filter("n > 1").select(
                "token", F.col("top.component").alias("largest")
            )
        )
        minority_postings = store(
            postings.join(cross_component_tokens, "token")
            .filter("b.component != largest")
            .withColumnRenamed("b", "a")
        )
        a, b = F.col("a"), F.col("b")
        candidates = (
            postings.join(minority_postings, "token")
            .filter("b.component = largest OR a.component < b.component")
            .filter(
                "(a.before = b.before) IS NOT TRUE"
            )  # Skip pairs already considered at the previous token.
            .filter(self._could_link(a, b))
        )
        return _canonical_pairs(candidates, a["node"], b["node"])

    def _verify(
        self, pairs: DataFrame, sets: DataFrame, texts: DataFrame, store: Store
    ) -> DataFrame:
        """Return the pairs that pass the remaining prefix filters and then an exact comparison of their full sets."""
        if pairs.isEmpty():
            return pairs.withColumn("jaccard", F.lit(1.0))
        pairs = _with_ends(
            pairs,
            sets.select("node", *self._other_prefixes).join(
                _distinct_nodes(pairs, store), "node", "semi"
            ),
        )
        for name in self._other_prefixes:
            pairs = pairs.filter(F.arrays_overlap(f"of_a.{name}", f"of_b.{name}"))
        pairs = store(pairs.select("a", "b"))

        candidate_keys = broadcast_if_small(
            store(
                sets.select("node", *ROW_KEY).join(
                    _distinct_nodes(pairs, store), "node", "semi"
                )
            )
        )
        shingles = apply_text_udf(
            "text", "array<long>", lambda: self._shingle_lists
        ).alias("shingles")
        node_shingles = store(
            texts.join(candidate_keys, ROW_KEY)
            .dropDuplicates(["node"])
            .select("node", shingles)
        )
        overlaps = _with_ends(pairs, node_shingles).select(
            "a",
            "b",
            F.size("of_a.shingles").alias("size_a"),
            F.size("of_b.shingles").alias("size_b"),
            F.size(F.array_intersect("of_a.shingles", "of_b.shingles")).alias(
                "overlap"
            ),
        )
        matches = overlaps.filter(
            self._enough(F.col("overlap"), F.col("size_a"), F.col("size_b"))
        )
        return matches.selectExpr(
            "a", "b", "overlap / (size_a - overlap + size_b) AS jaccard"
        )

    def _shingle_lists(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.view(np.int64) for shingles in self.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )


def _canonical_pairs(rows: DataFrame, left: Column, right: Column) -> DataFrame:
    return (
        rows.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b"))
        .filter("a < b")
        .distinct()
    )


def _distinct_nodes(pairs: DataFrame, store: Store) -> DataFrame:
    return broadcast_if_small(
        store(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    )


def _with_ends(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each pair to the rows of its two endpoints, as the structs ``of_a`` and ``of_b``."""
    for endpoint in "ab":
        pairs = pairs.join(
            nodes.select(
                F.col("node").alias(endpoint), F.struct("*").alias(f"of_{endpoint}")
            ),
            endpoint,
        )
    return pairs


def _find_components(links: DataFrame) -> DataFrame:
    components = connected_components(
        links.select(F.col("a").cast("string"), F.col("b").cast("string"))
    )
    return components.select(
        F.col("node").cast("long"), F.col("component").cast("long")
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _representative_order() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)


def _select_representatives(members: DataFrame) -> DataFrame:
    agg_exprs = [
        F.min("doc_id").alias("least_id"),
        F.min(_representative_order()).alias("leader"),
        F.count("*").alias("documents"),
    ]
    return members.groupBy("component").agg(*agg_exprs).filter("documents > 1")
