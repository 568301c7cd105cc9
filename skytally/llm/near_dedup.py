"""Near-duplicate detection: connected components of documents with similar word shingle sets.

Documents with identical shingle sets collapse into one node. Nodes share an LSH bucket if a band of
their HyperMinHash sketches matches. A candidate pair becomes an edge only if it passes both the
estimated and the exact Jaccard check. Bucket sizes are not capped, but all-pairs comparison within
a cluster of near duplicates is still avoided:

1. Compare each node with two hubs from its buckets. This connects most clusters in linear time.
2. Skip buckets that now lie within one component. Re-bucket the nodes of the remaining large
   buckets by their rarest shingles, using the prefix and positional filters of Xiao et al. (2008).
   These filters add no false negatives, and prune documents that only share a passage.
3. Verify the remaining cross-component pairs. Large buckets are salted, and the salts are processed
   in rounds of increasing size, so a node that has joined a cluster skips the rest of its members.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    max_by,
    monotonically_increasing_id,
    nvl,
    posexplode,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from skytally.llm.batches import Batches, releasing_memory, slice_batches
from skytally.llm.contraction import connected_components
from skytally.llm.corpus import DOC_TYPE, select_keyed_texts, keep_one_per_group
from skytally.llm.hyperminhash import (
    estimate_jaccard,
    intersection_size,
    shingles,
    sketch,
)
from skytally.llm.staging import Stored, attach, materialize
from skytally.operators.joins import lookup

_DEVIATIONS_OF_DOUBT = 5
_MEMBERS_PER_LANE = 256
_WAVE_GROWTH = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Sets of `width`-word shingles match if their Jaccard similarity is at least `percent` / 100.

    A sketch has `2 ** bucket_bits` registers. With 128, the LSH false negative rate is 1 in 190,000
    at exactly 75% similarity and 1 in 20 million at 80%. Use more registers for a lower `percent`.
    Buckets with at least `crowded` members are prefix-filtered; this affects cost but not results.
    """

    width: int = 5
    percent: int = 75
    bucket_bits: int = 7
    crowded: int = 8

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that can match one of `size`, given their `overlap`."""
        return floor(overlap * (100 + self.percent) / self.percent) - size

    @property
    def lowest_estimate(self) -> float:
        jaccard = self.percent / 100
        return (
            jaccard
            - _DEVIATIONS_OF_DOUBT
            * (jaccard * (1 - jaccard) / 2**self.bucket_bits) ** 0.5
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest non-null id in the connected component, and `kept` flags the rows
    with that id, so duplicate rows get the same result. Null texts and texts without words match
    nothing. Long texts are not truncated. Other columns are ignored, and empty input returns an
    empty result.
    """
    marked = _mark_duplicates(docs, similarity or SimilarityConfig())
    return marked.select("doc.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Keep exactly one unmodified row per component: the one with the smallest `doc_id`."""
    return keep_one_per_group(
        docs, _mark_duplicates(docs, similarity or SimilarityConfig()), "component"
    )


def _mark_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    corpus = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    sketches = materialize(_compute_sketches(corpus, similarity), "sketches").rows
    first = F.min(struct(col("row").alias("node"), "doc", "size", "bands")).alias(
        "first"
    )
    by_digest = sketches.where("size > 0").groupBy("digest")
    nodes = by_digest.agg(
        first, F.min("doc.doc_id").alias("lowest_id"), count("*").alias("copies")
    )
    nodes = materialize(
        nodes.select("digest", "lowest_id", "copies", "first.*"), "nodes"
    ).rows

    groups = (
        attach(nodes, _find_components(corpus, nodes, similarity), ["node"], "left")
        .where("component IS NOT NULL OR copies > 1")
        .selectExpr("digest", "lowest_id", "nvl(component, node) AS component")
    )
    min_ids = groups.groupBy("component").agg(F.min("lowest_id").alias("component_id"))
    groups = materialize(
        lookup(groups.drop("lowest_id"), min_ids, ["component"]), "groups"
    )
    return attach(sketches, groups, ["digest"], "left").selectExpr(
        "doc",
        "size AS n_shingles",
        "nvl(component, row) AS component",
        "nvl(component_id, doc.doc_id) AS component_id",
        "doc.doc_id <=> nvl(component_id, doc.doc_id) AS kept",
    )


def _compute_sketches(corpus: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    width = similarity.width
    bucket_bits = similarity.bucket_bits

    @releasing_memory
    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = [shingles(text.as_py(), width) for text in batch["text"]]
            bands = [
                sketch(hashes, bucket_bits) if len(hashes) else None
                for hashes in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "size": [len(hashes) for hashes in shingle_sets],
                    "digest": [
                        xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
                    ],
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                }
            )

    schema = f"doc {DOC_TYPE}, size bigint, digest binary, bands array<bigint>"
    return corpus.mapInArrow(sketch_batches, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _find_components(
    corpus: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> Stored:
    members = materialize(_build_lsh_buckets(nodes), "members").rows
    involved = materialize(
        _filter_to_members(nodes, members).drop("digest"), "involved"
    )
    texts = attach(corpus, involved.select("doc", "node"), ["doc"]).select(
        "node", "text"
    )
    texts = materialize(texts.distinct(), "texts")
    edges = _confirmed(_generate_hub_pairs(members), involved, texts, similarity)
    components = connected_components(edges.rows)

    unresolved = materialize(
        _filter_unresolved_buckets(members, components), "unsettled"
    )
    if not unresolved.count:
        return components
    texts = replace(texts, rows=_filter_to_members(texts.rows, unresolved.rows))
    is_large = col("crowd") >= similarity.crowded
    small_buckets = unresolved.rows.where(~is_large).withColumn("overlap", col("size"))
    rebucketed = _bucket_by_rarest_shingles(
        unresolved.rows.where(is_large), texts.rows, similarity
    )
    salted = materialize(
        _assign_salts(rebucketed.union(small_buckets[rebucketed.columns]), similarity),
        "lanes",
    )

    [n_salts] = salted.rows.selectExpr("nvl(max(lanes), 0)").first()
    salt_range = range(1)
    while salt_range.start < n_salts:
        pairs = materialize(
            _generate_cross_component_pairs(salted.rows, components, salt_range),
            "pairs",
        )
        if (
            pairs.count
            and (edges := _confirmed(pairs.rows, involved, texts, similarity)).count
        ):
            components = connected_components(edges.rows.union(components.rows))
        salt_range = range(salt_range.stop, salt_range.stop * _WAVE_GROWTH)
    return components


def _filter_to_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Semi-join the wide `rows` to the nodes in `members`, avoiding a shuffle if there are few."""
    return attach(
        rows,
        materialize(members.select("node").distinct(), "wanted"),
        ["node"],
        "left_semi",
    )


def _build_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of each LSH `bucket` whose size (`crowd`) is at least two.

    A node's `centrality` sums its bucket sizes, and is highest for the original of many near copies.
    """
    banded = nodes.select("node", "size", posexplode("bands").alias("number", "band"))
    banded = banded.select("node", "size", xxhash64("number", "band").alias("bucket"))
    shared_buckets = (
        banded.groupBy("bucket").agg(count("*").alias("crowd")).where("crowd > 1")
    )
    members = attach(banded, materialize(shared_buckets, "buckets"), ["bucket"])
    return members.withColumn(
        "centrality", F.sum("crowd").over(Window.partitionBy("node"))
    )


def _generate_hub_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with the most frequent central node and the smallest node of its buckets.

    Near duplicates are most similar to their original, and texts that share a passage are most
    similar to the shortest of them.
    """
    hubs = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("central"),
        F.min(struct("size", "node")).alias("smallest"),
    )
    hub_priority = struct(col("central.node") != col("node"), "meetings", "central")
    best_hub = max_by("central.node", hub_priority)
    return (
        attach(members, materialize(hubs, "hubs"), ["bucket"])
        .groupBy("node", "central")
        .agg(count("*").alias("meetings"), F.min("smallest").alias("smallest"))
        .groupBy("node")
        .agg(array(best_hub, F.min("smallest")["node"]).alias("hubs"))
        .select(explode("hubs").alias("one"), col("node").alias("other"))
    )


def _with_component(
    rows: DataFrame, components: Stored, node: str = "node", name: str = "component"
) -> DataFrame:
    """Add the component of column `node` as `name`. An isolated node is its own component."""
    labelled = attach(
        rows, components.select(**{node: "node", name: "component"}), [node], "left"
    )
    return labelled.withColumn(name, nvl(name, node))


def _filter_unresolved_buckets(members: DataFrame, components: Stored) -> DataFrame:
    """Return the members of buckets that span multiple components, each with its `component`."""
    labelled = _with_component(members, components)
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_buckets = labelled.groupBy("bucket").agg(is_mixed).where("is_mixed")
    return lookup(labelled, mixed_buckets, ["bucket"], "left_semi")


def _bucket_by_rarest_shingles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Apply prefix filtering: assign each node to one `bucket` per shingle in its prefix.

    The prefix holds every shingle that could be the rarest one shared by a cross-component match.
    That shingle and the node's more frequent ones give `overlap`, an upper bound on the intersection.
    """
    width = similarity.width

    @releasing_memory
    def explode_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = [
                shingles(text.as_py(), width).view(np.int64) for text in batch["text"]
            ]
            row_indices = np.repeat(
                np.arange(len(shingle_sets)), [len(hashes) for hashes in shingle_sets]
            )
            flat_hashes = pa.array(np.concatenate(shingle_sets))
            yield batch.drop_columns("text").take(row_indices).append_column(
                "bucket", flat_hashes
            )

    nodes = members.select("node", "component", "size").distinct()
    schema = "node bigint, component bigint, size bigint, bucket bigint"
    postings = nodes.join(texts, "node").mapInArrow(explode_shingles, schema)
    is_mixed = (F.min("component") != F.max("component")).alias("crosses")
    mixed_buckets = (
        postings.groupBy("bucket")
        .agg(count("*").alias("holders"), is_mixed)
        .where("crosses")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "bucket")
    prefixes = (
        attach(
            postings, materialize(mixed_buckets.drop("crosses"), "crossing"), ["bucket"]
        )
        .withColumn("overlap", row_number().over(frequency_window).cast("long"))
        .where(f"100 * overlap >= {similarity.percent} * size")
    )
    return materialize(prefixes.drop("holders"), "prefixes").rows


def _assign_salts(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each bucket's salt count (`lanes`) and largest component (`main`) to its members.

    Also add `reach`, the maximum size of a matching set given the member's `overlap`, and drop
    members whose `reach` is below the smallest set size in their bucket.
    """
    bucket_stats = (
        members.groupBy("bucket", "component")
        .agg(F.min("size").alias("size"), count("*").alias("count"))
        .groupBy("bucket")
        .agg(
            F.min("size").alias("least_size"),
            max_by("component", "count").alias("main"),
            ceil(F.sum("count") / _MEMBERS_PER_LANE).alias("lanes"),
        )
    )
    return (
        lookup(members, bucket_stats, ["bucket"])
        .withColumn("reach", similarity.largest_partner(col("size"), col("overlap")))
        .where("reach >= least_size")
        .select("bucket", "node", "size", "reach", "main", "lanes")
    )


def _generate_cross_component_pairs(
    members: DataFrame, components: Stored, salt_range: range
) -> DataFrame:
    """Return the cross-component pairs in `salt_range` with sizes within each other's `reach`.

    This is a salted self-join. On the `host` side, every member is hashed to one salt. On the
    `guest` side, only members outside the main component are replicated across the salts.
    """
    members = _with_component(
        _with_component(members, components, "main", "main_component"), components
    )
    member_sql = "struct(node, component, size, reach)"
    salted = members.selectExpr(
        "bucket", "pmod(xxhash64(node), lanes) AS lane", f"{member_sql} AS host"
    )
    salts_sql = f"sequence({salt_range.start}, least(lanes, {salt_range.stop}) - 1)"
    replicated = members.where(
        f"component != main_component AND lanes > {salt_range.start}"
    ).selectExpr("bucket", f"explode({salts_sql}) AS lane", f"{member_sql} AS guest")
    return (
        salted.join(replicated, ["bucket", "lane"])
        .where("host.component != guest.component")
        .where("host.size <= guest.reach AND guest.size <= host.reach")
        .selectExpr("host.node AS one", "guest.node AS other")
    )


def _confirmed(
    pairs: DataFrame, involved: Stored, texts: Stored, similarity: SimilarityConfig
) -> Stored:
    """Filter candidate pairs (`one`, `other`) by estimated, then exact, Jaccard similarity."""
    width = similarity.width
    percent = similarity.percent

    @releasing_memory
    def verify_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=16)(partial(shingles, width=width))
        for batch in batches:
            is_match = []
            for left_text, right_text in zip(batch["one_text"], batch["other_text"]):
                left = get_shingles(left_text.as_py())
                right = get_shingles(right_text.as_py())
                overlap = intersection_size(left, right)
                is_match.append(
                    100 * overlap >= percent * (len(left) + len(right) - overlap)
                )
            yield batch.select(["one", "other"]).filter(pa.array(is_match, pa.bool_()))

    pairs = pairs.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    pairs = pairs.where("one != other").distinct()
    for side in ("one", "other"):
        pairs = attach(
            pairs, involved.select("size", "bands", **{side: "node"}), [side]
        )
        pairs = pairs.withColumn(f"{side}_sketch", struct("size", "bands")).drop(
            "size", "bands"
        )
    estimate = estimate_jaccard("one_sketch", "other_sketch", similarity.bucket_bits)
    candidates = pairs.where(estimate >= similarity.lowest_estimate).select(
        "one", "other"
    )
    # Id pairs are small but costly to verify, so repartition to stop AQE coalescing them into a few tasks.
    candidates = candidates.repartition(
        pairs.sparkSession.sparkContext.defaultParallelism, "one", "other"
    )
    for side in ("one", "other"):
        candidates = attach(
            candidates, texts.select(**{side: "node", f"{side}_text": "text"}), [side]
        )
    return materialize(
        candidates.mapInArrow(verify_pairs, "one bigint, other bigint"), "links"
    )
