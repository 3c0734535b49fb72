"""Near-duplicate detection using the Jaccard similarity of word n-grams.

Exact duplicates are counted first and processed once. Distinct texts are shuffled on their MinHash band
hashes, and the smallest node in each LSH bucket becomes its leader. Buckets with the same leader are verified
as one group, so a text is shuffled once or twice rather than once per band. Large groups are split into
blocks, and each pair of blocks forms a tile of bounded size. A tile returns link counts and a spanning
forest instead of the matching pairs.

Dense clusters of near duplicates skip pairwise verification. Jaccard distance is a metric, so all texts within
half the maximum distance of one n-gram set are linked to each other. These cores are found in linear time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.arguments import named
from martwright.llm.components import component_roots
from martwright.llm.frames import (
    ScratchSpace,
    digest,
    materialize_result,
    spread,
    with_lookup,
)
from martwright.llm.minhash import (
    LshBanding,
    majority_ngrams,
    pairwise_jaccard,
    jaccard_similarity,
    word_ngrams,
)
from martwright.llm.texts import RaggedArray
from martwright.operators.joins import key_join, lookup_join

BLOCK_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class Similarity:
    """Settings that link two texts when their word n-gram sets have a Jaccard similarity of at least `threshold`.

    Words are split on ASCII whitespace, ignoring ASCII case. LSH bands and rows are chosen, within
    `max_hashes`, so that a pair exactly at the threshold is found with probability `recall`; more similar
    pairs have higher recall. `block_texts` controls the task size.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 256

    @property
    def banding(self) -> LshBanding:
        return LshBanding.for_recall(self.threshold, self.recall, self.max_hashes)


def jaccard_join(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `class_id` and `n_links`, the number of other rows each row is linked to.

    A class is a connected component of the similarity graph, identified by its smallest document id.
    Every link is verified against the full texts. Duplicate rows count like any other exact duplicates.
    Null or blank texts have no links. Ids are only used to label classes, so they may be null or
    non-unique.
    """
    doc_id = named(id_column)
    text = named(text_column)

    def build_fields(match: Column) -> Column:
        n_links = F.coalesce(match["n_links"], F.lit(0))
        return F.struct(
            F.coalesce(match["class_id"], doc_id).alias("class_id"),
            n_links.alias("n_links"),
        )

    return with_lookup(
        documents,
        digest(text),
        _find_linked_texts(documents, doc_id, text, similarity),
        build_fields,
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` class, choosing the smallest id. The schema is unchanged."""
    doc_id = named(id_column)
    text = named(text_column)
    near_duplicates = _find_linked_texts(documents, doc_id, text, similarity).where(
        ~F.col("stands_for_class")
    )
    first_row = F.min_by(F.struct("*"), F.struct(doc_id.isNull(), doc_id))
    deduplicated = (
        documents.where(_has_words(text))
        .groupBy(digest(text))
        .agg(first_row)
        .toDF("digest", "row")
    )
    return (
        key_join(deduplicated, near_duplicates, "digest", "anti")
        .select("row.*")
        .union(documents.where(~_has_words(text)))
    )


def _has_words(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\S"), F.lit(False))


def _find_linked_texts(
    documents: DataFrame, doc_id: Column, text: Column, similarity: Similarity
) -> DataFrame:
    """Return `digest`, `class_id`, `n_links` and `stands_for_class` for distinct texts with exact or near duplicates."""
    rows = documents.where(_has_words(text)).select(
        doc_id.alias("id"), text.alias("text")
    )
    with ScratchSpace() as scratch:
        texts = scratch.store("texts", _distinct_texts(spread(rows), similarity))
        members = scratch.store("members", _group_by_bucket_leader(texts, similarity))
        contents = rows.select(
            digest(F.col("text")).alias("digest"), "text"
        ).dropDuplicates(["digest"])
        candidates = key_join(
            contents, key_join(texts, members, "node", "semi"), "digest", "inner"
        )
        candidates = scratch.store(
            "candidates", candidates.select("node", "digest", "copies", "bands", "text")
        )
        cores = scratch.store(
            "cores", _find_cores(members, candidates, similarity, scratch)
        )
        verified = _verified(
            _build_tiles(members, candidates, cores, scratch), similarity
        )
        verified = scratch.store(
            "candidates", verified.union(_intra_core_links(cores, scratch))
        )
        link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
        roots = component_roots(verified.where("root < node"), scratch)

        linked = key_join(
            key_join(texts.drop("bands"), link_counts, "node"), roots, "node"
        ).where("links > 0 OR copies > 1")
        linked = scratch.store(
            "linked", linked.withColumn("root", F.coalesce("root", "node"))
        )
        sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
        classes = scratch.store(
            "classes", linked.groupBy("root").agg(F.min(sort_key).alias("senior"))
        )
        return materialize_result(
            lookup_join(linked, classes, "root", "inner").select(
                "digest",
                F.col("senior.first_id").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                (F.col("senior.digest") == F.col("digest")).alias("stands_for_class"),
            )
        )


def _distinct_texts(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign a node id to each distinct text. Digests and band hashes are shuffled instead of the text."""
    banding = similarity.banding
    ngram_words = similarity.ngram_words

    @F.arrow_udf("array<long>")
    def hash_bands(column: pa.Array) -> pa.Array:
        hashes = [
            banding.hashes(word_ngrams(texts, ngram_words))
            for _, texts in RaggedArray.of_texts(column).slices()
        ]
        return RaggedArray.of_lengths(
            np.concatenate(hashes).ravel(), np.full(len(column), banding.bands)
        ).to_arrow()

    text = F.col("text")
    hashed = rows.withColumns(
        {
            "digest": digest(text),
            "size": F.octet_length(text),
            "bands": hash_bands(text),
        }
    )
    texts = hashed.groupBy("digest", "size", "bands").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    return texts.withColumn("node", F.monotonically_increasing_id())


def _group_by_bucket_leader(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each text with the leaders of its shared buckets, including the bands for each leader and the text's `load`."""
    load = F.greatest("size", F.lit(BLOCK_BYTES // similarity.block_texts)).alias(
        "load"
    )
    entries = texts.select("node", load, F.posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("texts")
    )
    with_leaders = lookup_join(entries, buckets.where("texts > 1"), "bucket", "inner")
    return with_leaders.groupBy("leader", "node", "load").agg(
        F.collect_list("band").alias("led_bands")
    )


def _find_cores(
    members: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return `node`, `copies` and `core` for texts close to the centroid of their largest group.

    The centroid is the set of n-grams found in most texts of one block. A poor centroid affects runtime, not recall.
    """
    ngram_words = similarity.ngram_words
    core_threshold = (1 + similarity.threshold) / 2 + 1e-12

    def compute_centroid(block: pa.Table) -> pa.Table:
        centroid = majority_ngrams(
            word_ngrams(RaggedArray.of_texts(block["text"]), ngram_words)
        )
        return pa.table(
            {"core": block["core"][:1], "centre": [centroid.view(np.int64)]}
        )

    @F.arrow_udf("boolean")
    def is_near_centroid(column: pa.Array, centroids: pa.Array) -> pa.Array:
        scores = []
        for rows, texts in RaggedArray.of_texts(column).slices():
            ngrams, targets = word_ngrams(texts, ngram_words), RaggedArray.of_lists(
                centroids[rows]
            )
            scores += [
                jaccard_similarity(ngrams[row], targets[row].view(np.uint64))
                for row in range(len(texts))
            ]
        return pa.array(np.greater_equal(scores, core_threshold))

    large_groups = (
        members.groupBy("leader")
        .agg(_block_count(F.sum("load")).alias("blocks"))
        .where("blocks > 1")
    )
    large_group_members = lookup_join(
        members, scratch.store("crowds", large_groups), "leader", "inner"
    )
    assignments = large_group_members.groupBy("node").agg(
        F.max(F.struct("blocks", F.col("leader").alias("core"))).alias("home")
    )
    assigned = scratch.store(
        "crowds",
        key_join(candidates, assignments.select("node", "home.*"), "node", "inner"),
    )
    centroids = assigned.where(_assign_block(F.col("blocks")) == 0).groupBy("core")
    centroids = scratch.store(
        "centres",
        centroids.applyInArrow(compute_centroid, "core long, centre array<long>"),
    )
    return lookup_join(assigned, centroids, "core", "inner").where(
        is_near_centroid("text", "centre")
    )["node", "copies", "core"]


def _intra_core_links(cores: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the link counts and roots that `_verified` would produce for pairs within each core."""
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    joined = lookup_join(cores, scratch.store("core totals", totals), "core", "inner")
    return joined.select("node", F.col("rows") - F.col("copies"), "root")


def _build_tiles(
    members: DataFrame, candidates: DataFrame, cores: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Join members to their texts and replicate them to each tile (`leader`, `low`, `high`) containing their block.

    A group's largest core fills its `inner` blocks, which follow the `outer` blocks and are only paired with those.
    """
    with_cores = key_join(members, cores.select("node", "core"), "node")
    loads = with_cores.groupBy("leader", "core").agg(F.sum("load").alias("load"))
    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("load", "core")))
    inner_load = F.coalesce(largest_core["load"], F.lit(0))
    layouts = loads.groupBy("leader").agg(
        largest_core["core"].alias("inner_core"),
        _block_count(inner_load).alias("inner"),
        _block_count(F.sum("load") - inner_load).alias("outer"),
    )
    layouts = scratch.store("layouts", layouts.where("outer > 0"))
    tile_rows = key_join(
        lookup_join(with_cores, layouts, "leader", "inner", sample_from=members),
        candidates,
        "node",
        "inner",
    )

    inner = F.col("inner")
    outer = F.col("outer")
    is_inner = F.col("core") == F.col("inner_core")
    tile_rows = tile_rows.withColumn(
        "block",
        F.when(is_inner, outer + _assign_block(inner)).otherwise(_assign_block(outer)),
    )
    n_paired_blocks = F.when(is_inner, outer).otherwise(outer + inner)
    tile_rows = tile_rows.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    )
    tile_key = [
        "leader",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ]
    return tile_rows.select(
        *tile_key, "block", "node", "core", "copies", "bands", "led_bands", "text"
    )


def _block_count(load: Column) -> Column:
    return F.ceil(load / BLOCK_BYTES)


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("digest"), n_blocks)


def _verified(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Verify candidate pairs per tile, returning each linked text's matching row count and smallest reachable node."""
    ngram_words = similarity.ngram_words
    threshold = similarity.threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        pairs = _candidate_pairs(tile, left, right)
        if pairs.any():
            pairs &= (
                pairwise_jaccard(
                    word_ngrams(RaggedArray.of_texts(tile["text"]), ngram_words),
                    left,
                    right,
                )
                >= threshold
            )
        adjacency = np.zeros((len(nodes), len(nodes)), bool)
        adjacency[np.ix_(left, right)] = pairs
        adjacency |= adjacency.T
        has_links = adjacency.any(axis=1)
        roots = _propagate_min_labels(
            nodes[has_links], adjacency[np.ix_(has_links, has_links)]
        )
        return pa.table(
            {
                "node": nodes[has_links],
                "links": adjacency[has_links] @ copies,
                "root": roots,
            }
        )

    return tiles.groupBy("leader", "low", "high").applyInArrow(
        verify_tile, "node long, links long, root long"
    )


def _candidate_pairs(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of pairs whose first shared bucket has this tile's leader, so no pair is counted twice.

    Pairs within the same core are excluded.
    """
    cores = tile["core"].fill_null(-1).to_numpy()
    cores = np.where(cores < 0, ~np.arange(len(tile)), cores)
    bands = RaggedArray.of_lists(tile["bands"]).values.reshape(len(tile), -1)
    leader_bands = RaggedArray.of_lists(tile["led_bands"])
    is_leader_band = np.zeros(bands.shape, bool)
    is_leader_band[leader_bands.owners, leader_bands.values] = True
    band_matches = bands[left, None] == bands[right]
    return (
        band_matches.any(axis=2)
        & is_leader_band[left[:, None], band_matches.argmax(axis=2)]
        & (cores[left, None] != cores[right])
    )


def _propagate_min_labels(labels: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    while len(labels):
        new_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return labels
