"""Jaccard similarity self-join over word n-grams using MinHash LSH.

1. Deduplicate identical texts and split each text's MinHash signature into bands.
2. Shuffle on the band hashes to find buckets with more than one text.
3. Group these candidates by their buckets and split each group into blocks of bounded size.
   A tile is a pair of blocks that belong to the same group or share a bucket.
4. Verify each tile in one task with a matrix product over the full n-gram sets. The task returns a
   link count and a spanning edge per text, so pairs are never materialised or processed twice.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from rowferry.llm.arrays import (
    GOLDEN_GAMMA,
    flatten,
    to_list_array,
    mix64,
    ragged_indices,
    range_hashes,
    run_starts,
)
from rowferry.llm.components import connected_components
from rowferry.llm.corpus import (
    DistinctTexts,
    pack_rows_with_keys,
    lookup,
    scratch_storage,
    text_key,
)
from rowferry.llm.tasks import map_texts, map_groups
from rowferry.llm.text import Texts
from rowferry.operators.lookup import salted_join
from rowferry.workspace import ScratchSpace, materialise

BLOCK_TEXTS = 512
BLOCK_SHINGLES = 500_000
TILES_PER_KEY = 64

_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and target recall for near-duplicate detection.

    A shingle is `words` consecutive lower-cased, whitespace-delimited words; a shorter text is a
    single shingle. Two texts are linked if the Jaccard similarity of their shingle sets is at least
    `threshold`. Pairs at the threshold are found with probability `recall`, and more similar pairs
    with higher probability.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 256

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows) meeting the target recall, maximising rows to cut false positives."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, cluster (`class_id`) and number of linked rows (`n_links`).

    A cluster is a connected component of linked documents, identified by its lowest doc_id.
    Repeated rows count as duplicates of each other. A null text or a text without words has no
    links and forms its own cluster. Counting links is quadratic in the size of a near-duplicate
    group, with the work distributed over equally sized tiles.
    """
    with scratch_storage(docs) as scratch:
        lsh = _LshJoin(docs, config, scratch)
        edges = lsh.verify_all(lsh.candidates)
        link_counts = edges.groupBy(col("node").alias("text_no")).agg(
            F.sum("links").alias("links")
        )
        cluster_ids = lsh.texts.selectExpr(
            "text_no AS component", "first_id AS class_id"
        )
        components = scratch.table(connected_components(edges, scratch))
        roots = cluster_ids.join(
            components.where("node = component"), "component", "left_semi"
        )
        clusters = (
            lookup(roots, "component")
            .join(components)
            .withColumnRenamed("node", "text_no")
        )
        linked_texts = materialise(
            lsh.texts.join(link_counts, "text_no", "left")
            .join(clusters, "text_no", "left")
            .select(
                "text_key",
                coalesce("class_id", "first_id").alias("class_id"),
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
            .where("n_links > 0")
        )
    joined = lookup(linked_texts, "text_key").attach(docs.select("doc_id", text_key()))
    return joined.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest doc_id (nulls last) in each `cluster_near_duplicates` cluster.

    Texts already known to share a cluster are not compared again, so a large near-duplicate group
    takes linear time. Ties on doc_id are broken by the text digest, then by the other columns.
    """
    with scratch_storage(docs) as scratch:
        lsh = _LshJoin(docs, config, scratch)
        components = connected_components(lsh.spanning_edges(), scratch)
        to_drop = components.where("node != component").selectExpr(
            "node AS text_no", "true AS goes"
        )
        duplicates = materialise(
            lsh.texts.join(to_drop, "text_no", "left")
            .where("goes OR copies > 1")
            .select("text_key", "first_id", "goes")
        )
    keyed_rows = pack_rows_with_keys(docs, text_key())
    deduped_rows = (
        lookup(duplicates.where("goes IS NULL"), "text_key")
        .join(keyed_rows)
        .where("row.doc_id <=> first_id")
        .groupBy("text_key")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    unique_rows = lookup(duplicates.select("text_key"), "text_key").others(keyed_rows)
    return unique_rows.select("row").union(deduped_rows.select("row")).select("row.*")


class _LshJoin:
    """MinHash LSH self-join over a corpus.

    `texts` holds the distinct texts with at least one word, and `candidates` holds those that
    share a band bucket with another text.
    """

    def __init__(
        self, docs: DataFrame, config: SimilarityConfig, scratch: ScratchSpace
    ):
        self._similarity, self._scratch = config, scratch
        corpus = DistinctTexts(docs, scratch)
        hash_bands = partial(_band_hashes, config.words, *config.banding())
        signatures = corpus.describe(hash_bands, "size long, bands array<long>")
        self.texts = scratch.table(signatures.where("size > 0"))

        bands = self.texts.select("text_no", "size", explode("bands").alias("band"))
        buckets = bands.groupBy("band").agg(
            F.min("text_no").alias("leader"), expr("count(*) n")
        )
        shared_buckets = scratch.table(buckets.where("n > 1").drop("n"))
        self._members = scratch.table(lookup(shared_buckets, "band").join(bands))
        self.candidates = scratch.table(self._gather())
        to_fetch = self.texts.join(self.candidates, "text_no", "left_semi")[
            ["text_no", "copies"]
        ]
        build_sets = partial(_shingle_sets, config.words)
        self._sets = scratch.table(
            map_texts(corpus.fetch(to_fetch), build_sets, "set array<long>")
        )

    def spanning_edges(self) -> DataFrame:
        """Return enough edges to connect each cluster.

        The blocks of a large group are initially compared only with its first block. Large clusters
        found this way are marked `settled`, so their texts need not be compared with each other.
        """
        large_groups = self._place(self.candidates).where("parts > 1")
        if large_groups.isEmpty():
            return self.verify_all(self.candidates)
        tiles = large_groups.select(
            _block_key(lit(0)).alias("left"), col("block").alias("right")
        )
        initial_edges = self._verify(large_groups, tiles.distinct())
        components = self._scratch.table(
            connected_components(initial_edges, self._scratch)
        )
        large_clusters = (
            components.groupBy("component")
            .count()
            .where(col("count") > BLOCK_TEXTS // 4)
        )
        resolved = lookup(large_clusters.select("component"), "component").matching(
            components
        )
        resolved = resolved.selectExpr("node AS text_no", "component AS settled")
        candidates = self.candidates.drop("settled").join(resolved, "text_no", "left")
        return initial_edges.union(self.verify_all(candidates))

    def verify_all(self, candidates: DataFrame) -> DataFrame:
        """Verify all tiles except those whose blocks are both in the same `settled` cluster."""
        assignments = self._place(candidates)
        intra_group_tiles = (
            assignments.where("settled IS NULL")
            .select("group", "parts", "part", col("block").alias("left"))
            .distinct()
            .withColumn("later", explode(sequence("part", col("parts") - 1)))
            .select("left", _block_key(col("later")).alias("right"))
        )
        # Pair blocks via their groups to avoid a cross product of same-group blocks in a bucket.
        bucket_members = self._members.select("text_no", "band").join(
            assignments, "text_no"
        )
        blocks = self._scratch.table(
            bucket_members[["band", "group", "settled", "block"]].distinct()
        )
        cross_group_tiles = (
            blocks.drop("block")
            .distinct()
            .join(blocks.toDF("band", "other", "other_settled", "right"), "band")
            .where("group < other AND (settled = other_settled) IS NOT TRUE")
            .join(
                blocks.selectExpr("band", "group", "block AS left"), ["band", "group"]
            )
            .select("left", "right")
        )
        return self._verify(
            assignments, intra_group_tiles.union(cross_group_tiles.distinct())
        )

    def _gather(self) -> DataFrame:
        """Assign each candidate to a group, identified by its `leader`.

        A text's initial leader is the lowest text_no in any of its buckets. The text is then
        reassigned to the largest group in those buckets, so that isolated texts are not each
        compared separately with all of that group's blocks.
        """
        members = self._members.drop("leader")
        initial_leaders = self._members.groupBy("text_no").agg(
            F.min("leader").alias("leader")
        )
        initial_leaders = self._scratch.table(initial_leaders)
        group_sizes = lookup(initial_leaders.groupBy("leader").count(), "leader").join(
            initial_leaders
        )
        largest_group = F.max(struct("count", "leader")).alias("largest")
        bucket_leaders = (
            members.join(group_sizes, "text_no")
            .groupBy("band")
            .agg(largest_group)[["band", "largest.*"]]
        )
        return (
            lookup(self._scratch.table(bucket_leaders), "band")
            .join(members)
            .groupBy("text_no", "size")
            .agg(largest_group)
            .selectExpr("text_no", "size", "largest.leader", "bigint(NULL) AS settled")
        )

    def _place(self, candidates: DataFrame) -> DataFrame:
        """Hash-partition each group of candidates into blocks.

        Adds the `group` and `block` keys, the block index (`part`) and the block count (`parts`).
        """
        grouped = candidates.withColumn("group", xxhash64("leader", "settled"))
        blocks_needed = greatest(
            count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES
        )
        block_counts = grouped.groupBy("group").agg(ceil(blocks_needed).alias("parts"))
        assignments = lookup(block_counts, "group").join(grouped)
        assignments = assignments.withColumn("part", pmod(xxhash64("text_no"), "parts"))
        return self._scratch.table(
            assignments.withColumn("block", _block_key(col("part")))
        )

    def _verify(self, assignments: DataFrame, tiles: DataFrame) -> DataFrame:
        """Verify tiles by exact Jaccard similarity.

        Returns one row per tile and linked text (`node`), with its link count in that tile
        (`links`) and a representative text from the same cluster (`other`).
        """
        block_col = explode(array_distinct(array("left", "right")))
        shingle_sets = self._sets.join(
            assignments.select("text_no", "block"), "text_no"
        )
        tile_blocks = self._scratch.table(tiles.withColumn("block", block_col))
        by_tile = salted_join(
            tile_blocks, shingle_sets, ["block"], TILES_PER_KEY
        ).groupBy("left", "right")
        verify = partial(_verify_tile, self._similarity.threshold)
        return self._scratch.table(
            map_groups(by_tile, verify, "node long, other long, links long")
        )


def _block_key(part: Column) -> Column:
    return xxhash64("group", part.cast("long"))


def _hash_shingles(width: int, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle."""
    words = texts.lower().words()
    text_idx, offsets = ragged_indices(
        np.maximum(words.counts - width + 1, words.counts > 0)
    )
    starts = words.bounds[text_idx] + offsets
    ends = np.minimum(starts + width, words.bounds[text_idx + 1])
    return range_hashes(words.hashes(), starts, ends), text_idx


def _shingle_sets(width: int, texts: Texts) -> list[pa.Array]:
    shingles, text_idx = _hash_shingles(width, texts)
    is_first = ~pd.Index(shingles + text_idx.view(np.uint64)).duplicated()
    return [to_list_array(shingles[is_first], text_idx[is_first], len(texts))]


def _band_hashes(width: int, bands: int, rows: int, texts: Texts) -> list:
    """Return each text's shingle count and the band hashes of its MinHash signature."""
    shingles, text_idx = _hash_shingles(width, texts)
    starts = run_starts(text_idx)
    high = (shingles >> 32).astype(np.uint32)
    low = shingles.astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, bands * rows + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )
    minhashes = np.empty((bands * rows, len(starts)), np.uint32)
    permuted = np.empty_like(low)
    for row, multiplier in zip(minhashes, multipliers, strict=True):
        np.multiply(low, multiplier, out=permuted)
        permuted += high
        np.minimum.reduceat(permuted, starts, out=row)
    row_salts = np.arange(bands * rows, dtype=np.uint64)[:, None] << 32
    hashes = mix64(row_salts | minhashes).reshape(bands, rows, len(starts)).sum(axis=1)
    shingle_counts = np.bincount(text_idx, minlength=len(texts))
    return [
        shingle_counts,
        to_list_array(hashes.T.ravel(), np.repeat(text_idx[starts], bands), len(texts)),
    ]


def _verify_tile(threshold: float, tile: pa.Table) -> list[np.ndarray]:
    text_no, copies, block = (
        tile[name].to_numpy() for name in ("text_no", "copies", "block")
    )
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("left", "right")
    )
    shingles, text_idx = flatten(tile["set"])
    set_sizes = np.bincount(text_idx)
    intersection = _count_shared_shingles(shingles, text_idx, left, right)
    is_linked = (
        intersection / (set_sizes[left, None] + set_sizes[right] - intersection)
        >= threshold
    )
    is_linked &= left[:, None] != right

    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left], link_counts[right] = (
        is_linked @ copies[right],
        copies[left] @ is_linked,
    )
    src, dst = np.nonzero(is_linked)
    order = np.argsort(text_no)
    rank = np.argsort(order)
    root = order[_label_components(len(tile), rank[left[src]], rank[right[dst]])[rank]]
    return [values[link_counts > 0] for values in (text_no, text_no[root], link_counts)]


def _count_shared_shingles(
    shingles: np.ndarray, text_idx: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each (left, right) text pair. Self-pair counts are undefined."""
    codes, _ = pd.factorize(shingles)
    is_shared = np.bincount(codes) > 1
    shared_idx = np.flatnonzero(is_shared[codes])
    shared_idx = shared_idx[np.argsort(codes[shared_idx])]
    col_idx = (np.cumsum(is_shared) - 1)[codes[shared_idx]]
    row_idx = text_idx[shared_idx]
    counts = np.zeros((len(left), len(right)))
    n_columns = int(is_shared.sum())
    for batch in range(math.ceil(n_columns / _COLUMN_BATCH_SIZE)):
        start = batch * _COLUMN_BATCH_SIZE
        end = min(n_columns, (batch + 1) * _COLUMN_BATCH_SIZE)
        batch_slice = slice(*np.searchsorted(col_idx, [start, end]))
        incidence = np.zeros((text_idx[-1] + 1, end - start), np.float32)
        incidence[row_idx[batch_slice], col_idx[batch_slice] - start] = 1
        counts += incidence[left] @ incidence[right].T
    return counts


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest node in its connected component, given (src, dst) edges."""
    root = np.arange(n_nodes)
    while (needs_merge := root[src] != root[dst]).any():
        src = root[src[needs_merge]]
        dst = root[dst[needs_merge]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root
