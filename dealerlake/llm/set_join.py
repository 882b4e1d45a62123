"""Exact Jaccard set-similarity self-join using dual traversal of signature trees.

A single tree over the whole corpus would have saturated bitmaps near its root. Sets are therefore
assigned to blocks first, such that any two similar sets share a block, and each block gets its own
tree. Subtrees that fit in one task are called tiles. The levels above the tiles are stored as
DataFrames and traversed with joins.

A DataFrame of sets has ``doc_id``, ``size`` and ``tokens`` (the elements other sets may share).
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bitmap_construct_agg,
    bitmap_or_agg,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from dealerlake.llm.corpus import compute_task_count, sum_column
from dealerlake.llm.ragged import from_binaries, from_lists
from dealerlake.llm.signature_tree import SignatureTree, is_similar
from dealerlake.operators.components import with_component
from dealerlake.operators.groups import with_group_totals, with_running_sums
from dealerlake.storage.scratch import Materializer

# Target tile size in tokens, including a fixed overhead per set.
TILE_TOKENS = 500_000
_TOKENS_PER_SET = 50

# Fan-out and bitmap width of the nodes above the tiles. The width matches Spark's bitmap functions.
_FAN_OUT = 16
_BITMAP_BITS = 32768

_GROUP_KEYS = ["block", "left", "right"]


@dataclass(frozen=True)
class SetJoin:
    """A similarity self-join. ``spanning`` finds only enough pairs to preserve connectivity."""

    threshold: Fraction
    spanning: bool
    store: Materializer
    tile_tokens: int = TILE_TOKENS

    def links(self, sets: DataFrame) -> DataFrame:
        """Find similar pairs in materialised ``sets``: ``doc_id`` < ``other_id``, ``overlap``."""
        members = self.store(self._block_members(sets))
        similar_pairs = self._links_within(self._random_tiles(members), sets)
        large_block_members = members.where(col("tiles") > 1)
        if not large_block_members.isEmpty():
            edges = similar_pairs.select("doc_id", "other_id").where(lit(self.spanning))
            labelled = with_component(large_block_members, "doc_id", edges)
            tile_pairs = self._tile_pairs(
                labelled.withColumnRenamed("component", "label"), sets
            )
            similar_pairs = similar_pairs.union(self._links_within(tile_pairs, sets))
        return similar_pairs

    def _block_members(self, sets: DataFrame) -> DataFrame:
        """Return each ``block`` and ``doc_id`` with the set's ``weight`` and the block's ``tiles``.

        Uses prefix filtering: with tokens ordered by ascending frequency, the overlap of two sets
        lies entirely in the suffix starting at their first shared token. A set is assigned to a
        block for each token whose suffix is long enough to meet the threshold. The block key is the
        smallest ``doc_id`` containing the token, so near-duplicates share one block instead of one
        per token.
        """
        weight = (size("tokens") + _TOKENS_PER_SET).alias("weight")
        postings = sets.select("doc_id", explode("tokens").alias("token"))
        token_stats = postings.groupBy("token").agg(
            count("*").alias("holders"), F.min("doc_id").alias("block")
        )
        shared_postings = postings.join(
            self.store(token_stats.where(col("holders") > 1)), "token"
        )

        suffix_window = Window.partitionBy("doc_id").orderBy(
            desc("holders"), desc("block")
        )
        prefix_entries = (
            shared_postings.groupBy("doc_id", "holders", "block")
            .count()
            .withColumn("behind", F.sum("count").over(suffix_window))
            .join(sets.select("doc_id", "size", weight), "doc_id")
            .where(is_similar(col("behind"), col("size"), self.threshold))
        )
        members = with_group_totals(
            self.store(prefix_entries.select("block", "doc_id", "weight").distinct()),
            ["block"],
            "doc_id",
            block_weight=(F.sum, "weight"),
        )
        members = members.where(col("block_weight") > col("weight"))
        num_tiles = ceil(col("block_weight") / self.tile_tokens).alias("tiles")
        return members.select("block", "doc_id", "weight", num_tiles)

    def _random_tiles(self, members: DataFrame) -> DataFrame:
        """Hash-partition blocks into tiles with two seeds to link near-duplicates across tiles."""
        tiles = [pmod(xxhash64("doc_id", lit(seed)), "tiles") for seed in (1, 2)]
        assignments = members.withColumn("left", explode(array_distinct(array(*tiles))))
        tile = col("left")
        return assignments.withColumns(
            {"right": tile, "node": tile, "label": col("doc_id")}
        )

    def _tile_pairs(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Tile large blocks by label and size, and return the members of candidate tile pairs."""
        members = with_group_totals(
            self.store(members),
            ["block", "label"],
            "doc_id",
            label_weight=(F.sum, "weight"),
        )
        sort_keys = [desc("label_weight"), "label", "weight", "doc_id"]
        members = with_running_sums(members, ["block"], sort_keys, reached="weight")
        tile = floor((col("reached") - col("weight")) / self.tile_tokens).alias("node")
        members = self.store(members.select("block", tile, "doc_id", "weight", "label"))

        levels = [self.store(_build_tile_signatures(members.join(sets, "doc_id")))]
        last_tile = members.agg(F.max("node")).first()[0]
        while _FAN_OUT ** len(levels) <= last_tile:
            levels.append(self.store(_build_parent_signatures(levels[-1])))
        roots = levels[-1].select("block").distinct()
        pairs = roots.withColumns({"left": lit(0), "right": lit(0)})
        for nodes in reversed(levels):
            pairs = self.store(self._surviving_children(pairs, nodes))

        pair_nodes = pairs.withColumn(
            "node", explode(array_distinct(array("left", "right")))
        )
        return self.store(pair_nodes.join(members, ["block", "node"]))

    def _surviving_children(self, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Expand node pairs by one level and prune with the same bound as ``signature_tree``."""
        for side in ("left", "right"):
            first_child = col(side).cast("long") * _FAN_OUT
            signatures = nodes.select(
                "block", col("node").alias(side), struct("*").alias(side[0])
            )
            pairs = pairs.withColumn(
                side, explode(sequence(first_child, first_child + _FAN_OUT - 1))
            )
            pairs = pairs.join(signatures, ["block", side])
        common_bits = arrow_udf(_count_common_bits, "long")("l.bitmap", "r.bitmap")
        max_overlap = least(
            common_bits + least("l.slack", "r.slack"), "l.largest", "r.largest"
        )
        min_union = (
            greatest("l.smallest", max_overlap)
            + greatest("r.smallest", max_overlap)
            - max_overlap
        )
        labels_differ = least("l.low_label", "r.low_label") < greatest(
            "l.high_label", "r.high_label"
        )
        candidates = pairs.where((col("left") <= col("right")) & labels_differ)
        return candidates.where(
            is_similar(max_overlap, min_union, self.threshold)
        ).select(*_GROUP_KEYS)

    def _links_within(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Join each ``left`` tile with its ``right`` tile in one task. Small groups share a tree.

        ``node`` is the tile a member belongs to. Members with the same ``label`` are not compared.
        """
        num_tasks = compute_task_count(
            sets.sparkSession, sum_column(members, "weight"), self.tile_tokens
        )
        member_sets = members.select(*_GROUP_KEYS, "node", "doc_id", "label").join(
            sets, "doc_id"
        )
        bucketed = member_sets.withColumn(
            "pool", pmod(xxhash64(*_GROUP_KEYS), lit(4 * num_tasks))
        )
        join_args = (self.threshold, self.spanning)
        similar_pairs = bucketed.groupBy("pool").applyInArrow(
            lambda table: _join_candidate_sets(table, *join_args),
            "doc_id long, other_id long, overlap long",
        )
        return self.store(similar_pairs)


def _build_tile_signatures(sets: DataFrame) -> DataFrame:
    bits = array_distinct(
        transform("tokens", lambda token: pmod(token, lit(_BITMAP_BITS)))
    )
    leaves = sets.withColumns({"bits": bits, "listed": size("tokens")}).drop("tokens")
    leaves = leaves.withColumn("slack", col("listed") - size("bits"))
    return _aggregate_signatures(
        leaves.withColumn("bit", explode("bits")),
        bitmap_construct_agg("bit"),
        sizes=("size", "listed"),
        labels=("label", "label"),
    )


def _build_parent_signatures(nodes: DataFrame) -> DataFrame:
    return _aggregate_signatures(
        nodes.withColumn("node", floor(col("node") / _FAN_OUT)),
        bitmap_or_agg("bitmap"),
        sizes=("smallest", "largest"),
        labels=("low_label", "high_label"),
    )


def _aggregate_signatures(
    children: DataFrame,
    bitmap_agg: Column,
    sizes: tuple[str, str],
    labels: tuple[str, str],
) -> DataFrame:
    return children.groupBy("block", "node").agg(
        bitmap_agg.alias("bitmap"),
        F.min(sizes[0]).alias("smallest"),
        F.max(sizes[1]).alias("largest"),
        F.max("slack").alias("slack"),
        F.min(labels[0]).alias("low_label"),
        F.max(labels[1]).alias("high_label"),
    )


def _count_common_bits(left: pa.Array, right: pa.Array) -> pa.Array:
    intersection = from_binaries(left, "<u8")[0] & from_binaries(right, "<u8")[0]
    return pa.array(
        np.bitwise_count(intersection)
        .reshape(-1, _BITMAP_BITS // 64)
        .sum(1, dtype=np.int64)
    )


def _join_candidate_sets(
    table: pa.Table, threshold: Fraction, spanning: bool
) -> pa.Table:
    table = table.append_column("listed", pc.list_value_length(table["tokens"]))
    sort_keys = (*_GROUP_KEYS, "node", "size", "listed", "doc_id")
    table = table.sort_by([(name, "ascending") for name in sort_keys])
    group_keys = np.stack([table[name] for name in _GROUP_KEYS])
    group_ids = np.cumsum(np.append(False, np.diff(group_keys).any(axis=0)))
    tree = SignatureTree(*from_lists(table["tokens"]), np.asarray(table["size"]))
    sides = np.where(
        pc.equal(table["left"], table["right"]), table["doc_id"], table["node"]
    )
    matches = tree.links(
        threshold, group_ids, sides, np.asarray(table["label"]), spanning
    )
    *row_indices, overlaps = np.fromiter(matches, np.dtype((np.int64, 3))).T
    min_ids, max_ids = np.sort(
        np.asarray(table["doc_id"])[np.stack(row_indices)], axis=0
    )
    return pa.table({"doc_id": min_ids, "other_id": max_ids, "overlap": overlaps})
