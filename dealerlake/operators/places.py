"""Filter and deduplicate stored rows by file position to avoid shuffling full rows."""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    expr,
    get,
    shiftright,
    when,
    xxhash64,
)

_FILE, _ROW = PLACE = ("_place_file", "_place_row")

# A bitmap block covers 1,024 consecutive rows of a file, with one bit per row.
_BLOCK_WORDS = 16

# Broadcast bitmaps of up to this many blocks (about 100 MB for 500 million rows).
MAX_BROADCAST_BLOCKS = 500_000


def has_row_position(df: DataFrame) -> bool:
    return _ROW in df.columns


def with_row_position(df: DataFrame) -> DataFrame:
    """Add the position columns (``PLACE``) to a Parquet scan: file path hash and row index.

    The scan may be filtered and projected, but must not duplicate a stored row. DataFrames from
    other sources are returned unchanged.
    """
    if has_row_position(df):
        return df
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumns(
            {_FILE: xxhash64(metadata["file_path"]), _ROW: metadata["row_index"]}
        )
    except AnalysisException:
        return df


def filter_by_positions(
    df: DataFrame,
    positions: DataFrame,
    max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
) -> DataFrame:
    """Keep the rows whose position columns match ``positions``, then drop those columns.

    The positions are encoded as a bitmap that filters the scan, preserving partitioning and order.
    Falls back to a shuffle join only if the bitmap is too large to broadcast.
    """
    join_hint = (
        "broadcast" if _count_blocks(df) <= max_broadcast_blocks else "shuffle_hash"
    )
    return _join_position_bitmap(df, positions, "left_semi", join_hint).drop(*PLACE)


def deduplicate_by_position(
    df: DataFrame,
    keys: Sequence[str],
    dedup_fn: Callable[[DataFrame], DataFrame],
    max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
) -> DataFrame:
    """Keep one row per key, matching position columns against those returned by ``dedup_fn``.

    Rows with a unique key skip ``dedup_fn`` and shuffle only their key hash and position. Hash
    collisions just pass extra rows to ``dedup_fn``. It receives all rows if separating out the
    unique keys would require an additional shuffle.
    """
    if _count_blocks(df) > max_broadcast_blocks:
        return filter_by_positions(df, dedup_fn(df), max_broadcast_blocks)
    unique_key_positions = (
        df.groupBy(xxhash64(*keys))
        .agg(count("*").alias("_rows"), *(F.min(name).alias(name) for name in PLACE))
        .where(col("_rows") == 1)
        .select(*PLACE)
    )
    deduped_positions = dedup_fn(
        _join_position_bitmap(df, unique_key_positions, "left_anti", "broadcast")
    ).select(*PLACE)
    return _join_position_bitmap(
        df, unique_key_positions.union(deduped_positions), "left_semi", "broadcast"
    ).drop(*PLACE)


def _block_id() -> Column:
    return shiftright(_ROW, 10)


def _count_blocks(df: DataFrame) -> int:
    return df.select(_FILE, _block_id()).distinct().count()


def _join_position_bitmap(
    df: DataFrame, positions: DataFrame, how: str, join_hint: str
) -> DataFrame:
    """Join ``df`` on its position columns to a bitmap built from ``positions``."""
    block_id = _block_id()
    word_index = (shiftright(_ROW, 6) % _BLOCK_WORDS).cast("int")
    bit_mask = expr(f"shiftleft(1L, int({_ROW} % 64))")
    words = (
        bit_or(when(word_index == index, bit_mask).otherwise(0))
        for index in range(_BLOCK_WORDS)
    )
    bitmap = positions.groupBy(
        col(_FILE).alias("_bitmap_file"), block_id.alias("_bitmap_block")
    ).agg(array(*words).alias("_bitmap_words"))
    is_bit_set = (
        (col(_FILE) == col("_bitmap_file"))
        & (block_id == col("_bitmap_block"))
        & (get("_bitmap_words", word_index).bitwiseAND(bit_mask) != 0)
    )
    return df.join(bitmap.hint(join_hint), is_bit_set, how)
