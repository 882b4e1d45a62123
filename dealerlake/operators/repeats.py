"""Deduplicate streams in which a row may have an unbounded number of duplicates."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Approximate number of rows each task buffers in memory.
MAX_BUFFERED_ROWS = 1_000_000


def deduplicate_within_partitions(
    df: DataFrame, max_buffered_rows: int = MAX_BUFFERED_ROWS
) -> DataFrame:
    """Drop duplicates within each task's current buffer, without a shuffle."""

    def drop_duplicates(table: pa.Table) -> pa.Table:
        return table.group_by(table.schema.names, use_threads=False).aggregate([])

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(drop_duplicates(pa.table(batch)))
            if sum(map(len, buffer)) >= max_buffered_rows:
                yield from drop_duplicates(pa.concat_tables(buffer)).to_batches()
                buffer = []
        if buffer:
            yield from drop_duplicates(pa.concat_tables(buffer)).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once.

    Unlike batch ``distinct``, the streaming version has no map-side aggregation and would shuffle
    all copies of a row to one task. Deduplicating within partitions first limits this skew.
    """
    return deduplicate_within_partitions(df).distinct()
