"""Exact deduplication by full-text comparison, using Patricia tries.

Length and content hash are used only for partitioning; equality is checked on all bytes. Each map
task first deduplicates its input in a trie and emits one local representative (``delegate``) per
distinct text, so even a heavily skewed text is shuffled only once per task. Each partition then
uses its own trie to resolve delegates to their canonical id (``owner``). A trie that exceeds its
memory limit spills its largest subtrees to shared storage, and another pass redistributes them
across more partitions.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    explode,
    length,
    lit,
    xxhash64,
)

from dealerlake.llm.corpus import select_texts_with_id, compute_task_count
from dealerlake.llm.radix_trie import Node, RadixTrie
from dealerlake.llm.ragged import SLICE_BYTES, text_slices
from dealerlake.operators.stacking import union_by_name
from dealerlake.storage.scratch import materialize

MAX_TRIE_BYTES = 96 << 20

# Each record holds one of three things for a delegate: its unresolved text, the member ids it
# represents, or its resolved owner with the size and digest of the whole group.
_DEDUP_RECORD_SCHEMA = "delegate long, copies long, text binary, members array<long>, owner long, digest string"
_DEDUP_RECORD_FIELDS = [
    ("delegate", pa.int64()),
    ("copies", pa.int64()),
    ("text", pa.binary()),
    ("members", pa.list_(pa.int64())),
    ("owner", pa.int64()),
    ("digest", pa.string()),
]


def find_exact_duplicates(
    documents: DataFrame,
    fold_case: bool = False,
    keep_largest: bool = False,
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Group documents with identical text and mark the smallest id in each group as kept.

    With ``fold_case``, ASCII letters are lower-cased first. With ``keep_largest``, ids are bitwise
    inverted in the tries, so the largest is kept instead. The result has one row per input row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, and ``text_sha256`` of the compared text.

    Null text is treated as empty, and rows with a null id are dropped. Duplicate rows each count
    towards the group size, and are all ``kept`` if their id is the ``keep_id``. Other columns are
    ignored. Empty input produces an empty result.
    """
    spark = documents.sparkSession

    def apply_id_order(name: str) -> Column:
        return bitwise_not(name) if keep_largest else col(name)

    texts_df = select_texts_with_id(documents).select(
        apply_id_order("doc_id"), col("text").cast("binary")
    )
    deduplicate = partial(
        _deduplicate_locally, fold_case=fold_case, trie_bytes=trie_bytes
    )
    pending_df = texts_df.toDF("identifier", "text").mapInArrow(
        deduplicate, _DEDUP_RECORD_SCHEMA
    )
    pending_bytes = 0

    pass_dfs = []
    for seed in count():
        content = coalesce("text", col("delegate").cast("string").cast("binary"))
        num_partitions = compute_task_count(spark, 2 * pending_bytes, trie_bytes)
        partitioned_df = pending_df.repartition(
            num_partitions, length(content), xxhash64(content, lit(seed))
        )
        resolve = partial(_resolve_owners, seed=seed, trie_bytes=trie_bytes)
        pass_dfs.append(
            materialize(
                partitioned_df.mapInArrow(resolve, _DEDUP_RECORD_SCHEMA), "owners"
            )
        )
        pending_df = pass_dfs[-1].where(col("text").isNotNull())
        pending_bytes = pending_df.agg(F.sum(length("text"))).first()[0]
        if pending_bytes is None:
            break

    records_df = union_by_name(pass_dfs)
    members_df = records_df.where(col("members").isNotNull()).select(
        "delegate", "digest", "members"
    )
    owners_df = records_df.where(col("owner").isNotNull()).drop("text", "members")
    resolved_df = members_df.join(owners_df, ["delegate", "digest"]).withColumn(
        "member", explode("members")
    )
    return resolved_df.select(
        apply_id_order("member").alias("doc_id"),
        apply_id_order("owner").alias("keep_id"),
        col("copies").alias("group_size"),
        (col("member") == col("owner")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def _build_trie_key(text: bytes, seed: int) -> bytes:
    """Prepend a hash byte to keep subtrees balanced even when texts share a prefix."""
    return xxhash.xxh3_64_digest(text, seed)[:1] + text


def _digest_trie_key(key: bytes) -> str:
    return hashlib.sha256(memoryview(key)[1:]).hexdigest()


def _deduplicate_locally(
    batches: Iterable[pa.RecordBatch], fold_case: bool, trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate within one task, flushing subtrees early if the trie exceeds ``trie_bytes``."""

    def iter_terminals() -> Iterator[tuple[bytes, Node]]:
        trie = RadixTrie()
        for batch in text_slices(batches):
            for identifier, text in zip(*batch.to_pydict().values()):
                trie.insert(
                    _build_trie_key(text.lower() if fold_case else text, 0), identifier
                )
                while trie.weight > trie_bytes:
                    yield from trie.pop_heaviest()[1]
        yield from trie.terminals()

    def iter_records() -> Iterator[dict]:
        for key, node in iter_terminals():
            yield {"delegate": node.owner, "copies": node.copies, "text": key[1:]}
            yield {
                "delegate": node.owner,
                "digest": _digest_trie_key(key),
                "members": node.identifiers,
            }

    return _to_record_batches(iter_records())


def _resolve_owners(
    batches: Iterable[pa.RecordBatch], seed: int, trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resolve the delegates in one partition to their owners.

    At least one subtree always stays in memory, so every pass makes progress.
    """

    def iter_records() -> Iterator[dict]:
        trie, spilled_prefixes = RadixTrie(), set()
        for record in (
            record for batch in text_slices(batches) for record in batch.to_pylist()
        ):
            if (
                record["text"] is None
                or (key := _build_trie_key(record["text"], seed))[0] in spilled_prefixes
            ):
                yield record
                continue
            trie.insert(key, record["delegate"], record["copies"])
            while trie.weight > trie_bytes and trie.subtrees > 1:
                first_byte, terminals = trie.pop_heaviest()
                spilled_prefixes.add(first_byte)
                yield from _iter_unresolved_records(terminals)
        for key, node in trie.terminals():
            group = {
                "owner": node.owner,
                "copies": node.copies,
                "digest": _digest_trie_key(key),
            }
            yield from (
                {"delegate": delegate_id, **group}
                for delegate_id in set(node.identifiers)
            )

    return _to_record_batches(iter_records())


def _iter_unresolved_records(terminals: Iterable[tuple[bytes, Node]]) -> Iterator[dict]:
    for key, node in terminals:
        for delegate_id in set(node.identifiers):
            copy_count = node.copies if delegate_id == node.owner else 0
            yield {"delegate": delegate_id, "copies": copy_count, "text": key[1:]}


def _to_record_batches(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(_DEDUP_RECORD_FIELDS)
    buffer = []
    buffer_bytes = 0
    for record in records:
        buffer.append(record)
        buffer_bytes += 100 + len(record.get("text") or b"")
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
