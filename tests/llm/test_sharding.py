from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lpad, octet_length, xxhash64

from dealerlake.llm.sharding import (
    assign_shards,
    read_manifest,
    read_shards,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    random_text,
)
from tests.support import final_plan, collect_sorted


def reference_shards(rows: list, max_bytes: int, prefix: str = "") -> dict[int, str]:
    if sum(row.size or 0 for row in rows) <= max_bytes or len(rows) == 1:
        return {row.doc_id: f"h{prefix}" for row in rows}
    rows_by_bit = {
        bit: [row for row in rows if row.bits[len(prefix)] == bit] for bit in "01"
    }
    return reference_shards(
        rows_by_bit["0"], max_bytes, prefix + "0"
    ) | reference_shards(rows_by_bit["1"], max_bytes, prefix + "1")


def test_splits_only_oversized_buckets(spark):
    large_texts = [random_text(700 + seed, seed) for seed in range(40)]
    small_texts = [random_text(seed % 9, seed) for seed in range(3000)]
    df = make_documents_df(
        spark, assign_doc_ids([*EDGE_CASE_TEXTS, *large_texts, *small_texts])
    )
    hash_bits = lpad(F.bin(xxhash64("doc_id")), 64, "0").alias("bits")
    rows = df.select("doc_id", hash_bits, octet_length("text").alias("size")).collect()

    sharded_df = assign_shards(df, max_bytes=4100)
    assert collect_by_id(sharded_df, "shard") == reference_shards(rows, 4100)
    for shard, depth, prefix in collect_by_id(
        sharded_df, "shard", "depth", "prefix"
    ).values():
        assert (depth, prefix) == (len(shard) - 1, int(shard[1:], 2))
    assert not any(
        operator in final_plan(sharded_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_bucket_at_size_limit_is_not_split(spark):
    df = make_documents_df(spark, {1: "é" * 3, 2: "abcd", 3: None})
    sharded_df = assign_shards(df, max_bytes=10)
    assert collect_by_id(sharded_df, "n_bytes", "shard") == {
        1: (6, "h"),
        2: (4, "h"),
        3: (0, "h"),
    }


def test_duplicate_and_null_keys_use_overflow_shards_without_data_loss(spark, tmp_path):
    rows = [
        *[(7, "same row")] * 300,
        *((None, "x" * n) for n in range(60)),
        (None, "y" * 900),
    ]
    df = make_documents_df(spark, [*rows, *enumerate(EDGE_CASE_TEXTS[:9], 10)])
    df = df.withColumns({"path": lit("kept"), "row": lit(1), "shard": lit("replaced")})
    write_shards(assign_shards(df, max_bytes=200), str(tmp_path))

    stored_df = read_shards(spark, str(tmp_path))
    sizes_by_shard = defaultdict(list)
    assert collect_sorted(
        stored_df.select("doc_id", "text", "path", "row")
    ) == collect_sorted(df.drop("shard"))
    for row in stored_df.collect():
        sizes_by_shard[row.shard].append(row.n_bytes)
    assert all(
        sum(sizes) <= 200 or sum(sizes) == max(sizes)
        for sizes in sizes_by_shard.values()
    )
    manifest_df = read_manifest(spark, str(tmp_path)).select(
        "shard", "shard_rows", "shard_bytes"
    )
    assert collect_sorted(manifest_df) == sorted(
        (shard, len(sizes), sum(sizes)) for shard, sizes in sizes_by_shard.items()
    )
