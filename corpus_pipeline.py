"""Pipeline that turns raw documents into packed training sequences.

    quality filter -> line dedup -> near-duplicate removal -> substring dedup -> packing

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their names, and recompute ``n_chars``
where text was removed. Nulls in other columns pass through. From the second stage on, rows with a
null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``, keeping the row whose text
sorts last. Null text is treated as empty, and empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from dealerlake.columns import quoted
from dealerlake.llm.corpus import deduplicate_by_id
from dealerlake.llm.jaccard import find_near_duplicate_groups
from dealerlake.llm.line_dedup import remove_repeated_lines
from dealerlake.llm.packing import pack_documents
from dealerlake.llm.quality import score_quality
from dealerlake.llm.queries import (
    train_quality_classifier,
    read_documents,
    load_word_encoder,
)
from dealerlake.llm.resuming import hash_file_metadata, load_or_compute
from dealerlake.llm.substring_dedup import remove_repeated_passages
from dealerlake.session import build_session
from dealerlake.sources.inputs import input_path
from dealerlake.storage.scratch import materialize, create_scratch_dir


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    scored = score_quality(
        _wrap_rows_in_struct(docs), train_quality_classifier(spark, docs, data_dir)
    )
    return scored.where(col("predicted") == 1).select("row.*")


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines within one edit of an earlier line, and drop documents this leaves blank."""
    return _apply_text_reduction(docs, remove_repeated_lines)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate group (Jaccard >= 0.8 on 5-word shingles)."""
    docs = deduplicate_by_id(docs)
    groups = find_near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    duplicate_ids = groups.where(col("doc_id") != col("component_id")).select("doc_id")
    deduped = docs.join(
        materialize(duplicate_ids, "copies").hint("shuffle_hash"), "doc_id", "anti"
    )
    return deduped.select(*map(quoted, docs.columns))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove 50-word spans that occurred earlier, and drop documents this leaves blank."""
    return _apply_text_reduction(
        docs, lambda df: remove_repeated_passages(df, window=50)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence of up to 2,048 tokens."""
    return pack_documents(docs, load_word_encoder())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages, writing each output as Parquet, and return the packed sequences."""
    return run_stages(spark, data_dir)["packing"]


def run_stages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> dict[str, DataFrame]:
    """Run the pipeline and return each stage's checkpointed output, keyed by stage name.

    If ``work_dir`` is set, checkpoints persist after the application exits, and a rerun on the same
    input files skips completed stages. Changing a document or label file triggers a full rerun.
    Code changes are not detected, so use a new ``work_dir`` after modifying a stage.
    """
    input_paths = [input_path(data_dir, table) for table in ("documents", "labels")]
    run_dir = f"{work_dir or create_scratch_dir(spark, 'stages')}/{hash_file_metadata(spark, input_paths)}"
    docs = read_documents(spark, data_dir)
    results = {}
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{run_dir}/{name}", partial(stage, spark, docs, data_dir)
        )
        results[name] = docs
    return results


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, and resume from it"
    )
    args = parser.parse_args()
    results = run_stages(build_session(), args.data_dir, args.work_dir)
    results["packing"].write.parquet(args.output, compression="zstd")
    for name, df in results.items():
        print(f"{name}: {df.count()} rows")


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Copy each row into a struct so that operator output cannot overwrite the input columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _apply_text_reduction(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    is_unchanged = col("n_removed") == 0
    reduced = transform(_wrap_rows_in_struct(docs)).where(
        is_unchanged | col("text").rlike(r"\S")
    )

    def build_output_column(name: str) -> Column:
        original = col("row")[name]
        if name == "n_chars":
            return when(is_unchanged, original).otherwise(length("text"))
        return col("text") if name == "text" else original

    return reduced.select(
        *(build_output_column(name).alias(name) for name in docs.columns)
    )


if __name__ == "__main__":
    main()
