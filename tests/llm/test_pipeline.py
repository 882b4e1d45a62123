"""End-to-end pipeline tests and checks that apply to every query."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, length, lit

import corpus_pipeline
from dealerlake.llm import queries
from dealerlake.storage.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_text,
    collect_by_id,
    make_documents_df,
    random_text,
)
from tests.support import make_df

QUERIES = [
    queries.quality_scores,
    queries.nearest_embeddings,
    queries.exact_copies,
    queries.packed_pieces,
    queries.deduplicated_lines,
    queries.piece_round_trips,
    queries.near_copies,
    queries.repeated_passages,
    queries.stored_tokens,
    queries.sharded_documents,
    corpus_pipeline.run,
]

# Column names used internally by the stages and their operators.
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "predicted",
    "kept",
    "n_removed",
    "component_id",
    "starts",
    "a.b",
)


def write_corpus(spark, corpus_dir, rows: list[tuple], labels: list[tuple]) -> str:
    tables = {
        "documents": make_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "embeddings": make_df(spark, "vec_id long, embedding array<float>", []),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def no_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), [], [])


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result(spark, no_corpus, query):
    assert query(spark, no_corpus).collect() == []


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    def make_clean_text(word_count: int, seed: int) -> str:
        return random_text(word_count, seed, vocabulary=300)

    texts = {doc_id: make_clean_text(150 + doc_id, doc_id) for doc_id in range(60)}
    texts[0] += "\nAll rights reserved, 2024."
    spam = {doc_id: "BUY NOW " * (doc_id - 20) for doc_id in range(100, 130)}
    labels = [(doc_id, int(doc_id in texts)) for doc_id in texts | spam]
    duplicates = {
        200: texts[1],
        201: make_clean_text(150, 201) + "\nAll rights reserved, 2025.",
        202: mutate_text(texts[2], 2, 0),
        203: f"{make_clean_text(100, 203)} {make_clean_text(60, 3)}",
    }
    rows = [
        *(texts | spam | duplicates).items(),
        (5, texts[5]),
        (None, make_clean_text(150, 999)),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, labels)
    docs = queries.read_documents(spark, corpus_dir).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    docs = docs.withColumn("lang", lit(None).cast("string"))
    schema = docs.dtypes

    after_line_dedup = texts | {
        201: make_clean_text(150, 201),
        202: duplicates[202],
        203: duplicates[203],
    }
    after_doc_dedup = {
        doc_id: text for doc_id, text in after_line_dedup.items() if doc_id != 202
    }
    expected_by_stage = [
        [row for row in rows if row[0] not in spam],
        after_line_dedup.items(),
        after_doc_dedup.items(),
        (after_doc_dedup | {203: f"{make_clean_text(100, 203)} "}).items(),
    ]
    for (name, stage), expected_docs in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, corpus_dir), name)
        assert docs.dtypes == schema
        expected = [
            (doc_id, text, len(text), *["mine"] * len(CONFLICTING_COLUMNS), None)
            for doc_id, text in expected_docs
        ]
        assert sorted(map(tuple, docs.collect()), key=str) == sorted(expected, key=str)

    pieces_df = corpus_pipeline.pack_sequences(spark, docs, corpus_dir).select(
        inline("pieces")
    )
    lengths_df = pieces_df.groupBy("doc_id", "doc_tokens").agg(
        F.sum("length").alias("length")
    )
    assert collect_by_id(lengths_df, "length") == collect_by_id(
        lengths_df, "doc_tokens"
    )
    assert collect_by_id(lengths_df, "length").keys() == after_doc_dedup.keys()


def test_pipeline_handles_edge_case_texts(spark, tmp_path):
    rows = list(enumerate([*EDGE_CASE_TEXTS, random_text(100_000, 0)]))
    sequences_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    packed_doc_ids = {
        row.doc_id for row in sequences_df.select(inline("pieces")).collect()
    }
    assert packed_doc_ids == {
        doc_id for doc_id, text in rows if text not in ("ONE", " One\ttwo ")
    }


def test_failed_run_resumes_and_changed_input_reruns_all_stages(
    spark, tmp_path, monkeypatch
):
    corpus_dir = write_corpus(
        spark, tmp_path / "corpus", [(doc_id, "text") for doc_id in range(4)], []
    )
    started_stages = []

    def make_filter_stage(name: str, predicate: str) -> tuple:
        def apply(spark, docs, data_dir):
            started_stages.append(name)
            return docs.where(predicate)

        return name, apply

    def run_and_collect_ids(second_predicate: str) -> list[int]:
        stages = [
            make_filter_stage("first", "doc_id > 0"),
            make_filter_stage("second", second_predicate),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        started_stages.clear()
        results = corpus_pipeline.run_stages(spark, corpus_dir, str(tmp_path / "work"))
        return sorted(collect_by_id(results["second"], "text"))

    with pytest.raises(Exception, match="stopped on purpose"):
        run_and_collect_ids("assert_true(doc_id < 3, 'stopped on purpose') IS NULL")
    assert (run_and_collect_ids("doc_id > 1"), started_stages) == ([2, 3], ["second"])
    assert (run_and_collect_ids("doc_id > 1"), started_stages) == ([2, 3], [])

    make_documents_df(spark, [(9, "late")]).write.mode("append").parquet(
        f"{corpus_dir}/documents.parquet"
    )
    assert (run_and_collect_ids("doc_id > 1"), started_stages) == (
        [2, 3, 9],
        ["first", "second"],
    )
