import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from dealerlake.llm import queries
from dealerlake.llm.network import fit_network, fit_temperature
from dealerlake.llm.quality import fit_quality_model, score_quality
from dealerlake.llm.random_indexing import (
    EMBEDDING_DIM,
    pool_word_vectors,
    fit_word_vectors,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
)
from tests.support import make_df


def test_words_with_same_context_get_same_vector(spark):
    texts = [
        f"{context} {word} {context}" for word in ("cat", "dog") for context in "abcdef"
    ] + ["x sum y"]
    df = make_documents_df(spark, list(enumerate(texts)))
    vectors = fit_word_vectors(df)
    cat, dog, unrelated = pool_word_vectors(pa.array(["cat", "dog", "sum"]), vectors)[
        :, :EMBEDDING_DIM
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ unrelated) < 0.5
    assert np.array_equal(vectors, fit_word_vectors(df.repartition(5)))


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(2000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    scores = fit_network(points[:1000], labels[:1000]).probabilities(points[1000:])
    assert np.mean((scores >= 0.5) == labels[1000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_classifies_held_out_documents_accurately(spark, large_sample_dir):
    result = queries.quality_scores(spark, large_sample_dir)
    scores = collect_by_id(result, "held_out", "score", "predicted")
    labels = pq.read_table(Path(large_sample_dir, "labels.parquet")).to_pylist()
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, (held_out, *_) in scores.items()
    )
    scored_rows = [(row["quality"], *scores[row["doc_id"]]) for row in labels]
    y_true, _, y_score, y_pred = np.array([row for row in scored_rows if row[1]]).T
    assert min(np.mean(y_pred[y_true == label] == label) for label in (0, 1)) > 0.97
    assert np.mean((y_score - y_true) ** 2) < 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    flipped_label = when(queries.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    baseline_df, flipped_df = (
        queries.quality_scores(spark, data_dir)
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert collect_by_id(baseline_df, "score") == collect_by_id(flipped_df, "score")


def test_scoring_handles_edge_case_rows_and_labels(spark):
    rows = [
        (n, random_text(60, n, 50) if n % 2 else "BUY NOW " * (n + 5))
        for n in range(60)
    ]
    edge_case_rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, random_text(300_000, 0, 50)]
    ]
    df = make_documents_df(spark, rows * 2 + edge_case_rows).withColumns(
        {"score": lit("x"), "label": lit(9)}
    )
    labels = [
        *((n, n % 2) for n in range(40)),
        (0, 1),
        (41, None),
        (43, 7),
        (None, 1),
        (99, 0),
    ]
    model = fit_quality_model(df, make_df(spark, "doc_id long, label int", labels))
    scored_df = score_quality(df, model)
    assert scored_df.columns == ["doc_id", "text", "score", "label", "predicted"]

    actual = scored_df.collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    assert [row.predicted for row in actual[:120]] == [n % 2 for n in range(120)]
    assert actual[120].score == pytest.approx(actual[121].score) and len(
        actual
    ) == 120 + len(edge_case_rows)


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 0), (2, 0)], 0.25)])
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    df = make_documents_df(spark, {1: "a b", 2: None, 3: "c"})
    model = fit_quality_model(df, make_df(spark, "doc_id long, label int", labels))
    scores = collect_by_id(score_quality(df, model), "score")
    assert scores == pytest.approx({1: score, 2: score, 3: score})
