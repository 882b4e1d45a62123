"""A quality classifier: pooled random-indexing word vectors, judged by a small network."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from dealerlake.llm.corpus import select_texts_with_id, broadcast_model, with_results
from dealerlake.llm.network import Network, fit_network
from dealerlake.llm.ragged import from_lists, slice_by_text_bytes, text_slices, to_lists
from dealerlake.llm.random_indexing import (
    FEATURE_DIM,
    pool_word_vectors,
    fit_word_vectors,
)

MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityModel:
    """Its size is fixed, at about 13 MB, whatever the corpus."""

    vectors: np.ndarray
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = [
            pool_word_vectors(texts[cut], self.vectors)
            for cut in slice_by_text_bytes(texts)
        ]
        return self.network.probabilities(np.concatenate(features))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Learn word vectors from all texts, and the network from at most ``max_examples`` of them.

    ``labels`` has ``doc_id`` and ``label``; the examples are drawn from it by a hash of the id.
    Labels other than 0 and 1, and those without a document, are ignored. A document that has both
    counts as 0, and repeated rows count once. Without examples of both classes, the model gives
    every text the smoothed share of ones, which is 0.5 if there are no examples at all.
    """
    texts = select_texts_with_id(documents)
    vectors = fit_word_vectors(documents)
    shared = broadcast_model(documents.sparkSession, vectors)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features = pool_word_vectors(batch["text"], shared.value).ravel()
            lists = to_lists(features, np.arange(len(batch) + 1) * FEATURE_DIM)
            yield batch.drop_columns("text").append_column("features", lists)

    usable = labels.select("doc_id", col("label").try_cast("double")).where(
        "label IN (0, 1)"
    )
    known = usable.groupBy("doc_id").agg(F.min("label").alias("label"))
    known = known.join(texts.select("doc_id"), "doc_id", "semi")
    sample = known.orderBy(xxhash64("doc_id")).limit(max_examples)
    examples = (
        texts.join(broadcast(sample), "doc_id")
        .select(xxhash64("doc_id", "text").alias("draw"), "label", "text")
        .mapInArrow(describe, "draw long, label double, features array<double>")
        .dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    features = from_lists(examples["features"])[0].reshape(-1, FEATURE_DIM)
    return QualityModel(vectors, fit_network(features, np.asarray(examples["label"])))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 from 0.5 on.

    They replace input columns of those names, and depend on the whole text and on nothing else.
    Every row is scored as it is, also under a null or repeated id. A null text scores like an empty
    one. An empty table gives an empty one.
    """
    shared = broadcast_model(documents.sparkSession, model)

    @arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    # Marked so, the function is not run a second time for a filter on its result.
    score = probability.asNondeterministic()(documents["text"].cast("string"))
    scored = with_results(documents, documents, score=score)
    return with_results(scored, scored, predicted=(scored["score"] >= 0.5).cast("int"))
