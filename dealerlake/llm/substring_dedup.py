"""Remove passages that occurred before, found through difference-cover anchors.

A difference cover is a set of residues modulo a period in which every difference occurs. Whatever
the positions of two equal windows, some common shift of less than a period therefore takes both
onto the cover. It is enough to hash short anchors there: two equal windows hold an equal anchor at
the same offset. Only anchors that occur twice are extended to the windows around them, and these
are compared by 128-bit fingerprints.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length

from dealerlake.llm.corpus import (
    select_texts_with_id,
    deduplicate_by_id,
    sum_column,
    with_results,
)
from dealerlake.llm.marks import join_equal_keys, report_all, report_later
from dealerlake.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    element_row_indices,
    slice_by_text_bytes,
    to_binaries,
)
from dealerlake.llm.words import WordSpans, hash_ngrams, split_words
from dealerlake.storage.scratch import materialize, workspace

# Perfect difference sets, by period: the smallest covers there are.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
    91: (0, 1, 3, 9, 27, 49, 56, 61, 77, 81),
}

# Shorter anchors would often repeat by chance, and be extended in vain.
_MIN_ANCHOR_WORDS = 8

# A low estimate, which only decides the number of tasks.
_BYTES_PER_WORD = 4

_RESULT_COLUMNS = ("text", "n_words", "n_removed")


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Cut out every word covered by a run of ``window`` words that also starts earlier.

    Earlier means in a document of smaller id, or further up in the same one. Windows are judged on
    the input, not on what is left. The result has the input's columns with the shortened ``text``,
    then ``n_words`` before and ``n_removed``, which replace input columns of those names.

    A removed word takes the white space after it along; all other bytes stay. A null text stays
    null, and it and texts shorter than the window lose nothing. Null and repeated ids are treated
    as ``one_row_per_id`` says. An empty table gives an empty one.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    documents = deduplicate_by_id(documents)
    repeats = _find_repeated_windows(select_texts_with_id(documents), window)

    @arrow_udf("text string, n_words long, n_removed long")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_cut(texts[at], starts[at], window) for at in slice_by_text_bytes(texts)]
        )

    # Marked so, the function is not run a second time for a filter on its results.
    outcome = cut.asNondeterministic()(
        documents["text"].cast("string"), repeats["starts"]
    )
    joined = documents.join(repeats.hint("shuffle_hash"), "doc_id", "left")
    rows = with_results(documents, joined, text=outcome)
    return with_results(
        rows, rows, **{name: rows["text"][name] for name in _RESULT_COLUMNS}
    )


def choose_cover_period(window: int) -> int:
    """The longest period that leaves anchors of a useful length within ``window``."""
    return max(
        (size for size in DIFFERENCE_COVERS if window - size + 1 >= _MIN_ANCHOR_WORDS),
        default=1,
    )


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """The ``starts`` of each document's windows that also start earlier."""
    period = choose_cover_period(window)
    anchor_words = window - period + 1
    on_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])

    def anchors(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        words = split_words(batch["text"])
        rows, positions = words.runs(anchor_words)
        chosen = on_cover[positions % period] & (words.counts >= window)[rows]
        rows, positions = rows[chosen], positions[chosen]
        keys = hash_ngrams(
            words.hashes(), words.offsets[rows] + positions, anchor_words
        )
        yield np.stack([keys, np.asarray(batch["doc_id"])[rows], positions])

    def extensions(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        words = split_words(batch["text"])
        shared = _to_global_word_indices(words, batch["anchors"])
        holds_anchor = _build_interval_mask(
            np.maximum(shared - period + 1, 0), shared + 1, len(words.starts)
        )
        rows, positions = words.runs(window)
        chosen = holds_anchor[words.offsets[rows] + positions]
        rows, positions = rows[chosen], positions[chosen]
        hashes = words.hashes()
        firsts = words.offsets[rows] + positions
        halves = [hash_ngrams(hashes, firsts, window, seed) for seed in (1, 2)]
        yield np.stack([*halves, np.asarray(batch["doc_id"])[rows], positions])

    anchor_count = (
        sum_column(texts, octet_length("text")) / _BYTES_PER_WORD * on_cover.mean()
    )
    with workspace(texts.sparkSession, "anchors") as store:
        shared = join_equal_keys(texts, anchors, report_all, anchor_count)
        shared = store(shared.toDF("doc_id", "anchors"))
        window_count = sum_column(shared, F.size("anchors")) / on_cover.mean()
        anchored = texts.join(shared.hint("shuffle_hash"), "doc_id")
        repeats = join_equal_keys(
            anchored, extensions, report_later, window_count, key_rows=2
        )
        return materialize(repeats.toDF("doc_id", "starts"), "repeated-windows")


def _to_global_word_indices(words: WordSpans, positions: pa.Array) -> np.ndarray:
    """Turn a list of word positions for each text into numbers among all the words."""
    values, offsets = from_lists(positions)
    return values + words.offsets[element_row_indices(np.diff(offsets))]


def _build_interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Flag the numbers below ``size`` that lie in any of the half-open intervals."""
    depth = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(depth[:size]) > 0


def _cut(texts: pa.Array, starts: pa.Array, window: int) -> pa.Array:
    words = split_words(texts)
    firsts = _to_global_word_indices(words, starts)
    removed = np.flatnonzero(
        _build_interval_mask(firsts, firsts + window, len(words.starts))
    )
    rows = element_row_indices(words.counts)[removed]
    following = np.append(words.starts, len(words.data))[removed + 1]
    begins = words.starts[removed]
    ends = np.minimum(following, words.text_offsets[rows + 1])

    edges = np.concatenate(
        [[0], np.column_stack([begins, ends]).ravel(), [len(words.data)]]
    )
    kept = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    removed_before = np.searchsorted(removed, words.offsets)
    offsets = words.text_offsets - lengths_to_offsets(ends - begins)[removed_before]
    shortened = to_binaries(words.data[kept], offsets).view(pa.string())
    shortened = pc.if_else(texts.is_valid(), shortened, None)
    return pa.StructArray.from_arrays(
        [shortened, words.counts, np.diff(removed_before)], _RESULT_COLUMNS
    )
