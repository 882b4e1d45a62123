"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines are within edit distance ``k`` if and only if deleting at most ``k`` characters from each
gives the same variant, with ``k`` deletion positions between them. The join key hashes a variant
together with those positions, so all lines that share a key are within ``k`` edits of each other.
Each line is therefore verified against just one earlier line per key.

A line has about ``(2 * length) ** k`` keys, so two lossless pruning steps run first. Exact
duplicates are removed. Then lines that share no segment with another line skip variant generation:
``k`` edits leave one of ``k + 1`` segments intact, so those lines cannot have a near-duplicate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from dealerlake.llm.corpus import (
    select_texts_with_id,
    deduplicate_by_id,
    sum_column,
    valid_utf8_text,
    with_results,
)
from dealerlake.llm.marks import join_equal_keys, report_all
from dealerlake.llm.ragged import from_lists, element_row_indices
from dealerlake.llm.words import mix64
from dealerlake.operators.ranking import keep_first
from dealerlake.storage.scratch import Materializer, materialize, workspace

_LINE_KEY = ["doc_id", "line_no"]

# Marks a deletion position. This is the first integer above the Unicode code point range.
_GAP_SENTINEL = 0x110000


def remove_repeated_lines(
    documents: DataFrame, max_edits: int = 1, min_chars: int = 20
) -> DataFrame:
    """Remove every line that matches an earlier line exactly or within ``max_edits`` edits.

    Lines are split on line feeds and ordered by document id, then line number. An earlier line
    counts even if it is itself removed. Blank lines are always kept. Lines shorter than
    ``min_chars`` only match exactly, since short lines are often similar by chance. The result has
    the input columns with the deduplicated ``text``, followed by ``n_lines`` (the original count)
    and ``n_removed``, which replace any input columns with those names.

    A document with all its lines removed has empty text. Null text stays null and, like empty text,
    counts as one blank line. Null and duplicate ids are handled by ``deduplicate_by_id``. Empty
    input produces an empty result.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    documents = deduplicate_by_id(documents)
    texts_df = select_texts_with_id(documents).select("doc_id", valid_utf8_text())
    with workspace(documents.sparkSession, "lines") as checkpoint:
        unique_lines_df = checkpoint(
            _find_first_occurrences(texts_df, max_edits, min_chars)
        )
        if max_edits:
            candidates_df = checkpoint(_find_candidate_lines(texts_df, unique_lines_df))
            unique_lines_df = unique_lines_df.join(
                _find_near_duplicate_lines(candidates_df, max_edits, checkpoint),
                _LINE_KEY,
                "anti",
            )
        retained_df = unique_lines_df.groupBy("doc_id").agg(
            sort_array(collect_list("line_no")).alias("kept")
        )
        retained_df = materialize(retained_df, "kept-lines")

    text = documents["text"].cast("string")
    n_lines = size(split(coalesce(text, lit("")), "\n")).cast("long")
    line_numbers = coalesce(retained_df["kept"], array())
    return with_results(
        documents,
        documents.join(retained_df.hint("shuffle_hash"), "doc_id", "left"),
        text=when(
            text.isNotNull(), array_join(_extract_lines(text, line_numbers), "\n")
        ),
        n_lines=n_lines,
        n_removed=n_lines - size(line_numbers),
    )


def iter_variant_keys(
    line: np.ndarray, num_gaps: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield hashes of all variants of a code point array with ``num_gaps`` gaps from ``start`` on.

    A gap either replaces a deleted character or is inserted where another line may have a deletion.
    The hash is a sum over positions, so prefix sums cover all positions of the last gap at once.
    """
    if num_gaps > 1:
        for gap_index in range(start, len(line) + 1):
            for suffix_start in range(gap_index, min(gap_index + 1, len(line)) + 1):
                variant = np.concatenate(
                    [line[:gap_index], np.uint64([_GAP_SENTINEL]), line[suffix_start:]]
                )
                yield from iter_variant_keys(variant, num_gaps - 1, gap_index + 1)
        return
    position_tags = np.arange(1, len(line) + 2, dtype=np.uint64) << 21
    prefix_sums = np.cumsum(np.append(np.uint64(0), mix64(line | position_tags[:-1])))
    shifted_sums = np.cumsum(np.append(np.uint64(0), mix64(line | position_tags[1:])))
    prefix_with_gap = prefix_sums + mix64(_GAP_SENTINEL | position_tags)
    yield (prefix_with_gap[:-1] + (prefix_sums[-1] - prefix_sums[1:]))[start:].view(
        np.int64
    )
    yield (prefix_with_gap + (shifted_sums[-1] - shifted_sums))[start:].view(np.int64)


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check if the Levenshtein distance is at most ``max_edits``, in time linear in the length."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatches = np.flatnonzero(left[: len(right)] != right[: len(left)])
    if not len(mismatches):
        return True
    left = left[mismatches[0] :]
    right = right[mismatches[0] :]
    suffix_pairs = [(left[1:], right[1:]), (left[1:], right), (left, right[1:])]
    return max_edits > 0 and any(
        is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def to_code_points(line: str) -> np.ndarray:
    return np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64)


def _extract_lines(text: Column, line_numbers: Column) -> Column:
    """Return the lines at ``line_numbers``. The outer lambda ensures the text is split once."""
    wrapped_lines = array(split(text, "\n"))
    return transform(
        wrapped_lines, lambda lines: transform(line_numbers, lambda i: lines[i])
    )[0]


def _build_segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Hash a line's segments and the substrings that could be segments of a shorter near-duplicate.

    The shift ranges follow Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011).
    """
    keys = []
    for length_diff in range(max_edits + 1):
        for segment_index in range(max_edits + 1):
            target_length, segments_after = (
                length - length_diff,
                max_edits - segment_index,
            )
            start, end = (
                (target_length * n / (max_edits + 1)).cast("int")
                for n in (segment_index, segment_index + 1)
            )
            min_shift = max(-segment_index, length_diff - segments_after)
            max_shift = min(segment_index, length_diff + segments_after)
            for shift in range(min_shift, max_shift + 1):
                segment = line.substr(start + shift + 1, end - start)
                keys.append(xxhash64(target_length, lit(segment_index), segment))
    return array_distinct(array(*keys))


def _find_first_occurrences(
    texts_df: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return the position and ``segments`` of each line's first occurrence.

    Lines are compared by 128-bit fingerprint.
    """
    line, length = col("line"), col("length")
    lines_df = texts_df.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    is_blank = line.rlike(r"^\s*+\z")
    segment_keys = _build_segment_keys(line, length, max_edits)
    fingerprints_df = lines_df.withColumn("length", F.length(line)).select(
        *_LINE_KEY,
        when(is_blank, col("doc_id")).otherwise(xxhash64(lit(1), line)).alias("high"),
        when(is_blank, col("line_no")).otherwise(xxhash64(lit(2), line)).alias("low"),
        when(~is_blank & (length >= min_chars), segment_keys).alias("segments"),
    )
    return keep_first(fingerprints_df, ["high", "low"], _LINE_KEY).drop("high", "low")


def _find_candidate_lines(texts_df: DataFrame, unique_lines_df: DataFrame) -> DataFrame:
    """Return the position, ``text`` and a generated ``line_id`` of lines that share a segment."""

    def emit_segment_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        keys, offsets = from_lists(batch["segments"])
        row_indices = element_row_indices(np.diff(offsets))
        yield np.stack(
            [keys, *(np.asarray(batch[name])[row_indices] for name in _LINE_KEY)]
        )

    matches_df = join_equal_keys(
        unique_lines_df,
        emit_segment_keys,
        report_all,
        sum_column(unique_lines_df, array_size("segments")),
    )
    joined_df = texts_df.join(
        matches_df.toDF("doc_id", "line_no").hint("shuffle_hash"), "doc_id"
    )
    joined_df = joined_df.withColumn(
        "text", _extract_lines(col("text"), col("line_no"))
    )
    lines_df = joined_df.select("doc_id", inline(arrays_zip("line_no", "text")))
    return lines_df.withColumn("line_id", monotonically_increasing_id())


def _find_near_duplicate_lines(
    candidates_df: DataFrame, max_edits: int, checkpoint: Materializer
) -> DataFrame:
    """Return the positions of lines within ``max_edits`` of an earlier line with a shared variant."""

    def emit_variant_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row in batch.to_pylist():
            for keys in iter_variant_keys(to_code_points(row["text"]), max_edits):
                id_columns = [
                    np.full(len(keys), row[name]) for name in (*_LINE_KEY, "line_id")
                ]
                yield np.stack([keys, *id_columns])

    def get_candidate_pairs(
        postings: np.ndarray, later: np.ndarray, earlier: np.ndarray
    ) -> np.ndarray:
        """Return line id pairs, excluding self-matches: with several gaps, a line can repeat a key."""
        line_ids = np.stack([postings[-1, later], postings[-1, earlier]])
        return line_ids[:, line_ids[0] != line_ids[1]]

    @arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        pairs = (
            [to_code_points(line.as_py()) for line in pair]
            for pair in zip(lines, other_lines)
        )
        return pa.array(
            (is_within_edit_distance(*pair, max_edits) for pair in pairs), pa.bool_()
        )

    key_count = sum_column(candidates_df, F.pow(2 * F.length("text") + 1, max_edits))
    matches_df = checkpoint(
        join_equal_keys(
            candidates_df, emit_variant_keys, get_candidate_pairs, key_count
        )
    )
    pairs_df = (
        matches_df.select(
            col("owner").alias("line_id"), explode("values").alias("partner")
        )
        .join(candidates_df, "line_id")
        .join(
            candidates_df.select("line_id", "text").toDF("partner", "partner_text"),
            "partner",
        )
    )
    return pairs_df.where(is_near_duplicate("text", "partner_text")).select(*_LINE_KEY)
