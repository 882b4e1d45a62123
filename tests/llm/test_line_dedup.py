import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from dealerlake.llm.line_dedup import (
    to_code_points,
    remove_repeated_lines,
    iter_variant_keys,
    is_within_edit_distance,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    random_text,
)
from tests.support import collect_sorted


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            substitution_cost = prev_row[i] + (left_char != right_char)
            row.append(min(row[-1] + 1, prev_row[i + 1] + 1, substitution_cost))
    return row[-1]


def brute_force_line_dedup(texts: dict, max_edits: int, min_chars: int) -> dict:
    def is_near_duplicate(line: str, other: str) -> bool:
        comparable = (
            min(len(line), len(other)) >= min_chars and abs(len(line) - len(other)) <= 2
        )
        return line == other or comparable and edit_distance(line, other) <= max_edits

    seen, result = set(), {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        kept_lines = []
        for line in lines:
            if not line.encode().strip():
                kept_lines.append(line)
                continue
            if not any(is_near_duplicate(line, other) for other in seen):
                kept_lines.append(line)
            seen.add(line)
        result[doc_id] = (
            texts[doc_id] and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return result


@settings(deadline=None, max_examples=300)
@given(st.text("aé🙂", max_size=6), st.text("aé🙂", max_size=6), st.integers(1, 2))
def test_lines_share_variant_key_iff_within_edit_distance(left, right, max_edits):
    lines = [to_code_points(left), to_code_points(right)]
    keys = [
        set(np.concatenate(list(iter_variant_keys(line, max_edits)))) for line in lines
    ]
    assert (
        bool(keys[0] & keys[1])
        == is_within_edit_distance(*lines, max_edits)
        == (edit_distance(left, right) <= max_edits)
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_line_dedup_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)

    def random_line() -> str:
        return "".join(rng.choices("aé漢", k=rng.randrange(13)))

    whitespace_texts = ["        \n       x\n         ", "       y\n        "]
    random_texts = [
        "\n".join(["a common header", *(random_line() for _ in range(6))])
        for _ in range(70)
    ]
    texts = assign_doc_ids([*EDGE_CASE_TEXTS * 2, *whitespace_texts, *random_texts])
    result = remove_repeated_lines(
        make_documents_df(spark, texts), max_edits, min_chars=6
    )
    assert collect_by_id(
        result, "text", "n_lines", "n_removed"
    ) == brute_force_line_dedup(texts, max_edits, 6)


def test_handles_long_lines_and_high_line_counts(spark):
    long_line = random_text(40_000, 1)
    many_lines = "\n".join(map(str, range(60_000)))
    texts = {
        1: long_line,
        2: long_line[:-9] + "#" + long_line[-8:],
        3: long_line[:-9] + "%%" + long_line[-7:],
        4: many_lines,
    }
    result = remove_repeated_lines(make_documents_df(spark, texts))
    assert collect_by_id(result, "text") == {**texts, 2: ""}


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (None, "c"),
        (2, "c\nb\n\nc"),
        (2, "b"),
        (3, None),
    ]
    extra_columns = {"kept": lit(None).cast("int"), "n_lines": lit("old")}
    result = remove_repeated_lines(
        make_documents_df(spark, rows).withColumns(extra_columns)
    )
    assert result.columns == ["doc_id", "text", "kept", "n_lines", "n_removed"]
    assert collect_sorted(result) == [
        (1, "a\nb", None, 2, 0),
        (2, "c\n", None, 4, 2),
        (3, None, None, 1, 0),
    ]
