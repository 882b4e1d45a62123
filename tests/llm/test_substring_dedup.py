import pytest
from pyspark.sql.functions import lit

from dealerlake.llm import queries
from dealerlake.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    random_text,
    run_reference_sql,
)
from tests.support import assert_same_table, collect_sorted


def brute_force_substring_dedup(texts: dict, window: int) -> dict:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = (texts[doc_id] or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = b" ".join(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        kept_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        result[doc_id] = (kept_words, len(words), len(removed_positions))
    return result


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [3, 20, 50])
def test_finds_duplicate_passages_at_every_offset(spark, window):
    texts = [
        *EDGE_CASE_TEXTS,
        "again " * 300,
        random_text(3000, 0, vocabulary=2),
        random_text(250_000, 1),
    ]
    for first_offset in range(32):
        for second_offset in range(32):
            # Passages are exactly one window long, except for a few that are one word short.
            passage = random_text(
                window - (first_offset == 31), 1000 + 32 * first_offset + second_offset
            )
            texts.append(f"{random_text(first_offset, 10_000 + len(texts))} {passage}")
            texts.append(
                f"{random_text(second_offset, 10_000 + len(texts))}\n{passage}"
            )
    texts = assign_doc_ids(texts)

    result = remove_repeated_passages(make_documents_df(spark, texts), window)
    rows_by_id = collect_by_id(result, "text", "n_words", "n_removed")
    actual = {
        doc_id: ((text or "").encode().split(), *counts)
        for doc_id, (text, *counts) in rows_by_id.items()
    }
    assert actual == brute_force_substring_dedup(texts, window)
    assert all(
        text == texts[doc_id]
        for doc_id, (text, _, n_removed) in rows_by_id.items()
        if not n_removed
    )


def test_handles_whitespace_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "x y"),
        (2, " x\ta b  c\ny "),
        (2, " "),
        (3, None),
    ]
    extra_columns = {"starts": lit(None).cast("int"), "n_words": lit("old")}
    result = remove_repeated_passages(
        make_documents_df(spark, rows).withColumns(extra_columns), window=3
    )
    assert result.columns == ["doc_id", "text", "starts", "n_words", "n_removed"]
    assert collect_sorted(result) == [
        (1, "a b c", None, 3, 0),
        (2, " x\ty ", None, 5, 3),
        (3, None, None, 0, 0),
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    actual = queries.repeated_passages(spark, sample_dir).toArrow()
    assert_same_table(actual, run_reference_sql("words_outside_repeats", sample_dir))
