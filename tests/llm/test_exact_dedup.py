from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from dealerlake.llm import queries
from dealerlake.llm.exact_dedup import MAX_TRIE_BYTES, find_exact_duplicates
from dealerlake.llm.radix_trie import RadixTrie
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    random_text,
    sha256,
    run_reference_sql,
)
from tests.support import assert_same_table, collect_sorted


@settings(deadline=None)
@given(st.lists(st.text("ab", min_size=1, max_size=12).map(str.encode)))
def test_trie_grouping_matches_dict(keys):
    trie, expected = RadixTrie(), defaultdict(list)
    for index, key in enumerate(keys):
        trie.insert(key, -index)
        expected[key].append(-index)
    evicted = list(trie.pop_heaviest()[1]) if keys else []
    actual = {
        key: (node.owner, node.copies) for key, node in [*evicted, *trie.terminals()]
    }
    assert actual == {key: (min(ids), len(ids)) for key, ids in expected.items()}


@pytest.mark.parametrize(
    "trie_bytes", [MAX_TRIE_BYTES, 20_000], ids=["in memory", "spilling"]
)
def test_exact_duplicates_keep_smallest_id(spark, trie_bytes):
    long_text = random_text(5000, 1)
    other_texts = [random_text(200, seed % 150) for seed in range(300)]
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            long_text,
            long_text,
            long_text + "x",
            long_text[:-1],
            *["hot"] * 200,
            *other_texts,
        ]
    )
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text or ""].append(doc_id)

    result = find_exact_duplicates(
        make_documents_df(spark, texts), trie_bytes=trie_bytes
    )
    assert collect_by_id(result, "keep_id", "group_size", "kept", "text_sha256") == {
        doc_id: (min(ids), len(ids), doc_id == min(ids), sha256(text))
        for text, ids in groups.items()
        for doc_id in ids
    }


def test_folds_ascii_case_only_and_can_keep_largest_id(spark):
    texts = {1: "Éa", 2: "ÉA", 3: "éa", -(2**63): None, 2**63 - 1: ""}
    result = find_exact_duplicates(
        make_documents_df(spark, texts), fold_case=True, keep_largest=True
    )
    assert collect_by_id(result, "keep_id") == {
        1: 2,
        2: 2,
        3: 3,
        -(2**63): 2**63 - 1,
        2**63 - 1: 2**63 - 1,
    }


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    df = make_documents_df(
        spark, [(1, "a"), (None, "a"), (2, "a"), (1, "b"), (1, "a"), (0, "b")]
    )
    result = find_exact_duplicates(
        df.withColumns({"keep_id": lit("x"), "delegate": lit(7)})
    )
    assert collect_sorted(result.drop("text_sha256")) == [
        (0, 0, 2, True),
        (1, 0, 2, False),
        (1, 1, 3, True),
        (1, 1, 3, True),
        (2, 1, 3, False),
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    actual = queries.exact_copies(spark, sample_dir).toArrow()
    assert_same_table(actual, run_reference_sql("equal_text_groups", sample_dir))
