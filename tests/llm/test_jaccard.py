import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dealerlake.llm import queries
from dealerlake.llm.jaccard import find_near_duplicate_groups, find_similar_pairs
from dealerlake.llm.ragged import lengths_to_offsets
from dealerlake.llm.set_join import TILE_TOKENS
from dealerlake.llm.signature_tree import SignatureTree
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_text,
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    random_text,
    run_reference_sql,
)
from tests.support import assert_same_table, collect_sorted


def shingles(text: str | None, length: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + length]) for start in starts)


def brute_force_similar_pairs(sets: dict, threshold_pct: int) -> set[tuple]:
    return {
        (left_id, right_id, overlap)
        for left_id, right_id in combinations(sorted(sets), 2)
        if (overlap := len(sets[left_id] & sets[right_id]))
        and 100 * overlap >= threshold_pct * len(sets[left_id] | sets[right_id])
    }


def brute_force_components(sets: dict, threshold_pct: int) -> dict:
    groups = {doc_id: {doc_id} for doc_id in sets}
    for left_id, right_id, _ in brute_force_similar_pairs(sets, threshold_pct):
        if groups[left_id] is not groups[right_id]:
            groups |= dict.fromkeys(
                merged := groups[left_id] | groups[right_id], merged
            )
    return {doc_id: (len(sets[doc_id]), min(group)) for doc_id, group in groups.items()}


@pytest.fixture(scope="module")
def texts():
    """Build a corpus of near and exact duplicates, chained edits, shared prefixes and unrelated texts."""
    near_duplicates = [
        mutate_text(random_text(120, 1), seed % 5, seed) for seed in range(150)
    ]
    edit_chain = [random_text(100, 2)]
    for seed in range(40):
        edit_chain.append(mutate_text(edit_chain[-1], 1, seed))
    shared_prefix = [
        f"{random_text(80, 3)} {random_text(seed % 20, seed)}"
        for seed in range(100, 160)
    ]
    unrelated = [random_text(seed % 40, seed, vocabulary=3) for seed in range(80)]
    long_texts = [
        mutate_text(random_text(30_000, 4), num_edits, 0) for num_edits in (0, 9)
    ]
    return assign_doc_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            *near_duplicates,
            *edit_chain,
            *shared_prefix,
            *unrelated,
            *long_texts,
        ]
    )


def test_signature_tree_finds_all_similar_pairs():
    rng = random.Random(0)
    sets = {n: set(rng.sample(range(14), rng.randint(1, 13))) for n in range(300)}
    sets |= {300: set(range(5000)), 301: set(range(400, 5400))}
    sizes = np.array([len(members) for members in sets.values()])
    tokens = np.concatenate([sorted(members) for members in sets.values()])
    tree = SignatureTree(tokens, lengths_to_offsets(sizes), sizes)
    set_ids = np.arange(len(sets))
    actual = list(
        tree.links(Fraction(7, 10), 0 * set_ids, set_ids, set_ids, spanning=False)
    )
    assert sorted(actual) == sorted(brute_force_similar_pairs(sets, 70))


@pytest.mark.parametrize(
    "tile_tokens", [TILE_TOKENS, 700], ids=["whole blocks", "many tiles"]
)
def test_near_duplicate_groups_match_brute_force(spark, texts, tile_tokens):
    result = find_near_duplicate_groups(
        make_documents_df(spark, texts), 4, 0.85, tile_tokens
    )
    expected = brute_force_components(
        {doc_id: shingles(text, 4) for doc_id, text in texts.items()}, 85
    )
    assert collect_by_id(result, "n_shingles", "component_id") == expected


def test_finds_all_similar_pairs_between_representatives(spark, texts):
    members, pairs = find_similar_pairs(
        make_documents_df(spark, texts), tile_tokens=5000
    )
    sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    representatives = {
        sets[doc_id]: doc_id for doc_id in sorted(sets, reverse=True) if sets[doc_id]
    }
    assert collect_by_id(members, "representative") == {
        doc_id: representatives.get(shingle_set, doc_id)
        for doc_id, shingle_set in sets.items()
    }
    assert collect_sorted(pairs) == sorted(
        brute_force_similar_pairs(
            {doc_id: shingle_set for shingle_set, doc_id in representatives.items()}, 80
        )
    )


def test_handles_threshold_boundary_null_ids_duplicate_rows_and_column_collisions(
    spark,
):
    rows = [
        (1, "a b c d e"),
        (2, "A b c d"),
        (2, "A b c d"),
        (3, "a b c"),
        (None, "a b c"),
    ]
    df = make_documents_df(spark, rows).withColumns(
        {"tokens": lit(1), "component_id": lit(None)}
    )
    assert collect_sorted(find_near_duplicate_groups(df, 1, 0.8)) == [
        (1, 5, 1),
        (2, 4, 1),
        (3, 3, 3),
    ]


def test_sample_matches_reference_sql(spark, sample_dir):
    actual = queries.near_copies(spark, sample_dir).toArrow()
    assert_same_table(actual, run_reference_sql("shingle_components", sample_dir))
