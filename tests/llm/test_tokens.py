"""Tests for word-vocabulary encoding, sequence packing and token files."""

import zlib
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from dealerlake.llm import queries, varbyte
from dealerlake.llm.packing import Packer, Piece, pack_documents
from dealerlake.llm.token_files import to_arrow_uri, read_token_files, write_token_files
from dealerlake.llm.tokenizing import TextEncoder, tokenizer_file
from dealerlake.llm.word_cache import WordCache
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    random_text,
    read_sample_texts,
)
from tests.support import collect_sorted

FRAGMENTS = [*"aBÉßJ.,'!<|> \n ̌1漢İ_", "'s", "the", "<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def encoder():
    return queries.load_word_encoder()


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_VOCABULARY))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def sample_ids(sample_dir, library_ids):
    return {
        doc_id: library_ids(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }


def encode_texts(encoder: TextEncoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == list(map(library_ids, texts))


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = tokenizer_file("byte_bpe_50k.json")
    expected = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    assert encode_texts(TextEncoder(path, 7), EDGE_CASE_TEXTS) == [
        [*encoding.ids, 7] for encoding in expected
    ]


def test_full_cache_evicts_rare_words_first():
    cache, cache_misses = WordCache(capacity=300), []

    def encode_words(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    for i in range(100):
        words = [b"the", b"%d" % (i % 50), b"the"]
        assert cache.lookup(pa.array(words), encode_words).to_pylist() == list(
            map(list, words)
        )
    assert cache_misses.count(b"the") == 1 and cache_misses.count(b"30") == 2


def test_packer_uses_best_fit_and_emits_fullest_window():
    packer = Packer(length=10, open_windows=2, max_padding=1)

    def place(doc_id: int, size: int) -> list:
        closed_windows = packer.place(Piece(doc_id, size, 0, np.arange(size)))
        return [
            [(piece.doc_id, len(piece.ids)) for piece in window.pieces]
            for window in closed_windows
        ]

    assert place(1, 6) == place(2, 7) == place(3, 2) == []
    assert place(4, 5) == [[(2, 7), (3, 2)]]
    assert place(5, 4) == [[(1, 6), (5, 4)]]
    assert place(6, 17) == [[(6, 10)]]
    assert place(7, 8) == [[(6, 7), (7, 3)], [(4, 5), (7, 5)]]


def test_packed_sequences_contain_each_token_exactly_once(spark, encoder, library_ids):
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            random_text(9000, 0),
            *(random_text(seed % 70, seed) for seed in range(300)),
        ]
    )
    sequences = pack_documents(
        make_documents_df(spark, texts), encoder, 256, open_windows=8
    ).collect()

    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            pieces_by_doc[piece.doc_id][piece.start] = ids[
                offset : (offset := offset + piece.length)
            ]
        assert offset == len(ids) == sequence.n_tokens <= 256
    reconstructed = {
        doc_id: sum(map(pieces.get, sorted(pieces)), [])
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reconstructed == {
        doc_id: library_ids(text) for doc_id, text in texts.items()
    }
    assert sum(sequence.n_tokens for sequence in sequences) == sum(
        map(len, reconstructed.values())
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.padding > 4 for sequence in sequences) <= 1


def test_packing_accepts_null_and_duplicate_ids_and_does_not_pad_power_of_two_length(
    spark, encoder
):
    df = make_documents_df(spark, [(None, "a"), (1, None), (1, None)]).withColumn(
        "ids", lit("x")
    )
    (sequence,) = pack_documents(df, encoder).collect()
    assert (sequence.n_tokens, sequence.padding) == (4, 0)
    assert sorted(str(piece.doc_id) for piece in sequence.pieces) == ["1", "1", "None"]


def test_sample_packs_with_low_padding_overhead(spark, sample_dir, sample_ids):
    tokens_per_doc = defaultdict(int)
    tokens_per_sequence = defaultdict(int)
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = sample_ids[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            tokens_per_doc[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            as_bytes(ids[piece.start :][: piece.length])
        )
        tokens_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in sample_ids.items()}
    assert max(tokens_per_sequence.values()) == 2048 and sum(
        tokens_per_sequence.values()
    ) > 0.995 * 2048 * len(tokens_per_sequence)


@given(
    st.lists(
        st.integers(0, 2**32 - 1) | st.sampled_from([255, 256, 65535, 65536, 2**24])
    )
)
def test_varbyte_round_trip(values):
    assert (
        varbyte.decode(*varbyte.encode(np.array(values)), len(values)).tolist()
        == values
    )


def test_varbyte_separates_control_and_data_bytes():
    control, data = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control.tolist(), data.tolist()) == ([0b11100100, 0], list(range(1, 12)))


def test_token_files_round_trip(spark, tmp_path, encoder, library_ids):
    texts = assign_doc_ids(
        [
            *EDGE_CASE_TEXTS,
            random_text(9000, 0),
            *(random_text(seed % 70, seed) for seed in range(300)),
        ]
    )
    rows = [*texts.items(), (5, "twice"), (5, "twice"), (5, "other")]
    df = make_documents_df(spark, [*rows, (None, "no id")]).withColumn(
        "serial", lit(None)
    )
    path = tmp_path / "token files"
    write_token_files(df, str(path), encoder, block_tokens=500)

    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = library_ids(text)
        expected.append((doc_id, start, len(ids), as_bytes(ids)))
        start += len(ids)
    assert collect_sorted(read_token_files(spark, str(path))) == expected
    filtered_df = read_token_files(
        spark, str(path), between=(expected[9][0], expected[19][0])
    )
    assert collect_sorted(filtered_df) == expected[9:20]
    ranks = collect_sorted(spark.read.parquet(str(path / "ranks")))
    assert ranks == sorted(ranks, key=lambda row: (-row[2], row[1]))

    # Flip one bit to simulate file corruption.
    file = min((path / "data").iterdir())
    content = bytearray(file.read_bytes())
    content[20] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(path)).collect()


def test_converts_uri_schemes_for_arrow():
    # The bucket and host names are placeholders.
    assert to_arrow_uri("s3a://bucket/s3a:/tokens") == "s3://bucket/s3a:/tokens"
    assert to_arrow_uri("hdfs://host:8020/tokens") == "hdfs://host:8020/tokens"


def test_sample_tokens_are_stored_in_doc_id_order(spark, sample_dir, sample_ids):
    expected, start = {}, 0
    for doc_id, ids in sorted(sample_ids.items()):
        expected[doc_id] = (start, len(ids), zlib.crc32(as_bytes(ids)))
        start += len(ids)
    stored_df = queries.stored_tokens(spark, sample_dir)
    assert collect_by_id(stored_df, "start", "n_tokens", "ids_crc32") == expected
