from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from dealerlake.llm import queries
from dealerlake.llm.pieces import PieceModel, decode_pieces, encode_pieces
from dealerlake.llm.tokenizing import tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    read_sample_texts,
    sha256,
)

FRAGMENTS = [*"ae ▁\t\n\x00\x01 ̣́¨ｶﾞﬁ①漢🙂ﷺ각", "  ", "the", "<①>"]


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field. Appending it to a message merges it in."""
    length_bytes = [len(payload) >> shift & 0x7F | 0x80 for shift in (0, 7, 14)]
    return bytes([field_number << 3 | 2, *length_bytes, len(payload) >> 21]) + payload


def normalizer_variants() -> dict[str, bytes]:
    """Return protobuf overrides to append to the base model, which has no normalization rules."""
    rules = (
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        + b"\x28\x01"
    )
    user_defined_symbol = encode_protobuf_field(
        1, encode_protobuf_field(1, "<①>".encode()) + b"\x18\x04"
    )
    return {
        "as given": b"",
        "squeezed spaces": encode_protobuf_field(3, b"\x20\x01"),
        "rules": encode_protobuf_field(3, rules + b"\x18\x01\x20\x00"),
        "rules and squeezed spaces": encode_protobuf_field(
            3, rules + b"\x18\x01\x20\x01"
        ),
        "rules, own symbol, no prefix": encode_protobuf_field(
            3, rules + b"\x18\x00\x20\x01"
        )
        + user_defined_symbol,
        "unigram": encode_protobuf_field(2, b"\x18\x01"),
    }


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module", params=list(normalizer_variants()))
def both_encoders(request, model_file, tmp_path_factory):
    path = tmp_path_factory.mktemp("model") / "variant.model"
    path.write_bytes(
        Path(model_file).read_bytes() + normalizer_variants()[request.param]
    )
    return PieceModel(str(path)), SentencePieceProcessor(model_file=str(path))


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4
    )
)
def test_ids_and_spans_match_sentencepiece(both_encoders, texts):
    model, reference = both_encoders
    actual = pa.table(
        model.encode(pa.array(texts, pa.string()), add_end=False)
    ).to_pylist()
    for text, pieces in zip(texts, actual, strict=True):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert pieces["ids"] == expected["ids"]
        assert list(zip(pieces["begins"], pieces["ends"])) == expected["offsets"]


def test_round_trip_handles_edge_cases_and_spans_cover_text(spark, model_file):
    model = PieceModel(model_file)
    reference = SentencePieceProcessor(model_file=model_file)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(100_000, 0)]),
        (None, "no id"),
        (5, "one"),
    ]
    df = make_documents_df(spark, rows).withColumn("ids", lit("x"))
    encoded_df = encode_pieces(df, model).withColumn("decoded", lit(0))
    for (doc_id, text), row in zip(
        rows, decode_pieces(encoded_df, model).collect(), strict=True
    ):
        text_bytes = (text or "").encode()
        assert (row.doc_id, row.ids) == (
            doc_id,
            reference.encode(text or "", add_eos=True),
        )
        assert row.decoded == reference.decode(row.ids)
        assert (
            b"".join(text_bytes[begin:end] for begin, end in zip(row.begins, row.ends))
            == text_bytes
        )


def test_sample_round_trips_match_sentencepiece(spark, sample_dir, model_file):
    reference = SentencePieceProcessor(model_file=model_file)
    expected = {}
    for doc_id, text in read_sample_texts(sample_dir).items():
        ids = reference.encode(text, add_eos=True)
        expected[doc_id] = (
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids)),
        )
    result = queries.piece_round_trips(spark, sample_dir)
    assert collect_by_id(result, "n_tokens", "ids_sha256", "decoded_sha256") == expected
