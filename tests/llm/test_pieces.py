"""Tests that token IDs, spans and decoded text match the sentencepiece library across normaliser settings."""

from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from riskloom.llm import queries
from riskloom.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from riskloom.llm.tokenization import get_tokenizer_path
from tests.helpers import get_physical_plan
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, prose

# Synthetic normalisation rules covering overlapping matches, deletions and replacements that contain spaces.
CUSTOM_RULES = [
    ("a", "b"),
    ("ab", "X"),
    ("abc", " y  z "),
    ("bca", ""),
    ("c", " "),
    ("é", "e▁"),
]

VARIANTS = {
    "as_shipped": {},
    "compatibility": {"rules": {"rule_name": "nmt_nfkc_cf"}, "squeeze": True},
    "own_rules": {"rules": {"norm_map": CUSTOM_RULES}},
    "own_rules_squeezed": {
        "rules": {"norm_map": CUSTOM_RULES},
        "squeeze": True,
        "verbatim": "cab",
    },
    "no_prefix_or_fallback": {"prefix": False, "fallback": False, "squeeze": True},
    "space_last": {"space_last": True},
    "space_last_squeezed": {
        "space_last": True,
        "rules": {"norm_map": CUSTOM_RULES},
        "squeeze": True,
    },
    "plain_spaces": {
        "marks": False,
        "rules": {"norm_map": CUSTOM_RULES},
        "squeeze": True,
    },
    "unigram": {"unigram": True, "rules": {"rule_name": "nmt_nfkc"}, "squeeze": True},
}

FRAGMENTS = [
    *(
        "a",
        "b",
        "c",
        "abc",
        "the",
        "Tion",
        "<s>",
        "<0x41>",
        "12",
        ".",
        "...",
        "é",
        "e\u0301",
        "\u0323",
        "ß",
    ),
    *(
        " ",
        "  ",
        " " * 17,
        "\n",
        "\t",
        "\x00",
        "\x01",
        "\xa0",
        "\u3000",
        "\u200b",
        "▁",
        "\ufffd",
    ),
    *("ﬁ", "㍿", "ｶﾞ", "각", "¨", "日本", "🙂", "\U000e0100", "\U00010348"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text()


@cache
def variant(name):
    """Return our codec and the reference processor for the bundled model with the named variant's settings."""
    model = ModelProto.FromString(
        Path(get_tokenizer_path(queries.PIECE_MODEL)).read_bytes()
    )
    spec = model.normalizer_spec
    options = VARIANTS[name]
    spec.remove_extra_whitespaces, spec.add_dummy_prefix = options.get(
        "squeeze", False
    ), options.get("prefix", True)
    spec.escape_whitespaces = options.get("marks", True)
    model.trainer_spec.treat_whitespace_as_suffix = options.get("space_last", False)
    if options.get("unigram"):
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in (piece for piece in model.pieces if piece.type == piece.NORMAL):
        # Reversing each piece turns its whitespace prefix into a suffix.
        piece_text = piece.piece[::-1] if options.get("space_last") else piece.piece
        piece.piece = (
            piece_text if spec.escape_whitespaces else piece_text.replace("▁", " ")
        )
    if "rules" in options:
        serialized_spec = SentencePieceNormalizer(
            **options["rules"]
        ).serialized_normalizer_spec()
        spec.precompiled_charsmap = NormalizerSpec.FromString(
            serialized_spec
        ).precompiled_charsmap
    if "verbatim" in options:
        model.pieces.add(
            piece=options["verbatim"], type=ModelProto.SentencePiece.USER_DEFINED
        )
    if not options.get("fallback", True):
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return PieceCodec(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


def encode_with_reference_library(processor, text):
    pieces = processor.encode_as_proto(text or "").pieces
    return [
        [getattr(piece, field) for piece in pieces] for field in ("id", "begin", "end")
    ]


@pytest.mark.parametrize("name", VARIANTS)
@settings(max_examples=250, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_ids_and_spans_match_sentencepiece(name, texts):
    codec, processor = variant(name)
    columns = [
        column.to_pylist() for column in codec.encode([text.encode() for text in texts])
    ]
    assert [list(row) for row in zip(*columns)] == [
        encode_with_reference_library(processor, text) for text in texts
    ]


def test_spans_are_offsets_into_unnormalised_text():
    (codec, processor), text = (
        variant("compatibility"),
        "  ＴＨＥ \u3000 ﬁrst ".encode(),
    )
    (ids,), (begins,), (ends,) = (column.to_pylist() for column in codec.encode([text]))
    assert processor.id_to_piece(ids) == ["▁the", "▁first"]
    assert [text[begin:end].decode() for begin, end in zip(begins, ends)] == [
        "ＴＨＥ",
        " \u3000 ﬁrst",
    ]


def test_edge_case_rows_round_trip_without_shuffle(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 150_000), "x" * 20_000, " " * 5_000]),
        (None, "no id"),
        (3, "one"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        {"ids": lit("x"), "decoded": lit(1)}
    )
    model = get_tokenizer_path(queries.PIECE_MODEL)
    processor = variant("as_shipped")[1]
    encoded = encode_pieces(docs, model, decode=True)
    expected = [
        (doc_id, *encode_with_reference_library(processor, text), text or "")
        for doc_id, text in rows
    ]
    assert list(map(tuple, encoded.collect())) == expected
    assert list(map(tuple, decode_pieces(encoded, model).collect())) == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert "Exchange" not in get_physical_plan(encoded)
    assert decode_pieces(encode_pieces(documents(spark, []), model), model).count() == 0


def test_invalid_utf8_is_replaced_and_invalid_ids_decode_to_null(spark):
    model = get_tokenizer_path(queries.PIECE_MODEL)
    # The text is deliberately invalid UTF-8.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert encode_pieces(malformed_df, model, decode=True).first().decoded == "a\ufffdb"
    id_lists = [None, [264, None], [32_000], [-1], [2**40], [], [264]]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<long>"
    )
    assert [row.text for row in decode_pieces(ids_df, model).collect()] == [
        None
    ] * 5 + ["", "a"]


def test_query_matches_sentencepiece(spark, larger_tables):
    processor, expected = variant("as_shipped")[1], []
    for row in pq.read_table(f"{larger_tables}/documents.parquet").to_pylist():
        ids = processor.encode(row["text"] or "")
        texts = ",".join(map(str, ids)), processor.decode(ids)
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert sorted(
        map(tuple, queries.piece_round_trip(spark, larger_tables).collect())
    ) == sorted(expected)
