"""Tests that sequence packing preserves every token, respects sequence capacity and needs little padding."""

from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm import tokenization
from riskloom.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_bins,
)
from riskloom.llm.queries import PACKING_TOKENIZER, packed_pieces, read_table
from riskloom.llm.tokenization import IdEncoder, get_tokenizer_path
from tests.helpers import get_physical_plan
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, documents, prose


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return IdEncoder(Path(path).read_text())


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


def get_sequence_loads(placements, capacity):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert max(loads.values(), default=0) <= capacity
    return list(loads.values())


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n\t'śΣİ")),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encoder.by_word and encoder.by_letter
    assert [unpack_token_ids(ids) for ids in encoder.encode(pa.array(texts))] == [
        encode(text) for text in texts
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.text(
        st.characters(max_codepoint=0x52F, categories=["L"])
        | st.sampled_from("  .,!?'sA"),
        max_size=200,
    )
)
def test_per_character_encoding_matches_full_text_encoding(encoder, encode, text):
    assert unpack_token_ids(encoder.encode(pa.array([text]))[0]) == encode(text)


def test_cache_eviction_does_not_change_token_ids(encoder, encode, monkeypatch):
    monkeypatch.setattr(tokenization, "MAX_CACHED_WORDS", 50)
    for text in [*(prose(n, 80) for n in range(5)), "a<|endoftext|>b " + "long" * 30]:
        assert unpack_token_ids(
            encoder.encode(pa.array(["skipped", text])[1:])[0]
        ) == encode(text)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "two  spaces\n\nand lines"
    ids = IdEncoder(Path(path).read_text()).encode(pa.array([text]))[0]
    assert (
        unpack_token_ids(ids)
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


def test_large_pieces_pair_with_longest_fit_and_small_pieces_use_best_fit():
    lengths = [60, 55, 45, 38, 34, 100, 33, 30, 2]
    assert assign_pieces_to_bins(lengths, 100) == (
        [1, 2, 2, 1, 3, 0, 3, 3, 1],
        [0, 0, 55, 60, 0, 0, 34, 67, 98],
    )


@settings(database=None, derandomize=True)
@given(st.lists(st.integers(1, 30)))
def test_no_two_bins_can_be_merged(lengths):
    loads = sorted(
        get_sequence_loads(zip(*assign_pieces_to_bins(lengths, 30), lengths), 30)
    )
    assert len(loads) < 2 or loads[0] + loads[1] > 30


def brute_force_min_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    choices = [
        (*loads[:i], load + lengths[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        brute_force_min_bins(lengths[1:], capacity, choice)
        for choice in choices
        if max(choice) <= capacity
    )


@given(st.lists(st.integers(1, 30), max_size=7))
def test_packing_is_optimal_for_large_pieces_and_within_one_bin_otherwise(lengths):
    large_lengths = [length for length in lengths if length > 10]
    assert len(
        set(assign_pieces_to_bins(large_lengths, 30)[0])
    ) == brute_force_min_bins(large_lengths, 30)
    assert (
        len(set(assign_pieces_to_bins(lengths, 30)[0]))
        <= brute_force_min_bins(lengths, 30) + 1
    )


def test_packing_round_trips_edge_case_rows(spark, path, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 20_000),
        *(prose(n, n % 45) for n in range(200)),
    ]
    rows = [*enumerate(texts), *[(3, "one")] * 150, (None, "no id")]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS ids", "2 AS shard", "3 AS salt"
    )
    packed_df = pack_documents(docs, path, 64, shard_bytes=30_000)
    pieces = packed_df.collect()

    expected = [(doc_id, encode(text) + [0]) for doc_id, text in rows]
    assert Counter(
        (row.doc_id, row.piece, row.start, *unpack_token_ids(row.ids)) for row in pieces
    ) == Counter(
        (doc_id, i // 64, i, *ids[i : i + 64])
        for doc_id, ids in expected
        for i in range(0, len(ids), 64)
    )
    loads = get_sequence_loads(
        [(row.sequence_id, row.offset, row.length) for row in pieces], 64
    )
    assert sum(loads) > 0.97 * 64 * len(loads)
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length]
        == unpack_token_ids(row.ids)
        for row in pieces
    )


def test_single_shuffle_produces_balanced_partitions(spark, path):
    docs = spark.range(12_000).selectExpr("id AS doc_id", "'' AS text")
    packed_df = pack_documents(docs, path, shard_bytes=32_000)
    assert get_physical_plan(packed_df).count("Exchange") == 1
    sizes = Counter(
        partition
        for (partition,) in packed_df.selectExpr("spark_partition_id()").collect()
    ).values()
    assert len(sizes) >= 24 and max(sizes) < 1.25 * 12_000 / 24


def test_payload_is_computed_before_shuffle_and_does_not_affect_placement(spark, path):
    docs = documents(spark, [*EDGE_CASE_TEXTS, *(prose(n, n) for n in range(60))])
    checksum = F.crc32("ids").alias("checksum")
    payload_df = pack_documents(docs, path, 64, payload=checksum, shard_bytes=5_000)
    after_shuffle, before_shuffle = get_physical_plan(payload_df).split("Exchange")
    assert "crc32" in before_shuffle and "ids#" not in after_shuffle
    expected_df = pack_documents(docs, path, 64, shard_bytes=5_000).withColumn(
        "ids", checksum
    )
    assert sorted(payload_df.collect()) == sorted(expected_df.collect())


def test_empty_table(spark, path):
    assert pack_documents(documents(spark, []), path).collect() == []


def test_query_returns_token_id_checksums(spark, tables, encode):
    ids = {
        row.doc_id: encode(row.text) + [0]
        for row in read_table(spark, tables, "documents").collect()
    }
    pieces = packed_pieces(spark, tables).collect()
    for row in pieces:
        assert row.ids_crc32 == crc32(
            np.array(ids[row.doc_id][row.start :][:2048], "<u4").tobytes()
        )
    loads = get_sequence_loads(
        [(row.sequence_id, row.offset, row.length) for row in pieces], 2048
    )
    assert sum(loads) == sum(map(len, ids.values())) > 0.97 * 2048 * len(loads)
