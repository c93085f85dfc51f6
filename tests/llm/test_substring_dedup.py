"""Tests that substring deduplication matches a brute-force reference that tracks every word n-gram."""

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from riskloom.llm import parcels
from riskloom.llm.queries import read_table, substring_dedup
from riskloom.llm.substring_dedup import (
    CountMinConfig,
    _assign_blocks,
    remove_repeated_passages,
)
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    words_of,
)


def reference_substring_dedup(texts, window_size):
    seen, result = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        result.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return result


def make_duplicate_heavy_corpus():
    passage = prose("passage", 12)
    texts = [
        f"{prose(n, n % 17)}\n{passage}  {prose(-n, 9)}" if n % 3 else prose(n % 40, 30)
        for n in range(120)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        "la " * 50,
        prose("long", 30_000) + " " + prose("long", 400),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    "sketch", [CountMinConfig(), CountMinConfig(depth=1, counters_per_entry=0.05)]
)
def test_multi_block_dedup_matches_brute_force_even_with_saturated_sketch(
    spark, sketch
):
    texts = make_duplicate_heavy_corpus()
    rows = sorted(
        remove_repeated_passages(
            documents(spark, texts), 5, block_bytes=9000, sketch=sketch
        ).collect()
    )
    assert [words_of(row.text) for row in rows] == reference_substring_dedup(texts, 5)
    for row, text in zip(rows, texts):
        assert (
            row.n_words
            == len(words_of(text))
            == row.n_removed + len(words_of(row.text))
        )
        assert row.n_removed == sum(span.end - span.start for span in row.removed)
        assert row.n_removed or row.text == text


def test_multi_stage_shuffle_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(parcels, "FAN_OUT", 3)
    texts = make_duplicate_heavy_corpus()
    rows = sorted(
        remove_repeated_passages(documents(spark, texts), 5, block_bytes=9000).collect()
    )
    assert [words_of(row.text) for row in rows] == reference_substring_dedup(texts, 5)


@pytest.mark.parametrize("n_groups", [16, 50, 64])
def test_shuffle_row_count_scales_linearly_with_group_count(
    spark, n_groups, monkeypatch
):
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    codec = parcels.ShuffleCodec({"pair": "u4"}, n_groups)
    group_ids = np.arange(n_groups, dtype=np.uint32)
    sent = pa.concat_tables(
        codec.send(sender, group_ids, pair=100 * sender + group_ids)
        for sender in range(n_groups)
    )

    def check_group(received):
        senders, pairs = codec.open(received)
        is_complete = (
            sorted(senders) == list(group_ids)
            and (pairs == 100 * senders + received["to"][0].as_py()).all()
        )
        return pa.table(
            {"parcels": [received.num_rows], "is_whole": [bool(is_complete)]}
        )

    result = codec.deliver(spark.createDataFrame(sent), 4).applyInArrow(
        check_group, "parcels long, is_whole boolean"
    )
    row_counts, complete_flags = zip(*result.collect())
    assert (
        complete_flags == (True,) * n_groups
        and max(sent.num_rows, sum(row_counts)) <= 4 * n_groups
    )


def test_sketch_never_underestimates_and_rarely_overestimates_singletons():
    keys = (
        np.random.default_rng(1).integers(0, 300_000, 50_000).astype(np.uint32) * 14_009
    )
    true_counts = Counter(keys.tolist())
    true_counts = np.array([true_counts[key] for key in keys.tolist()])
    estimates = CountMinConfig().estimates(keys, np.ones(len(keys), np.uint8))
    assert (estimates >= true_counts).all()
    assert (estimates[true_counts == 1] > 1).mean() < 0.01


def test_preserves_whitespace_and_extra_columns_with_special_names(spark):
    rows = [
        (1, "a b c", "x", 1, [1], 9),
        (2, "Top\n\nrest  a b c end\t", None, 2, None, 9),
    ]
    docs = spark.createDataFrame(
        rows,
        "doc_id long, text string, block string, `a.b` int, _2 array<int>, n_words int",
    )
    result = remove_repeated_passages(docs, 3)
    assert result.columns == [
        "doc_id",
        "text",
        "block",
        "a.b",
        "_2",
        "n_words",
        "n_removed",
        "removed",
    ]
    assert sorted(result.collect()) == [
        (1, "a b c", "x", 1, [1], 3, 0, []),
        (2, "Top\n\nrest  end\t", None, 2, None, 6, 3, [(2, 5)]),
    ]


def test_repeated_row_counts_as_duplicate_and_null_ids_sort_first(spark):
    docs = spark.createDataFrame(
        [(7, "a b c"), (7, "a b c"), (-3, "x y z"), (None, "x y z")], DOCUMENT_SCHEMA
    )
    result = remove_repeated_passages(docs, 2).select("doc_id", "text").collect()
    assert Counter(result) == Counter(
        [(7, "a b c"), (7, ""), (-3, ""), (None, "x y z")]
    )


def test_skewed_ids_are_split_across_blocks_without_changing_result(spark):
    passage = prose("passage", 12)
    rows = [
        ([None, 40, n][n % 3], f"{prose(n, 8)} {passage} {prose(n // 6, 7)}")
        for n in range(150)
    ]
    rows += [(60, prose("repeated", 20))] * 100
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    assigned_df, _ = _assign_blocks(docs, 3000)
    assert max(Counter(row.block for row in assigned_df.collect()).values()) <= 25

    def corpus_sort_key(row):
        return -1 if row[0] is None else row[0], xxh64_intdigest(
            row[1].encode(), 42
        ) ^ 1 << 63

    ids, texts = zip(*sorted(rows, key=corpus_sort_key))
    expected = Counter(zip(ids, map(tuple, reference_substring_dedup(texts, 5))))
    for block_bytes in (3000, 1 << 20):
        result = remove_repeated_passages(docs, 5, block_bytes=block_bytes).collect()
        assert (
            Counter((row.doc_id, tuple(words_of(row.text))) for row in result)
            == expected
        )


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_table_and_null_text(spark, texts):
    assert [
        row.text for row in remove_repeated_passages(documents(spark, texts)).collect()
    ] == texts


def test_query_hashes_retained_words_and_shuffles_texts_once(spark, tables):
    texts = [
        row.text
        for row in read_table(spark, tables, "documents").orderBy("doc_id").collect()
    ]
    result = substring_dedup(spark, tables)
    expected = [
        sha256(" ".join(words).encode()).hexdigest()
        for words in reference_substring_dedup(texts, 20)
    ]
    assert [row.kept_sha256 for row in sorted(result.collect())] == expected
    assert get_physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1
