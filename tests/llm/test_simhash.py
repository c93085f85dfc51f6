"""Tests that SimHash fingerprints, edges and connected components match a brute-force all-pairs reference."""

import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from riskloom.llm.components import connected_components
from riskloom.llm.queries import read_table, simhash_groups
from riskloom.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
    group_near_duplicates,
)
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    words_of,
)


def fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    labels = [None] * len(fingerprints)
    for root in range(len(fingerprints)):
        stack = [root] if labels[root] is None else []
        while stack:
            current = fingerprints[stack.pop()]
            for node, candidate in enumerate(fingerprints):
                if (
                    labels[node] is None
                    and (current ^ candidate).bit_count() <= max_distance
                ):
                    labels[node] = root
                    stack.append(node)
    return labels


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a B c d",
        "a b c d e",
        "x " * 9,
        prose(1, 20_000),
    ]
    rows = sorted(compute_fingerprints(documents(spark, texts)).collect())
    assert [row.fingerprint % 2**64 for row in rows] == [
        fingerprint(text) for text in texts
    ]


@pytest.mark.parametrize("distance", [1, 4])
def test_grouping_matches_brute_force_on_dense_tiles(spark, distance):
    rng = random.Random(distance)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    fingerprints = centres + [
        flip_bits(centre, distance + n % 2) for n, centre in enumerate(centres)
    ]
    fingerprints += [
        flip_bits(centres[2], rng.randrange(9), range(40)) for _ in range(300)
    ] + [centres[3]] * 300
    rng.shuffle(fingerprints)
    rows = [(n, value - (value >> 63 << 64)) for n, value in enumerate(fingerprints)]
    groups = group_fingerprints(
        spark.createDataFrame(rows, "doc_id long, fingerprint long"),
        distance,
        tile_size=7,
    )
    assert [
        row.component_id for row in sorted(groups.collect())
    ] == reference_connected_components(fingerprints, distance)


def test_chain_and_star_graphs_contract_over_multiple_iterations(spark):
    edges = [(n, n + 1) for n in range(60)] + [(1000, n) for n in range(1001, 1200)]
    edges += [(-5, -6), (-5, -6), (7000, 7000)]
    labels = connected_components(
        spark.createDataFrame(edges, "left long, right long"), task_links=8
    ).collect()
    members = {
        label: {row.node for row in labels if row.component == label}
        for _, label in labels
    }
    assert sorted(members.values(), key=min) == [
        {-6, -5},
        set(range(61)),
        set(range(1000, 1200)),
        {7000},
    ]
    assert len(labels) == 264


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    text = prose(5, 3000)
    rows = [
        (4, text),
        (2, text.upper().replace("Ö", "ö") + " more"),
        (9, "alone"),
        (9, "alone"),
        (6, None),
        (5, " "),
    ]
    rows = [(*row, "kept", 1, 2) for row in [*rows, (None, "nameless")]]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, fingerprint string, row int, place int"
    )
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(
        [rows[1], rows[2], rows[5], rows[6]]
    )


def test_rows_with_duplicate_or_null_ids_are_deduplicated_by_text(spark):
    duplicate_text, unique_text_a, unique_text_b, null_id_text = sorted(
        prose(n, 50) for n in range(4)
    )
    expected = [
        (1, duplicate_text),
        (5, unique_text_a),
        (5, unique_text_b),
        (None, null_id_text),
    ]
    docs = spark.createDataFrame(
        [
            *expected,
            (5, duplicate_text),
            (None, duplicate_text),
            *[(None, null_id_text)] * 200,
        ],
        DOCUMENT_SCHEMA,
    )
    result = drop_near_duplicates(
        docs.selectExpr("*", "map(1, 2) AS identity", "3 AS others")
    )
    assert Counter(result.select("doc_id", "text").collect()) == Counter(expected)


def test_texts_are_deduplicated_map_side_and_shuffled_once(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(drop_near_duplicates(documents(spark, EDGE_CASE_TEXTS)))
    downstream_plan, partial_limit, _ = plan.partition("row_number(), 1, Partial")
    assert partial_limit and downstream_plan.count("Exchange") == 1


def test_empty_table(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tables):
    docs = read_table(spark, tables, "documents").orderBy("doc_id").collect()
    fingerprints = [fingerprint(row.text) for row in docs]
    labels = reference_connected_components(fingerprints, 4)
    expected = [
        (row.doc_id, f"{value:016x}", docs[label].doc_id)
        for row, value, label in zip(docs, fingerprints, labels)
    ]
    assert sorted(simhash_groups(spark, tables).collect()) == expected
