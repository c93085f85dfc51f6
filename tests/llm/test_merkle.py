"""Test on synthetic rows that the distributed manifest matches a local Merkle tree and its proofs detect tampering."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_join, col, expr, lit, sha2

from riskloom.llm import merkle, queries
from riskloom.llm.merkle import (
    LEAF_FIELDS,
    compute_root_from_proof,
    leaf_digest,
    build_merkle_manifest,
)
from tests.helpers import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

CORPUS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in row
        )
    )


def build_reference_tree(nodes, fan_out):
    """Return the root hash and each input node's proof: its left and right siblings at every level."""
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, (group_index, offset) in zip(
            proofs, (divmod(position, fan_out) for position in positions)
        ):
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, positions = [digest(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def compute_expected_proofs(rows, fan_out, tamper=lambda row: row):
    sorted_rows = sorted(
        rows,
        key=lambda r: (
            r[1] is not None,
            (r[1] or "").encode(),
            r[0] is not None,
            r[0],
            hash_leaf(r),
        ),
    )
    source_groups = [
        list(source_rows)
        for _, source_rows in groupby(sorted_rows, key=lambda row: row[1])
    ]
    trees = [
        build_reference_tree([hash_leaf(row) for row in source_rows], fan_out)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    expected = Counter()
    for source_rows, (subroot, proofs), subroot_proof in zip(
        source_groups, trees, subroot_proofs
    ):
        for row, proof in zip(source_rows, proofs):
            computed_hash = hash_leaf(tamper(row))
            for left, right in proof + subroot_proof:
                computed_hash = digest(left, computed_hash, right)
            siblings_hash = digest(
                *(left + right for left, right in proof + subroot_proof)
            )
            expected[
                row[0],
                hash_leaf(row),
                subroot,
                root,
                siblings_hash,
                computed_hash,
                computed_hash == root,
            ] += 1
    return expected


def count_digests(manifest):
    siblings_hash = sha2(array_join("siblings", ""), 256)
    rows = manifest.select(
        "doc_id", "leaf", "subroot", "root", siblings_hash, "folded_root", "verified"
    ).collect()
    return Counter(map(tuple, rows))


@pytest.fixture(scope="module")
def rows():
    sizes = {"hot": 82, None: 9, "": 1, "a": 3, "Z": 4, "\uffff": 10, "😀": 27, "+": 2}
    rows = [
        (n * 7 % 83 - 5, source, "en", 3, prose(n, 3))
        for source, size in sizes.items()
        for n in range(size)
    ]
    edge_cases = [
        (2**62 + 1 + i, "odd", None, None, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 200_000)])
    ]
    return [
        *rows,
        *edge_cases,
        edge_cases[0],
        edge_cases[0],
        (None, "odd", "-", 0, "no id"),
        (None,) * 5,
        (edge_cases[1][0], "odd", "", 1, "twin"),
    ]


@pytest.mark.parametrize("fan_out, local_levels", [(3, 2), (16, 1)])
def test_edge_case_rows_in_small_superblocks_match_reference_tree(
    spark, rows, fan_out, local_levels, monkeypatch
):
    monkeypatch.setattr(merkle, "_PROOFS_PER_TASK", 8)
    conflicting_columns = {
        name: lit("x")
        for name in (
            "tree",
            "digest",
            "leaf",
            "number",
            "size",
            "block",
            "root",
            "arrival",
        )
    }
    docs_df = spark.createDataFrame(rows, CORPUS_SCHEMA).withColumns(
        conflicting_columns
    )
    assert count_digests(
        build_merkle_manifest(docs_df, fan_out=fan_out, local_levels=local_levels)
    ) == compute_expected_proofs(rows, fan_out)


@pytest.mark.parametrize("size", [0, 1])
def test_manifest_handles_empty_and_single_row_input(spark, rows, size):
    manifest = build_merkle_manifest(
        spark.createDataFrame(rows[:size], CORPUS_SCHEMA)
    ).collect()
    assert [(row.root, row.siblings, row.verified) for row in manifest] == [
        (hash_leaf(rows[0]), [], True)
    ][:size]


def test_stored_proof_verifies_document_independently(spark, rows):
    docs_df = spark.createDataFrame(rows[:110], CORPUS_SCHEMA)
    manifest = build_merkle_manifest(docs_df, fan_out=5)
    assert "FlatMapCoGroupsInPandas" in get_physical_plan(manifest)
    proofs_df = manifest.withColumnRenamed("source", "listed")
    joined_df = docs_df.join(proofs_df, "doc_id").where("source <=> listed")
    joined_df = joined_df.withColumn("lang", expr("if(doc_id = 2, 'de', lang)"))
    results = joined_df.select(
        "doc_id", compute_root_from_proof(leaf_digest()) == col("root")
    ).collect()
    assert len(results) == 110 and all(
        is_verified == (doc_id != 2) for doc_id, is_verified in results
    )


def test_query_flags_exactly_the_tampered_documents(spark, tables):
    def tamper(row):
        should_tamper = crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
        return (*row[:4], row[4].encode().lower().decode()) if should_tamper else row

    stored_rows = pq.read_table(
        f"{tables}/documents.parquet", columns=list(LEAF_FIELDS)
    ).to_pylist()
    expected = compute_expected_proofs(
        [tuple(row.values()) for row in stored_rows], 16, tamper
    )
    assert (
        Counter(map(tuple, queries.manifest_audit(spark, tables).collect())) == expected
    )
    assert {row[-1] for row in expected} == {True, False}
