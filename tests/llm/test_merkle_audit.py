"""Test on synthetic rows that an audit reports every mismatch with the manifest and rejects forged entries."""

import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import asc_nulls_last, lit

from riskloom.llm.merkle import build_merkle_manifest
from riskloom.llm.merkle_audit import audit_copy, compute_proof_coverage
from riskloom.runtime import materialize
from tests.helpers import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.llm.test_merkle import CORPUS_SCHEMA, hash_leaf

TEXTS = [*EDGE_CASE_TEXTS, prose(0, 100_000), *(prose(seed, 5) for seed in range(20))]
UNIQUE_ROWS = [
    (doc_id, [None, "web", "books"][doc_id % 3], "en", 5, text)
    for doc_id, text in enumerate(TEXTS)
]
DUPLICATE_ROW = (100, "web", None, None, "twice")
ROWS = [*UNIQUE_ROWS, DUPLICATE_ROW, DUPLICATE_ROW, (None,) * 5]
EXPECTED_INTACT_AUDIT = {row[0]: ("verified", ROWS.count(row), 0, 0, 0) for row in ROWS}


@pytest.fixture(scope="module")
def manifest(spark):
    return materialize(
        build_merkle_manifest(spark.createDataFrame(ROWS, CORPUS_SCHEMA), fan_out=4)
    )


@pytest.fixture(scope="module")
def root(manifest):
    return manifest.first().root


def run_audit(rows, manifest, root):
    conflicting_columns = {
        name: lit("x")
        for name in ("leaf", "places", "proven", "found", "status", "root")
    }
    docs_df = manifest.sparkSession.createDataFrame(rows, CORPUS_SCHEMA).withColumns(
        conflicting_columns
    )
    return {
        row.doc_id: row[1:] for row in audit_copy(docs_df, manifest, root).collect()
    }


def test_intact_copy_is_verified_without_join(spark, manifest, root):
    assert run_audit(ROWS[::-1], manifest, root) == EXPECTED_INTACT_AUDIT
    assert "Join" not in get_physical_plan(
        audit_copy(spark.createDataFrame(ROWS, CORPUS_SCHEMA), manifest, root)
    )


def test_audit_distinguishes_altered_missing_and_unlisted_rows(manifest, root):
    empty_text_row = (*UNIQUE_ROWS[0][:4], "")
    changed_source_row = (1, "books", *UNIQUE_ROWS[1][2:])
    modified_rows = [
        empty_text_row,
        changed_source_row,
        *UNIQUE_ROWS[3:],
        UNIQUE_ROWS[3],
        DUPLICATE_ROW,
        (None,) * 5,
        (200, "web", "en", 3, "new"),
    ]
    assert run_audit(modified_rows, manifest, root) == EXPECTED_INTACT_AUDIT | {
        0: ("altered", 0, 1, 1, 0),
        1: ("altered", 0, 1, 1, 0),
        2: ("missing", 0, 0, 1, 0),
        3: ("unlisted", 1, 1, 0, 0),
        100: ("missing", 1, 0, 1, 0),
        200: ("unlisted", 0, 1, 0, 0),
    }


def test_audit_rejects_forged_manifest_entries(spark, manifest, root):
    entries = [
        row.asDict() for row in manifest.orderBy(asc_nulls_last("doc_id")).collect()
    ]
    tampered_row = (*UNIQUE_ROWS[0][:4], "rewritten")
    last_id = len(UNIQUE_ROWS) - 1
    entries[0]["leaf"], entries[1]["siblings"], entries[2]["places"][0] = (
        hash_leaf(tampered_row),
        None,
        2**31 - 1,
    )
    entries += [
        entries[3],
        entries[last_id] | {"places": [9, *entries[last_id]["places"][1:]]},
    ]
    forged_manifest = spark.createDataFrame(entries, manifest.schema)
    assert run_audit(
        [tampered_row, *ROWS[1:], UNIQUE_ROWS[3], UNIQUE_ROWS[last_id]],
        forged_manifest,
        root,
    ) == EXPECTED_INTACT_AUDIT | {
        **dict.fromkeys((0, 1, 2), ("unproven", 0, 1, 0, 1)),
        3: ("unlisted", 1, 1, 0, 0),
        last_id: ("unproven", 1, 1, 0, 1),
    }


def test_audit_handles_wrong_root_and_empty_tables(manifest, root):
    def get_statuses(*args):
        return {status for status, *_ in run_audit(*args).values()}

    assert get_statuses(ROWS, manifest, "0" * 64) == {"unproven"}
    assert get_statuses([], manifest, root) == {"missing"}
    assert get_statuses(ROWS, manifest.limit(0), root) == {"unlisted"}
    assert get_statuses([], manifest.limit(0), root) == set()


def test_proof_coverage_detects_omitted_document(manifest, root):
    assert compute_proof_coverage(manifest.union(manifest), root) == 1
    # Document 1 is in a full group of 4 sibling leaves, in one of the 3 sources.
    n_groups = math.ceil(sum(row[1] == "web" for row in ROWS) / 4)
    assert compute_proof_coverage(
        manifest.filter("NOT doc_id <=> 1"), root
    ) == 1 - Fraction(1, 4 * n_groups * 3)
    assert (
        compute_proof_coverage(manifest, "0" * 64)
        == compute_proof_coverage(manifest.limit(0), root)
        == 0
    )


def test_single_document_manifest_has_full_proof_coverage(spark):
    single_doc_manifest = materialize(
        build_merkle_manifest(spark.createDataFrame([DUPLICATE_ROW], CORPUS_SCHEMA))
    )
    assert compute_proof_coverage(single_doc_manifest, hash_leaf(DUPLICATE_ROW)) == 1
