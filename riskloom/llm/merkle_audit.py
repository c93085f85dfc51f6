"""Verify a copy of a corpus against its stored Merkle manifest, trusting only the published root."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, forall, least, lit, when

from riskloom.llm.merkle import LEAF_FIELDS, compute_root_from_proof, leaf_digest
from riskloom.runtime import collect_small


def audit_copy(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = LEAF_FIELDS
) -> DataFrame:
    """Reconcile a copy with its manifest, returning a ``status`` and counts for each ``doc_id`` in either table.

    A manifest entry is valid only if its proof resolves to ``root``, and each valid entry verifies one row of the
    copy. ``n_verified`` counts rows with a valid entry, ``n_unlisted`` rows without one, ``n_missing`` valid entries
    without a row, and ``n_unproven`` invalid entries. The status is the first match among ``unproven``, ``altered``
    (both missing and unlisted), ``missing``, ``unlisted`` and ``verified``. Proofs only establish inclusion, so a
    document deleted from both tables is not detected here; use ``compute_proof_coverage`` for that.

    Counts are aggregated by id, with all null ids in one group. Each duplicate row needs its own entry, while
    duplicate entries count once. An entry with a null or malformed proof is unproven. Null, empty and very long texts
    are hashed without truncation, either table may be empty, and other columns are ignored regardless of name. Only
    digests are shuffled, and partial aggregation prevents skew from frequent ids.
    """
    entries = manifest.select(
        "doc_id", "leaf", "places", _proof_matches_root(root).alias("proven")
    ).distinct()
    expected = entries.selectExpr(
        "doc_id",
        "leaf",
        "int(proven) AS listed",
        "int(NOT proven) AS unproven",
        "0 AS found",
    )
    actual = docs.select("doc_id", leaf_digest(fields), lit(0), lit(0), lit(1))
    sum_exprs = (F.sum(name).alias(name) for name in ("listed", "unproven", "found"))
    matched_count = least("listed", "found")
    counts = (
        expected.union(actual)
        .groupBy("doc_id", "leaf")
        .agg(*sum_exprs)
        .groupBy("doc_id")
        .agg(
            F.sum(matched_count).alias("n_verified"),
            F.sum(col("found") - matched_count).alias("n_unlisted"),
            F.sum(col("listed") - matched_count).alias("n_missing"),
            F.sum("unproven").alias("n_unproven"),
        )
    )
    is_missing = col("n_missing") > 0
    is_unlisted = col("n_unlisted") > 0
    status = (
        when(col("n_unproven") > 0, "unproven")
        .when(is_missing & is_unlisted, "altered")
        .when(is_missing, "missing")
        .when(is_unlisted, "unlisted")
        .otherwise("verified")
    )
    return counts.select("doc_id", status.alias("status"), *counts.columns[1:])


def compute_proof_coverage(manifest: DataFrame, root: str) -> Fraction:
    """Return the fraction of the tree under ``root`` covered by valid proofs: exactly 1 only if no entry is omitted.

    Each node's weight is split equally among its children, and a proof gives the child count at every level.
    Duplicate entries count once, entries with null or invalid proofs are excluded, and an empty manifest returns 0.
    An internal node listed in place of its leaves covers their weight, but matches no document in ``audit_copy``.
    Only one count per combination of sibling group sizes is collected to the driver.
    """
    group_sizes = expr(
        "sort_array(transform(siblings, others -> length(others) div 64 + 1)) AS run_lengths"
    )
    entries = (
        manifest.filter(_proof_matches_root(root))
        .select("places", group_sizes)
        .distinct()
    )
    shape_counts = collect_small(
        entries.groupBy("run_lengths").count(), "the list of proof shapes"
    ).itertuples(index=False)
    return sum(
        (
            Fraction(int(count), math.prod(sizes.tolist()))
            for sizes, count in shape_counts
        ),
        Fraction(0),
    )


def _proof_matches_root(root: str) -> Column:
    # A position past the end of its sibling group hashes like the last position, so one proof could count as several.
    positions_in_bounds = expr(
        "zip_with(siblings, places, (others, place) -> place BETWEEN 0 AND length(others) div 64)"
    )
    is_well_formed = forall(positions_in_bounds, lambda in_bounds: in_bounds)
    return when(is_well_formed, compute_root_from_proof(col("leaf"))).eqNullSafe(root)
