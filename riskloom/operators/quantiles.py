"""Equal-frequency cut points and per-bin class counts for thousands of features, without a global sort.

Given a feature's m finite values in ascending order, cut k of n is the value at zero-based rank ``k * m div n``.
Cuts are an array indexed by fit, feature and k - 1, with NaN for a feature that has no finite value. A *fit* is a
training set that holds out one fold, or none. Infinities are treated as ``infinity_as`` if that is a finite number.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftrightunsigned, xxhash64

from riskloom.functions.vectorized import (
    PACKED_RECORDS_SCHEMA,
    to_list_array,
    to_numpy_matrix,
    pack_records,
    unpack_records,
    to_numpy_vector,
    rows_per_slice,
    slice_batches,
)
from riskloom.operators.feature_table import FeatureTable
from riskloom.runtime import collect_small

ALL_CUSTOMERS = -1

# Bin index for missing values. Any other value's bin index is the number of cuts less than or equal to it.
MISSING_BIN = -1

# Approximate number of customers sampled for the sketch. Keeps a cut's rank error within 1% with 99% confidence.
SKETCH_ROWS = 20_000

# Number of coarse value ranges (brackets) used to narrow the search for exact cuts.
BRACKETS = 256

_SKETCH_COLUMNS = 128

# A feature's brackets are ranked in pages spanning about this many customers, most of which are only counted.
PAGE_ROWS = 4_000_000

_CANDIDATE_DTYPE = np.dtype([("value", "f8"), ("fold", "i4")])


def sample_customers(table: FeatureTable, n_customers: int) -> FeatureTable:
    """Sample about ``n_customers`` customers by smallest id hash, or keep all if the table is no larger than that."""
    fraction = n_customers / max(table.rows.count(), 1)
    return table.with_rows(
        table.rows.where(
            shiftrightunsigned(xxhash64("customer_id"), 11) < fraction * 2.0**53
        )
    )


def select_training_rows(table: FeatureTable, fold: int) -> FeatureTable:
    """Return the customers outside the held-out ``fold``, or all of them for ``ALL_CUSTOMERS``."""
    return (
        table
        if fold == ALL_CUSTOMERS
        else table.with_rows(table.rows.where(col("fold") != fold))
    )


def compute_approximate_cuts(
    table: FeatureTable,
    n_bins: int,
    folds: Sequence[int] = (ALL_CUSTOMERS,),
    sample_rows: int | None = None,
    infinity_as: float | None = None,
) -> np.ndarray:
    """Compute cuts on a hash-based sample of up to about ``sample_rows`` customers (default ``SKETCH_ROWS``).

    Unlike a streaming sketch that compacts values as they arrive, this is independent of row order and partitioning.
    """

    def compute_column_cuts(sample):
        values, row_folds = (
            to_numpy_matrix(sample["values"].combine_chunks()),
            sample["fold"].to_numpy(),
        )
        values = _replace_infinity(values, infinity_as)
        cuts = [
            _cuts(values[_training_mask(row_folds, fold)], n_bins) for fold in folds
        ]
        slots = sample["first"][0].as_py() + np.arange(values.shape[1])
        return pa.table({"slot": slots, "cuts": to_list_array(np.hstack(cuts))})

    cuts = np.full((len(table.types), len(folds), n_bins - 1), np.nan)
    if table.types:
        sample_df = _ensure_fold_column(
            sample_customers(table, sample_rows or SKETCH_ROWS).rows
        )
        slices_df = sample_df.withColumn(
            "first",
            expr(f"explode(sequence(0, {len(table.types) - 1}, {_SKETCH_COLUMNS}))"),
        )
        slices_df = slices_df.selectExpr(
            "fold", "first", f"slice(values, first + 1, {_SKETCH_COLUMNS}) AS values"
        )
        cuts_df = slices_df.groupBy("first").applyInArrow(
            compute_column_cuts, "slot bigint, cuts array<double>"
        )
        for slot, values in collect_small(cuts_df, "the list of features").itertuples(
            index=False
        ):
            cuts[slot] = values.reshape(cuts.shape[1:])
    return cuts.transpose(1, 0, 2)


def compute_exact_cuts(
    table: FeatureTable,
    n_bins: int,
    folds: Sequence[int] = (ALL_CUSTOMERS,),
    infinity_as: float | None = None,
) -> np.ndarray:
    """Compute exact cuts over all training customers of each fit.

    Approximate cuts divide each feature into brackets, and a counting pass finds the brackets that contain a cut.
    Only the values in those brackets are shuffled and ranked. Both passes are shared by all fits.
    """
    if not table.types or (n_customers := table.rows.count()) <= SKETCH_ROWS:
        return compute_approximate_cuts(table, n_bins, folds, infinity_as=infinity_as)
    rows = _ensure_fold_column(table.rows).select("fold", "values")
    starts = _compute_bracket_starts(table, infinity_as)
    inf_fill = (
        infinity_as
        if infinity_as is not None and math.isfinite(infinity_as)
        else math.nan
    )
    brackets, offsets = _locate_cuts(rows, starts, n_bins, folds, inf_fill)
    cuts = np.where(
        brackets == MISSING_BIN,
        np.nan,
        starts[np.arange(len(starts))[:, None], brackets],
    )
    n_pages = min(math.ceil(n_customers / PAGE_ROWS), BRACKETS)
    resolved_cuts = _rank_within_brackets(
        rows, starts, brackets, offsets, folds, n_pages, inf_fill
    )
    cuts[resolved_cuts["fit"], resolved_cuts["slot"], resolved_cuts["cut"]] = (
        resolved_cuts["x"]
    )
    return cuts


def _compute_bracket_starts(
    table: FeatureTable, infinity_as: float | None
) -> np.ndarray:
    """Compute the lower bound of each bracket, per feature.

    Each approximate cut gets its own odd-numbered, single-value bracket, so frequent values are counted, not shuffled.
    """
    edges = compute_approximate_cuts(
        table, BRACKETS, (ALL_CUSTOMERS,), SKETCH_ROWS, infinity_as
    )[0]
    edges[:, 1:][edges[:, 1:] == edges[:, :-1]] = np.nan
    edges = np.sort(edges)
    starts = np.dstack([edges, np.nextafter(edges, np.inf)]).reshape(len(edges), -1)
    return np.pad(starts, ((0, 0), (1, 0)), constant_values=-math.inf)


def _locate_cuts(
    rows: DataFrame,
    starts: np.ndarray,
    n_bins: int,
    folds: Sequence[int],
    inf_fill: float,
) -> np.ndarray:
    """Return each cut's bracket (``MISSING_BIN`` if no values) and offset in it, indexed by fit, feature and cut."""
    (n_features, n_brackets), n_fits = starts.shape, len(folds)

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per feature, one histogram per held-out fold, then one for all customers. Index 0 counts missing values.
        counts = np.zeros((n_features, n_fits + 1, n_brackets + 1), np.uint32)
        for batch in slice_batches(batches, rows_per_slice(n_features)):
            flat_idx = _bucketize(_columns(batch, inf_fill), starts[:, 1:])
            flat_idx += np.arange(n_features)[:, None] * counts[0].size - MISSING_BIN
            holdout_masks = (
                ~_training_mask(to_numpy_vector(batch["fold"]), fold) for fold in folds
            )
            for mask_idx, mask in enumerate([*holdout_masks, slice(None)]):
                np.add.at(
                    counts.reshape(-1)[mask_idx * (n_brackets + 1) :],
                    flat_idx[:, mask].ravel(),
                    np.uint32(1),
                )
        for first_slot in range(0, n_features, _SKETCH_COLUMNS):
            slots = first_slot + np.flatnonzero(
                counts[first_slot : first_slot + _SKETCH_COLUMNS].any(axis=(1, 2))
            )
            yield pack_records(slots.repeat(counts[0].size), counts[slots].ravel())

    def locate_feature_cuts(packed):
        histograms = (
            unpack_records(packed, np.uint32)
            .reshape(-1, n_fits + 1, n_brackets + 1)
            .sum(axis=0, dtype=np.int64)
        )
        brackets, offsets = [], []
        for counts in histograms[-1, 1:] - histograms[:-1, 1:]:
            cum_counts = counts.cumsum()
            ranks = np.arange(1, n_bins) * cum_counts[-1] // n_bins
            brackets.append(
                cum_counts.searchsorted(ranks, side="right")
                if cum_counts[-1]
                else np.full(n_bins - 1, MISSING_BIN)
            )
            offsets.append(ranks - (cum_counts - counts)[brackets[-1]])
        return pa.table(
            {
                "slot": packed["page"][:1],
                "found": to_list_array(np.hstack(brackets + offsets)[None]),
            }
        )

    locations_df = (
        rows.mapInArrow(build_histograms, PACKED_RECORDS_SCHEMA)
        .groupBy("page")
        .applyInArrow(locate_feature_cuts, "slot bigint, found array<bigint>")
    )
    locations = np.full((2, n_fits, n_features, n_bins - 1), MISSING_BIN)
    for slot, flat_locations in collect_small(
        locations_df, "the list of features"
    ).itertuples(index=False):
        locations[:, :, slot] = flat_locations.reshape(2, n_fits, n_bins - 1)
    return locations


def _rank_within_brackets(
    rows: DataFrame,
    starts: np.ndarray,
    brackets: np.ndarray,
    places: np.ndarray,
    folds: Sequence[int],
    n_pages: int,
    inf_fill: float,
) -> pd.DataFrame:
    """Find the value ``x`` of each ``fit``, ``slot`` and ``cut`` whose bracket spans more than one value."""
    (n_features, n_brackets), is_unresolved = starts.shape, brackets % 2 == 0
    needs_ranking = np.zeros((n_features, n_brackets + 1), bool)
    needs_ranking[np.nonzero(is_unresolved)[1], brackets[is_unresolved]] = True

    def select_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, rows_per_slice(n_features)):
            columns = _columns(batch, inf_fill)
            bracket_idx = _bucketize(columns, starts[:, 1:])
            slots, row_idx = np.nonzero(
                np.take_along_axis(needs_ranking, bracket_idx, axis=1)
            )
            records = np.empty(len(slots), _CANDIDATE_DTYPE)
            records["value"], records["fold"] = (
                columns[slots, row_idx] + 0.0,
                to_numpy_vector(batch["fold"])[row_idx],
            )
            pages = (
                slots * n_pages + bracket_idx[slots, row_idx] * n_pages // n_brackets
            )
            order = pages.argsort(kind="stable")
            yield pack_records(pages[order], records[order])

    def rank_candidates(packed):
        (slot, page_idx), records = divmod(
            packed["page"][0].as_py(), n_pages
        ), unpack_records(packed, _CANDIDATE_DTYPE)
        fits, cuts = np.nonzero(
            is_unresolved[:, slot]
            & (brackets[:, slot] * n_pages // n_brackets == page_idx)
        )
        values = np.empty(len(fits))
        for fit in np.unique(fits):
            sorted_values = np.sort(
                records["value"][_training_mask(records["fold"], folds[fit])]
            )
            cut_idx = cuts[fits == fit]
            start_idx = sorted_values.searchsorted(
                starts[slot, brackets[fit, slot, cut_idx]]
            )
            values[fits == fit] = sorted_values[start_idx + places[fit, slot, cut_idx]]
        return pa.table(
            {"fit": fits, "slot": np.full(len(fits), slot), "cut": cuts, "x": values}
        )

    pages = rows.mapInArrow(select_candidates, PACKED_RECORDS_SCHEMA).groupBy("page")
    return collect_small(
        pages.applyInArrow(
            rank_candidates, "fit bigint, slot bigint, cut bigint, x double"
        ),
        "the table of cuts",
    )


def count_by_bin(
    table: FeatureTable,
    cuts: np.ndarray,
    folds: Sequence[int] = (ALL_CUSTOMERS,),
    finite_only: bool = False,
) -> DataFrame:
    """Compute ``size`` and ``events`` (the sum of ``target``) per ``fold``, ``slot`` and non-empty bin (``band``).

    ``lowest`` is the bin's lower bound. Infinities fall in the outer bins, or count as missing with ``finite_only``.
    Each task pre-aggregates its own customers, so the shuffle size does not grow with their number.
    """
    n_fits = len(folds)
    n_features = len(table.types)
    n_bins = cuts.shape[2] + 2

    def build_histograms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_fits, n_features, n_bins, 2), np.int64)
        for batch in slice_batches(batches, rows_per_slice(n_features)):
            columns = _columns(batch, math.nan if finite_only else None)
            targets = to_numpy_vector(batch["target"])
            for fit, fold in enumerate(folds):
                train_mask = _training_mask(to_numpy_vector(batch["fold"]), fold)
                flat_idx = (
                    _bucketize(columns[:, train_mask], cuts[fit]) % n_bins
                    + np.arange(n_features)[:, None] * n_bins
                )
                batch_counts = np.bincount(
                    (2 * flat_idx + targets[train_mask]).ravel(),
                    minlength=totals[fit].size,
                )
                totals[fit] += batch_counts.reshape(totals[fit].shape)
        fits, slots, bins = np.nonzero(totals.any(axis=3))
        starts = np.pad(cuts, ((0, 0), (0, 0), (1, 1)), constant_values=-math.inf)
        yield pa.record_batch(
            {
                "fold": np.array(folds, np.int32)[fits],
                "slot": slots.astype(np.int32),
                "band": np.where(bins == n_bins - 1, MISSING_BIN, bins),
                "lowest": pa.array(starts[fits, slots, bins], mask=bins == n_bins - 1),
                "size": totals[fits, slots, bins].sum(axis=1),
                "events": totals[fits, slots, bins, 1],
            }
        )

    schema = (
        "fold int, slot int, band bigint, lowest double, size bigint, events bigint"
    )
    partial_counts = (
        _ensure_fold_column(table.rows)
        .select("fold", "target", "values")
        .mapInArrow(build_histograms, schema)
    )
    return partial_counts.groupBy("fold", "slot", "band").agg(
        F.min("lowest").alias("lowest"),
        F.sum("size").alias("size"),
        F.sum("events").alias("events"),
    )


def bucketize_batch(
    batch: pa.RecordBatch, cuts: np.ndarray, infinity_as: float | None = None
) -> np.ndarray:
    """Map a batch's ``values`` to bin indices using one fit's cuts, with one row per feature."""
    return _bucketize(_columns(batch, infinity_as), cuts)


def _ensure_fold_column(rows: DataFrame) -> DataFrame:
    return (
        rows if "fold" in rows.columns else rows.withColumn("fold", lit(ALL_CUSTOMERS))
    )


def _training_mask(row_folds: np.ndarray, fold: int) -> np.ndarray:
    return (row_folds != fold) | (fold == ALL_CUSTOMERS)


def _replace_infinity(values: np.ndarray, infinity_as: float | None) -> np.ndarray:
    return (
        values
        if infinity_as is None
        else np.where(np.isinf(values), infinity_as, values)
    )


def _columns(batch: pa.RecordBatch, infinity_as: float | None) -> np.ndarray:
    """Return a batch's values as a matrix with one row per feature."""
    return _replace_infinity(
        np.ascontiguousarray(to_numpy_matrix(batch["values"]).T), infinity_as
    )


def _bucketize(columns: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    bins = np.empty(columns.shape, np.int64)
    for slot, values in enumerate(columns):
        bins[slot] = cuts[slot].searchsorted(values, side="right")
    bins[np.isnan(columns)] = MISSING_BIN
    return bins


def _cuts(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute the cuts of each matrix column. NaN sorts last, so only columns with no finite values get NaN cuts."""
    is_finite = np.isfinite(values)
    sorted_values = np.sort(
        np.column_stack(
            [
                np.where(is_finite, values + 0.0, np.nan).T,
                np.full(values.shape[1], np.nan),
            ]
        )
    )
    return np.take_along_axis(
        sorted_values,
        np.outer(is_finite.sum(axis=0), np.arange(1, n_bins)) // n_bins,
        axis=1,
    )
