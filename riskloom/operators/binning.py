"""Supervised binning, weight of evidence (WoE) and information value (IV).

All features, and all folds of a cross-validation, are binned by the same few jobs: find candidate cuts, count
the classes in the fine bins between them, and merge those. Results carry a ``fold`` column that names the
fit, which is ``ALL_CUSTOMERS`` unless folds were asked for.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    isnan,
    lead,
    lit,
    log,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from riskloom.functions.arithmetic import round_decimals
from riskloom.functions.arrays import constant_array, get_name_at
from riskloom.operators.bin_merge import TIE, TRENDS, best_merges
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.quantiles import (
    ALL_CUSTOMERS,
    count_by_bin,
    compute_exact_cuts,
    select_training_rows,
    sample_customers,
)
from riskloom.operators.tree_cuts import tree_cuts

MISSING_BIN = -1
UNKNOWN_BIN = -2

PREBIN_METHODS = ("quantile", "tree", "both")
N_FINE_BINS = 20
MIN_BIN_SHARE = 0.05
MIN_INFORMATION_VALUE = 0.02

# A trend with a turn always fits at least as well, so it must beat the best monotone one by this factor.
NON_MONOTONIC_IV_RATIO = 1.25

BIN_STAT_COLUMNS = (
    "n_customers",
    "n_events",
    "n_non_events",
    "event_rate",
    "woe",
    "iv",
)

_FIT_KEYS = ("fold", "feature")


@dataclass(frozen=True)
class PrebinningRule:
    """Where bins may be cut: at a 'quantile', at the splits of a decision 'tree' on the target, or at 'both'.

    Cuts are found among all customers, unless ``sample_rows`` asks for a repeatable sample of about that size.
    """

    prebins: str = "quantile"
    sample_rows: int | None = None

    def __post_init__(self):
        if self.prebins not in PREBIN_METHODS:
            raise ValueError(
                f"unknown pre-bins {self.prebins!r}; choose from {', '.join(PREBIN_METHODS)}"
            )
        if self.sample_rows is not None and self.sample_rows < 1:
            raise ValueError("a sample needs at least one customer")

    def cuts(self, table: FeatureTable, folds: Sequence[int]) -> np.ndarray:
        """The ascending cuts by fit and feature, filled up with NaN."""
        table, found = (
            table
            if self.sample_rows is None
            else sample_customers(table, self.sample_rows).checkpoint()
        ), []
        if self.prebins != "tree":
            found.append(compute_exact_cuts(table, N_FINE_BINS, folds))
        if self.prebins != "quantile":
            found.append(
                [
                    tree_cuts(select_training_rows(table, fold), MIN_BIN_SHARE)
                    for fold in folds
                ]
            )
        return np.sort(np.concatenate(found, axis=2))


def compute_fine_bins(
    table: FeatureTable,
    categorical: Collection[str] = (),
    folds: Sequence[int] = (ALL_CUSTOMERS,),
    rule: PrebinningRule = PrebinningRule(),
) -> DataFrame:
    """Class counts between the cuts of the ``rule``, or per code for the ``categorical`` features.

    ``table`` has one row per ``customer_id`` with ``target``; it is read several times, so checkpoint it. The fit
    of each of the ``folds`` leaves out the customers whose ``fold`` column equals it. Returns one row per fit,
    feature and non-empty bin with the ``lowest`` value that it admits, which is null for the bin of missing values.
    Equal values are never separated, and infinities fall into the outer bins. The counts always cover all customers.
    """
    return _count_bins(table, categorical, folds, rule.cuts(table, folds))


def _count_bins(
    table: FeatureTable,
    categorical: Collection[str],
    folds: Sequence[int],
    cuts: np.ndarray,
) -> DataFrame:
    def described(counts: DataFrame, names: Sequence[str], is_code: bool) -> DataFrame:
        return counts.select(
            "fold",
            get_name_at(names).alias("feature"),
            lit(is_code).alias("is_code"),
            "lowest",
            col("events").alias("n_events"),
            (col("size") - col("events")).alias("n_non_events"),
        )

    intervals = described(count_by_bin(table, cuts, folds), table.names, False)
    codes = table.select([name for name in table.names if name in categorical])
    if not codes.names:
        return intervals
    own_fold = col("fold") if "fold" in codes.ids else lit(None)
    per_code = (
        codes.cells()
        .withColumn("fit", explode(constant_array(folds, "int")))
        .filter((col("fit") == ALL_CUSTOMERS) | (col("fit") != own_fold))
        .groupBy(col("fit").alias("fold"), "slot", col("x").alias("lowest"))
        .agg(count("*").alias("size"), F.sum("target").alias("events"))
    )
    return intervals.filter(~col("feature").isin(*codes.names)).union(
        described(per_code, codes.names, True)
    )


def _compute_woe_iv(
    events: Column, non_events: Column, all_events: Column, all_non_events: Column
) -> dict[str, Column]:
    """A bin's WoE and IV, which are 0 if it lacks a class."""
    paid = try_divide(non_events, all_non_events)
    defaulted = try_divide(events, all_events)
    woe = log(try_divide(paid, defaulted))
    return {
        "woe": coalesce(woe, lit(0.0)),
        "iv": coalesce((paid - defaulted) * woe, lit(0.0)),
    }


def with_woe_iv(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Complete the ``BIN_COUNTS`` from ``n_events`` and ``n_non_events``; ``keys`` identify a feature."""
    events = col("n_events")
    non_events = col("n_non_events")
    feature = Window.partitionBy(*keys)
    return counts.withColumns(
        {
            "n_customers": events + non_events,
            "event_rate": try_divide(events, events + non_events),
        }
        | _compute_woe_iv(
            events,
            non_events,
            F.sum(events).over(feature),
            F.sum(non_events).over(feature),
        )
    )


def number_fine_bins(fine: DataFrame) -> DataFrame:
    """Give every fine bin a ``bin_no`` of its own."""
    upward = Window.partitionBy(*_FIT_KEYS).orderBy(asc_nulls_last("lowest"))
    bin_no = when(col("lowest").isNull(), MISSING_BIN).otherwise(
        row_number().over(upward) - 1
    )
    return fine.withColumn("bin_no", bin_no)


def _search_merges(fine: DataFrame, min_share: float) -> DataFrame:
    """One row per fit and feature: its ``members`` in merging order, missing values last, and their merges."""
    event_rate = col("n_events") / (col("n_events") + col("n_non_events"))
    member = struct(
        col("lowest").isNull().alias("is_missing"),
        when(col("is_code"), event_rate).alias("code_rate"),
        "lowest",
        "n_events",
        "n_non_events",
    )
    features = fine.groupBy(*_FIT_KEYS, "is_code").agg(
        sort_array(collect_list(member)).alias("members"),
        F.sum("n_events").alias("all_events"),
        F.sum("n_non_events").alias("all_non_events"),
    )
    known = F.filter("members", lambda entry: ~entry["is_missing"])
    counts = {"events": known["n_events"], "non_events": known["n_non_events"]}
    return best_merges(features.withColumns(counts), min_share)


def merge_fine_bins(
    fine: DataFrame,
    min_share: float = MIN_BIN_SHARE,
    turn_advantage: float = NON_MONOTONIC_IV_RATIO,
) -> DataFrame:
    """Give neighbouring fine bins a common ``bin_no`` so that IV is highest under a simple risk trend.

    Codes are lined up by event rate, and ``prebin_no`` is a fine bin's place in line. Intervals follow a monotone
    trend unless one turn is ``turn_advantage`` times better. Ties go to the fewest bins, then to the earliest cuts.
    Every bin holds both classes and ``min_share`` of the customers; if that is impossible there is one bin.
    """
    score = expr(
        f"transform(trend_iv, (iv, i) -> nanvl(iv, 0) / IF(i < 2, 1D, {turn_advantage}D))"
    )
    tied = F.filter(
        "trend_starts", lambda _, trend: score[trend] >= array_max(score) - TIE
    )
    starts = array_min(
        transform(tied, lambda runs: struct(size(runs), runs.alias("runs")))
    )["runs"]
    run = expr("size(filter(starts, start -> start BETWEEN 1 AND place))")
    return (
        _search_merges(fine, min_share)
        .select(*_FIT_KEYS, "is_code", "members", starts.alias("starts"))
        .select(
            *_FIT_KEYS,
            "is_code",
            "starts",
            posexplode("members").alias("place", "member"),
        )
        .select(
            *_FIT_KEYS,
            "is_code",
            "member.lowest",
            "member.n_events",
            "member.n_non_events",
            when(col("member.is_missing"), MISSING_BIN)
            .otherwise(col("place"))
            .alias("prebin_no"),
            when(col("member.is_missing"), MISSING_BIN).otherwise(run).alias("bin_no"),
        )
    )


def build_trend_table(fine: DataFrame, min_share: float = MIN_BIN_SHARE) -> DataFrame:
    """Per feature and trend, the highest IV that a merge reaches and the fine bins at which its runs start."""
    tail = element_at("members", -1)
    tail_iv = _compute_woe_iv(
        tail["n_events"], tail["n_non_events"], col("all_events"), col("all_non_events")
    )["iv"]
    possible = ~isnan("iv")
    return (
        _search_merges(fine, min_share)
        .select("*", posexplode("trend_iv").alias("slot", "iv"))
        .select(
            *_FIT_KEYS,
            get_name_at(TRENDS).alias("trend"),
            when(
                possible, col("iv") + when(tail["is_missing"], tail_iv).otherwise(0)
            ).alias("best_iv"),
            when(possible, col("trend_starts")[col("slot")]).alias("run_starts"),
        )
    )


def build_bin_table(numbered: DataFrame) -> DataFrame:
    """One row per fit, feature and ``bin_no`` with its edges or ``levels`` and its ``BIN_COUNTS``.

    An interval holds ``lower_edge`` <= x < ``upper_edge``, and the outer edges are null.
    """
    counts = numbered.groupBy(*_FIT_KEYS, "bin_no").agg(
        F.min(when(~col("is_code") & (col("bin_no") > 0), col("lowest"))).alias(
            "lower_edge"
        ),
        sort_array(collect_list(when(col("is_code"), col("lowest")).cast("int"))).alias(
            "levels"
        ),
        F.sum("n_events").alias("n_events"),
        F.sum("n_non_events").alias("n_non_events"),
    )
    upper_edge = lead("lower_edge").over(
        Window.partitionBy(*_FIT_KEYS).orderBy("bin_no")
    )
    return with_woe_iv(counts, _FIT_KEYS).select(
        *_FIT_KEYS,
        "bin_no",
        "lower_edge",
        upper_edge.alias("upper_edge"),
        "levels",
        *BIN_STAT_COLUMNS,
    )


def fit_bins(
    table: FeatureTable,
    categorical: Collection[str] = (),
    folds: Sequence[int] = (ALL_CUSTOMERS,),
    rule: PrebinningRule = PrebinningRule(),
) -> DataFrame:
    """The bin table of target-aware bins for every feature of a labelled table."""
    return build_bin_table(
        merge_fine_bins(compute_fine_bins(table, categorical, folds, rule))
    )


def compute_information_values(
    bins: DataFrame, threshold: float = MIN_INFORMATION_VALUE
) -> DataFrame:
    """Each feature's IV and its rank within the fit. It is ``selected`` if the IV reaches ``threshold``."""
    value = col("information_value")
    strongest_first = Window.partitionBy("fold").orderBy(
        round_decimals(value, 9).desc(), "feature"
    )
    return (
        bins.groupBy(*_FIT_KEYS)
        .agg(F.sum("iv").alias("information_value"))
        .withColumns(
            {
                "selected": value >= threshold,
                "iv_rank": row_number().over(strongest_first),
            }
        )
    )
