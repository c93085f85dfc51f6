"""Exact statistics over customer histories that are split into chunks.

A summary is a fixed-size partial aggregate of one column in one chunk. Summaries of disjoint chunks merge into
the summary of their union, which both oversized histories and streaming rely on. The median and distinct count
are not mergeable, so they are computed from value frequencies instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode_outer,
    expr,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
)

from riskloom.functions.history import statistic_formula
from riskloom.operators.feature_table import FeatureTable
from riskloom.operators.gather import evaluate, build_feature_grid

# Sample standard deviation, computed from a summary's columns.
SAMPLE_STDDEV_SQL = "IF(present > 1, sqrt(squares / (present - 1)), NULL)"

_SUMMARY_STATISTICS = (
    "count",
    "present",
    "mean",
    "squares",
    "min",
    "max",
    "first",
    "last",
    "opening",
)
_EVALUATED_STATISTICS = (*_SUMMARY_STATISTICS, "first_lag", "last_lag")

# Log-scale bin index, non-decreasing in ``x``, with 256 bins per power of two. Regardless of row count, a bin
# holds at most 2^16 distinct 32-bit floats, and all such floats fit in fewer than 2^18 bins.
_LOG_BIN_SQL = (
    "IF(x = 0, 0L, bigint(signum(x)) * floor(least(log2(abs(x)) + 1100, 2200D) * 256))"
)


def _compute_chunk_statistics(
    chunks: DataFrame, passthrough_cols: Sequence[str], columns: Sequence[str]
) -> FeatureTable:
    dated_chunks = chunks.select(
        *passthrough_cols, "statements", col("statements.moment").alias("moments")
    )
    return evaluate(
        dated_chunks,
        columns,
        build_feature_grid(
            columns, {name: statistic_formula(name) for name in _EVALUATED_STATISTICS}
        ),
    )


def summarize_chunks(
    chunks: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute one summary per chunk and column index (``slot``)."""
    return (
        _compute_chunk_statistics(chunks, keys, columns)
        .by_column(columns, dict.fromkeys(_EVALUATED_STATISTICS, "double"))
        .select(
            *keys,
            "slot",
            *(col(f"x_{name}").alias(name) for name in _SUMMARY_STATISTICS),
            expr("IF(x_present > 0, moments[int(x_first_lag)], NULL) AS first_moment"),
            expr("IF(x_present > 0, moments[int(x_last_lag)], NULL) AS last_moment"),
            element_at("moments", -1).alias("opening_moment"),
        )
    )


def merge_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial summaries into one per customer and column, keeping the same columns as the input."""
    group_cols = [*keys, "slot"]
    group_window = Window.partitionBy(*group_cols)
    overall_mean = try_divide(
        F.sum(col("mean") * col("present")).over(group_window),
        F.sum("present").over(group_window),
    )
    squares_sql = "sum(squares + present * (mean - overall) * (mean - overall))"
    merged_df = (
        summaries.withColumn("overall", overall_mean)
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("count"),
            F.sum("present").alias("present"),
            F.max("overall").alias("mean"),
            expr(f"IF(min(min) < max(max), {squares_sql}, 0D) AS squares"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            min_by("first", "first_moment").alias("first"),
            max_by("last", "last_moment").alias("last"),
            min_by("opening", "opening_moment").alias("opening"),
            F.min("first_moment").alias("first_moment"),
            F.max("last_moment").alias("last_moment"),
            F.min("opening_moment").alias("opening_moment"),
        )
    )
    return merged_df.select(summaries.columns)


def _named_struct_sql(fields: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{name!r}, {value}' for name, value in fields.items())})"


def build_packed_summaries(
    chunks: DataFrame, passthrough_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Like ``summarize_chunks``, but return each chunk's ``passthrough_cols`` and a slot-ordered ``summaries`` array."""
    stat_sql = {
        name: f"nanvl(values[slot * {len(_EVALUATED_STATISTICS)} + {offset}], NULL)"
        for offset, name in enumerate(_EVALUATED_STATISTICS)
    }
    fields = {"slot": "slot"} | {name: stat_sql[name] for name in _SUMMARY_STATISTICS}
    fields["squares"] = (
        f"IF({stat_sql['min']} < {stat_sql['max']}, {stat_sql['squares']}, 0D)"
    )
    for stat in ("first", "last"):
        fields[f"{stat}_moment"] = (
            f"IF({stat_sql['present']} > 0, moments[int({stat_sql[f'{stat}_lag']})], NULL)"
        )
    fields["opening_moment"] = "element_at(moments, -1)"
    summaries = expr(
        f"transform(sequence(0, {len(columns) - 1}), slot -> {_named_struct_sql(fields)})"
    )
    return _compute_chunk_statistics(chunks, passthrough_cols, columns).rows.select(
        *passthrough_cols, summaries.alias("summaries")
    )


def merge_packed_summaries(left_sql: str, right_sql: str) -> Column:
    """Like ``merge_summaries``, but for two slot-ordered summary arrays given as SQL. The second may be empty."""

    def null_safe_sum(template: str) -> str:
        left, right = template.replace("#", "one"), template.replace("#", "other")
        return f"coalesce(({left}) + ({right}), {left}, {right})"

    mean_sql = f"try_divide({null_safe_sum('#.mean * #.present')}, {null_safe_sum('#.present')})"
    min_sql = "least(one.min, other.min)"
    max_sql = "greatest(one.max, other.max)"
    squares_sql = null_safe_sum(
        f"#.squares + #.present * power(#.mean - {mean_sql}, 2)"
    )
    fields = {
        "slot": "one.slot",
        "count": null_safe_sum("#.count"),
        "present": null_safe_sum("#.present"),
        "mean": mean_sql,
    }
    fields |= {
        "squares": f"IF({min_sql} < {max_sql}, {squares_sql}, 0D)",
        "min": min_sql,
        "max": max_sql,
    }
    moment_funcs = {"first": "least", "last": "greatest", "opening": "least"}
    moments = {
        stat: f"{func}(one.{stat}_moment, other.{stat}_moment)"
        for stat, func in moment_funcs.items()
    }
    fields |= {
        stat: f"IF(one.{stat}_moment = {moment}, one.{stat}, other.{stat})"
        for stat, moment in moments.items()
    }
    fields |= {f"{stat}_moment": moment for stat, moment in moments.items()}
    return expr(
        f"zip_with({left_sql}, {right_sql}, (one, other) -> {_named_struct_sql(fields)})"
    )


def compute_order_statistics(chunks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` and ``nunique`` for each customer and column ``slot`` with at least one value.

    Value counts are aggregated into log-scale bins, and only the bins containing the middle ranks are searched.
    No task has to process an entire history or all of its distinct values.
    """
    group_cols = [*keys, "slot"]
    long_df = chunks.select(
        *keys, explode_outer("statements.values").alias("values")
    ).select(*keys, posexplode_outer("values").alias("slot", "x"))
    # A non-nullable join key avoids an inferred null filter, so both sides of the join reuse the same value counts.
    bin_idx = coalesce(expr(_LOG_BIN_SQL), lit(0))
    frequencies = (
        long_df.filter("x IS NOT NULL AND NOT isnan(x)")
        .groupBy(*group_cols, "x")
        .agg(count("*").alias("frequency"))
        .withColumn("band", bin_idx)
    )
    contains_median = "{end} >= (total + 1) div 2 AND {end} - {size} <= total div 2"
    group_window = Window.partitionBy(*group_cols)
    median_bins = (
        frequencies.groupBy(*group_cols, "band")
        .agg(F.sum("frequency").alias("band_size"), count("*").alias("band_values"))
        .withColumns(
            {
                "total": F.sum("band_size").over(group_window),
                "nunique": F.sum("band_values").over(group_window),
                "band_end": F.sum("band_size").over(group_window.orderBy("band")),
            }
        )
        .filter(contains_median.format(end="band_end", size="band_size"))
    )
    cum_count_in_bin = F.sum("frequency").over(
        Window.partitionBy(*group_cols, "band").orderBy("x")
    )
    return (
        frequencies.join(median_bins.hint("merge"), [*group_cols, "band"])
        .withColumn("value_end", col("band_end") - col("band_size") + cum_count_in_bin)
        .filter(contains_median.format(end="value_end", size="frequency"))
        .groupBy(*group_cols)
        .agg(avg("x").alias("median"), F.max("nunique").alias("nunique"))
    )


def build_statistic_arrays(
    summaries: DataFrame, keys: Sequence[str], statistics: Sequence[str]
) -> DataFrame:
    """Return one row per customer, with a slot-ordered array for each of the requested ``statistics``."""
    derived_sql = {"std": SAMPLE_STDDEV_SQL, "nunique": "coalesce(nunique, 0)"}
    fields = [
        expr(f"double({derived_sql.get(name, name)}) AS {name}") for name in statistics
    ]
    by_slot = sort_array(collect_list(struct("slot", *fields)))
    aggregated_df = summaries.groupBy(*keys).agg(by_slot.alias("by_slot"))
    return aggregated_df.select(
        *keys, *(col("by_slot")[name].alias(name) for name in statistics)
    )
