"""Metrics for how well predictions rank customers by risk.

Each metric takes rows with a 0/1 ``target`` and a non-missing ``prediction``. Each combination of
``group_keys`` is evaluated independently, so hundreds of rankings can be scored in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    isnan,
    least,
    lit,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
    when,
)

from riskloom.functions.arrays import constant_array
from riskloom.functions.labels import NON_DEFAULT_WEIGHT, class_weight
from riskloom.operators.ordering import (
    compute_block_offsets,
    position_in_block,
    running_totals,
    sort_into_blocks,
)
from riskloom.operators.skew import join_lookup
from riskloom.runtime import materialize

# The capture rate is measured on the riskiest 4% (1/25) of customers by weight.
TOP_SHARE_DIVISOR = 25

_CLASS_COUNT_COLUMNS = ("defaults", "payers")
_ROUNDING_MARGIN = 1e-12


def join_scores_with_labels(scores_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Drop null and NaN predictions, deduplicate the scores and inner join them to the customer labels."""
    valid_df = scores_df.filter(col("prediction").isNotNull() & ~isnan("prediction"))
    return valid_df.distinct().join(labels_df, "customer_id")


def _to_decimal(column: Column | str) -> Column:
    """Cast a count to decimal so that products of counts do not overflow."""
    return (col(column) if isinstance(column, str) else column).cast("decimal(18,0)")


def _remaining_top_weight() -> Column:
    """Return the weight remaining between the start of a block and the top 4% cutoff."""
    top_weight = f"(total_defaults + {NON_DEFAULT_WEIGHT} * total_payers) div {TOP_SHARE_DIVISOR}"
    return expr(
        f"{top_weight} - before_defaults - {NON_DEFAULT_WEIGHT} * before_payers"
    )


def _class_total_exprs() -> list[Column]:
    return [
        coalesce(F.sum("defaults"), lit(0)).alias("n_defaults"),
        coalesce(F.sum("payers"), lit(0)).alias("n_paid"),
    ]


def _build_metric_columns(
    concordant_pairs_column: str, captured_defaults_column: str
) -> dict[str, Column]:
    """Build the metric columns from the counts of concordant (default, non-default) pairs and top 4% defaults.

    The weighted area under the Lorenz curve depends on the ranking only through the concordant pair count.
    """
    defaults = col("n_defaults")
    non_defaults = col("n_paid")
    total_weight = defaults + NON_DEFAULT_WEIGHT * non_defaults
    total_pairs = _to_decimal(defaults) * _to_decimal(non_defaults)
    concordance = try_divide(
        (2 * col(concordant_pairs_column) - total_pairs).cast("double"),
        total_pairs.cast("double"),
    )
    step_correction = try_divide(lit(NON_DEFAULT_WEIGHT - 1), total_weight)
    capture_rate = when(
        non_defaults > 0, try_divide(captured_defaults_column, defaults)
    )
    normalized_gini = try_divide(concordance - step_correction, 1 - step_correction)
    return {
        "capture_rate": capture_rate,
        "weighted_gini": NON_DEFAULT_WEIGHT
        / 2
        * non_defaults
        * (concordance - step_correction),
        "normalized_gini": normalized_gini,
        "metric": (capture_rate + normalized_gini) / 2,
    }


def rank_metric(
    scores_df: DataFrame,
    group_keys: Sequence[str] = (),
    tie_breaker: str = "customer_id",
) -> DataFrame:
    """Compute the mean of the normalized weighted Gini and the share of defaults captured in the riskiest 4%.

    Customers are ranked by descending prediction and then by ``tie_breaker``. Returns the group keys with
    ``n_defaults``, ``n_paid``, ``capture_rate``, ``weighted_gini``, ``normalized_gini`` and ``metric``; the
    last four are null if a class is absent. The scores are shuffled once: after the sort, each block is
    aggregated to its class counts and the positions of its defaults.
    """
    block_keys = [*group_keys, "block"]
    sorted_df = sort_into_blocks(
        scores_df.select(*group_keys, "prediction", tie_breaker, "target"),
        group_keys,
        [desc("prediction"), tie_breaker],
    )
    position = position_in_block()
    default_position = when(col("target") == 1, position)
    blocks_df = materialize(
        sorted_df.groupBy(*block_keys).agg(
            F.sum("target").alias("defaults"),
            F.sum(1 - col("target")).alias("payers"),
            F.min(position).alias("start"),
            F.sum(col("target") * position).alias("place_sum"),
            sort_array(collect_list(default_position)).alias("places"),
        )
    )
    return compute_metric_from_blocks(blocks_df, group_keys)


def compute_metric_from_blocks(
    blocks_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute ``rank_metric`` from a materialized summary of each ``block`` of the rankings.

    Each summary holds the class counts (``defaults``, ``payers``), the block's first position (``start``),
    the positions of its defaults in ascending order (``places``) and their sum (``place_sum``).
    """
    offsets_df = blocks_df.drop(*_CLASS_COUNT_COLUMNS).join(
        compute_block_offsets(blocks_df, group_keys, _CLASS_COUNT_COLUMNS),
        [*group_keys, "block"],
    )
    discordant_pairs = expr(
        "place_sum - defaults * start - defaults * (defaults - 1) div 2"
    )
    concordant_pairs = (
        _to_decimal("payers") * _to_decimal(col("before_defaults") + col("defaults"))
        - discordant_pairs
    )
    captured_defaults = expr(
        f"CASE WHEN room <= 0 THEN 0 WHEN room >= defaults + {NON_DEFAULT_WEIGHT} * payers THEN defaults"
        f" ELSE size(filter(places, (place, i) -> {NON_DEFAULT_WEIGHT} * (place - start - i) + i < room)) END"
    )
    return (
        offsets_df.withColumn("room", _remaining_top_weight())
        .groupBy(*group_keys)
        .agg(
            *_class_total_exprs(),
            F.sum(concordant_pairs).alias("ordered_pairs"),
            F.sum(captured_defaults).alias("captured"),
        )
        .withColumns(_build_metric_columns("ordered_pairs", "captured"))
        .drop("ordered_pairs", "captured")
    )


def compute_fold_metrics(
    scores_df: DataFrame, group_keys: Sequence[str], tie_breaker: str = "customer_id"
) -> DataFrame:
    """Compute the metric per ``fold``, with the unweighted mean across each group's folds as ``mean_metric``."""
    return rank_metric(scores_df, [*group_keys, "fold"], tie_breaker).select(
        *group_keys,
        "fold",
        (col("n_defaults") + col("n_paid")).alias("n_customers"),
        "n_defaults",
        "capture_rate",
        "normalized_gini",
        "metric",
        avg("metric").over(Window.partitionBy(*group_keys)).alias("mean_metric"),
    )


def _build_score_histogram(
    scores_df: DataFrame, group_keys: Sequence[str], resolution: int
) -> DataFrame:
    """Count each class per prediction bin. A bin holds either one tied value or a small share of the defaults."""
    quantile_levels = constant_array(
        [step / resolution for step in range(resolution + 1)], "double"
    )
    default_scores = when(col("target") == 1, col("prediction"))
    edges_df = scores_df.groupBy(*group_keys).agg(
        percentile_approx(default_scores, quantile_levels, 20 * resolution).alias(
            "edges"
        )
    )
    binned_df = join_lookup(scores_df, materialize(edges_df), group_keys).withColumn(
        "passed", lit(0)
    )
    for bit in reversed(range((resolution + 1).bit_length())):
        step = 1 << bit
        next_index = expr(
            f"IF(get(edges, passed + {step - 1}) <= prediction, passed + {step}, passed)"
        )
        binned_df = binned_df.withColumn("passed", next_index)
    bin_id = expr("int(get(edges, passed - 1) <=> prediction) - 2 * passed").alias(
        "block"
    )
    return binned_df.groupBy(*group_keys, bin_id).agg(
        F.sum("target").alias("defaults"), F.sum(1 - col("target")).alias("payers")
    )


def approximate_rank_metric(
    scores_df: DataFrame, group_keys: Sequence[str], resolution: int = 512
) -> DataFrame:
    """Compute guaranteed bounds on ``rank_metric`` using two aggregations and no sort.

    ``metric_low`` ranks the defaults last within each histogram bin, ``metric_high`` ranks them first,
    and ``metric`` is the midpoint. Apart from the effect of tied predictions, the bounds are about
    1.5 / ``resolution`` apart.
    """
    offsets_df = compute_block_offsets(
        _build_score_histogram(scores_df, group_keys, resolution),
        group_keys,
        _CLASS_COUNT_COLUMNS,
    )

    def count_captured_defaults(remaining_weight: Column) -> Column:
        return F.sum(greatest(least(remaining_weight, col("defaults")), lit(0)))

    totals_df = offsets_df.groupBy(*group_keys).agg(
        *_class_total_exprs(),
        F.sum(_to_decimal("payers") * _to_decimal("before_defaults")).alias(
            "fewest_pairs"
        ),
        F.sum(
            _to_decimal("payers")
            * _to_decimal(col("before_defaults") + col("defaults"))
        ).alias("most_pairs"),
        count_captured_defaults(
            _remaining_top_weight() - NON_DEFAULT_WEIGHT * col("payers")
        ).alias("fewest_captured"),
        count_captured_defaults(_remaining_top_weight()).alias("most_captured"),
    )
    lower_bound = (
        _build_metric_columns("fewest_pairs", "fewest_captured")["metric"]
        - _ROUNDING_MARGIN
    )
    upper_bound = (
        _build_metric_columns("most_pairs", "most_captured")["metric"]
        + _ROUNDING_MARGIN
    )
    return totals_df.select(
        *group_keys,
        "n_defaults",
        "n_paid",
        ((lower_bound + upper_bound) / 2).alias("metric"),
        lower_bound.alias("metric_low"),
        upper_bound.alias("metric_high"),
    )


def compute_lorenz_curve(
    scores_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each customer's risk rank and running totals, and whether they are among the riskiest 4%."""
    totals_df = running_totals(
        scores_df.select(*group_keys, "customer_id", "prediction", "target"),
        group_keys,
        [desc("prediction"), "customer_id"],
        {"customers": lit(1), "weight": class_weight(), "defaults": col("target")},
    )
    return totals_df.select(
        *group_keys,
        "customer_id",
        col("cum_customers").alias("risk_rank"),
        "target",
        class_weight().alias("weight"),
        "cum_weight",
        "cum_defaults",
        (col("cum_weight") / col("total_weight")).alias("weight_share"),
        try_divide("cum_defaults", "total_defaults").alias("default_share"),
        expr(f"cum_weight <= total_weight div {TOP_SHARE_DIVISOR} AS in_top"),
    )


def roc_curve(scores_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return one unweighted ROC point per distinct prediction, with the group's area under the curve as ``auc``."""
    defaults = col("defaults")
    non_defaults = col("payers")
    counts_df = scores_df.groupBy(
        *group_keys, col("prediction").alias("threshold")
    ).agg(F.sum("target").alias("defaults"), F.sum(1 - col("target")).alias("payers"))
    points_df = running_totals(
        counts_df,
        group_keys,
        [desc("threshold")],
        {"defaults": defaults, "payers": non_defaults},
    )
    twice_concordant_pairs = F.sum(
        _to_decimal(non_defaults) * _to_decimal(2 * col("cum_defaults") - defaults)
    ).cast("double")
    auc = try_divide(
        twice_concordant_pairs, 2.0 * F.sum(defaults) * F.sum(non_defaults)
    )
    return join_lookup(
        points_df, points_df.groupBy(*group_keys).agg(auc.alias("auc")), group_keys
    ).select(
        *group_keys,
        "threshold",
        col("cum_defaults").alias("true_positives"),
        col("cum_payers").alias("false_positives"),
        try_divide("cum_defaults", "total_defaults").alias("tpr"),
        try_divide("cum_payers", "total_payers").alias("fpr"),
        "auc",
    )


def confusion_matrix(
    scores_df: DataFrame, group_keys: Sequence[str] = (), threshold: float = 0.5
) -> DataFrame:
    """Count all four (``target``, ``predicted``) pairs. Only scores strictly above ``threshold`` predict a default."""
    predicted = (col("prediction") > threshold).cast("int")
    cells = [
        struct(
            lit(target).alias("target"),
            lit(predicted_label).alias("predicted"),
            count_if((col("target") == target) & (predicted == predicted_label)).alias(
                "n_customers"
            ),
        )
        for target in (0, 1)
        for predicted_label in (0, 1)
    ]
    return (
        scores_df.groupBy(*group_keys)
        .agg(array(*cells).alias("cells"))
        .select(*group_keys, inline("cells"))
    )
