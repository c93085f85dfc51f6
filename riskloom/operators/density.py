"""Gaussian kernel density estimates of many columns at once."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    stddev_samp,
)

from riskloom.functions.arrays import get_name_at
from riskloom.panel import Panel
from riskloom.runtime import collect_small, create_local_dataframe

# The evaluation grid extends this many bandwidths beyond the minimum and maximum values.
_MARGIN = 3

# Values in a bin 1/16 of a bandwidth wide are replaced by their mean, which changes the density by under 0.1%.
_CELLS_PER_BANDWIDTH = 16

# Beyond this many bandwidths the kernel is below 1e-14 of its peak.
_KERNEL_RADIUS = 8

_CURVE_SCHEMA = (
    "slot int, target int, n_values bigint, bandwidth double, start double, step double"
)


def density_by_target(panel: Panel, n_points: int = 200) -> DataFrame:
    """Estimate the density of each numeric feature per class at ``n_points`` evenly spaced grid points.

    The statements must have a ``target`` column. The bandwidth follows Scott's rule, and groups with fewer than two
    distinct values are omitted. One pass computes the bandwidths and a second aggregates the values into narrow
    bins, so the kernel is evaluated per bin rather than per statement.
    """
    keys = ["slot", "target"]
    values = panel.cells(panel.numeric, "target").filter("x IS NOT NULL")
    bandwidth = stddev_samp("x") * F.pow(count("x"), -0.2)
    kde_params = (
        values.groupBy(*keys)
        .agg(
            count("x").alias("n_values"),
            bandwidth.alias("bandwidth"),
            (F.min("x") - _MARGIN * bandwidth).alias("start"),
            (
                (F.max("x") - F.min("x") + 2 * _MARGIN * bandwidth) / (n_points - 1)
            ).alias("step"),
        )
        .filter("bandwidth > 0")
    )
    broadcast_params = broadcast(
        create_local_dataframe(
            values.sparkSession,
            collect_small(kde_params, "the list of curves"),
            _CURVE_SCHEMA,
        )
    )

    bin_index = floor(
        (col("x") - col("start")) / col("bandwidth") * _CELLS_PER_BANDWIDTH
    )
    bins = (
        values.join(broadcast_params, keys)
        .groupBy(*keys, bin_index.alias("cell"))
        .agg(count("*").alias("weight"), avg("x").alias("centre"))
    )

    def get_grid_position(n_bandwidths: int) -> Column:
        return (col("centre") + n_bandwidths * col("bandwidth") - col("start")) / col(
            "step"
        )

    points_in_radius = sequence(
        greatest(floor(get_grid_position(-_KERNEL_RADIUS)), lit(0)).cast("int"),
        least(ceil(get_grid_position(_KERNEL_RADIUS)), lit(n_points - 1)).cast("int"),
    )
    x = col("start") + col("point_no") * col("step")
    distance = (x - col("centre")) / col("bandwidth")
    masses = (
        bins.join(broadcast_params, keys)
        .withColumn("point_no", explode(points_in_radius))
        .select(
            *keys,
            "point_no",
            (col("weight") * exp(-distance * distance / 2)).alias("mass"),
        )
    )
    zero_filled_grid = broadcast_params.select(
        *keys,
        explode(sequence(lit(0), lit(n_points - 1))).alias("point_no"),
        lit(0.0).alias("mass"),
    )
    totals = (
        masses.unionByName(zero_filled_grid)
        .groupBy(*keys, "point_no")
        .agg(F.sum("mass").alias("mass"))
    )
    return totals.join(broadcast_params, keys).select(
        get_name_at(panel.numeric).alias("feature"),
        "target",
        "point_no",
        "n_values",
        "bandwidth",
        x.alias("x"),
        (
            col("mass") / (col("n_values") * col("bandwidth") * math.sqrt(2 * math.pi))
        ).alias("density"),
    )
