"""Resample sources to target weights using pivotal dependent rounding of per-document copy counts.

All documents in a source have the same expected copy count: the source's target divided by its size. Each step pairs
two documents with fractional counts and randomly transfers word mass between them until one count is an integer,
preserving both expectations and their combined mass. Each group therefore ends with at most one fractional count, and
these residuals are rounded at the next level of a reduction tree. With independent Bernoulli sampling, the deviation
from the target would grow with the square root of the document count; here it is at most half a document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    xxhash64,
)

from riskloom.llm.batches import hash_partition_id, get_partition_count
from riskloom.llm.words import text_digest, word_count
from riskloom.runtime import collect_small, create_local_dataframe, materialize

# Each source has its own weight, so the source list is treated as configuration. Exceeding this limit is an error.
MAX_SOURCES = 500_000

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


def compute_capped_targets(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` by weight, redistributing any excess to uncapped targets until none exceeds its cap."""
    targets = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        targets[uncapped] = (
            (budget - targets[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap] = caps[over_cap]
        uncapped &= ~over_cap
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    *,
    seed: int = 42,
    fan_in: int = 4096,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A total of ``budget`` times the corpus word count is allocated to sources by ``weights``, with each source capped
    at ``max_copies`` times its own word count. ``weights`` is either a mapping from source to weight (missing sources
    default to 0) or a function that takes the sources, in code-point order with null last, and returns their weights.

    Returns ``doc_id``, ``source``, ``size`` (word count), ``source_size``, ``target`` (per source), ``copies`` and
    ``taken`` (copies x size). The result is deterministic for given rows and seed, regardless of row order or
    partitioning. Each node of the reduction tree holds about ``fan_in`` documents, regardless of source size.

    There is one output row per input row, so empty input returns no rows. Null sources and ids are treated as regular
    values. Null or blank texts have size 0 and are rounded independently. Different texts with the same id are
    separate documents. Rows with the same id, source and text are rounded as one document of their combined size, so
    they get the same copy count.
    """
    sizes = _sizes(docs)
    plan = _plan_copies(sizes, weights, budget, max_copies, seed, fan_in)
    return sizes.join(plan, "identity").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (col("copies") * col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    *,
    seed: int = 42,
    fan_in: int = 4096,
) -> DataFrame:
    """Replicate each row according to its ``plan_mix`` copy count, preserving all columns."""
    plan = _plan_copies(_sizes(docs), weights, budget, max_copies, seed, fan_in).filter(
        "copies > 0"
    )
    rows = docs.select(_row_digest(), struct("*").alias("row"))
    return (
        rows.join(plan, "identity")
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def _row_digest() -> Column:
    """Hash a row's id, source and text into the ``identity`` join key."""
    return text_digest(
        to_json(struct("doc_id", "source", text_digest("text").alias("text")))
    ).alias("identity")


def _sizes(docs: DataFrame) -> DataFrame:
    source = col("source").cast("string").alias("source")
    size = word_count("text").alias("size")
    return materialize(docs.select(_row_digest(), "doc_id", source, size))


def _plan_copies(
    sizes: DataFrame,
    weights: Weights,
    budget: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    """Return the integer ``copies`` for each ``identity``, with its source's ``source_size`` and ``target``."""
    if budget < 0 or max_copies < 0 or fan_in < 2:
        raise ValueError(
            "budget and max_copies must not be negative, and fan_in must be 2 or more"
        )
    sources, max_leaves = _compute_source_targets(
        sizes, weights, budget, max_copies, fan_in
    )
    unique_docs = sizes.groupBy("identity", "source").agg(F.sum("size").alias("size"))
    expected_copies = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(float(max_copies))
    )
    pending = unique_docs.join(
        broadcast(sources), unique_docs["source"].eqNullSafe(sources["source"])
    ).select(
        "source_no",
        hash_partition_id(col("leaves"), "identity").alias("node"),
        "identity",
        "size",
        expected_copies.alias("copies"),
    )
    rounded = _round_hierarchically(pending, max_leaves, fan_in, seed).join(
        broadcast(sources), "source_no"
    )
    return rounded.select("identity", "copies", "source_size", "target")


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, budget: float, max_copies: int, fan_in: int
) -> tuple[DataFrame, int]:
    """Return a DataFrame of per-source targets and the maximum leaf count of any source's reduction tree."""
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    source_stats = collect_small(
        totals, "the list of sources", MAX_SOURCES
    ).sort_values("source", ignore_index=True)
    names = source_stats["source"].tolist()
    word_counts = source_stats["source_size"].to_numpy(float)
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if (
        len(source_weights) != len(names)
        or not (np.isfinite(source_weights) & (source_weights >= 0)).all()
    ):
        raise ValueError("every source needs a finite weight that is not negative")
    leaf_counts = [
        get_partition_count(doc_count, fan_in)
        for doc_count in source_stats["documents"].tolist()
    ]
    source_stats = source_stats.assign(
        source_no=source_stats.index,
        target=compute_capped_targets(
            source_weights, max_copies * word_counts, budget * word_counts.sum()
        ),
        leaves=leaf_counts,
    )
    schema = (
        "source string, source_no long, source_size long, target double, leaves long"
    )
    return create_local_dataframe(sizes.sparkSession, source_stats, schema), max(
        leaf_counts, default=1
    )


def _round_hierarchically(
    pending: DataFrame, node_count: int, fan_in: int, seed: int
) -> DataFrame:
    """Round ``copies`` level by level. Each source's final residual is rounded to the nearest integer."""
    finalized, level = pending.limit(0), 0
    while node_count:
        draw = (
            shiftrightunsigned(xxhash64(lit(seed), lit(level), "identity"), 11)
            / 2.0**53
        )
        groups = pending.withColumn("draw", draw).groupBy("source_no", "node")
        level_result = materialize(groups.applyInArrow(_round_node, pending.schema))
        is_integer = col("copies") == floor("copies")
        finalized = finalized.union(level_result.filter(is_integer))
        pending = level_result.filter(~is_integer).withColumn(
            "node", expr(f"node div {fan_in}")
        )
        node_count = get_partition_count(node_count, fan_in) if node_count > 1 else 0
        level = level + 1
    return finalized.union(pending).withColumn("copies", F.round("copies").cast("int"))


def _round_node(node):
    # Process long documents first so the residual fraction tends to fall on a short one.
    node = node.sort_by([("size", "descending"), ("identity", "ascending")])
    fractions, integer_parts = np.modf(node["copies"].to_numpy())
    copies = integer_parts + pivotal_round(
        fractions.tolist(), node["size"].to_pylist(), node["draw"].to_pylist()
    )
    return node.drop_columns(["copies", "draw"]).append_column(
        "copies", pa.array(copies)
    )


def pivotal_round(
    fractions: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one fraction to 0 or 1, preserving each expectation and the size-weighted sum."""
    result, pivot = list(fractions), None
    for index, (size, draw) in enumerate(zip(sizes, draws)):
        if size == 0 or result[index] == 0:
            result[index] = float(draw < result[index])
        elif pivot is None:
            pivot = index
        else:
            pivot_mass = sizes[pivot] * result[pivot]
            total_mass = pivot_mass + size * result[index]
            # The two splits of the total mass that round one of the pair to 0 or 1.
            pivot_up = (
                (sizes[pivot], total_mass - sizes[pivot])
                if total_mass > sizes[pivot]
                else (total_mass, 0)
            )
            pivot_down = (
                (total_mass - size, size) if total_mass > size else (0, total_mass)
            )
            new_pivot_mass, new_item_mass = (
                pivot_up
                if draw * (pivot_up[0] - pivot_down[0]) < pivot_mass - pivot_down[0]
                else pivot_down
            )
            result[pivot], result[index] = min(new_pivot_mass / sizes[pivot], 1.0), min(
                new_item_mass / size, 1.0
            )
            pivot = next(
                (
                    candidate
                    for candidate in (pivot, index)
                    if 0 < result[candidate] < 1
                ),
                None,
            )
    return result
