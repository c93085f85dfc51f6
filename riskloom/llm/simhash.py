"""Near-duplicate detection using SimHash with single-wildcard segment signatures.

If two fingerprints are within Hamming distance ``d``, at least one of their ``d // 2 + 1`` segments differs by at
most one bit. Those segments are either equal or become equal when the same bit is masked in both, so an equi-join
on the wildcard variants finds every matching pair.

The join operates on *tiles*: bounded lists of distinct fingerprints that share a segment value. Exact duplicates
therefore collapse to one fingerprint, skewed segment values are spread across tasks, and verifying a pair of tiles
emits a spanning forest instead of every edge.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    getbit,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from riskloom.llm.batches import (
    slice_by_cost,
    hash_partition_id,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from riskloom.llm.components import connected_components, find_local_roots
from riskloom.llm.words import Words, text_digest, encode_utf8
from riskloom.runtime import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42

_COMPARISON_BATCH_SIZE = 1 << 19


def compute_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Return ``(doc_id, fingerprint)`` for each row, with the 64-bit SimHash fingerprint stored as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Shingles are sequences of
    ``shingle`` consecutive words, with ASCII letters lowercased. A shorter text forms a single shingle, and null or
    blank text has fingerprint zero.
    """
    return _compute_fingerprints(docs, col("doc_id").cast("long"), shingle)


def group_fingerprints(
    df: DataFrame, max_distance: int = 4, *, tile_size: int = 512
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to ``(doc_id, fingerprint)`` rows.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``. Each input row is returned
    once, including duplicates. Rows with null ids are clustered too, but ``component_id`` is null only when every id
    in the component is null.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be between 0 and {FINGERPRINT_BITS - 1}")
    df = materialize(df.select("doc_id", "fingerprint"))
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    tiles = materialize(_build_tiles(distinct_df, max_distance, tile_size))
    edges = materialize(_find_edges(tiles, max_distance))

    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    min_ids = materialize(
        labels.join(distinct_df, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("name"))
    )
    duplicate_groups = (
        distinct_df.join(labels.join(min_ids, "component"), "fingerprint", "left")
        .filter((col("n") > 1) | col("component").isNotNull())
        .select("fingerprint", coalesce("name", "first").alias("name"))
    )

    # Salt the join key to avoid skew from frequent fingerprints, using as many salts as shuffle partitions.
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("salt", hash_partition_id(num_salts, "doc_id"))
    salted_groups = (
        salted_df.select("fingerprint", "salt")
        .distinct()
        .join(duplicate_groups, "fingerprint")
    )
    return salted_df.join(salted_groups, ["fingerprint", "salt"], "left").select(
        "doc_id", "fingerprint", coalesce("name", "doc_id").alias("component_id")
    )


def group_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row; see ``compute_fingerprints`` and ``group_fingerprints``.

    Null and blank texts share fingerprint zero, so they form one group. Long texts are not truncated, and duplicate
    rows share a group. Empty input returns an empty result. Other columns are ignored regardless of their names.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Exactly one row is kept per group. Rows are identified by id and text, so different texts with the same id are
    evaluated independently. Null ids sort last, and the text digest breaks ties between equal ids.
    """
    key_exprs = {
        "nameless": col("doc_id").isNull(),
        "id": coalesce(col("doc_id").cast("long"), lit(0)),
        "digest": text_digest("text"),
    }
    key_cols = [expr.alias(name) for name, expr in key_exprs.items()]
    groups = group_fingerprints(
        _compute_fingerprints(docs, struct(*key_cols), shingle), max_distance
    )
    retained_keys = groups.filter("doc_id = component_id").select("doc_id.*").distinct()
    # Filter on row number before the join so each task can deduplicate locally and the join reuses the same shuffle.
    row_number = F.row_number().over(Window.partitionBy(*key_exprs).orderBy("others"))
    other_cols_json = to_json(struct("*").withField("text", col("text").isNull()))
    rows = docs.select(
        *key_cols, xxhash64(other_cols_json).alias("others"), struct("*").alias("row")
    )
    return (
        rows.withColumn("place", row_number)
        .filter("place = 1")
        .join(retained_keys, list(key_exprs))
        .select("row.*")
    )


def _compute_fingerprints(docs: DataFrame, doc_id: Column, shingle: int) -> DataFrame:
    if shingle < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": _simhash(batch["text"].to_pylist(), shingle),
                }
            )

    df = docs.select(doc_id.alias("doc_id"), encode_utf8("text").alias("text"))
    return df.mapInArrow(
        fingerprint_batches,
        f"doc_id {df.schema['doc_id'].dataType.simpleString()}, fingerprint long",
    )


def _simhash(texts: Sequence[bytes], shingle: int) -> np.ndarray:
    words = Words([text.lower() for text in texts])
    non_empty = np.flatnonzero(words.counts)
    lengths = np.minimum(words.counts[non_empty], shingle)
    shingle_counts = words.counts[non_empty] - lengths + 1
    shingles = words.phrases(
        concat_ranges(words.first[non_empty], shingle_counts),
        np.repeat(lengths, shingle_counts),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    ).view(np.int64)
    starts = lengths_to_offsets(shingle_counts)[:-1]
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        bit_counts = np.add.reduceat(hashes >> bit & 1, starts)
        fingerprints[non_empty] |= (2 * bit_counts > shingle_counts).astype(
            np.int64
        ) << bit
    return fingerprints


def _build_tiles(
    distinct_df: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Group fingerprints by segment and value, then split each sorted group into tiles of at most ``tile_size``."""
    num_segments = max_distance // 2 + 1
    segments = [
        struct(
            lit(low).alias("low"),
            lit(high - 1).alias("high"),
            shiftleft(
                shiftrightunsigned(lit(-1).cast("long"), FINGERPRINT_BITS - high + low),
                low,
            )
            .bitwiseAND(col("fingerprint"))
            .alias("value"),
        )
        for low, high in pairwise(
            FINGERPRINT_BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]
    sort_keys = ("low", "value", "fingerprint")
    sorted_df = (
        distinct_df.select("fingerprint", inline(array(*segments)))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("place", monotonically_increasing_id())
    )
    return sorted_df.groupBy(
        "low", "high", "value", F.expr(f"place div {tile_size}").alias("run")
    ).agg(
        F.min("place").alias("tile"),
        collect_list("fingerprint").alias("members"),
        bit_and("fingerprint").alias("common"),
        bit_and("fingerprint").bitwiseXOR(bit_or("fingerprint")).alias("varying"),
    )


def _find_edges(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that produce the same connected components as all pairs within ``max_distance``."""
    variants = tiles.select(
        "*", explode(sequence("low", "high")).alias("wildcard")
    ).select(
        "wildcard",
        F.expr("value & ~shiftleft(1L, wildcard)").alias("rest"),
        "tile",
        "common",
        "varying",
        getbit("value", "wildcard").alias("hidden"),
        (col("wildcard") == col("low")).alias("leading"),
    )
    # Segments one bit apart match only on that wildcard. Equal segments match on all of them, so use only the first.
    left_variants = variants.filter("hidden = 0 OR leading").alias("a")
    right_variants = variants.filter("hidden = 1 OR leading").alias("b")
    distance_lower_bound = F.expr(
        "bit_count((a.common ^ b.common) & ~(a.varying | b.varying))"
    )
    tile_pairs = (
        left_variants.join(right_variants, ["wildcard", "rest"])
        .filter("a.hidden < b.hidden OR a.hidden = b.hidden AND a.tile < b.tile")
        .filter(distance_lower_bound <= max_distance)
        .select(col("a.tile").alias("left_tile"), col("b.tile").alias("right_tile"))
    )
    members = tiles.select("tile", "members")
    cross_tile_pairs = tile_pairs.join(
        members.toDF("left_tile", "left"), "left_tile"
    ).join(members.toDF("right_tile", "right"), "right_tile")
    same_tile_pairs = members.filter(size("members") > 1).select("members", "members")
    candidates = cross_tile_pairs.select("left", "right").union(same_tile_pairs)
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance), "left long, right long"
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances between members of paired tiles and emit a spanning forest of the matches."""
    for batch in batches:
        left_sizes, right_sizes = (
            batch[side].value_lengths().to_numpy() for side in ("left", "right")
        )
        for chunk in slice_by_cost(
            left_sizes * right_sizes.astype(np.int64), _COMPARISON_BATCH_SIZE
        ):
            candidate_counts = np.repeat(right_sizes[chunk], left_sizes[chunk])
            candidate_starts = np.repeat(
                lengths_to_offsets(right_sizes[chunk])[:-1], left_sizes[chunk]
            )
            left = np.repeat(
                batch["left"][chunk].flatten().to_numpy(), candidate_counts
            )
            right = (
                batch["right"][chunk]
                .flatten()
                .to_numpy()[concat_ranges(candidate_starts, candidate_counts)]
            )
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            nodes, roots = find_local_roots(left[is_match], right[is_match])
            yield pa.record_batch(
                {"left": roots[nodes != roots], "right": nodes[nodes != roots]}
            )
