"""Substring deduplication, using a count-min sketch to prefilter candidate word windows.

A sketch that can distinguish unique windows from duplicates must grow with the corpus, so it is never broadcast.
It is hash-partitioned into *shards*, documents are partitioned into *blocks*, and the two exchange packed messages:

1. Each block sketches its windows and sends each shard a sparse partial sketch: a four-byte hash and a count per entry.
2. Each shard merges the partial sketches and tells each block which of its windows have an estimated count of two
   or more. The sketch never underestimates, so no duplicates are missed.
3. Only those candidates are grouped exactly, first within the block and then within the shard, by a 128-bit digest
   of their words. A false positive ends up alone in its group and is kept.
4. Each block removes the windows that are not the first occurrence in their group.

A block sends a window to its owning shard once, however often it occurs. Texts are shuffled into blocks once, and
steps 1, 3 and 4 reuse that exchange. Rows are assigned to blocks by id; only rows whose shared id would exceed the
block size are sorted first and spread across dedicated blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from riskloom.llm.batches import (
    hash_partition_id,
    get_partition_count,
    concat_ranges,
    get_task_count,
)
from riskloom.llm.parcels import ShuffleCodec
from riskloom.llm.words import Words
from riskloom.operators.ordering import running_totals
from riskloom.runtime import materialize

BLOCKS_PER_SHARD = 3
BLOCKS_PER_TASK = 4

# Per-row overhead added to the text size, so that blocks of very short texts also stay small.
_ROW_BYTES = 64

_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
)
_SPANS_TYPE = pa.list_(
    pa.field("element", pa.struct([("start", pa.int64()), ("end", pa.int64())]))
)


@dataclass(frozen=True)
class CountMinConfig:
    """Count-min sketch dimensions. The defaults give about one false positive per 400 unique windows."""

    depth: int = 4
    counters_per_entry: float = 4.0

    def estimates(self, addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Merge sparse sketches row by row and return the minimum counter value for each entry."""
        width = max(1, int(self.counters_per_entry * len(addresses)))
        counts = counts.astype(np.uint32)
        min_counts = np.full(len(addresses), np.iinfo(np.uint32).max, np.uint32)
        for multiplier in (
            np.random.default_rng(0).integers(0, 2**64, self.depth, np.uint64) | 1
        ):
            buckets = (((addresses * multiplier) >> 32) * width >> 32).view(np.int64)
            counters = np.zeros(width, np.uint32)
            np.add.at(counters, buckets, counts)
            np.minimum(min_counts, counters[buckets], out=min_counts)
        return min_counts


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    *,
    block_bytes: int = 4 << 20,
    sketch: CountMinConfig = CountMinConfig(),
) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document, and are matched against the original
    input. All rows and columns are returned. ``text`` keeps its whitespace, except within and directly after removed
    passages. Adds ``n_words``, ``n_removed`` and ``removed`` (half-open ranges of word indices), replacing any
    existing columns with those names.

    Null texts, empty texts and texts shorter than the window are unchanged. Rows that share an id are treated as
    consecutive documents ordered by text hash, so a duplicate row is handled like any other copy. Null ids sort first.

    Each task needs memory of about 40 times ``block_bytes``, or 40 times its longest text. Task and message counts
    grow with the number of blocks, and very large block counts add a relay stage to each exchange.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    input_cols = [
        name for name in docs.columns if name.lower() not in added_schema.names
    ]
    # Alias passthrough columns by position to avoid name collisions.
    aliases = {
        col: col.lower() if col.lower() in ("doc_id", "text") else f"_{i}"
        for i, col in enumerate(input_cols)
    }
    df = docs.drop(*added_schema.names).toDF(*aliases.values())
    df = df.withColumns(
        {"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("binary")}
    )

    assigned_df, num_blocks = _assign_blocks(df, block_bytes)
    num_tasks = get_task_count(docs.sparkSession, num_blocks, BLOCKS_PER_TASK)
    blocks = assigned_df.repartition(num_tasks, "block").groupBy("block")
    layout = _WindowLayout(window, num_blocks)

    messages = blocks.applyInArrow(
        partial(_sketch_block, layout), layout.sketches.schema
    )
    sketches = layout.sketches.deliver(messages, num_tasks)
    messages = sketches.applyInArrow(
        partial(_merge_sketches, layout, sketch), layout.suspects.schema
    )
    sketch_hits = layout.suspects.deliver(messages, num_tasks)
    messages = blocks.cogroup(sketch_hits).applyInArrow(
        partial(_group_in_block, layout), layout.candidates.schema
    )
    candidates = layout.candidates.deliver(messages, num_tasks)
    messages = candidates.applyInArrow(
        partial(_group_in_shard, layout), layout.repeats.schema
    )
    duplicates = layout.repeats.deliver(messages, num_tasks)
    result = blocks.cogroup(duplicates).applyInArrow(
        partial(_remove_duplicate_spans, layout),
        StructType([*df.schema, *added_schema]),
    )
    return result.withColumn("text", F.col("text").cast("string")).toDF(
        *input_cols, *added_schema.names
    )


def _assign_blocks(df: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Add ``block`` and ``tie`` (a tiebreaker for rows sharing an id), and return the result with the block count.

    Rows with the same id go either to a single block or to blocks numbered in their sort order.
    """
    row_bytes = coalesce(length("text"), lit(0)).cast("long") + _ROW_BYTES
    is_oversized = (count("*") > 1) & (F.sum(row_bytes) > block_bytes)
    id_sizes = materialize(
        df.groupBy("doc_id").agg(
            F.sum(row_bytes).alias("weight"), is_oversized.alias("overfull")
        )
    )
    total_bytes, skewed_bytes = id_sizes.agg(
        F.sum("weight"), F.sum(when(F.col("overfull"), F.col("weight")))
    ).first()
    num_blocks = get_partition_count(total_bytes, block_bytes)
    df = df.withColumns(
        {"tie": xxhash64("text"), "block": hash_partition_id(num_blocks, "doc_id")}
    )
    if not skewed_bytes:
        return df, num_blocks

    skewed_ids = materialize(
        id_sizes.filter("overfull").select(F.col("doc_id").alias("crowded_id"))
    )
    is_skewed = F.col("doc_id").eqNullSafe(F.col("crowded_id"))
    skewed_df = df.join(skewed_ids, is_skewed, "left_semi").withColumn(
        "copy", monotonically_increasing_id()
    )
    cumulative_df = running_totals(
        materialize(skewed_df), [], ["doc_id", "tie", "copy"], {"weight": row_bytes}
    )
    rebalanced_df = cumulative_df.withColumn(
        "block", expr(f"{num_blocks} + cum_weight div {block_bytes}")
    )
    assigned_df = df.join(skewed_ids, is_skewed, "left_anti").union(
        rebalanced_df.select(df.columns)
    )
    return assigned_df, num_blocks + skewed_bytes // block_bytes + 1


class _WindowLayout:
    """Word windowing and codecs for block/shard exchanges. Window starts are word indices within a block."""

    def __init__(self, window: int, blocks: int):
        self.window = window
        self.slabs = get_partition_count(blocks, BLOCKS_PER_SHARD)
        self.sketches = ShuffleCodec({"addresses": "u4", "counts": "u1"}, self.slabs)
        self.suspects = ShuffleCodec({"addresses": "u4"}, blocks)
        self.candidates = ShuffleCodec(
            {"digests": "(2,)u8", "doc_ids": "i8", "starts": "u4", "settled": "?"},
            self.slabs,
        )
        self.repeats = ShuffleCodec({"starts": "u4"}, blocks)

    def windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start index and its digest as two 64-bit halves."""
        starts = concat_ranges(
            words.first, np.maximum(words.counts - self.window + 1, 0)
        )
        digests = np.fromiter(
            map(xxh3_128_digest, words.phrases(starts, self.window)), "S16", len(starts)
        )
        return starts, digests.view(np.uint64).reshape(-1, 2)

    def sketch_keys(self, digests: np.ndarray) -> np.ndarray:
        """Pack each window's shard id into the upper 32 bits of a key and its sketch address into the lower 32."""
        return (digests[:, 0] % self.slabs) << 32 | digests[:, 1] >> 32

    def passages(
        self, words: Words, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Merge overlapping or adjacent windows into ``(row, start, end)`` spans of row-relative word indices."""
        starts = np.sort(starts).astype(np.int64)
        rows = words.text_of(starts)
        starts -= words.first[rows]
        is_start = (np.diff(rows, prepend=-1) != 0) | (
            np.diff(starts, prepend=0) > self.window
        )
        return zip(
            rows[is_start].tolist(),
            starts[is_start].tolist(),
            (starts[np.roll(is_start, -1)] + self.window).tolist(),
        )


def _sketch_block(layout, block):
    """Step 1: build a block's sparse sketch. Counts are capped at two, which is enough to detect duplicates."""
    _, digests = layout.windows(_words(block))
    keys, counts = np.unique(layout.sketch_keys(digests), return_counts=True)
    counts = np.minimum(counts, 2).astype(np.uint8)
    return layout.sketches.send(
        block["block"][0].as_py(),
        keys >> 32,
        addresses=keys.astype(np.uint32),
        counts=counts,
    )


def _merge_sketches(layout, sketch, parcels):
    """Step 2: merge a shard's partial sketches and send candidate addresses back to their source blocks."""
    block_ids, addresses, counts = layout.sketches.open(parcels)
    is_candidate = sketch.estimates(addresses, counts) >= 2
    return layout.suspects.send(
        parcels["to"][0].as_py(),
        block_ids[is_candidate],
        addresses=addresses[is_candidate],
    )


def _group_in_block(layout, block, parcels):
    """Step 3a: find duplicates within a block. These need no further check, so they are spread evenly across shards."""
    block = _sort_block(block)
    words = _words(block)
    starts, digests = layout.windows(words)
    shard_ids, addresses = layout.suspects.open(parcels)
    candidate_keys = shard_ids.astype(np.uint64) << 32 | addresses
    is_candidate = pc.is_in(
        layout.sketch_keys(digests), pa.array(candidate_keys)
    ).to_numpy(zero_copy_only=False)
    starts = starts[is_candidate]
    digests = digests[is_candidate]
    is_local_duplicate = _is_duplicate(digests, starts)
    return layout.candidates.send(
        block["block"][0].as_py(),
        np.where(is_local_duplicate, starts.astype(np.uint64), digests[:, 0])
        % layout.slabs,
        digests=np.where(is_local_duplicate[:, None], 0, digests),
        doc_ids=block["doc_id"]
        .fill_null(np.iinfo(np.int64).min)
        .to_numpy()[words.text_of(starts)],
        starts=starts.astype(np.uint32),
        settled=is_local_duplicate,
    )


def _group_in_shard(layout, parcels):
    """Step 3b: find duplicates across blocks.

    Unresolved windows with the same digest come from different blocks, so the block id breaks ``doc_id`` ties.
    """
    block_ids, digests, doc_ids, starts, is_local_duplicate = layout.candidates.open(
        parcels
    )
    is_duplicate = is_local_duplicate.copy()
    unresolved = ~is_local_duplicate
    is_duplicate[unresolved] = _is_duplicate(
        digests[unresolved], doc_ids[unresolved], block_ids[unresolved]
    )
    return layout.repeats.send(
        parcels["to"][0].as_py(), block_ids[is_duplicate], starts=starts[is_duplicate]
    )


def _remove_duplicate_spans(layout, block, parcels):
    """Step 4: remove duplicate spans from a block's texts and append the word counts and removed ranges."""
    block = _sort_block(block).drop_columns(["block", "tie"])
    words = _words(block)
    texts = block["text"].to_pylist()
    removed_spans = [[] for _ in texts]
    for row, start, end in layout.passages(words, layout.repeats.open(parcels)[1]):
        removed_spans[row].append((start, end))
    for row, spans in enumerate(removed_spans):
        if spans:
            offsets = [
                0,
                *(
                    words.byte_offset(row, word_index)
                    for span in spans
                    for word_index in span
                ),
                None,
            ]
            texts[row] = b"".join(
                texts[row][begin:end] for begin, end in zip(offsets[::2], offsets[1::2])
            )
    return (
        block.set_column(
            block.column_names.index("text"),
            "text",
            pa.array(texts, block["text"].type),
        )
        .append_column("n_words", pa.array(words.counts))
        .append_column(
            "n_removed",
            pa.array(
                [sum(end - start for start, end in spans) for spans in removed_spans]
            ),
        )
        .append_column("removed", pa.array(removed_spans, _SPANS_TYPE))
    )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block into corpus order, which must be identical in every task that reads it."""
    return block.sort_by(
        [(name, "ascending") for name in ("doc_id", "tie", "text")],
        null_placement="at_start",
    )


def _words(block: pa.Table) -> Words:
    return Words(block["text"].fill_null(b"").to_pylist())


def _is_duplicate(digests: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Flag all but the first occurrence of each digest, ordered by ``sort_keys`` (most significant first)."""
    order = np.lexsort((*reversed(sort_keys), digests[:, 1], digests[:, 0]))
    sorted_digests = digests[order]
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order[1:]] = (sorted_digests[1:] == sorted_digests[:-1]).all(axis=1)
    return is_duplicate
