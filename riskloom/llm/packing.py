"""Pack tokenized documents into sequences: greedy matching for large pieces, best-fit decreasing for small ones."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    struct,
)

from riskloom.llm.batches import (
    WorkerLocal,
    hash_partition_id,
    get_partition_count,
    get_task_count,
    slice_text_batches,
)
from riskloom.llm.tokenization import ID_TYPE, IdEncoder
from riskloom.llm.words import encode_utf8

# Per-row overhead added to the text size, so shards of very short texts also stay small.
_ROW_BYTES = 128

_SHARDS_PER_TASK = 2

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "salt": pa.int64(),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    *,
    payload: str | Column = "ids",
    shard_bytes: int = 12 << 20,
) -> DataFrame:
    """Bin-pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each document is tokenized and terminated with ``end_id``. Only documents longer than ``capacity`` are split, into
    full-length pieces and a remainder. Each piece has ``doc_id``, ``piece`` (its index), ``start`` (its token offset
    in the document), ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset``. Pieces are contiguous
    within a sequence.

    Pieces are hash-partitioned into shards of about ``shard_bytes`` of text, and each shard is packed independently.
    All shards have the same length distribution, so the overhead is about one sequence per shard. ``payload`` selects
    the column carried with each piece: its ``ids``, or an aliased scalar derived from them (such as a checksum) to
    avoid shuffling the token ids.

    A null or empty text produces only ``end_id``. All rows are packed, including duplicates and rows with null ids,
    because a mix repeats documents intentionally. Empty input returns no rows, and other columns are ignored
    regardless of name.
    """
    if capacity < 1:
        raise ValueError("a sequence must have room for a token")
    encoder = WorkerLocal(
        docs.sparkSession, IdEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Salt duplicate rows with their occurrence number in this task to spread them across shards.
        occurrences = Counter()
        for batch in slice_text_batches(batches):
            pieces = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.get().encode(batch["text"])
            ):
                checksum = crc32(ids)
                tokens = np.frombuffer(ids + eos_bytes, ID_TYPE)
                occurrences[doc_id, checksum] += 1
                for index, start in enumerate(range(0, len(tokens), capacity)):
                    piece = tokens[start : start + capacity]
                    pieces.append(
                        (
                            doc_id,
                            index,
                            start,
                            len(piece),
                            piece.tobytes(),
                            checksum + occurrences[doc_id, checksum],
                        )
                    )
            yield pa.RecordBatch.from_struct_array(pa.array(pieces, _PIECE_TYPE))

    def pack_shard(shard):
        order = pc.sort_indices(
            shard, [(name, "ascending") for name in shard.column_names]
        ).to_numpy()
        sequence_ids, offsets = np.empty((2, len(order)), np.int64)
        sequence_ids[order], offsets[order] = assign_pieces_to_bins(
            shard["length"].to_numpy()[order].tolist(), capacity
        )
        sequence_ids = sequence_ids * shard_count + shard["shard"][0].as_py()
        return (
            shard.drop_columns("shard")
            .append_column("sequence_id", [sequence_ids])
            .append_column("offset", [offsets])
        )

    text = make_valid_utf8(coalesce("text", lit("")))
    rows = docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    total_bytes = docs.agg(
        F.sum(F.length(encode_utf8("text")).cast("long") + _ROW_BYTES)
    ).first()[0]
    shard_count = get_partition_count(total_bytes, shard_bytes)
    pieces = rows.mapInArrow(tokenize_and_split, f"{_PIECE_SCHEMA}, salt long")
    shard_id = hash_partition_id(shard_count, "doc_id", "piece", "salt").cast("int")
    shards = pieces.select(
        "doc_id", "piece", "start", "length", payload, shard_id.alias("shard")
    )
    output_schema = (
        f"{shards.drop('shard').schema.toDDL()}, sequence_id long, offset long"
    )
    # Assign shards to tasks round-robin. With hashing, the busiest task would get more shards as the corpus grows.
    shards = shards.repartitionById(
        get_task_count(docs.sparkSession, shard_count, _SHARDS_PER_TASK), "shard"
    )
    return shards.groupBy("shard").applyInArrow(pack_shard, output_schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def assign_pieces_to_bins(
    lengths: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Return each piece's bin id and its offset within that bin.

    A bin fits at most two pieces longer than a third of the capacity, so these are paired greedily: the longest
    remaining piece opens a bin and is matched with the longest one that fits. The rest use best-fit decreasing.
    """
    bins = [0] * len(lengths)
    offsets = [0] * len(lengths)
    loads = []

    def add_to_bin(piece: int, bin_id: int | None) -> int:
        if bin_id is None:
            bin_id = len(loads)
            loads.append(0)
        bins[piece], offsets[piece] = bin_id, loads[bin_id]
        loads[bin_id] += lengths[piece]
        return bin_id

    large_pieces = _SizeIndex()
    bins_by_free_space = _SizeIndex()
    small_pieces = []
    for piece, length in enumerate(lengths):
        if 3 * length > capacity:
            large_pieces.add(length, piece)
        else:
            small_pieces.append(piece)

    while (piece := large_pieces.take_at_most(capacity)) is not None:
        bin_id = add_to_bin(piece, None)
        if (
            paired_piece := large_pieces.take_at_most(capacity - lengths[piece])
        ) is not None:
            add_to_bin(paired_piece, bin_id)
        bins_by_free_space.add(capacity - loads[bin_id], bin_id)
    for piece in sorted(small_pieces, key=lambda piece: -lengths[piece]):
        bin_id = add_to_bin(piece, bins_by_free_space.take_at_least(lengths[piece]))
        bins_by_free_space.add(capacity - loads[bin_id], bin_id)
    return bins, offsets


class _SizeIndex:
    """Sorted multimap from size to items. The key count is bounded by the bin capacity, regardless of item count."""

    def __init__(self):
        self._sizes: list[int] = []
        self._items: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, item: int) -> None:
        if not self._items[size]:
            insort(self._sizes, size)
        self._items[size].append(item)

    def take_at_most(self, size: int) -> int | None:
        return self._take(bisect_right(self._sizes, size) - 1)

    def take_at_least(self, size: int) -> int | None:
        return self._take(bisect_left(self._sizes, size))

    def _take(self, index: int) -> int | None:
        if not 0 <= index < len(self._sizes):
            return None
        items = self._items[self._sizes[index]]
        if len(items) == 1:
            del self._sizes[index]
        return items.pop()
