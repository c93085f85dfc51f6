"""A sharded inverted index of BM25 impacts, with intersection lists for frequently queried term pairs.

Each shard indexes a few megabytes of consecutive documents. It is built by the task that reads them and searched where
it is stored, so texts and postings are never shuffled, and a term that occurs in every document causes no data skew.

A term is a sequence of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    regexp_extract_all,
)

from riskloom.llm.batches import (
    slice_by_cost,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from riskloom.llm.words import ascii_lower, encode_utf8
from riskloom.runtime import checkpoint

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

# Each shard array is stored as a binary column. ``*_sizes`` split the lists that follow them by term or by pair.
# Lists refer to documents by their position in the shard.
_ARRAY_DTYPES = {
    "doc_ids": "<i8",
    "term_sizes": "<u2",
    "term_docs": "<u2",
    "impacts": "<u4",
    "pair_sizes": "<u2",
    "pair_docs": "<u2",
    "joint_maxima": "<u4",
}
_MAX_SHARD_DOCS = 32_768
_PROBE_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so scores do not depend on summation order. ``k1`` is in tenths and ``b`` in percent."""

    k1: int = 20
    b: int = 50

    def weights(self, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
        """Return the IDF weights, in thousandths, for the given document frequencies."""
        return np.floor(
            1000 * np.log((2.0 * n_docs + 2) / (2.0 * doc_freqs + 1))
        ).astype(np.int64)

    def length_factors(
        self, doc_lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Return the length normalisation factor for each document, in percent."""
        return np.array(
            [
                100 - self.b + self.b * n * n_docs // max(n_terms, 1)
                for n in doc_lengths.tolist()
            ],
            np.int64,
        )

    def impacts(self, term_freqs: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the impact of each term frequency: the fraction of the term's weight it scores, in millionths."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1 * length_factors)
        )


@dataclass(frozen=True, eq=False)
class LexicalIndex:
    """Index shards (one per row), the pairs with intersection lists, and the number of documents with any term."""

    shards: DataFrame
    pairs: Sequence[tuple[str, str]]
    scoring: Bm25
    n_docs: int


class Shard:
    """A view of a stored shard in which terms are addressed by vocabulary index and may have empty posting lists.

    For each pair, ``joint_maxima`` holds the maximum impact of the first term, of the second term, and of their sum,
    over the documents that contain both.
    """

    def __init__(self, row: dict[str, bytes], vocabulary: pa.Array):
        arrays = {
            name: np.frombuffer(row[name], dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        }
        self.doc_ids = arrays["doc_ids"]
        self._docs = arrays["term_docs"]
        self._impacts = arrays["impacts"]
        terms = pc.split_pattern(
            pa.array([row["terms"]], pa.large_binary()), " "
        ).values[:-1]
        term_indices = _find_term_indices(vocabulary, terms)
        offsets = lengths_to_offsets(arrays["term_sizes"])
        self._starts = offsets[term_indices]
        self.sizes = np.append(np.diff(offsets), 0)[term_indices]
        self.maxima = np.append(
            np.maximum.reduceat(self._impacts, offsets[:-1]), 0
        ).astype(np.int64)[term_indices]
        self._pair_starts = lengths_to_offsets(arrays["pair_sizes"])
        self._pair_docs = arrays["pair_docs"]
        self.joint_maxima = arrays["joint_maxima"].astype(np.int64).reshape(-1, 3)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents that contain a term, in ascending order, and the term's impact in each."""
        term_slice = slice(self._starts[term], self._starts[term] + self.sizes[term])
        return self._docs[term_slice], self._impacts[term_slice]

    def intersection(self, pair: int) -> np.ndarray:
        """Return the documents that contain both terms of a pair."""
        return self._pair_docs[self._pair_starts[pair] : self._pair_starts[pair + 1]]


def read_shards(
    batches: Iterable[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[Shard]:
    """Yield shards one at a time from the record batches of a stored index."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield Shard(batch.slice(row_index, 1).to_pylist()[0], vocabulary)


def extract_terms(text: str | Column) -> Column:
    """Return a text's terms in order, including duplicates. A null text yields an empty array."""
    return regexp_extract_all(
        ascii_lower(coalesce(text, lit(""))), lit(TERM_PATTERN), 0
    )


def find_frequent_pairs(
    query_log_df: DataFrame, limit: int = 50_000, max_distance: int = 3
) -> list[tuple[str, str]]:
    """Return the term pairs that most often co-occur within ``max_distance`` in the ``text`` of a query log.

    Pairs only tighten score bounds, so dropping those beyond ``limit`` can slow a search but never changes its results.
    """
    terms_df = query_log_df.select(
        explode(F.array(extract_terms("text"))).alias("terms")
    )
    pairs_col = expr(
        "zip_with(terms, slice(terms, gap + 1, size(terms)), (a, b) -> sort_array(array(a, b)))"
    )
    pairs_df = terms_df.withColumn(
        "gap", expr(f"explode(sequence(1, {max_distance}))")
    ).select(explode(pairs_col).alias("pair"))
    pair_counts_df = pairs_df.filter("pair[0] <> pair[1]").groupBy("pair").count()
    return [
        tuple(row.pair)
        for row in pair_counts_df.orderBy(desc("count"), "pair").take(limit)
    ]


def build_lexical_index(
    docs: DataFrame,
    pairs: Sequence[tuple[str, str]] = (),
    scoring: Bm25 = Bm25(),
    shard_bytes: int = 8 << 20,
) -> LexicalIndex:
    """Index every term of every ``text``, and store an intersection list for each of the ``pairs`` in every shard.

    A first pass computes the document and term counts that the impacts depend on. Rows with a null ``doc_id`` are
    dropped. A null or empty text has no terms and does not count as a document. Long texts are not truncated.
    Duplicate rows and rows that share an id are indexed as separate documents. Empty input yields an index with no
    shards. Other columns are ignored regardless of their names.
    """
    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), encode_utf8("text").alias("text")
    ).dropna()
    pair_terms = pa.array([term for pair in pairs for term in pair], pa.large_binary())
    pair_terms = docs.sparkSession.sparkContext.broadcast(pair_terms)

    def count_docs_and_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            doc_lengths, _ = _tokenize(batch["text"])
            yield pa.record_batch(
                {
                    "docs": [int(np.count_nonzero(doc_lengths))],
                    "terms": [int(doc_lengths.sum())],
                }
            )

    totals = (
        texts_df.select("text")
        .mapInArrow(count_docs_and_terms, "docs long, terms long")
        .groupBy()
        .sum()
        .first()
    )
    n_docs, n_terms = (total or 0 for total in totals)

    def build_shard(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_lengths, tokens = _tokenize(batch["text"])
        encoded = tokens.dictionary_encode()
        n_rows = batch.num_rows
        keys = encoded.indices.to_numpy().astype(np.int64) * n_rows + np.repeat(
            np.arange(n_rows), doc_lengths
        )
        keys, term_freqs = np.unique(keys, return_counts=True)
        term_ids, doc_indices = np.divmod(keys, n_rows)
        term_sizes = np.bincount(term_ids)
        impacts = scoring.impacts(
            term_freqs,
            scoring.length_factors(doc_lengths, n_docs, n_terms)[doc_indices],
        )
        pair_arrays = _intersect_postings(
            _find_term_indices(pair_terms.value, encoded.dictionary).reshape(-1, 2),
            term_sizes,
            keys,
            impacts,
            n_rows,
        )
        arrays = zip(
            _ARRAY_DTYPES.items(),
            (
                batch["doc_id"].to_numpy(),
                term_sizes,
                doc_indices,
                impacts,
                *pair_arrays,
            ),
        )
        row = {
            "terms": b" ".join(
                [*encoded.dictionary.to_numpy(zero_copy_only=False), b""]
            )
        }
        row |= {name: array.astype(dtype).tobytes() for (name, dtype), array in arrays}
        return pa.RecordBatch.from_pylist([row])

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = (
                pc.binary_length(batch["text"]).to_numpy()
                + shard_bytes // _MAX_SHARD_DOCS
                + 1
            )
            yield from (
                build_shard(batch[chunk]) for chunk in slice_by_cost(costs, shard_bytes)
            )

    shards_df = texts_df.mapInArrow(
        index_partition,
        ", ".join(f"{name} binary" for name in ("terms", *_ARRAY_DTYPES)),
    )
    return LexicalIndex(checkpoint(shards_df), pairs, scoring, n_docs)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the token count of each text and a flat array of all tokens."""
    texts = texts.to_pylist()
    normalized = b" ".join([*texts, b""]).translate(_NORMALIZATION_TABLE)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) == 0x20, prepend=True)
    )
    doc_lengths = np.diff(
        np.searchsorted(
            boundaries[::2], lengths_to_offsets([len(text) + 1 for text in texts])
        )
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(boundaries[1::2] - boundaries[::2])),
        pa.py_buffer(normalized.translate(None, b" ")),
    ]
    return doc_lengths, pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) // 2, buffers
    )


def _find_term_indices(terms: pa.Array, shard_terms: pa.Array) -> np.ndarray:
    """Return the index of each term in ``shard_terms``, or ``len(shard_terms)`` if it is missing."""
    return (
        pc.index_in(terms, value_set=shard_terms)
        .fill_null(len(shard_terms))
        .to_numpy()
        .astype(np.int64)
    )


def _intersect_postings(
    pairs: np.ndarray,
    term_sizes: np.ndarray,
    keys: np.ndarray,
    impacts: np.ndarray,
    n_docs: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return intersection sizes, documents and joint maxima, probing each pair's longer list with its shorter one."""
    offsets = lengths_to_offsets(term_sizes)
    term_sizes = np.append(term_sizes, 0)
    swapped = term_sizes[pairs[:, 0]] > term_sizes[pairs[:, 1]]
    shorter, longer = np.where(swapped[:, None], pairs[:, ::-1], pairs).T
    pair_sizes = np.zeros(len(pairs), np.int64)
    pair_docs = [keys[:0]]
    maxima = np.zeros((3, len(pairs)), np.int64)
    for chunk in slice_by_cost(term_sizes[shorter], _PROBE_BATCH_SIZE):
        pair_ids = np.repeat(
            np.arange(chunk.start, chunk.stop), term_sizes[shorter[chunk]]
        )
        short_pos = concat_ranges(offsets[shorter[chunk]], term_sizes[shorter[chunk]])
        probe_keys = keys[short_pos] + (longer - shorter)[pair_ids] * n_docs
        long_pos = np.minimum(keys.searchsorted(probe_keys), len(keys) - 1)
        is_match = keys[long_pos] == probe_keys
        pair_ids = pair_ids[is_match]
        short_pos = short_pos[is_match]
        long_pos = long_pos[is_match]
        pair_sizes += np.bincount(pair_ids, minlength=len(pairs))
        pair_docs.append(keys[short_pos] % n_docs)
        for running_max, values in zip(
            maxima,
            (
                impacts[short_pos],
                impacts[long_pos],
                impacts[short_pos] + impacts[long_pos],
            ),
        ):
            np.maximum.at(running_max, pair_ids, values)
    return (
        pair_sizes,
        np.concatenate(pair_docs),
        np.where(swapped, maxima[[1, 0, 2]], maxima).T,
    )
