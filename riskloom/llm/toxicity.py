"""Compression-based toxicity scoring: a window is flagged if the toxic dictionary compresses it better.

Toxic text consists mostly of ordinary words. Dictionaries trained on the raw text of each class would hold the same
common words, and sampling noise would outweigh the few discriminative ones. Two preprocessing steps address this:

- Text is encoded as word *stems* (``idio``, ``idiot``, and ``idiot`` as a whole word), each hashed to eight bytes.
  The compressor then matches only word prefixes, and short words carry as much weight as long ones.
- Each zstandard dictionary is trained on its class's text, excluding stems that are as common in the other class.

A window's *gain* is its compressed size with the ordinary dictionary minus its size with the toxic one. A window is
a *hit* if its gain reaches a threshold. That threshold, and the logistic regression that maps a document's hits to
its score, are calibrated on held-out texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from riskloom.llm.batches import (
    TEXT_SLICE_BYTES,
    slice_by_cost,
    lengths_to_offsets,
    concat_ranges,
)

# Stem length range in bytes. A shorter word is a single stem; a longer word is split and treated as several words.
SHORTEST_STEM, LONGEST_STEM = 4, 16

# A stem is typical of a class if the log-likelihood ratio of "TYPICAL_RATIO times as frequent in that class" to
# "equally frequent in both" is at least TYPICAL_EVIDENCE.
TYPICAL_RATIO, TYPICAL_EVIDENCE = 30, 7.0

CALIBRATION_FOLDS = 5
GAIN_THRESHOLDS = (2, 4, 7, 10, 14, 20)

# Hits are summed over rolling spans of this many windows, so a toxic passage is not diluted in a long document.
WINDOWS_PER_SPAN = 12

# Prior log odds that a text is toxic.
PRIOR_LOG_ODDS = -3.0

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# A fixed pseudorandom value per (position in stem, byte) pair. A stem's code is the sum of its bytes' values.
_BYTE_CODES = np.array(
    [xxh3_64_intdigest(i.to_bytes(2)) for i in range(LONGEST_STEM * 256)], "<u8"
)

# The lowest bit of a code marks the shortest stem of a word.
_WORD_START = 1

# Zstandard leaves a block uncompressed unless it can save several bytes, and skips matching in a block's last bytes.
_PADDING = bytes(64)

# The Zstandard trainer needs at least this many samples, so smaller sets are re-split to reach it.
_MIN_SAMPLES = 8


@dataclass(frozen=True)
class ToxicityModel:
    """Two zstandard dictionaries, the window size in words, the gain threshold, and the calibration coefficients."""

    toxic: bytes
    ordinary: bytes
    window: int
    min_gain: int
    coefficients: tuple[float, ...]

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return the probability that each text is toxic, based on all its windows."""
        gains = _compute_compression_gains(
            self.toxic, self.ordinary, _encode_texts(texts, self.window)
        )
        return _sigmoid(
            _build_calibration_features(gains, self.min_gain) @ self.coefficients
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 3000,
    sample_bytes: int = 6 << 20,
    window: int = 16,
    dictionary_bytes: int = 1 << 16,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses a hash-based sample of at most ``sample_rows`` documents and ``sample_bytes`` of text per class,
    skipping documents larger than a tenth of ``sample_bytes``. Near-duplicates are removed, since a heavily
    duplicated text would otherwise make all its words typical of its class.

    Null labels and texts are ignored, and an id with conflicting labels is treated as toxic. If a class has no
    examples, every text gets the same score: close to the only observed label, or 0.05 if there are no labels.
    """
    sample = _sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
    toxic = np.array([label for _, label in sample], bool)
    encoded = list(_encode_texts([text for text, _ in sample], window))

    corpus, folds, gains = (
        _StemCorpus(encoded, toxic),
        np.arange(len(sample)) % CALIBRATION_FOLDS,
        [],
    )
    for fold in range(CALIBRATION_FOLDS):
        gains += _compute_compression_gains(
            *corpus.dictionaries(folds != fold, dictionary_bytes),
            encoded[fold::CALIBRATION_FOLDS],
        )
    targets = toxic[np.argsort(folds, kind="stable")]
    fits = {
        min_gain: _fit_logistic_regression(
            _build_calibration_features(gains, min_gain), targets
        )
        for min_gain in GAIN_THRESHOLDS
    }
    min_gain = min(fits, key=fits.get)
    return ToxicityModel(
        *corpus.dictionaries(folds >= 0, dictionary_bytes),
        window,
        min_gain,
        fits[min_gain][1],
    )


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Return a column of scores from 0 to 1 that depend only on the text. Null and empty texts score as clean."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()), pa.float64())

    return arrow_udf(score, "double")(make_valid_utf8(text))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged.

    Each row is scored independently on its full text, so duplicates are kept or dropped together. Empty input
    returns no rows.
    """
    return docs.filter(toxicity_score(model) < threshold)


@dataclass(frozen=True)
class _EncodedText:
    """A text's stem codes and the offsets of its window boundaries within them."""

    codes: np.ndarray
    edges: np.ndarray

    def counted(self) -> np.ndarray:
        """Return the stem codes used for training, counting each distinct word once."""
        starts = np.flatnonzero(self.codes & _WORD_START)
        lengths = np.diff(starts, append=len(self.codes))
        unique_indices = np.unique(self.codes[starts + lengths - 1], return_index=True)[
            1
        ]
        return self.codes[
            concat_ranges(starts[unique_indices], lengths[unique_indices])
        ]


def _words(text: str | None) -> list[bytes]:
    return (text or "").casefold().encode().translate(_PUNCTUATION_TO_SPACE).split()


def _encode_texts(texts: Sequence[str | None], window: int) -> Iterator[_EncodedText]:
    for batch_slice in slice_by_cost(
        np.array([len(text or "") for text in texts]), TEXT_SLICE_BYTES // 8
    ):
        words_per_text = [_words(text) for text in texts[batch_slice]]
        data = np.frombuffer(
            b"".join(b" ".join(words) + b" " for words in words_per_text if words),
            np.uint8,
        )
        word_ends = np.flatnonzero(data == 0x20) + 1
        positions = concat_ranges(0, np.diff(word_ends, prepend=0)) % LONGEST_STEM
        byte_codes = _BYTE_CODES[positions * 256 + data]
        sums = np.cumsum(byte_codes)
        ends = np.flatnonzero(
            (positions >= SHORTEST_STEM - 1) | (data == 0x20) & (positions > 0)
        )
        codes = (sums[ends] - (sums - byte_codes)[ends - positions[ends]]) << 1 | (
            positions[ends] < SHORTEST_STEM
        )
        word_edges = np.searchsorted(ends, np.concatenate([[0], word_ends]))
        for start, end in pairwise(
            lengths_to_offsets([len(words) for words in words_per_text]).tolist()
        ):
            edges = np.append(word_edges[start:end:window], word_edges[end])
            yield _EncodedText(codes[edges[0] : edges[-1]], edges - edges[0])


def _compute_compression_gains(
    toxic: bytes, ordinary: bytes, texts: Iterable[_EncodedText]
) -> list[np.ndarray]:
    """Return the bytes saved by the toxic dictionary relative to the ordinary one, per text and window."""
    compress_toxic = _build_compressor(toxic).compress
    compress_ordinary = _build_compressor(ordinary).compress
    baseline = len(compress_ordinary(_PADDING)) - len(compress_toxic(_PADDING))
    gains = []
    for text in texts:
        data, edges = text.codes.tobytes(), text.edges * text.codes.itemsize
        windows = [
            data[start:end] + _PADDING for start, end in pairwise(edges.tolist())
        ]
        gains.append(
            np.array(
                [len(compress_ordinary(w)) - len(compress_toxic(w)) for w in windows],
                int,
            )
            - baseline
        )
    return gains


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST,
        window_log=20,
        hash_log=18,
        chain_log=17,
        search_log=4,
        min_match=6,
    )
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=params
    )


class _StemCorpus:
    """The training stems of all sampled texts, concatenated and mapped to integer ids."""

    def __init__(self, texts: Sequence[_EncodedText], toxic: np.ndarray):
        codes_per_text = [text.counted() for text in texts]
        self._codes = np.concatenate([np.empty(0, np.uint64), *codes_per_text])
        self._codes.sort()
        self._codes = np.delete(
            self._codes, np.flatnonzero(self._codes[1:] == self._codes[:-1])
        )
        self._toxic = toxic
        self._lengths = np.array([len(codes) for codes in codes_per_text], int)
        stem_ids = (
            self._codes.searchsorted(codes).astype(np.int32) for codes in codes_per_text
        )
        self._numbers = np.concatenate([np.empty(0, np.int32), *stem_ids])

    def dictionaries(self, train_mask: np.ndarray, max_bytes: int) -> list[bytes]:
        """Train the toxic and ordinary dictionaries on each class's typical stems in the ``train_mask`` texts.

        If a word shares a prefix with a typical word of the other class, its stems count as typical from the point
        where the two diverge.
        """
        class_masks = [
            np.repeat(train_mask & (self._toxic == label), self._lengths)
            for label in (True, False)
        ]
        class_counts = [
            np.bincount(self._numbers[mask], minlength=len(self._codes))
            for mask in class_masks
        ]
        totals = sum(class_counts)
        log_likelihood_ratios = [
            counts * np.log(TYPICAL_RATIO)
            - totals
            * np.log1p((TYPICAL_RATIO - 1) * counts.sum() / max(totals.sum(), 1))
            for counts in class_counts
        ]
        dictionaries = []
        for mask, class_llr, other_llr in zip(
            class_masks, log_likelihood_ratios, reversed(log_likelihood_ratios)
        ):
            follows_other_class = np.roll(
                (other_llr >= TYPICAL_EVIDENCE)[self._numbers], 1
            )
            diverges = (
                follows_other_class
                & ((other_llr < 0) & (self._codes & _WORD_START == 0))[self._numbers]
            )
            typical = np.flatnonzero(
                mask & ((class_llr >= TYPICAL_EVIDENCE)[self._numbers] | diverges)
            )
            samples = np.split(
                self._codes[self._numbers[typical]],
                typical.searchsorted(lengths_to_offsets(self._lengths)),
            )
            dictionaries.append(
                _train_dictionary(
                    [sample.tobytes() for sample in samples if len(sample)], max_bytes
                )
            )
        return dictionaries


def _train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary of up to ``max_bytes``, or concatenate the samples if they already fit."""
    if sum(map(len, samples)) <= max_bytes:
        return b"".join(samples) + _PADDING[:8]
    if len(samples) < _MIN_SAMPLES:
        codes = np.frombuffer(b"".join(samples), _BYTE_CODES.dtype)
        samples = [chunk.tobytes() for chunk in np.array_split(codes, _MIN_SAMPLES)]
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, f=22, split_point=1.0, dict_id=1 << 15
    ).as_bytes()


def _build_calibration_features(
    gains: Sequence[np.ndarray], min_gain: int
) -> np.ndarray:
    """Build one feature row per text: intercept, maximum hits per span, maximum gain per span, and hit rate."""
    features = np.zeros((len(gains), 4))
    features[:, 0] = 1
    for row, gain in zip(features, gains):
        hits = gain >= min_gain
        if hits.any():
            span_maxima = [
                np.convolve(values, np.ones(WINDOWS_PER_SPAN)).max()
                for values in (hits, hits * gain / 8)
            ]
            row[1:] = *np.log1p(span_maxima), 4 * np.sqrt(hits.mean())
    return features


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: np.ndarray, toxic: np.ndarray, penalty: float = 0.3
) -> tuple[float, tuple[float, ...]]:
    """Fit by damped Newton steps with a weak L2 penalty towards the prior; return the log loss and coefficients."""
    prior = np.eye(features.shape[1])[0] * PRIOR_LOG_ODDS
    coefficients = np.zeros(len(prior))
    for _ in range(60):
        probs = _sigmoid(features @ coefficients)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + penalty * np.eye(len(prior))
        gradient = features.T @ (probs - toxic) + penalty * (coefficients - prior)
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    loss = np.logaddexp(0, np.where(toxic, -1, 1) * (features @ coefficients)).sum()
    return float(loss), tuple(coefficients.tolist())


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[tuple[str, bool]]:
    """Sample at most ``max_rows`` texts and ``max_bytes`` per class, sorted by class, with near-duplicates removed."""
    labelled = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") > 0).alias("toxic")
    )
    labelled = labelled.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
        "draw", xxhash64("doc_id")
    )
    ordinary, toxic = (
        labelled.filter(col("toxic") == label).orderBy("draw").limit(max_rows)
        for label in (False, True)
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(ordinary.union(toxic)), "doc_id"
    )
    texts = texts.filter(octet_length("text") <= max_bytes // 10).dropDuplicates(
        ["doc_id"]
    )
    cumulative_bytes = F.sum(octet_length("text")).over(
        Window.partitionBy("toxic").orderBy("draw")
    )
    sample = texts.withColumn("so_far", cumulative_bytes).filter(
        col("so_far") <= max_bytes
    )

    deduplicated = {}
    for label, _, text in sorted(
        sample.select("toxic", "draw", make_valid_utf8("text")).collect()
    ):
        deduplicated.setdefault((label, _min_shingle_hash(text)), (text, label))
    return list(deduplicated.values())


def _min_shingle_hash(text: str, length: int = 5) -> int:
    """Return the MinHash of a text's word shingles, which near-duplicates are likely to share."""
    words = _words(text)
    return min(
        xxh3_64_intdigest(b" ".join(words[i : i + length]))
        for i in range(max(len(words) - length, 0) + 1)
    )
