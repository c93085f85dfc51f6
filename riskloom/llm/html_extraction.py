"""Extract the main text of web pages with a tree-structured model trained on labelled pages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    concat,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from riskloom.llm.batches import TEXT_SLICE_BYTES, slice_by_cost
from riskloom.llm.dom import INLINE, NEW_BLOCK, TEXT, DomForest
from riskloom.llm.page_features import build_vocabulary, extract_node_features
from riskloom.llm.tree_model import content_marginals, fit_weights


@dataclass(frozen=True)
class ContentModel:
    """A trained content classifier: its vocabulary of tags and name tokens, and the weights of its potentials."""

    vocabulary: dict[str, int]
    weights: np.ndarray

    def _judge(self, pages: Sequence[str | None]) -> tuple[DomForest, np.ndarray]:
        forest = DomForest.parse(pages)
        return forest, content_marginals(
            forest, extract_node_features(forest, self.vocabulary), self.weights
        )

    def main_texts(
        self, pages: Sequence[str | None], threshold: float = 0.5
    ) -> pa.Array:
        """Return each page's text runs with a content probability of at least ``threshold``, one block per line."""
        forest, marginals = self._judge(pages)
        content_nodes = np.flatnonzero((forest.tags == TEXT) & (marginals >= threshold))
        return pa.array(
            map(
                forest.joined,
                np.split(
                    content_nodes, np.searchsorted(content_nodes, forest.roots[1:])
                ),
            ),
            pa.string(),
        )

    def blocks(self, pages: Sequence[str | None]) -> pa.ListArray:
        """Return the ``text`` and content ``probability`` of every block, or text run within a block, for each page."""
        forest, marginals = self._judge(pages)
        leaves = np.flatnonzero(forest.tags == TEXT)
        texts = pa.array([forest.texts[leaf] for leaf in leaves.tolist()], pa.string())
        blocks = pa.StructArray.from_arrays(
            [texts, marginals[leaves]], ["text", "probability"]
        )
        return pa.ListArray.from_arrays(
            np.append(np.searchsorted(leaves, forest.roots), len(leaves)), blocks
        )


def train_content_model(
    labelled_df: DataFrame,
    *,
    sample_pages: int = 600,
    page_bytes: int = 1 << 18,
    vocabulary_size: int = 5000,
    steps: int = 120,
) -> ContentModel:
    """Train a content model on pages with ``html`` and ground-truth ``main_text`` (one block per line).

    Training uses a hash-based sample of up to ``sample_pages`` pages, each no larger than ``page_bytes``. Rows with
    a null in either column are ignored. Raises ``ValueError`` if no rows remain.
    """
    eligible_df = labelled_df.select("html", "main_text").filter(
        octet_length(concat("html", "main_text")) <= page_bytes
    )
    sample = sorted(sample_by_hash(eligible_df, sample_pages).collect())
    if not sample:
        raise ValueError("there is no labelled page to train on")
    forest = DomForest.parse(html for html, _ in sample)
    vocabulary = build_vocabulary(forest, vocabulary_size)
    labels = _label_nodes(forest, [main_text for _, main_text in sample])
    return ContentModel(
        vocabulary,
        fit_weights(forest, extract_node_features(forest, vocabulary), labels, steps),
    )


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct rows. Only hashes are ranked, so tasks need not send their top rows in full."""
    hashed_df = df.select(xxhash64("*").alias("draw"), struct("*").alias("row"))
    sampled_hashes_df = broadcast(
        hashed_df.select("draw").distinct().orderBy("draw").limit(size)
    )
    return (
        hashed_df.join(sampled_hashes_df, "draw", "left_semi")
        .dropDuplicates(["draw"])
        .select("row.*")
    )


def _apply_page_udf(
    predict_fn: Callable[[list], pa.Array], data_type: str, html: str | Column
) -> Column:
    def apply(pages: pa.Array) -> pa.Array:
        sizes = np.array([len(page or "") for page in pages.to_pylist()])
        return pa.concat_arrays(
            [
                predict_fn(pages[chunk].to_pylist())
                for chunk in slice_by_cost(sizes, TEXT_SLICE_BYTES)
            ]
        )

    return arrow_udf(apply, data_type)(make_valid_utf8(html))


def score_blocks(model: ContentModel, html: str | Column = "html") -> Column:
    """Return a page's blocks, split at named inline elements, as an ordered ``(text, probability)`` array column."""
    return _apply_page_udf(
        model.blocks, "array<struct<text: string, probability: double>>", html
    )


def extract_main_text(
    pages_df: DataFrame, model: ContentModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``text`` with all text in ``html`` whose content probability is at least ``threshold``.

    The output has one block per line. Character references are decoded. Within a block, whitespace and single line
    breaks collapse to one space; two consecutive line breaks end the block. Scripts, styles, controls and hidden
    elements are excluded, and malformed markup is repaired.

    A null or empty page yields an empty string, and empty input yields no rows. Every row, including duplicates, is
    processed independently without a shuffle. Other columns are preserved regardless of their names.
    """
    return pages_df.withColumn(
        "text",
        _apply_page_udf(
            lambda batch: model.main_texts(batch, threshold), "string", "html"
        ),
    )


def _label_nodes(forest: DomForest, main_texts: Sequence[str]) -> np.ndarray:
    """Label each node 1 if it contains part of its page's main text, and 0 otherwise.

    Lines are aligned with the blocks in order, since a teaser elsewhere on the page may duplicate a line.
    """
    is_content = np.zeros(len(forest.parents))
    leaves = np.flatnonzero(forest.tags == TEXT)
    for page_leaves, main_text in zip(
        np.split(leaves, np.searchsorted(leaves, forest.roots[1:])), main_texts
    ):
        lines = [" ".join(line.split()) for line in main_text.split("\n")]
        blocks = np.split(
            page_leaves, np.flatnonzero(forest.separators[page_leaves] == NEW_BLOCK)
        )[1:]
        blocks = [_match_text_runs(forest, runs, lines) for runs in blocks]
        alignment = SequenceMatcher(
            None, [forest.joined(runs) for runs in blocks], lines, autojunk=False
        )
        for start, _, length in alignment.get_matching_blocks():
            for runs in blocks[start : start + length]:
                is_content[runs] = 1
    return (forest.subtree_sums(is_content) > 0).astype(int)


def _match_text_runs(
    forest: DomForest, runs: np.ndarray, lines: Sequence[str]
) -> np.ndarray:
    """Return a block's text runs, excluding those of one or all inline elements if needed to match a line."""
    parents = forest.parents[runs]
    is_inline = forest.tags[parents] == INLINE
    candidates = [
        runs,
        *(runs[parents != parent] for parent in np.unique(parents[is_inline])),
        runs[~is_inline],
    ]
    return next(
        (
            candidate
            for candidate in candidates
            if len(candidate) and forest.joined(candidate) in lines
        ),
        runs,
    )
