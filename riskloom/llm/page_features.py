"""Extract DOM node features for the content model: tags, name tokens and subtree text statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from riskloom.llm.dom import INLINE, NEW_BLOCK, TEXT, DomForest

_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")


@dataclass(frozen=True)
class NodeFeatures:
    """Feature matrix with one row per node: dense ``measures``, then sparse indicators at ``(nodes[i], terms[i])``."""

    measures: np.ndarray
    nodes: np.ndarray
    terms: np.ndarray
    width: int
    page_shares: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        sparse_product = np.bincount(
            self.nodes, weights[self.terms], len(self.measures)
        )
        return self.measures @ weights[: self.measures.shape[1]] + sparse_product

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        result = np.bincount(self.terms, values[self.nodes], self.width).astype(float)
        result[: self.measures.shape[1]] = values @ self.measures
        return result


def build_vocabulary(forest: DomForest, max_terms: int) -> dict[str, int]:
    """Index the top tags and name tokens by document frequency, excluding those found on only one page."""
    page_counts = Counter(
        term
        for _, term in {(forest.pages[node], term) for node, term in _terms(forest)}
    )
    ranked = sorted(
        (term for term in page_counts if page_counts[term] > 1),
        key=lambda term: (-page_counts[term], term),
    )
    return {term: index for index, term in enumerate(ranked[:max_terms])}


def extract_node_features(
    forest: DomForest, vocabulary: Mapping[str, int]
) -> NodeFeatures:
    """Extract features for all nodes. They do not depend on specific words in the text, so are language-agnostic."""
    dense_features, page_shares = _compute_dense_features(forest)
    node_term_pairs = [
        (node, vocabulary[term]) for node, term in _terms(forest) if term in vocabulary
    ]
    nodes, terms = np.array(node_term_pairs, int).reshape(-1, 2).T
    return NodeFeatures(
        dense_features,
        nodes,
        terms + dense_features.shape[1],
        dense_features.shape[1] + len(vocabulary),
        page_shares,
    )


def _terms(forest: DomForest) -> Iterator[tuple[int, str]]:
    yield from enumerate(forest.tags)
    # Names on inline elements get their own prefix: an inline "comment" is more often part of a code listing.
    prefixes = np.where(forest.tags == INLINE, "~", ".").tolist()
    yield from (
        (node, prefixes[node] + name)
        for node, names in enumerate(forest.names)
        for name in names
    )


def _flag_top_node_per_page(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """Flag the highest-scoring node on each page if its score is positive. Ties go to the first node."""
    top_nodes = np.lexsort((-scores, forest.pages))[forest.roots]
    mask = np.zeros(len(scores), bool)
    mask[top_nodes[scores[top_nodes] > 0]] = True
    return mask


def _flag_headlines(forest: DomForest, parents: np.ndarray) -> np.ndarray:
    """Flag each page's most likely article headline, favoring unlinked text, h1 over h2, and a match with the title."""
    scores = np.zeros(len(parents))
    for node in np.flatnonzero(
        (forest.tags == TEXT) & np.isin(forest.tags, _HEADING_TAGS[:2])[parents]
    ):
        text = forest.texts[node]
        title = forest.titles[forest.pages[node]]
        title_overlap = (
            min(len(text) / len(title), 1)
            if title and (text in title or title in text)
            else 0
        )
        scores[node] = (
            (forest.tags[parents[node]] == "h1")
            + 3 * title_overlap
            - forest.link_chars[node] / len(text) / 2
        )
    return _flag_top_node_per_page(forest, scores)


def _compute_dense_features(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense feature matrix and each node's share of its page's unlinked text."""
    nodes = np.arange(len(forest.parents))
    parents = forest.containers
    roots = forest.roots[forest.pages]
    is_inline = forest.tags == INLINE
    is_text = forest.tags == TEXT
    own_chars = np.fromiter(map(len, forest.texts), float)
    own_unlinked_chars = own_chars - forest.link_chars
    headline_mask = _flag_headlines(forest, parents)
    # A page's core is the element whose direct child paragraphs contain the most unlinked text.
    is_core = _flag_top_node_per_page(
        forest, np.bincount(parents[parents], own_unlinked_chars, len(nodes))
    )
    is_main = _flag_top_node_per_page(
        forest, 2.0 * (forest.tags == "main") + (forest.tags == "article")
    )
    starts_block = forest.separators == NEW_BLOCK
    flags = [
        starts_block,
        headline_mask,
        is_core,
        np.isin(forest.tags, _HEADING_TAGS),
        forest.tags == "form",
        is_main,
    ]
    chars, unlinked_chars, blocks, *flag_counts = forest.subtree_sums(
        np.column_stack([own_chars, own_unlinked_chars, *flags])
    ).T
    has_headline, has_core, has_heading, has_form, has_main = (
        counts > 0 for counts in flag_counts
    )

    link_density = 1 - (unlinked_chars + 1) / (chars + 1)
    page_share, parent_share = (
        unlinked_chars / np.maximum(unlinked_chars[ancestors], 1)
        for ancestors in (roots, parents)
    )
    before_headline = (
        (np.cumsum(headline_mask) == np.cumsum(headline_mask)[roots])
        & has_headline[roots]
        & ~has_headline
    )
    is_container = (blocks > 1) & ~np.isin(
        forest.tags, ("ul", "ol", "dl", "table", "tbody", "tr", "blockquote")
    )
    is_headline = has_headline & (blocks == 1)
    is_headline_sibling = (np.bincount(parents, is_headline, len(nodes)) > 0)[parents]
    off_headline_path = has_headline[parents] & ~has_headline
    element_features = {
        "length": np.log1p(chars) / 5,
        "length of a block": np.log1p(chars / np.maximum(blocks, 1)) / 5,
        "blocks": np.minimum(blocks, 8) / 4,
        "empty": chars == 0,
        "linked": 2 * link_density,
        "mostly linked": link_density > 0.6,
        "share of the page": page_share,
        "share of the parent": parent_share,
        "all of the parent": parent_share > 0.99,
        "box": is_container,
        "before the headline": before_headline,
        "holds the headline": has_headline,
        "is the headline": is_headline,
        "beside the headline": is_headline_sibling,
        "parent holds the headline": has_headline[parents],
        "box without the headline": off_headline_path & is_container,
        "beside the headline's box": off_headline_path & ~is_headline_sibling,
        "holds the core": has_core,
        "beside the core": has_core[parents] & ~is_core[parents] & ~has_core,
        "in the core": is_core[parents],
        "holds the main element": has_main,
        "beside the main element": has_main[parents] & ~is_main[parents] & ~has_main,
        "at the top": np.isin(forest.tags, ("#page", "html", "body"))[parents],
        "in an article": (forest.tags == "article")[parents],
        "holds a heading": has_heading,
        "holds a form": has_form & ~has_headline,
    }
    # Inline content is usually kept or dropped with its enclosing block. Bare text between blocks is the exception.
    is_inline_content = is_text | is_inline
    is_bare_text = (
        is_inline_content & (blocks[parents] > 1) & (parents == forest.parents)
    )
    columns = [
        np.ones(len(nodes)),
        is_bare_text,
        np.column_stack([*element_features.values()])
        * (~is_inline_content | is_bare_text)[:, None],
    ]
    return np.column_stack(columns), page_share
