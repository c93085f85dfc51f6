"""Per-field and per-section token counts, computed by tokenizing each document once.

Tokenizing sections separately changes the tokens at their boundaries, so the counts would not sum to the document
total. Instead, token character spans are joined to section spans. Because tokens are ordered, this interval join is
a binary search within the task that holds the document, and tokens are never exploded into rows or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    size,
    struct,
    transform,
    when,
)

from riskloom.llm.batches import (
    WorkerLocal,
    lengths_to_offsets,
    concat_ranges,
    slice_text_batches,
)
from riskloom.llm.tokenization import BYTE_BPE_SPLIT_PATTERN, SpanEncoder

# Each rule picks an anchor character, and the token is assigned to the section containing it. For a token spanning
# two sections, "middle" picks the one with the larger overlap, or the earlier one on a tie.
BOUNDARY_RULES = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last) // 2,
    "last": lambda first, last: last,
}

_RESULT_SCHEMA = "doc_id long, section int, name string, start long, end long, n_tokens long, n_crossing long, doc_tokens long"
_SECTIONS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def count_tokens(
    docs: DataFrame,
    ranks_path: str,
    sections: str | Column | None = None,
    rule: str = "middle",
    *,
    split: str = BYTE_BPE_SPLIT_PATTERN,
) -> DataFrame:
    """Count tokens per section using the byte-level BPE vocabulary in the ``tiktoken`` file ``ranks_path``.

    ``sections`` is an array of ``(name, start, end)`` with zero-based, half-open code point ranges. By default, each
    line is a section, including its newline: the first is named ``title`` and the rest ``paragraph``. ``rule`` is a
    key of ``BOUNDARY_RULES``.

    Returns one row per section with ``doc_id``, ``section`` (its array index), ``name``, ``start``, ``end``,
    ``n_tokens``, ``n_crossing`` (tokens crossing its boundaries, wherever they are assigned) and ``doc_tokens`` (the
    document total). Counts sum to ``doc_tokens`` when sections cover the text without gaps or overlaps; overlapping
    sections each count their shared tokens.

    Null text is treated as empty, and empty text has one line with zero tokens. Ranges are clipped to the text, and
    null bounds default to its start or end. A null or empty array becomes one unnamed section covering the whole
    text. Duplicate rows and null ids are counted normally, and empty input returns an empty result. Long texts are
    not truncated. Other columns are ignored regardless of their names.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"rule must be one of {', '.join(BOUNDARY_RULES)}")
    encoder = WorkerLocal(
        docs.sparkSession, SpanEncoder, Path(ranks_path).read_bytes(), split
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield _count_section_tokens(batch, encoder.get(), rule)

    columns = [
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8(coalesce("text", lit(""))),
    ]
    if sections is None:
        return (
            docs.select(*columns)
            .toDF("doc_id", "text")
            .mapInArrow(count_batch_tokens, _RESULT_SCHEMA)
        )
    df = docs.select(*columns, _fill_section_bounds(sections)).toDF(
        "doc_id", "text", "sections"
    )
    return df.mapInArrow(count_batch_tokens, _RESULT_SCHEMA)


def count_field_tokens(
    df: DataFrame,
    ranks_path: str,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "middle",
) -> DataFrame:
    """Concatenate text columns with ``separator`` into one model input and apply ``count_tokens``.

    Each field is a section that includes its trailing separator. Null fields are treated as empty.
    """
    parts = [coalesce(col(name).cast("string"), lit("")) for name in fields]
    parts = [concat(part, lit(separator)) for part in parts[:-1]] + parts[-1:]
    sections, start = [], lit(0)
    for name, part in zip(fields, parts):
        end = start + length(part)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    docs = df.select(
        "doc_id", concat(*parts).alias("text"), array(*sections).alias("sections")
    )
    return count_tokens(docs, ranks_path, "sections", rule)


def _fill_section_bounds(sections: str | Column) -> Column:
    """Fill null section bounds, and replace a null or empty array with one section covering the whole text."""

    def build_section(name: Column, start: Column, end: Column) -> Column:
        return struct(
            name.cast("string").alias("name"),
            coalesce(start.cast("long"), lit(0)).alias("start"),
            coalesce(end.cast("long"), lit(np.iinfo(np.int64).max)).alias("end"),
        )

    normalized = transform(
        sections,
        lambda section: build_section(
            section["name"], section["start"], section["end"]
        ),
    )
    return when(size(sections) > 0, normalized).otherwise(
        array(build_section(*[lit(None)] * 3))
    )


def _split_line_sections(text: str) -> list[tuple[str, int, int]]:
    sections, start = [], 0
    for line in text.removesuffix("\n").split("\n"):
        sections.append(
            ("paragraph" if start else "title", start, start + len(line) + 1)
        )
        start += len(line) + 1
    return sections


def _count_section_tokens(
    batch: pa.RecordBatch, encoder: SpanEncoder, rule: str
) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    has_sections = "sections" in batch.column_names
    sections = (
        batch["sections"]
        if has_sections
        else pa.array([_split_line_sections(text) for text in texts], _SECTIONS_TYPE)
    )
    section_counts = sections.value_lengths().to_numpy()
    row_indices = np.repeat(np.arange(len(texts)), section_counts)
    names, start, end = sections.flatten().flatten()

    text_offsets = lengths_to_offsets([len(text) for text in texts])
    start = np.clip(start.to_numpy(), 0, np.diff(text_offsets)[row_indices])
    end = np.clip(end.to_numpy(), start, np.diff(text_offsets)[row_indices])
    low = text_offsets[row_indices] + start
    high = text_offsets[row_indices] + end

    first_chars, last_chars = encoder.spans(texts)
    anchors = BOUNDARY_RULES[rule](first_chars, last_chars)
    num_overlapping = np.where(
        low < high,
        np.searchsorted(first_chars, high) - np.searchsorted(last_chars, low),
        0,
    )
    num_contained = np.maximum(
        np.searchsorted(last_chars, high) - np.searchsorted(first_chars, low), 0
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "section": concat_ranges(0, section_counts).astype(np.int32),
            "name": names,
            "start": start,
            "end": end,
            "n_tokens": np.searchsorted(anchors, high) - np.searchsorted(anchors, low),
            "n_crossing": num_overlapping - num_contained,
            "doc_tokens": np.diff(np.searchsorted(first_chars, text_offsets))[
                row_indices
            ],
        }
    )
