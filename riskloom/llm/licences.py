"""Detect licences by sentence matching (German, Manabe and Inoue, 2010), in a single projection without a shuffle.

Each text is split into sentences. Those that contain a legal term are normalised and replaced by the identifiers of
the patterns they match. Ordered rules then rewrite identifier sequences into licences. Merely mentioning a licence
matches no pattern, and an unrecognised clause in the middle of a standard text prevents its rule from matching.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from riskloom.llm.licence_catalogue import (
    CATEGORIES,
    LEGAL_TERMS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

# Fallback identifiers for an unmatched legal sentence: UNKNOWN if it mentions a licence, OTHER if it does not.
UNKNOWN, OTHER = "UNKNOWN", "OTHER"

# Notices wrap across lines, so a sentence ends only at terminal punctuation, a line with no words, or a licence field.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b[vV]\.|\b[iI]nc\.|\b[lL]td\.)\s|\n[^\p{L}\p{N}\n]*+\n|\n(?=[ \t#*/]*+Licen[cs]e:)"

# File headers include an "all rights reserved" notice even next to a licence, where it does not imply proprietary.
_NOTICE_PATTERN = r"(?:<COPYRIGHT><RESERVED>)?"


def scan_licences(
    docs: DataFrame,
    *,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    legal_terms: Sequence[str] = LEGAL_TERMS,
) -> DataFrame:
    """Find the licences stated anywhere in each text.

    For each row, returns ``doc_id``, ``sentences`` (the identifiers of its legal sentences, in order), ``licences``
    (deduplicated, in order) and ``category``. The category is that of the most restrictive licence, falling back to
    ``unknown`` if there is licence text that matches no rule, and to ``none`` otherwise.

    Null and empty texts have no sentences, and long texts are not truncated. Duplicate rows and null ids are scanned
    like any others, and empty input yields no rows. Other columns are ignored regardless of their names.
    """
    sentences_df = docs.select(
        "doc_id",
        _extract_sentence_ids(col("text"), sentences, legal_terms).alias("sentences"),
    )
    licences_df = sentences_df.withColumn(
        "licences", _apply_rules(col("sentences"), rules)
    )
    category_cases = [
        when(arrays_overlap("licences", lit(licence_names)), category)
        for category in dict.fromkeys([*CATEGORIES, *(rule.category for rule in rules)])
        if (
            licence_names := [
                rule.licence for rule in rules if rule.category == category
            ]
        )
    ]
    has_licence_text = size(array_except("sentences", lit(["COPYRIGHT", OTHER]))) > 0
    return licences_df.withColumn(
        "category",
        coalesce(*category_cases, when(has_licence_text, "unknown"), lit("none")),
    )


def _normalize_sentence(sentence: Column) -> Column:
    us_spelling = replace(lower(sentence), lit("licenc"), lit("licens"))
    negations_expanded = regexp_replace(
        us_spelling, r"n['’]t\b|(?<=\bcan)not\b", " not"
    )
    dots_removed = regexp_replace(negations_expanded, r"(?<!\d)\.|\.(?!\d)", " ")
    return trim(regexp_replace(dots_removed, r"[^\p{L}\p{N}.©]+", " "))


def _extract_sentence_ids(
    text: Column, patterns: Mapping[str, str], legal_terms: Sequence[str]
) -> Column:
    def match_patterns(sentence: Column) -> Column:
        matches = [
            struct(
                regexp_instr(sentence, lit(pattern)).alias("at"),
                lit(name).alias("name"),
            )
            for name, pattern in patterns.items()
        ]
        fallback_id = when(sentence.contains("licens"), UNKNOWN).otherwise(OTHER)
        # The fallback sorts last and is dropped later unless it is the only entry.
        fallback = struct(lit(2**31 - 1).alias("at"), fallback_id.alias("name"))
        return sort_array(
            F.filter(array(*matches, fallback), lambda match: match["at"] > 0)
        )["name"]

    def has_legal_term(text_col: Column) -> Column:
        return exists(
            array(lower(text_col)),
            lambda lowercased: reduce(or_, map(lowercased.contains, legal_terms)),
        )

    ids_with_fallback = transform(
        transform(
            F.filter(split(text, _SENTENCE_END_PATTERN), has_legal_term),
            _normalize_sentence,
        ),
        match_patterns,
    )
    sentence_ids = transform(
        ids_with_fallback, lambda ids: F.slice(ids, 1, greatest(size(ids) - 1, lit(1)))
    )
    return when(has_legal_term(text), flatten(sentence_ids)).otherwise(array())


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Encode the identifiers as ``<A><B>``, replace rule matches with ``[licence]``, and extract distinct licences."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    for rule in rules:
        pattern_parts = (
            f"(?:<{re.escape(name.removesuffix('?'))}>){'?' * name.endswith('?')}"
            for name in rule.sentences.split()
        )
        sequence = regexp_replace(
            sequence,
            _NOTICE_PATTERN + "".join(pattern_parts) + _NOTICE_PATTERN,
            f"[{rule.licence}]",
        )
    licences = array_distinct(regexp_extract_all(sequence, lit(r"\[(.+?)\]")))
    return when(size(sentence_ids) > 0, licences).otherwise(array())
