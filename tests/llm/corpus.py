"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"

VOCABULARY = [
    a + b + c
    for a in "bdfgklmnprstvz"
    for b in "aeiouö"
    for c in ("", "n", "ra", "lis")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Zwölf  BOXKÄMPFER\tjagen\n\nÉva 日本語 🙂",
    "no\xa0gap\x1fhere \x00",
]


def words_of(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words):
    """Generate a text of random words that is deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
