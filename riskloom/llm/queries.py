"""Queries that run each operator on its input table in a data directory, using production settings."""

from __future__ import annotations

from collections.abc import Sequence
from importlib.resources import files
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    when,
)

from riskloom.llm.html_extraction import extract_main_text, train_content_model
from riskloom.llm.lexical_index import build_lexical_index, find_frequent_pairs
from riskloom.llm.lexical_search import search_items
from riskloom.llm.licences import scan_licences
from riskloom.llm.merkle import LEAF_FIELDS, leaf_digest, build_merkle_manifest
from riskloom.llm.mixing import plan_mix
from riskloom.llm.norm_search import top_inner_products
from riskloom.llm.packing import pack_documents
from riskloom.llm.page_layouts import generate_labelled_pages
from riskloom.llm.pieces import encode_pieces
from riskloom.llm.simhash import group_near_duplicates
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.tokenization import get_tokenizer_path
from riskloom.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity
from riskloom.llm.vantage_search import nearest_neighbours
from riskloom.llm.words import ascii_lower, normalize_whitespace

__all__ = [
    "approximate_neighbours",
    "exact_top_products",
    "substring_dedup",
    "simhash_groups",
    "source_mix",
    "packed_pieces",
    "section_token_counts",
    "licence_scan",
    "toxicity_scores",
    "page_main_text",
    "manifest_audit",
    "ranked_search",
    "piece_round_trip",
]

TOXICITY_THRESHOLD = 0.3
NEAR_DUPLICATE_OPTIONS = {"shingle": 4, "max_distance": 4}
PASSAGE_WORDS = 20
SOURCE_WEIGHTS = (3, 1, 2)
MIX_OPTIONS = {"budget": 1.5, "max_copies": 2}
PACKING_OPTIONS = {"capacity": 2048, "end_id": 0}
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def get_sql_definition(job_name: str) -> str:
    """Return a job's reference definition in DuckDB SQL. Not every job has one."""
    return (files("riskloom.llm") / "sql" / f"{job_name}.sql").read_text()


def source_weights(sources: Sequence[str | None]) -> list[int]:
    """Assign weights to the sorted sources by cycling through ``SOURCE_WEIGHTS``."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def approximate_neighbours(
    spark: SparkSession, data_dir: str, *, relaxation: float = 1.25
) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each embedding whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 20, relaxation
    )


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for each embedding whose id is a multiple of 50.

    Values are quantised to units of 1/256.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), 5, scale=256)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages and return each document's word counts and a hash of its remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, PASSAGE_WORDS).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), **NEAR_DUPLICATE_OPTIONS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), source_weights, **MIX_OPTIONS
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and a checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        docs, tokenizer, **PACKING_OPTIONS, payload=crc32("ids").alias("ids_crc32")
    )


def section_token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Break down each document's full-text token count by title and paragraph."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's usage restriction category, detected licences and matching legal sentences."""
    scan_results = scan_licences(read_table(spark, data_dir, "documents"))
    string_cols = (
        array_join(name, " ").alias(name) for name in ("licences", "sentences")
    )
    return scan_results.select("doc_id", "category", *string_cols)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out a quarter for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted class, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_score(train_toxicity_model(spark, data_dir))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def page_main_text(
    spark: SparkSession, data_dir: str, *, labelled_table: str | None = None
) -> DataFrame:
    """Extract each page's main text and return it with its length in code points.

    The model is trained on the ``html`` and ``main_text`` columns of ``labelled_table`` if given, or on synthetic pages
    otherwise. Null or empty pages yield empty text, duplicate rows are preserved, and empty input yields no rows.
    """
    pages = read_table(spark, data_dir, "pages")
    labelled = (
        read_table(spark, data_dir, labelled_table)
        if labelled_table
        else generate_labelled_pages(pages)
    )
    extracted = extract_main_text(pages, train_content_model(labelled))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle manifest entry and whether its proof verifies under simulated tampering.

    One in five documents is verified with its text lowercased. The tree itself is built from the original documents.
    """
    tampered = leaf_digest(
        ascii_lower(name) if name == "text" else name for name in LEAF_FIELDS
    )
    manifest = build_merkle_manifest(
        read_table(spark, data_dir, "documents"),
        when(_id_checksum() % 5 == 0, tampered),
    )
    proof = sha2(array_join("siblings", ""), 256).alias("proof_sha256")
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    items = read_table(spark, data_dir, "benchmark")
    index = build_lexical_index(
        read_table(spark, data_dir, "documents"), find_frequent_pairs(items)
    )
    return search_items(index, items, 50)


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    model_file = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(docs, model_file, decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _id_checksum() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary"))


def _is_held_out() -> Column:
    return _id_checksum() % 4 == 2
