"""Corpus pipeline: toxicity filtering, near-duplicate and substring deduplication, source mixing and sequence packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages except the last preserve
their input columns, regardless of column names. No stage truncates long texts or filters on null ids, and each returns
an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from riskloom.llm import queries
from riskloom.llm.mixing import mix_sources
from riskloom.llm.packing import pack_documents
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.llm.tokenization import get_tokenizer_path
from riskloom.llm.toxicity import drop_toxic
from riskloom.runtime import materialize, delete_materialized


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Scores equal to the threshold are dropped. Duplicate rows get the same result.
    """
    return drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Null texts and texts without words form a single cluster. Null ids sort last, ties on id are broken by the text
    digest, and only one copy of a duplicate row is kept.
    """
    return drop_near_duplicates(docs, **queries.NEAR_DUPLICATE_OPTIONS)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages, keeping the first occurrence, and update ``n_chars``.

    Documents with all their words removed are dropped; null and empty texts pass through unchanged. Null ids sort
    first, ties on id are broken by the text hash, and duplicate rows are treated like any other repeated text.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduped_df = remove_repeated_passages(nested_df, queries.PASSAGE_WORDS).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("if(n_removed > 0, length(text), row.n_chars)")
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source meets its target.

    Upsampled copies keep their id, and duplicate rows are sampled the same number of times. A null source is treated
    as its own source, and a null text has size 0.
    """
    return mix_sources(docs, queries.source_weights, **queries.MIX_OPTIONS)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and pack the chunks into sequences. A null text yields only EOS."""
    return pack_documents(
        docs, get_tokenizer_path(queries.PACKING_TOKENIZER), **queries.PACKING_OPTIONS
    )


STAGES = [
    ("toxicity", toxicity),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is materialized to the shared directory and deleted once the next stage completes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        delete_materialized(previous_docs)
    return docs
