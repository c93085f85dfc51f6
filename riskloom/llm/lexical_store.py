"""Save and load a lexical index as Parquet, so its postings and pair lists can be reused across searches."""

from __future__ import annotations

from pyspark.sql import SparkSession

from riskloom.llm.lexical_index import Bm25, LexicalIndex
from riskloom.runtime import create_local_dataframe
from riskloom.sources.store import exists

_HEADER_SCHEMA = "pairs array<array<string>>, k1 int, b int, n_docs long"

# Each shard is one row of several megabytes. By default, Parquet buffers 100 rows before its first size check.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def save_lexical_index(index: LexicalIndex, path: str) -> None:
    """Write an index to ``path`` without a shuffle, even if it has no shards or pairs. Never overwrites an index.

    The header is written last, so an interrupted write cannot be mistaken for a complete index.
    """
    index.shards.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(f"{path}/shards")
    header = [
        (
            [list(pair) for pair in index.pairs],
            index.scoring.k1,
            index.scoring.b,
            index.n_docs,
        )
    ]
    create_local_dataframe(
        index.shards.sparkSession, header, _HEADER_SCHEMA
    ).write.parquet(f"{path}/header")


def load_lexical_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Load the index saved at ``path``, collecting only its header. Search results are identical to the original's."""
    if not exists(spark, f"{path}/header/*.parquet"):
        raise FileNotFoundError(f"{path} holds no complete lexical index")
    header = spark.read.schema(_HEADER_SCHEMA).parquet(f"{path}/header").first()
    pairs = [tuple(pair) for pair in header.pairs]
    return LexicalIndex(
        spark.read.parquet(f"{path}/shards"),
        pairs,
        Bm25(header.k1, header.b),
        header.n_docs,
    )
