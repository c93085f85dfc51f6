"""Test that each pipeline stage feeds the next, using a synthetic corpus with known cases for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from riskloom.llm.queries import read_table
from riskloom.runtime import materialize
from riskloom.sources.store import exists
from tests.llm.corpus import prose, words_of
from tests.llm.test_toxicity import make_toxic_text

CORPUS_SCHEMA = "doc_id long, text string, source string, n_chars long, row string, n_removed int, score int"
PASSAGE = prose("passage", 60)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {n: prose(n, 90) if n % 4 else make_toxic_text(n, 90) for n in range(120)}
    texts |= {
        200: texts[1],
        201: prose("long", 4000),
        202: prose("long", 4000) + " more",
        203: None,
        204: "",
    }
    texts |= {
        210: f"{prose('a', 70)}\n{PASSAGE}",
        211: f"{PASSAGE}\n{prose('b', 70)}",
        212: PASSAGE,
    }
    rows = [
        (n, text, [None, "web", "web"][n % 3], len(text or ""), "kept", 7, None)
        for n, text in texts.items()
    ]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([*rows, rows[2]], CORPUS_SCHEMA).write.parquet(
        str(path / "documents.parquet")
    )
    spark.range(120).selectExpr(
        "id AS doc_id", "int(id % 4 = 0) AS toxic"
    ).write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_each_stage_produces_expected_rows(spark, folder):
    stage_dfs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduplicated, trimmed, mixed, chunks = (
        df.collect() for df in stage_dfs
    )

    assert Counter(non_toxic) == Counter(
        row for row in raw if row.doc_id % 4 or row.doc_id >= 120
    )
    assert Counter(deduplicated) == Counter(
        {row for row in non_toxic if row.doc_id not in (200, 202, 204)}
    )
    (trimmed_row,) = set(trimmed) - set(deduplicated)
    assert trimmed_row == (
        211,
        prose("b", 70),
        "web",
        len(prose("b", 70)),
        "kept",
        7,
        None,
    )
    assert {row.doc_id for row in set(deduplicated) - set(trimmed)} == {211, 212}
    assert set(mixed) <= set(trimmed) and max(Counter(mixed).values()) == 2
    n_input_words, n_mixed_words = (
        sum(len(words_of(row.text)) for row in rows) for rows in (trimmed, mixed)
    )
    assert abs(n_mixed_words - 1.5 * n_input_words) <= (4000 + 130) / 2
    assert Counter(row.doc_id for row in chunks if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_run_handles_very_long_text_and_null_id(spark, folder, tmp_path):
    rows = [
        (300, prose("very long", 120_000), "web"),
        (None, prose("no id", 50), "own"),
    ]
    edge_case_df = spark.createDataFrame(
        [(*row, None, None, None, None) for row in rows], CORPUS_SCHEMA
    )
    read_table(spark, folder, "documents").union(edge_case_df).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    (tmp_path / "labels.parquet").symlink_to(f"{folder}/labels.parquet")
    token_counts = dict(
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    assert (
        token_counts[300] > 120_000
        and token_counts[None] > 50
        and not token_counts.keys() & {0, 4, 200, 202, 212}
    )


def test_run_preserves_input_and_deletes_intermediate_outputs(
    spark, folder, monkeypatch
):
    input_files = []

    def passthrough_stage(spark, docs, sf_dir):
        input_files.append(docs.inputFiles()[0])
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("passing_on", passthrough_stage)] * 3
    )
    assert (
        corpus_pipeline.run(spark, folder).count()
        == read_table(spark, folder, "documents").count()
    )
    assert [exists(spark, file) for file in input_files] == [True, False, False]


def test_run_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, folder, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
