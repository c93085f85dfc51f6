"""Tests that the compression dictionaries learn synthetic toxic words and detect them anywhere in a text."""

import random
import re
import string
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from riskloom.llm import toxicity
from riskloom.llm.queries import read_table, train_toxicity_model, toxicity_scores
from riskloom.llm.toxicity import drop_toxic, toxicity_score, train_toxicity
from tests.helpers import to_pandas, reference_roc_auc
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

TOXIC_WORDS = ["grumblewort", "snag", "blöckhead", "fizzwit"]
LABEL_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed, length):
    rng = random.Random(seed)
    words = prose(seed, length).split()
    for _ in range(3):
        words.insert(rng.randrange(length), rng.choice(TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    duplicate_text = make_toxic_text("copied", 200) + " quince marmalade"
    texts = [prose(n, 80) if n % 4 else make_toxic_text(n, 80) for n in range(300)] + [
        f"{duplicate_text} {n}" for n in range(40)
    ]
    labels = [(n, int(n % 4 == 0 or n >= 300)) for n in range(340)] + [
        (0, 0),
        (1, None),
        (340, 1),
        (999, 1),
        (None, 1),
    ]
    return documents(spark, [*texts, None]), spark.createDataFrame(labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled, dictionary_bytes=2048)


def test_classifies_unseen_texts(model):
    assert (
        model.toxic.startswith(bytes.fromhex("37a430ec")) and len(model.toxic) <= 2048
    )
    assert (
        model.scores([make_toxic_text(-n, 20 + 9 * n) for n in range(1, 40)]).min()
        > 0.5
    )
    assert model.scores([prose(f"new {n}", 20 + 9 * n) for n in range(40)]).max() < 0.1


def test_compression_gains_match_per_window_reference(model):
    def encode_word(word):
        for start in range(0, len(word) + 1, 16):
            chunk = (word + b" ")[start : start + 16]
            for size in range(2, len(chunk) + 1):
                if size >= 4 or chunk[:size].endswith(b" "):
                    code = sum(
                        int(toxicity._BYTE_CODES[256 * i + byte])
                        for i, byte in enumerate(chunk[:size])
                    )
                    yield (2 * code % 2**64 + (size <= 4)).to_bytes(8, "little")

    def compute_gain(words):
        data = b"".join(code for word in words for code in encode_word(word)) + bytes(
            64
        )
        return len(non_toxic_compressor.compress(data)) - len(
            toxic_compressor.compress(data)
        )

    toxic_compressor, non_toxic_compressor = map(
        toxicity._build_compressor, (model.toxic, model.ordinary)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        make_toxic_text(5, 70),
        "a " + " ".join("x" * size for size in (15, 16, 17, 40)) + ", it's",
    ]
    actual = toxicity._compute_compression_gains(
        model.toxic, model.ordinary, toxicity._encode_texts(texts, 16)
    )
    for text, gains in zip(texts, actual, strict=True):
        words = (
            re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").casefold())
            .encode()
            .split()
        )
        assert gains.tolist() == [
            compute_gain(words[i : i + 16]) - compute_gain([])
            for i in range(0, len(words), 16)
        ]


def test_dictionary_training_selects_from_large_samples_instead_of_truncating():
    rng = np.random.default_rng(0)
    frequent_segment = rng.bytes(64)
    assert frequent_segment in toxicity._train_dictionary(
        [rng.bytes(8192), frequent_segment * 60], 2048
    )


def test_does_not_overfit_to_heavily_duplicated_text(model):
    assert model.scores(["quince marmalade " * 5])[0] < 0.1


def test_detects_toxic_words_at_end_of_long_text_case_insensitively(model):
    text = prose("long", 100_000)
    clean_score, toxic_score = model.scores(
        [text, f"{text} (GRUMBLEWORT), Fizzwit! {prose(1, 30)} BLÖCKHEAD"]
    )
    assert clean_score < 0.1 and toxic_score > 0.5


def test_drops_only_toxic_rows_from_edge_case_table(spark, model):
    rows = [(None, text, 0.9) for text in EDGE_CASE_TEXTS * 2]
    docs = spark.createDataFrame(
        [*rows, (1, make_toxic_text(1, 30), 0.0)],
        "doc_id long, text string, score double",
    )
    assert drop_toxic(docs, model, 0.3).collect() == rows
    assert drop_toxic(docs.limit(0), model, 0.3).collect() == []


@pytest.mark.parametrize(
    "condition, low, high",
    [("false", 0.04, 0.05), ("toxic = 0", 0, 0.04), ("toxic = 1", 0.9, 1)],
)
def test_score_is_constant_when_a_training_class_is_missing(
    labelled, condition, low, high
):
    docs, labels = labelled
    (score,) = (
        docs.select(toxicity_score(train_toxicity(docs, labels.where(condition))))
        .distinct()
        .collect()
    )
    assert low < score[0] < high


def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, larger_tables, tmp_path
):
    labels = read_table(spark, larger_tables, "labels")
    scores = toxicity_scores(spark, larger_tables)
    scored = to_pandas(scores.join(labels, "doc_id"))
    assert (
        scored["held_out"]
        == [crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored["doc_id"]]
    ).all()
    held_out = scored[scored["held_out"]]
    assert (held_out["predicted"] == held_out["toxic"]).mean() > 0.95
    assert (
        reference_roc_auc(
            held_out.rename(columns={"score": "prediction", "toxic": "target"})
        )
        > 0.95
    )

    flipped = when(
        col("doc_id").isin(held_out["doc_id"].tolist()), 1 - col("toxic")
    ).otherwise(col("toxic"))
    labels.withColumn("toxic", flipped).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{larger_tables}/documents.parquet")
    assert train_toxicity_model(spark, str(tmp_path)) == train_toxicity_model(
        spark, larger_tables
    )
