"""Test that rows with unique keys are separated from possible duplicates without being shuffled."""

import pytest

from riskloom.operators import skew
from tests.helpers import get_physical_plan


@pytest.mark.parametrize("n_words, least_single", [(1, 100), (skew.MARK_WORDS, 280)])
def test_unique_split_avoids_shuffle_and_excludes_duplicate_keys(
    spark, monkeypatch, n_words, least_single
):
    monkeypatch.setattr(skew, "MARK_WORDS", n_words)
    df = spark.range(0, 320, 1, 3).selectExpr("id", "nullif(id % 300, 0) AS key")
    unique, possible_duplicates = skew.split_by_key_uniqueness(df, ["key"])
    assert (
        "hashpartitioning" not in get_physical_plan(unique)
        and unique.columns == possible_duplicates.columns == df.columns
    )
    unique, possible_duplicates = (
        [row.id for row in split_df.collect()]
        for split_df in (unique, possible_duplicates)
    )
    assert sorted(unique + possible_duplicates) == list(range(320))
    assert len(unique) >= least_single and set(unique) <= set(range(20, 300))
