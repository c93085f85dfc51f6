"""Tests that an upsert's lookup size depends on the incoming batch, not on the accumulated deltas."""

from riskloom.operators.skew import join_lookup
from riskloom.sources import upsert
from riskloom.sources.store import TableStore
from riskloom.sources.upsert import UpsertTable


def test_upsert_looks_up_only_batch_keys_in_large_deltas(spark, tmp_path, monkeypatch):
    table = UpsertTable(TableStore.at(spark, str(tmp_path)), ("id",))
    for version, n_rows in enumerate((10_000, 3_000, 1_000)):
        batch_df = spark.range(n_rows).selectExpr("id", f"{version} AS value")
        table.upsert(version, batch_df, lambda _, batch_df=batch_df: batch_df)
    assert [layer.n_rows for layer in table.layers()] == [10_000, 3_000, 1_000]

    lookup_row_counts = []
    batch_filter = "id IN (5, 2000, 9000)"

    def join_lookup_spy(df, lookup_df, *args):
        lookup_row_counts.append(lookup_df.count())
        return join_lookup(df, lookup_df, *args)

    monkeypatch.setattr(upsert, "join_lookup", join_lookup_spy)
    table.upsert(
        3,
        spark.range(10_000).filter(batch_filter),
        lambda df: df.selectExpr("id", "value + 10 AS value"),
    )
    assert max(lookup_row_counts) == 3
    assert sorted(table.read().filter("value >= 10").collect()) == [
        (5, 12),
        (2000, 11),
        (9000, 10),
    ]
