"""Test that cleanup deletes materialized temporary tables and nothing else."""

from pathlib import Path
from urllib.parse import urlparse

from riskloom.runtime import materialize, delete_materialized


def test_deletes_only_dataframes_returned_by_materialize(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    first_df = materialize(input_df)
    second_df = materialize(first_df)
    first_dir = Path(urlparse(first_df.inputFiles()[0]).path).parent

    for unmanaged_df in (
        input_df,
        first_df.select("id"),
        spark.read.parquet(str(first_dir)),
    ):
        delete_materialized(unmanaged_df)
    assert input_df.count() == first_df.count() == 5
    delete_materialized(first_df)
    delete_materialized(first_df)
    assert not first_dir.exists() and second_df.count() == 5
