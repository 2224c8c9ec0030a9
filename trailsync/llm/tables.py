"""Results of single steps as tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trailsync.session import work_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared folder, so that a lost executor costs no earlier step."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
