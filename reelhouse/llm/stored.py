"""Intermediate results written once to the shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.sources import storage


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a written Parquet table in a new folder under the shared folder.

    This cuts the lineage, so a lost executor costs no earlier stage, and
    computes ``df`` once; a checkpoint would compute its last stage twice.
    """
    path = storage.job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
