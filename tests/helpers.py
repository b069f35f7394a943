"""Small builders for test tables in the stored catalog layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.schemas import CREDITS_RAW, FEED_RAW, MOVIES_RAW


def movies(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Movies rows; unspecified columns are null, row_ord defaults to position + 1."""
    names = [f.name for f in MOVIES_RAW.fields]
    data = []
    for i, r in enumerate(rows):
        r = {"row_ord": i + 1, **r}
        data.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(data, MOVIES_RAW)


def credits(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in CREDITS_RAW.fields]
    data = []
    for i, r in enumerate(rows):
        r = {"row_ord": i + 1, **r}
        data.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(data, CREDITS_RAW)


def feed(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in FEED_RAW.fields]
    data = []
    for i, r in enumerate(rows):
        r = {"row_ord": i + 1, **r}
        data.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(data, FEED_RAW)


def cast_cell(*names) -> str:
    return "[" + ", ".join('{"name": "%s", "order": %d}' % (n, i) for i, n in enumerate(names)) + "]"


def crew_cell(*jobs) -> str:
    return "[" + ", ".join('{"job": "%s", "name": "%s"}' % (j, n) for j, n in jobs) + "]"


def genres_cell(*names) -> str:
    return "[" + ", ".join('{"id": %d, "name": "%s"}' % (i, n) for i, n in enumerate(names)) + "]"
