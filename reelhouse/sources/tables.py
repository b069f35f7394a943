"""Read the catalog, the feed and the provider logs with declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.schemas import TABLE_SCHEMAS
from reelhouse.sources.csv_records import csv_records


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema so no inference pass runs.

    Parquet files with extra columns are fine: only the declared columns are
    read, which also lets the scan prune everything else.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_catalog_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    row_ord_from: str | None = None,
    na_values: tuple[str, ...] = (),
) -> DataFrame:
    """Read a catalog CSV export with a header and quoted, multi-line cells, in parallel.

    Columns are taken by their header names, whatever their order in the file;
    a missing one is an error and others are left out.  Only empty cells are
    null unless ``na_values`` lists more.  Cells keep their leading and
    trailing spaces; a cell that does not fit its column's type is null, and
    so is a number given as NaN.  ``row_ord`` is the column that
    ``row_ord_from`` names, or the file's own, or else each record's position in
    the file, from 0.  The files of a folder follow each other by name and share
    one header.
    """
    header = spark.read.options(**_CSV_OPTIONS, multiLine="true").csv(path).columns
    order = row_ord_from or "row_ord"
    wanted = {f.name: order if f.name == "row_ord" else f.name for f in schema.fields}
    numbered = row_ord_from is None and "row_ord" not in header
    missing = sorted(set(wanted.values()) - set(header) - ({"row_ord"} if numbered else set()))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    # Names of the file's own might clash once lower-cased: cells go by their place.
    cells = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
    raw = csv_records(spark, path).select("record", F.from_csv("text", cells.simpleString()[7:-1].replace(":", " "), _CSV_OPTIONS).alias("cells"))

    def cell(field: T.StructField) -> Column:
        if numbered and field.name == "row_ord":
            return F.col("record").cast(field.dataType).alias("row_ord")
        value = F.nullif(F.col(f"cells.c{header.index(wanted[field.name])}"), F.lit(""))
        if na_values:
            value = F.when(~F.coalesce(value.isin(*na_values), F.lit(False)), value)
        value = value.try_cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            value = F.nanvl(value, F.lit(None).cast("double"))
        return value.alias(field.name)

    return raw.select(*map(cell, schema.fields))
