"""Equi-joins that stay balanced when one key holds a large share of the rows.

A hash join sends every row of a key to one task.  When a key holds a third
of a table (a repeated catalog id, say) that task does a third of the work,
and when both sides repeat the key it also builds that key's whole product.
``salted_join`` first counts rows per key (an aggregate that Spark combines
map-side), picks the keys above ``hot_rows`` (at most ``rows / hot_rows`` of
them, which bounds the broadcast list), spreads each hot key's left rows over
``ceil(count / hot_rows)`` salts and copies the key's right rows once per salt.
Other keys keep a single salt, so they cost one extra column and nothing more.
``grid_join`` does the same for keys that either side repeats: their product is
cut into a grid of rows and columns, and no task builds more than one cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 1_000_000


def hot_keys(df: DataFrame, keys: list[str], hot_rows: int = HOT_ROWS) -> DataFrame:
    """Keys held by more than ``hot_rows`` rows, with the number of salts each needs.

    Columns ``_hot0``, ``_hot1``, ... (the key values) and ``_salts``.  There
    are at most ``rows / hot_rows`` such keys, which is what bounds their
    broadcast.
    """
    names = [f"_hot{i}" for i in range(len(keys))]
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    return (
        df.where(known)
        .groupBy(*[F.col(k).alias(h) for k, h in zip(keys, names)])
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > F.lit(hot_rows))
        .select(*names, F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_salts"))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: list[str],
    right_keys: list[str],
    how: str = "inner",
    hot_rows: int = HOT_ROWS,
    left_spread: Column | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``left`` joined to ``right`` on equal keys, with hot keys split over salts.

    ``hot`` may pass in the result of :func:`hot_keys` for ``left`` when the
    same keys are joined repeatedly (it is computed here otherwise).

    ``left_spread`` is a column that varies between the left rows of one key
    (a unique row id works best); its hash picks each row's salt, and any salt
    gives the same answer because every salt of a key sees all of the key's
    right rows.  Supports inner, left, left_semi and left_anti joins; null
    keys never match, as in a plain equi-join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("salted_join supports inner, left, left_semi and left_anti joins")
    hot_names = [f"_hot{i}" for i in range(len(left_keys))]
    if hot is None:
        hot = hot_keys(left, left_keys, hot_rows)

    def with_hot(df: DataFrame, keys: list[str]) -> DataFrame:
        cond = None
        for k, h in zip(keys, hot_names):
            c = F.col(k) == F.col(h)
            cond = c if cond is None else cond & c
        return df.join(F.broadcast(hot), cond, "left").drop(*hot_names)

    spread = left_spread if left_spread is not None else F.monotonically_increasing_id()
    salted_left = with_hot(left, left_keys).withColumn(
        "_salt", F.pmod(F.xxhash64(spread), F.coalesce("_salts", F.lit(1))).cast("int")
    ).drop("_salts")
    copied_right = with_hot(right, right_keys).withColumn(
        "_rsalt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - F.lit(1)))
    ).drop("_salts")
    cond = salted_left["_salt"] == copied_right["_rsalt"]
    for lk, rk in zip(left_keys, right_keys):
        cond = cond & (salted_left[lk] == copied_right[rk])
    joined = salted_left.join(copied_right, cond, how)
    return joined.drop("_salt", "_rsalt") if how in ("inner", "left") else joined.drop("_salt")


def grid_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_spread: Column,
    right_spread: Column,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Inner join on one key that may be hot on either side or on both.

    A hot key's left rows are dealt over grid rows and copied to every grid
    column, its right rows the other way round, so each pair of rows meets in
    exactly one cell of at most about ``hot_rows`` rows from each side.  The
    spreads must tell apart the rows of one key; unique row ids work best.
    """
    rows = hot_keys(left, [left_key], hot_rows).withColumnRenamed("_salts", "_rows")
    columns = hot_keys(right, [right_key], hot_rows).withColumnRenamed("_salts", "_columns")
    # At most (rows of a side) / hot_rows keys from each side.
    grid = F.broadcast(rows.join(columns, "_hot0", "full"))
    n_rows, n_columns = F.coalesce("_rows", F.lit(1)), F.coalesce("_columns", F.lit(1))

    def dealt(df: DataFrame, key: str, own: str, spread: Column, n_own: Column, other: str, n_other: Column) -> DataFrame:
        return (
            df.join(grid, F.col(key) == F.col("_hot0"), "left")
            .withColumn(own, F.pmod(F.xxhash64(spread), n_own).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), n_other - 1)))
            .drop("_hot0", "_rows", "_columns")
        )

    a = dealt(left, left_key, "_row", left_spread, n_rows, "_column", n_columns)
    b = dealt(right, right_key, "_column2", right_spread, n_columns, "_row2", n_rows)
    met = (a[left_key] == b[right_key]) & (F.col("_row") == F.col("_row2")) & (F.col("_column") == F.col("_column2"))
    return a.join(b, met).drop("_row", "_column", "_row2", "_column2")
