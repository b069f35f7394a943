"""The parallel CSV reader against Python's own, on files made up for the tests."""

from __future__ import annotations

import csv
import os
import random

import pytest

from reelhouse.plans import ingest
from reelhouse.schemas import FEED_RAW, MOVIES_RAW
from reelhouse.sources.csv_records import csv_records
from reelhouse.sources.tables import read_catalog_csv, read_table


def _write(path, rows, end="\r\n"):
    with open(path, "w", encoding="utf-8", newline="") as out:
        csv.writer(out, lineterminator=end).writerows(rows)


def _cell(rng):
    return "".join(rng.choice(["a", "é", " ", ",", '"', "\n", "\r\n", "\\", "\n\n", "'", "NA"]) for _ in range(rng.randint(0, 9)))


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_splits_and_batches_give_the_records_of_a_plain_reader(spark, scratch_dir, end):
    rng = random.Random(4)
    names = [f.name for f in FEED_RAW.fields if f.name != "row_ord"]
    os.makedirs(f"{scratch_dir}/feed.csv")
    expected = []
    for file in range(3):
        rows = [[_cell(rng) or "x", *(_cell(rng) for _ in names[1:])] for _ in range(250)]
        rows[100][2] = 'long "quoted"\n' * 400
        _write(f"{scratch_dir}/feed.csv/part-{file}.csv", [names, *rows], end)
        expected += [[cell or None for cell in row] for row in rows]
    settings = {"spark.sql.files.maxPartitionBytes": "2000", "spark.sql.files.openCostInBytes": "1", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert csv_records(spark, f"{scratch_dir}/feed.csv").rdd.getNumPartitions() > 8
        found = read_catalog_csv(spark, f"{scratch_dir}/feed.csv", FEED_RAW).orderBy("row_ord").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [r["row_ord"] for r in found] == list(range(750))
    assert [[r[name] for name in names] for r in found] == expected


def test_import_writes_tables_that_jobs_read(spark, scratch_dir):
    movies = [f.name for f in MOVIES_RAW.fields if f.name != "row_ord"][::-1]
    cells = {"id": "7", "title": ' "A", b\\ \n', "overview": "NA", "popularity": "NaN", "budget": "1e", "vote_average": "7.5"}
    _write(f"{scratch_dir}/movies.csv", [movies, [cells.get(n, "") for n in movies], [{"id": "8"}.get(n, "") for n in movies]])
    _write(f"{scratch_dir}/credits.csv", [["crew", "movie_id", "title", "cast", "more"], ["[]", "7", "", "junk", "x"]])
    _write(f"{scratch_dir}/feed.csv", [[f.name for f in FEED_RAW.fields if f.name != "row_ord"]])
    files = {name: f"{scratch_dir}/{name}.csv" for name in ingest.CSV_TABLES}
    tables = ingest.import_csv_catalog(spark, files, f"{scratch_dir}/version")
    first, second = read_table(spark, tables, "movies").orderBy("row_ord").collect()
    assert (first.row_ord, first.id, first.title, first.overview, first.popularity, first.budget, first.vote_average, first.tagline) == (
        0, 7, ' "A", b\\ \n', "NA", None, None, 7.5, None,
    )
    assert (second.row_ord, second.id, second.title) == (1, 8, None)
    assert [tuple(r) for r in read_table(spark, tables, "credits").collect()] == [(0, 7, None, "junk", "[]")]
    assert read_table(spark, tables, "feed").count() == 0
    with pytest.raises(ValueError, match="overlaps"):
        ingest.import_csv_catalog(spark, files, files["movies"])
