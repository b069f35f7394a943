"""Each job with an SQL statement of its result agrees with that statement on sf0.01."""

import pytest

from reelhouse import jobs, oracles
from reelhouse.schemas import TABLE_SCHEMAS

STATEMENTS = oracles.statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_dir, name):
    tables = f"{data_dir}/sf0.01"
    df = getattr(jobs, name)(spark, tables)
    got = df.collect()
    cols, expected = oracles.run_duckdb(STATEMENTS[name], tables, TABLE_SCHEMAS)
    assert df.columns == cols
    assert oracles.normalize_rows(got) == oracles.normalize_rows(expected)
