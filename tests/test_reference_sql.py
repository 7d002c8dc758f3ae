"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from posy.operators import reference_sql, reference_sql_names
from posy.plans import jobs
from tests.compare import diff, duck

SCALES = ["sf0.001", "sf0.01", "odd"]

# Rows left unchecked: boxes whose latest changes tie on both timestamps
# with different values may take either value.
UNCHECKED = {
    "box_snapshot": ("box_id", """
        SELECT box_id FROM (SELECT DISTINCT * FROM cart_box_update)
        GROUP BY box_id, updated_at, received_at HAVING count(*) > 1"""),
}


@pytest.fixture(scope="module")
def cons(data_dir):
    return {sf: duck(f"{data_dir}/{sf}") for sf in SCALES}


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("sf", SCALES)
def test_matches_reference_sql(spark, data_dir, cons, name, sf):
    result = getattr(jobs, name)(spark, f"{data_dir}/{sf}")
    sql = reference_sql(name)
    if name in UNCHECKED:
        key, skip_sql = UNCHECKED[name]
        skip = [r[0] for r in cons[sf].sql(skip_sql).fetchall()]
        result = result.filter(~result[key].isin(skip))
        sql = f"SELECT * FROM ({sql}) WHERE {key} NOT IN ({skip_sql})"
    problem = diff(result, cons[sf], sql)
    assert problem is None, problem
