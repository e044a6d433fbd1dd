"""Each report compared with its reference SQL (DuckDB) on the shared
tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from mizan.plans import shop, shop_sql
from tests.helpers import ORACLE_NAMES, duckdb_rows, rows_of

JOB_OF = {"kpi_summary": "kpi_row"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ORACLE_NAMES)
def test_matches_reference_sql(spark, data_root, dataset, name):
    tables = f"{data_root}/{dataset}"
    job = getattr(shop, JOB_OF.get(name, name))
    expected = duckdb_rows(tables, getattr(shop_sql, f"{name.upper()}_SQL"))
    got = rows_of(job(spark, tables).collect())
    assert got == expected
    assert len(got) > 0
