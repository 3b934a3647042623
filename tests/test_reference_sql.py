"""Every query that has reference SQL must return the same multiset of rows
as that SQL run by DuckDB over the same tables."""

import pytest

from shopfloor import jobs
from shopfloor.operators import reference_sql, reference_sql_names
from tests.conftest import sf_dir
from tests.helpers import diff, duck, duck_rows, spark_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, folder, name):
    tables = sf_dir(folder) if folder != "odd" else sf_dir("odd")
    got = spark_rows(getattr(jobs, name)(spark, tables))
    want = duck_rows(duck(tables), reference_sql(name))
    assert got == want, diff(got, want)
