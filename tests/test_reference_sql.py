"""Each job with reference SQL returns the same rows as that SQL on DuckDB."""

import pytest

from gradebook import runners
from gradebook.plans import sql as reference_sql

from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from conftest import sf_dir

ORDERED = {"department_success", "transcript", "department_achievers", "top_students", "grade_preview"}


FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def cons():
    return {f: duck(sf_dir(f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, cons, name, folder):
    con = cons[folder]
    df = getattr(runners, name)(spark, sf_dir(folder))
    expected = rows_of_duck(con, reference_sql.load(name))
    got = rows_of_spark(df)
    assert_same_rows(got, expected, ordered=name in ORDERED)
    duck_cols = [d[0] for d in con.execute(reference_sql.load(name)).description]
    assert df.columns == duck_cols
