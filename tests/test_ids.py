"""Dense id assignment: ids are 1..n in order, whatever the key distribution."""

from hypothesis import given, settings
from hypothesis import strategies as st

from gradebook.operators.ids import assign_dense_ids


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-10 ** 15, max_value=10 ** 15), min_size=1, max_size=300, unique=True))
def test_dense_and_ordered(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "seq long")
    got = sorted((r.seq, r.grade_id) for r in assign_dense_ids(df, ["seq"], "grade_id", 100).collect())
    assert [g for _, g in got] == list(range(101, 101 + len(keys)))


def test_clustered_keys(spark):
    # Most keys packed together and one far away: one bucket holds nearly all rows.
    keys = list(range(1000)) + [10 ** 12]
    df = spark.createDataFrame([(k,) for k in keys], "seq long")
    got = sorted((r.seq, r.grade_id) for r in assign_dense_ids(df, ["seq"], "grade_id").collect())
    assert [g for _, g in got] == list(range(1, len(keys) + 1))
