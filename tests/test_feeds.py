"""Batch-key lookups give the same rows whether the keys are broadcast or shuffled."""

from gradebook.streaming import feeds

from fixtures import edge_case_tables, submissions


def test_keys_in_batch_same_rows_both_ways(spark):
    ds = edge_case_tables(spark)
    batch = submissions(spark, [(1, 1, 10, 50, 50), (2, 4, 12, 50, 50), (3, 4, 12, 60, 60), (4, None, 10, 1, 1),
                                (5, 9, 99, 1, 1)])
    small = feeds.keys_in_batch(ds.grades, batch, ["student_id", "course_id"], 5)
    large = feeds.keys_in_batch(ds.grades, batch, ["student_id", "course_id"], feeds.BROADCAST_BATCH_ROWS + 1)
    got_small = sorted(r.grade_id for r in small.collect())
    got_large = sorted(r.grade_id for r in large.collect())
    assert got_small == got_large == [1, 5]
