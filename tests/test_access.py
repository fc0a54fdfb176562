"""Department listing on hand-built tables: empty departments, students
without a department or grades, and students of an unknown department."""

from gradebook.plans import access
from gradebook.sources.tables import Tables

from fixtures import edge_case_tables, frame


def test_department_grades_keeps_every_department(spark):
    base = edge_case_tables(spark)
    extra = frame(spark, "students", [dict(student_id=6, first_name="Ed", last_name="No", department_id=None),
                                      dict(student_id=7, first_name="Fa", last_name="Gone", department_id=9)])
    ds = Tables.of(spark, departments=base.departments, students=base.students.unionByName(extra),
                   courses=base.courses, grades=base.grades)
    got = sorted(tuple(r) for r in access.department_grades(ds).select(
        "department_id", "student_id", "grade_id", "course_name").collect())
    assert got == [(1, 1, 1, "C10"), (1, 1, 2, "C11"), (1, 2, 3, "C10"),
                   (2, 3, 4, "C12"), (2, 4, 5, "C12"), (2, 5, None, None),
                   (3, None, None, None)]


def test_department_grades_for_one_department(spark):
    ds = edge_case_tables(spark)
    assert access.department_grades(ds, department_id=3).count() == 1
    one = access.department_grades(ds, department_id=1).select("student_id").distinct().collect()
    assert sorted(r.student_id for r in one) == [1, 2]
