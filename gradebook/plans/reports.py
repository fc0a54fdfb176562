"""Academic reports over stored grades, enrollments and attendance.

Scores here are the exact weighted score ``0.4*midterm + 0.6*final`` carried
as integer tenths; means are exact and rounded half up once at the end.
Stored scores are doubles: each is rounded half up to six places, then summed
exactly.

Per-student and per-course sums are taken before joining names, so grades are
shuffled once as partial aggregates and the hot course never reaches a join as
raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.functions import scoring as S
from gradebook.functions.exact import (ratio_above, ratio_at_least, ratio_below, ratio_half_up, ratio_sort_key,
                                       scaled_units)
from gradebook.operators.keys import PAIR, pair_counts
from gradebook.sources.tables import Tables

NAMES = ["first_name", "last_name"]
UNIT = 10 ** 6  # stored scores are summed in millionths


def _param(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _full_name() -> Column:
    return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))


def grade_sums_by_student(grades: DataFrame) -> DataFrame:
    """Per student: sum of score tenths and number of non-null scores."""
    t = S.score_tenths()
    return grades.groupBy("student_id").agg(F.sum(t).alias("tenths"), F.count(t).alias("scored"))


def _mean6(tenths: str = "tenths", scored: str = "scored") -> Column:
    return ratio_half_up(F.col(tenths), F.col(scored) * 10, 6, 9)


def _name_sums(ds: Tables) -> DataFrame:
    sums = grade_sums_by_student(ds.grades)
    joined = sums.join(ds.students.select("student_id", *NAMES), "student_id")
    return joined.groupBy(*NAMES).agg(F.sum("tenths").alias("tenths"), F.sum("scored").alias("scored"))


def student_averages(ds: Tables, by_id: bool = False) -> DataFrame:
    """Mean weighted score per student name (namesakes merge) or, with
    ``by_id=True``, per student id."""
    if by_id:
        sums = grade_sums_by_student(ds.grades)
        joined = ds.students.select("student_id", *NAMES).join(sums, "student_id")
        return joined.select("student_id", *NAMES, _mean6().alias("average"))
    return _name_sums(ds).select(*NAMES, _mean6().alias("average"))


def failing_students(ds: Tables, below=50) -> DataFrame:
    """Name groups whose exact mean score is strictly below ``below``."""
    g = _name_sums(ds)
    keep = (F.col("scored") > 0) & ratio_below(F.col("tenths"), F.col("scored") * 10, below)
    return g.where(keep).select(*NAMES, _mean6().alias("average"))


def top_student(ds: Tables) -> DataFrame:
    """The name group with the highest exact mean; ties to the smallest name."""
    g = _name_sums(ds).where(F.col("scored") > 0)
    key = ratio_sort_key(F.col("tenths"), F.col("scored"))
    return (g.orderBy(key.desc(), F.col("first_name").asc_nulls_first(),
                      F.col("last_name").asc_nulls_first())
            .limit(1).select(*NAMES, _mean6().alias("average")))


def busiest_student(ds: Tables) -> DataFrame:
    """The student id with the most stored grade rows; ties to the smallest id."""
    counts = ds.grades.groupBy("student_id").agg(F.count(F.lit(1)).alias("course_count"))
    joined = counts.join(ds.students.select("student_id", *NAMES), "student_id")
    return (joined.orderBy(F.col("course_count").desc(), F.col("student_id").asc())
            .limit(1).select("student_id", *NAMES, "course_count"))


def pass_fail(ds: Tables, pass_label: str = S.REPORT_PASS, fail_label: str = S.REPORT_FAIL) -> DataFrame:
    """Name-group means with a pass label at 50 or more (a null mean fails)."""
    g = _name_sums(ds)
    passed = (F.col("scored") > 0) & ratio_at_least(F.col("tenths"), F.col("scored") * 10, S.PASS_MARK)
    return g.select(*NAMES, _mean6().alias("average"),
                    F.when(passed, F.lit(pass_label)).otherwise(F.lit(fail_label)).alias("status"))


def student_roster(ds: Tables) -> DataFrame:
    """Students with a known department, with department and faculty names."""
    return (ds.students.select("student_id", *NAMES, "department_id")
            .join(ds.departments, "department_id")
            .select("student_id", *NAMES, "department_name", "faculty_name"))


def _graded_rows(ds: Tables, *grade_cols: str) -> DataFrame:
    return (ds.grades.select("grade_id", "student_id", "course_id", *grade_cols)
            .join(ds.students.select("student_id", *NAMES), "student_id")
            .join(ds.courses.select("course_id", "course_name"), "course_id"))


def student_courses(ds: Tables) -> DataFrame:
    """One line per stored grade of a known student in a known course."""
    return _graded_rows(ds).select("grade_id", "student_id", *NAMES, "course_name")


def grade_sheet(ds: Tables) -> DataFrame:
    """Stored grades with names, both marks and the recomputed weighted score."""
    return _graded_rows(ds, "midterm", "final").select(
        "grade_id", *NAMES, "course_name", "midterm", "final", S.weighted_score().alias("score"))


def department_headcount(ds: Tables) -> DataFrame:
    """Students per department name; departments without students are absent."""
    per_id = ds.students.groupBy("department_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_id.join(ds.departments.select("department_id", "department_name"), "department_id")
            .groupBy("department_name").agg(F.sum("n").cast("long").alias("student_count")))


def _transcript_rows(students: DataFrame, ds: Tables, enrollments: DataFrame, grades: DataFrame) -> DataFrame:
    t = S.score_tenths()
    missing = F.col("midterm").isNull() | F.col("final").isNull()
    status = (F.when(missing, F.lit(S.TRANSCRIPT_PENDING))
              .when(t >= S.PASS_MARK * 10, F.lit(S.TRANSCRIPT_PASS))
              .otherwise(F.lit(S.TRANSCRIPT_FAIL)))
    rows = (enrollments.select("enrollment_id", "student_id", "course_id")
            .join(grades.select("grade_id", "student_id", "course_id", "midterm", "final"), PAIR, "left")
            .join(students, "student_id")
            .join(ds.courses.select("course_id", "course_name"), "course_id"))
    return rows.select(
        "*",
        F.coalesce(F.col("midterm").cast("string"), F.lit("-")).alias("midterm_text"),
        F.coalesce(F.col("final").cast("string"), F.lit("-")).alias("final_text"),
        status.alias("status"),
        F.when(~missing, S.weighted_score()).alias("score"),
    )


def _students_with_department(ds: Tables, *cols: str) -> DataFrame:
    return (ds.students.select("student_id", *cols, "department_id")
            .join(ds.departments.select("department_id", "department_name"), "department_id")
            .drop("department_id"))


def transcript(ds: Tables, student_id) -> DataFrame:
    """One student's enrollments, graded or not, ordered by course id.

    A missing mark prints ``-`` and gives ``NOT GIRILMEDI`` with no score.
    """
    sid = _param(student_id)
    st = _students_with_department(ds, *NAMES).where(F.col("student_id") == sid)
    rows = _transcript_rows(st, ds, ds.enrollments.where(F.col("student_id") == sid),
                            ds.grades.where(F.col("student_id") == sid))
    return (rows.orderBy("course_id", "enrollment_id", F.col("grade_id").asc_nulls_first())
            .select("enrollment_id", "grade_id", *NAMES, "department_name", "course_name",
                    "midterm_text", "final_text", "status", "score"))


def all_transcripts(ds: Tables) -> DataFrame:
    """Transcript rows of every student with a known department, in one pass."""
    rows = _transcript_rows(_students_with_department(ds), ds, ds.enrollments, ds.grades)
    return rows.select("student_id", "enrollment_id", "grade_id", "department_name", "course_name",
                       "midterm_text", "final_text", "status", "score")


def department_success(ds: Tables) -> DataFrame:
    """Per department name: students, enrolled students, the enrollment-weighted
    mean of student means, and the best student.

    A student's mean covers all their grades and is rounded to six places; its
    weight is ``max(1, enrollment rows)``. The best student is the greatest full
    name among those holding the top mean of their own department id.
    """
    means = grade_sums_by_student(ds.grades).select("student_id", _mean6().alias("mean"))
    enrolled = ds.enrollments.groupBy("student_id").agg(F.count(F.lit(1)).alias("enrollments"))
    per_student = (ds.students.where(F.col("department_id").isNotNull())
                   .select("student_id", "department_id", _full_name().alias("full_name"))
                   .join(means, "student_id", "left")
                   .join(enrolled, "student_id", "left"))
    weight = F.greatest(F.lit(1), F.coalesce(F.col("enrollments"), F.lit(0)))
    has_mean = F.col("mean").isNotNull()
    per_dept = per_student.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("students"),
        F.count_if(F.col("enrollments") > 0).alias("enrolled"),
        F.sum(F.when(has_mean, F.col("mean") * weight)).alias("weighted_sum"),
        F.sum(F.when(has_mean, weight)).alias("weight_sum"),
        F.max(F.struct("mean", "full_name")).alias("best"),
    )
    joined = ds.departments.select("department_id", "department_name").join(per_dept, "department_id", "left")
    g = joined.groupBy("department_name").agg(
        F.coalesce(F.sum("students"), F.lit(0)).cast("long").alias("student_count"),
        F.coalesce(F.sum("enrolled"), F.lit(0)).cast("long").alias("enrolled_count"),
        F.sum("weighted_sum").alias("weighted_sum"),
        F.sum("weight_sum").alias("weight_sum"),
        F.max(F.when(F.col("best.mean").isNotNull(), F.col("best.full_name"))).alias("best_student"),
        F.max("best.mean").alias("best_mean"),
    )
    average = ratio_half_up(F.col("weighted_sum") * UNIT, F.col("weight_sum") * UNIT, 2, 5)
    return (g.select("department_name", "student_count", "enrolled_count", average.alias("average"),
                     "best_student", F.col("best_mean").cast("decimal(5,2)").alias("best_average"))
            .orderBy(F.col("average").desc_nulls_last(), F.col("department_name").asc_nulls_first()))


def course_analysis(ds: Tables) -> DataFrame:
    """Per course name: distinct enrolled students, mean score over the
    enrollment-grade join and the pass rate per enrolled student.

    The join repeats a grade once per matching enrollment; it is evaluated on
    per-pair counts instead of raw rows. Course names join the pairs with an
    inner join (which adaptive execution may split for the hot course), and
    every course name is added once with empty totals so courses without
    enrollments still appear.
    """
    t = S.score_tenths()
    per_pair_grades = ds.grades.groupBy(*PAIR).agg(
        F.sum(t).alias("g_tenths"), F.count(t).alias("g_scored"),
        F.count_if(t >= S.PASS_MARK * 10).alias("g_passed"))
    per_pair = pair_counts(ds.enrollments, "e_rows").join(per_pair_grades, PAIR, "left")
    contributions = (per_pair.join(ds.courses.select("course_id", "course_name"), "course_id")
                     .select("course_name", "student_id",
                             (F.col("g_tenths") * F.col("e_rows")).alias("tenths"),
                             (F.col("g_scored") * F.col("e_rows")).alias("scored"),
                             (F.col("g_passed") * F.col("e_rows")).alias("passed")))
    every_name = ds.courses.select("course_name", F.lit(None).cast("long").alias("student_id"),
                                   F.lit(None).cast("long").alias("tenths"), F.lit(None).cast("long").alias("scored"),
                                   F.lit(None).cast("long").alias("passed"))
    per_student = contributions.unionByName(every_name).groupBy("course_name", "student_id").agg(
        F.sum("tenths").alias("tenths"), F.sum("scored").alias("scored"), F.sum("passed").alias("passed"))
    per_name = per_student.groupBy("course_name").agg(
        F.count("student_id").alias("enrolled_count"), F.sum("tenths").alias("tenths"),
        F.sum("scored").alias("scored"), F.coalesce(F.sum("passed"), F.lit(0)).alias("passed"))
    return per_name.select(
        "course_name", F.col("enrolled_count").cast("long").alias("enrolled_count"),
        ratio_half_up(F.col("tenths"), F.col("scored") * 10, 2, 5).alias("average"),
        ratio_half_up(F.col("passed") * 100, F.col("enrolled_count"), 2, 5).alias("pass_rate"))


def department_achievers(ds: Tables, department_id=1, min_average=60,
                         pass_label: str = S.PASS, fail_label: str = S.FAIL) -> DataFrame:
    """Students of one department whose exact mean reaches ``min_average``."""
    did = _param(department_id)
    st = (ds.students.where(F.col("department_id") == did)
          .select("student_id", *NAMES, "department_id")
          .join(ds.departments.where(F.col("department_id") == did)
                .select("department_id", "department_name"), "department_id"))
    grades = ds.grades.join(st.select("student_id"), "student_id", "left_semi")
    sums = grade_sums_by_student(grades)
    exact_avg = (F.col("tenths"), F.col("scored") * 10)
    joined = st.join(sums, "student_id").where(
        (F.col("scored") > 0) & ratio_at_least(*exact_avg, min_average))
    status = F.when(ratio_at_least(*exact_avg, S.PASS_MARK), F.lit(pass_label)).otherwise(F.lit(fail_label))
    return (joined.select("student_id", *NAMES, "department_name", _mean6().alias("average"),
                          status.alias("status"))
            .orderBy("student_id"))


def enrolled_averages(ds: Tables) -> DataFrame:
    """Mean score per student over grades that match an enrollment, each grade
    counted once per matching enrollment row."""
    t = S.score_tenths()
    g = ds.grades.groupBy(*PAIR).agg(F.sum(t).alias("g_tenths"), F.count(t).alias("g_scored"))
    per_pair = g.join(pair_counts(ds.enrollments, "e_rows"), PAIR)
    sums = per_pair.groupBy("student_id").agg(
        F.sum(F.col("g_tenths") * F.col("e_rows")).alias("tenths"),
        F.sum(F.col("g_scored") * F.col("e_rows")).alias("scored"))
    return (ds.students.select("student_id", *NAMES).join(sums, "student_id")
            .select("student_id", *NAMES, _mean6().alias("average")))


def _stored_rows(ds: Tables, grades: DataFrame, students: DataFrame) -> DataFrame:
    return (grades.select("grade_id", "student_id", "course_id", "midterm", "final", "score", "status")
            .join(students.select("student_id", _full_name().alias("student")), "student_id")
            .join(ds.courses.select("course_id", "course_name"), "course_id"))


def stored_transcript(ds: Tables, student_id) -> DataFrame:
    """One student's graded courses with stored marks, score and status."""
    sid = _param(student_id)
    rows = _stored_rows(ds, ds.grades.where(F.col("student_id") == sid),
                        ds.students.where(F.col("student_id") == sid))
    return rows.select("grade_id", "student", "course_name", "midterm", "final", "score", "status")


def all_stored_transcripts(ds: Tables) -> DataFrame:
    """Stored-result transcript rows of every student."""
    return _stored_rows(ds, ds.grades, ds.students).select(
        "grade_id", "student_id", "student", "course_name", "midterm", "final", "score", "status")


def _stored_sums(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(scaled_units(F.col("score"))).alias("units"),
                                 F.count("score").alias("scored"))


def top_students(ds: Tables, n: int = 10) -> DataFrame:
    """The ``n`` name groups with the highest mean stored score, rounded to two
    places before ranking; ties to the smaller name."""
    per_student = _stored_sums(ds.grades, "student_id")
    g = (per_student.join(ds.students.select("student_id", *NAMES), "student_id")
         .groupBy(*NAMES).agg(F.sum("units").alias("units"), F.sum("scored").alias("scored")))
    avg = ratio_half_up(F.col("units"), F.col("scored") * UNIT, 2, 5)
    return (g.select(*NAMES, avg.alias("average"))
            .orderBy(F.col("average").desc_nulls_last(), F.col("first_name").asc_nulls_first(),
                     F.col("last_name").asc_nulls_first())
            .limit(n))


def _attendance_rate_rows(attendance: DataFrame) -> DataFrame:
    return attendance.where(F.col("sessions_total").isNotNull() & F.col("sessions_attended").isNotNull()
                            & (F.col("sessions_total") > 0))


def absence_rate() -> Column:
    """``1.0 - attended/total`` in double arithmetic."""
    return F.lit(1.0) - F.col("sessions_attended") / F.col("sessions_total")


def over_absence_limit(attendance: DataFrame, limit: float = 0.30) -> DataFrame:
    """Attendance rows whose double-precision absence rate exceeds ``limit``
    (so exactly 30% is over 0.30); zero sessions and null counts pass."""
    return _attendance_rate_rows(attendance).where(absence_rate() > F.lit(float(limit)))


def absence_list(ds: Tables, limit: float = 0.30, exact: bool = False) -> DataFrame:
    """Attendance rows over the absence limit, with names and the absence percentage.

    ``exact=True`` compares ``(total - attended) / total`` with the decimal limit
    exactly, so exactly 30% is not over 0.30.
    """
    att = _attendance_rate_rows(ds.attendance)
    if exact:
        missed = F.col("sessions_total") - F.col("sessions_attended")
        att = att.where(ratio_above(missed, F.col("sessions_total"), limit))
        pct = ratio_half_up(missed * 100, F.col("sessions_total"), 6, 10)
    else:
        att = att.where(absence_rate() > F.lit(float(limit)))
        pct = absence_rate() * 100
    rows = (att.join(ds.students.select("student_id", *NAMES), "student_id")
            .join(ds.courses.select("course_id", "course_name"), "course_id"))
    return rows.select("student_id", "course_id", *NAMES, "course_name", "sessions_attended",
                       "sessions_total", pct.alias("absence_pct"))


def system_average(ds: Tables) -> DataFrame:
    """Mean of all stored scores; one row, null for no scores."""
    g = ds.grades.agg(F.sum(scaled_units(F.col("score"))).alias("units"), F.count("score").alias("scored"))
    return g.select(ratio_half_up(F.col("units"), F.col("scored") * UNIT, 6, 9).alias("average"))


def course_pass_rate(ds: Tables, pass_label: str = S.PASS) -> DataFrame:
    """Per course name, 100 × rows with status exactly ``Gecti`` / all grade rows."""
    per_id = ds.grades.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status") == pass_label).alias("passed"))
    g = (per_id.join(ds.courses.select("course_id", "course_name"), "course_id")
         .groupBy("course_name").agg(F.sum("rows").alias("rows"), F.sum("passed").alias("passed")))
    return g.select("course_name", ratio_half_up(F.col("passed") * 100, F.col("rows"), 6, 9).alias("pass_rate"))


def course_grade_totals(grades: DataFrame, fail_label: str = S.FAIL) -> DataFrame:
    """Per course id: graded rows (non-null student), stored-score units and
    count, failures."""
    return grades.groupBy("course_id").agg(
        F.count("student_id").alias("graded"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(scaled_units(F.col("score"))).alias("units"),
        F.count("score").alias("scored"),
        F.count_if(F.col("status") == fail_label).alias("failed"))


def course_dashboard(ds: Tables, fail_label: str = S.FAIL) -> DataFrame:
    """Per course name: grade rows, mean stored score (2 dp) and failures; a
    course without grades gives 0, null, 0."""
    per_id = course_grade_totals(ds.grades, fail_label)
    g = (ds.courses.select("course_id", "course_name").join(per_id, "course_id", "left")
         .groupBy("course_name").agg(
             F.coalesce(F.sum("graded"), F.lit(0)).cast("long").alias("graded_count"),
             F.sum("units").alias("units"), F.sum("scored").alias("scored"),
             F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed_count")))
    return g.select("course_name", "graded_count",
                    ratio_half_up(F.col("units"), F.col("scored") * UNIT, 2, 5).alias("average"),
                    "failed_count")


def grade_preview(ds: Tables, n: int = 10) -> DataFrame:
    """The ``n`` joined grade rows with the smallest grade ids."""
    return (_graded_rows(ds, "score", "status").orderBy("grade_id").limit(n)
            .select("grade_id", *NAMES, "course_name", "score", "status"))


def grade_lookup(ds: Tables, student_id, course_id=None) -> DataFrame:
    """Stored grades of one student, optionally in one course; the filter
    reaches the Parquet scan."""
    cond = F.col("student_id") == _param(student_id)
    if course_id is not None:
        cond = cond & (F.col("course_id") == _param(course_id))
    return ds.grades.where(cond)


def student_count(ds: Tables, student_id) -> DataFrame:
    """Number of students rows with that id; always one row."""
    return (ds.students.where(F.col("student_id") == _param(student_id))
            .agg(F.count(F.lit(1)).alias("student_count")))


def at_risk_students(ds: Tables, pass_mark=50, limit: float = 0.30) -> DataFrame:
    """Failing grades whose student is also over the absence limit in that course."""
    t = S.score_tenths()
    failing = ds.grades.where(t.isNotNull() & ratio_below(t, F.lit(10), pass_mark))
    over = over_absence_limit(ds.attendance, limit).select(*PAIR, (absence_rate() * 100).alias("absence_pct"))
    return failing.join(over, PAIR).select("grade_id", "student_id", "course_id",
                                           S.weighted_score().alias("score"), "absence_pct")


def enrollment_grade_gaps(ds: Tables) -> DataFrame:
    """Pairs enrolled but ungraded (``ungraded``) or graded but not enrolled
    (``unenrolled``), with their row counts; a null id never matches."""
    e = pair_counts(ds.enrollments, "e_rows")
    g = pair_counts(ds.grades, "g_rows")
    sid_e, cid_e = e["student_id"], e["course_id"]
    j = e.join(g, (sid_e == g["student_id"]) & (cid_e == g["course_id"]), "full_outer")
    ungraded = j.where(g["g_rows"].isNull()).select(
        sid_e.alias("student_id"), cid_e.alias("course_id"), F.lit("ungraded").alias("kind"),
        F.col("e_rows").alias("row_count"))
    unenrolled = j.where(e["e_rows"].isNull()).select(
        g["student_id"].alias("student_id"), g["course_id"].alias("course_id"),
        F.lit("unenrolled").alias("kind"), F.col("g_rows").alias("row_count"))
    return ungraded.unionByName(unenrolled)


def department_year_averages(ds: Tables) -> DataFrame:
    """Per student department and year of grading: grade rows, exact mean
    score and passes."""
    from gradebook.operators.keys import with_grade_dates, with_student_department
    t = S.score_tenths()
    dated = with_student_department(with_grade_dates(ds.grades, ds.enrollments), ds.students)
    g = dated.groupBy("department_id", "grade_year").agg(
        F.count(F.lit(1)).alias("graded_count"), F.sum(t).alias("tenths"), F.count(t).alias("scored"),
        F.count_if(t >= S.PASS_MARK * 10).alias("pass_count"))
    return g.select("department_id", "grade_year", "graded_count", _mean6().alias("average"), "pass_count")


def course_score_distribution(ds: Tables) -> DataFrame:
    """Per course and 10-point band of the stored score, grade rows, passes and fails.

    Bands start at multiples of ten; ungraded rows form a band of their own with a null start.
    """
    score = F.col("score").cast("decimal(28,6)")
    band = (score - F.pmod(score, F.lit(10).cast("decimal(28,6)"))).cast("int")
    return ds.grades.groupBy("course_id", band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("graded_count"),
        F.count_if(F.col("status").isin("Gecti", "Gecti!")).alias("passed_count"),
        F.count_if(F.col("status").isin("Kaldi", "Kaldi!")).alias("failed_count"))
