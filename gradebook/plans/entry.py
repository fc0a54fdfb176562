"""Bulk grade entry: validate a batch of submissions, score and number the
accepted rows.

Two rule sets exist. *Exam* entry checks, in order, the mark range (50001),
an enrollment of the pair (50002) and an existing grade of the pair (50003);
within a batch the lowest ``seq`` that passes the first two checks takes the
pair and later ones get 50003. *Coursework* entry checks the range (50001),
the absence limit (50000) and unknown student or course ids (547), with no
enrollment or duplicate check.

All checks are joins to distinct key sets, so repeated lookup rows never
multiply submissions. Feed copies are dropped by ``seq``; the first candidate
of each pair comes from a map-side combined aggregation, and joining it back
splits a pair that is submitted very often over several tasks.
Judged rows are checkpointed once before numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradebook.functions import scoring as S
from gradebook.operators.ids import assign_dense_ids, max_id
from gradebook.operators.keys import PAIR, drop_feed_repeats, enrolled_pairs, graded_pairs
from gradebook.plans.grading import with_coursework_means
from gradebook.plans.reports import over_absence_limit
from gradebook.session import materialize
from gradebook.sources.tables import Tables

OUT_OF_RANGE = 50001
NOT_ENROLLED = 50002
ALREADY_GRADED = 50003
OVER_ABSENCE = 50000
UNKNOWN_KEY = 547

SUBMISSION_COLS = ["seq", "student_id", "course_id", "midterm", "final"]
OUTCOME_COLS = SUBMISSION_COLS + ["accepted", "error_code", "grade_id", "score", "status"]


def _flag(keys: DataFrame, on: list[str], name: str) -> DataFrame:
    return keys.withColumn(name, F.lit(True))


def enrollment_violations(ds: Tables, submissions: DataFrame | None = None) -> DataFrame:
    """Submissions (one per ``seq``) whose pair has no enrollment; null ids never match."""
    subs = (ds.grade_submissions if submissions is None else submissions).select(*SUBMISSION_COLS[:3])
    bad = subs.join(enrolled_pairs(ds.enrollments), PAIR, "left_anti")
    return drop_feed_repeats(bad, "seq", *PAIR).select("seq", "student_id", "course_id")


def attendance_violations(ds: Tables, limit: float = 0.30, submissions: DataFrame | None = None) -> DataFrame:
    """Submissions (one per ``seq``) whose pair is over the absence limit."""
    subs = (ds.grade_submissions if submissions is None else submissions).select(*SUBMISSION_COLS[:3])
    over = over_absence_limit(ds.attendance, limit).select(*PAIR, "sessions_attended", "sessions_total")
    bad = subs.join(over, PAIR)
    return drop_feed_repeats(bad, "seq", *PAIR).select("seq", "student_id", "course_id", "sessions_attended",
                                                       "sessions_total")


def assign_ids(ds: Tables, submissions: DataFrame | None = None) -> DataFrame:
    """Dense grade ids for the distinct submission ``seq`` values, continuing
    from the largest stored grade id."""
    subs = ds.grade_submissions if submissions is None else submissions
    seqs = materialize(subs.select("seq").distinct())
    return assign_dense_ids(seqs, ["seq"], "grade_id", max_id(ds.grades, "grade_id")).select("seq", "grade_id")


def _numbered(judged: DataFrame, grades: DataFrame, atomic: bool, start: Column | int | None = None) -> DataFrame:
    """Sets ``accepted`` and numbers accepted rows in ``seq`` order after the
    largest stored grade id (or after ``start``); in atomic mode one rejection
    accepts nothing.

    The judged rows are checkpointed first: numbering reads them several times
    (value bounds, bucket numbering, rejected rows), and each read would
    otherwise repeat the lookups, the de-duplication and the per-pair aggregation.
    """
    judged = materialize(judged)
    ok = F.col("error_code").isNull()
    if atomic:
        rejected = judged.where(~ok).select(F.count(F.lit(1)).alias("n")).scalar()
        ok = ok & (rejected == 0)
    judged = judged.withColumn("accepted", ok)
    accepted = assign_dense_ids(judged.where("accepted"), ["seq"], "grade_id",
                                max_id(grades, "grade_id") if start is None else start)
    rejected = judged.where(~F.col("accepted")).withColumn("grade_id", F.lit(None).cast("long"))
    return accepted.unionByName(rejected)


def number_outcomes(judged: DataFrame, start: Column | int, atomic: bool = False) -> DataFrame:
    """Outcome rows for judged submissions, numbering accepted ones after ``start``."""
    return _finish(_numbered(judged, None, atomic, start))


def _finish(df: DataFrame) -> DataFrame:
    acc = F.col("accepted")
    return df.select(*SUBMISSION_COLS, "accepted", F.col("error_code").cast("int").alias("error_code"),
                     F.when(acc, F.col("grade_id")).alias("grade_id"),
                     F.when(acc, F.col("score")).alias("score"), F.when(acc, F.col("status")).alias("status"))


def judge_exam(ds: Tables, submissions: DataFrame | None = None, grades: DataFrame | None = None,
               enrolled: DataFrame | None = None, graded: DataFrame | None = None,
               also: tuple[str, ...] = ()) -> DataFrame:
    """Submissions with the exam-rule ``error_code`` (null when it passes), score and status,
    and the feed columns named in ``also``.

    ``enrolled`` and ``graded`` may pass precomputed distinct pair sets.
    """
    subs = (ds.grade_submissions if submissions is None else submissions).select(*SUBMISSION_COLS, *also)
    grades = ds.grades if grades is None else grades
    enrolled = enrolled_pairs(ds.enrollments) if enrolled is None else enrolled
    graded = graded_pairs(grades) if graded is None else graded
    in_range = S.marks_in_range()
    # Only the first submission in range of an enrolled, ungraded pair is accepted. One row per pair is made first,
    # combined map-side, so the key sets are joined to few rows and a pair submitted millions of times stays split.
    firsts = (subs.where(in_range).groupBy(*PAIR).agg(F.min("seq").alias("_first"))
              .join(enrolled, PAIR, "left_semi").join(_flag(graded, PAIR, "_graded"), PAIR, "left"))
    j = drop_feed_repeats(subs, "seq").join(firsts, PAIR, "left")
    code = (F.when(~in_range, F.lit(OUT_OF_RANGE))
            .when(F.col("_first").isNull(), F.lit(NOT_ENROLLED))
            .when(F.col("_graded").isNotNull() | (F.col("seq") != F.col("_first")), F.lit(ALREADY_GRADED)))
    t = S.score_tenths()
    return j.select(*SUBMISSION_COLS, *also, code.alias("error_code"), S.tenths_to_score(t).alias("score"),
                    S.exam_status(t).alias("status"))


def enter_exam_grades(ds: Tables, atomic: bool = False, submissions: DataFrame | None = None,
                      grades: DataFrame | None = None) -> DataFrame:
    """Exam-rule bulk entry: one outcome row per distinct ``seq``.

    Accepted rows carry a new ``grade_id`` (after the largest stored one, in
    ``seq`` order), the exact score and an ``exam`` status; rejected rows carry
    their error code.
    """
    grades = ds.grades if grades is None else grades
    return _finish(_numbered(judge_exam(ds, submissions, grades), grades, atomic))


def coursework_lookups(ds: Tables, limit: float = 0.30) -> dict[str, DataFrame]:
    """The static key sets coursework entry joins to: ``over`` (pairs over the
    absence limit), ``students`` (known ids with homework and quiz means) and
    ``courses`` (known ids)."""
    over = over_absence_limit(ds.attendance, limit).select(*PAIR).distinct().withColumn("_over", F.lit(True))
    students = with_coursework_means(
        ds.students.select("student_id").distinct().withColumn("_student", F.lit(True)), ds)
    courses = ds.courses.select("course_id").distinct().withColumn("_course", F.lit(True))
    return {"over": over, "students": students, "courses": courses}


def judge_coursework(ds: Tables, submissions: DataFrame | None = None, limit: float = 0.30,
                     lookups: dict[str, DataFrame] | None = None, dedup: bool = True) -> DataFrame:
    """Submissions with the coursework-rule ``error_code``, score and status.

    With ``dedup=False`` the submissions must already hold one row per ``seq``
    (as in a de-duplicated stream).
    """
    subs = (ds.grade_submissions if submissions is None else submissions).select(*SUBMISSION_COLS)
    lk = coursework_lookups(ds, limit) if lookups is None else lookups
    j = subs.join(lk["over"], PAIR, "left")
    if dedup:
        j = drop_feed_repeats(j, "seq", *PAIR)
    j = j.join(lk["students"], "student_id", "left").join(lk["courses"], "course_id", "left")
    unknown = ((F.col("student_id").isNotNull() & F.col("_student").isNull())
               | (F.col("course_id").isNotNull() & F.col("_course").isNull()))
    code = (F.when(~S.marks_in_range(), F.lit(OUT_OF_RANGE))
            .when(F.col("_over").isNotNull(), F.lit(OVER_ABSENCE))
            .when(unknown, F.lit(UNKNOWN_KEY)))
    score = S.coursework_score(F.col("homework_mean"), F.col("quiz_mean"))
    return j.select(*SUBMISSION_COLS, code.alias("error_code"), score.alias("score"),
                    S.coursework_status(score).alias("status"))


def enter_coursework_grades(ds: Tables, atomic: bool = False, submissions: DataFrame | None = None,
                            grades: DataFrame | None = None, limit: float = 0.30,
                            lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Coursework-rule bulk entry: one outcome row per distinct ``seq``."""
    grades = ds.grades if grades is None else grades
    return _finish(_numbered(judge_coursework(ds, submissions, limit, lookups), grades, atomic))


def submission_outcome_summary(ds: Tables) -> DataFrame:
    """Per course id and error code (null for accepted), the number of
    distinct submissions under exam-rule entry."""
    outcomes = judge_exam(ds)
    return outcomes.groupBy("course_id", "error_code").agg(F.count(F.lit(1)).alias("submissions")) \
        .select("course_id", F.col("error_code").cast("int").alias("error_code"), "submissions")


def submission_entry_by_login(ds: Tables) -> DataFrame:
    """Per login, its distinct submissions and how exam-rule entry judged them."""
    codes = {f"rejected_{c}": F.count_if(F.col("error_code") == c) for c in (OUT_OF_RANGE, NOT_ENROLLED, ALREADY_GRADED)}
    return judge_exam(ds, also=("entered_by",)).groupBy("entered_by").agg(
        F.count(F.lit(1)).alias("submissions"), F.count_if(F.col("error_code").isNull()).alias("accepted"),
        *(n.alias(name) for name, n in codes.items()))


def as_grade_rows(outcomes: DataFrame) -> DataFrame:
    """Accepted outcomes in the stored ``grades`` layout."""
    return outcomes.where("accepted").select(
        "grade_id", "student_id", "course_id", "midterm", "final",
        F.col("score").cast("double").alias("score"), "status")


def rejected_rows(outcomes: DataFrame) -> DataFrame:
    """Rejected submissions with their error codes."""
    return outcomes.where(~F.col("accepted")).select(*SUBMISSION_COLS, "error_code")


def write_entry(outcomes: DataFrame, grades_path: str, rejected_path: str) -> None:
    """Append accepted rows to the grades table and write the rejections.

    ``outcomes`` should be materialized (read back or checkpointed) so both
    writes see the same ids.
    """
    as_grade_rows(outcomes).write.mode("append").parquet(grades_path)
    rejected_rows(outcomes).write.mode("overwrite").parquet(rejected_path)
