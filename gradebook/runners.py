"""Run each job over a folder of academic tables.

Every function here takes ``(spark, root)``, reads the tables under ``root``
with their declared schemas and returns the job's result as a DataFrame.
Jobs with parameters run with their defaults; jobs about one student or one
login pick it from the data (see :func:`busiest_student_id` and
:func:`busiest_login`), so they always run over the whole tables. Jobs that
write keep their output in a fresh folder under ``spark.checkpoint.dir`` and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradebook.operators.ids import assign_dense_ids
from gradebook.plans import (access, approx, comparisons, corrections, duplicates, entry, extracts, forecast, generate, grading,
                             lifecycle, nightly, planning, quality, reports, summary, versions)
from gradebook.session import new_run_dir
from gradebook.sources.runs import RunStore
from gradebook.sources.tables import Tables


def busiest_student_id(ds: Tables) -> Column:
    """The student id with the most stored grade rows, smallest id on ties,
    as a lazy scalar subquery."""
    return (ds.grades.where(F.col("student_id").isNotNull()).groupBy("student_id").count()
            .orderBy(F.col("count").desc(), F.col("student_id").asc()).limit(1)
            .select("student_id").scalar())


def busiest_login(ds: Tables) -> Column:
    """The login name of the smallest account id linked to the busiest student."""
    return (ds.accounts.where(F.col("student_id") == busiest_student_id(ds))
            .orderBy("user_id").limit(1).select("user_name").scalar())


def head_login(ds: Tables) -> Column:
    """The login name of the smallest account id holding the department head role."""
    return (ds.accounts.where(F.array_contains("roles", "department_head"))
            .orderBy("user_id").limit(1).select("user_name").scalar())


def _ds(spark: SparkSession, root: str) -> Tables:
    return Tables.at(spark, root)


# Reports


def student_roster(spark: SparkSession, root: str) -> DataFrame:
    return reports.student_roster(_ds(spark, root))


def student_courses(spark: SparkSession, root: str) -> DataFrame:
    return reports.student_courses(_ds(spark, root))


def grade_sheet(spark: SparkSession, root: str) -> DataFrame:
    return reports.grade_sheet(_ds(spark, root))


def department_headcount(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_headcount(_ds(spark, root))


def student_averages(spark: SparkSession, root: str) -> DataFrame:
    return reports.student_averages(_ds(spark, root))


def student_averages_by_id(spark: SparkSession, root: str) -> DataFrame:
    return reports.student_averages(_ds(spark, root), by_id=True)


def failing_students(spark: SparkSession, root: str) -> DataFrame:
    return reports.failing_students(_ds(spark, root))


def top_student(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_student(_ds(spark, root))


def busiest_student(spark: SparkSession, root: str) -> DataFrame:
    return reports.busiest_student(_ds(spark, root))


def pass_fail(spark: SparkSession, root: str) -> DataFrame:
    return reports.pass_fail(_ds(spark, root))


def transcript(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    return reports.transcript(ds, busiest_student_id(ds))


def all_transcripts(spark: SparkSession, root: str) -> DataFrame:
    return reports.all_transcripts(_ds(spark, root))


def department_success(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_success(_ds(spark, root))


def course_analysis(spark: SparkSession, root: str) -> DataFrame:
    return reports.course_analysis(_ds(spark, root))


def department_achievers(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_achievers(_ds(spark, root))


def enrolled_averages(spark: SparkSession, root: str) -> DataFrame:
    return reports.enrolled_averages(_ds(spark, root))


def stored_transcript(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    return reports.stored_transcript(ds, busiest_student_id(ds))


def all_stored_transcripts(spark: SparkSession, root: str) -> DataFrame:
    return reports.all_stored_transcripts(_ds(spark, root))


def top_students(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_students(_ds(spark, root))


def absence_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.absence_list(_ds(spark, root))


def absence_list_exact(spark: SparkSession, root: str) -> DataFrame:
    return reports.absence_list(_ds(spark, root), exact=True)


def system_average(spark: SparkSession, root: str) -> DataFrame:
    return reports.system_average(_ds(spark, root))


def course_pass_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.course_pass_rate(_ds(spark, root))


def course_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.course_dashboard(_ds(spark, root))


def grade_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.grade_preview(_ds(spark, root))


def grade_lookup(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    return reports.grade_lookup(ds, busiest_student_id(ds))


def student_count(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    return reports.student_count(ds, busiest_student_id(ds))


def at_risk_students(spark: SparkSession, root: str) -> DataFrame:
    return reports.at_risk_students(_ds(spark, root))


def enrollment_grade_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.enrollment_grade_gaps(_ds(spark, root))


def department_year_averages(spark: SparkSession, root: str) -> DataFrame:
    return reports.department_year_averages(_ds(spark, root))


# Grading


def score_grades_basic(spark: SparkSession, root: str) -> DataFrame:
    return grading.score_stored_grades(_ds(spark, root), "basic")


def score_grades_exam(spark: SparkSession, root: str) -> DataFrame:
    return grading.score_stored_grades(_ds(spark, root), "exam")


def score_grades_coursework(spark: SparkSession, root: str) -> DataFrame:
    return grading.score_stored_grades(_ds(spark, root), "coursework")


def score_grades_coursework_normalized(spark: SparkSession, root: str) -> DataFrame:
    return grading.score_stored_grades(_ds(spark, root), "coursework", normalized=True)


def coursework_means(spark: SparkSession, root: str) -> DataFrame:
    return grading.coursework_means(_ds(spark, root))


def stale_grade_results(spark: SparkSession, root: str) -> DataFrame:
    return grading.stale_grade_results(_ds(spark, root))


def final_mark_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.final_mark_forecast(_ds(spark, root))


def duplicate_students(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.duplicate_students(_ds(spark, root))


# Planning


def exam_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return planning.exam_conflicts(_ds(spark, root))


def exam_timetable(spark: SparkSession, root: str) -> DataFrame:
    return planning.exam_timetable(_ds(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return planning.cohort_retention(_ds(spark, root))


def course_preparation(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.course_preparation(_ds(spark, root))


def adjusted_course_means(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.adjusted_course_means(_ds(spark, root))


# Extracts


def student_course_facts(spark: SparkSession, root: str) -> DataFrame:
    return extracts.store_student_course_facts(_ds(spark, root), f"{new_run_dir(spark, 'student_course_facts')}/facts")


def research_extract(spark: SparkSession, root: str) -> DataFrame:
    return extracts.research_extract(_ds(spark, root))


# Validation


def check_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_values(_ds(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_ds(spark, root))


def check_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_references(_ds(spark, root))


def ingest_academic_tables(spark: SparkSession, root: str) -> DataFrame:
    return quality.ingest_tables(spark, root, new_run_dir(spark, "ingest_academic_tables"))


# Grade entry


def enrollment_violations(spark: SparkSession, root: str) -> DataFrame:
    return entry.enrollment_violations(_ds(spark, root))


def attendance_violations(spark: SparkSession, root: str) -> DataFrame:
    return entry.attendance_violations(_ds(spark, root))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    return entry.assign_ids(_ds(spark, root))


def _entered(spark: SparkSession, root: str, job: str, enter) -> DataFrame:
    """Run a bulk entry job: write the outcomes once, then append accepted
    rows to a working copy of grades and write the rejections from them."""
    ds = _ds(spark, root)
    work = new_run_dir(spark, job)
    grades_path = f"{work}/grades"
    ds.grades.write.parquet(grades_path)
    enter(ds).write.parquet(f"{work}/outcomes")
    outcomes = spark.read.parquet(f"{work}/outcomes")
    entry.write_entry(outcomes, grades_path, f"{work}/rejected")
    return outcomes


def enter_exam_grades(spark: SparkSession, root: str) -> DataFrame:
    return _entered(spark, root, "enter_exam_grades", entry.enter_exam_grades)


def enter_coursework_grades(spark: SparkSession, root: str) -> DataFrame:
    return _entered(spark, root, "enter_coursework_grades", entry.enter_coursework_grades)


def submission_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return entry.submission_outcome_summary(_ds(spark, root))


# Corrections


def apply_grade_corrections(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_dir(spark, "apply_grade_corrections")
    paths = {k: f"{work}/{k}" for k in ("grades", "history", "audit", "rejected")}
    return corrections.write_corrections(_ds(spark, root), paths)


def grade_history_entries(spark: SparkSession, root: str) -> DataFrame:
    return corrections.grade_history_entries(_ds(spark, root))


def audit_log_entries(spark: SparkSession, root: str) -> DataFrame:
    return corrections.audit_log_entries(_ds(spark, root))


def grade_versions(spark: SparkSession, root: str) -> DataFrame:
    return versions.grade_versions(_ds(spark, root))


def marks_at_submission(spark: SparkSession, root: str) -> DataFrame:
    return versions.marks_at_submission(_ds(spark, root))


def nightly_grade_run(spark: SparkSession, root: str) -> DataFrame:
    """The first night over the stored tables, published in a store of its own."""
    store = RunStore(spark, new_run_dir(spark, "nightly_grade_run"))
    return nightly.run_night(_ds(spark, root), store, "first")


# Role-scoped datasets


def own_grades(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    return access.own_grades(ds, busiest_login(ds))


def teacher_grades(spark: SparkSession, root: str) -> DataFrame:
    return access.teacher_grades(_ds(spark, root))


def department_grades(spark: SparkSession, root: str) -> DataFrame:
    return access.department_grades(_ds(spark, root))


def visible_grades(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    return access.visible_grades(ds, head_login(ds))


def entitlement_matrix(spark: SparkSession, root: str) -> DataFrame:
    return access.entitlement_matrix(_ds(spark, root))


def teacher_course_report(spark: SparkSession, root: str) -> DataFrame:
    return access.teacher_course_report(_ds(spark, root))


# Lifecycle


def partition_grades(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'partition_grades')}/grades"
    lifecycle.write_partitioned(lifecycle.partition_grades(_ds(spark, root)), path)
    return lifecycle.read_partitioned(spark, path)


def split_hot_cold(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    tiers = lifecycle.split_hot_cold(ds)
    path = f"{new_run_dir(spark, 'split_hot_cold')}/tiers"
    lifecycle.write_tiers(tiers, path)
    return spark.read.parquet(path).select("grade_id", "grade_date", "tier")


def archive_old_grades(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_dir(spark, "archive_old_grades")
    return lifecycle.archive_grades(_ds(spark, root), f"{work}/archive", f"{work}/live")


def materialize_course_dashboard(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'materialize_course_dashboard')}/dashboard"
    return lifecycle.materialize_course_dashboard(_ds(spark, root), path)


def cluster_grades_for_lookup(spark: SparkSession, root: str) -> DataFrame:
    path = f"{new_run_dir(spark, 'cluster_grades_for_lookup')}/grades"
    return lifecycle.cluster_grades_for_lookup(_ds(spark, root), path)


# Summaries


def update_course_summary(spark: SparkSession, root: str) -> DataFrame:
    """Store the summary of stored grades, then apply the accepted coursework
    entries as +1 images without rereading the grades."""
    ds = _ds(spark, root)
    work = new_run_dir(spark, "update_course_summary")
    summary.initial_summary(ds.grades).write.parquet(f"{work}/summary/v0")
    accepted = entry.judge_coursework(ds).where("error_code is null").withColumn("score", F.col("score").cast("double"))
    stored = spark.read.parquet(f"{work}/summary/v0")
    summary.apply_changes(stored, inserted=accepted).write.parquet(f"{work}/summary/v1")
    return spark.read.parquet(f"{work}/summary/v1")


# Generation


def generate_submissions(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    return generate.generate_submissions(spark, ds.students, ds.courses, seed=42)


def generate_enrollments(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    return generate.generate_enrollments(ds.students, ds.courses, seed=42)


def sample_ungraded_grades(spark: SparkSession, root: str) -> DataFrame:
    ds = _ds(spark, root)
    return generate.sample_ungraded_grades(ds.enrollments, ds.grades, seed=42)


def load_test_grade_entry(spark: SparkSession, root: str) -> DataFrame:
    """A grade-entry load scenario sized by the given tables: as many courses,
    students and submissions as they hold, six enrollments per student and a
    sampled, exam-scored grade set. Each generated table is written once to
    the run folder, then exam-rule entry runs over the stored tables."""
    ds = _ds(spark, root)
    work = new_run_dir(spark, "load_test_grade_entry")
    n_courses, n_students = ds.courses.count(), ds.students.count()
    n_subs = ds.grade_submissions.count()

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    courses = stored("courses", generate.generate_courses(spark, max(n_courses, 1)))
    students = stored("students", generate.generate_students(spark, max(n_students, 1)))
    enrollments = stored("enrollments", generate.generate_enrollments(students, courses, seed=7))
    sampled = generate.sample_ungraded_grades(enrollments, spark.createDataFrame([], ds.grades.schema),
                                              n=max(n_students, 1), seed=7)
    scored = grading.score_grades(sampled, ds, "exam")
    grades = stored("grades", assign_dense_ids(scored, ["student_id", "course_id"], "grade_id").select(
        "grade_id", "student_id", "course_id", "midterm", "final", F.col("score").cast("double").alias("score"),
        "status"))
    subs = stored("grade_submissions",
                  generate.generate_submissions(spark, students, courses, n=max(n_subs, 1), seed=7))
    scenario = Tables.of(spark, courses=courses, students=students, enrollments=enrollments, grades=grades,
                         grade_submissions=subs)
    return entry.enter_exam_grades(scenario)


# Approximate counts


def approx_course_enrollment_counts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_course_enrollment_counts(_ds(spark, root))


def approx_department_student_counts(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_department_student_counts(_ds(spark, root))


# Streaming


def _feed_glob(root: str, table: str) -> str:
    """A glob naming the feed's file, so a single-file feed can be streamed."""
    return f"{root}/{table}.parque[t]"


def stream_grade_entry(spark: SparkSession, root: str) -> DataFrame:
    from gradebook.streaming.grade_entry import run_grade_entry_stream
    work = new_run_dir(spark, "stream_grade_entry")
    return run_grade_entry_stream(_ds(spark, root), _feed_glob(root, "grade_submissions"), f"{work}/out",
                                  f"{work}/checkpoint", policy="exam")


def stream_coursework_grade_entry(spark: SparkSession, root: str) -> DataFrame:
    from gradebook.streaming.grade_entry import run_grade_entry_stream
    work = new_run_dir(spark, "stream_coursework_grade_entry")
    return run_grade_entry_stream(_ds(spark, root), _feed_glob(root, "grade_submissions"), f"{work}/out",
                                  f"{work}/checkpoint", policy="coursework")


def stream_grade_corrections(spark: SparkSession, root: str) -> DataFrame:
    from gradebook.streaming.corrections import run_correction_stream
    work = new_run_dir(spark, "stream_grade_corrections")
    return run_correction_stream(_ds(spark, root), _feed_glob(root, "grade_changes"), f"{work}/out",
                                 f"{work}/checkpoint")


def stream_course_summary(spark: SparkSession, root: str) -> DataFrame:
    from gradebook.streaming.summary import run_course_summary_stream
    work = new_run_dir(spark, "stream_course_summary")
    return run_course_summary_stream(_ds(spark, root), _feed_glob(root, "grade_submissions"), f"{work}/out",
                                     f"{work}/checkpoint")


def stream_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from gradebook.streaming.quantiles import run_score_quantile_stream
    work = new_run_dir(spark, "stream_score_quantiles")
    return run_score_quantile_stream(_ds(spark, root), _feed_glob(root, "grade_submissions"), f"{work}/out",
                                     f"{work}/checkpoint")


# Reviews


def submission_entry_by_login(spark: SparkSession, root: str) -> DataFrame:
    return entry.submission_entry_by_login(_ds(spark, root))


def course_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.course_score_distribution(_ds(spark, root))


def correction_activity(spark: SparkSession, root: str) -> DataFrame:
    return corrections.correction_activity(_ds(spark, root))


def check_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Counts of missing keys; the rows themselves go to a quarantine folder."""
    ds = _ds(spark, root)
    quality.rows_without_key(ds).write.partitionBy("table_name").parquet(f"{new_run_dir(spark, 'check_null_keys')}/quarantine")
    return quality.check_null_keys(ds)
