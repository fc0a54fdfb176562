"""Student records that probably describe the same person.

Records match if they have one department, close registration dates, and names that are equal or one character apart once
case, accents and spaces are set aside. Equal names are brought together first. Names that differ by one character share
what is left when that character is taken out, so only names with a common remainder are compared, never a whole
department.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradebook.operators.groups import linked_groups
from gradebook.session import materialize
from gradebook.sources.tables import Tables


def _letters() -> tuple[str, str]:
    """All characters that Unicode can split into a letter and marks, and those letters; ı counts as i."""
    split = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in range(0xC0, sys.maxunicode + 1)
             if unicodedata.decomposition(chr(c)) and not unicodedata.decomposition(chr(c)).startswith("<")}
    plain = {c: parts[0] for c, parts in split.items() if len(parts) > 1 and all(unicodedata.category(p)[0] == "M" for p in parts[1:])}
    plain["ı"] = "i"
    return "".join(plain), "".join(plain.values())


def folded(name: Column) -> Column:
    """A name without upper case, accents, outer spaces and repeated inner ones."""
    plain = F.regexp_replace(F.translate(F.lower(name), *_letters()), r"\p{M}", "")
    return F.trim(F.regexp_replace(plain, r"(?U)\s+", " "))


def name_links(stretches: DataFrame, max_days: int) -> DataFrame:
    """``a`` and ``b``: the nodes of stretches in one department with close dates whose names differ by one character.

    A name has about as many remainders as characters. Their number can't be told from the size of the stored table, so
    they are always joined with a shuffle.
    """
    places = F.sequence(F.lit(1), F.length("name") + 1)
    rest = F.array_distinct(F.transform(places, lambda i: F.concat(F.col("name").substr(F.lit(1), i - 1), F.col("name").substr(i + 1, F.length("name")))))
    keyed = materialize(stretches.withColumn("rest", F.explode(rest)))
    a, b = keyed.alias("a"), keyed.alias("b").hint("merge")
    close = (F.col("a.start") <= F.col("b.end") + max_days) & (F.col("b.start") <= F.col("a.end") + max_days)
    return a.join(b, (F.col("a.department_id") == F.col("b.department_id")) & (F.col("a.rest") == F.col("b.rest"))
                  & (F.col("a.name") < F.col("b.name")) & close & (F.levenshtein("a.name", "b.name") <= 1)).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def duplicate_students(ds: Tables, max_days: int = 30) -> DataFrame:
    """Students in groups of two or more that probably are one person, with the group's smallest id and its size.

    A record without a first name, last name, department or registration date matches nobody.
    """
    name = folded(F.concat("first_name", F.lit(" "), "last_name"))
    people = materialize(ds.students.select("student_id", "department_id", name.alias("name"), F.unix_date("registered_on").alias("day"))
                         .dropna())
    same = ["department_id", "name"]
    # Dates of one name that follow each other closely form a stretch; every record in it belongs together. There is one
    # row for each date, however many students share name and date.
    days = people.groupBy(*same, "day").agg(F.min("student_id").alias("first_id"))
    order = Window.partitionBy(*same).orderBy("day")
    days = materialize(days.withColumn("_gap", (F.col("day") - F.lag("day").over(order) > max_days).cast("int"))
                       .withColumn("stretch", F.coalesce(F.sum("_gap").over(order), F.lit(0))).drop("_gap"))
    stretches = days.groupBy(*same, "stretch").agg(F.min("first_id").alias("node"), F.min("day").alias("start"), F.max("day").alias("end"))
    groups = linked_groups(name_links(stretches, max_days))
    # Here, too, compressed files say little about the size of the rows: no side goes through the driver.
    node = days.join(stretches.select(*same, "stretch", "node").hint("merge"), [*same, "stretch"]).select(*same, "day", "node")
    placed = materialize(people.join(node.hint("merge"), [*same, "day"]).join(groups.hint("merge"), "node", "left").select(
        "student_id", F.coalesce("group_id", "node").alias("group_id")))
    sizes = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return placed.join(sizes.hint("merge"), "group_id").select("student_id", "group_id", "group_size")
