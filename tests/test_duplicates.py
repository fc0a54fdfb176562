"""Probable double student records against a comparison of all pairs; the names are made up for the test."""

import datetime as dt
import random
import unicodedata

from gradebook.operators.groups import linked_groups
from gradebook.plans.duplicates import duplicate_students, name_links
from gradebook.sources.tables import Tables

from fixtures import frame


def plain_name(first, last):
    text = unicodedata.normalize("NFD", f"{first} {last}".lower().replace("ı", "i"))
    return " ".join("".join(c for c in text if unicodedata.category(c)[0] != "M").split())


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[k + (len(a) == len(b)):] == b[k + 1:]


def plain_groups(rows):
    known = [(r["student_id"], r["department_id"], plain_name(r["first_name"], r["last_name"]), r["registered_on"])
             for r in rows if None not in r.values()]
    group = {s: s for s, *_ in known}
    changed = True
    while changed:
        changed = False
        for s, d, n, t in known:
            for s2, d2, n2, t2 in known:
                if d == d2 and abs((t - t2).days) <= 30 and one_apart(n, n2) and group[s] != group[s2]:
                    group[s] = group[s2] = min(group[s], group[s2])
                    changed = True
    sizes = list(group.values())
    return {(s, g, sizes.count(g)) for s, g in group.items() if sizes.count(g) > 1}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    draw, rows = random.Random(11), []
    names = [("Işıl", "Çelik"), ("ISIL", "Celik "), ("Isıl", "Çelık"), ("İsil", "Çelik"), ("Işılx", "Çelik"), ("Ada", "Ek"), ("Ad", "Ek"),
             ("Adam", "Ek"), ("Adams", "Ek"), ("Eda", "Ek"), (" Ada", " Ek"), ("Ada", None), ("", "")]
    for i in range(230):
        first, last = draw.choice(names)
        rows.append(dict(student_id=i, first_name=first, last_name=last, department_id=draw.choice([1, 2, 3, 4, 5, None]),
                         registered_on=draw.choice([None] + [dt.date(2020, 1, 1) + dt.timedelta(days=draw.randint(0, 900))] * 9)))
    got = duplicate_students(Tables.of(spark, students=frame(spark, "students", rows))).collect()
    wanted = plain_groups(rows)
    assert {tuple(r) for r in got} == wanted and len(got) == len(wanted) > 50
    assert duplicate_students(Tables.of(spark)).count() == 0


def test_names_are_compared_without_broadcasting_them(spark):
    rows = [(1, "ada ek", 1, 0, 0), (1, "adam ek", 2, 20, 40), (1, "adams ek", 3, 90, 90), (2, "ad ek", 4, 0, 0)]
    links = name_links(spark.createDataFrame(rows, "department_id long, name string, node long, start int, end int"), 30)
    assert [tuple(r) for r in links.distinct().collect()] == [(1, 2)]
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    found = duplicate_students(Tables.of(spark, students=frame(spark, "students", [])))
    assert "Broadcast" not in found._jdf.queryExecution().sparkPlan().toString()


def test_linked_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(30)] + [(100, 101)], "a long, b long")
    assert {r.node: r.group_id for r in linked_groups(links).collect()} == {**dict.fromkeys(range(31), 0), 100: 100, 101: 100}
