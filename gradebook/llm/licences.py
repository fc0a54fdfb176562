"""Licence families of the notices in a document, by a trained classifier and a comparison with known notices.

A sparse logistic regression over single words and word pairs is trained on notices of each family and on paragraphs
that are no licence. Lines are judged, and sentences of each paragraph, whose lines are joined first: licence texts are
often wrapped. One counts as a family's notice if that family is the most probable, its probability reaches a limit set
on notices kept from training, it shares enough wording with one of the family's notices, and it names no condition or
licence that they don't have. Otherwise its family is unknown. Everything that reads documents is a DataFrame expression.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
MAX_PLAIN_PARAGRAPHS = 500
MIN_WORDING = 0.6
# Short notices as authors write them, by family.
NOTICES = {
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is MIT licensed.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction."],
    "apache": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0.",
               "Distributed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "Released under the GNU General Public License, version 2 or later.", "Licensed under the GPL, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.", "Released under the LGPL, version 3.",
             "This library is free software under the terms of the GNU Lesser General Public License."],
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.", "Released under the AGPL, version 3."],
    "bsd": ["Licensed under the BSD 3-Clause License.", "Released under the BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
            "Licensed under the Mozilla Public License 2.0.", "Released under the MPL 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "Available under the Creative Commons Attribution-ShareAlike 4.0 License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nd": ["Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nc-nd": ["Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "epl": ["Licensed under the Eclipse Public License 2.0.", "Released under the EPL 2.0."],
    "public-domain": ["Released into the public domain under CC0 1.0.", "This is free and unencumbered software released into the "
                      "public domain.", "Dedicated to the public domain under the Creative Commons CC0 waiver."],
    "all-rights-reserved": ["Copyright 2020. All rights reserved.", "All rights reserved. No part may be reproduced without permission."],
}
# Paragraphs that use the same words without granting anything.
NO_NOTICES = ["You need a driving license to rent a car.", "The software license server is down again.",
              "Under the new version of the law, every public house needs a license.", "She works at MIT on general methods.",
              "The apache helicopter landed under cover.", "The public was under the impression that the work was free.",
              "A fishing license costs 40 euros a year.", "The court ruled on the copyright of the song.",
              "The warranty of this product covers two years.", "Attribution of the painting remains disputed."]
# Names of licences, and how notices in the languages of the corpus use them.
NAMES = {
    "mit": ["MIT"], "apache": ["Apache 2.0"], "gpl": ["GPLv3", "GPL-3.0-or-later", "GNU GPL", "GNU General Public License"],
    "lgpl": ["LGPLv3", "LGPL-2.1-or-later", "GNU LGPL", "GNU Lesser General Public License"],
    "agpl": ["AGPLv3", "AGPL-3.0-or-later", "GNU AGPL", "GNU Affero General Public License"], "bsd": ["BSD", "BSD-3-Clause"],
    "mpl": ["MPL 2.0", "Mozilla Public License 2.0"], "cc-by": ["CC BY 4.0"], "cc-by-sa": ["CC BY-SA 4.0"],
    "cc-by-nc": ["CC BY-NC 4.0"], "cc-by-nd": ["CC BY-ND 4.0"], "cc-by-nc-sa": ["CC BY-NC-SA 4.0"], "cc-by-nc-nd": ["CC BY-NC-ND 4.0"],
    "epl": ["EPL 2.0", "Eclipse Public License 2.0"], "public-domain": ["CC0 1.0"],
}
PHRASES = ["Released under {}.", "Distributed under {}.", "Licensed under {}.", "Available under the {} license.", "License: {}",
           "SPDX-License-Identifier: {}", "{}-Lizenz", "Veröffentlicht unter der {}-Lizenz.", "Lizenziert unter {}.",
           "Dieses Werk steht unter der {}.", "Publié sous licence {}.", "Distribué sous la licence {}.",
           "Publicado bajo la licencia {}.", "Distribuido bajo licencia {}."]
for _family, _names in NAMES.items():
    NOTICES[_family] += [phrase.format(name) for name in _names for phrase in PHRASES]
NOTICES["public-domain"] += ["Dieses Werk ist gemeinfrei.", "Cette œuvre est dans le domaine public.", "Esta obra es de dominio público."]
NOTICES["all-rights-reserved"] += ["Alle Rechte vorbehalten.", "Tous droits réservés.", "Todos los derechos reservados."]
NO_NOTICES += ["Er kam mit einer neuen Lizenz zurück.", "Mit dieser Lizenz darf man Taxi fahren.", "Die Lizenz kostet mit Steuern 40 Euro.",
               "Elle a obtenu une licence de lettres.", "La licence de pêche coûte 40 euros.", "Perdió la licencia de conducir.",
               "La licencia de pesca cuesta 40 euros."]
# Every notice has one of these or a name; a text without any is no licence notice.
SIGNS = ["licen[cs]", "lizen[zs]", "copyright", r"rights\s+reserved", r"rechte\s+vorbehalten", r"droits\s+réservés",
         r"derechos\s+reservados", r"public\s+domain", r"domaine\s+public", r"dominio\s+público", "gemeinfrei",
         r"creative\s+commons", r"cc[\s-]by", "cc0", r"hereby\s+granted", r"redistribution\s+and\s+use"]
# Terms that speak against a family whose notices lack them: versions of a licence with other conditions, and refusals.
QUALIFIERS = ["affero", "lesser", "nc", "nd", "sa", "noncommercial", "noderivatives", "noderivs", "sharealike", "not licensed",
              "not released", "not distributed", "not available", "not under", "never licensed", "no longer", "nicht unter",
              "nicht lizenziert", "pas sous", "pas distribué", "no está", "no bajo"]
# The first words of the names count in any case, but those that are also ordinary words only in capitals.
_FIRST = sorted({re.match("[A-Za-z]+?(?=v?[^A-Za-z]|$)", name)[0] for names in NAMES.values() for name in names})
_CAPITALS = [name for name in _FIRST if name in ("CC", "MIT")]
_ANY_CASE = [name.lower() for name in _FIRST if name not in _CAPITALS]
_END = r"(?=v?\d|\P{L}|$)"


def signed(text: Column) -> Column:
    """Whether a text has a sign of a licence."""
    return (F.lower(text).rlike("|".join([*SIGNS, rf"(?<!\p{{L}})(?:{'|'.join(_ANY_CASE)}){_END}"]))
            | text.rlike(rf"(?<!\p{{L}})(?:{'|'.join(_CAPITALS)}){_END}"))


def terms(paragraph: Column) -> Column:
    """Distinct words and word pairs, in lower case; numbers are all alike, and apart from a name before them."""
    clean = F.regexp_replace(F.lower(paragraph), r"v?\d+(\.\d+)*", " 0 ")
    words = F.filter(F.split(clean, r"[^\p{L}0]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def qualifiers(paragraph: Column) -> Column:
    """The :data:`QUALIFIERS` of a text, and the names of public licences in it."""
    named = F.regexp_extract_all(F.lower(paragraph), F.lit(r"(\p{L}+)\s+public\s+licen[cs]e"), F.lit(1))
    return F.concat(F.array_intersect(terms(paragraph), F.array(*map(F.lit, QUALIFIERS))),
                    F.transform(named, lambda n: F.concat(n, F.lit(" public"))))


@dataclass(frozen=True)
class LicenceModel:
    """Families (the unknown one first), the weights of each term for them, and the least probability that counts."""

    families: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    limit: float = 0.5

    def probabilities(self, found: Column) -> Column:
        """Probability of every family for an array of terms."""
        table = F.from_json(F.lit(json.dumps(self.weights)), "map<string,array<double>>")
        start = F.array(*map(F.lit, self.intercepts))
        sums = F.aggregate(F.filter(F.transform(found, lambda t: F.try_element_at(table, t)), lambda w: w.isNotNull()), start,
                           lambda total, w: F.zip_with(total, w, lambda a, b: a + b))
        powers = F.transform(sums, F.exp)
        return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def _train(rows: DataFrame, families: list[str]) -> LicenceModel:
    counted = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(rows.where("notice"))
    fitted = LogisticRegression(regParam=0.002, family="multinomial", maxIter=60).fit(counted.transform(rows))
    matrix = fitted.coefficientMatrix.toArray()
    return LicenceModel(families, [float(x) for x in fitted.interceptVector],
                        {term: [round(float(x), 5) for x in matrix[:, k]] for k, term in enumerate(counted.vocabulary)})


def fit(spark: SparkSession, docs: DataFrame, text: str = "text", most: int = MAX_PLAIN_PARAGRAPHS) -> LicenceModel:
    """A model from the known notices and at most ``most`` first lines of documents that show no sign of a licence.

    Terms that no notice has carry no weight.

    The limit is calibrated on every third notice and plain paragraph: a model trained on the others scores them, and
    the limit lies halfway between the weakest right notice and the strongest plain paragraph.
    """
    families = [UNKNOWN, *NOTICES]
    known = [(float(k), p) for k, f in enumerate(families) for p in (NOTICES[f] if k else NO_NOTICES)]
    plain = (docs.select(F.substring_index(text, "\n", 1).alias("p")).where(~signed(F.col("p")))
             .orderBy(F.xxhash64("p"), "p").limit(most).collect())
    rows = spark.createDataFrame([(n, n < len(known), *r) for n, r in enumerate(known + [(0.0, r["p"]) for r in plain])],
                                 "n int, notice boolean, label double, p string").coalesce(1)
    rows = rows.select("n", "notice", "label", terms(F.col("p")).alias("terms")).cache()
    trial = _train(rows.where("n % 3 <> 2"), families)
    tested = rows.where("n % 3 = 2").select("label", trial.probabilities(F.col("terms")).alias("p")).collect()
    right = [r["p"][int(r["label"])] for r in tested if r["label"] and r["p"][int(r["label"])] == max(r["p"])]
    wrong = [max(r["p"][1:]) for r in tested if not r["label"]]
    model = _train(rows, families)
    rows.unpersist()
    limit = (min(right, default=0.5) + max(wrong, default=0.5)) / 2
    return LicenceModel(model.families, model.intercepts, model.weights, min(max(limit, 0.2), 0.8))


def sentences(lines: Column, parts: Column, starts: Column) -> Column:
    """Sentences that are not just a line: first and last line, and text.

    ``parts`` are the lines cut at the ends of sentences, ``starts`` the places among them where a sentence begins.
    """
    def joined(start: Column, k: Column) -> Column:
        own = F.slice(parts, start + 1, F.coalesce(F.get(starts, k + 1), F.size(parts)) - start)
        return F.struct(F.get(parts, start)["line"].alias("line"), F.element_at(own, -1)["line"].alias("last"),
                        F.concat_ws(" ", F.transform(own, lambda s: s["p"])).alias("p"))

    return F.filter(F.transform(starts, joined), lambda s: s["p"] != F.get(lines, s["line"])["p"])


def scan(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``licences`` and ``families`` of every document.

    ``licences`` has an entry for each line with a sign of a licence, in order: its number from 0, the family (or
    unknown), the probability of the likeliest family and the share of wording it has in common with that family's
    closest notice. A sentence that is closer to a notice than the lines it runs over takes their place, under the
    number of its first line. Sentences end at a full stop, exclamation or question mark, or with their paragraph.
    ``families`` lists the confirmed ones once. Both are empty for null and empty texts.
    """
    found = docs.select(F.col(key).alias("key"), F.when(signed(F.col(text)), F.transform(
        F.split(text, "\n"), lambda p, n: F.struct(n.alias("line"), n.alias("last"), p.alias("p")))).alias("lines"))
    found = found.withColumn("parts", F.flatten(F.transform("lines", lambda s: F.transform(
        F.split(s["p"], r"(?<=[.!?])\s+"), lambda p: F.struct(s["line"].alias("line"), p.alias("p"))))))
    blank, ends = r"^\s*$", r"""^\s*$|[.!?]["')\]]*\s*$"""
    found = found.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("parts") - 1), lambda k: (k == 0) | F.get(
        "parts", k)["p"].rlike(blank) | F.get("parts", k - 1)["p"].rlike(ends)))
    # One notice after another in a constant array of arrays of terms, by family.
    notices = docs.sparkSession.createDataFrame([(k, p) for k, f in enumerate(model.families[1:]) for p in NOTICES[f]],
                                                "k int, p string").select("k", terms(F.col("p")).alias("t")).collect()
    known = [[list(r["t"]) for r in notices if r["k"] == k] for k in range(len(model.families) - 1)]
    table = F.from_json(F.lit(json.dumps(known)), "array<array<array<string>>>")
    vocabulary = F.from_json(F.lit(json.dumps(list(model.weights))), "array<string>")
    names = F.array(*map(F.lit, model.families))

    def judged(passages: Column) -> Column:
        own = F.filter(passages, lambda s: signed(s["p"]))
        scored = F.transform(own, lambda s: F.struct(
            s["line"], s["last"], F.array_intersect(terms(s["p"]), vocabulary).alias("terms"), qualifiers(s["p"]).alias("but")))
        scored = F.transform(scored, lambda s: F.struct(
            s["line"], s["last"], s["terms"], s["but"], model.probabilities(s["terms"]).alias("p")))
        best = F.transform(scored, lambda s: F.struct(
            s["line"], s["last"], s["terms"], s["but"], F.array_max(s["p"]).alias("probability"),
            F.array_position(s["p"], F.array_max(s["p"])).cast("int").alias("place")))
        compared = F.transform(best, lambda s: F.struct(
            s["line"], s["last"], s["place"], s["probability"],
            F.when(s["place"] > 1, F.size(F.array_except(s["but"], F.flatten(F.get(table, s["place"] - 2)))) == 0).alias("fits"),
            F.when(s["place"] > 1, F.array_max(F.transform(
                F.get(table, s["place"] - 2), lambda t: F.size(F.array_intersect(t, s["terms"])) / F.size(t)))).otherwise(0.0).alias("wording")))
        return F.transform(compared, lambda s: F.struct(
            s["line"].alias("line"), s["last"].alias("last"),
            F.when((s["probability"] >= model.limit) & (s["wording"] >= MIN_WORDING) & s["fits"], F.get(names, s["place"] - 1))
            .otherwise(UNKNOWN).alias("family"), s["probability"].alias("probability"), s["wording"].alias("wording")))

    def apart(a: Column, b: Column) -> Column:
        return (a["last"] < b["line"]) | (b["last"] < a["line"])

    def closer(sentence: Column, line: Column) -> Column:
        """Whether the sentence says more; as much is enough for one within the line."""
        within = (sentence["line"] == sentence["last"]) & (sentence["wording"] >= line["wording"])
        return (sentence["family"] != UNKNOWN) & (
            (line["family"] == UNKNOWN) | within | (sentence["wording"] > line["wording"]))

    found = found.select("key", judged(F.col("lines")).alias("own"),
                         judged(sentences(F.col("lines"), F.col("parts"), F.col("starts"))).alias("joined"))
    found = found.withColumn("joined", F.filter("joined", lambda s: F.forall("own", lambda o: apart(s, o) | closer(s, o))))
    left = F.filter("own", lambda o: F.forall("joined", lambda s: apart(s, o)))
    entries = F.transform(F.array_sort(F.concat(left, "joined")), lambda s: F.struct(
        *(s[c].alias(c) for c in ("line", "family", "probability", "wording"))))
    none = F.array().cast("array<struct<line:int,family:string,probability:double,wording:double>>")
    out = found.select(F.col("key").alias(key), F.coalesce(entries, none).alias("licences"))
    return out.withColumn("families", F.array_sort(F.array_distinct(F.filter(
        F.transform("licences", lambda s: s["family"]), lambda f: f != UNKNOWN))))
