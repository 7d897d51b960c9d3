"""Find licence statements in texts with a trained paragraph classifier.

A sparse multinomial logistic regression over words and word pairs names the
licence family of a paragraph. It learns from varied copies of template texts,
and what no licence looks like from a bounded sample of the corpus. A share of
that sample sets how sure a prediction must be, and a prediction counts only if
the paragraph also holds most of a template of that family. A paragraph is a
line, or neighbouring lines over which a statement is wrapped. Everything runs
as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
COPIES = 12  # varied copies of each template for training
LEAST_OVERLAP = 0.6  # share of a template's terms that a statement holds
PARTS = "array<struct<first:int,last:int,words:array<string>,stated:string>>"

# Usual wordings by licence family: short notices and the opening clauses of the full texts.
TEMPLATES = {
    "mit": (
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Released under the MIT License.",
        "Licensed under the MIT license. See LICENSE in the project root for license information.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
        "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to "
        "the warranties of merchantability, fitness for a particular purpose and noninfringement.",
    ),
    "isc": (
        "ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "apache": (
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ),
    "gpl": (
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "bsd": (
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "mpl": (
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "creative-commons": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work. CC0 1.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright. All rights reserved. No part of this publication may be reproduced without prior written permission.",
        "Confidential and proprietary. Unauthorized copying of this file is strictly prohibited.",
    ),
}


# Lines before and after a line that can belong to its statement: each has a word of the template.
WRAPPED = max(len(text.split()) for texts in TEMPLATES.values() for text in texts)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}0-9]+"), F.lit(0))


def _terms(words: Column) -> Column:
    """Words and pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(words, F.filter(pairs, lambda p: p.isNotNull()))


def _templates(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(family).alias("family"), F.lit(text).alias("paragraph"))
            for family, texts in TEMPLATES.items() for text in texts]
    return (spark.range(1).select(F.explode(F.array(*rows)).alias("t")).select("t.*")
            .withColumn("words", _words(F.col("paragraph"))))


def _overlap(terms: Column, template: Column) -> Column:
    """Share of a template's terms that a paragraph has."""
    return F.size(F.array_intersect(terms, template)) / F.size(F.array_distinct(template))


@dataclass(frozen=True)
class LicenseModel:
    vocabulary: CountVectorizerModel
    classifier: LogisticRegressionModel
    families: tuple[str, ...]
    least_sure: float

    def scored(self, paragraphs: DataFrame) -> DataFrame:
        """Add ``family`` and ``probability`` to rows with ``words``."""
        rows = self.vocabulary.transform(paragraphs.withColumn("terms", _terms(F.col("words"))))
        scored = self.classifier.transform(rows).drop("features", "rawPrediction")
        names = F.array(*[F.lit(f) for f in self.families])
        return (scored.withColumn("family", names[F.col("prediction").cast("int")])
                .withColumn("probability", F.array_max(vector_to_array("probability"))).drop("prediction"))


def _template_terms() -> list[tuple[str, list[str]]]:
    """Family and different terms of each template."""
    found = []
    for family, texts in TEMPLATES.items():
        for text in texts:
            words = re.findall(r"[^\W_]+", text.lower())
            found.append((family, list(dict.fromkeys(words + [f"{a} {b}" for a, b in zip(words, words[1:])]))))
    return found


def _telling_words(least_overlap: float) -> list[str]:
    """Words of which every text has one that holds ``least_overlap`` of any template: the longest of each."""
    telling: set[str] = set()
    for _, terms in _template_terms():
        left = terms
        for word in sorted((t for t in terms if " " not in t), key=len, reverse=True):
            if len(left) < least_overlap * len(terms):
                break
            telling.add(word)
            left = [t for t in left if word not in t.split()]
    return sorted(telling)


def paragraphs_of(docs: DataFrame, id_col: str, text_col: str, telling: list[str] | None = None) -> DataFrame:
    """``row, id, paragraph_no, words, at, around`` of every line that has a word.

    ``around`` has the words of the lines near it, and ``at`` is its own place
    there; with ``telling`` only lines with one of these words have them.
    """
    lines = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.transform(F.split(text_col, r"\r\n|\r|\n"), _words).alias("lines"))

    def line(words: Column, i: Column) -> Column:
        at = F.least(i, F.lit(WRAPPED))
        around = F.slice("lines", i - at + 1, at + WRAPPED + 1)
        if telling is not None:
            around = F.when(F.arrays_overlap(words, F.array(*[F.lit(w) for w in telling])), around)
        return F.struct(i.alias("paragraph_no"), words.alias("words"), at.alias("at"), around.alias("around"))

    return (lines.select("row", "id", F.explode(F.filter(F.transform("lines", line), lambda x: F.size(x["words"]) > 0))
                         .alias("line")).select("row", "id", "line.*"))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def wrapped_statements(least_overlap: float) -> Column:
    """``first, last, words, stated`` of the neighbouring lines that hold a template together with the line ``at``.

    Lines without a word end a paragraph. Each template counts with the lines
    that bring the most of its terms, less one for each line, so that lines beside
    a statement stay out. ``stated`` is the template's family.
    """
    at, around = F.col("at"), F.col("around")
    joined = lambda a, b: F.flatten(F.slice(around, a + 1, b - a + 1))
    empty = lambda start, end: F.filter(F.sequence(start, end), lambda i: F.size(F.get(around, i)) == 0)
    low = F.coalesce(F.array_max(empty(F.lit(0), at)) + 1, F.lit(0))
    high = F.coalesce(F.array_min(empty(at, F.size(around) - 1)) - 1, F.size(around) - 1)
    templates = F.array(*[F.struct(F.lit(family).alias("family"), F.array(*[F.lit(t) for t in terms]).alias("terms"))
                          for family, terms in _template_terms()])

    def within(ends: Column) -> Column:
        low, high = ends["low"], ends["high"]

        def statement(template: Column) -> Column:
            gain = lambda a, b: F.size(F.array_intersect(_terms(joined(a, b)), template["terms"])) - (b - a + 1)
            last = F.array_max(F.transform(F.sequence(at, high), lambda b: F.struct(gain(low, b), (-b).alias("b"))))["b"]
            return _let(-last, lambda b: _let(
                F.array_max(F.transform(F.sequence(low, at), lambda a: F.struct(gain(a, b), a.alias("a"))))["a"],
                lambda a: F.when(
                    (a < b) & (gain(a, b) > F.greatest(gain(a + 1, b), gain(a, b - 1)))
                    & (_overlap(_terms(joined(a, b)), template["terms"]) >= least_overlap),
                    F.struct((F.col("paragraph_no") - at + a).alias("first"), (F.col("paragraph_no") - at + b).alias("last"),
                             joined(a, b).alias("words"), template["family"].alias("stated")))))

        held = _let(_terms(joined(low, high)), lambda terms: F.filter(
            templates, lambda t: _overlap(terms, t["terms"]) >= least_overlap))
        return F.filter(F.transform(held, statement), lambda x: x.isNotNull())

    return F.when(around.isNotNull(), _let(F.struct(low.alias("low"), high.alias("high")), within))


def train_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 4000,
                   false_share: float = 0.001) -> LicenseModel:
    """Train on the templates and at most about ``sample_rows`` documents as examples of other text.

    Sampled lines that hold half of a template, alone or with their neighbours,
    aren't examples of other text. A third of the rest isn't trained on: at most ``false_share`` of it may
    be as sure as a prediction must be.
    """
    spark = docs.sparkSession
    templates = _templates(spark).select("family", "words", _terms(F.col("words")).alias("terms"))
    terms = sorted(r[0] for r in templates.select(F.explode("terms")).distinct().collect())
    vocabulary = CountVectorizerModel.from_vocabulary(terms, "terms", "features").setBinary(True)
    # Copies of the templates without some of their words, and with foreign ones around them.
    kept = F.filter("words", lambda w: (F.col("copy") == 0) | (F.pmod(F.xxhash64(w, "copy"), F.lit(10)) > 0))
    known = (templates.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
             .select("family", kept.alias("words")).where("size(words) > 0"))

    share = min(1.0, sample_rows / max(1, docs.count()))
    sampled = docs.where(F.pmod(F.xxhash64(id_col, F.lit("licence sample")), F.lit(1 << 20)) < share * (1 << 20))
    holds = F.exists(F.array(*[F.array(*[F.lit(t) for t in r["terms"]]) for r in templates.collect()]),
                     lambda t: _overlap(_terms(F.col("words")), t) >= 0.5)
    # One paragraph of each sampled document is enough: the one whose hash is smallest.
    line = F.struct("paragraph_no", "words", "at", "around")
    others = (paragraphs_of(sampled, id_col, text_col).groupBy("id").agg(F.min_by(line, F.xxhash64("words")).alias("line"))
              .select("line.*").where(~holds & (F.size(wrapped_statements(0.5)) == 0)).select(F.lit(UNKNOWN).alias("family"), "words").checkpoint())
    held_back = F.pmod(F.xxhash64("words"), F.lit(3)) == 0
    families = (UNKNOWN, *TEMPLATES)
    label = F.array_position(F.array(*[F.lit(f) for f in families]), F.col("family")).cast("double") - 1
    rows = known.unionByName(others.where(~held_back)).select(label.alias("label"), _terms(F.col("words")).alias("terms"))
    classifier = LogisticRegression(family="multinomial", regParam=1e-3, elasticNetParam=0.5, maxIter=60).fit(
        vocabulary.transform(rows.coalesce(4)))
    model = LicenseModel(vocabulary, classifier, families, 0.5)
    sure = (model.scored(others.where(held_back).drop("family")).where(F.col("family") != UNKNOWN)
            .agg(F.sort_array(F.collect_list("probability"), False)).first()[0])
    allowed = int(false_share * others.where(held_back).count())
    return LicenseModel(vocabulary, classifier, families, max(0.5, sure[allowed] if len(sure) > allowed else 0.0))


def _different(found: Column) -> Column:
    """All single lines, and the wrapped statements that aren't about the same lines as these or better ones."""
    same = lambda a, b: (F.least(a["last"], b["last"]) - F.greatest(a["first"], b["first"])
                         >= F.least(F.lit(1), a["last"] - a["first"], b["last"] - b["first"]))
    wrapped = F.sort_array(F.filter(found, lambda x: x["last"] > x["first"]), False)
    return F.aggregate(wrapped, F.filter(found, lambda x: x["last"] == x["first"]), lambda kept, x: F.when(
        F.exists(kept, lambda k: same(k, x)), kept).otherwise(F.concat(kept, F.array(x))))


def find_licenses(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text",
                  least_overlap: float = LEAST_OVERLAP) -> DataFrame:
    """One row per licence statement: ``<id_col>, paragraph_no, family, probability, overlap``.

    ``paragraph_no`` is the statement's first line, counted from 0; a statement
    can be wrapped over lines up to one without a word. ``overlap`` is the largest
    share of a template's terms that it holds. NULL and empty texts have no
    statement; repeated rows give repeated results; other columns are ignored.
    """
    number = F.col("paragraph_no")
    alone = F.struct(number.alias("first"), number.alias("last"), "words", F.lit(None).cast("string").alias("stated"))
    lines = paragraphs_of(docs, id_col, text_col, _telling_words(least_overlap))
    parts = lines.select("row", "id", F.explode(F.concat(F.array(alone), F.coalesce(
        wrapped_statements(least_overlap), F.array().cast(PARTS)))).alias("part")).select("row", "id", "part.*")
    found = model.scored(parts).where((F.col("family") != UNKNOWN) & (F.col("probability") >= model.least_sure)
                                      & F.coalesce(F.col("stated") == F.col("family"), F.lit(True)))
    texts = (_templates(docs.sparkSession).groupBy("family").agg(F.collect_list(_terms(F.col("words"))).alias("templates")))
    overlap = F.array_max(F.transform("templates", lambda t: _overlap(F.col("terms"), t)))
    statements = (found.join(F.broadcast(texts), "family").withColumn("overlap", overlap)
                  .where(F.col("overlap") >= least_overlap).groupBy("row", "family")
                  .agg(F.first("id").alias("id"), F.collect_list(F.struct("overlap", "probability", "first", "last")).alias("found")))
    return (statements.select("id", "family", F.explode(_different(F.col("found"))).alias("s"))
            .select(F.col("id").alias(id_col), F.col("s.first").alias("paragraph_no"), "family", "s.probability", "s.overlap"))
