"""Finding licence notices and the licence family they name.

A logistic regression over all hashed words and word pairs classifies every paragraph.  It
learns from standard notices, cut and shortened as they appear in practice, and from ordinary
paragraphs of the collection.  Paragraphs that it takes for a notice, or that speak of a
licence, are compared with the standard notices of all families.  Words that few families
use, such as "Affero" or "Lesser", weigh most there; a licence-like paragraph that is close
to no notice is reported as ``unknown``.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentinel.llm import common

#: Wordings that name a licence, by family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "you may not use this file except in compliance with the License",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GPL, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "lgpl": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "Licensed under the LGPL, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "under the terms of the GNU Library General Public License",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Licensed under the AGPL, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "mpl": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "epl": [
        "Licensed under the Eclipse Public License, version 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is "
        "available at https://www.eclipse.org/legal/epl-2.0/",
    ],
    "cc0": [
        "Licensed under CC0 1.0.",
        "This work is dedicated to the public domain under the Creative Commons CC0 1.0 Universal Public Domain Dedication.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ],
    "unknown": [
        "All rights reserved.",
        "Licensed under the terms of the enclosed license agreement.",
        "Use of this material is subject to a license from the copyright holder.",
    ],
}
NONE = "none"
FAMILIES = [*NOTICES, NONE]
FEATURES = 1 << 14
#: Ordinary paragraphs to learn from at most.
SAMPLE = 3000
#: Words by which a paragraph is compared with the notices whatever else it says.
SIGNS = ["license", "licence", "licensed", "licenced", "copyright", "reserved", "redistribute", "redistribution", "permission"]
#: What stands between words: ASCII marks and white space, and the common marks beyond ASCII.
MARKS = r"[\x00-/:-@\[-`{-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]+"


def terms(text: Column) -> Column:
    """The hashed words of a text, in lower case and without marks."""
    return F.transform(F.array_remove(F.split(F.lower(text), MARKS), ""), lambda word: F.hash(word))


def pairs(terms: Column) -> Column:
    """The hashes of each two neighbouring words; a single word stands alone."""
    many = F.size(terms) - 1
    return F.when(many < 1, terms).otherwise(
        F.zip_with(F.slice(terms, 1, F.greatest(many, F.lit(0))), F.slice(terms, 2, F.greatest(many, F.lit(0))), lambda a, b: F.hash(a, b))
    )


def with_features(rows: DataFrame) -> DataFrame:
    """Add ``terms``, ``grams`` (words and pairs) and ``features``, the hashed grams of the column ``paragraph``."""
    rows = rows.withColumn("terms", terms(F.col("paragraph"))).withColumn("grams", F.concat("terms", pairs(F.col("terms"))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(rows)


def paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row per line with a word: ``id, at`` (the line's number from 0) and ``paragraph``."""
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("at", "paragraph"))
    return lines.where(F.col("paragraph").rlike(common.WORD))


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, text string").coalesce(1)


def templates(spark: SparkSession) -> tuple[Column, Column]:
    """The standard notices as constants: each one's ``family`` and ``grams``, and the ``weight`` of every ``gram``.

    The fewer families use a word or pair, the more it weighs.
    """
    rows = _notices(spark).withColumn("terms", terms(F.col("text")))
    known = rows.select("family", F.array_distinct(F.concat("terms", pairs(F.col("terms")))).alias("grams")).collect()
    users = Counter(gram for _, gram in {(family, gram) for family, grams in known for gram in grams})
    weight = {gram: math.log((len(NOTICES) + 1) / n) for gram, n in users.items()}
    notices = [{"family": family, "total": sum(weight[g] for g in grams), "grams": grams} for family, grams in known]
    weights = [{"gram": gram, "weight": w} for gram, w in weight.items()]
    constant = lambda value, kind: F.from_json(F.lit(json.dumps(value)), kind)
    return (
        constant(notices, "array<struct<family: string, total: double, grams: array<int>>>"),
        constant(weights, "array<struct<gram: int, weight: double>>"),
    )


def _examples(spark: SparkSession) -> DataFrame:
    """The notices whole, and without their first or last words."""
    words = F.split("text", " ")
    short = F.size(words) - F.greatest(F.lit(1), F.floor(F.size(words) / 5).cast("int"))
    forms = F.array("text", F.array_join(F.slice(words, 1, short), " "), F.array_join(F.slice(words, -short, short), " "))
    return _notices(spark).select("family", F.explode(forms).alias("paragraph"), F.lit(20.0).alias("weight"))


def fit(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE):
    """Fit the classifier; ordinary paragraphs come from a sample of ``docs`` drawn by hash."""
    ordinary = (
        paragraphs(docs.withColumn("_place", F.xxhash64(text_col)), "_place", text_col)
        .orderBy(F.xxhash64("id", "at"))
        .limit(sample)
        .where(~F.lower("paragraph").rlike("licen[cs]|copyright|rights reserved|free software|redistribut"))
        .select(F.lit(NONE).alias("family"), "paragraph", F.lit(1.0).alias("weight"))
    )
    examples = with_features(_examples(docs.sparkSession).union(ordinary))
    label = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1
    rows = common.shared_copy(examples.select("features", "weight", label.cast("double").alias("label")))
    return LogisticRegression(family="multinomial", weightCol="weight", regParam=0.001, maxIter=40).fit(rows)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is looked at."""
    return F.get(F.transform(F.array(value), use), 0)


def compare_with_notices(spark: SparkSession, grams: Column) -> Column:
    """How the words and pairs fit each standard notice: ``likeness, similarity, family``.

    ``similarity`` is the weight of what both have, as a share of the lighter of the two;
    ``likeness``, by which families are told apart, as a share of what either has.
    """
    notices, weights = templates(spark)
    add = lambda column: F.aggregate(column, F.lit(0.0), lambda total, x: total + x["weight"])
    rarest = F.lit(math.log(len(NOTICES) + 1))

    def compare(shared: Column, total: Column, notice: Column) -> Column:
        both = add(F.filter(shared, lambda x: F.array_contains(notice["grams"], x["gram"])))
        return bound(both, lambda both: F.struct(
            (both / (total + notice["total"] - both)).alias("likeness"),
            (both / F.least(total, notice["total"])).alias("similarity"),
            notice["family"].alias("family"),
        ))

    # Words and pairs that no notice has all weigh the same.
    weighed = lambda own: bound(
        F.array_intersect(own, weights["gram"]), lambda some: F.filter(weights, lambda x: F.array_contains(some, x["gram"]))
    )
    return bound(F.array_distinct(grams), lambda own: bound(weighed(own), lambda shared: bound(
        add(shared) + rarest * (F.size(own) - F.size(shared)),
        lambda total: F.transform(notices, lambda notice: compare(shared, total, notice)),
    )))


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", alike: float = 0.6) -> DataFrame:
    """The licence notices: the id, ``at`` (the line's number from 0), ``family``, ``probability`` and ``similarity``.

    ``probability`` is the classifier's for any notice.  ``similarity`` is the weighted share of
    a standard notice's words and word pairs that the paragraph has, or of its own that the
    notice has.  Where no notice reaches ``alike`` the family is ``unknown``.  Texts without a
    notice, null and empty ones among them, have no row.
    """
    rows = with_features(paragraphs(docs, id_col, text_col))
    signs = F.array(*[F.hash(F.lit(word)) for word in SIGNS])
    scored = fit(docs, text_col).transform(rows).select(
        "id", "at", "grams", F.arrays_overlap("terms", signs).alias("sign"), vector_to_array("probability").alias("p")
    )
    ordinary = F.element_at("p", len(FAMILIES))
    # Generators rather than filters, which Spark would move down and so compute their columns twice.
    chosen = lambda row, condition: F.inline(F.filter(F.array(row), condition))
    row = F.struct("at", "grams", "sign", ordinary.alias("ordinary"), (F.array_max("p") > ordinary).alias("likely"))
    found = scored.select("id", chosen(row, lambda s: s["sign"] | s["likely"]))
    nearest = bound(compare_with_notices(docs.sparkSession, F.col("grams")), lambda compared: F.coalesce(
        F.array_max(F.filter(compared, lambda n: n["similarity"] >= alike)),
        F.struct(
            F.lit(0.0).alias("likeness"),
            F.array_max(F.transform(compared, lambda n: n["similarity"])).alias("similarity"),
            F.lit("unknown").alias("family"),
        ),
    ))
    row = F.struct("at", "ordinary", nearest.alias("nearest"))
    # An unlike paragraph is licence-like only if it is far from all ordinary ones.
    found = found.select("id", chosen(row, lambda s: (s["nearest"]["similarity"] >= alike) | (s["ordinary"] < 0.02)))
    return found.select(
        F.col("id").alias(id_col), "at", "nearest.family", (1 - F.col("ordinary")).alias("probability"), "nearest.similarity"
    )


def licence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence families that each document names, none for most."""
    docs = common.documents(spark, base_dir)
    notices = licence_notices(docs).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("family")).alias("families"),
        F.sort_array(F.collect_list(F.struct("at", "family", "probability", "similarity"))).alias("notices"),
    )
    return docs.select("doc_id").join(notices, "doc_id", "left")
