"""Licence scan: a trained classifier of passages, confirmed by templates.

The sentences of each paragraph are classified by logistic regression over
words and word pairs, however their lines are wrapped.  The classes are licence
families and an unknown class, learnt from ordinary sentences of the corpus and
calibrated on sentences kept out of the fit.  A prediction stands only if the
sentence also holds nearly all words of a template of that family.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.llm.tables import document_key, stored

# Usual wordings of licence notices by family.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ),
    "BSD": (
        "Released under the BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Use of this source code is governed by a BSD-style license.",
    ),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Released under the GPL version 2 or later.",
    ),
    "LGPL": ("Licensed under the GNU Lesser General Public License.", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation."),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."),
}
# Sentences on law and licensing that grant nothing, as further examples of the unknown class.
OTHER = (
    "He renewed his driving license last week under the new public rules.",
    "The general public is free to visit the work under construction.",
    "Version 2.0 of the software was released in May.",
    "The committee issued a license to sell food at the market.",
    "All rights are reserved by the owner of the house.",
    "The university published the terms of the new contract.",
    "The MIT license is popular because its text is short and the terms are easy to read.",
    "Many projects moved from the GNU General Public License to the Apache License in those years.",
)


# Sentences end at an empty line, or at a full stop before a word that isn't lower-case.
SENTENCE_END = r"\n[^\S\n]*\n|(?<=[.!?])\s+(?=[^\p{Ll}\p{N}\s])"
# Longer sentences are judged in windows of this many words, each starting in the middle of the one before.
WINDOW = 120


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}-]+"), lambda w: w != "")


def _sentences(text: Column) -> Column:
    """The sentences of a text as lists of words."""
    return F.transform(F.split(text, SENTENCE_END, -1), _words)


def _windows(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - WINDOW // 2, F.lit(1)), F.lit(WINDOW // 2))
    return F.transform(starts, lambda start: F.slice(words, start, WINDOW))


def _grams(words: Column) -> Column:
    """Words, and pairs of neighbours."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def _share(words: Column, template: Column) -> Column:
    """The share of a template's words that occur among ``words``."""
    return F.size(F.array_intersect(template, words)) / F.size(template)


def _telling(template: list[str], overlap: float) -> list[str]:
    """The longest words of a template, so many that text with a share of ``overlap`` has at least one."""
    spare = len(template) - math.ceil(overlap * len(template) - 1e-9)
    return sorted(template, key=lambda w: (-len(w), w))[: spare + 1]


def licence_notices(documents: DataFrame, sample: int = 300, features: int = 1 << 16, least: float = 0.5, overlap: float = 0.85) -> DataFrame:
    """``(doc_id, notices)`` for every row of ``documents(doc_id, text)``.

    ``notices`` lists, in order, the number of each sentence with a notice
    (from 0), its licence ``family``, the calibrated ``probability`` that it
    is one (``least`` or more) and the ``share`` of the words of the family's
    nearest template that it holds (``overlap`` or more).  Ordinary sentences
    for the unknown class come from ``sample`` documents, drawn by a hash of
    their id.

    Null and empty texts have no notices.  Very long texts are read whole, and
    very long sentences in overlapping windows; there, a short notice amid many
    other words counts as ordinary.  Repeated rows get the same
    result.  Other columns are ignored.
    """
    spark = documents.sparkSession
    families = sorted(TEMPLATES)
    rows = documents.select("doc_id", document_key().alias("id"), F.xxhash64(F.col("text")).alias("digest"), F.col("text").cast("string").alias("text"))
    wordings = [(f, [w for w in re.split(r"[^a-z0-9-]+", t.lower()) if w]) for f in families for t in TEMPLATES[f]]
    distinct = [(f, list(dict.fromkeys(words))) for f, words in wordings]
    templates = spark.createDataFrame(distinct, "family string, template array<string>")

    # The unknown class: sentences that hold no template.
    drawn = F.broadcast(rows.where("text is not null").select("id").orderBy(F.xxhash64("id"), "id").limit(sample).distinct())
    ordinary = rows.join(drawn, "id").select(F.explode(_sentences(F.col("text"))).alias("words"))
    known = F.array(*(_share(F.col("words"), F.array(*map(F.lit, t))) for _, t in distinct))
    ordinary = ordinary.where((F.size("words") > 0) & (F.array_max(known) < overlap)).select(F.explode(_windows(F.col("words"))).alias("words"))
    ordinary = ordinary.select(F.lit(0.0).alias("label"), "words", F.lit(1.0).alias("weight"), (F.pmod(F.xxhash64("words"), F.lit(5)) == 0).alias("held"))
    # Each template as it is, and with every fourth word missing; one such variant is kept out of the fit.
    labelled = []
    for family, words in wordings:
        label = families.index(family) + 1.0
        labelled.append((label, words, 20.0, False))
        labelled += [(label, [w for i, w in enumerate(words) if i % 4 != gap], 5.0, gap == 0) for gap in range(4)]
    labelled += [(0.0, [w for w in re.split(r"[^a-z0-9-]+", t.lower()) if w], 5.0, False) for t in OTHER]
    examples = spark.createDataFrame(labelled, "label double, words array<string>, weight double, held boolean").union(ordinary)
    hashed = HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features")
    examples = stored(hashed.transform(examples.withColumn("grams", _grams(F.col("words")))).select("label", "weight", "held", "features"), "examples")
    model = LogisticRegression(family="multinomial", maxIter=40, regParam=0.001, weightCol="weight").fit(examples.where("not held").coalesce(2).cache())

    # How far the best family is ahead of the unknown class, and what that means on the sentences kept out.
    raw = vector_to_array("rawPrediction")
    best = F.array_max(F.slice(raw, 2, len(families)))
    ahead = best - raw[0]
    kept_out = model.transform(examples.where("held")).select((F.col("label") > 0).cast("double").alias("label"), ahead.alias("ahead"))
    counts = {r.label: r["count"] for r in kept_out.groupBy("label").count().collect()}
    balance = F.when(F.col("label") > 0, counts.get(0.0, 1) / counts[1.0]).otherwise(1.0)
    kept_out = kept_out.select("label", balance.alias("weight"), array_to_vector(F.array("ahead")).alias("features"))
    scale = LogisticRegression(family="binomial", regParam=0.01, weightCol="weight").fit(kept_out) if len(counts) == 2 else None
    slope, start = (scale.coefficients[0], scale.intercept) if scale else (1.0, 0.0)

    # Only sentences with a telling word can hold a template, so only they are classified.
    telling = F.array(*map(F.lit, sorted({w for _, t in distinct for w in _telling(t, overlap)})))
    sentences = rows.select("id", "digest", F.posexplode(_sentences(F.col("text"))).alias("sentence", "words")).where(F.arrays_overlap("words", telling))
    windows = sentences.select("id", "digest", "sentence", F.explode(_windows(F.col("words"))).alias("words")).where(F.arrays_overlap("words", telling))
    scored = model.transform(hashed.transform(windows.withColumn("grams", _grams(F.col("words")))))
    family = F.element_at(F.array(*map(F.lit, families)), F.array_position(F.slice(raw, 2, len(families)), best).cast("int"))
    found = scored.select("id", "digest", "sentence", "words", family.alias("family"), (1 / (1 + F.exp(-(ahead * slope + start)))).alias("probability"))
    confirmed = (
        found.where(F.col("probability") >= least)
        .join(F.broadcast(templates), "family")
        .withColumn("share", _share(F.col("words"), F.col("template")))
        .where(F.col("share") >= overlap)
        .groupBy("id", "digest", "sentence", "family")
        .agg(F.max("probability").alias("probability"), F.max("share").alias("share"))
    )
    notices = confirmed.groupBy("id", "digest").agg(F.array_sort(F.collect_list(F.struct("sentence", "family", "probability", "share"))).alias("notices"))
    none = F.array().cast(notices.schema["notices"].dataType)
    return rows.select("doc_id", "id", "digest").join(notices, ["id", "digest"], "left").select("doc_id", F.coalesce("notices", none).alias("notices"))
