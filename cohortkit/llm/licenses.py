"""Licences of source files: notices matched to templates, then inherited down the tree.

Notices are runs of neighbouring sentences or lines that use a word typical of
licences. A file takes the licence of the template with the highest TF-IDF
cosine to a notice or to a short part of one, so that a copyright line beside
the licence doesn't hide it. Files
without a notice of their own take the licence of the nearest directory above
them that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.session import new_work_dir

# Notices as their licences' own texts recommend them, and the short forms in common use.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License. See LICENSE in the project root for license information."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "GPL-2.0",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (
        "LGPL-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-3.0",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version.",
    ),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    *[(name, f"SPDX-License-Identifier: {name}") for name in ("Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0")],
    *[
        (name, f"SPDX-License-Identifier: {name}{later}")
        for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
        for later in ("", "-only", "-or-later")
    ],
]
# A licence that consists of another one and a further clause, by that other one.
WITH_A_CLAUSE = {"BSD-2-Clause": "BSD-3-Clause"}
# A sentence or line belongs to a notice if it uses one of these; every template has one in each stretch of a few words.
NOTICE_WORDS = r"(?i)licen[cs]e|copyright|spdx|permission|redistribut|copy of|software|compliance|conditions|version [0-9]"
# Line ends, and the white space after a sentence.
BREAK = r"\r?\n|(?<=[.;!?])[ \t]+"
# Neighbouring sentences or lines of a notice that are also matched by themselves, at most.
PART_LINES = 4
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
MIN_COSINE = 0.6
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.(txt|md|rst))?$"


def template_weights(templates: list[tuple[str, str]]) -> tuple[list[tuple[int, str, str, float]], dict[str, float], float]:
    """(template, licence, term, weight) with weights of length one per template, idf by term, and idf of unseen terms."""
    counts = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
    seen = Counter(term for c in counts for term in c)
    idf = {term: math.log((1 + len(templates)) / (1 + n)) + 1 for term, n in seen.items()}
    rows = []
    for i, ((name, _), c) in enumerate(zip(templates, counts, strict=True)):
        length = math.sqrt(sum((n * idf[t]) ** 2 for t, n in c.items()))
        rows += [(i, name, t, n * idf[t] / length) for t, n in c.items()]
    return rows, idf, math.log(1 + len(templates)) + 1


def notices(files: DataFrame) -> DataFrame:
    """(path, notice, text): runs of neighbouring sentences or lines that use a notice word, and each run's short parts."""
    lines = files.where(F.col("text").rlike(NOTICE_WORDS)).select("path", F.posexplode(F.split("text", BREAK)).alias("line", "text"))
    marked = lines.where(F.col("text").rlike(NOTICE_WORDS))
    order = Window.partitionBy("path").orderBy("line")
    runs = marked.withColumn("run", F.col("line") - F.row_number().over(order))
    sorted_lines = F.array_sort(F.collect_list(F.struct("line", "text")))
    whole = runs.groupBy("path", "run").agg(F.transform(sorted_lines, lambda p: p["text"]).alias("lines"))
    lengths = F.array(*[F.lit(n) for n in range(1, PART_LINES + 1)])
    part = lambda start, length: F.array_join(F.slice("lines", start, length), " ")
    parts = F.transform(F.sequence(F.lit(1), F.size("lines")), lambda start: F.transform(lengths, lambda length: part(start, length)))
    texts = F.array_distinct(F.concat(F.array(F.array_join("lines", " ")), F.flatten(parts)))
    return whole.select("path", "run", F.posexplode(texts).alias("part", "text")).select("path", F.struct("run", "part").alias("notice"), "text")


def match_notices(found: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """(path, license, cosine): the best template of any notice of a file, from ``MIN_COSINE`` on.

    Of templates with equal cosines, the licence last in the alphabet counts.
    """
    spark = found.sparkSession
    weights, idf, unseen = template_weights(templates)
    # The templates are a constant of the job, so this side of the join is small.
    sparse = F.broadcast(spark.createDataFrame(weights, "template int, license string, term string, weight double"))
    known = F.broadcast(spark.createDataFrame(list(idf.items()), "term string, idf double"))
    terms = found.select("path", "notice", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(TERM), 0)).alias("term"))
    counts = terms.groupBy("path", "notice", "term").agg(F.count(F.lit(1)).alias("n"))
    weighted = counts.join(known, "term", "left").withColumn("own", F.col("n") * F.coalesce("idf", F.lit(unseen)))
    lengths = weighted.groupBy("path", "notice").agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("length"))
    dots = weighted.join(sparse, "term").groupBy("path", "notice", "template", "license").agg(F.sum(F.col("own") * F.col("weight")).alias("dot"))
    cosines = dots.join(lengths, ["path", "notice"]).select("path", "license", (F.col("dot") / F.col("length")).alias("cosine"))
    longer = [F.max(F.when(F.col("license") == name, F.lit(name))).alias(f"with_{i}") for i, name in enumerate(WITH_A_CLAUSE.values())]
    best = cosines.where(F.col("cosine") >= MIN_COSINE).groupBy("path").agg(F.max(F.struct("cosine", "license")).alias("best"), *longer)
    name = F.col("best.license")
    for i, shorter in enumerate(WITH_A_CLAUSE):
        name = F.when(F.col("best.license") == shorter, F.coalesce(f"with_{i}", "best.license")).otherwise(name)
    return best.select("path", name.alias("license"), "best.cosine")


def license_of_files(files: DataFrame) -> DataFrame:
    """Licence of each file (path, text): path, ``license``, ``cosine`` and ``inherited_from``.

    ``license`` is null where neither the file nor a directory above it has
    one. ``inherited_from`` names the directory that it comes from, null for a
    notice of the file's own. Paths are parted by slashes. Null texts count as
    empty, files without a path are left out, and rows that repeat a path are
    taken as one file.
    """
    files = files.where("path is not null").select("path", "text")
    # Few texts have notices. Written once, they spare the steps below from reading all texts again.
    work = new_work_dir(files.sparkSession, "licenses")
    notices(files).write.parquet(f"{work}/notices")
    match_notices(files.sparkSession.read.parquet(f"{work}/notices")).write.parquet(f"{work}/matched")
    own = files.sparkSession.read.parquet(f"{work}/matched")
    directory = lambda path: F.regexp_replace(path, r"/?[^/]*$", "")
    licensed = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(directory("path").alias("above"))
    licensed = licensed.agg(F.max(F.struct("cosine", "license")).alias("found"))

    # Each directory looks up all directories above it once, whatever its number of files.
    paths = files.select("path").distinct().withColumn("directory", directory("path"))
    names = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda n: F.array_join(F.slice(names, 1, n), "/"))
    ancestors = paths.select("directory").distinct().select("directory", F.explode(F.array_distinct(above)).alias("above"))
    nearest = ancestors.join(licensed, "above").groupBy("directory").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", F.col("found.license").alias("license"))).alias("nearest")
    )
    joined = paths.join(own, "path", "left").join(nearest, "directory", "left")
    return joined.select(
        "path",
        F.coalesce("license", "nearest.license").alias("license"),
        "cosine",
        F.when(F.col("license").isNull(), F.col("nearest.above")).alias("inherited_from"),
    )
