"""Licences of files, from their own text or from the nearest directory above that has one.

Every sentence that speaks of a licence is compared with templates by the cosine of sparse TF-IDF
vectors. Licence files (LICENSE, LICENCE, COPYING, with any ending) give theirs to their directory;
a file without one of its own inherits the licence of its nearest ancestor directory. All of it is
DataFrame expressions and joins. Equal sentences are compared once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sentences by which files state a licence.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
}
MENTIONS = r"(?i)licen[cs]|permission is hereby|redistribution and use"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([^/]*)$"


def _terms(sentence: str):
    return F.regexp_extract_all(F.lower(sentence), F.lit(r"[a-z0-9]+(?:\.[0-9]+)?"), F.lit(0))


def _compared(sentences: DataFrame, templates: dict[str, list[str]], least: float) -> DataFrame:
    """(sentence, licence, similarity) of the distinct sentences that a template matches."""
    known = sentences.sparkSession.createDataFrame(
        [(i, name, text) for i, (name, text) in enumerate((n, t) for n, texts in templates.items() for t in texts)], "template int, licence string, text string"
    )
    counts = known.select("template", "licence", F.explode(_terms("text")).alias("term")).groupBy("template", "licence", "term").agg(F.count("*").alias("n"))
    total = float(sum(map(len, templates.values())))
    rarity = counts.groupBy("term").agg(F.log1p(F.lit(total) / F.count("*")).alias("rarity"))
    weights = counts.join(rarity, "term").withColumn("weight", F.col("n") * F.col("rarity"))
    lengths = weights.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    weights = weights.join(lengths, "template").select("template", "licence", "term", (F.col("weight") / F.col("length")).alias("share"))
    terms = (
        sentences.select("sentence").distinct().select("sentence", F.explode(_terms("sentence")).alias("term"))
        .groupBy("sentence", "term").agg(F.count("*").alias("n"))
        .join(F.broadcast(rarity), "term", "left")
        .withColumn("weight", F.col("n") * F.coalesce("rarity", F.log1p(F.lit(total))))
    )
    # A term's weight counts once in the length, though several templates may hold the term.
    held = weights.groupBy("term").agg(F.collect_list(F.struct("template", "licence", "share")).alias("held"))
    lengths = terms.groupBy("sentence").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = (
        terms.join(F.broadcast(held), "term").select("sentence", "weight", F.explode("held").alias("t"))
        .groupBy("sentence", "t.template", "t.licence").agg(F.sum(F.col("weight") * F.col("t.share")).alias("product"))
    )
    return (
        products.join(lengths, "sentence").withColumn("similarity", F.round(F.col("product") / F.col("length"), 9)).where(F.col("similarity") >= least)
        .groupBy("sentence").agg(F.max(F.struct("similarity", "licence")).alias("best")).select("sentence", "best.*")
    )


def find_licences(files: DataFrame, path_col: str = "path", text_col: str = "text", templates: dict[str, list[str]] | None = None, least: float = 0.7) -> DataFrame:
    """One row for each path: path, licence, similarity and origin.

    origin is the path itself, the directory that the licence is inherited from ("" for the root),
    or null with the others where there is none. Of several licences the most similar counts, then
    the last by name. Null and empty texts state none; rows with a null path are left out, and rows
    that share a path are one file. Other columns are ignored.
    """
    files = files.where(F.col(path_col).isNotNull()).select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(MENTIONS))
    sentences = (
        files.where(F.col("text").rlike(MENTIONS)).select("path", F.explode(lines).alias("line"))
        .select("path", F.explode(F.split("line", r"(?<=[.!?;])\s+")).alias("sentence")).where(F.col("sentence").rlike(MENTIONS))
    )
    best = F.max(F.struct("similarity", "licence")).alias("best")
    own = sentences.join(_compared(sentences, templates or TEMPLATES, least), "sentence").groupBy("path").agg(best).select("path", "best.*")
    parent = F.regexp_replace("path", r"/?[^/]*$", "")
    name = F.regexp_extract("path", r"[^/]*$", 0)
    given = own.where(name.rlike(LICENCE_FILE)).groupBy(parent.alias("origin")).agg(best).select("origin", "best.*")
    # Each directory once, with itself and every one above it.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    inherited = (
        files.select(parent.alias("folder")).distinct().withColumn("origin", F.explode(F.array_distinct(above)))
        .join(given, "origin").groupBy("folder")
        .agg(F.max(F.struct(F.length("origin").alias("depth"), "origin", "licence", "similarity")).alias("from")).select("folder", "from.*")
    )
    paths = files.select("path").distinct().withColumn("folder", parent)
    found = paths.join(own.withColumn("origin", F.col("path")).select("path", *[F.col(c).alias(f"own_{c}") for c in ("licence", "similarity", "origin")]), "path", "left")
    found = found.join(inherited, "folder", "left")
    picked = reduce(lambda frame, c: frame.withColumn(c, F.coalesce(f"own_{c}", c)), ("licence", "similarity", "origin"), found)
    return picked.select(F.col("path").alias(path_col), "licence", "similarity", "origin")
