"""Finding license texts inside documents with MinHash over text windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.tables import SPACE_PATTERN, documents, stored

SHINGLE_WORDS = 5
BANDS = 10
CONTAINMENT = 0.75

# Notices by which works name their license, as their stewards word them.
LICENSE_NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-notice": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at"),
    "MIT": "Released under the MIT License.",
    "MIT-permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction"),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-notice": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation"),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}


def license_notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(LICENSE_NOTICES.items()), "license string, text string")


def _shingles(table: DataFrame, id_col: str) -> DataFrame:
    """Hashes of the 5-word shingles of each text, in order, with letters lower-cased."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), SPACE_PATTERN), "")
    worded = table.select(id_col, words.alias("words"))
    return worded.select(id_col, F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, SHINGLE_WORDS)])
    ).alias("shingles"))


def _sketches() -> list[Column]:
    """Per band the least hash of a window's two shingles, the band being the hash's seed.

    Last comes the greatest hash of band 0: a shingle that is not the least there
    is the greatest.
    """
    hashes = [(F.xxhash64("left", F.lit(b)), F.xxhash64("right", F.lit(b))) for b in range(BANDS)]
    return [*(F.least(*pair) for pair in hashes), F.greatest(*hashes[0])]


def find_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Which templates each document holds: 75% or more of a template's 5-word shingles.

    Windows of six words (two shingles) overlap by four words, so that every
    shingle lies in one window. A template sketches each of its shingles alone.
    A window collides in every band in which a template's shingle has the least
    hash; should foreign text beside the notice be less in all of them, the
    shingle has the greatest hash, which is compared as well. So every window
    that holds a shingle of a template collides. Colliding templates are then
    verified exactly, by their distinct shingles in the document's windows.

    Templates are a short list: their sketches become literals and a broadcast
    table of a few rows each. Templates of under five words are left out. Null,
    empty and short texts hold none. The result has a row per document and
    template found: ``containment`` is the share of the template's shingles
    found and ``word`` where the first window that holds any begins.
    """
    spark = docs.sparkSession
    known = [(r[0], r.shingles) for r in _shingles(templates, "license").collect() if r.shingles]
    windows = spark.createDataFrame(
        [(name, s, s, sorted(set(shingles))) for name, shingles in known for s in shingles],
        "license string, left long, right long, template array<long>")
    sketches = stored(windows.select("license", "template", F.posexplode(
        F.array(*_sketches())).alias("band", "sketch")).distinct(),
        "license-sketches")
    listed = sketches.select("band", "sketch").distinct().collect()

    # No filter on the shingles here: pushed below them, it would compute them again per word.
    starts = F.when(F.size("shingles") > 0, F.sequence(
        F.lit(0), F.size("shingles") - 1, F.lit(2)))
    pairs = (_shingles(docs, id_col)
             .select(id_col, F.explode(F.transform(starts, lambda i: F.struct(
                 i.alias("word"), F.get("shingles", i).alias("left"),
                 F.coalesce(F.get("shingles", i + 1), F.get("shingles", i)).alias("right"))))
                 .alias("w"))
             .select(id_col, "w.*"))
    collides = F.lit(False)
    for band, sketch in enumerate(_sketches()):
        collides = collides | sketch.isin([r.sketch for r in listed if r.band == band])
    shared = F.array_intersect(F.array("left", "right"), "template")
    return (pairs.where(collides)
            .select(id_col, "word", "left", "right",
                    F.posexplode(F.array(*_sketches())).alias("band", "sketch"))
            .join(F.broadcast(sketches), ["band", "sketch"])
            .where(F.size(shared) > 0)
            .groupBy(id_col, "license")
            .agg(F.array_distinct(F.flatten(F.collect_set(shared))).alias("found"),
                 F.min("word").alias("word"), F.first(F.size("template")).alias("size"))
            .withColumn("containment", F.size("found") / F.col("size"))
            .where(F.col("containment") >= CONTAINMENT)
            .select(id_col, "license", "containment", "word"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in the whole texts of all documents."""
    return find_licenses(documents(spark, tables_dir), license_notices(spark))
