"""Find licence notices in documents by voting on diagonals, with DataFrame operations only.

Every pair of neighbouring words is joined by its hash to the places of the same pair in known
licence texts. Pairs of one passage agree on the offset between document and licence, so they
vote for one diagonal; diagonals that lie close together, as after an inserted word, are merged.
A short phrase counts where all its words stand consecutively. A longer notice is reported when
at least ``MIN_COVERAGE`` of its pairs are found on merged diagonals.

Words are runs of digits, letters and non-ASCII characters. Null and empty texts have no words
and no labels. Rows that repeat an id are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening sentences of public licence notices, and the label of each.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files (the Software), to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except "
    "in compliance with the License": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation": "gpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "All rights reserved": "all-rights-reserved",
}
MIN_COVERAGE = 0.6
NEAR_DIAGONALS = 3
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words in order. Lower-casing beyond A-Z changes no word boundary and no licence word."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _pairs(words: Column) -> Column:
    """Hash of each word with the one after it; the last word's matches no pair."""
    return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))


def template_pairs(spark: SparkSession) -> DataFrame:
    """One row per neighbouring word pair of every phrase and notice."""
    rows = [(n, text, label, text in PHRASES) for n, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()])]
    templates = spark.createDataFrame(rows, "template int, text string, label string, is_base boolean")
    templates = templates.withColumn("words", words_of(F.col("text"))).withColumn("n_pairs", F.size("words") - 1)
    placed = templates.select("template", "label", "is_base", "n_pairs", F.posexplode(_pairs(F.col("words"))).alias("place", "pair"))
    return placed.where("place < n_pairs")


def license_labels(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns doc_id, n_words, n_base (places of base phrases), first_word and last_word (smallest
    and largest start of those), base_labels, labels (comma-joined) and score, the largest share
    of a phrase or notice that was found.
    """
    # Rows are told apart by id and text; equal rows have equal results.
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"), words_of(F.col("text")).alias("words"))
    key = ["doc_id", "digest"]
    pairs = texts.select(*key, F.posexplode(_pairs(F.col("words"))).alias("position", "pair"))
    votes = pairs.join(F.broadcast(template_pairs(docs.sparkSession)), "pair").withColumn("diagonal", F.col("position") - F.col("place"))
    template = ["template", "label", "is_base", "n_pairs"]
    diagonals = votes.groupBy(*key, *template, "diagonal").agg(F.collect_set("place").alias("places"))
    # Phrases need every pair on one diagonal; notices may be spread over neighbouring ones.
    beside = Window.partitionBy(*key, "template").orderBy("diagonal")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(beside) > F.when(F.col("is_base"), 0).otherwise(NEAR_DIAGONALS), F.lit(True))
    merged = (
        diagonals.withColumn("new", new.cast("int"))
        .withColumn("band", F.sum("new").over(beside))
        .groupBy(*key, *template, "band")
        .agg(F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
        .withColumn("share", F.col("found") / F.col("n_pairs"))
        .where(F.col("share") >= F.when(F.col("is_base"), 1.0).otherwise(MIN_COVERAGE))
    )
    base = lambda column: F.when(F.col("is_base"), F.col(column))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    found = merged.groupBy(*key).agg(
        F.count(base("start")).alias("n_base"),
        F.min(base("start")).cast("long").alias("first_word"),
        F.max(base("start")).cast("long").alias("last_word"),
        joined(base("label")).alias("base_labels"),
        joined("label").alias("labels"),
        F.max("share").alias("score"),
    )
    found = found.withColumnsRenamed({"doc_id": "_id", "digest": "_digest"})
    rows = texts.select(*key, F.size("words").cast("long").alias("n_words"))
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
