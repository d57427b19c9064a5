"""License notices in documents: fixed phrases, and an exact set-similarity join with templates.

The join finds every line that holds at least a given share of a template's different words.  Words
are ordered by how many lines they occur in, rarest first.  A line and a template with enough words in
common share one among their first, rarest words (prefix filter); the line has enough words
(length filter); and the places of the shared word leave room for the rest (positional filter).
Only candidates that pass all three are compared.  Everything is DataFrame expressions.

Notices are often wrapped, so overlapping stretches of words across line breaks are searched like lines.
A stretch is three times as long as the templates it is for, so words from all over a text don't add up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainframe.llm.common import texts, written

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Label by phrase: consecutive words.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Labels and notices that documents carry, as sets of words.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("gpl", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("reserved", "all rights reserved"),
]

BLOCKS = "array<struct<only int, words array<string>>>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _places(words: Column, phrase: str) -> Column:
    """Starts of a phrase in an array of words, from 0."""
    parts = phrase.split()
    starts = F.sequence(F.lit(0), F.size(words) - len(parts))
    found = F.filter(starts, lambda i: F.slice(words, i + 1, len(parts)) == _strings(parts))
    return F.when(F.array_contains(words, parts[-1]) & (F.size(words) >= len(parts)), found).otherwise(F.array().cast("array<int>"))


def similar_lines(lines: DataFrame, templates: list[tuple[str, str]], share: float) -> DataFrame:
    """``line``, ``label`` and ``score`` of each line that holds ``share`` of a template's words.

    ``lines`` has ``line`` (a key), ``words`` (the line's different words that any template has) and
    ``only`` (the number of different words of the templates to look for; null: all templates).
    """
    spark = lines.sparkSession
    given = spark.createDataFrame([(i, label, sorted(set(text.split()))) for i, (label, text) in enumerate(templates)], "template int, label string, words array<string>")
    given = given.withColumn("need", F.ceil(F.size("words") * share - 1e-9).cast("int"))
    vocabulary = sorted({w for _, text in templates for w in text.split()})
    counts = lines.select(F.explode("words").alias("word")).where(F.col("word").isin(vocabulary)).groupBy("word").count()
    n = dict(counts.collect())  # no more than the templates' words
    ranks = F.create_map(*(F.lit(x) for i, w in enumerate(sorted(vocabulary, key=lambda w: (n.get(w, 0), w))) for x in (w, i)))

    def ordered(rows: DataFrame) -> DataFrame:
        return rows.withColumn("set", F.array_sort(F.transform("words", lambda w: ranks[w]))).drop("words")

    prefix = ordered(given).select("template", "label", "need", F.col("set").alias("wanted"), F.posexplode("set").alias("i", "word")).where(F.col("i") <= F.size("wanted") - F.col("need"))
    seen = ordered(lines).select("line", "only", "set", F.posexplode("set").alias("j", "word"))
    size, wanted = F.size("set"), F.size("wanted")
    near = seen.join(F.broadcast(prefix), "word").where(F.col("only").isNull() | (F.col("only") == wanted)).where(
        (size >= F.col("need")) & (F.col("j") <= size - F.col("need")) & (1 + F.least(wanted - F.col("i") - 1, size - F.col("j") - 1) >= F.col("need"))
    )
    common = F.size(F.array_intersect("set", "wanted"))
    return near.where(common >= F.col("need")).groupBy("line", "label").agg(F.max(common / wanted).alias("score"))


def _stretches(words: Column, held: Column, templates: list[tuple[str, str]], share: float) -> list[Column]:
    """Arrays of (``only``, ``words``): overlapping stretches for the templates of each size.

    Any run of words twice as long as a template is in one stretch.  ``held`` has the template words in
    the whole text; where they are too few for all templates of a size, no stretch can have enough.
    """
    sizes: dict[int, list[list[str]]] = {}
    for _, text in templates:
        sizes.setdefault(len(set(text.split())), []).append(text.split())
    found = []
    for size, alike in sizes.items():
        step, need = max(map(len, alike)), F.ceil(F.lit(size * share - 1e-9))
        wanted = _strings(sorted({w for t in alike for w in t}))
        enough = reduce(Column.__or__, (F.size(F.array_intersect(_strings(sorted(set(t))), held)) >= need for t in alike))
        starts = F.sequence(F.lit(1), F.size(words), F.lit(step))
        parts = F.transform(starts, lambda i: F.struct(F.lit(size).alias("only"), F.array_intersect(wanted, F.slice(words, i, 3 * step)).alias("words")))
        parts = F.filter(parts, lambda p: F.size(p["words"]) >= need)
        found.append(F.when(enough, parts).otherwise(F.array().cast(BLOCKS)))
    return found


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES, share: float = 0.9) -> DataFrame:
    """License labels of each whole text.

    A-Z count as a-z.  Returns ``doc_id``; ``n_words``; ``places``, the first words (from 0) of all phrases in
    order; ``phrase_labels``; ``labels``, also those of templates; ``score``, the largest share of a
    template in a line or a stretch of words, 1 where a phrase occurs.  Null and empty texts have no words, places or labels.
    """
    text = F.translate("text", _UPPER, _LOWER)
    vocabulary = sorted({w for _, t in templates for w in t.split()})
    least = min(-(-len(set(t.split())) * share // 1) for _, t in templates)
    words = F.col("all_words")
    rows = texts(docs).select("doc_id", text.alias("text")).withColumn("all_words", _words(F.col("text")))
    rows = rows.withColumn("held", F.array_intersect(_strings(vocabulary), words))
    lines = F.transform(F.split("text", "\n"), lambda line: F.array_intersect(_strings(vocabulary), _words(line)))
    rows = rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size(words).cast("long").alias("n_words"),
        *(_places(words, p).alias(f"p{i}") for i, p in enumerate(phrases)),
        F.concat(
            F.transform(F.filter(lines, lambda ws: F.size(ws) >= abs(int(least))), lambda ws: F.struct(F.lit(None).cast("int").alias("only"), ws.alias("words"))),
            *_stretches(words, F.col("held"), templates, share),
        ).alias("lines"),
    )
    rows = written(rows, "license-words")
    lines = rows.select("row", F.posexplode("lines").alias("at", "block")).select(F.struct("row", "at").alias("line"), "block.only", "block.words")
    found = similar_lines(lines, templates, share).groupBy(F.col("line.row").alias("row")).agg(F.collect_set("label").alias("more"), F.max("score").alias("share"))
    labels = F.array_compact(F.array(*(F.when(F.size(f"p{i}") > 0, label) for i, label in enumerate(phrases.values()))))
    return rows.join(found, "row", "left").select(
        "doc_id", "n_words", F.array_sort(F.concat(*(f"p{i}" for i in range(len(phrases))))).alias("places"),
        F.array_sort(F.array_distinct(labels)).alias("phrase_labels"),
        F.array_sort(F.array_distinct(F.concat(labels, F.coalesce("more", F.array().cast("array<string>"))))).alias("labels"),
        F.when(F.size(labels) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
