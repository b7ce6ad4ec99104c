"""License notices in texts, by an exact set-similarity join with short templates.

A text is cut into overlapping blocks of words, and a template is found in every block that contains
enough of its distinct words. Most blocks are never compared. Words are ordered by how often the corpus
has them, rarest first, so a block without any of a template's first words can't hold enough of it
(prefix filter), nor can one with too few known words (length filter), or with too few left after the
first one that both share (position filter). What passes is counted exactly.

Everything is a column expression over one row: texts are neither shuffled nor sent to Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from kestrel.llm.fingerprints import let
from kestrel.session import table_path

#: Runs of letters and digits; every character beyond ASCII counts as a letter.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Percentage of a template's distinct words that a block must contain.
CONTAINED = 90
FOUND = "array<struct<label:string,in_order:boolean,start:int,end:int,share:double>>"


@dataclass(frozen=True)
class Template:
    """A notice of a few words. With ``in_order``, they must stand together as written."""

    label: str
    text: str
    in_order: bool = False

    @property
    def words(self) -> list[str]:
        return "".join(c if c.isalnum() else " " for c in self.text.lower()).split()


#: Phrases that count wherever they stand.
PHRASES = [
    Template("cc-by", "cc by", in_order=True),
    Template("gpl", "general public license", in_order=True),
    Template("reserved", "all rights reserved", in_order=True),
]
#: The sentence by which each license is usually given.
NOTICES = [
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    Template("cc-by-sa", "Licensed under a Creative Commons Attribution-ShareAlike license"),
    Template("gpl-3.0", "Licensed under the GNU General Public License, version 3"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                    "is hereby granted"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files"),
    Template("mit", "Released under the MIT License"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
]


def license_notices(docs: DataFrame, templates: list[Template] = PHRASES + NOTICES, contained: int = CONTAINED) -> DataFrame:
    """``docs`` with its columns and ``n_words`` and ``notices``, an array of what each text holds.

    A notice has a label, in_order, start and end (words from 0, the end not included) and share, the
    share of the template's distinct words that the block has. A text's blocks begin at every multiple
    of the longest template's length and are twice as long, so a notice always lies whole in one of them;
    a template is reported for each block with ``contained`` percent of its words. One that must be in
    order is reported once for each place. A-Z are read as a-z.

    Each row gives one row, also if it repeats another. Null and empty texts have no words and no notices.
    The columns ``n_words`` and ``notices``, if there are any, are replaced.
    """
    step = max(len(t.words) for t in templates)
    order = _rarest_first(docs, {w for t in templates for w in t.words})
    known, index, keys = F.array(*map(F.lit, order)), [], set()
    for t in templates:
        words = sorted(set(t.words), key=order.index)
        least = -(-len(words) * (100 if t.in_order else contained) // 100)
        keys.update(words[: len(words) - least + 1])
        index.append(F.struct(
            F.lit(t.label).alias("label"), F.lit(t.in_order).alias("in_order"), F.lit(least).alias("least"),
            F.array(*map(F.lit, words)).alias("words"), F.array(*map(F.lit, t.words)).alias("phrase"),
        ))

    def found(words: Column) -> Column:
        blocks = _blocks_with(words, sorted(keys), step)
        return F.flatten(F.transform(blocks, lambda block: let(
            F.slice(words, block * step + 1, F.lit(2 * step)),
            lambda own: let(F.array_intersect(known, own), lambda there: _held(F.array(*index), own, there, block * step, step)),
        )))

    both = let(_words(F.col("text")), lambda ws: F.struct(F.size(ws).cast("long").alias("n_words"), found(ws).cast(FOUND).alias("notices")))
    kept = [docs[c] for c in docs.columns if c.lower() not in ("n_words", "notices")]
    return docs.select(*kept, both.alias("__found")).select("*", "__found.*").drop("__found")


def _words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _rarest_first(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """The templates' words by how often all texts have them, ties by the word itself."""
    counts = (
        docs.select(F.explode(_words(F.col("text"))).alias("word")).where(F.col("word").isin(sorted(vocabulary)))
        .groupBy("word").count().collect()  # at most one row for each word of the templates
    )
    often = {r["word"]: r["count"] for r in counts}
    return sorted(vocabulary, key=lambda w: (often.get(w, 0), w))


def _blocks_with(words: Column, keys: list[str], step: int) -> Column:
    """Numbers of the blocks that contain one of ``keys``."""
    of_word = F.array_compact(F.array_distinct(F.transform(words, lambda w, i: F.when(w.isin(keys), F.floor(i / step).cast("int")))))
    return F.array_distinct(F.flatten(F.transform(of_word, lambda b: F.array(F.greatest(b - 1, F.lit(0)), b))))


def _held(index: Column, own: Column, there: Column, start: Column, step: int) -> Column:
    """What a block holds of the templates: ``own`` are its words, ``there`` the known ones, rarest first."""
    none = F.array().cast(FOUND)

    def one(t: Column) -> Column:
        first = F.get(F.array_intersect(there, t["words"]), F.lit(0))
        left = F.least(F.size(there) - F.array_position(there, first), F.size(t["words"]) - F.array_position(t["words"], first)) + 1
        may_hold = (F.size(there) >= t["least"]) & (left >= t["least"])
        return F.when(may_hold, let(F.size(F.array_intersect(there, t["words"])), lambda shared: F.when(
            shared < t["least"], none).when(t["in_order"], places(t)).otherwise(F.array(F.struct(
                t["label"].alias("label"), F.lit(False).alias("in_order"), start.alias("start"),
                (start + F.size(own)).alias("end"), (shared / F.size(t["words"])).alias("share"),
            ))),
        )).otherwise(none)

    def places(t: Column) -> Column:
        # A place belongs to the block in whose first half it begins.
        size = F.size(t["phrase"])
        at = F.filter(F.sequence(F.lit(0), F.lit(step - 1)), lambda i: F.slice(own, i + 1, size) == t["phrase"])
        return F.transform(at, lambda i: F.struct(
            t["label"].alias("label"), F.lit(True).alias("in_order"), (start + i).alias("start"),
            (start + i + size).alias("end"), F.lit(1.0).alias("share"),
        ))

    return F.flatten(F.transform(index, one))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels, number and places of license notices in all documents, and the best match of each."""
    def labels(notices: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    phrases = F.filter("notices", lambda n: n["in_order"])
    starts = F.transform(phrases, lambda n: n["start"].cast("long"))
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return license_notices(docs).select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"),
    )
