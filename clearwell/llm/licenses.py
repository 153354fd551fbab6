"""Licence notices: phrases, and an exact containment join of stretches of text with notice templates."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.llm.text import alnum_words, batches_of, rows_of
from clearwell.sources.tables import table

#: Phrases that name a licence or a reservation wherever their words follow each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices in common use: the label of their licence, their words, and those that tell it from other licences.
TEMPLATES = [
    ("mit", "Released under the MIT License.", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ""),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "fee"),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("apache", "Released under the Apache License.", "apache"),
    ("apache", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "apache"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU", "gnu"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", ""),
    ("bsd", "Released under the BSD License.", "bsd"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License", "eclipse"),
    ("boost", "Distributed under the Boost Software License, Version 1.0", "boost"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", "cc nc"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "noncommercial"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights to this work", "waived"),
]


class Notice(NamedTuple):
    """A template: its distinct words, how many of them a stretch of ``span`` words needs, and which ones in any case."""

    label: str
    words: frozenset[bytes]
    least: int
    span: int
    needed: frozenset[bytes]


def licensed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the licences and reservations that its text states."""
    return license_notices(table(spark, base, "documents"))


def license_notices(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", containment: float = 0.8,
    templates: list[tuple[str, str, str]] = TEMPLATES,
) -> DataFrame:
    """One row for each document, with the labels of the phrases and notices found.

    ``n_base`` counts the places of ``PHRASES``, ``first_word`` and
    ``last_word`` are the first and last of them in words from 0, ``base_labels``
    their labels. ``labels`` adds those of ``templates``. A text states a notice when some stretch of it,
    across lines and at most ``1 / containment`` times as long as the template, has at least ``containment`` of the template's
    distinct words and all that tell its licence from others. ``score`` is 1 with a phrase, else
    the largest such containment, else 0. Null and blank texts have no words and
    no labels. Copies of rows are rows of their own; other columns are ignored.

    The words of the templates are ordered by how many documents have them.
    A stretch that reaches the threshold has one of a template's rarest words, so only the
    surroundings of such words are compared, and only if enough words that are not rarer stand there.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    order = _order(texts, templates)
    index = notice_index(order, templates, containment)
    schema = pa.schema(
        [("id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64())]
        + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
    )

    def scan(batches):
        def rows():
            for key, text in rows_of(batches):
                words = alnum_words(text)
                found = notices(words, index, order)
                places = phrase_places(words)
                base = {label for _, label in places}
                starts = [start for start, _ in places]
                yield (
                    key, len(words), len(places), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted(base)), ",".join(sorted(base | found.keys())), 1.0 if base else max(found.values(), default=0.0),
                )

        yield from batches_of(rows(), schema)

    found = texts.mapInArrow(
        scan,
        "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
    return found.withColumnRenamed("id", id_col)


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Start, in words, and label of every place where the words of a phrase follow each other."""
    joined, places = b" %s " % b" ".join(words), []
    for phrase, label in PHRASES.items():
        wanted = b" %s " % phrase.encode()
        at = joined.find(wanted)
        while at >= 0:
            places.append((joined.count(b" ", 0, at), label))
            at = joined.find(wanted, at + 1)
    return places


def notices(words: list[bytes], index: dict[bytes, list[Notice]], order: dict[bytes, int]) -> dict[str, float]:
    """Labels of the notices that a text states, with the largest share of a template's words in one stretch."""
    found: dict[str, float] = {}
    if index.keys().isdisjoint(words):
        return found
    known = [(at, word) for at, word in enumerate(words) if word in order]
    for at, word in known:
        for notice in index.get(word, ()):
            near = known[bisect_left(known, (at - notice.span + 1,)) : bisect_left(known, (at + notice.span,))]
            if len({w for _, w in near if order[w] >= order[word]}) >= notice.least:
                same = _most_words(near, notice)
                if same >= notice.least:
                    found[notice.label] = max(found.get(notice.label, 0.0), same / len(notice.words))
    return found


def _most_words(near: list[tuple[int, bytes]], notice: Notice) -> int:
    """The most distinct words of a template in one stretch that has those it needs; 0 without such a stretch."""
    own = [(at, word) for at, word in near if word in notice.words]
    held, first, most = Counter(), 0, 0
    for at, word in own:
        held[word] += 1
        while own[first][0] <= at - notice.span:
            held[own[first][1]] -= 1
            first += 1
        present = +held
        if len(present) > most and notice.needed <= present.keys():
            most = len(present)
    return most


def _order(texts: DataFrame, templates: list[tuple[str, str, str]]) -> dict[bytes, int]:
    """The place of each word of the templates when they are sorted by how many documents have them, rarest first."""
    wanted = {word for _, notice, _ in templates for word in alnum_words(notice)}
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def count(batches):
        found = Counter()
        for (text,) in rows_of(batches):
            found.update(wanted.intersection(alnum_words(text)))
        yield from batches_of(iter(found.items()), schema)

    counts = texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequency = {bytes(r["word"]): r["n"] for r in counts.collect()}
    return {word: place for place, word in enumerate(sorted(wanted, key=lambda w: (frequency.get(w, 0), w)))}


def notice_index(order: dict[bytes, int], templates: list[tuple[str, str, str]], containment: float) -> dict[bytes, list[Notice]]:
    """Templates by each of their rarest words, one of which is in every stretch that states the notice."""
    index: dict[bytes, list[Notice]] = {}
    for label, text, needed in templates:
        words = alnum_words(text)
        ordered = sorted(set(words), key=order.__getitem__)
        least = next(n for n in range(len(ordered) + 1) if n >= containment * len(ordered))
        notice = Notice(label, frozenset(ordered), least, int(len(words) / containment), frozenset(alnum_words(needed)))
        for word in ordered[: len(ordered) - least + 1]:
            index.setdefault(word, []).append(notice)
    return index
