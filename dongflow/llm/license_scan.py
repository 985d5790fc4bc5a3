"""Licence notices in documents: exact phrases, and passages that hold most of a known notice."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dongflow.llm.shared import checkpoint, texts

#: Phrases that name a licence by themselves, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Usual notices of public licences, as (label, text).
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _bound(value: Column, use) -> Column:
    """``use(value)`` as an array of one, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)


def _line_of_words(text: Column) -> Column:
    """``text`` in small letters with one space around each word.

    Of all other letters only the Kelvin sign would turn into an ASCII one.
    """
    small = F.lower(F.replace(text, F.lit("\u212a"), F.lit("\ufffd")))
    return F.regexp_replace(F.concat(F.lit(" "), small, F.lit(" ")), _BREAK, " ")


def _words(text: str) -> list[str]:
    kept = "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text.lower())
    return kept.split()


def _places(line: Column, phrase: str) -> Column:
    """Numbers of the words at which ``phrase`` starts, in words with one space around each."""
    wanted = phrase.split()
    starts = lambda words: F.filter(
        F.sequence(F.lit(0), F.size(words) - len(wanted)),
        lambda i: F.slice(words, i + 1, len(wanted)) == F.array(*map(F.lit, wanted)),
    )
    found = F.flatten(_bound(F.split(F.trim(line), " "), starts))
    return F.when(F.contains(line, F.lit(f" {phrase} ")), found).otherwise(F.array().cast("array<int>"))


def _telling_words(notices: list[tuple[str, str]], containment: float) -> list[set[str]]:
    """Words without which a passage may as well hold the notice of another licence.

    They are those that a similar notice of another label lacks.
    """
    sets = [(label, set(_words(text))) for label, text in notices]
    close = lambda a, b: len(a & b) >= containment * len(a)
    return [set().union(*[words - other for name, other in sets if name != label and close(words, other)]) for label, words in sets]


def notices_in_blocks(blocks: DataFrame, notices: list[tuple[str, str]], containment: float) -> DataFrame:
    """Exact set-similarity join of blocks with notices: ``doc_id``, ``label``, ``contained``.

    ``blocks`` has ``doc_id``, the ``words`` of a block and ``tokens``, its distinct words that
    occur in any notice. A pair matches when the block holds at least ``containment`` of the
    notice's words. Words are ordered from rare to frequent over all blocks. A block
    that misses few enough words must hold one of the first few of the notice
    (prefix), have enough words (length), and have enough words left after the first
    that both share (position); only such pairs are compared in full.

    The words must stand together, in a run of little more than the notice's length, which
    leaves room for a mark on each line. Words that tell the notice from a similar one of
    another licence must be among them.
    """
    counts = dict(blocks.select(F.explode("tokens").alias("t")).groupBy("t").count().collect())  # one row per notice word
    telling = _telling_words(notices, containment)
    sets = [
        (label, sorted(set(_words(text)), key=lambda t: (counts.get(t, 0), t)), run_length(text), sorted(own))
        for (label, text), own in zip(notices, telling)
    ]
    order = sorted({t for _, s, *_ in sets for t in s}, key=lambda t: (counts.get(t, 0), t))
    index = [
        (t, at, label, needed, words, run, own)
        for label, words, run, own in sets
        for needed in [math.ceil(containment * len(words) - 1e-9)]
        for at, t in enumerate(words[: len(words) - needed + 1])
    ]
    prefixes = blocks.sparkSession.createDataFrame(index, "token string, at int, label string, needed int, notice array<string>, run int, own array<string>")
    ordered = blocks.withColumn("tokens", F.array_intersect(F.array(*map(F.lit, order)), "tokens"))
    probes = ordered.select("doc_id", "words", "tokens", F.posexplode("tokens").alias("place", "token"))
    left = 1 + F.least(F.size("notice") - F.col("at") - 1, F.size("tokens") - F.col("place") - 1)
    shared = F.size(F.array_intersect("tokens", "notice"))
    runs = F.transform(F.sequence(F.lit(1), F.size("words")), lambda i: F.slice("words", i, F.col("run")))
    told = F.filter(runs, lambda run: F.size(F.array_except("own", run)) == 0)
    together = F.array_max(F.transform(told, lambda run: F.size(F.array_intersect("notice", run))))
    return (
        probes.join(F.broadcast(prefixes), "token")  # a few rows per notice
        .where((F.size("tokens") >= F.col("needed")) & (left >= F.col("needed")))
        .where(shared >= F.col("needed"))
        .select("doc_id", "label", "needed", "notice", together.alias("together"))
        .where(F.col("together") >= F.col("needed"))
        .select("doc_id", "label", (F.col("together") / F.size("notice")).alias("contained"))
    )


def run_length(notice: str) -> int:
    """Words among which a notice must stand."""
    return len(_words(notice)) * 3 // 2 + 2


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    containment: float = 0.9,
) -> DataFrame:
    """Find licence phrases and notices in whole texts, with DataFrame functions alone.

    Words are runs of digits, letters and non-ASCII characters, in ASCII lower case.
    Returns for every input row ``doc_id``, ``n_words``, ``n_base`` (places where a phrase
    stands), ``first_word`` and ``last_word`` (the smallest and largest start of one, in
    words from 0, else null), ``base_labels`` (of phrases), ``labels`` (of phrases and of
    passages that hold most words of a notice), both distinct, sorted and joined by
    commas, and ``score``: 1 for a phrase, else the largest share of a notice found.

    Notices are looked for in overlapping passages that run across line breaks. Any
    run of up to twice the words of the longest notice lies whole in one of them, so
    a notice is found however it is wrapped, also with a comment mark on each line.

    A null text is an empty one. Rows that repeat a ``doc_id`` share the labels of
    notices found in any of them; rows without one have phrases only.
    """
    sets = [sorted(set(_words(text))) for _, text in notices]
    known = sorted({w for words in sets for w in words})
    step = max((len(_words(text)) for _, text in notices), default=1)
    held = lambda words: F.array_intersect(words, F.array(*map(F.lit, known)).cast("array<string>"))

    def passages(words: Column) -> Column:
        """The words of each passage, if the whole text holds enough of any notice."""
        enough = lambda all_held: F.array(*[
            F.size(F.array_intersect(all_held, F.array(*map(F.lit, notice)))) >= math.ceil(containment * len(notice) - 1e-9) for notice in sets
        ])
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 2 * step - 1, F.lit(0)), F.lit(step))
        return F.when(
            F.array_contains(F.flatten(_bound(held(words), enough)), True),
            F.transform(starts, lambda i: F.slice(words, i + 1, 3 * step)),
        ).otherwise(F.array().cast("array<array<string>>"))

    def summary(line: Column) -> Column:
        spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
        found = F.array(*[F.struct(F.lit(label).alias("label"), _places(line, phrase).alias("at")) for phrase, label in phrases.items()])
        return F.struct(
            F.greatest(spaces - 1, F.lit(0)).cast("bigint").alias("n_words"),
            F.filter(found, lambda x: F.size(x["at"]) > 0).alias("found"),
            F.flatten(_bound(F.split(F.trim(line), " "), passages)).alias("blocks"),
        )

    found = _bound(_line_of_words(F.col("text")), summary)
    rows = checkpoint(texts(docs).select("doc_id", F.inline(found)))
    similar = (
        notices_in_blocks(rows.select("doc_id", F.explode("blocks").alias("words")).withColumn("tokens", held(F.col("words"))), notices, containment)
        .groupBy("doc_id").agg(F.collect_set("label").alias("similar"), F.max("contained").alias("contained"))
    )
    places = F.flatten("found.at")
    base = F.array_distinct("found.label")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return rows.join(similar, "doc_id", "left").select(
        "doc_id", "n_words", F.size(places).cast("bigint").alias("n_base"),
        F.array_min(places).cast("bigint").alias("first_word"), F.array_max(places).cast("bigint").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.array_union(base, F.coalesce("similar", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce("contained", F.lit(0.0))).alias("score"),
    )
