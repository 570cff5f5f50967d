"""Finds licence notices in files with a positional index of rare licence words.

The index holds, for each licence text, its words of highest inverse document frequency in
the scanned files, and their positions, in one table for all texts. Each word of a file is
looked up there once, however many licences there are; each posting gives the place where its
licence text would have to start, and a text is found where enough of its words agree on one
start and its key phrase stands there.
Short notices ("MIT License") are found as phrases of consecutive words.

All work on files is done by Spark's own expressions, row by row; only the document
frequencies are counted across files. Defined results: a null or empty text has no words
and no labels; repeated rows give repeated results; null ids are kept; other columns are
ignored.
"""

from __future__ import annotations

import math
import re
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Notices that count wherever their words stand in a row, and their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Creative Commons licences: the parts of their short and of their full names.
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nc": "Attribution-NonCommercial",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Passages of licence texts, of six different words at least, each with the phrase that must be among its words.
LICENCE_TEXTS = {
    "mit-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "permission is hereby granted"),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    "gpl-3.0": (
        "licensed under the GNU General Public License, version 3", "general public license version 3"),
    "gpl-text": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        "redistribute it and or modify"),
    "bsd-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "redistribution and use in source and binary forms"),
    "isc-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "for any purpose with or without fee"),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla public license"),
    "apache-text": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
        "without warranties or conditions of any kind"),
    "lgpl-text": (
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "gnu lesser general public license"),
    "agpl-text": (
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "gnu affero general public license"),
    "epl-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0", "eclipse public license 2 0"),
    "boost-text": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license", "any person or organization obtaining"),
    "zlib-text": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
        "be held liable for any damages arising from the use of this software",
        "in no event will the authors be held liable"),
    "unlicense-text": (
        "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
} | {
    f"cc-{short}-4.0": (f"Licensed under CC {short} 4.0", f"cc {short.replace('-', ' ')} 4 0")
    for short in CREATIVE_COMMONS
} | {
    f"cc-{short}-text": (f"This work is licensed under a Creative Commons {name} 4.0 International License",
                         f"creative commons {name.replace('-', ' ').lower()} 4 0 international license")
    for short, name in CREATIVE_COMMONS.items()
}

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Index words a licence text; at least so many of them must agree on a start.
INDEX_WORDS = 6
AGREEING = 4
# Parts of the index; a word's checksum tells its part.
PARTS = 256
# Added to starts, which are negative where a file holds only the end of a text.
BEFORE = 4096


def words_of(text: str) -> list[str]:
    """The words of a licence text, split like the files."""
    return [w for w in re.split(SEPARATORS, text.lower()) if w]


def _quoted(words: list[str]) -> str:
    return "array(" + ", ".join(f"'{w}'" for w in words) + ")"


def _files(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    split = F.split(F.lower(F.coalesce(F.col(text_column), F.lit(""))), SEPARATORS)
    return docs.select(F.col(id_column), F.array_remove(split, "").alias("words"))


def word_rarity(files: DataFrame) -> dict[str, float]:
    """The inverse document frequency of every word of the licence texts, over all files.

    One count per licence word reaches the driver.
    """
    words = sorted({w for text, _ in LICENCE_TEXTS.values() for w in words_of(text)})
    seen = (files.select(F.explode(F.array_intersect("words", F.expr(_quoted(words)))).alias("word"))
            .groupBy("word").count().collect())
    counts = {r["word"]: r["count"] for r in seen}
    most = max(counts.values(), default=0) + 1
    return {w: math.log(most / (counts.get(w, 0) + 1)) for w in words}


def index_entries(rarity: dict[str, float]) -> list[tuple[str, int, int, int]]:
    """``(word, text, place, number)``: the rarest words of each licence text and their positions."""
    entries = []
    for text, (passage, _) in enumerate(LICENCE_TEXTS.values()):
        words = words_of(passage)
        rarest = sorted(set(words), key=lambda w: (-rarity[w], words.index(w)))[:INDEX_WORDS]
        entries += [(word, text, words.index(word), number) for number, word in enumerate(rarest)]
    return entries


def _index(entries: list[tuple[str, int, int, int]]) -> str:
    """SQL for the index. A posting's code holds its text, minus its position, and its number, so
    that 16 times a word's place in a file added to it tells text and start."""
    parts = [[] for _ in range(PARTS)]
    for word, text, place, number in entries:
        code = (text << 36) + (BEFORE - place << 4) + number
        parts[zlib.crc32(word.encode()) % PARTS].append(f"struct('{word}' as word, {code}L as code)")
    return "array({})".format(", ".join(
        f"cast(array({', '.join(part)}) as array<struct<word:string,code:bigint>>)" for part in parts))


def _phrase_starts(phrase: str) -> str:
    """SQL for the places where a phrase's words stand in a row, found from its last word."""
    words = phrase.split()
    same = " and ".join(f"get(words, i - {len(words) - 1 - k}) = '{w}'" for k, w in enumerate(words[:-1]))
    return (f"transform(filter(ends, i -> i >= {len(words) - 1} and {same}), i -> i - {len(words) - 1})")


def _texts(index: str) -> str:
    """SQL for the licence texts in a file, each with the largest share of its index words that
    agree on a start at which its key phrase stands."""
    labels = _quoted(list(LICENCE_TEXTS))
    phrases = _quoted([phrase for _, phrase in LICENCE_TEXTS.values()])
    lengths = "array({})".format(", ".join(str(len(words_of(text))) for text, _ in LICENCE_TEXTS.values()))
    codes = (f"sort_array(flatten(transform(words, (w, i) -> transform(filter(get({index}, "
             f"cast(crc32(cast(w as binary)) % {PARTS} as int)), e -> e.word = w), e -> e.code + 16L * i))))")
    # In the sorted codes, a start that v words agree on comes again v - 1 places later.
    agreeing = " ".join(f"when shiftright(get(codes, i + {v - 1}), 4) = shiftright(c, 4) then {v}"
                        for v in range(INDEX_WORDS, AGREEING - 1, -1))
    starts = (f"transform(array({codes}), codes -> filter(transform(codes, (c, i) -> struct("
              f"cast(shiftright(c, 36) as int) as text, cast((shiftright(c, 4) & 4294967295L) - {BEFORE} as int) as start, "
              f"case {agreeing} else 0 end as n)), s -> s.n > 0))[0]")
    window = f"array_join(slice(words, greatest(s.start, 0) + 1, get({lengths}, s.text) + 2), ' ')"
    found = (f"filter({starts}, s -> contains(concat(' ', {window}, ' '), concat(' ', get({phrases}, s.text), ' ')))")
    return (f"transform(array({found}), found -> transform(array_distinct(found.text), t -> struct(get({labels}, t) as label, "
            f"array_max(filter(found, s -> s.text = t).n) / {INDEX_WORDS}D as share)))[0]")


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``(id, n_words, phrases, texts)``.

    ``phrases`` lists label and start word of each notice; ``texts`` label and share of
    agreeing index words of each licence text found.
    """
    files = _files(docs, id_column, text_column)
    entries = index_entries(word_rarity(files))
    rare = _quoted(sorted({word for word, *_ in entries}))
    last_words = _quoted(sorted({p.split()[-1] for p in PHRASES}))
    phrases = "flatten(array({}))".format(", ".join(
        f"transform({_phrase_starts(p)}, i -> struct('{label}' as label, i as start))" for p, label in PHRASES.items()))
    ends = f"filter(transform(words, (w, i) -> if(array_contains({last_words}, w), i, -1)), i -> i >= 0)"
    none_of = "cast(array() as array<struct<{}>>)"
    return (
        files
        .withColumn("ends", F.expr(f"if(arrays_overlap(words, {last_words}), {ends}, cast(array() as array<int>))"))
        .select(
            id_column, F.size("words").cast("long").alias("n_words"),
            F.expr(f"if(size(ends) = 0, {none_of.format('label:string,start:int')}, {phrases})").alias("phrases"),
            F.expr(f"if(size(array_intersect(words, {rare})) < {AGREEING}, {none_of.format('label:string,share:double')}, "
                   f"{_texts(_index(entries))})").alias("texts"),
        )
    )
