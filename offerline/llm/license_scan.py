"""Find licences in texts, by standing phrases and by the wording of known notices.

The notices below make a positional index of their rare words: those that the
fewest texts of the corpus hold.  Where a text has rare words of a notice at
the same distances from each other as in the notice, the notice is laid over the
text there.  It counts as found if its key phrases stand there word for word and
most of its other words do, so small changes in the wording don't hide it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ASCII letters in lower case, digits and all other scripts make words; the rest parts them.
KEPT = {**{b: b for b in b"0123456789abcdefghijklmnopqrstuvwxyz"}, **{b: b + 32 for b in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"}}
FOLD = bytes(KEPT.get(b, b if b >= 0x80 else 0x20) for b in range(256))
# Phrases that name a licence by themselves, and its label.
PHRASES = {
    "gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit",
}


@dataclass(frozen=True)
class Notice:
    """A licence's usual notice and the phrases that a text must keep word for word."""

    label: str
    text: str
    required: tuple[str, ...]


# Opening words of the notices that projects are told to use, as their licences give them.
NOTICES = (
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software", ("permission is hereby granted free of charge", "without restriction")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
           "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
           ("with or without fee is hereby granted",)),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met: Redistributions of source code must retain the above "
           "copyright notice, this list of conditions and the following disclaimer",
           ("redistribution and use in source and binary forms",)),
    Notice("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
           "in compliance with the License. You may obtain a copy of the License at",
           ("apache license", "except in compliance with the license")),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation", ("gnu general public license",)),
    Notice("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
           "Lesser General Public License as published by the Free Software Foundation", ("lesser general public license",)),
    Notice("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "Affero General Public License as published by the Free Software Foundation", ("affero general public license",)),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
           "MPL was not distributed with this file, You can obtain one at", ("mozilla public license",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
           "modify, publish, use, compile, sell, or distribute this software", ("released into the public domain",)),
    Notice("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the "
           "authors be held liable for any damages arising from the use of this software. Permission is granted to anyone "
           "to use this software for any purpose, including commercial applications, and to alter it and redistribute it "
           "freely", ("alter it and redistribute it freely",)),
    Notice("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
           "to this work", ("waived all copyright and related or neighboring rights",)),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
           ("creative commons attribution 4 0",)),
    Notice("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
           ("creative commons attribution sharealike",)),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
           ("creative commons attribution noncommercial",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice("cc-by-nd", "Licensed under CC BY-ND 4.0", ("cc by nd",)),
)
# So many of a notice's rarest words are looked up.
RARE_WORDS = 8
# So many words may be put in or left out between two of them.
SLACK = 4
# Share of a notice's words that a text must hold where the notice lies.
MIN_SHARE = 0.8


def folded_words(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(FOLD).split()


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(place, label) wherever a phrase's words stand one after the other, places counted in words."""
    flat, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        sought, at, place, counted = f" {phrase} ".encode(), -1, -1, 0
        while (at := flat.find(sought, at + 1)) >= 0:
            place += flat.count(b" ", counted, at + 1)
            counted = at + 1
            found.append((place, label))
    return sorted(found)


class NoticeIndex:
    """Where the rare words of every notice stand in it."""

    def __init__(self, notices: tuple[Notice, ...], texts_with: dict[bytes, int], texts: int):
        self.notices = notices
        self.words = [folded_words(n.text.encode()) for n in notices]
        self.bags = [Counter(words) for words in self.words]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        # A word that no text holds leads to none.
        idf = {w: math.log((texts + 1) / n) for w, n in texts_with.items() if n}
        for k, words in enumerate(self.words):
            rare = sorted({w for w in words if w in idf}, key=lambda w: (-idf[w], w))[:RARE_WORDS]
            for at, word in enumerate(words):
                if word in rare:
                    self.postings[word].append((k, at))
        self.required = [frozenset(w for p in n.required for w in folded_words(p.encode())) for n in notices]
        self.telling = frozenset().union(*self.required)

    def starts(self, words: list[bytes], possible: set[int]) -> Iterator[tuple[int, int]]:
        """(notice, place) where at least two different rare words agree on where a possible notice starts."""
        votes: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for place, word in enumerate(words):
            for k, at in self.postings.get(word, ()):
                if k in possible:
                    votes[k].append((place - at, word))
        for k, found in votes.items():
            found.sort()
            settled = -math.inf
            for i, (start, word) in enumerate(found):
                if start <= settled:
                    continue
                near = i + 1
                while near < len(found) and found[near][0] <= start + SLACK and found[near][1] == word:
                    near += 1
                if near < len(found) and found[near][0] <= start + SLACK:
                    settled = start + SLACK
                    yield k, start

    def find(self, words: list[bytes]) -> list[tuple[int, str, float]]:
        """(place, label, share of the notice's words) of every notice found."""
        # A notice whose key phrases lack a word cannot be there.
        held = self.telling.intersection(words)
        possible = {k for k, needed in enumerate(self.required) if needed <= held}
        found = []
        for k, start in self.starts(words, possible) if possible else ():
            lying = words[max(0, start - SLACK):start + len(self.words[k]) + 2 * SLACK]
            share = (self.bags[k] & Counter(lying)).total() / len(self.words[k])
            flat = b" " + b" ".join(lying) + b" "
            if share >= MIN_SHARE and all(f" {p} ".encode() in flat for p in self.notices[k].required):
                found.append((max(0, start), self.notices[k].label, share))
        return sorted(found)


def texts_with_words(rows: DataFrame, vocabulary: frozenset[bytes]) -> tuple[dict[bytes, int], int]:
    """In how many texts each word of ``vocabulary`` occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                holding.update(vocabulary.intersection(folded_words(text.as_py())))
            holding[None] += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(holding), pa.binary()), pa.array(list(holding.values()), pa.int64())], names=["word", "n"]
        )

    counted = rows.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    totals = {r["word"] and bytes(r["word"]): r["n"] for r in counted.collect()}  # one row per word of the notices
    return {w: n for w, n in totals.items() if w is not None}, totals.get(None, 0)


PLACES = pa.list_(pa.struct([("place", pa.int64()), ("label", pa.string()), ("share", pa.float64())]))
PLACES_DDL = "array<struct<place:long,label:string,share:double>>"


def scan_licenses(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrases: dict[str, str] = PHRASES,
    notices: tuple[Notice, ...] = NOTICES,
) -> DataFrame:
    """Id, ``n_words``, ``phrases`` and ``notices`` of every text.

    Both lists hold (place, label, share): the place in words from 0, and how
    much of the wording stands there, always 1 for a phrase.  They are sorted by
    place.  A null or empty text has no words and empty lists; repeated rows get
    equal results; other columns are not read.
    """
    rows = docs.select(
        F.col(f"`{id_column}`").alias("key"), F.coalesce(F.col(f"`{text_column}`"), F.lit("")).cast("binary").alias("text")
    )
    kind = rows.schema["key"].dataType.simpleString()
    vocabulary = frozenset(w for n in notices for w in folded_words(n.text.encode()))
    index = NoticeIndex(notices, *texts_with_words(rows, vocabulary))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, named, worded = [], [], []
            for text in batch.column("text"):
                words = folded_words(text.as_py())
                counts.append(len(words))
                named.append([dict(place=p, label=label, share=1.0) for p, label in phrase_places(words, phrases)])
                worded.append([dict(place=p, label=label, share=share) for p, label, share in index.find(words)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(counts, pa.int64()), pa.array(named, PLACES), pa.array(worded, PLACES)],
                names=["key", "n_words", "phrases", "notices"],
            )

    found = rows.mapInArrow(scan, f"key {kind}, n_words long, phrases {PLACES_DDL}, notices {PLACES_DDL}")
    return found.withColumnRenamed("key", id_column)
