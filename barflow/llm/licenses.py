"""Licence notices in texts: matching statistics over a suffix automaton.

One automaton holds all word sequences of the licence notices below. A text's
words stream through it; at each word the automaton knows the longest run of
words, ending there, that occurs in any notice. Long runs that follow one
another in the same notice are chained into a span, which tolerates changed
names, years and line breaks between them. A span that covers enough of its
notice is reported with its label. Short phrases that name a licence must be
met in full and are reported at every place.

Words are runs of letters, digits and non-ASCII characters; A-Z count as a-z.

Defined cases: a null text is an empty one; an empty text has no words and no
finding. Rows with a repeated id are scanned each. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of licences, each found wherever its words stand together.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Opening words of common licence notices.
NOTICES = [
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
     software and associated documentation files (the "Software"), to deal in the Software without
     restriction, including without limitation the rights to use, copy, modify, merge, publish,
     distribute, sublicense, and/or sell copies of the Software"""),
    ("mit", "Released under the MIT License."),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
     file except in compliance with the License. You may obtain a copy of the License at"""),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", """Unless required by applicable law or agreed to in writing, software distributed under
     the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms
     of the GNU General Public License as published by the Free Software Foundation"""),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are
     permitted provided that the following conditions are met"""),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"""),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc", "Licensed under CC BY 4.0"),
    ("cc", "Licensed under CC BY-SA 4.0"),
    ("cc", "Licensed under CC BY-NC 4.0"),
]

_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                  for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


class Automaton:
    """Generalised suffix automaton of word sequences.

    A state stands for word runs that occur at the same places. ``places[s]``
    maps each sequence that holds them to the position after their first
    occurrence there.
    """

    def __init__(self, sequences: list[list[bytes]]):
        self.sequences = sequences
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.places: list[dict[int, int]] = [{}]
        for number, words in enumerate(sequences):
            last = 0
            for end, word in enumerate(words, start=1):
                last = self._extend(last, word)
                self.places[last].setdefault(number, end)
        for s in sorted(range(1, len(self.next)), key=self.longest.__getitem__, reverse=True):
            held = self.places[self.link[s]]
            for number, end in self.places[s].items():  # a shorter run occurs there as well
                held[number] = min(end, held.get(number, end))

    def _state(self, longest: int, link: int, following: dict) -> int:
        self.next.append(following)
        self.link.append(link)
        self.longest.append(longest)
        self.places.append({})
        return len(self.next) - 1

    def _exact(self, before: int, word: bytes) -> int:
        """The state whose longest run is that of ``before`` and then ``word``."""
        at = self.next[before][word]
        if self.longest[at] == self.longest[before] + 1:
            return at
        own = self._state(self.longest[before] + 1, self.link[at], dict(self.next[at]))
        self.link[at] = own
        while before >= 0 and self.next[before].get(word) == at:
            self.next[before][word] = own
            before = self.link[before]
        return own

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._exact(last, word)
        new, before = self._state(self.longest[last] + 1, 0, {}), last
        while before >= 0 and word not in self.next[before]:
            self.next[before][word] = new
            before = self.link[before]
        if before >= 0:
            self.link[new] = self._exact(before, word)
        return new

    def ending(self, number: int) -> set[int]:
        """States whose runs may end with the whole of a sequence."""
        at = 0
        for word in self.sequences[number]:
            at = self.next[at][word]
        found = {at}
        for s in sorted(range(1, len(self.next)), key=self.longest.__getitem__):
            if self.link[s] in found:
                found.add(s)
        return found


class Scanner:
    """Finds phrases and chained notices in a list of words."""

    def __init__(self, phrases=PHRASES, notices=NOTICES, run: int = 4, gap: int = 20, share: float = 0.6):
        self.labels = [label for label, _ in [*phrases, *notices]]
        self.automaton = Automaton([words_of(text) for _, text in [*phrases, *notices]])
        self.sizes = [len(words) for words in self.automaton.sequences]
        self.n_phrases, self.run, self.gap, self.share = len(phrases), run, gap, share
        self.ends = [[] for _ in self.automaton.next]
        for number in range(self.n_phrases):
            for state in self.automaton.ending(number):
                self.ends[state].append(number)

    def scan(self, words: list[bytes]) -> tuple[list[tuple], list[tuple]]:
        """Phrases as (label, first word), spans as (label, first word, end, share of the notice)."""
        follow, link, longest = self.automaton.next, self.automaton.link, self.automaton.longest
        known, state, length = follow[0], 0, 0
        phrases, runs = [], []
        for i, word in enumerate(words):
            if word not in known:
                if length >= self.run:
                    runs.append((i, length, state))
                state = length = 0
                continue
            before = (i, length, state)
            while word not in follow[state]:
                state = link[state]
                length = longest[state]
            state, length = follow[state][word], length + 1
            if length <= before[1] and before[1] >= self.run:
                runs.append(before)
            for number in self.ends[state]:
                if length >= self.sizes[number]:
                    phrases.append((self.labels[number], i + 1 - self.sizes[number]))
        if length >= self.run:
            runs.append((len(words), length, state))
        return phrases, self._chain(runs) if runs else []

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[tuple]:
        spans, chains = [], {}

        def close(number: int) -> None:
            first, end, _, covered = chains.pop(number)
            if covered >= self.share * self.sizes[number]:
                spans.append((self.labels[number], first, end, covered / self.sizes[number]))

        for end, length, state in runs:
            for number, place in self.automaton.places[state].items():
                if number < self.n_phrases:
                    continue
                chain = chains.get(number)
                if chain and end - length - chain[1] <= self.gap and place > chain[2]:
                    chains[number] = (chain[0], end, place, chain[3] + min(length, place - chain[2]))
                else:
                    if chain:
                        close(number)
                    chains[number] = (end - length, end, place, length)
        for number in list(chains):
            close(number)
        return sorted(spans, key=lambda s: (s[1], s[2], s[0]))


FOUND = ("doc_id long, n_words long, phrases array<struct<label: string, first: long>>, "
         "spans array<struct<label: string, first: long, end: long, share: double>>")


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of every text, with their places in words from 0."""
    phrase = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))
    span = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()),
                               ("share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            sizes, phrases, spans = [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                found = scanner.scan(words)
                sizes.append(len(words))
                phrases.append([dict(zip(("label", "first"), x)) for x in found[0]])
                spans.append([dict(zip(("label", "first", "end", "share"), x)) for x in found[1]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(phrases, phrase),
                 pa.array(spans, span)], ["doc_id", "n_words", "phrases", "spans"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text")).mapInArrow(run, FOUND))
