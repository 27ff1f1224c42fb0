"""Licence phrases and notices in texts, found with one suffix automaton."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from povlens.llm.rows import texts_of

# Phrases that name a licence, each with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Parts of the notices that the licences ask authors to copy.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "apache-2": "Unless required by applicable law or agreed to in writing, software distributed under the License is "
    "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
    "not distributed with this file, You can obtain one at",
}

# Words that a match must have to count, words that may lie between two matches of
# one notice, and the share of a notice that must be covered.
LEAST_MATCH = 5
MOST_GAP = 12
LEAST_COVER = 0.5

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str) -> list[bytes]:
    """Runs of digits, letters and all non-ASCII characters, A-Z in lower case."""
    return _WORD.findall(text.encode().lower())


class LicenceAutomaton:
    """A suffix automaton of all phrases and notices over words.

    Following a text through it gives, at each word, the longest run of words ending
    there that any template holds (the matching statistics).
    """

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.size = [-1], [0]
        self.ends: list[dict[str, int]] = [{}]  # notice: place of the word that ends a match there
        self.phrases: dict[int, list[tuple[int, str]]] = defaultdict(list)
        self.lengths = {label: len(words_of(notice)) for label, notice in notices.items()}
        for label, notice in notices.items():
            self._add(words_of(notice), label)
        for phrase in phrases:
            self._add(words_of(phrase), None)
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__, reverse=True):
            for label, end in self.ends[state].items():
                self.ends[self.link[state]].setdefault(label, end)
        direct = defaultdict(list)
        for phrase, label in phrases.items():
            state = 0
            for word in words_of(phrase):
                state = self.next[state][word]
            direct[state].append((len(words_of(phrase)), label))
        for state in sorted(range(1, len(self.size)), key=self.size.__getitem__):
            if found := direct[state] + self.phrases.get(self.link[state], []):
                self.phrases[state] = found

    def _state(self, size: int, link: int, edges: dict[bytes, int], ends: dict[str, int]) -> int:
        self.size.append(size)
        self.link.append(link)
        self.next.append(dict(edges))
        self.ends.append(dict(ends))
        return len(self.size) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for the shortest way to `word` from `state`, split off if longer ways share it."""
        to = self.next[state][word]
        if self.size[to] == self.size[state] + 1:
            return to
        copy = self._state(self.size[state] + 1, self.link[to], self.next[to], {})
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, words: list[bytes], label: str | None) -> None:
        last = 0
        for place, word in enumerate(words):
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.size[last] + 1, 0, {}, {}), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new
            if label:
                self.ends[last][label] = place

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Starts and labels of all phrases, and the long matches that can't be extended (end, length, state)."""
        edges, link, size, phrases = self.next, self.link, self.size, self.phrases
        found, matches = [], []
        state = length = 0
        for i, word in enumerate(words):
            to = edges[state].get(word)
            if to is None:
                if length >= LEAST_MATCH:
                    matches.append((i, length, state))
                while state and word not in edges[state]:
                    state = link[state]
                    length = size[state]
                to = edges[state].get(word)
                if to is None:
                    continue
            state = to
            length += 1
            if state in phrases:
                found += [(i + 1 - n, label) for n, label in phrases[state] if n <= length]
        if length >= LEAST_MATCH:
            matches.append((len(words), length, state))
        return found, matches

    def notices(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """label, start, end and covered share of each notice, from matches that follow each other in it."""
        chains: dict[str, list[list]] = defaultdict(list)
        for end, length, state in matches:
            for label, place in self.ends[state].items():
                own = chains[label]
                if own and place > own[-1][2] and end - length - own[-1][1] <= MOST_GAP:
                    own[-1][3] += min(length, place - own[-1][2])
                    own[-1][1:3] = end, place
                else:
                    own.append([end - length, end, place, length])
        spans = [(label, a, b, n / self.lengths[label]) for label, own in chains.items() for a, b, _, n in own]
        return [span for span in spans if span[3] >= LEAST_COVER]


def scan_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with the licence phrases and notices of its whole text.

    doc_id, n_words, n_base (places of phrases), first_word and last_word (their smallest
    and largest start), base_labels, labels (those of notices too), score and `spans`, the
    notices with label, start and end in words and share covered. `score` is 1 with a phrase,
    else the largest share. NULL and empty texts have no words and empty labels; other columns
    are left out.
    """
    kind = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
        "spans array<struct<label: string, start: long, end: long, covered: double>>"
    )

    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = LicenceAutomaton()
        for batch in batches:
            rows = []
            for text in batch:
                words = words_of(text)
                found, matches = automaton.scan(words)
                spans = automaton.notices(matches)
                starts = [start for start, _ in found]
                base = {label for _, label in found}
                every = base | {span[0] for span in spans}
                score = 1.0 if found else min(1.0, max((span[3] for span in spans), default=0.0))
                named = [dict(zip(("label", "start", "end", "covered"), span, strict=True)) for span in spans]
                first, last = (min(starts), max(starts)) if starts else (None, None)
                rows.append((len(words), len(found), first, last, ",".join(sorted(base)), ",".join(sorted(every)), score, named))
            frame = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    scanned.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    found = F.pandas_udf(scanned, kind)(F.col("text"))
    return texts_of(documents, id_col, text_col).select("doc_id", found.alias("found")).select("doc_id", "found.*")
