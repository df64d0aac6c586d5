"""Licence wording in texts, found by matching template markup as token automata.

A template is licence wording in which some regions may differ:

* ``<<beginOptional>> ... <<endOptional>>``: may be left out; these can nest;
* ``<<var;match="a|b c">>``: one of the wordings listed;
* ``<<var;words="0-20">>``: any words, that many.

All other words are mandatory and must stand there exactly, in order. Case
(A-Z), punctuation, line breaks and comment signs don't matter, as texts and
templates are both compared as words. All templates are compiled into one
automaton over words, which is made deterministic as far as texts need it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
MARKUP = re.compile(r'<<(beginOptional|endOptional|var;(match|words)="([^"]*)")>>')
PIECE = 1 << 20  # bytes split into words at a time
ANY = -1

# Named "<licence>/<wording>".
TEMPLATES = {
    "mit/notice": '<<var;match="licensed|released|distributed|available|provided">> under the'
                  '<<beginOptional>> terms of the<<endOptional>> MIT<<beginOptional>> open source<<endOptional>> License',
    "mit/text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and<<beginOptional>>/or<<endOptional>> associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
        so, subject to the following conditions: The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial
        portions of the Software.""",
    "isc/text": """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for
        any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "bsd/text": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following disclaimer.""",
    "apache-2/notice": 'Licensed under the Apache License, Version 2<<beginOptional>>.0<<endOptional>>',
    "gpl/notice": '<<var;match="licensed|released|distributed">> under the<<beginOptional>> terms of the<<endOptional>> '
                  'GNU General Public License<<beginOptional>> as published by the Free Software Foundation'
                  '<<endOptional>><<beginOptional>>, <<beginOptional>>either <<endOptional>>'
                  'version <<var;match="2|3|2 0|3 0">><<endOptional>>',
    "lgpl/notice": 'under the<<beginOptional>> terms of the<<endOptional>> GNU '
                   '<<var;match="lesser|library">> General Public License',
    "agpl/notice": 'under the<<beginOptional>> terms of the<<endOptional>> GNU Affero General Public License',
    "mpl-2/notice": 'subject to the terms of the Mozilla Public License, <<var;match="v|version">> 2.0',
    "cc-by/notice": '<<var;match="licensed|released|available|distributed">> under'
                    '<<beginOptional>> <<var;match="a|the">><<endOptional>> <<var;match="cc by|creative commons attribution">> '
                    '<<var;match="1 0|2 0|2 5|3 0|4 0">>',
    "cc-by-sa/notice": '<<var;match="licensed|released|available|distributed">> under'
                       '<<beginOptional>> <<var;match="a|the">><<endOptional>> '
                       '<<var;match="cc by sa|creative commons attribution sharealike">>',
    "cc-by-nc/notice": '<<var;match="licensed|released|available|distributed">> under'
                       '<<beginOptional>> <<var;match="a|the">><<endOptional>> '
                       '<<var;match="cc by nc|creative commons attribution noncommercial">>',
}


def words(text: bytes) -> Iterator[list[bytes]]:
    """Words of a text in order, in lists: ASCII digits and letters, lower-cased, and all that isn't ASCII."""
    start = 0
    while start < len(text):
        piece = text[start:start + PIECE].lower()
        if start + PIECE < len(text) and (tail := re.search(rb"[0-9a-z\x80-\xff]+\Z", piece)):
            if tail.start():
                piece = piece[:tail.start()]
            else:  # one word longer than a piece
                end = re.compile(rb"[^0-9A-Za-z\x80-\xff]").search(text, start)
                piece = text[start:end.start() if end else len(text)].lower()
        yield WORD.findall(piece)
        start += len(piece)


class Automaton:
    """Templates as one automaton; ``matches`` finds where their wording stands."""

    def __init__(self, templates: Mapping[str, str]) -> None:
        self.names, self.codes = list(templates), {}
        self.steps: list[list[tuple[int, int]]] = [[]]  # per place: (word, next place)
        self.skips: list[list[int]] = [[]]              # per place: places reached without a word
        self.ends: dict[int, int] = {}                  # last place: its template
        for k, markup in enumerate(templates.values()):
            self.ends[self._compile(markup)] = k
        self.states = {}                                # set of places: its number
        self.accepts: list[list[int]] = []
        self.moves: list[dict[int, int]] = []
        self.places: list[frozenset[int]] = []
        self.start = self._state({0})
        first = {word for place in self.places[self.start] for word, _ in self.steps[place]}
        if ANY in first or self.accepts[self.start]:
            raise ValueError("A template must begin with mandatory words")
        self.first = np.zeros(len(self.codes) + 1, bool)
        self.first[list(first)] = True

    def _place(self, after: int | None = None) -> int:
        self.steps.append([])
        self.skips.append([])
        if after is not None:
            self.skips[after].append(len(self.steps) - 1)
        return len(self.steps) - 1

    def _wording(self, at: int, text: str) -> int:
        for found in words(text.encode()):
            for word in found:
                self.steps[at].append((self.codes.setdefault(word, len(self.codes) + 1), self._place()))
                at = len(self.steps) - 1
        return at

    def _compile(self, markup: str) -> int:
        """Add a template; return its last place."""
        at, seen, opened = self._place(after=0), 0, []
        for mark in MARKUP.finditer(markup):
            at, seen = self._wording(at, markup[seen:mark.start()]), mark.end()
            if mark[1] == "beginOptional":
                opened.append(at)
                at = self._place(after=at)
            elif mark[1] == "endOptional":
                end = self._place(after=at)
                self.skips[opened.pop()].append(end)
                at = end
            elif mark[2] == "match":
                ends = [self._wording(self._place(after=at), wording) for wording in mark[3].split("|")]
                at = self._place()
                for end in ends:
                    self.skips[end].append(at)
            else:
                least, most = map(int, mark[3].split("-"))
                free = []
                for k in range(most):
                    free += [at] * (k >= least)
                    self.steps[at].append((ANY, self._place()))
                    at = len(self.steps) - 1
                for place in free:
                    self.skips[place].append(at)
        if opened or "<<" in MARKUP.sub("", markup):
            raise ValueError(f"Markup can't be read: {markup}")
        return self._wording(at, markup[seen:])

    def _state(self, places: set[int]) -> int:
        todo, places = list(places), set(places)
        while todo:
            new = set(self.skips[todo.pop()]) - places
            places |= new
            todo += new
        key = frozenset(places)
        if key not in self.states:
            self.states[key] = len(self.places)
            self.places.append(key)
            self.moves.append({})
            self.accepts.append(sorted({self.ends[p] for p in key if p in self.ends}))
        return self.states[key]

    def _move(self, state: int, word: int) -> int:
        """State after ``word``, -1 if no template goes on."""
        after = {to for place in self.places[state] for w, to in self.steps[place] if w in (word, ANY)}
        self.moves[state][word] = to = self._state(after) if after else -1
        return to

    def matches(self, text: bytes) -> tuple[int, list[tuple[int, int, int]]]:
        """(number of words, [(template, first word, word after the last)]), the longest for each first word."""
        code = self.codes.get
        parts = [np.fromiter((code(w, 0) for w in found), np.int32, len(found)) for found in words(text)]
        line = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        found = []
        for start in np.flatnonzero(self.first[line]).tolist():
            state, at, ends = self.start, start, {}
            while at < len(line):
                word = int(line[at])
                to = self.moves[state].get(word)
                state, at = self._move(state, word) if to is None else to, at + 1
                if state < 0:
                    break
                for template in self.accepts[state]:
                    ends[template] = at
            found += [(template, start, end) for template, end in ends.items()]
        return len(line), found


def find_licenses(documents: DataFrame, templates: Mapping[str, str] = TEMPLATES, text_col: str = "text") -> DataFrame:
    """``documents`` with ``n_words``, ``matches`` and ``license_share``.

    ``matches`` lists every place where a template's wording stands, as its name,
    ``first_word`` and ``end_word`` (the one after the last), words counted from 0
    and places that overlap included. ``license_share`` is the share of the text's
    words that belong to such a place. Null and empty texts have no words, no
    matches and a share of 0. Every row gives one row; columns of these three
    names are replaced.
    """
    automaton = Automaton(templates)

    def find(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                n, found = automaton.matches(text or b"")
                covered = last = 0
                for _, start, end in found:  # by first word
                    covered += max(0, end - max(start, last))
                    last = max(last, end)
                rows.append((n, [(automaton.names[k], start, end) for k, start, end in found], covered / max(n, 1)))
            yield pd.DataFrame(rows, columns=["n_words", "matches", "license_share"])

    kind = "n_words long, matches array<struct<template: string, first_word: long, end_word: long>>, license_share double"
    found = F.pandas_udf(find, kind)(F.col(text_col).cast("string").cast("binary"))
    own = [F.col(f"`{c}`") for c in documents.columns if c not in ("n_words", "matches", "license_share")]
    return documents.select(*own, found.alias("_found")).select(*own, "_found.*")
