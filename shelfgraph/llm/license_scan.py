"""Find licence notices in documents with a suffix automaton of licence texts.

All licence texts go into one automaton, word by word. Fed with the words of a
document, it knows at each word the longest run ending there that occurs in any licence
(the matching statistics). Short phrases that name a licence are found wherever they
stand whole. Long runs are chained, in order, into spans of the licence text they come
from, so a notice with changed or missing words still counts for the part it covers.

Short grants, such as "under the GNU General Public License", have an automaton of their
own: as runs they would hide the shorter ones of a notice that ends with the same words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfgraph.llm.arrow import byte_texts

#: Phrases that state a licence, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening notices of common licences, with their labels.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal in the
        Software without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the
        License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification,
        are permitted provided that the following conditions are met""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and
        this permission notice appear in all copies.""",
}

#: Short grants of the licences that no phrase names, with their labels. They count only
#: when they stand whole: most of their words also occur in texts that grant nothing.
GRANTS = {
    "under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "under version 2 of the gnu general public license": "gpl",
    "under version 3 of the gnu general public license": "gpl",
    "under the gnu gpl": "gpl",
    "under the gpl": "gpl",
    "under the gplv2": "gpl",
    "under the gplv3": "gpl",
    "under the bsd license": "bsd",
    "under the bsd 2 clause license": "bsd",
    "under the bsd 3 clause license": "bsd",
    "under the isc license": "isc",
}

#: Words in the shortest run that counts towards a notice.
MIN_RUN = 5
#: Words of the document that may lie between two runs of one notice.
MAX_GAP = 20
#: Share of a notice that a chain of runs must cover.
MIN_COVERED = 0.6

# Words are digits, letters in lower case and bytes beyond ASCII; the rest becomes space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
    for b in range(256)
)


def words_of(data: bytes) -> list[bytes]:
    """The words of a text, with A to Z in lower case."""
    return data.translate(_FOLD).split()


class LicenseAutomaton:
    """Suffix automaton over several word sequences."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.numbers: dict[bytes, int] = {}
        texts = [(words_of(t.encode()), label, True) for t, label in phrases.items()]
        texts += [(words_of(t.encode()), label, False) for label, t in notices.items()]
        self.sizes = [len(words) for words, _, _ in texts]
        self.labels = [label for _, label, _ in texts]
        self.is_phrase = [phrase for _, _, phrase in texts]
        #: Words in the shortest stretch that can hold a phrase or a long run.
        self.shortest = min(
            [size for size, phrase in zip(self.sizes, self.is_phrase) if phrase and size]
            + [MIN_RUN]
        )
        #: For each state, the texts its runs occur in with their end there.
        self.ends: list[dict[int, int]] = [{}]
        for number, (words, _, _) in enumerate(texts):
            state = 0
            for end, word in enumerate(words, 1):
                state = self._extend(state, self.numbers.setdefault(word, len(self.numbers)))
                self.ends[state].setdefault(number, end)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for number, end in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, end)
        self.whole = [self._phrases_at(state) for state in range(len(self.next))]

    def _new(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the runs of ``target`` that follow from ``state`` a state of their own."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._split(state, word, self.next[state][word])
        new = self._new(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def _phrases_at(self, state: int) -> list[tuple[int, int]]:
        """Phrases that end the runs of this state, with their sizes."""
        found = []
        while state > 0:
            found += [
                (number, self.sizes[number])
                for number, end in self.ends[state].items()
                if self.is_phrase[number]
                and end == self.sizes[number]
                and self.length[self.link[state]] < end <= self.length[state]
            ]
            state = self.link[state]
        return found

    def scan(self, words: list[bytes]):
        """Places of whole phrases as (start, text), and long runs as (end, length, state)."""
        numbers = np.array([self.numbers.get(w, -1) for w in words], dtype=np.int32)
        known = np.flatnonzero(np.diff(np.r_[False, numbers >= 0, False]))
        phrases, runs = [], []
        long_enough = known[1::2] - known[::2] >= self.shortest
        for start, end in known.reshape(-1, 2)[long_enough].tolist():
            state = length = 0
            for at, word in enumerate(numbers[start:end].tolist(), start + 1):
                before, reached = state, length
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if length < reached and reached >= MIN_RUN:
                    runs.append((at - 1, reached, before))
                if word in self.next[state]:
                    state, length = self.next[state][word], length + 1
                for number, size in self.whole[state]:
                    if size <= length:
                        phrases.append((at - size, number))
            if length >= MIN_RUN:
                runs.append((end, length, state))
        return phrases, runs

    def covered(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Where chains of runs cover notices: label, start and end word, share covered."""
        chains: list[dict] = []
        latest: dict[int, dict] = {}
        for end, length, state in runs:
            for number, place in self.ends[state].items():
                if self.is_phrase[number]:
                    continue
                chain = latest.get(number)
                if (
                    chain is None
                    or end - length - chain["end"] > MAX_GAP
                    or place <= chain["place"]
                ):
                    chain = {"number": number, "start": end - length, "total": length}
                    latest[number] = chain
                    chains.append(chain)
                else:
                    chain["total"] += min(length, place - chain["place"], end - chain["end"])
                chain.update(end=end, place=place)
        return [
            {
                "label": self.labels[chain["number"]],
                "start": chain["start"],
                "end": chain["end"],
                "share": min(chain["total"] / self.sizes[chain["number"]], 1.0),
            }
            for chain in chains
        ]

    def whole_places(self, words: list[bytes]) -> list[dict]:
        """Where phrases stand whole, in the form of ``covered``."""
        return [
            {
                "label": self.labels[number],
                "start": start,
                "end": start + self.sizes[number],
                "share": 1.0,
            }
            for start, number in self.scan(words)[0]
        ]


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    grants: dict[str, str] = GRANTS,
) -> DataFrame:
    """The licences that each document states.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    for each input row: ``doc_id``, ``n_words``, ``phrase_starts`` (word positions, from
    0, of all whole phrases), ``phrase_labels``, ``labels`` (those and the labels of
    whole grants and of notices covered to 60 percent or more; both distinct and sorted)
    and ``score``: 1 with a phrase or grant, otherwise the largest share of a notice
    found. ``spans`` has the places of all grants and of all parts of notices: ``label``,
    ``start``, ``end`` (the word after the last) and the ``share`` of the notice that is
    covered, also where that is too little for a label. Null and empty texts have no words
    and no labels.
    """
    automata = docs.sparkSession.sparkContext.broadcast(
        (LicenseAutomaton(phrases, notices), LicenseAutomaton(grants, {}))
    )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine, granting = automata.value
        for batch in batches:
            rows = []
            for data in byte_texts(batch.column("text")):
                words = words_of(data)
                found, runs = machine.scan(words)
                spans = machine.covered(runs) + granting.whole_places(words)
                named = {machine.labels[number] for _, number in found}
                noticed = {span["label"] for span in spans if span["share"] >= MIN_COVERED}
                rows.append(
                    {
                        "n_words": len(words),
                        "phrase_starts": sorted(start for start, _ in found),
                        "phrase_labels": sorted(named),
                        "labels": sorted(named | noticed),
                        "score": 1.0
                        if found
                        else max((span["share"] for span in spans), default=0.0),
                        "spans": sorted(spans, key=lambda span: (span["start"], span["end"])),
                    }
                )
            table = pa.RecordBatch.from_pylist(rows, schema=_RESULT)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *table.columns], names=["doc_id", *_RESULT.names]
            )

    return docs.select("doc_id", "text").mapInArrow(
        scan,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long,"
        " phrase_starts array<long>, phrase_labels array<string>, labels array<string>,"
        " score double,"
        " spans array<struct<label: string, start: long, end: long, share: double>>",
    )


_RESULT = pa.schema(
    {
        "n_words": pa.int64(),
        "phrase_starts": pa.list_(pa.int64()),
        "phrase_labels": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "score": pa.float64(),
        "spans": pa.list_(
            pa.struct(
                {
                    "label": pa.string(),
                    "start": pa.int64(),
                    "end": pa.int64(),
                    "share": pa.float64(),
                }
            )
        ),
    }
)
