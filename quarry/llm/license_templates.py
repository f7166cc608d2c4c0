"""License scans with template markup compiled into token automata.

A template is the wording of a notice with marked regions: ``[a b]`` may be
left out, and ``{n}`` stands for up to n words of any kind (names, years). A
text carries the notice when its words run through the automaton, which needs
every unmarked word in place and in order.

Each document is scanned by itself in Arrow batches, without a shuffle. Null
and empty texts have no words and no labels; repeated rows give equal results;
other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import read_documents
from quarry.llm.word_hash import PLAIN_WORDS

# Label and phrase; a phrase counts wherever its words stand together.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Label and template of each notice.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "{4} and associated documentation files [the software] to deal in the {4} without restriction"),
    ("apache-2", "licensed under the apache license version 2 [0] [the license] "
                 "[you may not use this file except in compliance with the license]"),
    ("bsd-3-clause", "redistribution and use in source and binary forms with or without modification "
                     "are permitted provided that the following conditions are met {80} "
                     "neither the name of {12} nor the names of its contributors"),
    ("bsd-2-clause", "redistribution and use in source and binary forms with or without modification "
                     "are permitted provided that the following conditions are met "
                     "[1] redistributions of source code must retain the above copyright notice"),
    ("gpl-3", "[licensed] under the [terms of the] gnu general public license [as published by the free "
              "software foundation] [either] version 3"),
    ("gpl-2", "[licensed] under the [terms of the] gnu general public license [as published by the free "
              "software foundation] [either] version 2"),
    ("cc-by-nc", "licensed under [a] [the] cc by nc 4 [0]"),
    ("cc-by-nc", "licensed under [a] [the] creative commons attribution noncommercial 4 [0]"),
    ("cc-by-sa", "licensed under [a] [the] cc by sa"),
    ("cc-by-sa", "[licensed] under [a] [the] [terms of the] creative commons attribution sharealike"),
    ("cc-by-sa", "[licensed] under [a] [the] [terms of the] creative commons attribution share alike"),
    *(("cc-by", f"[licensed] under [a] [the] [terms of the] creative commons attribution {follows}")
      for follows in ("license", "international", "1", "2", "3", "4")),
    *(("cc-by", f"licensed under [a] [the] cc by {follows}") for follows in ("license", "1", "2", "3", "4")),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 [0]"),
)


@dataclass(frozen=True)
class TokenAutomaton:
    """States are places in the template; ``steps`` leads from a state by a word.

    ``free`` holds states that any word may pass, ``skips`` the states reached
    without reading a word.
    """

    label: str
    steps: tuple[tuple[bytes | None, tuple[int, ...]], ...]
    anchor: bytes

    @classmethod
    def compile(cls, label: str, template: str) -> "TokenAutomaton":
        steps: list[tuple[bytes | None, list[int]]] = []
        opened, runs = None, [[]]
        for part in re.findall(r"\{\d+\}|[\[\]]|[^\s\[\]{}]+", template):
            if part == "[":
                opened = len(steps)
                steps.append((b"", []))  # entering: reads nothing
                runs.append([])
            elif part == "]":
                steps[opened][1].append(len(steps))
                runs.append([])
            elif part[0] == "{":
                end = len(steps) + int(part[1:-1])
                for _ in range(int(part[1:-1])):
                    steps.append((None, [end]))
                runs.append([])
            else:
                steps.append((part.encode(), []))
                if opened is None or steps[opened][1]:
                    runs[-1].append(part)
        anchor = max((" ".join(r) for r in runs), key=len).encode()
        return cls(label, tuple((word, tuple(to)) for word, to in steps), anchor)

    def _closure(self, states: Iterable[int]) -> set[int]:
        seen, todo = set(), list(states)
        while todo:
            s = todo.pop()
            if s in seen:
                continue
            seen.add(s)
            if s < len(self.steps):
                word, to = self.steps[s]
                todo += to
                if word == b"":
                    todo.append(s + 1)
        return seen

    def accepts_at(self, words: Sequence[bytes], start: int) -> int | None:
        """Index after the first complete match that begins at ``start``."""
        states = self._closure([0])
        for i in range(start, len(words)):
            if len(self.steps) in states:
                return i
            states = self._closure(
                s + 1 for s in states if s < len(self.steps)
                and self.steps[s][0] != b"" and self.steps[s][0] in (None, words[i]))
            if not states:
                return None
        return len(words) if len(self.steps) in states else None

    def matches(self, words: Sequence[bytes], joined: bytes) -> Iterator[tuple[int, int]]:
        """(start, end) of each accepted run of words; the next one begins after the last."""
        if self.anchor not in joined:
            return
        first = {self.steps[s][0] for s in self._closure([0]) if s < len(self.steps)}
        done = 0
        for start, word in enumerate(words):
            if start >= done and word in first and (end := self.accepts_at(words, start)) is not None:
                yield start, end
                done = end


def phrase_starts(joined: bytes, phrase: bytes) -> list[int]:
    """Word positions where ``phrase`` stands in ``joined``, words between single spaces."""
    out, needle, at = [], b" " + phrase + b" ", joined.find(b" " + phrase + b" ")
    while at >= 0:
        out.append(joined.count(b" ", 0, at))
        at = joined.find(needle, at + 1)
    return out


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Sequence[tuple[str, str]] = PHRASES,
                  templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Phrase places, labels and accepted notices of each document.

    ``score`` is 1 when a template accepts, 0.5 when only a phrase stands in
    the text, else 0. ``notices`` lists label, first word and end of every
    accepted notice.
    """
    automata = [TokenAutomaton.compile(label, t) for label, t in templates]
    coded = [(label, p.encode()) for label, p in phrases]

    def scan(text: bytes | None) -> tuple:
        words = (text or b"").translate(PLAIN_WORDS).split()
        joined = b" " + b" ".join(words) + b" "
        starts, base = [], set()
        for label, phrase in coded:
            if found := phrase_starts(joined, phrase):
                starts += found
                base.add(label)
        notices = [(a.label, *m) for a in automata for m in a.matches(words, joined)]
        labels = base | {n[0] for n in notices}
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)),
                1.0 if notices else 0.5 if base else 0.0,
                [{"label": n[0], "first_word": n[1], "end_word": n[2]} for n in notices])

    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "notices"]

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([scan(t) for t in batch["text"]], columns=columns)
            out["first_word"] = out["first_word"].astype("Int64")
            out["last_word"] = out["last_word"].astype("Int64")
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInPandas(scanned, (
        f"id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, notices array<struct<label:string,first_word:long,end_word:long>>"
    )).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_documents(spark, folder))
