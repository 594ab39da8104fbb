"""Recognise licence notices by templates.

A template is the wording of a notice. Words in brackets, ``[with all its changes]``, may be missing, and
``{5}`` stands for up to five words of any kind, such as a name or a year. All other words must stand in the
text exactly and in order. All templates together are compiled into one automaton over words, so a text is
read once, however many notices there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.texts import packed_texts, plain_words, record_batch, row_and

#: Short phrases that name a licence or reserve rights, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_MIT_OPENING = "permission is hereby granted free of charge to any person obtaining a copy of this software"
_MIT = f"""{_MIT_OPENING} and associated documentation files the software to deal in the software without restriction
including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of
the software and to permit persons to whom the software is furnished to do so subject to the following conditions
the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies
or substantial portions of the software the software is provided as is without warranty of any kind express or
implied including but not limited to the warranties of merchantability fitness for a particular purpose and
noninfringement in no event shall {{12}} be liable for any claim damages or other liability whether in an action of
contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the
software"""

_BSD_OPENING = "redistribution and use in source and binary forms with or without modification are permitted"
_BSD_START = f"""{_BSD_OPENING} provided that the following conditions are met [1] redistributions of source code must
retain the above copyright notice this list of conditions and the following disclaimer [2] redistributions in binary
form must reproduce the above copyright notice this list of conditions and the following disclaimer in the
documentation and or other materials provided with the distribution"""
_BSD_ADVERTISING = """[3] all advertising materials mentioning features or use of this software must display the
following acknowledgement this product includes software developed by {16}"""
_BSD_NAMES = """[3] [4] neither the name of {12} nor the names of {2} contributors may be used to endorse or promote
products derived from this software without specific prior written permission"""
_BSD_END = """this software is provided by {12} as is and any express or implied warranties including but not limited to
the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be
liable for any direct indirect incidental special exemplary or consequential damages including but not limited to
procurement of substitute goods or services loss of use data or profits or business interruption however caused and on
any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any
way out of the use of this software even if advised of the possibility of such damage"""

#: What may follow "Attribution" in the name of a Creative Commons licence, and the label of that licence.
_CC_VARIANTS = {
    "": "cc-by",
    "sharealike": "cc-by-sa",
    "noderivatives": "cc-by-nd",
    "noncommercial": "cc-by-nc",
    "noncommercial sharealike": "cc-by-nc-sa",
    "noncommercial noderivatives": "cc-by-nc-nd",
}
_CC_VERSION = "[1 0] [2 0] [2 5] [3 0] [4 0] [international] [unported]"

#: Labels of notices that name no version. They give way to the label of a version named in the same text.
UNVERSIONED = {"apache"}

#: Notices and their labels. Words that tell versions and variants apart are mandatory. The MIT and BSD licences are
#: recognised by their whole text. Their openings have labels of their own: without the licence's label beside it, the
#: text goes on differently.
NOTICES = [
    ("licensed under the apache license", "apache"),
    ("licensed under the apache license version 1 1", "apache-1.1"),
    ("licensed under the apache license version 2 0", "apache-2.0"),
    *[(f"{verb} under the [terms of the] mit license", "mit") for verb in ("is", "licensed", "released", "distributed", "available", "provided")],
    (_MIT_OPENING, "mit-opening"),
    (_MIT, "mit"),
    ("licensed under [the] [creative commons] cc by nc", "cc-by-nc"),
    ("licensed under [the] [creative commons] cc by sa", "cc-by-sa"),
    *[(f"creative commons attribution {variant} {_CC_VERSION} license", label) for variant, label in _CC_VARIANTS.items()],
    ("licensed under the gnu general public license [as published by the free software foundation]", "gpl"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    (_BSD_OPENING, "bsd-opening"),
    (f"{_BSD_START} {_BSD_END}", "bsd-2-clause"),
    (f"{_BSD_START} {_BSD_NAMES} {_BSD_END}", "bsd-3-clause"),
    (f"{_BSD_START} {_BSD_ADVERTISING} {_BSD_NAMES} {_BSD_END}", "bsd-4-clause"),
    ("subject to the terms of the mozilla public license", "mpl"),
    ("released into the public domain [by {6}]", "public-domain"),
    ("copyright [c] {8} all rights reserved", "reserved"),
]

_ANY = None


class TemplateAutomaton:
    """Finds all templates in a word sequence. Its states are sets of places inside templates."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.places: list[tuple[bytes | None, int]] = []  # the word read at a place, and the place after it
        self.skips: dict[int, list[int]] = {}  # places that can be reached without reading
        self.accepts: dict[int, tuple[int, int]] = {}  # final places: template, and its number of fixed words
        starts = [self._compile(number, text) for number, (text, _) in enumerate(templates)]
        self.words = {word for word, _ in self.places if word}
        self.start = self._closed(starts)
        self.first = {self.places[p][0] for p in self.start}
        if _ANY in self.first:
            raise ValueError("a template must start with a fixed word")
        self.known: dict[tuple[frozenset[int], bytes | None], frozenset[int]] = {}

    def _place(self, word: bytes | None) -> int:
        self.places.append((word, len(self.places) + 1))
        return len(self.places) - 1

    def _compile(self, number: int, template: str) -> int:
        start, opened, fixed = len(self.places), [], 0
        for mark in re.findall(r"[\[\]]|\{\d+\}|[^\s\[\]{}]+", template.lower()):
            here = len(self.places)
            if mark == "[":
                opened.append(here)
            elif mark == "]":
                self.skips.setdefault(opened.pop(), []).append(here)
            elif mark[0] == "{":
                end = here + int(mark[1:-1])
                for _ in range(here, end):
                    self.skips.setdefault(self._place(_ANY), []).append(end)
            else:
                self._place(mark.encode())
                fixed += not opened
        self.accepts[self._place(b"")] = (number, fixed)
        return start

    def _closed(self, places: list[int]) -> frozenset[int]:
        found, todo = set(places), list(places)
        while todo:
            more = [p for p in self.skips.get(todo.pop(), ()) if p not in found]
            found.update(more)
            todo += more
        return frozenset(found)

    def _after(self, state: frozenset[int], word: bytes | None) -> frozenset[int]:
        """The places after reading a word; words of no template count as one."""
        key = (state, word)
        if key not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            places = [self.places[p] for p in state | self.start if p not in self.accepts]
            self.known[key] = self._closed([after for fixed, after in places if fixed is _ANY or fixed == word])
        return self.known[key]

    def find(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """``(template, position of its last word, number of fixed words)`` of every match."""
        found: list[tuple[int, int, int]] = []
        if self.first.isdisjoint(words):
            return found
        state: frozenset[int] = frozenset()
        for i, word in enumerate(words):
            if state or word in self.first:
                state = self._after(state, word if word in self.words else _ANY)
                found += [(n, i, fixed) for n, fixed in (self.accepts[p] for p in state if p in self.accepts)]
        return found


def _versioned(labels: set[str]) -> set[str]:
    return {a for a in labels if a not in UNVERSIONED or not any(b.startswith(f"{a}-") for b in labels)}


def scan_licenses(
    docs: DataFrame, text_col: str = "text", phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES
) -> DataFrame:
    """All rows of ``docs`` as the struct ``row``, with the licence wording found in the text.

    ``n_words`` counts words: runs of letters, digits and non-ASCII characters, A-Z lower-cased. ``n_base``
    counts the places of ``phrases``; ``first_word`` and ``last_word`` are the first and last word position
    where one starts (from 0, null without any) and ``base_labels`` their labels. ``labels`` adds those of
    ``notices``. ``score`` is the share of the text's words that belong to licence wording, from 0 to 1.
    Labels are distinct, sorted and joined by commas.

    A null text counts as empty and has none of these. Repeated rows are scanned one by one, and an empty
    table gives an empty result.
    """
    automaton = TemplateAutomaton([*phrases.items(), *notices])
    labels = [*phrases.values(), *(label for _, label in notices)]
    packed = docs.select(F.struct("*").alias("row"))
    fields = [(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")]
    schema = pa.schema([*fields, ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    def scan(text: bytes | None) -> tuple:
        words = plain_words(text)
        found = automaton.find(words)
        base = [(n, end + 1 - fixed) for n, end, fixed in found if n < len(phrases)]
        starts = [start for _, start in base]
        join = lambda numbers: ",".join(sorted(_versioned({labels[n] for n in numbers})))
        covered = {at for _, end, fixed in found for at in range(end + 1 - fixed, end + 1)}
        return (
            len(words),
            len(base),
            min(starts, default=None),
            max(starts, default=None),
            join(n for n, _ in base),
            join(n for n, _, _ in found),
            len(covered) / max(len(words), 1),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan(t) for t in packed_texts(batch, text_col)]
            new = record_batch(schema, zip(*rows) if rows else [[]] * len(schema))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *new.columns], names=["row", *schema.names])

    types = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return packed.mapInArrow(run, row_and(packed, types))
