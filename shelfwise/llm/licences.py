"""Finds licence notices and licence texts in documents."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.licence_texts import LICENCE_TEMPLATES

FOUND = "doc_id long, licence string, dice double, start long, length long"
_WORD = re.compile(r"[^\W_]+")
_LINE = re.compile(r"[^\n]+")
#: White space of an empty line, which ends a paragraph.
_GAP = re.compile(r"\n\s*\n")


def _plain(text: str) -> str:
    return text.lower().replace("licence", "license")


def bigrams(text: str) -> set[tuple[str, str]]:
    """Pairs of neighbouring words, without case and punctuation."""
    words = _WORD.findall(_plain(text))
    return set(zip(words, words[1:]))


class Templates:
    """Licence templates by size, so that a text meets only those it can match."""

    def __init__(self, templates: list[tuple[str, str]], least: float) -> None:
        self.least = least
        self.sets = [(name, bigrams(text)) for name, text in templates]
        self.by_size: dict[int, list] = {}

    def _candidates(self, size: int) -> list:
        """Dice can't reach the threshold if one set is too much larger than the other."""
        if size not in self.by_size:
            self.by_size[size] = [(name, pairs) for name, pairs in self.sets
                                  if 2 * min(size, len(pairs)) >= self.least * (size + len(pairs)) > 0]
        return self.by_size[size]

    def best(self, pairs: set) -> tuple[float, str] | None:
        """The closest template at or above the threshold; ties go to the name that sorts first."""
        scores = [(-2 * len(pairs & own) / (len(pairs) + len(own)), name)
                  for name, own in self._candidates(len(pairs))]
        score, name = min(scores, default=(0.0, ""))
        return (-score, name) if scores and -score >= self.least else None

    def within(self, pairs: set) -> list[tuple[str, set]]:
        """Templates that some part of a text with these bigrams can match: enough of theirs are among them."""
        return [(name, own) for name, own in self.sets
                if own and 2 * (shared := len(pairs & own)) / (shared + len(own)) >= self.least]

    def windows(self, text: str, candidates: list[tuple[str, set]]) -> Iterator[tuple[float, int, int, str]]:
        """Dice, start, end and name of every run of words that matches a candidate, across lines and paragraphs.

        A run begins and ends with bigrams of the template, since others only
        lower its Dice coefficient, and its first bigram does not come again
        in it, since the run without that one has the same bigrams.
        """
        words = [(match.start(), match.end(), _plain(match.group())) for match in _WORD.finditer(text)]
        pairs = [(a[2], b[2]) for a, b in zip(words, words[1:])]
        for name, own in candidates:
            for first in (i for i, pair in enumerate(pairs) if pair in own):
                seen, shared = set(), 0
                for last in range(first, len(pairs)):
                    pair = pairs[last]
                    if pair in seen:
                        if pair == pairs[first]:
                            break
                        continue
                    seen.add(pair)
                    if 2 * len(own) / (len(seen) + len(own)) < self.least:
                        break
                    if pair in own:
                        shared += 1
                        dice = 2 * shared / (len(seen) + len(own))
                        if dice >= self.least:
                            yield dice, words[first][0], words[last + 1][1], name


def passages(text: str) -> set[tuple[int, int]]:
    """Where a licence may stand alone: every line, every paragraph, and the whole text."""
    gaps = [match.span() for match in _GAP.finditer(text)]
    starts, ends = [0, *(end for _, end in gaps)], [*(start for start, _ in gaps), len(text)]
    return {(0, len(text)), *zip(starts, ends), *(match.span() for match in _LINE.finditer(text))}


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """Passages whose word bigrams match a licence template with a Dice coefficient of at least `least`.

    Needs the columns doc_id and text; others are ignored. Lines, paragraphs,
    whole texts and all runs of words are compared, so a licence is also found
    within a longer line or spread over several paragraphs; of passages that
    overlap only the best match is reported, the longer one if they tie. Null,
    empty and one-word texts match nothing. Repeated rows are reported as often
    as they occur. An empty table gives an empty result.

    Returns doc_id, licence (SPDX identifier), dice, start and length (in
    characters) for each passage found.
    """
    templates = LICENCE_TEMPLATES if templates is None else templates

    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        known = Templates(templates, least)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                candidates = known.within(bigrams(text))
                if not candidates:
                    continue
                found = {(-dice, start - end, start, name)
                         for dice, start, end, name in known.windows(text, candidates)}
                for start, end in passages(text):
                    if match := known.best(bigrams(text[start:end])):
                        found.add((-match[0], start - end, start, match[1]))
                taken: list[tuple[int, int]] = []  # in the order of the text
                for dice, length, start, name in sorted(found):
                    at, end = bisect(taken, (start, len(text))), start - length
                    if (at == 0 or taken[at - 1][1] <= start) and (at == len(taken) or taken[at][0] >= end):
                        taken.insert(at, (start, end))
                        rows.append((doc_id, name, -dice, start, -length))
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["doc_id", "licence", "dice", "start", "length"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, FOUND)
