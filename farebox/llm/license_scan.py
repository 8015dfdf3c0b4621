"""Find licence notices in whole texts.

All notices and phrases are held in one suffix automaton over words.  A text is
streamed through it once, which gives at every word the longest run of words
ending there that stands somewhere in the notices.  Runs of the same notice that
follow each other in its order are chained, over small gaps, into spans; a
notice counts as found where a span covers most of its words, among them those
that tell it from other licences.  Of found notices that overlap in a text only the
one with the most words stays.  Phrases count wherever their words stand in a row.

Words are runs of letters and digits; case matters only beyond A to Z.

Defined results: a text without words (null or empty) has no matches and score
0; repeated rows are scanned each.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import bounded_batches
from farebox.llm.license_texts import DISTINGUISHING
from farebox.session import ship_package

MIN_RUN = 3  # words; shorter runs do not join a span
MAX_GAP = 12  # words of the text that may stand between two runs of a span
MIN_COVERED = 0.8  # share of a notice's words

# Blank out ASCII other than letters and digits, and lower-case A to Z.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8").translate(_WORD_BYTES).split()


class Match(NamedTuple):
    label: str
    phrase: bool
    first: int  # words from 0, both ends included
    last: int
    covered: float


class NoticeAutomaton:
    """Suffix automaton of several word sequences."""

    def __init__(self, notices: Iterable[tuple[str, str]], phrases: dict[str, str]):
        self.notices = [(label, words_of(text)) for label, text in notices]
        distinguishing = set(words_of(" ".join(DISTINGUISHING)))
        self.required = [distinguishing.intersection(words) for _, words in self.notices]
        self.go: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        # Where the runs of a state end: (notice, position of the last word).
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, (_, words) in enumerate(self.notices):
            self._add(words, number)
        for phrase in phrases:
            self._add(words_of(phrase), None)
        order = sorted(range(1, len(self.go)), key=self.longest.__getitem__, reverse=True)
        for state in order:
            self.ends[self.link[state]] += self.ends[state]
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.go]
        for phrase, label in phrases.items():
            state = 0
            for word in words_of(phrase):
                state = self.go[state][word]
            self.phrases[state].append((len(words_of(phrase)), label))
        for state in reversed(order):
            self.phrases[state] = self.phrases[state] + self.phrases[self.link[state]]

    def _state(self, longest: int, go: dict[bytes, int], link: int) -> int:
        self.go.append(go)
        self.longest.append(longest)
        self.link.append(link)
        self.ends.append([])
        return len(self.go) - 1

    def _split(self, parent: int, word: bytes) -> int:
        """The state of the parent's longest run and ``word``, apart from longer ones."""
        child = self.go[parent][word]
        if self.longest[child] == self.longest[parent] + 1:
            return child
        clone = self._state(self.longest[parent] + 1, dict(self.go[child]), self.link[child])
        self.link[child] = clone
        while parent >= 0 and self.go[parent].get(word) == child:
            self.go[parent][word] = clone
            parent = self.link[parent]
        return clone

    def _add(self, words: list[bytes], notice: int | None) -> None:
        last = 0
        for position, word in enumerate(words):
            if word in self.go[last]:
                last = self._split(last, word)
            else:
                new, parent = self._state(self.longest[last] + 1, {}, 0), last
                while parent >= 0 and word not in self.go[parent]:
                    self.go[parent][word] = new
                    parent = self.link[parent]
                if parent >= 0:
                    self.link[new] = self._split(parent, word)
                last = new
            if notice is not None:
                self.ends[last].append((notice, position))

    def scan(self, words: list[bytes]) -> list[Match]:
        """All phrases, and all spans that cover part of a notice."""
        go, link, longest, phrases = self.go, self.link, self.longest, self.phrases
        found: list[Match] = []
        runs: list[tuple[int, int, int]] = []  # last word, length, state
        state = length = 0
        for at, word in enumerate(words):
            after = go[state].get(word)
            if after is None:
                if not state:
                    continue
                if length >= MIN_RUN:
                    runs.append((at - 1, length, state))
                while state and word not in go[state]:
                    state = link[state]
                length = longest[state]
                after = go[state].get(word)
                if after is None:
                    continue
            state = after
            length += 1
            if phrases[state]:
                found += (Match(label, True, at - size + 1, at, 1.0)
                          for size, label in phrases[state] if size <= length)
        if length >= MIN_RUN:
            runs.append((len(words) - 1, length, state))
        return found + self._best(self._spans(runs), words)

    def _best(self, spans: list[tuple[int, Match]], words: list[bytes]) -> list[Match]:
        """Drop spans that lack a required word, and found notices that overlap a better one."""
        spans = [(notice, m) for notice, m in spans if self.required[notice].issubset(words[m.first:m.last + 1])]
        partial = [m for _, m in spans if m.covered < MIN_COVERED]
        found = [(m.covered * len(self.notices[notice][1]), m.covered, m) for notice, m in spans if m.covered >= MIN_COVERED]
        taken: list[Match] = []  # in order, without overlaps
        for *_, match in sorted(found, reverse=True):
            at = bisect_left(taken, match.first, key=lambda m: m.last)
            if at == len(taken) or taken[at].first > match.last:
                taken.insert(at, match)
        return partial + taken

    def _spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[int, Match]]:
        done: list[tuple[int, Match]] = []
        open_spans: dict[int, list[list[int]]] = {}  # notice: [first, last, place in it, covered]
        for last, length, state in runs:
            first = last - length + 1
            for notice, place in self.ends[state]:
                spans = open_spans.setdefault(notice, [])
                near = [s for s in spans if first - s[1] <= MAX_GAP + 1]
                done += (self._match(notice, s) for s in spans if first - s[1] > MAX_GAP + 1)
                fitting = [s for s in near if s[1] < last and s[2] < place]
                if fitting:
                    best = max(fitting, key=lambda s: s[3])
                    best[3] += min(length, last - best[1], place - best[2])
                    best[1], best[2] = last, place
                else:
                    near.append([first, last, place, length])
                open_spans[notice] = near
        done += (self._match(notice, s) for notice, spans in open_spans.items() for s in spans)
        return done

    def _match(self, notice: int, span: list[int]) -> tuple[int, Match]:
        label, words = self.notices[notice]
        return notice, Match(label, False, span[0], span[1], min(1.0, span[3] / len(words)))


MATCHES = "array<struct<label: string, phrase: boolean, first: bigint, last: bigint, covered: double>>"


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]], phrases: dict[str, str],
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words`` and ``matches`` of every row.

    Matches with ``phrase`` set are places of a phrase; the others are spans
    with the share of the notice that they cover, which may be small: compare
    ``covered`` with ``MIN_COVERED``.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("id", F.lit(0).cast("long").alias("n_words"),
                         F.array().cast(MATCHES).alias("matches")).schema
    kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first", pa.int64()),
                               ("last", pa.int64()), ("covered", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = NoticeAutomaton(notices, phrases)
        for batch in batches:
            for part in bounded_batches(batch, 1):
                counts, matches = [], []
                for text in part.column(1).to_pylist():
                    words = words_of(text)
                    counts.append(len(words))
                    matches.append([m._asdict() for m in automaton.scan(words)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(matches, kind)],
                    names=["id", "n_words", "matches"])

    return rows.mapInArrow(scan, schema)
