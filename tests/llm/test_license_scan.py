from __future__ import annotations

import random
import re

from farebox.llm.license_scan import MIN_COVERED, NoticeAutomaton, scan_licenses, words_of
from farebox.llm.license_texts import NOTICES, PHRASES
from tests.llm.rows import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return sorted((k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split())


def test_phrases_are_found_wherever_their_words_stand():
    automaton, draw = NoticeAutomaton(NOTICES, PHRASES), random.Random(3)
    pieces = ["the", "MIT", "License", "apache", "license,", "General", "public", "licensed", "GNU", "x", "ü", "license. version 2"]
    for _ in range(300):
        text = " ".join(draw.choices(pieces, k=draw.randrange(40)))
        found = automaton.scan(words_of(text))
        assert sorted((m.first, m.label) for m in found if m.phrase) == places(text)


def test_notices_are_found_with_gaps_and_changes():
    automaton = NoticeAutomaton(NOTICES, PHRASES)
    label, notice = NOTICES[0]
    words = words_of(notice)
    changed = b" ".join([*words[:30], b"acme", b"corp", *words[30:60], b"changed", *words[61:]]).decode()

    def best(text):
        return max((m.covered for m in automaton.scan(words_of(text)) if m.label == label and not m.phrase), default=0)

    assert best(f"intro words {notice} outro") == 1 and best(changed) >= MIN_COVERED
    assert best(b" ".join(words[: len(words) // 3]).decode()) < MIN_COVERED


def test_each_notice_gets_its_own_label_only():
    automaton = NoticeAutomaton(NOTICES, PHRASES)

    def labels(text):
        return {m.label for m in automaton.scan(words_of(text)) if not m.phrase and m.covered >= MIN_COVERED}

    for label, notice in NOTICES:
        assert labels(f"intro words {notice} outro") == {label}, notice
    work = "This work is licensed under a Creative Commons {} License."
    for terms, label in {"Attribution 4.0 International": "cc-by", "Attribution-ShareAlike 4.0 International": "cc-by-sa",
                         "Attribution-NonCommercial 4.0 International": "cc-by-nc",
                         "Attribution-NonCommercial-NoDerivs 3.0 Unported": "cc-by-nc-nd"}.items():
        assert labels(work.format(terms)) == {label}
    assert labels("Licensed under CC BY-NC 4.0.") == {"cc-by-nc"}
    assert labels("Released under the MIT License. Its data is available under the Mozilla Public License.") == {"mit", "mpl"}
    assert labels("The parcel was sent under the terms of the contract.") == set()


def test_rows(spark):
    docs = documents(spark, [None, "", "MIT License", "MIT License", "plain words " * 20_000])
    rows = {r.id: r for r in scan_licenses(docs, NOTICES, PHRASES).collect()}
    assert [rows[n].n_words for n in range(5)] == [0, 0, 2, 2, 40_000]
    assert rows[3].matches[0].label == "mit" and not rows[0].matches and not rows[4].matches
    assert scan_licenses(docs.limit(0), NOTICES, PHRASES).count() == 0
