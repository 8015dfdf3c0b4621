from __future__ import annotations

import random

import numpy as np

from farebox.llm.paragraph_dedup import _similar, repeated_passages
from tests.llm.rows import documents, prose


def test_long_passages_are_found_wherever_they_stand(spark):
    passage = prose(77, 55)
    texts = []
    for n in range(12):
        host = prose(n, 90).split()
        texts.append(" ".join([*host[:7 * n], passage, *host[7 * n:]]))
    clean = [prose(100 + n, 150) for n in range(12)]
    rows = repeated_passages(documents(spark, texts + clean + [None, "", "short line", "short line"])).collect()
    assert {r.id for r in rows} == set(range(12))
    assert {r.id for r in rows if r.stays} == {0}
    assert all((row.first_word, row.last_word) == (7 * row.id, 7 * row.id + 54) for row in rows)


def test_every_copy_is_found_whole_where_a_part_stands_elsewhere_too(spark):
    passage = prose(78, 80).split()
    texts = [" ".join([prose(1, 60), *passage[20:70], prose(2, 60)]),
             *(" ".join([prose(n, 40), *passage, prose(10 + n, 40)]) for n in (3, 4, 5))]
    rows = repeated_passages(documents(spark, texts)).collect()
    for number in (2, 3):
        lost = {w for r in rows if r.id == number and not r.stays for w in range(r.first_word, r.last_word + 1)}
        assert lost == set(range(40, 120))


def test_similar_paragraphs_are_found_and_different_ones_left_alone(spark):
    words = prose(5, 120).split()
    near, far = list(words), list(words)
    near[10] = near[60] = "changed"
    for at in range(0, 120, 8):
        far[at] = "changed"
    texts = ["\n".join([prose(1, 30), " ".join(words)]), " ".join(near), " ".join(far)]
    rows = repeated_passages(documents(spark, texts)).collect()
    spans = {(r.id, r.stays): (r.first_word, r.last_word) for r in rows}
    assert spans[0, True] == (30, 149) and spans[1, False] == (0, 119)
    assert all(r.id != 2 for r in rows)


def test_paragraphs_of_short_lines_are_compared(spark):
    def wrapped(words, width):
        return "\n".join(" ".join(words[k:k + width]) for k in range(0, len(words), width))

    texts, size = [], 20
    for n in range(size):
        words = prose(200 + n, 60).split()
        changed = [*words[:30], "changed", *words[31:]]
        texts += [wrapped(words, 13), wrapped(prose(300 + n, 40).split(), 10) + "\n\n" + wrapped(changed, 11)]
    short = prose(6, 15)
    texts += [prose(7, 50) + "\n" + short, short + "\n\n" + prose(8, 50)]
    rows = repeated_passages(documents(spark, texts)).collect()
    assert {(r.id, r.first_word, r.last_word) for r in rows} == {
        *((2 * n, 0, 59) for n in range(size)), *((2 * n + 1, 40, 99) for n in range(size)),
        (2 * size, 50, 64), (2 * size + 1, 0, 14)}


def test_repeats_within_one_document_and_empty_tables(spark):
    passage = prose(3, 60)
    docs = documents(spark, [passage + "\n" + passage, prose(4, 80)])
    assert repeated_passages(docs).count() == 0
    assert repeated_passages(docs.limit(0)).count() == 0


def reachable(links, count):
    """Groups of lines joined by links."""
    group = list(range(count))
    for a, b in links:
        old, new = group[a], group[b]
        group = [new if g == old else g for g in group]
    return {tuple(n for n in range(count) if group[n] == g) for g in set(group)}


def test_similar_lines_are_joined_as_if_all_pairs_were_compared():
    draw, lines = random.Random(5), []
    for n in range(40):
        words = prose(n % 8, 45, 60).split()
        for at in draw.sample(range(45), draw.randrange(5)):
            words[at] = f"x{draw.randrange(9)}"
        lines.append(" ".join(words).encode())
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (line.split() for line in lines)]
    pairs = [(a, b) for a in range(40) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert 8 < len(reachable(pairs, 40)) < 40
    assert reachable(_similar(lines, 0.8), 40) == reachable(pairs, 40)


def test_lines_of_one_template_are_not_all_compared(monkeypatch):
    template, compared = prose(1, 40), []
    monkeypatch.setattr(np, "isin", lambda found, own, isin=np.isin: compared.append(len(found)) or isin(found, own))
    lines = [f"{template} {prose(10 + n, 20)}".encode() for n in range(1000)]
    assert _similar(lines, 0.8) == [] and sum(compared) < 1000 * 60
