from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from farebox.llm.simhash_dedup import (
    candidate_keys, codeword_index, drop_near_duplicates, fingerprint, linked_fingerprints, near_duplicates,
)
from tests.llm.rows import documents, prose


def test_fingerprint_follows_the_majority_of_shingle_hashes():
    text = "One two\tTHREE  four\nfive six one two three"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text, 3) == want
    assert fingerprint("One  two", 3) == xxh64_intdigest(b"one two", 42)
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_every_word_is_within_three_bits_of_its_codeword():
    codewords = np.unique(codeword_index(np.arange(1 << 23)), return_counts=True)
    assert len(codewords[0]) == 4096 and set(codewords[1]) == {2048}


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**64 - 1), st.lists(st.integers(0, 63), min_size=0, max_size=3))
def test_values_within_three_bits_share_a_key(value, bits):
    other = value
    for bit in bits:
        other ^= 1 << bit
    keys, rows = candidate_keys(np.array([value, other], np.uint64))
    assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_links_join_the_same_groups_as_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.integers(1 << 63, size=40, dtype=np.uint64)
    values = np.unique(np.concatenate([centres, *(c ^ (np.uint64(1) << draw.integers(64, size=12, dtype=np.uint64)) for c in centres)]))
    rows = linked_fingerprints(spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")).collect()
    assert len(rows) < len(values) * 20

    def groups(links):
        root = {int(v): int(v) for v in values}

        def top(v):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in links:
            root[top(a)] = top(b)
        found = {}
        for v in root:
            found.setdefault(top(v), set()).add(v)
        return sorted(map(sorted, found.values()))

    pairs = [(int(a), int(b)) for a in values for b in values if bin(int(a ^ b)).count("1") <= 3]
    assert groups((r.a % 2**64, r.b % 2**64) for r in rows) == groups(pairs)


def test_one_document_of_each_group_stays(spark):
    long = prose(1, 2000)
    docs = documents(spark, [long, long + " end", None, "", prose(2, 300), long])
    rows = {r.id: r.component_id for r in near_duplicates(docs).collect()}
    assert rows == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 0}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]
    assert near_duplicates(docs.limit(0)).count() == 0
