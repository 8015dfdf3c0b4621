from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from farebox.llm.fill_in_middle import rearrange, restore
from tests.llm.rows import documents, prose

TEXTS = [None, "", "x", "a <M> b", "<P", "S>", "$1 \\2", "né 🙂 é\r\n\0", "🙂" * 2500, prose(1, 300), "a\n" * 100_000,
         *(prose(n, 20) for n in range(60))]


def expected(number, text):
    """Form, parts and output, cut by list slices."""
    digest = hashlib.sha256(f"1:{number}".encode()).hexdigest()
    first, second, plain, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or "<M>" in text or plain % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_parts_equal_slices_and_every_text_comes_back(spark):
    docs = documents(spark, TEXTS)
    rows = rearrange(docs.union(docs.limit(9))).withColumn("back", restore(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(TEXTS) + 9
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = TEXTS[row.id] or ""
        assert (row.form, row.prefix_units, row.middle_units, row.output) == expected(row.id, text)
        assert (row.n_units, row.back) == (len(text), text)


def test_words_as_units_are_never_cut(spark):
    rows = rearrange(documents(spark, TEXTS[9:]), unit=r"\S+\s*").filter("form = 'psm'").collect()
    assert rows
    for row in rows:
        prefix = row.output.split("<S>")[0].removeprefix("<P>")
        assert len(prefix.split()) == row.prefix_units and (not prefix or prefix[-1].isspace() or not row.middle_units)


def test_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["one two three"] * 3)
    nameless = rearrange(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert nameless.select("output").distinct().count() == 1
    assert rearrange(docs.limit(0)).count() == 0
