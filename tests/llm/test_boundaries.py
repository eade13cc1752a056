from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus import documents, prose
from namesieve.llm import boundaries

TOKEN = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)


def example(doc_id, text):
    """The training example of one text, worked out token by token."""
    tokens = TOKEN.findall(text or "")
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text or ""
    first, second = sorted(d % (len(tokens) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:first], tokens[first:second], tokens[second:]))
    if draws[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(
    "members",
    [
        [0],
        range(200_000),
        range(0, 300_000, 7),
        range(0, 300_000, 3),
        [5, 65_535, 65_536, 400_000],
        [*range(70_000), *range(140_000, 210_000, 2)],
        sorted(random.Random(1).sample(range(1 << 18), 100_000)),
    ],
)
def test_members_are_found_by_rank(members):
    members = list(members)
    found = boundaries.BoundarySet(np.array(members))
    ranks = range(len(members)) if len(members) < 10 else [0, len(members) - 1, *random.Random(2).sample(range(len(members)), 2000)]
    assert len(found) == len(members)
    assert [found.select(r) for r in ranks] == [members[r] for r in ranks]
    with pytest.raises(IndexError):
        found.select(len(members))


def test_chunks_take_the_smallest_form():
    kinds = [type(boundaries.BoundarySet(np.arange(0, 1 << 16, step)).chunks[0]) for step in (1, 2, 100)]
    assert kinds == [boundaries.Runs, boundaries.Bitmap, boundaries.Offsets]


def test_examples_match_a_plain_calculation_and_restore_their_text(spark):
    texts = [None, "", "a", "é", "12", "<P> is a marker", "a<M>", "<", "<P", ">S><", "\n\t x\r\n", "Ab1cD 𝒳𝒳 ümlaut–x"]
    texts += ["ab<S" * 3, ">" * 9, "漢字" * 50_000, "x" * 200_000, prose(1, 60_000), *[prose(i, 30) for i in range(300)]]
    found = boundaries.fill_in_middle(documents(spark, texts))
    found = found.withColumn("restored", boundaries.restored("output", "form")).collect()
    assert len(found) == len(texts) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == example(r.row.doc_id, texts[r.row.doc_id])
        assert r.restored == (texts[r.row.doc_id] or "")


def test_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, [prose(3, 50)])
    twice = boundaries.fill_in_middle(docs.union(docs)).select("output").collect()
    assert len(twice) == 2 and twice[0] == twice[1]
    assert boundaries.fill_in_middle(docs.limit(0)).count() == 0
    without_id = docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    assert boundaries.fill_in_middle(without_id).select("n").first().n == len(TOKEN.findall(prose(3, 50)))
