from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from corpus import documents, prose
from namesieve.llm import exact_copies
from namesieve.llm.exact_copies import RadixTrie


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text("ab", max_size=6).map(str.encode), st.integers(-5, 5)), max_size=30))
def test_trie_keeps_the_smallest_owner_of_every_string(rows):
    trie, want = RadixTrie(), {}
    for text, owner in rows:
        trie.insert(text, owner)
        least, members = want.get(text, (owner, 0))
        want[text] = (min(least, owner), members + 1)
    assert {text: (owner, members) for text, owner, members in trie.terminals()} == want


def owners(texts):
    plain = [re.sub(r"[ \t-\r]+", " ", t or "") for t in texts]
    return {
        i: (plain.index(t), plain.count(t), hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(plain)
    }


def test_owners_match_brute_force(spark):
    texts = [None, "", " ", "a b", "a\n\tb", "a b ", " a b", "a b", "A b", prose(1, 20_000), prose(1, 20_000) + "x"]
    texts += ["hot copy"] * 200 + [prose(i % 7, 30) for i in range(30)]
    found = exact_copies.with_owner(documents(spark, texts)).select("row.doc_id", "keep_id", "group_size", "text_sha256")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == owners(texts)


def test_full_tries_are_handed_on_without_changing_the_result(spark):
    texts = [prose(i % 50, 40) for i in range(300)]
    found = exact_copies.text_owners(documents(spark, texts), memory=1000).collect()
    assert sorted((r.owner, r.members) for r in found) == [(i, 6) for i in range(50)]


def test_documents_that_stay_keep_their_columns(spark):
    docs = documents(spark, ["x y", "x  y", None, "", "z"])
    kept = exact_copies.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]
    assert exact_copies.without_copies(docs.limit(0)).count() == 0
