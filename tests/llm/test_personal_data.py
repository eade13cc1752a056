from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from corpus import documents
from namesieve.llm import personal_data as P

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    """The patterns as they are written, tried at every place."""
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if right[kind]:
                found.append((m.start(), order, (kind, *m.span())))
    return [span for *_, span in sorted(found)]


@settings(max_examples=1500, deadline=None)
@given(st.text("aZ@.-_+ 0125()", max_size=40))
def test_patterns_match_plain_expressions(text):
    assert [tuple(s) for s in P.pattern_spans(text)] == plain_spans(text)


def test_patterns_on_written_cases():
    # Made-up contact details and card numbers for the test.
    text = "a@b.c@d.e x_y%z@mail-7.example.com 1.2.3.4.5 300.1.1.1 007.0.0.1 x 4111 1111-1111 1111 +1 (017) 555-7713 é+49 30 12345678"
    assert [tuple(s) for s in P.pattern_spans(text)] == plain_spans(text)
    assert {s.kind for s in P.pattern_spans(text)} == set(PLAIN)


def test_long_words_take_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "1." * 100_000, "+1" * 100_000, "@a" * 100_000, "+" + "1 " * 100_000):
        P.pattern_spans(text)


def test_random_field_on_lines_it_has_not_seen():
    # Made-up lines for the test, written as the labelled table is.
    held_out = """
the new token = "[secret:5e0c2f8a1b7d4936c0fa8e52d1b79f3064ce7a18]" of it
api_key: [secret:9fK2xLq7TzB4mWv8Rc3J]
then [account:6011838291047735] and so on
she paid with [account:3719420583316649] there
please call [contact:(555) 014-9920] now
tel. [contact:0151 5550178] in the evening
under the Apache License, Version 2.0.
in 1987 they had 14 houses
on 2019-11-02 at 09:30 it rained
it cost 49.99 in 2011
"""
    field = P.RandomField().fit(*P.labelled_chains())
    chains, labels = P.labelled_chains(held_out)
    found = field.decode(chains)
    right = [x == y for got, want in zip(found, labels) for x, y in zip(got, want)]
    assert sum(right) >= 0.9 * len(right)


def test_viterbi_finds_the_best_of_all_paths():
    from itertools import product

    field = P.RandomField(steps=20).fit(*P.labelled_chains())
    (chain,) = P.digit_chains("10 4929817365501283 0171 5550192")
    scores = [sum(field.weights[field.names[n]] for n in f if n in field.names) for f in chain.features]
    total = lambda path: sum(s[p] for s, p in zip(scores, path)) + sum(field.moves[a, b] for a, b in zip(path, path[1:]))
    best = max(product(range(4), repeat=len(scores)), key=total)
    short = next(P.digit_chains("in 1998"))
    assert field.decode([short, chain])[1] == [field.labels[p] for p in best]


def test_spans_of_a_table(spark):
    # Made-up secrets and numbers for the test.
    texts = [None, "", "no numbers", 'é token = "77ab10c9e5d2438f6b0a1c9e8d7f6543210fedcb"### +1 (017) 555-7713, x@y.example', "card 4111111111111111"]
    rows = documents(spark, texts).withColumn("spans", P.personal_data("text"))
    found = rows.select("doc_id", P.listed("spans").alias("s"), P.redacted("text", "spans").alias("r")).collect()
    assert {r.doc_id: r.s for r in found} == {
        0: "", 1: "", 2: "", 3: "secret:11:51,phone:56:73,email:75:86", 4: "card:5:21",
    }
    assert {r.doc_id: r.r for r in found}[3] == 'é token = "[secret]"### [phone], [email]'
    assert rows.limit(0).count() == 0
