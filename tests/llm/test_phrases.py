from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from namesieve.llm import phrases


def brute_force(rows, most, least=10):
    """The best phrases of (text, language) rows by counting everything."""
    counts = defaultdict(Counter)
    for text, language in rows:
        lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts["und" if language is None else language].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for language, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        longest = Counter()
        for phrase, c in f.items():
            if len(phrase) == 3 and c >= least:
                for part in (phrase[:2], phrase[1:]):
                    longest[part] = max(longest[part], c)
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least or len(phrase) == 2 and longest[phrase] and 100 * longest[phrase] >= 50 * a:
                continue
            cuts = [(f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:most], 1):
            result.append((language, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(result)


def corpus(seed, texts):
    """Invented texts of set phrases and single words for the test."""
    draw = random.Random(seed)
    vocabulary = [f"{c}{i}" for c in "abÀé" for i in range(20)]
    sets = [" ".join(draw.choices(vocabulary, k=draw.randint(2, 5))) for _ in range(40)]
    for i in range(texts):
        parts = [draw.choice(sets) if draw.random() < 0.5 else draw.choice(vocabulary) for _ in range(draw.randint(0, 60))]
        yield "".join(p.title() + draw.choice([" ", " ", "  ", "\t", ". ", ",", "\n", " "]) for p in parts), draw.choice(["en", "de", "", None])


@pytest.mark.parametrize("most", [7, 60, 2000])
def test_phrases_match_a_full_count(spark, most):
    rows = [*corpus(most, 1200), (None, "en"), ("", None), ("one two", "rare"), ("same same " * 40_000, "en")]
    rows += [rows[0]] * 30
    docs = spark.createDataFrame([(i, *r, i, "w") for i, r in enumerate(rows)], "doc_id int, text string, lang string, n int, word string")
    found = phrases.collocations(docs, most=most)
    assert found.columns == ["language", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, most)


def test_large_counts_are_exact(spark):
    rows = [(10**12 + 7, 10**13 + 1, 10**12 + 9), (10, 10, 10), (3 * 10**9, 4 * 10**12, 5 * 10**12)]
    found = spark.createDataFrame(rows, "a bigint, l bigint, r bigint").select(phrases.cut_score("a", "l", "r").alias("s"))
    assert sorted(r.s for r in found.collect()) == sorted(10**6 * a * a // (l * r) for a, l, r in rows)


def test_bit_sets_hold_their_members(spark):
    ids = np.random.default_rng(1).integers(-(2**63), 2**63, 1000)
    members = phrases.bit_set(spark.createDataFrame([(int(i),) for i in ids], "id bigint"))
    assert phrases.holds(members, ids.view(np.uint64)).all()
    assert not phrases.holds(members, (ids ^ 2**40 ^ 1).view(np.uint64)).all()


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
