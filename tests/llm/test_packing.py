from __future__ import annotations

import gc
import os
import weakref
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpus import documents, prose
from namesieve.llm import packing
from namesieve.llm.tokens import TextEncoder, text_encoder

ODD_TEXTS = [
    "", " ", "  ", "a  b", "a \n b", "a\n \nb", "x <|endoftext|> y", "   x", "a\t \tb  ", "don't  we'll ",
    " " * 5000 + "a", "日本 語 ١٢", "a\x1c \x1cb", "a\x85 \x85b", "a \x1cb", "é ́x", "x" * 5000, "tail \n",
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_text_encoder_gives_the_ids_of_the_whole_text(vocabulary):
    encoder, whole = TextEncoder(vocabulary), Tokenizer.from_file(vocabulary)
    for text in [*ODD_TEXTS, *(prose(i, 60) for i in range(20)), *ODD_TEXTS]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, repr(text)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=" \n\tab1.'é ", max_size=30))
def test_text_encoder_on_any_white_space(text):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = _encoder(vocabulary)
    ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
    assert ids == encoder.whole.encode(text, add_special_tokens=False).ids


def _encoder(path, known={}):
    return known.setdefault(path, TextEncoder(path))


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 3), min_size=1, max_size=6))
def test_fullest_combination_matches_brute_force(counts):
    items = [n for n, c in counts.items() for _ in range(c)]
    rest = list(items)
    rest.remove(max(items))
    best = max(
        max(items) + sum(c) for k in range(len(rest) + 1) for c in combinations(rest, k) if max(items) + sum(c) <= 20
    )
    found = packing.fullest_combination(counts, 20)
    assert sum(n * k for n, k in found.items()) == best
    assert all(k <= counts[n] for n, k in found.items())


def test_pieces_and_places_of_odd_documents(spark, vocabulary):
    texts = [None, "", "one", prose(1, 3000), *[prose(2, 30)] * 40, *(prose(i, 5 * i) for i in range(30))]
    pieces = packing.token_pieces(documents(spark, texts), vocabulary, capacity=256).cache()
    placed = packing.pack(pieces, capacity=256).toPandas()
    whole = Tokenizer.from_file(vocabulary)
    for doc_id, rows in placed.sort_values("piece").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(i, "<u4") for i in rows.ids]).tolist()
        assert ids == [*whole.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert (rows.length.iloc[1:] == 256).all() and rows.piece.tolist() == list(range(len(rows)))
        assert rows.start.tolist() == (rows.length.cumsum() - rows.length).tolist()
        assert [zlib.crc32(i) for i in rows.ids] == rows.ids_crc32.tolist()
    for _, rows in placed.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == (rows.length.cumsum() - rows.length).tolist()
        assert rows.length.sum() <= 256
    assert placed.sequence_id.nunique() == -(-placed.length.sum() // 256)
    sequences = packing.training_sequences(packing.pack(pieces, capacity=256)).toPandas()
    assert (sequences.ids.map(len) == 4 * sequences.length).all()
    assert Counter(d for ids in sequences.doc_ids for d in ids) == Counter(placed.doc_id)


def test_repeated_rows_and_no_rows(spark, vocabulary):
    twice = documents(spark, ["same words"]).union(documents(spark, ["same words"]))
    placed = packing.pack(packing.token_pieces(twice, vocabulary)).collect()
    assert sorted(r.offset for r in placed) == [0, placed[0].length]
    assert packing.pack(packing.token_pieces(documents(spark, []), vocabulary)).count() == 0


def test_pieces_are_collected_where_their_sequence_is(spark):
    """Lists that are begun before the shuffle would take more room in it than the pieces."""
    placed = spark.range(9).selectExpr(
        "id % 3 sequence_id", "id offset", "1L length", "id doc_id", "0 piece", "binary('abcd') ids"
    )
    plan = packing.training_sequences(placed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("partial_collect_list") < plan.index("Exchange")


def test_lengths_beyond_the_capacity_are_refused(spark):
    with pytest.raises(ValueError, match="1..10"):
        packing.pack(spark.sql("select 1L doc_id, 0 piece, 11L length"), capacity=10)


def test_an_encoder_is_freed_with_its_task(vocabulary):
    encoder = weakref.ref(text_encoder(vocabulary))
    gc.collect()
    assert encoder() is None
