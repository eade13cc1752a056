from __future__ import annotations

from corpus import documents, prose
from namesieve.llm.templates import without_repeated_lines


LETTERS = str.maketrans("0123456789", "abcdefghij")


def cleaned(docs, **options):
    rows = without_repeated_lines(docs, **options).selectExpr("row.doc_id", "text", "n_lines", "n_dropped").collect()
    assert len(rows) == docs.count()
    return {r.doc_id: tuple(r[1:]) for r in rows}


def test_recurring_templates_go_with_their_fields(spark):
    own = [prose(i, 12).translate(LETTERS) for i in range(12)]
    texts = [f"Posted on {i} May by user{i}\n{line}\n\nSee all the posts of our author {'abcdefghijkl'[i]}" for i, line in enumerate(own)]
    texts += [None, "", "\n \n", "again and again\n" * 30, "Posted on 3 May by user7"]
    found = cleaned(documents(spark, texts), documents_at_least=5)
    assert all(found[i] == (f"{line}\n", 4, 2) for i, line in enumerate(own))
    assert [found[i] for i in range(12, 17)] == [
        (None, 0, 0), ("", 1, 0), ("\n \n", 3, 0), (texts[15], 31, 0), ("", 1, 1),
    ]


def test_exact_lines_match_brute_force(spark):
    lines = [prose(i, 3 + i % 9, 50) for i in range(40)]
    texts = ["\n".join(lines[(i * k) % 40] for k in range(1, 6)) for i in range(60)]
    uses = {line: sum(line in t.split("\n") for t in texts) for line in lines}
    found = cleaned(documents(spark, [t.translate(LETTERS) for t in texts]), documents_at_least=8, agreement=1.0)
    for i, text in enumerate(texts):
        assert found[i][0] == "\n".join(x for x in text.split("\n") if uses[x] < 8).translate(LETTERS)


def test_no_rows(spark):
    assert without_repeated_lines(documents(spark, [])).count() == 0
