"""Laws that hold for any table of names, checked on generated tables."""

from __future__ import annotations

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from namesieve.functions.characters import ACCENTED_LETTERS, SPECIAL_CHARACTERS, TITLES
from namesieve.operators import features, lengths, parts, prevalence, scoring
from namesieve.sources.tables import rows

# Characters chosen to hit every feature and its edge cases: ASCII letters and
# white space, symbols, the counted punctuation, listed and unlisted accents,
# the three scripts, digits of several kinds and Unicode spaces.
ALPHABET = (
    "abcXYZ \t\n\x0b\x0c\r.-'`~,"
    + SPECIAL_CHARACTERS
    + "\u00e9\u00ff\u0178\u00f8\u00df\u0142\u0301"
    + "\u738b\u82b3\u0633\u0627\u0420\u044c"
    + "07\u0663\uff13\u00b2\u2163"
    + "\u00a0\u3000\u2028"
)

NAMES = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), max_size=25)
PROFILE = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

WS = " \t\n\x0b\x0c\r"


def expected_features(name):
    """The feature definitions restated in plain Python for one value."""
    if name is None:
        return dict(is_empty=True, name_length=None, has_digits=False, has_special_chars=False,
                    has_accents=False, is_purely_alphabetic=False, has_title=False, period_count=0)
    t = name.strip(WS)
    return dict(
        is_empty=len(t) == 0,
        name_length=len(t),
        has_digits=any(unicodedata.category(c) == "Nd" for c in t),
        has_special_chars=any(c in SPECIAL_CHARACTERS for c in t),
        has_accents=any(c in ACCENTED_LETTERS for c in t),
        is_purely_alphabetic=len(t) > 0 and all(c == " " or ("a" <= c.lower() <= "z" and c.isascii()) for c in t),
        has_title=any(t.lower().startswith(x) for x in TITLES),
        period_count=t.count("."),
    )


def table(spark, names):
    return rows(spark, list(enumerate(names)), "entry_id long, name string")


@PROFILE
@given(names=NAMES)
def test_features_match_their_definitions(spark, names):
    got = {r.entry_id: r.asDict() for r in features.name_features(table(spark, names)).collect()}
    for i, name in enumerate(names):
        for key, value in expected_features(name).items():
            assert got[i][key] == value, (name, key)


@PROFILE
@given(names=NAMES)
def test_counts_obey_their_laws(spark, names):
    df = table(spark, names)
    wide = prevalence.prevalence_counts(df).first()
    assert wide.total_records == len(names)
    assert wide.null_count <= wide.empty_count
    bands = {r.anomaly_category: r["count"] for r in scoring.anomaly_distribution(df).collect()}
    assert sum(bands.values()) == len(names)
    assert sum(r["count"] for r in scoring.score_histogram(df).collect()) == len(names)
    non_empty = len(names) - wide.empty_count
    assert sum(r["count"] for r in lengths.name_length_histogram(df).collect()) == non_empty
    titles = sum(r.rows for r in prevalence.title_prefix_counts(df).collect())
    assert titles == wide.with_titles


@PROFILE
@given(names=NAMES)
def test_results_do_not_depend_on_partitioning(spark, names):
    df = table(spark, names)
    spread = df.repartition(5)
    for op in (prevalence.prevalence_report, prevalence.flag_cooccurrence,
               lambda d: scoring.top_anomalies(d, 7), lambda d: scoring.top_anomalies_per_group(
                   d.withColumn("source_id", d.entry_id % 3), "source_id", 2)):
        assert sorted(map(tuple, op(df).collect())) == sorted(map(tuple, op(spread).collect()))


PARTS = st.lists(st.tuples(*[st.one_of(st.none(), st.text(alphabet="ab .K", max_size=6))] * 3), max_size=20)


@PROFILE
@given(people=PARTS)
def test_middle_patterns_sum_to_records(spark, people):
    df = rows(spark, [(i, 1, f, m, l) for i, (f, m, l) in enumerate(people)],
              "record_id long, source_id int, first_name string, middle_name string, last_name string")
    patterns = {r.pattern: r["count"] for r in parts.middle_name_patterns(df).collect()}
    assert len(patterns) == 3 and sum(patterns.values()) == len(people)
    present = sum(1 for f, _, _ in people if f is not None)
    assert sum(r["count"] for r in parts.first_length_histogram(df).collect()) == present
