"""Single-name features, scores and reports on small tables built here."""

from __future__ import annotations

import pytest

from namesieve.functions.scoring import DEFAULT_RULES, ScoreRules
from namesieve.operators import examples, features, lengths, prevalence, scoring
from namesieve.sources.tables import rows

# Names made up for the test, one for each rule, with length, score and band.
SAMPLE = [
    ("Ingrid Solheim", 14, 0, "NORMAL"),
    ("D'Amico", 7, 0, "NORMAL"),
    ("Zoë Brontë", 10, 0, "NORMAL"),
    ("Jean-Luc", 8, 0, "NORMAL"),
    ("Prof. Hale", 10, 0, "NORMAL"),
    ("王芳芳", 3, 3, "LOW"),
    ("Иван Петров", 11, 3, "LOW"),
    ("ليلى", 4, 3, "LOW"),
    ("Route66", 7, 2, "LOW"),
    ("A..B. Cole", 10, 2, "LOW"),
    ("Q", 1, 3, "LOW"),
    ("x" * 51, 51, 2, "LOW"),
    ("eve@home.example", 16, 4, "MEDIUM"),
    ("\t \n", 0, 13, "HIGH"),
    ("", 0, 13, "HIGH"),
    (None, None, 10, "HIGH"),
]


@pytest.fixture(scope="module")
def sample(spark):
    return rows(spark, [(i, n) for i, (n, *_rest) in enumerate(SAMPLE)], "entry_id long, name string")


def one_name(spark, name):
    return rows(spark, [(1, name)], "entry_id long, name string")


def features_of(spark, name):
    return features.name_features(one_name(spark, name)).first().asDict()


def test_sample_lengths_scores_and_bands(sample):
    got = {r.entry_id: r for r in scoring.scored_features(sample).collect()}
    for i, (name, length, score, band) in enumerate(SAMPLE):
        row = got[i]
        assert row.name_length == length, name
        assert row.anomaly_score == score, name
        assert row.anomaly_category == band, name


def test_sample_prevalence(sample):
    wide = prevalence.prevalence_counts(sample).first().asDict()
    assert wide["total_records"] == 16
    assert (wide["null_count"], wide["empty_count"]) == (1, 3)
    assert (wide["chinese_count"], wide["arabic_count"], wide["cyrillic_count"]) == (1, 1, 1)
    assert (wide["with_periods"], wide["with_hyphens"], wide["with_apostrophes"], wide["with_titles"]) == (3, 1, 1, 1)
    assert (wide["with_digits"], wide["with_special"], wide["with_accents"], wide["purely_alpha"]) == (1, 1, 1, 3)


def test_sample_reports(sample):
    stats = lengths.name_length_stats(sample).first()
    assert (stats.min_length, stats.max_length) == (1, 51)
    assert stats.avg_length == pytest.approx(152 / 13)
    short = sorted(r.name for r in lengths.short_names(sample).collect())
    assert short == ["Q"]
    assert lengths.long_names(sample).count() == 1
    dist = [(r.anomaly_category, r["count"]) for r in scoring.anomaly_distribution(sample).collect()]
    assert dist == [("HIGH", 3), ("LOW", 7), ("MEDIUM", 1), ("NORMAL", 5)]
    top = [r.anomaly_score for r in scoring.top_anomalies(sample, k=10).orderBy("rank").collect()]
    assert top == [13, 13, 10, 4, 3, 3, 3, 3, 2, 2]


def test_has_accents_is_false_for_null(spark):
    f = features_of(spark, None)
    assert f["has_accents"] is False
    assert f["name_trimmed"] is None and f["name_length"] is None
    assert f["is_null"] and f["is_empty"]


@pytest.mark.parametrize("raw", ["\u00a0", "\u3000"])
def test_unicode_spaces_are_not_trimmed(spark, raw):
    row = scoring.scored_features(one_name(spark, raw)).first()
    assert row.name_trimmed == raw
    assert not row.is_empty
    assert row.name_length == 1
    assert row.anomaly_score == 3


def test_trailing_line_separator_is_not_alphabetic(spark):
    assert features_of(spark, "ab\u2028")["is_purely_alphabetic"] is False
    assert features_of(spark, "ab cd")["is_purely_alphabetic"] is True


@pytest.mark.parametrize("raw,expected", [("x٣", True), ("x３", True), ("x²", False), ("xⅣ", False)])
def test_unicode_decimal_digits(spark, raw, expected):
    assert features_of(spark, raw)["has_digits"] is expected


def test_code_points_and_blocks(spark):
    f = features_of(spark, "\U00020000")
    assert f["name_length"] == 1 and f["has_chinese"] is False
    combining = features_of(spark, "e\u0301")
    assert combining["name_length"] == 2 and combining["has_accents"] is False
    emoji = features_of(spark, "\U0001F600")
    assert emoji["name_length"] == 1


def test_only_ascii_apostrophes_and_hyphens_count(spark):
    f = features_of(spark, "O\u2019Neil\u2013Smith")
    assert f["apostrophe_count"] == 0 and f["hyphen_count"] == 0
    g = features_of(spark, "O'Ne'il-Sm-it-h")
    assert g["apostrophe_count"] == 2 and g["hyphen_count"] == 3


@pytest.mark.parametrize(
    "raw,expected",
    [("MR.X", True), ("Mr X", False), ("Mſ. X", False), ("dr.", True), ("Smith Jr.", False), ("  Prof. X", True)],
)
def test_titles(spark, raw, expected):
    assert features_of(spark, raw)["has_title"] is expected


@pytest.mark.parametrize("raw,expected", [("a,b", False), ("a~b", False), ("a\\b", True), ("@", True), ("a`b", False)])
def test_special_characters(spark, raw, expected):
    assert features_of(spark, raw)["has_special_chars"] is expected


def test_single_symbol_scores_seven(spark):
    row = scoring.scored_features(one_name(spark, "@")).first()
    assert row.anomaly_score == 7 and row.anomaly_category == "HIGH"


def test_unlisted_accents(spark):
    for raw in ("ø", "ß", "æ", "ł", "š"):
        assert features_of(spark, raw)["has_accents"] is False, raw
    for raw in ("Ÿ", "ÿ", "À", "ý"):
        assert features_of(spark, raw)["has_accents"] is True, raw


def test_custom_rules_with_defaults_equal_default_scores(sample):
    custom = ScoreRules(**{f: getattr(DEFAULT_RULES, f) for f in DEFAULT_RULES.__dataclass_fields__})
    a = sorted(map(tuple, scoring.anomaly_scores(sample).collect()))
    b = sorted(map(tuple, scoring.custom_weight_scores(sample, custom).collect()))
    assert a == b


def test_custom_rules_change_weights_and_bands(spark):
    rules = ScoreRules(missing=5, special=6, short_limit=3, high_from=8, medium_from=5, low_from=2)
    got = {r.name: r for r in scoring.custom_weight_scores(
        rows(spark, [(1, "@"), (2, ""), (3, "ab")], "entry_id long, name string"), rules).collect()}
    assert got["@"].anomaly_score == 6 + 3
    assert got["@"].anomaly_category == "HIGH"
    assert got[""].anomaly_score == 5 + 3 and got[""].anomaly_category == "HIGH"
    assert got["ab"].anomaly_score == 3 and got["ab"].anomaly_category == "LOW"


def test_empty_table(spark):
    empty = rows(spark, [], "entry_id long, name string")
    report = prevalence.prevalence_report(empty).collect()
    assert len(report) == 13
    assert all(r["count"] == 0 and r.total_records == 0 and r.pct is None for r in report)
    assert scoring.anomaly_distribution(empty).count() == 0
    assert lengths.name_length_histogram(empty).count() == 0
    stats = lengths.name_length_stats(empty).first()
    assert stats.min_length is None and stats.avg_length is None
    assert [r["count"] for r in scoring.score_histogram(empty).collect()] == [0] * 14
    assert prevalence.title_prefix_counts(empty).count() == 7


def test_top_anomalies_order_and_copies(spark):
    df = rows(spark, [(3, "b@"), (1, "b@"), (2, "a@"), (4, None), (5, "ok name")], "entry_id long, name string")
    got = sorted((r["rank"], r.entry_id) for r in scoring.top_anomalies(df, k=10).collect())
    assert got == [(1, 4), (2, 2), (3, 1), (4, 3)]


def test_flag_examples_rank_per_flag(spark):
    names = [(i, f"n{i:02d}.x") for i in range(12)] + [(100, "王芳"), (101, "a-b")]
    got = examples.flag_examples(rows(spark, names, "entry_id long, name string")).collect()
    periods = sorted((r["rank"], r.entry_id, r.count_value) for r in got if r.flag == "periods")
    assert periods == [(1, 0, 1), (2, 1, 1), (3, 2, 1), (4, 3, 1), (5, 4, 1)]
    assert {r.flag for r in got} == {"periods", "digits", "chinese", "hyphens"}
    assert [r.count_value for r in got if r.flag == "chinese"] == [None]


def test_cooccurrence_matches_brute_force(sample):
    got = {(r.flag_a, r.flag_b): r.rows for r in prevalence.flag_cooccurrence(sample).collect()}
    assert len(got) == 78
    feats = [r.asDict() for r in features.name_features(sample).collect()]
    flags = {
        "is_null": lambda f: f["is_null"],
        "is_empty": lambda f: f["is_empty"],
        "has_periods": lambda f: f["period_count"] > 0,
        "has_hyphens": lambda f: f["hyphen_count"] > 0,
        "has_apostrophes": lambda f: f["apostrophe_count"] > 0,
        "has_accents": lambda f: f["has_accents"],
        "has_title": lambda f: f["has_title"],
    }
    for a, fa in flags.items():
        for b, fb in flags.items():
            if (a, b) in got:
                assert got[(a, b)] == sum(1 for f in feats if fa(f) and fb(f)), (a, b)


def test_title_prefix_counts_sum_to_titles(spark):
    df = rows(spark, [(1, "MRS. a"), (2, "mr.b"), (3, "Dr x"), (4, "jr."), (5, None)], "entry_id long, name string")
    got = {r.title: r.rows for r in prevalence.title_prefix_counts(df).collect()}
    assert got == {"mr.": 1, "mrs.": 1, "ms.": 0, "dr.": 0, "prof.": 0, "sr.": 0, "jr.": 1}
    assert sum(got.values()) == prevalence.punctuation_prevalence(df).first().with_titles


def test_whitespace_padding(spark):
    df = rows(spark, [(1, "  ab\t"), (2, "ab"), (3, "\u00a0ab"), (4, " \u00a0ab"), (5, "   "), (6, "\tab \r")],
              "entry_id long, name string")
    got = {r.entry_id: (r.lead, r.trail) for r in lengths.whitespace_padded_names(df).collect()}
    assert got == {1: (2, 1), 4: (1, 0), 6: (1, 2)}


def test_histogram_includes_empty_lengths(spark):
    df = rows(spark, [(1, "a"), (2, "abcd"), (3, "abcd"), (4, ""), (5, None)], "entry_id long, name string")
    got = [(r.length, r["count"]) for r in lengths.name_length_histogram(df).collect()]
    assert got == [(1, 1), (2, 0), (3, 0), (4, 2)]
