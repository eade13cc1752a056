"""Column builders for the fifteen features of a single name value.

Each builder returns a native Spark expression, so features run inside
whole-stage code generation and never leave the JVM. Builders taking
``value`` give the same answer for the raw and the trimmed name; those
taking ``trimmed_name`` need the trimmed one. Apart from
:func:`trimmed` and :func:`name_length`, every feature is false or 0 for a
NULL name rather than NULL, so counting and filtering on them needs no NULL
handling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from namesieve.functions import characters as C


def trimmed(name: Column) -> Column:
    """The name without leading or trailing ASCII white space; NULL stays NULL."""
    return F.btrim(name, F.lit(C.TRIM_CHARACTERS))


def is_null(name: Column) -> Column:
    """The raw value is NULL."""
    return name.isNull()


def is_empty(trimmed_name: Column) -> Column:
    """NULL, empty or made only of ASCII white space."""
    return F.coalesce(F.length(trimmed_name) == 0, F.lit(True))


def name_length(trimmed_name: Column) -> Column:
    """Length in Unicode code points; NULL for a NULL name."""
    return F.length(trimmed_name)


def _matches(value: Column, pattern: str) -> Column:
    return F.coalesce(value.rlike(pattern), F.lit(False))


def has_chinese(value: Column) -> Column:
    """Some code point lies in the CJK Unified Ideographs block."""
    return _matches(value, C.CJK_PATTERN)


def has_arabic(value: Column) -> Column:
    """Some code point lies in the Arabic block, digits and punctuation included."""
    return _matches(value, C.ARABIC_PATTERN)


def has_cyrillic(value: Column) -> Column:
    """Some code point lies in the basic Cyrillic block."""
    return _matches(value, C.CYRILLIC_PATTERN)


def has_digits(value: Column) -> Column:
    """Some character is a Unicode decimal digit."""
    return _matches(value, C.DIGIT_PATTERN)


def has_special_chars(value: Column) -> Column:
    """Some character is one of the listed ASCII symbols."""
    return _matches(value, C.SPECIAL_PATTERN)


def has_accents(value: Column) -> Column:
    """Some character is one of the listed precomposed accented letters."""
    return _matches(value, C.ACCENT_PATTERN)


def is_purely_alphabetic(trimmed_name: Column) -> Column:
    """At least one character, and all of them ASCII letters or spaces."""
    return _matches(trimmed_name, C.PURELY_ALPHABETIC_PATTERN)


def occurrences(value: Column, character: str) -> Column:
    """How often ``character`` occurs; 0 for a NULL name."""
    removed = F.replace(value, F.lit(character), F.lit(""))
    return F.coalesce(F.length(value) - F.length(removed), F.lit(0))


def period_count(value: Column) -> Column:
    return occurrences(value, ".")


def hyphen_count(value: Column) -> Column:
    """Count of U+002D only; other dashes do not count."""
    return occurrences(value, "-")


def apostrophe_count(value: Column) -> Column:
    """Count of U+0027 only; the typographic apostrophe does not count."""
    return occurrences(value, "'")


def has_title(trimmed_name: Column, titles: tuple[str, ...] = C.TITLES) -> Column:
    """The lower-cased name starts with one of ``titles``."""
    lowered = F.lower(trimmed_name)
    test = None
    for title in titles:
        clause = F.startswith(lowered, F.lit(title))
        test = clause if test is None else test | clause
    return F.coalesce(test, F.lit(False))


# Output column names of the fifteen features, in the order they are added.
FEATURE_COLUMNS = (
    "name_trimmed",
    "is_null",
    "is_empty",
    "name_length",
    "has_chinese",
    "has_arabic",
    "has_cyrillic",
    "has_digits",
    "has_special_chars",
    "period_count",
    "hyphen_count",
    "apostrophe_count",
    "has_title",
    "has_accents",
    "is_purely_alphabetic",
)


def features_of_trimmed(name: Column, trimmed_name: Column) -> dict[str, Column]:
    """All features but ``name_trimmed``, given the raw and the trimmed name.

    The features are defined on the trimmed name. The character-class flags
    and the three counts are computed from the raw value instead, which
    gives the same answer: the trimmed characters are ASCII white space,
    which belongs to none of those classes and is none of the counted
    characters. Only emptiness, length, the title prefix and the alphabetic
    test depend on trimming. This keeps the trim out of most expressions
    when Spark moves a filter on the score below this projection.
    """
    t = trimmed_name
    return {
        "is_null": is_null(name),
        "is_empty": is_empty(t),
        "name_length": name_length(t),
        "has_chinese": has_chinese(name),
        "has_arabic": has_arabic(name),
        "has_cyrillic": has_cyrillic(name),
        "has_digits": has_digits(name),
        "has_special_chars": has_special_chars(name),
        "period_count": period_count(name),
        "hyphen_count": hyphen_count(name),
        "apostrophe_count": apostrophe_count(name),
        "has_title": has_title(t),
        "has_accents": has_accents(name),
        "is_purely_alphabetic": is_purely_alphabetic(t),
    }
