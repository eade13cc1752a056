"""Character classes that the single-name features test for.

The values below define what counts as white space, a script, a symbol, an
accent or a title. They are plain data so that a caller can see, and if needed
change, exactly what each feature means. Every pattern is written for Java
regular expressions (Spark's ``rlike``); the same spelling also works in RE2.
"""

from __future__ import annotations

# ASCII white space stripped from both ends of a name: space, tab, line feed,
# vertical tab, form feed and carriage return. NBSP, U+3000 and other Unicode
# spaces are deliberately not in this list.
TRIM_CHARACTERS = " \t\n\x0b\x0c\r"

# Code point ranges of the three scripts that are flagged, as (first, last).
CJK_UNIFIED_RANGE = (0x4E00, 0x9FFF)
ARABIC_RANGE = (0x0600, 0x06FF)
CYRILLIC_RANGE = (0x0400, 0x04FF)

# The 26 ASCII symbols that mark a name as containing special characters.
# Period, comma, hyphen, apostrophe, backtick and tilde are not among them.
SPECIAL_CHARACTERS = "!\"#$%&()*+/:;<=>?@[\\]^_{|}"

# The 54 precomposed Latin letters that count as accented: 27 upper-case
# letters, then their lower-case forms in the same order.
ACCENTED_LETTERS = (
    "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝŸ"
    "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
)

# Titles a lower-cased name may start with. The period is part of the title.
TITLES = ("mr.", "mrs.", "ms.", "dr.", "prof.", "sr.", "jr.")


def code_point_range_pattern(first: int, last: int) -> str:
    """A regex class matching any code point from ``first`` to ``last``."""
    return f"[\\x{{{first:04X}}}-\\x{{{last:04X}}}]"


def any_of_pattern(characters: str) -> str:
    """A regex class matching any one of ``characters``, each one escaped."""
    return "[" + "".join("\\" + ch for ch in characters) + "]"


CJK_PATTERN = code_point_range_pattern(*CJK_UNIFIED_RANGE)
ARABIC_PATTERN = code_point_range_pattern(*ARABIC_RANGE)
CYRILLIC_PATTERN = code_point_range_pattern(*CYRILLIC_RANGE)
# Unicode decimal digits (general category Nd), not only ASCII 0-9.
DIGIT_PATTERN = r"\p{Nd}"
SPECIAL_PATTERN = any_of_pattern(SPECIAL_CHARACTERS)
ACCENT_PATTERN = f"[{ACCENTED_LETTERS}]"
# One or more ASCII letters or spaces and nothing else. ``\z`` is the true end
# of input; ``$`` would also match before a final U+0085, U+2028 or U+2029.
PURELY_ALPHABETIC_PATTERN = r"\A[A-Za-z ]+\z"
