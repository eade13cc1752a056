"""Names that look Latin but hide letters of other scripts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.single import trimmed
from namesieve.operators.entries import DISTINCT_SCORED_ENTRIES_SQL, distinct_entries

#: Cyrillic and Greek letters and the Latin ones they look like.
LOOKALIKES = dict(zip("АВЕКМНОРСТУХаеорсухіјѕ", "ABEKMHOPCTYXaeopcyxijs")) | dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEZHIKMNOPTYXo"))

_LETTERS = r"\p{L}\p{M}"


def lookalike_names(entries: DataFrame, lookalikes: Mapping[str, str] = LOOKALIKES) -> DataFrame:
    """Entries with a disguised word, their plain Latin spelling, and how many entries already have it.

    A word (letters and combining marks) is disguised if it has Latin letters and others, and all the others are
    among ``lookalikes``. Only letters of such words are replaced in ``latin_name``; ``plain_entries`` counts
    the entries of any source whose trimmed name equals it. Words wholly in another script are left alone. Only the spellings found,
    not all names, are counted.
    """
    foreign, latin = "".join(lookalikes), "".join(lookalikes.values())
    rows = distinct_entries(entries.select("entry_id", "name")).withColumn("name_trimmed", trimmed(F.col("name")))
    word = F.col("name_trimmed").rlike(f"[{foreign}]")  # most names have none and aren't taken apart

    def plain(part):
        disguised = part.rlike(r"\p{IsLatin}") & part.rlike(f"[{foreign}]") & part.rlike(rf"^[\p{{IsLatin}}\p{{M}}{foreign}]+$")
        return F.when(disguised, F.translate(part, foreign, latin)).otherwise(part)

    parts = F.regexp_extract_all("name_trimmed", F.lit(f"[{_LETTERS}]+|[^{_LETTERS}]+"), F.lit(0))
    found = rows.where(word).withColumn("latin_name", F.array_join(F.transform(parts, plain), ""))
    found = found.where("latin_name != name_trimmed").select("entry_id", "name", "latin_name")
    wanted = found.select("latin_name").distinct()
    counts = rows.join(wanted, rows["name_trimmed"] == wanted["latin_name"]).groupBy("latin_name")
    counts = counts.agg(F.count("*").alias("plain_entries"))
    return found.join(counts, "latin_name", "left").select(
        "entry_id", "name", "latin_name", F.coalesce("plain_entries", F.lit(0)).alias("plain_entries")
    )


_FOREIGN, _LATIN = "".join(LOOKALIKES), "".join(LOOKALIKES.values())
LOOKALIKE_NAMES_SQL = f"""
WITH e AS (SELECT entry_id, name, name_trimmed FROM ({DISTINCT_SCORED_ENTRIES_SQL})),
f AS (SELECT *, array_to_string(list_transform(regexp_extract_all(name_trimmed, '[{_LETTERS}]+|[^{_LETTERS}]+'), lambda part:
    CASE WHEN regexp_matches(part, '\\p{{Latin}}') AND regexp_full_match(part, '[\\p{{Latin}}\\p{{M}}{_FOREIGN}]+')
    THEN translate(part, '{_FOREIGN}', '{_LATIN}') ELSE part END), '') AS latin_name FROM e)
SELECT entry_id, name, latin_name, (SELECT count(*) FROM e WHERE e.name_trimmed = f.latin_name) AS plain_entries
FROM f WHERE latin_name <> name_trimmed"""
