"""Probabilistic matching of person records: who most probably is the same person, and whose names are swapped."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namesieve.operators.duplicates import comparable

FIELDS = ("first", "last", "initial", "age")


def _fields(persons: DataFrame) -> DataFrame:
    """Each record's four fields as text, NULL where there is nothing to compare."""
    names = {
        "first": comparable("first_name"),
        "last": comparable("last_name"),
        "initial": F.left(comparable("middle_name"), F.lit(1)),
    }
    fields = [F.nullif(c, F.lit("")).alias(f) for f, c in names.items()]
    return persons.select("record_id", *fields, F.col("age").cast("string").alias("age"))


def _with_weights(records: DataFrame, agree: float) -> DataFrame:
    """Add what agreeing on each field says: log2(agree / share of the records with this value)."""
    for field in FIELDS:
        counts = records.where(F.col(field).isNotNull()).groupBy(field).agg(F.count("*").alias("n"))
        counts = counts.join(F.broadcast(counts.agg(F.sum("n").alias("total"))))  # one row
        weight = F.log2(F.lit(agree) * F.col("total") / F.col("n")).alias(f"{field}_weight")
        records = records.join(counts.select(field, weight), field, "left")
    return records


def probable_person_matches(
    persons: DataFrame, agree: float = 0.9, differ: float = 0.1, least: float = 3.0
) -> DataFrame:
    """Each record's most probable other record of the same person: (record_id, match_id, score).

    The fields are first name, last name, the middle name's first letter and age, names without case, accents,
    white space and punctuation. A pair's score estimates the log odds (base 2) that both are one person: log2(agree / u) for
    each field they share, u being the value's share of all records with the field, log2(differ) for each field
    in which they differ, nothing where one has none, less log2 of the number of records. Listed are
    records with a score of ``least`` or more; ties within 1e-9 go to the smallest id.

    No pairs are built. For every set of fields that could reach ``least``, records are grouped by their values and
    by which fields they lack. All members of such a group have the same score for a record if they differ elsewhere;
    one that agrees elsewhere too is found with more fields. So the two smallest ids of each group suffice.
    """
    records = _with_weights(_fields(persons), agree)
    total = persons.select(F.log2(F.count("*")).alias("prior"))
    records = records.join(F.broadcast(total))
    lacks = F.array_join(F.array(*[F.when(F.col(f).isNull(), "1").otherwise("0") for f in FIELDS]), "")

    def agreement(shared: tuple[str, ...]) -> Column:
        weight = sum((F.col(f"{f}_weight") for f in shared), start=F.lit(0.0)) - F.col("prior")
        values = F.array(*[F.col(f) if f in shared else F.lit(None).cast("string") for f in FIELDS])
        return F.when(weight >= least, F.struct(values.alias("values"), weight.alias("weight")))

    sets = [agreement(s) for k in range(1, len(FIELDS) + 1) for s in combinations(FIELDS, k)]
    keyed = records.select("record_id", lacks.alias("lacks"), F.explode(F.array_compact(F.array(*sets))).alias("set"))
    keyed = keyed.select("record_id", "lacks", "set.*")
    smallest = Window.partitionBy("values", "lacks").orderBy("record_id")
    firsts = keyed.withColumn("nth", F.row_number().over(smallest)).where("nth <= 2")
    firsts = firsts.select("values", F.col("lacks").alias("match_lacks"), F.col("record_id").alias("match_id"))
    differing = [
        F.when(
            F.element_at("values", k).isNull() & (F.substring("lacks", k, 1) == "0") & (F.substring("match_lacks", k, 1) == "0"), 1
        ).otherwise(0)
        for k in range(1, len(FIELDS) + 1)
    ]
    score = F.col("weight") + sum(differing, start=F.lit(0)) * F.log2(F.lit(differ))
    pairs = keyed.join(firsts, "values").where("record_id != match_id").withColumn("score", score).where(F.col("score") >= least)
    best = pairs.groupBy("record_id").agg(F.min(F.struct(-F.round("score", 9), "match_id", "score")).alias("best"))
    return best.select("record_id", "best.match_id", "best.score")


def swapped_name_parts(persons: DataFrame, prior: float = 0.5, least: float = 10.0) -> DataFrame:
    """Records whose first and last name were probably entered in each other's field.

    ``ratio`` says how much better the swapped order fits the other records: with F(x) and L(x) of them having
    x as first and as last name, (F(last) + prior) (L(first) + prior) / ((F(first) + prior) (L(last) + prior)). Records
    with a ratio of ``least`` or more are listed. Names are compared without case, accents, white space and
    punctuation; a record that lacks one name is never listed, but its other name counts.
    """
    names = persons.select("record_id", "first_name", "last_name", comparable("first_name").alias("a"), comparable("last_name").alias("b"))
    sides = names.select(F.explode(F.array(
        F.struct(F.col("a").alias("value"), F.lit(1).alias("first"), F.lit(0).alias("last")),
        F.struct(F.col("b").alias("value"), F.lit(0).alias("first"), F.lit(1).alias("last")),
    )).alias("side")).select("side.*")
    counts = sides.where("value != ''").groupBy("value").agg(F.sum("first").alias("f"), F.sum("last").alias("l"))
    pairs = names.where("a != '' AND b != ''")
    distinct = pairs.select("a", "b").distinct()  # a common name then meets its count once for each partner
    for side in ("a", "b"):
        distinct = distinct.join(counts.select(F.col("value").alias(side), F.col("f").alias(f"f_{side}"), F.col("l").alias(f"l_{side}")), side)
    itself = F.when(F.col("a") == F.col("b"), 1).otherwise(0)
    swapped = (F.col("f_b") - itself + prior) * (F.col("l_a") - itself + prior)
    given = (F.col("f_a") - 1 + prior) * (F.col("l_b") - 1 + prior)
    likely = distinct.withColumn("ratio", swapped / given).where(F.col("ratio") >= least).select("a", "b", "ratio")
    return pairs.join(likely, ["a", "b"]).select("record_id", "first_name", "last_name", "ratio")
