"""How reliable each reviewer is, estimated without known truth from names that several people reviewed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namesieve.functions.single import trimmed
from namesieve.operators.entries import distinct_entries

#: Made-up observations that pull rates towards 0.8 and the share of invalid names towards a half.
RIGHT, SEEN = 4.0, 5.0


def shared_verdicts(reviews: DataFrame, entries: DataFrame) -> DataFrame:
    """Names that at least two people reviewed, by their verdicts: (reviewers, invalid, valid, items).

    The three arrays hold each reviewer's place in code point order and their invalid and valid verdicts on the name;
    ``items`` names have just these verdicts. Names are trimmed, and NULL is a name of its own.
    """
    places = _places(reviews)
    names = distinct_entries(entries.select("entry_id", trimmed(F.col("name")).alias("item")))
    votes = reviews.join(names, "entry_id").join(places, "reviewer").groupBy("item", "place")
    votes = votes.agg(F.count_if("is_invalid").alias("invalid"), F.count_if(~F.col("is_invalid")).alias("valid"))
    items = votes.groupBy("item").agg(F.sort_array(F.collect_list(F.struct("place", "invalid", "valid"))).alias("votes"))
    same = items.where(F.size("votes") > 1).groupBy("votes").agg(F.count("*").alias("items"))
    return same.select(F.col("votes.place").alias("reviewers"), "votes.invalid", "votes.valid", "items")


def _places(reviews: DataFrame) -> DataFrame:
    """Each reviewer with a number from 0 in code point order. There are as many rows as people."""
    people = reviews.select("reviewer").distinct().groupBy().agg(F.sort_array(F.collect_list("reviewer")).alias("all"))
    return people.select(F.posexplode("all").alias("place", "reviewer"))


def _sums(verdicts: DataFrame, before: np.ndarray | None, now: np.ndarray | None, people: int) -> tuple[np.ndarray, float]:
    """One pass over the items: what the next estimate needs of them, and how far any item's probability moved.

    An estimate is a row (prior, items) and a row (hit rate, pass rate) per reviewer. The sums have the same
    shape: (summed p, items), then per reviewer summed p over invalid and over all verdicts, and 1 - p over valid and all.
    """

    def probability(estimate: np.ndarray | None, row, who, invalid, valid, items) -> np.ndarray:
        if estimate is None:
            totals = np.bincount(row, invalid + valid, items)
            return np.bincount(row, invalid, items) / totals
        prior, (hit, passed) = estimate[0, 0], estimate[1:].T
        odds = np.log(prior / (1 - prior)) + np.bincount(
            row, invalid * np.log(hit / (1 - passed))[who] + valid * np.log((1 - hit) / passed)[who], items
        )
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, moved = np.zeros((people + 1, 4)), 0.0
        for batch in batches:
            who, invalid, valid = (batch[c].flatten().to_numpy() for c in ("reviewers", "invalid", "valid"))
            row = np.repeat(np.arange(batch.num_rows), batch["reviewers"].value_lengths().to_numpy())
            p = probability(now, row, who, invalid, valid, batch.num_rows)
            if now is not None:
                moved = max(moved, np.abs(p - probability(before, row, who, invalid, valid, batch.num_rows)).max())
            items = batch["items"].to_numpy()
            sums[0, :2] += (p * items).sum(), items.sum()
            for column, weight in enumerate((p[row] * invalid, p[row] * (invalid + valid), (1 - p[row]) * valid, (1 - p[row]) * (invalid + valid))):
                sums[1:, column] += np.bincount(who, weight * items[row], people)
        columns = [pa.array(np.arange(people + 1)), *(pa.array(c) for c in sums.T.copy()), pa.array(np.full(people + 1, moved))]
        yield pa.RecordBatch.from_arrays(columns, ["place", "a", "b", "c", "d", "moved"])

    found = verdicts.mapInArrow(add_up, "place bigint, a double, b double, c double, d double, moved double")
    found = found.groupBy("place").agg(*[F.sum(c).alias(c) for c in "abcd"], F.max("moved").alias("moved")).toPandas()
    sums = np.zeros((people + 1, 4))
    sums[found["place"]] = found[list("abcd")]
    return sums, float(found["moved"].max()) if len(found) else 0.0


def fitted_rates(verdicts: DataFrame, people: int, tolerance: float = 1e-10, most: int = 10_000) -> np.ndarray:
    """A row for each reviewer: reviews that count, hit rate and pass rate.

    Expectation maximisation from each name's share of invalid verdicts until no name's probability moves by
    more than ``tolerance``. Only one row per reviewer comes back from each pass. Raises RuntimeError if ``most`` passes don't suffice.
    """
    before = now = None
    sums, _ = _sums(verdicts, None, None, people)
    for _ in range(most):
        before, now = now, np.empty((people + 1, 2))
        now[0] = (sums[0, 0] + 1) / (sums[0, 1] + 2), sums[0, 1]
        now[1:, 0] = (sums[1:, 0] + RIGHT) / (sums[1:, 1] + SEEN)
        now[1:, 1] = (sums[1:, 2] + RIGHT) / (sums[1:, 3] + SEEN)
        sums, moved = _sums(verdicts, before, now, people)
        if moved <= tolerance:
            return np.column_stack([np.rint(sums[1:, 1] + sums[1:, 3]), now[1:]])
    raise RuntimeError(f"no estimate within {tolerance} after {most} passes")


def reviewer_rates(reviews: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Every reviewer with the reviews that count, and how often they recognise invalid and valid names.

    ``verdicts`` is the stored result of :func:`shared_verdicts`. Reviewers of no shared name have 0 reviews and rates of 0.8.
    """
    places = _places(reviews)
    people = places.count()
    rates = fitted_rates(verdicts, people)
    rows = [(k, int(n), float(hit), float(passed)) for k, (n, hit, passed) in enumerate(rates)]
    found = reviews.sparkSession.createDataFrame(rows, "place int, reviews bigint, hit_rate double, pass_rate double")
    return places.join(found, "place").select("reviewer", "reviews", "hit_rate", "pass_rate")
