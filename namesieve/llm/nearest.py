"""Exact top-k search by inner product with a pivot table.

Every vector knows its distances to a few pivots. By the triangle inequality,
the largest difference between two vectors' distances to a pivot bounds their
own distance from below, and so their inner product from above. Candidates are
scored in the order of that bound until no bound reaches the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namesieve.llm.shared import stored

BLOCK = "query boolean, size int, ids binary, vectors binary, distances binary, floors binary"


def scaled_vectors(vectors: pa.Array, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """floor(scale * x) of all usable vectors: per length, their positions and a matrix of whole numbers.

    A vector that is NULL or holds a NULL, infinite or undefined component is not usable.
    """
    lengths = np.array([-1 if n is None else n for n in pa.compute.list_value_length(vectors).to_pylist()], np.int64)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(np.maximum(lengths, 0)) - np.maximum(lengths, 0)
    for length in np.unique(lengths[lengths >= 0]):
        at = np.flatnonzero(lengths == length)
        matrix = values[starts[at][:, None] + np.arange(length)]
        usable = np.isfinite(matrix).all(axis=1)
        yield at[usable], np.floor(scale * matrix[usable])


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors[:, None, :] - pivots[None]) ** 2).sum(axis=2))


def _products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Whole-number inner products; sums that floating point can't hold exactly are taken as 64-bit integers."""
    if vectors.size and np.abs(query).max() * np.abs(vectors).max() * len(query) >= 2**53:
        return vectors.astype(np.int64) @ query.astype(np.int64)
    return (vectors @ query).astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_block(queries: tuple, candidates: tuple, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k best candidates of a block for each query; those under the query's floor may be missing.

    Both blocks are (ids, vectors, pivot distances), queries with a floor each:
    a score that k others are known to reach.
    """
    ids, vectors, distances, floors = queries
    other_ids, others, other_distances = candidates
    squares = (others**2).sum(axis=1)
    for own_id, query, own, floor in zip(ids, vectors, distances, floors):
        apart = np.abs(other_distances - own).max(axis=1, initial=0)
        bound = ((query**2).sum() + squares - apart**2) / 2
        bound += 1 + 1e-9 * np.abs(bound)  # more than rounding can take away
        order = np.flatnonzero((bound >= floor) & (other_ids != own_id))
        order = order[np.argsort(-bound[order])]
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, step = 0, 64
        while at < len(order) and (len(scores) < k or bound[order[at]] >= scores[-1]):
            some = order[at : at + step]
            best, scores = _best(np.append(best, other_ids[some]), np.append(scores, _products(query, others[some])), k)
            at, step = at + step, 2 * step
        yield own_id, best, scores


def nearest(
    vectors: DataFrame,
    queries: str,
    k: int = 5,
    scale: float = 256,
    pivots: int = 32,
    id_column: str = "vec_id",
    vector: str = "embedding",
    block: int = 2048,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: (query_id, rank, vec_id, score).

    ``queries`` is a condition on the id that chooses the queries among the rows; a query is not its own
    neighbour. Components count as floor(``scale`` * x). Vectors are compared with
    those of their own length; ties go to the smaller id. Unusable vectors
    (see ``scaled_vectors``) and queries without any neighbour give no rows.

    Vectors are packed into blocks of ``block`` rows, and every query block meets every block once. The
    pivots are ``pivots`` rows in the order of a hash of their ids; they also give each query its first floor.
    """
    source = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector).alias("vector"))
    source = source.withColumn("query", F.expr(queries.replace(id_column, "id")))
    chosen = source.where("vector is not null").orderBy(F.xxhash64("id"), "id").limit(pivots).select("id", "vector")
    table = chosen.toArrow().combine_chunks()
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    if table.num_rows:
        for at, matrix in scaled_vectors(table["vector"].combine_chunks(), scale):
            known[matrix.shape[1]] = (table["id"].to_numpy()[at], matrix)

    def floor_of(own_id: int, query: np.ndarray, ids: np.ndarray, matrix: np.ndarray) -> float:
        scores = np.sort(_products(query, matrix[ids != own_id]))
        return float(scores[-k]) if len(scores) >= k else -np.inf

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, block):
                part, rows = whole.slice(start, block), []
                ids, asks = part["id"].to_numpy(), np.array(part["query"].to_pylist(), bool)
                for at, matrix in scaled_vectors(part["vector"], scale):
                    size = matrix.shape[1]
                    pivot_ids, pivot_rows = known.get(size, (np.zeros(0, np.int64), np.zeros((0, size))))
                    distances = _distances(matrix, pivot_rows)
                    for is_query, own in ((False, np.ones(len(at), bool)), (True, asks[at])):
                        if own.any():
                            floors = [floor_of(i, v, pivot_ids, pivot_rows) for i, v in zip(ids[at][own], matrix[own]) if is_query]
                            arrays = (ids[at][own], matrix[own], distances[own], np.array(floors, float))
                            rows.append((is_query, size, *(a.tobytes() for a in arrays)))
                if rows:
                    types = (pa.bool_(), pa.int32(), *[pa.binary()] * 4)
                    names = ["query", "size", "ids", "vectors", "distances", "floors"]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch[name][row] for name in batch.schema.names}
                size = one["size"].as_py()
                if size != one["c_size"].as_py():
                    continue
                read = lambda name, kind=np.float64: np.frombuffer(one[name].as_buffer(), kind)
                blocks = []
                for side in ("", "c_"):
                    ids = read(f"{side}ids", np.int64)
                    blocks.append((ids, read(f"{side}vectors").reshape(len(ids), size), read(f"{side}distances").reshape(len(ids), -1)))
                found = [(q, i, s) for q, ids, scores in search_block((*blocks[0], read("floors")), blocks[1], k) for i, s in zip(ids, scores)]
                columns = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    blocks = stored(source.mapInArrow(pack, BLOCK), "vector-blocks")
    candidates = blocks.where("not query").drop("query", "floors")
    candidates = candidates.select(*[F.col(c).alias(f"c_{c}") for c in candidates.columns])
    pairs = blocks.where("query").drop("query").crossJoin(candidates)
    found = pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
