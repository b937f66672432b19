"""Nearest neighbours through several shifted Hilbert curves.

Vectors close in space are mostly close along a space-filling curve, but any
one curve tears some neighbours apart.  Each curve here runs through another
random projection, shifted at random.  Vectors are sorted along every curve
and cut into blocks of equal length; a query is compared with its own block and
those beside it on every curve, and the best of all curves are ranked by their
true distance.

How far the search must look depends on the vectors and grows with the table.
So some queries are first compared with the whole table, and the distance of
their true neighbours along the curves decides how many curves and blocks all
queries use.  Where such windows would hold more rows than the table, every
query is compared with every vector instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logloom.operators.ranking import positions_within_groups
from logloom.session import materialize

CURVES = 16
BLOCK = 2_048  # shortest block
BLOCK_NUMBERS = 1 << 22  # most vector components in a block, unless the shortest has more
SIDE_BLOCKS = 4  # blocks on each side of a query's own, where the block length is free
ALL_BLOCKS = 64  # blocks at least when every vector is compared
TRIED_QUERIES = 200  # queries that the windows are fitted to
WANTED_RECALL = 0.95  # among those, so that others stay above 0.9
SCALE_SAMPLE = 5_000  # vectors that the extent of the projections is read from
DIMENSIONS, BITS = 8, 7


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of points with integer coordinates
    below ``2 ** bits`` (points x dimensions)."""
    x = np.ascontiguousarray(cells.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):  # undo the turns of each level, coarse to fine
        side, low = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            upper = (x[axis] & side) != 0
            swapped = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swapped)
            x[axis] ^= swapped
    x = np.bitwise_xor.accumulate(x, axis=0)  # Gray code across the axes
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level & 1)
    return key


def _matrix(column: pa.Array, kind=np.float64) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(kind).reshape(len(column), -1)


def _curve_keys(sample: np.ndarray, curves: int, seed: int):
    """A function that gives the positions of vectors along each curve."""
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    used = min(DIMENSIONS, width)
    ways = []
    for _ in range(curves):
        axes = np.linalg.qr(rng.normal(size=(width, used)))[0]
        seen = sample @ axes
        low, extent = seen.min(0), np.maximum(np.ptp(seen, 0), 1e-12)
        ways.append((axes, low - rng.random(used) * extent, 2 * extent))
    top = (1 << BITS) - 1

    def keys(vectors: np.ndarray, first: int = curves) -> list[np.ndarray]:
        return [hilbert_keys(np.clip((vectors @ axes - low) / extent * top, 0, top), BITS) for axes, low, extent in ways[:first]]
    return keys


def _keyed_rows(keys, curves: int):
    def run(batches):
        for batch in batches:
            for curve, key in enumerate(keys(_matrix(batch.column("vector")), curves)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), curve, np.int32)), pa.array(key), *batch.columns],
                    names=["curve", "key", *batch.schema.names])
    return run


def _nearest(ids: np.ndarray, points: np.ndarray, asked: np.ndarray, k: int):
    """For each asked vector the places of its ``k`` nearest points, nearest
    first and ties by smaller id, and their distances."""
    k = min(k, len(points))
    if not k:
        return
    middle = points.mean(0)
    near_points, norms = points - middle, ((points - middle) ** 2).sum(1)
    fold = max(1, len(points) // (8 * k))
    whole = len(points) // fold * fold
    for begin in range(0, len(asked), step := max(1, (1 << 22) // len(points))):
        some = asked[begin:begin + step] - middle
        rough = norms - 2 * (some @ near_points.T)  # squared distance, less what is the same for all points
        # The k-th smallest of minima of groups of points is no less than the k-th smallest of all.
        limit = np.partition(rough[:, :whole].reshape(len(some), fold, -1).min(1), k - 1, axis=1)[:, k - 1]
        limit += 8 * points.shape[1] * np.finfo(float).eps * (norms.max() + (some ** 2).sum(1))
        for vector, row, most in zip(asked[begin:begin + step], rough, limit):
            near = np.flatnonzero(~(row > most))
            distance = np.sqrt(((points[near] - vector) ** 2).sum(1))
            best = np.lexsort((ids[near], distance))[:k]
            yield near[best], distance[best]


def _nearest_in_block(k: int):
    def run(block: pa.Table) -> pa.Table:
        asks = block.column("is_query").to_numpy()
        ids, vectors = block.column("vec_id").to_numpy(), _matrix(block.column("vector"))
        held = ids[~asks]
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query, (near, distance) in zip(ids[asks], _nearest(held, vectors[~asks], vectors[asks], k)):
            out.append((np.full(len(near), query), held[near], distance))
        query_id, vec_id, score = (np.concatenate(x) for x in zip(*out))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
    return run


def _nearest_of_tried(tried: np.ndarray, k: int):
    """The nearest vectors of each tried query among the rows of a batch."""
    def run(batches):
        for batch in batches:
            ids, points = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
            found = list(_nearest(ids, points, tried, k))
            if found:
                places = np.concatenate([near for near, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.arange(len(found)), [len(near) for near, _ in found])), pa.array(ids[places]),
                     pa.array(np.concatenate([distance for _, distance in found])), batch.column("vector").take(pa.array(places))],
                    names=["query", "vec_id", "score", "vector"])
    return run


def _rows_up_to(keys, wanted: list[np.ndarray]):
    """How many rows lie before each wanted key of each curve, and how many up to it."""
    def run(batches):
        before, up_to = np.zeros((2, len(wanted), len(wanted[0])), np.int64)
        for batch in batches:
            for curve, key in enumerate(keys(_matrix(batch.column("vector")))):
                key.sort()
                before[curve] += np.searchsorted(key, wanted[curve], side="left")
                up_to[curve] += np.searchsorted(key, wanted[curve], side="right")
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(before.size)), pa.array(before.ravel()), pa.array(up_to.ravel())],
                                         names=["place", "before", "up_to"])
    return run


def _fit_windows(points: DataFrame, keys, curves: int, block: int, k: int) -> tuple[int, int, int]:
    """The number of curves, the block length and the number of blocks on each
    side with which the queries find ``WANTED_RECALL`` of their neighbours at
    the least number of comparisons."""
    tried = points.where("is_query").orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIED_QUERIES).select("vec_id", "vector").toArrow()
    own_ids, own = tried.column("vec_id").to_numpy(), _matrix(tried.column("vector"))
    nearest = Window.partitionBy("query").orderBy("score", "vec_id")
    true = (points.select("vec_id", "vector")
            .mapInArrow(_nearest_of_tried(own, k + 1), "query bigint, vec_id bigint, score double, vector array<double>")
            .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k + 1).toArrow())
    query = true.column("query").to_numpy()
    others = np.flatnonzero(true.column("vec_id").to_numpy() != own_ids[query])
    total = points.count()
    longest = max(block, BLOCK_NUMBERS // own.shape[1])
    everything = min(longest, -(-total // ALL_BLOCKS))
    best, least = (1, everything, -(-total // everything)), total
    if not len(others):
        return best

    wanted = keys(np.concatenate([own, _matrix(true.column("vector"))[others]]))
    counts = (points.select("vector").mapInArrow(_rows_up_to(keys, wanted), "place bigint, before bigint, up_to bigint")
              .groupBy("place").agg(F.sum("before").alias("before"), F.sum("up_to").alias("up_to")).orderBy("place").toArrow())
    before, up_to = (counts.column(c).to_numpy().reshape(curves, -1) for c in ("before", "up_to"))
    a, b = query[others], np.arange(len(own), len(own) + len(others))
    apart = np.maximum(up_to[:, a], up_to[:, b]) - np.minimum(before[:, a], before[:, b])
    for used in range(1, curves + 1):
        reach = int(np.quantile(apart[:used].min(0), WANTED_RECALL, method="higher"))
        length = min(longest, max(block, -(-reach // SIDE_BLOCKS)))
        beside = -(-reach // length)
        if used * (2 * beside + 1) * length < least:
            best, least = (used, length, beside), used * (2 * beside + 1) * length
    return best


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
                    curves: int = CURVES, block: int = BLOCK, seed: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of each row that satisfies ``queries``, a
    condition on ``vec_id``, by Euclidean distance.

    Every row is indexed.  Returns (query_id, rank, vec_id, score), nearest
    first and ties by smaller vec_id, with fewer than ``k`` rows for a query
    only if there are fewer vectors.  The search is approximate: it looks as far
    along up to ``curves`` curves, in blocks of at least ``block`` vectors, as
    finds nine of ten true neighbours or more.  Vectors without structure need
    comparisons with most of the table.

    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do those of another length than most and rows without an id.  A
    repeated id counts once, with one of its vectors.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    valid = (vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
             .where("vec_id IS NOT NULL AND exists(vector, x -> x != 0) "
                    "AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"))
    usual = valid.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    nothing = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if usual is None:
        return nothing
    valid = materialize(valid.where(F.size("vector") == usual["n"]).groupBy("vec_id").agg(F.min("vector").alias("vector")),
                        "vectors")

    # Of equal vectors only the k + 1 with the smallest ids can be among the k nearest of any query,
    # and the first of them is searched for on behalf of all.
    of_equal = Window.partitionBy("vector").orderBy("vec_id")
    asked = valid.where(queries)
    points = materialize(
        valid.withColumn("copies", F.row_number().over(of_equal)).where(F.col("copies") <= k + 1)
        .join(asked.select("vector").distinct().withColumn("asked", F.lit(True)), "vector", "left")
        .select("vec_id", (F.col("asked").isNotNull() & (F.col("copies") == 1)).alias("is_query"), "vector"), "distinct_vectors")
    if points.where("is_query").isEmpty():
        return nothing
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SCALE_SAMPLE).select("vector").toArrow()
    keys = _curve_keys(_matrix(sample.column("vector")), curves, seed)
    used, length, beside = _fit_windows(points, keys, curves, block, k)

    rows = points.mapInArrow(_keyed_rows(keys, used), "curve int, key bigint, vec_id bigint, is_query boolean, vector array<double>")
    placed = (positions_within_groups(rows, ["curve"], [F.col("key"), F.col("vec_id")])
              .select("curve", F.floor((F.col("pos") - 1) / length).alias("block"), "vec_id", "is_query", "vector"))
    last = (points.count() - 1) // length
    around = F.sequence(F.greatest(F.col("block") - beside, F.lit(0)), F.least(F.col("block") + beside, F.lit(last)))
    asking = placed.where("is_query").withColumn("block", F.explode(around))
    found = (placed.withColumn("is_query", F.lit(False)).unionByName(asking)
             .groupBy("curve", "block").applyInArrow(_nearest_in_block(k + 1), "query_id bigint, vec_id bigint, score double"))
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    near = (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k + 1)
            .groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near")))
    of_vector = materialize(near.join(points.select(F.col("vec_id").alias("query_id"), "vector"), "query_id").select("vector", "near"),
                            "nearest_of_vectors")
    return (asked.withColumnRenamed("vec_id", "query_id").join(of_vector, "vector")
            .select("query_id", F.posexplode(F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"))
