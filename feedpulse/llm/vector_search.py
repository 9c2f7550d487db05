"""Nearest neighbours by inner product, through learned binary codes.

A sample of the vectors trains rotations after which the signs of the coordinates keep
neighbours close in bits. Every vector's code is cut into bytes, each byte position an index of
its own: if two codes differ in at most ``radius`` bits, then some byte differs in no more than
its share of them, so looking up the near values of each byte finds every code within the
radius. Those are then ranked by their exact inner products.

Queries meet the indexed vectors block by block, and each block returns its own best, so no task
holds more than one block of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import fresh_shared_path

BITS = 256
#: Vectors from which rotations and radius are learned, at most.
SAMPLE_ROWS = 10_000
#: Share of the sample's true neighbours that the radius must reach.
REACH = 0.97
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 2_048
SEED = 11

_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class BinaryCodes:
    """Rotations and radius learned from a sample of vectors."""

    def __init__(self, sample: np.ndarray, longest: float, k: int, bits: int = BITS, reach: float = REACH, seed: int = SEED):
        self.longest = longest
        points, rng = self._on_sphere(sample), np.random.default_rng(seed)
        width = points.shape[1]
        rotations = []
        for _ in range(-(-bits // width)):
            turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
            for _ in range(10):  # turn the axes towards the nearest corners, again and again
                left, _, right = np.linalg.svd(np.where(points @ turn >= 0, 1.0, -1.0).T @ points, full_matrices=False)
                turn = (left @ right).T
            rotations.append(turn)
        self.rotation = np.hstack(rotations)[:, :bits]
        some = rng.choice(len(sample), min(200, len(sample)), replace=False)
        scores = sample[some] @ sample.T
        scores[np.arange(len(some)), some] = -np.inf
        nearest = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
        codes, asked = self.encode(sample), self.encode(sample[some], query=True)
        apart = np.bitwise_count(codes[nearest] ^ asked[:, None]).sum(axis=2)
        self.radius = int(np.quantile(apart, reach)) if apart.size else bits

    def _on_sphere(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """One more coordinate lifts vectors to equal length, so that the smallest angle to a query is the largest inner product."""
        lift = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0.0, self.longest**2 - (vectors**2).sum(axis=1)))
        return np.column_stack([vectors, lift])

    def encode(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        return np.packbits(self._on_sphere(vectors, query) @ self.rotation >= 0, axis=1)

    def within(self, asked: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Which codes lie within the radius of each asked one, found through the byte indexes."""
        places = codes.shape[1]
        share, more = divmod(self.radius + 1, places)  # bytes may differ in share - 1 bits, the first ones in one more
        found = np.zeros((len(asked), len(codes)), bool)
        for place in range(places):
            near = _APART[asked[:, place]] < share + (place < more)
            found |= near[:, codes[:, place]]
        query, row = np.nonzero(found)
        apart = np.bitwise_count(asked.view(np.uint64)[query] ^ codes.view(np.uint64)[row]).sum(axis=1)
        found[query, row] = apart <= self.radius
        return found


def _usable(vector: Column) -> Column:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, seed: int = SEED) -> DataFrame:
    """The ``k`` nearest rows of each row for which ``is_query`` holds, its own id left out.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, the inner product in double precision; ties go to the smaller ``vec_id``.
    Vectors that are null or zero, hold a null or a value that isn't finite, or have another
    length than most, take no part. Where fewer than ``k`` codes of a block lie within the
    radius, the whole block is ranked, so no query returns less than there is.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    path = fresh_shared_path(spark, "vectors")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    result = "query_id long, rank int, vec_id long, score double"
    width = rows.agg(F.mode(F.size("vector"))).first()[0]
    if width is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == width)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    n, asking, longest = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(norm)).first()
    sample = rows.select("vector").sample(min(1.0, SAMPLE_ROWS / n), seed=seed).limit(SAMPLE_ROWS).toPandas()
    if len(sample) < 2:
        sample = rows.select("vector").limit(SAMPLE_ROWS).toPandas()
    codes = spark.sparkContext.broadcast(BinaryCodes(np.stack(sample["vector"]), longest, k, seed=seed))

    def encode(batches):
        for batch in batches:
            batch["code"] = [c.tobytes() for c in codes.value.encode(np.stack(batch["vector"]))] if len(batch) else []
            yield batch

    indexed = rows.drop("asks").mapInPandas(encode, "vec_id long, vector array<double>, code binary")
    row_blocks, query_blocks = -(-n // BLOCK_ROWS), max(1, -(-asking // BLOCK_QUERIES))
    number = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    indexed = indexed.withColumn("row_block", number(row_blocks)).withColumn("query_block", every(query_blocks))
    queries = rows.where("asks").select("vec_id", "vector", number(query_blocks).alias("query_block"), every(row_blocks).alias("row_block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            held = held.sort_values("vec_id")
            ids, points = held["vec_id"].to_numpy(), np.stack(held["vector"])
            held_codes = np.frombuffer(b"".join(held["code"]), np.uint8).reshape(len(held), -1)
            asked_ids, asked_points = asked["vec_id"].to_numpy(), np.stack(asked["vector"])
            asked_codes = codes.value.encode(asked_points, query=True)
            for at in range(0, len(asked), 128):
                found = codes.value.within(asked_codes[at : at + 128], held_codes)
                for query, point, mine in zip(asked_ids[at : at + 128], asked_points[at : at + 128], found):
                    mine &= ids != query
                    near = np.flatnonzero(mine if mine.sum() >= k else ids != query)
                    scores = np.einsum("ij,j->i", points[near], point)
                    best = np.argsort(-scores, kind="stable")[:k]
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["row_block", "query_block"]
    best = queries.groupBy(keys).cogroup(indexed.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
