"""Mixing sources to target weights, in output shards that each hold a fair draw of all sources.

Documents are hashed into blocks of their source. Each source's target is met by whole passes
over its blocks and a last, partial pass in random order. A block that does not fit as a whole is
cut between documents, and what is still open then goes on to the blocks after it. How many blocks of each source a shard gets is drawn by a splitting tree: the drawn
blocks are dealt to two halves of the shards by a multivariate hypergeometric draw, each half
is split again, and so on. Every shard then takes the next blocks of each source's random order
and shuffles its own rows. All draws are functions of the seed, so reruns agree.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.quality import WORD
from feedpulse.session import fresh_shared_path, materialize

#: Weights of the sources in code-point order (null last), repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the input.
SHARE = 1.5
#: No source gives more than this many times its size.
MOST_PASSES = 2
BLOCK_WORDS = 1 << 18
SEED = 20240601

_ADDED = ["size", "source_size", "target", "shards"]


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add each source's ``target`` to one row a source (``source``, ``source_size``).

    Targets are in proportion to the weights, but stop at ``MOST_PASSES`` times the source's
    size; what that cuts off goes to the others by weight. With sources in order of size per
    weight, those that stop come first, and one level per weight serves all the others.
    """
    every = Window.partitionBy(F.lit(0))  # one row a source
    place = F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    rows = sizes.select("*", weight.alias("_weight"), (F.col("source_size") * float(MOST_PASSES)).alias("_most"))
    by_level = every.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    total = F.sum("source_size").over(every) * SHARE
    before = F.coalesce(F.sum("_most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    stops = F.col("_most") * weights_left <= (total - before) * F.col("_weight")
    rows = rows.select("*", total.alias("_total"), stops.alias("_stops"))
    rest = F.col("_total") - F.sum(F.when(F.col("_stops"), F.col("_most")).otherwise(0.0)).over(every)
    level = F.try_divide(rest, F.sum(F.when(F.col("_stops"), 0.0).otherwise(F.col("_weight"))).over(every))
    target = F.when(F.col("_stops"), F.col("_most")).otherwise(F.least("_most", level * F.col("_weight")))
    return rows.select(*sizes.columns, target.alias("target"))


def _split_tree(counts: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """How many of each source's drawn blocks each shard gets: an array (shards, sources)."""
    out = np.zeros((shards, len(counts)), np.int64)
    borders = np.arange(shards + 1) * int(counts.sum()) // shards

    def split(low: int, high: int, held: np.ndarray) -> None:
        if high - low == 1:
            out[low] = held
            return
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(held, int(borders[middle] - borders[low]), method="marginals")
        split(low, middle, left)
        split(middle, high, held - left)

    split(0, shards, counts)
    return out


def _default_shards(docs: DataFrame) -> int:
    """As many output shards as the session deals shuffles to."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fill(documents: pd.DataFrame) -> pd.DataFrame:
    """Fill the gap of one block with documents in random order (``key``): all up to the first that
    doesn't fit, then those of the rest that still do. Adds what is ``left`` of the gap and the
    shortest document not taken."""
    documents = documents.sort_values("key")
    keys, sizes, gap = documents["key"].to_numpy(), documents["size"].to_numpy(), int(documents["gap"].iloc[0])
    n = int(np.searchsorted(np.cumsum(sizes), gap, side="right"))
    gap -= int(sizes[:n].sum())
    extra, rest = [], []
    for key, size in zip(keys[n:].tolist(), sizes[n:].tolist()):
        if size <= gap:
            extra.append(key)
            gap -= size
        else:
            rest.append((size, key))
    size, key = min(rest, default=(None, None))
    found = {"up_to": [int(keys[n - 1]) if n else None], "extra": [extra], "left": [gap], "next_size": [size], "next_key": [key]}
    return documents[["source", "block"]].head(1).reset_index(drop=True).assign(**found).astype({c: "Int64" for c in ("up_to", "next_size", "next_key")})


def _last_pass(placed: DataFrame, blocks: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The blocks taken whole (``source``, ``block``) and those taken in part (also ``up_to``, ``extra``).

    Blocks are taken in order (``at``) as long as they fit. The first that doesn't is cut between its
    documents, and the rest of the gap goes on to later blocks, until it is smaller than their
    shortest document. One more document is taken at the end if that comes closer.
    """
    spark = placed.sparkSession
    gaps = totals.select("source", F.floor("rest").alias("open"), F.lit(0).alias("after"))
    order = Window.partitionBy("source").orderBy("at")
    wholes, cuts, left = [], [], {}
    while True:
        # a few rows a block, then one a source
        turn = _same_source(blocks.select("source", "block", "at", "words", "least"), gaps).where("at > after and least <= open")
        turn = materialize(turn.withColumn("gap", F.col("open") - F.sum("words").over(order) + F.col("words")))
        wholes.append(turn.where("words <= gap").select("source", "block"))
        for r in turn.where("words <= gap").groupBy("source").agg(F.min(F.col("gap") - F.col("words")).alias("left")).collect():
            left[r.source] = r.left
        cut = turn.where("words > gap and gap > 0").select("source", "block", "gap", "at")
        within = _same_source(placed.select("source", "block", "key", "size"), cut, "block").where("size > 0")
        units = within.groupBy("source", "block", "gap", "key").agg(F.sum("size").alias("size"))
        filled = units.groupBy("source", "block").applyInPandas(_fill, "source string, block long, up_to long, extra array<long>, left long, next_size long, next_key long")
        new = _same_source(filled, cut.select("source", "block", "at"), "block").collect()
        cuts += [r.asDict() for r in new]
        left |= {r.source: r.left for r in new}
        again = [(r.source, r.left, r.at) for r in new if r.left > 0]
        if not again:
            break
        gaps = spark.createDataFrame(again, "source string, open long, after int")
    for source, gap in left.items():
        rest = [c for c in cuts if c["source"] == source and c["next_key"] is not None]
        if rest and (best := min(rest, key=lambda c: c["next_size"]))["next_size"] - gap < gap:
            best["extra"].append(best["next_key"])
    parts = spark.createDataFrame([(c["source"], c["block"], c["up_to"], c["extra"]) for c in cuts], "source string, block long, up_to long, extra array<long>")
    return reduce(DataFrame.unionByName, wholes), parts


def plan_mix(docs: DataFrame, shards: int | None = None, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """Add to each document its ``size`` in words, ``source_size``, the source's ``target`` and
    ``shards``, the output shards that take it: none, one, or one for each pass.

    Needs ``doc_id``, ``source`` and ``text`` (null: no words). Rows that repeat a ``doc_id``
    within a source are taken together; columns of the added names are replaced. Texts are never
    shuffled: what is decided per source and block is joined to the rows.
    """
    shards = shards or _default_shards(docs)
    sized = docs.select(F.struct(*docs.columns).alias("_row"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    path = fresh_shared_path(docs.sparkSession, "document-sizes")
    # texts are read once for their sizes, and once more for the rows that are returned
    sized.select(F.col("_row.source").alias("source"), "size", F.xxhash64(F.lit(seed), F.col("_row.doc_id")).alias("key")).write.parquet(path)
    sizes = docs.sparkSession.read.parquet(path)

    totals = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    passes = F.least(F.lit(MOST_PASSES), F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0)).cast("int"))
    blocks_of = F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words))
    totals = materialize(
        totals.select("*", passes.alias("passes"), blocks_of.alias("blocks")).withColumn(
            "rest", F.col("target") - F.col("passes") * F.col("source_size")
        )
    )
    block = F.pmod(F.col("key"), F.col("blocks"))
    placed = _same_source(sizes, totals).select("source", "key", "size", block.alias("block"), "passes")

    least = F.coalesce(F.min(F.when(F.col("size") > 0, F.col("size"))), F.lit(0))
    by_block = placed.groupBy("source", "block", "passes").agg(F.sum("size").alias("words"), least.alias("least"))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), F.lit("last"), "block"), "block")
    blocks = materialize(by_block.withColumn("at", F.row_number().over(order)))
    wholes, cuts = _last_pass(placed, blocks, totals)
    blocks = _same_source(blocks, wholes.withColumn("_whole", F.lit(True)), "block", "left").withColumn("whole", F.col("_whole").isNotNull())

    # every drawn block and its place in the source's random order
    drawn = _same_source(blocks, cuts, "block", "left").withColumn("partly", F.col("up_to").isNotNull() | F.coalesce(F.size("extra") > 0, F.lit(False)))
    times = F.col("passes") + (F.col("whole") | F.col("partly")).cast("int")
    draws = drawn.where(times > 0).select("source", "block", F.explode(F.sequence(F.lit(1), times)).alias("pass"))
    shuffled = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "pass", "block")
    draws = draws.withColumn("place", F.row_number().over(shuffled))

    def deal(counts: pd.DataFrame) -> pd.DataFrame:
        counts = counts.sort_values("source", na_position="last")
        ends = _split_tree(counts["n"].to_numpy(np.int64), shards, seed).cumsum(axis=0)
        return pd.DataFrame({"source": counts["source"], "ends": list(ends.T)})

    quotas = draws.groupBy("source").agg(F.count(F.lit(1)).alias("n")).groupBy().applyInPandas(deal, "source string, ends array<long>")
    shard = F.size(F.filter("ends", lambda e: e < F.col("place")))
    dealt = _same_source(draws, quotas).groupBy("source", "block").agg(F.transform(F.sort_array(F.collect_list(F.struct("pass", shard.alias("s")))), lambda x: x["s"]).alias("dealt"))
    dealt = _same_source(_same_source(dealt, blocks.select("source", "block", "passes", "whole"), "block"), cuts, "block", "left")

    rows = sized.select("_row", "size", F.col("_row.source").alias("source"), F.xxhash64(F.lit(seed), F.col("_row.doc_id")).alias("key"))
    rows = _same_source(rows, totals.select("source", "source_size", "target", "blocks")).withColumn("block", block)
    rows = _same_source(rows, dealt, "block", "left")
    taken = F.col("whole") | F.coalesce(F.col("key") <= F.col("up_to"), F.lit(False)) | F.coalesce(F.array_contains("extra", F.col("key")), F.lit(False))
    mine = F.coalesce(F.slice("dealt", 1, F.col("passes") + taken.cast("int")), F.array().cast("array<int>"))
    return rows.select(
        *(F.col("_row")[c].alias(c) for c in docs.columns if c not in _ADDED), "size", "source_size", "target", mine.alias("shards")
    )


def _same_source(left: DataFrame, right: DataFrame, *also: str, how: str = "inner") -> DataFrame:
    """Join on ``source``, null equal to null, and on further columns."""
    if also and also[-1] == "left":
        also, how = also[:-1], "left"
    right = right.withColumnsRenamed({c: f"_r_{c}" for c in ("source", *also)})
    on = F.col("source").eqNullSafe(F.col("_r_source"))
    for c in also:
        on = on & (F.col(c) == F.col(f"_r_{c}"))
    return left.join(right, on, how).drop("_r_source", *(f"_r_{c}" for c in also))


def mix(docs: DataFrame, shards: int | None = None, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """The mixed documents with the columns of ``docs``: each as often as it is taken, its shard's
    rows together in one partition and in random order."""
    shards = shards or _default_shards(docs)
    planned = plan_mix(docs.select(F.struct(*docs.columns).alias("_doc"), "doc_id", "source", "text"), shards, block_words, seed)
    copies = planned.select("_doc", F.posexplode("shards").alias("_pass", "_shard"))
    local: Column = F.xxhash64(F.lit(seed), F.col("_doc.doc_id"), "_pass")
    return copies.repartitionById(shards, F.col("_shard")).sortWithinPartitions("_shard", local).select("_doc.*")
