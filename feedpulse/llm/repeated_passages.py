"""Passages that stand in more than one document, found by hashes of word windows.

A place in a text is kept only where its first words have the smallest hash of their surroundings.
That choice depends on content alone, so two documents that share ``MIN_WORDS`` words in a row keep
the same place in them. Only windows of ``MIN_WORDS`` words around places whose first words stand
elsewhere too are hashed and grouped; each window that two texts hold is part of a passage. Equal
texts are taken once, and all of their documents get the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import fresh_shared_path, materialize

#: Shortest passage that is reported.
MIN_WORDS = 50
SEED_WORDS = 16
#: Seeds of which the smallest is kept; any passage of ``MIN_WORDS`` holds this many.
_NEARBY = MIN_WORDS - SEED_WORDS + 1

_TEXT = ["key1", "key2"]


class _WordHashes(dict):
    """Hashes of words, each worked out once; starts afresh when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, text: str) -> np.ndarray:
        if len(self) > 500_000:
            self.clear()
        return np.array(list(map(self.__getitem__, text.encode().split())), np.uint64)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` words in a row, a power of two."""
    width = 1
    while width < length:
        words = (words[:-width] ^ (words[:-width] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[width:]
        width *= 2
    return words


def kept_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places to keep, and the hashes of the ``SEED_WORDS`` words there."""
    if len(words) < MIN_WORDS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    seeds = _runs(words, SEED_WORDS)
    seeds = (seeds ^ (seeds >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    least = np.pad(_slide(seeds, _NEARBY, np.minimum), _NEARBY - 1)
    places = np.flatnonzero(_slide(least, _NEARBY, np.maximum) == seeds)
    return places, seeds[places]


def _places(texts: DataFrame) -> DataFrame:
    """One row for each kept place of ``texts`` (``key1``, ``key2``, ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            found = [kept_places(hashes.of(t)) for t in batch.column(2).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(p) for p, _ in found])
            if len(rows):
                keys = [c.take(pa.array(rows)) for c in batch.columns[:2]]
                seeds, places = np.concatenate([s for _, s in found]).view(np.int64), np.concatenate([p for p, _ in found])
                yield pa.RecordBatch.from_arrays([*keys, pa.array(seeds), pa.array(places, pa.int32())], [*_TEXT, "seed", "place"])

    return texts.mapInArrow(run, "key1 long, key2 int, seed long, place int")


def _windows(texts: DataFrame) -> DataFrame:
    """Every window of ``MIN_WORDS`` words that holds the seed at one of a text's ``places``: its
    ``start`` and its hash, ``mark`` and ``check``."""
    half = 1 << (MIN_WORDS.bit_length() - 1)  # two runs of this length cover a window

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in batches:
            for key1, key2, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                words = hashes.of(text)
                around = np.zeros(len(words) + 1, np.int64)
                np.add.at(around, np.maximum(np.array(places) - _NEARBY + 1, 0), 1)
                np.add.at(around, np.array(places) + 1, -1)
                starts = np.flatnonzero(np.cumsum(around)[: len(words) - MIN_WORDS + 1])
                runs = _runs(words, half)
                first, last = runs[starts], runs[starts + MIN_WORDS - half]
                mark = (first ^ (first >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) + last
                check = (last * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
                same = [pa.array(np.full(len(starts), key1, np.int64)), pa.array(np.full(len(starts), key2, np.int32))]
                found = [pa.array(starts.astype(np.int32)), pa.array(mark.view(np.int64)), pa.array(check.astype(np.uint32).view(np.int32))]
                yield pa.RecordBatch.from_arrays([*same, *found], [*_TEXT, "start", "mark", "check"])

    return texts.mapInArrow(run, "key1 long, key2 int, start int, mark long, check int")


def _matches(windows: DataFrame) -> DataFrame:
    """The windows that more than one text holds: ``key1``, ``key2``, ``start``, ``stop``."""
    ends = [pick(c).alias(f"{name}_{c}") for name, pick in (("least", F.min), ("most", F.max)) for c in _TEXT]
    held = windows.groupBy("mark", "check").agg(*ends).where("least_key1 != most_key1 or least_key2 != most_key2")
    # written first, so that the join may split a common window's rows
    return windows.join(materialize(held.select("mark", "check")), ["mark", "check"]).select(*_TEXT, "start", (F.col("start") + MIN_WORDS).alias("stop"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents that share a passage of ``MIN_WORDS`` words or more with another document.

    Needs ``doc_id`` and ``text``; null texts share nothing. Returns ``doc_id``, ``n_words``,
    ``n_repeated`` (words in such passages) and ``spans``, the passages as first word and end
    (exclusive), merged where they touch. Words are what stands between ASCII white space.
    """
    spark = docs.sparkSession
    keyed = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("key1"), F.hash("text").alias("key2"), "text")
    kept = _places(keyed.select(*_TEXT, "text")).groupBy("seed", *_TEXT, "place").agg(F.count(F.lit(1)).alias("copies"))
    path = fresh_shared_path(spark, "kept")
    kept.drop("copies").write.parquet(path)
    kept = spark.read.parquet(path)
    # written first, so that the join deals out both sides by itself and may split a common passage's rows
    shared = materialize(kept.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("seed"))
    places = kept.join(shared, "seed").groupBy(*_TEXT).agg(F.collect_list("place").alias("places"))

    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    sizes = fresh_shared_path(spark, "texts")
    keyed.select("doc_id", *_TEXT, words.alias("n_words")).write.parquet(sizes)
    copies = spark.read.parquet(sizes)
    texts = copies.groupBy(*_TEXT).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.max("n_words").alias("n_words"))

    one_each = places.join(texts.select(*_TEXT, F.col("doc_id").alias("first_id")), _TEXT)
    around = keyed.join(one_each, [*_TEXT]).where(F.col("doc_id").eqNullSafe(F.col("first_id"))).select(*_TEXT, "text", "places")
    path = fresh_shared_path(spark, "windows")
    _windows(around).write.parquet(path)
    matches = _matches(spark.read.parquet(path))
    whole = texts.where((F.col("copies") > 1) & (F.col("n_words") >= MIN_WORDS)).select(*_TEXT, F.lit(0).alias("start"), F.col("n_words").alias("stop"))

    def join_up(spans, x):
        last = F.get(spans, F.size(spans) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], x["stop"]).alias("stop"))
        touches = (F.size(spans) > 0) & (last["stop"] >= x["start"])
        return F.when(touches, F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(longer))).otherwise(F.concat(spans, F.array(x)))

    none = F.array().cast("array<struct<start:int,stop:int>>")
    spans = matches.unionByName(whole).groupBy(*_TEXT).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("all"))
    spans = spans.select(*_TEXT, F.aggregate("all", none, join_up).alias("spans"))
    total = F.aggregate("spans", F.lit(0), lambda a, x: a + x["stop"] - x["start"])
    return copies.join(materialize(spans), _TEXT).select("doc_id", "n_words", total.alias("n_repeated"), "spans")
