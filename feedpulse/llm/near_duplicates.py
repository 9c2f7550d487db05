"""Near-duplicate documents by similarity-preserving fingerprints.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's word
shingles, so that texts with mostly equal shingles get fingerprints that differ in few bits.
Close pairs are found by pigeonhole blocks: with ``d + 2`` blocks of bits, fingerprints that
differ in ``d`` bits or fewer agree in two blocks at least, so pairs are only sought among
fingerprints that share two blocks, and then checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.llm.components import components
from feedpulse.session import fresh_shared_path, materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
#: Fingerprints that share two blocks are compared pair by pair up to this number, and linked
#: through the fingerprints between them beyond it, so that work stays in proportion to rows.
PAIRS_UP_TO = 200
_SHINGLES_AT_ONCE = 1 << 16

_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BYTE_PLACES = 256 * np.arange(8)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a whole text; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: lowers A-Z and splits at ASCII white space only
    last = max(1, len(words) - shingle_words + 1) if words else 0
    seen = np.zeros(2048, np.int64)
    for at in range(0, last, _SHINGLES_AT_ONCE):
        part = words[at : at + _SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)))) if last > 1 or len(words) == shingle_words else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
        seen += np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=2048)
    ones = np.einsum("ij,jk->ik", seen.reshape(8, 256), _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``row_key`` (a hash of id and text) and ``bits`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([fingerprint(t, shingle_words) for t in batch.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], bits], ["doc_id", "row_key", "bits"])

    source = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("row_key", T.LongType()), T.StructField("bits", T.LongType())])
    return source.mapInArrow(run, schema)


def _block_masks(max_bits: int) -> list[int]:
    """Masks of every two of ``max_bits + 2`` blocks of the 64 bits, as signed numbers."""
    borders = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(borders, borders[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def _bits_apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def close_links(bits: DataFrame, max_bits: int = MAX_BITS, pairs_up_to: int = PAIRS_UP_TO) -> DataFrame:
    """Links ``a``, ``b`` that join all of the distinct ``bits`` within ``max_bits`` of each other.

    Where more than ``pairs_up_to`` fingerprints share two blocks, each is linked to the values
    half-way to its possible partners instead: two fingerprints within two bits have such a value
    in common, and two that have one in common are within two bits.
    """
    masks = _block_masks(max_bits)
    keys = F.array(*(F.struct(F.lit(i).alias("pair"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(masks)))
    keyed = bits.select("bits", F.explode(keys).alias("k")).select("bits", "k.*")
    sizes = keyed.groupBy("pair", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = materialize(keyed.join(sizes, ["pair", "shared"]))
    few = blocks.where(F.col("n") <= (pairs_up_to if max_bits <= 2 else (1 << 62)))
    left, right = few.select("pair", "shared", F.col("bits").alias("a")), few.select("pair", "shared", F.col("bits").alias("b"))
    pairs = left.join(right, ["pair", "shared"]).where((F.col("a") < F.col("b")) & (_bits_apart("a", "b") <= max_bits))
    if max_bits > 2:
        return pairs.select("a", "b")
    flips = F.array(*(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)))
    mask = F.element_at(F.array(*map(F.lit, masks)), F.col("pair") + 1)
    free = F.filter(flips, lambda f: f.bitwiseAND(mask) == 0)
    many = blocks.where(F.col("n") > pairs_up_to).select(F.col("bits").alias("a"), F.explode(free).alias("flip"))
    if max_bits == 1:
        # one bit apart: the half-way value is the partner itself
        between = many.select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("b")).join(bits.select(F.col("bits").alias("b")), "b", "left_semi")
    else:
        between = many.select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("b"))
    return pairs.select("a", "b").unionByName(between.select("a", "b"))


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, pairs_up_to: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all rows, and for each distinct fingerprint the first row of its component."""
    spark = docs.sparkSession
    path = fresh_shared_path(spark, "fingerprints")
    _fingerprints(docs, shingle_words).write.parquet(path)
    rows = spark.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_key")).alias("first")
    distinct = materialize(rows.groupBy("bits").agg(first))
    roots = components(close_links(distinct.select("bits"), max_bits, pairs_up_to))
    rooted = distinct.join(roots, distinct.bits == roots.node, "left").select("bits", "first", F.coalesce("root", "bits").alias("root"))
    of_root = rooted.groupBy("root").agg(F.min("first").alias("first"))
    return rows, materialize(rooted.select("bits", "root").join(of_root, "root").select("bits", "first"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, pairs_up_to: int = PAIRS_UP_TO
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents within ``max_bits`` of each other are linked; ``component_id`` is the smallest
    ``doc_id`` reachable by links (null where all of them are null). Texts without words have
    fingerprint zero and are linked like any other. Only distinct fingerprints are compared, so a
    large group of equal texts costs one row.
    """
    rows, groups = _grouped(docs, shingle_words, max_bits, pairs_up_to)
    return rows.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each component left: its smallest ``doc_id``, and of equal ids one text."""
    _, groups = _grouped(docs, shingle_words, max_bits, PAIRS_UP_TO)
    first = groups.select(F.col("first.row_key").alias("_row_key")).distinct()
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "text"))
    return keyed.join(first, "_row_key", "left_semi").dropDuplicates(["_row_key"]).drop("_row_key")
