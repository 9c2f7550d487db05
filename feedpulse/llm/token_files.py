"""Token ids of a corpus as compact files: static range coding with one shared frequency table.

A stored corpus is a folder of two Parquet tables, readable by any number of tasks:

* ``model``: how often each token id is to be expected (``token``, ``frequency``), counted over
  the whole corpus and scaled to a fixed total;
* ``blocks``: runs of whole documents in ascending ``doc_id`` order. Each block is coded by
  itself in ``LANES`` interleaved states, with a checkpoint every ``STEPS`` rows of the lanes:
  the states and the place in the code from which decoding can start, and a checksum of the
  code up to the next checkpoint.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm.words import WordSplitter, WordTable
from feedpulse.session import fresh_shared_path

TOTAL_BITS = 20
LANES = 1024
STEPS = 256
BLOCK_TOKENS = 1 << 20
_LOW = np.uint64(1 << 31)  # a state below this takes in the next 32 bits of the code
_WORD, _BITS = np.uint64(32), np.uint64(TOTAL_BITS)

BLOCK_SCHEMA = (
    "start long, doc_ids array<long>, lengths array<int>, code binary, states binary, places array<int>, checksums array<long>"
)


class DamagedBlock(ValueError):
    """A stored block does not match its checksums."""


@dataclass
class FrequencyTable:
    """Shares of the token ids out of ``2 ** TOTAL_BITS``."""

    tokens: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, tokens: np.ndarray, counts: np.ndarray) -> FrequencyTable:
        """Scale counts to the fixed total; every counted token keeps a share of at least one."""
        total = 1 << TOTAL_BITS
        if len(tokens) > total // 2:
            raise ValueError(f"{len(tokens)} different tokens are too many for a table of {total} shares")
        shares = 1 + np.floor((total - len(tokens)) * (counts / max(1, counts.sum()))).astype(np.int64)
        if len(tokens):
            shares[np.argmax(counts)] += total - shares.sum()
        return cls(tokens.astype(np.int64), shares)

    def __post_init__(self):
        size = int(self.tokens.max()) + 1 if len(self.tokens) else 0
        below = np.cumsum(self.frequencies) - self.frequencies
        self.share, self.below = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.share[self.tokens], self.below[self.tokens] = self.frequencies, below
        self.by_slot = np.repeat(self.tokens, self.frequencies).astype(np.uint32)


def encode_block(ids: np.ndarray, table: FrequencyTable) -> dict:
    """Code one run of ids. The last row of the lanes is filled up with the first id."""
    rows = -(-len(ids) // LANES)
    symbols = np.full(rows * LANES, ids[0] if len(ids) else 0, np.int64)
    symbols[: len(ids)] = ids
    symbols = symbols.reshape(rows, LANES)
    states, code, written, checkpoints = np.full(LANES, _LOW), [], 0, []
    for row in range(rows - 1, -1, -1):
        share = table.share[symbols[row]]
        full = states >= share << np.uint64(63 - TOTAL_BITS)
        out = states[full].astype(np.uint32)
        states[full] >>= _WORD
        code.append(out)
        written += len(out)
        high, rest = np.divmod(states, share)
        states = (high << _BITS) + rest + table.below[symbols[row]]
        if row % STEPS == 0:
            checkpoints.append((written, states.copy()))
    checkpoints.reverse()
    words = np.concatenate([*code[::-1], np.empty(0, np.uint32)]).astype("<u4")
    places = [written - before for before, _ in checkpoints]
    cuts = [*places, written]
    return {
        "code": words.tobytes(),
        "states": b"".join(s.astype("<u8").tobytes() for _, s in checkpoints),
        "places": places,
        "checksums": [zlib.crc32(words[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])],
    }


def decode_part(block: dict, part: int, n_ids: int, table: FrequencyTable) -> np.ndarray:
    """The ids between one checkpoint of a block and the next; parts decode in any order."""
    words = np.frombuffer(block["code"], "<u4")
    cuts = [*block["places"], len(words)]
    words = words[cuts[part] : cuts[part + 1]]
    if zlib.crc32(words.tobytes()) != block["checksums"][part]:
        raise DamagedBlock(f"part {part} of the block that starts at token {block.get('start')}")
    states = np.frombuffer(block["states"], "<u8")[part * LANES : (part + 1) * LANES].astype(np.uint64)
    first = part * STEPS * LANES
    rows = min(STEPS, -(-(n_ids - first) // LANES))
    out, at = np.empty((rows, LANES), np.uint32), 0
    for row in range(rows):
        slots = states & np.uint64((1 << TOTAL_BITS) - 1)
        symbols = out[row] = table.by_slot[slots]
        states = table.share[symbols] * (states >> _BITS) + slots - table.below[symbols]
        low = np.flatnonzero(states < _LOW)
        states[low] = (states[low] << _WORD) | words[at : at + len(low)]
        at += len(low)
    return out.reshape(-1)[: n_ids - first]


def decode_block(block: dict, table: FrequencyTable) -> np.ndarray:
    """All ids of a block."""
    n_ids = sum(block["lengths"])
    return np.concatenate([np.empty(0, np.uint32), *(decode_part(block, p, n_ids, table) for p in range(len(block["places"])))])


class LibraryWords:
    """Encodes words with the tokenizers library, as little-endian 32-bit integers.

    A ``WordSplitter`` has normalized and cut the words already, so the library skips these steps.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        later = spec["pre_tokenizer"]["pretokenizers"][1:]
        spec |= {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": later} if later else None, "truncation": None, "padding": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(spec))

    def __call__(self, words: list[str]) -> list[bytes]:
        found = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        raw = np.array(found.ids, "<u4").tobytes()
        cuts = (4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words) + 1))).tolist()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def _word_table(tokenizer_json: str) -> WordTable:
    """The table of a Python worker, which keeps the words of one task for the next."""
    return WordTable(WordSplitter(tokenizer_json), LibraryWords(tokenizer_json), remembered=1_000_000)


def _narrow(docs: DataFrame, tokenizer_json: str, end_id: int, ranges: int) -> DataFrame:
    """Ids of each document, in ascending ``doc_id`` order, with the ids that its range holds before it."""
    cuts = docs.select("doc_id").stat.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, np.unique(np.array(cuts, np.float64))))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, borders = shared.value
        table, end = _word_table(source), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            known = batch.column(0).to_numpy(zero_copy_only=False).astype(np.float64)  # null: NaN
            range_no = np.where(np.isnan(known), 0, np.searchsorted(borders, known, side="right"))
            ids = [row + end for row in table.encode_texts(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range_no, pa.int32()), batch.column(0), pa.array(map(_pack, ids), pa.binary())],
                ["range_no", "doc_id", "ids"],
            )

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            counts = [len(_unpack(x)) for x in batch.column(2).to_pylist()]
            starts = before + np.cumsum([0, *counts])
            before = int(starts[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(starts[:-1], pa.int64())], [*batch.schema.names, "before"])

    schema = "range_no int, doc_id long, ids binary"
    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(tokenize, schema)
        .repartitionById(ranges, F.col("range_no"))
        .sortWithinPartitions("doc_id", "ids")
        .mapInArrow(number, schema + ", before long")
    )


def _pack(ids: bytes) -> bytes:
    """Two bytes an id where all fit, else four; the first byte tells which."""
    wide = np.frombuffer(ids, "<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if wide.max(initial=0) < 1 << 16 else b"\x04" + ids


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1)


def write_corpus(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Tokenize ``doc_id, text`` and store the ids in a new folder ``path``, ascending by ``doc_id``.

    ``end_id`` closes each document. A null or empty text is a document of that id alone; rows
    that repeat a ``doc_id`` are all stored, side by side; null ids come first. Further columns
    are left out. Each text is tokenized once: the ids rest in the shared folder while they are
    counted. What reaches the driver is one count per vocabulary entry and per range of ids.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    resting = fresh_shared_path(spark, "token-ids")
    _narrow(docs, tokenizer_json, end_id, ranges).write.option("compression", "zstd").parquet(resting)
    ids = spark.read.parquet(resting)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, ranged = np.zeros(0, np.int64), np.zeros(ranges, np.int64)
        for batch in batches:
            rows = [_unpack(x) for x in batch.column(1).to_pylist()]
            np.add.at(ranged, batch.column(0).to_numpy(), [len(r) for r in rows])
            seen = np.bincount(np.concatenate(rows)) if rows else tokens
            tokens, seen = (tokens, seen) if len(tokens) >= len(seen) else (seen, tokens)
            tokens[: len(seen)] += seen
        for kind, counts in (("token", tokens), ("range", ranged)):
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(found)), pa.array(found), pa.array(counts[found])], ["kind", "key", "n"])

    counted = ids.select("range_no", "ids").mapInArrow(count, "kind string, key long, n long")
    counts = counted.groupBy("kind", "key").agg(F.sum("n").alias("n")).toPandas().sort_values("key")
    tokens, ranged = (counts[counts.kind == kind] for kind in ("token", "range"))
    table = FrequencyTable.from_counts(tokens.key.to_numpy(np.int64), tokens.n.to_numpy(np.int64))
    offsets = np.zeros(ranges, np.int64)
    offsets[ranged.key.to_numpy(np.int64)] = np.cumsum(ranged.n) - ranged.n
    model = spark.createDataFrame(list(zip(table.tokens.tolist(), table.frequencies.tolist())), "token long, frequency long")
    model.coalesce(1).write.parquet(f"{path}/model")
    shared = spark.sparkContext.broadcast((table, offsets))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, offsets = shared.value
        held: list[tuple[int, int | None, np.ndarray]] = []
        size = 0

        def block() -> pa.RecordBatch:
            row = {"start": held[0][0], "doc_ids": [d for _, d, _ in held], "lengths": [len(i) for *_, i in held]}
            row |= encode_block(np.concatenate([i for *_, i in held]), table)
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_BLOCK)

        for batch in batches:
            for range_no, doc_id, packed, before in zip(*(c.to_pylist() for c in batch.columns)):
                start = int(offsets[range_no]) + before
                if held and (size >= BLOCK_TOKENS or start != held[0][0] + size):
                    yield block()
                    held, size = [], 0
                held.append((start, doc_id, _unpack(packed)))
                size += len(held[-1][2])
        if held:
            yield block()

    ids.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")


_ARROW_BLOCK = pa.schema(
    [
        ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())), ("code", pa.binary()),
        ("states", pa.binary()), ("places", pa.list_(pa.int32())), ("checksums", pa.list_(pa.int64())),
    ]
)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a stored corpus: ``doc_id``, ``start`` (ids of all documents before it) and
    ``ids`` (little-endian unsigned 32-bit integers). Raises ``DamagedBlock`` on a checksum that fails."""
    rows = spark.read.parquet(f"{path}/model").toPandas()
    shared = spark.sparkContext.broadcast(FrequencyTable(rows.token.to_numpy(), rows.frequency.to_numpy()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                raw = decode_block(block, shared.value).astype("<u4").tobytes()
                ends = np.cumsum([0, *block["lengths"]])
                ids = [raw[4 * a : 4 * b] for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()), pa.array(block["start"] + ends[:-1]), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    return spark.read.parquet(f"{path}/blocks").mapInArrow(documents, "doc_id long, start long, ids binary")
