"""Which tokens of two tokenizers belong together, for every document and over the whole corpus.

``A`` is a byte-level tokenizer file, ``B`` a sentencepiece model; both read a text with a space
before it. Where the next tokens of both start with a space and the tokens so far end at the same
byte, a new window begins. Neither tokenizer merges across a single space that follows another
character, so the windows' borders are known beforehand: each distinct window is encoded, its
spelling checked, and aligned once. (A window's text stands for its two tuples of token ids: they
spell it, and it gives them.) Within a window, every byte at which tokens of A and B both end
closes a group, and links the two tokens that end there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedpulse.session import fresh_shared_path

#: Windows remembered before a task starts afresh, which bounds a worker's memory, not its output.
REMEMBERED_WINDOWS = 400_000
B_IDS = 1 << 16  # a pair's code is a · B_IDS + b

ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, groups string, links binary"
_COUNTED = ", pairs binary, counts binary"
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")
_SPACES = re.compile(r"\s \s|  | $")


def _windows(text: str | None) -> list[str]:
    """A text with a space before it, cut before each single space between other characters."""
    if not text:
        return []
    text = " " + text
    return _BEFORE_WORD.split(text) if _SPACES.search(text) else [" " + x for x in text[1:].split(" ")]


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Aligner:
    """Encodes texts with both tokenizers and aligns the results, remembering each window."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=piece_model)
        letters = _byte_letters()
        a_bytes = {i: bytes(letters.get(c, 0) for c in t) for t, i in self._a.get_vocab(with_added_tokens=False).items()}
        self._a_bytes = [a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)]
        self._b_bytes = [self._piece_bytes(i) for i in range(self._b.get_piece_size())]
        if len(self._b_bytes) > B_IDS:
            raise ValueError(f"the piece model has more than {B_IDS} ids")
        if any("▁" in self._b.id_to_piece(i).lstrip("▁") for i in range(len(self._b_bytes))):
            raise ValueError("the piece model has pieces that span words")
        self._a_length, self._b_length = (np.array(list(map(len, x))) for x in (self._a_bytes, self._b_bytes))
        # How ids are listed: A's then B's, each within a group and at its end.
        self._listed = [b"%d%c" % (i, c) for n, last in ((len(self._a_bytes), 124), (len(self._b_bytes), 59)) for i in range(n) for c in (44, last)]
        self.forget()

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._b.id_to_piece(i)
        if self._b.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def forget(self) -> None:
        self._known: dict[str, int] = {}
        self._groups, self._links, self._held = [], [], 0
        self._n_a, self._n_b, self._used = (np.zeros(0, np.int64) for _ in range(3))

    def _encode(self, windows: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all windows in a row and how many each has, in A and in B; -1 in A where one changes the text."""
        found = self._a.encode(windows, is_pretokenized=True, add_special_tokens=False)
        b = self._b.encode([w[1:] for w in windows], num_threads=1)  # the model adds a space
        ids_a, n_a = np.array(found.ids, np.int64), np.bincount(np.array(found.word_ids, np.int64), minlength=len(windows))
        ids_b, n_b = np.fromiter(chain.from_iterable(b), np.int64), np.fromiter(map(len, b), np.int64, len(b))
        raw = [w.encode() for w in windows]
        spelled = []
        for ids, n, table in ((ids_a, n_a, self._a_bytes), (ids_b, n_b, self._b_bytes)):
            parts, cuts = list(map(table.__getitem__, ids.tolist())), np.cumsum([0, *n]).tolist()
            spelled.append([b"".join(parts[i:j]) for i, j in zip(cuts, cuts[1:])])
        if spelled != [raw, raw]:
            good = np.array([x == y == z for x, y, z in zip(raw, *spelled)])
            ids_a, ids_b = ids_a[np.repeat(good, n_a)], ids_b[np.repeat(good, n_b)]
            n_a, n_b = np.where(good, n_a, -1), np.where(good, n_b, 0)
        return ids_a, n_a, ids_b, n_b

    def _learn(self, windows: list[str]) -> None:
        """Align new windows, all at once: both tokenizers' bytes are one row of bytes, cut in two ways."""
        if not windows:
            return
        a, n_a, b, n_b = self._encode(windows)
        ends_a, ends_b = np.cumsum(self._a_length[a]), np.cumsum(self._b_length[b])
        at = np.searchsorted(ends_b, ends_a)
        last_a, last_b = ends_b[at] == ends_a if len(a) else np.zeros(0, bool), np.zeros(len(b), bool)
        link_a, link_b = np.flatnonzero(last_a), at[last_a]
        last_b[link_b] = True
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        listed = np.empty(len(a) + len(b), np.int64)
        listed[np.arange(len(a)) + np.concatenate([[0], link_b + 1])[group_a]] = 2 * a + last_a
        listed[np.arange(len(b)) + link_a[group_b] + 1] = 2 * (len(self._a_bytes) + b) + last_b
        words = list(map(self._listed.__getitem__, listed.tolist()))
        links = (a[link_a] * B_IDS + b[link_b]).astype("<u4").tobytes()
        tokens = np.maximum(n_a, 0)
        cuts = np.cumsum([0, *(tokens + n_b)]).tolist()
        link_cuts = (4 * np.searchsorted(link_a, np.cumsum([0, *tokens]))).tolist()
        self._known.update(zip(windows, range(len(self._known), len(self._known) + len(windows))))
        self._groups += [b"".join(words[i:j]) for i, j in zip(cuts, cuts[1:])]
        self._links += [links[i:j] for i, j in zip(link_cuts, link_cuts[1:])]
        self._held += len(windows) + len(listed) // 8
        self._n_a, self._n_b = np.concatenate([self._n_a, n_a]), np.concatenate([self._n_b, n_b])
        self._used = np.concatenate([self._used, np.zeros(len(windows), np.int64)])

    def texts(self, texts: list[str | None]) -> Iterator[tuple[int, int, bytes, bytes]]:
        """For each text the number of its tokens in A and B, its groups and its links."""
        cut = [_windows(t) for t in texts]
        self._learn(list(set().union(*cut).difference(self._known)))
        for windows in cut:
            places = list(map(self._known.__getitem__, windows))
            numbers = np.array(places, np.int64)
            n_a = self._n_a[numbers]
            if n_a.min(initial=0) < 0 or not places:
                yield 0, 0, b"", b""
                continue
            np.add.at(self._used, numbers, 1)
            groups = b"".join(map(self._groups.__getitem__, places))[:-1]
            yield int(n_a.sum()), int(self._n_b[numbers].sum()), groups, b"".join(map(self._links.__getitem__, places))

    def full(self) -> bool:
        return self._held > REMEMBERED_WINDOWS

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each pair was linked since the last ``forget``."""
        times = np.repeat(self._used, [len(x) // 4 for x in self._links])
        pairs, at = np.unique(np.frombuffer(b"".join(self._links), "<u4"), return_inverse=True)
        return pairs, np.bincount(at, times, len(pairs)).astype(np.int64)


def _align(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """A row for each document, and rows that hold how often the task linked each pair instead."""
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))
    schema = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("groups", pa.string()), ("links", pa.binary()), ("pairs", pa.binary()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)

        def counted() -> pa.RecordBatch:
            pairs, counts = aligner.counts()
            aligner.forget()
            return pa.RecordBatch.from_pylist([{"pairs": pairs.tobytes(), "counts": counts.tobytes()}], schema=schema)

        for batch in batches:
            for at in range(0, len(batch), 128):
                part = batch.slice(at, 128)
                rows = list(zip(*aligner.texts(part.column(1).to_pylist())))
                none = pa.nulls(len(part), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(x, f.type) for x, f in zip(rows, list(schema)[1:5])), none, none], schema=schema)
                if aligner.full():
                    yield counted()
        yield counted()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED_SCHEMA + _COUNTED)


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """The alignment of each ``doc_id, text``.

    ``groups`` lists token ids as ``a1,a2|b1;a3|b2,b3``; ``links`` holds a pair's code ``a · 65536 + b``
    for each link, as little-endian 32-bit integers. Null and empty texts, and texts that a tokenizer
    changes, have no tokens. Repeated rows stay; further columns are left out.
    """
    return _align(docs, tokenizer_json, piece_model).where("counts IS NULL").drop("pairs", "counts")


def pair_counts(counted: DataFrame) -> DataFrame:
    """Add up ``pairs, counts`` of all tasks: how often the corpus links ``pair``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                pairs, counts = np.frombuffer(pairs, "<u4"), np.frombuffer(counts, "<i8")
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])

    return counted.select("pairs", "counts").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Each document's alignment held against the corpus.

    Adds to the token numbers ``n_groups``, ``n_links``, ``n_best`` (links that are their B token's most
    frequent, ties included), ``count_sum`` (how often the corpus links each link's pair, added up)
    and the SHA-256 of ``groups``. Texts are tokenized once; their links rest in the shared folder.

    The counts are broadcast: of two tokens that end together, one's bytes end in the other's, so there
    are fewer pairs than both vocabularies have bytes, however large the corpus is.
    """
    spark = docs.sparkSession
    path = fresh_shared_path(spark, "token-links")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    n_groups = F.when(F.col("groups") == "", 0).otherwise(F.length("groups") - F.length(F.replace("groups", F.lit("|")))).cast("long").alias("n_groups")
    aligned = _align(docs, tokenizer_json, piece_model)
    aligned.select("doc_id", "n_a", "n_b", n_groups, "links", digest, "pairs", "counts").write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    found = pair_counts(stored.where("counts IS NOT NULL")).toPandas().sort_values("pair")
    pairs, counts = found.pair.to_numpy(np.uint32), found.n.to_numpy(np.int64)
    highest = np.zeros(B_IDS, np.int64)
    np.maximum.at(highest, pairs % B_IDS, counts)
    shared = spark.sparkContext.broadcast((pairs, counts, counts == highest[pairs % B_IDS]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            scores = []
            for links in batch.column("links"):
                at = np.searchsorted(pairs, np.frombuffer(links.as_py(), "<u4"))
                scores.append((len(at), int(best[at].sum()), int(counts[at].sum())))
            columns = zip(*scores) if scores else ([], [], [])
            kept = [batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c, pa.int64()) for c in columns), batch.column("groups_sha256")], _SCORED)

    documents = stored.where("counts IS NULL").drop("pairs", "counts")
    return documents.mapInArrow(score, ", ".join(f"{c} long" for c in _SCORED[:-1]) + ", groups_sha256 string")


_SCORED = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
