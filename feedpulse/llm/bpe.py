"""Byte-pair encoding and decoding of whole texts, sharing the work of common word beginnings.

Merging pairs one by one repeats itself for every word that starts alike. Instead, the last
token of a beginning's encoding is found from the last tokens of its shorter beginnings: it is
the one token that ends there and that the merges keep apart from the token before it. The
distinct words of a group of texts form a trie; walking it depth first, each shared beginning
is worked out once. Words in sorted order are that walk, so the trie needs no nodes: the states
of the current path are a stack, cut back to what the next word shares.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from feedpulse.llm.words import WordSplitter, WordTable


class MergeTable:
    """The merges of a tokenizer file, and the encoding of words by them."""

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str = ""):
        self.word_end = word_end
        self._endings: dict = {}  # the tokens read backwards, as nested dicts by symbol; "" holds a token's id
        for text, token in vocab.items():
            ends_word = bool(word_end) and text.endswith(word_end) and text != word_end
            symbols = list(text.removesuffix(word_end)) if ends_word else list(text)
            symbols[-1] += word_end * ends_word
            node = self._endings
            for symbol in reversed(symbols):
                node = node.setdefault(symbol, {})
            node[""] = token
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in merges]
        self._rank = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self._halves = {vocab[a + b]: (vocab[a], vocab[b], rank) for rank, (a, b) in enumerate(pairs)}
        self._edges: tuple[dict, dict] = ({}, {})
        self._apart: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one edge (0: left, 1: right) while ``token`` was merged, each with the rank that ended it."""
        known = self._edges[side].get(token)
        if known is None:
            known, inner, ends = [(token, math.inf)], token, None
            while (halves := self._halves.get(inner)) is not None:
                inner, ends = halves[side], halves[2]
                known.append((inner, ends))
            self._edges[side][token] = known
        return known

    def apart(self, left: int, right: int) -> bool:
        """Whether the merges leave two neighbouring tokens as they are.

        They don't if a merge joins what stood on both sides of the border at some time; of
        equal pairs that overlap, the left one is merged first.
        """
        known = self._apart.get((left, right))
        if known is None:
            known = not any(
                (rank := self._rank.get((a, b))) is not None and rank < a_ends and rank <= b_ends
                for a, a_ends in self._edge(left, 1)
                for b, b_ends in self._edge(right, 0)
            )
            self._apart[left, right] = known
        return known

    def _last_token(self, word: str, stop: int, path: list[tuple[int, int]], ending: str) -> tuple[int, int]:
        """(start, id) of the last token in the encoding of ``word[:stop]``."""
        node, start = self._endings.get(word[stop - 1] + ending), stop - 1
        while node is not None:
            token = node.get("")
            if token is not None and (start == 0 or self.apart(path[start][1], token)):
                return start, token
            if start == 0:
                break
            start -= 1
            node = node.get(word[start])
        raise ValueError(f"the vocabulary has no token for the character {word[stop - 1]!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Ids of each distinct word."""
        out: dict[str, list[int]] = {}
        path: list[tuple[int, int]] = [(0, -1)]  # path[n]: the last token of the first n characters
        before = ""
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            for stop in range(len(path), len(word)):
                path.append(self._last_token(word, stop, path, ""))
            ids, stop = [], len(word)
            if word:
                stop, token = self._last_token(word, stop, path, self.word_end)
                ids.append(token)
            while stop:
                stop, token = path[stop]
                ids.append(token)
            out[word] = ids[::-1]
            before = word
        return out


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes words by a tokenizer file's merges."""

    def __init__(self, tokenizer_json: str, added: dict[str, int]):
        model = json.loads(tokenizer_json)["model"]
        self._merges = MergeTable(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
        self._symbols = _byte_symbols()
        self._added = added

    def __call__(self, words: list[str]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit integers."""
        spelled = [w if w.isascii() and w.isalnum() else w.encode().decode("latin-1").translate(self._symbols) for w in words]
        ids = self._merges.encode_words(spelled)
        return [
            array("i", [self._added[word]] if word in self._added else ids[symbols]).tobytes()
            for word, symbols in zip(words, spelled)
        ]


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def _lists(rows: list[bytes]) -> pa.Array:
    """An Arrow list column from each row's little-endian 32-bit integers."""
    ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int64).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def encode(docs: DataFrame, tokenizer_json: str, text_col: str = "text", out_col: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as ``out_col`` (array of int), replacing ``text_col``.

    Ids equal those of the tokenizers library without special tokens around the text. Added
    tokens written out in a text become their ids, as there. A null or empty text has no ids.
    No rows are shuffled, dropped or merged; an existing ``out_col`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, out_col)]
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = WordSplitter(shared.value)
        table = WordTable(splitter, WordEncoder(shared.value, splitter.added))
        for batch in batches:
            rows = list(table.encode_texts(batch.column(len(kept)).to_pylist()))
            yield _with_column(batch.select(kept), out_col, _lists(rows))

    source = docs.select(*kept, docs[text_col].alias("_text"))
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField(out_col, T.ArrayType(T.IntegerType()))])
    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, tokenizer_json: str, ids_col: str = "ids", out_col: str = "decoded") -> DataFrame:
    """Add the text of token ids as ``out_col``, special tokens included.

    Serves tokenizer files without a decoder, whose tokens are joined by one space. Null ids
    give an empty text; ids outside the vocabulary are left out, as the tokenizers library does.
    """
    if json.loads(tokenizer_json).get("decoder"):
        raise ValueError("this tokenizer file names a decoder of its own")
    kept = [c for c in encoded.columns if c != out_col]
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = json.loads(shared.value)
        tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        known, names = pa.array(list(tokens)), pa.array(tokens.values(), pa.string())
        for batch in batches:
            ids = batch.column(kept.index(ids_col))
            places = pc.index_in(ids.flatten().cast(known.type), value_set=known)  # null where unknown
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
            named = np.concatenate([[0], np.cumsum(places.is_valid().to_numpy(zero_copy_only=False))])[ends]
            rows = pa.ListArray.from_arrays(pa.array(named, pa.int32()), names.take(places.drop_null()))
            yield _with_column(batch, out_col, pc.binary_join(rows, " "))

    schema = T.StructType([*(encoded.schema[c] for c in kept), T.StructField(out_col, T.StringType())])
    return encoded.select(*kept).mapInArrow(run, schema)
