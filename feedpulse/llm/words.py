"""The words a tokenizer file cuts texts into, and tables that encode each distinct word once.

Serves tokenizer files that compose and lower-case a text, cut it by one pattern and drop the
white space between the matches: no token then crosses a word's border, and a text's ids are
its words' ids in a row.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

#: Words remembered before a task starts afresh, which bounds a worker's memory, not its output.
REMEMBERED_WORDS = 400_000

# In texts of plain characters alone, lower-casing and letter classes are the same in every
# Unicode version and composing changes nothing; other texts go through the library's own rules.
_NOT_PLAIN = re.compile(r"[^\x00-\x1b\x20-ɏ‐-‧€]")


def _plain_class(kind: str) -> str:
    """The plain characters of a general category, as the inside of a character class."""
    return re.escape("".join(chr(i) for i in range(0x250) if unicodedata.category(chr(i))[0] == kind))


class WordSplitter:
    """Cuts texts into the words of a tokenizer file. Added tokens written out in a text are words of their own."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        cuts = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if steps != ["NFC", "Replace", "Lowercase"] or not (cuts[0].get("type"), cuts[0].get("invert")) == ("Split", True):
            raise ValueError("the tokenizer file must compose, lower-case and cut texts by one pattern")
        pattern = cuts[0]["pattern"]["Regex"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self._find = re.compile(pattern.replace(r"\p{L}", _plain_class("L")).replace(r"\p{N}", _plain_class("N"))).findall
        self._normalizer, self._split = Tokenizer.from_str(tokenizer_json).normalizer, Split(Regex(pattern), "removed", invert=True)

    def split(self, text: str | None) -> list[str]:
        if not text:
            return []
        special = any(token in text for token in self.added)
        if not special and not _NOT_PLAIN.search(text):
            return self._find(text.lower())
        words: list[str] = []
        for part in self._added.split(text) if special else [text]:
            if part in self.added:
                words.append(part)
            elif part:
                words += [w for w, _ in self._split.pre_tokenize_str(self._normalizer.normalize_str(part))]
        return words


class WordTable:
    """Maps the words of texts to what ``encode`` makes of them, encoding each distinct word once."""

    def __init__(self, splitter: WordSplitter, encode: Callable[[list[str]], Iterable[bytes]], remembered: int = REMEMBERED_WORDS):
        self._splitter, self._encode, self._remembered = splitter, encode, remembered
        self._known: dict[str, bytes] = {}

    def encode_texts(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's encoded words in a row (null: none).

        Texts are taken in small groups: new words are encoded many at a time, while only one
        group's words are held.
        """
        for at in range(0, len(texts), 256):
            group = [self._splitter.split(t) for t in texts[at : at + 256]]
            if len(self._known) > self._remembered:
                self._known = {}
            new = list(set().union(*group).difference(self._known))
            self._known.update(zip(new, self._encode(new)))
            known = self._known.__getitem__
            for words in group:
                yield b"".join(map(known, words))
