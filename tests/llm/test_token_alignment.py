"""Alignment of two tokenizers against a plain version that encodes every text whole. Odd texts are made up."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedpulse.llm import jobs, token_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _brute(rows, files):
    a_lib, b_lib = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_lib.encode_special_tokens = True
    letters = token_alignment._byte_letters()
    aligned = []
    for doc_id, text in rows:
        a = a_lib.encode(" " + (text or ""), add_special_tokens=False)
        b = b_lib.encode(text or "")
        a_bytes = [bytes(letters[c] for c in t) for t in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_lib.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, b_lib.id_to_piece(b))]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            aligned.append((doc_id, 0, 0, [], []))
            continue
        ends = lambda parts: list(accumulate(map(len, parts)))
        at_b = {end: j for j, end in enumerate(ends(b_bytes))}
        shared = [(i, at_b[end]) for i, end in enumerate(ends(a_bytes)) if end in at_b]
        groups = [(a.ids[i0:i + 1], b[j0:j + 1]) for (i, j), (i0, j0) in zip(shared, [(0, 0), *((i + 1, j + 1) for i, j in shared)])]
        aligned.append((doc_id, len(a.ids), len(b), groups, [(a.ids[i], b[j]) for i, j in shared]))
    counts = Counter(link for *_, links in aligned for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for doc_id, n_a, n_b, groups, links in aligned:
        listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = hashlib.sha256(listed.encode()).hexdigest() if listed else ""
        yield doc_id, n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest


ODD = [
    None, "", " ", "  ", "\n", "a", " a", "a  b", "a   b", "a \n b", "a\n b", "a\n  b", "a\t \tb", "tail ", "tail  ", "tail\n", "tail \n",
    "<|endoftext|> and <s> </s> <unk> <0x41>", "▁ marked ▁▁ words", "don't can't WE'LL", "naïve Éa 日本語 🙂🙂 é ﬁ ½", "\x00\x01 \x85 \xa0 　 x",
    "12345 1,000.50 a+b==c //x", "x" * 3000, "word " * 3000 + "end", "a  b", "a  b", "\r\n \r\nq",
]


def test_odd_and_random_texts(spark, files, monkeypatch):
    rng = random.Random(7)
    texts = ODD + ["".join(rng.choices("ab \n\t'sé日🙂▁<|>1.  ", k=rng.randrange(1, 30))) for _ in range(400)]
    rows = [(i % 300, t) for i, t in enumerate(texts)] + [(None, "no number"), (5, "again"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS groups", "1 AS counts").repartition(3)
    got = jobs.align_tokenizers(docs)
    assert Counter(map(tuple, got.collect())) == Counter(_brute(rows, files))
    assert jobs.align_tokenizers(docs.limit(0)).count() == 0


def test_counts_survive_forgetting(spark, files, data_root, monkeypatch):
    table = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).select("doc_id", "text")
    rows = [tuple(r) for r in table.collect()]
    assert Counter(map(tuple, jobs.align_tokenizers(table).collect())) == Counter(_brute(rows, files))
    monkeypatch.setattr(token_alignment, "REMEMBERED_WINDOWS", 50)
    aligner = token_alignment.Aligner(open(files[0], encoding="utf-8").read(), open(files[1], "rb").read())
    total = Counter()
    for text in [t for _, t in rows][:40]:
        list(aligner.texts([text]))
        if aligner.full():
            total.update(dict(zip(*map(list, aligner.counts()))))
            aligner.forget()
    total.update(dict(zip(*map(list, aligner.counts()))))
    assert sum(total.values()) == sum(r[4] for r in _brute(rows[:40], files))
