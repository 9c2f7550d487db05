"""Byte-pair encoding and token files against the tokenizers library. All texts are made up for the tests."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm import bpe, jobs, token_files
from feedpulse.llm.words import WordSplitter, WordTable

ODD = [
    None, "", "   ", "\n\t", "It's THE end<|endoftext|> of it ½ ٣ 漢字 café café \x1c a\xa0b", "a" * 500, "!" * 300,
    "ΣΑΣ İstanbul ǅ", "😀👩‍👩 naïve", "<|startoftext|><|endoftext|>", "the " * 3000,
]


@pytest.fixture(scope="module")
def rules():
    return jobs.tokenizer_json()


def expected(rules, text):
    return Tokenizer.from_str(rules).encode(text or "", add_special_tokens=False).ids


def test_trie_matches_the_library_on_random_words(rules):
    rng = random.Random(5)
    splitter = WordSplitter(rules)
    table = WordTable(splitter, bpe.WordEncoder(rules, splitter.added))
    library = Tokenizer.from_str(rules)
    alphabet = "aabeinghtrsé'1!,. ñ漢́<|>"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(2000)]
    for text, raw in zip(texts, table.encode_texts(texts)):
        assert np.frombuffer(raw, "<i4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_encode_and_decode_odd_texts(spark, rules):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(ODD)] + [(None, "the", None)] * 2, "doc_id long, text string, ids string")
    rows = bpe.decode(bpe.encode(docs, rules), rules).collect()
    assert len(rows) == len(ODD) + 2
    library = Tokenizer.from_str(rules)
    for row in rows:
        ids = expected(rules, "the" if row.doc_id is None else ODD[row.doc_id])
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_decode_unknown_and_missing_ids(spark, rules):
    library = Tokenizer.from_str(rules)
    lists = [[5, 10**6, 6, 2], None, [], [-1], [7, None]]
    encoded = spark.createDataFrame(list(enumerate(lists)), "n int, ids array<long>").coalesce(1)
    decoded = {r.n: r.decoded for r in bpe.decode(encoded, rules).collect()}
    assert decoded == {
        n: library.decode([i for i in ids or [] if i is not None and i >= 0], skip_special_tokens=False) for n, ids in enumerate(lists)
    }


def test_encode_documents_job(spark, rules, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.encode_documents(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows[:60]:
        ids = expected(rules, texts[r.doc_id])
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


@pytest.mark.parametrize("n", [1, 5, token_files.LANES, 3 * token_files.LANES + 7, token_files.LANES * token_files.STEPS + 1])
def test_coded_block_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.3, n) % 5000
    table = token_files.FrequencyTable.from_counts(*np.unique(ids, return_counts=True))
    assert table.frequencies.sum() == 1 << token_files.TOTAL_BITS and table.frequencies.min() >= 1
    block = token_files.encode_block(ids, table) | {"lengths": [n], "start": 0}
    assert (token_files.decode_block(block, table) == ids).all()
    last = len(block["places"]) - 1
    assert (token_files.decode_part(block, last, n, table) == ids[last * token_files.STEPS * token_files.LANES :]).all()


def test_damaged_block_is_noticed():
    ids = np.arange(5000)
    table = token_files.FrequencyTable.from_counts(*np.unique(ids, return_counts=True))
    block = token_files.encode_block(ids, table) | {"lengths": [5000]}
    block["code"] = block["code"][:-1] + bytes([block["code"][-1] ^ 1])
    with pytest.raises(token_files.DamagedBlock):
        token_files.decode_block(block, table)


def test_stored_corpus_round_trip(spark, rules, scratch):
    rows = [(i * 7 % 11, t, 0) for i, t in enumerate(ODD)] + [(None, "the", 1), (3, "the", 1), (3, "the", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    token_files.write_corpus(docs, f"{scratch}/corpus", rules, end_id=2)
    got = token_files.read_corpus(spark, f"{scratch}/corpus").orderBy("start").collect()
    ids = {(d, tuple([*expected(rules, t), 2])) for d, t, _ in rows}
    read = [tuple(np.frombuffer(r.ids, "<u4").tolist()) for r in got]
    assert len(got) == len(rows) and {(r.doc_id, i) for r, i in zip(got, read)} == ids
    assert [r.start for r in got] == np.cumsum([0, *map(len, read)])[:-1].tolist()
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)


def test_empty_corpus(spark, rules, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_corpus(docs, f"{scratch}/none", rules, end_id=2)
    assert token_files.read_corpus(spark, f"{scratch}/none").count() == 0
    assert bpe.encode(docs, rules).count() == 0


def test_store_token_ids_job(spark, rules, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    start = 0
    for r in jobs.store_token_ids(spark, folder).orderBy(F.col("doc_id")).collect():
        ids = [*expected(rules, texts[r.doc_id]), 2]
        assert (r.start, r.n_tokens) == (start, len(ids))
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
