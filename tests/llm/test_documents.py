"""Document quality and near-duplicates against plain Python versions. All texts are made up for the tests."""

import random
import re
from collections import Counter

import xxhash

from feedpulse.llm import jobs
from feedpulse.llm.near_duplicates import close_links, drop_near_duplicates, near_duplicates
from feedpulse.llm.components import components
from feedpulse.llm.quality import quality

WORD = r"[^\x20\x09-\x0D]+"


def plain_statistics(text):
    words = re.findall(WORD, text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def statistics(r):
    return r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed


def test_statistics_match_plain_python(spark, data_root):
    rng = random.Random(3)
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    texts += [None, "", " \n\t\x0b", "a", "a " * 40, "x\ny\nx\n\n\nx", "😀 é\x85é\xa0b | > *"]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_words int, text string")  # a column that clashes is replaced
    rows = quality(docs).collect()
    assert Counter(map(statistics, rows)) == Counter(map(plain_statistics, texts))


def test_lines_are_cleaned_before_documents_are_judged(spark):
    good = "The morning was calm and nobody spoke of the storm.\nBy noon the boats had left, and only gulls stayed behind.\nWe ate late."
    menu = "Home | News | Sport | Weather | Travel | Money | Food | Music | Films | Books | Games | Shop | Help | About | Jobs | More. | All | End | Top | Up"
    noise = " ".join(f"{w}&&& {w}ing***" for w in good.split())
    rows = spark.createDataFrame([(1, good + "\nAll rights reserved."), (2, menu), (3, noise)], "doc_id long, text string")
    got = {r.doc_id: r for r in quality(rows).collect()}
    assert (got[1].kept, got[1].clean_text) == (True, good)
    assert not got[2].kept and not got[3].kept and not got[2].base_failed


def test_verdicts_agree_with_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.document_quality(spark, folder).where("not base_failed").join(labels, "doc_id").select("quality", "kept").collect()
    assert sum(r.kept == bool(r.quality) for r in rows) >= 0.97 * len(rows)


def plain_fingerprint(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """prints: (doc_id, fingerprint). The smallest doc_id reachable over links of at most two bits."""
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((d for (d, _), h in zip(prints, group) if h == g and d is not None), default=None) for g in group}
    return [least[g] for g in group]


def test_groups_match_brute_force(spark, data_root):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    rows += [(9001, None), (9002, ""), (None, " "), (9003, "Two words"), (9004, "two WORDS"), (9004, "two WORDS"), (None, "É é x"), (9005, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    prints = [(d, plain_fingerprint(t)) for d, t in rows]
    expected = Counter((d, f"{f:016x}", c) for (d, f), c in zip(prints, plain_components(prints)))
    assert Counter(map(tuple, near_duplicates(docs).collect())) == expected
    kept = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    groups = {(c, None if c is not None else f) for _, f, c in expected}
    assert len(kept) == len(groups) and {k for k in kept if k is not None} == {c for c, _ in groups if c is not None}


def test_crowded_blocks_lose_no_link(spark):
    rng = random.Random(8)
    base = rng.getrandbits(64)
    values = {base}
    while len(values) < 150:
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values |= {rng.getrandbits(64) for _ in range(50)}
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    bits = spark.createDataFrame([(v,) for v in signed], "bits long")
    parts = []
    for pairs_up_to in (1000, 3):
        root = {r.node: r.root for r in components(close_links(bits, 2, pairs_up_to)).collect()}
        groups = {}
        for v in signed:
            groups.setdefault(root.get(v, v), set()).add(v)
        parts.append({frozenset(g) for g in groups.values()})
    expected = plain_components([(i, v % (1 << 64)) for i, v in enumerate(signed)])
    assert parts[0] == parts[1] == {frozenset(v for v, e in zip(signed, expected) if e == c) for c in expected}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    assert drop_near_duplicates(docs).count() == 0
    assert quality(docs).count() == 0
