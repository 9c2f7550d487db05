"""Source mixing and personal data against plain Python versions. All texts, addresses and numbers are made up for the tests."""

import hashlib
import random
import re
import time

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from feedpulse.llm import jobs, personal_data, source_mix


def plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, targets = 1.5 * sum(sizes.values()), {}
    while True:
        share = {s: left * weights[s] / sum(weights[o] for o in order if o not in targets) for s in order if s not in targets}
        over = [s for s in share if share[s] > 2 * sizes[s]]
        if not over:
            return targets | share
        for s in over:
            targets[s] = 2 * sizes[s]
            left -= targets[s]


def check_mix(rows, slack):
    sizes = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    targets = plain_targets(sizes)
    for s in sizes:
        own = [r for r in rows if r.source == s]
        assert all(r.source_size == sizes[s] and r.target == pytest.approx(targets[s]) and len(r.shards) <= 2 for r in own)
        assert abs(sum(r.size * len(r.shards) for r in own) - targets[s]) <= slack(s, own)


def test_targets_are_met(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    for block_words in (1 << 18, 3000):
        rows = source_mix.plan_mix(docs, 16, block_words).select("doc_id", "source", "size", "source_size", "target", "shards").collect()
        check_mix(rows, lambda s, own: 0.02 * own[0].target + 20)
        assert sorted(map(str, rows)) == sorted(map(str, source_mix.plan_mix(docs, 16, block_words).select(*rows[0].__fields__).collect()))
    shards = [s for r in rows for s in r.shards]
    assert set(shards) == set(range(16))


def test_gap_beside_a_long_document_is_filled(spark):
    # the source takes half of its words in the last pass; its long document fills a block of its own
    for long_id in range(3):
        rows = [(i, "a", "w " * (4000 if i == long_id else 7 + i % 5)) for i in range(900)]
        docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
        check_mix(source_mix.plan_mix(docs, 4, 1000).collect(), lambda s, own: 11)


def test_odd_rows_are_mixed(spark):
    rows = [(1, None, "a b c", 5), (None, "x", None, 5), (None, "x", "a b", 5), (2, "x", "", 5), (3, "é", "w " * 500, 5), (3, "é", "w " * 500, 5), (4, "", "b " * 40, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    planned = source_mix.plan_mix(docs).collect()
    assert len(planned) == len(rows)
    check_mix(planned, lambda s, own: max(r.size for r in own) * 2)
    mixed = source_mix.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.shards) for r in planned)
    assert source_mix.mix(docs.limit(0)).count() == 0


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, good) in rules.items() for m in re.finditer(p, text or "") if good(m[0])]


ODD = [
    None, "", "a@b.c_x@d.e y@z.w@q.r", "1.2.3.4.5.6.7.8 999.1.1.1 0255.01.1.1", "4111 1111 1111 1111 4111-1111-1111-1112", "é😀 +1 (437) 555-0689.",
    "+44 20 7946 0958 +1", "7" * 20000, "x" * 50000 + "@", "+1" + " 5" * 3000, "a@b", "@.@.@", "first.last@mail.example.com",
]


def test_strict_spans_match_plain_python(spark, data_root):
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    for r in personal_data.find(docs, None).collect():
        assert [(s.kind, s.start, s.end) for s in r.base_spans] == plain_spans(texts[r.doc_id]), texts[r.doc_id]


def test_rules_score_as_the_fitted_trees(spark):
    rng, names = random.Random(3), personal_data.FEATURES
    rows = [tuple(float(rng.randrange(20)) for _ in names) for _ in range(400)]
    table = spark.createDataFrame([(*r, float(r[0] + r[3] > 18 or r[5] == 4)) for r in rows], [*names, "label"]).coalesce(1)
    points = VectorAssembler(inputCols=list(names), outputCol="features").transform(table)
    fitted = GBTClassifier(maxIter=5, maxDepth=4, seed=1).fit(points)
    rules = personal_data.CandidateModel(personal_data.rules_of(fitted), 0.5)
    both = fitted.transform(points).select(vector_to_array("probability")[1], rules.score({k: F.col(k) for k in names})).collect()
    assert len({round(a, 6) for a, _ in both}) > 5 and all(abs(a - b) < 1e-9 for a, b in both)


def test_model_does_not_depend_on_partitions(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    assert personal_data.train(docs, sample_documents=300) == personal_data.train(docs.repartition(7), sample_documents=300)


def test_long_texts_full_of_numbers(spark):
    # numbers and addresses are made up for the test
    units = ["12, 34, 5678901 x. ", "+1 (202) 555-0143, ", "jo@example.org or 7 "]
    docs = spark.createDataFrame([(i, unit * (1_000_000 // len(unit))) for i, unit in enumerate(units)], "doc_id long, text string")
    began = time.monotonic()
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, personal_data.CandidateModel([(1.0, [-1.0])], 0.5)).collect()}
    assert time.monotonic() - began < 100
    expected = [units[0], "[phone], ", "[email] or 7 "]
    assert all(clean[i] == new * (1_000_000 // len(old)) for i, (old, new) in enumerate(zip(units, expected)))


def test_candidates_beside_strict_finds(spark):
    every = personal_data.CandidateModel([(1.0, [1.0])], 0.5)  # accepts whatever is proposed
    # numbers are made up for the test; other columns may have any name
    text = "é 10.0.0.1 437-555-0689 or +1 (437) 555-0689, 4375550"
    row = spark.createDataFrame([(text, "a", "b", "c")], "text string, spans string, more string, row string")
    found = personal_data.find(row, every).first()
    assert [s.found for s in found.spans] == ["10.0.0.1", "437-555-0689", "+1 (437) 555-0689", "4375550"]
    assert tuple(personal_data.redact(row, every).first()) == ("é [ip] [phone] or [phone], [phone]", "a", "b", "c")


def test_spans_are_added_to_strict_ones(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    model = personal_data.train(docs)
    assert model is not None and len(model.trees) == 8
    extra = spark.createDataFrame([(1, "Write to jo.doe77@mail7.example.com, or call +1 (437) 555-0689 now."), (2, "Nothing here in 2024.")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find(extra, model).collect()}
    assert [s.kind for s in found[1].base_spans] == ["email", "phone"] and not found[2].spans
    assert set(found[1].base_spans) <= set(found[1].spans)
    clean = {r.doc_id: r.text for r in personal_data.redact(extra, model).collect()}
    assert clean == {1: "Write to [email], or call [phone] now.", 2: "Nothing here in 2024."}


def test_looser_forms_are_found_and_redacted(spark, data_root):
    # addresses and numbers are made up for the test
    texts = {
        "Please call (437) 555-0689 before noon.": "Please call [phone] before noon.",
        "Ask for Jo at 437-555-0689, any day.": "Ask for Jo at [phone], any day.",
        "Write to jo.doe [at] mail.example.org, please.": "Write to [email], please.",
        "Write to jo.doe(at)example.org.": "Write to [email].",
        "The number 6844976499621582 is no card, and 2024-06-22 10:30 is a date.": None,
        'Its token = "681c09b8e90e7e8c9575180f595f" stays.': None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # a corpus with strict finds of its own, one that holds loose forms only, and one with neither
    for corpus in (spark.read.parquet(f"{data_root}/sf0.1/documents.parquet"), docs, docs.where("doc_id > 3")):
        clean = {r.doc_id: r.text for r in personal_data.redact(docs, personal_data.train(corpus)).collect()}
        assert clean == {i: expected or text for i, (text, expected) in enumerate(texts.items())}


def test_personal_data_job(spark, data_root):
    rows = jobs.personal_data_spans(spark, f"{data_root}/sf0.001").collect()
    assert sum(r.n_email + r.n_phone + r.n_card + r.n_ip for r in rows) > 0
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    assert len(rows) == len(texts)
    for r in rows:
        strict = [f"{kind}:{start}:{end}" for kind, start, end in plain_spans(texts[r.doc_id])]
        assert r.base_sha256 == hashlib.sha256(",".join(strict).encode()).hexdigest() and set(strict) <= set(r.spans.split(",")) | {""}
    assert personal_data.train(spark.createDataFrame([], "doc_id long, text string")) is None
