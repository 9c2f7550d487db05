"""The corpus pipeline end to end. Texts are those of the test tables."""

import re

import corpus_pipeline


def test_each_stage_acts_on_what_the_last_one_kept(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        rows[name] = docs.collect()
        assert rows[name] and (docs.columns == columns or name == "token ids")
    good, single, clean, mixed, encoded = rows.values()
    assert len(good) > len(single) == len(clean) and len(mixed) == len(encoded)
    assert len({r.doc_id for r in single}) == len(single)
    assert any("@" in r.text for r in single) and not any(re.search(r"\w@\w+\.\w", r.text) for r in clean)
    assert all(r.n_chars == len(r.text) for r in clean) and {r.doc_id for r in mixed} <= {r.doc_id for r in clean}
    assert all(r.ids for r in encoded)
