"""Page text, archive records and vector search. All pages and vectors are made up for the tests."""

import json

import numpy as np
from pyspark.sql import functions as F

from feedpulse.llm import jobs, vector_search, web_archive
from feedpulse.llm.main_text import extract, main_text

BODY = "<p>It rained all day, and the river rose by a metre.</p><p>No.</p><p>The bridge held; people stayed &amp; watched<br>from the hill.</p>"
TEXT = "It rained all day, and the river rose by a metre. No. The bridge held; people stayed & watched from the hill."


def test_article_without_what_stands_around_it():
    around = (
        '<nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></nav>{}<aside>Read this too, please.</aside>'
        '<div class="ad">Buy two, get one.</div><div id="comments"><article><p>I saw it too, and it was very loud there.</p></article></div>'
        '<form>Your name, please: <input></form><footer>&copy; All of it.</footer><script>var a = "<p>no</p>";</script>'
    )
    for holder in ("<article><h1>High  water</h1>{}</article>", '<div class="page-body"><h1>High water</h1>{}</div>', "<main><section><h1>High water</h1>{}</section></main>"):
        page = "<html><head><title>High water</title><style>p{}</style></head><body>" + around.replace("{}", holder.replace("{}", BODY))
        assert main_text(page) == "High water " + TEXT
    assert main_text("<article><p><b>One, two.<br><p>Three<b>four</b>.</p><table><tr><td>5</td><td>6</td></table></article>") == "One, two. Threefour . 5 6".replace("four .", "four.")
    assert [main_text(x) for x in (None, "", "<p>", "plain", "<!-- a", "<article>&nbsp;</article>")] == ["", "", "", "plain", "", ""]
    assert main_text("<div>" * 20000 + "deep.") == "deep."


def test_wrappers_of_the_whole_page_are_kept():
    menu = '<div class="menu"><a href="/">Home</a></div>'
    for wrap in ('<form action="/">{}<select><option>One, two.</select></form>', '<article class="post category-social">{}</article>', '<div id="content-sidebar-wrap">{}</div>', '<div class="sidebar">{}</div>'):
        assert main_text("<body>" + wrap.replace("{}", menu + f"<div>{BODY}</div>")) == TEXT


def test_named_parts_are_left_out_however_long_they_are():
    long = "<p>Please tell us, in your own words, what you think of this service.</p>" * 30
    parts = [f'<div class="{name}">{{}}</div>' for name in ("comments-area", "comment-list", "cookie-banner", "site-footer", "share-buttons", "related-posts", "ad-slot", "x site_sidebar")]
    parts += ["<form>{}<label>Your name, please.</label><input></form>", "<div hidden>{}</div>", '<section style="display: none">{}</section>']
    for part in parts:
        for text in ("<p>Short, too.</p>", long):
            assert main_text(f"<body><div class='post no-sidebar'>{BODY}</div>{part.replace('{}', text)}") == TEXT, part
    assert main_text(f"<body><form><h1>High water</h1><label>Find, now:</label><div>{BODY}</div></form>") == "High water " + TEXT
    inline = BODY.replace("held;", 'held;<span class="ad"> Buy <span>two</span>, now!</span><span hidden>no</span>')
    assert main_text(f"<body><div>{inline}</div>") == TEXT


def test_comment_marks_inside_scripts_and_attributes():
    for start in ("<script><!-- var a = 1;</script>", "<style><!-- p {}</style>", '<div title="<!--"></div>'):
        assert main_text(f"<body>{start}<div>{BODY}</div>") == TEXT
    assert main_text(f"<body><div>{BODY}</div><!-- <p>Never, ever.</p>") == TEXT


def test_page_job(spark, data_root):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").collect()}
    rows = jobs.page_texts(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) > 0 for r in rows)
    assert extract(spark.createDataFrame([(None, 5)], "html string, text int")).collect()[0].text == ""


def test_derived_records_refer_to_their_response(spark, scratch):
    page = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\n\r\n<title>A&amp;b</title><script>x</script><p>Caf\xe9 <b>no</b>ir<p>Two<a href='/x?a=1&amp;b=2'>!</a>"
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://a.example/", "WARC-Payload-Digest": "sha1:ABC"}
    rows = [(source, page), ({"WARC-Type": "request"}, b"x"), ({"WARC-Type": "response"}, None), (None, None)]
    derived = web_archive.derive(spark.createDataFrame(rows, web_archive.RECORD_SCHEMA))
    got = {(r.record_type, r.refers_to): r for r in derived.collect()}
    assert set(got) == {(k, i) for k in ("metadata", "conversion") for i in ("<urn:uuid:1>", None)}
    assert got["conversion", "<urn:uuid:1>"].content == "Café noir\nTwo!" and got["conversion", None].content == ""
    facts = json.loads(got["metadata", "<urn:uuid:1>"].content)
    assert facts["source-headers"] == source and facts["title"] == "A&b" and facts["links"] == ["/x?a=1&b=2"]
    web_archive.write_archive(derived, f"{scratch}/archive")
    read = web_archive.read_archive(spark, f"{scratch}/archive").collect()
    assert {(r.headers["WARC-Record-ID"], r.content.decode()) for r in read} == {(r.record_id, r.content) for r in got.values()}


def test_recall_and_exact_scores(spark, data_root):
    folder = f"{data_root}/sf0.1"
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    ids, points = table.vec_id.to_numpy(), np.stack(table.embedding).astype(float)
    found = {}
    for r in jobs.nearest_vectors(spark, folder).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    assert set(found) == {i for i in ids if i % 20 == 0}
    for query, rows in found.items():
        scores = points @ points[ids == query][0]
        assert [r for r, _, _ in sorted(rows)] == list(range(1, 21))
        assert all(abs(scores[ids == v][0] - s) < 1e-12 for _, v, s in rows)
        best = [i for i in ids[np.argsort(-scores)][:21] if i != query][:20]
        hits += len(set(best) & {v for _, v, _ in rows})
    assert hits >= 0.95 * 20 * len(found)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [3.0, 1.0]), (6, [3.0, 1.0]), (7, [1.0, 1.0, 1.0]), (None, [1.0, 1.0]), (8, [-1.0, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest(vectors, F.col("vec_id") % 5 == 0, k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(0, 5, 3.0), (0, 6, 3.0), (0, 8, -1.0), (5, 6, 10.0), (5, 0, 3.0), (5, 8, -2.5)]
    assert vector_search.nearest(vectors.limit(0), F.lit(True)).count() == 0
