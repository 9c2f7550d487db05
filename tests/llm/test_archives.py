"""Web archives: both versions, any coding, damaged files, and a round trip without loss. All records are made up for the tests."""

import gzip

import pytest

from feedpulse.llm import archive_files, jobs, web_archive

HTML = "<html><head><title>Été</title></head><body><p>Seen</p><script>unclosed()".encode()


def _record(block, kind="response", version="1.0", lower=False, number=1):
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:test:{number}>", f"Content-Length: {len(block)}"]
    return (f"WARC/{version}\r\n" + "\r\n".join(x.lower() if lower else x for x in lines)).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _http(body, *headers):
    return b"HTTP/1.1 200 OK\r\n" + b"".join(h.encode() + b"\r\n" for h in headers) + b"\r\n" + body


def _chunked(body, size=7):
    parts = [body[i : i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;x=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def test_codings_are_undone_only_where_they_are():
    both = ["Transfer-Encoding: chunked", "content-encoding: GZIP"]
    for body, headers in [
        (HTML, []), (gzip.compress(HTML), both[1:]), (_chunked(HTML), both[:1]), (_chunked(gzip.compress(HTML)), both),
        (gzip.compress(HTML), both), (HTML, both), (_chunked(HTML), both),
    ]:
        status, lines, got = archive_files.http_message(_http(body, "Set-Cookie: a", "Set-Cookie: b", *headers))
        assert (status, lines, got) == ("HTTP/1.1 200 OK", ["Set-Cookie: a", "Set-Cookie: b", *headers], HTML)
    cut = _chunked(HTML)[:-9]
    assert archive_files.http_message(_http(cut, both[0]))[2] == cut
    assert archive_files.http_message(b"HTTP/1.1 304") == ("HTTP/1.1 304", [], b"")


def test_records_up_to_the_first_bad_one():
    forged = b"text\r\n\r\nWARC/1.0\r\nWARC-Type: fake\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    good = [_record(forged), _record(b"", "request", "1.1", lower=True), _record(HTML, "revisit")]
    whole = b"".join(good)
    packed = b"".join(map(gzip.compress, good))
    for content in (whole, packed, gzip.compress(whole)):
        records, complete = archive_files.split_records(content)
        assert complete and [b for _, b in records] == [forged, b"", HTML]
    for content in (whole[:-5], packed[:-30], good[0] + good[1] + b"WARC/1.0\r\nno colon\r\n\r\n", good[0] + good[1] + b"WARC/2.0\r\nContent-Length: 0\r\n\r\n\r\n\r\n", good[0] + good[1] + b"junk"):
        records, complete = archive_files.split_records(content)
        assert not complete and len(records) == 2
    assert archive_files.split_records(b"") == ([], True)


def test_streamed_archives_of_both_versions(spark, tmp_path):
    holds_version = _http(b"WARC/1.1 explained. WARC/1.0 too")
    records = [_record(_http(HTML), version="1.1", number=1), _record(holds_version, version="1.0", number=2), _record(_http(_chunked(gzip.compress(HTML)), "Transfer-Encoding: chunked", "Content-Encoding: gzip"), version="1.1", number=3)]
    (tmp_path / "ok").mkdir()
    (tmp_path / "ok" / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "ok" / "b.warc").write_bytes(b"".join(records[:2]))
    read = web_archive.read_archive(spark, str(tmp_path / "ok"))
    assert sorted(r.headers["WARC-Record-ID"] for r in read.collect()) == ["<urn:test:1>"] * 2 + ["<urn:test:2>"] * 2 + ["<urn:test:3>"]
    texts = {(r.refers_to, r.record_type): r.content for r in web_archive.derive(read).collect()}
    assert texts["<urn:test:1>", "conversion"] == texts["<urn:test:3>", "conversion"] == "Seen"
    assert texts["<urn:test:2>", "conversion"] == "WARC/1.1 explained. WARC/1.0 too"
    for i, bad in enumerate((records[0][:-20], records[0].replace(b"Content-Length: ", b"Content-Length: 1\r\nX: "))):
        (tmp_path / f"bad{i}.warc").write_bytes(bad)
        with pytest.raises(Exception, match="lacks|goes on"):
            web_archive.read_archive(spark, str(tmp_path / f"bad{i}.warc")).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_archives_round_trip(spark, data_root, folder):
    data_dir = str(data_root / folder)
    files = spark.read.parquet(f"{data_dir}/web_archives.parquet")
    want, damaged = {}, {}
    for row in files.collect():
        records, complete = archive_files.split_records(bytes(row.content))
        want |= {(row.file_id, i): block for i, (_, block) in enumerate(records, 1)}
        damaged |= {} if complete else {row.file_id: len(records)}
    got = {(r.file_id, r.record_number): r for r in jobs.rewrite_archives(spark, data_dir).collect()}
    assert got.keys() == want.keys() and len(want) > 100
    for key, block in want.items():
        row = got[key]
        if row.http_headers is None:
            assert row.body == block and row.http_status is None
        else:
            assert row.record_type == "response" and 100 <= row.http_status < 600 and block.startswith(b"HTTP/")
    assert {r.file_id: r.good_records for r in spark.read.parquet(f"{jobs.dataset_tables(spark, data_dir)}/damaged_archives").collect()} == damaged
    assert damaged


def test_empty_and_null_files(spark):
    files = spark.createDataFrame([(1, None), (2, b""), (3, b"junk")], "file_id long, content binary")
    assert [tuple(r) for r in archive_files.read_files(files).collect()] == [(3, 1, None, None)]
    assert archive_files.write_files(archive_files.read_files(files)).count() == 0
