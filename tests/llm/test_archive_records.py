"""All responses in these tests are made up."""

import gzip

from ordermart.llm.archive_records import derive_records, digest, split_response, unpacked

SHAPE = "record_id string, target_uri string, warc_date string, block_digest string, block binary, record string"
HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nETag: \"7\"\r\n"


def test_two_linked_records(spark):
    page = "<title>Über</title><p>Grüße <a href='/x?a=1'>hier</a></p>".encode("latin-1")
    rows = [("<urn:a>", "http://example.com/p", "2024-01-01T00:00:00Z", "sha1:SOURCE", HEAD + b"\r\n" + page, None)]
    meta, text = sorted(derive_records(spark.createDataFrame(rows, SHAPE)).collect(), key=lambda r: r.warc_type, reverse=True)
    assert (meta.warc_type, text.warc_type) == ("metadata", "conversion")
    assert meta.refers_to == text.refers_to == "<urn:a>" and meta.record_id != text.record_id
    assert bytes(text.block).decode() == "Grüße hier"
    about = bytes(meta.block).decode()
    for line in ("source-block-digest: sha1:SOURCE", f"source-payload-digest: {digest(page)}", 'http-etag: "7"', "title: Über", "outlink: http://example.com/x?a=1"):
        assert line + "\r\n" in about
    head, _, rest = bytes(text.record).partition(b"\r\n\r\n")
    assert b"WARC-Refers-To: <urn:a>" in head and rest == bytes(text.block) + b"\r\n\r\n"
    assert f"Content-Length: {len(text.block)}".encode() in head


def test_all_headers_are_kept_in_order(spark):
    head = b"HTTP/1.1 302 Found\r\nLocation: /new\r\nSet-Cookie: a=1\r\nLink: </x>;\r\n  rel=next\r\nSet-Cookie: b=2\r\nContent-Length: 0\r\n\r\n"
    rows = [("<urn:a>", "http://example.com/p", None, None, head, None)]
    about = next(bytes(r.block).decode() for r in derive_records(spark.createDataFrame(rows, SHAPE)).collect() if r.warc_type == "metadata")
    assert [line for line in about.split("\r\n") if line.startswith("http-")] == [
        "http-status: HTTP/1.1 302 Found",
        "http-location: /new",
        "http-set-cookie: a=1",
        "http-link: </x>; rel=next",
        "http-set-cookie: b=2",
        "http-content-length: 0",
    ]


def test_codings_are_undone():
    packed = gzip.compress(b"hello")
    parts = b"%x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (5, packed[:5], len(packed) - 5, packed[5:])
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    _, headers, payload = split_response(head + parts)
    assert payload == packed and unpacked(headers, payload) == b"hello"
    _, headers, payload = split_response(head.replace(b"chunked", b"x") + b"plain")
    assert unpacked(headers, payload) == b"plain"


def test_compressed_pages_and_images(spark):
    packed, image = gzip.compress(b"<p>hello</p>", mtime=0), bytes(range(256)) * 8
    heads = [b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: gzip\r\n\r\n", b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n"]
    rows = [(f"<urn:{i}>", None, None, None, head + body, None) for i, (head, body) in enumerate(zip(heads, (packed, image)))]
    got = {(r.refers_to, r.warc_type): bytes(r.block).decode() for r in derive_records(spark.createDataFrame(rows, SHAPE)).collect()}
    assert sorted(got) == [("<urn:0>", "conversion"), ("<urn:0>", "metadata"), ("<urn:1>", "metadata")]
    assert got["<urn:0>", "conversion"] == "hello"
    for i, payload in enumerate((packed, image)):
        assert f"source-payload-digest: {digest(payload)}\r\n" in got[f"<urn:{i}>", "metadata"]


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, None), ("<urn:b>", "http://[bad", None, None, b"no headers", "x")] * 2
    got = derive_records(spark.createDataFrame(rows, SHAPE)).collect()
    assert len(got) == 8 and len({r.record_id for r in got}) == 4
    assert derive_records(spark.createDataFrame([], SHAPE)).collect() == []
