"""ARC to WARC: a round trip over hand-made archives of both versions."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from chairside.llm.web_archives import convert, read_arc, read_warc, write_warc

FIELDS = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length",
}


def archive(version, records):
    """An ARC file of made-up records ``(url, block)``."""
    about = f"{version} 0 Test\n{FIELDS[version]}\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 19970101000000 text/plain %d\n" % len(about) + about + b"\n"
    between = "" if version == 1 else "200 - - 0 t.arc "
    for url, block in records:
        out += f"{url} 192.0.2.7 19970203040506 text/html {between}{len(block)}\n".encode() + block + b"\n"
    return out


def web(payload):
    return b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload


PAYLOADS = [b"<p>one</p>", b"", b"two\r\n\r\nWARC/1.1\r\n\r\n", "drei ü\n\n".encode(), b"<p>one</p>", b"", b"x" * 100_000]


def test_round_trip(spark, scratch):
    first = archive(1, [(f"http://a/{i}", web(p)) for i, p in enumerate(PAYLOADS)])
    second = archive(2, [("http://b/with space", web(PAYLOADS[0])), ("dns:b", b"192.0.2.9\n")])
    files = [("a.arc", first), ("b.arc.gz", gzip.compress(second)), ("none", None), ("empty", b"")]
    table = spark.createDataFrame([(p, None if c is None else bytearray(c), "clash") for p, c in files],
                                  "path string, content binary, uri string")
    write_warc(convert(table), f"{scratch}/warc", F.col("uri"))
    got = {r.uri: r for r in read_warc(spark, f"{scratch}/warc").collect()}
    wanted = {f"http://a/{i}": p for i, p in enumerate(PAYLOADS)} | {"http://b/with space": PAYLOADS[0], "dns:b": b"192.0.2.9\n"}
    assert got.keys() == wanted.keys()
    for uri, payload in wanted.items():
        r, holder = got[uri], min(u for u, p in wanted.items() if p == payload)
        assert (r.n_bytes, r.digest) == (len(payload), b32encode(sha1(payload).digest()).decode())
        assert r.date == "1997-02-03T04:05:06Z" and r.record_id.startswith("urn:uuid:")
        if holder == uri:
            assert r.type == ("resource" if uri == "dns:b" else "response") and bytes(r.payload) == payload
        else:
            assert (r.type, r.refers_to, r.payload) == ("revisit", got[holder].record_id, None)


def test_cut_off_archive_fails():
    with pytest.raises(ValueError):
        list(read_arc("t.arc", archive(1, [("http://a/", web(b"text"))])[:-4]))


def test_no_archives(spark):
    assert convert(spark.createDataFrame([], "path string, content binary")).count() == 0
