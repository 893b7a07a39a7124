"""Pages and archives as they are found on the web. All of them are made up for the tests."""

import base64
import gzip
import hashlib
import time

import pytest

from starload.llm.html_blocks import leaf_blocks
from starload.llm.main_text import fit_labeller
from starload.llm.page_layouts import LAYOUTS, labelled_pages
from starload.llm.warc import chunked, read_archives


def _texts(html):
    return [b.text for b in leaf_blocks(html)]


def test_scripts_never_show_and_formulas_stay():
    assert _texts("<script src=/js/>var x=1;</script><p>text<style/>p {}</style>") == ["text"]
    assert _texts("<p>if <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> then<svg/> so") == ["if x=2 then so"]
    assert _texts("<p>a < b <!-- cut > off") == ["a < b"]
    assert _texts("<p>last words</p> and <more") == ["last words", "and <more"]


@pytest.mark.parametrize("piece", ["<a ", "<!", "<script></script ", "<div class='one two'>x", "</div><p>", "<a href=\"x"])
def test_broken_pages_take_linear_time(piece):
    def seconds(count):
        start = time.process_time()
        leaf_blocks(piece * count)
        return time.process_time() - start

    assert seconds(80_000) < 8 * seconds(20_000) + 0.5


def test_labeller_reads_layouts_it_never_saw():
    right = found = wanted = 0
    for layout in LAYOUTS:
        labeller = fit_labeller(labelled_pages(120, layouts=[other for other in LAYOUTS if other != layout]), rounds=60)
        for html, main in labelled_pages(20, seed=9, layouts=[layout]):
            blocks = leaf_blocks(html)
            kept = [b.text for b, good in zip(blocks, labeller.main_blocks(blocks), strict=True) if good]
            right += len(set(kept) & set(main))
            found, wanted = found + len(kept), wanted + len(set(main))
    assert right / found > 0.85 and right / wanted > 0.75


def _record(kind, block, number, **fields):
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{number}>", f"Content-Length: {len(block)}"]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in fields.items()]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def _sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _archive(spark, scratch, *records):
    with open(f"{scratch}/crawl.warc.gz", "wb") as file:
        file.write(b"".join(records))
    return read_archives(spark.createDataFrame([(f"file://{scratch}/crawl.warc.gz",)], "file string"))


def test_common_archives_can_be_read(spark, scratch):
    ok, coded = b"HTTP/1.1 200 OK\r\n\r\n", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    part = {"WARC_Segment_Origin_ID": "<urn:9>", "WARC_Segment_Number": 2, "WARC_Segment_Total_Length": 8}
    rows = _archive(
        spark, scratch,
        _record("warcinfo", b"software: x", 0),
        _record("request", b"GET / HTTP/1.1\r\n\r\n", 1, WARC_Target_URI="a", WARC_Payload_Digest=_sha1(b"?")),
        _record("response", ok + b"one", 2, WARC_Target_URI="a", WARC_Payload_Digest=_sha1(b"one")),
        _record("response", coded + chunked(b"two"), 3, WARC_Target_URI="b", WARC_Payload_Digest=_sha1(chunked(b"two"))),
        _record("response", coded + b"<p>three", 4, WARC_Target_URI="c", WARC_Payload_Digest="md5:" + hashlib.md5(b"<p>three").hexdigest()),
        _record("resource", b"four", 5, WARC_Target_URI="d", WARC_Payload_Digest="other:1"),
        _record("response", b"10.0.0.1", 6, WARC_Target_URI="dns:e", WARC_Payload_Digest=_sha1(b"10.0.0.1")),
        _record("request", b"GET ", 9, WARC_Segment_Number=1),
        _record("continuation", b"/ HT", 10, **part),
    ).collect()
    assert {r.url: bytes(r.payload) for r in rows} == {"a": b"one", "b": b"two", "c": b"<p>three", "d": b"four", "dns:e": b"10.0.0.1"}


@pytest.mark.parametrize("fault", ["digest", "segment"])
def test_damaged_archives_raise_errors(spark, scratch, fault):
    part = {"WARC_Segment_Origin_ID": "<urn:1>", "WARC_Segment_Number": 2, "WARC_Segment_Total_Length": 4}
    record = {"digest": _record("response", b"HTTP/1.1 200 OK\r\n\r\none", 1, WARC_Payload_Digest=_sha1(b"two")), "segment": _record("continuation", b"rest", 2, **part)}
    with pytest.raises(Exception, match="does not match its digest|record is incomplete"):
        _archive(spark, scratch, record[fault]).collect()
