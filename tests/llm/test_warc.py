"""Web archives: exact round trips, and recovery from damage made up for the test."""

import gzip
import hashlib
import tempfile
from base64 import b32encode
from collections import defaultdict
from pathlib import Path

from lanecast.llm.warc import _member, read_archives, record, salvage, write_archives

DATE = "2026-05-01T00:00:00Z"
PAGES = [(i, f"http://example.com/{i} x", f"<p>page {i} " + "wörd " * i) for i in range(40)]


def test_pages_survive_the_round_trip(spark):
    rows = [*PAGES, (50, None, None), (51, "u", ""), (52, "u", "same"), (53, "u\r\nb", "same"), (54, "u", "same"), (54, "u", "same"), (None, "u", "same"), (60, "u", "WARC/1.1\r\n\r\n\x1f\x8b\x08\0 日本"), (61, "u", "y" * 300_000), (-3, "u", "y" * 300_000)]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, payload string, refers_to int")
    for least in (0, 10):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
        write_archives(pages.repartition(3), folder, DATE, least)
        found = read_archives(spark, folder).collect()
        first = defaultdict(list)
        for i, _, html in rows:
            if i is not None and len((html or "").encode()) >= least:
                first[html or ""].append(i)
        expected = []
        for i, _, html in rows:
            data = (html or "").encode()
            to = min(first[html or ""], default=i)
            again = i is not None and i != to
            expected.append((i, len(data), b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", to if again else None, None if again else data))
        key = lambda r: (r[0] is None, r[0] or 0)
        assert sorted([(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in found], key=key) == sorted(expected, key=key)
        assert not [r for r in found if r.problem]
        assert {r.url for r in found if r.page_id in (3, 50, 53)} == {"http://example.com/3%20x", None, "u%0D%0Ab"}
    # Any gzip reader can unpack the files.
    assert sum(gzip.decompress(f.read_bytes()).count(b"WARC-Record-ID") for f in Path(folder).glob("part-*")) == len(rows)


def test_no_pages_give_no_records(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder, DATE)
    assert read_archives(spark, folder).count() == 0


def test_records_beside_damage_are_recovered():
    records = [record(i, u, h.encode(), None, DATE) for i, u, h in PAGES]
    for pack in (_member, lambda r: r):
        parts = [pack(r) for r in records]
        parts[3] = parts[3][:-20]
        parts[9] = (noise := b"noise WARC/1. \x1f\x8b\x08 noise") + parts[9]
        parts[20] = parts[20][:-20] + b"\0\1\2" + parts[20][-17:]
        parts[39] = parts[39][: len(parts[39]) // 2]
        found = list(salvage(b"".join(parts)))
        assert [r["page_id"] for r in found if "problem" not in r] == [i for i in range(40) if i not in (3, 20, 39)]
        gaps = [(r["start"], r["end"]) for r in found if "problem" in r]
        at = lambda i: sum(map(len, parts[:i]))
        assert gaps == [(at(3), at(4)), (at(9), at(9) + len(noise)), (at(20), at(21)), (at(39), at(40))]
        # Records and gaps cover the file without overlap.
        assert [r["end"] for r in found[:-1]] == [r["start"] for r in found[1:]] and found[-1]["end"] == at(40)


def test_large_records_and_whole_files_in_one_member():
    large = record(1, "u", b"z" * (17 << 20), None, DATE)
    assert _member(large)[-1] == 0
    assert [r.get("page_id") for r in salvage(_member(large) + _member(record(2, "u", b"", None, DATE)), False)] == [1, 2]
    whole = gzip.compress(b"".join(record(i, u, h.encode(), None, DATE) for i, u, h in PAGES))
    assert [r["page_id"] for r in salvage(whole)] == list(range(40))
    parts = [record(i, u, h.encode(), None, DATE) for i, u, h in PAGES]
    parts[5] = parts[5].replace(b"page 5", b"page 6")
    found = list(salvage(gzip.compress(b"".join(parts))))
    assert [r.get("page_id") for r in found] == [None if i == 5 else i for i in range(40)] and found[5]["problem"] == "record with wrong digest"
    assert list(salvage(b"")) == [] and [r["problem"] for r in salvage(b"junk")] == ["no record header"]
