"""Archives: round trip, shared payloads and salvage of deliberately damaged files."""

from __future__ import annotations

import base64
import gzip
import hashlib

from menulytics.llm import warc


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    pages = {5: "same é", 3: "same é", 9: "same é", 1: None, 2: "", 4: "a\r\n\r\nWARC/1.1\r\nx", 7: "\n", 8: "漢" * 100_000}
    frame = spark.createDataFrame([(i, "http://a/é b\r\nX: y" if i % 2 else None, h, 1) for i, h in pages.items()], "page_id long, url string, html string, first int").repartition(2)
    for least, same in ((0, {5: 3, 9: 3, 2: 1}), (1, {5: 3, 9: 3})):
        warc.write_archives(frame, f"{tmp_path}/{least}", least)
        found = warc.read_archives(spark, f"{tmp_path}/{least}").collect()
        assert {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == {
            (i, len((h or "").encode()), digest(h), "revisit" if i in same else "response", same.get(i)) for i, h in pages.items()}
        assert len(found) == len(pages)
    warc.write_archives(frame.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_salvage():
    records = [warc.record(i, "u", b"payload %d" % i * 20, None, "2024-01-01T00:00:00Z") for i in range(4)]
    ends = [sum(map(len, records[:i])) for i in range(5)]
    names = lambda data: [(a, b, h and h["warc-record-id"]) for a, b, h, _ in warc.read_records(data)]
    page = lambda i: f"<urn:page:{i}>"
    whole = b"".join(records)
    assert names(whole) == [(ends[i], ends[i + 1], page(i)) for i in range(4)]
    damaged = whole[: ends[1] + 500] + b"?" + whole[ends[1] + 501 :]
    assert names(damaged) == [(0, ends[1], page(0)), (ends[1], ends[2], None), (ends[2], ends[3], page(2)), (ends[3], ends[4], page(3))]
    assert names(b"junk" + whole[:-9])[0] == (0, 4, None) and names(whole[:-9])[-1] == (ends[3], ends[4] - 9, None)
    members = [gzip.compress(r) for r in records]
    broken = members[1][:60] + b"??" + members[1][62:]
    data = members[0] + broken + members[2]
    assert [h and h["warc-record-id"] for *_, h, _ in warc.read_records(data)] == [page(0), None, page(2)]
    assert names(b"") == []


def test_members_end_in_a_zero_byte():
    for size in (0, 100, 17 << 20):
        record = warc.record(1, "u", b"x" * size, None, "2024-01-01T00:00:00Z")
        member = warc.compressed(record)
        assert member[-1] == 0 and gzip.decompress(member) == record
        assert [(h and h["warc-record-id"]) for *_, h, _ in warc.read_records(member * 2)] == ["<urn:page:1>"] * 2


def test_members_of_several_records():
    records = [warc.record(i, "u", b"payload %d" % i * 20, None, "2024-01-01T00:00:00Z") for i in range(4)]
    names = lambda data: [h and h["warc-record-id"] for *_, h, _ in warc.read_records(data)]
    page = lambda i: f"<urn:page:{i}>"
    assert names(gzip.compress(b"".join(records))) == [page(i) for i in range(4)]
    assert names(gzip.compress(records[0] + records[1][:-30] + records[2]) + gzip.compress(records[3])) == [page(0), None, page(2), page(3)]
    data = gzip.compress(b"no record") + gzip.compress(records[3])
    assert names(data) == [None, page(3)]
