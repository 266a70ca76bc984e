"""All WARC records in these tests, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import random
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PythonException

from emberline.llm.revisits import resolve_revisits
from emberline.llm.warc import read_records
from emberline.operators import joins
from emberline.session import create_local_dataframe
from tests.compare import rows
from tests.llm.corpus import with_conflicting_columns


def record(
    record_type: str,
    record_id: str,
    url: str,
    second: int,
    block: bytes,
    more: str = "",
) -> bytes:
    date = datetime(2024, 1, 1) + timedelta(seconds=second)
    header = f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: {url}\r\n"
    header += (
        f"WARC-Date: {date.isoformat()}Z\r\n{more}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block


def response(
    record_id, url, second, headers="", body=b"", status=200, more=""
) -> bytes:
    block = f"HTTP/1.1 {status} X\r\n{headers}\r\n".encode() + body
    return record("response", record_id, url, second, block, more)


def revisit(record_id, url, second, headers="", more="") -> bytes:
    return record(
        "revisit",
        record_id,
        url,
        second,
        f"HTTP/1.1 304 X\r\n{headers}\r\n".encode(),
        more,
    )


def make_archive_df(spark, records: list[bytes | None]):
    return create_local_dataframe(spark, zip(records), "record binary")


def test_resolves_outcomes_headers_and_payloads(spark):
    url_a = "http://a.test/"
    url_b = "http://b.test/"
    body = b"\xff\x00\r\n\r\n\xe2" * 400_000
    original_headers = 'etag: "1"\r\nSet-Cookie: x\r\nSet-Cookie: y\r\n'
    original_headers += "Vary: p,\r\n q\r\nContent-Length: 9\r\n"
    revisit_headers = (
        'ETag: W/"1"\r\nContent-Length: 0\r\nExpires: soon\r\nSet-Cookie: z\r\n'
    )
    records = [
        *[
            response("old", url_a, 1, 'ETag: "0"\r\n'),
            response("new", url_a, 5, original_headers, body),
        ]
        * 2,
        response("error", url_a, 6, status=500),
        response("cut", url_a, 7, more="WARC-Truncated: length\r\n"),
        response("short", url_a, 8, body=b"lost")[:-2],
        *[revisit("fine", "<HTTP://A.test:80#x>", 9, revisit_headers)] * 2,
        revisit("stale", url_a, 9, 'ETag: "0"\r\n'),
        revisit("elsewhere", url_a, 9, 'ETag: "1"\r\n', "WARC-Refers-To: old\r\n"),
        revisit("same second", url_a, 5),
        revisit("too early", url_a, 0),
        revisit("nowhere", "no url", 9),
        revisit("undated", url_a, 9).replace(b"2024", b"soon"),
        revisit(
            "other profile", url_a, 9, more="WARC-Profile: identical-payload-digest\r\n"
        ),
        *(
            response(record_id, url_b, 1, f"Last-Modified: {record_id}\r\n")
            for record_id in ("tie1", "tie2")
        ),
        revisit("by date", url_b, 2, "Last-Modified: tie2\r\n"),
        None,
        b"",
        b"\xff\xfe junk",
    ]
    resolved = resolve_revisits(
        with_conflicting_columns(make_archive_df(spark, records), "url", "payload")
    ).collect()
    assert sorted(
        (r.record_id, r.outcome, r.original_id, r.payload) for r in resolved
    ) == [
        ("by date", "resolved", "tie2", b""),
        ("elsewhere", "mismatch", "new", None),
        ("fine", "resolved", "new", body),
        ("nowhere", "malformed", None, None),
        ("same second", "unverified", "old", b""),
        ("stale", "mismatch", "new", None),
        ("too early", "no_original", None, None),
        ("undated", "malformed", None, None),
    ]
    retained_headers = [
        "Set-Cookie: x",
        "Set-Cookie: y",
        "Vary: p, q",
        "Content-Length: 9",
    ]
    (merged_headers,) = (row.headers for row in resolved if row.record_id == "fine")
    assert merged_headers == [*retained_headers, 'ETag: W/"1"', "Expires: soon"]


def test_skewed_url_resolution_matches_brute_force(large, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 20)
    rng = random.Random(7)
    urls = [f"http://site.test/{n}" for n in range(12)] + ["http://hot.test/"] * 12
    responses = [(rng.choice(urls), rng.randrange(50), f"r{n}") for n in range(40)]
    revisits = [(rng.choice(urls), rng.randrange(50), f"v{n}") for n in range(900)]
    records = [
        response(record_id, url, ts, body=record_id.encode())
        for url, ts, record_id in responses
    ]
    records += [revisit(record_id, url, ts) for url, ts, record_id in revisits]

    def get_latest_payload(target_url: str, revisit_ts: int) -> bytes | None:
        candidates = [
            (ts, record_id)
            for url, ts, record_id in responses
            if url == target_url and ts < revisit_ts
        ]
        return max(candidates)[1].encode() if candidates else None

    actual = rows(
        resolve_revisits(make_archive_df(large, records)), "record_id", "payload"
    )
    assert actual == sorted(
        (record_id, get_latest_payload(url, ts)) for url, ts, record_id in revisits
    )


def test_empty_archive_returns_no_rows(spark):
    assert resolve_revisits(make_archive_df(spark, [])).collect() == []


def test_splits_files_into_records_by_content_length(spark, tmp_path):
    embedded_record = revisit("quoted", "http://a.test/", 2)
    records = [
        response("outer", "http://a.test/", 1, body=b"\r\n\r\n" + embedded_record),
        embedded_record,
    ]
    terminated_records = [raw_record + b"\r\n\r\n" for raw_record in records]
    (tmp_path / "plain.warc").write_bytes(b"".join(terminated_records))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, terminated_records))
    )
    assert rows(read_records(spark, str(tmp_path))) == sorted(zip(records * 2))

    (tmp_path / "cut.warc").write_bytes(records[0][:-5])
    with pytest.raises(PythonException, match="cut.warc ends within a record"):
        read_records(spark, str(tmp_path)).collect()
