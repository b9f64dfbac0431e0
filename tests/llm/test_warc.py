"""Tests for the content-addressed WARC archive. All pages and records are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.corpora import SCHEMAS, frame
from tests.support.comparing import assert_same_rows
from wardledger.llm.warc import archive as archives
from wardledger.llm.warc.archive import WarcArchive, get_header_field
from wardledger.llm.warc.files import read_warc_files, split_records, write_warc_files
from wardledger.llm.warc.pages import archive_pages, read_pages

BODY = "<p>é\r\n\r\nWARC/1.1</p>" * 10
CAPTURED_AT = datetime(2025, 1, 2, tzinfo=UTC)


def record(warc_type: str, block: bytes, digest_input: bytes | None = None) -> bytes:
    digest = (
        f"warc-payload-digest:  sha256:{hashlib.sha256(digest_input).hexdigest()}\r\n"
        if digest_input
        else ""
    )
    header = f"WARC/1.0\r\nwarc-type: {warc_type}\r\n{digest}X-Odd:\tkept  \r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def make_records_df(spark, *records: bytes):
    return frame(
        spark, "head binary, payload binary", split_records(b"".join(records), "test")
    )


def test_round_trip_preserves_bytes_and_deduplicates_payloads(spark, folder, tmp_path):
    image = bytes(range(256)) + b"\r\n\r\n"
    originals = [
        record("resource", image, image),
        record("resource", image),
        record("revisit", b"", image),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))
    archive = WarcArchive(folder / "archive")
    archive.add(read_warc_files(spark, folder.path_of("crawl.warc.gz")), "first")
    assert_same_rows(
        archive.records().select("record", "payload"),
        [(original, image) for original in originals],
    )
    assert archive.payloads().count() == 1
    write_warc_files(archive.records(), folder.path_of("export"))
    assert_same_rows(
        read_warc_files(spark, folder.path_of("export")),
        make_records_df(spark, *originals),
    )


def test_duplicate_pages_are_archived_as_valid_response_and_revisit_records(
    spark, folder, as_if_large
):
    archive = WarcArchive(folder)
    pages_df = frame(
        spark,
        SCHEMAS["pages"],
        [(n, f"http://a.example/{n} x", BODY) for n in range(9, 1, -1)],
    )
    assert archive_pages(pages_df, archive, "monday", CAPTURED_AT)
    assert not archive_pages(pages_df, archive, "monday", CAPTURED_AT)
    fields = ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI")
    rows = (
        archive.records()
        .select(*(get_header_field("head", name) for name in fields), "record")
        .collect()
    )
    response, *revisits = sorted(rows)
    assert (
        response[3] == "http://a.example/2%20x" and len({row[1] for row in rows}) == 8
    )
    assert {(row[0], row[2]) for row in revisits} == {("revisit", response[1])}
    parsed = split_records(
        b"".join(row.record for row in (response, *revisits)), "test"
    )
    assert [payload for _, payload in parsed] == [BODY.encode()] + [b""] * 7


def test_deduplicates_payloads_across_batches(spark, folder):
    archive = WarcArchive(folder)
    archive_pages(
        frame(spark, SCHEMAS["pages"], [(1, None, BODY)]),
        archive,
        "monday",
        CAPTURED_AT,
    )
    archive_pages(
        frame(spark, SCHEMAS["pages"], [(2, None, BODY), (3, None, "new")]),
        archive,
        "tuesday",
        CAPTURED_AT,
    )
    assert archive.payloads().count() == 2
    pages_df = read_pages(archive).select("page_id", F.col("payload").cast("string"))
    assert_same_rows(pages_df, [(1, BODY), (2, BODY), (3, "new")])


def test_digest_mismatch_fails_batch_without_committing_records(spark, folder):
    with pytest.raises(PySparkException, match="wrong digest"):
        WarcArchive(folder).add(
            make_records_df(spark, record("resource", b"abc", b"abd")), "first"
        )
    assert WarcArchive(folder).records().collect() == []


def test_detects_hash_collisions_and_corrupt_payloads(spark, folder, monkeypatch):
    records_df = make_records_df(
        spark, record("resource", b"abc"), record("resource", b"abd")
    )
    WarcArchive(folder).add(records_df, "sound")
    monkeypatch.setattr(archives, "sha256", lambda payload: F.substring(payload, 1, 1))
    with pytest.raises(PySparkException, match="different payloads"):
        WarcArchive(folder / "weak").add(records_df, "first")
    with pytest.raises(PySparkException, match="damaged payload"):
        WarcArchive(folder).payloads().collect()


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="damaged record"):
        list(split_records(record("resource", b"abcdef")[:-6], "cut.warc"))
