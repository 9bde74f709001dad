"""Round-trip tests for the archive and for WARC files."""

import gzip

import pyarrow as pa
import pytest

from hydrostar.llm import expected_sql, queries, warc
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df

# Synthetic page content that mimics the boundary between two WARC records.
FAKE_WARC_HEADERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n" * 30
)


def make_pages_df(spark, htmls):
    urls = [
        None,
        "http://example.com/a b\r\nWARC-Refers-To: <urn:page:1>",
        "http://example.com/é",
    ]
    return make_df(
        spark,
        page_id=pa.array(range(-2, len(htmls) - 2), pa.int64()),
        url=pa.array([urls[i % 3] for i in range(len(htmls))], pa.string()),
        html=pa.array(htmls, pa.string()),
    )


@pytest.fixture(scope="module")
def htmls():
    return [*EDGE_CASE_TEXTS, "é" * 500, "x" * 999, "long " * 400_000] * 2 + [
        FAKE_WARC_HEADERS
    ] * 80


def test_query_matches_sql_on_edge_case_and_empty_tables(
    spark, at_scale, tmp_path, htmls
):
    for name, rows in (("odd", htmls), ("empty", [])):
        make_pages_df(spark, rows).write.parquet(str(tmp_path / name / "pages.parquet"))
        result_df = queries.warc_round_trip(spark, tmp_path / name)
        assert_matches_sql(result_df, tmp_path / name, expected_sql.ARCHIVED_PAGES)


def test_warc_export_and_reimport_preserves_record_bytes(spark, tmp_path, htmls):
    first_archive, warc_dir, second_archive = (
        str(tmp_path / name) for name in ("first", "files", "second")
    )
    pages_df = make_pages_df(spark, htmls)
    warc.archive_pages(pages_df.union(pages_df), first_archive)
    assert spark.read.parquet(f"{first_archive}/payloads").count() == len(
        {html or "" for html in htmls}
    )
    records_df = warc.read_archive(spark, first_archive).select("record")
    assert records_df.count() == len(htmls)
    warc.write_warc_files(records_df, warc_dir)
    warc.archive_records(warc.read_warc_files(spark, warc_dir), second_archive)
    assert_rows(
        warc.read_archive(spark, second_archive).select("record"),
        collect_rows(records_df),
    )


def test_preserves_external_records_and_rejects_truncated_file(spark, tmp_path):
    body = bytes(range(256))
    record = (
        b"WARC/1.0\r\nwarc-type:  resource\r\ncontent-length: 256\r\n\r\n"
        + body
        + b"\r\n\r\n"
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record) * 2)
    # Deliberately truncate the record.
    (tmp_path / "cut.warc").write_bytes(record[:-9])
    records_df = warc.read_warc_files(spark, str(tmp_path / "whole.warc.gz"))
    warc.archive_records(records_df, str(tmp_path / "archive"))
    restored_df = warc.read_archive(spark, str(tmp_path / "archive"))
    warc_type = warc.header_field(restored_df["head"], "WARC-Type")
    assert_rows(
        restored_df.select("record", "payload", warc_type),
        [(record, body, "resource")] * 2,
    )
    with pytest.raises(Exception, match="declared length"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_read_archive_fails_on_payload_digest_mismatch(spark, tmp_path):
    valid_path = str(tmp_path / "good")
    corrupt_path = str(tmp_path / "bad")
    warc.archive_pages(make_pages_df(spark, ["page"]), valid_path)
    spark.read.parquet(f"{valid_path}/heads").write.parquet(f"{corrupt_path}/heads")
    # Deliberately corrupt the payload.
    corrupt_df = spark.read.parquet(f"{valid_path}/payloads").selectExpr(
        "address", "x'00' as payload"
    )
    corrupt_df.write.parquet(f"{corrupt_path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, corrupt_path).collect()
