"""Tests for WARC archives: round trips, payloads that look like records, and corrupt files."""

import gzip
import hashlib
from pathlib import Path

import numpy as np
import pytest

from demandloom.llm import duckdb_sql
from demandloom.llm.chains import find_chain_exits, find_reachable_links
from demandloom.llm.queries import warc_round_trip
from demandloom.llm.warc import find_archives, get_page_captures, read_warc, write_warc
from tests import support
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns


def record(block: bytes, length: int | None = None) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (length or len(block), block)
    )


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )


def test_sample_round_trip_matches_duckdb_reference(spark, sample):
    expected = support.run_sql(sample, duckdb_sql.PAGE_CAPTURES_SQL)
    support.assert_same_rows(warc_round_trip(spark, sample).toArrow(), expected)


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip_across_files_and_splits(spark, tmp_path, compress):
    # Synthetic data: pages that embed whole archives, and a URL that attempts header injection.
    nested = (record(b"inner") * 40).decode()
    bad_url = "http://example.org/é\r\nContent-Length: 0"
    texts = [
        *EDGE_CASE_TEXTS,
        nested,
        nested[:-4],
        nested,
        *["é" * 50] * 30,
        *["x" * 99] * 2,
    ]
    rows = [
        (len(texts) - i, [bad_url, None][i % 2], text) for i, text in enumerate(texts)
    ]
    rows += [rows[-3], rows[-4]]
    pages_df = create_pages_df(spark, [*rows, (None, None, "no id")])
    archives_df = write_warc(
        pages_df, str(tmp_path / "my pages"), compress=compress, file_bytes=9000
    )
    records_df = read_warc(archives_df, split_bytes=1500)

    expected = []
    for page_id, _, text in rows:
        payload = (text or "").encode()
        canonical_id = (
            min(other_id for other_id, _, other_text in rows if other_text == text)
            if len(payload) >= 100
            else page_id
        )
        record_type, refers_to = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                refers_to,
            )
        )
    assert support.rows(get_page_captures(records_df)) == sorted(expected)
    urls = {row["url"] for row in records_df.select("url").collect()}
    assert urls == {"about:blank", "http://example.org/%C3%A9%0D%0AContent-Length:%200"}
    assert archives_df.count() > 2


def test_records_embedded_in_payloads_are_ignored(spark, tmp_path):
    # Synthetic data: embedded records that end at a real record boundary, skip a real record, or are gzip members.
    last_record = record(b"last")
    blocks = [
        record(b"rejoins")[:-4],
        record(b"", len(last_record) + 4),
        b"last",
        gzip.compress(last_record) * 9,
        b"WARC/1.1\r\n",
    ]
    archive_dir = tmp_path / "from elsewhere+1"
    archive_dir.mkdir()
    (archive_dir / "plain.warc").write_bytes(b"".join(map(record, blocks)))
    (archive_dir / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in blocks)
    )
    (archive_dir / "empty.warc").touch()
    records_df = read_warc(find_archives(spark, str(archive_dir)), split_bytes=64)
    assert support.collect_column(records_df, "payload", "path", "offset") == blocks * 2


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-3], lambda data: b"junk" + data]
)
def test_corrupt_archive_raises_error(spark, tmp_path: Path, damage):
    # Deliberately corrupted for the test.
    (tmp_path / "damaged.warc").write_bytes(damage(record(b"one") + record(b"two")))
    with pytest.raises(
        ValueError, match="damaged.warc holds no whole WARC record at offset"
    ):
        read_warc(find_archives(spark, str(tmp_path)))


def test_empty_input_yields_no_records(spark, tmp_path):
    assert (
        get_page_captures(
            read_warc(write_warc(create_pages_df(spark, []), str(tmp_path)))
        ).collect()
        == []
    )


def test_pointer_jumping_keeps_only_links_reachable_from_offset_zero(spark):
    assert find_chain_exits(
        np.array([0, 3, 5, 7, 9]), np.array([5, 4, 9, 9, 12])
    ).tolist() == [12, 4, 12, 12, 12]
    reachable = [("a", offset, offset + 10) for offset in range(0, 90, 10)]
    unreachable = [
        ("a", 5, 15),
        ("a", 15, 30),
        ("a", 33, 95),
        ("b", 10, 20),
        ("b", 20, 30),
    ]
    links_df = spark.createDataFrame(
        reachable + unreachable, "path string, offset long, successor long"
    )
    assert support.rows(find_reachable_links(links_df, longest_chain=9)) == reachable
