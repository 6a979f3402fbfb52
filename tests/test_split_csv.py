"""Tests for reading a single CSV file in parallel with arbitrary split boundaries."""

import csv
import io
import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import spark_partition_id

from demandloom.runtime import fits_broadcast
from demandloom.sources import split_csv
from demandloom.sources.schemas import DEMAND_LINES, STORES
from demandloom.sources.tables import read_table
from tests.support import export_csv, rows, settings, write_table

# Synthetic field values that resemble field and record delimiters.
EDGE_CASE_VALUES = (
    None,
    "",
    " ",
    '"',
    '""',
    '"' * 41,
    ",",
    "\n",
    "\r",
    "\r\n",
    '",\n"',
    "\nP,W,C,2016/1/2,9\n",
)
EDGE_CASE_VALUES += ("\ufeffé日", "\\", "NA")


def with_max_partition_bytes(spark, max_bytes):
    return settings(spark, {"spark.sql.files.maxPartitionBytes": str(max_bytes)})


@pytest.mark.parametrize("range_bytes", [1, 7, 300])
def test_csv_with_quoted_newlines_at_split_boundaries_matches_parquet(
    spark, tmp_path, monkeypatch, range_bytes
):
    rng = random.Random(range_bytes)
    records = [tuple(rng.choices(EDGE_CASE_VALUES, k=5)) for _ in range(150)] + [
        (None,) * 5,
        ("x\n" * 900, *"abcd"),
    ]
    write_table(tmp_path, DEMAND_LINES, records + records[:9])
    csv_dir = export_csv(str(tmp_path), tmp_path / "csv", [DEMAND_LINES])
    monkeypatch.setattr(split_csv, "_RANGE_BYTES", range_bytes)
    with with_max_partition_bytes(spark, 2000):
        csv_df = read_table(spark, csv_dir, DEMAND_LINES)
    assert rows(csv_df) == rows(read_table(spark, str(tmp_path), DEMAND_LINES))
    assert csv_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_unescaped_quotes_and_ragged_records_match_sequential_read(
    spark, tmp_path, monkeypatch, line_end
):
    fields = (
        '5" pipe',
        'a""b"',
        '"x"y"',
        f'"one{line_end}two"',
        '","',
        "plain",
        '""""',
    )
    rng = random.Random(5)
    records = [
        ",".join(rng.choices(fields, k=rng.choice((1, 4, 5, 5, 5, 7))))
        for _ in range(120)
    ]
    text = line_end.join(["", "a,b,c,d,e", *records[:60], "", *records[60:]])
    (tmp_path / "lines.csv").write_bytes(text.encode())
    monkeypatch.setattr(split_csv, "_RANGE_BYTES", 11)
    expected = [
        (*record, *[None] * 5)[:5]
        for record in csv.reader(io.StringIO(text, newline=""))
        if record
    ][1:]
    actual = map(
        tuple, read_table(spark, f"{tmp_path}/lines.csv", DEMAND_LINES).collect()
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_replaces_invalid_utf8_in_well_formed_and_ragged_records(spark, tmp_path):
    # Synthetic Latin-1 encoded file.
    (tmp_path / "lines.csv").write_bytes(
        "a,b,c,d,e\nP1,café,C,D,1\nP2,café\nP3,café,C,D,3,é\n".encode("latin-1")
    )
    assert rows(read_table(spark, f"{tmp_path}/lines.csv", DEMAND_LINES)) == [
        ("P1", "caf\ufffd", "C", "D", "1"),
        ("P2", "caf\ufffd", None, None, None),
        ("P3", "caf\ufffd", "C", "D", "3"),
    ]


def test_files_in_directory_require_matching_headers(spark, tmp_path):
    (csv_dir := tmp_path / "stores.csv").mkdir()
    file_contents = {
        "a": "\ufeffStore,Type,Size\n1,A,5\n",
        "b": "store,type,size\n2,,6",
        "c": "Store,Type,Size",
        "d": "",
    }
    for name, text in file_contents.items():
        (csv_dir / name).write_text(text, encoding="utf-8")
    assert rows(read_table(spark, str(tmp_path), STORES)) == [(1, "A", 5), (2, None, 6)]
    (csv_dir / "e").write_text("Size,Type,Store\n7,B,3\n")
    with pytest.raises(PySparkException, match="the header of"):
        read_table(spark, str(tmp_path), STORES).collect()


def test_unterminated_quoted_field_raises(spark, tmp_path):
    (tmp_path / "lines.csv").write_text('a,b,c,d,e\nP1,W,C,2016/1/2,"see\n')
    with pytest.raises(PySparkException, match="ends inside a quoted field"):
        read_table(spark, f"{tmp_path}/lines.csv", DEMAND_LINES)


def test_reads_compressed_file_without_splitting(spark, tmp_path):
    with pa.output_stream(tmp_path / "lines.csv.gz") as file:
        file.write(b'a,b,c,d,e\nP1,W,"C\n1",2016/1/2,7\n')
    assert rows(read_table(spark, f"{tmp_path}/lines.csv.gz", DEMAND_LINES)) == [
        ("P1", "W", "C\n1", "2016/1/2", "7")
    ]


def test_preserves_size_estimate_for_broadcast_joins(spark, tmp_path):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        for store_cnt, is_broadcastable in ((50, True), (50_000, False)):
            (tmp_path / f"{store_cnt}.csv").write_text(
                "store,type,size\n" + "1,A,5000\n" * store_cnt
            )
            assert (
                fits_broadcast(read_table(spark, f"{tmp_path}/{store_cnt}.csv", STORES))
                == is_broadcastable
            )
