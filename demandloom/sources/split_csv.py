"""Parallel reader for CSV files whose quoted fields may contain line breaks.

Whether a line break ends a record depends on all preceding quotes, so each file is split into byte ranges, and

1. a task computes its range's state transition for both possible start states, inside and outside quotes;
2. a prefix scan over the transitions resolves each range's actual start state and first record boundary;
3. a task parses the bytes from one boundary to the next.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    isnotnull,
    last,
    lead,
    lit,
    pmod,
    raise_error,
    sequence,
    when,
)

from demandloom.runtime import materialize, get_max_partition_bytes, task_count
from demandloom.sources.files import open_file

log = logging.getLogger(__name__)

# Scanning for quotes uses tens of times the range size in memory.
_RANGE_BYTES = 4 * 2**20
_QUOTE = b'"'
_LINE_BREAKS = b"\r\n"
_SEPARATORS = b",\r\n"
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``modificationTime`` of each file at a path, without opening any."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length", "modificationTime")
    )


def read_split_csv(
    spark: SparkSession, path: str, columns: Sequence[str], check_header: bool
) -> DataFrame | None:
    """Read each file's data rows as strings. Return None if the files are compressed or Arrow cannot open them.

    An unquoted empty field is null, and a quoted one is an empty string. Missing fields are null, and extra fields are
    dropped. A quote opens a quoted field only at the start of the field. An unterminated quoted field fails the job, as
    does a header that differs from ``columns`` when ``check_header`` is set. Invalid UTF-8 is replaced with U+FFFD.
    """
    files = list_files(spark, path).filter("length > 0")
    aggs = (
        count("*"),
        F.sum("length"),
        F.min("path"),
        bool_or(col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)),
    )
    file_cnt, size, sample_path, is_compressed = files.agg(*aggs).first()
    if not file_cnt or is_compressed or not _can_open(sample_path):
        return None
    range_bytes = min(_RANGE_BYTES, get_max_partition_bytes(spark))
    num_tasks = max(
        math.ceil(size / get_max_partition_bytes(spark)),
        min(task_count(spark), file_cnt + size // range_bytes),
    )

    def repartition_ranges(ranges: DataFrame) -> DataFrame:
        partition_id = pmod(
            F.hash("path") + floor(col("start") / range_bytes), lit(num_tasks)
        )
        return ranges.repartitionById(num_tasks, partition_id.cast("int"))

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scans = (
                _scan_quote_states(
                    row["path"], row["start"], row["start"] + range_bytes
                )
                for row in batch.to_pylist()
            )
            for name, values in zip(("end_states", "boundaries"), zip(*scans)):
                batch = batch.append_column(
                    name, pa.array(values, pa.list_(pa.int64()))
                )
            yield batch

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with open_file(split["path"]) as file:
                if check_header:
                    _check_header(
                        file.read_at(split["header_end"], 0), columns, split["path"]
                    )
                text = file.read_at(split["stop"] - split["start"], split["start"])
            yield from (
                batch
                for table in _parse_records(text, len(columns))
                for batch in table.to_batches()
            )

    starts = explode(
        sequence(lit(0).cast("long"), col("length") - 1, lit(range_bytes))
    ).alias("start")
    ranges = repartition_ranges(files.select("path", "length", starts))
    scanned = ranges.mapInArrow(
        scan_ranges,
        f"{ranges.schema.toDDL()}, end_states array<long>, boundaries array<long>",
    )
    splits = materialize(repartition_ranges(_resolve_splits(scanned)))
    parsed = splits.mapInArrow(
        parse_splits, ", ".join(f"{name} string" for name in _field_names(len(columns)))
    )
    return parsed.toDF(*columns)


def _can_open(path: str) -> bool:
    try:
        open_file(path).close()
    except (OSError, pa.ArrowException) as error:
        log.warning(
            "each CSV file goes to a single task, because Arrow cannot open %s: %s",
            path,
            error,
        )
        return False
    return True


def _scan_quote_states(
    path: str, start: int, stop: int
) -> tuple[list[int], list[int | None]]:
    """Return a range's end state and first record boundary for each start state: outside quotes (0) and inside (1).

    An even-length run of quotes never changes the state. An odd-length run toggles it after a separator. Elsewhere it
    closes a field or is literal text, so it resets the state to outside quotes.
    """
    with open_file(path) as file:
        start, stop = start and _skip_quotes(file, start), _skip_quotes(
            file, min(stop, file.size())
        )
        text = file.read_at(stop - start, start)
    data = np.frombuffer(text, np.uint8)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(data == ord(_QUOTE), prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    odd_runs = run_starts[(run_ends - run_starts) % 2 == 1]
    is_toggle = np.isin(data[odd_runs - 1], list(_SEPARATORS)) | (odd_runs == 0)
    run_indices = np.arange(len(odd_runs))
    line_breaks = np.flatnonzero(np.isin(data, list(_LINE_BREAKS)))
    if start == 0:
        line_breaks = line_breaks[len(text) - len(text.lstrip(_LINE_BREAKS)) :]
    runs_before = odd_runs.searchsorted(line_breaks)
    end_states = []
    boundaries = []
    for start_state in (0, 1):
        last_reset = np.maximum.accumulate(
            np.where(is_toggle, -1 - start_state, run_indices)
        )
        states = np.append(start_state, (run_indices - last_reset) % 2)
        record_ends = line_breaks[states[runs_before] == 0]
        end_states.append(states.item(-1))
        boundaries.append(start + record_ends.item(0) if len(record_ends) else None)
    return end_states, boundaries


def _skip_quotes(file: pa.NativeFile, offset: int) -> int:
    """Advance ``offset`` past consecutive quotes, so that a run of quotes is never split across ranges."""
    while (lookahead := file.read_at(4096, offset)).startswith(_QUOTE):
        offset += len(lookahead) - len(lookahead.lstrip(_QUOTE))
    return offset


def _resolve_splits(scanned: DataFrame) -> DataFrame:
    """Return the ``start`` and ``stop`` offsets of record-aligned splits, and the end offset of each file's header.

    A range either resets the state (both start states give the same end state), preserves it or toggles it. A range
    therefore starts inside quotes if there has been an odd number of toggles since the last reset.
    """
    window = Window.partitionBy("path").orderBy("start")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    end_states = col("end_states")
    with_flips = scanned.withColumn(
        "flips", coalesce(F.sum(end_states[0]).over(preceding), lit(0))
    )
    flips_at_reset = last(
        when(end_states[0] == end_states[1], col("flips")), ignorenulls=True
    ).over(preceding)
    resolved = with_flips.withColumn(
        "state", ((col("flips") - coalesce(flips_at_reset, lit(0))) % 2).cast("int")
    )
    is_unterminated = lead("start").over(window).isNull() & (
        end_states[col("state")] == 1
    )
    error = raise_error(concat("path", lit(" ends inside a quoted field")))
    start = when(is_unterminated, error).otherwise(col("boundaries")[col("state")])
    boundaries = resolved.select("path", "length", start.alias("start")).filter(
        isnotnull("start")
    )
    stop = coalesce(lead("start").over(window), "length")
    return boundaries.select(
        "path",
        "start",
        stop.alias("stop"),
        F.min("start").over(window).alias("header_end"),
    )


def _field_names(width: int) -> list[str]:
    return [f"field{index}" for index in range(width)]


def _parse_records(text: bytes, width: int) -> Iterator[pa.Table]:
    """Parse complete records into ``width`` columns. Ragged rows are parsed separately, then padded or truncated."""
    if not text.strip(_LINE_BREAKS):
        return
    # Arrow can pass a ragged row to the invalid row handler only if it is valid UTF-8.
    text = text if text.isascii() else text.decode(errors="replace").encode()
    names = _field_names(width)
    ragged_by_width = defaultdict(list)

    def collect_ragged_row(record: csv.InvalidRow) -> str:
        ragged_by_width[record.actual_columns].append(f"\n{record.text}")
        return "skip"

    null_options = {
        "null_values": [""],
        "strings_can_be_null": True,
        "quoted_strings_can_be_null": False,
    }
    yield csv.read_csv(
        # Without a trailing newline, Arrow treats an empty last field as quoted if the previous field was quoted.
        pa.BufferReader(text + b"\n"),
        csv.ReadOptions(
            column_names=names, block_size=len(text) + 2, use_threads=False
        ),
        csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=collect_ragged_row
        ),
        csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            check_utf8=False,
            **null_options,
        ),
    )
    for actual_width, records in ragged_by_width.items():
        (table,) = _parse_records("".join(records).encode(), actual_width)
        yield pa.table(
            [*table.columns, *[pa.nulls(len(table), pa.string())] * width][:width],
            names=names,
        )


def _check_header(text: bytes, columns: Sequence[str], path: str) -> None:
    (header,) = (
        record
        for table in _parse_records(text, len(columns))
        for record in table.to_pylist()
    )
    if any(
        actual and actual.lower() != expected.lower()
        for actual, expected in zip(header.values(), columns)
    ):
        raise ValueError(f"the header of {path} is not {', '.join(columns)}")
