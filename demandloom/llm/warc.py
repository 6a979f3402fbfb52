"""Write pages to deduplicated WARC archives, and read archives of any size in parallel splits."""

import math
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    replace,
    sequence,
    sha2,
    url_decode,
)
from pyspark.sql.pandas.types import from_arrow_schema

from demandloom.llm.batches import SLICE_SIZE, split_by_size
from demandloom.llm.chains import find_chain_exits, find_reachable_links
from demandloom.llm.salting import join_salted, collect_salts
from demandloom.llm.storage import (
    commit_manifest,
    create_file,
    unique_file_name,
    read_manifest,
)
from demandloom.llm.warc_records import WarcRecord, Split, serialize_record
from demandloom.runtime import materialize_lookup, materialize, repartition_for_compute
from demandloom.sources.files import open_file, qualify_path

# The standard WARC profile URI for revisit records whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    compress: bool = True,
    file_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to a new ``output_dir``, and return the ``path`` and ``size`` of each archive.

    The payload is ``html`` encoded as UTF-8, or empty if null. Payloads of at least ``min_revisit_bytes`` bytes are
    deduplicated: the smallest ``page_id`` is stored as a response and the others as revisits of it. A null ``url`` is
    written as ``about:blank``. Rows with a null ``page_id`` are dropped; rows with a duplicate one each get a record.
    A task rolls over to a new archive once the current one reaches ``file_bytes``. Pages are never split across
    records, and each takes a few times its size in memory. Other columns are not read.
    """
    spark = pages.sparkSession
    output_dir = qualify_path(spark, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for row_slice in split_by_size(
                pc.binary_length(batch["payload"]).to_numpy()
            ):
                yield from (
                    _build_page_record(**page, date=date, compress=compress)
                    for page in batch[row_slice].to_pylist()
                )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = serialize_pages(batches)
        for first_record in records:
            name = unique_file_name(".warc.gz" if compress else ".warc")
            yield pa.record_batch(
                {
                    "name": [name],
                    "size": [
                        _write_archive(
                            output_dir, name, chain([first_record], records), file_bytes
                        )
                    ],
                }
            )

    payload = coalesce(col("html"), lit("")).cast("binary")
    hashed_pages = pages.where("page_id IS NOT NULL").select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    revisits = materialize_lookup(
        _find_revisits(hashed_pages.where(length("payload") >= min_revisit_bytes))
    )
    annotated_pages = hashed_pages.join(revisits, ["page_id", "digest"], "left")
    commit_manifest(
        annotated_pages.mapInArrow(write_partition, "name string, size long"),
        output_dir,
    )
    return read_manifest(spark, output_dir)


def find_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` and ``size`` of external archives. For :func:`write_warc` output, use :func:`read_manifest`."""
    path = url_decode(replace("path", lit("+"), lit("%2B")))
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(path.alias("path"), col("length").alias("size"))
    )


def read_warc(archives: DataFrame, split_bytes: int = 2**25) -> DataFrame:
    """Read records as ``path``, ``offset``, ``record_type``, ``record_id``, ``url``, header ``fields`` and ``payload``.

    A task cannot determine record boundaries from its split alone, since payloads may contain anything, including
    entire archives. Each task therefore reports every candidate record with the offset at which its successor chain
    exits the split. Only chains reachable from the start of the file are read. A truncated or corrupt archive fails
    the job.
    """

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, split in _open_splits(batches):
            offsets, successors = (
                np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
            )
            columns = [
                pa.repeat(path, len(offsets)),
                offsets,
                find_chain_exits(offsets, successors),
            ]
            yield pa.record_batch(columns, names=["path", "offset", "successor"])

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, split in _open_splits(batches):
            yield from _to_record_batches(path, split.records())

    archives = materialize(archives.select("path", "size").where("size > 0").distinct())
    max_size = archives.agg(F.max("size")).first()[0] or 0
    starts = sequence(
        lit(0).cast("long"), col("size") - 1, lit(split_bytes).cast("long")
    )
    splits = archives.select("path", explode(starts).alias("start")).withColumn(
        "stop", col("start") + split_bytes
    )
    links = repartition_for_compute(splits, ["path", "start"]).mapInArrow(
        find_candidates, "path string, offset long, successor long"
    )
    chains = materialize(
        find_reachable_links(materialize(links), math.ceil(max_size / split_bytes))
    )

    end_offsets = archives.join(
        chains.groupBy("path").agg(F.max("successor").alias("end")), "path", "left"
    ).fillna({"end": 0})
    if corrupt_archive := end_offsets.where("end != size").first():
        raise ValueError(
            f"{corrupt_archive['path']} holds no whole WARC record at offset {corrupt_archive['end']}"
        )
    aligned_splits = chains.select(
        "path", col("offset").alias("start"), col("successor").alias("stop")
    )
    return repartition_for_compute(aligned_splits, ["path", "start"]).mapInArrow(
        read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def get_page_captures(records: DataFrame) -> DataFrame:
    """Return the full payload size, SHA-256 digest and source response of each page written by :func:`write_warc`.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for revisits,
    ``refers_to``. Sizes and digests are computed from the stored bytes; a revisit uses those of its response.
    """
    fields = col("fields")
    captures = materialize(
        records.select(
            fields["warc-page-id"].cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
            "record_type",
            coalesce(fields["warc-refers-to"], "record_id").alias("response_id"),
        )
    )
    responses = captures.where("record_type = 'response'")
    revisits = captures.where("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    response_salts = revisits.groupBy("response_id").agg(collect_salts("page_id"))
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .join(response_salts, "response_id")
    )
    resolved = join_salted(
        revisits,
        originals.dropDuplicates(["response_id"]),
        ["response_id"],
        "page_id",
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Find pages that duplicate the payload of an ``original`` with a smaller id. Only ids and digests are shuffled."""
    digests = materialize(pages.select("page_id", "digest"))
    aggregates = (
        F.min("page_id").alias("original"),
        count("*").alias("copies"),
        collect_salts("page_id"),
    )
    groups = digests.groupBy("digest").agg(*aggregates)
    duplicates = join_salted(
        digests, groups.where("copies > 1").drop("copies"), ["digest"], "page_id"
    )
    return duplicates.where("page_id != original").distinct()


def _record_id(page_id: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _build_page_record(
    page_id: int,
    digest: str,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
    compress: bool,
) -> bytes:
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None:
        return serialize_record(fields, http_header + payload, compress)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
    }
    return serialize_record(fields | revisit_fields, http_header, compress)


def _write_archive(
    output_dir: str, name: str, records: Iterable[bytes], file_bytes: int
) -> int:
    """Write records to a new archive until it reaches ``file_bytes`` or the input ends, and return its size."""
    size = 0
    with create_file(output_dir, name) as file:
        for record in records:
            size += file.write(record)
            if size >= file_bytes:
                break
    return size


def _open_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Split]]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(row["path"]) as file:
            yield row["path"], Split(
                file, row["start"], row["stop"], compressed=row["path"].endswith(".gz")
            )


def _to_record_batches(
    path: str, records: Iterable[tuple[int, WarcRecord]]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for offset, record in records:
        header_values = (
            record.fields.get(name)
            for name in ("warc-type", "warc-record-id", "warc-target-uri")
        )
        rows.append(
            dict(
                zip(
                    _RECORD_SCHEMA.names,
                    (path, offset, *header_values, record.fields, record.payload),
                )
            )
        )
        buffered_bytes += len(record.block)
        if buffered_bytes >= SLICE_SIZE:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
