"""Store token ids in binary shards, with Elias-Fano encoded document boundaries instead of an offset table.

Shard layout (all little-endian): concatenated token ids, document boundaries, ``doc_id`` values, and a footer. The
manifest records the shard order and each shard's token count.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from demandloom.llm.batches import (
    split_by_size,
    sizes_to_offsets,
    iter_document_slices,
    flatten_bytes,
    flatten_lists,
    build_list_array,
    build_binary_array,
)
from demandloom.llm.elias_fano import EliasFano
from demandloom.llm.storage import (
    commit_manifest,
    create_file,
    unique_file_name,
    read_manifest,
)
from demandloom.llm.tables import select_texts_with_id
from demandloom.llm.tokenizing import Encoder, compute_checksums, append_end_id
from demandloom.runtime import repartition_for_compute, task_count
from demandloom.sources.files import open_file, qualify_path

_MAGIC = b"TOKENEF1"
# Byte sizes of the boundaries section, the doc_id section and a single token id, followed by the magic bytes.
_FOOTER_FORMAT = "<IIB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_PACKED_SCHEMA = "range_no int, doc_id long, ids binary"
_MANIFEST_SCHEMA = (
    "name string, first_doc_id long, serial long, n_docs long, n_tokens long"
)
_DOCS_PER_SELECT = 2**16

# A batch of documents as (doc_id values, concatenated token ids, token count per document).
EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


class Shard:
    """Random-access reader for the documents in an open shard file, suitable for training data loaders."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_BYTES
        footer = file.read_at(_FOOTER_BYTES, max(0, footer_offset))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token shard")
        boundary_bytes, doc_id_bytes, self._id_bytes, _ = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        index = file.read_at(
            boundary_bytes + doc_id_bytes, footer_offset - boundary_bytes - doc_id_bytes
        )
        self._file = file
        self.boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self.doc_ids = EliasFano.from_bytes(index[boundary_bytes:])

    def __len__(self) -> int:
        return self.doc_ids.count

    def read(self, start: int, stop: int, tokens_before: int = 0) -> pa.RecordBatch:
        """Read the documents at positions ``[start, stop)``, fetching only their token ids from the file."""
        offsets = self.boundaries.select(start, stop + 1)
        data = self._file.read_at(
            (offsets[-1] - offsets[0]) * self._id_bytes, offsets[0] * self._id_bytes
        )
        ids = np.frombuffer(data, f"<u{self._id_bytes}").astype(np.int32)
        return pa.record_batch(
            {
                "doc_id": self.doc_ids.select(start, stop),
                "start": tokens_before + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids_crc32": compute_checksums(ids, offsets - offsets[0]),
                "ids": build_list_array(offsets - offsets[0], ids),
            }
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    end_id: int,
    id_bytes: int = 2,
    shard_tokens: int = 2**27,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new ``folder`` in ascending ``doc_id`` order.

    Each token id takes ``id_bytes`` bytes (2 or 4); an out-of-range id fails the job. A task starts a new shard once
    the current one reaches ``shard_tokens``, and documents never span shards. A null or empty text is stored as just
    ``end_id``. Rows with a null ``doc_id`` are dropped. Rows with the same ``doc_id`` are all stored, ordered by their
    token ids. Each text is tokenized in full, using tens of times its size in memory. Other columns are not read.

    Texts are read once and tokenized map-side. Only the packed token ids are shuffled and sorted.
    """
    if id_bytes not in (2, 4):
        raise ValueError(f"id_bytes must be 2 or 4, not {id_bytes}")
    folder, texts = qualify_path(docs.sparkSession, folder), select_texts_with_id(docs)
    range_boundaries = _compute_range_boundaries(texts)
    # Pack ids as big-endian so that binary sort order matches numeric order.
    packed_dtype = f">u{id_bytes}"
    stored_dtype = f"<u{id_bytes}"

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, text_slice in iter_document_slices(batches):
            ids, offsets = append_end_id(*flatten_lists(encoder(text_slice)), end_id)
            if ids.min() < 0 or int(ids.max()) >= 256**id_bytes:
                raise ValueError(
                    f"ids from {ids.min()} to {ids.max()} do not fit into {id_bytes} bytes"
                )
            packed = build_binary_array(
                offsets * id_bytes, ids.astype(packed_dtype).view(np.uint8)
            ).cast(pa.binary())
            partition_ids = range_boundaries.searchsorted(doc_ids, "right").astype(
                np.int32
            )
            yield pa.record_batch(
                {"range_no": partition_ids, "doc_id": doc_ids, "ids": packed}
            )

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        for batch in batches:
            (data, offsets), doc_ids = (
                flatten_bytes(batch["ids"]),
                batch["doc_id"].to_numpy(),
            )
            sizes = np.diff(offsets) // id_bytes
            for chunk in split_by_size(sizes, shard_tokens):
                ids = data[offsets[chunk.start] : offsets[chunk.stop]].view(
                    packed_dtype
                )
                yield doc_ids[chunk].copy(), ids.astype(stored_dtype), sizes[chunk]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = unpack_batches(batches)
        for shard_idx, first_batch in enumerate(pending):
            manifest_row = _write_shard(
                folder, chain([first_batch], pending), shard_tokens, shard_idx
            )
            yield pa.RecordBatch.from_pylist([manifest_row])

    partitioned = texts.mapInArrow(encode_batches, _PACKED_SCHEMA).repartitionById(
        len(range_boundaries) + 1, "range_no"
    )
    commit_manifest(
        partitioned.sortWithinPartitions("doc_id", "ids").mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        ),
        folder,
    )


def _compute_range_boundaries(docs: DataFrame) -> np.ndarray:
    """Return the starting ``doc_id`` of every range partition except the first. Only that column is read.

    Boundaries are precomputed because Spark would otherwise sample the tokenized rows, tokenizing everything twice.
    """
    partitioned = docs.select("doc_id").repartitionByRange(
        task_count(docs.sparkSession), "doc_id"
    )
    lower_bounds = partitioned.groupBy(spark_partition_id()).agg(
        F.min("doc_id").alias("first")
    )
    return np.unique(lower_bounds.toArrow()["first"].to_numpy())[1:]


def _write_shard(
    folder: str, batches: Iterable[EncodedBatch], shard_tokens: int, shard_idx: int
) -> dict:
    """Write documents from ``batches`` to a new shard until it is full, and return its manifest row."""
    name = unique_file_name(".tokens")
    all_doc_ids = []
    all_sizes = []
    n_tokens = 0
    with create_file(folder, name) as file:
        for doc_ids, ids, sizes in batches:
            file.write(ids.tobytes())
            all_doc_ids.append(doc_ids)
            all_sizes.append(sizes)
            n_tokens += len(ids)
            if n_tokens >= shard_tokens:
                break
        boundary_data = EliasFano.encode(
            sizes_to_offsets(np.concatenate(all_sizes))
        ).to_bytes()
        doc_index = EliasFano.encode(np.concatenate(all_doc_ids))
        doc_id_data = doc_index.to_bytes()
        file.write(boundary_data + doc_id_data)
        file.write(
            struct.pack(
                _FOOTER_FORMAT,
                len(boundary_data),
                len(doc_id_data),
                ids.itemsize,
                _MAGIC,
            )
        )
    return {
        "name": name,
        "first_doc_id": doc_index.base,
        "serial": shard_idx,
        "n_docs": doc_index.count,
        "n_tokens": n_tokens,
    }


def list_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: ``path``, ``first_doc_id``, ``n_docs``, ``n_tokens`` and offset ``tokens_before``."""
    running_total = F.sum("n_tokens").over(Window.orderBy("first_doc_id", "serial"))
    return (
        read_manifest(spark, folder)
        .withColumn("tokens_before", running_total - col("n_tokens"))
        .drop("serial")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32``, ``ids``."""

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(row["path"]) as file:
                shard = Shard(file)
                for start in range(0, len(shard), _DOCS_PER_SELECT):
                    offsets = shard.boundaries.select(
                        start, min(start + _DOCS_PER_SELECT, len(shard)) + 1
                    )
                    for chunk in split_by_size(np.diff(offsets)):
                        yield shard.read(
                            start + chunk.start,
                            start + chunk.stop,
                            row["tokens_before"],
                        )

    shards = repartition_for_compute(
        list_token_shards(spark, folder).select("path", "tokens_before"),
        ["tokens_before"],
    )
    return shards.mapInArrow(
        read_shards,
        "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>",
    )
