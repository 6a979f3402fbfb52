"""Packing by power-of-two decomposition (Pouransari et al., 2024): no padding, and no sequence crosses documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, spark_partition_id

from demandloom.llm.batches import (
    sizes_to_offsets,
    iter_document_slices,
    flatten_bytes,
    flatten_lists,
    merge_by_mask,
    build_list_array,
    build_binary_array,
)
from demandloom.llm.tables import select_texts_with_id
from demandloom.llm.tokenizing import Encoder, compute_checksums, append_end_id
from demandloom.runtime import materialize_lookup, materialize

# ``place`` is a chunk's index among chunks of the same length in its partition. The partition id is added as ``run``.
_CHUNK_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, place long"


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    max_length: int = 2048,
    in_id_order: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the token ids into sequences of power-of-two length.

    Each document yields as many ``max_length`` sequences as fit, then one per set bit of the remainder, longest first.
    Returns one row per sequence with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``ids`` and their CRC-32. Sequence ids start at 0 and are ordered by descending length, then
    document and start, so each length bucket is a contiguous id range to sample batches from, regardless of input
    partitioning. This shuffles the texts. With ``in_id_order=False`` the shuffle is skipped and buckets keep input order.

    A null or empty text yields one sequence containing only ``end_id``. Rows with a null ``doc_id`` are dropped, and
    rows with duplicate ids are packed independently. Each text is tokenized whole, however long, which takes tens of
    times its size in memory. Other columns are not read.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    lengths = max_length >> np.arange(max_length.bit_length())

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_counts = np.zeros(len(lengths), np.int64)
        for doc_ids, texts in iter_document_slices(batches):
            token_ids, doc_offsets = append_end_id(
                *flatten_lists(encoder(texts)), end_id
            )
            doc_tokens = np.diff(doc_offsets)
            doc_idx, bucket_idx = _split_power_of_two_chunks(doc_tokens, lengths)
            chunk_offsets = sizes_to_offsets(lengths[bucket_idx])
            running_counts = bucket_counts + np.cumsum(
                bucket_idx[:, None] == np.arange(len(lengths)), axis=0
            )
            bucket_counts = running_counts[-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_idx],
                    "start": chunk_offsets[:-1] - doc_offsets[doc_idx],
                    "length": lengths[bucket_idx],
                    "ids_crc32": compute_checksums(token_ids, chunk_offsets),
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": _serialize_ids(token_ids, chunk_offsets),
                    "place": running_counts[np.arange(len(doc_idx)), bucket_idx] - 1,
                }
            )

    texts = select_texts_with_id(docs)
    if in_id_order:
        texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
    chunks = materialize(
        texts.mapInArrow(chunk_documents, _CHUNK_SCHEMA).withColumn(
            "run", spark_partition_id()
        )
    )
    chunks_with_offsets = chunks.join(
        materialize_lookup(_compute_sequence_offsets(chunks)), ["length", "run"]
    )
    sequence_id = (col("first_number") + col("place")).alias("sequence_id")
    token_ids = arrow_udf(_deserialize_ids, "array<int>")("ids", "length").alias("ids")
    return chunks_with_offsets.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", sequence_id, token_ids
    )


def _split_power_of_two_chunks(
    doc_tokens: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length bucket index of every chunk, in order."""
    counts = doc_tokens[:, None] // lengths
    counts[:, 1:] &= 1
    return np.divmod(np.repeat(np.arange(counts.size), counts.ravel()), len(lengths))


def _serialize_ids(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each chunk for intermediate storage, as uint16 if every id in the batch fits and int32 otherwise."""
    uint16_ids = token_ids.astype("<u2")
    encoded = (
        uint16_ids if np.array_equal(uint16_ids, token_ids) else token_ids.astype("<i4")
    )
    return build_binary_array(encoded.itemsize * offsets, encoded.view(np.uint8)).cast(
        pa.binary()
    )


def _deserialize_ids(stored: pa.Array, lengths: pa.Array) -> pa.Array:
    """Deserialize uint16 or int32 chunks written by :func:`_serialize_ids`."""

    def decode_chunks(mask: np.ndarray, dtype: str) -> pa.ListArray:
        data, offsets = flatten_bytes(stored.filter(mask))
        return build_list_array(
            offsets // np.dtype(dtype).itemsize, data.view(dtype).astype(np.int32)
        )

    is_uint16 = pc.binary_length(stored).to_numpy() == 2 * lengths.to_numpy()
    return merge_by_mask(
        is_uint16, decode_chunks(is_uint16, "<u2"), decode_chunks(~is_uint16, "<i4")
    )


def _compute_sequence_offsets(chunks: DataFrame) -> DataFrame:
    """Compute the first sequence id for each length and partition. Only counts are shuffled, never token ids."""
    counts = chunks.groupBy("length", "run").count()
    running_total = F.sum("count").over(Window.orderBy(desc("length"), "run"))
    return counts.select(
        "length", "run", (running_total - col("count")).alias("first_number")
    )
