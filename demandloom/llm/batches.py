"""Utilities for Arrow batches inside tasks: size-bounded slicing and zero-copy text splitting."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of bytes or list items per slice. Processing a text takes tens of times its size in memory.
SLICE_SIZE = 2**21

ASCII_SPACE = b" \t\n\x0b\x0c\r"

_SPACE, _WORD, _SYMBOL = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte in ASCII_SPACE
            else _WORD if byte > 127 or chr(byte).isalnum() else _SYMBOL
        )
        for byte in range(256)
    ],
    np.uint8,
)


def split_by_size(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is less than ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_slices(columns: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield size-bounded slices of text columns. Individual texts are never split."""
    for texts in columns:
        yield from (
            texts[chunk] for chunk in split_by_size(pc.binary_length(texts).to_numpy())
        )


def iter_document_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield document ids and texts in size-bounded slices."""
    for batch in batches:
        for chunk in split_by_size(pc.binary_length(batch["text"]).to_numpy()):
            yield batch["doc_id"][chunk].to_numpy(), batch["text"][chunk]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_lists(sizes: np.ndarray) -> np.ndarray:
    """Return each flattened element's index within its list, given the list sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array whose element ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def merge_by_mask(
    mask: np.ndarray, where_true: pa.Array, where_false: pa.Array
) -> pa.Array:
    """Merge the results for a column split by ``mask`` back into the original row order."""
    indices = np.where(mask, np.cumsum(mask), len(where_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([where_true, where_false]).take(indices)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of numeric lists. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes_to_offsets(
        sizes
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes_by_mask(
    data: np.ndarray, offsets: np.ndarray, split_after: np.ndarray
) -> pa.ListArray:
    """Split each text into a list of byte strings. ``split_after`` has a flag per byte of ``data`` except the last."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_list_array(
        np.searchsorted(boundaries, offsets), build_binary_array(boundaries, data)
    )


def terms(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into words and runs of ASCII symbols, returned in order as bytes."""
    data, offsets = flatten_bytes(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_run_start = np.diff(byte_classes, prepend=np.uint8(_SPACE)) != 0
    non_space = byte_classes != _SPACE
    spaces_before = np.searchsorted(np.flatnonzero(~non_space), offsets)
    return split_bytes_by_mask(
        data[non_space], offsets - spaces_before, is_run_start[non_space][1:]
    )


def factorize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and dictionary-encode the words; return the flat codes and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    non_space = _BYTE_CLASSES[data] != _SPACE
    is_word_start = np.diff(non_space, prepend=False)[non_space]
    words = split_bytes_by_mask(
        data[non_space],
        offsets - np.searchsorted(np.flatnonzero(~non_space), offsets),
        is_word_start[1:],
    )
    return factorize(words.values), words.offsets.to_numpy().astype(np.int64)


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy()
