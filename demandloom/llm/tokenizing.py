"""Tokenize texts inside Spark tasks, caching token ids per word to avoid repeated tokenizer calls."""

import json
import os
import string
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from demandloom.llm.batches import (
    ASCII_SPACE,
    sizes_to_offsets,
    split_bytes_by_mask,
    flatten_bytes,
    flatten_lists,
    merge_by_mask,
    build_list_array,
    positions_within_lists,
    build_binary_array,
)

# Maps an array of non-null texts to the int32 token ids of each text.
Encoder = Callable[[pa.Array], pa.ListArray]

# Word cache capacity per Python worker (about 50 bytes per entry), and the maximum size of a cached word in bytes.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 2**20, 32

_WORDS_PER_CALL = 256
_HASH_FACTORS = np.random.default_rng(0).integers(2**64, size=64, dtype=np.uint64)
_SENTENCE_MARKS = b".,;:!?"
_LAST_BYTES_OF_SPACES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]
# Tokenizer steps known never to use context across a ``split_words`` boundary. Splitters also split at each boundary.
_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LOCAL_STEPS = (
    *_SPLITTERS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def _build_split_table() -> np.ndarray:
    """Build a byte-pair lookup table of split points: non-whitespace then whitespace, or a letter then punctuation."""
    table = np.zeros((256, 256), bool)
    table[
        np.ix_(
            [byte for byte in range(256) if byte not in _LAST_BYTES_OF_SPACES],
            list(ASCII_SPACE),
        )
    ] = True
    table[np.ix_(list(string.ascii_letters.encode()), list(_SENTENCE_MARKS))] = True
    return table.ravel()


_SPLIT_TABLE = _build_split_table()


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts only where word-splitting tokenizers also split. Concatenating the pieces restores the text."""
    data, offsets = flatten_bytes(texts)
    return split_bytes_by_mask(
        data, offsets, _SPLIT_TABLE[data[:-1].astype(np.uint16) << 8 | data[1:]]
    )


def supports_wordwise_encoding(definition: dict) -> bool:
    """Check whether a tokenizer's JSON guarantees the same ids when :func:`split_words` pieces are encoded separately."""

    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            definition[section].get(steps_key, [definition[section]])
            if definition.get(section)
            else []
        )

    def matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
        return any(known_step.items() <= step.items() for known_step in known_steps)

    def is_word_local(token: dict) -> bool:
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        spans_words = (
            any(map(str.isspace, token["content"]))
            or len(split_words(pa.array([token["content"]]))[0]) > 1
        )
        return not (
            needs_context or spans_words or (token["normalized"] and normalizers)
        )

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        any(matches_any(step, _SPLITTERS) for step in pre_tokenizers[:1])
        and all(
            matches_any(step, _WORD_LOCAL_STEPS)
            for step in normalizers + pre_tokenizers
        )
        and all(map(is_word_local, definition["added_tokens"]))
        and not definition["model"].get("dropout")
    )


class WordCache:
    """Cache of token ids per word, stored in flat arrays indexed by a direct-mapped hash table.

    Frequent words tend to appear early, so entries are never evicted and a full cache accepts no new words.
    """

    def __init__(self, capacity: int = REMEMBERED_WORDS):
        self._capacity = capacity
        # Free slots point to entry 0, an empty-word sentinel that never occurs in a text.
        self._slots = np.zeros(4 * capacity, np.int32)
        self._words = self._packed_ids = pa.array([b""])

    def encode(self, texts: pa.Array, encode_words: Encoder) -> pa.ListArray:
        """Encode each text by concatenating its words' token ids. Only cache misses are passed to ``encode_words``."""
        words = split_words(texts)
        dict_encoded = words.flatten().cast(pa.binary()).dictionary_encode()
        distinct = dict_encoded.dictionary
        slots = _hash_words(dict_encoded.dictionary) % len(self._slots)
        entries = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(entries), distinct).to_numpy(
            zero_copy_only=False
        )
        new_words = distinct.filter(is_miss)
        ids, offsets = flatten_lists(encode_words(new_words.cast(pa.string())))
        new_ids = build_binary_array(
            4 * offsets, ids.astype(np.int32).view(np.uint8)
        ).cast(pa.binary())
        packed = merge_by_mask(
            is_miss, new_ids, self._packed_ids.take(entries[~is_miss])
        )

        is_cacheable = pc.binary_length(new_words).to_numpy() <= LONGEST_REMEMBERED
        insert_idx = np.flatnonzero((entries[is_miss] == 0) & is_cacheable)[
            : self._capacity - len(self._words)
        ]
        if len(insert_idx):
            self._slots[slots[is_miss][insert_idx]] = len(self._words) + np.arange(
                len(insert_idx)
            )
            self._words = pa.concat_arrays([self._words, new_words.take(insert_idx)])
            self._packed_ids = pa.concat_arrays(
                [self._packed_ids, new_ids.take(insert_idx)]
            )
        data, offsets = flatten_bytes(packed.take(dict_encoded.indices))
        return build_list_array(
            offsets[words.offsets.to_numpy()] // 4, data.view(np.int32)
        )


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    factors = _HASH_FACTORS.take(
        positions_within_lists(np.diff(offsets)) % len(_HASH_FACTORS)
    )
    return np.add.reduceat(factors * data, offsets[:-1]) >> 32


def create_worker_cache(spark: SparkSession) -> Broadcast:
    """Broadcast an empty dictionary that each Python worker keeps as its own cache across tasks."""
    return spark.sparkContext.broadcast({})


@dataclass(frozen=True)
class LibraryEncoder:
    """An :data:`Encoder` backed by the ``tokenizers`` library. Does not add special tokens."""

    definition: Broadcast
    memory: Broadcast
    match_special_tokens: bool

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, match_special_tokens: bool = True
    ) -> "LibraryEncoder":
        """Read a tokenizer's JSON file and broadcast it to the executors.

        As in the library, a special token that appears literally in a text is encoded as its special id, unless
        ``match_special_tokens`` is false.
        """
        definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        return cls(definition, create_worker_cache(spark), match_special_tokens)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        cache = self.memory.value
        if "by_words" not in cache:
            cache["tokenizer"], cache["words"] = self._tokenizer(), WordCache()
            cache["by_words"] = supports_wordwise_encoding(
                json.loads(self.definition.value)
            )
        return (
            cache["words"].encode(texts, self._encode_words)
            if cache["by_words"]
            else self._encode_whole(texts)
        )

    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not self.match_special_tokens
        return tokenizer

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self.memory.value["tokenizer"].encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating those whose tokens cannot merge across words to amortize per-call overhead."""
        data, offsets = flatten_bytes(words)
        joinable = np.isin(data[offsets[:-1]], list(ASCII_SPACE)) & ~np.isin(
            data[offsets[1:] - 1], _LAST_BYTES_OF_SPACES
        )
        joined_ids = self._encode_joined(words.filter(joinable))
        single_ids = self._encode_whole(words.filter(~joinable))
        return merge_by_mask(joinable, joined_ids, single_ids)

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        (data, offsets), word_starts = flatten_bytes(words), sizes_to_offsets(
            pc.utf8_length(words).to_numpy()
        )
        tokenizer = self.memory.value["tokenizer"]
        ids = []
        token_starts = []
        for word_idx in range(0, len(words), _WORDS_PER_CALL):
            text = (
                data[
                    offsets[word_idx] : offsets[
                        min(word_idx + _WORDS_PER_CALL, len(words))
                    ]
                ]
                .tobytes()
                .decode()
            )
            encoding, char_offset = tokenizer.encode(
                text, add_special_tokens=False
            ), word_starts.item(word_idx)
            ids += encoding.ids
            token_starts += [char_offset + start for start, _ in encoding.offsets]
        return build_list_array(
            np.searchsorted(np.array(token_starts), word_starts),
            np.array(ids, np.int32),
        )


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document in the flattened ``ids`` array, and return the new ids and offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute the CRC-32 of the ids between consecutive offsets, encoded as little-endian unsigned 32-bit integers."""
    ids = ids.astype("<i4", copy=False)
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.int64(),
    )
