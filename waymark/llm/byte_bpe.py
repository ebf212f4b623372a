"""Byte-level BPE tokenization on the executors, cached so that each distinct word is tokenized once.

A byte-level BPE tokenizer pre-tokenizes text with a fixed pattern and never merges across the resulting boundaries.
Text can therefore be chunked wherever that pattern is guaranteed to split. Chunks repeat heavily within a corpus, so
each worker caches its per-chunk results and uses Arrow to concatenate them for each text.
"""

import hashlib
import json
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

_REMEMBERED_BYTES = 24 * 2**20
_HASH_WEIGHTS = np.random.default_rng(0).integers(2**64, size=64, dtype=np.uint64)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Below this code point, all Unicode versions in use agree on which characters are letters.
_NEWER_SCRIPTS_START = "\u0530"
# The byte-level alphabet maps visible Latin-1 bytes to themselves and the rest to consecutive code points from 256.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _INVISIBLE_BYTES.index(byte) if byte in _INVISIBLE_BYTES else byte
    for byte in range(256)
]


class Vocabulary:
    """A byte-level BPE ``tokenizers`` file, read once and broadcast so executors do not need access to the path."""

    def __init__(self, spark: SparkSession, path: str):
        content = Path(path).read_text(encoding="utf-8")
        if not _is_plain_byte_bpe(json.loads(content)):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer with the standard split and no normalizer"
            )
        self.digest = hashlib.sha256(content.encode()).hexdigest()
        self._content = spark.sparkContext.broadcast(content)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)

    def description(self) -> dict:
        """Return the parsed tokenizer JSON."""
        return json.loads(self._content.value)

    def tokenizer(self) -> Tokenizer:
        """Build a ``Tokenizer`` with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self._content.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class ChunkMapper:
    """Applies ``compute`` to each chunk of a text and concatenates the resulting bytes.

    Chunks and their results are cached in flat arrays, which use a third of the memory of a dict. Lookups search by
    hash and then compare the full chunk.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute = compute
        # This sentinel entry keeps searches in bounds. It never matches because chunks are never empty.
        self._chunks = pa.array([""], pa.large_string())
        self._results = pa.array([b""], pa.large_binary())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)

    def __call__(self, texts: pa.Array) -> pa.LargeBinaryArray:
        offsets, data = get_offsets_and_data(texts.cast(pa.large_binary()))
        is_chunk_start = _find_safe_splits(data)
        is_chunk_start[offsets] = True
        chunk_offsets = np.flatnonzero(is_chunk_start)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        encoded = chunks.dictionary_encode()
        cache_rows = self._learn(encoded.dictionary)[encoded.indices.to_numpy()]
        result_offsets, result_data = get_offsets_and_data(
            self._results.take(cache_rows)
        )
        self._forget()
        output_offsets = result_offsets[np.searchsorted(chunk_offsets, offsets)]
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(texts),
            [None, *map(pa.py_buffer, (output_offsets, result_data))],
        )

    def _learn(self, chunks: pa.LargeStringArray) -> np.ndarray:
        """Return the cache row for each of the distinct ``chunks``, computing and inserting any cache misses."""
        hashes = _hash_chunks(chunks)
        sort_order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[sort_order])
        cache_rows = np.empty(len(chunks), np.int32)
        cache_rows[sort_order] = self._rows[positions]
        is_miss = pc.not_equal(self._chunks.take(cache_rows), chunks).to_numpy(
            zero_copy_only=False
        )[sort_order]
        miss_indices = sort_order[is_miss]
        positions = positions[is_miss]

        new_chunks = chunks.take(miss_indices)
        results = pa.array(
            list(map(self._compute, new_chunks.to_pylist())), pa.large_binary()
        )
        cache_rows[miss_indices] = len(self._chunks) + np.arange(len(miss_indices))
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._results = pa.concat_arrays([self._results, results])
        self._hashes = np.insert(self._hashes, positions, hashes[miss_indices])
        self._rows = np.insert(self._rows, positions, cache_rows[miss_indices])
        return cache_rows

    def _forget(self) -> None:
        # Frequent chunks tend to be cached early, so evict the newer half.
        while self._chunks.nbytes + self._results.nbytes > _REMEMBERED_BYTES:
            new_size = len(self._chunks) // 2
            self._chunks, self._results = (
                self._chunks[:new_size],
                self._results[:new_size],
            )
            self._hashes, self._rows = (
                self._hashes[self._rows < new_size],
                self._rows[self._rows < new_size],
            )
        # Arrow's memory pool would otherwise retain the memory of every discarded copy of the arrays.
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def encoder(vocabulary: Vocabulary) -> ChunkMapper:
    """Return this worker's cached mapper from texts to uint32 token ids."""
    tokenizer = vocabulary.tokenizer()
    apply_bpe = tokenizer.model.tokenize

    def encode(chunk: str) -> bytes:
        if pretoken := to_single_pretoken(chunk):
            return array("I", [token.id for token in apply_bpe(pretoken)]).tobytes()
        return array(
            "I", tokenizer.encode(chunk, add_special_tokens=False).ids
        ).tobytes()

    return ChunkMapper(encode)


def to_single_pretoken(chunk: str) -> str | None:
    """Map a chunk to the byte-level alphabet if it is one plain word that can skip costly pre-tokenization."""
    if chunk.removeprefix(" ").isalpha() and (
        chunk.isascii() or max(chunk) < _NEWER_SCRIPTS_START
    ):
        return chunk.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
    return None


def get_offsets_and_data(
    values: pa.LargeBinaryArray | pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow array's zero-based offsets, including the final end offset, and its data bytes."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _hash_chunks(chunks: pa.LargeStringArray) -> np.ndarray:
    offsets, data = get_offsets_and_data(chunks)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.add.reduceat(
        _HASH_WEIGHTS[positions % len(_HASH_WEIGHTS)] * data, offsets[:-1]
    )


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of split points: spaces and newlines after non-whitespace, and periods and commas after a-z."""
    previous, current = data[:-1], data[1:]
    splits = np.zeros(len(data) + 1, bool)
    splits[1:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    for byte in _MULTIBYTE_SPACE_BYTES:
        splits[2:-1] &= data[:-2] != byte
    splits[1:-1] |= (
        ((current == ord(".")) | (current == ord(",")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    return splits


def _is_plain_byte_bpe(description: dict) -> bool:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )

    def is_supported_token(token: dict) -> bool:
        depends_on_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        is_plain_word = (
            token["content"].strip(" ").isalpha() or token["content"].isspace()
        )
        content = np.frombuffer(token["content"].encode(), np.uint8)
        return not (
            depends_on_context or is_plain_word or _find_safe_splits(content).any()
        )

    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not description.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(is_supported_token, description["added_tokens"]))
    )
