"""Vectorized tokenization of text batches within a task, using arrays instead of Python strings."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Regex classes of the UTF-8 bytes that make up a token. Neither one splits a multi-byte character.
NOT_SPACE = rb"[^\x20\x09-\x0D]"
LOWER_ALPHANUMERIC = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

BATCH_BYTES = 4 << 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens. Text ``i`` has the ``vocabulary`` indices ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across batches."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_words(
    texts: pa.Array, token_pattern: bytes = NOT_SPACE, fold_case: bool = True
) -> TokenizedTexts:
    """Tokenize each text into runs of bytes matching ``token_pattern``.

    If ``fold_case`` is set, A-Z are lowercased first. A null text has no tokens.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    empty = pa.scalar("", pa.large_string())
    space = pa.scalar(" ", pa.large_string())
    terminated = pc.binary_join_element_wise(texts, empty, space)
    text_offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    data = (
        terminated.buffers()[2].slice(0, text_offsets[-1]).to_pybytes()
        if len(terminated)
        else b""
    )
    if fold_case:
        data = data.lower()

    separators = re.sub(token_pattern, b"", bytes(range(256)))
    is_token_byte = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(is_token_byte, prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    buffers = pa.py_buffer(lengths_to_offsets(ends - starts)), pa.py_buffer(
        data.translate(None, separators)
    )
    tokens = pa.LargeStringArray.from_buffers(len(starts), *buffers).dictionary_encode()
    return TokenizedTexts(
        tokens.dictionary,
        tokens.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
    )


def ngram_hashes(
    token_hashes: np.ndarray, n: int, starts: np.ndarray | None = None
) -> np.ndarray:
    """Return a hash for each n-gram of ``token_hashes``, or only for the n-grams beginning at ``starts``."""
    positions = slice(max(len(token_hashes) - n + 1, 0)) if starts is None else starts
    hashes = token_hashes[positions].copy()
    for shift in range(1, n):
        hashes *= _GOLDEN_RATIO
        hashes ^= hashes >> np.uint64(32)
        hashes += token_hashes[shift:][positions]
    return hashes


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes`` of ``text`` each, to bound a task's memory usage."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the segments defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` within each segment delimited by ``offsets``. Empty segments sum to 0."""
    lengths = np.diff(offsets)
    return np.bincount(
        np.repeat(np.arange(len(lengths)), lengths), values, len(lengths)
    )
