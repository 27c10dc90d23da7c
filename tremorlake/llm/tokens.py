"""Encode text to token ids on executors using a pretrained tokenizer."""

import os
from array import array
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tremorlake.llm.shared import CachedBroadcast
from tremorlake.llm.words import lengths_to_offsets, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 32
# Token ids and offsets use several times the memory of the source text, so encode it in batches of this size.
ENCODE_BATCH_BYTES = 2 << 20

_WORDS_PER_CHUNK = 256
_WORD_MARKER = "~"
_PROBE_TEXT = " Two  words,\tit's 12\r\nthree.\x0b\x0cÉté -x "


class Encoder:
    """Produces the same token ids as ``Tokenizer.encode`` with ``add_special_tokens=False``.

    If the tokenizer discards whitespace and encodes words independently, each distinct word is encoded only once. The
    first words seen, which include the most frequent ones, are cached for the lifetime of the worker.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def works_by_word(self) -> bool:
        text_ids, *word_ids = self._encode_each([_PROBE_TEXT, *_PROBE_TEXT.split()])
        return text_ids == b"".join(word_ids)

    @cached_property
    def _mark_id(self) -> int:
        ids = self.tokenizer.encode(_WORD_MARKER, add_special_tokens=False).ids
        return ids[0] if len(ids) == 1 else -1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets. Null text has no tokens."""
        if not self.works_by_word:
            return _flatten_token_ids(
                pa.array(
                    self._encode_each(texts.fill_null("").to_pylist()),
                    pa.large_binary(),
                )
            )
        words = split_words(texts, fold_case=False)
        ids, offsets = _flatten_token_ids(
            self._encode_words(words.vocabulary).take(words.codes)
        )
        # Arrow's memory pool would otherwise retain freed pages, and the worker outlives this job.
        pa.default_memory_pool().release_unused()
        return ids, offsets[words.bounds]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Build the hash table from the batch's words and probe it with the cached words to keep the table small.
        cached_ids = self._ids.take(
            _inverse_index(pc.index_in(self._words, words), len(words))
        )
        cache_misses = words.filter(cached_ids.is_null())
        chunks = batched(cache_misses.to_numpy(zero_copy_only=False), _WORDS_PER_CHUNK)
        encoded = pa.array(
            [ids for chunk in chunks for ids in self._encode_together(list(chunk))],
            pa.large_binary(),
        )
        if len(self._words) < MAX_CACHED_WORDS:
            is_cacheable = pc.less_equal(
                pc.binary_length(cache_misses), MAX_CACHED_WORD_BYTES
            )
            self._words = pa.concat_arrays(
                [self._words, cache_misses.filter(is_cacheable)]
            )
            self._ids = pa.concat_arrays([self._ids, encoded.filter(is_cacheable)])
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), encoded)

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode words as one marker-delimited string, which is much cheaper than encoding them separately.

        Falls back to per-word encoding if a word's tokens include the marker id.
        """
        (encoded,) = self._encode_each([f" {_WORD_MARKER} ".join(words)])
        ends = (
            4 * np.flatnonzero(np.frombuffer(encoded, np.uint32) == self._mark_id)
        ).tolist()
        if len(ends) != len(words) - 1:
            return self._encode_each(words)
        return [
            encoded[start + 4 : end]
            for start, end in zip([-4, *ends], [*ends, len(encoded)], strict=True)
        ]

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> CachedBroadcast[Encoder]:
    """Broadcast an ``Encoder`` for a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return CachedBroadcast(spark, Encoder(path.read_text(encoding="utf-8")))


def _flatten_token_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat token ids and per-element offsets of a newly built (unsliced) binary array."""
    offsets = lengths_to_offsets(pc.binary_length(encoded).to_numpy() // 4)
    return np.frombuffer(encoded.buffers()[2] or b"", np.uint32, offsets[-1]), offsets


def _inverse_index(positions: pa.Array, length: int) -> pa.Array:
    """Return the index in ``positions`` of each value in ``range(length)``, or null if it is absent."""
    indices = np.full(length, -1)
    indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
        positions.is_valid()
    ).to_numpy()
    return pa.array(indices, mask=indices < 0)
