"""Document fingerprinting using context-triggered piecewise hashing (Kornblum, 2006).

A chunk ends wherever the rolling hash of the last eight bytes (the context) falls below 2**32 / block size. Boundaries
are content-defined, so an edit changes only the chunks it touches. Each chunk contributes one character to a
signature, and a fingerprint contains the signatures at one block size and at twice that size::

    block size:fine signature:coarse signature:text checksum

The block size is the smallest power of two that splits the whole text into at most 64 chunks. Only the first occurrence
of a context triggers a boundary, so repeated content cannot fill up the signature. The format is not compatible with
other fuzzy-hashing tools.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    xxhash64,
)

from tremorlake.functions.binding import let
from tremorlake.llm.documents import select_id_and_text
from tremorlake.operators.keyed import (
    MAX_BROADCAST_ROWS,
    join_skewed_lookup,
    least_per_key,
)
from tremorlake.scratch import materialize, materialize_with_metrics

CONTEXT_BYTES = 8
SIGNATURE_CHUNKS = 64
# Unrelated signatures share about a fifth of their characters by chance, but very rarely a substring this long.
COMMON_SUBSTRING_LENGTH = 4
MIN_SIMILARITY = 0.5

_BASE64 = np.frombuffer(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/".encode(),
    np.uint8,
)
_MULTIPLIER = 0x9E3779B1


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``fingerprint`` of its full ``text``.

    Duplicate rows and rows with a null id are fingerprinted like any other. Other columns are ignored regardless of
    name, and empty input returns no rows. No shuffle is required.
    """
    return select_id_and_text(documents).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def fingerprint(text: Column | str) -> Column:
    """Compute a fingerprint of at most 150 characters for a text of any length. Null text is treated as empty."""

    @arrow_udf("string")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [fingerprint_of(value.as_buffer() or b"") for value in texts],
                pa.string(),
            )

    return fingerprints(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Compute the symmetric similarity of two fingerprints, from 0 to 1, or null if either is null.

    The score is 1 minus the indel distance of their signatures at a common block size, normalized by the signatures'
    combined length. It is 0 if there is no common block size, or no common substring of ``COMMON_SUBSTRING_LENGTH``
    characters. Identical fingerprints score 1.
    """

    @arrow_udf("double")
    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist(), strict=True)
        return pa.array(
            [None if None in pair else fingerprint_similarity(*pair) for pair in pairs],
            pa.float64(),
        )

    return compare(left, right)


def match_fingerprints(
    fingerprints: DataFrame,
    known: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``known_id`` and ``likeness`` of its best match among known documents.

    Both inputs have the output schema of ``fingerprint_documents``. The result is equivalent to an all-pairs
    comparison, but only distinct fingerprints that share a blocking key (a signature n-gram at the same block size) are
    compared. The blocking index of ``known`` is broadcast if it has at most ``max_broadcast_rows`` rows. Neither a hot
    blocking key nor a heavily duplicated fingerprint is concentrated in a single task.

    Ties are broken by the smallest id, and known rows with a null id are excluded. The match columns are null for rows
    with a null fingerprint or with no positive similarity of at least ``min_similarity``. Duplicate rows each get a
    result, other columns are ignored, and empty input returns no rows.
    """
    queries = materialize(fingerprints.select("doc_id", "fingerprint"))
    distinct = materialize(
        queries.select("fingerprint").dropna().distinct()
    ).withColumn("key", xxhash64("fingerprint"))
    valid_known = known.select("doc_id", col("fingerprint").alias("known")).dropna()
    known_keys = (
        valid_known.groupBy("known")
        .agg(F.min("doc_id").alias("known_id"))
        .withColumn("run", explode(_blocking_keys("known")))
    )
    index, metrics = materialize_with_metrics(known_keys, {"runs": count("*")})

    probes = distinct.select("key", explode(_blocking_keys("fingerprint")).alias("run"))
    if metrics["runs"] <= max_broadcast_rows:
        hits = probes.join(broadcast(index), "run")
    else:
        hits = join_skewed_lookup(probes, index, "run", "key")
    candidate_pairs = hits.drop("run").distinct().join(distinct, "key")
    scored = candidate_pairs.select(
        "fingerprint", "known_id", likeness("fingerprint", "known").alias("likeness")
    )
    score = col("likeness")
    best_matches = least_per_key(scored, ["fingerprint"], struct(-score, "known_id"))
    matched = join_skewed_lookup(
        queries,
        best_matches.filter((score > 0) & (score >= min_similarity)),
        "fingerprint",
        "doc_id",
        "left",
    )
    return matched.select("doc_id", "known_id", "likeness")


def _blocking_keys(column: str) -> Column:
    """Hash the full fingerprint and each signature n-gram with its block size. Similar fingerprints share a key."""

    def hash_ngrams(signature: Column, block_size: Column) -> Column:
        ngrams = regexp_extract_all(
            signature, lit(f"(?=(.{{{COMMON_SUBSTRING_LENGTH}}}))"), 1
        )
        return transform(ngrams, lambda ngram: xxhash64(block_size, ngram))

    def hash_signatures(parts: Column) -> Column:
        block_size = parts[0].cast("long")
        return concat(
            hash_ngrams(parts[1], block_size), hash_ngrams(parts[2], 2 * block_size)
        )

    return array_distinct(
        array_append(let(split(column, ":"), hash_signatures), xxhash64(column))
    )


def fingerprint_of(text: bytes | pa.Buffer) -> str:
    hashes = rolling_hashes(np.frombuffer(text, np.uint8))
    sorted_hashes = np.sort(hashes)
    distinct = np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )
    # At most 63 distinct hashes may fall below the threshold, because the end of the text closes one more chunk.
    max_threshold = (
        int(distinct[SIGNATURE_CHUNKS - 1])
        if len(distinct) >= SIGNATURE_CHUNKS
        else 2**31
    )
    threshold = 1 << (max_threshold.bit_length() - 1)

    triggers = np.flatnonzero(hashes[:-1] < threshold)
    chunk_ends = np.sort(triggers[np.unique(hashes[triggers], return_index=True)[1]])
    fine = _compute_signature(hashes, chunk_ends)
    coarse = _compute_signature(hashes, chunk_ends[hashes[chunk_ends] < threshold // 2])
    return f"{2**32 // threshold}:{fine}:{coarse}:{xxhash.xxh32_hexdigest(text)}"


def rolling_hashes(text: np.ndarray) -> np.ndarray:
    """Compute a bit-mixed polynomial hash of the context ending at each byte, by repeatedly doubling its width."""
    hashes, width = text + np.uint32(1), 1
    while width < CONTEXT_BYTES:
        hashes[width:] += hashes[:-width] * np.uint32(pow(_MULTIPLIER, width, 2**32))
        width *= 2
    hashes ^= hashes >> 15
    hashes *= np.uint32(_MULTIPLIER)
    return hashes


def _compute_signature(hashes: np.ndarray, chunk_ends: np.ndarray) -> str:
    """Encode each chunk as one Base64 character, using the top six bits of the sum of its rolling hashes."""
    if not len(hashes):
        return ""
    sums = np.add.reduceat(
        hashes, np.concatenate([[0], chunk_ends + 1]), dtype=np.uint32
    )
    return _BASE64[sums >> 26].tobytes().decode()


def fingerprint_similarity(left: str, right: str) -> float:
    if left == right:
        return 1.0
    left_signatures = _parse_signatures(left)
    right_signatures = _parse_signatures(right)
    pairs = [
        (left_signatures[size], right_signatures[size])
        for size in left_signatures.keys() & right_signatures.keys()
    ]
    scores = (
        1 - edit_distance(a, b) / (len(a) + len(b))
        for a, b in pairs
        if _has_common_substring(a, b)
    )
    return max(scores, default=0.0)


def _parse_signatures(fingerprint_text: str) -> dict[int, str]:
    block_size, fine, coarse, _ = fingerprint_text.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _has_common_substring(left: str, right: str) -> bool:
    return any(
        left[start : start + COMMON_SUBSTRING_LENGTH] in right
        for start in range(len(left) - COMMON_SUBSTRING_LENGTH + 1)
    )


def edit_distance(left: str, right: str) -> int:
    """Compute the indel distance (insertions and deletions only) between two signatures using bit-parallel LCS."""
    char_masks = dict.fromkeys(left + right, 0)
    for position, char in enumerate(left):
        char_masks[char] |= 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks[char]
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()
