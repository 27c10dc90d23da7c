"""Split a JSON array into the raw text of its elements.

Spark's JSON parsers re-serialize each element, which rounds long numbers and replaces lone surrogates, and they limit
document size and nesting depth. The raw layer is the only copy of the feed, so each element is sliced verbatim from
the response body.

The scan is non-recursive and decodes no values. One regex validates the tokens, and the rest is vectorized over the
structural characters of many documents at once: a cumulative sum gives each character its nesting level, and the
characters at one level delimit that level's values.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from tremorlake.schemas import BOOLEAN, INT, TEXT, record

BATCH_BYTES = 4 << 20

# JSON grammar (RFC 8259) for a top-level object. Bracket matching is validated separately.
_WHITESPACE = r"[ \t\r\n]*"
_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_MEMBER_NAME = rf"{_STRING}{_WHITESPACE}:{_WHITESPACE}"
_LEAF = rf"(?:{_STRING}|{_NUMBER}|true|false|null|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}}){_WHITESPACE}"
_ITEM = rf"(?:\[{_WHITESPACE}|\{{{_WHITESPACE}{_MEMBER_NAME})*{_LEAF}(?:[\]}}]{_WHITESPACE})*"
_OBJECT_PATTERN = rf"^{_WHITESPACE}\{{{_WHITESPACE}(?:\}}{_WHITESPACE}|{_MEMBER_NAME}{_ITEM}(?:,{_WHITESPACE}(?:{_MEMBER_NAME})?{_ITEM})*)$"

_QUOTE, _COLON, _COMMA, _BRACE, _END_BRACE, _BRACKET, _END_BRACKET = _MARKS = b'":,{}[]'
_IS_STRUCTURAL_BYTE = bytes(byte in _MARKS for byte in range(256))

# Start and end byte offsets of values in the scanned buffer. A missing value has an empty span.
Spans = tuple[np.ndarray, np.ndarray]


def json_array_size(text: Column, member: str) -> Column:
    """Return a struct of ``readable`` (the text is exactly one well-formed JSON object) and the ``size`` of ``member``.

    ``size`` is 0 if the member is missing or null, and null if it is not an array or the text is not readable.
    """

    @arrow_udf(record(readable=BOOLEAN, size=INT))
    def compute_sizes(texts: pa.Array) -> pa.Array:
        indexes = (
            _StructuralIndex(texts[row_slice], member)
            for row_slice in _batch_slices(_byte_lengths(texts), BATCH_BYTES)
        )
        return pa.concat_arrays(
            pa.StructArray.from_arrays(
                [index.readable, index.sizes], ["readable", "size"]
            )
            for index in indexes
        )

    return compute_sizes(text)


def explode_json_array(
    df: DataFrame,
    column: str,
    member: str,
    batch_bytes: int = BATCH_BYTES,
    **field_paths: Sequence[str],
) -> DataFrame:
    """Explode the array ``member``, replacing ``column`` with its ``size`` and each element's ``position`` and ``line``.

    Rows without elements are kept with a null position. ``field_paths`` maps extra output columns to member paths
    within an element; each column holds the raw JSON at that path, if present. For duplicate keys, the last occurrence
    is used. Tasks emit elements in batches of about ``batch_bytes``.
    """
    added_schema = record(
        size=INT, position=INT, line=TEXT, **dict.fromkeys(field_paths, TEXT)
    )

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _batch_slices(_byte_lengths(batch[column]), batch_bytes):
                index, passthrough = (
                    _StructuralIndex(batch[column][row_slice], member),
                    batch.drop_columns(column)[row_slice],
                )
                row_indices, positions, (starts, ends) = index.elements()
                for chunk in _batch_slices(ends - starts + 1, batch_bytes):
                    spans, parent_rows = (starts[chunk], ends[chunk]), passthrough.take(
                        row_indices[chunk]
                    )
                    json_columns = [
                        index.texts(index.find(spans, path, level=3))
                        for path in [(), *field_paths.values()]
                    ]
                    size_and_position = index.sizes.take(row_indices[chunk]), pa.array(
                        positions[chunk], pa.int32(), positions[chunk] < 0
                    )
                    yield pa.record_batch(
                        [*parent_rows.columns, *size_and_position, *json_columns],
                        [*parent_rows.column_names, *added_schema.names],
                    )

    return df.mapInArrow(
        explode_batches, StructType([*df.drop(column).schema, *added_schema])
    )


class _StructuralIndex:
    """Index of the structural characters in a batch of JSON objects, locating each valid object's ``member`` array."""

    def __init__(self, texts: pa.Array, member: str) -> None:
        texts = texts.cast(pa.large_binary())
        candidate_rows = (
            pc.indices_nonzero(pc.match_substring_regex(texts, _OBJECT_PATTERN))
            .to_numpy()
            .astype(int)
        )
        candidates = texts.take(candidate_rows)
        bounds = np.append(0, np.cumsum(_byte_lengths(candidates)))
        self._data = candidates.buffers()[2]
        self._places, self._symbols = _find_structural_chars(
            self._data.slice(0, bounds[-1]).to_pybytes()
        )
        self._levels, is_valid = _levels(
            self._symbols, np.searchsorted(self._places, bounds)
        )

        starts, ends = np.zeros((2, len(texts)), int)
        starts[candidate_rows[is_valid]], ends[candidate_rows[is_valid]] = (
            bounds[:-1][is_valid],
            bounds[1:][is_valid],
        )
        member_spans = self.find((starts, ends), [member], level=1)
        first_chars = (
            pc.binary_slice(self.texts(member_spans).view(pa.binary()), 0, 1)
            .fill_null(b"n")
            .to_numpy(False)
        )
        self._cuts = self._places[self._levels == 2]
        self._firsts = np.searchsorted(self._cuts, member_spans[0])
        self.readable = ends > starts
        counts = (np.searchsorted(self._cuts, member_spans[1]) - self._firsts - 1) * (
            first_chars == b"["
        )
        # An array without a comma has either one element or none, so check whether it is blank.
        ambiguous_rows = np.flatnonzero(counts == 1)
        counts[ambiguous_rows] = (
            _byte_lengths(self.texts(self._after(self._firsts[ambiguous_rows]))) > 0
        )
        self.sizes = pa.array(
            counts,
            pa.int32(),
            ~self.readable | ((first_chars != b"[") & (first_chars != b"n")),
        )

    def elements(self) -> tuple[np.ndarray, np.ndarray, Spans]:
        """Return each element's row index, position and span. Rows without elements get a placeholder at position -1."""
        counts = self.sizes.fill_null(0).to_numpy()
        row_indices = np.repeat(np.arange(len(counts)), np.maximum(counts, 1))
        positions = (
            np.arange(len(row_indices))
            - np.searchsorted(row_indices, row_indices)
            - (counts[row_indices] == 0)
        )
        spans = np.zeros((2, len(row_indices)), int)
        spans[:, positions >= 0] = self._after(
            (self._firsts[row_indices] + positions)[positions >= 0]
        )
        return row_indices, positions, tuple(spans)

    def find(self, spans: Spans, path: Sequence[str], level: int) -> Spans:
        """Resolve a path of member names within each span. ``level`` is the nesting level of the objects in ``spans``."""
        for depth, name in enumerate(path, level):
            char_offsets, symbols = (
                values[self._levels == depth]
                for values in (self._places, self._symbols)
            )
            colons = np.flatnonzero(symbols == _COLON)
            key_pattern = "".join(
                rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name
            )
            keys = self._slices((char_offsets[colons - 1] + 1, char_offsets[colons]))
            colons = colons[
                pc.match_substring_regex(
                    keys, rf'^{_WHITESPACE}"{key_pattern}"{_WHITESPACE}$'
                ).to_numpy(False)
            ]
            starts = np.append(0, char_offsets[colons] + 1)
            ends = np.append(0, char_offsets[colons + 1])
            last_match = np.searchsorted(starts, spans[1], "right") - 1
            last_match *= starts[last_match] > spans[0]
            spans = starts[last_match], ends[last_match]
        return spans

    def texts(self, spans: Spans) -> pa.Array:
        """Return each span's text, trimmed and with line breaks replaced by spaces. Missing values are null."""
        texts = pc.ascii_trim_whitespace(
            self._slices(spans).cast(pa.binary()).view(pa.string())
        )
        return pc.replace_substring(pc.replace_substring(texts, "\n", " "), "\r", " ")

    def _after(self, delimiter_indices: np.ndarray) -> Spans:
        return self._cuts[delimiter_indices] + 1, self._cuts[delimiter_indices + 1]

    def _slices(self, spans: Spans) -> pa.Array:
        """Return each span's bytes. Spans are in ascending order, so they and their gaps form a zero-copy buffer view."""
        is_present = spans[1] > spans[0]
        offsets = np.append(0, np.column_stack(spans)[is_present])
        view = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), self._data],
        )
        return view.take(pa.array(2 * np.cumsum(is_present) - 1, mask=~is_present))


def _find_structural_chars(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and byte values of the braces, brackets, commas and colons outside string literals."""
    masked_data = data.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    offsets = np.flatnonzero(
        np.frombuffer(masked_data.translate(_IS_STRUCTURAL_BYTE), bool)
    )
    symbols = np.frombuffer(masked_data, np.uint8)[offsets]
    outside_string = ~np.logical_xor.accumulate(symbols == _QUOTE) & (symbols != _QUOTE)
    return offsets[outside_string], symbols[outside_string]


def _levels(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's nesting level (1 at the top level, 0 in malformed documents) and a per-document validity mask."""
    is_closing = (symbols == _END_BRACE) | (symbols == _END_BRACKET)
    depths = np.cumsum(
        ((symbols == _BRACE) | (symbols == _BRACKET)).view(np.int8) - is_closing,
        dtype=np.int32,
    )
    depths -= np.repeat(depths[bounds[:-1]] - 1, np.diff(bounds))
    has_error = depths < 1
    has_error[bounds[1:] - 1] = depths[bounds[1:] - 1] != 0
    levels = (depths + is_closing) * np.repeat(
        ~np.logical_or.reduceat(has_error, bounds[:-1]), np.diff(bounds)
    )

    # A stable sort by level makes each container's symbols contiguous. They must follow the pattern {:,:} or [,,].
    order = np.argsort(
        levels.astype(np.min_scalar_type(levels.max(initial=0))), kind="stable"
    )
    sorted_symbols = symbols[order]
    in_object_after = (
        (sorted_symbols == _BRACE)
        | (sorted_symbols == _COLON)
        | ((sorted_symbols == _COMMA) & (np.roll(sorted_symbols, 1) == _COLON))
    )
    in_object_before = (
        (sorted_symbols == _END_BRACE)
        | (sorted_symbols == _COLON)
        | ((sorted_symbols == _COMMA) & (np.roll(sorted_symbols, -1) == _COLON))
    )
    has_error[order] |= ~is_closing[order] & (
        in_object_after != np.roll(in_object_before, -1)
    )
    is_valid = ~np.logical_or.reduceat(has_error, bounds[:-1])
    return levels * np.repeat(is_valid, np.diff(bounds)), is_valid


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def _batch_slices(sizes: np.ndarray, batch_bytes: int) -> Iterator[slice]:
    batch_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // batch_bytes, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(sizes)])
    )
