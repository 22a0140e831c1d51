"""Vectorized tokenization and token hashing for a chunk of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

_WORD_BYTE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_TERM_BYTE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"

# Letters that do not round-trip through upper case, mapped to case folds of equal UTF-8 length.
_CASE_FOLD_REPLACEMENTS = {"ß": "ss", "ς": "σ"}

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_TOKEN_BYTES = 32


@dataclass(frozen=True)
class Tokens:
    """Tokens for a batch of texts, stored as byte ranges into ``data``.

    Text ``i`` starts at byte ``origins[i]`` and contains tokens ``bounds[i]:bounds[i + 1]``.
    ``unfolded`` is ``data`` before the case-fold replacements, so its code points map one-to-one
    to those of the original texts.
    """

    data: bytes
    unfolded: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return parent_indices_from_offsets(self.bounds)

    def strings(self) -> pa.Array:
        """Return the tokens as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        tokens_and_separators = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return tokens_and_separators.take(np.arange(0, len(tokens_and_separators), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, computed in 8-byte blocks."""
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        first_blocks = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix_hashes(
            lengths.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER) ^ first_blocks
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_TOKEN_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix_hashes(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxh64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes.view(np.int64)

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of each window of ``window_size`` tokens within a single text."""
        counts = np.maximum(np.diff(self.bounds) - window_size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts)

    def character_offsets(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given texts."""
        continuations = np.flatnonzero(np.frombuffer(self.unfolded, np.uint8) >> 6 == 2)
        text_offsets = self.origins[text_indices]
        extra_bytes = continuations.searchsorted(
            byte_offsets
        ) - continuations.searchsorted(text_offsets)
        return byte_offsets - text_offsets - extra_bytes


def split_words(texts: pa.Array) -> Tokens:
    """Split texts into words on ASCII whitespace, without normalization."""
    data, text_offsets = concatenate(texts)
    return _build_tokens(data, data, text_offsets, _WORD_BYTE_MASK)


def split_terms(texts: pa.Array) -> Tokens:
    """Split texts into terms: case-folded runs of letters, marks and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    unfolded, text_offsets = concatenate(normalized)
    data = unfolded
    for letter, folded in _CASE_FOLD_REPLACEMENTS.items():
        data = data.replace(letter.encode(), folded.encode())
    return _build_tokens(data, unfolded, text_offsets, _IS_TERM_BYTE)


def concatenate(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one UTF-8 buffer, with a space after each, and their byte boundaries."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    _, offsets_buffer, data = padded.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32, len(padded) + 1).astype(
        np.int64
    )
    return data[: text_offsets[-1]].to_pybytes(), text_offsets


def _build_tokens(
    data: bytes, unfolded: bytes, text_offsets: np.ndarray, byte_mask: bytes
) -> Tokens:
    in_token = np.frombuffer(b"\0" + data.translate(byte_mask), np.bool_)
    starts, ends = np.flatnonzero(in_token[1:] != in_token[:-1]).reshape(-1, 2).T.copy()
    return Tokens(
        data, unfolded, starts, ends, text_offsets, starts.searchsorted(text_offsets)
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to distribute unsigned 64-bit values uniformly."""
    for _ in range(2):
        values = values * np.uint64(_HASH_MULTIPLIER)
        values ^= values >> np.uint64(32)
    return values


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window by repeatedly doubling the window width."""
    values = hashes.view(np.uint64)
    if len(values) < window_size:
        return np.empty(0, np.int64)
    result, width = values, 1
    for bit in f"{window_size:b}"[1:]:
        result = (
            result[:-width] * np.uint64(pow(_HASH_MULTIPLIER, width, 1 << 64))
            + result[width:]
        )
        width *= 2
        if bit == "1":
            result = result[:-1] * np.uint64(_HASH_MULTIPLIER) + values[width:]
            width += 1
    return result.view(np.int64)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def parent_indices_from_offsets(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.ListArray:
    """Group values into ``n_lists`` lists. The values must be sorted by parent index."""
    offsets = parent_indices.searchsorted(np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
