"""Vectorized word encoding and hashing. Each distinct word is processed in Python at most once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_digest

from taskfolio.llm.batches import GOLDEN_RATIO, RaggedArray, concat_ranges, splitmix64

PieceEncoder = Callable[[list[str]], Iterable[bytes]]
"""Maps each text piece to its encoded values as bytes. Must be hashable."""

MAX_CACHED_PIECES = 350_000
MAX_CACHED_PIECE_LENGTH = 48

# UTF-8 encodings of the non-ASCII whitespace characters. U+3000 is the highest such code point.
_MULTIBYTE_WHITESPACE = [
    chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
]
# Pads a word's last 8-byte chunk with 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.array([2**64 - 256**count for count in range(9)], np.uint64)


def encode_words(
    texts: pa.Array,
    translation: PieceEncoder,
    dtype: np.dtype | str,
    cut_stops: bool = False,
) -> RaggedArray:
    """Split each text into pieces and encode them in order with ``translation``.

    A piece is usually one word with its leading whitespace, but may contain several words or none.
    With ``cut_stops``, a period or comma after a lowercase ASCII letter also starts a new piece.
    """
    pieces, text_offsets = _cut(texts, cut_stops)
    encoded = RaggedArray.of_binary(
        _get_piece_cache(translation).translate(pieces), dtype
    )
    return RaggedArray(encoded.values, encoded.offsets[text_offsets])


def hash_words(words: Iterable[str]) -> bytes:
    """Return the concatenated 64-bit hashes of ``words``."""
    return b"".join([xxh3_64_digest(word.encode()) for word in words])


def hash_lowercase_words(texts: pa.Array) -> RaggedArray:
    """Lowercase each text, split it on Unicode whitespace and return a 64-bit hash per word.

    Words are read from the batch buffer in 8-byte chunks, without creating Python strings.
    """
    # Normalize the two lowercase forms of sigma so that they hash identically.
    data, offsets = RaggedArray.of_binary(
        pc.replace_substring(pc.utf8_lower(texts), "ς", "σ"), np.uint8
    )
    # Insert a space before each text as a separator, and eight at the end to keep reads in bounds.
    data = np.insert(data, np.append(offsets, [len(data)] * 7), ord(" "))
    is_whitespace = _whitespace_mask(data)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(positions: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            chunks[positions] | _PADDING_MASKS[np.minimum(word_ends - positions, 8)]
        )

    hashes = hash_chunks(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    tail_counts = (ends[long_words] - starts[long_words] - 1) // 8
    word_idx = np.repeat(long_words, tail_counts)
    chunk_idx = concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_hashes = (
        hash_chunks(starts[word_idx] + 8 * chunk_idx, ends[word_idx])
        + chunk_idx.view(np.uint64) * GOLDEN_RATIO
    )
    np.add.at(hashes, word_idx, splitmix64(tail_hashes))
    return RaggedArray(
        hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def _whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Flag the UTF-8 bytes that ``str.split`` treats as whitespace. ``data`` must end in a space."""
    mask = ((data >= 0x1C) & (data <= 0x20)) | ((data >= 0x09) & (data <= 0x0D))
    lead_positions = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    for width in (2, 3):
        positions = lead_positions[:, None] + np.arange(width)
        spaces = [
            int.from_bytes(space, "little")
            for space in _MULTIBYTE_WHITESPACE
            if len(space) == width
        ]
        mask[positions[np.isin(data[positions] @ 256 ** np.arange(width), spaces)]] = (
            True
        )
    return mask


def _cut(texts: pa.Array, cut_stops: bool) -> tuple[pa.Array, np.ndarray]:
    """Split ``texts`` and return all pieces along with the index of each text's first piece."""
    data, offsets = RaggedArray.of_binary(texts, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    # Never split a whitespace run. All multibyte whitespace starts with byte C2, E1, E2 or E3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    if cut_stops:
        is_punctuation = (data[1:] == ord(".")) | (data[1:] == ord(","))
        is_boundary[1:-1] |= (
            is_punctuation & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(data, boundaries).to_binary().view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class _PieceCache:
    """Encoding cache for the first ``MAX_CACHED_PIECES`` short pieces; common words appear early."""

    def __init__(self, translation: PieceEncoder):
        self._translation = translation
        self._pieces = pa.array([], pa.string())
        self._values = pa.array([], pa.large_binary())

    def translate(self, pieces: pa.Array) -> pa.Array:
        num_cached = len(self._pieces)
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        uncached = dict_array.dictionary[num_cached:]
        encoded = self._translation(uncached.to_numpy(zero_copy_only=False).tolist())
        values = pa.concat_arrays([self._values, pa.array(encoded, pa.large_binary())])
        if num_cached < MAX_CACHED_PIECES:
            is_cacheable = pc.less_equal(
                pc.binary_length(dict_array.dictionary), MAX_CACHED_PIECE_LENGTH
            )
            self._pieces = dict_array.dictionary.filter(is_cacheable)[
                :MAX_CACHED_PIECES
            ]
            self._values = values.filter(is_cacheable)[:MAX_CACHED_PIECES]
        return values.take(dict_array.indices[num_cached:])


@lru_cache(maxsize=1)
def _get_piece_cache(translation: PieceEncoder) -> _PieceCache:
    """Return this worker's cache, which is reused across tasks for the most recent encoder only."""
    return _PieceCache(translation)
