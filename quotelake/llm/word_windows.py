"""Vectorized hashing and winnowing of word windows over a batch of texts.

A window is ``min_words`` consecutive words. Its fingerprint is the minimum hash of its word
k-grams, so identical windows have the same fingerprint. Adjacent windows that select the same
k-gram form a span, so a text has far fewer spans than words.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import xxhash

_POSITION_MASK = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Words up to this length use vectorized hashing in 8-byte chunks; longer ones are hashed in a loop.
_SHORT_WORD_BYTES = 32


class WindowSpans(NamedTuple):
    """Window spans, ordered by text and word position.

    For each span, ``owner`` is the text index, ``begin`` the starting word index in that text, and
    ``size`` the number of windows. Its window hashes start at index ``first`` of ``windows``.
    """

    owner: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    fingerprint: np.ndarray
    first: np.ndarray
    windows: np.ndarray

    def content(self) -> np.ndarray:
        """Hash each span's content using its first and last windows, which cover all its words."""
        hashes = _combine_hashes(
            self.windows[self.first], self.windows[self.first + self.size - 1]
        )
        return _combine_hashes(hashes, self.size.astype(np.uint64))


def winnow_words(texts: Sequence[bytes], min_words: int) -> WindowSpans:
    """Winnow texts into window spans, using k-grams one third of the window length."""
    word_hashes, offsets = _hash_words(texts)
    gram_size = max(1, min_words // 3)
    gram_hashes = _sliding_reduce(_combine_hashes, word_hashes, 1, gram_size)
    window_hashes = _sliding_reduce(_combine_hashes, gram_hashes, gram_size, min_words)

    # Pack each k-gram's position into the low bits so the sliding minimum also gives the argmin.
    packed = gram_hashes & ~_POSITION_MASK | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    minima = _sliding_reduce(np.minimum, packed, 1, min_words - gram_size + 1)

    # Windows that cross a text boundary form separate spans, which are dropped.
    limits = np.maximum(offsets[:-1], offsets[1:] - min_words + 1)
    is_boundary = np.zeros(len(word_hashes) + 1, bool)
    is_boundary[1 : len(minima)] = minima[1:] != minima[:-1]
    is_boundary[offsets] = is_boundary[limits] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = offsets.searchsorted(boundaries[:-1], "right") - 1
    in_text = boundaries[:-1] < limits[text_idx]
    text_idx = text_idx[in_text]
    starts = boundaries[:-1][in_text]
    sizes = np.diff(boundaries)[in_text]
    fingerprints = gram_hashes[minima[starts] & _POSITION_MASK]
    return WindowSpans(
        text_idx, starts - offsets[text_idx], sizes, fingerprints, starts, window_hashes
    )


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the word hashes and per-text word offsets."""
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)

    def read_chunks(indices: np.ndarray | slice, offset: int) -> np.ndarray:
        masks = _LOW_BYTE_MASKS.take(lengths[indices] - offset, mode="clip")
        return uint64_view[starts[indices] + offset] & masks

    hashes = _combine_hashes(read_chunks(slice(None), 0), lengths.astype(np.uint64))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        hashes[pending] = _combine_hashes(
            hashes[pending], _mix_bits(read_chunks(pending, offset))
        )
        pending = pending[lengths[pending] > offset + 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(joined[start : start + length])
        for start, length in zip(starts[pending].tolist(), lengths[pending].tolist())
    ]
    return hashes, starts.searchsorted(
        np.cumsum([0, *(len(text) + 1 for text in texts)])
    )


def _sliding_reduce(
    merge: Callable, values: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` items by doubling."""
    while step := min(width, target_width - width):
        values = merge(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mix_bits(_mix_bits(left) + right)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values
