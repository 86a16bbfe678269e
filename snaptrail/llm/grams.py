"""Hashed character patterns of words, for classifiers that add up over words."""

from __future__ import annotations

import re

import numpy as np

MARKS = re.compile(r"[^\w ]+|_+")


def letters_of(words: list[bytes], bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Code points of `` word word word `` in small letters and, for each, the
    number of its word. A word owns the blank before it. ``bare`` drops
    punctuation inside and around words."""
    text = (b" " + b" ".join(words) + b" ").decode("utf-8", "replace").lower()
    if bare:
        text = MARKS.sub("", text)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return points, np.cumsum(points == 32) - 1


def patterns(points: np.ndarray, offsets: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the pattern of characters at ``offsets`` lies inside one word (its
    blanks at either end included), and the hash of each such pattern."""
    n = len(points) - offsets[-1]
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    blanks = np.cumsum(points == 32)
    start = np.arange(n)
    inside = blanks[start + offsets[-1] - 1] == blanks[start] if offsets[-1] else points[start] != 32
    start = start[inside]
    mixed = np.full(len(start), 7 + len(offsets) * 131 + offsets[-1], np.uint64)
    for offset in offsets:
        mixed = (mixed ^ points[start + offset]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return start, (mixed >> np.uint64(64 - bits)).astype(np.int64)


def per_word(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of ``values`` for each of ``n`` words."""
    if values.ndim == 1:
        return np.bincount(owner, values, minlength=n)[:n]
    return np.stack([np.bincount(owner, column, minlength=n)[:n] for column in values.T], axis=1)
