"""Hashes of words and of word sequences, for tasks that compare texts."""

from __future__ import annotations

import re

import numpy as np
import xxhash

SPACE = re.compile(rb"[\x20\x09-\x0D]")


def mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Values spread again under another salt; equal values stay equal."""
    out = (values ^ np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(29)
    return out


class WordHasher:
    """Hashes the words of a text without taking it apart.

    A word's hash is the sum of its bytes' values, each times a power of
    ``BASE`` for its place in the word. Sums over a piece of text give those of
    all its words at once, once divided by the power where a word starts.
    """

    PIECE = 1 << 15
    BASE = 0x5851F42D4C957F2D

    def __init__(self):
        powers = lambda base: np.cumprod(np.array([1, *[base] * self.PIECE], np.uint64))
        self.powers, self.inverses = powers(self.BASE), powers(pow(self.BASE, -1, 1 << 64))
        self.values = mixed(np.arange(1, 257, dtype=np.uint64), 3)
        self.inside = np.array([not SPACE.match(bytes([b])) for b in range(256)])

    def __call__(self, text: bytes) -> np.ndarray:
        found, at = [np.empty(0, np.uint64)], 0
        while at < len(text):
            piece = np.frombuffer(text, np.uint8, min(self.PIECE, len(text) - at), at)
            inside = self.inside[piece]
            if at + len(piece) < len(text) and inside[-1]:  # end a piece between words
                gaps = np.flatnonzero(~inside)
                if not len(gaps):
                    end = m.start() if (m := SPACE.search(text, at)) else len(text)
                    found.append(np.array([xxhash.xxh3_64_intdigest(text[at:end])], np.uint64))
                    at = end
                    continue
                piece, inside = piece[: gaps[-1] + 1], inside[: gaps[-1] + 1]
            edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
            starts, ends = edges[::2], edges[1::2]
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.values[piece] * self.powers[: len(piece)])))
            found.append(mixed((sums[ends] - sums[starts]) * self.inverses[starts], 0))
            at += len(piece)
        return np.concatenate(found)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, from the hashes of the words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
        out += words[k : k + n]
    return mixed(out, 1)


def bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    total = np.zeros(64, np.int64)
    whole = len(hashes) // 255 * 255
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
    if whole:  # 255 bits at most add up within a byte
        total += bits[: whole * 64].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return total + bits[whole * 64 :].reshape(-1, 64).sum(axis=0, dtype=np.int64)
