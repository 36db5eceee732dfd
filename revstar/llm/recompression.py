"""Locally consistent parsing of word sequences by recompression.

A sequence of symbols is compressed in rounds.  In each round a run of equal symbols
becomes one symbol, and so does a left symbol followed by a right one, where a bit of
its name makes a symbol left or right.  New symbols are named by a fingerprint of what
they stand for, so every task gives equal content the same name without asking others.

Whether two neighbours merge depends on nothing but the symbols beside them.  Equal
substrings are therefore parsed alike except near their ends, wherever they stand.  The
parser keeps, for every symbol, the range of words its parse depended on: any text that
holds the same words there has the same symbol at the same place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from revstar.llm.words import mix, range_hashes

# A parse that depended on where a text begins or ends depended on words before all or after all.
_FAR = 1 << 40


@dataclass
class Symbols:
    """Symbol i stands for the words from start[i] on; its parse depended on words low[i]:high[i]."""

    name: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray
    text: np.ndarray


def letters(words: np.ndarray, text: np.ndarray) -> Symbols:
    """One symbol for each word; ``text`` says which text a word belongs to."""
    at = np.arange(len(words))
    return Symbols(words, at, at, at + 1, text)


def compress(symbols: Symbols, rounds: int) -> Symbols:
    for number in range(rounds):
        if len(symbols.name):
            symbols = _round(symbols, number + 1)
    return symbols


def _round(s: Symbols, number: int) -> Symbols:
    size = len(s.name)
    # Between neighbours i and i + 1: do they belong together?
    near = s.text[1:] == s.text[:-1]
    same = near & (s.name[1:] == s.name[:-1])
    right = (mix(s.name ^ mix(np.array([number], dtype=np.uint64))) & np.uint64(1)).astype(np.bool_)
    wish = near & ~same & ~right[:-1] & right[1:]
    in_run = np.zeros(size, dtype=np.bool_)
    in_run[1:] |= same
    in_run[:-1] |= same
    pair = wish & ~in_run[:-1] & ~in_run[1:]

    # A decision depended on both neighbours, and if they wished to pair also on those beyond
    # them.  Where a text begins or ends there is none, but in another text there may be one.
    low = np.full(size, -_FAR)
    high = np.full(size, _FAR)
    low[1:][near] = s.low[:-1][near]
    high[:-1][near] = s.high[1:][near]
    low[1:], high[:-1] = (np.where(wish, low[:-1], low[1:]), np.where(wish, high[1:], high[:-1]))

    firsts = np.flatnonzero(np.append(True, ~(same | pair)))
    lasts = np.append(firsts[1:], size) - 1
    name = s.name[firsts]
    merged = lasts > firsts
    name[merged] = range_hashes(s.name, firsts[merged], lasts[merged] + 1)
    return Symbols(name, s.start[firsts], low[firsts], high[lasts], s.text[firsts])
