"""Word hashes of whole batches of texts, computed with numpy.

A word is a run of bytes other than blank, tab and the line breaks 0x0A to 0x0D.
Letters A to Z count as lower case.  The hash of a word is a polynomial over
per-byte random numbers modulo 2^64, followed by a mixing step, and does not
depend on where the word stands or on the process that computes it.
"""

from __future__ import annotations

import numpy as np

# Thai to Khmer letters, kana and Han characters: scripts that put no blanks between words.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_BLOCK = 1 << 16


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(_INVERSE, _BLOCK)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words start.

    The second array has one more entry than there are texts.  Null texts have no word.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    blank = _BLANK[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).view(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    # Powers repeat every block; a running sum over the values undoes the shift per word.
    terms = _VALUES[data]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    for i in range(0, len(data), _BLOCK):
        part = terms[i : i + _BLOCK]
        np.multiply(part, _UP[: len(part)], out=sums[i + 1 : i + 1 + len(part)])
    np.cumsum(sums, out=sums)
    whole = starts // _BLOCK == (ends - 1) // _BLOCK
    hashes = (sums[ends] - sums[starts]) * _DOWN[starts % _BLOCK]
    for i in np.flatnonzero(~whole):  # words across a block border, a few per batch
        hashes[i] = _long_word(terms[starts[i] : ends[i]])
    offsets = np.cumsum([0] + [len(r) + 1 for r in raw])
    return mix(hashes), np.searchsorted(starts, offsets)


def _long_word(terms: np.ndarray) -> np.uint64:
    total, scale = 0, 1
    for i in range(0, len(terms), _BLOCK):
        part = terms[i : i + _BLOCK]
        total += int(np.sum(part * _UP[: len(part)], dtype=np.uint64)) * scale
        scale = scale * int(_UP[_BLOCK]) % (1 << 64)
    return np.uint64(total % (1 << 64))


def text_blocks(texts: list[str | None], limit: int = 1 << 18) -> list[slice]:
    """Slices of ``texts`` of about ``limit`` characters, so that arrays made for one
    stay small; a longer text has a slice of its own."""
    cuts, size = [0], 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            cuts.append(i + 1)
            size = 0
    if cuts[-1] < len(texts):
        cuts.append(len(texts))
    return [slice(a, b) for a, b in zip(cuts, cuts[1:])]
