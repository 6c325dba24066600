"""Document fingerprints whose difference names the changed paragraphs.

A fingerprint is an invertible Bloom lookup table over the digests of a text's
paragraphs.  Each digest is added to one cell in each of three rows; a cell holds
a count, the XOR of its digests and the XOR of their check values.  Subtracting
two tables cancels what the texts share.  Cells left with a single digest are
peeled one after the other, which recovers the digests on either side.

Tables of different sizes are folded to the smaller size first.  If peeling
fails there, it is retried with tables of twice the size, up to and beyond the
larger one.  Every stored table is large enough to be peeled by itself, so a
larger table can be made from the table alone, without its text.
"""

from __future__ import annotations

import base64
import re
import struct
from hashlib import blake2b

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.llm.words import UNSPACED

ROWS = 3
FINE_WORDS, FINE_RUN, RUN = 32, 8, 64
_unspaced = re.compile(f"[{UNSPACED}]").search
_pieces = re.compile(f"[{UNSPACED}]{{1,2}} ?|[^ {UNSPACED}]{{1,16}} ?").findall
_CELL = struct.Struct("<iQI")
_pack = _CELL.pack
_MASK = (1 << 64) - 1
_HEX_LIST = T.ArrayType(T.StringType())


def _words(line: str) -> tuple[list[str], str]:
    """The words of a line and what stands between them.

    Scripts without blanks count two characters as a word, and a longer run of other
    characters counts as a word for every 16.
    """
    words = line.split()
    if max(map(len, words), default=0) <= 16 and not _unspaced(line):
        return words, " "
    return _pieces(" ".join(words)), ""


def paragraph_digests(text: str | None) -> list[int]:
    """64-bit digests of a text's paragraphs, one for each occurrence.

    Paragraphs are lines.  One of more than 64 words is cut into runs of 64.  Up to
    the document's 32nd word runs are shorter, so that short texts, too, can differ
    in part: they begin with one word and grow with the words before them to 8.  How
    many blanks stand between words does not count.  A null text equals an empty
    one: no paragraph.
    """
    digests, seen, at = [], {}, 0
    for line in (text or "").split("\n"):
        (words, blank), i = _words(line), 0
        while i < len(words):
            run = min(max(at, 1), FINE_RUN) if at < FINE_WORDS else RUN
            part = blank.join(words[i : i + run]).rstrip(" ")
            i, at = i + run, at + run
            if part in seen:
                seen[part] += 1
                part = f"{part}\n{seen[part]}"  # no paragraph holds a line break
            else:
                seen[part] = 1
            raw = blake2b(part.encode("utf-8", "surrogatepass"), digest_size=8).digest()
            digests.append(int.from_bytes(raw, "little"))
    return digests


def _word(digest: int) -> int:
    """A digest with its 32-bit check value below it."""
    return digest << 32 | (digest * 0x9E3779B97F4A7C15 & _MASK) >> 32


class ParagraphTable:
    """Three rows of ``width`` cells (a power of two).

    A cell is a count and the XOR of the words (digest and check value) in it.
    """

    def __init__(self, width: int) -> None:
        self.width = width
        self.count = [0] * (ROWS * width)
        self.words = [0] * (ROWS * width)

    def cells(self, word: int) -> tuple[int, int, int]:
        width, low = self.width, self.width - 1
        return word >> 32 & low, width + (word >> 52 & low), 2 * width + (word >> 72 & low)

    @classmethod
    def holding(cls, digests: list[int], width: int) -> ParagraphTable:
        table = cls(width)
        count, words, low = table.count, table.words, width - 1
        for digest in digests:
            word = _word(digest)
            for cell in (digest & low, width + (digest >> 20 & low), 2 * width + (digest >> 40 & low)):
                count[cell] += 1
                words[cell] ^= word
        return table

    @classmethod
    def of(cls, digests: list[int]) -> ParagraphTable:
        """The smallest table that peels to its digests."""
        width = 1
        while ROWS * width < 1.3 * len(digests):
            width *= 2
        while (table := cls.holding(digests, width)).peeled() is None:
            width *= 2
        return table

    def folded(self, width: int) -> ParagraphTable:
        """The table that the same digests make at a smaller width."""
        if width == self.width:
            return self
        small = ParagraphTable(width)
        for row in range(ROWS):
            for column in range(self.width):
                cell, to = row * self.width + column, row * width + (column & (width - 1))
                small.count[to] += self.count[cell]
                small.words[to] ^= self.words[cell]
        return small

    def minus(self, other: ParagraphTable) -> ParagraphTable:
        rest = ParagraphTable(self.width)
        rest.count = [a - b for a, b in zip(self.count, other.count)]
        rest.words = [a ^ b for a, b in zip(self.words, other.words)]
        return rest

    def peeled(self) -> tuple[list[int], list[int]] | None:
        """Digests counted up and down, or None where the table is too small."""
        count, words = self.count[:], self.words[:]
        if len(words) > 24 and words.count(0) < len(words) // 20:
            return None  # peeling starts at cells with one digest; so full a table has too few
        up: list[int] = []
        down: list[int] = []
        queue = [cell for cell, n in enumerate(count) if n == 1 or n == -1]
        while queue:
            cell = queue.pop()
            sign, word = count[cell], words[cell]
            if (sign != 1 and sign != -1) or word != _word(word >> 32):
                continue
            (up if sign == 1 else down).append(word >> 32)
            for touched in self.cells(word):
                words[touched] ^= word
                count[touched] -= sign
                if count[touched] == 1 or count[touched] == -1:
                    queue.append(touched)
        return None if any(words) or any(count) else (up, down)

    def encoded(self) -> str:
        cells = zip(self.count, self.words)
        return base64.b64encode(b"".join([_pack(n, w >> 32, w & 0xFFFFFFFF) for n, w in cells])).decode()

    @classmethod
    def decoded(cls, fingerprint: str) -> ParagraphTable:
        cells = list(_CELL.iter_unpack(base64.b64decode(fingerprint)))
        table = cls(len(cells) // ROWS)
        table.count = [n for n, _, _ in cells]
        table.words = [digest << 32 | check for _, digest, check in cells]
        return table


def recovered(left: str, right: str) -> tuple[list[int], list[int], int]:
    """Digests only in ``left``, only in ``right``, and how many both hold."""
    a, b = ParagraphTable.decoded(left), ParagraphTable.decoded(right)
    total = sum(a.count[: a.width]) + sum(b.count[: b.width])
    width = min(a.width, b.width)
    while True:
        differing = a.folded(width).minus(b.folded(width)).peeled()
        if differing is not None:
            return *differing, (total - len(differing[0]) - len(differing[1])) // 2
        width *= 2
        a, b = (t if width <= t.width else t.holding(t.peeled()[0], width) for t in (a, b))


@F.pandas_udf(T.StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """Fingerprint of a text: base64 of its paragraph table.  Equal texts give equal
    fingerprints; null and empty texts give that of no paragraph."""
    return texts.map(lambda t: ParagraphTable.of(paragraph_digests(t)).encoded())


@F.pandas_udf(T.DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Share of the paragraphs of two fingerprints that both hold, from 0 to 1.

    Two empty documents are alike (1); null where a fingerprint is null.
    """

    def of(a: str | None, b: str | None) -> float | None:
        if a is None or b is None:
            return None
        if a == b:
            return 1.0
        only_a, only_b, both = recovered(a, b)
        return both / (both + len(only_a) + len(only_b))

    return pd.Series([of(a, b) for a, b in zip(left, right)], dtype="float64")


@F.pandas_udf(T.StructType().add("removed", _HEX_LIST).add("added", _HEX_LIST))
def changed_paragraphs(old: pd.Series, new: pd.Series) -> pd.DataFrame:
    """Hex digests of the paragraphs that one version has and the other lacks.

    A null fingerprint counts as that of an empty text.
    """
    empty = ParagraphTable(1).encoded()
    rows = [recovered(a or empty, b or empty)[:2] for a, b in zip(old, new)]
    return pd.DataFrame(
        [[sorted(f"{d:016x}" for d in side) for side in row] for row in rows],
        columns=["removed", "added"],
    )
