"""Zone-free column helpers.

Everything here is a composition of Spark built-ins, so it stays inside
whole-stage code generation.  Times travel as epoch integers; anything that
turns them into dates or text does the calendar arithmetic itself instead of
relying on the session time zone, so results do not depend on where the job
runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Exact floor division of a bigint by a positive constant.

    ``c - pmod(c, n)`` is an exact multiple of ``n``, so the division that
    follows is exact for any value below 2^53 and rounds toward minus infinity
    for negative inputs.
    """
    c = _col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("bigint")


def stripped(c: Column | str) -> Column:
    """Strip leading and trailing spaces (only U+0020), keeping case."""
    return F.trim(_col(c))


def is_exactly(c: Column | str, value: str) -> Column:
    """True when the space-stripped value equals ``value`` exactly (case-sensitive)."""
    return F.coalesce(stripped(c) == F.lit(value), F.lit(False))


def day_of_seconds(c: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(floor_div(c, SECONDS_PER_DAY).cast("int"))


def day_of_millis(c: Column | str) -> Column:
    """UTC calendar date of an epoch-milliseconds value."""
    return F.date_from_unix_date(floor_div(c, MILLIS_PER_DAY).cast("int"))


def utc_text(epoch_s: Column | str) -> Column:
    """Render epoch seconds as UTC text ``yyyy-MM-dd HH:mm:ss.0``.

    A date cast to string is zone-free, and the time of day is plain modular
    arithmetic, so the text is the same under any session time zone.
    """
    e = _col(epoch_s)
    secs = F.pmod(e, F.lit(SECONDS_PER_DAY))
    return F.format_string(
        "%s %02d:%02d:%02d.0",
        day_of_seconds(e).cast("string"),
        floor_div(secs, 3600),
        floor_div(F.pmod(secs, F.lit(3600)), 60),
        F.pmod(secs, F.lit(60)),
    )


def bitmap_offset(user_id: Column | str, bits: int = 1 << 29, multiplier: int = 61) -> Column:
    """One-hash bitmap offset of a user id.

    Over the decimal characters of the id (no sign), ``h = (h * multiplier +
    code_point(c)) mod bits`` starting from 0.  ``bits`` must be a power of two;
    masking at every step keeps the value small, so nothing overflows.
    """
    if bits <= 0 or bits & (bits - 1):
        raise ValueError("bits must be a positive power of two")
    digits = F.translate(_col(user_id).cast("string"), "-", "")
    mask = F.lit(bits - 1).cast("bigint")
    return F.aggregate(
        F.split(digits, ""),
        F.lit(0).cast("bigint"),
        lambda h, ch: (h * F.lit(multiplier) + F.ascii(ch).cast("bigint")).bitwiseAND(mask),
    )
