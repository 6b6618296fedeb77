"""Column expressions: strict date parsing, labels and bands.

All of these are built-in Spark expressions, so they run inside
whole-stage code generation.  Parsing uses the ``try_`` forms: text that
does not fit gives NULL instead of failing the job, whatever the session's
ANSI setting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: ColumnLike, fmt: str = "MM/dd/yyyy") -> Column:
    """Parse text as a date with a strict pattern; NULL when it does not fit.

    With ``MM/dd/yyyy``, unpadded (``1/5/2016``), empty or impossible dates
    (``02/30/2016``) give NULL.
    """
    return F.try_to_date(_col(text), fmt)


def parse_yearless_date(text: ColumnLike, year: int = 1970,
                        fmt: str = "MMddHHmm") -> Column:
    """Parse yearless ``MMddHHmm`` text as a date in ``year``.

    The time of day is dropped; a day that does not exist in ``year`` (29
    February in 1970) gives NULL.
    """
    return F.try_to_date(F.concat(F.lit(f"{year:04d}"), _col(text)), f"yyyy{fmt}")


# M/d/yyyy H:mm -- month, day and hour with one or two digits, minute with two.
_LOCAL_MINUTE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def parse_local_minute(text: ColumnLike) -> Column:
    """Parse ``M/d/yyyy H:mm`` local time to ``TIMESTAMP_NTZ``; NULL if invalid.

    One regular-expression rewrite puts the fields in ISO order and a cast
    validates them, so the result does not depend on the session time zone
    (no local time is skipped by a daylight-saving change) and impossible
    dates or times give NULL.
    """
    t = _col(text)
    iso = F.regexp_replace(t, _LOCAL_MINUTE, "$3-$1-$2 $4:$5:00")
    return F.when(t.rlike(_LOCAL_MINUTE), iso.try_cast("timestamp_ntz"))


# MM/dd/yyyy hh:mm:ss AM -- zero-padded fields, 12-hour clock.
_TWELVE_HOUR = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)$"


def hour_of_twelve_hour_clock(text: ColumnLike) -> Column:
    """Hour of day (0-23) of ``MM/dd/yyyy hh:mm:ss AM`` text; NULL if invalid.

    12 AM is hour 0 and 12 PM hour 12.  The date must exist and the clock
    fields be in range (hour 01-12, minute and second 00-59).
    """
    t = _col(text)
    hh = F.regexp_extract(t, _TWELVE_HOUR, 4).try_cast("int")
    mm = F.regexp_extract(t, _TWELVE_HOUR, 5).try_cast("int")
    ss = F.regexp_extract(t, _TWELVE_HOUR, 6).try_cast("int")
    pm = F.regexp_extract(t, _TWELVE_HOUR, 7) == "PM"
    valid = (t.rlike(_TWELVE_HOUR) & hh.between(1, 12) & mm.between(0, 59)
             & ss.between(0, 59) & F.try_to_date(F.substring(t, 1, 10), "MM/dd/yyyy").isNotNull())
    return F.when(valid, (hh % 12) + F.when(pm, 12).otherwise(0))


def year_of(date: ColumnLike) -> Column:
    """Calendar year."""
    return F.year(_col(date))


def month_of(date: ColumnLike) -> Column:
    """Month, 1-12."""
    return F.month(_col(date))


def iso_week_of(date: ColumnLike) -> Column:
    """ISO-8601 week number, 1-53 (weeks start on Monday)."""
    return F.weekofyear(_col(date))


def in_year(date: ColumnLike, year: int) -> Column:
    """``date`` falls in calendar ``year``, as a half-open range.

    A range on the column itself (rather than ``year(date) = y``) stays a
    simple comparison that storage layers can prune on.
    """
    d = _col(date)
    return (d >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (
        d < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))


def digits_to_int(text: ColumnLike, start: int, length: int) -> Column:
    """The integer value of a 1-based substring, NULL unless it is all digits.

    ``'0301'`` gives 301.
    """
    piece = F.substring(_col(text), start, length)
    return F.when(piece.rlike(f"^[0-9]{{{length}}}$"), piece.try_cast("int"))


def first_match(branches: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label a row by the first true condition, else ``default``.

    A NULL condition counts as false, so NULL inputs fall to the default.
    """
    expr = None
    for cond, label in branches:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# Names of the six delay bands, from the longest to early departures.
DELAY_BAND_LABELS = ("Very Long Delays", "Long Delays", "Short Delays",
                     "Tolerable Delays", "No Delays", "Early")


def delay_band(delay: ColumnLike, edges: Sequence[int] = (0, 60, 120, 360),
               gap_free: bool = False) -> Column:
    """Label a delay in minutes with one of six bands.

    By default every bound is strict: ``> 360`` Very Long, ``(120, 360)``
    Long, ``(60, 120)`` Short, ``(0, 60)`` Tolerable, ``= 0`` No Delays and
    everything else Early -- so exactly 60, 120 or 360, negative delays and
    NULL are all Early.  ``gap_free=True`` closes each band at its upper
    bound instead, so that only negative delays and NULL are Early.
    """
    d = _col(delay)
    zero, short, long_, very = edges
    if gap_free:
        branches = [
            (d > very, DELAY_BAND_LABELS[0]),
            ((d > long_) & (d <= very), DELAY_BAND_LABELS[1]),
            ((d > short) & (d <= long_), DELAY_BAND_LABELS[2]),
            ((d > zero) & (d <= short), DELAY_BAND_LABELS[3]),
            (d == zero, DELAY_BAND_LABELS[4]),
        ]
    else:
        branches = [
            (d > very, DELAY_BAND_LABELS[0]),
            ((d > long_) & (d < very), DELAY_BAND_LABELS[1]),
            ((d > short) & (d < long_), DELAY_BAND_LABELS[2]),
            ((d > zero) & (d < short), DELAY_BAND_LABELS[3]),
            (d == zero, DELAY_BAND_LABELS[4]),
        ]
    return first_match(branches, DELAY_BAND_LABELS[5])


def delay_band_sql(delay: str = "delay", edges: Sequence[int] = (0, 60, 120, 360)) -> str:
    """``delay_band`` with strict bounds, as the text of an SQL expression."""
    lower = list(reversed(edges))
    tests = [f"{delay} > {lower[0]}"]
    tests += [f"{delay} > {lo} AND {delay} < {hi}" for hi, lo in zip(lower, lower[1:])]
    tests.append(f"{delay} = {edges[0]}")
    branches = " ".join(f"WHEN {test} THEN {label!r}"
                        for test, label in zip(tests, DELAY_BAND_LABELS))
    return f"CASE {branches} ELSE {DELAY_BAND_LABELS[-1]!r} END"


def equals_date(date: ColumnLike, iso_text: str) -> Column:
    """Compare a date column with an ISO date given as text (a typed literal)."""
    return _col(date) == F.lit(iso_text).cast("date")


def trim_whitespace(text: ColumnLike) -> Column:
    """Remove leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def epoch_millis_to_instant(ms: ColumnLike) -> Column:
    """Epoch milliseconds as a ``TIMESTAMP`` (a UTC instant)."""
    return F.timestamp_millis(_col(ms))
