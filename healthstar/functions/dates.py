"""Date and time column expressions: mixed-format date parsing, landing key times, labels.

Dates are assembled from their digit parts with ``make_date`` after an explicit calendar
check, so results never depend on the session's datetime parser policy or ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits and separators of every day-only format (yyyy-M-d, M/d/yyyy, d/M/yyyy, M-d-yyyy,
# d-M-yyyy); the part lengths then tell the formats apart.
_DAY_SHAPE = r"^\d{1,4}[-/]\d{1,2}[-/]\d{1,4}\z"
_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}\z"
_KEY_TIME = r"(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})"

# Formats tried in order by ``parse_mixed_dates``; the first valid reading wins. Slash and
# dash dates are read month-first whenever that is a valid date.
MONTH_FIRST_FORMATS = ["yyyy-M-d", "M/d/yyyy", "d/M/yyyy", "M-d-yyyy", "d-M-yyyy", "yyyy-MM-dd'T'HH:mm:ss.SSS"]
DAY_FIRST_FORMATS = ["yyyy-M-d", "d/M/yyyy", "M/d/yyyy", "d-M-yyyy", "M-d-yyyy", "yyyy-MM-dd'T'HH:mm:ss.SSS"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of integer parts, or null when they name no valid date."""
    y, m, d = year.cast("int"), month.cast("int"), day.cast("int")
    leap = (F.pmod(y, F.lit(4)) == 0) & ((F.pmod(y, F.lit(100)) != 0) | (F.pmod(y, F.lit(400)) == 0))
    days_in_month = (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    ok = (y >= 1) & (m >= 1) & (m <= 12) & (d >= 1) & (d <= days_in_month)
    return F.when(ok, F.make_date(y, m, d))


def _parts(c: Column, pattern: str, n: int) -> list[Column]:
    return [F.regexp_extract(c, pattern, i) for i in range(1, n + 1)]


def _three_parts(c: Column, sep: str, lengths: tuple[str, str, str]) -> tuple[Column, list[Column]]:
    """(text splits on ``sep`` into three parts of the given lengths, the parts).

    A length is "4" (exactly four) or "2" (one or two); the caller has already checked that
    the text is digits and separators of the day shape.
    """
    two = F.substring_index(c, sep, 2)
    cols = [F.substring_index(c, sep, 1), F.substring_index(two, sep, -1), F.substring_index(c, sep, -1)]
    ok = two != c
    for p, n in zip(cols, lengths):
        ok = ok & ((F.length(p) == 4) if n == "4" else (F.length(p) <= 2))
    return ok, cols


_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def _read_day(c: Column, fmt: str) -> Column:
    """Reading of a day-only format, for text already known to have the day shape."""
    if fmt == "yyyy-M-d":
        ok, (y, m, d) = _three_parts(c, "-", ("4", "2", "2"))
        return F.when(ok, valid_date(y, m, d))
    if fmt in ("M/d/yyyy", "d/M/yyyy", "M-d-yyyy", "d-M-yyyy"):
        ok, (a, b, y) = _three_parts(c, "/" if "/" in fmt else "-", ("2", "2", "4"))
        m, d = (a, b) if fmt.startswith("M") else (b, a)
        return F.when(ok, valid_date(y, m, d))
    raise ValueError(f"unsupported date format: {fmt}")


def _read_timestamp(c: Column) -> Column:
    shape = (F.length(c) == 23) & c.rlike(_ISO_TIMESTAMP)
    y, m, d, hh, mm, ss = [F.substring(c, pos, n) for pos, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    time_ok = (hh.cast("int") <= 23) & (mm.cast("int") <= 59) & (ss.cast("int") <= 59)
    return F.when(shape, F.when(time_ok, valid_date(y, m, d)))


def _read(c: Column, fmt: str) -> Column:
    if fmt == _TIMESTAMP_FORMAT:
        return _read_timestamp(c)
    return F.when(c.rlike(_DAY_SHAPE), _read_day(c, fmt))


def parse_mixed_dates(c: Column | str, formats: list[str] = MONTH_FIRST_FORMATS) -> Column:
    """Date of the first format in ``formats`` that the whole text matches as a valid date.

    Null for null text or when no format fits (e.g. "2024-02-30T00:00:00.000" or "TBD").
    Supported formats are those of ``MONTH_FIRST_FORMATS``; pass ``DAY_FIRST_FORMATS`` to
    read ambiguous slash and dash dates day-first. Day-only formats and the timestamp format
    never match the same text, so the day shape is checked once and the day formats are
    tried in order behind it.
    """
    c = _col(c)
    day_formats = [f for f in formats if f != _TIMESTAMP_FORMAT]
    out = F.when(c.rlike(_DAY_SHAPE), F.coalesce(*[_read_day(c, f) for f in day_formats])) if day_formats else None
    if _TIMESTAMP_FORMAT in formats:
        out = _read_timestamp(c) if out is None else F.coalesce(out, _read_timestamp(c))
    return out


def is_slash_date(c: Column | str) -> Column:
    """True when the text is a valid d/M/yyyy or M/d/yyyy date."""
    c = _col(c)
    return _read(c, "M/d/yyyy").isNotNull() | _read(c, "d/M/yyyy").isNotNull()


def is_ambiguous_slash_date(c: Column | str) -> Column:
    """True when the text reads as two different valid dates month-first and day-first."""
    c = _col(c)
    month_first, day_first = _read(c, "M/d/yyyy"), _read(c, "d/M/yyyy")
    return F.coalesce(month_first.isNotNull() & day_first.isNotNull() & (month_first != day_first), F.lit(False))


def day_month_readings(c: Column | str) -> tuple[Column, Column, Column]:
    """(separator, month-first date, day-first date) of a text such as 3/4/2025 or 03-04-2025.

    The separator is null for any other text; a reading is null where it is no valid date.
    """
    c = _col(c)
    separator = F.regexp_extract(c, r"^\d{1,2}([-/])\d{1,2}\1\d{4}\z", 1)
    month_first, day_first = [F.coalesce(*(_read(c, f) for f in formats)) for formats in (("M/d/yyyy", "M-d-yyyy"), ("d/M/yyyy", "d-M-yyyy"))]
    return F.when(separator != "", separator), month_first, day_first


def key_time(landing_key: Column | str) -> Column:
    """The yyyyMMdd_HHmmss time inside a landing key, read as a UTC timestamp."""
    k = _col(landing_key)
    y, mo, d, h, mi, s = _parts(k, _KEY_TIME, 6)
    return F.try_make_timestamp(
        y.try_cast("int"), mo.try_cast("int"), d.try_cast("int"), h.try_cast("int"), mi.try_cast("int"), s.try_cast("int"),
        timezone=F.lit("UTC"),
    )


def month_label(d: Column | str) -> Column:
    """yyyy-MM label of a date, e.g. '1900-01' or '2024-03'."""
    return F.date_format(_col(d), "yyyy-MM")


def landing_key_for(ts: Column | str) -> Column:
    """Landing key raw/raw_restaurant_data_<yyyyMMdd_HHmmss>.csv for a UTC timestamp."""
    utc = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.concat(F.lit("raw/raw_restaurant_data_"), F.date_format(utc, "yyyyMMdd_HHmmss"), F.lit(".csv"))
