"""Date and time expressions: strict parsing, epoch values, elapsed units, calendar flags.

All of them give the same answer whatever the session time zone is: wall-clock
(TIMESTAMP_NTZ) arithmetic never consults it, and instants are handled as epoch
microseconds.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digit layouts accepted for each date pattern: four-digit year, two-digit month and day.
_DATE_LAYOUTS = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "yyyy/MM/dd": r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$",
}

_MICROS_PER_SECOND = 1_000_000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def trim_blanks(text: Column | str) -> Column:
    """``text`` without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def strict_date(text: Column | str, patterns: tuple[str, ...] = ("yyyy-MM-dd",)) -> Column:
    """DATE from trimmed text written exactly in one of ``patterns``; null otherwise.

    Invalid calendar dates such as 2024-02-30 give null rather than rolling over.
    """
    t = trim_blanks(text)
    result = None
    for pattern in patterns:
        parsed = F.when(t.rlike(_DATE_LAYOUTS[pattern]), F.try_to_date(t, pattern))
        result = parsed if result is None else F.coalesce(result, parsed)
    return result


def ntz_epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ, read as UTC.

    Built from the date, hour, minute and seconds fields, which never consult the
    session time zone (timestamp differences on TIMESTAMP_NTZ do, for wall times that
    fall in a daylight-saving gap of that zone).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.date_part(F.lit("SECOND"), c)  # DECIMAL(8,6): seconds with fraction
    return (F.unix_date(c.cast("date")).cast("bigint") * (86_400 * _MICROS_PER_SECOND)
            + F.hour(c).cast("bigint") * (3_600 * _MICROS_PER_SECOND)
            + F.minute(c).cast("bigint") * (60 * _MICROS_PER_SECOND)
            + (seconds * _MICROS_PER_SECOND).cast("bigint"))


def utc_day(ts: Column | str) -> Column:
    """The UTC date of an instant."""
    seconds = F.floor(F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) / _MICROS_PER_SECOND)
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def ntz_micros_between(begin: Column | str, end: Column | str) -> Column:
    """Signed microseconds from ``begin`` to ``end`` (TIMESTAMP_NTZ), zone-independent."""
    return ntz_epoch_micros(end) - ntz_epoch_micros(begin)


def epoch_millis_in_zone(ts: Column | str, zone: str = "UTC") -> Column:
    """Epoch milliseconds (rounded down) of a wall-clock TIMESTAMP_NTZ read in ``zone``."""
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col(ts) if isinstance(ts, str) else ts)
    return F.floor(ntz_epoch_micros(utc_wall) / 1000).cast("bigint")


def offset_seconds(offset: str) -> int:
    """Seconds east of UTC for a fixed offset written ``+HH:MM``, ``-HH:MM`` or ``+HH``."""
    m = re.fullmatch(r"([+-])(\d{1,2})(?::?(\d{2}))?", offset.strip())
    if not m:
        raise ValueError(f"not a fixed UTC offset: {offset!r}")
    sign = -1 if m.group(1) == "-" else 1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3) or 0) * 60)


def fixed_offset_hour(ts: Column | str, offset: str = "+12:00") -> Column:
    """STRUCT<bucket, bucket_start_ms> for an instant at a fixed UTC offset.

    ``bucket`` is the local hour 'yyyy-MM-dd HH'; ``bucket_start_ms`` the epoch
    milliseconds of the instant where that hour begins.
    """
    shift_us = offset_seconds(offset) * _MICROS_PER_SECOND
    hour_us = 3600 * _MICROS_PER_SECOND
    local_us = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) + F.lit(shift_us)
    local_hour_us = F.floor(local_us / hour_us) * hour_us
    day = F.date_from_unix_date(F.floor(local_hour_us / (24 * hour_us)).cast("int"))
    hour = F.pmod(F.floor(local_hour_us / hour_us), 24)
    return F.struct(
        F.format_string("%s %02d", day.cast("string"), hour.cast("int")).alias("bucket"),
        ((local_hour_us - F.lit(shift_us)) / 1000).cast("bigint").alias("bucket_start_ms"),
    )


def fixed_offset_minute(ts: Column | str, offset: str = "+12:00") -> Column:
    """STRUCT<day, minute, minute_start_ms> for an instant at a fixed UTC offset.

    ``minute`` is the local minute 'yyyy-MM-dd HH:mm', ``day`` its date, and
    ``minute_start_ms`` the epoch milliseconds of the instant where it begins.
    """
    shift, minute_us = offset_seconds(offset) * _MICROS_PER_SECOND, 60 * _MICROS_PER_SECOND
    local = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts) + F.lit(shift)
    minutes = F.floor((local - F.pmod(local, F.lit(minute_us))) / minute_us)
    day = F.date_from_unix_date(F.floor(minutes / 1440).cast("int"))
    of_day = F.pmod(minutes, F.lit(1440))
    text = F.format_string("%s %02d:%02d", day.cast("string"), F.floor(of_day / 60), of_day % 60)
    return F.struct(day.alias("day"), text.alias("minute"),
                    (minutes * 60_000 - shift // 1000).cast("bigint").alias("minute_start_ms"))


def hour_text_epoch_millis(text: Column | str, offset: str = "+12:00") -> Column:
    """Epoch milliseconds of a local hour written 'yyyy-MM-dd HH' at a fixed UTC offset;
    null when the text is not such an hour. The inverse of :func:`fixed_offset_hour`.

    The day and hour are read separately, so the session time zone never applies.
    """
    t = F.col(text) if isinstance(text, str) else text
    ok = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])$")
    day = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    hour = F.substring(t, 12, 2).try_cast("int")
    seconds = F.unix_date(day).cast("bigint") * 86400 + hour * 3600 - F.lit(offset_seconds(offset))
    return F.when(ok, seconds * 1000)


def elapsed_units(begin: Column | str, end: Column | str) -> Column:
    """STRUCT<seconds, days, weeks, months, years> from ``begin`` to ``end`` (TIMESTAMP_NTZ).

    Signed and truncated toward zero. Months count calendar months the way
    ``java.time`` does: ((12*years + months)*32 + days + time-of-day in days) / 32,
    so 31 January to 28 February is 0.
    """
    b = F.col(begin) if isinstance(begin, str) else begin
    e = F.col(end) if isinstance(end, str) else end
    micros = ntz_micros_between(b, e)
    seconds = (micros / _MICROS_PER_SECOND).cast("bigint")  # the cast truncates toward zero
    days = (seconds / 86400).cast("bigint")
    weeks = (days / 7).cast("bigint")

    def tod_seconds(c: Column) -> Column:
        # Time of day in seconds, fraction included, from the wall-clock value itself.
        return F.pmod(ntz_epoch_micros(c), F.lit(86_400 * _MICROS_PER_SECOND)) / 1e6

    packed = (
        ((F.year(e) - F.year(b)) * 12 + (F.month(e) - F.month(b))) * 32
        + (F.dayofmonth(e) - F.dayofmonth(b))
    ).cast("double") + (tod_seconds(e) - tod_seconds(b)) / 86400.0
    months = (packed / 32).cast("bigint")
    years = (months / 12).cast("bigint")
    return F.struct(seconds.alias("seconds"), days.alias("days"), weeks.alias("weeks"),
                    months.alias("months"), years.alias("years"))


def is_leap_year(day: Column | str) -> Column:
    """True when the year of ``day`` is divisible by 4 and not by 100, or by 400."""
    y = F.year(F.col(day) if isinstance(day, str) else day)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


# Where each pattern field stands in a TIMESTAMP_NTZ written as text, and how many digits it has.
_TIME_FIELDS = {"yyyy": (1, 4), "yy": (3, 2), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2),
                "SSS": (21, 3)}
_TIME_FIELD = re.compile("|".join(_TIME_FIELDS))


def wall_time_text(ts: Column | str, pattern: str) -> Column:
    """A TIMESTAMP_NTZ written by ``pattern``, such as 'yyyy-MM-dd HH:mm:ss SSS' or 'yyMMddHHmmss'.

    The fields are yyyy, yy, MM, dd, HH, mm, ss and SSS, everything else stands for itself.
    Fractions are cut off, never rounded, and the session time zone plays no part.
    """
    text = (F.col(ts) if isinstance(ts, str) else ts).cast("string")
    padded = F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")
    parts, at = [], 0
    for field in _TIME_FIELD.finditer(pattern):
        parts += [F.lit(pattern[at:field.start()]), F.substring(padded, *_TIME_FIELDS[field[0]])]
        at = field.end()
    return F.concat(*parts, F.lit(pattern[at:]))


def parse_wall_time(text: Column | str, pattern: str) -> Column:
    """The TIMESTAMP_NTZ that ``text`` writes exactly by ``pattern``; null when it is none.

    Fields as in :func:`wall_time_text`; ``yy`` is a year from 2000 on. A date without a time is
    its midnight, and a time without a date falls on 1970-01-01.
    """
    text = F.col(text) if isinstance(text, str) else text
    found, at, layout = {}, 0, ""
    for field in _TIME_FIELD.finditer(pattern):
        digits = _TIME_FIELDS[field[0]][1]
        layout += re.escape(pattern[at:field.start()]) + f"[0-9]{{{digits}}}"
        found[field[0]], at = F.substring(text, field.start() + 1, digits), field.end()
    year = F.concat(F.lit("20"), found["yy"]) if "yy" in found else found.get("yyyy", F.lit("1970"))
    date = F.concat_ws("-", year, *(found.get(name, F.lit("01")) for name in ("MM", "dd")))
    time = F.concat_ws(":", *(found.get(name, F.lit("00")) for name in ("HH", "mm", "ss")))
    whole = F.concat(date, F.lit(" "), time, F.lit("."), found.get("SSS", F.lit("000")))
    return F.when(text.rlike(f"^{layout}{re.escape(pattern[at:])}\\z"), whole.try_cast("timestamp_ntz"))
