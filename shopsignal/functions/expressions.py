"""Column expressions: exact rounding, day counts, seeded draws and row helpers.

Everything here returns a ``Column`` built from Spark SQL functions, so it runs
inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

HALF_EVEN = "half_even"
HALF_UP = "half_up"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column | str, b: Column | str | int) -> Column:
    """Exact floor of ``a / b`` for integral ``a`` and positive integral ``b``.

    The remainder comes from ``pmod`` and the quotient from an exact decimal
    division of a multiple of ``b``, so no double rounding can creep in.
    """
    a = _col(a).cast("long")
    b = F.lit(b) if isinstance(b, int) else _col(b).cast("long")
    r = F.pmod(a, b)
    return ((a - r).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")


def round_ratio(num: Column | str, den: Column | str, mode: str = HALF_EVEN) -> Column:
    """Nearest whole number to ``num / den`` for integral columns, computed exactly.

    ``mode`` settles ties: ``half_even`` (banker's rounding) or ``half_up``
    (away from zero). Null when ``den`` is null or not positive.
    """
    num = _col(num).cast("long")
    den = _col(den).cast("long")
    r = F.pmod(num, den)
    q = ((num - r).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    twice = r * 2
    if mode == HALF_EVEN:
        up = (twice > den) | ((twice == den) & (F.pmod(q, F.lit(2)) == 1))
    elif mode == HALF_UP:
        up = F.when(num >= 0, twice >= den).otherwise(twice > den)
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    return F.when(den > 0, q + up.cast("long"))


def rounded_mean(total: Column | str, count: Column | str, places: int, mode: str = HALF_EVEN) -> Column:
    """Mean ``total / count`` rounded to ``places`` decimals, as a double.

    ``total`` must already be an integral sum in units of ``10**-places``
    (for example cents for money), which keeps the rounding exact even for a
    group of millions of rows.
    """
    return (round_ratio(total, count, mode) / F.lit(10**places)).cast("double")


def rate(part: Column | str, whole: Column | str, places: int = 4, mode: str = HALF_EVEN) -> Column:
    """``part / whole`` rounded to ``places`` decimals; null when ``whole`` is 0."""
    return rounded_mean(_col(part).cast("long") * F.lit(10**places), whole, places, mode)


def round_to(c: Column | str, places: int, mode: str = HALF_EVEN) -> Column:
    """Round a double to ``places`` decimals: half to even on the binary value
    (``rint(x * 10**p) / 10**p``, as array libraries do), or half up via
    Spark's ``round``. For exact decimal sums use :func:`rounded_mean`.
    """
    x = _col(c).cast("double")
    if mode == HALF_EVEN:
        return F.rint(x * F.lit(10.0**places)) / F.lit(10.0**places)
    if mode == HALF_UP:
        return F.round(x, places)
    raise ValueError(f"unknown rounding mode {mode!r}")


def parse_time(c: Column | str, pattern: str = "yyyy-MM-dd[ HH:mm:ss]") -> Column:
    """Text to a zone-less timestamp; the default pattern reads dates and date-times."""
    return F.to_timestamp_ntz(_col(c), F.lit(pattern))


def format_time(c: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamp or date to text; null stays null."""
    return F.date_format(_col(c), pattern)


def scaled_long(c: Column | str, places: int) -> Column:
    """A value with at most ``places`` decimals as a whole number of ``10**-places`` units.

    Doubles are read as the shortest decimal they print as (20.65 stays 20.65),
    decimals keep their exact digits.
    """
    return (_col(c).cast(f"decimal(38,{places})") * F.lit(10**places)).cast("long")


def _timestamp_text(value: str | _dt.date | _dt.datetime) -> str:
    if isinstance(value, _dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, _dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return str(value)


def as_of_timestamp(as_of: str | _dt.date | _dt.datetime) -> Column:
    """The reporting instant as a zone-less timestamp literal."""
    return F.lit(_timestamp_text(as_of)).cast("timestamp_ntz")


def as_of_date(as_of: str | _dt.date | _dt.datetime) -> Column:
    """The calendar date of the reporting instant."""
    return F.to_date(as_of_timestamp(as_of))


def _time_of_day(ts: Column) -> Column:
    return ts - F.to_date(ts).cast("timestamp_ntz")


def elapsed_days(start: Column | str, end: Column) -> Column:
    """Whole elapsed days from ``start`` to ``end``, floored; negative when later.

    Computed on wall-clock values (date difference, less one day when the
    start's time of day is later than the end's), so no session time zone or
    daylight-saving shift can move the result.
    """
    s = _col(start).cast("timestamp_ntz")
    e = end.cast("timestamp_ntz")
    late_start = (_time_of_day(s) > _time_of_day(e)).cast("long")
    return F.datediff(F.to_date(e), F.to_date(s)).cast("long") - late_start


def calendar_days(start: Column | str, end: Column) -> Column:
    """Calendar-day difference between the dates of ``start`` and ``end``."""
    return F.datediff(F.to_date(end), F.to_date(_col(start))).cast("long")


def indicator(cond: Column) -> Column:
    """1 where ``cond`` is true, 0 where it is false or unknown."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A reproducible draw in [0, 1) from a seed, a purpose salt and key columns.

    The draw depends only on the values, not on partitioning or row order, so a
    seeded sample or split is the same on any cluster layout. Use one salt per
    purpose so that different draws on the same key are independent.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[_col(k) for k in keys])
    return (F.shiftright(h, 11).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))).cast("double")


def line_total(quantity: Column | str, unit_price: Column | str, discount: Column | str) -> Column:
    """Quantity x unit price x (1 - discount) to 2 places, half to even.

    The discount is a fraction with 2 places despite its ``_percent`` name; it
    is read as that exact decimal so the product carries no float noise.
    """
    d = _col(discount).cast("decimal(5,2)")
    gross = _col(quantity).cast("decimal(10,0)") * _col(unit_price).cast("decimal(14,2)")
    return F.bround(gross * (F.lit(1).cast("decimal(1,0)") - d), 2).cast("decimal(14,2)")


def map_values(c: Column | str, table: Mapping[str, object]) -> Column:
    """Look a value up in a small literal table; unknown or null keys give null."""
    pairs = []
    for k, v in table.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), _col(c))


def format_id(prefix: str, n: Column | str, width: int) -> Column:
    """Prefixed, zero-padded key such as ``CUST-000000017``; never truncates."""
    return F.format_string(f"{prefix}%0{width}d", _col(n).cast("long"))


def placeholder_email(first: Column | str, last: Column | str, n: Column | str, domain: str = "example.com") -> Column:
    """``first.last<n>@domain`` with lower-cased names."""
    return F.concat(F.lower(_col(first)), F.lit("."), F.lower(_col(last)), _col(n).cast("string"), F.lit("@" + domain))


def shift_time(c: Column | str, days: Column | int = 0, hours: Column | int = 0, minutes: Column | int = 0) -> Column:
    """Add a day/hour/minute offset to a timestamp column."""
    as_col = [F.lit(x) if isinstance(x, int) else x for x in (days, hours, minutes)]
    return _col(c) + F.make_dt_interval(as_col[0], as_col[1], as_col[2])
