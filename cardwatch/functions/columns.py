"""Scalar column expressions of the warehouse.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime | None) -> Column:
    """A zone-free timestamp literal (``timestamp_ntz``), whatever the session zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def strip_key(c: ColumnOrName) -> Column:
    """Blank-padded character keys compare equal to their unpadded form."""
    return F.rtrim(_col(c))


def full_name(last: ColumnOrName, first: ColumnOrName, middle: ColumnOrName) -> Column:
    """``last first middle`` with a missing part read as empty text.

    Both separating spaces always stay, so a missing holder gives two spaces.
    """
    return F.concat_ws("", _col(last), F.lit(" "), _col(first), F.lit(" "), _col(middle))


def shift_seconds(c: ColumnOrName, seconds: int) -> Column:
    """Timestamp moved by a whole number of seconds (negative moves back)."""
    return _col(c) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def expired(limit: ColumnOrName, at: ColumnOrName, grace_days: int = 1) -> Column:
    """True when ``limit + grace < at``; a NULL limit never expires."""
    return (_col(limit) + F.make_dt_interval(F.lit(grace_days))) < _col(at)


def change_time(cols: Sequence[str] = ("update_dt", "create_dt")) -> Column:
    """The row's last change time: update time, else creation time."""
    return F.coalesce(*[F.col(c) for c in cols])


def changed_after(mark: dt.datetime, update_col: str = "update_dt",
                  create_col: str = "create_dt") -> Column:
    """``coalesce(update, create) > mark`` written so that scans can push it down."""
    m = ts_lit(mark)
    return (F.col(update_col) > m) | (F.col(update_col).isNull() & (F.col(create_col) > m))


def attrs_differ(new: Sequence[Column], old: Sequence[Column]) -> Column:
    """True when any attribute differs; NULL differs from a value, not from NULL."""
    test = F.lit(False)
    for a, b in zip(new, old):
        test = test | ~a.eqNullSafe(b)
    return test


def changed_attributes(names: Sequence[str], new: Sequence[Column],
                       old: Sequence[Column]) -> Column:
    """Array of the attribute names whose values differ, in the given order."""
    flags = [F.when(~a.eqNullSafe(b), F.lit(n)) for n, a, b in zip(names, new, old)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def parse_time(c: ColumnOrName, fmt: str) -> Column:
    """Wall-clock timestamp (no zone) from text; NULL when it doesn't parse."""
    s = _col(c)
    return F.when(F.try_to_timestamp(s, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(s, F.lit(fmt)))


def decimal_amount(c: ColumnOrName, precision: int = 18, scale: int = 2) -> Column:
    """Amount written with a decimal comma or point; NULL when it doesn't parse."""
    return F.replace(_col(c), F.lit(","), F.lit(".")).try_cast(f"decimal({precision},{scale})")


def truncate_to_day(c: ColumnOrName) -> Column:
    """Midnight of the timestamp's day, keeping it zone-free."""
    return F.date_trunc("day", _col(c)).cast("timestamp_ntz")


def file_date_from_name(c: ColumnOrName) -> Column:
    """The ``DDMMYYYY`` date after the last underscore of a delivery file name."""
    tail = F.substring_index(_col(c), "_", -1)
    digits = F.substring(tail, 1, 8)
    return F.when(digits.rlike("^[0-9]{8}$"), parse_time(digits, "ddMMyyyy"))
