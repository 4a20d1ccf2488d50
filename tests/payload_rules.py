"""A plain-Python statement of the payload rules, used to check the Spark parser row by row."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

FIELDS = ("id", "gauge", "measurement", "date", "time", "date_time")
TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
NUMBER_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


class _Malformed(Exception):
    pass


def _pairs(pairs):
    return dict(pairs)  # the last of repeated keys wins


def _const(name):
    raise _Malformed(name)  # bare NaN and Infinity are not JSON


def decode(value):
    """The body as a dict, or None when malformed."""
    if value is None:
        return None
    try:
        obj = json.loads(value, object_pairs_hook=_pairs, parse_float=decimal.Decimal, parse_constant=_const)
    except (ValueError, _Malformed):
        return None
    return obj if isinstance(obj, dict) else None


def _id(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(2**63) <= v < 2**63 else None
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v):
        n = int(v)
        return n if -(2**63) <= n < 2**63 else None
    return None


def _measurement(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, decimal.Decimal, float)):
        d = decimal.Decimal(v) if not isinstance(v, float) else decimal.Decimal(repr(v))
    elif isinstance(v, str) and re.fullmatch(NUMBER_TEXT, v):
        d = decimal.Decimal(v)
    else:
        return None
    if not d.is_finite() or abs(d) >= 10**12:
        return None
    d = d.quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP)
    return d if abs(d) < 10**12 else None


def _date(v):
    if isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None
    return None


def _time(v):
    return v if isinstance(v, str) and re.fullmatch(TIME, v) else None


def _date_time(v):
    if isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]" + TIME, v):
        try:
            return dt.datetime.fromisoformat(v.replace("T", " "))
        except ValueError:
            return None
    return None


PARSERS = {"id": _id, "gauge": lambda v: v if isinstance(v, str) else None, "measurement": _measurement,
           "date": _date, "time": _time, "date_time": _date_time}


def outcome(value):
    """(success, error, fields dict) for one body."""
    obj = decode(value)
    if obj is None:
        return False, "malformed", {f: None for f in FIELDS}
    fields, error = {}, None
    for f in FIELDS:
        raw = obj.get(f)
        parsed = None if raw is None else PARSERS[f](raw)
        if raw is not None and parsed is None and error is None:
            error = f"bad_{f}"
        fields[f] = parsed
    return error is None, error, fields
