"""Timestamp layouts of the exports, read strictly.

A layout is written with the usual pattern letters (``yyyy``, ``MM``,
``dd``, ``HH``, ``mm``, ``ss``) and literal characters.  Text is read by the
first layout it fits as a whole, and only real calendar values are accepted;
the result is a time-zone-free timestamp, so it never depends on the
session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from menulytics.functions.text import strip

# Till layouts of order lines, in the order they are tried.
ORDER_LINE_LAYOUTS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd",
    "MM/dd/yyyy HH:mm",
    "dd/MM/yyyy HH:mm",
)

# Layouts of point-of-sale exports, in the order they are tried.
POS_LAYOUTS = (
    "yyyy-MM-dd HH:mm:ss",
    "MM/dd/yyyy HH:mm",
    "dd/MM/yyyy HH:mm",
)

_FIELDS = {"yyyy": ("year", r"\d{4}"), "MM": ("month", r"\d{2}"), "dd": ("day", r"\d{2}"),
           "HH": ("hour", r"\d{2}"), "mm": ("minute", r"\d{2}"), "ss": ("second", r"\d{2}")}
_TOKEN = re.compile(r"yyyy|MM|dd|HH|mm|ss|'[^']*'|.")


def _compile(layout: str) -> tuple[str, dict[str, tuple[int, int]]]:
    """Regular expression of a layout and the (1-based position, width) of
    each field; every field has a fixed width."""
    regex, fields, pos = "^", {}, 1
    for token in _TOKEN.findall(layout):
        if token in _FIELDS:
            name, part = _FIELDS[token]
            fields[name] = (pos, len(token))
            regex += part
            pos += len(token)
        else:
            literal = token[1:-1] if token.startswith("'") else token
            regex += re.escape(literal)
            pos += len(literal)
    return regex + "$", fields


def _read_layout(text: Column, layout: str) -> Column:
    regex, fields = _compile(layout)

    def field(name: str) -> Column:
        if name not in fields:
            return F.lit(0)
        pos, width = fields[name]
        return F.substring(text, pos, width).cast("int")

    ts = F.try_make_timestamp_ntz(
        field("year"), field("month"), field("day"), field("hour"), field("minute"),
        field("second").cast("decimal(8,6)"),
    )
    return F.when(text.rlike(regex) & (field("second") < 60), ts)


def parse_timestamp(col: Column | str, layouts: tuple[str, ...] = ORDER_LINE_LAYOUTS) -> Column:
    """Stripped text read by the first layout that fits, else null."""
    text = strip(F.col(col) if isinstance(col, str) else col)
    return F.coalesce(*[_read_layout(text, layout) for layout in layouts])


def weekday_name(col: Column | str) -> Column:
    """English weekday name of a timestamp or date."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "EEEE")


def weekday_number(col: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(F.col(col) if isinstance(col, str) else col) + F.lit(1)).cast("int")


# Dayparts by hour of day: label, first hour, hour after the last.
DAYPARTS = (
    ("Overnight (00-05)", 0, 5),
    ("Breakfast (05-11)", 5, 11),
    ("Lunch (11-15)", 11, 15),
    ("Afternoon (15-17)", 15, 17),
    ("Dinner (17-22)", 17, 22),
    ("Late Night (22-24)", 22, 24),
)


def daypart(col: Column | str) -> Column:
    """Daypart label of a timestamp's hour."""
    hour = F.hour(F.col(col) if isinstance(col, str) else col)
    expr = None
    for label, low, high in DAYPARTS:
        cond = (hour >= low) & (hour < high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
