"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space removed from both ends of exported text.
WHITE_SPACE = " \t\n\r\f\v"


def strip(col: Column | str) -> Column:
    """Text with leading and trailing white space (tabs included) removed."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def is_blank(col: Column | str) -> Column:
    """True when the text is null or empty after stripping."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip(c) == F.lit(""))


def is_missing_text(col: Column | str) -> Column:
    """Null, blank, or the text ``nan`` in any case."""
    c = F.col(col) if isinstance(col, str) else col
    return is_blank(c) | (F.lower(strip(c)) == F.lit("nan"))


def short_label(col: Column | str, width: int = 22, keep: int = 19) -> Column:
    """The text if it has at most ``width`` characters, else its first
    ``keep`` characters followed by ``...``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.char_length(c) <= width, c).otherwise(F.concat(F.substring(c, 1, keep), F.lit("...")))
