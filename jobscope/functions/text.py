"""Text expressions: occupation codes, titles, text numbers and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope.functions.util import as_col

# Java regex for white space at either end; (?U) makes \s cover Unicode
# white space such as tabs and no-break spaces, which trim() leaves behind.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A plain decimal with an optional sign: no exponent, no suffix, no nan/inf.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_text(c: Column | str) -> Column:
    """Remove surrounding Unicode white space; inner spaces are kept."""
    return F.regexp_replace(as_col(c), _EDGE_SPACE, "")


def base_code(c: Column | str) -> Column:
    """Occupation base code: strip, then drop a trailing variant suffix (`11-1011.03` -> `11-1011`)."""
    return F.regexp_replace(strip_text(c), r"\.[0-9]+$", "")


def major_group(c: Column | str) -> Column:
    """Major group of a base code: drop the trailing detail part (`11-1011` -> `11`)."""
    return F.regexp_replace(as_col(c), r"-[0-9]+$", "")


def normalize_title(c: Column | str) -> Column:
    """Matching form of a title: lower-case, delete commas, hyphens to spaces, strip.

    Inner runs of spaces are kept, so `Helpers--Roofers` gives two spaces.
    A null title stays null.
    """
    return strip_text(F.translate(F.lower(as_col(c)), "-,", " "))


def parse_number(c: Column | str, drop_commas: bool = True) -> Column:
    """Read a text number leniently: a plain decimal (sign allowed), else null.

    Thousands commas are deleted first when `drop_commas` is set. Markers such
    as `*`, `**`, `#`, dashes, `nan`, `inf` and suffixed forms like `1d` give null.
    """
    s = as_col(c)
    if drop_commas:
        s = F.regexp_replace(s, ",", "")
    return F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast("double"))


def truncate_label(c: Column | str, chars: int) -> Column:
    """The first `chars` characters, plus `..` when the text was longer."""
    col = as_col(c)
    return F.when(
        F.length(col) > chars, F.concat(F.substring(col, 1, chars), F.lit(".."))
    ).otherwise(col)


def quadrant_label(exposure: Column | str, quality: Column | str, cut: float = 0.5) -> Column:
    """`{High|Low} AI, {High|Low} Quality`; a null quality counts as High."""
    ai = F.when(as_col(exposure) >= cut, F.lit("High AI")).otherwise(F.lit("Low AI"))
    q = F.when(as_col(quality) < cut, F.lit("Low Quality")).otherwise(F.lit("High Quality"))
    return F.concat(ai, F.lit(", "), q)
