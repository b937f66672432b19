"""Column expressions for splitting, typing and formatting raw text.

Everything here builds JVM-side Column expressions, so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as the JVM's ``\s`` class defines it: space, tab, line feed,
# vertical tab, form feed, carriage return.
ASCII_WHITESPACE = " \t\n\x0b\f\r"
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

INT_TEXT = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(text: Column | str, sep_regex: str, sep_chars: str | None = None) -> Column:
    """Split the way ``java.lang.String.split`` does.

    Trailing empty tokens are dropped, leading and inner ones are kept; an
    empty string gives ``[""]`` and a string of separators only gives ``[]``.
    ``sep_chars`` lists the characters of a separator made of single
    characters (or runs of them); the trailing run is then removed with a
    cheap ``rtrim`` instead of a regular expression.
    """
    text = _col(text)
    if sep_chars is not None:
        stripped = F.rtrim(text, F.lit(sep_chars))
    else:
        stripped = F.regexp_replace(text, f"(?:{sep_regex})+\\z", "")
    return (F.when(text == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep_regex)))


def split_tabs(text: Column | str) -> Column:
    """Fields separated by single tab characters."""
    return split_keep_inner(text, "\t", "\t")


def split_char(text: Column | str, char: str) -> Column:
    """Fields separated by one literal character such as ``#`` or ``,``."""
    import re
    return split_keep_inner(text, re.escape(char), char)


def split_whitespace(text: Column | str) -> Column:
    """Words separated by runs of ASCII whitespace."""
    return split_keep_inner(text, WHITESPACE_RUN, ASCII_WHITESPACE)


def field_at(arr: Column | str, index: int) -> Column:
    """Element ``index`` (zero-based) of an array, null when it is too short."""
    return F.get(_col(arr), index)


def strict_int(text: Column | str, kind: str = "int") -> Column:
    """Decimal digits with an optional sign and nothing else, as ``kind``.

    Null when the text has any other character (spaces, a carriage return, a
    decimal point) or when the value is out of range for ``kind``.
    """
    text = _col(text)
    return F.when(text.rlike(INT_TEXT), text.try_cast(kind))


def trimmed_int(text: Column | str, kind: str = "int", controls: bool = True) -> Column:
    """Integer after removing surrounding spaces (and, with ``controls``,
    tabs and other control characters); leading zeros and a sign allowed."""
    text = _col(text)
    pattern = r"^[\x00-\x20]+|[\x00-\x20]+\z" if controls else r"^ +| +\z"
    return strict_int(F.regexp_replace(text, pattern, ""), kind)


def decode_utf8(data: Column | str) -> Column:
    """Binary to text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(_col(data).cast("string"))


def code_points(text: Column | str) -> Column:
    """Number of Unicode code points (an emoji is one)."""
    return F.length(_col(text))


def null_text(value: Column | str) -> Column:
    """Value as text, printing a null as ``null`` the way string
    concatenation on the JVM does."""
    return F.coalesce(_col(value).cast("string"), F.lit("null"))


def row_map(columns: list[str]) -> Column:
    """A map from column name to the column's value as text; nulls stay null."""
    parts = []
    for name in columns:
        parts += [F.lit(name), F.col(name).cast("string")]
    return F.create_map(*parts)


def bucket(n: int, *cols: Column | str) -> Column:
    """A stable, non-negative bucket number below ``n`` from a hash of columns.

    Hash-based rather than random, so a retried task puts every row in the
    same bucket again.
    """
    return F.pmod(F.xxhash64(*[_col(c) for c in cols]), F.lit(n)).cast("int")
