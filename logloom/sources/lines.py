"""Parsers that turn raw text lines into typed rows.

Each parser is a narrow projection over the raw table (the split computed
once per line, then position lookups and strict casts, all JVM-side).
Shipped-twice copies are identical rows, so they are removed with a hash
``distinct``; reports that need a few columns take ``unique_rows`` over just
those columns, so the de-duplicating shuffle carries nothing else.  Lines that
do not fit the layout are not lost: every parser returns them separately as a
quarantine, with their id and text, so a job can write them aside.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions import text as T


class Parsed(NamedTuple):
    """Rows that parsed (one per line id), the quarantined rest (id and raw
    line), and the parsed rows with shipped-twice copies still in them."""

    rows: DataFrame
    quarantine: DataFrame
    with_copies: DataFrame


def keep_where(df: DataFrame, ok: Column, cols: list[str]) -> DataFrame:
    """Rows of ``df`` where ``ok`` holds, projected to ``cols``.

    Written as a generator over a zero- or one-element array rather than a
    ``filter``: the optimizer pushes filters below the projection that
    computes the split fields and would re-inline the split into every
    condition; a generator keeps the fields computed once per line.
    """
    record = F.struct(*[F.col(c) for c in cols])
    return df.select(F.inline(F.filter(F.array(record), lambda _: F.coalesce(ok, F.lit(False)))))


def unique_rows(parsed: Parsed, cols: list[str]) -> DataFrame:
    """One row per line id carrying only ``cols`` (plus ``line_id``)."""
    return parsed.with_copies.select("line_id", *[c for c in cols if c != "line_id"]).distinct()


def _split_result(df: DataFrame, ok: Column, out_cols: list[str], raw_cols: list[str]) -> Parsed:
    good = keep_where(df, ok, out_cols)
    bad = keep_where(df, ~F.coalesce(ok, F.lit(False)), raw_cols)
    # Copies are identical rows, so a hash ``distinct`` keeps one per line id.
    return Parsed(good.distinct(), bad.distinct(), good)


# --------------------------------------------------------------------------
# access log: ip#identity#user#time#method endpoint protocol#status#size

ACCESS_LOG_COLUMNS = ["line_id", "ip", "client_identity", "user_id", "date_time",
                      "method", "endpoint", "protocol", "response_code", "content_size"]


def parse_access_log(raw: DataFrame, line_col: str = "line") -> Parsed:
    """Seven ``#``-separated fields; the fifth is ``method endpoint protocol``.

    A line parses when it has at least seven fields (trailing empty fields
    dropped), its request has at least three space-separated parts, the status
    is a 32-bit integer and the size a 64-bit integer, both plain decimal
    digits with an optional sign.  Extra fields or request parts are ignored.
    """
    split = (raw.select("line_id", F.col(line_col).alias("line"),
                        T.split_char(F.col(line_col), "#").alias("_f"))
             .withColumn("_r", T.split_char(T.field_at("_f", 4), " ")))
    fields, request = F.col("_f"), F.col("_r")
    parsed = split.select(
        "line_id", "line",
        T.field_at(fields, 0).alias("ip"),
        T.field_at(fields, 1).alias("client_identity"),
        T.field_at(fields, 2).alias("user_id"),
        T.field_at(fields, 3).alias("date_time"),
        T.field_at(request, 0).alias("method"),
        T.field_at(request, 1).alias("endpoint"),
        T.field_at(request, 2).alias("protocol"),
        T.strict_int(T.field_at(fields, 5), "int").alias("response_code"),
        T.strict_int(T.field_at(fields, 6), "bigint").alias("content_size"),
        (F.size(fields) >= 7).alias("_enough_fields"),
        (F.size(request) >= 3).alias("_enough_parts"),
    )
    ok = (F.col("_enough_fields") & F.col("_enough_parts")
          & F.col("response_code").isNotNull() & F.col("content_size").isNotNull())
    return _split_result(parsed, ok, ACCESS_LOG_COLUMNS, ["line_id", "line"])


# --------------------------------------------------------------------------
# visit log: ip \t date \t page \t city

VISIT_COLUMNS = ["line_id", "ip", "date", "page", "city"]


def parse_visit_log(raw: DataFrame, line_col: str = "line") -> Parsed:
    """Tab-separated ``ip, date, page, city``, kept verbatim; lines with fewer
    than four fields (after dropping trailing empty ones) are quarantined."""
    split = raw.select("line_id", F.col(line_col).alias("line"), T.split_tabs(F.col(line_col)).alias("_f"))
    parsed = split.select(
        "line_id", "line",
        *[T.field_at("_f", i).alias(name) for i, name in enumerate(VISIT_COLUMNS[1:])],
        (F.size("_f") >= 4).alias("_enough"),
    )
    return _split_result(parsed, F.col("_enough"), VISIT_COLUMNS, ["line_id", "line"])


def visits_with_copies(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Parsed visits without removing shipped-twice copies.

    For distinct-visitor counts copies change nothing (a copy repeats the
    same ip), so those reports skip the id shuffle that removing them costs.
    """
    split = raw.select("line_id", T.split_tabs(F.col(line_col)).alias("_f"))
    parsed = split.select("line_id", *[T.field_at("_f", i).alias(name)
                                       for i, name in enumerate(VISIT_COLUMNS[1:])],
                          (F.size("_f") >= 4).alias("_enough"))
    return keep_where(parsed, F.col("_enough"), VISIT_COLUMNS)


# --------------------------------------------------------------------------
# people: name,age

def parse_people_typed(raw: DataFrame, line_col: str = "line") -> Parsed:
    """``name,age`` to ``(name string, age int)``.

    The name is kept verbatim; the age is read after trimming spaces, tabs
    and other control characters, with an optional sign and leading zeros.
    Lines with fewer than two fields or no readable age are quarantined.
    """
    split = raw.select("line_id", F.col(line_col).alias("line"), T.split_char(F.col(line_col), ",").alias("_f"))
    parsed = split.select(
        "line_id", "line",
        T.field_at("_f", 0).alias("name"),
        T.trimmed_int(T.field_at("_f", 1), "int").alias("age"),
        (F.size("_f") >= 2).alias("_enough"),
    )
    ok = F.col("_enough") & F.col("age").isNotNull()
    return _split_result(parsed, ok, ["line_id", "name", "age"], ["line_id", "line"])


def parse_people_dynamic(raw: DataFrame, names: list[str] | None = None,
                         line_col: str = "line", sep: str = ",") -> DataFrame:
    """Split each line into nullable text columns named at run time.

    Column ``i`` holds field ``i`` verbatim, or null when the line is
    shorter; further fields are ignored.  Every line is kept.
    """
    names = names or ["name", "age"]
    split = raw.select("line_id", T.split_char(F.col(line_col), sep).alias("_f"))
    return split.select("line_id", *[T.field_at("_f", i).alias(n) for i, n in enumerate(names)]).distinct()


# --------------------------------------------------------------------------
# product counts: ipaddress,category,product,count

def product_count_lines(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Count-export lines with a readable count (spaces around it allowed).

    Lines with fewer than four fields or a count that is not an integer
    (``12.0``, ``n/a``, empty) are skipped.
    """
    split = raw.select("line_id", T.split_char(F.col(line_col), ",").alias("_f"))
    out = split.select(
        "line_id",
        T.field_at("_f", 0).alias("ipaddress"),
        T.field_at("_f", 1).alias("category"),
        T.field_at("_f", 2).alias("product"),
        T.trimmed_int(T.field_at("_f", 3), "bigint", controls=False).alias("count"),
        F.size("_f").alias("_n"),
    )
    ok = (F.col("_n") >= 4) & F.col("count").isNotNull()
    return keep_where(out, ok, ["line_id", "ipaddress", "category", "product", "count"]).distinct()


# --------------------------------------------------------------------------
# product view events: yyyy-MM-dd-HH:mm:ss,category,product

def parse_product_events(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """Event time, category and product from a product-view line.

    Works on batch and streaming frames alike (no shuffle).  Lines with fewer
    than three fields or an unreadable time are skipped.
    """
    keep = [c for c in raw.columns if c != line_col]
    split = raw.select(*keep, T.split_char(F.col(line_col), ",").alias("_f"))
    parsed = split.select(
        *keep,
        # The text has no zone and means UTC; stating it keeps the result
        # independent of the session's time zone.
        F.try_to_timestamp(F.concat(T.field_at("_f", 0), F.lit(" +0000")),
                           F.lit("yyyy-MM-dd-HH:mm:ss Z")).alias("event_time"),
        T.field_at("_f", 1).alias("category"),
        T.field_at("_f", 2).alias("product"),
        F.size("_f").alias("_n"),
    )
    ok = (F.col("_n") >= 3) & F.col("event_time").isNotNull()
    return keep_where(parsed, ok, [*keep, "event_time", "category", "product"])


# --------------------------------------------------------------------------
# student rosters held as JSON text

JSON_FIELDS = ", ".join(f"{name}: {kind}" for name, kind in (
    ("name", "string"), ("age", "string"), ("classID", "string"), ("gender", "string"), ("isnew", "string"),
    ("address", "struct<city: string, state: string>")))
STUDENT_COLUMNS = ["line_id", "file", "name", "age", "classID", "gender", "isnew", "address"]


def _json_long(text: Column) -> Column:
    # A JSON number read into a text field keeps its literal; a JSON string
    # keeps its content.  Either way only plain integers are accepted.
    return T.strict_int(text, "bigint")


def parse_student_json(raw: DataFrame, line_col: str = "line") -> Parsed:
    """Student objects (possibly pretty-printed over several lines) to typed
    columns with a declared schema; no inference pass over the data.

    ``age`` and ``classID`` accept a JSON number or a string holding only an
    integer; anything else gives null.  Lines that are not one valid JSON
    object go to the quarantine with ``line_id``, ``file`` and ``line``.
    """
    line = F.col(line_col)
    # Inside brackets, text after the object is an error or a second element
    # instead of being ignored; the second parse accepts no lone scalar or array.
    listed = F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<struct<{JSON_FIELDS}>>", {"allowSingleQuotes": "false"})
    an_object = F.json_object_keys(F.concat(F.lit('{"r":'), line, F.lit("}"))).isNotNull()
    # The object is parsed once into a column; fields are read from it in a
    # second projection (reading them off the parse directly would let the
    # optimizer split it into one parse per field).
    objects = raw.select("line_id", "file", line.alias("line"),
                         listed.alias("_j"), an_object.alias("_object"))
    obj = F.get("_j", 0)
    parsed = objects.select(
        "line_id", "file", "line",
        obj.getField("name").alias("name"),
        _json_long(obj.getField("age")).alias("age"),
        _json_long(obj.getField("classID")).alias("classID"),
        obj.getField("gender").alias("gender"),
        obj.getField("isnew").alias("isnew"),
        obj.getField("address").alias("address"),
        (F.col("_object") & (F.size("_j") == 1) & obj.isNotNull()).alias("_valid"),
    )
    return _split_result(parsed, F.coalesce(F.col("_valid"), F.lit(False)), STUDENT_COLUMNS, ["line_id", "file", "line"])
