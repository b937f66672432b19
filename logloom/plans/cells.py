"""Wide-column cell exports turned into one row per key."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logloom.functions.text import decode_utf8
from logloom.operators import ordered
from logloom.session import scratch_path
from logloom.sources.tables import read_table

PERSON_QUALIFIERS = ["age", "city", "name"]
LOG = logging.getLogger(__name__)


def cells_to_rows(cells: DataFrame, family: str = "info",
                  qualifiers: list[str] | None = None) -> DataFrame:
    """One row per row key with the newest value of each qualifier, decoded
    from UTF-8 (bad bytes become U+FFFD); null when the key has no such cell.

    A single hash aggregate per key with one conditional ``max_by`` per
    qualifier: older versions and other cells are dropped map-side, and a
    key with no wanted cell still gets its row of nulls.
    """
    qualifiers = qualifiers or PERSON_QUALIFIERS
    in_family = F.col("family") == family
    newest = [F.max_by(F.col("value"), F.when(in_family & (F.col("qualifier") == q), F.col("ts"))).alias(q)
              for q in qualifiers]
    return (cells.groupBy("row_key").agg(*newest)
            .select("row_key", *[decode_utf8(q).alias(q) for q in qualifiers]))


def cells_to_rows_counted(cells: DataFrame) -> tuple[DataFrame, Observation]:
    """The rows plus an observation that reports their number once the rows
    are computed, without a second pass."""
    seen = Observation("cells_to_rows")
    rows = cells_to_rows(cells).observe(seen, F.count(F.lit(1)).alias("rows"))
    return rows, seen


def cells_to_rows_job(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the rows once (the observation counts them on the way), report
    the count, and return the written rows."""
    rows, seen = cells_to_rows_counted(read_table(spark, folder, "person_cells"))
    out_path = out_path or scratch_path(spark, "person_rows")
    rows.write.mode("errorifexists").parquet(out_path)
    LOG.info("cells_to_rows wrote %d rows to %s", seen.get["rows"], out_path)
    return spark.read.parquet(out_path)


HOUR_MS = 3_600_000


def person_history(cells: DataFrame, family: str = "info", qualifiers: list[str] | None = None) -> DataFrame:
    """What was on record for each row key, and from when until when.

    Every distinct ``ts`` of a key's cells starts a version, which holds the
    newest value of each qualifier up to then.  ``valid_to`` is the start of
    the next version, null for the newest.  A key with very many versions is
    put in order hour by hour.
    """
    qualifiers = qualifiers or PERSON_QUALIFIERS
    wanted = cells.where((F.col("family") == family) & F.col("qualifier").isin(qualifiers))
    versions = wanted.groupBy("row_key", F.col("ts").alias("valid_from")).agg(
        *[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers])
    known = ordered.fill_forward(versions, "row_key", "valid_from", qualifiers, slot=HOUR_MS, next_at="valid_to")
    return known.select("row_key", "valid_from", "valid_to", *[decode_utf8(q).alias(q) for q in qualifiers])


def person_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return person_history(read_table(spark, folder, "person_cells"))


# DuckDB statement stating the same result, used by the test-suite (for cells in valid UTF-8).
PERSON_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM person_cells WHERE family = 'info' AND qualifier IN ('age', 'city', 'name')),
v AS (SELECT DISTINCT row_key, ts FROM c)
SELECT v.row_key, v.ts AS valid_from, lead(v.ts) OVER (PARTITION BY v.row_key ORDER BY v.ts) AS valid_to,
       (SELECT arg_max(decode(value), c.ts) FROM c WHERE c.row_key = v.row_key AND c.ts <= v.ts AND qualifier = 'age') AS age,
       (SELECT arg_max(decode(value), c.ts) FROM c WHERE c.row_key = v.row_key AND c.ts <= v.ts AND qualifier = 'city') AS city,
       (SELECT arg_max(decode(value), c.ts) FROM c WHERE c.row_key = v.row_key AND c.ts <= v.ts AND qualifier = 'name') AS name
FROM v"""
