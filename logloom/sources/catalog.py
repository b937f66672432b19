"""Catalog tables: load delimited files, insert by position, append results.

These use Spark's own data-source tables (``CREATE TABLE ... USING csv``),
which work with or without a Hive metastore.  Files are read as text and
split with the same JVM-style rules as every other parser in the package, so
the typed columns follow one definition; the CSV table keeps them with quoting
so values round-trip exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import text as T

# Storage options of delimited tables: keep spaces as written and quote only
# where needed and end records at newlines only.  Null is written as the
# separator, which no field can be, so every value, empty text included, reads
# back exactly as it was inserted.
DELIMITED_OPTIONS = {
    "sep": ",",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": ",",
    "lineSep": "\n",
}


def _options_sql(options: dict[str, str]) -> str:
    quoted = {k: v.replace("\\", "\\\\").replace("\n", "\\n").replace("'", "\\'") for k, v in options.items()}
    return ", ".join(f"'{k}' '{v}'" for k, v in quoted.items())


def delimited_rows(spark: SparkSession, path: str, columns: list[tuple[str, str]],
                   sep: str = ",") -> DataFrame:
    """Non-empty lines of a delimited text file as typed columns.

    Field ``i`` feeds column ``i``: text columns verbatim, integer columns
    only when the field is a plain integer (otherwise null); a missing field
    gives null and further fields are ignored.
    """
    lines = spark.read.option("lineSep", "\n").text(path).filter(F.col("value") != "")
    fields = T.split_char(F.col("value"), sep)
    cols = []
    for i, (name, kind) in enumerate(columns):
        raw = T.field_at(fields, i)
        cols.append((raw if kind == "string" else T.strict_int(raw, kind)).alias(name))
    return lines.select(*cols)


def reload_delimited_table(spark: SparkSession, database: str, table: str, path: str,
                           columns: list[tuple[str, str]], sep: str = ",") -> DataFrame:
    """In ``database``, drop and recreate a delimited catalog table, load a
    file into it and return the table read back by name.  The session's
    current database is switched for the load and restored afterwards.
    ``table`` is replaced, so it should name a table this job owns."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        spark.sql(f"DROP TABLE IF EXISTS `{table}`")
        ddl = ", ".join(f"`{n}` {k}" for n, k in columns)
        options = dict(DELIMITED_OPTIONS, sep=sep, nullValue=sep)
        spark.sql(f"CREATE TABLE `{table}` ({ddl}) USING csv OPTIONS ({_options_sql(options)})")
        delimited_rows(spark, path, columns, sep).write.insertInto(f"`{database}`.`{table}`")
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return spark.table(f"`{database}`.`{table}`")


def insert_by_position(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert into an existing table, whose columns are matched by position:
    the frame's columns are first put in the table's order by name.  Fails
    when the table does not exist."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist")
    order = [f.name for f in spark.table(table).schema.fields]
    df.select(*order).write.insertInto(table, overwrite=overwrite)


def append_to_table(df: DataFrame, table: str) -> None:
    """Append to a table by column name, creating it when absent."""
    df.write.mode("append").saveAsTable(table)
