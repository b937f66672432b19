"""Student roster jobs: JSON parsing, set operations, joins, ordering and
sampling over the parsed rosters and the class lookup.

Rosters arrive as JSON text (``student_json``), parsed with a declared schema
(no inference scan).  The class lookup is a small dimension table; joins
against it leave the choice of broadcast to Spark's size estimate, except the
enrichment join, which reduces the lookup to one row per key first.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.operators import ranking, relational
from logloom.session import scratch_path
from logloom.sources.lines import Parsed, parse_student_json, unique_rows
from logloom.sources.tables import read_table

MAIN_ROSTER = "roster_main.json"
EXTRA_ROSTER = "roster_extra.json"
RECORD = ["name", "age", "classID", "gender", "isnew"]

STUDENT_RECORD_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("classID", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("isnew", T.StringType()),
])


def parsed_students(spark: SparkSession, folder: str) -> Parsed:
    return parse_student_json(read_table(spark, folder, "student_json"))


def students(spark: SparkSession, folder: str, cols: list[str] | None = None) -> DataFrame:
    """Parsed students, one per line id; with ``cols``, only those columns
    (and ``line_id``), so removing copies shuffles nothing else."""
    parsed = parsed_students(spark, folder)
    return parsed.rows if cols is None else unique_rows(parsed, cols)


def classes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "classes")


def roster(rows: DataFrame, file: str) -> DataFrame:
    return rows.filter(F.col("file") == file)


# --------------------------------------------------------------------------
# reports


def student_addresses(rows: DataFrame) -> DataFrame:
    """The nested address flattened, for students that have one."""
    return rows.filter(F.col("address").isNotNull()).select(
        "line_id", "name", F.col("address.city").alias("city"), F.col("address.state").alias("state"))


def group_avg_report(rows: DataFrame, class_table: DataFrame) -> DataFrame:
    """Mean age of new students (``isnew`` not 'no') per class name and gender."""
    new = rows.filter(F.col("isnew") != "no")
    joined = new.join(class_table, new["classID"] == class_table["id"], "inner")
    return joined.groupBy("classname", "gender").agg(F.avg(F.col("age").cast("double")).alias("avg_age"))


def roster_union(rows: DataFrame) -> DataFrame:
    """Records of the main roster followed by the extra roster, duplicates kept;
    columns matched by name."""
    return roster(rows, MAIN_ROSTER).select(*RECORD).unionByName(roster(rows, EXTRA_ROSTER).select(*RECORD))


def roster_intersect(rows: DataFrame) -> DataFrame:
    """Distinct records present in both rosters (nulls compare equal).

    Both sides are made distinct first: repeats of a record are combined
    inside each task, so a record repeated very often never floods the one
    task its join key hashes to.
    """
    main = roster(rows, MAIN_ROSTER).select(*RECORD).distinct()
    return main.intersect(roster(rows, EXTRA_ROSTER).select(*RECORD).distinct())


def roster_except(rows: DataFrame) -> DataFrame:
    """Distinct records of the main roster absent from the extra roster
    (both sides made distinct first, as for ``roster_intersect``)."""
    main = roster(rows, MAIN_ROSTER).select(*RECORD).distinct()
    return main.subtract(roster(rows, EXTRA_ROSTER).select(*RECORD).distinct())


def students_distinct(rows: DataFrame) -> DataFrame:
    return roster(rows, MAIN_ROSTER).select(*RECORD).distinct()


def students_dedupe_by_name(rows: DataFrame, order: list | None = None) -> DataFrame:
    """One whole record per name; the first by ``order`` (default: line id)."""
    main = roster(rows, MAIN_ROSTER).select("line_id", *RECORD)
    kept = relational.first_per_key(main, ["name"], order or [F.col("line_id")])
    return kept.select(*RECORD)


def student_class_lookup(rows: DataFrame, class_table: DataFrame) -> DataFrame:
    """Each student with the class name of its class id (null if none)."""
    enriched = relational.lookup_join(rows.select("line_id", "name", "classID"), class_table,
                                      "classID", "id", ["classname"], order=[F.col("classname")])
    return enriched.select("line_id", "name", "classID", "classname")


def students_without_class(rows: DataFrame, class_table: DataFrame) -> DataFrame:
    return relational.anti_join(rows.select("line_id", "name", "classID"), class_table, "classID", "id")


def student_class_pairs(rows: DataFrame, class_table: DataFrame) -> DataFrame:
    return relational.struct_join(rows, class_table, "classID", "id",
                                  ["line_id", "name", "age", "classID", "gender", "isnew"],
                                  ["id", "classname"])


def student_names_by_class(rows: DataFrame) -> DataFrame:
    """How often each name occurs in each class, for classes of any size."""
    return rows.groupBy(F.col("classID").alias("class_id"), "name").count()


def class_variants(class_table: DataFrame) -> DataFrame:
    """Two derived records per class: (id+1, name+'+a') and (id+2, name+'+b')."""
    return class_table.select(F.inline(F.array(
        F.struct((F.col("id") + 1).alias("id"), F.concat("classname", F.lit("+a")).alias("classname")),
        F.struct((F.col("id") + 2).alias("id"), F.concat("classname", F.lit("+b")).alias("classname")),
    )))


def students_age_next(rows: DataFrame) -> DataFrame:
    """Name and next year's age, computed one Arrow batch of a partition at a
    time (a partition-wise table function; rows are never added or dropped)."""

    # Defined here so it travels to the Python workers by value: they need
    # pyarrow, not this package.
    def age_next_batches(batches):
        for batch in batches:
            age = batch.column("age")
            yield pa.RecordBatch.from_arrays(
                [batch.column("line_id"), batch.column("name"), pc.add(age, pa.scalar(1, pa.int64()))],
                names=["line_id", "name", "age_next"])

    return rows.select("line_id", "name", "age").mapInArrow(
        age_next_batches, "line_id bigint, name string, age_next bigint")


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind rows to a declared record type by column name; fail, rather than
    fill nulls, when a declared column is missing."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the declared record type: {missing}")
    return df.select(*[f.name for f in schema.fields]).to(schema)


def students_older_than(rows: DataFrame, min_age: int = 30) -> DataFrame:
    return roster(rows, MAIN_ROSTER).filter(F.col("age") > min_age).select("line_id", "name", "age")


def students_sorted_by_age(rows: DataFrame) -> DataFrame:
    """Oldest first (null ages last), ties by line id, with the 1-based position."""
    order = [F.col("age").desc_nulls_last(), F.col("line_id").asc()]
    return ranking.total_order_positions(rows.select("line_id", "name", "age"), order)


def oldest_students(rows: DataFrame, k: int = 3) -> DataFrame:
    aged = rows.filter(F.col("age").isNotNull()).select("line_id", "name", "age")
    return ranking.top_k(aged, [F.desc("age"), F.asc("line_id")], k).select(
        F.col("rank").cast("int"), "line_id", "name", "age")


def youngest_students(rows: DataFrame, k: int = 3) -> DataFrame:
    aged = rows.filter(F.col("age").isNotNull()).select("line_id", "name", "age")
    return ranking.top_k(aged, [F.asc("age"), F.asc("line_id")], k).select(
        F.col("rank").cast("int"), "line_id", "name", "age")


def students_sample_fraction(rows: DataFrame, fraction: float = 0.1, seed: int = 42,
                             by_id: bool = True) -> DataFrame:
    cols = ["line_id", "name", "age", "classID", "gender", "isnew"]
    return relational.sample_with_replacement(rows.select(*cols), fraction, seed,
                                              id_col="line_id" if by_id else None)


def students_sample_exact(rows: DataFrame, n_draws: int = 2, seed: int = 42,
                          with_replacement: bool = True) -> DataFrame:
    return relational.sample_exact(rows.select("line_id", "name", "age"), n_draws, seed, "line_id",
                                   with_replacement=with_replacement)


def students_limit(rows: DataFrame, n: int = 20) -> DataFrame:
    return rows.select("line_id", "name", "age").limit(n)


STR_LEN_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION str_len(s STRING) RETURNS INT
RETURN coalesce(char_length(s), 0)
"""


def register_str_len(spark: SparkSession) -> None:
    """Register ``str_len``: code points of a string, 0 for null.  A SQL
    function, so it is inlined into the plan and runs JVM-side."""
    spark.sql(STR_LEN_FUNCTION)


def student_name_lengths(spark: SparkSession, rows: DataFrame) -> DataFrame:
    register_str_len(spark)
    rows.createOrReplaceTempView("students")
    return spark.sql("SELECT line_id, str_len(name) AS name_len FROM students")


# --------------------------------------------------------------------------
# runners


def parse_student_json_job(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    parsed = parsed_students(spark, folder)
    parsed.quarantine.write.mode("errorifexists").parquet(
        quarantine_path or scratch_path(spark, "student_json_quarantine"))
    return parsed.rows


def student_addresses_job(spark, folder):
    return student_addresses(students(spark, folder, ["name", "address"]))


def group_avg_report_job(spark, folder):
    rows = students(spark, folder, ["file", *RECORD])
    return group_avg_report(roster(rows, MAIN_ROSTER), classes(spark, folder))


def roster_union_job(spark, folder):
    return roster_union(students(spark, folder, ["file", *RECORD]))


def roster_intersect_job(spark, folder):
    return roster_intersect(students(spark, folder, ["file", *RECORD]))


def roster_except_job(spark, folder):
    return roster_except(students(spark, folder, ["file", *RECORD]))


def students_distinct_job(spark, folder):
    return students_distinct(students(spark, folder, ["file", *RECORD]))


def students_dedupe_by_name_job(spark, folder):
    return students_dedupe_by_name(students(spark, folder, ["file", *RECORD]))


def student_class_lookup_job(spark, folder):
    return student_class_lookup(students(spark, folder, ["name", "classID"]), classes(spark, folder))


def students_without_class_job(spark, folder):
    return students_without_class(students(spark, folder, ["name", "classID"]), classes(spark, folder))


def student_class_pairs_job(spark, folder):
    return student_class_pairs(students(spark, folder, RECORD), classes(spark, folder))


def student_names_by_class_job(spark, folder):
    return student_names_by_class(students(spark, folder, ["classID", "name"]))


def class_variants_job(spark, folder):
    return class_variants(classes(spark, folder))


def students_age_next_job(spark, folder):
    return students_age_next(students(spark, folder, ["name", "age"]))


def conform_student_schema_job(spark, folder):
    return conform_schema(students(spark, folder, RECORD), STUDENT_RECORD_TYPE)


def students_older_than_job(spark, folder):
    return students_older_than(students(spark, folder, ["file", "name", "age"]))


def students_sorted_by_age_job(spark, folder):
    return students_sorted_by_age(students(spark, folder, ["name", "age"]))


def oldest_students_job(spark, folder):
    return oldest_students(students(spark, folder, ["name", "age"]))


def youngest_students_job(spark, folder):
    return youngest_students(students(spark, folder, ["name", "age"]))


def students_sample_fraction_job(spark, folder, fraction: float = 0.1, seed: int = 42):
    return students_sample_fraction(students(spark, folder, RECORD), fraction, seed)


def students_sample_exact_job(spark, folder, n_draws: int = 2, seed: int = 42):
    return students_sample_exact(students(spark, folder, ["name", "age"]), n_draws, seed)


def students_limit_job(spark, folder):
    return students_limit(students(spark, folder, ["name", "age"]))


def student_name_lengths_job(spark, folder):
    return student_name_lengths(spark, students(spark, folder, ["name"]))


# --------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the test-suite.

PARSED_STUDENTS_SQL = r"""
WITH raw AS (SELECT DISTINCT line_id, file, line FROM student_json),
v AS (
  SELECT line_id, file, line,
         json_valid(line) AND json_type(line::JSON) = 'OBJECT' AS ok
  FROM raw),
j AS (SELECT line_id, file, line::JSON AS js FROM v WHERE ok)
SELECT line_id, file,
       js->>'$.name' AS name,
       CASE WHEN regexp_full_match(js->>'$.age', '[+-]?[0-9]+') THEN TRY_CAST(js->>'$.age' AS BIGINT) END AS age,
       CASE WHEN regexp_full_match(js->>'$.classID', '[+-]?[0-9]+') THEN TRY_CAST(js->>'$.classID' AS BIGINT) END AS classID,
       js->>'$.gender' AS gender,
       js->>'$.isnew' AS isnew,
       CASE WHEN json_type(js, '$.address') = 'OBJECT'
            THEN {'city': js->>'$.address.city', 'state': js->>'$.address.state'} END AS address
FROM j
"""


def _over_students(body: str) -> str:
    return f"WITH students AS ({PARSED_STUDENTS_SQL})\n{body}"


STUDENT_ADDRESSES_SQL = _over_students("""
SELECT line_id, name, address.city AS city, address.state AS state FROM students WHERE address IS NOT NULL""")

GROUP_AVG_REPORT_SQL = _over_students("""
SELECT c.classname, s.gender, avg(s.age::DOUBLE) AS avg_age
FROM students s JOIN classes c ON s.classID = c.id
WHERE s.file = 'roster_main.json' AND s.isnew <> 'no'
GROUP BY c.classname, s.gender""")

ROSTER_UNION_SQL = _over_students("""
SELECT name, age, classID, gender, isnew FROM students WHERE file = 'roster_main.json'
UNION ALL
SELECT name, age, classID, gender, isnew FROM students WHERE file = 'roster_extra.json'""")

ROSTER_INTERSECT_SQL = _over_students("""
SELECT name, age, classID, gender, isnew FROM students WHERE file = 'roster_main.json'
INTERSECT
SELECT name, age, classID, gender, isnew FROM students WHERE file = 'roster_extra.json'""")

ROSTER_EXCEPT_SQL = _over_students("""
SELECT name, age, classID, gender, isnew FROM students WHERE file = 'roster_main.json'
EXCEPT
SELECT name, age, classID, gender, isnew FROM students WHERE file = 'roster_extra.json'""")

STUDENTS_DISTINCT_SQL = _over_students("""
SELECT DISTINCT name, age, classID, gender, isnew FROM students WHERE file = 'roster_main.json'""")

STUDENTS_DEDUPE_BY_NAME_SQL = _over_students("""
SELECT name, age, classID, gender, isnew FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY line_id) AS rn
  FROM students WHERE file = 'roster_main.json') WHERE rn = 1""")

STUDENT_CLASS_LOOKUP_SQL = _over_students("""
SELECT s.line_id, s.name, s.classID, c.classname
FROM students s LEFT JOIN classes c ON s.classID = c.id""")

STUDENTS_WITHOUT_CLASS_SQL = _over_students("""
SELECT line_id, name, classID FROM students s
WHERE NOT EXISTS (SELECT 1 FROM classes c WHERE c.id = s.classID)""")

STUDENT_CLASS_PAIRS_SQL = _over_students("""
SELECT {'line_id': s.line_id, 'name': s.name, 'age': s.age, 'classID': s.classID,
        'gender': s.gender, 'isnew': s.isnew} AS _1,
       {'id': c.id, 'classname': c.classname} AS _2
FROM students s JOIN classes c ON s.classID = c.id""")

STUDENT_NAMES_BY_CLASS_SQL = _over_students("""
SELECT classID AS class_id, name, count(*)::BIGINT AS count FROM students GROUP BY classID, name""")

CLASS_VARIANTS_SQL = """
SELECT id + 1 AS id, classname || '+a' AS classname FROM classes
UNION ALL SELECT id + 2, classname || '+b' FROM classes"""

STUDENTS_AGE_NEXT_SQL = _over_students("""
SELECT line_id, name, age + 1 AS age_next FROM students""")

CONFORM_STUDENT_SCHEMA_SQL = _over_students("""
SELECT name, age, classID, gender, isnew FROM students""")

STUDENTS_OLDER_THAN_SQL = _over_students("""
SELECT line_id, name, age FROM students WHERE file = 'roster_main.json' AND age > 30""")

STUDENTS_SORTED_BY_AGE_SQL = _over_students("""
SELECT line_id, name, age, row_number() OVER (ORDER BY age DESC NULLS LAST, line_id)::BIGINT AS pos
FROM students""")

OLDEST_STUDENTS_SQL = _over_students("""
SELECT rank::INTEGER AS rank, line_id, name, age FROM (
  SELECT *, row_number() OVER (ORDER BY age DESC, line_id) AS rank FROM students WHERE age IS NOT NULL)
WHERE rank <= 3""")

YOUNGEST_STUDENTS_SQL = _over_students("""
SELECT rank::INTEGER AS rank, line_id, name, age FROM (
  SELECT *, row_number() OVER (ORDER BY age, line_id) AS rank FROM students WHERE age IS NOT NULL)
WHERE rank <= 3""")

STUDENT_NAME_LENGTHS_SQL = _over_students("""
SELECT line_id, coalesce(length(name), 0)::INTEGER AS name_len FROM students""")
