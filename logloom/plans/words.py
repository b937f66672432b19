"""Word counts and text sinks over a body of text lines.

Tokens come from ``explode`` over a JVM-side split, and counts are a
partial/final hash aggregate, so even a word holding several percent of all
tokens is combined inside each task before the shuffle.  The salted variant
adds an explicit spreading stage for engines or settings without map-side
combining.  Text sinks write plain text with ``\\n`` line ends and return what
they wrote, read back, so the result is not computed twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions import text as T
from logloom.operators import ranking, skew
from logloom.session import materialize, scratch_path
from logloom.sources.formats import write_format
from logloom.sources.tables import read_table

LINE_SEP = "\n"


def tokens(lines: DataFrame, splitter=T.split_tabs, line_col: str = "line",
           keep: list[str] | None = None) -> DataFrame:
    """One row per token: ``line_id``, 1-based ``pos`` and ``word`` (plus any
    ``keep`` columns of the line, such as its arrival time)."""
    keep = keep or []
    return lines.select(
        "line_id", *keep,
        F.posexplode(splitter(F.col(line_col))).alias("_p", "word"),
    ).select("line_id", *keep, (F.col("_p") + 1).cast("int").alias("pos"), "word")


def word_count(lines: DataFrame, splitter=T.split_tabs, line_col: str = "line") -> DataFrame:
    """Occurrences of every word (tab-separated by default, case-sensitive)."""
    words = lines.select(F.explode(splitter(F.col(line_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_salted(lines: DataFrame, salts: int = 16, line_col: str = "line") -> DataFrame:
    """Word counts with a hot word spread over ``salts`` tasks; the salt is a
    hash of (line_id, position), so a retry salts identically."""
    return skew.salted_count(tokens(lines, line_col=line_col), ["word"], ["line_id", "pos"],
                             salts=salts, out="count")


def top_words(counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words, ties by word."""
    return ranking.top_k(counts, [F.desc("count"), F.asc("word")], k).select("rank", "word", "count")


def text_volume(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Number of lines and of characters, counting one line break per line."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(T.code_points(F.col(line_col)) + 1), F.lit(0)).cast("bigint").alias("chars"))


# --------------------------------------------------------------------------
# text sinks


def pair_line(word: Column, count: Column) -> Column:
    """``(word,count)``, as a key/value pair prints."""
    return F.concat(F.lit("("), word, F.lit(","), count.cast("string"), F.lit(")"))


def in_files(values: DataFrame, n_files: int) -> DataFrame:
    """Deal rows to ``n_files`` partitions in turn, so that none is empty."""
    spark, columns = values.sparkSession, values.columns
    numbered = ranking.total_order_positions(values, [F.col(c) for c in columns], "_pos")
    if numbered.count() < n_files:
        raise ValueError(f"fewer lines than the {n_files} files asked for")
    # For every partition one number that Spark's partitioner sends there.
    sent_to = F.pmod(F.hash("id"), F.lit(n_files))
    keys = [r["id"] for r in spark.range(40 * n_files + 100).groupBy(sent_to.alias("p")).agg(F.min("id").alias("id")).orderBy("p").collect()]
    key = F.element_at(F.array(*[F.lit(k).cast("bigint") for k in keys]), (F.pmod("_pos", F.lit(n_files)) + 1).cast("int"))
    return numbered.withColumn("_key", key).repartition(n_files, "_key").select(*columns)


def write_lines(spark: SparkSession, values: DataFrame, path: str, n_files: int | None = None) -> DataFrame:
    """Write one column of text to a new folder (failing if it exists) and
    return the lines read back.  ``n_files`` fixes the number of files; there
    must be at least as many lines."""
    out = in_files(values, n_files) if n_files else values
    out.write.mode("errorifexists").option("lineSep", LINE_SEP).text(path)
    return spark.read.option("lineSep", LINE_SEP).text(path)


def write_word_counts(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """Write ``word<TAB>count`` lines and return the counts parsed back."""
    back = write_lines(spark, counts.select(F.concat_ws("\t", "word", F.col("count").cast("string"))), path)
    count_text = F.substring_index("value", "\t", -1)
    return back.select(
        F.expr("substring(value, 1, length(value) - length(substring_index(value, '\t', -1)) - 1)").alias("word"),
        count_text.cast("bigint").alias("count"))


def sink_text_pairs(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    return write_lines(spark, counts.select(pair_line(F.col("word"), F.col("count")).alias("value")), path)


def run_folder_name(run_time: datetime) -> str:
    """``yyyyMMddHHmmss`` label of a run time."""
    return run_time.strftime("%Y%m%d%H%M%S")


def sink_text_compacted(spark: SparkSession, counts: DataFrame, root: str, n_files: int = 1,
                        run_time: datetime | None = None) -> DataFrame:
    """Write ``(word,count)`` lines into exactly ``n_files`` files under a
    folder named by the run time, and return them read back."""
    folder = f"{root.rstrip('/')}/{run_folder_name(run_time or datetime.now())}"
    values = counts.select(pair_line(F.col("word"), F.col("count")).alias("value"))
    return write_lines(spark, values, folder, n_files=n_files)


# --------------------------------------------------------------------------
# runners over the text_lines table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def word_count_job(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    counts = word_count(_lines(spark, folder))
    return write_word_counts(spark, counts, out_path or scratch_path(spark, "word_count"))


def top_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_words(word_count(_lines(spark, folder)))


def word_count_salted_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_count_salted(_lines(spark, folder))


def text_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    return text_volume(_lines(spark, folder))


def sink_text_pairs_job(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    counts = word_count(_lines(spark, folder))
    return sink_text_pairs(spark, counts, out_path or scratch_path(spark, "word_pairs"))


def sink_text_compacted_job(spark: SparkSession, folder: str, root: str | None = None,
                            n_files: int = 1) -> DataFrame:
    counts = word_count(_lines(spark, folder))
    return sink_text_compacted(spark, counts, root or scratch_path(spark, "word_pairs_runs"), n_files)


def document_keywords(docs: DataFrame, k: int = 5, common_share: float = 2e-6,
                      task_bytes: int = 8_000_000) -> DataFrame:
    """The ``k`` words that set each document apart: those with the highest
    count in it times the logarithm of how rare documents with the word are.

    Every pair of a document and a word needs the word's number of documents,
    but few pairs have to move for it.  Words with more than ``common_share``
    of all pairs (at most ``1 / common_share`` words, so safe to broadcast) get
    it where the document lies.  Of the others, a document keeps only those
    that would be among its best ``k`` if no other document held them, and
    these are joined by word.

    A task holds all pairs of its documents at once, which takes many times the
    memory of their texts.  So texts are dealt out in parts of some
    ``task_bytes``, more of them the more text there is.
    """
    filled = docs.where(F.col("text").rlike(f"[^{T.ASCII_WHITESPACE}]"))
    sizes = filled.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("bytes"))
    documents, size = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    # Whole texts move once, so that all words of a document are in one task.
    parts = max(size // task_bytes + 1, docs.sparkSession.sparkContext.defaultParallelism)
    texts = docs.select("doc_id", "text").repartition(parts, "doc_id")
    words = texts.select("doc_id", F.explode(T.split_whitespace("text")).alias("word")).where("word != ''")
    counts = words.groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("tf"))
    held = materialize(counts.groupBy("word").agg(F.count(F.lit(1)).alias("df")), "document_words")
    most = (held.agg(F.sum("df")).first()[0] or 0) * common_share

    def score(df: Column) -> Column:
        return F.round(F.col("tf") * F.log(F.lit(documents) / df), 6)

    known = counts.join(F.broadcast(held.where(F.col("df") > most)), "word", "left")
    known = known.withColumn("least", score(F.coalesce("df", F.lit(min(most, documents)))))
    whole = Window.partitionBy("doc_id").orderBy(F.desc("least")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    known = known.withColumn("floor", F.nth_value("least", k).over(whole))
    able = materialize(known.where(F.col("floor").isNull() | (score(F.coalesce("df", F.lit(1))) >= F.col("floor")))
                       .select("doc_id", "word", "tf", "df"), "likely_keywords")
    rare = skew.skew_join(able.where("df IS NULL").drop("df"), held.where(F.col("df") <= most), ["word"], ["doc_id"])
    scored = able.where("df IS NOT NULL").unionByName(rare).select("doc_id", "word", score(F.col("df")).alias("score"))
    top = ranking.top_n_per_group(scored, ["doc_id"], [F.desc("score"), F.asc("word")], k)
    return top.select("doc_id", F.col("rank").cast("int"), "word", "score")


def document_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    return document_keywords(read_table(spark, folder, "documents"))


def archive_lines(lines: DataFrame, path: str) -> None:
    """Add a delivery of text lines to an ORC archive, as its column ``message``."""
    write_format(lines.select(F.col("line").alias("message")), path, "orc", mode="append")


# --------------------------------------------------------------------------
# DuckDB statements stating the same results, used by the test-suite.

TAB_TOKENS_SQL = r"""
WITH f AS (
  SELECT line_id, arrival_ts,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, chr(9)), chr(9)) END AS ws
  FROM text_lines)
SELECT line_id, arrival_ts, unnest(range(1, len(ws) + 1))::INTEGER AS pos, unnest(ws) AS word FROM f
"""

WHITESPACE_TOKENS_SQL = r"""
WITH f AS (
  SELECT line_id,
         rtrim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS s, line
  FROM text_lines),
g AS (
  SELECT line_id, CASE WHEN line = '' THEN ['']
                       WHEN s = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(s, '[ \t\n\x0B\f\r]+') END AS ws
  FROM f)
SELECT line_id, unnest(ws) AS word FROM g
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count FROM ({TAB_TOKENS_SQL}) GROUP BY word"""

WHITESPACE_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count FROM ({WHITESPACE_TOKENS_SQL}) GROUP BY word"""

TOP_WORDS_SQL = f"""
SELECT rank::INTEGER AS rank, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank
  FROM ({WORD_COUNT_SQL})) WHERE rank <= 3"""

TEXT_VOLUME_SQL = """
SELECT count(*)::BIGINT AS lines, coalesce(sum(length(line) + 1), 0)::BIGINT AS chars FROM text_lines"""

WORD_PAIRS_SQL = f"""
SELECT '(' || word || ',' || count::VARCHAR || ')' AS value FROM ({WORD_COUNT_SQL})"""

DOCUMENT_KEYWORDS_SQL = r"""
WITH w AS (SELECT doc_id, unnest(regexp_split_to_array(text, '[\x20\x09-\x0D]+')) AS word FROM documents),
t AS (SELECT doc_id, word, count(*) AS tf FROM w WHERE word <> '' GROUP BY ALL),
d AS (SELECT word, count(*) AS df FROM t GROUP BY word),
s AS (SELECT doc_id, word, round(tf * ln((SELECT count(DISTINCT doc_id) FROM t) / df), 6) AS score FROM t JOIN d USING (word))
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word)::INT AS rank, word, score
FROM s QUALIFY rank <= 5"""

ARCHIVED_LINES_SQL = "SELECT line AS message FROM text_lines"
