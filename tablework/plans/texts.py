"""Jobs over a table of text files ``(file_path, text)``: replacement, line search,
marker blocks, marker counts and word checks.

Each file's text is processed whole by native expressions inside one task, so a single
file must fit in task memory (the largest here is about 1.4 MB); the files themselves
are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.text import (extract_blocks, grep_lines, is_alpha_word, is_alphabetical,
                                      marker_count, replace_many, tokens)
from tablework.session import read_table, spread_small_input

# Article markers and the literal an extracted block must contain.
ARTICLE_START = "<article>"
ARTICLE_END = "</article>"
BLOCK_LITERAL = "backfill"

# Literals of the line search: lines must contain the first and lack the second.
LINE_INCLUDE = "report"
LINE_EXCLUDE = "weekly"


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small_input(read_table(spark, tables_dir, "text_files"))


def load_rules(rules: DataFrame, rule_set: str) -> list[tuple[str, str]]:
    """Ordered ``(old_text, new_text)`` pairs of one rule set.

    Copies of a rule collapse. The rules are configuration: they become part of the
    replacement expression, hence come to the driver.
    """
    chosen = (rules.where(F.col("rule_set") == rule_set)
              .select("position", "old_text", "new_text").distinct())
    return [(r["old_text"], r["new_text"]) for r in chosen.orderBy("position").collect()]


def bulk_text_replace(spark: SparkSession, tables_dir: str, rule_set: str = "default") -> DataFrame:
    """Apply a rule set's ordered, case-insensitive literal replacements to every file."""
    rules = load_rules(read_table(spark, tables_dir, "replace_rules"), rule_set)
    texts = _texts(spark, tables_dir)
    return texts.select("file_path", replace_many("text", rules).alias("text_replaced"))


def text_line_search(spark: SparkSession, tables_dir: str, include: str = LINE_INCLUDE,
                     exclude: str = LINE_EXCLUDE) -> DataFrame:
    """Numbered lines of every file that contain ``include`` and lack ``exclude``."""
    return grep_lines(_texts(spark, tables_dir), "text", include, exclude, keep=["file_path"])


TEXT_LINE_SEARCH_SQL = """
SELECT file_path, line_no::INTEGER AS line_no, line FROM (
  SELECT file_path, unnest(string_split(text, chr(10))) AS line,
         generate_subscripts(string_split(text, chr(10)), 1) AS line_no
  FROM text_files WHERE text IS NOT NULL)
WHERE contains(line, 'report') AND NOT contains(line, 'weekly')
"""


def article_block_extract(spark: SparkSession, tables_dir: str, start: str = ARTICLE_START,
                          end: str = ARTICLE_END, literal: str = BLOCK_LITERAL) -> DataFrame:
    """Blocks from a start marker to the next end marker that contain ``literal``;
    blocks are numbered per file before filtering."""
    blocks = _texts(spark, tables_dir).select(
        "file_path", F.posexplode(extract_blocks("text", start, end)).alias("pos", "block"))
    return (blocks.where(F.col("block").contains(literal))
            .select("file_path", (F.col("pos") + 1).cast("int").alias("block_no"), "block"))


def article_marker_counts(spark: SparkSession, tables_dir: str, start: str = ARTICLE_START,
                          end: str = ARTICLE_END) -> DataFrame:
    """Start and end marker counts per file and whether they balance."""
    texts = _texts(spark, tables_dir).where(F.col("text").isNotNull())
    counted = texts.select("file_path", marker_count("text", start).alias("starts"),
                           marker_count("text", end).alias("ends"))
    return counted.withColumn("balanced", F.col("starts") == F.col("ends"))


ARTICLE_MARKER_COUNTS_SQL = """
SELECT file_path,
       ((length(text) - length(replace(text, '<article>', ''))) // 9)::BIGINT AS starts,
       ((length(text) - length(replace(text, '</article>', ''))) // 10)::BIGINT AS ends,
       (length(text) - length(replace(text, '<article>', ''))) // 9
         = (length(text) - length(replace(text, '</article>', ''))) // 10 AS balanced
FROM text_files WHERE text IS NOT NULL
"""


def word_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct word with its occurrences, whether it is purely alphabetic, and
    whether its letters run in alphabetical order. Counting is combined per task before
    the shuffle, so very common words cost one row per task."""
    words = _texts(spark, tables_dir).select(F.explode(tokens("text")).alias("token"))
    counted = words.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return counted.select("token", "occurrences", is_alpha_word("token").alias("is_alpha"),
                          is_alphabetical("token").alias("is_alphabetical"))


WORD_ORDER_CHECK_SQL = """
WITH t AS (SELECT unnest(regexp_split_to_array(text, '[ \t\r\n]+')) AS token
           FROM text_files WHERE text IS NOT NULL)
SELECT token, count(*) AS occurrences,
       regexp_full_match(lower(token), '[a-z]+') AS is_alpha,
       CASE WHEN regexp_full_match(lower(token), '[a-z]+')
            THEN regexp_full_match(lower(token),
                 'a*b*c*d*e*f*g*h*i*j*k*l*m*n*o*p*q*r*s*t*u*v*w*x*y*z*') END AS is_alphabetical
FROM t WHERE token <> '' GROUP BY token
"""


BULK_TEXT_REPLACE_SQL = r"""
WITH RECURSIVE r0 AS (
  SELECT DISTINCT position, old_text, new_text FROM replace_rules WHERE rule_set = 'default'),
r1 AS (SELECT old_text, min(position) AS first_pos, arg_max(new_text, position) AS new_text
       FROM r0 GROUP BY old_text),
rules AS (SELECT row_number() OVER (ORDER BY first_pos) AS k,
                 regexp_replace(old_text, '([!-/:-@\[-`{-~])', '\\\1', 'g') AS pat,
                 replace(new_text, '\', '\\') AS rep FROM r1),
walk(file_path, k, txt) AS (
  SELECT file_path, 0, text FROM text_files
  UNION ALL
  SELECT w.file_path, w.k + 1, regexp_replace(w.txt, r.pat, r.rep, 'gi')
  FROM walk w JOIN rules r ON r.k = w.k + 1)
SELECT file_path, txt AS text_replaced FROM walk WHERE k = (SELECT count(*) FROM rules)
"""

ARTICLE_BLOCK_EXTRACT_SQL = r"""
WITH b AS (
  SELECT file_path, unnest(regexp_extract_all(text, '(?s)(<article>.*?)</article>', 1)) AS block,
         generate_subscripts(regexp_extract_all(text, '(?s)(<article>.*?)</article>', 1), 1) AS block_no
  FROM text_files WHERE text IS NOT NULL)
SELECT file_path, block_no::INTEGER AS block_no, block FROM b WHERE contains(block, 'backfill')
"""
