"""One clean table of provider codes from the rows of all workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.functions.text import zero_pad
from tablework.plans.exports import CODE_TEXT_COLUMNS, PADDED_CODES
from tablework.session import new_scratch_dir, read_table

#: How workbooks write dates: the form of the text, and its pattern.
DATE_FORMS = {r"^\d{4}-\d{2}-\d{2}\z": "yyyy-MM-dd", r"^\d{2}/\d{2}/\d{4}\z": "MM/dd/yyyy"}


def strict_date(c: str) -> Column:
    """The date that a text names in one of ``DATE_FORMS``; NULL for any other text and for
    impossible dates such as 30 February."""
    return F.coalesce(*(F.when(F.col(c).rlike(form), F.try_to_date(c, pattern)) for form, pattern in DATE_FORMS.items()))


def load_provider_codes(rows: DataFrame, codes: str, rejected: str) -> tuple[DataFrame, DataFrame]:
    """Write the distinct clean codes to ``codes`` and unreadable rows, unchanged, to
    ``rejected``; return both tables.

    Programs are padded to four characters and dates are typed. A row without a start date, or
    with a date that can't be read, is rejected. ``sheet_rows`` counts the rows that gave a
    code. Both tables are replaced, so loading the same rows again changes nothing.
    """
    spark, start, end = rows.sparkSession, strict_date("start_date"), strict_date("end_date")
    readable = start.isNotNull() & (F.col("end_date").isNull() | end.isNotNull())
    rows.where(~readable).write.mode("overwrite").parquet(rejected)
    clean = {**{c: F.col(c) for c in CODE_TEXT_COLUMNS}, **{c: zero_pad(c) for c in PADDED_CODES}, "start_date": start, "end_date": end}
    merged = rows.where(readable).groupBy(*(column.alias(c) for c, column in clean.items())).agg(F.count("*").alias("sheet_rows"))
    merged.write.mode("overwrite").parquet(codes)
    return spark.read.schema(merged.schema).parquet(codes), spark.read.schema(rows.schema).parquet(rejected)


def provider_code_load(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The clean code table of all provider-code workbooks."""
    root = root or new_scratch_dir(spark, "provider_codes")
    return load_provider_codes(read_table(spark, tables_dir, "code_sheets"), f"{root}/codes", f"{root}/rejected")[0]


PROVIDER_CODE_LOAD_SQL = r"""
WITH d AS (SELECT *, coalesce(CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(start_date, '%Y-%m-%d') END,
                CASE WHEN regexp_full_match(start_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(start_date, '%m/%d/%Y') END)::DATE AS s,
       coalesce(CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(end_date, '%Y-%m-%d') END,
                CASE WHEN regexp_full_match(end_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(end_date, '%m/%d/%Y') END)::DATE AS e
  FROM code_sheets)
SELECT plan_code, provider_number, provider_id,
       CASE WHEN program IS NOT NULL THEN lpad(program, greatest(4, length(program))::INTEGER, '0') END AS program,
       CASE WHEN sub_program IS NOT NULL THEN lpad(sub_program, greatest(4, length(sub_program))::INTEGER, '0') END AS sub_program,
       s AS start_date, e AS end_date, count(*) AS sheet_rows
FROM d WHERE s IS NOT NULL AND (end_date IS NULL OR e IS NOT NULL) GROUP BY ALL
"""
