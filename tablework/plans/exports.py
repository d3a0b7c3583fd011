"""Delimited-text exports and scratch-table round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tablework.functions.text import zero_pad
from tablework.session import new_scratch_dir, read_table
from tablework.sources.files import csv_scan, csv_sink
from tablework.sources.scratch import stage_read, stage_write

# Provider-code columns, all kept as text so leading zeros survive.
CODE_TEXT_COLUMNS = ["plan_code", "provider_number", "provider_id", "program", "sub_program",
                     "start_date", "end_date"]
# Codes that must be four characters wide.
PADDED_CODES = ["program", "sub_program"]
CODE_WIDTH = 4
# Stands for NULL in the file, so that empty cells stay empty.
NULL_MARK = "\\N"

CODE_SHEET_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("sheet_name", StringType()),
     StructField("row_num", IntegerType())]
    + [StructField(c, StringType()) for c in CODE_TEXT_COLUMNS])


def pad_codes(df: DataFrame, columns=PADDED_CODES, width: int = CODE_WIDTH) -> DataFrame:
    """Left-pad the program code columns with zeros, never cutting longer codes."""
    return df.select(*[zero_pad(c, width).alias(c) if c in columns else F.col(c) for c in df.columns])


def code_sheet_export(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Workbook rows with padded program codes, written as comma-delimited text with a
    header (one file per task) and read back with every code column as text."""
    rows = read_table(spark, tables_dir, "code_sheets").select(*CODE_SHEET_SCHEMA.fieldNames())
    out_path = out_path or new_scratch_dir(spark, "code_sheet_export")
    csv_sink(pad_codes(rows), out_path, delimiter=",", mode="errorifexists", null_value=NULL_MARK)
    return csv_scan(spark, out_path, schema=CODE_SHEET_SCHEMA, multiline=True, null_value=NULL_MARK)


CODE_SHEET_EXPORT_SQL = """
SELECT file_name, sheet_name, row_num, plan_code, provider_number, provider_id,
       CASE WHEN program IS NULL THEN NULL ELSE lpad(program, greatest(4, length(program))::INTEGER, '0') END AS program,
       CASE WHEN sub_program IS NULL THEN NULL
            ELSE lpad(sub_program, greatest(4, length(sub_program))::INTEGER, '0') END AS sub_program,
       start_date, end_date
FROM code_sheets
"""


def storefront_csv_roundtrip(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the storefront table as delimited text with a header, then load it back with
    header names and inferred types."""
    stores = read_table(spark, tables_dir, "storefronts")
    out_path = out_path or new_scratch_dir(spark, "storefront_csv")
    csv_sink(stores, out_path, delimiter=",", mode="errorifexists", null_value=NULL_MARK)
    return csv_scan(spark, out_path, multiline=True, null_value=NULL_MARK)


STOREFRONT_CSV_ROUNDTRIP_SQL = "SELECT * FROM storefronts"


def scratch_table_roundtrip(spark: SparkSession, tables_dir: str, day: str = "2026-08-15",
                            root: str | None = None, name: str = "events_day") -> DataFrame:
    """Save one delivery day of events as a named scratch table and read it back by name."""
    root = root or new_scratch_dir(spark, "scratch_tables")
    day_rows = read_table(spark, tables_dir, "store_events").where(F.col("dt") == day)
    stage_write(day_rows, root, name, fail_if_exists=True)
    return stage_read(spark, root, name)


SCRATCH_TABLE_ROUNDTRIP_SQL = "SELECT * FROM store_events WHERE dt = '2026-08-15'"
