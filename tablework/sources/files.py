"""Delimited-text and plain-text readers and writers."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Output types accepted by csv_sink; both write delimited text with a header.
DELIMITED_TYPES = ("csv", "text")

# Writer and reader options that make delimited text round-trip losslessly: quotes are
# escaped by doubling and white space is kept.
_LOSSLESS_WRITE = {"escape": '"', "ignoreLeadingWhiteSpace": "false",
                   "ignoreTrailingWhiteSpace": "false"}
_LOSSLESS_READ = {"escape": '"', "ignoreLeadingWhiteSpace": "false",
                  "ignoreTrailingWhiteSpace": "false"}


def csv_scan(spark: SparkSession, paths: str | Sequence[str], schema: StructType | str | None = None,
             delimiter: str = ",", header: bool = True, null_value: str | None = None,
             multiline: bool = False) -> DataFrame:
    """Read delimited text with a header line.

    Without ``schema`` the column types are inferred from the values, which costs an
    extra pass over the files; pass a schema for large inputs. Empty fields read as NULL
    unless ``null_value`` names the text that marks NULL (as written by ``csv_sink``).
    ``multiline`` lets quoted values span lines; it also makes each file a single split,
    so it suits read-backs of written results rather than large inputs.
    """
    reader = spark.read.options(**_LOSSLESS_READ).option("sep", delimiter).option(
        "header", str(header).lower()).option("multiLine", str(multiline).lower())
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def csv_scan_many(spark: SparkSession, paths: dict[str, str], **options) -> dict[str, DataFrame]:
    """Load each listed file or folder as its own named table."""
    return {name: csv_scan(spark, path, **options) for name, path in paths.items()}


def csv_sink(df: DataFrame, path: str, delimiter: str = ",", kind: str = "csv",
             mode: str = "errorifexists", single_file: bool = False,
             null_value: str | None = None) -> None:
    """Write delimited text with a header line.

    ``kind`` is ``csv`` or ``text`` (the same output); anything else is an error. The
    write is parallel, one file per partition; ``single_file`` gathers the rows into one
    task first and suits only small results. ``mode`` follows Spark's save modes, so an
    existing folder fails unless ``overwrite`` (or ``append``/``ignore``) is asked.
    NULL is written as an empty field, which reads back as NULL like the empty text does;
    give ``null_value`` (such as ``\\N``) to keep the two apart in a round trip.
    """
    if kind not in DELIMITED_TYPES:
        raise ValueError(f"unknown output type {kind!r}; expected one of {DELIMITED_TYPES}")
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode).options(**_LOSSLESS_WRITE).option("sep", delimiter).option(
        "header", "true")
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


def text_scan(spark: SparkSession, paths: str | Sequence[str], whole_text: bool = False,
              root: str | None = None, recursive: bool = True) -> DataFrame:
    """Read text files by line, or whole, tagging each row with its file path.

    By line, lines end at LF, CRLF or a lone CR, terminators are dropped, and an empty
    file gives no line. ``file_path`` is made relative to ``root`` when given. Each
    whole file is read by one task, so a single file must fit in task memory.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(paths if isinstance(paths, str) else list(paths), wholetext=whole_text)
    # Spark reports paths as URIs; a plus sign stands for itself there.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    if root is not None:
        # Spark reports local files as file: URIs; compare both sides without the scheme.
        bare_root = re.sub(r"^file:/+", "/", root.rstrip("/")) + "/"
        bare = F.regexp_replace(path, r"^file:/+", "/")
        path = F.when(bare.startswith(bare_root),
                      F.substring(bare, len(bare_root) + 1, 1 << 30)).otherwise(path)
    col_name = "text" if whole_text else "line"
    return df.select(path.alias("file_path"), F.col("value").alias(col_name))
