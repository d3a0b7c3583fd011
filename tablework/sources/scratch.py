"""Named scratch tables: columnar copies saved under a caller-given root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _qualified(spark: SparkSession, path: str, encoded: bool = False) -> str:
    """The full, decoded form of a path: with scheme, absolute, without percent signs for
    other characters. ``encoded`` paths are URIs, as Spark lists input files."""
    jvm = spark._jvm
    where = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path) if encoded else path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(where).toString()


def scratch_path(root: str, name: str) -> str:
    """Folder of scratch table ``name`` under ``root``."""
    if not name or "/" in name or name in (".", ".."):
        raise ValueError(f"bad scratch table name {name!r}")
    return f"{root.rstrip('/')}/{name}"


def stage_write(df: DataFrame, root: str, name: str, fail_if_exists: bool = False) -> str:
    """Save ``df`` as scratch table ``name`` (Parquet) and return its folder.

    With ``fail_if_exists`` an existing table raises and stays intact; otherwise the table
    is replaced. A write whose input reads the same table is refused, since replacing it
    would lose the data being read.
    """
    path = scratch_path(root, name)
    spark = df.sparkSession
    target = _qualified(spark, path) + "/"
    if any(_qualified(spark, f, encoded=True).startswith(target) for f in df.inputFiles()):
        raise ValueError(f"refusing to overwrite scratch table {name!r}: the input reads it")
    df.write.mode("errorifexists" if fail_if_exists else "overwrite").parquet(path)
    return path


def stage_read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read scratch table ``name`` back."""
    return spark.read.parquet(scratch_path(root, name))
