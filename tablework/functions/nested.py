"""Arrays of JSON text: validation, explosion, schema inference and parsing.

JSON is parsed by Spark's own ``from_json``, strictly and whatever the session's settings
are. The schema of a whole column is inferred by one distributed aggregation
(``schema_of_variant_agg``), which is combined per task, so only a schema string reaches
the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

# Leading JSON white space then an opening brace: the text is a JSON object if it parses.
_OBJECT_START = r"^[ \t\r\n]*\{"
# What Spark's reader accepts beyond the JSON standard.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_fields(c: str | Column, *fields: str) -> Column:
    """Top-level fields of a JSON object, as a struct of variants that keep their JSON types.

    NULL when the text is NULL, malformed or no object. Keys may repeat; the last value
    counts. JSON parsers stop after the first value and ignore what follows, so the text is
    parsed as one of two members, the other being its own hash: only if nothing else stands
    beside the text is the hash where it should be.
    """
    col = _col(c)
    mark = F.xxhash64(col)
    both = F.concat(F.lit('{"v":'), col, F.lit(',"h":'), mark.cast("string"), F.lit("}"))
    parsed = F.from_json(both, f"v STRUCT<{', '.join(f'`{f}`: VARIANT' for f in fields)}>, h BIGINT", _STRICT)
    return F.when(col.rlike(_OBJECT_START) & (parsed["h"] == mark), parsed["v"])


def json_type(variant: Column) -> Column:
    """``text``, ``number``, or NULL for anything else."""
    kind = F.schema_of_variant(variant)
    return F.when(kind == "STRING", "text").when(kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"), "number")


def is_json_object(c: str | Column) -> Column:
    """True when the text is valid JSON whose top-level value is an object; false for
    NULL, malformed or non-object text."""
    return json_fields(c).isNotNull()


def all_json_objects(arr: str | Column) -> Column:
    """True when every element of the array is a JSON object; NULL or empty arrays pass."""
    return F.coalesce(F.forall(_col(arr), lambda x: is_json_object(x)), F.lit(True))


def json_string_field(c: str | Column, field: str) -> Column:
    """Value of a top-level text field of a JSON object; NULL when the text is not a
    valid object or the field is missing or not a JSON string."""
    member = json_fields(c, field)[field]
    return F.when(json_type(member) == "text", F.try_variant_get(member, "$", "string"))


def explode_outer(df: DataFrame, column: str, alias: str | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """One row per element of an array, or per entry of a map (as ``key`` and ``value``);
    a NULL or empty one gives one row of NULLs."""
    keep = keep if keep is not None else [c for c in df.columns if c != column]
    exploded = F.explode_outer(F.col(column))
    if isinstance(df.schema[column].dataType, MapType):
        return df.select(*keep, exploded.alias("key", "value"))
    return df.select(*keep, exploded.alias(alias or column))


_DECIMAL = re.compile(r"DECIMAL\(\d+,\s*\d+\)")


def variant_schema_to_ddl(schema: str) -> str:
    """Turn a variant schema string into a struct DDL type usable by ``from_json``.

    Objects become structs; numbers with a fraction become DOUBLE (as JSON readers infer
    them); values of conflicting types become STRING.
    """
    ddl = schema.replace("OBJECT<", "STRUCT<")
    ddl = _DECIMAL.sub("DOUBLE", ddl)
    ddl = re.sub(r"\bFLOAT\b", "DOUBLE", ddl)
    ddl = re.sub(r"\bVARIANT\b", "STRING", ddl)
    ddl = re.sub(r"\bVOID\b", "STRING", ddl)
    return ddl


def infer_json_object_schema(df: DataFrame, column: str, is_array: bool = True) -> str | None:
    """DDL struct type that is the union of keys over all valid JSON objects in a column.

    Runs one aggregation job; field names are in name order. Returns None when the column
    holds no valid object.
    """
    elements = df.select(F.explode(F.col(column)).alias("e")) if is_array else df.select(
        F.col(column).alias("e"))
    objects = elements.where(is_json_object("e")).select(F.try_parse_json("e").alias("v"))
    # Objects may repeat a key. The caller's setting is put back once the schema is known.
    conf, name = df.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        row = objects.agg(F.schema_of_variant_agg("v").alias("s")).first()
    finally:
        conf.set(name, before)
    if row is None or row["s"] is None or not row["s"].startswith("OBJECT<"):
        return None
    return variant_schema_to_ddl(row["s"])


def explode_json(df: DataFrame, column: str, keep: list[str], schema: str | None = None,
                 parsed_name: str | None = None) -> DataFrame:
    """Explode an array of JSON texts and parse each element into a struct.

    NULL or empty arrays give no row. Without ``schema`` the struct is the union of keys
    over all valid objects of the whole column (one extra aggregation job). Malformed
    elements give a struct whose fields are all NULL. The struct column is named
    ``<column>_parsed`` unless ``parsed_name`` is given.
    """
    schema = schema or infer_json_object_schema(df, column)
    if schema is None:
        schema = "STRUCT<>"
    name = parsed_name or f"{column}_parsed"
    exploded = df.select(*keep, F.explode(F.col(column)).alias("__element"))
    parsed = F.when(is_json_object("__element"), F.from_json(F.col("__element"), schema, {"mode": "PERMISSIVE"}))
    # A malformed element parses to NULL; give it a struct of NULLs instead.
    empty = F.from_json(F.lit("{}"), schema)
    return exploded.select(*keep, F.coalesce(parsed, empty).alias(name))
