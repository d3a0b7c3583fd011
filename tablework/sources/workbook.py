"""Spreadsheet (``.xlsx``) folders read in parallel, one workbook per task.

Workbooks are listed with Spark's ``binaryFile`` source and decoded inside the tasks with
the standard library (``zipfile`` and ``xml.etree``): shared and inline strings, numbers
and sparse cells. Formulas, styles and the older ``.xls`` format are not read. Chosen
columns come back as text, so codes keep their leading zeros; empty cells read as NULL.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")

def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{{{_NS['m']}}}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    except KeyError:
        return []
    return [_text_of(si) for si in root.findall("m:si", _NS)]


def _sheet_paths(zf: zipfile.ZipFile) -> dict[str, str]:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    out = {}
    for sheet in book.findall("m:sheets/m:sheet", _NS):
        target = targets[sheet.get(f"{{{_NS['r']}}}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target))
        out[sheet.get("name")] = path
    return out


def _number_text(v: str) -> str:
    # Whole numbers stored as floats ("12.0") read back as "12"; digits are never rounded.
    whole = re.fullmatch(r"(-?\d+)\.0*", v)
    return whole[1] if whole else v


def read_sheet_cells(data: bytes, sheet: str | None) -> tuple[str, dict[int, dict[str, str]]]:
    """Decode one sheet of a workbook into ``{row number: {column letters: text}}``.

    ``sheet`` None picks the first sheet. Returns the sheet's name and its cells.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        paths = _sheet_paths(zf)
        name = sheet if sheet is not None else next(iter(paths))
        if name not in paths:
            raise KeyError(f"workbook has no sheet {name!r}")
        strings = _shared_strings(zf)
        root = ET.fromstring(zf.read(paths[name]))
    rows: dict[int, dict[str, str]] = {}
    for row in root.iter(f"{{{_NS['m']}}}row"):
        if row.get("r"):
            rows.setdefault(int(row.get("r")), {})
        for c in row.findall("m:c", _NS):
            m = _CELL_REF.match(c.get("r", ""))
            if not m:
                continue
            kind = c.get("t")
            if kind == "inlineStr":
                value = _text_of(c)
            else:
                v = c.find("m:v", _NS)
                if v is None or v.text is None:
                    continue
                if kind == "s":
                    value = strings[int(v.text)]
                elif kind in ("str", "b", "e"):
                    value = v.text
                else:
                    value = _number_text(v.text)
            if value == "":
                continue
            rows.setdefault(int(m.group(2)), {})[m.group(1)] = value
    return name, rows


def workbook_schema(columns: Sequence[str]) -> StructType:
    """Output schema: file, sheet, row number and the chosen columns as text."""
    return StructType([StructField("file_name", StringType()), StructField("sheet_name", StringType()),
                       StructField("row_num", IntegerType())]
                      + [StructField(c, StringType()) for c in columns])


def _decode_batches(columns: Sequence[str], root: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for path, content, sheet in zip(pdf["path"], pdf["content"], pdf["__sheet"]):
                name, cells = read_sheet_cells(bytes(content), None if pd.isna(sheet) else sheet)
                header = cells.get(1, {})
                letters = {v: k for k, v in header.items()}
                rel = path[len(root):] if path.startswith(root) else path
                for r in sorted(n for n in cells if n > 1):
                    row = cells[r]
                    out.append([rel, name, r] + [row.get(letters[c]) if c in letters else None
                                                 for c in columns])
            yield pd.DataFrame(out, columns=["file_name", "sheet_name", "row_num", *columns])
    return decode


def read_workbooks(spark: SparkSession, folder: str, columns: Sequence[str],
                   sheets: DataFrame | str | None = None) -> DataFrame:
    """Read every ``.xlsx`` under ``folder``; one row per data row of the chosen sheet.

    Row 1 is the header. ``columns`` are read as text by header name. ``sheets`` gives the
    sheet to read: one name for every file, a DataFrame ``(file_name, sheet_name)`` with
    paths relative to ``folder``, or None for each file's first sheet. ``file_name`` is
    the path relative to ``folder`` and ``row_num`` the sheet row number.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    prefix = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
    root_bare = re.sub(r"^file:(//)?", "", folder.rstrip("/")) + "/"
    files = files.withColumn("path", prefix)
    if isinstance(sheets, DataFrame):
        # One row per file: broadcast when proven small, so the file contents are never
        # shuffled for the lookup.
        mapping = sheets.select(F.concat(F.lit(root_bare), F.col("file_name")).alias("path"),
                                F.col("sheet_name").alias("__sheet")).distinct()
        files = files.join(mapping, "path", "left")
    else:
        files = files.withColumn("__sheet", F.lit(sheets).cast("string"))
    # Each file is decoded whole inside a single task; a task holds at most one input
    # split of files (spark.sql.files.maxPartitionBytes) at a time.
    return files.mapInPandas(_decode_batches(list(columns), root_bare), workbook_schema(columns))
