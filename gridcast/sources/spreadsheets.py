"""Read uploaded .xlsx workbooks into one cell table.

Spark has no spreadsheet source. Each file, a zip of XML parts, is read whole
by the standard library inside a task; files spread over tasks. The output,
``(workbook, sheet, row, col, value)`` with 0-based positions and the text as
stored, is what the workbook jobs read.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gridcast.session import scratch_path, ship_package
from gridcast.sources.schemas import WORKBOOK_CELLS
from gridcast.sources.tables import read_table

#: Cells, and one row with a reason for every file that cannot be read.
SCANNED = StructType([*WORKBOOK_CELLS.fields]).add("reason", StringType()).add("kind", StringType())

_REFERENCE = re.compile(r"\$?([A-Z]+)\$?(\d+)")


def _column_index(letters: str) -> int:
    n = 0
    for letter in letters:
        n = n * 26 + ord(letter) - 64
    return n - 1


def _text(node) -> str:
    """Plain text or joined runs of a string item; phonetic hints (rPh) are left out."""
    return "".join(t.text or "" for t in [*node.findall("{*}t"), *node.findall("{*}r/{*}t")])


def _parts(book: zipfile.ZipFile, part: str) -> list[tuple[str, str, str]]:
    """(id, type, target path) of the parts that ``part`` refers to."""
    folder, name = posixpath.split(part)
    listing = f"{folder}/_rels/{name}.rels".lstrip("/")
    if listing not in book.namelist():
        return []
    return [(r.get("Id"), r.get("Type", ""), posixpath.normpath(posixpath.join("/", folder, r.get("Target", ""))).lstrip("/"))
            for r in ElementTree.fromstring(book.read(listing))]


def _value(cell, shared: list[str]) -> str | None:
    """The stored value, or None for a cell that holds only a format or a formula without a result."""
    kind, stored = cell.get("t", "n"), cell.find("{*}v")
    if kind == "inlineStr":
        inline = cell.find("{*}is")
        return None if inline is None else _text(inline)
    if stored is None:
        return None
    if kind == "s":
        place = int(stored.text)
        if place < 0:
            raise IndexError("negative string number")
        return shared[place]
    return stored.text or ("" if kind == "str" else None)


def workbook_cells(path: str, content: bytes) -> list[tuple]:
    """Cells of every sheet of one .xlsx file, sheets numbered in workbook order."""
    cells = []
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        main = next((t for _, kind, t in _parts(book, "") if kind.endswith("/officeDocument")), "xl/workbook.xml")
        parts = _parts(book, main)
        strings = next((t for _, kind, t in parts if kind.endswith("/sharedStrings")),
                       posixpath.join(posixpath.dirname(main), "sharedStrings.xml"))
        shared = ([_text(item) for item in ElementTree.fromstring(book.read(strings)).findall("{*}si")]
                  if strings in book.namelist() else [])
        targets = {name: target for name, _, target in parts}
        for number, sheet in enumerate(ElementTree.fromstring(book.read(main)).findall("{*}sheets/{*}sheet")):
            link = next(value for key, value in sheet.attrib.items() if key.endswith("}id"))
            row = -1
            for line in ElementTree.fromstring(book.read(targets[link])).findall("{*}sheetData/{*}row"):
                row, col = int(line.get("r", row + 2)) - 1, -1
                for cell in line.findall("{*}c"):
                    reference = _REFERENCE.fullmatch(cell.get("r", ""))
                    col = _column_index(reference[1]) if reference else col + 1
                    value = _value(cell, shared)
                    if value is not None:
                        cells.append((path, number, int(reference[2]) - 1 if reference else row, col, value))
    return cells


def scan_workbooks(files: DataFrame) -> DataFrame:
    """``SCANNED`` rows of a (workbook, content) table: the cells of every file that can be
    read completely (kind 'cell'), and the reason for each other file (kind 'reject')."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["workbook"], batch["content"]):
                try:
                    rows = [(*cell, None, "cell") for cell in workbook_cells(path, bytes(content or b""))]
                # Damaged files fail in many ways, in the zip, the XML or what they refer to.
                except Exception as error:
                    rows = [(path, None, None, None, None, f"{type(error).__name__}: {error}", "reject")]
                yield pd.DataFrame(rows, columns=SCANNED.fieldNames()).astype(
                    {"sheet": "Int32", "row": "Int32", "col": "Int32"})

    ship_package(files.sparkSession)
    return files.select("workbook", "content").mapInPandas(scan, SCANNED)


def read_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """All cells of the readable workbooks under ``path`` matching ``pattern``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path).select(F.col("path").alias("workbook"), "content"))
    return scan_workbooks(files).where("kind = 'cell'").select(*WORKBOOK_CELLS.fieldNames())


def spreadsheet_scan(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Cell table of the uploaded workbook files.

    One pass writes the cells to ``kind=cell`` and the unreadable files with
    their reasons to ``kind=reject`` under ``output``, by default a new folder
    under the checkpoint folder.
    """
    output = output or scratch_path(spark, "workbooks")
    scan_workbooks(read_table(spark, folder, "workbook_files")).write.partitionBy("kind").parquet(output)
    return spark.read.schema(SCANNED).parquet(output).where("kind = 'cell'").select(*WORKBOOK_CELLS.fieldNames())
