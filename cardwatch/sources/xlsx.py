"""Spreadsheet (XLSX) deliveries read in parallel, one workbook per task.

A workbook is a zip archive, so it cannot be split; Spark's ``binaryFile``
source hands each file to a task and ``mapInPandas`` decodes the first sheet
(in workbook order) with ``zipfile`` and a streaming XML parser.  Row 1 is
the header; columns bind by header name to a declared schema.  Shared and
inline strings, numbers, booleans, sparse cells and serial dates are
handled.  The file date is read from the name (``..._DDMMYYYY.xlsx``).
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.columns import file_date_from_name
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % _NS["m"]
_EPOCH = dt.datetime(1899, 12, 30)
_CELL_REF = re.compile(r"([A-Z]+)")


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get("{%s}id" % _NS["r"])
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(_M + "t")) for si in root.findall("m:si", _NS)]


def sheet_rows(content: bytes) -> Iterator[tuple[int, list]]:
    """(row number, cell values) of the first sheet; missing cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        with z.open(_first_sheet_path(z)) as f:
            for _, elem in ET.iterparse(f, events=("end",)):
                if elem.tag != _M + "row":
                    continue
                values: list = []
                for c in elem.findall(_M + "c"):
                    idx = _column_index(c.get("r")) if c.get("r") else len(values)
                    kind = c.get("t", "n")
                    v = c.find(_M + "v")
                    if kind == "inlineStr":
                        val = "".join(t.text or "" for t in c.iter(_M + "t"))
                    elif v is None or v.text is None:
                        val = None
                    elif kind == "s":
                        val = strings[int(v.text)]
                    elif kind in ("str", "e"):
                        val = v.text
                    elif kind == "b":
                        val = v.text == "1"
                    else:
                        val = float(v.text)
                    values.extend([None] * (idx + 1 - len(values)))
                    values[idx] = val
                yield int(elem.get("r", 0)), values
                elem.clear()


def _convert(value, kind: str):
    if value is None:
        return None
    if kind.startswith("timestamp"):
        if isinstance(value, float):
            seconds = round(value * 86400)
            return _EPOCH + dt.timedelta(seconds=seconds)
        return pd.Timestamp(str(value)).to_pydatetime()
    if kind in ("bigint", "int", "long"):
        return int(value)
    if kind == "double":
        return float(value)
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def read_workbooks(spark: SparkSession, paths: str | Sequence[str], columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Rows of the first sheet of every workbook under ``paths``.

    ``columns`` maps a header name to (output name, Spark type).  Output:
    ``path``, ``row_no``, ``file_date`` (from the file name) and the mapped
    columns.  A header the sheet lacks gives NULLs.
    """
    out_cols = [(name, kind) for name, kind in columns.values()]
    schema = "path string, row_no bigint, " + ", ".join(f"{n} {k}" for n, k in out_cols)
    headers = list(columns)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                records = []
                index: dict[str, int] = {}
                for row_no, values in sheet_rows(bytes(content)):
                    if not index:
                        index = {str(h): i for i, h in enumerate(values) if h is not None}
                        continue
                    rec = [path, row_no]
                    for h in headers:
                        i = index.get(h)
                        raw = values[i] if i is not None and i < len(values) else None
                        rec.append(_convert(raw, columns[h][1]))
                    records.append(rec)
                yield pd.DataFrame(records, columns=["path", "row_no", *[n for n, _ in out_cols]])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
    rows = files.select("path", "content").mapInPandas(decode, schema)
    name = F.element_at(F.split("path", "/"), -1)
    return rows.withColumn("file_date", file_date_from_name(F.regexp_replace(name, r"\.xlsx$", "")))


TERMINAL_COLUMNS = {"terminal_id": ("terminal_id", "string"),
                    "terminal_type": ("terminal_type", "string"),
                    "terminal_city": ("terminal_city", "string"),
                    "terminal_address": ("terminal_address", "string")}
# Blacklist workbooks carry the headers "date" and "passport".
BLACKLIST_COLUMNS = {"date": ("date", "timestamp_ntz"), "passport": ("passport", "string")}
