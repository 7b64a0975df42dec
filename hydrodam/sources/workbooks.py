"""Spreadsheet workbooks (.xlsx) read on the executors.

Spark has no Excel reader.  A workbook is a zip of XML parts, so each one is
decoded with the standard library (``zipfile`` and a streaming XML parser)
inside ``mapInPandas``: the files are read with Spark's ``binaryFile``
source, spread so that a task decodes at most one workbook, and the first
sheet's rows stream out in batches.  Each row becomes a map from header name
to cell text plus a map of cell kinds; types are applied afterwards with
Spark casts, either from a known schema or inferred from the cell kinds.

Covered: shared and inline strings (including rich-text runs), skipped
cells, numbers, booleans, formula results, error cells (as NULL) and the
``_xHHHH_`` escapes Excel uses for control characters such as carriage
returns.  Date cells arrive as serial numbers and are converted when the
schema asks for a date or timestamp.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrodam.workspace import checkpoint_root

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)")
_BATCH_ROWS = 10000

DECODED_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("row", T.LongType()),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType())),
    T.StructField("kinds", T.MapType(T.StringType(), T.StringType())),
])


def _unescape(text: str) -> str:
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), text)


def _text_of(node) -> str:
    """Concatenated text of a shared/inline string item (rich-text runs included,
    phonetic runs excluded)."""
    parts = []
    for child in node:
        if child.tag == _MAIN + "t":
            parts.append(child.text or "")
        elif child.tag == _MAIN + "r":
            t = child.find(_MAIN + "t")
            if t is not None:
                parts.append(t.text or "")
    return _unescape("".join(parts))


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _sheet_path(zf: zipfile.ZipFile, sheet: int | str = 0) -> str:
    """Archive path of a sheet, chosen by 0-based position or by name."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = wb.findall(f"{_MAIN}sheets/{_MAIN}sheet")
    if isinstance(sheet, int):
        chosen = sheets[sheet]
    else:
        chosen = next(s for s in sheets if s.get("name") == sheet)
    rid = chosen.get(_REL + "id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(_PKG_REL + "Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    raise ValueError(f"workbook has no sheet {sheet!r}")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    return [_text_of(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml"))
            .iter(_MAIN + "si")]


def _cell(c, shared: list[str]) -> tuple[str, str | None]:
    """(kind, text) of one cell: kind is 'n' number, 's' text, 'b' boolean,
    'e' error (text None)."""
    t = c.get("t", "n")
    if t == "inlineStr":
        node = c.find(_MAIN + "is")
        return "s", _text_of(node) if node is not None else ""
    v = c.find(_MAIN + "v")
    value = v.text if v is not None else None
    if value is None:
        return "s", None
    if t == "s":
        return "s", shared[int(value)]
    if t in ("str", "d"):
        return "s", _unescape(value)
    if t == "b":
        return "b", "true" if value.strip() in ("1", "true") else "false"
    if t == "e":
        return "e", None
    return "n", value


def decode_workbook(data: bytes, sheet: int | str = 0) -> Iterator[tuple[int, dict, dict]]:
    """(row number, header->text, header->kind) for each data row of a sheet."""
    zf = zipfile.ZipFile(io.BytesIO(data))
    shared = _shared_strings(zf)
    header: list[str] | None = None
    with zf.open(_sheet_path(zf, sheet)) as stream:
        row_no = 0
        for _event, elem in ET.iterparse(stream, events=("end",)):
            if elem.tag != _MAIN + "row":
                continue
            values: dict[int, tuple[str, str | None]] = {}
            for pos, c in enumerate(elem.iter(_MAIN + "c")):
                ref = c.get("r")
                idx = _column_index(ref) if ref else pos
                values[idx] = _cell(c, shared)
            elem.clear()
            if header is None:
                width = max(values) + 1 if values else 0
                header = distinct_names([(values.get(i, ("s", None))[1] or f"column{i}") for i in range(width)])
                continue
            cells, kinds = {}, {}
            for i, name in enumerate(header):
                kind, text = values.get(i, ("s", None))
                cells[name] = None if text == "" else text
                kinds[name] = kind if text not in (None, "") else "empty"
            row_no += 1
            yield row_no, cells, kinds


def distinct_names(names: list[str]) -> list[str]:
    """Repeated headers get .1, .2 and so on, as spreadsheet readers name them."""
    out: list[str] = []
    for name in names:
        new, n = name, 0
        while new in out:
            n += 1
            new = f"{name}.{n}"
        out.append(new)
    return out


def _decoder(sheet: int | str):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _decode_batches(batches, sheet)
    return decode


def _decode_batches(batches: Iterator[pd.DataFrame], sheet: int | str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows = []
            for row_no, cells, kinds in decode_workbook(bytes(content), sheet):
                rows.append((path, row_no, cells, kinds))
                if len(rows) >= _BATCH_ROWS:
                    yield pd.DataFrame(rows, columns=["path", "row", "cells", "kinds"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["path", "row", "cells", "kinds"])


def decode_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx",
                     sheet: int | str = 0) -> DataFrame:
    """(path, row, cells, kinds) for every data row of every workbook under ``path``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    n = max(1, files.select("path").count())
    # One range per file: each task decodes at most one workbook.
    spread = files.repartitionByRange(n, "path")
    return spread.mapInPandas(_decoder(sheet), DECODED_SCHEMA)


def _typed(text, kind, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        exact = F.when(text.rlike(r"^\s*-?[0-9]+\s*$"), F.trim(text).cast(dtype))
        return F.coalesce(exact, text.try_cast("double").cast(dtype))
    if isinstance(dtype, T.DateType):
        serial = text.try_cast("double")
        return F.coalesce(F.when(kind == "n", F.date_add(F.lit("1899-12-30").cast("date"),
                                                         serial.cast("int"))),
                          text.try_cast(dtype))
    if isinstance(dtype, T.TimestampType):
        serial = text.try_cast("double")
        seconds = F.round((serial - 25569.0) * 86400.0).cast("long")
        return F.coalesce(F.when(kind == "n", F.timestamp_seconds(seconds)), text.try_cast(dtype))
    return text.try_cast(dtype)


def infer_schema(decoded: DataFrame) -> T.StructType:
    """Column types from the cell kinds: all-number columns become bigint when
    every value is integral (else double), all-boolean columns boolean, the
    rest string.  Column order follows the first workbook's header order."""
    pairs = F.map_zip_with("kinds", "cells", lambda _k, kind, text: F.struct(
        kind.alias("kind"), text.alias("text")))
    stats = (decoded.select(F.posexplode(pairs).alias("pos", "name", "cell"))
             .select("pos", "name", "cell.kind", "cell.text")
             .groupBy("name")
             .agg(F.min("pos").alias("pos"),
                  F.bool_and(F.col("kind").isin("n", "empty")).alias("numeric"),
                  F.bool_and(F.col("kind").isin("b", "empty")).alias("boolean"),
                  F.bool_and((F.col("kind") == "empty")
                             | F.col("text").rlike(r"^-?[0-9]+$")).alias("integral"),
                  F.bool_and(F.col("kind") == "empty").alias("empty"))
             .orderBy("pos").collect())
    fields = []
    for r in stats:
        if r["empty"]:
            t = T.StringType()
        elif r["numeric"]:
            t = T.LongType() if r["integral"] else T.DoubleType()
        elif r["boolean"]:
            t = T.BooleanType()
        else:
            t = T.StringType()
        fields.append(T.StructField(r["name"], t))
    return T.StructType(fields)


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   pattern: str = "*.xlsx", sheet: int | str = 0) -> DataFrame:
    """Read one sheet (the first by default; a 0-based position or a name) of
    every workbook under ``path`` into one table, first row as header; an
    empty cell gives NULL.  With ``schema`` cells are cast to its types (names
    matched to headers); otherwise types are inferred."""
    decoded = decode_workbooks(spark, path, pattern, sheet)
    if schema is None:
        checkpoint_root(spark)
        decoded = decoded.checkpoint(eager=True)
        schema = infer_schema(decoded)
    return decoded.select(*[_typed(F.col("cells")[f.name], F.col("kinds")[f.name], f.dataType)
                            .cast(f.dataType).alias(f.name) for f in schema.fields])
