"""Parquet and CSV files.

Parquet is the staging format: types, NULLs and WKB bytes survive exactly.
CSV is for exchange with other tools and needs care to round-trip:

* quotes are escaped by doubling them (``escape='"'``), both ways;
* outer white space is kept (Spark trims it on write by default);
* NULL is written as an empty field and the empty string as ``""``;
* text with line breaks needs ``multiline=True`` on read, which makes each
  file a single split, so it is opt-in;
* the reader takes a known schema, which avoids an inference pass and keeps
  ``'007'`` as text.

A CSV dataset is a folder with the header line in ``header.csv`` and the rows in
part files.  Joined in the order of their names they are one valid CSV file
(``cat out/*.csv``), while Spark writes and reads the parts in parallel.

Outputs replace older ones of the same path, also of earlier runs: new data is
written beside the old and put in its place when complete.  What was there is
kept beside it under a name that readers skip.  A folder that this library
didn't write is an error and stays as it is.
"""

from __future__ import annotations

import csv
import io
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrodam.functions.geometry import wkb_to_wkt
from hydrodam.functions.names import col
from hydrodam.operators.row_index import add_row_index
from hydrodam.workspace import delete_own, exists, is_dir, read_text, rename, write_text

_CSV_WRITE = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
              "emptyValue": '""', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
# On read, an unquoted empty field is NULL and a quoted one ("") the empty
# string: the NULL marker is set to a character that never occurs in a field,
# so only truly empty fields map to it.
_CSV_READ = {"header": "true", "quote": '"', "escape": '"', "nullValue": "\u0000",
             "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8", "mode": "FAILFAST"}


MARK = "_written_by_hydrodam"  # in every output folder; readers skip names like it
HEADER = "header.csv"          # sorts before the part files

# Outputs of this run: their older copies can go, those of other runs are kept.
_OWN_OUTPUTS: set[str] = set()


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Puts the folder that ``write`` fills in the place of ``path``."""
    parent, _, name = path.rstrip("/").rpartition("/")
    if exists(spark, path) and not exists(spark, f"{path}/{MARK}"):
        raise FileExistsError(f"{path} exists and wasn't written by hydrodam; it is left as it is")
    stamp = f"{name}-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    new, old = f"{parent}/_new-{stamp}", f"{parent}/_old-{stamp}"
    write(new)
    write_text(spark, f"{new}/{MARK}", "")
    if exists(spark, path):
        rename(spark, path, old)
    rename(spark, new, path)
    if path in _OWN_OUTPUTS:
        delete_own(spark, old)
    _OWN_OUTPUTS.add(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a dataset in the place of an older one (never appends)."""
    replace_folder(df.sparkSession, path, df.write.parquet)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def geometry_as_wkt(df: DataFrame) -> DataFrame:
    """Replace every binary (WKB) column by its WKT text, keeping column order."""
    return df.select(*[wkb_to_wkt(col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.BinaryType) else col(f.name)
                       for f in df.schema.fields])


def csv_frame(df: DataFrame, index_by: str | None = None, geometry: bool = True,
              index_name: str = "") -> DataFrame:
    """The frame as written to CSV: optionally a leading gap-free 0-based row
    number ordered by ``index_by`` (unnamed by default, as spreadsheet tools
    write it), and binary geometry rendered as WKT (CSV has no binary type)."""
    # Numbering reads its input twice, so geometry is rendered after it.
    out = df if index_by is None else add_row_index(df, index_by, name="_row_index")
    out = geometry_as_wkt(out) if geometry else out
    return out if index_by is None else out.toDF(index_name, *df.columns)


def write_csv(df: DataFrame, path: str, index_by: str | None = None, geometry: bool = True,
              quote_empty: bool = True) -> None:
    """Write CSV with one header line, in the place of an older dataset.

    With ``quote_empty`` the empty string is written as ``""`` so it reads
    back distinct from NULL; without it both are empty fields.  See
    ``csv_frame`` for ``index_by`` and ``geometry``."""
    spark, frame, header = df.sparkSession, csv_frame(df, index_by, geometry), io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(frame.columns)

    def write(folder: str) -> None:
        options = dict(_CSV_WRITE, header="false", emptyValue='""' if quote_empty else "")
        frame.write.options(**options).csv(folder)
        write_text(spark, f"{folder}/{HEADER}", header.getvalue())

    replace_folder(spark, path, write)


def csv_header(spark: SparkSession, path: str) -> str | None:
    """The header line of a dataset that ``write_csv`` made; None for other files."""
    text = read_text(spark, f"{path}/{HEADER}") if is_dir(spark, path) else None
    return text.rstrip("\n") if text is not None else None


def _read_cells(spark: SparkSession, path: str, schema: T.StructType | str | None, **options: str) -> DataFrame:
    reader, header = spark.read.options(**_CSV_READ).options(**options), csv_header(spark, path)
    reader = reader.schema(schema).option("enforceSchema", "true") if schema is not None else reader
    if header is None:
        return reader.csv(path)
    rows = reader.option("header", "false").csv(f"{path}/part-*")
    return rows if schema is not None else rows.toDF(*next(csv.reader(io.StringIO(header))))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             multiline: bool = False) -> DataFrame:
    """Read CSV with a header, one for all parts or one in each file.  With
    ``schema`` the types are taken as given (no inference pass); without it
    they are inferred."""
    return _read_cells(spark, path, schema, multiLine=str(multiline).lower(), inferSchema=str(schema is None).lower())


# What common tools write for a missing value.
MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
           "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def read_outside_csv(spark: SparkSession, path: str, text: Sequence[str] = ()) -> DataFrame:
    """Read a CSV file made elsewhere, with a header and no schema.

    Fields in MISSING are null.  A column whose other fields are all numbers
    becomes a number, whole if they all are; those in ``text``, and columns
    without any value, stay text."""
    plain = _read_cells(spark, path, None, multiLine="true")
    cells = plain.select(*[F.when(~col(c).isin(*MISSING), col(c)).alias(c) for c in plain.columns])
    open_ = [c for c in plain.columns if c not in text]
    every = lambda c, rule: F.coalesce(F.every(col(c).rlike(rule)), F.lit(False))
    whole, number = r"^[+-]?[0-9]{1,18}$", r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    found = cells.agg(*[every(c, rule).alias(f"{kind} {c}") for c in open_
                        for kind, rule in (("whole", whole), ("number", number))]).head().asDict() if open_ else {}
    kind = {c: "bigint" if found[f"whole {c}"] else "double" if found[f"number {c}"] else "string" for c in open_}
    return cells.select(*[col(c).cast(kind.get(c, "string")).alias(c) for c in plain.columns])
