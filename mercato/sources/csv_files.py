"""Sales CSV files: tokenised in tasks, typed by Spark expressions.

The tokeniser handles only the file's framing: UTF-8 with an optional byte
order mark, LF or CRLF, the separator (';' when the header holds one, else
','), double quotes.  It emits each data line's non-empty fields tagged with
their header name; typing and validation are built-in expressions.
"""

from __future__ import annotations

import csv
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.cells import cell
from mercato.sources.xlsx import CELL, _arrow_schema
from mercato.shipping import ship_with_tasks

LINES_SCHEMA = T.StructType([
    T.StructField("archivo_id", T.LongType()),
    T.StructField("linea", T.IntegerType()),
    T.StructField("separador", T.StringType()),
    T.StructField("celdas", T.ArrayType(CELL)),
    T.StructField("bien_formada", T.BooleanType()),
])


def _open_quote(text: str, sep: str) -> bool:
    """Whether a quoted field is still open at the end of the text."""
    if text.count('"') % 2 == 0:
        return False
    try:
        for _ in csv.reader(io.StringIO(text, newline=""), delimiter=sep, strict=True):
            pass
    except csv.Error as problem:
        return "end of data" in str(problem)
    return False


def tokenize(files: DataFrame) -> DataFrame:
    """(archivo_id, linea, separador, celdas, bien_formada) for every non-empty line after the header.

    A line with more fields than the header is not well formed.  A file in
    which a quote never closes cannot be told apart into lines: it gives one
    malformed line, number 1, without cells.
    """
    arrow_schema = _arrow_schema(LINES_SCHEMA)

    def run(batches):
        # A long quoted text is data, not an error.
        csv.field_size_limit(1 << 31)
        for batch in batches:
            out = []
            for aid, content in zip(batch.column("archivo_id").to_pylist(),
                                    batch.column("contenido").to_pylist()):
                text = (content or b"").decode("utf-8", errors="replace")
                if text.startswith("\ufeff"):
                    text = text[1:]
                end = text.find("\n")
                first = text if end < 0 else text[:end]
                sep = ";" if ";" in first else ","
                if _open_quote(text, sep):
                    out.append({"archivo_id": aid, "linea": 1, "separador": sep, "celdas": [], "bien_formada": False})
                    continue
                reader = csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"')
                header = None
                start = 1
                for fields in reader:
                    line, start = start, reader.line_num + 1
                    if header is None:
                        header = fields
                        continue
                    if not fields:
                        # Only a truly empty line is skipped; ';;' is a line of NULLs.
                        continue
                    named = [{"columna": header[i], "tipo": "s", "valor": f}
                             for i, f in enumerate(fields) if i < len(header) and f != ""]
                    out.append({"archivo_id": aid, "linea": line, "separador": sep, "celdas": named,
                                "bien_formada": not any(fields[len(header):])})
                    if len(out) >= 4096:
                        # Bounded output batches, however large one file is.
                        yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                        out = []
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return files.select("archivo_id", "contenido").mapInArrow(run, LINES_SCHEMA)


def _whole(s: Column, dtype: str) -> Column:
    return F.when(s.rlike(r"^-?[0-9]+$"), s.try_cast(dtype))


def _date(s: Column) -> Column:
    iso = F.regexp_extract(s, r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$", 0) != ""
    dmy = F.regexp_extract(s, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", 0) != ""

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(s, pattern, i).cast("int")

    iso_p = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
    dmy_p = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
    zero = F.lit(0)
    return (
        F.when(iso, F.try_make_timestamp_ntz(part(iso_p, 1), part(iso_p, 2), part(iso_p, 3), zero, zero, zero))
        .when(dmy, F.try_make_timestamp_ntz(part(dmy_p, 3), part(dmy_p, 2), part(dmy_p, 1), zero, zero, zero))
    )


def _amount(s: Column, sep: Column) -> Column:
    dot = s.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?$")
    comma = s.rlike(r"^-?[0-9]+(,[0-9]{1,2})?$")
    return (
        F.when((sep == ",") & dot, s.try_cast("decimal(12,2)"))
        .when((sep == ";") & comma, F.regexp_replace(s, ",", ".").try_cast("decimal(12,2)"))
    )


def typed_sales(lines: DataFrame, *keep: str) -> DataFrame:
    """(archivo_id, linea, six sales columns, valido) from tokenised lines, and the columns to ``keep``."""
    sep = F.col("separador")
    parsed = {
        "venta_id": lambda s: _whole(s, "bigint"),
        "cliente_id": lambda s: _whole(s, "bigint"),
        "producto_id": lambda s: _whole(s, "bigint"),
        "fecha": _date,
        "cantidad": lambda s: _whole(s, "int"),
        "monto_total": lambda s: _amount(s, sep),
    }
    cols, oks = [], []
    for name, fn in parsed.items():
        raw = cell(name)["valor"]
        value = fn(raw)
        cols.append(value.alias(name))
        oks.append(raw.isNull() | value.isNotNull())
    valido = F.col("bien_formada")
    for ok in oks:
        valido = valido & ok
    return lines.select("archivo_id", "linea", *cols, valido.alias("valido"), *keep)


ship_with_tasks(__name__)
