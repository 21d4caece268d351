"""Workbook (.xlsx) decoding inside Spark tasks.

An .xlsx file is a ZIP of XML parts (ECMA-376).  Decoding runs on the
executors through ``mapInArrow``: each task opens the workbooks of its input
batch with :mod:`zipfile` and streams sheet XML with ``iterparse``, so memory
stays bounded by one sheet row plus the shared-string table.  The decoder
only *reads cells*; it emits each cell's kind and stored text, and all typing
and validation happens afterwards in Spark expressions (:mod:`mercato.sources.cells`).

Cell kinds: ``s`` text (shared, inline or formula text), ``n`` number,
``d`` number with a date style, ``b`` boolean (``0``/``1``), ``e`` error.
Blank cells are not emitted.  A file that does not open yields an error row;
one bad file never fails the job.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.shipping import ship_with_tasks

REL_OFFICE_DOCUMENT = "officeDocument"
# Built-in number formats that display dates or times (ECMA-376 §18.8.30).
BUILTIN_DATE_FORMATS = frozenset([14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47])
_QUOTED_OR_BRACKETED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.')


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _attr(el: ET.Element, name: str) -> str | None:
    for key, value in el.attrib.items():
        if _local(key) == name:
            return value
    return None


def _text(el: ET.Element) -> str:
    """Concatenated text of every <t> below ``el`` (plain or rich-text runs)."""
    return "".join(t.text or "" for t in el.iter() if _local(t.tag) == "t")


def is_date_format(code: str) -> bool:
    stripped = _QUOTED_OR_BRACKETED.sub("", code).lower()
    return any(ch in stripped for ch in "dmyhs")


def column_index(ref: str) -> int:
    """Zero-based column of an A1-style reference ('D2' -> 3)."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


class Workbook:
    """Read-only view of the cell values of one workbook."""

    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.zip.namelist())
        root_rels = self._rels("_rels/.rels", "")
        book = next((t for typ, t in root_rels.values() if typ == REL_OFFICE_DOCUMENT), None)
        if book is None and "xl/workbook.xml" in names:
            book = "xl/workbook.xml"
        if book is None or book not in names:
            raise ValueError("no workbook part")
        self.book_path = book
        base = posixpath.dirname(book)
        rels = self._rels(posixpath.join(base, "_rels", posixpath.basename(book) + ".rels"), base)
        root = ET.fromstring(self.zip.read(book))
        self.date1904 = False
        self.sheets: list[tuple[str, str | None]] = []
        for el in root.iter():
            tag = _local(el.tag)
            if tag == "workbookPr":
                self.date1904 = (_attr(el, "date1904") or "").lower() in ("1", "true")
            elif tag == "sheet":
                rid = _attr(el, "id")
                target = rels.get(rid, (None, None))[1] if rid else None
                self.sheets.append((el.get("name"), target))
        self._shared: list[str] | None = None
        self._date_styles: set[int] | None = None
        self._rels_by_type = {typ: t for typ, t in rels.values()}

    def _rels(self, path: str, base: str) -> dict[str, tuple[str, str]]:
        try:
            data = self.zip.read(path)
        except KeyError:
            return {}
        out = {}
        for el in ET.fromstring(data).iter():
            if _local(el.tag) == "Relationship":
                target = el.get("Target") or ""
                target = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                    posixpath.join(base, target))
                out[el.get("Id")] = (el.get("Type", "").rsplit("/", 1)[-1], target)
        return out

    @property
    def sheet_names(self) -> list[str]:
        return [name for name, _ in self.sheets]

    def shared_strings(self) -> list[str]:
        if self._shared is None:
            path = self._rels_by_type.get("sharedStrings")
            self._shared = []
            if path and path in self.zip.namelist():
                for _, el in ET.iterparse(self.zip.open(path), events=("end",)):
                    if _local(el.tag) == "si":
                        self._shared.append(_text(el))
                        el.clear()
        return self._shared

    def date_styles(self) -> set[int]:
        if self._date_styles is None:
            self._date_styles = set()
            path = self._rels_by_type.get("styles")
            if path and path in self.zip.namelist():
                root = ET.fromstring(self.zip.read(path))
                custom = {}
                for el in root.iter():
                    if _local(el.tag) == "numFmt":
                        custom[int(el.get("numFmtId"))] = el.get("formatCode", "")
                for el in root.iter():
                    if _local(el.tag) == "cellXfs":
                        for i, xf in enumerate(x for x in el if _local(x.tag) == "xf"):
                            fid = int(xf.get("numFmtId", "0"))
                            if fid in BUILTIN_DATE_FORMATS or (fid in custom and is_date_format(custom[fid])):
                                self._date_styles.add(i)
        return self._date_styles

    def rows(self, sheet: str) -> Iterator[tuple[int, list[tuple[int, str, str]]]]:
        """(row number, [(column, kind, text)]) for rows with at least one non-blank cell."""
        target = dict(self.sheets).get(sheet)
        if target is None:
            raise KeyError(sheet)
        shared = self.shared_strings()
        dates = self.date_styles()
        next_row = 1
        for _, el in ET.iterparse(self.zip.open(target), events=("end",)):
            if _local(el.tag) != "row":
                continue
            r = el.get("r")
            rownum = int(r) if r else next_row
            next_row = rownum + 1
            cells = []
            next_col = 0
            for c in el:
                if _local(c.tag) != "c":
                    continue
                ref = c.get("r")
                col = column_index(ref) if ref else next_col
                next_col = col + 1
                cell = _cell(c, shared, dates)
                if cell is not None:
                    cells.append((col, cell[0], cell[1]))
            el.clear()
            if cells:
                yield rownum, cells


def _cell(c: ET.Element, shared: list[str], dates: set[int]) -> tuple[str, str] | None:
    t = c.get("t", "n")
    if t == "inlineStr":
        node = next((x for x in c if _local(x.tag) == "is"), None)
        return ("s", _text(node)) if node is not None else None
    v = next((x for x in c if _local(x.tag) == "v"), None)
    if v is None or v.text is None:
        return None
    text = v.text
    if t == "s":
        return "s", shared[int(text)]
    if t in ("str", "d"):
        return "s", text
    if t == "b":
        return "b", text
    if t == "e":
        return "e", text
    style = int(c.get("s", "0"))
    return ("d" if style in dates else "n"), text


# ---------------------------------------------------------------- Spark side

AUDIT_SCHEMA = T.StructType([
    T.StructField("archivo_id", T.LongType()),
    T.StructField("hojas", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

CELL = T.StructType([
    T.StructField("columna", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("valor", T.StringType()),
])

ROWS_SCHEMA = T.StructType([
    T.StructField("archivo_id", T.LongType()),
    T.StructField("hoja", T.StringType()),
    T.StructField("fila", T.IntegerType()),
    T.StructField("fecha1904", T.BooleanType()),
    T.StructField("celdas", T.ArrayType(CELL)),
])

DECODED_SCHEMA = T.StructType([*ROWS_SCHEMA.fields, T.StructField("error", T.StringType())])


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    def conv(dt):
        if isinstance(dt, T.LongType):
            return pa.int64()
        if isinstance(dt, T.IntegerType):
            return pa.int32()
        if isinstance(dt, T.BooleanType):
            return pa.bool_()
        if isinstance(dt, T.StringType):
            return pa.string()
        if isinstance(dt, T.ArrayType):
            return pa.list_(conv(dt.elementType))
        if isinstance(dt, T.StructType):
            return pa.struct([pa.field(f.name, conv(f.dataType)) for f in dt.fields])
        raise TypeError(dt)
    return pa.schema([pa.field(f.name, conv(f.dataType)) for f in schema.fields])


def _open(content: bytes) -> tuple[Workbook | None, str | None]:
    try:
        return Workbook(content), None
    except Exception as exc:  # any decoding failure is reported, not raised
        return None, f"{type(exc).__name__}: {exc}"


def audit_workbooks(files: DataFrame) -> DataFrame:
    """(archivo_id, hojas, error): sheet names in workbook order, or why the file does not open."""
    arrow_schema = _arrow_schema(AUDIT_SCHEMA)

    def run(batches):
        for batch in batches:
            ids = batch.column("archivo_id").to_pylist()
            contents = batch.column("contenido").to_pylist()
            out = []
            for aid, content in zip(ids, contents):
                wb, err = _open(content or b"")
                out.append({"archivo_id": aid, "hojas": wb.sheet_names if wb else None, "error": err})
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return files.select("archivo_id", "contenido").mapInArrow(run, AUDIT_SCHEMA)


def sheet_rows(files: DataFrame, sheets: list[str]) -> DataFrame:
    """The rows of :func:`decode_sheets` without its damaged sheets."""
    return decode_sheets(files, sheets).where(F.col("error").isNull()).drop("error")


def decode_sheets(files: DataFrame, sheets: list[str]) -> DataFrame:
    """Data rows (below the header) of the named sheets of every workbook.

    Each output row: archivo_id, hoja, fila (sheet row number), fecha1904 and
    celdas, the non-blank cells under a non-blank header, in column order,
    each tagged with its header text.  Files that do not open, and workbooks
    without a sheet, give no rows (see :func:`audit_workbooks` for those).  A
    sheet that breaks while it is read gives none of its rows, but one with
    ``error`` and no row number.
    """
    arrow_schema = _arrow_schema(DECODED_SCHEMA)
    wanted = list(sheets)

    def run(batches):
        for batch in batches:
            ids = batch.column("archivo_id").to_pylist()
            contents = batch.column("contenido").to_pylist()
            out = []
            for aid, content in zip(ids, contents):
                wb, _ = _open(content or b"")
                if wb is None:
                    continue
                for sheet in wanted:
                    if sheet not in wb.sheet_names:
                        continue
                    # Held back until the sheet has been read to its end.
                    held = []
                    try:
                        header = None
                        for rownum, cells in wb.rows(sheet):
                            if header is None:
                                # Row 1 is the header; a sheet whose row 1 is
                                # blank has no named columns.
                                header = {col: text for col, kind, text in cells
                                          if text != ""} if rownum == 1 else {}
                                if rownum == 1:
                                    continue
                            named = [{"columna": header[col], "tipo": kind, "valor": text}
                                     for col, kind, text in cells if col in header]
                            out.append({"archivo_id": aid, "hoja": sheet, "fila": rownum,
                                        "fecha1904": wb.date1904, "celdas": named})
                            if len(out) >= 4096:
                                held.append(pa.RecordBatch.from_pylist(out, schema=arrow_schema))
                                out = []
                    except Exception as problem:
                        held, out = [], [{"archivo_id": aid, "hoja": sheet, "error": f"{type(problem).__name__}: {problem}"}]
                    yield from held
                    if out:
                        yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                        out = []

    return files.select("archivo_id", "contenido").mapInArrow(run, DECODED_SCHEMA)


def sheet_headers(files: DataFrame, sheets: list[str]) -> DataFrame:
    """(archivo_id, hoja, columna, posicion) of every non-blank header cell (row 1)."""
    schema = T.StructType([
        T.StructField("archivo_id", T.LongType()),
        T.StructField("hoja", T.StringType()),
        T.StructField("columna", T.StringType()),
        T.StructField("posicion", T.IntegerType()),
    ])
    arrow_schema = _arrow_schema(schema)
    wanted = list(sheets)

    def run(batches):
        for batch in batches:
            out = []
            for aid, content in zip(batch.column("archivo_id").to_pylist(),
                                    batch.column("contenido").to_pylist()):
                wb, _ = _open(content or b"")
                if wb is None:
                    continue
                for sheet in wanted:
                    if sheet not in wb.sheet_names:
                        continue
                    try:
                        for rownum, cells in wb.rows(sheet):
                            if rownum != 1:
                                break
                            for col, kind, text in cells:
                                if text != "":
                                    out.append({"archivo_id": aid, "hoja": sheet,
                                                "columna": text, "posicion": col})
                            break
                    except Exception:
                        continue
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return files.select("archivo_id", "contenido").mapInArrow(run, schema)


ship_with_tasks(__name__)
