"""Workbook and CSV decoding against hand-written files (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest

from mercato.plans import files as P
from tests.workbooks import workbook

VENTAS_HDR = [("s", h) for h in ("venta_id", "cliente_id", "producto_id", "fecha", "cantidad", "monto_total")]
CLIENTES_HDR = [("s", h) for h in ("cliente_id", "nombre", "email", "direccion")]
PRODUCTOS_HDR = [("s", h) for h in ("producto_id", "nombre", "precio", "categoria")]


def _folder(spark, tmp, files):
    rows = [(i, ruta, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), len(c), bytearray(c))
            for i, ruta, h, c in files]
    df = spark.createDataFrame(rows, "archivo_id long, ruta string, modificado timestamp_ntz, "
                                     "tamano long, contenido binary")
    df.write.mode("overwrite").parquet(os.path.join(tmp, "archivos.parquet"))
    return tmp


@pytest.fixture()
def folder(spark, scratch_dir):
    good = workbook({
        "notas": [[("s", "comentario")], [("s", "x")]],
        "ventas": [
            VENTAS_HDR,
            [("n", 1), ("n", 7), ("n", 10), ("d", 44927), ("n", 2), ("n", "1250.5")],
            [("n", 2), None, ("n", 11), ("d", "44927.5"), ("f", "B1*2", 3), ("i", "1.250.000")],
            [None, None, None, None, None, None],
            [("n", 3), ("n", "7.5"), ("n", 12), ("s", "15/03/2023"), ("n", 1), ("n", "0.001")],
        ],
        "clientes": [CLIENTES_HDR, [("n", 7), ("s", "Ána"), ("s", "a@x"), None],
                     [("n", 8), ("s", "x" * 101), None, None]],
        "productos": [PRODUCTOS_HDR, [("n", 10), ("s", "Teclado"), ("n", 150000), ("s", "Periféricos")]],
    })
    b1904 = workbook({
        "ventas": [[("s", h) for h in ("monto_total", "fecha", "venta_id")],
                   [("n", 5), ("d", 43465), ("n", 9)]],
        "clientes": [CLIENTES_HDR], "productos": [PRODUCTOS_HDR],
    }, date1904=True)
    csv = "\ufeffventa_id;fecha;monto_total\r\n5;01/02/2023;1250,50\r\n6;2023-02-30;\"1.250\"\r\n;;\r\n\r\n".encode()
    return _folder(spark, scratch_dir, [
        (1, "entrada/s1/2023/02/a.xlsx", 1, good),
        (2, "entrada/s1/2023/02/b.xlsx", 2, b1904),
        (3, "entrada/s1/2023/02/a_copia.xlsx", 3, good),           # same bytes later: a copy
        (4, "entrada/s1/2023/03/c.xlsx", 1, b"PK\x03\x04cut"),     # cut-off upload
        (5, "entrada/s1/2023/03/~$c.xlsx", 1, b"x" * 165),         # editor lock file
        (6, "entrada/s1/2023/03/v.csv", 1, csv),
        (7, "entrada/s1/2023/02/b.xlsx", 1, b"old version"),       # older version of a path
    ])


def test_triage(spark, folder):
    got = {r.archivo_id: (r.clase, r.vigente, r.copia_de) for r in P.file_triage(spark, folder).collect()}
    assert got == {
        1: ("xlsx", True, None), 2: ("xlsx", True, None), 3: ("xlsx", False, 1),
        4: ("ilegible", True, None), 5: ("bloqueo", True, None), 6: ("csv", True, None),
        7: ("ilegible", False, None),
    }


def test_sheet_audit(spark, folder):
    rows = P.workbook_sheet_audit(spark, folder).collect()
    by = {(r.archivo_id, r.hoja): r for r in rows}
    assert by[(1, "ventas")].presente and by[(1, "ventas")].hojas == ["notas", "ventas", "clientes", "productos"]
    assert by[(4, "ventas")].presente is False and by[(4, "ventas")].error is not None
    assert by[(4, "ventas")].hojas is None
    assert by[(5, "clientes")].error is not None
    assert len(rows) == 3 * 6


def test_sheet_scan(spark, folder):
    got = {(r.archivo_id, r.fila): r for r in P.xlsx_sheet_scan(spark, folder).collect()}
    assert set(got) == {(1, 2), (1, 3), (1, 5), (2, 2)}
    r = got[(1, 2)]
    assert (r.venta_id, r.cliente_id, r.fecha, r.cantidad, r.monto_total, r.malos) == (
        1, 7, dt.datetime(2023, 1, 1), 2, decimal.Decimal("1250.50"), [])
    r = got[(1, 3)]
    assert r.fecha == dt.datetime(2023, 1, 1, 12) and r.cantidad == 3 and r.cliente_id is None
    assert r.monto_total is None and r.malos == ["monto_total"]
    r = got[(1, 5)]
    assert r.malos == ["cliente_id", "fecha", "monto_total"]
    r = got[(2, 2)]
    assert r.fecha == dt.datetime(2023, 1, 1) and r.venta_id == 9 and r.monto_total == 5


def test_schema_inference(spark, folder):
    got = {(r.tabla, r.columna): (r.tipo, r.nulos) for r in P.schema_inference(spark, folder).collect()}
    assert got[("ventas", "venta_id")] == ("bigint", 0)
    assert got[("ventas", "cliente_id")] == ("double", 1)
    assert got[("ventas", "fecha")] == ("string", 0)
    assert got[("ventas", "monto_total")] == ("string", 0)
    assert got[("clientes", "email")] == ("string", 1)
    assert got[("productos", "precio")] == ("bigint", 0)


def test_csv_scan(spark, folder):
    got = {r.linea: r for r in P.csv_scan(spark, folder).collect()}
    assert set(got) == {2, 3, 4}
    assert got[4].valido and got[4].venta_id is None and got[4].monto_total is None
    assert got[2].valido and got[2].monto_total == decimal.Decimal("1250.50")
    assert got[2].fecha == dt.datetime(2023, 2, 1)
    assert not got[3].valido and got[3].fecha is None and got[3].monto_total is None


def test_load_audit(spark, folder):
    got = {(r.archivo_id, r.tabla): (r.filas, r.estado, r.completa) for r in P.load_audit(spark, folder).collect()}
    assert got[(1, "ventas")] == (1, "cargada", True)
    assert got[(1, "clientes")] == (1, "cargada", True)
    assert got[(2, "clientes")] == (0, "vacia", False)
    assert got[(4, "ventas")] == (0, "error", False)


def test_late_rows(spark, folder):
    got = {(r.archivo_id, r.fila): r.atraso for r in P.late_file_rows(spark, folder).collect()}
    assert got == {(1, 2): 1, (1, 3): 1, (2, 2): 1, (6, 2): 1}


def test_branch_monthly_sales_matches_row_by_row_count(spark, sf001):
    import collections
    import re

    got = {(r.sucursal, r.mes): (r.filas, r.monto, r.archivos, r.filas_tardias)
           for r in P.branch_monthly_sales(spark, sf001).collect()}
    want = collections.defaultdict(lambda: [0, decimal.Decimal("0.00"), set(), 0])
    for r in P.file_sales(spark, sf001, with_position=True).collect():
        if r.fecha is None:
            continue
        m = re.search(r"([^/]+)/([0-9]{4})/([0-9]{2})/[^/]*$", r.ruta)
        key = (m.group(1) if m else None, r.fecha.replace(day=1))
        acc = want[key]
        acc[0] += 1
        acc[1] += r.monto_total or 0
        acc[2].add(r.archivo_id)
        acc[3] += int(bool(m) and r.fecha < dt.date(int(m.group(2)), int(m.group(3)), 1))
    assert got == {k: (v[0], v[1], len(v[2]), v[3]) for k, v in want.items()}
    assert len(got) > 0


def snapshot(spark, *folders):
    """Every table's rows, and every file of the folders with its time."""
    tables = {t.name: sorted(map(str, spark.table(t.name).collect())) for t in spark.catalog.listTables() if not t.isTemporary}
    files = {os.path.join(d, n): os.stat(os.path.join(d, n)).st_mtime_ns for f in folders for d, _, names in os.walk(f) for n in names}
    return tables, files


def test_inferred_load_types(spark, folder):
    audit = {r.tabla: (r.filas, r.estado) for r in P.inferred_workbook_load(spark, folder).collect()}
    assert audit["ventas"] == (4, "cargada")
    ventas = spark.table("ventas_inferidos")
    types = dict(ventas.dtypes)
    assert types["venta_id"] == "bigint" and types["cliente_id"] == "double"
    assert types["fecha"] == "string" and types["monto_total"] == "string"
    fechas = {r.fecha for r in ventas.collect()}
    assert "2023-01-01 00:00:00" in fechas and "2023-01-01 12:00:00" in fechas and "15/03/2023" in fechas
