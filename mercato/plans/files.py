"""Jobs over the incoming file folder: triage, sheet audits, scans, inference and loads.

The folder is the ``archivos`` table of the tables folder: one row per file
(archivo_id, ruta, modificado, tamano, contenido).  Only current versions are
loaded (see :mod:`mercato.sources.files`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.schema import CONTRACTS, LOAD_ORDER, VENTAS
from mercato.session import fresh_location
from mercato.sinks.tables import append_rows, publish, switch, table_root
from mercato.sources import cells as C
from mercato.sources import csv_files, files as FS, xlsx
from mercato.sources.tables import read_table

REQUIRED_SHEETS = LOAD_ORDER


def _archivos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FS.spread_files(read_table(spark, tables_dir, "archivos"))


def file_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file classified, with whether it is the current version to load."""
    return FS.triage(_archivos(spark, tables_dir)).select(
        "archivo_id", "ruta", "clase", "vigente", "copia_de")


def workbook_sheet_audit(spark: SparkSession, tables_dir: str,
                         required: tuple[str, ...] = REQUIRED_SHEETS) -> DataFrame:
    """For every .xlsx file (all versions): each required sheet present or not, the
    sheets found, and the error of files that do not open."""
    files = _archivos(spark, tables_dir).where(F.col("ruta").endswith(".xlsx"))
    audit = xlsx.audit_workbooks(files).join(files.select("archivo_id", "ruta"), "archivo_id")
    return audit.select(
        "archivo_id", "ruta", F.explode(F.array(*[F.lit(s) for s in required])).alias("hoja"),
        "hojas", "error",
    ).select(
        "archivo_id", "ruta", "hoja",
        F.coalesce(F.array_contains("hojas", F.col("hoja")), F.lit(False)).alias("presente"),
        "hojas", "error",
    )


def current_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    archivos = _archivos(spark, tables_dir)
    return FS.current_files(archivos, FS.triage(archivos), "xlsx")


def current_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    archivos = _archivos(spark, tables_dir)
    return FS.current_files(archivos, FS.triage(archivos), "csv")


def typed_sheet(rows: DataFrame, table: str, check_lengths: bool = True) -> DataFrame:
    """Decoded sheet rows typed to a table contract: archivo_id, fila, columns, malos, largos."""
    contract = CONTRACTS[table]
    typed = C.typed_rows(rows.where(F.col("hoja") == table), contract.schema, contract.max_length if check_lengths else None)
    return typed.select("archivo_id", "fila", *contract.columns, "malos", "largos")


def xlsx_sheet_scan(spark: SparkSession, tables_dir: str, sheet: str = "ventas") -> DataFrame:
    """One named sheet of every current workbook as typed rows with file and row number."""
    rows = xlsx.sheet_rows(current_workbooks(spark, tables_dir), [sheet])
    return typed_sheet(rows, sheet).drop("largos")


def schema_inference(spark: SparkSession, tables_dir: str,
                     sheets: tuple[str, ...] = REQUIRED_SHEETS) -> DataFrame:
    """Each sheet column's type inferred from its cells across all current workbooks."""
    return infer_types(current_workbooks(spark, tables_dir), list(sheets))


def infer_types(workbooks: DataFrame, sheets: list[str]) -> DataFrame:
    rows = xlsx.sheet_rows(workbooks, sheets).cache()
    headers = xlsx.sheet_headers(workbooks, sheets)
    cells = rows.select("hoja", F.inline("celdas"))
    d = F.col("valor").try_cast("decimal(38,18)")
    kinds = cells.groupBy(F.col("hoja").alias("tabla"), "columna").agg(
        F.count(F.lit(1)).alias("llenas"),
        F.count_if(F.col("tipo") == "d").alias("fechas"),
        F.count_if((F.col("tipo") == "n") & (d == F.floor(d))).alias("enteros"),
        F.count_if(F.col("tipo") == "n").alias("numeros"),
        F.count_if(F.col("tipo") == "b").alias("logicos"),
    )
    per_file = rows.groupBy("archivo_id", "hoja").agg(F.count(F.lit(1)).alias("filas"))
    slots = (
        headers.join(per_file, ["archivo_id", "hoja"], "left")
        .groupBy(F.col("hoja").alias("tabla"), "columna")
        .agg(F.coalesce(F.sum("filas"), F.lit(0)).alias("celdas"))
    )
    n = F.coalesce(F.col("llenas"), F.lit(0))
    tipo = (
        F.when(n == 0, "string")
        .when(F.col("fechas") == n, "timestamp_ntz")
        .when(F.col("enteros") == n, "bigint")
        .when(F.col("numeros") == n, "double")
        .when(F.col("logicos") == n, "boolean")
        .otherwise("string")
    )
    return slots.join(kinds, ["tabla", "columna"], "left").select(
        "tabla", "columna", tipo.alias("tipo"), (F.col("celdas") - n).cast("bigint").alias("nulos"))


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines of the current CSV files, typed, with whether each line parses."""
    return csv_files.typed_sales(csv_files.tokenize(current_csv(spark, tables_dir)))


def csv_sales_load(spark: SparkSession, tables_dir: str, table: str = "ventas_csv",
                   quarantine: str = "ventas_csv_rechazadas") -> DataFrame:
    """Append the parsable CSV sales lines to the sales table; quarantine the rest.

    Rejected lines keep their file and line number in the quarantine table.
    """
    lines = csv_scan(spark, tables_dir).checkpoint()
    publish(lines.where(~F.col("valido")).select("archivo_id", "linea", *VENTAS.columns), quarantine)
    stored = read_table(spark, tables_dir, "ventas").select(*VENTAS.columns)
    good = lines.where(F.col("valido")).select(*VENTAS.columns)
    return publish(stored.unionByName(good), table)


# ---------------------------------------------------------------- loads

def _typed_all(rows: DataFrame, check_lengths: bool = True) -> dict[str, DataFrame]:
    return {t: typed_sheet(rows, t, check_lengths) for t in LOAD_ORDER}


def _loadable(typed: DataFrame) -> DataFrame:
    return typed.where((F.size("malos") == 0) & (F.size("largos") == 0))


def _final_rows(table: str, typed: DataFrame) -> DataFrame:
    cols = CONTRACTS[table].columns
    rows = _loadable(typed).select(*cols)
    if table == "ventas":
        return rows.withColumn("fecha", F.to_date("fecha").cast("timestamp_ntz"))
    return rows.distinct()


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per .xlsx file and sheet (in load order): rows that would load, status, completeness."""
    files = _archivos(spark, tables_dir).where(F.col("ruta").endswith(".xlsx"))
    audit = xlsx.audit_workbooks(files)
    # Decoded once; the typed rows and the damaged sheets are both read from it.
    decoded = xlsx.decode_sheets(files, list(LOAD_ORDER)).checkpoint()
    damaged = decoded.where(F.col("error").isNotNull()).select(
        "archivo_id", F.col("hoja").alias("tabla"), F.lit(True).alias("danada"))
    typed = _typed_all(decoded.where(F.col("error").isNull()))
    counts = []
    for table in LOAD_ORDER:
        t = typed[table].withColumn("_ok", (F.size("malos") == 0) & (F.size("largos") == 0))
        cols = CONTRACTS[table].columns
        ok_rows = t.where("_ok").select("archivo_id", *cols)
        if table != "ventas":
            ok_rows = ok_rows.distinct()
        counts.append(ok_rows.groupBy("archivo_id").agg(F.count(F.lit(1)).alias("filas"))
                      .withColumn("tabla", F.lit(table)))
    loaded = reduce(DataFrame.unionByName, counts)
    per_sheet = audit.select("archivo_id", "hojas", "error",
                             F.explode(F.array(*[F.lit(t) for t in LOAD_ORDER])).alias("tabla"))
    estado = (
        F.when(F.col("error").isNotNull() | F.col("danada").isNotNull() | ~F.coalesce(F.array_contains("hojas", F.col("tabla")), F.lit(False)),
               "error")
        .when(F.coalesce(F.col("filas"), F.lit(0)) > 0, "cargada")
        .otherwise("vacia")
    )
    r = per_sheet.join(loaded, ["archivo_id", "tabla"], "left").join(damaged, ["archivo_id", "tabla"], "left").select(
        "archivo_id", "tabla", F.coalesce(F.col("filas"), F.lit(0)).cast("bigint").alias("filas"),
        estado.alias("estado"))
    complete = r.groupBy("archivo_id").agg(F.bool_and(F.col("estado") == "cargada").alias("completa"))
    return r.join(complete, "archivo_id").select("archivo_id", "tabla", "filas", "estado", "completa")


def sheet_audit(workbooks: DataFrame, decoded: DataFrame, table: str = "auditoria_hojas") -> DataFrame:
    """Publish, per workbook and required sheet, whether it is present and what is wrong with it."""
    damaged = decoded.where(F.col("error").isNotNull()).select("archivo_id", "hoja", F.col("error").alias("dano"))
    sheets = xlsx.audit_workbooks(workbooks).select(
        "archivo_id", F.explode(F.array(*map(F.lit, LOAD_ORDER))).alias("hoja"), "hojas", "error")
    return publish(sheets.join(damaged, ["archivo_id", "hoja"], "left").select(
        "archivo_id", "hoja", F.coalesce(F.array_contains("hojas", F.col("hoja")), F.lit(False)).alias("presente"),
        F.coalesce("error", "dano").alias("error")), table)


AUDIT = "auditoria_cargas"


def input_key(workbooks: DataFrame) -> str:
    """A text that two sets of files share only if ids and contents are the same, in any order."""
    hashes = [F.sum(F.xxhash64(F.lit(seed), "archivo_id", "contenido").cast("decimal(20,0)")) for seed in (1, 2)]
    return "-".join(str(x) for x in workbooks.agg(F.count(F.lit(1)), *hashes).first())


def _last_load(spark: SparkSession, names: dict[str, str], key: str) -> DataFrame | None:
    """The audit of the latest load into these tables if it read the same files, else None."""
    if not all(spark.catalog.tableExists(t) for t in (AUDIT, *names.values())):
        return None
    own = spark.table(AUDIT).where(F.col("destino") == ",".join(names.values()))
    # A load adds one row per table, all with the same time.
    last = own.where(F.col("cargado_en") == own.select(F.max("cargado_en")).scalar()).select("clave", *AUDIT_COLUMNS).collect()
    if not last or {r.clave for r in last} != {key}:
        return None
    return spark.createDataFrame([tuple(r)[1:] for r in last], AUDIT_DDL)


AUDIT_DDL = "tabla string, filas bigint, rechazadas bigint, estado string, completa boolean"
AUDIT_COLUMNS = ("tabla", "filas", "rechazadas", "estado", "completa")


def load_workbooks(spark: SparkSession, workbooks: DataFrame, seeds: dict[str, DataFrame],
                   names: dict[str, str] | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load the three sheets of the given workbooks into published tables.

    Rejected rows (a cell that does not convert, or text over its length)
    go to ``<table>_rechazadas`` with file, sheet, row and reasons.  A table
    with rows replaces the published one; a table with none keeps its rows
    (seeded from ``seeds`` the first time).  A damaged sheet gives no rows, is
    named in ``auditoria_hojas``, and makes the load incomplete.  Returns the
    audit and the tables.

    The audit is written last, with a key of the files.  If the latest load into
    the same tables read the same files, nothing is read or written again; a load
    that was cut off left no audit and is repeated whole.
    """
    names = names or {t: t for t in LOAD_ORDER}
    key = input_key(workbooks)
    known = _last_load(spark, names, key)
    if known is not None:
        return known, {t: spark.table(n) for t, n in names.items()}
    decoded = xlsx.decode_sheets(workbooks, list(LOAD_ORDER)).checkpoint()
    rows = decoded.where(F.col("error").isNull())
    sheets = sheet_audit(workbooks, decoded)
    damaged = {r.hoja for r in sheets.where("presente and error is not null").select("hoja").distinct().collect()}
    audit_rows, tables = [], {}
    for table in LOAD_ORDER:
        # Typed once; the rejected and loadable rows are both read from it.
        t = typed_sheet(rows, table).checkpoint()
        rejected = t.where((F.size("malos") > 0) | (F.size("largos") > 0)).select(
            "archivo_id", F.lit(table).alias("hoja"), "fila",
            F.concat(F.transform("malos", lambda m: F.concat(F.lit("no_convierte:"), m)),
                     F.transform("largos", lambda m: F.concat(F.lit("muy_largo:"), m))).alias("motivos"))
        n_rejected = publish(rejected, f"{names[table]}_rechazadas").count()
        location = fresh_location(table_root(spark, names[table]))
        final = _final_rows(table, t)
        final.write.parquet(location)
        n = spark.read.schema(final.schema).parquet(location).count()
        if n > 0:
            tables[table] = switch(spark, names[table], location)
            estado = "cargada"
        else:
            if spark.catalog.tableExists(names[table]):
                tables[table] = spark.table(names[table])
            else:
                tables[table] = publish(seeds[table], names[table])
            estado = "omitida"
        audit_rows.append((table, n, n_rejected, estado))
    completa = all(r[3] == "cargada" for r in audit_rows) and not damaged
    audit = spark.createDataFrame([(t, f, r, e, completa) for t, f, r, e in audit_rows], AUDIT_DDL)
    append_rows(audit.select("*", F.lit(",".join(names.values())).alias("destino"), F.lit(key).alias("clave"),
                             F.lit(dt.datetime.now()).alias("cargado_en")), AUDIT)
    return audit, tables


def workbook_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all current workbooks into typed tables and report a per-table audit."""
    seeds = {t: read_table(spark, tables_dir, t).select(*CONTRACTS[t].columns) for t in LOAD_ORDER}
    audit, _ = load_workbooks(spark, current_workbooks(spark, tables_dir), seeds,
                              names={t: f"{t}_cargados" for t in LOAD_ORDER})
    return audit


def late_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale rows dated before the month of the file that brought them, and by how much."""
    archivos = _archivos(spark, tables_dir)
    triaged = FS.triage(archivos)
    books = FS.current_files(archivos, triaged, "xlsx")
    sheets = typed_sheet(xlsx.sheet_rows(books, ["ventas"]), "ventas").select(
        "archivo_id", "fila", "venta_id", "fecha")
    csvs = csv_files.typed_sales(csv_files.tokenize(FS.current_files(archivos, triaged, "csv"))).select(
        "archivo_id", F.col("linea").alias("fila"), "venta_id", "fecha")
    rows = sheets.unionByName(csvs).where(F.col("fecha").isNotNull())
    month = F.regexp_extract("ruta", r"/([0-9]{4})/([0-9]{2})/[^/]*$", 0)
    y = F.regexp_extract("ruta", r"/([0-9]{4})/([0-9]{2})/[^/]*$", 1).cast("int")
    m = F.regexp_extract("ruta", r"/([0-9]{4})/([0-9]{2})/[^/]*$", 2).cast("int")
    paths = archivos.select("archivo_id", "ruta").where(month != "")
    d = F.to_date("fecha")
    atraso = (y * 12 + m) - (F.year(d) * 12 + F.month(d))
    return rows.join(paths, "archivo_id").select(
        "archivo_id", "ruta", "fila", "venta_id", d.alias("fecha"), atraso.cast("int").alias("atraso"),
    ).where(F.col("atraso") >= 1)


# ---------------------------------------------------------------- inferred load

def _inferred_value(tipo: str, c) -> F.Column:
    if tipo == "timestamp_ntz":
        return C.to_timestamp(c, F.col("fecha1904"))[0]
    if tipo == "bigint":
        return C.to_integral(c, "bigint")[0]
    if tipo == "double":
        return F.when(c["tipo"] == "n", c["valor"].try_cast("double"))
    if tipo == "boolean":
        return F.when(c["tipo"] == "b", c["valor"] == "1")
    as_date = F.date_format(C.to_timestamp(c, F.col("fecha1904"))[0], "yyyy-MM-dd HH:mm:ss")
    return F.when(c["tipo"] == "d", as_date).otherwise(C.to_text(c)[0])


def inferred_workbook_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the three sheets with column types inferred from the cells, not declared."""
    books = current_workbooks(spark, tables_dir).checkpoint()
    # The inferred schema is metadata: one row per distinct header name.
    types = infer_types(books, list(LOAD_ORDER)).collect()
    rows = xlsx.sheet_rows(books, list(LOAD_ORDER)).checkpoint()
    results = []
    for table in LOAD_ORDER:
        cols = [(r["columna"], r["tipo"]) for r in types if r["tabla"] == table]
        sheet = rows.where(F.col("hoja") == table)
        name = f"{table}_inferidos"
        if not cols:
            results.append((table, 0, "omitida"))
            continue
        typed = sheet.select(*[_inferred_value(t, C.cell(c)).cast(t).alias(c) for c, t in cols])
        final = typed if table == "ventas" else typed.distinct()
        final = final.checkpoint()
        n = final.count()
        if n > 0:
            publish(final, name)
            results.append((table, n, "cargada"))
        else:
            results.append((table, 0, "omitida"))
    completa = all(e == "cargada" for _, _, e in results)
    audit = spark.createDataFrame([(t, n, e, completa) for t, n, e in results],
                                  "tabla string, filas bigint, estado string, completa boolean")
    return publish(audit, "auditoria_inferida")


# ---------------------------------------------------------------- file sales

def file_sales(spark: SparkSession, tables_dir: str, with_position: bool = False) -> DataFrame:
    """One-shot load of the sale rows of the current files (ventas sheets and CSV lines).

    Rejected rows are left out; fecha is reduced to its date.  This is the
    result the streaming load reaches once every file has been seen.
    """
    from mercato.sources.sales_files import sale_rows

    archivos = _archivos(spark, tables_dir)
    triaged = FS.triage(archivos)
    rows = sale_rows(FS.current_files(archivos, triaged, "xlsx"),
                     FS.current_files(archivos, triaged, "csv")).where("ok")
    extra = ["archivo_id", "fila"] if with_position else []
    return rows.join(archivos.select("archivo_id", "ruta"), "archivo_id").select(
        "ruta", *[c if c != "fecha" else F.to_date("fecha").alias("fecha") for c in VENTAS.columns],
        *extra)


def sales_upsert_from_files(spark: SparkSession, tables_dir: str, table: str = "ventas_fusion",
                            incoming: DataFrame | None = None) -> DataFrame:
    """Merge the current files' sales into the stored sales by sale id.

    Incoming rows without id get new ones after the largest id of both sides,
    in order of path, then sheet row or line.  If two incoming rows then share
    an id the merge is rejected and the stored table stays; otherwise stored
    rows with an incoming id are replaced (all copies) by the incoming rows.
    """
    from mercato.operators import load, serial

    stored = read_table(spark, tables_dir, "ventas").select(*VENTAS.columns)
    rows = incoming if incoming is not None else file_sales(spark, tables_dir, with_position=True)
    # Stored, because the steps below read the rows several times, and decoding files is slow.
    rows = rows.withColumn("fecha", F.col("fecha").cast("timestamp_ntz")).checkpoint()
    top = F.greatest(
        F.coalesce(stored.select(F.max("venta_id")).scalar(), F.lit(0).cast("bigint")),
        F.coalesce(rows.select(F.max("venta_id")).scalar(), F.lit(0).cast("bigint")))
    numbered = serial.assign_serial_ids(
        rows.select("ruta", "fila", *VENTAS.columns), "venta_id",
        [F.col("ruta").asc_nulls_first(), F.col("fila").asc_nulls_first()], start_after=top,
    ).select(*VENTAS.columns).checkpoint()
    problems = load.key_problems(numbered, "venta_id")
    publish(problems, f"{table}_rechazos")
    if not problems.isEmpty():
        return publish(stored, table)
    return publish(load.upsert(stored, numbered, "venta_id"), table)


BRANCH_PATH = r"([^/]+)/([0-9]{4})/([0-9]{2})/[^/]*$"


def branch_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per branch and month of sale date, from the current incoming files.

    The branch is the folder above the file's year/month folders.  Per
    (sucursal, mes): sale rows, stored amount (NULLs ignored, 0.00 if none),
    the files they came from, and how many rows arrived in a file for a
    later month (late rows).
    """
    rows = file_sales(spark, tables_dir, with_position=True).where(F.col("fecha").isNotNull())
    branch = F.regexp_extract("ruta", BRANCH_PATH, 1)
    file_month = F.make_date(F.regexp_extract("ruta", BRANCH_PATH, 2).cast("int"),
                             F.regexp_extract("ruta", BRANCH_PATH, 3).cast("int"), F.lit(1))
    mes = F.trunc("fecha", "month")
    keyed = rows.select(
        F.when(branch != "", branch).alias("sucursal"), mes.alias("mes"), "monto_total", "archivo_id",
        F.when(branch != "", mes < file_month).otherwise(False).alias("tardia"))
    return keyed.groupBy("sucursal", "mes").agg(
        F.count(F.lit(1)).alias("filas"),
        F.coalesce(F.sum("monto_total"), F.lit(0)).cast("decimal(22,2)").alias("monto"),
        F.count_distinct("archivo_id").alias("archivos"),
        F.count_if("tardia").alias("filas_tardias"),
    )
