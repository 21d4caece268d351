"""Jobs that follow up on the incoming files: what is missing, what changed later, what can be saved.

They read the file folder (``archivos``) as the loads do: only current
versions count, and every file is decoded once per job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.plans.files import file_sales
from mercato.schema import VENTAS
from mercato.session import output_root
from mercato.sinks.tables import publish
from mercato.sinks.xlsx_report import Layout, ReportColumn, write_reports
from mercato.sources import cells, csv_files, files, xlsx
from mercato.sources.sales_files import sale_rows
from mercato.sources.tables import read_table

# entrada/<branch>/YYYY/MM/<name>
BRANCH_MONTH = "^entrada/([^/]+)/([0-9]{4})/(0[1-9]|1[0-2])/[^/]+$"


def branch_months(rows: DataFrame) -> DataFrame:
    """``rows`` whose ruta names a branch and month, with both: sucursal, mes."""
    year, month = (F.regexp_extract("ruta", BRANCH_MONTH, part).cast("int") for part in (2, 3))
    return rows.where(F.col("ruta").rlike(BRANCH_MONTH)).withColumns({
        "sucursal": F.regexp_extract("ruta", BRANCH_MONTH, 1), "mes": F.make_date(year, month, F.lit(1))})


def missing_branch_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches and months without any usable sale row, and how many files came for them.

    A branch is expected to send every month from its first file's month to the
    latest month that any branch has a file for.
    """
    seen = branch_months(read_table(spark, tables_dir, "archivos").select("ruta")).groupBy("sucursal", "mes").agg(
        F.count(F.lit(1)).alias("archivos"))
    arrived = branch_months(file_sales(spark, tables_dir).select("ruta").distinct()).select("sucursal", "mes").distinct()
    last = seen.select(F.max("mes")).scalar()
    expected = seen.groupBy("sucursal").agg(F.min("mes").alias("first")).select(
        "sucursal", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("mes"))
    return expected.join(arrived, ["sucursal", "mes"], "left_anti").join(seen, ["sucursal", "mes"], "left").select(
        "sucursal", "mes", F.coalesce("archivos", F.lit(0)).alias("archivos"))


def current_spans(triaged: DataFrame) -> DataFrame:
    """When each file was the one to load: after ``desde``, up to and with ``hasta`` (NULL: still is).

    A file is its path's latest until the next version arrives; while an
    earlier file of the same content is the latest of its own path, it waits.
    Files that never were the one to load are left out.  One small row per file.
    """
    order = ["modificado", "archivo_id"]
    never = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    end = F.coalesce(F.lead("modificado").over(Window.partitionBy("ruta").orderBy(*order)), never)
    earlier = Window.partitionBy("firma").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # A version replaced at the very time it came was never the latest, and keeps nobody waiting.
    spans = triaged.withColumn("hasta", end).withColumn("desde", F.greatest("modificado", F.max("hasta").over(earlier)))
    return spans.where(F.col("desde") < F.col("hasta")).select(
        "archivo_id", "clase", "desde", F.when(F.col("hasta") < never, F.col("hasta")).alias("hasta"))


def restated_months(spark: SparkSession, tables_dir: str, table: str = "ventas_reexpresadas") -> DataFrame:
    """Months whose sales changed after they were closed, one month after their end.

    Compares the sale rows of the files that were current at the close with
    those of the files that are current now.  Equal rows cancel one to one.  The
    rows added and withdrawn are published as ``table``, with how often each.
    """
    archivos = files.spread_files(read_table(spark, tables_dir, "archivos"))
    spans = current_spans(files.triage(archivos)).checkpoint()
    books, lines = (archivos.join(spans.where(F.col("clase") == kind), "archivo_id", "left_semi") for kind in ("xlsx", "csv"))
    mes = F.trunc("fecha", "month")
    close = F.add_months(mes, 2).cast("timestamp_ntz")
    rows = (
        sale_rows(books, lines).where("ok").where(F.col("fecha").isNotNull()).join(spans, "archivo_id")
        .select(mes.alias("mes"), *[F.to_date("fecha").alias(c) if c == "fecha" else c for c in VENTAS.columns],
                ((F.col("desde") < close) & (F.col("hasta").isNull() | (F.col("hasta") >= close))).cast("int").alias("cierre"),
                F.col("hasta").isNull().cast("int").alias("actual"))
        .where("cierre + actual > 0").checkpoint()
    )
    # Rows of files that are current in both states cancel, so only the others are matched.
    changed = publish(
        rows.where("cierre <> actual").groupBy("mes", *VENTAS.columns).agg(F.sum(F.col("actual") - F.col("cierre")).alias("n"))
        .where("n <> 0").select("mes", *VENTAS.columns, F.when(F.col("n") > 0, "agregada").otherwise("retirada").alias("cambio"),
                                F.abs("n").alias("veces")), table)
    changes = changed.groupBy("mes").agg(*[
        F.sum(F.when(F.col("cambio") == kind, F.col("veces")).otherwise(0)).alias(name)
        for kind, name in (("agregada", "agregadas"), ("retirada", "retiradas"))])

    def total(state: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(state) == 1, F.col("monto_total"))), F.lit(0)).cast("decimal(22,2)")

    totals = rows.groupBy("mes").agg(
        F.sum("cierre").alias("filas_cierre"), total("cierre").alias("monto_cierre"),
        F.sum("actual").alias("filas_actual"), total("actual").alias("monto_actual"))
    return totals.join(changes, "mes")


# Rejected rows go back as they were typed, with their file and row.
CORRECTIONS = Layout((
    ReportColumn("archivo", "s", 60), ReportColumn("fila", "n", 8), *[ReportColumn(c, "s", 18) for c in VENTAS.columns]))

TYPED_AMOUNT = r"^-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]{1,2})?$"


def _typed_date(text: Column) -> Column:
    day, month, year = (F.regexp_extract(text, "^([0-9]{2})/([0-9]{2})/([0-9]{4})$", part) for part in (1, 2, 3))
    return F.when(year != "", F.concat_ws("-", year, month, day).try_cast("date"))


def _typed_amount(text: Column) -> Column:
    plain = F.translate(text, ",.", ".")
    return F.when(text.rlike(TYPED_AMOUNT), plain.try_cast("decimal(12,2)"))


def repaired_sales(rows: DataFrame) -> DataFrame:
    """Rejected sale rows only, with ``reparada``: whether every rejected cell could be read after all.

    ``rows`` has archivo_id, fila, the typed sales columns, celdas and
    bien_formada.  Readable are dates typed as dd/mm/yyyy, and amounts typed
    with dots between thousands and a decimal comma.
    """
    repairs = {"fecha": _typed_date, "monto_total": _typed_amount}
    values, rejected, saved = [], F.lit(False), F.col("bien_formada")
    for name in VENTAS.columns:
        cell = cells.cell(name)
        value = F.to_date(name) if name == "fecha" else F.col(name)
        bad = cell.isNotNull() & value.isNull()
        if name in repairs:
            value = F.coalesce(value, F.when(cell["tipo"] == "s", repairs[name](cell["valor"])))
        values.append(value.alias(name))
        rejected = rejected | bad
        saved = saved & (~bad | value.isNotNull())
    return rows.where(rejected | ~F.col("bien_formada")).select("archivo_id", "fila", *values, "celdas", saved.alias("reparada"))


def recover_rejected_sales(spark: SparkSession, tables_dir: str, table: str = "ventas_recuperadas",
                           folder: str | None = None) -> DataFrame:
    """Read sales whose date or amount was typed as text; send the rest back to the branches.

    Publishes the stored sales with the recovered ones as ``table`` and returns
    the recovered rows.  The rows that stay rejected are written as one
    correction workbook per branch (the second folder of the file's path) under
    ``folder``, with the manifest published as ``<table>_correcciones``.
    """
    archivos = files.spread_files(read_table(spark, tables_dir, "archivos"))
    triaged = files.triage(archivos)
    decoded = xlsx.sheet_rows(files.current_files(archivos, triaged, "xlsx"), ["ventas"])
    sheets = cells.typed_rows(decoded, VENTAS.schema).select(
        "archivo_id", "fila", *VENTAS.columns, "celdas", F.lit(True).alias("bien_formada"))
    lines = csv_files.typed_sales(csv_files.tokenize(files.current_files(archivos, triaged, "csv")), "celdas", "bien_formada")
    rows = repaired_sales(sheets.unionByName(lines.withColumnRenamed("linea", "fila").drop("valido"))).checkpoint()

    recovered = rows.where("reparada").select("archivo_id", "fila", *VENTAS.columns)
    stored = read_table(spark, tables_dir, "ventas").select(*VENTAS.columns)
    publish(stored.unionByName(recovered.select(*VENTAS.columns).withColumn("fecha", F.col("fecha").cast("timestamp_ntz"))), table)

    returned = rows.where("not reparada").join(triaged.select("archivo_id", "ruta"), "archivo_id").select(
        F.col("ruta").alias("archivo"), "fila", *[cells.cell(c)["valor"].alias(c) for c in VENTAS.columns])
    branch = F.get(F.split("archivo", "/"), 1)
    publish(write_reports(returned, [F.col("archivo"), F.col("fila")], CORRECTIONS, folder or f"{output_root(spark)}/correcciones",
                          group=branch, base_name=F.lit("ventas_por_corregir")), f"{table}_correcciones")
    return recovered
