"""Judge each capture of a page by the domain lists as they were when it was fetched.

Lists change by dated entries that add or remove a domain.  Entries become
validity intervals, and an as-of join finds those that held on the day of each
capture.  It runs once per host and day, not per capture, so a busy host costs
no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)"


def list_intervals(entries: DataFrame) -> DataFrame:
    """(list, domain, since, until): the days on which a domain is on a list; ``until`` is excluded, or NULL.

    ``entries`` has list, domain, day and action ('add' or 'remove').  Entries
    with a NULL or another action are void.  Where a day both adds and removes a
    domain, it is added.
    """
    valid = F.col("list").isNotNull() & F.col("domain").isNotNull() & F.col("day").isNotNull() & F.col("action").isin("add", "remove")
    # One row per domain and day bounds what the windows sort for a domain.
    days = entries.where(valid).groupBy("list", F.lower("domain").alias("domain"), F.col("day").cast("date").alias("since")).agg(
        F.max(F.col("action") == "add").alias("on"))
    ordered = Window.partitionBy("list", "domain").orderBy("since")
    changes = days.withColumn("before", F.lag("on", 1, False).over(ordered)).where(F.col("on") != F.col("before"))
    return changes.withColumn("until", F.lead("since").over(ordered)).where("on").select("list", "domain", "since", "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(page_id, url, fetched, host, lists, blocked) for every row of ``captures`` (page_id, url, fetched).

    ``lists`` names, in order, the lists that held the host or a parent domain
    on the day of the fetch, and ``blocked`` says whether there is any.  Captures without
    a host or a time are on no list.
    """
    host = F.lower(F.rtrim(F.regexp_extract("url", _HOST, 1), F.lit(".")))
    captures = captures.select("page_id", "url", "fetched").withColumn("host", F.when(host != "", host)).withColumn("day", F.to_date("fetched"))
    keys = captures.where(F.col("host").isNotNull() & F.col("day").isNotNull()).select("host", "day").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    asked = keys.select("host", "day", F.trunc("day", "month").alias("month"), F.explode(parents).alias("domain"))

    # An interval has a row for each month it covers: a domain and month then
    # hold at most 16 of a list's intervals, however long its history is.
    first, last = keys.agg(F.min("day"), F.max("day")).first()
    since, until = F.greatest("since", F.lit(first)), F.least(F.date_sub("until", 1), F.lit(last))
    held = list_intervals(entries).where(since <= until).select(
        "*", F.explode(F.sequence(F.trunc(since, "month"), F.trunc(until, "month"), F.expr("interval 1 month"))).alias("month"))
    active = (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    found = asked.join(held, ["domain", "month"]).where(active).groupBy("host", "day").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    return (
        captures.join(found, ["host", "day"], "left")
        .select("page_id", "url", "fetched", "host", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
        .withColumn("blocked", F.size("lists") > 0)
    )
