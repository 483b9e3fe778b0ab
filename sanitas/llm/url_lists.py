"""URL filters with dated domain lists.

List entries come as dated events.  An addition is valid until the next event of
the same list and domain, which gives validity intervals; every capture is then
judged by the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(events: DataFrame) -> DataFrame:
    """``list_name``, lower-case ``domain``, ``valid_from`` and ``valid_to`` (null: still valid)
    from ``events`` (``list_name``, ``domain``, ``action`` 'add' or 'remove', ``at``).

    Of several events at one instant a removal wins.  Events with a null list, domain,
    action or time do not count.
    """
    dated = (
        events.select("list_name", F.lower("domain").alias("domain"), "action", "at")
        .dropna()
        .groupBy("list_name", "domain", "at")
        .agg(F.max("action").alias("action"))
    )
    later = Window.partitionBy("list_name", "domain").orderBy("at")
    return (
        dated.withColumn("valid_to", F.lead("at").over(later))
        .where("action = 'add'")
        .select("list_name", "domain", F.col("at").alias("valid_from"), "valid_to")
    )


def host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; null where there is none."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(F.rtrim(found, F.lit("."))), F.lit(""))


def _domains(name: Column) -> Column:
    """A host and all domains above it."""
    labels = F.split(name, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda at: F.array_join(F.slice(labels, at, F.size(labels)), ".")
    )


def judge_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """For every row of ``captures`` (``page_id``, ``url``, ``fetched_at``): ``host``,
    ``allowed``, how many list entries ``blocked_by`` and the ``first_entry`` among them
    (``list_name`` and ``domain`` in order).

    An entry covers its domain and all hosts below it, from ``valid_from`` up to but not
    including ``valid_to``.  Captures without host or fetch time match nothing and are
    allowed.  Rows that repeat a ``page_id``, URL and time are judged once each.
    Other columns are ignored.  Without events everything is allowed; without
    captures the result is empty.
    """
    seen = captures.select("page_id", "url", "fetched_at", host(F.col("url")).alias("host"))
    visits = seen.select("host", "fetched_at").dropna().distinct()
    intervals = validity_intervals(events)
    active = (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    covered = visits.withColumn("covered", F.explode(_domains(F.col("host"))))
    verdicts = covered.join(intervals, (F.col("covered") == F.col("domain")) & active)
    blocked = verdicts.groupBy("host", "fetched_at").agg(
        F.count("*").alias("entries"), F.min(F.struct("list_name", "domain")).alias("first_entry")
    )
    return seen.join(blocked, ["host", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "host", F.col("entries").isNull().alias("allowed"),
        F.coalesce("entries", F.lit(0)).alias("blocked_by"), "first_entry",
    )
