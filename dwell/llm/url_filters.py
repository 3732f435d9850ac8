"""Filter web captures by the list entries that were active when each page was fetched.

Dated list changes become validity intervals; an as-of join finds, for every capture, the
entries in force at its fetch time. An entry for a domain covers its subdomains. The most
specific active domain decides, then the latest listing, then the category's name.

Changes without a domain or time are ignored, as are repeated ones; at one instant a removal
wins over an addition. A capture without a usable address or fetch time is not blocked. Rows
that repeat a page id are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwell.llm.tables import small_or_shuffled


def host_of(url: Column) -> Column:
    """Lower-case host of an address, without user, port and closing dot; null if there is none."""
    host = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(F.regexp_replace(host, r"\.+$", "")), F.lit(""))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``domain, category, valid_from, valid_to`` from dated additions and removals.

    ``changes`` has domain, category, action ('add' or 'remove') and changed_at. An interval
    is open at its end; entries that were never removed have a null ``valid_to``.
    """
    state = (
        changes.where("domain IS NOT NULL AND changed_at IS NOT NULL AND action IN ('add', 'remove')")
        .groupBy(F.lower("domain").alias("domain"), "category", "changed_at")
        .agg(F.min(F.col("action") == "add").alias("listed"))
    )
    order = Window.partitionBy("domain", "category").orderBy("changed_at")
    turns = state.withColumn("before", F.lag("listed", 1, False).over(order)).where("listed <> before")
    return turns.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed").select("domain", "category", F.col("changed_at").alias("valid_from"), "valid_to")


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Every capture with the list entry that blocks it, if any.

    ``captures`` has page_id, url and fetched_at. Returns page_id, host, fetched_at, blocked,
    domain, category and valid_from.
    """
    # One row per domain with all its intervals, so that a popular host adds no rows to the join.
    listed = validity_intervals(changes).groupBy("domain").agg(F.collect_list(F.struct("valid_from", "category", "valid_to")).alias("entries"))
    pages = captures.select("page_id", host_of(F.col("url")).alias("host"), "fetched_at").withColumn("row", F.monotonically_increasing_id())
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = pages.withColumn("domain", F.explode_outer(parents))
    size = listed.agg(F.sum(40 + F.length("domain") + 60 * F.size("entries"))).first()[0] or 0
    joined = asked.join(small_or_shuffled(listed, size), "domain", "left")
    active = F.filter("entries", lambda e: (e.valid_from <= F.col("fetched_at")) & (e.valid_to.isNull() | (F.col("fetched_at") < e.valid_to)))
    latest = F.array_max(F.transform(active, lambda e: F.struct(e.valid_from.alias("valid_from"), e.category.alias("category"))))
    found = F.when(latest.isNotNull(), F.struct(F.length("domain").alias("detail"), latest.alias("entry"), F.col("domain").alias("domain")))
    return (
        joined.groupBy("row", "page_id", "host", "fetched_at")
        .agg(F.max(found).alias("found"))
        .select("page_id", "host", "fetched_at", F.col("found").isNotNull().alias("blocked"), "found.domain", "found.entry.category", "found.entry.valid_from")
    )
