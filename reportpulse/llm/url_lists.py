"""Temporal URL filter: every capture against the block-list entries active when it was made.

Lists change, so a capture must be judged by the list of its own day. Dated entries become
validity intervals per host, and an as-of join finds, for the capture's host and each of
its parent domains, the interval that holds the fetch time. All steps are Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and final dot; NULL where none is."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and its parent domains, most specific first."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(domain, category, valid_from, valid_to)`` from ``entries(domain, category, listed_at,
    listed)``.

    An entry holds until the next one of its domain and category (``valid_to`` NULL: still
    holds). ``listed`` false takes the domain off the list of that category, or off all lists
    when the category is NULL. Of entries with the same domain, category and time one that
    lists wins. Rows with a NULL domain or time are ignored, and a NULL ``listed`` counts as
    false.
    """
    per_time = (entries.where(F.col("domain").isNotNull() & F.col("listed_at").isNotNull())
                .groupBy(F.lower("domain").alias("domain"), "category",
                         F.col("listed_at").alias("valid_from"))
                .agg(F.coalesce(F.max("listed"), F.lit(False)).alias("listed")))
    later = F.lead("valid_from").over(Window.partitionBy("domain", "category").orderBy("valid_from"))
    # The domain's next entry, after this one's time, that ends all categories.
    at = F.unix_micros(F.col("valid_from").cast("timestamp"))
    off = F.min(F.when(~F.col("listed") & F.col("category").isNull(), F.col("valid_from"))).over(
        Window.partitionBy("domain").orderBy(at.desc()).rangeBetween(Window.unboundedPreceding, -1))
    return (per_time.withColumn("valid_to", F.least(later, off)).where("listed")
            .select("domain", "category", "valid_from", "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame, key: str = "page_id") -> DataFrame:
    """``(key, url, fetched_at, blocked, domain, category, valid_from)``, one row per capture.

    ``captures`` holds ``key``, ``url`` and ``fetched_at``. A capture is blocked when its
    host or a parent domain was on the list at the fetch time, from an entry's time on and
    before its end; the most specific such entry is reported. A URL without a host and a
    capture without a fetch time are not blocked. Captures that repeat in all three columns
    give one row. A frequent host needs no common task: the join splits its rows, and hits
    are reduced before they move.
    """
    wanted = captures.select(key, "url", "fetched_at", F.posexplode_outer(
        domains_of(host_of(F.col("url")))).alias("depth", "host"))
    lists = validity_intervals(entries)
    active = ((F.col("host") == F.col("domain")) & (F.col("fetched_at") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    hit = F.when(F.col("domain").isNotNull(),
                 F.struct("depth", "domain", "category", "valid_from"))
    return (wanted.join(lists, active, "left").groupBy(key, "url", "fetched_at")
            .agg(F.min(hit).alias("hit"))
            .select(key, "url", "fetched_at", F.col("hit").isNotNull().alias("blocked"),
                    "hit.domain", "hit.category", "hit.valid_from"))
