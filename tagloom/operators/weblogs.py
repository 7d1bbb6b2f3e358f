"""Visitor tags from the page-hit log: page types, visit rate, time on site, login use.

Re-delivered copies share a ``log_id`` and are identical rows, so counting
tags remove them with ``distinct()`` over the few columns the tag needs: a
code-generated hash aggregate whose shuffle is keyed on the hit (uniform, so
the account holding a tenth of all hits is spread over every task).  The
per-visitor aggregation after it is pre-aggregated map-side.  Tags that only
need distinct values or extremes skip the de-duplication altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions import labels as L
from tagloom.functions.rules import first_match, upper_ladder
from tagloom.functions.times import epoch_seconds, utc_date
from tagloom.operators.ids import reliable_checkpoint


def page_type(url: Column) -> Column:
    return first_match(url, L.PAGE_TYPES)


def visitor_hits(logs: DataFrame, *columns) -> DataFrame:
    """Hits of known visitors, each ``log_id`` once: (user_id, log_id, *columns).

    Copies are identical rows, so a distinct over the hit's own columns is a
    de-duplication by ``log_id``; keeping only the needed columns keeps the
    shuffle narrow.
    """
    return (
        logs.where(F.col("global_user_id").isNotNull())
        .select(F.col("global_user_id").alias("user_id"), "log_id", *columns)
        .distinct()
    )


# -- band builders ------------------------------------------------------------------------------
def browse_frequency_band(hits: Column, span_days: Column) -> Column:
    rate = F.when(span_days > 0, hits / span_days)
    return upper_ladder(rate, L.BROWSE_FREQUENCY, L.BROWSE_FREQUENCY_OTHER, floor=0)


def browse_duration_band(first_second: Column, last_second: Column, hits: Column) -> Column:
    minutes = (last_second - first_second) / F.lit(60.0) / hits
    return upper_ladder(minutes, L.BROWSE_DURATION, L.BROWSE_DURATION_OTHER)


def login_frequency_band(hits: Column, first_day: Column, last_day: Column) -> Column:
    rate = hits / (F.datediff(last_day, first_day) + F.lit(1))
    return upper_ladder(rate, L.LOGIN_FREQUENCY, L.LOGIN_FREQUENCY_OTHER)


# -- operators ----------------------------------------------------------------------------------
def tag_browse_pages(logs: DataFrame) -> DataFrame:
    """Distinct (user_id, page_type); copies cannot change a distinct set, so no de-duplication."""
    return (
        logs.where(F.col("global_user_id").isNotNull())
        .select(F.col("global_user_id").alias("user_id"), page_type(F.col("loc_url")).alias("page_type"))
        .where(F.col("page_type").isNotNull())
        .distinct()
    )


def browse_pages_profile(logs: DataFrame) -> DataFrame:
    """Each visitor's page types as one list in code-point order (at most five entries)."""
    return tag_browse_pages(logs).groupBy("user_id").agg(F.array_sort(F.collect_list("page_type")).alias("browse_pages"))


def visitor_days(hits: DataFrame) -> DataFrame:
    """Per (visitor, UTC day): hits and first/last whole second."""
    sec = epoch_seconds(F.col("log_time"))
    return hits.groupBy("user_id", utc_date(F.col("log_time")).alias("log_date")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.min(sec).alias("first_second"),
        F.max(sec).alias("last_second"),
    )


def tag_browse_frequency(logs: DataFrame) -> DataFrame:
    day = utc_date(F.col("log_time"))
    per_user = visitor_hits(logs, "log_time").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("hits"), F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )
    return per_user.select(
        "user_id", browse_frequency_band(F.col("hits"), F.datediff("last_day", "first_day")).alias("frequency")
    )


def tag_browse_duration(logs: DataFrame) -> DataFrame:
    days = visitor_days(visitor_hits(logs, "log_time"))
    return days.select(
        "user_id",
        "log_date",
        browse_duration_band(F.col("first_second"), F.col("last_second"), F.col("hits")).alias("duration"),
    )


def browse_duration_latest(logs: DataFrame) -> DataFrame:
    """The browse-duration band of each visitor's most recent visit day."""
    d = tag_browse_duration(logs)
    latest = F.max_by(F.struct("log_date", "duration"), F.col("log_date"))
    return d.groupBy("user_id").agg(latest.alias("l")).select("user_id", "l.log_date", "l.duration")


def login_page_use(logs: DataFrame) -> DataFrame:
    """Per (visitor, login page): hits and first/last UTC day."""
    day = utc_date(F.col("log_time"))
    login = logs.where(F.col("loc_url").endswith(L.LOGIN_PAGE_SUFFIX))
    return (
        visitor_hits(login, "loc_url", "log_time")
        .groupBy("user_id", F.col("loc_url").alias("url"))
        .agg(F.count(F.lit(1)).alias("hits"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    )


def tag_login_frequency(logs: DataFrame) -> DataFrame:
    use = login_page_use(logs)
    return use.select(
        "user_id", "url", login_frequency_band(F.col("hits"), F.col("first_day"), F.col("last_day")).alias("band")
    )


def top_login_page(use: DataFrame) -> DataFrame:
    """The login page with most hits per visitor, ties to the smallest URL."""
    band = login_frequency_band(F.col("hits"), F.col("first_day"), F.col("last_day"))
    rows = use.select("user_id", "url", "hits", band.alias("band"))
    best = F.min_by(F.struct("url", "hits", "band"), F.struct((-F.col("hits")).alias("h"), F.col("url")))
    return rows.groupBy("user_id").agg(best.alias("b")).select("user_id", "b.url", "b.hits", "b.band")


def login_frequency_top_url(logs: DataFrame) -> DataFrame:
    return top_login_page(login_page_use(logs))


def visit_columns() -> list[Column]:
    """What ``visits_of`` needs of a hit beside its visitor: time, login page and page type (as a bit)."""
    url = F.col("loc_url")
    bits = [(1 << i, rule) for i, (_, rule) in enumerate(L.PAGE_TYPES)]
    return [
        F.col("log_time"),
        F.when(url.endswith(L.LOGIN_PAGE_SUFFIX), url).alias("login_url"),
        first_match(url, bits).alias("page_type"),
    ]


def visits_of(hits: DataFrame) -> DataFrame:
    """Each visitor's hits per UTC day and login page, all that the visitor tags need.

    (user_id, log_date, login_url, hits, first_second, last_second, pages):
    ``login_url`` is null for hits on other pages, and ``pages`` has a bit per
    page type seen, in the order of ``PAGE_TYPES``.
    """
    kind, sec = F.col("page_type"), epoch_seconds(F.col("log_time"))
    return hits.groupBy("user_id", utc_date(F.col("log_time")).alias("log_date"), "login_url").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min(sec).alias("first_second"),
        F.max(sec).alias("last_second"),
        F.bit_or(F.coalesce(kind, F.lit(0))).alias("pages"),
    )


def visits(logs: DataFrame) -> DataFrame:
    """``visits_of`` the log's hits, each counted once."""
    return visits_of(visitor_hits(logs, *visit_columns()))


def latest_day_band(duration_code: Column, log_date: Column) -> Column:
    """The band code of the latest day, as a plain ``max`` over (day, code) packed in one long.

    A ``max_by`` over a string would force a sort-based aggregate; the packed
    long keeps the aggregation in the code-generated hash aggregate.
    """
    return F.max(F.unix_date(log_date).cast("long") * 8 + duration_code) % 8


def weblog_tags_from_visits(seen: DataFrame) -> DataFrame:
    """All visitor tags from the table that ``visits`` makes."""
    days = seen.groupBy("user_id", "log_date").agg(
        F.sum("hits").alias("hits"),
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        F.bit_or("pages").alias("pages"),
    )
    minutes = (F.col("last_second") - F.col("first_second")) / F.lit(60.0) / F.col("hits")
    codes = list(range(len(L.BROWSE_DURATION) + 1))
    code = upper_ladder(minutes, [(b, c) for (b, _), c in zip(L.BROWSE_DURATION, codes)], codes[-1])
    per_user = days.groupBy("user_id").agg(
        F.sum("hits").alias("hits"),
        F.min("log_date").alias("first_day"),
        F.max("log_date").alias("last_day"),
        latest_day_band(code, F.col("log_date")).alias("duration_code"),
        F.bit_or("pages").alias("pages"),
    )
    names = [label for _, label in L.BROWSE_DURATION] + [L.BROWSE_DURATION_OTHER]
    types = sorted((label, 1 << i) for i, (label, _) in enumerate(L.PAGE_TYPES))
    pages = F.array_compact(F.array(*[F.when(F.col("pages").bitwiseAND(F.lit(bit)) != 0, F.lit(t)) for t, bit in types]))
    visitors = per_user.select(
        "user_id",
        browse_frequency_band(F.col("hits"), F.datediff("last_day", "first_day")).alias("browse_frequency"),
        F.when(F.col("pages") != 0, pages).alias("browse_pages"),
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("duration_code").cast("int") + 1).alias("browse_duration"),
    )
    use = (
        seen.where(F.col("login_url").isNotNull())
        .groupBy("user_id", F.col("login_url").alias("url"))
        .agg(F.sum("hits").alias("hits"), F.min("log_date").alias("first_day"), F.max("log_date").alias("last_day"))
    )
    login = top_login_page(use).select("user_id", F.col("url").alias("login_url"), F.col("band").alias("login_frequency"))
    return visitors.join(login, "user_id", "left").select(
        "user_id", "browse_frequency", "browse_pages", "browse_duration", "login_url", "login_frequency"
    )


def weblog_tags(logs: DataFrame) -> DataFrame:
    """All visitor tags in one job: frequency, page list, latest duration, top login page.

    The log is scanned once.  What it comes down to, a row per visitor, day and
    login page, is checkpointed, as the tags group it in two ways.
    """
    return weblog_tags_from_visits(reliable_checkpoint(visits(logs)))


def product_id_of_url(url: Column) -> Column:
    """Product id of a product-page URL, or null.

    The id is the text after the first ``/product/`` within the part before
    the first ``.html``; with surrounding spaces ignored it must be a base-10
    whole number in the 32-bit range.  Matching is case-sensitive.
    """
    head = F.substring_index(url, ".html", 1)
    at = F.instr(head, "/product/")
    digits = F.trim(F.substr(head, at + F.lit(9)))
    ok = url.contains(".html") & (at > 0) & digits.rlike(r"^[+-]?[0-9]+\z")
    return F.when(ok, digits.try_cast("int"))


def product_view_ratings(logs: DataFrame) -> DataFrame:
    """Views per (visitor, product) from product-page URLs, each ``log_id`` once.

    Only product hits are de-duplicated: filtering first is safe because
    copies are identical, and it keeps the shuffle to the hits that count.
    """
    return (
        logs.where(F.col("global_user_id").isNotNull() & F.col("loc_url").contains(".html"))
        .select(
            F.col("global_user_id").alias("user_id"),
            "log_id",
            product_id_of_url(F.col("loc_url")).alias("product_id"),
        )
        .where(F.col("product_id").isNotNull())
        .distinct()
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("rating"))
    )


def visit_sessions(logs: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Each visitor's hits grouped into visits, which end when ``idle_minutes`` pass without a hit.

    Two hits within one slot of that length always belong to the same visit, so
    hits are first reduced to a row per visitor and slot.  Only those rows,
    48 a day for the busiest visitor, are put in order to find the gaps.
    """
    length = idle_minutes * 60 * 1_000_000
    micros = F.unix_micros("log_time")
    hits = visitor_hits(logs, "log_time", product_id_of_url(F.col("loc_url")).alias("product_id"))
    seen = reliable_checkpoint(
        hits.groupBy("user_id", (micros - F.pmod(micros, F.lit(length))).alias("slot"), "product_id").agg(
            F.min("log_time").alias("first"), F.max("log_time").alias("last"), F.count(F.lit(1)).alias("hits")
        )
    )
    slots = seen.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("start", F.when(F.coalesce(idle > length, F.lit(True)), F.col("first")))
    visit = F.last("start", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        seen.join(starts.select("user_id", "slot", visit.alias("visit_start")), ["user_id", "slot"])
        .groupBy("user_id", "visit_start")
        .agg(F.max("last").alias("visit_end"), F.sum("hits").alias("hits"), F.count_distinct("product_id").alias("products"))
    )
