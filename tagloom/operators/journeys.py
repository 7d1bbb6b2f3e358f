"""How visitors move between pages, and what they do before they order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions import labels as L
from tagloom.functions.times import as_date, utc_date_of_epoch
from tagloom.operators.ids import reliable_checkpoint
from tagloom.operators.weblogs import page_type, visitor_hits

_MICROS = 1_000_000


def last_page_before_order(orders: DataFrame, logs: DataFrame, slice_minutes: int = 60) -> DataFrame:
    """For each order record the last page hit of its buyer at or before it finished.

    An as-of join in two steps.  Hits and orders are put in order within slices of
    time, so that a busy visitor's are spread over as many tasks.  Orders without an earlier
    hit in their slice get the last one of the latest slice that has any; for
    that, only one row per visitor and slice is put in order.

    Of hits at the same time, the one with the largest ``log_id`` counts as the last.
    """
    dated = F.col("member_id").isNotNull() & F.col("finish_time").isNotNull()
    hit = F.struct("log_id", "log_time", "loc_url")
    micros = F.unix_micros("log_time")
    hits = logs.where(F.col("global_user_id").isNotNull()).select(
        F.col("global_user_id").alias("user_id"), micros.alias("at"), "log_id", hit.alias("hit"), F.lit(None).cast("bigint").alias("order_id")
    )
    ends = orders.where(dated).select(
        F.col("member_id").alias("user_id"),
        (F.col("finish_time") * _MICROS).alias("at"),
        F.lit(None).cast("bigint").alias("log_id"),
        F.lit(None).cast(hits.schema["hit"].dataType).alias("hit"),
        "order_id",
    )
    length = F.lit(slice_minutes * 60 * _MICROS)
    both = hits.unionByName(ends).withColumn("slice", F.floor(F.col("at") / length))
    # Hits come before the orders of the same instant.
    in_slice = Window.partitionBy("user_id", "slice").orderBy("at", F.col("order_id").isNotNull(), "log_id")
    so_far = in_slice.rowsBetween(Window.unboundedPreceding, 0)
    placed = both.select(
        "user_id", "slice", "order_id", F.last("hit", ignorenulls=True).over(so_far).alias("hit"), F.lead("at").over(in_slice).isNull().alias("closes")
    )
    placed = reliable_checkpoint(placed.where("order_id IS NOT NULL OR closes"))
    earlier = Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.where("closes").select("user_id", "slice", F.last("hit", ignorenulls=True).over(earlier).alias("before"))
    found = placed.where("order_id IS NOT NULL").join(before, ["user_id", "slice"])
    found = found.select("order_id", "user_id", F.coalesce("hit", "before").alias("hit"))
    undated = orders.where(~dated).select("order_id", F.col("member_id").alias("user_id"), F.lit(None).cast(hits.schema["hit"].dataType).alias("hit"))
    return found.unionByName(undated).select("order_id", "user_id", "hit.*", page_type(F.col("hit.loc_url")).alias("page_type"))


def time_to_next_order(orders: DataFrame, as_of) -> DataFrame:
    """How many days buyers take to order again: a survival curve in which those still waiting count.

    An order is a buyer's order number, dated by its first finish.  Returns per
    number of ``days`` the waits ``at_risk`` (of at least that length), the ``orders`` that
    ended one, and the estimated share still ``waiting`` after it.
    """
    known = orders.where("member_id IS NOT NULL AND order_sn IS NOT NULL AND finish_time IS NOT NULL")
    dated = known.groupBy("member_id", "order_sn").agg(F.min("finish_time").alias("first"))
    # A row per buyer and day, however many orders a buyer has.
    days = dated.groupBy("member_id", utc_date_of_epoch(F.col("first")).alias("day")).agg(F.count("*").alias("n"))
    days = days.where(F.col("day") <= as_date(as_of))
    following = F.lead("day").over(Window.partitionBy("member_id").orderBy("day"))
    last = F.datediff(F.coalesce(following, as_date(as_of)), "day")
    # All orders of a day but the last wait no day for the next.
    same_day = F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("waits"), F.lit(True).alias("ended"))
    waits = days.select("n", F.struct(last.alias("days"), F.lit(1).cast("bigint").alias("waits"), following.isNotNull().alias("ended")).alias("last"))
    counted = waits.select(F.explode(F.array(same_day, "last")).alias("w")).groupBy("w.days").agg(
        F.sum("w.waits").alias("waits"), F.sum(F.when(F.col("w.ended"), F.col("w.waits")).otherwise(0)).alias("orders")
    )
    # One row per length of a wait is put in order: at most as many as the shop has days.
    longest_first, shortest_first = Window.orderBy(F.desc("days")), Window.orderBy("days")
    risk = counted.select("days", F.sum("waits").over(longest_first).alias("at_risk"), "orders").where("orders > 0")
    return risk.select("*", F.product(1 - F.col("orders") / F.col("at_risk")).over(shortest_first).alias("waiting"))


def _linked_hits(orders: DataFrame, logs: DataFrame, hours: int) -> DataFrame:
    """Hits that an order of their visitor follows within ``hours``, each with the next hit of every page type.

    (user_id, log_id, page, at, ordered, next): ``ordered`` is when the next order finished, and
    ``next`` lists such hits as (log_id, page, ordered).

    Time is cut into slices of that length.  What follows a hit soon enough is in its own slice or the next,
    so every hit is put in order with two slices, and a busy visitor's are spread over tasks.
    """
    length = F.lit(hours * 3600 * _MICROS)
    hits = visitor_hits(logs, F.unix_micros("log_time").alias("at"), page_type(F.col("loc_url")).alias("page")).where("page IS NOT NULL")
    ends = orders.where("member_id IS NOT NULL AND finish_time IS NOT NULL").select(
        F.col("member_id").alias("user_id"), (F.col("finish_time") * _MICROS).alias("at")
    )
    both = hits.unionByName(ends.distinct(), allowMissingColumns=True)
    own = F.floor(F.col("at") / length)
    sliced = both.select("*", F.explode(F.array(own, own - 1)).alias("slice"))
    # Latest first, so that what comes later is a running value; an order comes after the hits of its instant.
    order = Window.partitionBy("user_id", "slice").orderBy(F.desc("at"), F.col("log_id").isNotNull(), F.desc("log_id"))
    later = order.rowsBetween(Window.unboundedPreceding, -1)
    ordered = sliced.withColumn("ordered", F.last(F.when(F.col("log_id").isNull(), F.col("at")), ignorenulls=True).over(later))
    near = F.col("log_id").isNotNull() & (F.col("ordered") - F.col("at") <= length)
    hit = F.when(near, F.struct("log_id", "page", "ordered"))
    following = [F.last(F.when(F.col("page") == kind, hit), ignorenulls=True).over(later) for kind, _ in L.PAGE_TYPES]
    linked = ordered.select("*", near.alias("near"), F.array_compact(F.array(*following)).alias("next"))
    return linked.where(F.col("near") & (F.col("slice") == own)).select("user_id", "log_id", "page", "at", "ordered", "next")


def paths_to_order(orders: DataFrame, logs: DataFrame, hours: int = 24, least_buyers: int = 2, least_share: float = 0.05) -> DataFrame:
    """Page paths that many buyers follow in the ``hours`` before an order, whatever else they open in between.

    A path names two or more page types, none twice in a row.  ``share`` is that of the buyers
    with any typed page in that time.

    Paths grow by a page at a time, and only those of enough buyers grow on.  A path that ends at a hit is
    kept with its latest start alone, which is in time for an order if any start is.  So the work follows the hits
    before orders, and no hit is copied for each of its buyer's orders.
    """
    hits = reliable_checkpoint(_linked_hits(orders, logs, hours))
    visitors = hits.select("user_id").distinct().count()
    links = hits.select("log_id", "next")
    grown = hits.select("user_id", "log_id", F.col("page").alias("path"), "page", F.col("at").alias("start"))
    found = None
    while True:
        buyers = grown.select("path", "user_id").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("buyers"))
        share = F.try_divide(F.col("buyers"), F.lit(visitors))
        common = reliable_checkpoint(buyers.select("path", "buyers", share.alias("share")).where((F.col("buyers") >= least_buyers) & (F.col("share") >= least_share)))
        # The first turn finds single pages, which are no paths yet.
        found = common.limit(0) if found is None else found.unionByName(common)
        if common.isEmpty():
            return found
        steps = grown.join(common.select("path"), "path", "left_semi").join(links, "log_id")
        steps = steps.select("user_id", "path", F.col("page").alias("last"), "start", F.explode("next").alias("to"))
        in_time = F.col("to.ordered") - F.col("start") <= hours * 3600 * _MICROS
        steps = steps.where((F.col("to.page") != F.col("last")) & in_time)
        path = F.concat_ws(">", "path", "to.page").alias("path")
        grown = reliable_checkpoint(steps.groupBy("user_id", "to.log_id", path, "to.page").agg(F.max("start").alias("start")))


def page_moves(logs: DataFrame, idle_minutes: int = 30, slice_hours: int = 24) -> DataFrame:
    """(page, to, moves): how often visitors opened another page next, without ``idle_minutes`` between the two.

    A page is an address without what follows ``?`` or ``#``.  Every page that was opened by a known
    visitor has a row with a null ``to``, which counts the times it ended a visit or was opened again.
    """
    idle, length = idle_minutes * 60 * _MICROS, F.lit(slice_hours * 3600 * _MICROS)
    page = F.regexp_extract("loc_url", "^[^?#]+", 0)
    hits = visitor_hits(logs, F.unix_micros("log_time").alias("at"), page.alias("page")).where("page != ''")
    # The first hits of a slice of time are also put in order after those of the slice before.
    own = F.floor(F.col("at") / length)
    earlier = F.when(F.col("at") - own * length <= idle, own - 1)
    sliced = hits.select("*", F.explode(F.array_compact(F.array(own, earlier))).alias("slice"))
    following = F.lead(F.struct("page", "at")).over(Window.partitionBy("user_id", "slice").orderBy("at", "log_id"))
    moved = (F.col("next.page") != F.col("page")) & (F.col("next.at") - F.col("at") <= idle)
    steps = sliced.withColumn("next", following).where(F.col("slice") == own)
    counted = steps.groupBy("page", F.when(moved, F.col("next.page")).alias("to")).agg(F.count(F.lit(1)).alias("moves"))
    none = steps.select("page", F.lit(None).cast("string").alias("to"), F.lit(0).cast("bigint").alias("moves")).distinct()
    return counted.unionByName(none).groupBy("page", "to").agg(F.sum("moves").alias("moves"))


def page_importance(logs: DataFrame, follow: float = 0.85, precision: float = 1e-6) -> DataFrame:
    """(page, importance): where somebody is found who moves as visitors do and now and then starts afresh on any page.

    With the chance ``follow`` they move on as visitors of the page did, else, and from pages that nobody
    left for another, they open any page.  Importances add up to 1; all their errors together stay below ``precision``.

    Each step passes importance along all moves and deals out the rest evenly, until little changes.
    """
    moves = reliable_checkpoint(page_moves(logs))
    left = moves.where("to IS NOT NULL")
    total = left.groupBy("page").agg(F.sum("moves").alias("total"))
    links = reliable_checkpoint(left.join(total, "page").select("page", "to", (F.col("moves") / F.col("total") * follow).alias("share")))
    pages = moves.where("to IS NULL").select("page")
    count = pages.count()
    held = pages.withColumn("importance", F.lit(1 / max(count, 1)))
    change = 1.0 if count else 0.0
    # What changed in a step bounds what all later ones can change.
    while change * follow > precision * (1 - follow):
        passed = held.join(links, "page").select(F.col("to").alias("page"), (F.col("importance") * F.col("share")).alias("passed"))
        before = held.select("page", F.lit(0.0).alias("passed"), F.col("importance").alias("before"))
        dealt = before.unionByName(passed, allowMissingColumns=True).groupBy("page")
        dealt = reliable_checkpoint(dealt.agg(F.sum("passed").alias("passed"), F.max("before").alias("before")))
        rest = (1 - dealt.agg(F.sum("passed")).first()[0]) / count
        now = F.col("passed") + F.lit(rest)
        change = dealt.agg(F.sum(F.abs(now - F.col("before")))).first()[0]
        held = dealt.select("page", now.alias("importance"))
    return held
