"""Continuous versions of the log and order tags, built on Structured Streaming.

Each job reads its source as a stream in arrival order and keeps its running
aggregates in Spark's checkpointed state store.  Re-delivered hits are
dropped by ``log_id``, however late a copy or an original arrives: there is no
watermark, so one hit with a wrong clock cannot shut out the others.  The
ids of all counted hits stay in the state store; run large streams with the
RocksDB provider, which keeps them on disk.

Aggregates run in update mode.  Every micro-batch appends the changed keys
(with their full current values) to a merge-on-read result table (see
``StreamJob``), so replaying a batch after a failure writes the same values
again and changes nothing.  A stop and restart resumes from the
checkpoint, with no hit lost or counted twice.  ``run`` drains what has
arrived (``availableNow``) and returns the result table.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions import labels as L
from tagloom.functions.times import epoch_seconds, utc_date
from tagloom.operators import orders, weblogs
from tagloom.plans.profile import commit_refresh, commit_to_received, received_profile
from tagloom.plans.settings import as_of as run_as_of
from tagloom.sources.store import Store, path_key
from tagloom.streaming.source import read_stream

COMPACT_EVERY = 16
_BATCH = "_batch"
# Bump when a job's state layout changes, so old checkpoints are not resumed.
STATE_VERSION = "8"


class StreamJob:
    """A streaming aggregate with a checkpoint and a merge-on-read result table in the store.

    Each micro-batch appends only the keys it changed, tagged with its batch
    id, as a new committed version under ``changes/batch=<id>``; a replayed
    batch writes identical rows again, so replays are harmless.  The result
    is the newest row per key over the latest compacted base and the changes
    after it.  Every ``compact_every`` batches the result is written as a new
    base, which bounds both the files a reader opens and the rows per key.
    Per-batch work is therefore proportional to the batch, not to the table.
    """

    def __init__(self, spark: SparkSession, data_dir: str, name: str, keys: list[str], compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.store = Store(spark)
        self.keys = keys
        self.compact_every = compact_every
        self.base = ("streams", name, f"{path_key(data_dir)}-s{STATE_VERSION}")
        self.checkpoint = self.store.table_dir(*self.base, "checkpoint")
        # Versions written by this object: those that the latest base replaced, and those in use.
        self._replaced: list[str] = []
        self._current: list[str] = []

    def _numbered(self, part: str, after: int = -1) -> Iterator[tuple[int, str]]:
        """(number, committed version path) of each ``part/<name>=<number>`` folder above ``after``, highest first.

        Folders up to ``after`` and those a caller does not get to are listed by name but not opened.
        """
        names = [c for c in self.store._children(self.store.table_dir(*self.base, part)) if "=" in c]
        for number, child in sorted(((int(c.split("=", 1)[1]), c) for c in names), reverse=True):
            if number <= after:
                return
            version = self.store.latest(*self.base, part, child)
            if version is not None:
                yield number, version

    def _rows(self) -> DataFrame | None:
        upto, path = next(self._numbered("base"), (-1, None))
        parts = [self.store.read(path)] if path else []
        changes = [path for _, path in self._numbered("changes", upto)]
        if changes:
            parts.append(self.spark.read.parquet(*changes))
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        newest = F.row_number().over(Window.partitionBy(*self.keys).orderBy(F.col(_BATCH).desc()))
        return rows.withColumn("_newest", newest).where(F.col("_newest") == 1).drop("_newest")

    def result(self) -> DataFrame | None:
        rows = self._rows()
        return None if rows is None else rows.drop(_BATCH)

    def compact(self, upto: int) -> None:
        """Write the result as a new base, and remove what this run wrote and the base before already replaced.

        What the new base replaces stays until the next one, for readers that have just begun.
        """
        rows = self._rows()
        if rows is None:
            return
        path = self.store.write(rows, *self.base, "base", f"upto={upto:012d}")
        for old in self._replaced:
            self.store.discard(old)
        self._replaced, self._current = self._current, [path]

    def _merge_batch(self, changed: DataFrame, batch_id: int) -> None:
        rows = changed.withColumn(_BATCH, F.lit(batch_id))
        self._current.append(self.store.write(rows, *self.base, "changes", f"batch={batch_id:012d}"))
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def run(self, aggregate: DataFrame, output_mode: str = "update") -> DataFrame | None:
        query = (
            aggregate.writeStream.outputMode(output_mode)
            .foreachBatch(self._merge_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.result()


def _hits(spark: SparkSession, data_dir: str, max_files: int | None, where=None) -> DataFrame:
    """Hits from the stream, each ``log_id`` once.

    ``where`` is applied before the de-duplication: copies are identical rows,
    so filtering first gives the same result and keeps only counted hits in state.
    """
    raw = read_stream(spark, data_dir, "web_logs", max_files)
    if where is not None:
        raw = raw.where(where)
    return raw.dropDuplicates(["log_id"])


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def stream_web_logs_dedup(
    spark: SparkSession,
    data_dir: str,
    max_files: int | None = None,
    writers_per_day: int = 4,
) -> DataFrame:
    """Land each distinct hit once, appended to the hit table partitioned by UTC date.

    The file sink's commit log makes appends exactly-once across restarts.
    Before the sink, rows are clustered on (day, hash bucket of log_id): each
    day of a micro-batch is written by ``writers_per_day`` tasks, so a batch
    of a few days still spreads over several writers, and a day gets that
    many files instead of one per task.
    """
    store = Store(spark)
    base = ("streams", "web_logs_dedup", f"{path_key(data_dir)}-s{STATE_VERSION}")
    out = store.table_dir(*base, "hits")
    landed = (
        _hits(spark, data_dir, max_files)
        .select("log_id", "global_user_id", "loc_url", "log_time", utc_date(F.col("log_time")).alias("log_date"))
        .repartition("log_date", F.pmod(F.xxhash64("log_id"), F.lit(writers_per_day)))
    )
    query = (
        landed.writeStream.format("parquet")
        .partitionBy("log_date")
        .option("checkpointLocation", store.table_dir(*base, "checkpoint"))
        .option("path", out)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out).select("log_id", "global_user_id", "loc_url", "log_time", "log_date")


def stream_browse_pages(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Distinct (visitor, page type) pairs; copies and late hits cannot change a distinct set."""
    job = StreamJob(spark, data_dir, "browse_pages", ["user_id", "page_type"])
    pairs = (
        read_stream(spark, data_dir, "web_logs", max_files)
        .where(F.col("global_user_id").isNotNull())
        .select(F.col("global_user_id").alias("user_id"), weblogs.page_type(F.col("loc_url")).alias("page_type"))
        .where(F.col("page_type").isNotNull())
        .dropDuplicates(["user_id", "page_type"])
    )
    found = job.run(pairs, "append")
    return found if found is not None else _empty(spark, "user_id bigint, page_type string")


def stream_product_view_ratings(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Views per (visitor, product), upserted into the ratings table as counts change."""
    job = StreamJob(spark, data_dir, "product_view_ratings", ["user_id", "product_id"])
    product = weblogs.product_id_of_url(F.col("loc_url"))
    views = (
        _hits(spark, data_dir, max_files, F.col("global_user_id").isNotNull() & product.isNotNull())
        .select(F.col("global_user_id").alias("user_id"), product.alias("product_id"))
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("rating"))
    )
    found = job.run(views)
    return found if found is not None else _empty(spark, "user_id bigint, product_id int, rating bigint")


def stream_browse_duration(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Duration band per (visitor, UTC day); a late hit updates its own day's band.

    Days are one-day windows aligned to UTC midnight.
    """
    job = StreamJob(spark, data_dir, "browse_duration", ["user_id", "log_date"])
    sec = epoch_seconds(F.col("log_time"))
    days = (
        _hits(spark, data_dir, max_files, F.col("global_user_id").isNotNull())
        .groupBy(F.col("global_user_id").alias("user_id"), F.window("log_time", "1 day").alias("day"))
        .agg(F.count(F.lit(1)).alias("hits"), F.min(sec).alias("first_second"), F.max(sec).alias("last_second"))
        .select("user_id", utc_date(F.col("day.start")).alias("log_date"), "hits", "first_second", "last_second")
    )
    found = job.run(days)
    if found is None:
        return _empty(spark, "user_id bigint, log_date date, duration string")
    band = weblogs.browse_duration_band(F.col("first_second"), F.col("last_second"), F.col("hits"))
    return found.select("user_id", "log_date", band.alias("duration"))


def _visitor_span(hits: DataFrame, extra_keys: list) -> DataFrame:
    day = utc_date(F.col("log_time"))
    return hits.groupBy(F.col("global_user_id").alias("user_id"), *extra_keys).agg(
        F.count(F.lit(1)).alias("hits"), F.min(day).alias("first_day"), F.max(day).alias("last_day")
    )


def stream_login_frequency(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Login-page use band per (visitor, login page)."""
    job = StreamJob(spark, data_dir, "login_frequency", ["user_id", "url"])
    hits = _hits(
        spark, data_dir, max_files, F.col("global_user_id").isNotNull() & F.col("loc_url").endswith(L.LOGIN_PAGE_SUFFIX)
    )
    found = job.run(_visitor_span(hits, [F.col("loc_url").alias("url")]))
    if found is None:
        return _empty(spark, "user_id bigint, url string, band string")
    band = weblogs.login_frequency_band(F.col("hits"), F.col("first_day"), F.col("last_day"))
    return found.select("user_id", "url", band.alias("band"))


def stream_browse_frequency(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Visit-rate band per visitor."""
    job = StreamJob(spark, data_dir, "browse_frequency", ["user_id"])
    hits = _hits(spark, data_dir, max_files, F.col("global_user_id").isNotNull())
    found = job.run(_visitor_span(hits, []))
    if found is None:
        return _empty(spark, "user_id bigint, frequency string")
    band = weblogs.browse_frequency_band(F.col("hits"), F.datediff("last_day", "first_day"))
    return found.select("user_id", band.alias("frequency"))


ORDER_TAGS = (
    "user_id bigint, avg_order_amount string, max_order_amount string, payment_code string, "
    "consumption_cycle string, n bigint"
)
VISITOR_TAGS = (
    "user_id bigint, browse_frequency string, browse_pages array<string>, browse_duration string, "
    "login_url string, login_frequency string"
)


def _order_tags(spark: SparkSession, data_dir: str, day: str, job_name: str, max_files: int | None) -> DataFrame:
    """Order tags of every buyer so far; each micro-batch updates the measures of buyers whose orders changed."""
    job = StreamJob(spark, data_dir, job_name, ["user_id"])
    summary = orders.buyer_summary_in_one_aggregate(read_stream(spark, data_dir, "shop_orders", max_files))
    found = job.run(summary)
    # Bands that depend on the date are derived from the stored measures.
    return _empty(spark, ORDER_TAGS) if found is None else orders.order_tags_from_summary(found, day)


def stream_order_tags(spark: SparkSession, data_dir: str, as_of=None, max_files: int | None = None) -> DataFrame:
    """Order tags of every buyer, kept current as order records arrive, and merged into the stored profile.

    The merge into the profile covers all buyers, so a run that stopped before
    it is made good by the next one.
    """
    day = run_as_of(spark, as_of)
    tags = _order_tags(spark, data_dir, day, "shop_orders", max_files)
    commit_refresh(spark, data_dir, "stream_order_tags", tags.drop("n"), day)
    return tags


def _visitor_tags(spark: SparkSession, data_dir: str, job_name: str, max_files: int | None) -> DataFrame:
    """All visitor tags so far, from a running row per visitor, day and login page."""
    job = StreamJob(spark, data_dir, job_name, ["user_id", "log_date", "login_url"])
    hits = _hits(spark, data_dir, max_files, F.col("global_user_id").isNotNull())
    found = job.run(weblogs.visits_of(hits.select(F.col("global_user_id").alias("user_id"), *weblogs.visit_columns())))
    return _empty(spark, VISITOR_TAGS) if found is None else weblogs.weblog_tags_from_visits(found)


def stream_profile_refresh(spark: SparkSession, data_dir: str, as_of=None, max_files: int | None = None) -> DataFrame:
    """Keep the order and visitor tags of the stored profile current while orders and page hits arrive.

    Returns the received profile with these tags.  There, users without orders or
    hits have none of the tags that come from them, but for the consumption cycle,
    which stays as received.
    """
    day = run_as_of(spark, as_of)
    order_tags = _order_tags(spark, data_dir, day, "profile_orders", max_files).drop("n")
    visitor_tags = _visitor_tags(spark, data_dir, "profile_visits", max_files).drop("login_url")
    shown = commit_to_received(spark, data_dir, {"stream_orders": order_tags, "stream_visits": visitor_tags}, day)
    received = [c for c in received_profile(spark, data_dir).columns if c != "updated_at"]
    fresh = [c for c in [*order_tags.columns, *visitor_tags.columns] if c not in received]
    return shown.select(*received, *fresh, "updated_at")
