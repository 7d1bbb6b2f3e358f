"""Jobs that follow up on tags, segments and recommendations, and on how the shop is used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions import labels as L
from tagloom.functions.times import epoch_seconds, utc_midnight
from tagloom.operators import accounts, attributes, audiences, journeys, orders, products, propensity, recommend, similar, weblogs
from tagloom.operators.ids import reliable_checkpoint
from tagloom.plans import mining, reports
from tagloom.plans.settings import as_of as run_as_of
from tagloom.sources import catalog as src
from tagloom.sources.store import Store, path_key

BACKTEST_CUTOFF = "2024-04-01"
SEGMENTS = ("high_spend_men", "frequent_leo_women")


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts of the same person, linked by a shared email address, phone number or messenger id."""
    return accounts.linked_accounts(src.users(spark, data_dir))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's visits: runs of page hits without half an hour of idling between them."""
    return weblogs.visit_sessions(src.web_logs(spark, data_dir))


def view_purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the visitors who viewed its page and how many of them then bought it."""
    return products.view_purchase_conversion(
        src.web_logs(spark, data_dir), src.orders(spark, data_dir), src.order_goods(spark, data_dir)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often bought in the same order as each product."""
    return products.products_bought_together(src.order_goods(spark, data_dir))


def segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that joined or left each preset segment since the received membership list."""
    current = reports.segment_high_spend_men(spark, data_dir).select(F.lit(SEGMENTS[0]).alias("segment"), "user_id")
    current = current.union(
        reports.segment_frequent_leo_women(spark, data_dir).select(F.lit(SEGMENTS[1]).alias("segment"), "user_id")
    )
    stored = src.segment_members(spark, data_dir).where(F.col("segment").isin(*SEGMENTS)).select("segment", "user_id")
    both = current.withColumn("now", F.lit(True)).union(stored.withColumn("now", F.lit(False)))
    sides = both.groupBy("segment", "user_id").agg(F.bool_and("now").alias("joined"), F.bool_or("now").alias("member"))
    return sides.where("joined OR NOT member").select(
        "segment", "user_id", F.when(F.col("joined"), "joined").otherwise("left").alias("change")
    )


def spending_power_distribution(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Buyers per spending-power tier and RFM score, next to the tiers of the received profile.

    Each as-of date keeps its own table in the store; a rerun replaces it.
    """
    day = run_as_of(spark, as_of)
    scores = [str(s) for s in range(1, 6)]
    wanted = {"tier": L.SPENDING_TIERS, "r": scores, "f": scores, "m": scores}
    # Every value is listed, also where nobody has it: 26 rows that say zero.
    grid = spark.createDataFrame(
        [(m, v, 0, 0 if m == "tier" else None) for m, values in wanted.items() for v in [*values, None]],
        "measure string, value string, n bigint, n_stored bigint",
    )
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("string").alias("value")) for m in wanted])
    buyers = mining.tag_spending_power(spark, data_dir, day).groupBy("tier", "r", "f", "m").agg(F.count("*").alias("n"))
    counted = buyers.select(F.explode(measures).alias("x"), "n").select("x.*", "n", F.lit(None).cast("bigint").alias("n_stored"))
    tier = F.when(F.col("spending_power").isin(L.SPENDING_TIERS), F.col("spending_power"))
    stored = src.profile_tags(spark, data_dir).groupBy(tier.alias("value")).agg(F.count("*").alias("n_stored"))
    stored = stored.select(F.lit("tier").alias("measure"), "value", F.lit(0).cast("bigint").alias("n"), "n_stored")
    found = grid.union(counted).union(stored).groupBy("measure", "value")
    store = Store(spark)
    made = found.agg(F.sum("n").alias("n"), F.sum("n_stored").alias("n_stored"))
    return store.read(store.write(made, "reports", "spending_power", path_key(data_dir), f"as_of={day}"))


def category_coverage(unseen: DataFrame, buyers: int) -> DataFrame:
    """Buyers per recommended category, and in the row without a category all who have a recommendation.

    ``unseen`` holds a list of category ids as text per buyer; ``buyers`` is what shares refer to.
    """
    # Each list counts once for every category in it and once for none in particular.
    ids = F.concat(F.array(F.lit(None).cast("string")), F.split("categories", ",")).cast("array<int>")
    counts = unseen.select(F.explode(ids).alias("category_id")).groupBy("category_id").agg(F.count("*").alias("n"))
    none = unseen.sparkSession.createDataFrame([(None, 0)], "category_id int, n bigint")
    totals = counts.union(none).groupBy("category_id").agg(F.sum("n").alias("buyers"))
    # One row per category of the shop is put in order, however many buyers there are.
    place = F.row_number().over(Window.orderBy(F.col("category_id").isNull(), F.desc("buyers"), "category_id"))
    return totals.select(
        "category_id",
        "buyers",
        F.try_divide("buyers", F.lit(buyers)).alias("share"),
        F.when(F.col("category_id").isNotNull(), place).alias("rank"),
    )


def category_recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of buyers with an unseen recommended category, and how often each category is recommended."""
    buyers = src.orders(spark, data_dir).agg(F.count_distinct("member_id")).first()[0]
    return category_coverage(mining.unseen_recommendations(spark, data_dir), buyers)


def recommendation_backtest(spark: SparkSession, data_dir: str, cutoff: str = BACKTEST_CUTOFF) -> DataFrame:
    """Category recommendations made from orders before ``cutoff``, held against what buyers bought from then on.

    Tested are buyers from before who later bought a category new to them.  The
    row 'popular' shows what recommending the same ten best-selling categories to all would give.
    """
    later = F.col("finish_time") >= epoch_seconds(utc_midnight(cutoff))
    bought = orders.category_purchases(src.orders(spark, data_dir), src.order_goods(spark, data_dir))
    rated = reliable_checkpoint(
        bought.where("finish_time IS NOT NULL")
        .groupBy("user_id", "category_id")
        .agg(F.count_if(~later).alias("rating"), F.count_if(later).alias("later"))
    )
    past = rated.where("rating > 0").drop("later")
    targets = reliable_checkpoint(
        rated.where("rating = 0").select("user_id", "category_id").join(past, "user_id", "left_semi")
    )
    tested = targets.select("user_id").distinct()
    size = targets.agg(F.count_distinct("user_id").alias("buyers"), F.count("*").alias("bought")).first()

    best = past.groupBy("category_id").agg(F.sum("rating").alias("n")).orderBy(F.desc("n"), "category_id")
    popular = [F.lit(row["category_id"]) for row in best.limit(mining.TOP_K).collect()]
    methods = {"model": None, "popular": None}
    if size["buyers"]:
        methods["model"] = recommend.top_items(mining.fit_category_model(past), mining.TOP_K).drop("rank")
        methods["popular"] = tested.select("user_id", F.explode(F.array(*popular)).alias("category_id"))
    rows = []
    for method, recommended in methods.items():
        n = hits = 0
        if recommended is not None:
            shown = recommend.unseen_items(recommended, past).join(tested, "user_id", "left_semi")
            found = shown.join(targets.withColumn("hit", F.lit(1)), ["user_id", "category_id"], "left")
            n, hits = found.agg(F.count("*"), F.count("hit")).first()
        rows.append((method, size["buyers"], size["bought"], n, hits))
    counts = spark.createDataFrame(rows, "method string, buyers bigint, bought bigint, recommended bigint, hits bigint")
    return counts.select(
        "*", F.try_divide("hits", "recommended").alias("precision"), F.try_divide("hits", "bought").alias("recall")
    )


def tagged_accounts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One row per account with all of its account, order and visitor tags."""
    day = run_as_of(spark, as_of)
    users = attributes.user_attribute_tags(src.users(spark, data_dir), day)
    buyers = orders.order_tags(src.orders(spark, data_dir), day)
    visitors = weblogs.weblog_tags(src.web_logs(spark, data_dir))
    return users.join(buyers, "user_id", "left").join(visitors, "user_id", "left")


def account_labels(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Bitmaps of the accounts that have each label of the reported tags, kept in the store to size audiences with.

    Browse duration is a tag of visits, not of accounts, and is left out.
    """
    tags = {**reports.ACCOUNT_TAGS, **reports.BUYER_TAGS, "browse_frequency": "browse_frequency"}
    store = Store(spark)
    return store.read(store.write(audiences.label_index(tagged_accounts(spark, data_dir, as_of), tags), "audiences", path_key(data_dir)))


def audience_overlap(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Accounts that any two tag labels have in common."""
    return audiences.label_overlaps(account_labels(spark, data_dir, as_of))


def revenue_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by payment code, age group and star sign, with all subtotals."""
    born = F.col("birthday")
    buyers = src.users(spark, data_dir).select("user_id", attributes.age_group(born).alias("age_group"), attributes.zodiac(born).alias("zodiac"))
    return audiences.revenue_by_audience(src.orders(spark, data_dir), buyers)


def last_page_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last page that each order's buyer opened before it."""
    return journeys.last_page_before_order(src.orders(spark, data_dir), src.web_logs(spark, data_dir))


def paths_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page paths that many buyers follow in the day before an order."""
    return journeys.paths_to_order(src.orders(spark, data_dir), src.web_logs(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How important each page is for getting around the shop, from visitors' moves between pages."""
    return journeys.page_importance(src.web_logs(spark, data_dir))


def similar_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each buyer the ten others who bought the most similar products."""
    return similar.similar_buyers(src.orders(spark, data_dir), src.order_goods(spark, data_dir))


def time_to_next_order(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How many days buyers take to order again, counting those still waiting."""
    return journeys.time_to_next_order(src.orders(spark, data_dir), run_as_of(spark, as_of))


def category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more categories that are often bought in one order."""
    return products.category_bundles(src.order_goods(spark, data_dir))


#: Tags that accounts are compared by, and those of them that a segment's own rule uses.  What tells
#: the birthday (age group and star sign) is left out for all segments.
LOOKALIKE_TAGS = (
    "gender job marriage nationality political_status login_daypart avg_order_amount max_order_amount payment_code "
    "consumption_cycle browse_frequency browse_duration login_frequency"
).split()
RULE_TAGS = {"high_spend_men": ["gender", "max_order_amount"], "frequent_leo_women": ["gender", "browse_frequency"]}


def segment_lookalikes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How much each account resembles the members of each preset segment, apart from the segment's own rule."""
    tagged = reliable_checkpoint(tagged_accounts(spark, data_dir, as_of).select("user_id", *LOOKALIKE_TAGS))
    members = {"high_spend_men": reports.segment_high_spend_men, "frequent_leo_women": reports.segment_frequent_leo_women}
    found = spark.createDataFrame([], "segment string, user_id bigint, member boolean, held_out boolean, score double")
    for name, segment in members.items():
        tags = [t for t in LOOKALIKE_TAGS if t not in RULE_TAGS[name]]
        alike = propensity.lookalikes(tagged, segment(spark, data_dir), tags)
        if alike is not None:
            found = found.union(alike.select(F.lit(name), "*"))
    return found


def churn_risk(spark: SparkSession, data_dir: str, as_of: str = BACKTEST_CUTOFF) -> DataFrame:
    """Each buyer's risk of not ordering again within 90 days, as of a day whose outcome is known by now."""
    return propensity.churn_risk(src.orders(spark, data_dir), src.web_logs(spark, data_dir), as_of)
