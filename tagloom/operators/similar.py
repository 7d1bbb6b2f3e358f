"""Buyers who bought much the same products."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.operators.ids import reliable_checkpoint


#: Sets of fewer items than this are looked up by two of their items, larger ones by one.
_MANY = 32
#: Longs in the sketch of a large set.
_SKETCH = 8


def _size_step(size: Column) -> Column:
    """The smallest size with the same first three bits; sizes below 8 are their own."""
    low_bits = F.greatest(F.length(F.bin(size)) - 3, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", size, low_bits), low_bits)


def _sketch(marks: Column) -> list[Column]:
    """Bits that say which ``marks`` a set has an odd number of times; two sets differ in no more bits than items."""
    flip = lambda i: lambda bits, mark: F.when(
        F.call_function("shiftright", mark, F.lit(6)) == i, bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), mark))
    ).otherwise(bits)
    return [F.aggregate(marks, F.lit(0).cast("bigint"), flip(i)) for i in range(_SKETCH)]


def _alike_at_first(sets: DataFrame, least: float) -> DataFrame:
    """Pairs (id_a, id_b) of ``sets`` (id, items, size) that may have that similarity; see ``_similar_sets``."""
    # Least number of shared items for two sizes; rounding must not ask for one more.
    share = lambda a, b: (a + b) * F.lit(least / (1 + least)) - F.lit(1e-9)
    need = lambda a, b: F.ceil(share(a, b)).cast("int")
    size = F.col("size")
    size_class = lambda n: F.when(need(n, n) < 2, 1).when(n < _MANY, 2).otherwise(_size_step(n))
    by = F.when(F.col("class") == 2, 2).otherwise(1)
    bits = [f"bits{i}" for i in range(_SKETCH)]

    # Two longs are enough for smaller sets; folded, the sketch is one of fewer marks.
    fold = lambda i: reduce(Column.bitwiseXOR, map(F.col, bits[i::2])) if i < 2 else F.lit(0).cast("bigint")
    folded = [F.when(F.col("class") <= 2, fold(i)).otherwise(F.col(n)).alias(n) for i, n in enumerate(bits)]

    def looked_up(kept: DataFrame, count: Column) -> DataFrame:
        """A row per item, or two items, among the first ``count``; no more than ``possible`` items can be shared if these are the first that are."""
        last = kept.select("id", "size", "class", *folded, F.slice("items", 1, count).alias("first"), F.posexplode(F.slice("items", 1, count)).alias("place", "item"))
        earlier = F.when(by == 2, F.slice("first", 1, F.col("place"))).otherwise(F.array(F.lit(None)))
        both = last.select("id", "size", "class", *bits, "place", "item", F.explode(earlier).alias("earlier"))
        possible = (size - F.col("place") + by - 1).alias("possible")
        return both.select("id", "size", *bits, possible, F.xxhash64("class", "item", "earlier").alias("key"))

    marked = sets.select("id", "items", "size", F.transform("items", lambda i: F.pmod(F.xxhash64(i), F.lit(64 * _SKETCH)).cast("int")).alias("marks"))
    sketched = reliable_checkpoint(marked.select("id", "items", "size", *[F.coalesce(c, F.lit(0)).alias(n) for n, c in zip(bits, _sketch(F.col("marks")))]))
    smaller = looked_up(sketched.withColumn("class", size_class(size)), size - need(size, size) + by)

    smallest = F.greatest(F.ceil(size * F.lit(least) - F.lit(1e-9)).cast("int"), F.lit(1))
    step = F.greatest(F.call_function("shiftright", _size_step(smallest), F.lit(3)), F.lit(1))
    classes = F.array_distinct(F.transform(F.sequence(_size_step(smallest), size, step), size_class))
    larger = sketched.withColumn("smallest", smallest).withColumn("class", F.explode(classes))
    larger = looked_up(larger, size - need(size, F.greatest("class", "smallest")) + by)

    size_a, size_b = F.col("a.size"), F.col("b.size")
    differing = reduce(add, (F.bit_count(F.col(f"a.{n}").bitwiseXOR(F.col(f"b.{n}"))) for n in bits))
    met = larger.alias("a").join(
        smaller.alias("b"),
        (F.col("a.key") == F.col("b.key"))
        & ((size_a > size_b) | ((size_a == size_b) & (F.col("a.id") > F.col("b.id"))))
        & (F.least("a.possible", "b.possible") >= share(size_a, size_b))
        & (differing + 2 * share(size_a, size_b) <= size_a + size_b),
    )
    return met.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct()


def _similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """(a, b, shared, similarity) of any two ``sets`` (basket, items, size) with at least that similarity.

    Sets that are similar enough share some of their first few items, as all
    list their items in the same order, rarest first.  How many count as few follows
    from both sizes, so a set is looked up once per class of sizes that its partner may have.
    Where the smaller set has less than ``_MANY`` items, two of the first few must be shared, which chance
    rarely brings about however many buyers there are.  Larger sets have too many such twos: they
    meet on one item.  A sketch of each set tells most of the unlike ones apart before any pair is kept.
    No pair is lost.
    """
    numbered = sets.withColumn("id", F.monotonically_increasing_id())
    pairs = _alike_at_first(numbered, least)
    left = numbered.select(F.col("id").alias("id_a"), F.col("basket").alias("a"), F.col("items").alias("items_a"))
    right = numbered.select(F.col("id").alias("id_b"), F.col("basket").alias("b"), F.col("items").alias("items_b"))
    both = pairs.join(left, "id_a").join(right, "id_b").withColumn("shared", F.size(F.array_intersect("items_a", "items_b")))
    alike = F.col("shared") / (F.size("items_a") + F.size("items_b") - F.col("shared"))
    return both.select("a", "b", "shared", alike.alias("similarity")).where(F.col("similarity") >= least)


def similar_buyers(orders: DataFrame, lines: DataFrame, least: float = 0.5, most: int = 10) -> DataFrame:
    """For each buyer the ``most`` others with the most similar purchases; of equally similar ones any may be listed.

    Similarity is the share of products that both bought among those that either did;
    below ``least`` nobody is listed.  Repeated orders and lines change nothing.

    Buyers of exactly the same products are compared as one.  Such a group lists no more than
    ``most + 1`` candidates, enough for each of its buyers to leave out themselves, so a
    product that is all that millions of people bought costs one row per buyer.
    """
    numbers = orders.where("member_id IS NOT NULL AND order_sn IS NOT NULL").select(F.col("member_id").alias("user_id"), "order_sn").distinct()
    sold = lines.where("c_order_sn IS NOT NULL AND product_id IS NOT NULL").select("c_order_sn", "product_id").distinct()
    bought = numbers.join(sold, F.col("order_sn") == F.col("c_order_sn")).select("user_id", "product_id").distinct()
    bought = reliable_checkpoint(bought)
    rarity = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    listed = F.array_sort(F.collect_list(F.struct("buyers", "product_id")))["product_id"]
    buyers = bought.join(rarity, "product_id").groupBy("user_id").agg(listed.alias("items"))
    buyers = reliable_checkpoint(buyers.select("user_id", "items", F.md5(F.array_join("items", ",")).alias("basket")))

    sets = buyers.groupBy("basket").agg(F.any_value("items").alias("items")).withColumn("size", F.size("items"))
    sets = reliable_checkpoint(sets)
    first = Window.partitionBy("basket").orderBy("user_id")
    members = buyers.select("basket", "user_id", F.row_number().over(first).alias("place")).where(F.col("place") <= most + 1)

    pairs = reliable_checkpoint(_similar_sets(sets, least))
    ways = F.array(F.struct(F.col("a").alias("basket"), F.col("b").alias("other")), F.struct(F.col("b").alias("basket"), F.col("a").alias("other")))
    near = pairs.select(F.explode(ways).alias("way"), "shared", "similarity").select("way.*", "shared", "similarity")
    best = Window.partitionBy("basket").orderBy(F.desc("similarity"), "other")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most).drop("place")
    same = sets.select("basket", F.col("basket").alias("other"), F.col("size").alias("shared"), F.lit(1.0).alias("similarity"))

    found = near.unionByName(same).join(members.select(F.col("basket").alias("other"), F.col("user_id").alias("similar_id")), "other")
    # At most (most + 1) squared rows per group.
    candidate = F.struct((-F.col("similarity")).alias("order"), "similar_id", F.col("shared").cast("bigint").alias("shared"), "similarity")
    candidates = found.groupBy("basket").agg(F.slice(F.array_sort(F.collect_list(candidate)), 1, most + 1).alias("candidates"))
    others = F.filter("candidates", lambda c: c["similar_id"] != F.col("user_id"))
    chosen = buyers.select("user_id", "basket").join(candidates, "basket").select("user_id", F.explode(F.slice(others, 1, most)).alias("c"))
    return chosen.select("user_id", "c.similar_id", "c.shared", "c.similarity")
