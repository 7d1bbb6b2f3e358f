"""Accounts that belong to the same person."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.operators.components import connected_components

CONTACTS = ("email", "mobile", "qq")


def _comparable(value: Column) -> Column:
    """Contact text without outer spaces and letter case; null where nothing is left."""
    folded = F.translate(F.trim(value), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(folded != "", folded)


def linked_accounts(users: DataFrame, contacts: tuple[str, ...] = CONTACTS) -> DataFrame:
    """Every account with the smallest account id of its person and that person's number of accounts.

    Accounts that share a contact are each linked to the smallest account among
    them, so a contact shared by many gives one link per account, not one per pair.
    """
    kinds = F.array(*[F.struct(F.lit(c).alias("kind"), _comparable(F.col(c)).alias("value")) for c in contacts])
    known = users.select("user_id", F.explode(kinds).alias("c")).select("user_id", "c.*").where("value IS NOT NULL")
    shared = known.groupBy("kind", "value").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last"))
    links = known.join(shared.where("first < last").drop("last"), ["kind", "value"])
    groups = connected_components(links, "user_id", "first").withColumnRenamed("node", "user_id")
    people = users.select("user_id").join(groups, "user_id", "left").select(
        "user_id", F.coalesce("component", "user_id").alias("person_id")
    )
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return people.join(sizes, "person_id").select("user_id", "person_id", "accounts")
