"""People behind visitor keys: one person often watches from several browsers and devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.components import components
from reelhouse.session import stored


def resolve_people(events: DataFrame, visitors: DataFrame) -> DataFrame:
    """Visitor keys with the person they belong to: keys that share an email, also through others, are one person.

    `person_id` is the least key of the person.  Emails compare without case and outer spaces; blank ones link nothing.
    Each key is linked to the least key of each of its emails, so an email shared by n keys gives n links, not n squared.
    """
    seen = events.select("visitor_key", "email").union(visitors.select("visitor_key", "email")).where("visitor_key <> ''")
    seen = stored(seen.select("visitor_key", F.lower(F.trim("email")).alias("email")).distinct())
    with_email = seen.where("email <> ''")
    least = with_email.groupBy("email").agg(F.min("visitor_key").alias("b"))
    people = components(with_email.join(least, "email").select(F.col("visitor_key").alias("a"), "b"))
    keys = seen.select("visitor_key").distinct().join(people.withColumnRenamed("node", "visitor_key"), "visitor_key", "left")
    keys = keys.select("visitor_key", F.coalesce("component", "visitor_key").alias("person_id"))
    sizes = keys.groupBy("person_id").agg(F.count(F.lit(1)).alias("key_count"))
    return keys.join(sizes, "person_id").select("visitor_key", "person_id", "key_count")
