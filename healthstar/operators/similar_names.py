"""Find restaurants registered under several ids: nearly equal names at the same place.

Names of one place are compared by edit distance without comparing all of them. If two names differ
in at most k characters and the shorter one is cut into k + 1 parts, one of the parts is unchanged in the
longer name, moved by k characters at most. So names meet only where they share such a part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.operators.components import connected_components
from healthstar.session import written

# The share of the longer name's characters that may differ, in percent.
MOST_CHANGED = 15

# Stand for a lost name.
NO_NAMES = ["nan", "unknown", ""]

PART = ["place", "shorter", "longer", "part_no", "part"]


def places(facts: DataFrame) -> DataFrame:
    """Rows (restaurant_id, place): the location with most of a restaurant's facts, of several the smallest."""
    counts = facts.groupBy("restaurant_id", "location_id").count()
    most = counts.groupBy("restaurant_id").agg(F.min(F.struct(-F.col("count"), "location_id")).alias("most"))
    return most.select("restaurant_id", F.col("most.location_id").alias("place"))


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs (place, a, b) of different names of one place that are nearly equal; ``names`` has rows (place, name)."""
    size, changes = F.length("name"), F.floor(F.col("longer") * MOST_CHANGED / 100).cast("int")
    begin = F.floor(F.col("part_no") * F.col("shorter") / (F.col("changes") + 1)).cast("int")
    end = F.floor((F.col("part_no") + 1) * F.col("shorter") / (F.col("changes") + 1)).cast("int")

    def parts(sized: DataFrame) -> DataFrame:
        """One row per part of the shorter name, for every pair of lengths that may match."""
        tried = sized.withColumn("changes", changes).where((F.col("changes") > 0) & (F.col("longer") - F.col("changes") <= F.col("shorter")))
        return tried.withColumn("part_no", F.explode(F.sequence(F.lit(0), "changes"))).withColumns({"begin": begin, "length": end - begin})

    longest = F.ceil(size * 100 / (100 - MOST_CHANGED)).cast("int") + 1
    short = parts(names.withColumns({"shorter": size, "longer": F.explode(F.sequence(size, longest))}))
    short = short.select("place", "shorter", "longer", "part_no", F.substring("name", F.col("begin") + 1, F.col("length")).alias("part"), F.col("name").alias("a"))

    least = size - F.floor(size * MOST_CHANGED / 100).cast("int")
    long = parts(names.withColumns({"longer": size, "shorter": F.explode(F.sequence(least, size))}))
    first, last = F.greatest(F.lit(0), F.col("begin") - F.col("changes")), F.least(F.col("longer") - F.col("length"), F.col("begin") + F.col("changes"))
    long = long.withColumn("at", F.explode(F.sequence(first, last)))
    long = long.select(*PART[:-1], F.substring("name", F.col("at") + 1, F.col("length")).alias("part"), F.col("name").alias("b"))

    # A name has many parts, which its table's size doesn't tell: left to itself, Spark would hold all of them in every task.
    met = short.hint("merge").join(long, PART).where((F.col("shorter") < F.col("longer")) | (F.col("a") < F.col("b")))
    near = F.levenshtein("a", "b") * 100 <= F.col("longer") * MOST_CHANGED
    return met.select("place", "a", "b", "longer").distinct().where(near).select("place", "a", "b")


def resolve_restaurant_ids(dim_restaurant: DataFrame, facts: DataFrame) -> DataFrame:
    """For every restaurant the smallest id of all that are one with it (``same_as``) and their number (``ids``).

    Restaurants are one if their names at the same place are nearly equal, also by way of others. Case and
    spaces don't count. Restaurants without a name or without facts stay alone.
    """
    spark = dim_restaurant.sparkSession
    name = F.lower(F.replace("name", F.lit(" "), F.lit("")))
    named = dim_restaurant.select("restaurant_id", name.alias("name")).where(~F.col("name").isin(NO_NAMES))
    placed = written(spark, named.join(places(facts), "restaurant_id"), "restaurant-names")
    names = placed.groupBy("place", "name").agg(F.min("restaurant_id").alias("least"))
    ids = [names.select("place", F.col("name").alias(x), F.col("least").alias(f"{x}_id")) for x in ("a", "b")]
    pairs = similar_names(names.select("place", "name")).join(ids[0], ["place", "a"]).join(ids[1], ["place", "b"])
    chains = connected_components(pairs.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    found = names.join(chains, names["least"] == chains["node"], "left").select("place", "name", F.coalesce("component", "least").alias("same_as"))
    members = placed.join(found, ["place", "name"]).select("restaurant_id", "same_as")
    sizes = members.groupBy("same_as").agg(F.count("*").alias("ids"))
    every = dim_restaurant.select("restaurant_id").join(members.join(sizes, "same_as"), "restaurant_id", "left")
    return every.select("restaurant_id", F.coalesce("same_as", "restaurant_id").alias("same_as"), F.coalesce("ids", F.lit(1)).cast("long").alias("ids"))
