"""Percentiles of scores at every level of borough, category and year.

Facts are first counted per group and score. These counts are all that higher levels need: they add
up, and the percentiles of any level are read off its running counts. So facts are read and shuffled
once, whatever the number of levels, and the results are exact.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUPS = ["borough", "category", "year"]
SHARES = {"median": 50, "p90": 90, "p99": 99}


def score_counts(facts: DataFrame, dim_restaurant: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Facts with a score per borough, category, year and score; counted per restaurant and location before the joins."""
    year = F.year("inspection_date").alias("year")
    each = facts.where(F.col("score").isNotNull()).groupBy("restaurant_id", "location_id", year, "score").count()
    places = dim_location.select("location_id", "borough")
    joined = each.join(dim_restaurant.select("restaurant_id", "category"), "restaurant_id").join(places, "location_id")
    return joined.groupBy(*GROUPS, "score").agg(F.sum("count").alias("facts"))


def score_percentiles(facts: DataFrame, dim_restaurant: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Number of scored facts, median, 90th and 99th percentile for every level and group.

    ``level`` names the columns that split the facts, the others are null; 'all' is the total. A
    percentile is the lowest score that at least this share of the group's facts don't exceed.
    """
    levels = [[*split, "score"] for n in range(len(GROUPS) + 1) for split in combinations(GROUPS, n)]
    split_by = F.concat_ws(",", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in GROUPS))
    counts = score_counts(facts, dim_restaurant, dim_location).groupingSets(levels, *GROUPS, "score")
    counts = counts.agg(F.sum("facts").alias("facts"), split_by.alias("level"))
    group = Window.partitionBy("level", *GROUPS)
    reached = counts.withColumns(
        {"reached": F.sum("facts").over(group.orderBy("score")), "inspections": F.sum("facts").over(group)}
    )
    lowest = [F.min(F.when(F.col("reached") * 100 >= F.col("inspections") * p, F.col("score"))).alias(c) for c, p in SHARES.items()]
    found = reached.groupBy("level", *GROUPS, "inspections").agg(*lowest)
    return found.select(F.when(F.col("level") == "", "all").otherwise(F.col("level")).alias("level"), *GROUPS, "inspections", *SHARES)


# The same result over the star tables: a row's share of facts up to its score, per level.
SCORE_PERCENTILES_SQL = """
with scored as (
    select l.borough, r.category, year(f.inspection_date) as year, f.score
    from fact_inspection f join dim_restaurant r using (restaurant_id) join dim_location l using (location_id)
    where f.score is not null
), grouped as (
    select concat_ws(',', case when grouping(borough) = 0 then 'borough' end, case when grouping(category) = 0 then 'category' end,
                     case when grouping(year) = 0 then 'year' end) as level,
           borough, category, year, count(*) as inspections, list_sort(list(score)) as scores
    from scored group by cube (borough, category, year)
)
select case when level = '' then 'all' else level end as level, borough, category, year, inspections,
       scores[(inspections * 50 + 99) // 100] as median, scores[(inspections * 90 + 99) // 100] as p90,
       scores[(inspections * 99 + 99) // 100] as p99
from grouped
"""
