"""Analytics reports over the star schema.

Every report aggregates the fact table before joining a dimension (eager aggregation): the
fact rows are combined map-side per restaurant and/or location, so the joins and the final
grouping see one row per key pair instead of one per fact, and a restaurant holding a large
share of facts costs no single task more than its share. Averages and rates are exact integer
ratios rounded half away from zero (``round_half_up_ratio``).

Each report has a SQL text beside it (``*_SQL``) that states the same result over tables
registered under their own names; the tests run it in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthstar.functions import month_label, round_half_up_ratio
from healthstar.schema import CRITICAL


def _is_critical():
    return F.col("critical_flag") == F.lit(CRITICAL)


def _score_parts(*extra):
    """Partial aggregates that later combine: score sum, scored facts, facts, extras."""
    return [
        F.sum("score").alias("_s"),
        F.count("score").alias("_c"),
        F.count(F.lit(1)).alias("_n"),
        *extra,
    ]


def _combine(*extra):
    return [F.sum("_s").alias("_s"), F.sum("_c").alias("_c"), F.sum("_n").alias("_n"), *extra]


def _avg(places: int = 2):
    return round_half_up_ratio(F.col("_s"), F.col("_c"), places)


def cleanest_per_borough(facts: DataFrame, dim_restaurant: DataFrame, dim_location: DataFrame, min_inspections: int = 3, top: int = 3) -> DataFrame:
    """Top ``top`` cleanest (borough, name, category) groups per borough by exact mean score.

    Groups need at least ``min_inspections`` facts; ties share a rank and leave gaps
    (``rank``); the filter on the rank lets Spark cut each partition to its top rows before
    the shuffle. Lower scores are cleaner; a group without scores ranks last.
    """
    pre = facts.groupBy("restaurant_id", "location_id").agg(*_score_parts())
    j = pre.join(dim_restaurant.select("restaurant_id", "name", "category"), "restaurant_id").join(
        dim_location.select("location_id", "borough"), "location_id"
    )
    g = j.groupBy("borough", "name", "category").agg(*_combine()).where(F.col("_n") >= min_inspections)
    mean = F.col("_s").cast("double") / F.col("_c")
    w = Window.partitionBy("borough").orderBy(mean.asc_nulls_last())
    ranked = g.withColumn("safety_rank", F.rank().over(w)).where(F.col("safety_rank") <= top)
    return ranked.select(
        "borough",
        F.col("name").alias("restaurant_name"),
        "category",
        _avg().alias("avg_score"),
        F.col("_n").cast("long").alias("total_inspections"),
        F.col("safety_rank").cast("int"),
    )


CLEANEST_PER_BOROUGH_SQL = """
with grouped as (
  select l.borough, r.name as restaurant_name, r.category,
         sum(f.score) as s, count(f.score) as c, count(*) as n
  from fact_inspection f
  join dim_restaurant r on f.restaurant_id = r.restaurant_id
  join dim_location l on f.location_id = l.location_id
  group by l.borough, r.name, r.category
  having count(*) >= 3
), ranked as (
  select *, rank() over (partition by borough order by s::double / c asc nulls last) as safety_rank
  from grouped
)
select borough, restaurant_name, category,
       case when c > 0 then sign(s) * ((200 * abs(s) + c) // (2 * c)) / 100.0 end as avg_score,
       n as total_inspections, safety_rank::int as safety_rank
from ranked where safety_rank <= 3
"""


def critical_rate_by_cuisine(facts: DataFrame, dim_restaurant: DataFrame, min_inspections: int = 101, top: int = 10) -> DataFrame:
    """The ``top`` categories by share of 'Critical' facts, among those with enough facts.

    Ties at the cut are broken by category, nulls first.
    """
    pre = facts.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("_n"), F.count_if(_is_critical()).alias("_k"))
    j = pre.join(dim_restaurant.select("restaurant_id", "category"), "restaurant_id")
    g = j.groupBy(F.col("category").alias("cuisine_type")).agg(F.sum("_n").alias("_n"), F.sum("_k").alias("_k"))
    rate = round_half_up_ratio(F.col("_k") * 100, F.col("_n"))
    out = g.where(F.col("_n") >= min_inspections).select(
        "cuisine_type",
        F.col("_n").cast("long").alias("total_inspections"),
        F.col("_k").cast("long").alias("critical_violations"),
        rate.alias("critical_violation_rate_pct"),
    )
    return out.orderBy(F.desc("critical_violation_rate_pct"), F.asc_nulls_first("cuisine_type")).limit(top)


CRITICAL_RATE_BY_CUISINE_SQL = """
with stats as (
  select r.category as cuisine_type, count(*) as n,
         count(*) filter (where f.critical_flag = 'Critical') as k
  from fact_inspection f join dim_restaurant r on f.restaurant_id = r.restaurant_id
  group by r.category
)
select cuisine_type, n as total_inspections, k as critical_violations,
       ((200 * 100 * k + n) // (2 * n)) / 100.0 as critical_violation_rate_pct
from stats where n > 100
order by critical_violation_rate_pct desc, cuisine_type asc nulls first
limit 10
"""


def critical_monthly_trend(facts: DataFrame) -> DataFrame:
    """Count and mean score of 'Critical' facts per calendar year and month, newest first."""
    c = facts.where(_is_critical())
    g = c.groupBy(
        F.year("inspection_date").alias("inspection_year"), F.month("inspection_date").alias("inspection_month")
    ).agg(*_score_parts())
    return g.select(
        "inspection_year",
        "inspection_month",
        F.col("_n").cast("long").alias("total_critical_violations"),
        _avg().alias("monthly_average_score"),
    ).orderBy(F.desc("inspection_year"), F.desc("inspection_month"))


CRITICAL_MONTHLY_TREND_SQL = """
select year(inspection_date)::int as inspection_year, month(inspection_date)::int as inspection_month,
       count(*) as total_critical_violations,
       case when count(score) > 0 then sign(sum(score)) * ((200 * abs(sum(score)) + count(score)) // (2 * count(score))) / 100.0 end
         as monthly_average_score
from fact_inspection where critical_flag = 'Critical'
group by 1, 2
order by 1 desc, 2 desc
"""


def worst_cuisines(facts: DataFrame, dim_restaurant: DataFrame, min_inspections: int = 51, top: int = 10) -> DataFrame:
    """The ``top`` categories by highest rounded mean score among those with enough facts."""
    pre = facts.groupBy("restaurant_id").agg(*_score_parts())
    j = pre.join(dim_restaurant.select("restaurant_id", "category"), "restaurant_id")
    g = j.groupBy(F.col("category").alias("cuisine_type")).agg(*_combine())
    out = g.where(F.col("_n") >= min_inspections).select(
        "cuisine_type", _avg().alias("average_inspection_score"), F.col("_n").cast("long").alias("total_inspections")
    )
    return out.orderBy(F.desc_nulls_last("average_inspection_score"), F.asc_nulls_first("cuisine_type")).limit(top)


WORST_CUISINES_SQL = """
with stats as (
  select r.category as cuisine_type, sum(f.score) as s, count(f.score) as c, count(*) as n
  from fact_inspection f join dim_restaurant r on f.restaurant_id = r.restaurant_id
  group by r.category
)
select cuisine_type,
       case when c > 0 then sign(s) * ((200 * abs(s) + c) // (2 * c)) / 100.0 end as average_inspection_score,
       n as total_inspections
from stats where n > 50
order by average_inspection_score desc nulls last, cuisine_type asc nulls first
limit 10
"""


def monthly_volume(facts: DataFrame) -> DataFrame:
    """Facts per yyyy-MM label of the inspection date, newest first."""
    return (
        facts.groupBy(month_label("inspection_date").alias("inspection_month"))
        .agg(F.count(F.lit(1)).alias("total_inspections"))
        .orderBy(F.desc("inspection_month"))
    )


MONTHLY_VOLUME_SQL = """
select strftime(inspection_date, '%Y-%m') as inspection_month, count(*) as total_inspections
from fact_inspection group by 1 order by 1 desc
"""


def borough_scores(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per borough: rounded mean score and exact count of distinct restaurants, highest mean first."""
    pre = facts.groupBy("location_id", "restaurant_id").agg(*_score_parts())
    j = pre.join(dim_location.select("location_id", "borough"), "location_id")
    g = j.groupBy("borough").agg(*_combine(F.count_distinct("restaurant_id").alias("_r")))
    return g.select(
        "borough", _avg().alias("average_score"), F.col("_r").cast("long").alias("unique_restaurants_inspected")
    ).orderBy(F.desc_nulls_last("average_score"))


BOROUGH_SCORES_SQL = """
select l.borough,
       case when count(f.score) > 0 then sign(sum(f.score)) * ((200 * abs(sum(f.score)) + count(f.score)) // (2 * count(f.score))) / 100.0 end
         as average_score,
       count(distinct f.restaurant_id) as unique_restaurants_inspected
from fact_inspection f join dim_location l on f.location_id = l.location_id
group by l.borough
order by average_score desc nulls last
"""


def borough_scores_approx(facts: DataFrame, dim_location: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """As ``borough_scores`` with an approximate distinct restaurant count for very large tables.

    One mergeable HyperLogLog sketch per location is built map-side; sketches of a borough's
    locations are unioned, so no task ever holds a set of restaurant ids. With the default
    precision the relative standard error is under 1%.
    """
    pre = facts.groupBy("location_id").agg(
        *_score_parts(F.hll_sketch_agg("restaurant_id", lg_config_k).alias("_sketch"))
    )
    j = pre.join(dim_location.select("location_id", "borough"), "location_id")
    g = j.groupBy("borough").agg(*_combine(F.hll_union_agg("_sketch", True).alias("_sketch")))
    return g.select(
        "borough",
        _avg().alias("average_score"),
        F.hll_sketch_estimate("_sketch").cast("long").alias("unique_restaurants_inspected"),
    ).orderBy(F.desc_nulls_last("average_score"))


def restaurant_inspection_summary(facts: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Per restaurant with facts: name, category, facts, mean score, critical facts, first and last date."""
    pre = facts.groupBy("restaurant_id").agg(
        *_score_parts(
            F.count_if(_is_critical()).alias("_k"),
            F.min("inspection_date").alias("first_date"),
            F.max("inspection_date").alias("last_date"),
        )
    )
    j = pre.join(dim_restaurant.select("restaurant_id", "name", "category"), "restaurant_id")
    # Regrouping after the join gives plain join semantics even if a dimension key repeats.
    g = j.groupBy("restaurant_id", "name", "category").agg(
        *_combine(F.sum("_k").alias("_k"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    )
    return g.select(
        "restaurant_id",
        "name",
        "category",
        F.col("_n").cast("long").alias("total_inspections"),
        _avg().alias("avg_score"),
        F.col("_k").cast("long").alias("critical_violations"),
        "first_date",
        "last_date",
    )


RESTAURANT_INSPECTION_SUMMARY_SQL = """
select f.restaurant_id, r.name, r.category, count(*) as total_inspections,
       case when count(f.score) > 0 then sign(sum(f.score)) * ((200 * abs(sum(f.score)) + count(f.score)) // (2 * count(f.score))) / 100.0 end
         as avg_score,
       count(*) filter (where f.critical_flag = 'Critical') as critical_violations,
       min(f.inspection_date) as first_date, max(f.inspection_date) as last_date
from fact_inspection f join dim_restaurant r on f.restaurant_id = r.restaurant_id
group by f.restaurant_id, r.name, r.category
"""


def borough_category_scores(facts: DataFrame, dim_restaurant: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per (borough, category) pair with facts: facts, rounded mean score, critical facts."""
    pre = facts.groupBy("restaurant_id", "location_id").agg(*_score_parts(F.count_if(_is_critical()).alias("_k")))
    j = pre.join(dim_restaurant.select("restaurant_id", "category"), "restaurant_id").join(
        dim_location.select("location_id", "borough"), "location_id"
    )
    g = j.groupBy("borough", "category").agg(*_combine(F.sum("_k").alias("_k")))
    return g.select(
        "borough",
        "category",
        F.col("_n").cast("long").alias("total_inspections"),
        _avg().alias("avg_score"),
        F.col("_k").cast("long").alias("critical_violations"),
    )


BOROUGH_CATEGORY_SCORES_SQL = """
select l.borough, r.category, count(*) as total_inspections,
       case when count(f.score) > 0 then sign(sum(f.score)) * ((200 * abs(sum(f.score)) + count(f.score)) // (2 * count(f.score))) / 100.0 end
         as avg_score,
       count(*) filter (where f.critical_flag = 'Critical') as critical_violations
from fact_inspection f
join dim_restaurant r on f.restaurant_id = r.restaurant_id
join dim_location l on f.location_id = l.location_id
group by l.borough, r.category
"""


def critical_rate_by_borough(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per borough: facts, 'Critical' facts and their rounded percentage."""
    pre = facts.groupBy("location_id").agg(F.count(F.lit(1)).alias("_n"), F.count_if(_is_critical()).alias("_k"))
    j = pre.join(dim_location.select("location_id", "borough"), "location_id")
    g = j.groupBy("borough").agg(F.sum("_n").alias("_n"), F.sum("_k").alias("_k"))
    return g.select(
        "borough",
        F.col("_n").cast("long").alias("total_inspections"),
        F.col("_k").cast("long").alias("critical_violations"),
        round_half_up_ratio(F.col("_k") * 100, F.col("_n")).alias("critical_violation_rate_pct"),
    )


CRITICAL_RATE_BY_BOROUGH_SQL = """
select l.borough, count(*) as total_inspections,
       count(*) filter (where f.critical_flag = 'Critical') as critical_violations,
       ((200 * 100 * count(*) filter (where f.critical_flag = 'Critical') + count(*)) // (2 * count(*))) / 100.0
         as critical_violation_rate_pct
from fact_inspection f join dim_location l on f.location_id = l.location_id
group by l.borough
"""


def monthly_volume_by_borough(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Facts per borough and yyyy-MM label."""
    pre = facts.groupBy("location_id", month_label("inspection_date").alias("inspection_month")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    j = pre.join(dim_location.select("location_id", "borough"), "location_id")
    return j.groupBy("borough", "inspection_month").agg(F.sum("_n").cast("long").alias("total_inspections"))


MONTHLY_VOLUME_BY_BOROUGH_SQL = """
select l.borough, strftime(f.inspection_date, '%Y-%m') as inspection_month, count(*) as total_inspections
from fact_inspection f join dim_location l on f.location_id = l.location_id
group by 1, 2
"""

def grade_distribution_by_borough(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per borough and grade: facts and their share of the borough's facts, in percent.

    Facts are counted per (location, grade) before the join; borough totals come from a
    second aggregate of the same partial counts and are joined back, so no window has to
    hold a borough's grades in one task. The share is exact and rounded half away from zero.
    """
    pre = facts.groupBy("location_id", "grade").agg(F.count(F.lit(1)).alias("_n"))
    j = pre.join(dim_location.select("location_id", "borough"), "location_id")
    per_grade = j.groupBy("borough", "grade").agg(F.sum("_n").alias("_n"))
    totals = per_grade.groupBy(F.col("borough").alias("_b")).agg(F.sum("_n").alias("_t"))
    out = per_grade.join(totals, F.col("borough").eqNullSafe(F.col("_b")))
    return out.select(
        "borough",
        "grade",
        F.col("_n").cast("long").alias("total_inspections"),
        round_half_up_ratio(F.col("_n") * 100, F.col("_t")).alias("share_pct"),
    )


GRADE_DISTRIBUTION_BY_BOROUGH_SQL = """
select l.borough, f.grade, count(*) as total_inspections,
       ((200 * 100 * count(*) + sum(count(*)) over (partition by l.borough))
         // (2 * sum(count(*)) over (partition by l.borough))) / 100.0 as share_pct
from fact_inspection f join dim_location l on f.location_id = l.location_id
group by l.borough, f.grade
"""

# The six reports published together, by table name.
PUBLISHED_REPORTS = [
    "cleanest_per_borough",
    "critical_rate_by_cuisine",
    "critical_monthly_trend",
    "worst_cuisines",
    "monthly_volume",
    "borough_scores",
]


def six_reports(facts: DataFrame, dim_restaurant: DataFrame, dim_location: DataFrame) -> dict[str, DataFrame]:
    """The six published reports, by name."""
    return {
        "cleanest_per_borough": cleanest_per_borough(facts, dim_restaurant, dim_location),
        "critical_rate_by_cuisine": critical_rate_by_cuisine(facts, dim_restaurant),
        "critical_monthly_trend": critical_monthly_trend(facts),
        "worst_cuisines": worst_cuisines(facts, dim_restaurant),
        "monthly_volume": monthly_volume(facts),
        "borough_scores": borough_scores(facts, dim_location),
    }


__all__ = [
    "PUBLISHED_REPORTS",
    "borough_category_scores",
    "borough_scores",
    "borough_scores_approx",
    "cleanest_per_borough",
    "critical_monthly_trend",
    "critical_rate_by_borough",
    "critical_rate_by_cuisine",
    "grade_distribution_by_borough",
    "monthly_volume",
    "monthly_volume_by_borough",
    "restaurant_inspection_summary",
    "six_reports",
    "worst_cuisines",
]
