"""Audits over the star and the landing zone: what upserts overwrote, grades out of their band, visits, recovery of dirtied records."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthstar.functions import null_na_tokens
from healthstar.operators import cleaning, dimensional, noise
from healthstar.schema import CRITICAL, MISSING_GRADE, MISSING_VIOLATION, MISSING_ZIPCODE, RAW_COLUMNS, UNKNOWN_CATEGORY
from healthstar.session import written

ATTRIBUTES = ["name", "category"]

# The date that stands for "not inspected yet".
NO_VISIT = "1900-01-01"


def _changed(columns: list[str], before: str) -> Column:
    return reduce(or_, (~F.col(c).eqNullSafe(F.col(f"{before}{c}")) for c in columns))


def versions_of(dim: DataFrame, incoming: DataFrame) -> DataFrame:
    """Every name and category each restaurant has carried, in order.

    ``dim`` holds what restaurants carried first; ``incoming`` the values each batch set
    (landing_key, landed_at, restaurant_id, name, category), at most one row per batch and
    restaurant. A version starts only where a value differs from the one before. The window holds
    one row per batch that names a restaurant, never its lines.
    """
    first = dim.groupBy("restaurant_id").agg(F.min(F.struct(*ATTRIBUTES)).alias("_a")).select("restaurant_id", "_a.*")
    given = first.withColumns({"landing_key": F.lit(None).cast("string"), "valid_from": F.lit(None).cast("timestamp")})
    set_later = incoming.withColumnRenamed("landed_at", "valid_from").select(given.columns)
    order = [F.col("landing_key").isNotNull(), "valid_from", "landing_key"]
    w = Window.partitionBy("restaurant_id").orderBy(*order)
    steps = given.unionByName(set_later).withColumns(
        {"_step": F.row_number().over(w), **{f"_before_{c}": F.lag(c).over(w) for c in ATTRIBUTES}}
    )
    starts = steps.where((F.col("_step") == 1) | _changed(ATTRIBUTES, "_before_"))
    return starts.select(
        "restaurant_id",
        F.row_number().over(w).alias("version"),
        *ATTRIBUTES,
        "landing_key",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
    )


def restaurant_history(landed: DataFrame, dim_restaurant: DataFrame) -> DataFrame:
    """Versions of every restaurant's name and category with the accepted batch that set each.

    Columns: restaurant_id, version (from 1), name, category, landing_key, valid_from, valid_to.
    The rows without valid_to are the dimension after all accepted batches are loaded.
    """
    groups = written(landed.sparkSession, cleaning.cleaned_line_groups(landed), "cleaned-lines")
    ready = cleaning.metrics_of_groups(groups).where(F.col("ready")).select("landing_key")
    arrival = landed.groupBy("landing_key").agg(F.min("landed_at").alias("landed_at"))
    # As a table the accepted batches have a known, small size, so the lines aren't shuffled to meet them.
    accepted = written(landed.sparkSession, arrival.join(ready, "landing_key"), "accepted-batches")
    firsts = dimensional.first_row_per_restaurant(cleaning.kept_lines(groups))
    return versions_of(dim_restaurant, firsts.join(accepted, "landing_key"))


def grade_score_consistency(facts: DataFrame, highest_a: int = 13, highest_b: int = 27) -> DataFrame:
    """Facts graded A, B or C whose score belongs to another of these grades.

    An A goes up to ``highest_a``, a B up to ``highest_b``. Facts without a score or with any
    other grade are left out.
    """
    expected = F.when(F.col("score") <= highest_a, "A").when(F.col("score") <= highest_b, "B").otherwise("C")
    return facts.where(F.col("score").isNotNull() & F.col("grade").isin("A", "B", "C") & (F.col("grade") != expected)).select(
        "inspection_id", "restaurant_id", "inspection_date", "score", "grade", expected.alias("expected_grade")
    )


def restaurant_visit_trend(facts: DataFrame) -> DataFrame:
    """One row per visit (restaurant and date) with its violations, its score and the change since the visit before.

    Facts are first combined per visit and violation, where they lie, so a fact loaded twice counts
    once and the window holds one row per visit.
    """
    visit = ["restaurant_id", "inspection_date"]
    violation = F.when(F.col("violation_description") != MISSING_VIOLATION, F.col("violation_description"))
    per_violation = (
        facts.where(F.col("inspection_date") != F.lit(NO_VISIT).cast("date"))
        .groupBy(*visit, violation.alias("violation"))
        .agg(F.max("score").alias("score"), F.max(F.coalesce(F.col("critical_flag") == CRITICAL, F.lit(False))).alias("critical"))
    )
    visits = per_violation.groupBy(*visit).agg(
        F.count("violation").alias("violations"),
        F.count_if(F.col("violation").isNotNull() & F.col("critical")).alias("critical_violations"),
        F.max("score").alias("score"),
    )
    w = Window.partitionBy("restaurant_id").orderBy("inspection_date")
    previous = F.lag("score").over(w)
    return visits.select(
        "restaurant_id",
        "inspection_date",
        F.row_number().over(w).alias("visit_no"),
        "violations",
        "critical_violations",
        "score",
        previous.alias("previous_score"),
        (F.col("score").cast("long") - previous).alias("score_change"),
        F.date_diff("inspection_date", F.lag("inspection_date").over(w)).alias("days_since_previous"),
    )


def cleaning_recovery_check(records: DataFrame, seed: int = noise.DEFAULT_SEED) -> DataFrame:
    """Per column, the records whose clean value the injected damage can cost, and those that lose it.

    ``records`` have run_id, record_no and the ten raw columns. Each is cleaned as it is and after
    case noise, blanks and date rewriting, side by side in one pass; only the counts are shuffled.
    """
    tracked = ["name", "category", "zipcode", "score", "grade", "inspection_date"]
    rewritable = noise.rewritable_date("inspection_date")
    d = records.withColumn("_raw", F.struct(*RAW_COLUMNS, rewritable.isNotNull().alias("_rewritable")))
    d = noise.inject_date_formats(noise.inject_blanks(noise.inject_case_noise(d, seed=seed), seed=seed), seed=seed)
    damaged = cleaning.clean_values(cleaning.null_tokens(d), ["_raw"])
    beside = damaged.select(
        F.struct(*tracked).alias("_damaged"), "_raw._rewritable", *(null_na_tokens(F.col(f"_raw.{c}")).alias(c) for c in RAW_COLUMNS)
    )
    both = cleaning.clean_values(beside, ["_damaged", "_rewritable"])
    day, month = F.dayofmonth("inspection_date"), F.month("inspection_date")
    exposed = {
        "name": F.lit(True),
        "category": F.col("category") != UNKNOWN_CATEGORY,
        "zipcode": F.col("zipcode") != MISSING_ZIPCODE,
        "score": F.col("score") > 0,
        "grade": F.col("grade") != MISSING_GRADE,
        "inspection_date": F.col("_rewritable") & (day <= 12) & (day != month),
    }
    counts = both.agg(
        *(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(exposed[c]).alias("exposed"),
                F.count_if(exposed[c] & ~F.col(c).eqNullSafe(F.col(f"_damaged.{c}"))).alias("lost"),
            ).alias(c)
            for c in tracked
        )
    )
    return counts.select(F.inline(F.array(*tracked)))


def inspections_under_past_names(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Every fact with the name and category its restaurant carried that day, and those it carries now.

    ``versions`` are those of ``restaurant_history``. The last version that began on or before the
    inspection date is valid, else the first one. Facts of restaurants without versions keep null
    names. Versions are looked up once per restaurant and day with inspections, not once per fact, and
    come back by both, so a restaurant with very many facts is spread over all tasks.
    """
    version = F.struct("version", *ATTRIBUTES)
    begins = F.when(F.col("version") > 1, F.to_date("valid_from"))  # null sorts first: valid from the start
    starts = versions.select("restaurant_id", begins.alias("inspection_date"), version.alias("given"))
    days = facts.select("restaurant_id", "inspection_date").distinct().withColumn("given", F.lit(None).cast(starts.schema["given"].dataType))
    restaurant = Window.partitionBy("restaurant_id")
    until_then = restaurant.orderBy("inspection_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    dated = starts.unionByName(days).select(
        "restaurant_id",
        "inspection_date",
        F.col("given").isNull().alias("asked"),
        F.max("given").over(until_then).alias("then"),
        F.max("given").over(restaurant).alias("now"),
    )
    found = dated.where("asked").select(
        "restaurant_id",
        "inspection_date",
        *(F.col(f"then.{c}").alias(c) for c in ATTRIBUTES),
        *(F.col(f"now.{c}").alias(f"current_{c}") for c in ATTRIBUTES),
    )
    columns = ["inspection_id", "restaurant_id", "inspection_date"]
    return facts.select(*columns).join(found, ["restaurant_id", "inspection_date"], "left").select(*columns, *found.columns[2:])
