"""Constraint checks on the star tables, run as jobs that return counts or violating rows.

Parquet tables enforce no keys, NOT NULL, CHECK or VARCHAR limits, so these jobs take the
place of database enforcement. Each check is a scan with an aggregate or an anti-join; none
collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.functions import rtrim_length
from healthstar.schema import FACT_COLUMNS, LENGTH_LIMITS, REQUIRED_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_not_null(tables: dict[str, DataFrame], required: list[tuple[str, str]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: table_name, column_name, null_rows. One scan per table."""
    frames = []
    for table in dict.fromkeys(t for t, _ in required):
        cols = [c for t, c in required if t == table]
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(
            agg.unpivot([], cols, "column_name", "null_rows").select(
                F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("long")
            )
        )
    return _union(frames)


def repeated_keys(df: DataFrame, keys: list[str], nulls_exempt: bool) -> DataFrame:
    """Key values held by more than one row: the keys and ``rows``.

    With ``nulls_exempt`` (UNIQUE semantics) rows with a null in any key column are skipped;
    otherwise (PRIMARY KEY) a null is a value like any other.
    """
    d = df.select(*keys)
    if nulls_exempt:
        d = d.dropna(subset=keys)
    return d.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_unique_keys(dim_restaurant: DataFrame, dim_location: DataFrame, facts: DataFrame) -> DataFrame:
    """table_name, key_columns, repeated_values, extra_rows for the four declared keys."""
    specs = [
        ("dim_restaurant", dim_restaurant, ["restaurant_id"], False),
        ("dim_location", dim_location, ["location_id"], False),
        ("dim_location", dim_location, ["borough", "zipcode"], True),
        ("fact_inspection", facts, ["inspection_id"], False),
    ]
    frames = [
        repeated_keys(df, keys, exempt).agg(
            F.count(F.lit(1)).alias("repeated_values"),
            F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("long").alias("extra_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "repeated_values", "extra_rows")
        for table, df, keys, exempt in specs
    ]
    return _union(frames)


def _keys_without_parent(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows (key, facts) of the non-null keys that the dimension lacks.

    Facts are counted per key before anything is compared, so a busy key is one row.
    """
    used = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("facts"))
    return used.join(dim.select(key), key, "left_anti")


def orphan_facts(facts: DataFrame, dim_restaurant: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Facts whose non-null restaurant_id or location_id has no parent.

    Columns: inspection_id, restaurant_id, location_id, missing ('restaurant', 'location'
    or 'both'). Facts are joined to the short lists of keys without a parent only.
    """
    r = _keys_without_parent(facts, dim_restaurant, "restaurant_id").select("restaurant_id", F.lit(True).alias("_r"))
    loc = _keys_without_parent(facts, dim_location, "location_id").select("location_id", F.lit(True).alias("_l"))
    f = facts.select("inspection_id", "restaurant_id", "location_id")
    j = f.join(r, "restaurant_id", "left").join(loc, "location_id", "left")
    no_r, no_l = F.col("_r").isNotNull(), F.col("_l").isNotNull()
    missing = F.when(no_r & no_l, "both").when(no_r, "restaurant").when(no_l, "location")
    return j.select("inspection_id", "restaurant_id", "location_id", missing.alias("missing")).where(F.col("missing").isNotNull())


def negative_scores(facts: DataFrame) -> DataFrame:
    """Facts with a score below 0 (a null score passes): inspection_id, score."""
    return facts.where(F.col("score") < 0).select("inspection_id", "score")


def check_lengths(tables: dict[str, DataFrame], limits: list[tuple[str, str, int]] = LENGTH_LIMITS) -> DataFrame:
    """table_name, column_name, max_length, over_limit for every declared text limit."""
    frames = []
    for table in dict.fromkeys(t for t, _, _ in limits):
        spec = [(c, n) for t, c, n in limits if t == table]
        agg = tables[table].agg(*[F.count_if(rtrim_length(c) > F.lit(n)).alias(c) for c, n in spec])
        limit_of = F.create_map(*[x for c, n in spec for x in (F.lit(c), F.lit(n))])
        frames.append(
            agg.unpivot([], [c for c, _ in spec], "column_name", "over_limit").select(
                F.lit(table).alias("table_name"),
                "column_name",
                limit_of[F.col("column_name")].alias("max_length"),
                F.col("over_limit").cast("long"),
            )
        )
    return _union(frames)


def _any_over(limits: list[tuple[str, int]]):
    return reduce(lambda a, b: a | b, [F.coalesce(rtrim_length(c) > F.lit(n), F.lit(False)) for c, n in limits])


def _key_stats(df: DataFrame, key: str, **flags) -> DataFrame:
    """One aggregate per table: rows grouped by the key, then summed.

    Columns: ``pk`` (rows with a null key plus rows beyond the first of each repeated value)
    and one count per flag (rows where the flag's condition holds). The grouping has a
    map-side partial step, so a hot key value costs no single task more than its share.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(cond).alias(name) for name, cond in flags.items()]
    )
    pk = F.when(F.col(key).isNull(), F.col("_n")).otherwise(0) + F.when(F.col("_n") > 1, F.col("_n") - 1).otherwise(0)
    return per_key.agg(
        F.coalesce(F.sum(pk), F.lit(0)).cast("long").alias("pk"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in flags],
    )


def star_integrity_report(dim_restaurant: DataFrame, dim_location: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per declared constraint: constraint_name, violations, passed.

    Each table is read into one keyed aggregate. Parent checks compare facts counted per key
    with the dimension's keys, so no single fact is shuffled by a busy restaurant's id.
    """
    limits = {t: [(c, n) for tt, c, n in LENGTH_LIMITS if tt == t] for t, _, _ in LENGTH_LIMITS}
    r = _key_stats(
        dim_restaurant, "restaurant_id",
        restaurant_name_not_null=F.col("name").isNull(),
        _len=_any_over(limits["dim_restaurant"]),
    )
    loc = _key_stats(
        dim_location, "location_id",
        location_borough_not_null=F.col("borough").isNull(),
        _len=_any_over(limits["dim_location"]),
    )
    f = _key_stats(
        facts, "inspection_id",
        fact_not_null=F.col("restaurant_id").isNull() | F.col("location_id").isNull() | F.col("inspection_date").isNull(),
        score_nonnegative=F.col("score") < 0,
        _len=_any_over(limits["fact_inspection"]),
    )
    fks = [
        _keys_without_parent(facts, dim, key).agg(F.coalesce(F.sum("facts"), F.lit(0)).cast("long").alias(name))
        for dim, key, name in [
            (dim_restaurant, "restaurant_id", "fact_restaurant_fk"),
            (dim_location, "location_id", "fact_location_fk"),
        ]
    ]
    location_unique = repeated_keys(dim_location, ["borough", "zipcode"], True).agg(
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("long").alias("location_unique")
    )

    def named(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
        cols = [F.col(src).alias(dst) for src, dst in mapping.items()]
        return df.select(*cols).unpivot([], list(mapping.values()), "constraint_name", "violations")

    # Each table's length count appears under length_limits; the final sum adds them up.
    parts = [
        named(r, {"pk": "restaurant_pk", "restaurant_name_not_null": "restaurant_name_not_null", "_len": "length_limits"}),
        named(loc, {"pk": "location_pk", "location_borough_not_null": "location_borough_not_null", "_len": "length_limits"}),
        named(f, {
            "pk": "inspection_pk", "fact_not_null": "fact_not_null",
            "score_nonnegative": "score_nonnegative", "_len": "length_limits",
        }),
        *(named(fk, {fk.columns[0]: fk.columns[0]}) for fk in fks),
        named(location_unique, {"location_unique": "location_unique"}),
    ]
    totals = _union(parts).groupBy("constraint_name").agg(F.sum("violations").cast("long").alias("violations"))
    return totals.select("constraint_name", "violations", (F.col("violations") == 0).alias("passed"))


def duplicate_facts(facts: DataFrame) -> DataFrame:
    """Groups of facts equal in every column but inspection_id: first_id, copies, restaurant_id, inspection_date."""
    others = [c for c in FACT_COLUMNS if c != "inspection_id"]
    g = facts.groupBy(*others).agg(F.min("inspection_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1).select("first_id", "copies", "restaurant_id", "inspection_date")


# ---------------------------------------------------------------------------------------------
# The same checks stated in SQL over the tables registered under their own names (DuckDB
# dialect); tests run them as an independent check.

CHECK_NOT_NULL_SQL = " union all ".join(
    f"select '{t}' as table_name, '{c}' as column_name, count(*) filter (where {c} is null) as null_rows from {t}"
    for t, c in REQUIRED_COLUMNS
)

_KEY_SPECS_SQL = [
    ("dim_restaurant", "restaurant_id", "restaurant_id", ""),
    ("dim_location", "location_id", "location_id", ""),
    ("dim_location", "borough,zipcode", "borough, zipcode", "where borough is not null and zipcode is not null"),
    ("fact_inspection", "inspection_id", "inspection_id", ""),
]

CHECK_UNIQUE_KEYS_SQL = " union all ".join(
    f"""select '{t}' as table_name, '{name}' as key_columns, count(*) as repeated_values,
               coalesce(sum(n - 1), 0) as extra_rows
        from (select count(*) as n from {t} {where} group by {cols} having count(*) > 1)"""
    for t, name, cols, where in _KEY_SPECS_SQL
)

CHECK_FOREIGN_KEYS_SQL = """
select inspection_id, restaurant_id, location_id,
       case when no_r and no_l then 'both' when no_r then 'restaurant' else 'location' end as missing
from (
  select f.inspection_id, f.restaurant_id, f.location_id,
         f.restaurant_id is not null and not exists (select 1 from dim_restaurant r where r.restaurant_id = f.restaurant_id) as no_r,
         f.location_id is not null and not exists (select 1 from dim_location l where l.location_id = f.location_id) as no_l
  from fact_inspection f
) where no_r or no_l
"""

CHECK_SCORE_NONNEGATIVE_SQL = "select inspection_id, score from fact_inspection where score < 0"

CHECK_LENGTHS_SQL = " union all ".join(
    f"select '{t}' as table_name, '{c}' as column_name, {n} as max_length, "
    f"count(*) filter (where length(rtrim({c})) > {n}) as over_limit from {t}"
    for t, c, n in LENGTH_LIMITS
)


def _any_over_sql(table: str) -> str:
    return " or ".join(f"coalesce(length(rtrim({c})) > {n}, false)" for t, c, n in LENGTH_LIMITS if t == table)


def _pk_violations_sql(table: str, key: str) -> str:
    return (
        f"(select count(*) filter (where {key} is null) from {table}) + "
        f"(select coalesce(sum(n - 1), 0) from (select count(*) as n from {table} group by {key} having count(*) > 1))"
    )


STAR_INTEGRITY_REPORT_SQL = f"""
with counts as (
  select 'restaurant_pk' as constraint_name, {_pk_violations_sql("dim_restaurant", "restaurant_id")} as violations
  union all select 'location_pk', {_pk_violations_sql("dim_location", "location_id")}
  union all select 'inspection_pk', {_pk_violations_sql("fact_inspection", "inspection_id")}
  union all select 'location_unique', (select coalesce(sum(n - 1), 0) from (select count(*) as n from dim_location
      where borough is not null and zipcode is not null group by borough, zipcode having count(*) > 1))
  union all select 'restaurant_name_not_null', (select count(*) from dim_restaurant where name is null)
  union all select 'location_borough_not_null', (select count(*) from dim_location where borough is null)
  union all select 'fact_not_null', (select count(*) from fact_inspection
      where restaurant_id is null or location_id is null or inspection_date is null)
  union all select 'fact_restaurant_fk', (select count(*) from ({CHECK_FOREIGN_KEYS_SQL}) where missing in ('restaurant', 'both'))
  union all select 'fact_location_fk', (select count(*) from ({CHECK_FOREIGN_KEYS_SQL}) where missing in ('location', 'both'))
  union all select 'score_nonnegative', (select count(*) from fact_inspection where score < 0)
  union all select 'length_limits', (select count(*) from dim_restaurant where {_any_over_sql("dim_restaurant")})
      + (select count(*) from dim_location where {_any_over_sql("dim_location")})
      + (select count(*) from fact_inspection where {_any_over_sql("fact_inspection")})
)
select constraint_name, cast(violations as bigint) as violations, violations = 0 as passed from counts
"""

DUPLICATE_FACTS_SQL = """
select min(inspection_id) as first_id, count(*) as copies, restaurant_id, inspection_date
from fact_inspection
group by restaurant_id, location_id, inspection_date, score, grade, violation_description, critical_flag
having count(*) > 1
"""
