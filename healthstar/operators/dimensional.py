"""Dimensional loading: picking dimension rows, type-1 upserts, surrogate keys, lookups, deletes.

Ids are computed from data, not from sequences: a new id is the current maximum plus an
offset that is a pure function of the rows (a batch offset plus a line number, or a
position in a hash order), so a recomputed task after an executor loss yields the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthstar.functions import hash_order
from healthstar.operators.cleaning import CLEAN_DATASET_SQL
from healthstar.sources.landing import LATEST_KEY_SQL
from healthstar.operators.positions import hash_block, number_rows, running_total_before
from healthstar.schema import DENORMALIZED_COLUMNS
from healthstar.session import written

BATCH = ["landing_key"]


def first_row_per_key(
    clean: DataFrame, keys: list[str], order_col: str, value_cols: list[str], batch_cols: list[str] = BATCH
) -> DataFrame:
    """Per batch and key, the values of the row with the smallest ``order_col``.

    A min over a struct led by the order column, so it is a grouped aggregate with a
    map-side partial step: a key holding a large share of rows is combined where it lies
    instead of being gathered in one task. A null key forms one group of its own.
    """
    g = clean.groupBy(*batch_cols, *keys).agg(F.min(F.struct(order_col, *value_cols)).alias("_first"))
    return g.select(*batch_cols, *keys, *[F.col(f"_first.{c}").alias(c) for c in [order_col, *value_cols]])


def first_row_per_restaurant(clean: DataFrame, batch_cols: list[str] = BATCH, latest_by: list[str] | None = None) -> DataFrame:
    """Per batch, the first clean line of each restaurant: landing_key, restaurant_id, line_no, name, category.

    With ``latest_by``, columns that order the batches, only the line of each restaurant's latest batch, without the
    batch columns. It is found in one aggregate by restaurant, so a restaurant isn't shuffled once for every batch.
    """
    if latest_by is None:
        return first_row_per_key(clean, ["restaurant_id"], "line_no", ["name", "category"], batch_cols)
    order = F.struct(*latest_by, (-F.col("line_no")).alias("before"), "name", "category")
    g = clean.groupBy("restaurant_id").agg(F.max(order).alias("first"))
    return g.select("restaurant_id", (-F.col("first.before")).alias("line_no"), "first.name", "first.category")


def upsert_dimension(target: DataFrame, incoming: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """Type-1 upsert: incoming keys overwrite ``update_cols`` or are inserted; others stay.

    ``incoming`` must hold one row per key. One full outer join; the side is chosen by a
    presence marker, so an incoming null value overwrites too (unlike ``coalesce``).
    """
    t = target.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in update_cols])
    i = incoming.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in update_cols], F.lit(True).alias("_incoming"))
    j = t.join(i, keys, "full_outer")
    return j.select(
        *keys,
        *[F.when(F.col("_incoming"), F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c) for c in update_cols],
    )


def attribute_changes(dim: DataFrame, incoming: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Keys in both whose incoming values differ (null-safe, exact): key, old_<c>, new_<c>."""
    d = dim.select(key, *[F.col(c).alias(f"old_{c}") for c in cols])
    i = incoming.select(key, *[F.col(c).alias(f"new_{c}") for c in cols])
    j = d.join(i, key)
    changed = None
    for c in cols:
        diff = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        changed = diff if changed is None else changed | diff
    return j.where(changed)


def distinct_locations(clean: DataFrame, batch_cols: list[str] = BATCH) -> DataFrame:
    """Distinct (borough, zipcode) pairs per batch."""
    return clean.select(*batch_cols, "borough", "zipcode").distinct()


def add_new_members(dim: DataFrame, members: DataFrame, id_col: str, attrs: list[str], seed: int = 7) -> DataFrame:
    """Add members not yet in ``dim`` (null-safe match on ``attrs``) with new ids above the maximum.

    Existing rows and ids are untouched. New ids are max + 1.. in a hash order of the
    attributes, numbered block by block.
    """
    new = members.select(*attrs).distinct()
    cond = [dim[a].eqNullSafe(new[a]) for a in attrs]
    new = new.join(dim.select(*attrs), cond, "left_anti")
    base = max_id(dim, id_col)
    h = hash_order(seed, "member", *attrs)
    numbered = number_rows(new.withColumn("_h", h), ["_h", *attrs], hash_block(F.col("_h")), out="_pos")
    added = numbered.select((base + F.col("_pos")).cast("long").alias(id_col), *attrs)
    return dim.select(id_col, *attrs).unionByName(added)


def batch_id_offsets(clean: DataFrame, order_ts: Column, batch_cols: list[str] = BATCH, line_col: str = "line_no") -> DataFrame:
    """Per batch, the id offset that makes ``offset + line number`` unique across batches.

    One row per batch: the batch columns and ``id_offset``, the sum of the largest line
    numbers of all batches before it in the order of ``order_ts`` (a timestamp, ties broken
    by the batch columns). Batches are far fewer than lines, and the sum runs day by day.
    """
    per_batch = clean.groupBy(*batch_cols).agg(
        F.max(line_col).cast("long").alias("_max_line"), F.min(order_ts).alias("_ts")
    )
    block = F.coalesce(F.floor(F.unix_seconds(F.col("_ts")) / 86400), F.lit(-(2**40)))
    return running_total_before(
        per_batch, ["_ts", *batch_cols], block, weight=F.col("_max_line"), out="id_offset"
    ).select(*batch_cols, "id_offset")


def assign_ids(
    clean: DataFrame,
    base: Column | int,
    id_col: str,
    order_ts: Column,
    batch_cols: list[str] = BATCH,
    line_col: str = "line_no",
) -> DataFrame:
    """Add ``id_col``: ids above every existing one, distinct across all rows.

    id = base + offset of the batch + line number, where ``base`` is the largest existing
    id (a number, or a scalar column such as ``max_id(facts, "inspection_id")``). Line
    numbers are unique within a batch and at least 1, and batch offsets are cumulative
    maximum line numbers, so ids never collide. They are not dense where lines were dropped.
    """
    base = F.lit(base) if isinstance(base, int) else base
    # As a table the offsets have a known, small size, so the lines aren't shuffled to meet them.
    offsets = written(clean.sparkSession, batch_id_offsets(clean, order_ts, batch_cols, line_col), "id-offsets")
    return clean.join(offsets, batch_cols).withColumn(
        id_col, base + F.col("id_offset") + F.col(line_col).cast("long")
    ).drop("id_offset")


def max_id(df: DataFrame, id_col: str) -> Column:
    """The largest ``id_col`` of ``df`` (0 when empty) as a lazy scalar subquery."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def one_id_per_member(dim: DataFrame, id_col: str, attrs: list[str]) -> DataFrame:
    """The smallest id of each distinct ``attrs``, so that a lookup never multiplies lines."""
    return dim.groupBy(*attrs).agg(F.min(id_col).alias(id_col))


def attach_key(lines: DataFrame, dim: DataFrame, attrs: list[str], id_col: str) -> DataFrame:
    """Left join on ``attrs`` (null equals null) to add the dimension's ``id_col``."""
    d = dim.select(id_col, *[F.col(a).alias(f"_d_{a}") for a in attrs])
    cond = [lines[a].eqNullSafe(d[f"_d_{a}"]) for a in attrs]
    return lines.join(d, cond, "left").drop(*[f"_d_{a}" for a in attrs])


def denormalize(facts: DataFrame, dim_restaurant: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Every fact with both parents, joined to its restaurant and location (inner joins)."""
    r = dim_restaurant.select("restaurant_id", "name", "category")
    loc = dim_location.select("location_id", "borough", "zipcode")
    return facts.join(r, "restaurant_id").join(loc, "location_id").select(*DENORMALIZED_COLUMNS)


def cascade_delete(dim: DataFrame, facts: DataFrame, removed: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete ``removed`` keys from the dimension and, by cascade, their facts.

    Returns (new dimension, new facts, report) where the report has one row per distinct
    removed key: key, found, facts_deleted. Facts go only with a found parent.
    """
    keys = removed.select(key).distinct()
    found = keys.join(dim.select(key), key, "left_semi").withColumn("found", F.lit(True))
    # Read back from a table, the keys are joined by a plain shuffle, in which Spark can split a busy key.
    found = written(removed.sparkSession, found, "removed-keys")
    fact_counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("facts_deleted")).join(found.select(key), key, "left_semi")
    report = (
        keys.join(found, key, "left")
        .join(fact_counts, key, "left")
        .select(
            key,
            F.coalesce("found", F.lit(False)).alias("found"),
            F.coalesce("facts_deleted", F.lit(0)).cast("long").alias("facts_deleted"),
        )
    )
    new_dim = dim.join(found.select(key), key, "left_anti")
    new_facts = facts.join(found.select(key), key, "left_anti")
    return new_dim, new_facts, report


# ---------------------------------------------------------------------------------------------
# Results stated in SQL over the tables registered under their own names (DuckDB dialect);
# tests run them as an independent check.

DENORMALIZED_INSPECTIONS_SQL = """
select f.inspection_id, f.restaurant_id, r.name, r.category, f.location_id, l.borough, l.zipcode,
       f.inspection_date, f.score, f.grade, f.violation_description, f.critical_flag
from fact_inspection f
join dim_restaurant r on f.restaurant_id = r.restaurant_id
join dim_location l on f.location_id = l.location_id
"""

APPLY_REMOVAL_REQUESTS_SQL = """
select q.restaurant_id,
       exists (select 1 from dim_restaurant r where r.restaurant_id = q.restaurant_id) as found,
       case when exists (select 1 from dim_restaurant r where r.restaurant_id = q.restaurant_id)
            then (select count(*) from fact_inspection f where f.restaurant_id = q.restaurant_id) else 0 end as facts_deleted
from (select distinct restaurant_id from removal_requests) q
"""

FIRST_ROW_PER_RESTAURANT_SQL = f"""
select landing_key, restaurant_id, min(line_no) as line_no,
       arg_min(name, line_no) as name, arg_min(category, line_no) as category
from ({CLEAN_DATASET_SQL}) group by landing_key, restaurant_id
"""

DISTINCT_LOCATIONS_SQL = f"""
select distinct landing_key, borough, zipcode from ({CLEAN_DATASET_SQL})
"""

ATTACH_LOCATION_ID_SQL = f"""
select c.landing_key, c.line_no, c.borough, c.zipcode, l.location_id
from ({CLEAN_DATASET_SQL}) c
left join dim_location l on c.borough is not distinct from l.borough and c.zipcode is not distinct from l.zipcode
"""

# Restaurants of the latest batch against the dimension: the type-1 upsert and its preview.
_LATEST_FIRSTS_SQL = f"""
select * from ({FIRST_ROW_PER_RESTAURANT_SQL}) where landing_key = ({LATEST_KEY_SQL})
"""

UPSERT_RESTAURANT_DIM_SQL = f"""
select coalesce(i.restaurant_id, d.restaurant_id) as restaurant_id,
       case when i.restaurant_id is not null then i.name else d.name end as name,
       case when i.restaurant_id is not null then i.category else d.category end as category
from dim_restaurant d full outer join ({_LATEST_FIRSTS_SQL}) i on d.restaurant_id = i.restaurant_id
"""

RESTAURANT_ATTRIBUTE_CHANGES_SQL = f"""
select d.restaurant_id, d.name as old_name, i.name as new_name, d.category as old_category, i.category as new_category
from dim_restaurant d join ({_LATEST_FIRSTS_SQL}) i on d.restaurant_id = i.restaurant_id
where d.name is distinct from i.name or d.category is distinct from i.category
"""
