"""Ready-to-run jobs: each takes a SparkSession and a tables folder and returns a DataFrame.

A tables folder holds one Parquet table per name (``landed_rows.parquet``,
``fact_inspection.parquet`` ...). Jobs that write (loads, layouts, exports) write under a new
folder below ``spark.checkpoint.dir`` and never into the tables folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthstar import functions as fx
from healthstar.operators import cleaning, date_order, dimensional, noise, overlap, quality, similar_names
from healthstar.plans import audits, ingestion, loading, percentiles, publishing, refreshing, reports, score_breaks
from healthstar.plans.relational_loading import RelationalStar
from healthstar.plans.star_store import StarStore
from healthstar.schema import FACT_COLUMNS
from healthstar.session import new_work_dir, ship_package, written
from healthstar.sources import api, jdbc, landing, tables
from healthstar.streaming import landed_stream, overdue_visits, repeat_violations, report_upkeep

log = logging.getLogger(__name__)

KEY = ["landing_key", "line_no"]


def _tokens_nulled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.null_tokens(tables.landed_rows(spark, tables_dir))


# ---------------------------------------------------------------- cleaning, per landed line


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per group of identical lines in each landed batch (smallest line number)."""
    return cleaning.dedup_rows(tables.landed_rows(spark, tables_dir))


def title_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, category and borough of every line, title-cased the way cleaning does it."""
    t = _tokens_nulled(spark, tables_dir)
    return t.select(*KEY, *[fx.title_case(c).alias(c) for c in ("name", "category", "borough")])


def replace_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category of every line after title case, with missing or placeholder values as Unknown."""
    t = _tokens_nulled(spark, tables_dir)
    return t.select(*KEY, fx.replace_sentinels(fx.title_case("category")).alias("category"))


def normalize_zipcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zipcode of every line with 00000 for missing values and every '.0' removed."""
    t = _tokens_nulled(spark, tables_dir)
    return t.select(*KEY, fx.normalize_zipcode("zipcode").alias("zipcode"))


def fill_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade and violation text of every line with constants for missing values."""
    t = _tokens_nulled(spark, tables_dir)
    return t.select(
        *KEY,
        F.coalesce("grade", F.lit("N/A")).alias("grade"),
        F.coalesce("violation_description", F.lit("No violation recorded")).alias("violation_description"),
    )


def coerce_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every line as an int: numbers truncate toward zero, anything else is 0."""
    t = _tokens_nulled(spark, tables_dir)
    return t.select(*KEY, fx.coerce_int("score").alias("score"))


def clamp_negative_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coerced score of every line with negative values raised to 0."""
    t = _tokens_nulled(spark, tables_dir)
    return t.select(*KEY, fx.clamp_min(fx.coerce_int("score"), 0).alias("score"))


def parse_mixed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inspection date of every line parsed from its mixed formats (null when none fits)."""
    t = _tokens_nulled(spark, tables_dir)
    return t.select(*KEY, fx.parse_mixed_dates("inspection_date").alias("inspection_date"))


def dropped_bad_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated lines that cleaning drops because their date cannot be parsed."""
    return cleaning.dropped_bad_dates(tables.landed_rows(spark, tables_dir))


def clean_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed batch cleaned into typed, de-duplicated inspection lines."""
    return cleaning.clean_lines(tables.landed_rows(spark, tables_dir))


def duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical lines within each landed batch with their copy counts."""
    return cleaning.duplicate_rows_report(tables.landed_rows(spark, tables_dir))


def recover_misread_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean line's date, read day-first or month-first as its batch is written."""
    return date_order.recover_misread_dates(tables.landed_rows(spark, tables_dir))


def ambiguous_slash_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: slash dates, how many read differently month- and day-first, and lines."""
    return cleaning.ambiguous_slash_dates(tables.landed_rows(spark, tables_dir))


def run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: lines read, duplicates removed, bad dates dropped, lines kept, restaurants."""
    return cleaning.run_metrics(tables.landed_rows(spark, tables_dir))


def raw_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and column: missing values before cleaning."""
    return cleaning.raw_batch_profile(tables.landed_rows(spark, tables_dir))


def batch_load_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: whether the star load would accept it, and why not."""
    return cleaning.batch_load_readiness(tables.landed_rows(spark, tables_dir))


# ---------------------------------------------------------------- API pages


def json_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per JSON record of every successful page, with the keys present in it."""
    return api.page_records(tables.api_pages(spark, tables_dir))


def api_page_scan(spark: SparkSession, tables_dir: str, target_records: int = 10500) -> DataFrame:
    """Per run, the pages a sequential pager counts and how many of their records it keeps."""
    return api.api_page_scan(tables.api_pages(spark, tables_dir), target_records)


def map_api_fields(spark: SparkSession, tables_dir: str, target_records: int = 10500) -> DataFrame:
    """Kept API records of every run, renamed to the raw columns with defaults for absent keys."""
    return api.map_api_fields(tables.api_pages(spark, tables_dir), target_records)


def page_fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run: failures, retries, repeated pages, records kept and how the run ended."""
    return api.page_fetch_audit(tables.api_pages(spark, tables_dir))


# ---------------------------------------------------------------- fault injection


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return api.map_api_fields(tables.api_pages(spark, tables_dir))


def _written_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched records kept as a table: the duplicate and shuffle steps read them several times."""
    return written(spark, _records(spark, tables_dir), "records")


def inject_case_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched records with names lower-cased (about 10%) or upper-cased (about 9%)."""
    return noise.inject_case_noise(_records(spark, tables_dir)).select("run_id", "record_no", "name")


def inject_blanks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched records with category, zipcode, score and grade blanked at fixed rates."""
    return noise.inject_blanks(_records(spark, tables_dir)).select("run_id", "record_no", *noise.BLANK_RATES)


def inject_date_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched records with dates rewritten in three weighted formats."""
    return noise.inject_date_formats(_records(spark, tables_dir)).select("run_id", "record_no", "inspection_date")


def inject_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched records plus exactly 400 drawn copies per non-empty run."""
    d = noise.inject_duplicates(_written_records(spark, tables_dir))
    return d.select("run_id", "record_no", "is_copy", *cleaning.RAW_COLUMNS)


def shuffle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A random position 1..n for every fetched record within its run."""
    return noise.shuffle_rows(_written_records(spark, tables_dir)).select("run_id", "record_no", "position")


def corrupt_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched runs dirtied the way ingestion dirties them, numbered in shuffled order."""
    return noise.corrupt_dataset(_written_records(spark, tables_dir))


# ---------------------------------------------------------------- landing zone


def read_landed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing zone read with an all-text schema, key time and NA tokens as null."""
    t = _tokens_nulled(spark, tables_dir)
    return t.select(*KEY, fx.key_time("landing_key").alias("key_time"), *cleaning.RAW_COLUMNS)


# ---------------------------------------------------------------- star schema checks


def _star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    r, loc, f = tables.star_tables(spark, tables_dir)
    return {"dim_restaurant": r, "dim_location": loc, "fact_inspection": f}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts of every column the star schema declares required."""
    return quality.check_not_null(_star(spark, tables_dir))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary and unique key values in the star tables."""
    return quality.check_unique_keys(*tables.star_tables(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose restaurant or location has no parent row."""
    r, loc, f = tables.star_tables(spark, tables_dir)
    return quality.orphan_facts(f, r, loc)


def check_score_nonnegative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts with a negative score."""
    return quality.negative_scores(tables.fact_inspection(spark, tables_dir))


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values longer than their declared character limits, per limited column."""
    return quality.check_lengths(_star(spark, tables_dir))


def star_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every declared constraint of the star schema with its violation count."""
    return quality.star_integrity_report(*tables.star_tables(spark, tables_dir))


def duplicate_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts repeated under different ids."""
    return quality.duplicate_facts(tables.fact_inspection(spark, tables_dir))


def denormalized_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact joined to its restaurant and location."""
    r, loc, f = tables.star_tables(spark, tables_dir)
    return dimensional.denormalize(f, r, loc)


# ---------------------------------------------------------------- reports


def cleanest_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three cleanest established restaurant groups per borough."""
    r, loc, f = tables.star_tables(spark, tables_dir)
    return reports.cleanest_per_borough(f, r, loc)


def critical_rate_by_cuisine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten cuisines with the highest share of critical violations (over 100 facts)."""
    r, _, f = tables.star_tables(spark, tables_dir)
    return reports.critical_rate_by_cuisine(f, r)


def critical_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Critical violations and their mean score per year and month."""
    return reports.critical_monthly_trend(tables.fact_inspection(spark, tables_dir))


def worst_cuisines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten cuisines with the highest mean score (over 50 facts)."""
    r, _, f = tables.star_tables(spark, tables_dir)
    return reports.worst_cuisines(f, r)


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per year-month label."""
    return reports.monthly_volume(tables.fact_inspection(spark, tables_dir))


def borough_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score and distinct restaurants per borough."""
    _, loc, f = tables.star_tables(spark, tables_dir)
    return reports.borough_scores(f, loc)


def borough_scores_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Borough scores with a sketch-based distinct restaurant count."""
    _, loc, f = tables.star_tables(spark, tables_dir)
    return reports.borough_scores_approx(f, loc)


def restaurant_inspection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant: facts, mean score, critical violations, first and last dates."""
    r, _, f = tables.star_tables(spark, tables_dir)
    return reports.restaurant_inspection_summary(f, r)


def borough_category_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts, mean score and critical violations per borough and cuisine."""
    r, loc, f = tables.star_tables(spark, tables_dir)
    return reports.borough_category_scores(f, r, loc)


def critical_rate_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of critical facts per borough."""
    _, loc, f = tables.star_tables(spark, tables_dir)
    return reports.critical_rate_by_borough(f, loc)


def monthly_volume_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per borough and year-month label."""
    _, loc, f = tables.star_tables(spark, tables_dir)
    return reports.monthly_volume_by_borough(f, loc)


def grade_distribution_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts per borough and grade with their share of the borough's facts."""
    _, loc, f = tables.star_tables(spark, tables_dir)
    return reports.grade_distribution_by_borough(f, loc)


# ---------------------------------------------------------------- audits


def restaurant_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name and category each restaurant has carried, with the batch that set it."""
    return audits.restaurant_history(tables.landed_rows(spark, tables_dir), tables.dim_restaurant(spark, tables_dir))


def resolve_restaurant_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants registered under several ids, by nearly equal names at the same place."""
    return similar_names.resolve_restaurant_ids(tables.dim_restaurant(spark, tables_dir), tables.fact_inspection(spark, tables_dir))


def monthly_score_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months in which a cuisine's scores moved to a lastingly different level."""
    ship_package(spark)
    return score_breaks.monthly_score_breaks(tables.fact_inspection(spark, tables_dir), tables.dim_restaurant(spark, tables_dir))


def score_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of scores for every combination of borough, category and year."""
    restaurants, locations, facts = tables.star_tables(spark, tables_dir)
    return percentiles.score_percentiles(facts, restaurants, locations)


def inspections_under_past_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored inspection under the name and category its restaurant carried that day."""
    return audits.inspections_under_past_names(tables.fact_inspection(spark, tables_dir), restaurant_history(spark, tables_dir))


def grade_score_consistency(spark: SparkSession, tables_dir: str, highest_a: int = 13, highest_b: int = 27) -> DataFrame:
    """Inspections whose letter grade disagrees with their score."""
    return audits.grade_score_consistency(tables.fact_inspection(spark, tables_dir), highest_a, highest_b)


def restaurant_visit_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every restaurant's visits with their violations and the change of score between them."""
    return audits.restaurant_visit_trend(tables.fact_inspection(spark, tables_dir))


def cleaning_recovery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column, how many fetched values cleaning does not bring back after known damage."""
    return audits.cleaning_recovery_check(api.map_api_fields(tables.api_pages(spark, tables_dir)))


# ---------------------------------------------------------------- landing zone: inventory and files


def landed_batch_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed batches with key time, arrival, line counts and the batch each replays."""
    return landing.landed_batch_inventory(tables.landed_rows(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Batches that landed more than an hour after their key time, and how many overtook them."""
    return landing.late_landings(tables.landed_rows(spark, tables_dir), max_delay_seconds)


def overlapping_batches(spark: SparkSession, tables_dir: str, min_share: float = 0.1) -> DataFrame:
    """Pairs of landed batches that have a tenth or more of the smaller one's clean lines in common."""
    landed = tables.landed_rows(spark, tables_dir)
    return overlap.overlapping_batches(cleaning.clean_lines(landed), min_share, lines=landed.count())


def csv_landing_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed batch written as headered CSV under its key and read back."""
    root = new_work_dir(spark, "landing")
    landing.write_csv_batches(tables.landed_rows(spark, tables_dir), root)
    return landing.read_csv_batches(spark, root).select(*KEY, *cleaning.RAW_COLUMNS)


def _batch_key(landed: DataFrame, landing_key: str | None) -> str:
    key = landing_key or landing.latest_key(landed)
    if key is None:
        raise loading.BatchRejected("the landing zone is empty")
    return key


def staging_overwrite(spark: SparkSession, tables_dir: str, landing_key: str | None = None) -> DataFrame:
    """The staging table after it is replaced by one raw batch (default: the latest key)."""
    landed = tables.landed_rows(spark, tables_dir)
    key = _batch_key(landed, landing_key)
    path = f"{new_work_dir(spark, 'staging')}/staging"
    landing.overwrite_staging(landed.where(F.col("landing_key") == key), path)
    return spark.read.parquet(path)


def partition_fact_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts stored partitioned by inspection year; per year: rows, date range, restaurants."""
    path = f"{new_work_dir(spark, 'facts-by-year')}/fact_inspection"
    landing.write_facts_by_year(tables.fact_inspection(spark, tables_dir), path)
    return landing.year_layout_summary(spark, path)


# ---------------------------------------------------------------- dimensional steps


def _clean(spark: SparkSession, tables_dir: str, landing_key: str | None = None, default_latest: bool = False) -> DataFrame:
    landed = tables.landed_rows(spark, tables_dir)
    if landing_key or default_latest:
        landed = landed.where(F.col("landing_key") == _batch_key(landed, landing_key))
    return cleaning.clean_lines(landed)


def first_row_per_restaurant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch, the first clean line of each restaurant."""
    return dimensional.first_row_per_restaurant(_clean(spark, tables_dir))


def upsert_restaurant_dim(spark: SparkSession, tables_dir: str, landing_key: str | None = None) -> DataFrame:
    """The restaurant dimension after a type-1 upsert of one batch (default: the latest key)."""
    clean = _clean(spark, tables_dir, landing_key, default_latest=True)
    if not clean.where(F.col("restaurant_id").isNull()).isEmpty():
        raise loading.BatchRejected("the batch has clean lines without restaurant_id")
    incoming = dimensional.first_row_per_restaurant(clean)
    updated = dimensional.upsert_dimension(tables.dim_restaurant(spark, tables_dir), incoming, ["restaurant_id"], ["name", "category"])
    path = f"{new_work_dir(spark, 'dim-restaurant')}/dim_restaurant"
    updated.write.parquet(path)
    return spark.read.parquet(path)


def restaurant_attribute_changes(spark: SparkSession, tables_dir: str, landing_key: str | None = None) -> DataFrame:
    """Known restaurants that one batch (default: the latest key) would rename or re-categorise."""
    incoming = dimensional.first_row_per_restaurant(_clean(spark, tables_dir, landing_key, default_latest=True))
    changes = dimensional.attribute_changes(tables.dim_restaurant(spark, tables_dir), incoming, "restaurant_id", ["name", "category"])
    return changes.select("restaurant_id", "old_name", "new_name", "old_category", "new_category")


def distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct borough and zipcode pairs of each cleaned batch."""
    return dimensional.distinct_locations(_clean(spark, tables_dir))


def insert_new_locations(spark: SparkSession, tables_dir: str, landing_key: str | None = None) -> DataFrame:
    """The location dimension after adding one batch's unseen pairs (default: the latest key)."""
    clean = _clean(spark, tables_dir, landing_key, default_latest=True)
    updated = dimensional.add_new_members(tables.dim_location(spark, tables_dir), clean, "location_id", ["borough", "zipcode"])
    path = f"{new_work_dir(spark, 'dim-location')}/dim_location"
    updated.write.parquet(path)
    return spark.read.parquet(path)


def assign_inspection_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new inspection id for every clean line of every batch, above all existing ids."""
    # The ids need the lines twice, but only their keys: kept as a table, these cost one cleaning and little room.
    clean = written(spark, _clean(spark, tables_dir).select(*KEY), "clean-line-keys")
    base = dimensional.max_id(tables.fact_inspection(spark, tables_dir), "inspection_id")
    ids = dimensional.assign_ids(clean, base, "inspection_id", fx.key_time("landing_key"))
    return ids.select(*KEY, "inspection_id")


def attach_location_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location id of every clean line, looked up by borough and zipcode."""
    clean = _clean(spark, tables_dir).select(*KEY, "borough", "zipcode")
    return dimensional.attach_key(clean, tables.dim_location(spark, tables_dir), ["borough", "zipcode"], "location_id")


def apply_removal_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete requested restaurants and their facts; per requested id: found and facts deleted."""
    root = new_work_dir(spark, "removals")
    dim, facts, report = dimensional.cascade_delete(
        tables.dim_restaurant(spark, tables_dir),
        tables.fact_inspection(spark, tables_dir),
        tables.removal_requests(spark, tables_dir),
        "restaurant_id",
    )
    report.write.parquet(f"{root}/report")
    dim.write.parquet(f"{root}/dim_restaurant")
    facts.write.parquet(f"{root}/fact_inspection")
    return spark.read.parquet(f"{root}/report")


# ---------------------------------------------------------------- loads


def _store_from_tables(spark: SparkSession, tables_dir: str, purpose: str, empty: bool = False) -> StarStore:
    root = new_work_dir(spark, purpose)
    if empty:
        return StarStore.create(spark, root)
    r, loc, _ = tables.star_tables(spark, tables_dir)
    return StarStore.create(spark, root, r, loc, adopted_facts=tables.table_path(tables_dir, "fact_inspection"))


def _denormalized(store: StarStore) -> DataFrame:
    r, loc, f = store.tables()
    return dimensional.denormalize(f, r, loc)


def load_star_schema(spark: SparkSession, tables_dir: str, landing_key: str | None = None) -> DataFrame:
    """Validate one cleaned batch and load it; the new facts.

    The default batch is the latest one the load accepts; a named batch that fails validation stops the job with nothing
    written.
    """
    store = _store_from_tables(spark, tables_dir, "star")
    landed = tables.landed_rows(spark, tables_dir)
    if landing_key:
        result = loading.load_batches(store, landed.where(F.col("landing_key") == landing_key), strict=True)
    else:
        result = loading.load_latest_batch(store, landed)
    return spark.read.parquet(store.path("fact_inspection", result.version)).select(*FACT_COLUMNS)


def load_landed_batch(spark: SparkSession, tables_dir: str, landing_key: str | None = None) -> DataFrame:
    """Stage, clean and load one batch (default: the latest key); all facts after the load."""
    store = _store_from_tables(spark, tables_dir, "star")
    landed = tables.landed_rows(spark, tables_dir)
    loading.load_landed_batch(store, landed, _batch_key(landed, landing_key))
    return _denormalized(store)


def load_pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed batch not loaded yet into the star; all facts after the last batch."""
    store = _store_from_tables(spark, tables_dir, "star")
    loading.load_pending_batches(store, tables.landed_rows(spark, tables_dir))
    return _denormalized(store)


def load_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the sound lines of every landed batch; the lines set aside, one row per fault."""
    store = _store_from_tables(spark, tables_dir, "star")
    loading.load_pending_batches(store, tables.landed_rows(spark, tables_dir), set_faulty_aside=True)
    return store.faulty_lines()


def rebuild_star_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star rebuilt from the raw landing zone, starting from empty tables."""
    store = _store_from_tables(spark, tables_dir, "rebuilt-star", empty=True)
    loading.load_pending_batches(store, tables.landed_rows(spark, tables_dir))
    return _denormalized(store)


def stream_landed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows read as a stream and loaded batch by batch into the star, with a checkpoint."""
    store = _store_from_tables(spark, tables_dir, "streamed-star")
    # A pattern in place of the plain path, as a stream then reads a single file as well as a folder of them.
    stream = landed_stream.landed_stream(spark, tables.table_path(tables_dir, "landed_row[s]"))
    landed_stream.drain(stream, store, f"{store.root}/_stream_checkpoint")
    return _denormalized(store)


def stream_repeat_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants cited for one critical violation on several dates, followed as batches land."""
    folder = new_work_dir(spark, "repeat-violations")
    stream = landed_stream.landed_stream(spark, tables.table_path(tables_dir, "landed_row[s]"))
    repeat_violations.watch(stream, folder)
    return repeat_violations.repeat_violations(spark, folder)


def stream_overdue_restaurants(spark: SparkSession, tables_dir: str, max_days: int = 365) -> DataFrame:
    """Restaurants that went longer than ``max_days`` without an inspection, followed as batches land."""
    folder = new_work_dir(spark, "overdue-visits")
    overdue_visits.watch(landed_stream.landed_stream(spark, tables.table_path(tables_dir, "landed_row[s]")), folder)
    return overdue_visits.overdue(spark, folder, max_days)


def keep_reports_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed batches loaded as they arrive; the figures behind the reports as they stood after each."""
    store = _store_from_tables(spark, tables_dir, "reported-star")
    upkeep = report_upkeep.ReportUpkeep(store, f"{store.root}/_reports")
    report_upkeep.follow_loads(landed_stream.landed_stream(spark, tables.table_path(tables_dir, "landed_row[s]")), upkeep)
    return upkeep.figures()


def publish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six reports written as tables; rows written per report."""
    r, loc, f = tables.star_tables(spark, tables_dir)
    return publishing.publish_reports(spark, f, r, loc, new_work_dir(spark, "reports"))


def jdbc_star_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The star tables copied into an embedded database and verified by reading them back."""
    r, loc, f = tables.star_tables(spark, tables_dir)
    url = jdbc.EMBEDDED_URL.format(name=new_work_dir(spark, "jdbc").rsplit("/", 1)[-1])
    out = jdbc.export_and_verify(
        spark,
        {"dim_restaurant": r, "dim_location": loc, "fact_inspection": f},
        url,
        jdbc.EMBEDDED_DRIVER,
        id_columns={"dim_location": "location_id", "fact_inspection": "inspection_id"},
    )
    return spark.createDataFrame(out.collect(), out.schema)


def jdbc_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed batch loaded into a star kept in an embedded database; all its facts after the last batch."""
    url = jdbc.EMBEDDED_URL.format(name=new_work_dir(spark, "jdbc-star").rsplit("/", 1)[-1])
    star = RelationalStar(spark, url, jdbc.EMBEDDED_DRIVER)
    star.place(*tables.star_tables(spark, tables_dir))
    star.load(tables.landed_rows(spark, tables_dir))
    r, loc, f = star.tables()
    return dimensional.denormalize(f, r, loc)


# ---------------------------------------------------------------- ingestion


def ingest_api_run(spark: SparkSession, tables_dir: str, target_records: int = 10500) -> DataFrame:
    """Every fetch run with records landed as a timestamped CSV batch; the landed lines.

    What became of each run is kept as a table, and runs that landed nothing are logged.
    """
    root = new_work_dir(spark, "landing")
    runs = ingestion.land_runs(spark, tables.api_pages(spark, tables_dir), root, target_records)
    runs = written(spark, runs, "landing-report")
    if missed := runs.where(~F.col("landed")).count():
        log.warning("%s of %s fetch runs landed nothing", missed, runs.count())
    return ingestion.landed_lines(spark, root, runs)


def _latest_loadable_run(pages: DataFrame, target_records: int) -> int | None:
    lines = ingestion.ingestion_runs(pages, target_records).withColumnRenamed("run_id", "_run")
    ready = cleaning.batch_load_readiness(lines, batch_cols=["_run"]).where(F.col("ready"))
    row = ready.agg(F.max("_run")).first()
    return None if row is None else row[0]


def ingest_then_load(spark: SparkSession, tables_dir: str, run_id: int | None = None, target_records: int = 10500) -> DataFrame:
    """One fetch run landed and, only if it landed, loaded into the star; all facts after.

    The default run is the latest one whose batch the load accepts.
    """
    pages = tables.api_pages(spark, tables_dir)
    run = run_id if run_id is not None else _latest_loadable_run(pages, target_records)
    run_pages = pages.where(F.col("run_id") == F.lit(run))
    root = new_work_dir(spark, "ingest")
    runs = ingestion.land_runs(spark, run_pages, f"{root}/landing", target_records)
    landed_run = runs.where(F.col("landed")).first()
    if landed_run is None:
        raise ingestion.NothingLanded(f"run {run} landed no batch")
    times = ingestion.run_landing_times(run_pages)
    lines = ingestion.landed_lines(spark, f"{root}/landing", runs).join(times, "run_id").select(
        "landing_key", "line_no", F.col("landing_time").alias("landed_at"), *cleaning.RAW_COLUMNS
    )
    store = _store_from_tables(spark, tables_dir, "ingested-star")
    loading.load_landed_batch(store, lines, landed_run.landing_key)
    return _denormalized(store)


def refresh_star_from_api(spark: SparkSession, tables_dir: str, target_records: int = 10500) -> DataFrame:
    """Every fetch run landed and loaded in turn into one star; what each run did to it."""
    store = _store_from_tables(spark, tables_dir, "refreshed-star")
    pages = tables.api_pages(spark, tables_dir)
    return refreshing.refresh_star(pages, new_work_dir(spark, "landing"), store, target_records)
