"""The raw landing zone: batch inventory, late arrivals, CSV batches, staging and fact layout.

A landed batch is one CSV object under a key ``raw/raw_restaurant_data_<yyyyMMdd_HHmmss>.csv``;
as rows it is (landing_key, line_no, landed_at, ten text columns). CSV batches are written as
one folder per key (Hive-style ``landing_key=...`` partitions) with many part files, in line
order, and read back with an all-text schema; line numbers are recovered from file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthstar.functions import key_time
from healthstar.operators.cleaning import NULLED_LINES_SQL, null_tokens
from healthstar.operators.positions import number_rows, running_total_before
from healthstar.schema import FACT_COLUMNS, RAW_COLUMNS, RAW_TEXT_SCHEMA
from healthstar.session import written

# CSV dialect of landed batches: header line, doubled quotes, values kept byte for byte
# (no trimming), quoted line breaks allowed, empty field = null, quoted empty = empty text.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Upper bound of lines per written CSV part file; it bounds the work of recovering line
# numbers, which happens one file at a time.
MAX_LINES_PER_FILE = 100_000

_PART_NAME_C = r"-c(\d+)\.csv$"


def batch_keys(landed: DataFrame) -> DataFrame:
    """One row per landing key: landing_key, key_time, landed_at (earliest arrival), lines."""
    return landed.groupBy("landing_key").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines")
    ).withColumn("key_time", key_time("landing_key"))


def latest_key(landed: DataFrame) -> str | None:
    """The landing key with the latest key time (ties: the greatest key), or None if empty."""
    row = batch_keys(landed).agg(F.max(F.struct("key_time", "landing_key")).alias("m")).first()
    return None if row is None or row.m is None else row.m.landing_key


def landed_batch_inventory(landed: DataFrame) -> DataFrame:
    """Per landing key: key_time, landed_at, lines, distinct_lines and replay_of.

    A replay is a key whose set of (line_no, ten columns) rows equals an earlier key's.
    Candidates are found by an order-independent fingerprint (two 64-bit hash sums and the
    line count), then confirmed by joining their rows to the original's, so a fingerprint
    collision can never name a wrong original. Each key is compared with one original only,
    never pairwise within a group, and only the rows of candidate keys and of the originals
    they name are shuffled for that comparison.
    """
    cols = ["line_no", *RAW_COLUMNS]
    # A hash passes over nulls, so flags tell which columns are null.
    flagged = [*cols, *(F.isnull(c) for c in cols)]
    h1 = F.xxhash64(F.lit("a"), *flagged).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("b"), *flagged).cast("decimal(38,0)")
    # Lines are dealt out by their content first, so no task holds all the different lines that it scans.
    content = landed.select(F.col("landing_key").alias("_key"), *RAW_COLUMNS).repartition("_key", *RAW_COLUMNS).distinct()
    distinct = content.groupBy("_key").agg(F.count(F.lit(1)).alias("distinct_lines"))
    totals = landed.groupBy("landing_key").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("_f1"), F.sum(h2).alias("_f2")
    )
    per_key = totals.join(distinct, F.col("landing_key").eqNullSafe(F.col("_key"))).drop("_key").withColumn("key_time", key_time("landing_key"))
    same = Window.partitionBy("lines", "_f1", "_f2")
    first = F.min(F.struct("key_time", "landing_key")).over(same)
    cand = per_key.withColumn("_orig", first).where(
        (F.col("_orig.landing_key") != F.col("landing_key")) & (F.col("_orig.key_time") < F.col("key_time"))
    ).select("landing_key", F.col("_orig.landing_key").alias("_orig_key"), "lines")

    mine = landed.select("landing_key", *cols).join(cand, "landing_key")
    originals = cand.select(F.col("_orig_key").alias("landing_key")).distinct()
    theirs = landed.join(originals, "landing_key", "left_semi").select(
        F.col("landing_key").alias("_orig_key"), *[F.col(c).alias(f"_o_{c}") for c in cols]
    )
    cond = [mine["_orig_key"] == theirs["_orig_key"]] + [mine[c].eqNullSafe(theirs[f"_o_{c}"]) for c in cols]
    matched = mine.join(theirs, cond).groupBy("landing_key", mine["_orig_key"], "lines").agg(F.count(F.lit(1)).alias("_m"))
    confirmed = matched.where(F.col("_m") == F.col("lines")).select("landing_key", F.col("_orig_key").alias("replay_of"))
    return per_key.join(confirmed, "landing_key", "left").select(
        "landing_key", "key_time", "landed_at", "lines", F.col("distinct_lines").cast("long"), "replay_of"
    )


# Key times as seconds from this many seconds before 1970 are positive and fit in so many bits.
_EARLIEST_SECONDS = 1 << 36
_SECOND_BITS = 39


def _overtakers(batches: DataFrame) -> DataFrame:
    """Per landing key, the other keys with a later key time that landed earlier.

    Two key times differ first in one binary digit, where the later has a 1. So per digit, keys are
    grouped by the digits above it, and each key with a 0 counts the keys with a 1 that landed
    before it: running counts over a fixed number of rows per key, and no row per pair.
    """
    seconds = F.unix_seconds("key_time") + F.lit(_EARLIEST_SECONDS)
    digits = batches.select(
        "landing_key", "landed_at", seconds.alias("_s"), F.explode(F.sequence(F.lit(0), F.lit(_SECOND_BITS - 1))).alias("_digit")
    )
    above = F.expr("shiftright(_s, _digit + 1)")
    marked = digits.select("landing_key", "landed_at", "_digit", above.alias("_above"), F.expr("shiftright(_s, _digit) & 1").alias("_one"))
    day = F.floor(F.unix_seconds("landed_at") / 86400)
    # Zeros come first among keys of one arrival time, as only earlier arrivals count.
    counted = running_total_before(marked, ["landed_at", "_one"], day, ["_digit", "_above"], F.col("_one"), "_before")
    return counted.where(F.col("_one") == 0).groupBy("landing_key").agg(F.sum("_before").alias("overtaken"))


def late_landings(landed: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Keys that landed more than ``max_delay_seconds`` after their key time.

    Columns: landing_key, key_time, landed_at, delay_seconds, overtaken (keys with a later
    key time that landed earlier).
    """
    b = written(landed.sparkSession, batch_keys(landed).select("landing_key", "key_time", "landed_at"), "batch-keys")
    delay_us = F.unix_micros("landed_at") - F.unix_micros("key_time")
    late = b.where(delay_us > F.lit(max_delay_seconds * 1_000_000))
    counts = _overtakers(b.where(F.col("key_time").isNotNull()))
    return late.join(counts, "landing_key", "left").select(
        "landing_key",
        "key_time",
        "landed_at",
        (delay_us / 1_000_000).cast("long").alias("delay_seconds"),
        F.coalesce("overtaken", F.lit(0)).cast("long").alias("overtaken"),
    )


def write_csv_batches(batches: DataFrame, root: str, mode: str = "errorifexists", max_lines_per_file: int = MAX_LINES_PER_FILE) -> None:
    """Write each landing key as headered CSV, lines in line_no order, under ``root``.

    Rows are range-partitioned on (landing_key, line_no), so a big batch spreads over many
    tasks and files while each file holds a contiguous, sorted run of its lines. As in any
    CSV file an empty field means null, so empty text reads back as null.
    """
    (
        batches.select("landing_key", "line_no", *RAW_COLUMNS)
        .repartitionByRange("landing_key", "line_no")
        .sortWithinPartitions("landing_key", "line_no")
        .drop("line_no")
        .write.mode(mode)
        .partitionBy("landing_key")
        .option("maxRecordsPerFile", max_lines_per_file)
        .options(**CSV_OPTIONS)
        .csv(root)
    )


def landed_keys(spark: SparkSession, root: str) -> DataFrame:
    """The landing keys that have CSV files under ``root``, from the file listing alone.

    The binary-file source lists files without reading them when their content is not
    selected, so this costs a directory listing, not a scan of the landing zone.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(root)
    return files.select("landing_key").distinct()


def read_csv_batches(spark: SparkSession, root: str, keys: list[str] | DataFrame | None = None) -> DataFrame:
    """Read CSV batches with an all-text schema: landing_key, line_no (position in file order), ten columns.

    Files are not split (quoted line breaks), so each is read in order by one task; rows are
    numbered per file, and files of a key follow their part numbers. With ``keys`` only those
    batches' folders are read (partition pruning on the landing key); a table of keys has a column
    ``landing_key`` and goes to every task, as it can't be longer than the list of folders that planning holds.
    """
    schema = T.StructType([*RAW_TEXT_SCHEMA.fields, T.StructField("landing_key", T.StringType())])
    raw = spark.read.schema(schema).options(**CSV_OPTIONS).csv(root).select("*", F.col("_metadata.file_name").alias("_file"))
    if isinstance(keys, DataFrame):
        raw = raw.join(F.broadcast(keys.select("landing_key").where(F.col("landing_key").isNotNull())), "landing_key", "left_semi")
    elif keys is not None:
        raw = raw.where(F.col("landing_key").isin(keys))
    d = raw.select("landing_key", *RAW_COLUMNS, "_file", F.monotonically_increasing_id().alias("_row"))
    part = F.regexp_extract("_file", r"part-(\d+)", 1).cast("long")
    chunk = F.coalesce(F.regexp_extract("_file", _PART_NAME_C, 1).try_cast("long"), F.lit(0))
    d = d.withColumn("_block", part * F.lit(1 << 20) + chunk)
    numbered = number_rows(d, ["_block", "_row"], F.col("_block"), ["landing_key"], out="line_no")
    return numbered.select("landing_key", "line_no", *RAW_COLUMNS)


def overwrite_staging(batch: DataFrame, path: str) -> None:
    """Replace the staging table at ``path`` with one raw batch (NA tokens null, duplicates kept)."""
    null_tokens(batch.select("line_no", *RAW_COLUMNS)).write.mode("overwrite").parquet(path)


def write_facts_by_year(facts: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store facts partitioned by inspection year, sorted by date and restaurant in each file.

    Range partitioning on (year, date, restaurant) spreads a busy year over many tasks;
    readers filtering on year or date prune partitions and row groups.
    """
    (
        facts.select(*FACT_COLUMNS)
        .withColumn("inspection_year", F.year("inspection_date"))
        .repartitionByRange("inspection_year", "inspection_date", "restaurant_id")
        .sortWithinPartitions("inspection_year", "inspection_date", "restaurant_id")
        .write.mode(mode)
        .option("partitionOverwriteMode", "static")  # years that the facts no longer hold go as well
        .partitionBy("inspection_year")
        .parquet(path)
    )


def year_layout_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per stored year: rows, first and last date, distinct restaurants."""
    stored = spark.read.parquet(path)
    return stored.groupBy(F.col("inspection_year").cast("int").alias("inspection_year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("inspection_date").alias("first_date"),
        F.max("inspection_date").alias("last_date"),
        F.count_distinct("restaurant_id").alias("distinct_restaurants"),
    )


__all__ = [
    "CSV_LANDING_ROUNDTRIP_SQL",
    "CSV_OPTIONS",
    "LATE_LANDINGS_SQL",
    "PARTITION_FACT_LAYOUT_SQL",
    "READ_LANDED_BATCHES_SQL",
    "STAGING_OVERWRITE_SQL",
    "batch_keys",
    "landed_batch_inventory",
    "late_landings",
    "landed_keys",
    "latest_key",
    "overwrite_staging",
    "read_csv_batches",
    "write_csv_batches",
    "write_facts_by_year",
    "year_layout_summary",
]


# ---------------------------------------------------------------------------------------------
# Results stated in SQL over the tables registered under their own names (DuckDB dialect);
# tests run them as an independent check.

_KEY_TIME_SQL = r"strptime(regexp_extract(landing_key, '(\d{8}_\d{6})', 1), '%Y%m%d_%H%M%S')"
_RAW_LIST_SQL = ", ".join(RAW_COLUMNS)

READ_LANDED_BATCHES_SQL = f"""
select landing_key, line_no, {_KEY_TIME_SQL} as key_time, {_RAW_LIST_SQL} from ({NULLED_LINES_SQL})
"""

CSV_LANDING_ROUNDTRIP_SQL = f"select landing_key, line_no, {_RAW_LIST_SQL} from landed_rows"

# The landing key with the latest key time (ties: the greatest key).
LATEST_KEY_SQL = f"select landing_key from landed_rows order by {_KEY_TIME_SQL} desc, landing_key desc limit 1"

STAGING_OVERWRITE_SQL = f"""
select line_no, {_RAW_LIST_SQL} from ({NULLED_LINES_SQL}) where landing_key = ({LATEST_KEY_SQL})
"""

PARTITION_FACT_LAYOUT_SQL = """
select cast(year(inspection_date) as int) as inspection_year, count(*) as rows, min(inspection_date) as first_date,
       max(inspection_date) as last_date, count(distinct restaurant_id) as distinct_restaurants
from fact_inspection group by 1
"""

LATE_LANDINGS_SQL = f"""
with b as (
  select landing_key, {_KEY_TIME_SQL} as key_time, min(landed_at) as landed_at from landed_rows group by landing_key
)
select l.landing_key, l.key_time, l.landed_at,
       (epoch_us(l.landed_at) - epoch_us(l.key_time)) // 1000000 as delay_seconds,
       (select count(*) from b o where o.landing_key <> l.landing_key and o.key_time > l.key_time and o.landed_at < l.landed_at)
         as overtaken
from b l where epoch_us(l.landed_at) - epoch_us(l.key_time) > 3600000000
"""
