"""Fetched API pages as data: record expansion, the paging scan, field mapping and audits.

A table of page requests (one row per HTTP request: run_id, page_offset, page_limit,
requested_at, http_status, body) is what both the live fetcher (``rest.py``) and a recorded
fetch log provide. The scan reproduces how a sequential pager reads one run: by offset from 0
in steps of the page size, taking the latest successful page at each offset, stopping before
the first offset that never succeeded and after the first empty page, then cutting the records
to the target count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthstar.operators.positions import running_total_before
from healthstar.schema import API_FIELD_MAP, API_FIELDS

_RECORD_SCHEMA = ", ".join(f"{f} string" for f in API_FIELDS)
_NO_STOP = 2**62
# Pages per block of the running record count; a run of any length is split into blocks.
_PAGES_PER_BLOCK = 1024


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of every successful page (pages fetched twice included).

    Columns: request_id, record_pos (1-based), the ten API fields as text exactly as in the
    JSON (null when absent or JSON null) and present_keys (keys of the object in order,
    JSON-null ones included). Bodies that are not JSON arrays yield nothing.
    """
    ok = pages.where(F.col("http_status") == 200).select("request_id", "body")
    items = ok.select("request_id", F.posexplode(F.from_json("body", "array<string>")).alias("pos", "item"))
    parsed = items.select(
        "request_id",
        (F.col("pos") + 1).cast("int").alias("record_pos"),
        F.from_json("item", _RECORD_SCHEMA).alias("r"),
        F.json_object_keys("item").alias("present_keys"),
    )
    return parsed.select("request_id", "record_pos", *[F.col(f"r.{f}").alias(f) for f in API_FIELDS], "present_keys")


def _page_index(pages: DataFrame) -> DataFrame:
    aligned = (F.col("page_limit") > 0) & (F.pmod(F.col("page_offset"), F.col("page_limit")) == 0)
    return pages.withColumn("page_no", F.when(aligned, (F.col("page_offset") / F.col("page_limit")).cast("long")))


def scanned_pages(pages: DataFrame) -> DataFrame:
    """Per run, the pages a sequential pager counts, with no cap on records.

    Columns: run_id, page_offset, page_no, request_id (the counted request), records (array
    length), records_before (records of earlier counted pages).
    """
    n = F.json_array_length("body")
    good = _page_index(pages).where((F.col("http_status") == 200) & n.isNotNull() & F.col("page_no").isNotNull())
    latest = good.groupBy("run_id", "page_no").agg(
        F.max(F.struct("requested_at", "request_id", n.alias("records"), "page_offset")).alias("p")
    ).select("run_id", "page_no", "p.request_id", "p.records", "p.page_offset")

    present = latest.select("run_id", "page_no")
    next_missing = (
        present.select("run_id", (F.col("page_no") + 1).alias("page_no"))
        .join(present, ["run_id", "page_no"], "left_anti")
        .groupBy("run_id")
        .agg(F.min("page_no").alias("first_missing"))
    )
    per_run = latest.groupBy("run_id").agg(
        F.max(F.when(F.col("page_no") == 0, True)).alias("has_first"),
        F.min(F.when(F.col("records") == 0, F.col("page_no"))).alias("first_empty"),
    )
    stop = per_run.join(next_missing, "run_id", "left").select(
        "run_id",
        F.when(
            F.col("has_first").isNull(), F.lit(0)
        ).otherwise(
            F.least(F.coalesce("first_missing", F.lit(_NO_STOP)), F.coalesce(F.col("first_empty") + 1, F.lit(_NO_STOP)))
        ).alias("stop_page"),
    )
    counted = latest.join(stop, "run_id").where(F.col("page_no") < F.col("stop_page")).drop("stop_page")
    return running_total_before(
        counted,
        ["page_no"],
        F.floor(F.col("page_no") / _PAGES_PER_BLOCK),
        ["run_id"],
        weight=F.col("records"),
        out="records_before",
    )


def api_page_scan(pages: DataFrame, target_records: int = 10500) -> DataFrame:
    """Pages that contribute records, as a pager with a record target reads them.

    Columns: run_id, page_offset, request_id, records (records kept from the page).
    """
    s = scanned_pages(pages)
    kept = F.least(F.col("records"), F.greatest(F.lit(target_records) - F.col("records_before"), F.lit(0)))
    return s.select("run_id", "page_offset", "request_id", kept.cast("int").alias("records")).where(F.col("records") > 0)


def kept_records(pages: DataFrame, target_records: int = 10500) -> DataFrame:
    """The records a pager keeps, numbered 1.. per run: run_id, record_no, API fields, present_keys."""
    s = scanned_pages(pages)
    kept = F.least(F.col("records"), F.greatest(F.lit(target_records) - F.col("records_before"), F.lit(0)))
    chosen = s.select("run_id", "request_id", "records_before", kept.alias("kept")).where(F.col("kept") > 0)
    recs = page_records(pages.join(chosen.select("request_id"), "request_id", "left_semi"))
    return recs.join(chosen, "request_id").where(F.col("record_pos") <= F.col("kept")).select(
        "run_id",
        (F.col("records_before") + F.col("record_pos")).cast("int").alias("record_no"),
        *API_FIELDS,
        "present_keys",
    )


def map_fields(records: DataFrame, key_cols: list[str] = ("run_id", "record_no")) -> DataFrame:
    """Rename API fields to the raw columns; an absent key takes its default, JSON null stays null."""
    cols = []
    for src, dst, default in API_FIELD_MAP:
        present = F.array_contains(F.col("present_keys"), F.lit(src))
        fill = F.lit(default).cast("string")
        cols.append(F.when(F.coalesce(present, F.lit(False)), F.col(src)).otherwise(fill).alias(dst))
    return records.select(*key_cols, *cols)


def map_api_fields(pages: DataFrame, target_records: int = 10500) -> DataFrame:
    """Kept records of every run with raw column names and defaults: run_id, record_no, ten columns."""
    return map_fields(kept_records(pages, target_records))


def page_fetch_audit(pages: DataFrame) -> DataFrame:
    """Per run: requests, failures, repeated offsets, pages and records counted, how it ended."""
    per_offset = pages.groupBy("run_id", "page_offset").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_offset.groupBy("run_id").agg(F.count_if(F.col("n") > 1).alias("repeated_offsets"))
    base = pages.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("http_status") != 200).alias("failed_requests"),
    )
    s = scanned_pages(pages)
    counted = s.groupBy("run_id").agg(
        F.count_if(F.col("records") > 0).alias("pages_counted"),
        F.sum("records").cast("long").alias("records_kept"),
        F.max("page_no").alias("last_page"),
        F.max(F.when(F.col("records") == 0, True)).alias("ended_empty"),
    )
    requested = _page_index(pages).select("run_id", "page_no").where(F.col("page_no").isNotNull()).distinct()
    # The page after the last counted one (page 0 when none counted) was requested but never
    # succeeded: the run stopped at a failure.
    scanned = base.select("run_id").join(counted, "run_id", "left")
    next_requested = scanned.select("run_id", (F.coalesce(F.col("last_page"), F.lit(-1)) + 1).alias("page_no")).join(
        requested, ["run_id", "page_no"], "left_semi"
    ).select("run_id", F.lit(True).alias("stopped_at_failure"))
    out = base.join(repeated, "run_id").join(counted, "run_id", "left").join(next_requested, "run_id", "left")
    ended_empty = F.coalesce(F.col("ended_empty"), F.lit(False))
    return out.select(
        "run_id",
        "requests",
        "failed_requests",
        "repeated_offsets",
        F.coalesce("pages_counted", F.lit(0)).cast("long").alias("pages_counted"),
        F.coalesce("records_kept", F.lit(0)).cast("long").alias("records_kept"),
        ended_empty.alias("ended_empty"),
        (~ended_empty & F.coalesce(F.col("stopped_at_failure"), F.lit(False))).alias("truncated"),
    )
