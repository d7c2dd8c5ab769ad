"""A Spark data source that fetches a paginated JSON API in parallel page ranges.

Register it with ``register_source(spark)`` and read with
``spark.read.format("inspection_api").option("url", ...).load()``. The result has the
layout of a fetch log (one row per HTTP request: run_id, request_id, page_offset,
page_limit, requested_at, http_status, body), so the page scan and record mapping of
``healthstar.sources.api`` apply to live and recorded fetches alike.

Options:
  url              URL template with ``{limit}`` and ``{offset}`` (and optionally ``{columns}``,
                   ``{order}``), e.g. ``https://host/resource.json?$limit={limit}&$offset={offset}``
  columns          comma-separated field list for ``{columns}``
  order            sort order for ``{order}`` (a stable order makes pages disjoint)
  target_records   records wanted (default 10500); the last page asks only for the rest
  page_size        records per page (default 1000)
  pages_per_task   pages fetched by one task (default 4); tasks run in parallel
  timeout          seconds per request (default 30)
  retries          extra attempts after a failed request (default 3), with backoff
  backoff          first wait in seconds, doubled per attempt (default 1)
  on_failure       'raise' (default) fails the read when a page keeps failing; 'stop' ends
                   that task's range and keeps the failed attempts as rows
  run_id           value of the run_id column (default 0); request ids are unique per run

``page_limit`` holds the page step (``page_size``); the last page's URL asks only for the
records still missing from the target.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import sys
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "run_id bigint, request_id bigint, page_offset bigint, page_limit int, requested_at timestamp, http_status int, body string"


class PageRange(InputPartition):
    def __init__(self, first_page: int, last_page: int):
        super().__init__((first_page, last_page))
        self.first_page = first_page
        self.last_page = last_page


def fetch(url: str, timeout: float) -> tuple[int, str | None]:
    """One GET: (status, body). Network errors give status 0 and no body."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return getattr(resp, "status", 200) or 200, resp.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace") if e.fp else None
    except (urllib.error.URLError, OSError, TimeoutError):
        return 0, None


def is_page(body: str | None) -> bool:
    return body is not None and body.lstrip().startswith("[")


class InspectionApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.columns = options.get("columns", "")
        self.order = options.get("order", "")
        self.target = int(options.get("target_records", 10500))
        self.page_size = int(options.get("page_size", 1000))
        self.pages_per_task = int(options.get("pages_per_task", 4))
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("retries", 3))
        self.backoff = float(options.get("backoff", 1))
        self.on_failure = options.get("on_failure", "raise")
        self.run_id = int(options.get("run_id", 0))

    def partitions(self):
        pages = math.ceil(self.target / self.page_size) if self.target > 0 else 0
        return [PageRange(p, min(p + self.pages_per_task, pages) - 1) for p in range(0, pages, self.pages_per_task)]

    def _url(self, limit: int, offset: int) -> str:
        q = urllib.parse.quote
        return self.url.format(limit=limit, offset=offset, columns=q(self.columns, safe=","), order=q(self.order, safe=",: "))

    def read(self, partition: PageRange):
        for page in range(partition.first_page, partition.last_page + 1):
            offset = page * self.page_size
            limit = min(self.page_size, self.target - offset)
            ok = False
            for attempt in range(self.retries + 1):
                status, body = fetch(self._url(limit, offset), self.timeout)
                now = dt.datetime.now(dt.timezone.utc)
                request_id = (self.run_id << 32) + page * (self.retries + 1) + attempt
                yield (self.run_id, request_id, offset, self.page_size, now, status, body)
                if status == 200 and is_page(body):
                    ok = True
                    break
                if attempt < self.retries:
                    time.sleep(self.backoff * (2**attempt))
            if not ok:
                if self.on_failure == "raise":
                    raise RuntimeError(f"page at offset {offset} failed after {self.retries + 1} attempts")
                return
            if not json.loads(body):
                return


class InspectionApiSource(DataSource):
    """Paginated JSON API source; see the module docstring for options."""

    @classmethod
    def name(cls) -> str:
        return "inspection_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return InspectionApiReader(self.options)


def register_source(spark: SparkSession) -> None:
    """Register ``InspectionApiSource`` with the session.

    The source's classes are shipped to the Python workers by value, so executors can run
    the reader without this package being installed on them.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(InspectionApiSource)


def fetch_log(spark: SparkSession, options: dict, path: str) -> DataFrame:
    """Fetch one run through the source and keep its fetch log as a Parquet table at ``path``.

    Every request is made once: the log is written, then read back, so later steps (the page
    scan reads its input several times) never call the API again. ``path`` must not exist.
    """
    register_source(spark)
    spark.read.format(InspectionApiSource.name()).options(**{k: str(v) for k, v in options.items()}).load().write.parquet(path)
    return spark.read.parquet(path)


def fetch_runs(runs: DataFrame, options: dict, path: str) -> DataFrame:
    """Fetch many runs in one job and keep their fetch logs as one Parquet table at ``path``.

    ``runs`` has a row per run: run_id, url, target_records and page_size, as in the source's options;
    ``options`` holds those that all runs share. The page ranges of all runs are dealt out evenly, so
    neither the number of runs nor a long run among short ones leaves tasks idle. ``path`` must not exist.
    """
    spark = runs.sparkSession
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    step = int(options.get("pages_per_task", 4))
    tasks = 4 * spark.sparkContext.defaultParallelism
    wanted = runs.where(F.col("target_records") > 0)
    last = F.ceil(F.ceil(F.col("target_records") / F.col("page_size")) / step).cast("int") - 1
    ranges = wanted.withColumn("range_no", F.explode(F.sequence(F.lit(0), last))).repartition(tasks)

    def read(row):
        given = {"url": row.url, "target_records": row.target_records, "page_size": row.page_size}
        reader = InspectionApiReader({**options, **given})
        for request in reader.read(reader.partitions()[row.range_no]):
            yield (row.run_id, *request[1:])

    fetched = spark.createDataFrame(ranges.rdd.flatMap(read), SCHEMA)
    # Request ids are unique across runs, whatever the size of their run ids.
    fetched.withColumn("request_id", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)
