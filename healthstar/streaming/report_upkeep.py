"""The figures behind the reports, kept up to date while batches land and load.

A load adds facts, and it may also rename or re-categorise restaurants, which moves their older
facts to another category. Neither needs the stored facts again: the sums of each restaurant are
kept, so a change of category takes the restaurant's old sums out of one category and puts its new
ones into the other. Sums per category, borough and month follow from these changes.

    <folder>/figures/version=N/      the figures after each batch of load N
    <folder>/totals/version=N/       the sums per category, borough and month after load N
    <folder>/restaurants/version=N/  category and sums of every restaurant after load N
    <folder>/reports/version=N/      the six published reports after load N
    <folder>/done/version=N/         written last: load N is accounted for

What a stopped run left without its last part is written anew.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthstar.functions import month_label, round_half_up_ratio
from healthstar.operators.positions import number_rows
from healthstar.plans.loading import load_pending_batches, loaded_lines
from healthstar.plans.publishing import publish_reports
from healthstar.plans.star_store import LOADED, StarStore
from healthstar.schema import CRITICAL
from healthstar.session import written

SUMS = ["facts", "critical", "scores", "scored"]
GROUP = ["grouping", "value"]


def _of_facts() -> list[Column]:
    values = [
        F.count(F.lit(1)),
        F.count_if(F.col("critical_flag") == CRITICAL),
        F.coalesce(F.sum("score"), F.lit(0)),
        F.count("score"),
    ]
    return [v.cast("long").alias(c) for v, c in zip(values, SUMS, strict=True)]


def _added(prefix: str = "") -> list[Column]:
    return [F.sum(prefix + c).alias(c) for c in SUMS]


def _by(cells: DataFrame, grouping: str, value: str, *keys: str) -> DataFrame:
    return cells.groupBy(*keys, F.lit(grouping).alias("grouping"), F.col(value).alias("value")).agg(*_added())


class ReportUpkeep:
    """Figures of one star store under ``folder``; make it before the first batch to follow is loaded."""

    def __init__(self, store: StarStore, folder: str):
        self.spark, self.store, self.folder = store.spark, store, folder.rstrip("/")
        if self._done() is None:
            self._begin()

    def _path(self, table: str, version: int) -> str:
        return f"{self.folder}/{table}/version={version}"

    def _done(self) -> int | None:
        """The last load that is accounted for."""
        try:
            return self.spark.read.schema("at timestamp, version long").parquet(f"{self.folder}/done").agg(F.max("version")).first()[0]
        except AnalysisException:
            return None

    def _finish(self, version: int, restaurants: DataFrame, totals: DataFrame) -> None:
        restaurants.write.mode("overwrite").parquet(self._path("restaurants", version))
        totals.write.mode("overwrite").parquet(self._path("totals", version))
        publish_reports(self.spark, *self._star(), self._path("reports", version))
        self.spark.range(1).select(F.current_timestamp().alias("at")).write.mode("overwrite").parquet(self._path("done", version))

    def _star(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        restaurants, locations, facts = self.store.tables()
        return facts, restaurants, locations

    def _begin(self) -> None:
        """Sum up the facts that the star holds already."""
        facts, dim_restaurant, dim_location = self._star()
        month = month_label("inspection_date").alias("month")
        cells = written(self.spark, facts.groupBy("restaurant_id", "location_id", month).agg(*_of_facts()), "fact-sums")
        # Facts of a restaurant that isn't stored yet count in its category from the day it is.
        sums = cells.where(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id").agg(*_added())
        known = dim_restaurant.where(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id").agg(F.min(F.struct("category")).alias("stored"))
        restaurants = known.join(sums, "restaurant_id", "full").select("restaurant_id", "stored", *(F.coalesce(c, F.lit(0)).alias(c) for c in SUMS))
        restaurants = written(self.spark, restaurants, "restaurant-sums")
        in_category = restaurants.where(F.col("stored").isNotNull()).withColumn("category", F.col("stored.category"))
        in_borough = cells.join(dim_location.select("location_id", "borough"), "location_id")
        totals = _by(in_category, "category", "category").unionByName(_by(in_borough, "borough", "borough"))
        self._finish(self.store.state().version, restaurants, totals.unionByName(_by(cells, "month", "month")))

    def catch_up(self) -> None:
        """Account for every load since the last call."""
        loads = self.store.ledger().where((F.col("version") > self._done()) & (F.col("status") == LOADED))
        for row in loads.select("version").distinct().orderBy("version").collect():
            self._follow(self._done(), row.version)

    def _follow(self, before: int, version: int) -> None:
        spark = self.spark
        lines = loaded_lines(self.store, version)
        batches = lines.groupBy("landing_key").agg(F.min("landed_at").alias("landed_at"))
        day = F.floor(F.unix_seconds("landed_at") / 86400)
        places = written(spark, number_rows(batches, ["landed_at", "landing_key"], day, out="place").drop("landed_at"), "batch-places")
        month = month_label("inspection_date").alias("month")
        named = F.min(F.struct("line_no", "category")).alias("named")
        cells = lines.groupBy("landing_key", "restaurant_id", "borough", month).agg(*_of_facts(), named).join(places, "landing_key")
        cells = written(spark, cells, "line-sums")

        old = spark.read.parquet(self._path("restaurants", before))
        named_in = cells.groupBy("place", "restaurant_id").agg(*_added(), F.min("named").alias("named"))
        steps = named_in.withColumn("stored", F.struct("named.category")).drop("named")
        steps = written(spark, old.withColumn("place", F.lit(0)).unionByName(steps), "restaurant-steps")

        changes = (
            self._moves(steps)
            .unionByName(_by(cells, "borough", "borough", "place"))
            .unionByName(_by(cells, "month", "month", "place"))
            .unionByName(spark.read.parquet(self._path("totals", before)).withColumn("place", F.lit(0)))
        )
        in_order = Window.partitionBy(*GROUP).orderBy("place")
        running = changes.groupBy("place", *GROUP).agg(*_added()).select(
            "place", F.lead("place").over(in_order).alias("next"), *GROUP, *(F.sum(c).over(in_order).alias(c) for c in SUMS)
        )
        running = written(spark, running.where(F.col("facts") > 0), "running-sums")

        # A value's sums stand from the batch that set them to the one before the next change.
        last = F.coalesce(F.col("next") - 1, F.lit(places.count()))
        first = F.greatest("place", F.lit(1))
        held = running.where(first <= last).withColumn("place", F.explode(F.sequence(first, last)))
        figures = held.join(places, "place").select(
            "landing_key",
            *GROUP,
            F.col("facts").alias("inspections"),
            F.col("critical").alias("critical_violations"),
            round_half_up_ratio(F.col("scores"), F.col("scored")).alias("average_score"),
        )
        figures.write.mode("overwrite").parquet(self._path("figures", version))
        # The last batch that names a restaurant sets its category.
        latest = F.max(F.when(F.col("stored").isNotNull(), F.struct("place", "stored"))).alias("latest")
        restaurants = steps.groupBy("restaurant_id").agg(*_added(), latest).withColumn("stored", F.col("latest.stored")).drop("latest")
        self._finish(version, restaurants, running.where(F.col("next").isNull()).select(*GROUP, *SUMS))

    @staticmethod
    def _moves(steps: DataFrame) -> DataFrame:
        """What each batch takes out of categories and puts into them; a step is a restaurant named by a batch."""
        in_order = Window.partitionBy("restaurant_id").orderBy("place")
        so_far = steps.select(
            "place",
            "stored",
            F.lag("stored").over(in_order).alias("stored_before"),
            *(F.sum(c).over(in_order).alias(c) for c in SUMS),
            *(F.col(c).alias(f"new_{c}") for c in SUMS),
        ).where(F.col("place") > 0)
        enters = F.struct(F.col("stored.category").alias("value"), *SUMS)
        leaves = F.struct(F.col("stored_before.category").alias("value"), *((F.col(f"new_{c}") - F.col(c)).alias(c) for c in SUMS))
        moved = so_far.select("place", F.inline(F.array_compact(F.array(enters, F.when(F.col("stored_before").isNotNull(), leaves)))))
        return _by(moved, "category", "value", "place")

    def figures(self) -> DataFrame:
        """After each loaded batch, per category, borough and month: inspections, critical_violations, average_score."""
        schema = "landing_key string, grouping string, value string, inspections long, critical_violations long, average_score double"
        try:
            stored = self.spark.read.schema(f"{schema}, version long").parquet(f"{self.folder}/figures")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return stored.where(F.col("version") <= self._done()).drop("version")


def follow_loads(stream: DataFrame, upkeep: ReportUpkeep) -> None:
    """Load everything that has landed and bring the figures up to date, then return.

    Reports are written after each load; batches that arrive together are loaded together and have one set of
    reports, but figures of their own.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        load_pending_batches(upkeep.store, batch)
        upkeep.catch_up()

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", f"{upkeep.folder}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
