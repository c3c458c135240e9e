"""Forecasts of games in progress, streamed from the pages as they land.

Results pages also list games that are still being played.  The nightly load
passes them over; here each such listing gets a home-win chance from the lead
after its last full quarter.  One logistic regression per number of quarters
is learned from the stored results beforehand, so a listing's forecast depends
on its own page alone and not on how the stream is cut into batches.

Every micro-batch writes a folder of its own.  Progress is in the query's
checkpoint: a batch that was stopped runs again and replaces its folder, and a
restarted stream takes up only files that it has not read.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.functions import cells as C
from hoopcast.operators import features as FT
from hoopcast.operators import listing as L
from hoopcast.operators import model as M
from hoopcast.operators.joins import bounded_broadcast

QUARTERS = (1, 2, 3)
"""After how many full quarters a game can be in progress."""

FORECASTS = ("page_id long, row_no int, fetched_at timestamp, game_date timestamp, home string, away string, "
             "quarters int, lead int, win_pred double")
FILES_PER_BATCH = 1_000

Models = dict[int, tuple[float, float] | None]
"""Per number of quarters: the intercept and the weight of a point of lead; None if no model could be learned."""


def lead_models(scores: DataFrame) -> Models:
    """Learn how the lead after 1, 2 and 3 quarters tells the winner, from all distinct results.

    Results are first counted by lead and winner, so the fits see a few hundred
    weighted rows however many games are stored.
    """
    def lead(k: int) -> Column:
        points = [F.col(f"hq{q}").cast("long") - F.col(f"aq{q}") for q in range(1, k + 1)]
        return F.struct(F.lit(k).alias("quarters"), sum(points[1:], points[0]).cast("double").alias("lead"))

    each = F.explode(F.array(*[lead(k) for k in QUARTERS])).alias("e")
    counted = (FT.labelled(FT.distinct_rows(scores)).select("home_win", each)
               .where("e.lead is not null").groupBy("e.quarters", "e.lead", F.col("home_win").cast("double").alias("_label"))
               .agg(F.count(F.lit(1)).cast("double").alias("games")).cache())
    try:
        totals = counted.groupBy("quarters").agg(F.sum("games").alias("games"), F.countDistinct("_label").alias("classes"))
        games = {r["quarters"]: r["games"] for r in totals.collect() if r["classes"] == 2}
        rows = VectorAssembler(inputCols=["lead"], outputCol="features").transform(counted)
        fitted = {k: M.logistic(n).setWeightCol("games").fit(rows.where(F.col("quarters") == k)) for k, n in games.items()}
        return {k: (fitted[k].intercept, float(fitted[k].coefficients[0])) if k in fitted else None for k in QUARTERS}
    finally:
        counted.unpersist()


def _full_quarters() -> Column:
    """How many quarters a listing shows in full, all later ones being empty; null if they are not so."""
    def played(q: int) -> Column:
        return C.cast_score(L.cell(f"hq{q}")).isNotNull() & C.cast_score(L.cell(f"aq{q}")).isNotNull()

    def empty(q: int) -> Column:
        return (C.trim_unicode(L.cell(f"hq{q}")) == "") & (C.trim_unicode(L.cell(f"aq{q}")) == "")

    found = F.lit(None).cast("int")
    for k in QUARTERS:
        fits = F.lit(True)
        for q in range(1, 5):
            fits = fits & (played(q) if q <= k else empty(q))
        found = F.when(fits, F.lit(k)).otherwise(found)
    return found


def live_games(results_pages: DataFrame) -> DataFrame:
    """The games in progress on results pages, with ``quarters`` and ``lead`` (home minus away)."""
    rows = L.drop_header_row(L.clean_rows(results_pages, keep=("page_id", "fetched_at")))
    typed = rows.where(F.col("cell_count") == L.GAME_CELLS).select(
        "page_id", "row_no", "fetched_at", C.parse_game_time(F.col("esd")).alias("game_date"),
        C.trim_unicode(L.cell("home")).alias("home"), C.trim_unicode(L.cell("away")).alias("away"),
        _full_quarters().alias("quarters"),
        F.try_subtract(C.cast_score(L.cell("hscore")), C.cast_score(L.cell("ascore"))).alias("lead"))
    return typed.where("game_date is not null and quarters is not null and lead is not null")


def with_chances(live: DataFrame, models: Models) -> DataFrame:
    """``live`` with ``win_pred``, null where its quarters have no model."""
    chance = F.lit(None).cast("double")
    for k, model in models.items():
        if model is not None:
            chance = F.when(F.col("quarters") == k, 1.0 / (1.0 + F.exp(-(model[0] + model[1] * F.col("lead"))))).otherwise(chance)
    return live.withColumn("win_pred", chance)


def run(spark: SparkSession, landing: str, game_source: DataFrame, models: Models, progress: str,
        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Forecast the games in progress on every page in ``landing``, a folder or one file; return all forecasts so far.

    ``progress`` is a shared folder with the forecasts and the query's
    checkpoint; call again with it to go on after a stop or after more files
    have landed.
    """
    urls = bounded_broadcast(game_source.select(F.col("results").alias("url")).where("url is not null").distinct())
    found = f"{progress}/forecasts"
    spark.createDataFrame([], FORECASTS).write.mode("ignore").parquet(f"{found}/batch=-1")

    def each(pages: DataFrame, batch: int) -> None:
        live = live_games(pages.join(urls, "url", "left_semi"))
        with_chances(live, models).write.mode("overwrite").parquet(f"{found}/batch={batch}")

    landing = landing.rstrip("/")
    landing = f"{landing[:-1]}[{landing[-1]}]"  # a pattern for this name alone: as a plain path Spark takes folders only
    query = (spark.readStream.schema(schemas.TABLES["landed_pages"]).option("maxFilesPerTrigger", files_per_batch)
             .parquet(landing).writeStream.foreachBatch(each).option("checkpointLocation", f"{progress}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(FORECASTS).parquet(found).drop("batch")
