"""The nightly load as a Structured Streaming query over landed pages.

Pages are loaded in the order they landed, ``page_id``, whatever files they
lie in.  So the stream carries notices: a small file for each range of page
ids that holds pages, written in order.  Every micro-batch takes one notice,
reads the pages of its range (the filter reaches the Parquet scan) and runs
the same load as the nightly cycle through ``foreachBatch``: pages selected
by the URLs in force on their own date, results ingested, forecasts refreshed
when scores arrived, schedules ingested, rejects quarantined.  A load takes
about a hundred short Spark jobs whatever it loads, so a large backlog is cut
into a few wide ranges rather than many narrow ones: each is parsed and joined
on the whole cluster, and the time grows with the pages, not with the loads.

A batch's ``as_of`` is its highest ``fetched_at``, and the first copy of a
game in landing order (page_id, row_no) wins, so the stored games and scores
do not depend on how the stream is cut into batches.

Progress lives in the query's checkpoint; every append is anti-joined
against the store, so a batch replayed after a restart writes nothing
twice.  There is deliberately no watermark: a late score is still a score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.operators import ingest as IG
from hoopcast.operators.joins import bounded_broadcast
from hoopcast.schemas import KEY
from hoopcast.sources.tables import TableStore, table_exists

PAGES_PER_BATCH = 5_000
"""Page ids that one batch spans at least, unless the caller sets how many."""

BATCHES = 4
"""The most batches that a backlog is cut into, unless the caller sets how many ids one spans."""

NOTICE = "first_id long, last_id long"


def load_batch(store: TableStore, batch_pages: DataFrame, season_dates: DataFrame,
               game_source: DataFrame) -> dict:
    """Load one micro-batch of landed pages into ``store``."""
    # Formatted by Spark in the UTC session, not by the driver's local clock.
    as_of = batch_pages.agg(
        F.date_format(F.max("fetched_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()[0][0]
    if as_of is None:
        return {}
    kept = IG.batch_pages(batch_pages, season_dates, game_source, None, as_of)
    batch = IG.Batch.parse(kept, order=IG.STREAM_ORDER)
    load = IG.NightlyLoad(store, batch, as_of)
    load.ingest_results()
    load.refresh_forecasts()
    load.ingest_schedule()
    load.quarantine()
    return load.report.written


def announce(pages: DataFrame, notices: str, pages_per_batch: int | None = None) -> int:
    """Write a notice for each range of ids with pages that no earlier notice covers; return how many.

    Ids grow with landing order, so pages that landed since the last call lie
    after its last id.  A range spans ``pages_per_batch`` ids; by default as
    many as cut these pages into at most ``BATCHES`` ranges.
    """
    spark = pages.sparkSession
    if table_exists(spark, notices):
        last = spark.read.schema(NOTICE).parquet(notices).agg(F.max("last_id")).first()[0]
        pages = pages.where(F.col("page_id") > last)
    first, last = pages.agg(F.min("page_id"), F.max("page_id")).first()
    if first is None:
        return 0
    span = pages_per_batch or max(PAGES_PER_BATCH, -(-(last - first + 1) // BATCHES))
    ranges = (pages.groupBy(F.floor((F.col("page_id") - first) / span).alias("range"))
              .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")).orderBy("range").collect())
    for r in ranges:  # one file after another: the stream takes files in the order they were written
        spark.createDataFrame([(r["first_id"], r["last_id"])], NOTICE).coalesce(1).write.mode("append").parquet(notices)
    return len(ranges)


def run(pages: DataFrame, store: TableStore, season_dates: DataFrame, game_source: DataFrame,
        progress: str, pages_per_batch: int | None = None) -> None:
    """Load every page of ``pages`` that was not loaded before, then return.

    ``progress`` is a shared folder that holds the notices and the query's
    checkpoint; call again with it to go on after a stop or after more pages
    have landed.
    """
    spark, notices = pages.sparkSession, f"{progress}/notices"
    announce(pages, notices, pages_per_batch)
    if not table_exists(spark, notices):
        return

    def each(notice: DataFrame, batch_id: int) -> None:
        # Some stores tell write times only to the second, so notices may swap: batch n loads the n-th range.
        r = spark.read.schema(NOTICE).parquet(notices).orderBy("first_id").offset(batch_id).first()
        load_batch(store, pages.where(F.col("page_id").between(r["first_id"], r["last_id"])), season_dates, game_source)

    query = (spark.readStream.schema(NOTICE).option("maxFilesPerTrigger", 1).parquet(notices)
             .writeStream.foreachBatch(each).option("checkpointLocation", f"{progress}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def changes(store: TableStore) -> DataFrame:
    """What loads have added to ``store`` on top of the tables it was given.

    One row per key that the given tables lack (new_game), or that they hold
    only under ids with no score and that was scored since; hscore and ascore
    come from the stored score, else null.  It starts from the appended rows:
    of the given tables only rows of the keys in question are joined.
    """
    new_games = store.appended("games").select(*KEY, F.lit(True).alias("new_game")).distinct()
    scored = store.appended("scores").groupBy(*KEY).agg(F.min(F.struct("game_id", "hscore", "ascore")).alias("s"))
    changed = new_games.join(scored, KEY, "full").withColumn("new_game", F.coalesce("new_game", F.lit(False)))
    rescored = bounded_broadcast(changed.where("not new_game").select(*KEY))
    twins = store.given("games").join(rescored, KEY, "left_semi").select("game_id", *KEY)
    before = store.given("scores").select("game_id").join(bounded_broadcast(twins.select("game_id")), "game_id", "left_semi")
    known = twins.join(before, "game_id", "left_semi").select(*KEY)
    return changed.join(known, KEY, "left_anti").select(
        *KEY, "new_game", F.col("s").isNotNull().alias("scored"), F.col("s.hscore").alias("hscore"),
        F.col("s.ascore").alias("ascore"))
