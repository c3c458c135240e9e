"""Incremental loading of games, scores and forecasts.

A load takes a batch of landed pages, keeps per natural key (tip-off,
home, away) the first valid row, stores the games the store does not hold
yet under new increasing ids, stores scores for games that have none, and
forecasts the games it must.  Loads only insert: a stored score is never
replaced, a moved tip-off makes a new game, and a postponed game stays.

Scale notes.  "First row per key" is a grouped ``min`` over a struct of the
ordering columns, so Spark combines a key's copies on each executor before
the shuffle: a page polled far more often than the rest (one URL may hold
a tenth of all rows) costs a partial aggregate, not a hot task.  New ids
are numbered in key order, range by range, with a running sum over the
ranges' counts (see :mod:`hoopcast.operators.ranking`).  Every delta is
checkpointed once to the shared folder before it is appended, so
reading a table that the same job appends to never changes the delta, and
a lost executor recomputes nothing that was already written.

A load is safe to repeat with the same ``as_of``: games, scores and
forecasts are anti-joined against the store before they are appended, and
the page batch starts after the last load completed *before* ``as_of``, so
a run stopped between two writes picks up the same pages and writes only
what is missing.  Loads are logged when they start and when they are
complete, so a later load can tell which ones were stopped and finish them
first, each at its own ``as_of`` (see :func:`unfinished_loads`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.time import as_instant
from hoopcast.operators import listing as L
from hoopcast.operators.forecast import FORECAST_COLUMNS, prepare, score, upcoming
from hoopcast.operators.joins import bounded_broadcast
from hoopcast.operators.ranking import ranked
from hoopcast.schemas import KEY, SCORE_FIELDS
from hoopcast.sources.pages import scan_pages
from hoopcast.sources.tables import TableStore, materialize

BATCH_ORDER = ("fetched_at", "page_id", "row_no")
"""Which copy of a game wins within a batch: earliest fetch, then landing order."""

STREAM_ORDER = ("page_id", "row_no")
"""Which copy wins in a stream: landing order, so later batches never override."""


def first_per_key(rows: DataFrame, order=BATCH_ORDER, values=()) -> DataFrame:
    """One row per KEY: the first by ``order``, with ``seen`` and ``first_seen``."""
    carried = [c for c in BATCH_ORDER if c not in order] + list(values)
    first = F.min(F.struct(*order, *carried)).alias("_first")
    grouped = rows.groupBy(*KEY).agg(first, F.count(F.lit(1)).alias("seen"),
                                     F.min("fetched_at").alias("first_seen"))
    return grouped.select(*KEY, "seen", "first_seen",
                          *[F.col(f"_first.{c}").alias(c) for c in (*order, *carried)])


def missing_keys(keys: DataFrame, games: DataFrame) -> DataFrame:
    """Keys with no games row of equal (game_date, home, away)."""
    return keys.join(games.select(*KEY), KEY, "left_anti")


def max_game_id(games: DataFrame) -> int:
    top = games.agg(F.max("game_id")).collect()[0][0]
    return 0 if top is None else int(top)


def assign_game_ids(keys: DataFrame, start: int) -> DataFrame:
    """Number keys from ``start`` without gaps in (game_date, home, away) order."""
    order = [F.col("game_date"), F.col("home"), F.col("away")]
    ids = ranked(keys, order, name="game_id", start=F.lit(start).cast("long"))
    return ids.withColumn("game_id", F.col("game_id").cast("long"))


def unscored_games(games: DataFrame, scores: DataFrame) -> DataFrame:
    """Stored games whose game_id appears in no scores row."""
    return games.join(scores.select("game_id"), "game_id", "left_anti") \
        .select("game_id", "game_date", "home", "away")


def unscored_among(games: DataFrame, scores: DataFrame) -> DataFrame:
    """:func:`unscored_games` for a small set of candidate games.

    The candidates' ids are broadcast (after a size check) to filter the
    scores on the map side, so the large scores table is scanned once and
    never shuffled; only the scored candidates meet in the anti-join.
    """
    ids = bounded_broadcast(games.select("game_id").distinct())
    scored = scores.select("game_id").join(ids, "game_id", "left_semi")
    return unscored_games(games, scored)


SCORE_ROW = ["game_id", "game_date", "home", "hscore", "hq1", "hq2", "hq3", "hq4",
             "away", "ascore", "aq1", "aq2", "aq3", "aq4"]


def match_scores(kept_results: DataFrame, unscored: DataFrame) -> DataFrame:
    """Score rows for unscored games whose KEY has a kept results row."""
    return unscored.select("game_id", *KEY).join(kept_results, KEY).select(*SCORE_ROW)


def attach_game_ids(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Each row with the id of every stored game of equal KEY (null if none)."""
    return rows.join(games.select("game_id", *KEY), KEY, "left")


def load_start(store: TableStore, as_of: str):
    """Where the batch of a load at ``as_of`` starts (None for an empty store).

    After the latest completed load before ``as_of`` (logged in ``loads``),
    or after the latest games stamp before ``as_of`` if that is later, as
    for a store that earlier systems filled.  A load that stopped midway is
    not logged, so running it again re-reads the same pages.
    """
    before = as_instant(as_of)
    games = store.read("games").where(F.col("loaded_at") < before) \
        .select(F.col("loaded_at").alias("stamp"))
    loads = store.read("loads").where(F.col("as_of") < before) \
        .select(F.col("as_of").alias("stamp"))
    return games.unionByName(loads).agg(F.max("stamp")).collect()[0][0]


def _log(store: TableStore, name: str, as_of: str) -> None:
    store.append(name, store.spark.range(1).select(as_instant(as_of).alias("as_of")))


def start_load(store: TableStore, as_of: str) -> None:
    """Log that a load is about to write, so that it is finished even if it stops."""
    _log(store, "started_loads", as_of)


def record_load(store: TableStore, as_of: str) -> None:
    """Log a completed load, so the next one starts after its ``as_of``."""
    _log(store, "loads", as_of)


def unfinished_loads(store: TableStore, as_of: str) -> list[str]:
    """The instants, in order, of loads before ``as_of`` that started but were never completed."""
    started = store.read("started_loads").where(F.col("as_of") < as_instant(as_of)).distinct()
    stopped = started.join(store.read("loads"), "as_of", "left_anti").orderBy("as_of")
    return [r[0] for r in stopped.select(F.date_format("as_of", "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]


def batch_pages(pages: DataFrame, season_dates: DataFrame, game_source: DataFrame,
                after, as_of: str) -> DataFrame:
    """Pages in force on their own date, fetched after ``after`` and at most at ``as_of``."""
    cond = F.col("fetched_at") <= as_instant(as_of)
    if after is not None:
        cond = cond & (F.col("fetched_at") > F.lit(after).cast("timestamp"))
    return scan_pages(pages.where(cond), season_dates, game_source, extra=("html",))


@dataclass
class Batch:
    """The parsed rows of one batch of pages, materialised once."""

    classified: DataFrame
    order: tuple = BATCH_ORDER

    @staticmethod
    def parse(pages_with_kind: DataFrame, order=BATCH_ORDER) -> "Batch":
        rows = L.classified_rows(pages_with_kind).where("outcome <> 'skipped'")
        return Batch(materialize(rows.drop("cells", "esd", "url")), order)  # no raw text is stored again

    def results(self) -> DataFrame:
        return L.valid_results(self.classified)

    def schedule(self) -> DataFrame:
        return L.valid_schedule(self.classified)

    def rejects(self) -> DataFrame:
        return L.rejects(self.classified)

    def kept_results(self) -> DataFrame:
        return first_per_key(self.results(), self.order, SCORE_FIELDS)

    def kept_schedule(self) -> DataFrame:
        return first_per_key(self.schedule(), self.order)

    def bounds(self) -> dict:
        """Smallest and largest tip-off of valid rows and page_id of all rows."""
        if not hasattr(self, "_bounds"):
            valid = self.classified.where(F.col("outcome") == "valid")
            dates = valid.agg(F.min("game_date"), F.max("game_date")).collect()[0]
            pages = self.classified.agg(F.min("page_id"), F.max("page_id")).collect()[0]
            self._bounds = {"game_date": (dates[0], dates[1]), "page_id": (pages[0], pages[1])}
        return self._bounds


@dataclass
class LoadReport:
    """Rows each step appended."""

    written: dict = field(default_factory=dict)


class NightlyLoad:
    """One load of a batch into a :class:`TableStore` at ``as_of``.

    Call :meth:`ingest_results`, :meth:`refresh_forecasts` and
    :meth:`ingest_schedule` in that order; each returns its materialised
    output and appends to the store unless ``write`` is false.
    """

    def __init__(self, store: TableStore, batch: Batch, as_of: str, write: bool = True):
        self.store = store
        self.batch = batch
        self.as_of = as_of
        self.write = write
        self.report = LoadReport()
        self.scores_written = 0
        self._planned_games = None
        self._model = None

    # -- helpers -------------------------------------------------------
    def _stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn("loaded_at", as_instant(self.as_of))

    def _within(self, name: str, column: str, bounds) -> DataFrame:
        """Stored rows of ``name`` with ``column`` inside ``bounds`` (none if empty).

        Appends land in date and id order, so the range filter reaches the
        Parquet scan and skips the row groups of older loads.
        """
        lo, hi = bounds
        stored = self.store.read(name)
        if lo is None:
            return stored.where(F.lit(False))
        return stored.where(F.col(column).between(F.lit(lo), F.lit(hi)))

    def games_near(self) -> DataFrame:
        """Stored games whose tip-off lies within this batch's tip-offs.

        A key can only match a game of equal tip-off, so the anti-joins
        that find new games never need the rest of the table.
        """
        return self._within("games", "game_date", self.batch.bounds()["game_date"])

    def _append(self, name: str, df: DataFrame, rows: int) -> int:
        """Append the ``rows`` rows of a delta that the store is known not to hold."""
        if rows and self.write:
            self.store.append(name, df, rows=rows)
        return rows

    def _append_new(self, name: str, df: DataFrame, stored: DataFrame, key: list[str]) -> int:
        """Append rows that ``stored`` does not hold on ``key``; return how many."""
        fresh = materialize(df.join(stored.select(*key), key, "left_anti"))
        return self._append(name, fresh, fresh.count())

    def _own_forecasts(self) -> DataFrame:
        return self.store.read("predictions").where(F.col("run_date") == as_instant(self.as_of))

    def quarantine(self) -> int:
        """Append this batch's rejects (once per page row)."""
        rej = self._stamp(self.batch.rejects())
        stored = self._within("rejects", "page_id", self.batch.bounds()["page_id"])
        return self._append_new("rejects", rej, stored, ["page_id", "row_no"])

    def stored_counts(self) -> dict:
        """Rows that this load has stored by step, earlier attempts at it included."""
        run = as_instant(self.as_of)
        mine = materialize(self.games_near().where(F.col("loaded_at") == run).select("game_id", *KEY)
                           .join(self.batch.kept_results().select(*KEY, F.lit(True).alias("played")), KEY, "left"))
        forecasts = self._own_forecasts().join(mine.where("played is null").select("game_id", F.lit(True).alias("listed")),
                                               "game_id", "left")
        games, played = mine.agg(F.count(F.lit(1)), F.count("played")).first()
        forecast, listed = forecasts.agg(F.count(F.lit(1)), F.count("listed")).first()
        scores = self.store.read("scores").where(F.col("loaded_at") == run).count()
        return {"new_games_from_results": played, "new_scores": scores, "refreshed_forecasts": forecast - listed,
                "new_games_from_schedule": games - played, "new_game_forecasts": listed}

    # -- results -------------------------------------------------------
    def plan_results(self):
        """New games and new score rows from the results pages, not yet written."""
        games = self.games_near()
        kept = self.batch.kept_results()
        fresh = missing_keys(kept.select(*KEY), games)
        new_games = materialize(
            assign_game_ids(fresh, max_game_id(self.store.read("games")) + 1)
            .select("game_id", *KEY))
        all_games = games.select("game_id", *KEY).unionByName(new_games)
        unscored = unscored_among(all_games, self.store.read("scores"))
        scored = match_scores(kept, unscored)
        new_ids = new_games.select("game_id", F.lit(True).alias("is_new_game"))
        out = materialize(scored.join(new_ids, "game_id", "left")
                          .withColumn("is_new_game",
                                      F.coalesce("is_new_game", F.lit(False))))
        self._planned_games = new_games
        return new_games, out

    def ingest_results(self) -> DataFrame:
        new_games, out = self.plan_results()
        self.report.written["new_games_from_results"] = \
            self._append("games", self._stamp(new_games), new_games.count())
        self.scores_written = self._append("scores", self._stamp(out.select(*SCORE_ROW)), out.count())
        self.report.written["new_scores"] = self.scores_written
        return out

    # -- forecasts -----------------------------------------------------
    def model(self):
        """The model fitted on the stored scores after this load's results.

        Refreshed and new-game forecasts train on the same scores, so the
        stack is fitted once per load and reused.
        """
        if self._model is None:
            self._model = prepare(self.store.read("scores"))
        return self._model

    def _refresh_gate(self) -> bool:
        if self.scores_written > 0:
            return True
        stamped = self.store.read("scores").where(F.col("loaded_at") == as_instant(self.as_of))
        return not stamped.isEmpty()

    def _no_forecasts(self, columns: list[str]) -> DataFrame:
        """An empty forecast frame; no model is fitted when nothing is scored."""
        types = {"run_date": "timestamp", "game_id": "bigint", "game_date": "timestamp",
                 "home": "string", "away": "string", "win_pred": "double"}
        return self.store.spark.createDataFrame(
            [], ", ".join(f"{c} {types[c]}" for c in columns))

    def refresh_forecasts(self) -> DataFrame:
        """When scores arrived, forecast every upcoming game again."""
        if not self._refresh_gate():
            self.report.written["refreshed_forecasts"] = 0
            return self._no_forecasts(FORECAST_COLUMNS)
        targets = upcoming(self.store.read("games"), self.as_of)
        if targets.isEmpty():
            out = self._no_forecasts(FORECAST_COLUMNS)
        else:
            out = materialize(score(self.model(), targets, self.as_of)
                              .select(*FORECAST_COLUMNS))
        self.report.written["refreshed_forecasts"] = self._append_new(
            "predictions", out.where("win_pred IS NOT NULL").select("game_id", "run_date", "win_pred"),
            self._own_forecasts(), ["game_id"])
        return out

    # -- schedule ------------------------------------------------------
    def plan_schedule_keys(self, games: DataFrame) -> DataFrame:
        return missing_keys(self.batch.kept_schedule().select(*KEY), games)

    def _unforecast(self, new_games: DataFrame) -> DataFrame:
        """``new_games`` and those an earlier attempt of this load stored but did not forecast."""
        run = as_instant(self.as_of)
        mine = (self.games_near().where(F.col("loaded_at") == run).select("game_id", *KEY)
                .join(self.batch.kept_schedule().select(*KEY), KEY, "left_semi")
                .join(self.batch.kept_results().select(*KEY), KEY, "left_anti"))
        done = self._own_forecasts().select("game_id")
        return (new_games.select("game_id", *KEY).unionByName(mine.select("game_id", *KEY)).distinct()
                .join(done, "game_id", "left_anti"))

    def ingest_schedule(self) -> DataFrame:
        """Store unseen upcoming games and forecast those.

        A load that stopped after it stored the games finds them stored when
        it runs again, so the games to forecast are those stamped by this load
        and listed by its schedule pages only, less the ones it has forecast.
        """
        fresh = self.plan_schedule_keys(self.games_near())
        new_games = materialize(
            assign_game_ids(fresh, max_game_id(self.store.read("games")) + 1)
            .select("game_id", *KEY))
        self.report.written["new_games_from_schedule"] = \
            self._append("games", self._stamp(new_games), new_games.count())
        columns = ["game_id", "game_date", "home", "away", "run_date", "win_pred"]
        targets = materialize(self._unforecast(new_games))
        if targets.isEmpty():
            out = self._no_forecasts(columns)
        else:
            out = materialize(score(self.model(), targets, self.as_of).select(*columns))
        made = out.where("win_pred IS NOT NULL").select("game_id", "run_date", "win_pred")
        self.report.written["new_game_forecasts"] = self._append("predictions", made, made.count())
        return out

    # -- gates ---------------------------------------------------------
    def change_counts(self) -> DataFrame:
        """Rows each step would write, computed before anything is written."""
        new_games, scores = self.plan_results()
        near = self.games_near().select("game_id", *KEY).unionByName(new_games)
        stored = upcoming(self.store.read("games"), self.as_of).select("game_id", *KEY)
        counts = [
            ("new_games_from_results", new_games.count()),
            ("new_scores", scores.count()),
            ("new_games_from_schedule", self.plan_schedule_keys(near).count()),
            ("upcoming_games", stored.count() + upcoming(new_games, self.as_of).count()),
            ("rejects", self.batch.rejects().count()),
        ]
        return self.store.spark.createDataFrame(
            [(s, int(n), int(n) == 0) for s, n in counts],
            "step string, row_count bigint, empty boolean")


def open_batch(pages: DataFrame, season_dates: DataFrame, game_source: DataFrame,
               store: TableStore, as_of: str) -> Batch:
    """The batch a nightly load at ``as_of`` reads: pages since the last load."""
    after = load_start(store, as_of)
    return Batch.parse(batch_pages(pages, season_dates, game_source, after, as_of))
