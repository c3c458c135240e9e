"""Team ratings from point margins, and the margins they lead one to expect.

A result's margin is explained by one home edge for all games plus the home
team's rating less the away team's.  Ratings so account for the opponents a
team has met, which plain averages do not.  They are the ridge regression

    sum over results (margin - edge - r_home + r_away)^2 + sum over teams r^2

fitted by MLlib.  Results of one pairing are summed up first: the fit then
reads one weighted row per pairing, however many games were played.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.operators.joins import bounded_broadcast
from hoopcast.operators.ranking import ranked
from hoopcast.sources.tables import materialize

PRECISION = 1e-10
"""Relative change of the objective at which the fit stops."""


def team_ratings(results: DataFrame) -> DataFrame:
    """Per team in the distinct ``results``: games, rating and the common home_edge, in points.

    A team's games count at home and away alike.  No results give no rows.
    """
    pairs = materialize(results.groupBy("home", "away").agg(
        F.count(F.lit(1)).alias("games"), F.avg(F.col("hscore") - F.col("ascore")).alias("margin")))
    sides = F.explode(F.array_distinct(F.array("home", "away"))).alias("team")
    teams = materialize(ranked(pairs.select(sides, "games").groupBy("team").agg(F.sum("games").alias("games")),
                               [F.col("team")], name="number", start=0))
    size = teams.count()
    if size == 0:
        return teams.select("team", "games", F.lit(0.0).alias("rating"), F.lit(0.0).alias("home_edge"))

    @F.udf(VectorUDT())
    def pairing(home, away):
        return Vectors.sparse(size, {home: 1.0, away: -1.0} if home != away else {})

    def numbers(side: str) -> DataFrame:
        return bounded_broadcast(teams.select(F.col("team").alias(side), F.col("number").alias(f"{side}_number")))

    rows = (pairs.where("margin is not null").join(numbers("home"), "home").join(numbers("away"), "away")
            .select(pairing("home_number", "away_number").alias("features"), "margin",
                    F.col("games").cast("double").alias("weight"))).cache()
    try:
        spread = Summarizer.metrics("std").summary(array_to_vector(F.array("margin")), F.col("weight"))
        total = rows.agg(F.sum("weight").alias("games"), spread.alias("s")).first()
        # MLlib divides the losses by the number of games and the penalty by the label's deviation.
        penalty = total.s.std[0] / total.games if total.games else 0.0
        fitted = LinearRegression(labelCol="margin", weightCol="weight", regParam=penalty, standardization=False,
                                  solver="l-bfgs", maxIter=1000, tol=PRECISION).fit(rows) if total.games else None
    finally:
        rows.unpersist()
    if fitted is None:
        return teams.select("team", "games", *[F.lit(None).cast("double").alias(c) for c in ("rating", "home_edge")])
    ratings = results.sparkSession.createDataFrame(
        pd.DataFrame({"number": range(size), "rating": fitted.coefficients.toArray()}), "number long, rating double")
    return teams.join(ratings, "number").select("team", "games", "rating", F.lit(float(fitted.intercept)).alias("home_edge"))


def expected_margins(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each game's expected home margin in points; null if a team has no rating."""
    home = ratings.select(F.col("team").alias("home"), F.col("rating").alias("home_rating"), "home_edge")
    away = ratings.select(F.col("team").alias("away"), F.col("rating").alias("away_rating"))
    rated = games.join(bounded_broadcast(home), "home", "left").join(bounded_broadcast(away), "away", "left")
    return rated.select("game_id", "game_date", "home", "away",
                        (F.col("home_edge") + F.col("home_rating") - F.col("away_rating")).alias("expected_margin"))
