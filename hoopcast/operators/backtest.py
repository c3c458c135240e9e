"""Walk-forward backtest: each day's games forecast from earlier results only.

For every UTC day ``D`` that has results, the forecaster is fitted on the
latest 1,000 distinct results dated before ``D`` (the same window rule,
features and stacked model as the nightly forecast) and applied to the
games of ``D``.  Unlike the nightly forecast, nothing a model sees was
played on or after the day it predicts, so the hit rate is an honest
out-of-sample measure.

How it scales:

* Rows are numbered oldest first across the whole table by range
  partitions (:func:`hoopcast.operators.ranking.ranked`), so a day holding
  a large share of all results is still spread over many tasks; day
  ``D``'s window is then the positions just before ``D``'s first row.
* Which earlier days reach into a window is worked out on the per-day
  table (bounded by the calendar, not by the data): a window of at most
  1,000 rows can touch at most 1,000 earlier days.  Rows join their
  windows with an equi-join on the day index, never a cross join.
* Each window is at most 1,000 rows, so one ``applyInPandas`` group per
  day fits that day's naive Bayes and logistic regression in memory.
  MLlib fits one model per job, which would mean one job per day; the
  per-group NumPy solve is the same objective, solved exactly by Newton's
  method.
* The fitted parameters (one row per day) are joined back to the target
  games and applied with built-in column expressions, so scoring stays in
  the JVM however many games a day holds.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.functions.labels import correct, home_win, predicted_winner
from hoopcast.operators.features import FEATURES, TIEBREAK_SCORES, WINDOW_ROWS, complete
from hoopcast.operators.joins import bounded_broadcast
from hoopcast.operators.ranking import ranked
from hoopcast.sources.tables import materialize

VAR_SMOOTHING = 1e-9
"""Share of the largest feature variance added to every naive Bayes variance."""

_PARAM_FIELDS = (["model_id long", "status string", "only_label int", "n double"]
                 + [f"log_prior{c} double" for c in (0, 1)]
                 + [f"mean{c}_{j} double" for c in (0, 1) for j in range(6)]
                 + [f"var{c}_{j} double" for c in (0, 1) for j in range(6)]
                 + ["intercept double"] + [f"w_{j} double" for j in range(7)]
                 + ["plain_intercept double"] + [f"plain_w_{j} double" for j in range(6)])
PARAM_SCHEMA = ", ".join(_PARAM_FIELDS)


def _gaussian_nb(x: np.ndarray, y: np.ndarray):
    var_eps = VAR_SMOOTHING * float(np.max(np.var(x, axis=0)))
    out = {}
    for c in (0, 1):
        xc = x[y == c]
        out[c] = (math.log(len(xc) / len(x)), xc.mean(axis=0), xc.var(axis=0) + var_eps)
    return out


def _nb_predict(x: np.ndarray, params) -> np.ndarray:
    joint = []
    for c in (0, 1):
        log_prior, mean, var = params[c]
        ll = -0.5 * np.sum(np.log(2.0 * np.pi * var)) \
            - 0.5 * np.sum((x - mean) ** 2 / var, axis=1)
        joint.append(log_prior + ll)
    return (joint[1] > joint[0]).astype(float)


def _logistic(x: np.ndarray, y: np.ndarray, max_iter: int = 200) -> np.ndarray:
    """Minimise 0.5*|w|^2 + sum of log-losses (intercept unpenalised).

    Newton's method with a backtracking line search, so steps never
    overshoot on unscaled features; it stops when the Newton decrement
    vanishes, which is the exact optimum to machine precision.
    """
    a = np.hstack([np.ones((len(x), 1)), x])
    ridge = np.eye(a.shape[1])
    ridge[0, 0] = 0.0

    def objective(w):
        z = a @ w
        return 0.5 * w[1:] @ w[1:] + np.sum(np.logaddexp(0.0, z) - y * z)

    w = np.zeros(a.shape[1])
    f = objective(w)
    for _ in range(max_iter):
        p = 0.5 * (1.0 + np.tanh(0.5 * (a @ w)))
        grad = a.T @ (p - y) + ridge @ w
        hess = (a * (p * (1.0 - p))[:, None]).T @ a + ridge
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        decrement = grad @ step
        if decrement <= 1e-24 * max(1.0, abs(f)):
            break
        t = 1.0
        while True:
            trial = w - t * step
            f_trial = objective(trial)
            if f_trial <= f - 1e-4 * t * decrement or t < 1e-12:
                break
            t *= 0.5
        w, f = trial, f_trial
    return w


def fit_window(pdf: pd.DataFrame, unstacked: bool = False) -> pd.DataFrame:
    """Fit one model's stack on its window rows; one row of parameters.

    With ``unstacked`` the logistic regression on the six features alone is
    fitted as well (the ``plain_`` parameters).
    """
    model_id = int(pdf["model_id"].iloc[0])
    rows = pdf.dropna(subset=FEATURES)
    row = {name.split()[0]: None for name in _PARAM_FIELDS}
    row["model_id"] = model_id
    row["n"] = float(len(rows))
    labels = sorted(set(rows["home_win"].astype(int)))
    if len(labels) < 2:
        row["status"] = "one_class" if labels else "empty"
        row["only_label"] = labels[0] if labels else None
        return pd.DataFrame([row])
    x = rows[FEATURES].to_numpy(dtype=float)
    y = rows["home_win"].to_numpy(dtype=float)
    nb = _gaussian_nb(x, y)
    stacked = np.hstack([x, _nb_predict(x, nb)[:, None]])
    w = _logistic(stacked, y)
    row["status"] = "fitted"
    for c in (0, 1):
        row[f"log_prior{c}"] = nb[c][0]
        for j in range(6):
            row[f"mean{c}_{j}"] = float(nb[c][1][j])
            row[f"var{c}_{j}"] = float(nb[c][2][j])
    row["intercept"] = float(w[0])
    for j in range(7):
        row[f"w_{j}"] = float(w[j + 1])
    if unstacked:
        plain = _logistic(x, y)
        row["plain_intercept"] = float(plain[0])
        row |= {f"plain_w_{j}": float(plain[j + 1]) for j in range(6)}
    return pd.DataFrame([row])


def fit_windows(train: DataFrame, unstacked: bool = False) -> DataFrame:
    """The parameters of every model in ``train`` (model_id, home_win and the six features)."""
    return train.groupBy("model_id").applyInPandas(lambda pdf: fit_window(pdf, unstacked), PARAM_SCHEMA)


def _log_joint(c: int):
    total = F.col(f"log_prior{c}")
    for j, name in enumerate(FEATURES):
        var = F.col(f"var{c}_{j}")
        total = total - 0.5 * F.log(2.0 * math.pi * var) \
            - (F.col(name) - F.col(f"mean{c}_{j}")) ** 2 / (2.0 * var)
    return total


def _logistic_chance(intercept: str, weight: str, more: Column | float = 0.0) -> Column:
    z = F.col(intercept) + more
    for j, name in enumerate(FEATURES):
        z = z + F.col(f"{weight}{j}") * F.col(name)
    return 1.0 / (1.0 + F.exp(-z))


def win_pred() -> Column:
    """The stacked model's home-win chance of a row with features and parameters; null where one is missing."""
    nb_class = F.when(_log_joint(1) > _log_joint(0), 1.0).otherwise(0.0)
    return F.when(_fitted(), _logistic_chance("intercept", "w_", F.col("w_6") * nb_class))


def side_stats(window_rows: DataFrame) -> DataFrame:
    """Each model's team statistics over its own window rows."""
    sides = F.explode(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home").alias("team"),
                 F.col("hscore").alias("pf"), F.col("ascore").alias("pa")),
        F.struct(F.lit("away").alias("side"), F.col("away").alias("team"),
                 F.col("ascore").alias("pf"), F.col("hscore").alias("pa")))).alias("s")
    rows = window_rows.select("model_id", sides, "hq1", "home_win") \
        .select("model_id", "s.*", "hq1", "home_win")
    played = F.count("hq1").cast("double")
    return rows.groupBy("model_id", "side", "team").agg(
        F.try_divide(F.sum("pf").cast("double"), played).alias("points_for_avg"),
        F.try_divide(F.sum("pa").cast("double"), played).alias("points_against_avg"),
        F.try_divide(F.sum("home_win").cast("double"), played).alias("rate"))


def with_model_features(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """``rows`` with the six team features as their own model sees them."""
    home = stats.where("side = 'home'").select(
        "model_id", F.col("team").alias("home"),
        F.col("points_for_avg").alias("home_points_for"),
        F.col("points_against_avg").alias("home_points_against"),
        F.col("rate").alias("home_win_rate"))
    away = stats.where("side = 'away'").select(
        "model_id", F.col("team").alias("away"),
        F.col("points_for_avg").alias("away_points_for"),
        F.col("points_against_avg").alias("away_points_against"),
        F.col("rate").alias("away_loss_rate"))
    return rows.join(home, ["model_id", "home"], "left") \
        .join(away, ["model_id", "away"], "left")


def _daily_models(results: DataFrame, window_rows: int, unstacked: bool = False) -> DataFrame:
    """Every result with its features and the parameters of its day's model."""
    labelled = results.withColumn("day", F.to_date("game_date")) \
        .withColumn("home_win", home_win(F.col("hscore"), F.col("ascore")))
    ascending = [F.col("game_date").asc(), F.col("game_id").asc(),
                 *[F.col(c).asc_nulls_first() for c in TIEBREAK_SCORES],
                 F.col("home").desc(), F.col("away").desc()]
    rows = ranked(labelled, ascending, name="g")

    by_day = Window.orderBy("day")
    days = materialize(
        rows.groupBy("day").agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("model_id", F.row_number().over(by_day).cast("long"))
        .withColumn("start", F.coalesce(F.sum("cnt").over(
            by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("last", F.col("start") + F.col("cnt"))
        .withColumn("lo", F.greatest(F.lit(1), F.col("start") - window_rows + 1)))
    members = (days.where(F.col("start") > 0)
               .select(F.col("model_id"), "lo",
                       F.explode(F.sequence(F.greatest(F.lit(1).cast("long"),
                                                       F.col("model_id") - window_rows),
                                            F.col("model_id") - 1)).alias("member_index")))
    member_days = days.select(F.col("model_id").alias("member_index"),
                              F.col("day").alias("member_day"), F.col("last").alias("m_last"))
    members = members.join(member_days, "member_index").where(F.col("m_last") >= F.col("lo")) \
        .select("model_id", "lo", "member_day")

    # Only a day's last rows can be in a later window, so no more of them meet the windows.
    ends = bounded_broadcast(days.select("day", "last"))
    recent = rows.join(ends, "day").where(F.col("g") > F.col("last") - window_rows)
    window = materialize(recent.withColumnRenamed("day", "member_day")
                         .join(members, "member_day").where(F.col("g") >= F.col("lo"))
                         .select("model_id", "game_id", "home", "away", "hscore", "ascore",
                                 "hq1", "home_win"))
    stats = materialize(side_stats(window))
    train = with_model_features(window, stats).select("model_id", "home_win", *FEATURES)
    params = materialize(fit_windows(train, unstacked))

    targets = rows.join(bounded_broadcast(days.select("day", "model_id")), "day")
    return with_model_features(targets, stats).join(bounded_broadcast(params), "model_id", "left")


def _fitted() -> Column:
    return complete(*FEATURES) & (F.col("status") == "fitted")


def walk_forward(results: DataFrame, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """One row per result: day, game_id, win_pred, home_win, correct.

    ``results`` are distinct stored results; ``correct`` is null where the
    forecast is null (no earlier results, one class only, or a team unseen
    on that side within the window).
    """
    scored = _daily_models(results, window_rows)
    out = scored.select("day", "game_id", win_pred().alias("win_pred"), "home_win")
    return out.withColumn(
        "correct",
        F.when(F.col("win_pred").isNotNull(),
               correct(predicted_winner(F.col("win_pred")), F.col("home_win"))))


def compare_models(results: DataFrame, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Hit rate and Brier score, walk-forward, of the stacked model, its parts and the plain home share.

    One row per model, over the games that have a forecast: 'stacked',
    'logistic' (without the naive Bayes class), 'naive_bayes' and
    'home_share' (the share of home wins among the day's training rows).
    """
    chances = {"stacked": win_pred(),
               "logistic": _logistic_chance("plain_intercept", "plain_w_"),
               "naive_bayes": 1.0 / (1.0 + F.exp(_log_joint(0) - _log_joint(1))),
               "home_share": F.exp("log_prior1")}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("model"), p.alias("p")) for name, p in chances.items()])).alias("m")
    rows = _daily_models(results, window_rows, unstacked=True).where(_fitted()).select("home_win", each).select("home_win", "m.*")
    measured = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg(correct(predicted_winner(F.col("p")), F.col("home_win")).cast("double")).alias("hit_rate"),
        F.avg((F.col("p") - F.col("home_win")) ** 2).alias("brier"))
    models = results.sparkSession.createDataFrame([(name,) for name in chances], "model string")
    return models.join(measured, "model", "left").select("model", F.coalesce("games", F.lit(0)).alias("games"), "hit_rate", "brier")


def backtest_accuracy(backtest: DataFrame) -> DataFrame:
    """Walk-forward hit rate per UTC month of play and over all days.

    period is 'yyyy-MM' or 'all'; games counts results, forecasts those
    with a forecast, hits the right ones; hit_rate = hits / forecasts.
    """
    month = F.date_format(F.col("day"), "yyyy-MM")
    rows = backtest.select(month.alias("month"), "win_pred", "correct")
    out = rows.rollup("month").agg(F.count(F.lit(1)).alias("games"),
                  F.count("win_pred").alias("forecasts"),
                  F.coalesce(F.sum("correct"), F.lit(0)).cast("long").alias("hits"))
    return out.select(F.coalesce(F.col("month"), F.lit("all")).alias("period"),
                      "games", "forecasts", "hits",
                      F.try_divide(F.col("hits").cast("double"), F.col("forecasts"))
                      .alias("hit_rate"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
