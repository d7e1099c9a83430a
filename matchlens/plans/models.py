"""Spark ML models of match length and of winning from the gold spread.

Training rows are the pruned, deduplicated match table; the fitted models
are saved as new versions under the working folder (the newest committed
version is the one in force) and metrics are computed by Spark over the
scored rows.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.columns import array_sum
from matchlens.operators.scan import prefix_scan
from matchlens.plans.common import DEDUP_MATCHES_SQL, match_rows
from matchlens.session import run_id, workspace
from matchlens.sources.sinks import _fs, materialize, path_exists
from matchlens.sources.tables import read_table

FIRST_BLOOD_MODEL = "first_blood"
GOLD_SHARE_MODEL = "gold_share_win"
DRAFT_MODEL = "draft_win"
SCORED_SLICE = 1000


def _model_of(name: str, tables_dir: str) -> str:
    """A model is saved under the tables it was fitted on, so others never score with it."""
    return f"{name}-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _model_dir(spark: SparkSession, name: str) -> str:
    return workspace(spark, "models", name)


def save_model(model, spark: SparkSession, name: str) -> str:
    """Save as a new version; it supersedes earlier ones once its write completes."""
    path = f"{_model_dir(spark, name)}/v={run_id()}"
    model.write().save(path)
    # Spark ML writes metadata last; mark the version complete after it.
    spark.createDataFrame([(path,)], "path STRING").coalesce(1).write.mode("errorifexists").text(
        f"{path}/_committed"
    )
    return path


def latest_model_path(spark: SparkSession, name: str) -> str | None:
    fs, hpath = _fs(spark, _model_dir(spark, name))
    if not fs.exists(hpath):
        return None
    done = [
        s.getPath().toString()
        for s in fs.listStatus(hpath)
        if s.getPath().getName().startswith("v=") and path_exists(spark, s.getPath().toString() + "/_committed")
    ]
    return sorted(done)[-1] if done else None


# --------------------------------------------------------------------------
# First blood -> duration


def first_blood_rows(matches: DataFrame) -> DataFrame:
    """Training rows: one per match with both first blood time and duration."""
    return match_rows(
        matches,
        ["first_blood_time", "duration"],
        where=F.col("first_blood_time").isNotNull() & F.col("duration").isNotNull(),
    )


def _features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=["first_blood_time"], outputCol="features").transform(df)


def fit_first_blood(rows: DataFrame) -> LinearRegressionModel:
    """Ordinary least squares of duration on first blood time (no regularization)."""
    lr = LinearRegression(featuresCol="features", labelCol="duration", regParam=0.0, solver="normal")
    return lr.fit(_features(rows))


def rmse(scored: DataFrame, label: str = "duration") -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(label), 2))).alias("rmse"),
    )


def run_first_blood_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save the model (a new version replaces the old), report n, slope, intercept, RMSE."""
    rows = first_blood_rows(read_table(spark, tables_dir, "match_results")).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_first_blood(rows)
    save_model(model, spark, _model_of(FIRST_BLOOD_MODEL, tables_dir))
    metrics = rmse(model.transform(_features(rows)))
    out = metrics.select(
        "n_rows",
        F.lit(float(model.coefficients[0])).alias("slope"),
        F.lit(float(model.intercept)).alias("intercept"),
        "rmse",
    )
    stored = materialize(out, "first_blood_fit")
    rows.unpersist()
    return stored


FIRST_BLOOD_FIT_SQL = f"""
WITH {DEDUP_MATCHES_SQL},
  t AS (SELECT first_blood_time::DOUBLE AS x, duration::DOUBLE AS y FROM m
        WHERE first_blood_time IS NOT NULL AND duration IS NOT NULL),
  f AS (SELECT count(*) AS n_rows, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM t)
SELECT n_rows, slope, intercept, (SELECT sqrt(avg(power(intercept + slope * x - y, 2))) FROM t) AS rmse FROM f
"""


def run_first_blood_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the matches with the smallest ids with the saved model; RMSE is a side table."""
    path = latest_model_path(spark, _model_of(FIRST_BLOOD_MODEL, tables_dir))
    if path is None:
        run_first_blood_fit(spark, tables_dir)
        path = latest_model_path(spark, _model_of(FIRST_BLOOD_MODEL, tables_dir))
    model = LinearRegressionModel.load(path)
    rows = first_blood_rows(read_table(spark, tables_dir, "match_results"))
    head = rows.orderBy("match_id").limit(SCORED_SLICE)
    scored = model.transform(_features(head)).select("match_id", "first_blood_time", "duration", "prediction")
    out = workspace(spark, "results", "first_blood_predict", run_id())
    scored.write.parquet(out)
    stored = spark.read.parquet(out)
    rmse(stored).write.json(f"{out}_rmse")
    return stored


FIRST_BLOOD_PREDICT_SQL = f"""
WITH {DEDUP_MATCHES_SQL},
  t AS (SELECT match_id, first_blood_time, duration FROM m
        WHERE first_blood_time IS NOT NULL AND duration IS NOT NULL),
  f AS (SELECT regr_slope(duration::DOUBLE, first_blood_time::DOUBLE) AS slope,
               regr_intercept(duration::DOUBLE, first_blood_time::DOUBLE) AS intercept FROM t)
SELECT match_id, first_blood_time, duration, intercept + slope * first_blood_time AS prediction
FROM (SELECT * FROM t ORDER BY match_id LIMIT 1000), f
"""


# --------------------------------------------------------------------------
# Gold spread -> win


def team_gold_shares(matches: DataFrame) -> DataFrame:
    """Per match side: the five players' sorted shares of the side's gold per minute."""
    rows = match_rows(
        matches,
        ["human_players", "radiant_win"],
        ["gold_per_min"],
        where=(F.col("human_players") == 10)
        & F.col("radiant_win").isNotNull()
        & (F.size("_players_gold_per_min") == 10)
        & F.forall("_players_gold_per_min", lambda x: x.isNotNull()),
    )
    gpm = F.col("_players_gold_per_min")
    sides = F.array(
        F.struct(F.lit("radiant").alias("side"), F.slice(gpm, 1, 5).alias("g"),
                 F.when(F.col("radiant_win"), 1.0).otherwise(0.0).alias("label")),
        F.struct(F.lit("dire").alias("side"), F.slice(gpm, 6, 5).alias("g"),
                 F.when(F.col("radiant_win"), 0.0).otherwise(1.0).alias("label")),
    )
    per_side = rows.select("match_id", F.inline(sides)).withColumn("total", array_sum(F.col("g")))
    per_side = per_side.where(F.col("total") > 0)
    return per_side.select(
        "match_id", "side",
        F.array_sort(F.transform("g", lambda x: x.cast("double") / F.col("total"))).alias("shares"),
        "label",
    )


TEAM_GOLD_SHARES_SQL = f"""
WITH {DEDUP_MATCHES_SQL},
  g AS (SELECT match_id, radiant_win, list_transform(players, lambda p: p.gold_per_min) AS gpm FROM m
        WHERE human_players = 10 AND radiant_win IS NOT NULL AND len(players) = 10),
  ok AS (SELECT * FROM g WHERE list_bool_and(list_transform(gpm, lambda x: x IS NOT NULL))),
  s AS (SELECT match_id, 'radiant' AS side, gpm[1:5] AS v, CASE WHEN radiant_win THEN 1.0 ELSE 0.0 END AS label FROM ok
        UNION ALL SELECT match_id, 'dire', gpm[6:10], CASE WHEN radiant_win THEN 0.0 ELSE 1.0 END FROM ok),
  t AS (SELECT *, list_sum(v) AS total FROM s)
SELECT match_id, side, list_sort(list_transform(v, lambda x: x::DOUBLE / total)) AS shares, label::DOUBLE AS label
FROM t WHERE total > 0
"""


def run_team_gold_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_gold_shares(read_table(spark, tables_dir, "match_results"))


def fit_gold_share_model(shares: DataFrame) -> LogisticRegressionModel:
    """Unregularized logistic regression with intercept on the five shares."""
    data = shares.select(array_to_vector("shares").alias("features"), "label")
    lr = LogisticRegression(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, maxIter=200, tol=1e-9)
    return lr.fit(data)


def run_gold_share_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, save (new version), and report training rows and accuracy."""
    shares = team_gold_shares(read_table(spark, tables_dir, "match_results")).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_gold_share_model(shares)
    save_model(model, spark, GOLD_SHARE_MODEL)
    scored = model.transform(shares.select(array_to_vector("shares").alias("features"), "label"))
    metrics = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0)).alias("accuracy"),
    )
    stored = materialize(metrics, "gold_share_win_model")
    shares.unpersist()
    return stored


# --------------------------------------------------------------------------
# Hero lineups -> win


def lineup_rows(matches: DataFrame, train_share: tuple[int, int] = (4, 5)) -> DataFrame:
    """``(match_id, heroes, label, train)`` of full human matches between ten different heroes.

    In order of play, the first ``train_share`` (a fraction) of the matches
    train and the latest ones test.
    """
    heroes = F.col("_players_hero_id")
    rows = match_rows(
        matches, ["start_time", "human_players", "radiant_win"], ["hero_id"],
        where=(F.col("human_players") == 10) & F.col("radiant_win").isNotNull() & (F.size(heroes) == 10)
        & (F.size(F.array_distinct(F.filter(heroes, lambda h: h != 0))) == 10),
    ).select("match_id", "start_time", heroes.alias("heroes"), F.col("radiant_win").cast("double").alias("label"))
    placed = prefix_scan(rows, {"place": F.lit(1)}, ["start_time", "match_id"], F.floor(F.col("start_time") / 86_400))
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    part, whole = train_share
    return placed.join(F.broadcast(total)).select(
        "match_id", "heroes", "label", (F.col("place_sum") * whole <= F.col("total") * part).alias("train")
    )


def lineup_features(rows: DataFrame, heroes: list[int]) -> DataFrame:
    """``features``: for each of ``heroes`` 1 if Radiant plays it, -1 if Dire does, else 0."""
    own, foes = F.slice("heroes", 1, 5), F.slice("heroes", 6, 5)
    known = F.array(*map(F.lit, heroes))
    signs = F.transform(
        known, lambda h: F.when(F.array_contains(own, h), 1.0).when(F.array_contains(foes, h), -1.0).otherwise(0.0)
    )
    return rows.select("label", "train", array_to_vector(signs).alias("features"))


def mean_log_loss(scored: DataFrame) -> float | None:
    """Mean natural log loss, computed from the margins so that sure predictions stay finite."""
    margin = vector_to_array("rawPrediction")[1] * (2 * F.col("label") - 1)
    return scored.agg(F.avg(F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))))).first()[0]


def fit_lineup_model(train: DataFrame, penalty: float = 0.005) -> LogisticRegressionModel:
    """Minimises the mean log loss plus ``penalty`` times the squared weights; the intercept is free."""
    # Spark halves the squared norm.
    lr = LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-7)
    return lr.fit(train)


def run_draft_win_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the hero lineups, save the model, and compare its loss on the latest matches with a constant guess."""
    rows = materialize(lineup_rows(read_table(spark, tables_dir, "match_results")), "lineups")
    heroes = sorted(r[0] for r in rows.where("train").select(F.explode("heroes")).distinct().collect())
    data = lineup_features(rows, heroes).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_lineup_model(data.where("train"))
    save_model(model, spark, _model_of(DRAFT_MODEL, tables_dir))
    loss = mean_log_loss(model.transform(data.where("NOT train")))
    train, test = F.col("train"), ~F.col("train")
    share, won = F.avg(F.when(train, F.col("label"))), F.avg(F.when(test, F.col("label")))
    out = materialize(data.agg(
        F.count_if(train).alias("n_train"), F.count_if(test).alias("n_test"),
        F.lit(loss).cast("double").alias("test_log_loss"),
        (-won * F.log(share) - (1 - won) * F.log(1 - share)).alias("base_log_loss"),
    ), "draft_win_model")
    data.unpersist()
    return out
