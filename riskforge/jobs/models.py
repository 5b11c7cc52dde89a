"""Model jobs: train, evaluate, tune, explain, ensemble and score, all on the
feature table of a tables folder.

Each job takes ``(spark, tables_dir)``. Models, predictions and reports are
written under ``output_dir`` (a fresh folder below the session's checkpoint
folder unless given). Learner results are not stated in SQL; the tests check
their laws instead (score ranges, fold balance, reload identity, AUC above
chance on a planted signal).
"""

from __future__ import annotations

import logging
import os

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskforge.ml import boosting, compact, ensembles, evaluation, explain, importance, learners, tuning
from riskforge.ml.level_trees import BoostedTrees
from riskforge.ml.matrix import model_matrix
from riskforge.plans import feature_table as wide
from riskforge.plans.applicant import COMPACT_INPUTS
from riskforge.session import cut_lineage, scratch_path
from riskforge.sources.predictions import read_report, write_predictions, write_report
from riskforge.sources.tables import LENDING_TABLES, read_table

log = logging.getLogger(__name__)


# Model matrices already built in this application, by the files they were built
# from. The feature table behind each is checkpointed to the shared checkpoint
# folder, so jobs of one session train on one materialised copy instead of
# rebuilding every rollup; a table that is written anew is built anew.
_MATRICES: dict[tuple, object] = {}
_PLANS: dict[tuple, wide.FeaturePlan] = {}
_ROWS: dict[int, object] = {}


def _files(spark: SparkSession, table: DataFrame) -> tuple:
    """Path, size and time of change of every file of a table."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name in sorted(table.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        out.append((name, status.getLen(), status.getModificationTime()))
    return tuple(out)


def _matrix(spark: SparkSession, tables_dir: str):
    return _matrix_and_plan(spark, tables_dir)[0]


def _matrix_and_plan(spark: SparkSession, tables_dir: str) -> tuple:
    """The model matrix of the feature table, and the plan that codes new rows like it."""
    tables = {name: read_table(spark, tables_dir, name) for name in LENDING_TABLES}
    key = (spark.sparkContext.applicationId, *(_files(spark, t) for t in tables.values()))
    if key not in _MATRICES:
        table, _PLANS[key] = wide.fit_features(tables)
        _MATRICES[key] = model_matrix(table)
    return _MATRICES[key], _PLANS[key]


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir or scratch_path(spark, name)


def _report_auc(spark: SparkSession, out: str, cv_auc: float) -> None:
    """Write the cross-validated AUC beside the predictions of a run."""
    spark.createDataFrame([(cv_auc,)], "cv_auc double").write.mode("overwrite").json(os.path.join(out, "cv"))


# --- single learners with a seeded holdout ---------------------------------------------------


def _holdout_job(spark, tables_dir, learner, model_name, **params) -> DataFrame:
    prep = evaluation.prepare(_matrix(spark, tables_dir))
    return evaluation.holdout_report(prep, learner, model_name, seed=1, **params)


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees (300 rounds, rate 0.1, seed 1): holdout AUC."""
    return _holdout_job(spark, tables_dir, "boosted_trees", "boosted_trees", rounds=300, learning_rate=0.1)


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2-regularised logistic regression: holdout AUC."""
    return _holdout_job(spark, tables_dir, "logistic", "logistic")


def train_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One classification tree (depth at most 30): holdout AUC."""
    return _holdout_job(spark, tables_dir, "decision_tree", "decision_tree")


def train_forest(spark: SparkSession, tables_dir: str, variant: str = "random_forest") -> DataFrame:
    """Random forest (or its 'bagging' / 'extra_trees' variant): holdout AUC."""
    return _holdout_job(spark, tables_dir, variant, variant)


def train_adaboost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adaptive boosting of 50 stumps: holdout AUC."""
    return _holdout_job(spark, tables_dir, "adaboost", "adaboost", rounds=50)


def train_early_stopping(spark: SparkSession, tables_dir: str, max_rounds: int = 5000,
                         patience: int = 300) -> DataFrame:
    """Boosted trees (rate 0.1) up to ``max_rounds``, stopping once ``patience``
    rounds pass without a lower loss on the seeded holdout: rounds used (those
    up to the best one) and holdout AUC."""
    prep = evaluation.prepare(_matrix(spark, tables_dir))
    rounds, a = stop_early(prep.data.where(~F.col("holdout")), prep.data.where(F.col("holdout")), max_rounds, patience)
    c = prep.data.agg(F.count_if(~F.col("holdout")).alias("t"), F.count_if(F.col("holdout")).alias("h")).collect()[0]
    return spark.createDataFrame([("early_stopping", rounds, int(c["t"]), int(c["h"]), a)],
                                 "model_name string, rounds_used int, n_train bigint, n_holdout bigint, "
                                 "holdout_auc double")


def stop_early(train: DataFrame, holdout: DataFrame, max_rounds: int, patience: int) -> tuple[int, float]:
    """Best number of rounds and its holdout AUC. One fit gives the loss after every round."""
    rows = train.withColumn("held", F.lit(False)).union(holdout.withColumn("held", F.lit(True)))
    model = BoostedTrees(max_rounds, features=evaluation.VEC, label=evaluation.Y).fit_until(rows, "held", patience)
    return len(model.trees.trees), evaluation.auc(evaluation.score(model, holdout))


def score_unlabelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees fitted on labelled rows score the unlabelled ones:
    ``(SK_ID_CURR, TARGET)`` with TARGET = P(default)."""
    mm = _matrix(spark, tables_dir)
    prep = evaluation.prepare(mm)
    model = evaluation.fit("boosted_trees", prep.data, 1)
    unl = mm.assembler(evaluation.VEC).transform(mm.unlabelled())
    return evaluation.score(model, unl).select(mm.key, F.col(evaluation.P1).alias("TARGET"))


# --- cross-validation, leaderboard and tuning -------------------------------------------------


def cross_validate(spark: SparkSession, tables_dir: str, learner: str = "boosted_trees", k: int = 3) -> DataFrame:
    """Per-fold held-out and training AUC under ``k`` class-balanced folds."""
    prep = evaluation.prepare(_matrix(spark, tables_dir), k=k)
    return evaluation.cross_validate(prep, learner, k, 1, with_train=True)


def cross_validate_metrics(spark: SparkSession, tables_dir: str, learner: str = "boosted_trees",
                           k: int = 5) -> DataFrame:
    """Fold means of accuracy, F1, AUC, recall and precision."""
    prep = evaluation.prepare(_matrix(spark, tables_dir), k=k)
    return evaluation.cross_validate_metrics(prep, learner, k, 1)


def model_leaderboard(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Candidate learners ranked by 2-fold cross-validated AUC, with fitting
    minutes; the leaderboard is also written as a report table."""
    prep = evaluation.prepare(_matrix(spark, tables_dir), k=2)
    board, failed = evaluation.leaderboard(prep, learners.LEARNERS, k=2, seed=1)
    for line in failed:
        log.warning("left out of the leaderboard: %s", line)
    write_report(board, os.path.join(_out(spark, output_dir, "leaderboard"), "leaderboard"))
    return board


def _rows(spark: SparkSession, tables_dir: str) -> tuple:
    """The model matrix, and its labelled rows in three folds with their bins, kept like the matrix."""
    mm = _matrix(spark, tables_dir)
    if id(mm) not in _ROWS:
        _ROWS[id(mm)] = boosting.prepare(mm, k=3)
    return mm, _ROWS[id(mm)]


def grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated AUC of every point of the boosted-tree grid."""
    return tuning.grid_search(spark, _rows(spark, tables_dir)[1])


def random_search(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Ten seeded random grid points by 3-fold AUC; the winner is refitted on
    all labelled rows and saved."""
    _, rows = _rows(spark, tables_dir)
    table, best = tuning.random_search(spark, rows)
    ensembles.fit_vote(rows, [best]).save(spark, os.path.join(_out(spark, output_dir, "random-search"), "best_model"))
    return table


def validation_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and validation AUC of boosted trees as depth, then rounds, vary."""
    return tuning.validation_curve(spark, _rows(spark, tables_dir)[1])


# --- importance and selection -------------------------------------------------------------------

IMPORTANCE_PARAMS = {"rounds": 100}


def _importance_ranking(spark, tables_dir):
    mm = _matrix(spark, tables_dir)
    prep = evaluation.prepare(mm)
    model = evaluation.fit("boosted_trees", prep.data, 1, **IMPORTANCE_PARAMS)
    return importance.ranking(spark, importance.importances(model, mm.features)), prep, mm


def feature_importance(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most important features of boosted trees fitted on labelled
    rows (importance shares summing to 1 over all features)."""
    rank_df, _, _ = _importance_ranking(spark, tables_dir)
    return importance.top_n(rank_df, n)


def top_k_matching(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` best-ranked derived features (names containing 'NEW_'), with
    their overall rank."""
    rank_df, _, _ = _importance_ranking(spark, tables_dir)
    return importance.top_matching(rank_df, "NEW_", k)


def select_top_features(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Keep the ``k`` most important features, refit boosted trees (300
    rounds) on them with the seeded holdout, report holdout AUC per kept
    feature row."""
    rank_df, _, mm = _importance_ranking(spark, tables_dir)
    kept = rank_df.where(F.col("rank") <= k).orderBy("rank").collect()
    names = [r["feature"] for r in kept]
    sub = model_matrix(mm.frame, mm.key, mm.label, features=names)
    report = evaluation.holdout_report(evaluation.prepare(sub), "boosted_trees", rounds=300, learning_rate=0.1)
    a = report.collect()[0]["holdout_auc"]
    return spark.createDataFrame([(r["feature"], int(r["rank"]), a) for r in kept],
                                 "feature string, rank int, holdout_auc double")


def ensemble_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importances of the two final boosted-tree members, each rescaled to
    total 100, averaged and ranked."""
    model = ensembles.fit_vote(_rows(spark, tables_dir)[1])
    return importance.ensemble_ranking(spark, ensembles.member_importances(model))


def select_by_importance(spark: SparkSession, tables_dir: str, threshold: float = 0.0,
                         output_dir: str | None = None) -> DataFrame:
    """Keep features whose averaged member importance is above ``threshold``,
    refit the soft vote on them, report the kept list and 3-fold AUC, write
    and return the predictions of the unlabelled applicants."""
    mm, rows = _rows(spark, tables_dir)
    ranked = importance.ensemble_ranking(spark, ensembles.member_importances(ensembles.fit_vote(rows))).collect()
    kept = importance.kept_features([(r["feature"], r["voting_importance"]) for r in ranked], threshold)
    columns = [mm.features.index(f) for f in kept]
    out = _out(spark, output_dir, "select-by-importance")
    spark.createDataFrame([(f,) for f in kept], "feature string").coalesce(1) \
        .write.mode("overwrite").option("header", True).csv(os.path.join(out, "kept_features"))
    return _train_and_write(spark, mm, rows, [boosting.with_columns(m, columns) for m in ensembles.FINAL_MEMBERS], out)


# --- ensembles and the final flow ---------------------------------------------------------------


def _train_and_write(spark: SparkSession, mm, rows, members, out: str) -> DataFrame:
    """Fit and cross-validate a soft vote; write its model, AUC and the returned predictions below ``out``."""
    result = ensembles.train_vote(rows, members)
    result.model.save(spark, os.path.join(out, "model"))
    predictions = cut_lineage(result.model.score(mm.unlabelled(), mm.key))
    write_predictions(predictions, os.path.join(out, "predictions"))
    _report_auc(spark, out, result.cv_auc)
    return predictions


def train_and_score(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit the final soft vote (two boosted-tree models, 1,200 rounds, rate
    0.1, depths 6 and 8), report its 3-fold AUC, score the unlabelled
    applicants, write the predictions and save the model."""
    mm, rows = _rows(spark, tables_dir)
    return _train_and_write(spark, mm, rows, ensembles.FINAL_MEMBERS, _out(spark, output_dir, "train-and-score"))


def stack_models(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stacked boosted trees and random forest with a logistic final model."""
    preds, cv_auc = ensembles.stack(_matrix(spark, tables_dir))
    out = _out(spark, output_dir, "stack")
    write_predictions(preds, os.path.join(out, "predictions"))
    _report_auc(spark, out, cv_auc)
    return preds


# --- the compact model ------------------------------------------------------------------------


def train_compact_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train, cross-validate and save the compact model (feature derivation
    included), then write and return the scores of unlabelled applicants."""
    model, cv_auc, preds = compact.train(read_table(spark, tables_dir, "application"))
    out = _out(spark, output_dir, "compact")
    model.write().overwrite().save(os.path.join(out, "model"))
    write_predictions(preds, os.path.join(out, "predictions"))
    _report_auc(spark, out, cv_auc)
    return preds


def compact_model_path(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> str:
    """Train and save the compact model; return the folder it was saved to."""
    model, _, _ = compact.train(read_table(spark, tables_dir, "application"))
    path = os.path.join(_out(spark, output_dir, "compact"), "model")
    model.write().overwrite().save(path)
    return path


def score_requests(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score scoring requests (one row per request id) with the saved compact
    model: derived features and both class probabilities."""
    path = model_dir or compact_model_path(spark, tables_dir)
    model = PipelineModel.load(path)
    reqs = read_table(spark, tables_dir, "scoring_requests").dropDuplicates(["request_id"])
    return compact.score_requests(model, reqs)


# The model for requests of known applicants.
HISTORY_MODEL = boosting.Settings(rounds=300, learning_rate=0.05, max_depth=4, feature_share=0.1)


def save_history_model(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Fit the full-feature model on labelled applicants; save it with the plan that derives its features."""
    _, plan = _matrix_and_plan(spark, tables_dir)
    ensembles.fit_vote(_rows(spark, tables_dir)[1], [HISTORY_MODEL]).save(spark, path)
    plan.save(os.path.join(path, "plan"))


def score_requests_with_history(spark: SparkSession, tables_dir: str, compact_dir: str | None = None,
                                history_dir: str | None = None) -> DataFrame:
    """Score each request by its applicant's whole history if it names a known
    one, else by the compact model. The request's own values replace those of
    the application. Of several rows of a request the first received counts.

    Both models are loaded from their folders, and fitted and saved first if these aren't given.
    """
    if not history_dir:
        history_dir = scratch_path(spark, "history-model")
        save_history_model(spark, tables_dir, history_dir)
    small = PipelineModel.load(compact_dir or compact_model_path(spark, tables_dir))
    model, plan = boosting.Vote.load(spark, history_dir), wide.FeaturePlan.load(spark, os.path.join(history_dir, "plan"))
    rows = read_table(spark, tables_dir, "scoring_requests").groupBy("request_id").agg(
        F.min_by(F.struct(*COMPACT_INPUTS), F.struct("received_at", *COMPACT_INPUTS)).alias("given"))
    named = rows.join(read_table(spark, tables_dir, "request_applicants"), "request_id", "left")
    known = read_table(spark, tables_dir, "application").where(~F.col("CODE_GENDER").eqNullSafe("XNA"))
    named = cut_lineage(named.join(known.select("SK_ID_CURR", F.lit(True).alias("known")), "SK_ID_CURR", "left"))

    full = named.where("known").select("request_id", "SK_ID_CURR", "given").join(known.drop(*COMPACT_INPUTS), "SK_ID_CURR")
    derived = plan.features(full.select("*", "given.*").drop("given")).drop("SK_ID_CURR")
    scored = model.score(model_matrix(derived, key="request_id").frame, "request_id", "PROB_1")
    others = compact.score_requests(small, named.where("known is null").select("request_id", "given.*"))
    both = scored.select("request_id", F.lit("full").alias("model"), (1 - F.col("PROB_1")).alias("PROB_0"), "PROB_1").union(
        others.select("request_id", F.lit("compact"), "PROB_0", "PROB_1"))
    return named.select("request_id", "SK_ID_CURR").join(both, "request_id").select(
        "request_id", "SK_ID_CURR", "model", "PROB_0", "PROB_1")


def explain_scores(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """How much each of the compact model's features raised or lowered the
    log-odds of default of every unlabelled applicant."""
    model = PipelineModel.load(model_dir or compact_model_path(spark, tables_dir))
    trees = next(s for s in model.stages if isinstance(s, GBTClassificationModel))
    rows = compact.training_rows(read_table(spark, tables_dir, "application")).where(F.col("TARGET").isNull())
    explained = model.transform(rows).withColumn("contributions", explain.contributions(spark, trees, "features"))
    shown = {c.removesuffix("_CLEAN"): F.col(c) for c in compact.MODEL_COLUMNS}
    return explain.ranked_reasons(explained, "SK_ID_CURR", shown, "PROB_1")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the compact model, reload it in a new session, and compare the
    scores of unlabelled applicants before and after."""
    app = read_table(spark, tables_dir, "application")
    model, _, before = compact.train(app)
    path = os.path.join(scratch_path(spark, "roundtrip"), "model")
    model.write().overwrite().save(path)
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(path)
    rows = compact.training_rows(read_table(other, tables_dir, "application")).where(F.col("TARGET").isNull())
    after = reloaded.transform(rows).select("SK_ID_CURR", F.col("PROB_1").alias("score_after"))
    before = before.withColumnRenamed("TARGET", "score_before")
    both = before.join(after, "SK_ID_CURR")
    return both.select("SK_ID_CURR", "score_before", "score_after",
                       (F.col("score_before") == F.col("score_after")).alias("same"))


# --- reports ----------------------------------------------------------------------------------


def report_roundtrip(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the feature-importance ranking and a learner leaderboard as
    Parquet and CSV report tables, read them back and check they are
    unchanged: one row per report and format."""
    rank_df, prep, _ = _importance_ranking(spark, tables_dir)
    prep2 = evaluation.prepare(_matrix(spark, tables_dir), k=2)
    board, _ = evaluation.leaderboard(prep2, ("logistic", "decision_tree", "boosted_trees"), k=2, seed=1)
    out = _out(spark, output_dir, "reports")
    rows = []
    for name, df in (("importance", rank_df), ("leaderboard", board)):
        for fmt in ("parquet", "csv"):
            path = os.path.join(out, f"{name}_{fmt}")
            write_report(df, path, fmt)
            back = read_report(spark, path, df.schema, fmt)
            diff = df.exceptAll(back).count() + back.exceptAll(df).count()
            rows.append((name, fmt, df.count(), back.count(), diff == 0))
    return spark.createDataFrame(rows, "report string, format string, rows_written bigint, rows_read bigint, "
                                       "identical boolean")
