"""Model jobs: feature frames, linear inference, cross-validated comparisons, tuning and importances.

Each job builds the panel from the sources under ``root``, writes the feature
rows once to the shared scratch folder (cutting the lineage back to the raw
sources), and fits on those rows. Linear fits are single aggregations,
forests and boosting are MLlib fits.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.jobs.common import Tables, panel
from panelkit.jobs.panel import quality_rules
from panelkit.models import linear, trees
from panelkit.models import features as feat
from panelkit.operators.filters import exclude_by_rules
from panelkit.operators.ordering import arg_max
from panelkit.plans.panel import analysis_rows
from panelkit.plans.policy_effects import event_study, group_strength
from panelkit.plans.profile import log_index_labels
from panelkit.sources.sinks import write_and_read

FOLDS = 5
SEED = 42


def _frame(spark: SparkSession, root: str, feature_set: str = "extended", rules: DataFrame | None = None,
           log_label: bool = True, stored: DataFrame | None = None) -> DataFrame:
    """Feature rows of the panel, or of a ``stored`` one that several frames share."""
    t = Tables(spark, root)
    p = panel(t) if stored is None else stored
    p = exclude_by_rules(p, rules) if rules is not None else p
    frame = feat.feature_frame(p, t.get("jurisdictions"), feature_set, log_label=log_label)
    return write_and_read(frame, f"features_{feature_set}")


def _folded(spark: SparkSession, root: str, keys: tuple[str, ...] = ("state", "year"), **kw) -> DataFrame:
    return feat.assign_folds(_frame(spark, root, **kw), keys, FOLDS, SEED)


def feature_frame(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready rows of the extended feature set with the log-index label."""
    return _frame(spark, root, "extended")


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores (population std) of the seven baseline features."""
    frame = _frame(spark, root, "baseline")
    return feat.standardize(frame, len(feat.BASELINE)).select("state", "year", "z")


def trend_line(spark: SparkSession, root: str) -> DataFrame:
    """Pooled least-squares line of the log index on the poverty rate, on a 100-point grid."""
    frame = _frame(spark, root, "baseline")
    x = feat.BASELINE.index("poverty_rate")
    return linear.trend_line(frame.select(F.col("features")[x].alias("x"), F.col("label").alias("y")), "x", "y")


def fold_assignment(spark: SparkSession, root: str) -> DataFrame:
    """The five-way split of the extended model rows shared by every model."""
    return _folded(spark, root).select("state", "year", "fold")


def ols_coefficients(spark: SparkSession, root: str, stored: DataFrame | None = None) -> DataFrame:
    """Least-squares coefficients, standard errors, t and p on the standardized baseline features."""
    frame = feat.standardize(_frame(spark, root, "baseline", stored=stored), len(feat.BASELINE))
    return linear.ols_table(frame.select(F.col("z").alias("features"), "label"), feat.BASELINE)


def linear_cv(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold cross-validated R², MAE and RMSE of unpenalised least squares."""
    return linear.linear_cv(_folded(spark, root), len(feat.EXTENDED))


def grouped_fold_cv(spark: SparkSession, root: str) -> DataFrame:
    """Linear cross-validation with every state held out whole."""
    return linear.linear_cv(_folded(spark, root, keys=("state",)), len(feat.EXTENDED))


def score_fit(spark: SparkSession, root: str) -> DataFrame:
    """In-sample linear predictions against the actual log index, with R² and plotting range."""
    return linear.score_fit(_frame(spark, root), len(feat.EXTENDED))


def forest_cv(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated scores of a 400-tree bagged forest."""
    return trees.cross_validate(_folded(spark, root), trees.random_forest(400))


def subspace_forest_cv(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated scores of 400 randomised trees without bagging."""
    return trees.cross_validate(_folded(spark, root), trees.subspace_forest(400))


def boosted_cv(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated scores of 500 rounds of gradient boosting."""
    return trees.cross_validate(_folded(spark, root), trees.boosted_trees(500))


def column_sampled_boosting_cv(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated scores of 500 rounds of boosting on 80% of the columns."""
    return trees.cross_validate(_folded(spark, root), trees.column_sampled_boosting(500))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """R², its spread over folds, MAE and RMSE of the five regressors on shared folds."""
    return trees.compare_models(_folded(spark, root), trees.default_models())


def random_search_boosting(spark: SparkSession, root: str, n: int = 60) -> DataFrame:
    """Mean cross-validated R² of ``n`` sampled points of the boosting search space; the best is marked.

    Makes ``n`` x 5 boosting fits of up to 1000 rounds, each a series of Spark jobs: plan for hours.
    """
    return trees.random_search(_folded(spark, root), "boosting", n)


def select_model(spark: SparkSession, root: str, tuned: DataFrame | None = None,
                 override: str | None = None) -> DataFrame:
    """Refit the chosen model family on all rows and report it.

    With ``tuned`` (rows of ``trees.random_search`` for both families) the
    family with the higher best score wins and column-sampled boosting wins
    ties; without tuning column-sampled boosting is chosen with its default
    settings. ``override`` names a family to use regardless. Returns one
    row: family, params, cv_r2, rows, in-sample r2.
    """
    frame = _frame(spark, root)
    family, params, cv_r2 = _choose(tuned, override)
    spec = trees.boosting_from(params, family) if params else _default_spec(family)
    scored = trees.fit_model(frame, spec).transform(trees.with_vector(frame))
    err = F.col("label") - F.col("prediction")
    return scored.agg(F.lit(family).alias("family"), F.lit(json.dumps(spec.params, sort_keys=True)).alias("params"),
                      F.lit(cv_r2).cast("double").alias("cv_r2"), F.count(F.lit(1)).alias("rows"),
                      (F.lit(1.0) - F.try_divide(F.avg(err * err), F.var_pop("label"))).alias("r2"))


def _default_spec(family: str) -> trees.ModelSpec:
    return trees.boosted_trees() if family == "boosting" else trees.column_sampled_boosting()


def _choose(tuned: DataFrame | None, override: str | None) -> tuple[str, dict | None, float | None]:
    if override is not None and tuned is None:
        return override, None, None
    if tuned is None:
        return "column_sampled", None, None
    best = tuned.filter("best")
    if override is not None:
        best = best.filter(F.col("family") == override)
    order = F.struct(F.col("r2"), (F.col("family") == "column_sampled").cast("int"))
    row = best.agg(F.max_by(F.struct("family", "params", "r2"), order).alias("b")).first()["b"]
    return row["family"], json.loads(row["params"]), row["r2"]


def _importances(frame: DataFrame) -> DataFrame:
    model = trees.fit_model(frame, trees.column_sampled_boosting())
    return trees.ranked_importances(trees.model_importances(model, frame.sparkSession), feat.EXTENDED)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Normalised, ranked feature importances of column-sampled boosting fitted on all rows."""
    return _importances(_frame(spark, root))


def top_predictor(spark: SparkSession, root: str) -> DataFrame:
    """The feature with the highest importance (the first listed on ties)."""
    imp = feature_importance(spark, root)
    return arg_max(imp.withColumn("position", F.col("rank")), "feature", "importance", "position")


def model_report(spark: SparkSession, root: str, trees_n: int = 400, rounds: int = 500) -> DataFrame:
    """Model comparison, OLS coefficients, importances and the top predictor as long report rows."""
    stored = write_and_read(panel(Tables(spark, root)), "report_panel")
    frame = _frame(spark, root, stored=stored)
    folded = feat.assign_folds(frame, ("state", "year"), FOLDS, SEED)
    comparison, imp = trees.side_by_side([
        lambda: trees.compare_models(folded, trees.default_models(trees_n, rounds)), lambda: _importances(frame)])
    ols = ols_coefficients(spark, root, stored)
    top = arg_max(imp.withColumn("position", F.col("rank")), "feature", "importance", "position")

    def melt(df: DataFrame, section: str, key: str, metrics: list[str]) -> DataFrame:
        structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return df.select(F.lit(section).alias("section"), F.col(key).cast("string").alias("key"),
                         F.inline(F.array(*structs)))

    parts = [
        melt(comparison, "comparison", "model", ["r2", "r2_std", "mae", "rmse"]),
        melt(ols, "ols", "term", ["coef", "std_err", "t", "p"]),
        melt(imp, "importance", "feature", ["importance"]),
        top.select(F.lit("top_predictor").alias("section"), F.col("feature").alias("key"),
                   F.lit("rank").alias("metric"), F.lit(1.0).alias("value")),
    ]
    return write_and_read(reduce(DataFrame.unionByName, parts), "model_report")


def experiment_sweep(spark: SparkSession, root: str, trees_n: tuple[int, ...] = (100, 400)) -> DataFrame:
    """Cross-validated scores across exclusion rules, feature sets, label form, tree counts and model choice.

    Least squares, bagged forests and random-subspace forests run on every
    combination of exclusion (none or the quality rules), feature set
    (baseline or extended) and label (log or raw index), the forests in each
    size in ``trees_n``. Each configuration is one row.
    """
    t = Tables(spark, root)
    rules = quality_rules(t.get("jurisdictions"))
    stored = write_and_read(panel(t), "sweep_panel")
    rows = []

    def add(excl_name: str, fset: str, log_label: bool, model_name: str, n_trees: int, metrics: DataFrame) -> None:
        summary = trees.summarize(metrics, model_name)
        rows.append(summary.select(F.lit(excl_name).alias("exclusion"), F.lit(fset).alias("feature_set"),
                                   F.lit(log_label).alias("log_label"), "model", F.lit(n_trees).alias("trees"),
                                   "r2", "r2_std", "mae", "rmse"))

    for excl_name, excl in (("none", None), ("rules", rules)):
        for fset in ("baseline", "extended"):
            for log_label in (True, False):
                frame = feat.assign_folds(_frame(spark, root, fset, excl, log_label, stored), ("state", "year"), FOLDS,
                                          SEED)
                add(excl_name, fset, log_label, "linear", 0, linear.linear_cv(frame, len(feat.FEATURE_SETS[fset])))
                for name, forest in (("forest", trees.random_forest), ("subspace_forest", trees.subspace_forest)):
                    for n in trees_n:
                        add(excl_name, fset, log_label, name, n, trees.cross_validate(frame, forest(n)))
    return write_and_read(reduce(DataFrame.unionByName, rows), "experiment_sweep")


def legalisation_event_study(spark: SparkSession, root: str) -> DataFrame:
    """How the log index moves around legalisation, against states that did not legalise in the study window."""
    labels = log_index_labels(analysis_rows(panel(Tables(spark, root))))
    return event_study(write_and_read(labels, "log_index_labels"), Tables(spark, root).get("jurisdictions"))


def predictor_group_strength(spark: SparkSession, root: str) -> DataFrame:
    """How much of the log index each group of predictors explains, alone and beside the others."""
    return group_strength(_frame(spark, root), feat.EXTENDED)
