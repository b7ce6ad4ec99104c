"""The evergreen page classifier: features, splits, the default tree, tuning and scoring."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from kestrel.functions.fields import MISSING_MARK, imputed_number
from kestrel.functions.hashing import split_name, split_uniform
from kestrel.operators import features as feat
from kestrel.operators.classify import (
    DEFAULT_IMPURITY, DEFAULT_MAX_BINS, DEFAULT_MAX_DEPTH, as_vectors, describe_class, fit_tree, predict_classes,
)
from kestrel.operators.metrics import hard_auc, mark_best
from kestrel.operators.tuning import data_fingerprint, grid, run_trials, sweep
from kestrel.session import new_job_folder
from kestrel.sources.models import save_tree
from kestrel.sources.pages import read_page_records, unquoted
from kestrel.sources.tables import page_fields, read_table

# Tree searches: one-at-a-time sweeps and the full grid (bins change fastest).
TREE_SWEEPS = [
    ("impurity", ["gini", "entropy"], {"impurity": "gini", "max_depth": 10, "max_bins": 10}),
    ("max_depth", [3, 5, 10, 15, 20, 25], {"impurity": "gini", "max_depth": 10, "max_bins": 10}),
    ("max_bins", [3, 5, 10, 50, 100, 200], {"impurity": "gini", "max_depth": 10, "max_bins": 10}),
]
TREE_GRID = {"impurity": ["gini", "entropy"], "max_depth": [3, 5, 10, 15, 20], "max_bins": [3, 5, 10, 50, 100]}
# Size of the sketches of the drift report, and the quantiles at which it compares two groups.
DRIFT_SKETCH = 800
DRIFT_POINTS = 400
TRIAL_SCHEMA = "impurity string, max_depth int, max_bins int, auc double, fit_ms bigint"


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_pages")


def strip_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page record with all '"' removed from its string fields."""
    return unquoted(read_pages(spark, data_dir))


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """urlid, numeric: the numeric page fields as doubles, '?' read as 0.0."""
    return feat.numeric_block(read_pages(spark, data_dir))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """category, category_idx for the categories of labelled pages."""
    return feat.category_dictionary(read_pages(spark, data_dir))


def one_hot_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """urlid, category, one_hot for every page."""
    pages = read_pages(spark, data_dir)
    return feat.one_hot_category(pages, feat.category_dictionary(pages))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """urlid, label, features for every page."""
    pages = read_pages(spark, data_dir)
    return feat.assemble_features(pages, feat.category_dictionary(pages)).select("urlid", "label", "features")


def page_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """urlid, label int, split for every labelled page, from the MD5 of '42:<urlid>'."""
    pages = read_pages(spark, data_dir).filter(F.col("label").isNotNull())
    return pages.select(
        "urlid",
        F.translate("label", '"', "").cast("int").alias("label"),
        split_name(split_uniform("urlid")).alias("split"),
    )


@dataclass
class PageData:
    """Features of all pages with their split ('train', 'validation', 'test' or 'score')."""

    table: DataFrame
    dictionary: DataFrame
    n_categories: int

    def part(self, name: str) -> DataFrame:
        return self.table.filter(F.col("split") == name)

    def release(self) -> None:
        self.table.unpersist()
        self.dictionary.unpersist()


def prepare_pages(spark: SparkSession, data_dir: str) -> PageData:
    """The features of the stored pages."""
    return page_data(read_pages(spark, data_dir))


def page_data(pages: DataFrame) -> PageData:
    """Builds the dictionary and the feature table once and keeps both cached for fitting."""
    dictionary = feat.category_dictionary(pages).persist(StorageLevel.MEMORY_AND_DISK)
    n = dictionary.count()
    table = feat.assemble_features(pages, dictionary, n, page_fields(pages)).withColumn(
        "split",
        F.when(F.col("label").isNull(), F.lit("score")).otherwise(split_name(split_uniform("urlid"))),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    table.count()  # so that the first fit is timed alone
    return PageData(table, dictionary, n)


def evaluate_tree(model, rows: DataFrame) -> float | None:
    """AUC of the tree's hard predictions on labelled rows; None when a class is absent."""
    return hard_auc(predict_classes(model, rows.select("label", "features"))).first()["auc"]


def scored_pages(model, data: PageData) -> DataFrame:
    """urlid, url, prediction, description for every page still to classify."""
    scored = predict_classes(model, data.part("score").select("urlid", "url", "features"))
    return scored.select("urlid", "url", "prediction", describe_class(F.col("prediction")).alias("description"))


def _tree_trial(data: PageData):
    train, validation = data.part("train"), data.part("validation")

    def evaluate(s: dict) -> dict:
        model, fit_ms = fit_tree(train, s["impurity"], s["max_depth"], s["max_bins"])
        return {**s, "auc": evaluate_tree(model, validation), "fit_ms": fit_ms}

    return evaluate


def tree_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None, impurity: str = DEFAULT_IMPURITY,
             max_depth: int = DEFAULT_MAX_DEPTH, max_bins: int = DEFAULT_MAX_BINS) -> DataFrame:
    """Fits one tree on the train pages, saves it with its dictionary, reports size and AUC."""
    out_dir = out_dir or new_job_folder(spark, "tree")
    data = prepare_pages(spark, data_dir)
    try:
        train = data.part("train")
        model, fit_ms = fit_tree(train, impurity, max_depth, max_bins)
        save_tree(model, data.dictionary, out_dir)
        row = (impurity, max_depth, max_bins, model.depth, model.numNodes, train.count(),
               evaluate_tree(model, data.part("validation")), fit_ms)
    finally:
        data.release()
    return spark.createDataFrame(
        [row], "impurity string, max_depth int, max_bins int, depth int, num_nodes int, n_train bigint, "
               "validation_auc double, fit_ms bigint",
    )


def tree_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """field, importance, n_splits: what each page field contributes to the default tree.

    The category's one-hot entries count as one field. Importance is the share of the tree's
    impurity reduction, by training rows; a field that is never split on has 0.
    """
    data = prepare_pages(spark, data_dir)
    try:
        model, _ = fit_tree(data.part("train"))
        fields = ["alchemy_category", *page_fields(read_pages(spark, data_dir))]
        shares = model.featureImportances.toArray()
    finally:
        data.release()
    found = {field: [0.0, 0] for field in fields}

    def field_of(feature: int) -> str:
        return fields[max(0, feature - data.n_categories + 1)]

    for feature, share in enumerate(shares):
        found[field_of(feature)][0] += float(share)
    # The printed tree names the feature of every inner node once after "If".
    for feature in re.findall(r"If \(feature (\d+) ", model.toDebugString):
        found[field_of(int(feature))][1] += 1
    return spark.createDataFrame([(f, *v) for f, v in found.items()], "field string, importance double, n_splits int")


def tree_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """threshold, n_predicted, n_correct, precision, recall of the default tree on the validation pages.

    One row for each predicted probability: pages with this one or a higher one count as evergreen.
    Recall is null without evergreen pages.
    """
    data = prepare_pages(spark, data_dir)
    try:
        model, _ = fit_tree(data.part("train"))
        scored = model.transform(as_vectors(data.part("validation").select("label", "features")))
        # One row for each leaf of the tree at most, so the running totals below are small.
        leaves = scored.groupBy(vector_to_array("probability")[1].alias("threshold")).agg(
            F.count("*").alias("n"), F.coalesce(F.sum(F.when(F.col("label") == 1, 1)), F.lit(0)).alias("n_right")).collect()
    finally:
        data.release()
    rows, predicted, correct, positive = [], 0, 0, sum(r["n_right"] for r in leaves)
    for r in sorted(leaves, key=lambda r: -r["threshold"]):
        predicted, correct = predicted + r["n"], correct + r["n_right"]
        rows.append((r["threshold"], predicted, correct, correct / predicted, correct / positive if positive else None))
    return spark.createDataFrame(rows, "threshold double, n_predicted bigint, n_correct bigint, precision double, recall double")


def page_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the numeric fields of pages to score differ from those of labelled pages, one row each.

    Returns field; missing_labelled and missing_to_score, the shares of '?'; median_labelled and
    median_to_score; distance, the largest difference between both distribution functions. Medians and
    distance leave out missing values. All pages are read once, into sketches whose ranks are
    right to 0.4 %, so that distances are to 1.5 %; shares are exact. Null where a group has no number.
    """
    pages, groups = read_pages(spark, data_dir), (F.col("label").isNotNull(), F.col("label").isNull())
    fields, sums = page_fields(pages), []
    points = F.array(*(F.lit(i / DRIFT_POINTS) for i in range(1, DRIFT_POINTS + 1)))
    for field in fields:
        missing = feat.strip_quotes(F.col(field)) == MISSING_MARK
        for inside in groups:
            number = F.when(inside & ~missing, imputed_number(F.col(field), field))
            quantiles = F.kll_sketch_get_quantile_double(F.kll_sketch_agg_double(number, F.lit(DRIFT_SKETCH)), points)
            sums += [F.avg(F.when(inside, missing.cast("double"))), F.when(F.count(number) > 0, quantiles)]
    found, rows = pages.agg(*sums).first(), []  # two shares and two lists of quantiles for each field
    for i, field in enumerate(fields):
        missing_a, a, missing_b, b = found[4 * i : 4 * i + 4]
        medians = [v[DRIFT_POINTS // 2 - 1] if v else None for v in (a, b)]
        distance = None
        if a and b:
            values = np.concatenate([a, b])
            below = [np.searchsorted(v, values, side="right") / DRIFT_POINTS for v in (a, b)]
            distance = float(np.abs(below[0] - below[1]).max())
        rows.append((field, missing_a, missing_b, *medians, distance))
    return spark.createDataFrame(rows, "field string, missing_labelled double, missing_to_score double, median_labelled double, "
                                       "median_to_score double, distance double")


def tree_predict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labels every page still to classify with the default tree fitted on train; saves the table."""
    out_dir = (out_dir or new_job_folder(spark, "tree-predict")).rstrip("/")
    data = prepare_pages(spark, data_dir)
    try:
        model, _ = fit_tree(data.part("train"))
        scored_pages(model, data).write.mode("overwrite").parquet(f"{out_dir}/scored")
    finally:
        data.release()
    return spark.read.parquet(f"{out_dir}/scored")


def tree_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None, data: PageData | None = None) -> DataFrame:
    """sweep, trial, impurity, max_depth, max_bins, auc, fit_ms for the 14 one-at-a-time trials."""
    out_dir = (out_dir or new_job_folder(spark, "tree-sweep")).rstrip("/")
    own = data is None
    data = prepare_pages(spark, data_dir) if own else data
    try:
        fingerprint = data_fingerprint(data.table)
        parts = [
            run_trials(spark, name, sweep(name, values, fixed), _tree_trial(data), TRIAL_SCHEMA, f"{out_dir}/trials", fingerprint)
            for name, values, fixed in TREE_SWEEPS
        ]
    finally:
        if own:
            data.release()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("search", "sweep").select(
        "sweep", "trial", "impurity", "max_depth", "max_bins", "auc", "fit_ms")


def tree_grid(spark: SparkSession, data: PageData, trials_dir: str) -> DataFrame:
    """trial, settings, auc, fit_ms, chosen for the 50 grid trials (highest AUC, last on ties)."""
    trials = run_trials(spark, "grid", grid(**TREE_GRID), _tree_trial(data), TRIAL_SCHEMA, trials_dir, data_fingerprint(data.table))
    return mark_best(trials.drop("search"), "auc", higher_is_better=True).select(
        "trial", "impurity", "max_depth", "max_bins", "auc", "fit_ms", "chosen")


def _refit_best(spark, data: PageData, chosen_row, out_dir: str):
    """Refits the chosen settings on train plus validation and saves the tree."""
    refit_rows = data.part("train").unionByName(data.part("validation"))
    model, _ = fit_tree(refit_rows, chosen_row["impurity"], chosen_row["max_depth"], chosen_row["max_bins"])
    save_tree(model, data.dictionary, f"{out_dir}/best")
    return model


def tree_grid_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the 50-trial grid, refits the winner on train plus validation and saves it."""
    out_dir = (out_dir or new_job_folder(spark, "tree-grid")).rstrip("/")
    data = prepare_pages(spark, data_dir)
    try:
        trials = tree_grid(spark, data, f"{out_dir}/trials")
        trials.write.mode("overwrite").parquet(f"{out_dir}/grid")
        trials = spark.read.parquet(f"{out_dir}/grid")
        best = trials.filter("chosen").first()
        if best is not None:
            _refit_best(spark, data, best, out_dir)
    finally:
        data.release()
    return trials


def tree_classification_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Default tree: split sizes, pages to score, validation and test AUC; writes the
    dictionary and the scored pages."""
    out_dir = (out_dir or new_job_folder(spark, "tree-job")).rstrip("/")
    return _classified(prepare_pages(spark, data_dir), out_dir)


def classify_page_files(spark: SparkSession, train_file: str, score_file: str, out_dir: str | None = None) -> DataFrame:
    """Labels every page of a tab-separated file with the default tree, trained on another file.

    The train file has a label as its last field. Writes the dictionary, the scored pages and a
    ``report`` of split sizes and AUC to ``out_dir``; returns the scored pages.
    """
    out_dir = (out_dir or new_job_folder(spark, "page-files")).rstrip("/")
    train, score = (unquoted(read_page_records(spark, path)) for path in (train_file, score_file))
    pages = train.unionByName(score.withColumn("label", F.lit(None).cast("string")))
    report = _classified(page_data(pages.withColumn("urlid", F.col("urlid").cast("bigint"))), out_dir)
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/scored")


def _classified(data: PageData, out_dir: str) -> DataFrame:
    spark = data.table.sparkSession
    try:
        data.dictionary.write.mode("overwrite").parquet(f"{out_dir}/dictionary")
        sizes = {r["split"]: r["count"] for r in data.table.groupBy("split").count().collect()}
        model, _ = fit_tree(data.part("train"))
        row = (sizes.get("train", 0), sizes.get("validation", 0), sizes.get("test", 0), sizes.get("score", 0),
               evaluate_tree(model, data.part("validation")), evaluate_tree(model, data.part("test")))
        scored_pages(model, data).write.mode("overwrite").parquet(f"{out_dir}/scored")
    finally:
        data.release()
    return spark.createDataFrame(
        [row], "n_train bigint, n_validation bigint, n_test bigint, n_score bigint, "
               "validation_auc double, test_auc double")


def tree_tuning_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sweeps (14), grid (50), refit of the winner on train plus validation, test AUC, scoring."""
    out_dir = (out_dir or new_job_folder(spark, "tree-tuning")).rstrip("/")
    data = prepare_pages(spark, data_dir)
    try:
        tree_sweep(spark, data_dir, out_dir, data=data)
        trials = tree_grid(spark, data, f"{out_dir}/trials")
        best = trials.filter("chosen").first()
        if best is None:
            row = (None, None, None, None, None)
        else:
            model = _refit_best(spark, data, best, out_dir)
            scored_pages(model, data).write.mode("overwrite").parquet(f"{out_dir}/scored")
            row = (best["impurity"], best["max_depth"], best["max_bins"], best["auc"],
                   evaluate_tree(model, data.part("test")))
    finally:
        data.release()
    return spark.createDataFrame(
        [row], "best_impurity string, best_max_depth int, best_max_bins int, validation_auc double, test_auc double")


# Reference SQL (DuckDB) over web_pages, for checking the queries above.
_PAGE_STRING_COLUMNS = ["url", "boilerplate", "alchemy_category", *[
    "alchemy_category_score", "avglinksize", "commonlinkratio_1", "commonlinkratio_2",
    "commonlinkratio_3", "commonlinkratio_4", "compression_ratio", "embed_ratio",
    "framebased", "frametagratio", "hasdomainlink", "html_ratio", "image_ratio", "is_news",
    "lengthylinkdomain", "linkwordscore", "news_front_page", "non_markup_alphanum_characters",
    "numberoflinks", "numwords_in_url", "parametrizedlinkratio", "spelling_errors_ratio",
], "label"]
_NUMERIC = _PAGE_STRING_COLUMNS[3:-1]

UNQUOTED_PAGES_SQL = "SELECT urlid, " + ", ".join(
    f"replace({c}, '\"', '') AS {c}" for c in _PAGE_STRING_COLUMNS) + " FROM web_pages"

_NUMERIC_ARRAY = "[" + ", ".join(
    f"CASE WHEN replace({c}, '\"', '') = '?' THEN 0.0::DOUBLE ELSE CAST(replace({c}, '\"', '') AS DOUBLE) END"
    for c in _NUMERIC) + "]"

IMPUTED_PAGE_NUMBERS_SQL = f"SELECT urlid, {_NUMERIC_ARRAY} AS numeric FROM web_pages"

PAGE_CATEGORY_DICTIONARY_SQL = """
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_idx
FROM (SELECT DISTINCT replace(alchemy_category, '"', '') AS category FROM web_pages WHERE label IS NOT NULL)
"""

_ONE_HOT_CTE = f"""
WITH d AS ({PAGE_CATEGORY_DICTIONARY_SQL}), n AS (SELECT count(*) AS n FROM d),
h AS (
    SELECT p.*, replace(p.alchemy_category, '"', '') AS category,
           list_transform(range(0, (SELECT n FROM n)),
                          lambda i: CASE WHEN i = d.category_idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS one_hot
    FROM web_pages p JOIN d ON replace(p.alchemy_category, '"', '') = d.category
)"""

PAGE_CATEGORY_ONE_HOT_SQL = _ONE_HOT_CTE + "\nSELECT urlid, category, one_hot FROM h"

PAGE_FEATURES_SQL = _ONE_HOT_CTE + f"""
SELECT urlid, CAST(replace(label, '"', '') AS DOUBLE) AS label, list_concat(one_hot, {_NUMERIC_ARRAY}) AS features
FROM h
"""

PAGE_SPLITS_SQL = """
SELECT urlid, CAST(replace(label, '"', '') AS INTEGER) AS label,
       CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
FROM (
    SELECT *, CAST(CAST('0x' || substr(md5('42:' || urlid), 1, 8) AS BIGINT) AS DOUBLE) / 4294967296 AS u
    FROM web_pages WHERE label IS NOT NULL
)
"""
