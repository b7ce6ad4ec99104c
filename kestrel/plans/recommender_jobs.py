"""Recommender jobs: fitting, top-k lists, request answering, evaluation and tuning by RMSE."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from kestrel.functions.hashing import split_uniform
from kestrel.operators import recommend as rec
from kestrel.operators.als import RatingBlocks
from kestrel.operators.bootstrap import error_intervals
from kestrel.operators.metrics import mark_best
from kestrel.operators.profile import ratings_profile
from kestrel.operators.requests import normalised_kind
from kestrel.operators.splits import HOLDOUT_CAP, HOLDOUT_PRESETS, N_FOLDS, kfold_blocks, random_split, user_holdout
from kestrel.operators.tuning import better_half, data_fingerprint, grid, run_trials_together, sweep
from kestrel.plans.ingest_jobs import film_titles, read_ingested_ratings, write_ingested
from kestrel.session import new_job_folder
from kestrel.sources.catalogue import read_film_file
from kestrel.sources.models import load_factor_model, save_factor_model
from kestrel.sources.rating_lines import parse_lines
from kestrel.sources.tables import read_rated, read_table, read_written
from kestrel.sources.text_io import read_numbered_lines

# Recommender searches: one-at-a-time sweeps and the full grid (regularisation fastest).
ALS_SWEEPS = [
    ("rank", [5, 10, 15, 20, 50, 100], {"rank": 10, "iterations": 10, "reg_param": 0.1}),
    ("iterations", [5, 10, 15, 20, 25], {"rank": 10, "iterations": 10, "reg_param": 0.1}),
    ("reg_param", [0.05, 0.1, 1.0, 5.0, 10.0], {"rank": 10, "iterations": 10, "reg_param": 0.1}),
]
ALS_GRID = {"rank": [5, 10, 15, 20, 25], "iterations": [5, 10, 15, 20, 25], "reg_param": [0.05, 0.1, 1.0, 5.0, 10.0]}
# Ratings for each block of a fit that is made to be scored. A small log then spends less of its time on
# scheduling, and a large one never gathers much of itself in one task. As another number of blocks gives
# another model, it depends on nothing but the log.
RATINGS_PER_BLOCK = 500_000
# Single fits at the same time, where they are small.
GRID_PARALLELISM = 8
# Settings that a search fits together, about; each block then has so many times the work of a single fit.
FITTED_TOGETHER = 25
# Rounds of the halving search; each doubles the share of users, the last one has all.
HALVING_ROUNDS = 7
TRIAL_SCHEMA = ("rank int, iterations int, reg_param double, rmse double, rmse_scored double, "
                "n_rows bigint, n_scored bigint, fit_ms bigint")
ANSWER_COLUMNS = ["request_id", "kind", "target_id", "rank", "other_id", "score", "title"]


def fit_blocks(n_ratings: int) -> int:
    """Blocks of a fit on so many ratings."""
    return min(rec.DEFAULT_BLOCKS, max(1, math.ceil(n_ratings / RATINGS_PER_BLOCK)))


def fits_at_once(n_blocks: int) -> int:
    """Single fits at the same time."""
    return min(GRID_PARALLELISM, 2 * rec.DEFAULT_BLOCKS // n_blocks)


def search_blocks(spark: SparkSession, n_ratings: int) -> int:
    """Blocks of the fits of a search, whose number changes nothing but the time they take."""
    return max(1, min(spark.sparkContext.defaultParallelism, math.ceil(FITTED_TOGETHER * n_ratings / RATINGS_PER_BLOCK)))


def _rated(spark, data_dir):
    return read_rated(spark, data_dir).select("seq", "user_id", "item_id", "rating", "ts")


def fit_all(spark: SparkSession, data_dir: str) -> tuple[rec.FactorModel, DataFrame]:
    """The recommender fitted on every rated row with the job's settings, and the profile row."""
    rated = _rated(spark, data_dir)
    profile = ratings_profile(rated).first()
    model, _ = rec.fit_als(rated)
    return model, profile


def als_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits on all rated rows (rank 20, 15 iterations, λ 0.1) and saves the model and factors.

    Returns side, id, features read back from the saved factor table.
    """
    out_dir = (out_dir or new_job_folder(spark, "als")).rstrip("/")
    model, _ = fit_all(spark, data_dir)
    save_factor_model(model, rec.factor_table(model), out_dir)
    return spark.read.parquet(f"{out_dir}/factors")


def recommend_all_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """user_id, rank, item_id, score: the 10 best films for every user; saves the table."""
    out_dir = (out_dir or new_job_folder(spark, "recs-users")).rstrip("/")
    model, _ = fit_all(spark, data_dir)
    rec.recommend_all_users(model).write.mode("overwrite").parquet(f"{out_dir}/recommendations")
    return spark.read.parquet(f"{out_dir}/recommendations")


def recommend_all_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """item_id, rank, user_id, score: the 10 best users for every film; saves the table."""
    out_dir = (out_dir or new_job_folder(spark, "recs-items")).rstrip("/")
    model, _ = fit_all(spark, data_dir)
    rec.recommend_all_items(model).write.mode("overwrite").parquet(f"{out_dir}/recommendations")
    return spark.read.parquet(f"{out_dir}/recommendations")


def answer_requests(model: rec.FactorModel, requests: DataFrame, titles: DataFrame) -> DataFrame:
    """request_id, kind, target_id, rank, other_id, score, title for each answerable request.

    Lists are computed once per distinct target and joined back to every request naming it,
    so repeated requests get identical lists. Bad kinds, null targets and ids the model
    does not know give no rows.
    """
    norm = requests.select("request_id", normalised_kind(F.col("kind")).alias("kind"), "target_id").filter(
        F.col("kind").isNotNull() & F.col("target_id").isNotNull()
    )
    users = norm.filter(F.col("kind") == "user").select(F.col("target_id").alias("user_id"))
    items = norm.filter(F.col("kind") == "item").select(F.col("target_id").alias("item_id"))
    for_users = rec.recommend_for_users(model, users).select(
        F.lit("user").alias("kind"), F.col("user_id").alias("target_id"), "rank",
        F.col("item_id").alias("other_id"), "score", F.col("item_id").alias("_title_id"))
    for_items = rec.recommend_for_items(model, items).select(
        F.lit("item").alias("kind"), F.col("item_id").alias("target_id"), "rank",
        F.col("user_id").alias("other_id"), "score", F.col("item_id").alias("_title_id"))
    lists = for_users.unionByName(for_items)
    t = titles.select(F.col("item_id").alias("_title_id"), "title")
    return (
        norm.join(lists, ["kind", "target_id"])
        .join(t, "_title_id", "left")
        .select(*ANSWER_COLUMNS)
    )


def recommend_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles the ratings, fits on all of them, saves the factors and answers every request.

    Writes ``out_dir/profile``, ``out_dir/model`` with ``out_dir/factors`` and
    ``out_dir/answers``; returns the answers.
    """
    out_dir = (out_dir or new_job_folder(spark, "recommend")).rstrip("/")
    return _fitted_answers(_rated(spark, data_dir), read_table(spark, data_dir, "rec_requests"), film_titles(spark, data_dir), out_dir)


def _fitted_answers(rated: DataFrame, requests: DataFrame, titles: DataFrame, out_dir: str) -> DataFrame:
    ratings_profile(rated).write.mode("overwrite").parquet(f"{out_dir}/profile")
    model, _ = rec.fit_als(rated)
    save_factor_model(model, rec.factor_table(model), out_dir)
    answer_requests(model, requests, titles).write.mode("overwrite").parquet(f"{out_dir}/answers")
    return rated.sparkSession.read.parquet(f"{out_dir}/answers")


def recommend_from_files(spark: SparkSession, rating_files: str, film_file: str, requests: DataFrame,
                         out_dir: str | None = None) -> DataFrame:
    """From raw rating files and the pipe-delimited film file to titled answers to ``requests``.

    Writes the typed ratings and the lines set aside (``out_dir/tables``), then the same as
    :func:`recommend_job`.
    """
    out_dir = (out_dir or new_job_folder(spark, "recommend-files")).rstrip("/")
    write_ingested(parse_lines(read_numbered_lines(spark, rating_files)), out_dir)
    return _fitted_answers(read_ingested_ratings(spark, out_dir), requests, read_film_file(spark, film_file), out_dir)


def answer_with_saved_model(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Answers every request from a model saved by :func:`als_fit` without refitting."""
    model = load_factor_model(spark, model_dir)
    return answer_requests(model, read_table(spark, data_dir, "rec_requests"), film_titles(spark, data_dir))


# Evaluation -----------------------------------------------------------------------------


def evaluate_fit(train: DataFrame, test: DataFrame, rank: int, iterations: int, reg_param: float,
                 n_blocks: int) -> dict:
    """Fits on ``train``, scores ``test``: rmse, rmse_scored, n_rows, n_scored, fit_ms."""
    model, fit_ms = rec.fit_als(train, rank, iterations, reg_param, n_blocks=n_blocks)
    m = rec.model_rmse(model, test).first().asDict()
    return {**m, "fit_ms": fit_ms}


def fitted(blocks: RatingBlocks, settings) -> rec.FactorModel:
    """The model with these settings."""
    users, items, _ = blocks.fit(settings["rank"], settings["iterations"], settings["reg_param"], rec.DEFAULT_SEED)
    return rec.FactorModel(rec.FactorTables(users, items))


def fit_and_score(blocks: RatingBlocks, validation: DataFrame, n_rows: int, settings: list[dict],
                  seen: Callable[[dict, rec.FactorModel], None] | None = None) -> Iterator[list[tuple[int, dict]]]:
    """Fits all settings together and scores them on ``validation``, which stands for ``n_rows`` rows.

    Yields the finished trials whenever some have all their iterations: the place in ``settings``, and the
    settings with rmse, rmse_scored, n_rows, n_scored and fit_ms. ``seen`` is shown each of their models.
    """
    stops: dict[tuple, set[int]] = {}
    for s in settings:
        stops.setdefault((s["rank"], s["reg_param"]), set()).add(s["iterations"])
    held_out = blocks.held_out(validation)
    for group in blocks.together(list(stops)):
        fits = blocks.begin(group, rec.DEFAULT_SEED)
        for iterations in sorted(set().union(*(stops[kind] for kind in group))):
            fits = blocks.go_on(fits, iterations, [kind for kind in fits.kinds if max(stops[kind]) >= iterations])
            errors, found = blocks.squares(fits, held_out), []
            for place, s in enumerate(settings):
                kind = s["rank"], s["reg_param"]
                if s["iterations"] == iterations and kind in fits.kinds:
                    at = fits.kinds.index(kind)
                    n, total = errors[at]
                    found.append((place, {**s, "rmse": math.sqrt(total / n_rows) if n else None, "rmse_scored": math.sqrt(total / n) if n else None,
                                          "n_rows": n_rows, "n_scored": n, "fit_ms": fits.fit_ms[at]}))
                    if seen:
                        seen(s, rec.FactorModel(rec.FactorTables(*blocks.tables(fits, kind))))
            yield found
        fits.release()
    held_out.unpersist()


class RatingSplits:
    """Train, validation and test rows of the hashed split, cached while a search runs.

    Ids are turned into 32-bit ones once, with ``codes`` where they need any, and repeated
    validation rows are counted once, so that no trial does either again.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        rated = random_split(_rated(spark, data_dir), ["user_id", "item_id"]).withColumn("user_u", split_uniform("user_id"))
        self.codes = rec.id_codes(rated)
        rated = (rated if self.codes is None else self.codes.encode(rated)).withColumn("user_id", F.col("user_id").cast("int"))
        rated = rated.withColumn("item_id", F.col("item_id").cast("int"))
        part = lambda name: rated.filter(F.col("split") == name).select("user_id", "item_id", "rating", "user_u")
        self.train = part("train").persist(StorageLevel.MEMORY_AND_DISK)
        self.validation = part("validation").groupBy("user_id", "item_id", "rating", "user_u").agg(
            F.count(F.lit(1)).alias("weight")).persist(StorageLevel.MEMORY_AND_DISK)
        self.test = part("test")
        self.n_train = self.train.count()
        self.n_blocks = fit_blocks(self.n_train)
        self.n_validation = self.validation.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
        self.fingerprint = f"{data_fingerprint(self.train)} {data_fingerprint(self.validation)} {self.n_blocks}"

    @cached_property
    def blocks(self) -> RatingBlocks:
        """The train rows as the searches fit them."""
        return RatingBlocks(self.train, search_blocks(self.train.sparkSession, self.n_train))

    def evaluate(self, settings: list[dict]) -> Iterator[list[tuple[int, dict]]]:
        """Trials of a search, see :func:`fit_and_score`."""
        return fit_and_score(self.blocks, self.validation, self.n_validation, settings)

    def evaluator(self) -> Callable[[dict], dict]:
        """Fits and scores a single trial as a search does."""
        return lambda s: next(result for found in self.evaluate([s]) for _, result in found)

    def refit(self, settings, out_dir: str) -> rec.FactorModel:
        """Fits the given settings on the train rows and saves the model."""
        model = fitted(self.blocks, settings)
        self.save(model, out_dir)
        return model

    def save(self, model: rec.FactorModel, out_dir: str) -> None:
        own = rec.FactorModel(model.als, self.codes)
        save_factor_model(own, rec.factor_table(own), out_dir)

    def release(self) -> None:
        if "blocks" in self.__dict__:
            self.blocks.release()
        self.train.unpersist()
        self.validation.unpersist()


def als_trial(spark: SparkSession, data_dir: str, rank: int = 10, iterations: int = 10,
              reg_param: float = 0.1) -> DataFrame:
    """One fit on train scored on validation: settings, rmse, rmse_scored, counts, fit_ms."""
    splits = RatingSplits(spark, data_dir)
    try:
        row = {"rank": rank, "iterations": iterations, "reg_param": reg_param,
               **evaluate_fit(splits.train, splits.validation, rank, iterations, reg_param, splits.n_blocks)}
    finally:
        splits.release()
    return spark.createDataFrame([row], TRIAL_SCHEMA)


def _als_sweeps(spark, splits: RatingSplits, trials_dir: str) -> DataFrame:
    parts = [run_trials_together(spark, name, sweep(name, values, fixed), splits.evaluate, TRIAL_SCHEMA, trials_dir, splits.fingerprint)
             for name, values, fixed in ALS_SWEEPS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("search", "sweep")


def _als_grid(spark, splits: RatingSplits, trials_dir: str) -> DataFrame:
    trials = run_trials_together(spark, "grid", grid(**ALS_GRID), splits.evaluate, TRIAL_SCHEMA, trials_dir, splits.fingerprint)
    return mark_best(trials.drop("search"), "rmse", higher_is_better=False)


def als_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 16 one-at-a-time trials (rank, iterations, reg_param), written as a trials table."""
    out_dir = (out_dir or new_job_folder(spark, "als-sweep")).rstrip("/")
    splits = RatingSplits(spark, data_dir)
    try:
        trials = _als_sweeps(spark, splits, f"{out_dir}/trials")
        trials.write.mode("overwrite").parquet(f"{out_dir}/sweeps")
    finally:
        splits.release()
    return spark.read.parquet(f"{out_dir}/sweeps").select(
        "sweep", "trial", "rank", "iterations", "reg_param", "rmse", "rmse_scored", "n_rows", "n_scored", "fit_ms")


def als_grid_search(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 125-trial grid by validation RMSE; the winner is refitted on train only and saved."""
    out_dir = (out_dir or new_job_folder(spark, "als-grid")).rstrip("/")
    splits = RatingSplits(spark, data_dir)
    try:
        trials = _als_grid(spark, splits, f"{out_dir}/trials")
        trials.write.mode("overwrite").parquet(f"{out_dir}/grid")
        trials = spark.read.parquet(f"{out_dir}/grid")
        best = trials.filter("chosen").first()
        if best is not None:
            splits.refit(best, f"{out_dir}/best")
    finally:
        splits.release()
    return trials.select("trial", "rank", "iterations", "reg_param", "rmse", "rmse_scored", "n_rows", "n_scored",
                         "fit_ms", "chosen")


def als_halving_search(spark: SparkSession, data_dir: str, out_dir: str | None = None, values: dict | None = None,
                       rounds: int = HALVING_ROUNDS) -> DataFrame:
    """Successive halving: all grid settings start on a small sample of users, and each time the sample
    doubles, the half with the lower validation RMSE goes on.

    The sample is a hash of the user, so larger ones contain smaller ones, and a user's ratings stay
    together. Where nothing can be scored the RMSE is null; such trials come last, and none of them
    wins. Written trials are not fitted again on a rerun. Saves the winner's model of the last round, on
    all users (``out_dir/best``), and the trials of all rounds (``out_dir/rounds``), which it returns:
    round, trial, rank, iterations, reg_param, n_train, n_rows, n_scored, rmse, fit_ms, kept.
    """
    out_dir = (out_dir or new_job_folder(spark, "als-halving")).rstrip("/")
    settings = grid(**(values or ALS_GRID))
    left, rows, splits = list(range(len(settings))), [], RatingSplits(spark, data_dir)
    try:
        for number in range(1, rounds + 1):
            sample = F.col("user_u") < 2.0 ** (number - rounds)
            train, validation = (part.filter(sample).persist(StorageLevel.MEMORY_AND_DISK) for part in (splits.train, splits.validation))
            n_train, n_rows = train.count(), validation.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
            blocks = RatingBlocks(train, search_blocks(spark, n_train)) if n_train else None

            def finalist(s: dict, model: rec.FactorModel) -> None:
                splits.save(model, f"{out_dir}/finalists/{s['place']}")

            def evaluate(missing: list[dict]) -> Iterator[list[tuple[int, dict]]]:
                if blocks is None:
                    yield [(i, {**s, "n_scored": 0, "rmse": None, "fit_ms": 0}) for i, s in enumerate(missing)]
                    return
                for found in fit_and_score(blocks, validation, n_rows, missing, finalist if number == rounds else None):
                    yield [(i, {k: v for k, v in result.items() if k not in ("n_rows", "rmse_scored")}) for i, result in found]

            trials = run_trials_together(
                spark, f"halving round {number} of {rounds}", [{"place": i, **settings[i]} for i in left], evaluate,
                "place int, rank int, iterations int, reg_param double, n_scored bigint, rmse double, fit_ms bigint",
                f"{out_dir}/trials", splits.fingerprint).collect()  # at most one row for each setting
            if blocks is not None:
                blocks.release()
            train.unpersist()
            validation.unpersist()
            scores = {t["place"]: t["rmse"] for t in trials}
            left = better_half(scores)
            if number == rounds:
                left = [i for i in left[:1] if scores[i] is not None]
            rows += [(number, t["place"], t["rank"], t["iterations"], t["reg_param"], n_train, n_rows, t["n_scored"], t["rmse"],
                      t["fit_ms"], t["place"] in left) for t in trials]
        for winner in left:
            splits.save(load_factor_model(spark, f"{out_dir}/finalists/{winner}"), f"{out_dir}/best")
    finally:
        splits.release()
    spark.createDataFrame(
        rows, "round int, trial int, rank int, iterations int, reg_param double, n_train bigint, n_rows bigint, n_scored bigint, "
              "rmse double, fit_ms bigint, kept boolean").write.mode("overwrite").parquet(f"{out_dir}/rounds")
    return spark.read.parquet(f"{out_dir}/rounds")


def rmse_interval(spark: SparkSession, data_dir: str, values: list[float] | None = None, rank: int = 10, iterations: int = 10) -> DataFrame:
    """How certain each regularisation's validation RMSE is, to tell a better setting from noise.

    Returns reg_param, n_scored, rmse_scored, low and high (the middle 95 % of its values when the scorable
    rows are drawn anew with replacement), gap_low and gap_high (the same for its distance from the best
    setting, on the same draws) and best. A setting whose gap includes 0 may be as good as the best.
    All figures are null when nothing can be scored.
    """
    settings = [{"rank": rank, "iterations": iterations, "reg_param": v} for v in sorted(values or ALS_SWEEPS[2][1])]
    splits = RatingSplits(spark, data_dir)

    def scored(place: int) -> DataFrame:
        s = settings[place]
        model, _ = rec.fit_als(splits.train, s["rank"], s["iterations"], s["reg_param"], n_blocks=splits.n_blocks)
        known = rec.predictions(model, splits.validation).filter(~F.isnan("prediction"))
        return known.select(F.lit(place).alias("model"), F.xxhash64("user_id", "item_id", "rating").alias("row"), "weight",
                            F.pow(F.col("prediction") - F.col("rating"), 2).alias("error"))

    folder = new_job_folder(spark, "scored")
    try:
        if splits.n_train:
            with ThreadPoolExecutor(fits_at_once(splits.n_blocks)) as pool:
                list(pool.map(lambda i: scored(i).write.parquet(f"{folder}/place={i}"), range(len(settings))))
    finally:
        splits.release()
    rows = read_written(spark, folder, "model int, row bigint, weight bigint, error double")
    totals = {r["model"]: r for r in rows.groupBy("model").agg(
        F.sum("weight").alias("n"), F.sqrt(F.sum(F.col("weight") * F.col("error")) / F.sum("weight")).alias("rmse")).collect()}
    best = min(totals, key=lambda m: (totals[m]["rmse"], m), default=None)
    found = error_intervals(rows, best) if totals else {}
    out = []
    for i, s in enumerate(settings):
        if i in found:
            (low, high, gap_low, gap_high), rmse = found[i], totals[i]["rmse"]
            out.append((s["reg_param"], totals[i]["n"], rmse, min(low, rmse), max(high, rmse), gap_low, gap_high, i == best))
        else:
            out.append((s["reg_param"], 0, None, None, None, None, None, False))
    return spark.createDataFrame(out, "reg_param double, n_scored bigint, rmse_scored double, low double, high double, "
                                      "gap_low double, gap_high double, best boolean")


def als_evaluation_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split sizes, 16 sweep trials, 125 grid trials, refit of the winner on train, test RMSE."""
    out_dir = (out_dir or new_job_folder(spark, "als-evaluation")).rstrip("/")
    splits = RatingSplits(spark, data_dir)
    try:
        n_test = splits.test.count()
        spark.createDataFrame([("train", splits.n_train), ("validation", splits.n_validation), ("test", n_test)],
                              "split string, n_rows bigint").write.mode("overwrite").parquet(f"{out_dir}/split_sizes")
        _als_sweeps(spark, splits, f"{out_dir}/trials")
        trials = _als_grid(spark, splits, f"{out_dir}/trials")
        best = trials.filter("chosen").first()
        if best is None:
            train = splits.train.select("user_id", "item_id")
            n_scorable = splits.test.join(train.select("user_id").distinct(), "user_id", "left_semi").join(
                train.select("item_id").distinct(), "item_id", "left_semi").count()
            row = (None, None, None, None, None, None, n_test, n_scorable)
        else:
            model = splits.refit(best, f"{out_dir}/best")
            t = rec.model_rmse(model, splits.test).first()
            row = (best["rank"], best["iterations"], best["reg_param"], best["rmse"], t["rmse"], t["rmse_scored"],
                   t["n_rows"], t["n_scored"])
    finally:
        splits.release()
    return spark.createDataFrame(
        [row], "best_rank int, best_iterations int, best_reg_param double, validation_rmse double, test_rmse double, "
               "test_rmse_scored double, n_test_rows bigint, n_test_scored bigint")


def _fit_and_score_all(tasks: list[tuple], n_ratings: int) -> list[dict]:
    """Runs ``evaluate_fit`` for (train, test) pairs of a log a few at a time on driver threads."""
    n_blocks = fit_blocks(n_ratings)

    def run(t):
        train, test = t
        return evaluate_fit(train, test, rec.DEFAULT_RANK, rec.DEFAULT_ITERATIONS, rec.DEFAULT_REG_PARAM, n_blocks)

    with ThreadPoolExecutor(fits_at_once(n_blocks)) as pool:
        return list(pool.map(run, tasks))


def kfold_cv_rmse(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """fold 1..k: RMSE of a fit on the fold's base scored on its test; fold 0: means and sums."""
    blocked = kfold_blocks(_rated(spark, data_dir), k).select("user_id", "item_id", "rating", "block").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        tasks = [(blocked.filter(F.col("block") != f), blocked.filter(F.col("block") == f)) for f in range(1, k + 1)]
        results = _fit_and_score_all(tasks, blocked.count())
    finally:
        blocked.unpersist()
    rows = [(f, m["rmse"], m["rmse_scored"], m["n_rows"], m["n_scored"]) for f, m in zip(range(1, k + 1), results)]

    def mean(i):
        vals = [r[i] for r in rows]
        return None if any(v is None for v in vals) else sum(vals) / len(vals)

    rows.append((0, mean(1), mean(2), sum(r[3] for r in rows), sum(r[4] for r in rows)))
    return spark.createDataFrame(rows, "fold int, rmse double, rmse_scored double, n_rows bigint, n_scored bigint")


def holdout_rmse(spark: SparkSession, data_dir: str, cap: int = HOLDOUT_CAP) -> DataFrame:
    """preset 'ua' and 'ub': RMSE of a fit on the preset's base scored on its test."""
    rated = _rated(spark, data_dir)
    names, parts = [], []
    for name, (start, stop) in HOLDOUT_PRESETS.items():
        names.append(name)
        parts.append(user_holdout(rated, start, stop, cap).select("user_id", "item_id", "rating", "role").persist(
            StorageLevel.MEMORY_AND_DISK))
    try:
        results = _fit_and_score_all(
            [(p.filter(F.col("role") == "base"), p.filter(F.col("role") == "test")) for p in parts], rated.count())
    finally:
        for p in parts:
            p.unpersist()
    rows = [(n, m["rmse"], m["rmse_scored"], m["n_rows"], m["n_scored"]) for n, m in zip(names, results)]
    return spark.createDataFrame(rows, "preset string, rmse double, rmse_scored double, n_rows bigint, n_scored bigint")
