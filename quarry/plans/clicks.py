"""Recommender jobs over ``click_train`` and ``click_val``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import clicks as ops
from quarry.session import fresh_dir
from quarry.sources.tables import read_table

# Settings of the vacancy model that are compared: implicit or explicit feedback, rank and regularisation.
SETTINGS = tuple(product((True, False), (10, 20), (0.01, 0.1)))


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_train")


def _val(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_val")


def recode_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both splits with action codes merged into three levels."""
    return ops.both_splits(_train(spark, tables_dir), _val(spark, tables_dir))


def action_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation rows per recoded action code."""
    return ops.action_histogram(_val(spark, tables_dir))


def action_weights(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much each action should weigh against a finished application.

    Writes the weights to ``out_dir/weights`` and the training clicks, with
    the weight of their action as ``rating``, to ``out_dir/ratings``. Clicks
    with an unknown action have no weight and are left out.
    """
    out_dir = out_dir or fresh_dir(spark, "action_weights")
    train = _train(spark, tables_dir)
    ops.action_weights(train).write.mode("overwrite").parquet(f"{out_dir}/weights")
    weights = spark.read.parquet(f"{out_dir}/weights")
    rating = F.broadcast(weights.select("ecom_action", F.col("weight").alias("rating")))  # at most three rows
    ops.recode_actions(train).join(rating, "ecom_action").write.mode("overwrite").parquet(f"{out_dir}/ratings")
    return weights


def index_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The function-name index fitted on training clicks, with counts."""
    train = _train(spark, tables_dir)
    return ops.function_dictionary(train, ops.fit_function_index(train))


def sum_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed recoded actions per candidate and function index, per split."""
    train, val = _train(spark, tables_dir), _val(spark, tables_dir)
    model = ops.fit_function_index(train)
    return (ops.sum_ratings(train, model).select(F.lit("train").alias("split"), "*")
            .unionByName(ops.sum_ratings(val, model).select(F.lit("validation").alias("split"), "*")))


def als_vacancies(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the vacancy model; returns one factor row per candidate."""
    out_dir = out_dir or fresh_dir(spark, "als_vacancies")
    model = ops.als_vacancies(_train(spark, tables_dir))
    model.write().overwrite().save(f"{out_dir}/vacancy_model")
    return ops.user_factors(model)


def als_functions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save the function model with its function index; returns item factors."""
    out_dir = out_dir or fresh_dir(spark, "als_functions")
    train = _train(spark, tables_dir)
    index = ops.fit_function_index(train)
    model = ops.als_functions(ops.sum_ratings(train, index))
    index.write().overwrite().save(f"{out_dir}/function_index")
    model.write().overwrite().save(f"{out_dir}/function_model")
    return ops.item_factors(model, "function_index", "double")


def fit_recommender(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare both splits, fit both models, save them, and write the prepared
    validation ratings to ``out_dir/validation``, which is returned."""
    out_dir = out_dir or fresh_dir(spark, "fit_recommender")
    train, val = _train(spark, tables_dir), _val(spark, tables_dir)
    index = ops.fit_function_index(train)
    index.write().overwrite().save(f"{out_dir}/function_index")
    ops.als_vacancies(train).write().overwrite().save(f"{out_dir}/vacancy_model")
    ops.als_functions(ops.sum_ratings(train, index)).write().overwrite().save(f"{out_dir}/function_model")
    ops.sum_ratings(val, index).write.mode("overwrite").parquet(f"{out_dir}/validation")
    return spark.read.parquet(f"{out_dir}/validation")


def tune_recommender(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     settings: Sequence[tuple[bool, int, float]] = SETTINGS, k: int = 10) -> DataFrame:
    """Compare settings (implicit, rank, reg_param) of the vacancy model on the validation week.

    ``hit_rate`` is the share of ``candidates``, those who acted in training and applied
    in the validation week, with an application among their ``k`` highest-scored
    vacancies; NULL if there are none. The best model is saved as ``out_dir/vacancy_model``
    and the comparison, which marks its settings, as ``out_dir/settings``.
    """
    out_dir = out_dir or fresh_dir(spark, "tune_recommender")
    params = [dict(implicitPrefs=implicit, rank=rank, regParam=reg) for implicit, rank, reg in settings]
    scores, model = ops.compare_als_settings(_train(spark, tables_dir), _val(spark, tables_dir), params, k)
    if model is not None:
        model.write().overwrite().save(f"{out_dir}/vacancy_model")
    best = max(range(len(scores)), key=lambda i: scores[i][1])
    rows = [(*setting, n, hits / n if n else None, i == best) for i, (setting, (n, hits)) in enumerate(zip(settings, scores))]
    table = spark.createDataFrame(rows, "implicit boolean, rank int, reg_param double, candidates bigint, hit_rate double, best boolean")
    table.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/settings")
    return spark.read.schema(table.schema).parquet(f"{out_dir}/settings")


def recommend_vacancies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` vacancies per validation candidate with whether they applied."""
    model = ops.als_vacancies(_train(spark, tables_dir))
    return ops.recommend_vacancies(model, _val(spark, tables_dir), k)


def _recommend_to_applicants(train: DataFrame, val: DataFrame, k: int) -> DataFrame:
    """Recommendations for the candidates who applied; others can't be scored."""
    applicants = ops.applications(val).select("candidate_number").distinct()
    return ops.recommend_vacancies(ops.als_vacancies(train), val.join(applicants, "candidate_number", "left_semi"), k)


def recommendation_quality(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Hit rate, mean reciprocal rank and precision of the top ``k`` vacancies
    recommended from training clicks, scored on validation applications."""
    train, val = _train(spark, tables_dir), _val(spark, tables_dir)
    return ops.recommendation_quality(_recommend_to_applicants(train, val, k), val, k)


def recommendation_quality_by_group(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The same scores per group of candidates with the same main job function."""
    train, val = _train(spark, tables_dir), _val(spark, tables_dir)
    return ops.recommendation_quality_by_group(_recommend_to_applicants(train, val, k), train, val, k)


def similar_vacancies(spark: SparkSession, tables_dir: str, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For every vacancy the ``k`` that share most of its applicants: 'others also applied to'."""
    return ops.similar_vacancies(_train(spark, tables_dir), k, min_shared)
