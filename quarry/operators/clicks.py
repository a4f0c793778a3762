"""Job-site click operators: action recoding, the function-name index, summed
ratings, and implicit-feedback ALS recommenders (Spark MLlib)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

# Action codes: 1 view, 2 click, 3 start application, 4 and 5 further
# application steps, 6 application finished. Views count as clicks and all
# intermediate steps as a started application.
RECODE = {1: 2, 3: 4, 5: 4}

# ALS settings: implicit preferences, rank 10, 5 iterations, regularisation
# 0.01, confidence scale alpha 1.0, and a fixed seed.
ALS_PARAMS = dict(implicitPrefs=True, rank=10, maxIter=5, regParam=0.01, alpha=1.0, seed=42,
                  coldStartStrategy="drop", nonnegative=False)

# Candidates with more applications than this are busy: their vacancies are compared in groups, not in pairs.
BUSY_APPLICATIONS = 1_000


def recoded(col: str = "ecom_action") -> F.Column:
    """1 -> 2, 3 -> 4, 5 -> 4; other values (NULL included) unchanged."""
    c = F.col(col)
    expr = None
    for src, dst in RECODE.items():
        expr = F.when(c == src, F.lit(dst)) if expr is None else expr.when(c == src, F.lit(dst))
    return expr.otherwise(c).cast("int")


def recode_actions(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("ecom_action", recoded())


def both_splits(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Both splits recoded, with ``split`` 'train' or 'validation' first."""
    cols = ["candidate_number", "vacancy_number", "function_name", "ecom_action", "clicked_at"]
    return (recode_actions(train).select(F.lit("train").alias("split"), *cols)
            .unionByName(recode_actions(validation).select(F.lit("validation").alias("split"), *cols)))


def action_histogram(clicks: DataFrame) -> DataFrame:
    """``ecom_action, n``: rows per recoded action; NULL is its own group."""
    return recode_actions(clicks).groupBy("ecom_action").agg(F.count("*").alias("n"))


def action_weights(train: DataFrame) -> DataFrame:
    """``ecom_action, pairs, finished, weight``: how often each action leads to a finished application.

    ``pairs`` counts the candidate-vacancy pairs with the recoded action, and
    ``finished`` those of them with a finished application at or after the
    pair's first such action. One aggregate over the clicks finds both.
    """
    levels = (2, 4, 6)
    when = {a: F.when(F.col("ecom_action") == a, F.col("clicked_at")) for a in levels}
    per_pair = (recode_actions(train).where(F.col("ecom_action").isin(*levels))
                .groupBy("candidate_number", "vacancy_number")
                .agg(F.max(when[6]).alias("last"), *[F.min(when[a]).alias(f"first_{a}") for a in levels]))
    firsts = F.explode(F.array(*[F.struct(F.lit(a).alias("ecom_action"), F.col(f"first_{a}").alias("first")) for a in levels]))
    return (per_pair.select("last", firsts.alias("a")).where("a.first IS NOT NULL")
            .groupBy("a.ecom_action").agg(F.count("*").alias("pairs"), F.count_if(F.col("last") >= F.col("a.first")).alias("finished"))
            .withColumn("weight", F.col("finished") / F.col("pairs")))


def fit_function_index(train: DataFrame) -> StringIndexerModel:
    """Function name to index, most frequent first, ties by name; fitted on train.

    Rows with a NULL or unseen name are skipped when the index is applied.
    """
    return StringIndexer(inputCol="function_name", outputCol="function_index",
                         stringOrderType="frequencyDesc", handleInvalid="skip").fit(
        train.where(F.col("function_name").isNotNull()))


def function_dictionary(train: DataFrame, model: StringIndexerModel) -> DataFrame:
    """``function_name, function_index, n`` of every indexed name."""
    counts = (train.where(F.col("function_name").isNotNull())
              .groupBy("function_name").agg(F.count("*").alias("n")))
    return model.transform(counts).select("function_name", "function_index", "n")


def sum_ratings(clicks: DataFrame, model: StringIndexerModel) -> DataFrame:
    """One summed recoded action per ``(candidate_number, function_index)``."""
    indexed = model.transform(recode_actions(clicks).where(F.col("function_name").isNotNull()))
    return indexed.groupBy("candidate_number", "function_index").agg(
        F.sum("ecom_action").cast("bigint").alias("ecom_action"))


def fit_als(ratings: DataFrame, user: str, item: str, rating: str = "ecom_action", **params) -> ALSModel:
    """ALS on ``(user, item, rating)`` with ``ALS_PARAMS``, but for the ``params`` given; ids must fit 32 bits."""
    data = ratings.where(F.col(rating).isNotNull()).select(
        F.col(user).cast("int").alias(user), F.col(item).cast("int").alias(item),
        F.col(rating).cast("float").alias(rating))
    return ALS(userCol=user, itemCol=item, ratingCol=rating, **ALS_PARAMS | params).fit(data)


def als_vacancies(train: DataFrame) -> ALSModel:
    """Candidates by vacancies on recoded training clicks."""
    return fit_als(recode_actions(train), "candidate_number", "vacancy_number")


def compare_als_settings(train: DataFrame, validation: DataFrame, settings: Sequence[Mapping[str, object]],
                         k: int = 10) -> tuple[list[tuple[int, int]], ALSModel | None]:
    """Fit the vacancy model once for each of ``settings`` (parameters of ALS) and score it.

    Scored are the candidates who acted in training and applied in the validation
    week. Returns, for each setting, their number and how many of them applied to
    one of their ``k`` highest-scored vacancies, and the first model with the most hits.
    Without a training click whose action is known there is no model.
    """
    ratings = stored(recode_actions(train).where("ecom_action IS NOT NULL")
                     .select("candidate_number", "vacancy_number", "ecom_action"), "ratings")
    if ratings.isEmpty():
        return [(0, 0)] * len(settings), None
    applied = stored(applications(validation).join(ratings, "candidate_number", "left_semi"), "applications")
    users = applied.select(F.col("candidate_number").cast("int").alias("candidate_number")).distinct()
    candidates = users.count()
    scores, best = [], None
    for setting in settings:
        model = fit_als(ratings, "candidate_number", "vacancy_number", **setting)
        top = model.recommendForUserSubset(users, k).select("candidate_number", F.explode("recommendations.vacancy_number").alias("vacancy_number"))
        hits = top.join(applied, ["candidate_number", "vacancy_number"]).select("candidate_number").distinct().count()
        if best is None or hits > max(h for _, h in scores):
            best = model
        scores.append((candidates, hits))
    return scores, best


def als_functions(train_ratings: DataFrame) -> ALSModel:
    """Candidates by function index on summed training ratings."""
    return fit_als(train_ratings, "candidate_number", "function_index")


def user_factors(model: ALSModel, name: str = "candidate_number") -> DataFrame:
    return model.userFactors.select(F.col("id").cast("bigint").alias(name), "features")


def item_factors(model: ALSModel, name: str, cast: str = "bigint") -> DataFrame:
    return model.itemFactors.select(F.col("id").cast(cast).alias(name), "features")


def applications(clicks: DataFrame) -> DataFrame:
    """Distinct ``candidate_number, vacancy_number`` with a started or finished application."""
    return (recode_actions(clicks).where(F.col("ecom_action").isin(4, 6))
            .select("candidate_number", "vacancy_number").distinct())


def recommend_vacancies(model: ALSModel, validation: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` vacancies per validation candidate, marked against validation applications.

    ``applied`` is true when the candidate started or finished an application
    (recoded action 4 or 6) on that vacancy in the validation week.
    MLlib scores candidates against all vacancy factors block by block,
    keeping a bounded top-``k`` per block, so no candidate-vacancy pair table
    is ever built.
    """
    users = validation.select(F.col("candidate_number").cast("int").alias("candidate_number")).distinct()
    recs = (model.recommendForUserSubset(users, k)
            .select("candidate_number", F.posexplode("recommendations").alias("pos", "r"))
            .select(F.col("candidate_number").cast("bigint").alias("candidate_number"),
                    (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("r.vacancy_number").cast("bigint").alias("vacancy_number"),
                    F.col("r.rating").alias("score")))
    applied = applications(validation).withColumn("applied", F.lit(True))
    return (recs.join(applied, ["candidate_number", "vacancy_number"], "left")
            .select("candidate_number", "rank", "vacancy_number", "score",
                    F.coalesce("applied", F.lit(False)).alias("applied")))


def _candidate_hits(recs: DataFrame, validation: DataFrame) -> DataFrame:
    """Per candidate who applied: recommended vacancies applied to (``hits``) and the rank of
    the ``first``; both NULL without recommendations."""
    per_user = recs.groupBy("candidate_number").agg(
        F.count_if("applied").alias("hits"), F.min(F.when(F.col("applied"), F.col("rank"))).alias("first"))
    return applications(validation).select("candidate_number").distinct().join(per_user, "candidate_number", "left")


def _quality(k: int) -> list[F.Column]:
    scored = F.col("hits").isNotNull()
    return [F.count("*").alias("candidates"), F.count("hits").alias("scored"),
            F.avg((F.col("hits") > 0).cast("double")).alias("hit_rate"),
            F.avg(F.when(scored, F.coalesce(F.lit(1.0) / F.col("first"), F.lit(0.0)))).alias("mrr"),
            F.avg(F.col("hits") / k).alias("precision")]


def recommendation_quality(recs: DataFrame, validation: DataFrame, k: int = 10) -> DataFrame:
    """Held-out quality of the top ``k`` of :func:`recommend_vacancies`, one row.

    ``candidates`` applied in the validation week, and ``scored`` of them have
    recommendations: the model knows only those who acted in training. Over the
    scored ones: ``hit_rate`` (share with an application among their top
    ``k``), ``mrr`` (mean of 1 / rank of the first such vacancy, 0 without one)
    and ``precision`` (mean share of the ``k`` that they applied to).
    """
    return _candidate_hits(recs, validation).agg(*_quality(k))


def main_functions(train: DataFrame) -> DataFrame:
    """The job function each candidate acted on most: the largest sum of recoded actions, ties by name."""
    sums = (recode_actions(train).dropna(subset=["function_name", "ecom_action"])
            .groupBy("candidate_number", "function_name").agg((-F.sum("ecom_action")).alias("rest")))
    return sums.groupBy("candidate_number").agg(F.min(F.struct("rest", "function_name"))["function_name"].alias("function_name"))


def recommendation_quality_by_group(recs: DataFrame, train: DataFrame, validation: DataFrame, k: int = 10) -> DataFrame:
    """:func:`recommendation_quality` per main job function of the candidates (NULL: none known)."""
    return (_candidate_hits(recs, validation).join(main_functions(train), "candidate_number", "left")
            .groupBy("function_name").agg(*_quality(k)))


def _first_k(rows: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group and their ``rank``; Spark cuts groups to ``k`` rows before it shuffles them."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def _by_busy_candidates(vacancies: DataFrame, k: int, min_shared: int) -> DataFrame:
    """``vacancy, other, shared``: for each vacancy the ``k`` that are most similar by busy candidates alone.

    Vacancies with the same busy candidates differ only in their number of applicants ``n``: the
    fewer, the more similar they are to any other. So ``k + 1`` of each such group stand for all of it (one
    may be the vacancy itself), and vacancies with the same group and ``n`` have the same list.
    """
    grouped = vacancies.where(F.size("busy") >= min_shared).withColumn("group", F.sha2(F.array_join("busy", ","), 256))
    kinds = grouped.groupBy("group", "n").agg(F.first("busy").alias("busy"))
    members = _first_k(grouped, ["group"], ["n", "vacancy"], k + 1)
    groups = kinds.groupBy("group").agg(F.first("busy").alias("busy")).select("group", F.explode("busy").alias("candidate"))
    shared = (groups.join(groups.withColumnRenamed("group", "other_group"), "candidate")
              .groupBy("group", "other_group").agg(F.count("*").alias("shared")).where(F.col("shared") >= min_shared))
    near = (kinds.select("group", "n").join(shared, "group")
            .join(members.select(F.col("group").alias("other_group"), F.col("vacancy").alias("other"), F.col("n").alias("other_n")), "other_group"))
    similarity = F.col("shared") / (F.col("n") + F.col("other_n") - F.col("shared"))
    best = _first_k(near, ["group", "n"], [similarity.desc(), "other"], k + 1)
    return (grouped.select("vacancy", "group", "n").join(best.select("group", "n", "other", "shared"), ["group", "n"])
            .where("vacancy != other").select("vacancy", "other", "shared"))


def similar_vacancies(clicks: DataFrame, k: int = 10, min_shared: int = 2, busy: int = BUSY_APPLICATIONS) -> DataFrame:
    """``vacancy_number, rank, similar_vacancy, shared, similarity``: the ``k`` vacancies that share most applicants.

    ``shared`` counts the candidates who applied to both, at least ``min_shared``, and ``similarity``
    divides it by those who applied to either. Ties go to the smaller vacancy number.

    Vacancies are paired through the candidates they share, which is quadratic in a candidate's
    applications. Those with over ``busy`` of them (agencies, scripts) make no pairs: a pair found through others counts
    them too, and vacancies that share only busy candidates are compared in groups. The result is the same
    for every ``busy``.
    """
    applied = applications(clicks).dropna().toDF("candidate", "vacancy")
    many = applied.groupBy("candidate").agg(F.count("*").alias("made")).where(F.col("made") > busy).select("candidate", F.lit(True).alias("many"))
    applied = stored(applied.join(many, "candidate", "left"), "applications")
    vacancies = stored(applied.groupBy("vacancy").agg(
        F.count("*").alias("n"), F.array_sort(F.collect_list(F.when(F.col("many"), F.col("candidate")))).alias("busy")), "vacancies")

    few = applied.where("many IS NULL").select("candidate", "vacancy")
    pairs = (few.join(few.withColumnRenamed("vacancy", "other"), "candidate").where("vacancy < other")
             .groupBy("vacancy", "other").agg(F.count("*").alias("pair_shared")))
    counted = (pairs.join(vacancies.select("vacancy", "busy"), "vacancy")
               .join(vacancies.select(F.col("vacancy").alias("other"), F.col("busy").alias("other_busy")), "other")
               .select("vacancy", "other", (F.col("pair_shared") + F.size(F.array_intersect("busy", "other_busy"))).alias("shared"))
               .where(F.col("shared") >= min_shared))
    both_ways = F.inline(F.array(F.struct("vacancy", "other", "shared"), F.struct(F.col("other").alias("vacancy"), F.col("vacancy").alias("other"), "shared")))
    found = counted.select(both_ways).unionByName(_by_busy_candidates(vacancies, k, min_shared))
    # A pair may come both ways; the count through busy candidates alone is then too small.
    found = found.groupBy("vacancy", "other").agg(F.max("shared").alias("shared"))
    sizes = vacancies.select("vacancy", "n")
    scored = (found.join(sizes, "vacancy").join(sizes.toDF("other", "other_n"), "other")
              .withColumn("similarity", F.col("shared") / (F.col("n") + F.col("other_n") - F.col("shared"))))
    return _first_k(scored, ["vacancy"], [F.desc("similarity"), "other"], k).select(
        F.col("vacancy").alias("vacancy_number"), F.col("rank").cast("int").alias("rank"),
        F.col("other").alias("similar_vacancy"), F.col("shared").cast("bigint").alias("shared"), "similarity")
