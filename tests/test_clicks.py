"""Click preparation and the ALS recommenders."""

from __future__ import annotations

import datetime as dt

import numpy as np

from quarry.operators import clicks as ops

T0 = dt.datetime(2025, 9, 1)


def clicks(spark, rows):
    return spark.createDataFrame([(c, v, f, a, T0) for c, v, f, a in rows],
                                 "candidate_number long, vacancy_number long, function_name string, "
                                 "ecom_action int, clicked_at timestamp")


def test_recode(spark):
    df = clicks(spark, [(1, 1, "x", a) for a in (1, 2, 3, 4, 5, 6, 0, 7, None)])
    assert [r.ecom_action for r in ops.recode_actions(df).collect()] == [2, 2, 4, 4, 4, 6, 0, 7, None]


def test_index_ties_and_unseen_names(spark):
    train = clicks(spark, [(1, 1, "b", 2), (1, 1, "a", 2), (1, 1, "c", 2), (2, 1, "c", 6), (3, 1, None, 2),
                           (4, 1, "Sales ", 2)])
    model = ops.fit_function_index(train)
    d = {r.function_name: (r.function_index, r.n) for r in ops.function_dictionary(train, model).collect()}
    assert d == {"c": (0.0, 2), "Sales ": (1.0, 1), "a": (2.0, 1), "b": (3.0, 1)}
    val = clicks(spark, [(9, 1, "new", 6), (9, 1, "c", 1), (9, 1, "c", 5), (9, 1, "c", None)])
    assert [tuple(r) for r in ops.sum_ratings(val, model).collect()] == [(9, 0.0, 6)]


def test_als_recovers_planted_groups(spark):
    rows = []
    for c in range(40):
        group = c % 2
        for v in range(20):
            if v % 2 == group and (c + v) % 3:
                rows.append((c, 1000 + v, "f", 6 if v % 4 == group else 2))
    model = ops.als_vacancies(clicks(spark, rows))
    users = {r.candidate_number: np.array(r.features) for r in ops.user_factors(model).collect()}
    items = {r.vacancy_number: np.array(r.features) for r in ops.item_factors(model, "vacancy_number").collect()}
    assert len(users) == 40 and all(np.isfinite(f).all() for f in users.values())
    for c, u in users.items():
        best = max(items, key=lambda v: float(u @ items[v]))
        assert (best - 1000) % 2 == c % 2


def test_recommendations_marked_against_applications(spark):
    rows = [(c, 1000 + v, "f", 6) for c in range(10) for v in range(5) if (c + v) % 2]
    model = ops.als_vacancies(clicks(spark, rows))
    val = clicks(spark, [(1, 1002, "f", 3), (2, 1003, "f", 1)])
    recs = ops.recommend_vacancies(model, val, k=5).collect()  # every vacancy is recommended
    assert {r.candidate_number for r in recs} == {1, 2}
    assert {r.rank for r in recs} <= {1, 2, 3, 4, 5}
    assert {(r.candidate_number, r.vacancy_number) for r in recs if r.applied} == {(1, 1002)}


def test_recommendation_quality_by_hand(spark):
    recs = spark.createDataFrame(
        [(1, 1, 10, 0.9, False), (1, 2, 11, 0.8, True), (2, 1, 12, 0.7, True), (2, 2, 13, 0.1, True),
         (3, 1, 14, 0.5, False), (3, 2, 15, 0.4, False), (5, 1, 10, 0.5, False)],
        "candidate_number long, rank int, vacancy_number long, score float, applied boolean")
    # Candidate 4 applied but is unknown to the model; 5 never applied and isn't scored.
    val = clicks(spark, [(1, 11, "f", 3), (2, 12, "f", 6), (2, 13, "f", 6), (3, 99, "f", 6), (4, 10, "f", 6), (5, 10, "f", 1)])
    r = ops.recommendation_quality(recs, val, k=2).collect()[0]
    assert (r.candidates, r.scored) == (4, 3)
    assert abs(r.hit_rate - 2 / 3) < 1e-12 and abs(r.mrr - (0.5 + 1.0 + 0.0) / 3) < 1e-12
    assert abs(r.precision - 3 / 6) < 1e-12
    # 1 acted as much on 'a' as on 'b'; 3 has only a click without a function name.
    train = clicks(spark, [(1, 10, "b", 6), (1, 10, "a", 1), (1, 11, "a", 3), (2, 10, "b", 6), (3, 10, None, 1)])
    groups = {g.function_name: g for g in ops.recommendation_quality_by_group(recs, train, val, k=2).collect()}
    assert {f: (g.candidates, g.scored, g.hit_rate, g.mrr, g.precision) for f, g in groups.items()} == {
        "a": (1, 1, 1.0, 0.5, 0.5), "b": (1, 1, 1.0, 1.0, 1.0), None: (2, 1, 0.0, 0.0, 0.0)}


def test_als_functions_recovers_planted_groups(spark):
    rows = []
    for c in range(40):
        group = c % 2
        for f in range(8):
            if f % 2 == group:
                rows += [(c, 1000 + f, f"fn{f}", 6)] * (1 + (c + f) % 3)
    train = clicks(spark, rows)
    index = ops.fit_function_index(train)
    model = ops.als_functions(ops.sum_ratings(train, index))
    items = {r.function_index: np.array(r.features) for r in ops.item_factors(model, "function_index", "double").collect()}
    users = {r.candidate_number: np.array(r.features) for r in ops.user_factors(model).collect()}
    names = {r.function_index: r.function_name for r in ops.function_dictionary(train, index).collect()}
    assert len(items) == 8 and all(np.isfinite(v).all() for v in items.values())
    for c, u in users.items():
        best = max(items, key=lambda i: float(u @ items[i]))
        assert int(names[best][2:]) % 2 == c % 2


def test_fit_recommender_saves_loadable_models(spark, sf0001, tmp_path):
    from pyspark.ml.feature import StringIndexerModel
    from pyspark.ml.recommendation import ALSModel

    from quarry.plans import clicks as jobs

    out = str(tmp_path / "rec")
    prepared = jobs.fit_recommender(spark, sf0001, out)
    assert prepared.columns == ["candidate_number", "function_index", "ecom_action"] and prepared.count() > 0
    assert ALSModel.load(f"{out}/vacancy_model").rank == 10
    assert ALSModel.load(f"{out}/function_model").itemFactors.count() > 0
    assert len(StringIndexerModel.load(f"{out}/function_index").labels) > 0


def test_tuning_keeps_the_best_model(spark, tmp_path):
    from pyspark.ml.recommendation import ALSModel

    from quarry.plans import clicks as jobs

    # Two groups of candidates, each after vacancies of its own; the validation week continues the pattern.
    rows = [(c, 1000 + v, "f", 6 if (c + v) % 4 else 1) for c in range(40) for v in range(40) if v % 2 == c % 2 and (c * 7 + v) % 5]
    val = [(c, 1000 + v, "f", 3) for c in range(0, 40, 3) for v in range(40) if v % 2 == c % 2 and not (c * 7 + v) % 5]
    val += [(99, 1000, "f", 6), (1, 1001, "f", 1), (2, 1000, "f", None)]  # unknown in training; no applications
    clicks(spark, rows + [(98, 1000, None, None)]).write.parquet(str(tmp_path / "click_train.parquet"))
    clicks(spark, val + [(98, 1000, "f", 6)]).write.parquet(str(tmp_path / "click_val.parquet"))
    settings = [(True, 10, 0.01), (False, 3, 0.1), (True, 2, 0.1)]
    got = {(r.implicit, r.rank, r.reg_param): r for r in jobs.tune_recommender(spark, str(tmp_path), str(tmp_path / "out"), settings).collect()}
    assert set(got) == set(settings) and {r.candidates for r in got.values()} == {14}
    (best,) = [r for r in got.values() if r.best]
    assert best.hit_rate == max(r.hit_rate for r in got.values())
    # The saved model gives the reported hit rate when every vacancy is scored by hand.
    model = ALSModel.load(str(tmp_path / "out" / "vacancy_model"))
    assert model.rank == best.rank
    users = {r.candidate_number: np.array(r.features) for r in ops.user_factors(model).collect()}
    items = {r.vacancy_number: np.array(r.features) for r in ops.item_factors(model, "vacancy_number").collect()}
    applied = {(c, v) for c, v, _, a in val if a in (3, 6)}
    hits = sum(any((c, v) in applied for v in sorted(items, key=lambda v: -float(users[c] @ items[v]))[:10]) for c in range(0, 40, 3))
    assert best.hit_rate * 14 == hits


def test_tuning_without_clicks_or_applications(spark, tmp_path):
    from quarry.plans import clicks as jobs

    for name, train in (("none", []), ("clicks", [(1, 10, "f", 2), (2, 11, "f", 6)])):
        clicks(spark, train).write.parquet(str(tmp_path / name / "click_train.parquet"))
        clicks(spark, [(1, 10, "f", 1)]).write.parquet(str(tmp_path / name / "click_val.parquet"))
        rows = jobs.tune_recommender(spark, str(tmp_path / name), settings=[(True, 2, 0.1), (False, 2, 0.1)]).collect()
        assert [(r.candidates, r.hit_rate) for r in rows] == [(0, None)] * 2 and sum(r.best for r in rows) == 1


def test_similar_vacancies_for_any_number_of_busy_candidates(spark):
    """Pairs and groups give the same lists as counting every pair."""
    from itertools import permutations
    from random import Random

    rng = Random(5)
    rows = [(c, v, "f", rng.choice([1, 3, 4, 5, 6, None])) for c in range(30) for v in range(40) if rng.random() < (0.9 if c < 3 else 0.12)]
    table = clicks(spark, rows + rows[:50])
    applied = {}
    for c, v, _, action in rows:
        if action in (3, 4, 5, 6):
            applied.setdefault(v, set()).add(c)
    scores = {}
    for v, w in permutations(applied, 2):
        if (n := len(applied[v] & applied[w])) >= 2:
            scores.setdefault(v, []).append((-n / len(applied[v] | applied[w]), w, n))
    expected = [(v, rank + 1, w, n, -s) for v in sorted(scores) for rank, (s, w, n) in enumerate(sorted(scores[v])[:4])]
    for busy in (0, 4, 20, 1000):
        found = sorted(tuple(r) for r in ops.similar_vacancies(table, k=4, busy=busy).collect())
        assert found == expected, busy
    assert ops.similar_vacancies(table.limit(0)).count() == 0
