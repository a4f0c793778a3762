"""Stages of the pipeline on repeated rows, and on ids that are shared or missing."""

import datetime as dt
import random
from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, seen timestamp"
SEEN = dt.datetime(2024, 5, 6, 7, 8)


def documents(spark, rows):
    return spark.createDataFrame([(k, t, "en", f"from {k}", len(t), SEEN) for k, t in rows], COLUMNS)


def kept(found):
    rows = found.collect()
    assert all((r.lang, r.source, r.n_chars, r.seen) == ("en", f"from {r.doc_id}", len(r.text), SEEN) for r in rows)
    return Counter((r.doc_id, r.text) for r in rows)


def invented(n):
    """Made-up texts that have nothing in common."""
    rng = random.Random(n)
    return [" ".join("".join(rng.choices("abcdefghijklm", k=6)) for _ in range(30)) for _ in range(n)]


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d = invented(4)
    docs = documents(spark, [(5, a), (5, a), (5, b), (2, a), (None, c), (None, c), (None, b), (8, d), (8, d), (8, d)])
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert kept(found) == Counter([(2, a), (5, b), (None, c), (8, d)])


def test_repeated_text_is_cut_row_by_row(spark):
    a, b, c, d = invented(4)
    docs = documents(spark, [(5, a), (5, a), (5, b), (6, a), (7, c + a), (None, d), (None, d + b)])
    found = corpus_pipeline.cut_repeated_text(spark, docs, "")
    assert found.columns == docs.columns
    assert kept(found) == Counter([(5, a), (5, a), (5, b), (7, c), (None, d), (None, d)])


def test_stages_that_drop_documents_keep_every_column(spark, tmp_path):
    """Columns named like those that the operators add come through untouched."""
    rows = [(k, t, "en", "mine", 1.5, ["w"]) for k, t in enumerate([*invented(3), None, "", " 12 34 !", "one two three four"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, score double, hit_words array<string>")
    found = corpus_pipeline.identify_language(spark, docs, "")
    assert found.schema == docs.schema and sorted(found.collect()) == sorted(r for r in docs.collect() if r.doc_id not in (3, 4, 5))
    items = [(None, rows[1][1]), ("short", "Two, three"), ("null", None)]  # made-up benchmark items, one without an id
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert found.schema == docs.schema and sorted(r.doc_id for r in found.collect()) == [0, 2, 3, 4, 5]


def test_run_packs_what_is_left(spark, tmp_path):
    a, b, c, d = invented(4)
    texts = [(1, a), (1, a), (2, a + " end"), (3, b), (None, c), (None, c), (4, None), (5, ""), (6, d)]
    docs = spark.createDataFrame([(k, t, "en", "x", "y") for k, t in texts], "doc_id long, text string, lang string, ids string, score string")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", d)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(map(str, {r.doc_id for r in packed})) == ["1", "2", "3", "None"]
    docs.where("false").write.mode("overwrite").parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
