"""Language identification on invented languages, by held-out accuracy; all texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import languages

SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "shi"], "bb": ["the", "ing", "ou", "wh", "st"], "cc": ["жи", "ра", "то", "на"]}
SCHEMA = "doc_id long, text string, lang string, id string, score string"


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def found(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        lang = rng.choice(list(SYLLABLES))
        rows.append((i, prose(rng, lang, rng.choice([2, 20, 200])), lang, "x", "y"))
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 !? 34", None), (1003, "THE ING, THE OU!", None),
           (1004, prose(rng, "cc", 3) * 90_000, None), (None, "ka to mi ka ren", None), (7, "Ka! To: mi", None)]
    table = spark.createDataFrame(rows + [(*r, "x", "y") for r in odd], SCHEMA)
    got = languages.identify(table, F.coalesce(F.col("doc_id") % 4 != 2, F.lit(True))).collect()
    assert len(got) == len(rows) + len(odd)
    return rows, got


def test_held_out_accuracy(found):
    rows, got = found
    by_id = {r.doc_id: r for r in got if r.doc_id is not None and r.doc_id != 7}
    held_out = [r for r in rows if r[0] % 4 == 2]
    right = [by_id[r[0]].lang_pred == r[2] for r in held_out]
    assert np.mean(right) >= 0.97
    assert all(0 < by_id[r[0]].score <= 1 for r in held_out)
    assert abs(np.mean([by_id[r[0]].score for r in held_out]) - np.mean(right)) < 0.05, "scores are probabilities"


def test_odd_texts(found):
    by_id = {r.doc_id: r for r in found[1]}
    for i in (1000, 1001, 1002):
        assert (by_id[i].lang_pred, by_id[i].score) == ("und", 0.0)
    assert by_id[1003].lang_pred == "bb" and by_id[1004].lang_pred == "cc" and by_id[None].lang_pred == "aa"


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "ka to", "aa", "x", "y"), (2, None, None, "x", "y")], SCHEMA)
    assert {(r.lang_pred, r.score) for r in languages.identify(table, F.lit(False)).collect()} == {("und", 0.0)}
    assert [r.lang_pred for r in languages.identify(table, F.lit(True)).orderBy("doc_id").collect()] == ["aa", "und"]
    assert languages.identify(table.limit(0), F.lit(True)).count() == 0


def test_runs_do_not_depend_on_pieces(monkeypatch):
    text = ("Ab, cd! é " * 40).encode()
    whole = np.sort(np.concatenate(list(languages.runs(text))))
    monkeypatch.setattr(languages, "PIECE", 7)
    assert np.array_equal(np.sort(np.concatenate(list(languages.runs(text)))), whole)


def test_penalty_leaves_few_weights():
    rng = np.random.default_rng(1)
    model = languages.Leader(200, 2)
    for _ in range(2000):
        label = int(rng.integers(2))
        at = np.array([label, *rng.choice(np.arange(2, 200), 5, replace=False)])
        model.learn(at, np.full(6, 0.001), label)
    weights = np.abs(model.weights()).max(axis=1)
    assert weights[:2].min() > 5 * np.median(weights[2:])
    assert 0.4 < languages.temperature(np.tile([[0.0, 1.0]], (1000, 1)), (np.arange(1000) % 10 < 9).astype(int)) < 0.6
