"""Language labels: probabilities against plain forward-backward, and held-out accuracy."""

import os
import random

import numpy as np

from chairside.llm.language_id import document_languages, fit, marginals, predict, train
from tests.llm.rows import ODD_TEXTS, documents


def test_pieces_give_the_plain_result():
    rng = np.random.default_rng(4)
    first = np.array([0, 1, 4, 68, 132, 400])
    scores, transitions = rng.normal(size=(400, 3)), rng.normal(size=(3, 3))
    got, expected = marginals(scores.astype(np.float32), first, transitions)
    move, total = np.exp(transitions), np.zeros((3, 3))
    for lo, hi in zip(first, first[1:]):
        local = np.exp(scores[lo:hi])
        ahead, behind = [np.ones(3) / 3], [np.ones(3)]
        for e in local:
            ahead.append((ahead[-1] @ move) * e)
            ahead[-1] /= ahead[-1].sum()
        for e in local[::-1]:
            behind.append(move @ (e * behind[-1]))
            behind[-1] /= behind[-1].sum()
        behind = behind[::-1]
        for t in range(hi - lo):
            own = ahead[t + 1] * behind[t + 1]
            assert np.allclose(got[lo + t], own / own.sum(), atol=1e-4)
            joint = ahead[t][:, None] * move * (local[t] * behind[t + 1])
            total += joint / joint.sum()
    assert np.allclose(expected, total, atol=1e-2)


def test_held_out_accuracy(spark, sf_dir):
    found = document_languages(spark, sf_dir).where("held_out")
    truth = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("lang is not null and lang_pred <> 'und'").collect()
    assert len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_switched_and_odd_texts(spark):
    rng = random.Random(1)
    words = {"a": ["kalo", "mika", "tolaka", "lomi"], "b": ["shrend", "wurst", "grindt", "schlund"]}
    line = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    field = fit([line(lang, 30) for lang in "ab" * 40], list("ab" * 40))
    texts = [(1, line("a", 60) + " " + line("b", 20)), (2, line("b", 9))] + [(10 + i, t) for i, t in enumerate(ODD_TEXTS)]
    got = {r.doc_id: r for r in predict(documents(spark, texts), field).collect()}
    assert len(got) == len(texts) and got[1].lang_pred == "a" and got[2].lang_pred == "b"
    assert 0.65 < got[1].shares[0] < 0.85
    for i, text in enumerate(ODD_TEXTS):
        assert (got[10 + i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= got[10 + i].score <= 1
    nothing = train(documents(spark, []))
    assert [r.lang_pred for r in predict(documents(spark, [(1, "word")]), nothing).collect()] == ["und"]


def test_long_and_repeated_texts_are_learned(spark):
    rng = random.Random(3)
    words = {"a": ["kalo", "mika", "tolaka", "lomi"], "b": ["shrend", "wurst", "grindt", "schlund"]}
    line = lambda lang, n: " ".join(rng.choices(words[lang], k=n))
    rows = [(i, line("a", 40), "a") for i in range(30)] + [(30 + i, line("b", 9000), "b") for i in range(10)]
    rows += [(7, line("a", 40), "a") for _ in range(500)]
    field = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=20)
    assert field.languages == ["a", "b"]
    tried = documents(spark, [(1, line("a", 9)), (2, line("b", 9)), (3, line("b", 5000))])
    assert sorted((r.doc_id, r.lang_pred) for r in predict(tried, field).collect()) == [(1, "a"), (2, "b"), (3, "b")]
