"""Classifiers: accuracy on labels kept aside, folding, exceptions and odd rows."""

import zlib

import numpy as np
import pytest

from quarry.llm import quality, queries, toxicity


@pytest.mark.parametrize("job, label, least", [(queries.toxic_documents, "toxic", 0.95),
                                               (queries.document_quality, "quality", 0.95)])
def test_accuracy_on_held_out_documents(spark, data_root, job, label, least):
    folder = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = job(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    tested = [(r["predicted"], labels[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    assert len(tested) > 500
    assert np.mean([a == b for a, b in tested]) >= least


def test_folding_undoes_look_alikes_and_digits():
    assert toxicity.fold("Іd1от, 5CUM!") == " idiot  scum "


def test_exception_phrases_cancel_terms():
    matcher = toxicity.Lexicon({"clown": 4.0}, ("clown fish",)).matcher()
    assert toxicity.weigh(toxicity.fold("A clown fish swims"), matcher) == 0
    assert toxicity.weigh(toxicity.fold("A clown-fish and a clown"), matcher) == 4.0
    assert toxicity.weigh(toxicity.fold("Clowns"), matcher) == 4.0


def test_longer_texts_dilute_a_term():
    lexicon = toxicity.Lexicon({"scum": 4.0})
    short, long = (toxicity.measures(toxicity.fold("scum " + "word " * n), lexicon.matcher()) for n in (3, 3000))
    assert short[0] == long[0] and short[1] > long[1]


def test_attention_gradients_match_differences():
    texts = ["good prose. " * 80, "%%% &&& ***" * 90, "", "a mixed text | with | bars"]
    y = np.array([1, 0, 0, 1], np.float64)
    model = quality.fit_quality([], width=4)
    draw = np.random.default_rng(0)
    model.weights = {k: draw.normal(0, 0.3, v.shape) for k, v in model.weights.items()}
    x, first = quality.encode_passages(texts)

    def loss():
        p = model.forward(x, first)["score"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    slopes = model.gradients(model.forward(x, first), y)
    for name, weight in model.weights.items():
        at = tuple(0 for _ in weight.shape)
        weight[at] += 1e-5
        above = loss()
        weight[at] -= 2e-5
        below = loss()
        weight[at] += 1e-5
        assert slopes[name][at] == pytest.approx((above - below) / 2e-5, abs=1e-6)


def test_odd_rows_have_scores(spark):
    rows = [(1, None, 0.5), (None, "", 0.5), (3, "word " * 100_000, 0.5), (3, "word " * 100_000, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    for scored in (toxicity.score_toxicity(docs, toxicity.fit_lexicon([]), ["doc_id"]),
                   quality.score_quality(docs, quality.fit_quality([("a b", 1), ("", 0)]), ["doc_id"])):
        found = scored.collect()
        assert len(found) == 4 and all(0 <= r["score"] <= 1 for r in found)
        assert scored.where("false").count() == 0
