"""The mix of sources: targets, taken words, limits and repeatability."""

import random

import pytest

from quarry.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > most * sizes[s]}
        if not full:
            target |= {s: share * weight[s] for s in free}
            break
        target |= {s: float(most * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        free -= full
    return target


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice(["b", "b", "b", "b", "a", "é", "", None, "tiny"] if i % 50 else ["rare"]),
             " ".join(["w"] * int(draw.paretovariate(1) * 20 % 5000))) for i in range(6000)]
    rows += [(7000, "b", None), (7001, "b", " \n"), (7002, "empty", ""), (None, "a", "x y"), (1, "b", "w w")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_targets_and_taken_words(docs):
    source = {(r["doc_id"], len((r["text"] or "").split())): r["source"] for r in docs.collect()}
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        s = source[r["doc_id"], r["size"]]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["taken"]
        target[s] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"] and r["taken"] % max(1, r["size"]) == 0
    assert target == pytest.approx(plain_targets(sizes))
    for s in sizes:
        assert abs(taken[s] - target[s]) <= 2500
    assert sum(taken.values()) == pytest.approx(sum(sizes.values()), rel=0.02)


def test_reruns_and_other_partitionings_agree(docs):
    first, again = (sorted(map(str, mixing.mix_sources(d).collect())) for d in (docs, docs.repartition(13)))
    assert first == again


def test_longer_documents_are_likelier(spark):
    rows = [(i, "ab"[i % 2], "w " * (10 if i % 4 < 2 else 40)) for i in range(8000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix_sources(df, weights=(9, 1)).where("source_size > 0 and target < source_size").collect()
    share = {size: sum(r["taken"] > 0 for r in got if r["size"] == size) / 2000 for size in (10, 40)}
    assert 3 < share[40] / share[10] < 5


def test_tables_without_words(spark):
    df = spark.createDataFrame([(1, None, None), (2, "a", "")], "doc_id long, source string, text string")
    assert {(r["target"], r["taken"]) for r in mixing.mix_sources(df).collect()} == {(0.0, 0)}
    assert mixing.mix_sources(df.where("false")).count() == 0
