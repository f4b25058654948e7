"""Quality rules: counts equal plain definitions; the cascade's order never changes a verdict."""

import random
import re

from quarry.llm import rules


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def random_text(draw):
    return "".join(draw.choice(["a", "b", " ", " ", "\n", "é\x85", "\t", "#", "ab c d e f g ", "\x0b", "\x1c", "X Y "])
                   for _ in range(draw.randint(0, 60)))


def test_counts_equal_plain_definitions():
    draw = random.Random(8)
    for _ in range(2000):
        text = random_text(draw)
        m = rules.Measures(text)
        assert tuple(getattr(m, name) for name in rules.MEASURED) == plain_counts(text), text


def test_order_follows_the_sample_but_not_the_verdict(spark):
    draw = random.Random(9)
    texts = [random_text(draw) for _ in range(300)] + [None, "", "fine words " + " ".join(f"word{i}" for i in range(50))]
    ordered = rules.order_rules(rules.RULES, [t for t in texts if t])
    assert sorted(r.name for r in ordered) == sorted(r.name for r in rules.RULES)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    verdicts = [{r["doc_id"]: r["kept"] for r in rules.apply_rules(docs, some, ["doc_id"]).collect()}
                for some in (ordered, ordered[::-1])]
    assert verdicts[0] == verdicts[1]
    assert verdicts[0][302] and not verdicts[0][300] and not verdicts[0][301]


def test_useless_rules_go_last():
    never, always = rules.Rule("never", lambda m: False), rules.Rule("always", lambda m: True)
    assert [r.name for r in rules.order_rules((never, always), ["a b"] * 50)] == ["always", "never"]
