"""Guess costs against all segmentations, and the credentials query on documents that the test makes up."""

import os
import random
from functools import cache
from math import inf, log10

import pytest

from lcalens.llm.queries import credential_spans
from lcalens.llm.secrets import DATE, NEXT_KEYS, WORD_COST, context_values, find_secrets, find_spans, guess_cost, learn_words


def cheapest(value: str, words: dict[str, float]) -> float:
    """The least cost over every way to cut ``value``, by plain recursion."""
    low, dates = value.lower(), {m.span() for m in DATE.finditer(value)}

    def run_start(at: int, joined) -> int:
        while at and joined(at):
            at -= 1
        return at

    def single(c: str) -> float:
        return 1.0 if c.isdigit() else log10(26) if c.isalpha() else log10(33)

    def piece(start: int, end: int) -> float:
        costs = [single(value[start])] if end - start == 1 else []
        part = value[start:end]
        if len(part) >= 3 and part.lower() in words:
            costs.append(words[part.lower()] + (part != part.lower()) * log10(2))
        if len(part) >= 3 and start == run_start(end - 1, lambda i: value[i] == value[i - 1]):
            costs.append(single(part[0]) + log10(len(part)))
        if len(part) >= 3 and start == run_start(end - 1, lambda i: low[i] in NEXT_KEYS.get(low[i - 1], "")):
            costs.append(log10(len(NEXT_KEYS) * 2 * len(part)))
        if (start, end) in dates:
            costs.append(log10(366 * 120))
        return min(costs, default=inf)

    @cache
    def best(end: int) -> float:
        return min((best(start) + piece(start, end) for start in range(end)), default=0.0)

    return best(len(value))


def test_costs_are_those_of_the_cheapest_segmentation():
    draw = random.Random(8)
    parts = ["password", "Dragon", "qwerty", "asdf", "aaaa", "111", "2019-04-01", "1999", "x", "K", "9", "#", "zxc", "love", "poiu"]
    for _ in range(400):
        value = "".join(draw.choices(parts, k=draw.randint(1, 5)))
        assert guess_cost(value) == pytest.approx(cheapest(value, WORD_COST)), value


def test_words_of_the_corpus_are_no_secrets(spark, scratch):
    # Made-up sentences and credentials.
    texts = [
        "The password is documented in the handbook", "The secret is patience", "Everything is documented; patience helps",
        "the passphrase: xK9#mQ2$vL7pW", "secret=>wR4tY7uPq2Zx", "password = hunter2019", None, "",
    ]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    words = learn_words(docs)
    assert words["password"] < words["documented"] and "handbook" not in words and len(learn_words(docs, most=1)) <= len(WORD_COST) + 1
    got = {r.doc_id: r for r in credential_spans(spark, scratch).collect()}
    assert {i: r.spans for i, r in got.items()} == {
        0: "", 1: "", 2: "", 3: "guess:16:29", 4: "guess:8:20", 5: "assign:0:21", 6: "", 7: ""}
    assert got[0].hardest_value < 6 and got[3].hardest_value > 10 and got[5].hardest_value is not None and got[2].hardest_value is None
    assert find_secrets(docs.limit(0), words=words).collect() == []


def test_long_dumps_of_credentials():
    text = "\n".join(f"password: value{i:05d}x" for i in range(20_000))
    assert len(find_spans(text)) == len(context_values(text)) == 20_000
