"""Spelling variants on small made-up vocabularies, against brute force."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ctrkit.llm import spelling
from ctrkit.llm.spelling import group_spellings, letter_runs


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(counts, ratio=5):
    counts = {word: n for word, n in counts.items() if word and len(word) >= 6 and n >= 5}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    best = {word: min(found, key=lambda x: (-counts[x], x)) if found else None for word, found in near.items()}
    form = {word: x if x and counts[x] >= ratio * counts[word] else None for word, x in best.items()}
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("block_words", [1024, 7])
def test_variants_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    draw = random.Random(5)
    stems = ["".join(draw.choices("abcé", k=draw.randint(6, 9))) for _ in range(60)]
    counts = Counter({"aaaaaa": 625, "aaaaaaa": 125, "aaaaaaaa": 25, "aaaaaaaaa": 5, "long" * 3000: 50,
                      "long" * 3000 + "s": 5, "short": 9, "seldom": 4, None: 9, "": 9})
    for stem in stems:
        counts[stem] += draw.choice([5, 6, 40, 300])
        at = draw.randrange(len(stem))
        for typo in (stem[:at] + stem[at + 1:], stem[:at] + "é" + stem[at:], stem[:at] + "b" + stem[at + 1:]):
            counts[typo] += draw.choice([4, 5, 8, 60])
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    words = rows.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("root"))  # a clashing column
    found = group_spellings(words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, brute_force(counts)))


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0
    assert group_spellings(spark.createDataFrame([("lonely",)] * 5, "word string").withColumn("n", F.lit(1))).collect() \
        == [("lonely", None, "lonely", 5, 0, None)]


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Straße-ÉCOLES x_Letters9 five5 ŁódźŁódź"), (2, None), (3, "")], "doc_id int, text string")
    assert sorted(map(tuple, letter_runs(docs).collect())) == [(1, "letters"), (1, "straße"), (1, "Écoles")]
