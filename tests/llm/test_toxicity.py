"""Toxicity scores on made-up texts: accuracy on texts that the model has not seen."""

import random

import numpy as np
from texts import table

from arrivals_warehouse.llm.toxicity import toxicity

# The words and the labels are made up for the test.
CALM = [f"{a}{b}" for a in ("bal", "cor", "din", "fel", "gur", "hom") for b in ("ta", "re", "mi", "so", "lu", "ne", "ka")]


def labelled_texts(count, seed=3):
    """Texts with one of two bad words are bad; so are those with a name and a slight, though each alone is harmless."""
    pick, rows = random.Random(seed), []
    for k in range(count):
        words, kind = [pick.choice(CALM) for _ in range(pick.randint(20, 200))], pick.randint(0, 5)
        extra = [["zorgle"], ["wempish", "zorgler"], ["krimm", "vop"], ["krimm"], ["vop"], []][kind]
        for _ in range(1 + len(words) // 40):
            for word in extra:
                words.insert(pick.randint(0, len(words)), word)
        rows.append((k, " ".join(words).capitalize(), int(kind < 3)))
    return rows


def test_unseen_texts_are_told_apart_by_single_words_and_by_pairs(spark):
    rows = labelled_texts(1200)
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in rows if k % 3], "doc_id long, toxic int")
    extra = [(None, None), (5000, ""), (5001, rows[0][1]), (5001, rows[0][1]), (5002, "zorgle " * 100_000)]
    documents = table(spark, [(k, text) for k, text, _ in rows] + extra)
    found = toxicity(documents, labels).collect()
    assert len(found) == len(rows) + len(extra) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in found)
    own = {r["doc_id"]: r for r in found}
    right = [own[k]["predicted"] == toxic for k, _, toxic in rows if k % 3 == 0]
    assert np.mean(right) > 0.95
    assert own[5001]["score"] == own[0]["score"] and own[5002]["predicted"] == 1 and own[None]["score"] == own[5000]["score"] < 0.7


def test_missing_classes_and_empty_tables(spark):
    documents = table(spark, [(1, "a"), (2, "b"), (None, "c")])
    for labels, score in (([], 0.0), ([(1, 1), (2, 1)], 1.0), ([(1, 0), (2, None), (None, 1)], 0.0)):
        given = spark.createDataFrame(labels, "doc_id long, toxic int")
        assert [(r["score"], r["predicted"]) for r in toxicity(documents, given).collect()] == [(score, int(score))] * 3
    assert toxicity(documents.where("false"), given).count() == 0
