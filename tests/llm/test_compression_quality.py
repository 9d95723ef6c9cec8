"""Quality scores by held-out accuracy on made-up texts, and on tables that teach little."""

import random

import pytest

from clickgem.llm.compression_quality import score_quality, train

DOCS = "doc_id long, text string, score double, good int, id string"
LABELS = "doc_id long, quality int, text string"


@pytest.fixture(scope="module")
def docs(spark):
    """Even ids hold plain words, odd ones junk (shouted, or one word over and over)."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdefghij", k=pick.randrange(2, 9))) for _ in range(300)]

    def text(i):
        own = pick.choices(words, k=pick.randrange(30, 120))
        return " ".join(own) if i % 2 == 0 else "!! ".join(own).upper() if i % 4 == 1 else f"{own[0]} " * len(own)

    rows = [(i, text(i), 1.0, 1, "x") for i in range(400)]
    return spark.createDataFrame(rows + rows[:3] + [(900, None, None, None, None), (901, "", None, None, None)], DOCS)


def test_held_out_accuracy(spark, docs):
    labels = spark.createDataFrame([(i, (i + 1) % 2, "x") for i in range(0, 400) if i % 3] + [(5000, 1, "no text"), (3, None, "x")], LABELS)
    found = score_quality(docs, train(docs, labels), keep=["doc_id"]).collect()
    assert len(found) == 405 and all(0 <= r.score <= 1 for r in found)
    held_out = [r for r in found if r.doc_id < 400 and r.doc_id % 3 == 0]
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in held_out) >= 0.95 * len(held_out)


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(2, 1, ""), (4, 1, "")], 0.75), ([(1, 0, ""), (900, 1, "")], 0.5)])
def test_one_quality_without_texts(spark, docs, labels, score):
    found = score_quality(docs, train(docs, spark.createDataFrame(labels, LABELS)), keep=["doc_id"]).collect()
    assert {round(r.score, 6) for r in found} == {score}


def test_a_single_text_of_each_quality(spark, docs):
    model = train(docs, spark.createDataFrame([(2, 1, ""), (1, 0, "")], LABELS))
    assert all(0 <= r.score <= 1 for r in score_quality(docs, model).collect())
    assert score_quality(docs.limit(0), model).count() == 0
