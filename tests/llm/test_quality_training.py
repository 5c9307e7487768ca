"""Quality training reads whole documents. All texts are made up for the tests."""

from __future__ import annotations

import random

from incidentscope.llm.quality import score_quality, train


def test_a_bad_part_that_comes_late_is_learnt(spark):
    rng = random.Random(5)
    words = ["river", "bridge", "the", "old", "stone", "crossed", "evening", "a", "town"]

    def prose(n: int) -> list[str]:
        return [" ".join(rng.choices(words, k=9)).capitalize() + "." for _ in range(n)]

    def junk(n: int) -> list[str]:
        return ["$$$ >>> 0x%04X ||| ###" % rng.randint(0, 65535) for _ in range(n)]

    rows = [(i, "\n".join(prose(250) + (junk(250) if i % 2 else prose(250))), 1 - i % 2) for i in range(80)]
    documents = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(row[0], row[2]) for row in rows], "doc_id long, quality int")
    model = train(documents, labels)
    tests = spark.createDataFrame([(0, "\n".join(prose(9))), (1, "\n".join(junk(9)))], "doc_id long, text string")
    good, bad = (row.score for row in score_quality(tests, model).orderBy("doc_id").collect())
    # Half the lines of bad documents are prose too, so prose alone is no certain sign; the late lines are one.
    assert good > 0.5 and bad < 0.1
