"""The whole corpus pipeline on a small made-up table."""

import random

from pyspark.sql import functions as F
from texts import table

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_copies(spark, tmp_path):
    pick = random.Random(4)
    texts = [" ".join(f"w{pick.randint(0, 9999)}" for _ in range(60)) for _ in range(80)]
    rows = [(k, text) for k, text in enumerate(texts)] + [(500, texts[3]), (501, "short"), (502, None), (503, texts[5] + " password: made-up-for-this-test")]
    documents = table(spark, rows, lang="en", source="s", n_chars=1)
    seen = documents
    for name, stage in corpus_pipeline.STAGES[:3]:
        seen = stage(spark, seen, "")
        assert seen.columns == documents.columns, name
    kept = {r["doc_id"]: r["text"] for r in seen.collect()}
    assert kept == dict(enumerate(texts))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).where(F.size("ids") > 0).count() > 40


def test_null_and_repeated_ids(spark):
    pick = random.Random(5)
    texts = [" ".join(f"w{pick.randint(0, 9999)}" for _ in range(60)) for _ in range(64)]
    # This credential is made up for the test.
    secret = texts[0] + " password: made-up-for-this-test"
    rows = [*enumerate(texts[1:60]), (None, texts[60]), (None, texts[61]), (7, texts[62]), (900, secret), (900, secret), (900, secret)]
    documents = table(spark, rows, lang="en", source="s", n_chars=1)
    masked = corpus_pipeline.mask_secrets(spark, documents, "")
    assert masked.count() == len(rows) and masked.where("text like '%[secret]'").count() == 3
    seen = documents
    for _, stage in corpus_pipeline.STAGES[:3]:
        seen = stage(spark, seen, "")
    want = [*rows[:-3], (900, texts[0] + " [secret]")]
    assert sorted(map(str, seen.select("doc_id", "text").collect())) == sorted(str(r) for r in spark.createDataFrame(want, "doc_id long, text string").collect())


def test_verdicts_on_documents_are_never_broadcast(spark):
    documents = table(spark, [(k, f"one two three {k}") for k in range(20)], lang="en", source="s", n_chars=1)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, documents, "")
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
