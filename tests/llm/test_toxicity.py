import numpy as np
from pyspark.sql import functions as F

from regimewatch.llm import toxicity
from regimewatch.llm.toxicity import FEATURES, fit_chain, read_labels, score
from tests.llm.rows import by_id, documents


def test_features_do_not_depend_on_chunks(monkeypatch):
    whole = np.concatenate([*toxicity.features("Übel " * 50)])
    monkeypatch.setattr(toxicity, "CHUNK", 7)
    assert (np.concatenate([*toxicity.features("übel " * 50)]) == whole).all() and whole.max() < FEATURES


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_labels(spark, folder)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").join(labels, "doc_id")
    part = F.pmod(F.xxhash64("text"), F.lit(3))
    chain = fit_chain(rows.where(part > 0), labels, ("junk", "toxic"), rows=2_000)
    held = rows.where(part == 0).select("doc_id", "text", F.col("toxic").alias("label"))
    found = score(held, chain).join(held, "doc_id").select(F.col("label"), (F.col("p_toxic") >= toxicity.REJECT).alias("p")).collect()
    caught = np.mean([r.p for r in found if r.label == 1])
    wrong = np.mean([r.p for r in found if r.label == 0])
    assert caught > 0.85 and wrong < 0.01


def test_odd_rows(spark):
    # Made-up sentences; "grob" stands for an insult.
    rows = documents(spark, [f"ein {'grober' if i % 4 == 0 else 'schoener'} satz {i}" for i in range(80)] + [None, ""])
    rows = rows.union(documents(spark, [(500, "ein langer satz " * 100_000)]))
    labels = rows.select("doc_id").withColumn("toxic", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0)).withColumn(
        "junk", F.when(F.col("doc_id") == 3, F.lit(None)).otherwise(0))
    got = by_id(score(rows.union(rows.limit(1)), fit_chain(rows, labels, ("junk", "toxic"))))
    assert len(got) == 83 and got[0].p_toxic > 0.5 > got[1].p_toxic
    assert got[80].p_toxic == got[81].p_toxic
    for docs, known in ((rows, labels.limit(0)), (rows.limit(0), labels)):
        unfitted = fit_chain(docs, known, ("junk", "toxic"))
        assert {(r.p_junk < 1e-9, r.p_toxic < 1e-9) for r in score(rows, unfitted).collect()} == {(True, True)}
        assert score(rows.limit(0), unfitted).count() == 0
