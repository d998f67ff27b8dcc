"""The command line trains a model from files and rescores stored messages with it."""

from regimewatch.__main__ import main
from regimewatch.plans import live
from regimewatch.sources.tables import read_catalog


def test_train_then_rescore(spark, small, tmp_path):
    history = tmp_path / "history"
    history.mkdir()
    files = spark.read.parquet(f"{small}/history_files.parquet").collect()
    for i, f in enumerate(files):
        (history / f"file-{i:04d}.json").write_text(f.content, encoding="utf-8")
    catalog, out = str(tmp_path / "catalog"), str(tmp_path / "out")
    main(["train", "--history", str(history), "--catalog", catalog, "--model", "m1", "--k", "3"])
    centers, limits = (t.collect() for t in read_catalog(spark, f"{catalog}/centers", f"{catalog}/limits"))
    assert len(centers) == 3 and len(limits) == 3
    assert {r.run_id for r in centers} == {r.run_id for r in limits}
    main(["rescore", "--messages", f"{small}/plc_messages.parquet", "--catalog", catalog, "--out", out, "--model", "m1"])
    scored = spark.read.parquet(f"{out}/outcome=scored")
    quarantined = spark.read.parquet(f"{out}/outcome=quarantine")
    assert scored.count() == live.feature_extract(spark, small).count()
    assert quarantined.count() == live.invalid_reading_quarantine(spark, small).count()
    assert scored.where("model != 'm1'").count() == 0
