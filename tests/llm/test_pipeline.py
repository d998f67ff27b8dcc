import corpus_pipeline
from regimewatch.llm.texts import read_table


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root, odd):
    for folder in (f"{data_root}/sf0.01", odd):
        docs = read_table(spark, folder, "documents")
        columns, kept = docs.columns, [docs.count()]
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder)
            assert docs.columns == columns, name
            docs = spark.createDataFrame(docs.toArrow())
            kept.append(docs.count())
        assert kept == sorted(kept, reverse=True) and kept[0] > kept[-1] > kept[0] / 2
        pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_no_documents_give_no_pieces(spark, data_root, scratch):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, f"{data_root}/sf0.001", name).limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
