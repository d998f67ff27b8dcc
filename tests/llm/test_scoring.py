import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from regimewatch.llm import scoring
from regimewatch.llm.scoring import score_documents, scored_documents, train
from tests.llm.rows import by_id, documents


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def base(rows):
    """(n_tokens, n_known, train_tokens, base_score) of rows of (doc_id, text, held_out) in plain Python."""
    counts = Counter(t for _, text, held in rows if not held for t in tokens(text))
    total = sum(counts.values())
    logs = lambda t: math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    return {i: (len(w := tokens(text)), sum(t in counts for t in w), total, sum(map(logs, w))) for i, text, _ in rows}


def check(got, want):
    assert got.keys() == want.keys()
    for i, (n, known, total, score) in want.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (n, known, total)
        assert math.isclose(got[i].base_score, score, rel_tol=1e-9) and got[i].score < 0


def test_stored_documents_and_held_out_gain(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    got = by_id(scored_documents(spark, folder))
    check(got, base([(i, t, zlib.crc32(str(i).encode()) % 10 == 0) for i, t in rows]))
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_odd_rows(spark):
    texts = [None, "", "a B a", "É é", "new words", "x " * 100_000, "a b a"]
    rows = documents(spark, texts).withColumn("held_out", F.col("doc_id") == 4)
    check(by_id(score_documents(rows)), base([(i, t, i == 4) for i, t in enumerate(texts)]))
    assert score_documents(rows.limit(0)).count() == 0
    assert score_documents(rows.union(rows)).count() == 14
    alone = by_id(score_documents(rows.where("held_out")))[4]
    assert (alone.n_known, alone.train_tokens) == (0, 0) and math.isfinite(alone.score)


def test_probabilities_are_normalised_over_all_words(spark):
    """One-word documents for every known word and one unknown word per ending give the whole distribution."""
    pairs = np.random.default_rng(0).integers(0, 9, (20, 20)) * np.arange(20)
    assert np.allclose((10 ** train(pairs.astype(float))).sum(1), 1)
    words = ["w%03d" % (i * i % 997) for i in range(2000)]
    blocks = scoring.in_blocks(documents(spark, [" ".join(words)]).withColumn("held_out", F.lit(False)), "held_out")
    vocabulary = scoring.count_words(blocks)
    known = vocabulary.by_block.where(f"output >= {scoring.HEAD}").groupBy("output").agg(F.sum(F.col("n") + 0.1).alias("mass")).collect()
    assert known and all(math.isclose((r.mass + 0.1) / vocabulary.masses[r.output], 1) for r in known)


def test_words_that_share_an_output_are_told_apart_by_context(spark):
    """Two equally frequent words with one ending, each always between two frequent words of its own."""
    common = " ".join(f"w{i}" for i in range(scoring.HEAD)) + " "
    texts = [common * 60 + "w1 kiln w2 " * 40 + "w3 moln w4 " * 40] * 5
    asked = ["w1 kiln w2", "w1 moln w2", "w3 moln w4", "w3 kiln w4"]
    rows = documents(spark, texts + asked).withColumn("held_out", F.col("doc_id") >= len(texts))
    got = by_id(score_documents(rows))
    first, swapped, second, swapped_too = (got[len(texts) + i].score for i in range(4))
    assert first > swapped + 0.5 and second > swapped_too + 0.5


def test_intermediate_tables_stay_smaller_than_the_texts(spark, tmp_path, monkeypatch):
    """Made-up texts in which most words are rare and share an output."""
    monkeypatch.setattr(scoring, "work_dir", lambda spark, name: f"{tmp_path}/{name}")
    drawn = (np.random.default_rng(0).pareto(0.4, (300, 600)) * 50).astype(np.int64) % 10**7
    texts = [" ".join(f"part{w}" for w in row) for row in drawn]
    rows = documents(spark, texts).withColumn("held_out", F.col("doc_id") % 10 == 0)
    check(by_id(score_documents(rows)), base([(i, t, i % 10 == 0) for i, t in enumerate(texts)]))
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert stored < 0.9 * sum(map(len, texts))
