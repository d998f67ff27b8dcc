import hashlib
import random

import pytest

from regimewatch.llm import passages
from regimewatch.llm.passages import DEPTH, documents_without_repeats, remove_repeats
from tests.llm.rows import documents


def expected(rows):
    """(n_bytes, n_removed, n_spans, kept) per document by a set of all passages seen so far."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - DEPTH + 1):
            passage = data[s:s + DEPTH]
            if passage in seen:
                gone[s:s + DEPTH] = b"\1" * DEPTH
            seen.add(passage)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), kept)
    return out


def found(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, line = prose(60), prose(22)
    rows = [None, "", "short", shared, "x" + shared, shared[:99], shared[:100], "é" * 300, "ab" * 200, "ab" * 200, "a" * 99, "a" * 5000]
    for _ in range(40):
        cut = rng.randint(0, 150)
        rows.append(prose(rng.randint(0, 60)) + shared[cut:cut + rng.randint(50, 250)] + prose(30) + line + prose(3))
    return rows


def test_made_up_rows(spark, texts, monkeypatch):
    assert found(remove_repeats(documents(spark, texts))) == expected(list(enumerate(texts)))


def test_many_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(passages, "in_blocks", lambda docs: in_small_blocks(docs))
    assert found(remove_repeats(documents(spark, texts))) == expected(list(enumerate(texts)))


def in_small_blocks(docs):
    from regimewatch.llm.blocks import in_blocks

    return in_blocks(docs, size=1000)


def test_hot_digits(texts, monkeypatch):
    """Sending hot pieces suffix by suffix marks the same spans; run in this process, block by block."""
    import pyarrow as pa
    import pyarrow.compute

    def run(hot):
        monkeypatch.setattr(passages, "HOT_PIECES", hot)
        blocks = [pa.table({"doc_id": list(range(b, len(texts), 3)), "text": pa.array(texts[b::3], pa.string())}) for b in range(3)]
        keys = [(pa.scalar(b),) for b in range(3)]
        by = lambda tables, column: {k: t.filter(pa.compute.equal(t[column], k)) for t in [pa.concat_tables(tables)]
                                     for k in pa.compute.unique(t[column]).to_pylist()}
        digits = by([passages._report(5)(k, b) for k, b in zip(keys, blocks)], "part")
        digits = by([passages._repeated((pa.scalar(p),), t) for p, t in digits.items()], "block")
        pieces = by([passages._send(5)(k, b, digits[i]) for i, (k, b) in enumerate(zip(keys, blocks))], "part")
        spans = by([passages._sort((pa.scalar(p),), t) for p, t in pieces.items()], "block")
        rows = pa.concat_tables([passages._remove(k, b, spans[i]) for i, (k, b) in enumerate(zip(keys, blocks))]).to_pylist()
        return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept"]) for r in rows}


    want = expected(list(enumerate(texts)))
    assert run(10 ** 9) == want and run(0) == want


def test_stored_documents(spark, small):
    rows = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    want = {i: (n, gone, spans, hashlib.sha256(kept).hexdigest()) for i, (n, gone, spans, kept) in expected(rows).items()}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in documents_without_repeats(spark, small).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 0


def test_repeated_rows_and_empty_table(spark):
    text = "a passage that repeats itself in two rows with one id " * 2
    rows = documents(spark, [(1, text), (1, text), (None, text), (None, None)])
    assert sorted(r.n_removed for r in remove_repeats(rows).collect()) == [0, 0, len(text), len(text)]
    assert remove_repeats(rows.limit(0)).count() == 0
