import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from regimewatch.llm import alignment
from tests.llm.rows import by_id, documents


def expected(texts, aligner, library):
    """Per text (n_a, n_b, groups, links, links to the best A token, sum of counts), from whole texts and all byte offsets."""
    found = {}
    for i, text in texts.items():
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = aligner.b.encode(text) if text else []
        ends = []
        for ids, words in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
            at, end = {}, 0
            for k, token in enumerate(ids):
                end += len(words[token])
                at[end] = k
            ends.append(at)
        if b"".join(aligner.bytes_a[t] for t in a) != (" " + text).encode() or b"".join(aligner.bytes_b[t] for t in b) != (" " + text).encode():
            a, b, ends = [], [], [{}, {}]
        groups, links, last = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            i_a, i_b = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, a[last[0]:i_a])) + "|" + ",".join(map(str, b[last[1]:i_b])))
            links.append((a[i_a - 1], b[i_b - 1]))
            last = i_a, i_b
        found[i] = len(a), len(b), ";".join(groups), links
    counts = Counter(link for *_, links in found.values() for link in links)
    most = {}
    for (a, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return {i: (n_a, n_b, g, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
            for i, (n_a, n_b, g, links) in found.items()}


@pytest.fixture(scope="module")
def aligner():
    return alignment.aligner_of(*alignment.default_vocabularies())


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(alignment.default_vocabularies()[0])
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_odd_texts(spark, aligner, library, scratch):
    files = alignment.default_vocabularies()
    texts = [None, "", " ", "  two  spaces ", "a\n b\t c\r\n", "</s> and <|endoftext|> are text", "a ▁ b", "tokenization 12345", "naïve 漢字 \U0001f600",
             "\0 zero", "\xa0 x\x1c y", "unbroken" * 9000, "of the " * 50_000, "it's  'tis", (20, "the same"), (20, "the same")]
    docs = documents(spark, texts)
    alignment.align(docs, *files).write.parquet(f"{scratch}/links")
    rows = alignment.weigh(spark.read.parquet(f"{scratch}/links"), *files).collect()
    plain = {k: (t[1] if isinstance(t, tuple) else t) or "" for k, t in enumerate(texts)}
    want = sorted((20 if k >= 14 else k, *w) for k, w in expected(plain, aligner, library).items())
    assert sorted((r.doc_id, r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in rows) == want
    assert all(r.n_groups == r.n_links for r in rows) and {r.doc_id for r in rows if not r.n_a} == {0, 1, 6}


def test_no_documents(spark, scratch):
    files = alignment.default_vocabularies()
    alignment.align(documents(spark, ["a"]).limit(0), *files).write.parquet(f"{scratch}/links")
    assert alignment.weigh(spark.read.parquet(f"{scratch}/links"), *files).count() == 0


def test_stored_documents(spark, data_root, aligner, library):
    folder = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    found = by_id(alignment.aligned_documents(spark, folder))
    for i, (n_a, n_b, groups, links, best, total) in expected(texts, aligner, library).items():
        digest = hashlib.sha256(groups.encode()).hexdigest() if n_a else ""
        assert tuple(found[i]) == (i, n_a, n_b, links, links, best, total, digest)
    assert found.keys() == texts.keys()
