import hashlib
import re
from collections import defaultdict

from regimewatch.llm.exact_dedup import DigestIndex, deduplicate, exact_duplicates
from tests.llm.rows import by_id, documents

TEXTS = ["a b", "ab", None, "", " \t\n", "a b", "a  b\n", "x" * 200_000, "x" * 200_000 + " ", "é", "é"]


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, i in g}


def found(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in df.collect()}


def test_made_up_rows(spark):
    assert found(deduplicate(documents(spark, TEXTS))) == expected(list(enumerate(TEXTS)))


def test_stored_documents(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    assert found(exact_duplicates(spark, small)) == expected([tuple(r) for r in rows])


def test_empty_table_and_repeated_rows(spark):
    assert deduplicate(documents(spark, [(1, "a")]).limit(0)).count() == 0
    rows = deduplicate(documents(spark, [(1, "a"), (1, "a"), (None, "a"), (None, None)])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in rows) == [(0, 0, 1), (0, 1, 3), (1, 1, 3), (1, 1, 3)]


def test_one_text_with_most_rows(spark):
    """A third of the rows and more share one text; most other texts occur once."""
    rows = [(i, "copy" if i % 3 else f"text {i}") for i in range(3000)] + [(3000 + i, f"pair {i // 2}") for i in range(40)]
    assert found(deduplicate(documents(spark, rows))) == expected(rows)


def test_later_batches_meet_the_index(spark, scratch):
    index = DigestIndex.open(spark, "texts_seen", f"{scratch}/index", buckets=4)
    first = found(index.add(documents(spark, [(5, "a b"), (6, "c")])))
    again = found(index.add(documents(spark, [(5, "a b"), (6, "c")])))
    assert first == again and index.read().count() == 2
    later = by_id(index.add(documents(spark, [(1, "a   b"), (2, "d")])))
    assert (later[1].keep_id, later[1].kept, later[2].kept) == (5, False, True)
    spark.sql("DROP TABLE texts_seen")
    assert DigestIndex.open(spark, "texts_seen", f"{scratch}/index", buckets=4).read().count() == 3
    spark.sql("DROP TABLE texts_seen")


def test_the_index_is_not_shuffled(spark, scratch):
    index = DigestIndex.open(spark, "texts_planned", f"{scratch}/planned", buckets=8)
    index.add(documents(spark, ["a", "b"])).count()
    new = index.read().groupBy("digest").count().join(index.read().hint("merge"), "digest", "left_anti")
    assert "Exchange" not in new._jdf.queryExecution().executedPlan().toString()
    spark.sql("DROP TABLE texts_planned")
