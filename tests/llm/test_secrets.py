import hashlib
import math
import re
from collections import Counter

from pyspark.sql import functions as F

from regimewatch.llm.secrets import find_secrets, peak_entropy, secret_report
from tests.llm.rows import by_id, documents

# All credentials here are made up for the tests.
TEXTS = [
    None, "", "token", "password: hunter2hunter2", "Password = 'abc'", 'é API_KEY="0123456789ab" 😀 secret:aaaaaaaaaaaa',
    "password: token: abcdefghijklmnop", "AKIA" + "A1" * 7 + " AKIAAKIA", "AKIA" + "Z" * 13, "f" * 16 + " " + "e" * 15,
    "x" * 100_000 + " token=" + "q" * 50_000, "key aB3xK9mQ2wE7rT5yU1iO8p here", "see internationalization/misunderstanding",
    "123e4567-e89b-12d3-a456-426614174000", "token==abcdefghijk", "deadbeefdeadbeef0123456789abcdef",
]
ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def known(text):
    text = text or ""
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(spans + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_known_forms_against_python(spark):
    got = by_id(find_secrets(documents(spark, TEXTS)))
    for i, text in enumerate(TEXTS):
        assert [tuple(s) for s in got[i].secrets if s.rank < 3] == known(text), text


def test_random_strings_and_the_allow_list(spark):
    got = {i: [s.kind for s in r.secrets] for i, r in by_id(find_secrets(documents(spark, TEXTS))).items()}
    assert got[11] == ["entropy"] and got[12] == [] and got[13] == []


def test_window_entropy_against_python(spark):
    strings = ["a" * 20, "abcdefghijklmnopqrst", "aab" * 9, "0123456789abcdef" * 3, "a" * 30 + "bcdefghijklmnopqrstu"]
    df = spark.createDataFrame([(s,) for s in strings], "s string").select("s", peak_entropy(F.col("s")).alias("h"))
    for s, h in df.collect():
        windows = (Counter(s[i:i + 20]).values() for i in range(len(s) - 19))
        assert math.isclose(h, max(-sum(n / 20 * math.log2(n / 20) for n in w) for w in windows), abs_tol=1e-9)


def test_report_on_stored_documents(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    got = by_id(secret_report(spark, small))
    assert len(got) == len(rows)
    for i, text in rows:
        spans = known(text)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert got[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert set(filter(None, listed.split(","))) <= set(got[i].spans.split(","))


def test_many_matches_in_one_text(spark):
    """More matches than one run measures, and exactly as many; made-up credentials."""
    texts = [("é token=abcdefghijkl%d," * n) % tuple(range(n)) + " deadbeefdeadbeef" * 300 for n in (127, 128, 129, 5000)]
    got = by_id(find_secrets(documents(spark, texts)))
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i].secrets if s.rank < 3] == known(text)


def test_empty_table(spark):
    assert find_secrets(documents(spark, [(1, "a")]).limit(0)).count() == 0
