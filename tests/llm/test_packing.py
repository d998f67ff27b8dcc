import os
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from regimewatch.llm.packing import Encoder, default_vocabulary, pack, packed_documents, sequences
from tests.llm.rows import documents

TEXTS = [None, "", " ", "a  b", "a \n b ", "<|endoftext|> it's", "wort " * 3000, "é😀   x", "x\n "]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


ENCODER = Encoder(default_vocabulary(), remembered=50)


@settings(max_examples=400, deadline=None)
@given(text=st.lists(st.sampled_from([*"ab1é'. \n\t\r 　s<|>", "<|endoftext|>"])).map("".join))
def test_ids_equal_the_tokenizers_own(tokenizer, text):
    assert list(array("I", ENCODER.encode(text))) == tokenizer.encode(text, add_special_tokens=False).ids


def test_end_of_text_is_one_token():
    assert list(array("I", ENCODER.encode("x<|endoftext|>"))) == [87, 50256]


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_pieces_join_to_documents_and_fill_sequences(spark, tokenizer):
    pieces = pack(documents(spark, TEXTS).repartition(3), default_vocabulary()).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        want = ids_of(tokenizer, text)
        assert [x for p in own for x in array("I", p.ids)] == want
        assert all(p.doc_tokens == len(want) and p.length * 4 == len(p.ids) > 0 for p in own)
    check_layout(pieces)


def check_layout(pieces):
    end = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
    assert sorted(end) == list(range(len(end))) and all(end[s] == 1024 for s in range(len(end) - 1))


def test_sequences_hold_the_stream(spark, tokenizer):
    rows = sequences(pack(documents(spark, TEXTS).coalesce(1), default_vocabulary())).orderBy("sequence_id").collect()
    stream = [x for r in rows for x in array("I", r.ids)]
    want = [x for text in TEXTS for x in ids_of(tokenizer, text)]
    assert stream == want + [0] * (-len(want) % 1024)


def test_stored_documents(spark, small):
    pieces = packed_documents(spark, small).collect()
    assert len({p.doc_id for p in pieces}) == 200
    check_layout(pieces)


def test_empty_table(spark):
    assert pack(documents(spark, ["a"]).limit(0), default_vocabulary()).count() == 0
