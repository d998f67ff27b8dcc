"""Byte-level BPE as a streaming transducer.

A text comes in parts.  Token ids are given out as soon as no further text can
change them, so only a short end of the text is held back, however long it is.
Within one stretch of letters (or digits, signs, white space) the merge list
itself says how many further bytes can matter: its lookahead.  Ids are
decoded the same way, holding back at most an unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
import sys
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.llm.texts import read_table

#: Characters of a part of a text, bytes merged at once beside the lookahead, bytes of ids given out at once.
PART, BLOCK, OUTPUT = 1 << 16, 1 << 9, 1 << 22
#: Pieces up to this length are remembered, so many at most.
SHORT, REMEMBERED = 48, 600_000
#: Contractions that are pieces of their own.
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


def lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes after a token can change it, at most.

    Take a text and a longer one that begins with it.  Merging both in order
    of rank, their tokens differ only from some boundary on.  A merge moves it
    back by its left token if it joins the tokens on both sides of it.  The
    next merge to do so has a right token that begins with that left token.
    The longest such chain bounds how far a difference can spread.
    """
    begins: dict[bytes, bytes] = {}
    reach: dict[bytes, int] = {}
    for left, right in merges:
        far, start = 0, right
        while start is not None:
            far, start = max(far, reach.get(start, 0)), begins.get(start)
        reach[left] = max(reach.get(left, 0), far + len(left))
        begins[left + right] = left
    return max(reach.values(), default=0)


def _newer_letters(splitter) -> str:
    """Ranges of letters and digits that the tokenizer library takes for signs, since its Unicode version is older."""
    import regex

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    new = [ord(c) for c in regex.findall(r"[\p{L}\p{N}]", every)
           if unicodedata.category(c) == "Cn" and len(splitter.pre_tokenize_str(f"a{c}1{c}")) == 4]
    starts, ends = sorted({*new} - {c + 1 for c in new}), sorted({*new} - {c - 1 for c in new})
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends))


class Vocabulary(dict):
    """A byte-level BPE vocabulary of a ``tokenizers`` file; maps short pieces of text to their ids.

    Ids are little-endian unsigned 32-bit integers in one byte string.
    """

    def __init__(self, file: str):
        import regex
        from tokenizers import pre_tokenizers

        with open(file, encoding="utf-8") as lines:
            spec = json.load(lines)
        letters = byte_letters()
        as_bytes = lambda word: bytes(map(letters.__getitem__, word))
        ids = {as_bytes(word): i for word, i in spec["model"]["vocab"].items()}
        merges = [tuple(map(as_bytes, m if isinstance(m, list) else m.split(" "))) for m in spec["model"]["merges"]]
        self.letter_ids = [ids[bytes([b])] for b in range(256)]
        self.rank = {(ids[left], ids[right]): k for k, (left, right) in enumerate(merges)}
        self.merged = [ids[left + right] for left, right in merges]
        self.lookahead = lookahead(merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: word for word, i in ids.items()} | {i: s.encode() for s, i in self.special.items()}
        new = _newer_letters(pre_tokenizers.ByteLevel(add_prefix_space=False))
        runs = [rf"[\p{{L}}--[{new}]]+", rf"[\p{{N}}--[{new}]]+", rf"[[^\s\p{{L}}\p{{N}}]||[{new}]]+"] if new else [
            r"\p{L}+", r"\p{N}+", r"[^\s\p{L}\p{N}]+"]
        blank = r"\s+(?!\S)"
        self.pieces = regex.compile(f"(?V1){CONTRACTIONS}|{'|'.join(' ?' + r for r in runs)}|{blank}|\\s+")
        self.runs = [regex.compile(f"(?V1){r}") for r in (*runs, blank)]
        self.cuts = regex.compile("|".join(f"({regex.escape(s)})" for s in self.special) or "(?!)")
        #: Characters at the end of a text that may turn out to belong to other pieces.
        self.unsettled = max(map(len, self.special), default=0) + 4

    def merge(self, data: bytes) -> tuple[list[int], list[int]]:
        """The ids of a stretch of bytes and where each token ends, lowest rank first, then leftmost."""
        ids: list[int | None] = [self.letter_ids[b] for b in data]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [(self.rank[pair], i, pair) for i, pair in enumerate(pairwise(ids)) if pair in self.rank]
        heapify(waiting)
        while waiting:
            rank, i, pair = heappop(waiting)
            j = after[i]
            if j == n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = self.merged[rank], None, after[j]
            if after[j] < n:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n:
                    pair = ids[k], ids[after[k]]
                    if pair in self.rank:
                        heappush(waiting, (self.rank[pair], k, pair))
        found = [i for i in range(n) if ids[i] is not None]
        return [ids[i] for i in found], [after[i] for i in found]

    def merge_short(self, data: bytes) -> list[int]:
        """The ids of a few bytes, as ``merge`` finds them; faster there, but slow for many bytes."""
        ids = [self.letter_ids[b] for b in data]
        rank, none = self.rank.get, len(self.merged)
        ranks = [rank(pair, none) for pair in pairwise(ids)]
        while ranks and (low := min(ranks)) < none:
            i = ranks.index(low)
            ids[i] = self.merged[low]
            del ids[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
        return ids

    def settle(self, data: bytes, last: bool) -> tuple[bytes, bytes]:
        """The ids that bytes after ``data`` cannot change, and the bytes that they leave over."""
        out = array("I")
        while len(data) >= BLOCK + self.lookahead:
            ids, ends = self.merge(data[:BLOCK + self.lookahead])
            sure = bisect_right(ends, BLOCK)
            out.extend(ids[:sure])
            data = data[ends[sure - 1]:]
        if last:
            out.extend(self.merge(data)[0])
            data = b""
        return out.tobytes(), data

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > SHORT:
            return self.settle(piece.encode(), True)[0]
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = array("I", self.merge_short(piece.encode())).tobytes()
        return ids


@lru_cache(maxsize=1)
def vocabulary_of(file: str) -> Vocabulary:
    """One vocabulary per worker process, so that later tasks find the pieces of earlier ones."""
    return Vocabulary(file)


class Encoding:
    """Encodes one text that comes in parts."""

    def __init__(self, vocabulary: Vocabulary):
        self.of, self.text = vocabulary, ""
        #: A piece too long to wait for: what its characters are, and its bytes without settled ids.
        self.run, self.data = None, b""

    def feed(self, part: str) -> bytes:
        """The ids that are settled now."""
        text = self.text + part
        out = []
        while found := self.of.cuts.search(text):
            out += self._pieces(text[:found.start()], True), array("I", [self.of.special[found[0]]]).tobytes()
            text = text[found.end():]
        return b"".join([*out, self._pieces(text, False)])

    def end(self) -> bytes:
        """The remaining ids."""
        return self._pieces(self.text, True)

    def _pieces(self, text: str, last: bool) -> bytes:
        held = 0 if last else self.of.unsettled
        out = b""
        if self.run:
            found = self.run.match(text)
            end = found.end() if found else 0
            closed = end <= len(text) - held
            end = end if closed else max(0, len(text) - held)
            out, self.data = self.of.settle(self.data + text[:end].encode(), closed)
            text = text[end:]
            if not closed:
                self.text = text
                return out
            self.run = None
        pieces, left = self.of.pieces.findall(text), 0
        while pieces and left < held:
            left += len(pieces.pop())
        self.text = text[len(text) - left:]
        out += b"".join(map(self.of.__getitem__, pieces))
        if left > held + PART:
            sure, self.text = self.text[:-held], self.text[-held:]
            self.run = next(r for r in self.of.runs if r.match(sure[-1]))
            ids, self.data = self.of.settle(sure.encode(), False)
            out += ids
        return out


class Decoding:
    """Turns token ids that come in parts into text; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self, vocabulary: Vocabulary):
        self.bytes_of = vocabulary.bytes_of
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: bytes) -> str:
        """The characters that are complete now; ids outside the vocabulary have none."""
        return self.characters.decode(b"".join([self.bytes_of.get(i, b"") for i in array("I", ids)]))

    def end(self) -> str:
        return self.characters.decode(b"", True)


def _in_parts(machine: Encoding | Decoding, value, size: int):
    return [*(machine.feed(value[at:at + size]) for at in range(0, len(value), size)), machine.end()]


def _batches(batch: pa.RecordBatch, column: str, convert, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The batch with a column converted, cut where the new values add up to OUTPUT bytes."""
    at = batch.schema.get_field_index(column)
    schema = batch.schema.set(at, pa.field(column, kind))
    values, size, start = [], 0, 0
    for row, value in enumerate(batch.column(column).cast(pa.binary()), 1):
        values.append(convert(value.as_py() or b""))
        size += len(values[-1])
        if size >= OUTPUT or row == batch.num_rows:
            columns = [c.slice(start, row - start) for c in batch.columns]
            columns[at] = pa.array(values, kind)
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
            values, size, start = [], 0, row


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids) for every row of (doc_id, text), by the ``tokenizers`` file ``vocabulary``.

    Strings of special tokens in a text become these tokens; no others are
    added.  A null or empty text has no ids.  Rows that repeat a doc_id, or
    have none, are encoded each.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary_of(vocabulary)
        for batch in batches:
            yield from _batches(batch, "ids", lambda text: b"".join(_in_parts(
                Encoding(words), text.decode("utf-8", "replace"), PART)), pa.binary())

    return docs.select("doc_id", F.col("text").alias("ids")).mapInArrow(convert, docs.select(
        "doc_id", F.lit(b"").alias("ids")).schema)


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of (ids, more columns) with the column ``text`` that the ids stand for; null ids give an empty text."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary_of(vocabulary)
        for batch in batches:
            yield from _batches(batch, "text", lambda ids: "".join(_in_parts(Decoding(words), ids, 4 * PART)), pa.string())

    rows = tokens.withColumn("text", F.col("ids"))
    return rows.mapInArrow(convert, tokens.withColumn("text", F.lit("")).schema)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def recoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    both = decode(encode(docs, default_vocabulary()), default_vocabulary())
    return both.select("doc_id", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
