"""Links between the tokens that two tokenizers give the same text.

Byte offsets where tokens of both end cut a text into groups.  The last token
of either kind in a group is linked with that of the other.  Most groups hold
one token of each kind with the same bytes.  An array over the first vocabulary
says which token that is on the other side, so these groups are counted in
vectors as long as the vocabulary.  Only links of other groups are counted as
pairs.  In a linked pair, one token's bytes end with the other's, which bounds
the number of pairs by the two vocabularies, whatever the size of the corpus.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.llm.bpe import byte_letters
from regimewatch.llm.packing import SPLIT
from regimewatch.llm.texts import read_table
from regimewatch.session import work_dir

#: Characters of a text aligned at once, and bytes of groups given out at once.
PART, OUTPUT = 1 << 18, 1 << 22
#: A space between two other characters starts a new token on both sides, so long texts can be cut there.
CUT = re.compile(r"(?<=\S)(?= \S)")
#: How the piece vocabulary writes a space, and a byte without a piece.
SPACE, BYTE = "▁", re.compile("<0x([0-9A-F]{2})>")


class Aligner:
    """Aligns the tokens of A, a byte-level ``tokenizers`` file, and B, a ``sentencepiece`` model.

    A text has a space before it; B puts it there itself.  A link is a 32-bit
    code: the A id for two tokens with the same bytes, otherwise the place of
    the pair in ``pairs``, counted from the end of vocabulary A.
    """

    def __init__(self, file_a: str, file_b: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        letters = byte_letters()
        with open(file_a, encoding="utf-8") as lines:
            ranks = {bytes(map(letters.__getitem__, word)): i for word, i in json.load(lines)["model"]["vocab"].items()}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=file_b)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for word, i in ranks.items():
            self.bytes_a[i] = word
        self.bytes_b = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.length_a, self.length_b = (np.array([*map(len, words)]) for words in (self.bytes_a, self.bytes_b))
        # Where a character has a piece beside that of its byte, the later one is its own.
        twin = {word: b for b, word in enumerate(self.bytes_b) if word}
        self.same = np.array([twin.get(word, -1) for word in self.bytes_a])
        self.pairs = self._pairs()
        # Each id as it stands within a group and at the end of its side of a group.
        self.written = [f"{i}{end}" for size, ends in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;"))
                        for i in range(size) for end in ends]

    def _piece(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        byte = BYTE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace(SPACE, " ").encode()

    def _pairs(self) -> np.ndarray:
        """All a * (size of B) + b, in order, of which one's bytes end with the other's, without those in ``same``."""
        holders: tuple[dict[bytes, list[int]], ...] = {}, {}
        for held, words in zip(holders, (self.bytes_a, self.bytes_b)):
            for i, word in enumerate(words):
                held.setdefault(word, []).append(i)
        found = set()
        for a, word in enumerate(self.bytes_a):
            found.update((a, b) for k in range(len(word)) for b in holders[1].get(word[k:], ()))
        for b, word in enumerate(self.bytes_b):
            found.update((a, b) for k in range(len(word)) for a in holders[0].get(word[k:], ()))
        return np.array(sorted(a * len(self.bytes_b) + b for a, b in found if self.same[a] != b), np.int64)

    def _part(self, text: str) -> tuple[int, int, str, np.ndarray] | None:
        ids_a, ids_b = self.a.encode_ordinary(text), self.b.encode(text[1:])
        if b"".join(map(self.bytes_b.__getitem__, ids_b)) != text.encode():
            return None
        ids_a, ids_b = np.array(ids_a), np.array(ids_b)
        end_a, end_b = np.cumsum(self.length_a[ids_a]), np.cumsum(self.length_b[ids_b])
        at = np.searchsorted(end_b, end_a)
        last_a, last_b = end_b[at] == end_a, np.zeros(len(ids_b), bool)
        last_b[at[last_a]] = True
        # Every group's A tokens are written before its B tokens.
        upto_a, upto_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.r_[0, upto_b][np.cumsum(last_a) - last_a]] = 2 * ids_a + last_a
        order[np.arange(len(ids_b)) + upto_a[np.cumsum(last_b) - last_b]] = 2 * (len(self.bytes_a) + ids_b) + last_b
        a, b = ids_a[last_a], ids_b[last_b]
        place = np.searchsorted(self.pairs, a * len(self.bytes_b) + b)
        links = np.where(self.same[a] == b, a, len(self.bytes_a) + place)
        return len(ids_a), len(ids_b), "".join(map(self.written.__getitem__, order.tolist())), links.astype(np.int32)

    def align(self, text: str) -> tuple[int, int, str, bytes]:
        """(tokens A, tokens B, groups, links); no tokens if the text is empty or the vocabulary B loses bytes of it."""
        text, parts, start = " " + text, [], 0
        while start < len(text) > 1:
            cut = CUT.search(text, start + PART)
            end = cut.start() if cut else len(text)
            parts.append(self._part(text[start:end]))
            if parts[-1] is None:
                break
            start = end
        if not parts or parts[-1] is None:
            return 0, 0, "", b""
        a, b, groups, links = zip(*parts)
        return sum(a), sum(b), "".join(groups)[:-1], np.concatenate(links).tobytes()


@lru_cache(maxsize=1)
def aligner_of(file_a: str, file_b: str) -> Aligner:
    """One aligner per worker process, so that later tasks find the strings of earlier ones."""
    return Aligner(file_a, file_b)


def align(docs: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """(doc_id, n_a, n_b, groups, links) for every row of (doc_id, text).

    ``groups`` lists the token ids group by group, as ``a1,a2|b1;a3|b2,b3``.
    ``links`` has one code of ``Aligner`` per group.  Null and empty texts,
    and those that a vocabulary cannot give back, have no tokens.
    """
    names = ["doc_id", "n_a", "n_b", "groups", "links"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(file_a, file_b)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary())):
                rows.append((doc_id.as_py(), *aligner.align((text.as_py() or b"").decode("utf-8", "replace"))))
                size += len(rows[-1][3])
                if size >= OUTPUT:
                    yield table(rows)
                    rows, size = [], 0
            yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()
        columns = zip(*rows) if rows else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_a long, n_b long, groups string, links binary")


def link_counts(aligned: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """(code, a, b, n): how often each pair of tokens is linked in all rows of ``aligned``.

    Every task counts the links of equal tokens in one vector as long as
    vocabulary A, and the other links as pairs, before anything is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(file_a, file_b)
        equal, others = np.zeros(len(aligner.bytes_a), np.int64), np.zeros(len(aligner.pairs), np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("links").to_pylist()), np.int32)
            equal += np.bincount(codes[codes < len(equal)], minlength=len(equal))
            others += np.bincount(codes[codes >= len(equal)] - len(equal), minlength=len(others))
        a, k = np.flatnonzero(equal), np.flatnonzero(others)
        left, right = np.divmod(aligner.pairs[k], len(aligner.bytes_b))
        columns = np.r_[a, k + len(equal)], np.r_[a, left], np.r_[aligner.same[a], right], np.r_[equal[a], others[k]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["code", "a", "b", "n"])

    return aligned.select("links").mapInArrow(count, "code long, a long, b long, n long").groupBy("code", "a", "b").agg(
        F.sum("n").alias("n"))


def weigh(aligned: DataFrame, file_a: str, file_b: str) -> DataFrame:
    """The stored rows of ``aligned`` with n_groups, n_links, n_best and count_sum instead of their links.

    ``count_sum`` adds up how often each link's pair is linked in all rows;
    ``n_best`` counts the links to the A token most often linked with the B token.
    """
    counts = link_counts(aligned, file_a, file_b).toPandas()  # bounded by the vocabularies
    total = np.zeros(int(counts.code.max()) + 1 if len(counts) else 1, np.int64)
    best = np.zeros(len(total), bool)
    total[counts.code] = counts.n
    best[counts.code] = counts.n == counts.groupby("b").n.transform("max")
    shared = aligned.sparkSession.sparkContext.broadcast((total, best))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, best = shared.value
        for batch in batches:
            codes = [np.frombuffer(links.as_py(), np.int32) for links in batch.column("links")]
            sums = ([len(c) for c in codes], [int(best[c].sum()) for c in codes], [int(total[c].sum()) for c in codes])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array(s, pa.int64()) for s in (sums[0], *sums))],
                                             [*batch.schema.names[:-1], "n_groups", "n_links", "n_best", "count_sum"])

    kept = aligned.select(*(c for c in aligned.columns if c != "links"), "links")
    return kept.mapInArrow(add, kept.drop("links").selectExpr(
        "*", *(f"0L {name}" for name in ("n_groups", "n_links", "n_best", "count_sum"))).schema)


def default_vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies fit together in every document, weighed by counts over all documents."""
    files, path = default_vocabularies(), work_dir(spark, "token-links")
    found = align(read_table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    found.withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(path)
    return weigh(spark.read.parquet(path), *files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
