"""Pack tokenised documents into training sequences: concatenate and cut.

The first pass encodes every document once and stores its ids with its place
within its input split.  Prefix sums over the splits' token totals then turn
places into offsets in one global stream, which is cut into fixed windows.
Only the last window has padding.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.llm.texts import read_table
from regimewatch.session import work_dir

#: Token ids of one sequence; the id that ends each document; bytes of a stored id.
SEQUENCE, END_ID, ID_BYTES = 1024, 0, 4
#: A string that is one token wherever it stands in a text, and its id, the first after the merged ones.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder(dict):
    """Encodes texts with a byte-level BPE vocabulary, remembering strings between single spaces.

    A single space after another character always starts a new piece, so
    the strings between spaces can be encoded one by one and looked up when
    they come again.  Texts with runs of spaces are encoded whole.  The
    stretches around each END_OF_TEXT are encoded as texts of their own.  Ids
    are returned as little-endian unsigned 32-bit integers.
    """

    def __init__(self, ranks_file: str, remembered: int = 800_000):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
        self.bpe = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.remembered = remembered

    def whole(self, text: str) -> bytes:
        return array("I", self.bpe.encode_ordinary(text)).tobytes()

    def __missing__(self, string: str) -> bytes:
        if len(self) >= self.remembered:
            self.clear()
        ids = self[string] = self.whole(" " + string)
        return ids

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return array("I", [END_OF_TEXT_ID]).tobytes().join(map(self.encode, text.split(END_OF_TEXT)))
        if "  " in text or text[-2:].isspace():
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def encoder_of(vocabulary: str) -> Encoder:
    """One encoder per worker process, so that later tasks find the strings of earlier ones."""
    return Encoder(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(split, place, doc_id, ids) for (doc_id, text), written to the shared folder.

    ``place`` counts the tokens before the document within its split.
    """
    end = array("I", [END_ID]).tobytes()
    schema = pa.schema([("split", pa.int32()), ("place", pa.int64()), ("doc_id", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split, place = encoder_of(vocabulary), TaskContext.get().partitionId(), 0
        for batch in batches:
            places, ids = [], []
            for text in batch.column("text"):
                ids.append(encoder.encode(text.as_py() or "") + end)
                places.append(place)
                place += len(ids[-1]) // ID_BYTES
            yield pa.RecordBatch.from_arrays(
                [pa.array([split] * len(ids), pa.int32()), pa.array(places, pa.int64()), batch.column("doc_id"),
                 pa.array(ids, pa.binary())], schema=schema)

    path = work_dir(docs.sparkSession, "token-ids")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "split int, place long, doc_id long, ids binary").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def pack(docs: DataFrame, vocabulary: str, length: int = SEQUENCE) -> DataFrame:
    """Cut the documents of (doc_id, text) into the pieces that fill sequences of ``length`` tokens.

    ``vocabulary`` is the path of a rank file.  Each document ends with the
    end id; a null or empty text is that id alone.  Returns one row per piece:
    doc_id, start (tokens of the document before it), length, ids,
    doc_tokens, sequence_id, and offset in the sequence.  Rows that repeat a
    doc_id are packed each; no documents give no pieces.
    """
    tokens = encode_documents(docs, vocabulary)
    n = F.octet_length("ids") / ID_BYTES
    totals = tokens.groupBy("split").agg(F.sum(n).cast("long").alias("total")).orderBy("split").collect()  # one row per split
    before, bases = 0, []
    for split, total in totals:
        bases.append((split, before))
        before += total
    bases = docs.sparkSession.createDataFrame(bases, "split int, base long")
    first, last = F.col("at"), F.col("at") + F.col("doc_tokens") - 1
    cut = tokens.join(F.broadcast(bases), "split").select(
        "doc_id", "ids", n.cast("long").alias("doc_tokens"), (F.col("base") + F.col("place")).alias("at"),
    ).select("*", F.explode(F.sequence(F.floor(first / length), F.floor(last / length))).alias("sequence_id"))
    start = F.greatest(F.col("sequence_id") * length - first, F.lit(0))
    end = F.least((F.col("sequence_id") + 1) * length - first, F.col("doc_tokens"))
    return cut.select("*", start.alias("start"), (end - start).alias("length")).select(
        "doc_id", "start", "length",
        F.substring("ids", (F.col("start") * ID_BYTES + 1).cast("int"), (F.col("length") * ID_BYTES).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", (F.col("at") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
    )


def sequences(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """The padded sequences: sequence_id, ids (END_ID fills the last one), and the doc_ids in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.concat_ws("", F.transform("parts", lambda p: F.hex(p["ids"])))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.unhex(F.rpad(ids, length * ID_BYTES * 2, "0")).alias("ids"),
        F.transform("parts", lambda p: p["doc_id"]).alias("doc_ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = pack(read_table(spark, data_dir, "documents"), default_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
