"""Documents dealt into blocks of bounded size, for work that is packed by block.

Facts about words or passages of all documents are exchanged once per block
instead of once per occurrence, which keeps hot words and hot passages small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes of a block, on average.
BLOCK_BYTES = 8 << 20


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_blocks(docs: DataFrame, *more: str, size: int = BLOCK_BYTES) -> DataFrame:
    """(block, doc_id, text, more columns); rows with one doc_id share a block."""
    blocks = text_bytes(docs) // size + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    return docs.select(block.alias("block"), F.col("doc_id").cast("long"), "text", *more)
