"""Remove passages that repeat, by a depth-limited radix sort of suffixes.

Suffixes are ordered only through their first ``DEPTH`` bytes.  The most
significant digit deals them out over the cluster: it is the smallest hash of
any n-gram among those bytes, so equal beginnings meet, and neighbouring
suffixes mostly share a digit and travel as one piece of text.  Suffixes whose
digit is unique are done after this pass and are never sent.  Within a digit,
further passes sort by eight bytes at a time and drop every suffix that has
become unique.  The groups left at the end are exactly the repeated passages.

1. Each block of documents reports the digits of its suffixes, with a hash of
   the piece of text they come in.
2. Digits found more than once go back to the blocks that have them.
3. Blocks send the pieces with these digits, equal pieces once.  The text goes
   along only if pieces with this digit differ.
4. Pieces are sorted; all but the first suffix of each group are repeats.
5. Each block removes the bytes that repeats cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.llm.blocks import in_blocks, text_bytes
from regimewatch.llm.hashing import MIX as _MIX
from regimewatch.llm.hashing import stretch_hashes
from regimewatch.llm.texts import read_table, shuffle_width

#: Bytes of a passage; bytes of the hashed n-grams (a power of two); most suffixes in one piece.
DEPTH, GRAM, RUN = 100, 64, 64
#: Digits with more pieces than this are dealt further, by the whole beginning of each suffix.
HOT_PIECES = 20_000
#: Text bytes for each part of the digits, so that a part stays small however much text there is.
PART_BYTES = 8 << 20
#: Suffixes sorted at once.
SORTED_AT_ONCE = 1 << 19

#: Marks, in a number of pieces, a digit whose pieces are all equal.
EQUAL = np.uint32(1 << 31)
DIGITS = "block int, part int, digit binary, piece binary, n binary"
PIECES = "part int, block int, digit long, doc long, start long, n int, text binary"
SPANS = "block int, doc long, start long, end long"


def _hash(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` bytes, a power of two, by doubling."""
    h, done = data.astype(np.uint64) + np.uint64(1), 1
    while done < width:
        h = (h[:-done] * (_MIX + np.uint64(2 * done))) ^ (h[done:] + (h[:-done] >> np.uint64(29)))
        done *= 2
    h *= _MIX
    return h ^ (h >> np.uint64(32))


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    return np.minimum(x[:len(x) - (width - done)], x[width - done:])


def _runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(digit, start, number of suffixes) for runs of suffixes of one text that share a digit.

    Last come the digits whose n-gram recurs within a run: only then can two
    suffixes of that run begin alike.
    """
    if len(data) < DEPTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = _hash(data, GRAM)
    digit = _smallest(grams, DEPTH - GRAM + 1)
    recurs = digit[:-1][(digit[1:] == digit[:-1]) & (digit[:-1] == grams[:len(digit) - 1])]
    edges = np.flatnonzero(np.r_[True, digit[1:] != digit[:-1], True])
    starts, sizes = edges[:-1], np.diff(edges)
    if sizes.max() > RUN:  # periodic text
        parts = -(-sizes // RUN)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, sizes = np.repeat(starts, parts) + nth * RUN, np.minimum(np.repeat(sizes, parts) - nth * RUN, RUN)
    return digit[starts], starts, sizes, recurs


def _keys(digit: np.ndarray, parts: int) -> np.ndarray:
    """Digits as the part they are dealt to and 32 further bits; digits that fall together only cost work."""
    return ((digit % np.uint64(parts)) << np.uint64(32)) | (digit >> np.uint64(32))


def _alike(pieces: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The common value of each stretch of an array, or 0 where values differ."""
    low, high = np.minimum.reduceat(pieces, first), np.maximum.reduceat(pieces, first)
    return np.where(low == high, low, np.uint64(0))


def _ordered(block: pa.Table) -> Iterator[tuple[int, int, bytes]]:
    """The rows of a block as (doc, offset, text) in the order that decides which passage comes first.

    Rows that repeat a doc_id count as one document, with offsets that go on
    but no passage across their border.  A null doc_id comes first.
    """
    ids, texts = block["doc_id"].to_pylist(), block["text"].cast(pa.binary()).to_pylist()
    last, offset = None, 0
    for i, text in sorted(((-(1 << 63) if i is None else i), t or b"") for i, t in zip(ids, texts)):
        offset = offset if i == last else 0
        yield i, offset, text
        last, offset = i, offset + len(text)


def _merged(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unions of spans that touch or overlap."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.r_[True, start[1:] > end[:-1]]
    return start[new], end[np.r_[np.flatnonzero(new)[1:] - 1, len(end) - 1]]


def _report(parts: int):
    def report(key: tuple, block: pa.Table) -> pa.Table:
        digits, pieces = [], []
        for _, _, text in _ordered(block):
            data = np.frombuffer(text, np.uint8)
            digit, start, size, recurs = _runs(data)
            digits += [digit, recurs]
            pieces += [stretch_hashes(data, start, start + size + DEPTH - 1), np.zeros(len(recurs), np.uint64)]
        every = _keys(np.concatenate(digits), parts)
        order = np.argsort(every)
        every = every[order]
        first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]]) if len(every) else np.zeros(0, np.int64)
        n = np.diff(np.r_[first, len(every)]).astype(np.uint32)
        piece = _alike(np.concatenate(pieces)[order], first) if len(every) else np.zeros(0, np.uint64)
        part, digit = (every[first] >> np.uint64(32)).astype(np.int32), every[first].astype(np.uint32)
        edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else [0]
        cuts = list(zip(edges[:-1], edges[1:]))
        return pa.table([pa.array([key[0].as_py()] * len(cuts), pa.int32()), pa.array([int(part[a]) for a, _ in cuts], pa.int32()),
                         *(pa.array([x[a:b].tobytes() for a, b in cuts], pa.binary()) for x in (digit, piece, n))],
                        ["block", "part", "digit", "piece", "n"])
    return report


def _repeated(key: tuple, reports: pa.Table) -> pa.Table:
    """For each block, its digits that are not unique, with their number of pieces and whether these are all equal."""
    digits = [np.frombuffer(d, np.uint32) for d in reports["digit"].to_pylist()]
    every = np.concatenate(digits)
    order = np.argsort(every, kind="stable")
    new = np.r_[True, every[order][1:] != every[order][:-1]]
    first, at = np.flatnonzero(new), np.empty(len(every), np.int64)
    at[order] = np.cumsum(new) - 1
    n = np.frombuffer(b"".join(reports["n"].to_pylist()), np.uint32)[order]
    total = np.minimum(np.add.reduceat(n.astype(np.int64), first), (1 << 31) - 1).astype(np.uint32)
    alike = _alike(np.frombuffer(b"".join(reports["piece"].to_pylist()), np.uint64)[order], first) > 0
    total = np.split(np.where(alike & (total > 1), total | EQUAL, total)[at], np.cumsum([len(d) for d in digits])[:-1])
    kept = [n > 1 for n in total]
    return pa.table([reports["block"], reports["part"], pa.array([d[k].tobytes() for d, k in zip(digits, kept)], pa.binary()),
                     pa.array([b""] * len(digits), pa.binary()),
                     pa.array([n[k].tobytes() for n, k in zip(total, kept)], pa.binary())], ["block", "part", "digit", "piece", "n"])


def _send(parts: int):
    def send(key: tuple, block: pa.Table, digits: pa.Table) -> pa.Table:
        """Pieces with repeated digits, equal ones once; spans of the others, which are repeats, go back to this block."""
        own = key[0].as_py()
        digit = np.concatenate([np.zeros(0, np.uint64), *(
            np.frombuffer(d, np.uint32) | np.uint64(p << 32) for p, d in zip(digits["part"].to_pylist(), digits["digit"].to_pylist()))])
        order = np.argsort(digit)
        digit, n = digit[order], np.frombuffer(b"".join(digits["n"].to_pylist()), np.uint32)[order]
        rows: list[tuple] = []
        seen: set[bytes] = set()
        for doc, offset, text in _ordered(block) if len(digit) else ():
            mine, starts, sizes, _ = _runs(np.frombuffer(text, np.uint8))
            mine = _keys(mine, parts)
            at = np.minimum(np.searchsorted(digit, mine), len(digit) - 1)
            hit = np.flatnonzero(digit[at] == mine)
            again = []
            for d, s, size, pieces in zip(mine[hit].view(np.int64).tolist(), starts[hit].tolist(), sizes[hit].tolist(), n[at[hit]].tolist()):
                equal = pieces >= EQUAL
                hot = not equal and pieces > HOT_PIECES
                for a, b in [(w, w + 1) for w in range(s, s + size)] if hot else [(s, s + size)]:
                    piece = text[a:b + DEPTH - 1]
                    if piece in seen:
                        again.append((a, b + DEPTH - 1))
                    else:
                        seen.add(piece)
                        rows.append((hash_of(piece) % parts if hot else d >> 32, own, d, doc, offset + a, b - a, None if equal else piece))
            if again:
                spans = _merged(*np.array(again).T)
                rows += [(-1 - own, own, 0, doc, offset + a, b - a, None) for a, b in zip(*(x.tolist() for x in spans))]
        columns = list(zip(*rows)) or [()] * 7
        types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["part", "block", "digit", "doc", "start", "n", "text"])

    def hash_of(piece: bytes) -> int:
        return int(_hash(np.frombuffer(piece[-64:], np.uint8), 64)[0])

    return send


def repeats(group: np.ndarray, text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Mark suffixes whose first DEPTH bytes occur in an earlier suffix of their group.

    ``at`` are the places of the suffixes in ``text``, in order of age.  Each
    pass sorts the suffixes still in question by group and the next eight
    bytes; those without a partner leave.
    """
    words = text.astype(np.uint64)
    for step in (1, 2, 4):
        words = (words[:-step] << np.uint64(8 * step)) | words[step:]
    alive = np.arange(len(at))
    for depth in [*range(0, DEPTH - 8, 8), DEPTH - 8]:
        digit = words[at[alive] + depth]
        order = np.lexsort((digit, group))
        digit, group, alive = digit[order], group[order], alive[order]
        new = np.r_[True, (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])] if len(alive) else np.zeros(0, bool)
        partner = ~(new & np.r_[new[1:], True]) if len(alive) else new
        group, alive = np.cumsum(new)[partner], alive[partner]
    first = np.full(int(group.max()) + 1 if len(group) else 0, len(at))
    np.minimum.at(first, group, alive)
    found = np.zeros(len(at), bool)
    found[alive[first[group] != alive]] = True
    return found


def _sort(key: tuple, pieces: pa.Table) -> pa.Table:
    """The spans of repeats among the pieces of one part; spans already known pass through."""
    block, doc, start, n = (pieces[c].to_numpy() for c in ("block", "doc", "start", "n"))
    if key[0].as_py() < 0:
        return pa.table([pa.array(block), pa.array(doc), pa.array(start), pa.array(start + n)], ["block", "doc", "start", "end"])
    digit, texts = pieces["digit"].to_numpy(), pieces["text"].to_pylist()
    out: list[tuple[np.ndarray, ...]] = []
    order = np.lexsort((start, doc, digit))
    seen: set[bytes] = set()
    chosen: list[int] = []
    again: list[int] = []
    waiting = 0

    def flush() -> None:
        rows = np.array(chosen)
        size, lengths = n[rows], n[rows] + DEPTH - 1
        base = np.cumsum(lengths) - lengths
        row = np.repeat(np.arange(len(rows)), size)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        found = repeats(digit[rows][row], np.frombuffer(b"".join(texts[r] for r in chosen), np.uint8), base[row] + nth)
        hit = np.flatnonzero(found)
        if len(hit):
            new = np.r_[True, (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)]
            last = np.r_[np.flatnonzero(new)[1:] - 1, len(hit) - 1]
            a, b = hit[new], hit[last]
            r = rows[row[a]]
            out.append((block[r], doc[r], start[r] + nth[a], start[r] + nth[b] + DEPTH))

    edges = np.flatnonzero(np.r_[True, np.diff(digit[order]) != 0, True])
    for a, b in zip(edges[:-1], edges[1:]):
        rows = order[a:b].tolist()
        seen.clear()
        fresh = []
        for r in rows:
            if texts[r] in seen:
                again.append(r)
            else:
                seen.add(texts[r])
                fresh.append(r)
        if len(fresh) == 1:
            text, size = texts[fresh[0]], int(n[fresh[0]])
            if text is None or text.find(text[size - 1:DEPTH], size) < 0:  # what all its suffixes share occurs once: none repeats another
                continue
        chosen += fresh
        waiting += int(n[fresh].sum())
        if waiting >= SORTED_AT_ONCE:
            flush()
            chosen, waiting = [], 0
    if chosen:
        flush()
    r = np.array(again, np.int64)
    out.append((block[r], doc[r], start[r], start[r] + n[r] + DEPTH - 1))
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*out)], ["block", "doc", "start", "end"])


def _remove(key: tuple, block: pa.Table, spans: pa.Table) -> pa.Table:
    """Cut the spans out of a block's texts."""
    doc, start, end = (spans[c].to_numpy() for c in ("doc", "start", "end"))
    order = np.argsort(doc, kind="stable")
    doc, start, end = doc[order], start[order], end[order]
    rows = []
    for i, offset, text in _ordered(block):
        a, b = np.searchsorted(doc, i), np.searchsorted(doc, i, "right")
        s, e = start[a:b] - offset, end[a:b] - offset
        own = (s >= 0) & (e <= len(text))
        kept, n, done = [], 0, 0
        if own.any():
            s, e = _merged(s[own], e[own])
            n = len(s)
            for x, y in zip(s.tolist(), e.tolist()):
                kept.append(text[done:x])
                done = y
        kept = b"".join([*kept, text[done:]])
        rows.append((None if i == -(1 << 63) else i, len(text), len(text) - len(kept), n, kept))
    columns = list(zip(*rows)) or [()] * 5
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from (doc_id, text) each byte of a passage of DEPTH bytes that also starts earlier.

    Earlier means a smaller doc_id, or an earlier start in the same document;
    passages may overlap, do not cross documents and are judged on the texts
    as given.  Returns doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs) and kept (the remaining bytes; a cut may fall within a character).
    Null and empty texts, and texts shorter than a passage, lose nothing.
    """
    blocks = in_blocks(docs)
    parts = max(4 * shuffle_width(docs.sparkSession), text_bytes(docs) // PART_BYTES + 1)
    digits = blocks.groupBy("block").applyInArrow(_report(parts), DIGITS).groupBy("part").applyInArrow(_repeated, DIGITS)
    pieces = blocks.groupBy("block").cogroup(digits.groupBy("block")).applyInArrow(_send(parts), PIECES)
    spans = pieces.groupBy("part").applyInArrow(_sort, SPANS)
    return blocks.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier passages, and a digest of what remains."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
