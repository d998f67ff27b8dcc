"""Score texts with a log-bilinear language model.

Words are counted over all training documents.  The model first predicts one
of a fixed number of outputs from the one before: frequent words have an
output each, all others share one by their ending.  The score of a pair of
outputs is bilinear in two learned vectors, trained with noise-contrastive
estimation in numpy on how often each pair occurs in the whole training corpus.
One matrix product then gives the log-probabilities of every output after
every other.

Each word that shares an output has two learned vectors of its own, however
many words there are: one for where it stands among the words of its output,
given the output before, and one for what follows it.  They are fitted to the
word's neighbours in all training documents, each word by itself, so the work
is spread by word.  All probabilities are normalised.

Texts are split into words once, where they are read, and kept as word numbers
in blocks.  The words that share an output then meet in groups: every block
sends a group its words with their neighbours, and gets back their counts and
what each occurrence adds to the score.  Vectors stay in their group.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimewatch.llm.blocks import in_blocks
from regimewatch.llm.texts import read_table, spaced_words
from regimewatch.session import work_dir

#: Frequent words with an output of their own; outputs shared by ending.
HEAD, ENDINGS = 384, 128
#: Length of the learned vectors; noise words per observed word; training steps and their rate.
WIDTH, NOISE, STEPS, RATE = 24, 10, 300, 0.05
#: Length of the vectors of a word that shares its output; most steps of their fit; pull towards zero.
OWN_WIDTH, OWN_STEPS, RIDGE = 8, 6, 4.0
#: A word's fit ends when no log-probability moved by more than this; words fitted at once.
SETTLED, FITTED = 0.05, 4096
#: Features of outputs are whole multiples of 1 / GRAIN, so that their sums do not depend on the order.
GRAIN = 16
#: What an occurrence adds to the score is sent as a whole multiple of 1 / FINE (natural logarithm).
FINE = 1024
#: Text bytes of a block; larger ones have fewer words in common.  Tokens of a group of words.
BLOCK_BYTES, GROUP_TOKENS = 20 << 20, 3_000_000
#: Added to each count, so that an unknown word has some probability.
SMOOTH = 0.1
#: The token that ends every document.  No word is empty.
END = b""


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words in lower case, then the end token."""
    return [*spaced_words(text), END]


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], size * width, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _endings(words: pa.Array) -> np.ndarray:
    """The shared output of each word."""
    ends = pc.binary_slice(words, -2).dictionary_encode()
    output = np.array([HEAD + zlib.crc32(end) % ENDINGS for end in ends.dictionary.to_pylist()], np.int32)
    return output[ends.indices.to_numpy()]


@dataclass(frozen=True)
class Block:
    """Some documents as one stream of word numbers, with the words.

    Every document ends with the end token, which is also what comes before
    its first word.
    """

    key: int
    doc_id: list[int | None]
    held_out: np.ndarray
    sizes: np.ndarray
    words: pa.Array
    numbers: np.ndarray

    SCHEMA = "block long, doc_id array<long>, held_out array<boolean>, sizes array<int>, tokens long, words binary, numbers binary"

    @staticmethod
    def stored_in(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                yield Block(row["block"].as_py(), row["doc_id"].as_py(), np.array(row["held_out"].as_py(), bool),
                            np.array(row["sizes"].as_py(), np.int64), pa.array(row["words"].as_py().split(b" "), pa.binary()),
                            _unpack(row["numbers"].as_py(), np.int32))

    def outputs(self, head: list[bytes]) -> np.ndarray:
        """The output of each word."""
        place = pc.fill_null(pc.index_in(self.words, pa.array(head, pa.binary())), -1).to_numpy()
        return np.where(place < 0, _endings(self.words), place)

    def learned(self) -> np.ndarray:
        """Whether each token is one to learn from."""
        return np.repeat(~self.held_out, self.sizes)


def number_words(docs: DataFrame) -> DataFrame:
    """Rows of (doc_id, text, held_out) as stored blocks.

    Texts stay in the task that reads them, unless there are fewer such tasks than cores.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            row = [first, ids, held, [len(s) for s in stream], sum(map(len, stream)), b" ".join(place), _pack(np.concatenate(stream))]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        names = ["block", "doc_id", "held_out", "sizes", "tokens", "words", "numbers"]
        types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.int64(), pa.binary(), pa.binary()]
        place, ids, held, stream, size = defaultdict(count().__next__), [], [], [], 0
        for batch in batches:
            for doc_id, text, held_out in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary()), batch.column("held_out")):
                text = text.as_py()
                words = tokens_of(text)
                ids.append(doc_id.as_py())
                held.append(held_out.as_py())
                stream.append(np.fromiter(map(place.__getitem__, words), np.int32, len(words)))
                size += len(text or b"")
                if size >= BLOCK_BYTES:
                    yield block()
                    place, ids, held, stream, size = defaultdict(count().__next__), [], [], [], 0
                    first += 1
        if ids:
            yield block()

    spark = docs.sparkSession
    cores, path = spark.sparkContext.defaultParallelism, work_dir(spark, "numbered-words")
    if docs.rdd.getNumPartitions() < cores:
        docs = in_blocks(docs, "held_out", size=1 << 20).repartition(cores, "block")
    docs.select(F.col("doc_id").cast("long"), "text", "held_out").mapInArrow(number, Block.SCHEMA).write.option(
        "compression", "zstd").parquet(path)
    return spark.read.parquet(path)


@dataclass(frozen=True)
class Vocabulary:
    """Totals of the training tokens, frequent words with their counts, the smoothed count of each shared output.

    ``by_block`` has every training word with its count and output, ``blocks`` the documents.
    """

    tokens: int
    distinct: int
    head: dict[bytes, int]
    masses: np.ndarray
    by_block: DataFrame
    blocks: DataFrame


def count_words(docs: DataFrame) -> Vocabulary:
    """Number and count the words of rows (doc_id, text, held_out)."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.stored_in(batches):
            n = np.bincount(block.numbers[block.learned()], minlength=len(block.words))
            found = pa.RecordBatch.from_arrays([block.words, pa.array(_endings(block.words)), pa.array(n)], ["word", "ending", "n"])
            yield found.filter(pa.array(n > 0))

    spark, blocks = docs.sparkSession, number_words(docs)
    path = work_dir(spark, "word-counts")
    blocks.mapInArrow(add_up, "word binary, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n")).write.option(
        "compression", "zstd").parquet(path)
    counts = spark.read.parquet(path)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    head = {bytes(r.word): r.n for r in counts.orderBy(F.desc("n"), "word").limit(HEAD).collect()}
    places = spark.createDataFrame([(w, i) for i, w in enumerate(head)], "word binary, place int")
    words = counts.join(F.broadcast(places), "word", "left").select("word", "n", F.coalesce("place", "ending").alias("output"))
    masses = np.full(HEAD + ENDINGS, SMOOTH)  # one unknown word per ending
    for output, mass in words.where(F.col("output") >= HEAD).groupBy("output").agg(F.sum(F.col("n") + SMOOTH)).collect():
        masses[output] += mass
    return Vocabulary(tokens, distinct, head, masses, words, blocks)


def count_pairs(vocabulary: Vocabulary) -> np.ndarray:
    """How often each output follows each other one in the training documents."""
    size, head = HEAD + ENDINGS, [*vocabulary.head]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for block in Block.stored_in(batches):
            stream = block.outputs(head)[block.numbers[block.learned()]].astype(np.int64)
            total += np.bincount(np.roll(stream, 1) * size + stream, minlength=size * size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    found = vocabulary.blocks.mapInArrow(add_up, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # at most size * size rows
    pairs = np.zeros(size * size)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


def train(pairs: np.ndarray, seed: int = 0) -> np.ndarray:
    """Fit the model to pair counts and return log10 P(output | output before), rows summing to 1.

    Noise-contrastive estimation tells observed pairs from pairs whose second
    output is drawn from the overall distribution.  The expectation over the
    noise is taken over all outputs at once, as matrix products.
    """
    size = len(pairs)
    rng = np.random.default_rng(seed)
    weight = (pairs / max(1.0, pairs.sum())).astype(np.float32)
    noise = (pairs.sum(0) + SMOOTH) / (pairs.sum() + SMOOTH * size)
    before = weight.sum(1, keepdims=True)
    offset = np.log(NOISE * noise).astype(np.float32)
    params = [rng.normal(0, 0.1, (size, WIDTH)), rng.normal(0, 0.1, (WIDTH, WIDTH)) + np.eye(WIDTH),
              rng.normal(0, 0.1, (size, WIDTH)), np.log(noise)]
    params = [p.astype(np.float32) for p in params]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, STEPS + 1):
        context, link, target, bias = params
        predicted = context @ link
        real = 1 / (1 + np.exp(-np.clip(predicted @ target.T + bias - offset, -30, 30)))  # P(the pair was observed)
        error = (NOISE * before * noise.astype(np.float32)) * real - weight * (1 - real)
        back = error @ target
        grads = (back @ link.T, context.T @ back, error.T @ predicted, error.sum(0))
        for p, g, (m, s) in zip(params, grads, moments):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= RATE * (1 - step / (STEPS + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-10)
    context, link, target, bias = (p.astype(np.float64) for p in params)
    scores = context @ link @ target.T + bias
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


def features_of(model: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What tells the outputs apart as the one before and as the one after, in whole multiples of 1 / GRAIN.

    These are the leading singular vectors of the model's log-probabilities,
    weighted by how often each output occurs.
    """
    before, after = ((pairs.sum(axis) + 1) / (pairs.sum() + len(pairs)) for axis in (1, 0))
    ratios = model - model @ after[:, None]
    ratios -= before @ ratios
    left, _, right = np.linalg.svd(np.sqrt(before)[:, None] * ratios * np.sqrt(after))
    vectors = left[:, :OWN_WIDTH] / np.sqrt(before)[:, None], right[:OWN_WIDTH].T / np.sqrt(after)[:, None]
    return tuple(np.clip(np.rint(v * GRAIN), -127, 127).astype(np.int64) for v in vectors)


def fit_words(sums: np.ndarray, n: np.ndarray, output: np.ndarray, usual: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit a vector to the n neighbours of each word, whose features add up to ``sums``.

    A neighbour's probability is its ``usual`` one (given as logarithm, a row
    per output) times exp(features . vector), normalised.  Newton's method finds the
    most likely vectors.  Returns them with the logarithms of the normalisers.
    """
    features = features.astype(np.float32)
    squares = (features[:, :, None] * features[:, None, :]).reshape(len(features), -1)
    vectors, norms = np.zeros(sums.shape, np.float32), np.zeros(len(sums), np.float32)
    for start in range(0, len(sums), FITTED):
        part = slice(start, start + FITTED)
        left = np.arange(len(sums))[part]
        for _ in range(OWN_STEPS):
            p = np.exp(vectors[left] @ features.T + usual[output[left]])
            p /= p.sum(1, keepdims=True)
            mean, seen = p @ features, n[left, None].astype(np.float32)
            spread = (p @ squares).reshape(-1, OWN_WIDTH, OWN_WIDTH) - mean[:, :, None] * mean[:, None, :]
            slope = sums[left] - seen * mean - RIDGE * vectors[left]
            step = np.linalg.solve(seen[:, :, None] * spread + RIDGE * np.eye(OWN_WIDTH, dtype=np.float32), slope[:, :, None])[:, :, 0]
            furthest = np.abs(step @ features.T).max(1)
            vectors[left] += step * np.minimum(1, 2 / np.maximum(furthest, 1e-9))[:, None]  # no ratio moves by more than e^2 at once
            left = left[furthest > SETTLED]
            if not len(left):
                break
        norms[part] = np.log(np.exp(vectors[part] @ features.T + usual[output[part]]).sum(1))
    return vectors, norms


@dataclass(frozen=True)
class Outputs:
    """The model of outputs: natural log-probabilities, usual outputs before each, and the features on both sides."""

    after: np.ndarray
    before: np.ndarray
    left: np.ndarray
    right: np.ndarray


def _arranged(block: Block, output: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words that share an output in the order of their groups, where each group ends, and the positions of their tokens in that order."""
    shared = np.flatnonzero(output >= HEAD)
    group = np.fromiter(map(zlib.crc32, block.words.take(pa.array(shared)).to_pylist()), np.int64, len(shared)) % groups
    words = shared[np.argsort(group, kind="stable")]
    rank = np.full(len(output), -1, np.int32)
    rank[words] = np.arange(len(words))
    of_token = rank[block.numbers]
    at = np.flatnonzero(of_token >= 0)
    return words, np.cumsum(np.bincount(group, minlength=groups)), at[np.argsort(of_token[at], kind="stable")]


def _beside(block: Block, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What comes before and after each token; documents are rings, closed by the end token."""
    before, after = np.roll(stream, 1), np.roll(stream, -1)
    ends = np.cumsum(block.sizes)
    before[ends - block.sizes], after[ends - 1] = stream[ends - 1], stream[ends - block.sizes]
    return before, after


def learn_words(vocabulary: Vocabulary, groups: int, shared: Broadcast) -> DataFrame:
    """Fit the words that share an output, and say what each of their occurrences adds to the score.

    Returns stored rows (block, part, n, gains) with the training count of
    each word and the gain of each token that a block sent to a group, and
    a row with the sums that ``normalisers`` adds up for each group.
    """
    head, size = [*vocabulary.head], HEAD + ENDINGS

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.stored_in(batches):
            output = block.outputs(head)
            words, ends, tokens = _arranged(block, output, groups)
            before, after = (side[tokens].astype(np.uint32) for side in _beside(block, output[block.numbers]))
            beside = before | after << 10 | (~block.learned()[tokens]).astype(np.uint32) << 20
            times = np.bincount(block.numbers, minlength=len(output))[words].astype(np.int32)
            token_ends, rows, start = np.cumsum([0, *times]), [], 0
            listed = block.words.take(pa.array(words)).to_pylist()
            for group, end in enumerate(ends):
                if end > start:
                    rows.append((group, block.key, b" ".join(listed[start:end]), _pack(times[start:end]), _pack(beside[token_ends[start]:token_ends[end]])))
                start = end
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))], ["part", "block", "words", "times", "beside"])

    def fit(key: tuple, sent: pa.Table) -> pa.Table:
        model = shared.value
        listed = [words.split(b" ") for words in sent["words"].to_pylist()]
        words = pa.array([w for some in listed for w in some], pa.binary()).dictionary_encode()
        times = [_unpack(t, np.int32) for t in sent["times"].to_pylist()]
        beside = [_unpack(b, np.uint32) for b in sent["beside"].to_pylist()]
        number = words.indices.to_numpy()
        word, all_beside = np.repeat(number, np.concatenate(times)), np.concatenate(beside)
        before, after, learned = all_beside & 1023, all_beside >> 10 & 1023, all_beside < 1 << 20
        n = np.bincount(word[learned], minlength=len(words.dictionary))
        output = _endings(words.dictionary)
        gains, parts = np.zeros(len(word), np.float32), np.zeros((ENDINGS, size))
        for outputs, features, usual in ((before, model.left, model.before), (after, model.right, model.after)):
            sums = np.stack([np.bincount(word[learned], f[outputs[learned]], len(n)) for f in features.T], 1) / GRAIN
            known = np.flatnonzero(n)
            features = (features / GRAIN).astype(np.float32)
            # Words seen once with the same neighbour need one fit.
            neighbour = np.bincount(word[learned], outputs[learned], len(n)).astype(np.int64)
            same = np.where(n == 1, output * size + neighbour, size * size + np.arange(len(n)))[known]
            _, first, which = np.unique(same, return_index=True, return_inverse=True)
            one = known[first]
            vectors, norms = (np.concatenate([v[which], np.zeros((1, *v.shape[1:]), v.dtype)]) for v in fit_words(sums[one], n[one], output[one], usual, features))
            row = np.full(len(n), -1)
            row[known] = np.arange(len(known))
            at = row[word]
            gains -= norms[at]
            for own, feature in zip(vectors.T, features.T):
                gains += own[at] * feature[outputs]
            if outputs is before:
                for start in range(0, len(known), FITTED):
                    some = slice(start, min(start + FITTED, len(known)))
                    ratios = np.exp(vectors[some] @ features.T - norms[some, None]) * (n[known[some], None] + SMOOTH)
                    order = np.argsort(output[known[some]], kind="stable")
                    outs, begin = np.unique(output[known[some]][order], return_index=True)
                    parts[outs - HEAD] += np.add.reduceat(ratios[order], begin)
        gains = np.rint(np.clip(gains * FINE, -32768, 32767)).astype(np.int16)
        cuts, word_cuts = np.cumsum([len(b) for b in beside])[:-1], np.cumsum([len(t) for t in times])[:-1]
        part = key[0].as_py()
        return pa.table({
            "block": pa.array([*sent["block"].to_pylist(), None], pa.int64()), "part": pa.array([part] * (len(times) + 1), pa.int32()),
            "n": pa.array([*map(_pack, np.split(n[number], word_cuts)), None], pa.binary()),
            "gains": pa.array([*map(_pack, np.split(gains, cuts)), None], pa.binary()),
            "sums": pa.array([None] * len(times) + [parts.tobytes()], pa.binary())})

    path = work_dir(vocabulary.blocks.sparkSession, "word-gains")
    vocabulary.blocks.mapInArrow(send, "part int, block long, words binary, times binary, beside binary").groupBy("part").applyInArrow(
        fit, "block long, part int, n binary, gains binary, sums binary").write.parquet(path)
    return vocabulary.blocks.sparkSession.read.parquet(path)


def normalisers(learned: DataFrame, masses: np.ndarray) -> np.ndarray:
    """Log of the sum over the words of each output (column), after each output (row)."""
    size = HEAD + ENDINGS

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENDINGS * size)
        for batch in batches:
            for sums in batch.column("sums"):
                total += np.frombuffer(sums.as_py())
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "part"])

    found = learned.where("sums is not null").select("sums").mapInArrow(add_up, "pair long, part double").groupBy("pair").agg(
        F.sum("part").alias("part")).toArrow()  # at most ENDINGS * size rows
    total = np.zeros(ENDINGS * size)
    total[found["pair"].to_numpy()] = found["part"].to_numpy()
    total = (total.reshape(ENDINGS, size) + SMOOTH) / masses[HEAD:, None]  # with the unknown word
    return np.log(np.concatenate([np.ones((HEAD, size)), total])).T


def score_documents(docs: DataFrame) -> DataFrame:
    """Score all rows of (doc_id, text, held_out), learning from those that are not held out.

    A null text counts as empty and has the end token only.  Returns doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by smoothed word counts) and score (by the
    model).  With nothing to learn from, every token is unknown.  An empty
    table gives no rows.
    """
    context = docs.sparkSession.sparkContext
    vocabulary = count_words(docs)
    pairs = count_pairs(vocabulary)
    model = train(pairs) * np.log(10)
    usual = np.log((pairs + SMOOTH) / (pairs + SMOOTH).sum(0)).T
    shared = context.broadcast(Outputs(model.astype(np.float32), usual.astype(np.float32), *features_of(model, pairs)))  # (HEAD + ENDINGS)^2 numbers
    groups = (vocabulary.blocks.agg(F.sum("tokens")).first()[0] or 0) // GROUP_TOKENS + 1
    learned = learn_words(vocabulary, groups, shared)
    masses = np.where(np.arange(HEAD + ENDINGS) < HEAD, 1, vocabulary.masses)
    table = context.broadcast((model - normalisers(learned, vocabulary.masses)) / np.log(10) - np.log10(masses))
    head, unit = [*vocabulary.head], np.log10(vocabulary.tokens + SMOOTH * (vocabulary.distinct + 1))
    head_logs = np.array([*(np.log10(n + SMOOTH) for n in vocabulary.head.values()), *[0.0] * (HEAD + ENDINGS - len(head))])

    def by_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What outputs alone say of each document, and the document of each token sent to a group."""
        for block in Block.stored_in(batches):
            output = block.outputs(head)
            words, _, tokens = _arranged(block, output, groups)
            stream, starts = output[block.numbers], np.cumsum(block.sizes) - block.sizes
            sums = (np.add.reduceat(v, starts) for v in (
                (stream < HEAD).astype(np.int64), head_logs[stream], table.value[_beside(block, stream)[0], stream]))
            of_token = np.repeat(np.arange(len(starts), dtype=np.int32), block.sizes)[tokens]
            times = np.bincount(block.numbers, minlength=len(output))[words].astype(np.int32)
            row = [block.key, pa.scalar(block.doc_id, pa.list_(pa.int64())), block.held_out, block.sizes, *sums, _pack(of_token), _pack(times)]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], [
                "block", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "of_token", "times"])

    def add_up(key: tuple, block: pa.Table, learned: pa.Table) -> pa.Table:
        names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
        found = {name: block[name].combine_chunks().flatten() for name in names}
        learned = learned.sort_by("part")
        n = np.concatenate([np.zeros(0, np.int64), *(_unpack(v, np.int64) for v in learned["n"].to_pylist())])
        gains = np.concatenate([np.zeros(0, np.int16), *(_unpack(v, np.int16) for v in learned["gains"].to_pylist())])
        doc, n = _unpack(block["of_token"][0].as_py(), np.int32), np.repeat(n, _unpack(block["times"][0].as_py(), np.int32))
        size = len(found["doc_id"])
        logs = np.bincount(doc, np.log10(n + SMOOTH), size)
        found["n_known"] = found["n_known"].to_numpy() + np.bincount(doc[n > 0], minlength=size)
        found["base_score"] = found["base_score"].to_numpy() + logs - found["n_tokens"].to_numpy() * unit
        found["score"] = found["score"].to_numpy() + logs + np.bincount(doc, gains / (FINE * np.log(10)), size)
        return pa.table(found)

    documents = vocabulary.blocks.mapInArrow(
        by_outputs, "block long, doc_id array<long>, held_out array<boolean>, n_tokens array<long>, n_known array<long>, "
        "base_score array<double>, score array<double>, of_token binary, times binary")
    return documents.groupBy("block").cogroup(learned.where("block is not null").drop("sums").groupBy("block")).applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double",
    ).withColumn("train_tokens", F.lit(vocabulary.tokens).cast("long"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; those whose checksum of the id ends in 0 are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_documents(docs.withColumn("held_out", F.coalesce(held_out, F.lit(False))))
