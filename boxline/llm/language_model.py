"""Scoring of texts with a bigram language model by deleted interpolation.

The chance of a token is a mixture of its share after the token before it, its share of all tokens, and a
uniform share that leaves room for one unknown token.  How much each part counts depends on how often the
token before was seen: contexts fall into buckets by the power of two of their count.  The weights are found by
expectation-maximisation on training documents held out from the counts; the final counts then hold them too.

Texts are tokenised once into blocks of some hundred thousand tokens.  A block asks for each of its distinct words
and bigrams once, by hash, whatever their frequency, and gets back how often the training texts hold them.
Expectation-maximisation only needs the ratios of the three shares, so held-out tokens are counted on a grid of
rounded ratios, whose size doesn't depend on the corpus.

Words end at ASCII white space and A-Z count as a-z.  Every text is followed by an end token, which also
stands before the first word.

Defined results: a null or empty text is its end token alone; repeated rows are learned and scored one by one;
without training texts every token has the chance one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package
from boxline.llm.tables import arrow_batches_of, stored

BLOCK_TOKENS = 300_000
BATCH = "4m"
END = b"\n"  # no word holds white space
# What a document serves for.
COUNTED, HELD_OUT, SCORED = 0, 1, 2
# Key ranges that a shuffle partition takes, one after the other.
RANGES = 6
# Steps of the grid per doubling of a ratio, and the largest power of two on it.
STEPS, REACH = 8, 48
ROUNDS = 50
# The lowest bit tells the hashes of bigrams from those of words.
BIGRAM = np.uint64(1)

BLOCKS = "block long, role int, doc_ids array<string>, lengths binary, words binary, codes binary"


def packed(values: np.ndarray) -> bytes:
    """Integers with bytes of equal weight side by side, in which form small or sorted ones compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


@dataclass
class Tokens:
    """The distinct keys (words and bigrams) of one block in order, and where each token's own keys stand."""

    keys: np.ndarray
    word: np.ndarray
    before: np.ndarray
    bigram: np.ndarray

    @classmethod
    def of(cls, words: bytes, codes: bytes) -> Tokens:
        words, codes = unpacked(words, np.uint64), unpacked(codes, np.int32)
        before = np.concatenate((codes[-1:], codes[:-1]))  # every block ends with an end token
        mixed = (words[before] * np.uint64(0x9E3779B97F4A7C15) ^ words[codes]) * np.uint64(0xC2B2AE3D27D4EB4F)
        bigrams, bigram_of = np.unique((mixed ^ mixed >> np.uint64(29)) | BIGRAM, return_inverse=True)
        keys = np.concatenate((words, bigrams))
        order = np.argsort(keys, kind="stable")
        place = np.empty(len(keys), np.int64)
        place[order] = np.arange(len(keys))
        return cls(keys[order], place[codes], place[before], place[len(words) + bigram_of])


class OpenBlock:
    """A block that still takes documents; each distinct word is kept once."""

    def __init__(self) -> None:
        self.place: dict[bytes, int] = defaultdict()
        self.place.default_factory = self.place.__len__
        self.doc_ids: list[str | None] = []
        self.codes: list[np.ndarray] = []
        self.tokens = 0

    def add(self, doc_id: str | None, text: bytes | None) -> None:
        words = (text or b"").lower().split()
        words.append(END)
        self.doc_ids.append(doc_id)
        self.codes.append(np.fromiter(map(self.place.__getitem__, words), np.int32, len(words)))
        self.tokens += len(words)

    def closed(self, number: int, use: int) -> pd.DataFrame:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.place), np.uint64, len(self.place)) & ~BIGRAM
        lengths = np.array([len(codes) for codes in self.codes], np.int64)
        row = number, use, self.doc_ids, packed(lengths), packed(hashes), packed(np.concatenate(self.codes))
        return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")])


def tokenised(docs: DataFrame, role: Column) -> DataFrame:
    """Blocks of tokens; each holds documents of one role."""

    def tokenise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        blocks: dict[int, OpenBlock] = defaultdict(OpenBlock)
        for frame in frames:
            for doc_id, use, text in frame.itertuples(index=False):
                blocks[use].add(doc_id, text)
                if blocks[use].tokens >= BLOCK_TOKENS:
                    yield blocks.pop(use).closed(number, use)
                    number += 1
        for use, block in blocks.items():
            yield block.closed(number, use)
            number += 1

    # Ids travel as text: a column with nulls would otherwise lose digits on its way to pandas.
    rows = docs.select(F.col("doc_id").cast("string"), role.cast("int").alias("role"), F.col("text").cast("binary"))
    with arrow_batches_of(docs.sparkSession, BATCH):
        return stored(rows.mapInPandas(tokenise, BLOCKS), "token-blocks")


def corpus_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """For each block and key range, how often the texts that are learned from hold the block's keys.

    ``learned`` counts all of them, ``counted`` leaves out the held-out texts, whose own blocks alone need it.
    Every range also gives, in the row of block -1, the number of distinct words and of tokens in either count.
    """
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                tokens = Tokens.of(row.words, row.codes)
                uses = sum(np.bincount(at, minlength=len(tokens.keys)) for at in (tokens.word, tokens.bigram))
                cuts = [0, *np.searchsorted(tokens.keys, bounds).tolist(), len(uses)]
                uses = uses.astype(np.uint32)
                yield pd.DataFrame([(part, row.block, row.role, packed(tokens.keys[a:b]), packed(uses[a:b]))
                                    for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a],
                                   columns=["part", "block", "role", "keys", "uses"])

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [unpacked(k, np.uint64) for k in rows["keys"]]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        places = np.split(place.astype(np.int32), np.cumsum([len(k) for k in keys])[:-1])
        totals = np.zeros((2, len(distinct)), np.int64)
        for at, role, uses in zip(places, rows["role"], rows["uses"]):
            if role != SCORED:
                totals[role, at] += unpacked(uses, np.uint32)  # a block holds each key once
        whole = totals.sum(axis=0)
        found = [(block, part, packed(totals[0, at]) if role == HELD_OUT else b"", packed(whole[at]))
                 for block, part, role, at in zip(rows["block"], rows["part"], rows["role"], places)]
        words = distinct & BIGRAM == 0
        sums = [np.array([(t[words] > 0).sum(), t[words].sum()], np.int64) for t in (totals[0], whole)]
        found.append((-1, int(rows["part"].iloc[0]), *(s.tobytes() for s in sums)))
        return pd.DataFrame(found, columns=["block", "part", "counted", "learned"])

    asked = blocks.mapInPandas(ask, "part int, block long, role int, keys binary, uses binary")
    with arrow_batches_of(blocks.sparkSession, BATCH):
        return stored(asked.groupBy("part").applyInPandas(count, "block long, part int, counted binary, learned binary"), "corpus-counts")


@dataclass
class Shares:
    """For each token of a block: its count, the bucket of its context, and the three shares to be mixed.

    A share of nothing (of an unseen context, or of no texts at all) is that of the next simpler kind.
    """

    seen: np.ndarray
    bucket: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens, counts: np.ndarray, distinct: int, total: int) -> Shares:
        seen, context = counts[tokens.word], counts[tokens.before]
        uniform = np.full(len(seen), 1.0 / (distinct + 1))
        word = seen / total if total else uniform
        bigram = np.where(context > 0, counts[tokens.bigram] / np.maximum(context, 1), word)
        return cls(seen, np.frexp(context.astype(float))[1], np.stack([uniform, word, bigram]))


def grid_of(shares: Shares) -> pd.DataFrame:
    """Tokens counted by context bucket and rounded logarithms of both ratios to the uniform share."""
    with np.errstate(divide="ignore"):
        ratios = np.clip(np.rint(STEPS * np.log2(shares.parts[1:] / shares.parts[0])), -STEPS * REACH, STEPS * REACH)
    frame = pd.DataFrame({"bucket": shares.bucket, "word": ratios[0], "bigram": ratios[1]}).astype("int64")
    return frame.value_counts().rename("tokens").reset_index()


def mixture_weights(grid: pd.DataFrame) -> np.ndarray:
    """Weights (bucket, part) by expectation-maximisation.

    Buckets without held-out tokens take the weights of the nearest; without any, the parts weigh the same.
    """
    weights = np.full((65, 3), 1.0 / 3.0)
    known = np.unique(grid["bucket"].to_numpy(dtype=np.int64))
    for bucket, rows in grid.groupby("bucket"):
        steps = rows[["word", "bigram"]].to_numpy(dtype=float)
        parts = np.column_stack([np.ones(len(rows)), np.where(steps > -STEPS * REACH, np.exp2(steps / STEPS), 0.0)])
        tokens = rows["tokens"].to_numpy(dtype=float)
        for _ in range(ROUNDS):
            joint = parts * weights[bucket]
            found = tokens @ (joint / joint.sum(axis=1, keepdims=True)) + 1.0  # no weight falls to zero
            weights[bucket] = found / found.sum()
    return weights[known[np.abs(np.arange(65)[:, None] - known).argmin(axis=1)]] if len(known) else weights


def score_documents(docs: DataFrame, learned: Column, held_out: Column) -> DataFrame:
    """Score every document (doc_id, text) by what the documents that ``learned`` selects hold.

    ``held_out`` selects those of them that fit the mixture weights.  Returns doc_id, learned, n_tokens, n_known
    (tokens that the learned texts hold), train_tokens, base_score (log10 of the add-one unigram chance) and score.
    """
    ship_package()
    spark = docs.sparkSession
    role = F.when(~F.coalesce(learned, F.lit(False)), SCORED).when(F.coalesce(held_out, F.lit(False)), HELD_OUT).otherwise(COUNTED)
    blocks = tokenised(docs, role)
    counts = corpus_counts(blocks, RANGES * int(spark.conf.get("spark.sql.shuffle.partitions")))
    sums = [np.frombuffer(r.counted + r.learned, np.int64) for r in counts.where("block = -1").select("counted", "learned").collect()]
    counted_words, counted_tokens, distinct, total = (int(x) for x in np.sum(sums, axis=0)) if sums else (0, 0, 0, 0)

    def counts_of(rows: pd.DataFrame, kind: str) -> np.ndarray:
        return np.concatenate([unpacked(part, np.int64) for part in rows.sort_values("part")[kind]])

    def ratios(own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if own.empty:
            return pd.DataFrame(columns=["bucket", "word", "bigram", "tokens"])
        return grid_of(Shares.of(Tokens.of(own["words"][0], own["codes"][0]), counts_of(found, "counted"), counted_words, counted_tokens))

    def score(own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        names = [c.split()[0] for c in scores.split(", ")]
        if own.empty:
            return pd.DataFrame(columns=names)
        shares = Shares.of(Tokens.of(own["words"][0], own["codes"][0]), counts_of(found, "learned"), distinct, total)
        lengths = unpacked(own["lengths"][0], np.int64)
        starts = np.cumsum(lengths) - lengths
        mixed = (weights[shares.bucket].T * shares.parts).sum(axis=0)
        base = (shares.seen + 1) / (total + distinct + 1)
        columns = [own["doc_ids"][0], int(own["role"][0]) != SCORED, lengths,
                   np.add.reduceat((shares.seen > 0).astype(np.int64), starts), total,
                   np.add.reduceat(np.log10(base), starts), np.add.reduceat(np.log10(mixed), starts)]
        return pd.DataFrame(dict(zip(names, columns)))

    answers = counts.where("block >= 0").groupBy("block")
    held = blocks.where(F.col("role") == HELD_OUT)
    answered = counts.where("block >= 0 AND octet_length(counted) > 0").groupBy("block")
    grid = (held.groupBy("block").cogroup(answered).applyInPandas(ratios, "bucket long, word long, bigram long, tokens long")
            .groupBy("bucket", "word", "bigram").agg(F.sum("tokens").alias("tokens")).toPandas())
    weights = mixture_weights(grid)
    scores = "doc_id string, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(answers).applyInPandas(score, scores).withColumn("doc_id", F.col("doc_id").cast("long"))
