"""Toxic spans in texts, found by a linear-chain conditional random field, and document scores made from them.

Each token is toxic or not.  The chance of a token's tag depends on the word, on how the word begins, and on the tags
beside it; the forward-backward algorithm gives every token's marginal chance within its whole text.  A document's score
follows from its most suspicious token and the number of toxic tokens to be expected, by a logistic curve fitted on
labelled documents that the field has not seen.

Where only whole documents are labelled, ``label_tokens`` labels their tokens: a word, or a way to begin one, counts as
toxic if toxic documents hold it far more often than others do.  Near copies of a document share one vote.

Defined results: a null or empty text has no tokens and the lowest score; repeated rows are scored alike; without labels
of both kinds every document scores 0.
"""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package
from boxline.llm.tables import arrow_batches_of, stored

# At most this many labelled documents, and token windows of each kind, serve to learn from.
LABELLED_DOCUMENTS = 20_000
LABELLED_WINDOWS = 2_000
WINDOW_TOKENS = 50
# Near copies are recognised by smallest hashes of five-word shingles.
SHINGLE_WORDS = 5
SIGNATURE = 8
# At least this share of the documents that hold a mark are toxic, and this many marks are to be expected by mere chance.
MARK_SHARE = 0.8
CHANCE_MARKS = 0.05
MARKS = 20_000

BEGINNINGS = (3, 4, 5, 6)
PUNCTUATION = string.punctuation + "«»„“”¿¡…"
TRAINING_STEPS = 100
PENALTY = 0.02
FARTHEST = 20.0  # log-odds beyond this count as this
BATCH = "4m"


def traits(word: str) -> list[str]:
    """What a tag may depend on: the word without punctuation at its ends, and its first letters."""
    word = word.strip(PUNCTUATION).lower()
    return [word, *[f"{word[:n]}*" for n in BEGINNINGS if len(word) > n]]


def carried(steps: np.ndarray) -> np.ndarray:
    """For 2x2 matrices m1, m2, ...: the vectors (1 1)m1, (1 1)m1m2, ..., each scaled to a sum of one.

    Stretches of equal length are multiplied out side by side, so the work takes about the square root of the
    number of matrices in steps.
    """
    size = len(steps)
    length = int(np.ceil(np.sqrt(size)))
    padded = np.concatenate([steps, np.tile(np.eye(2), (-size % length, 1, 1))]).reshape(-1, length, 2, 2)
    whole = np.tile(np.eye(2), (len(padded), 1, 1))
    for i in range(length):
        whole = whole @ padded[:, i]
        whole /= whole.sum(axis=(1, 2), keepdims=True)
    entering, vector = np.empty((len(padded), 1, 2)), np.full((1, 2), 0.5)
    for i, stretch in enumerate(whole):
        entering[i] = vector
        vector = vector @ stretch
        vector /= vector.sum()
    found = np.empty((len(padded), length, 2))
    for i in range(length):
        entering = entering @ padded[:, i]
        entering /= entering.sum(axis=2, keepdims=True)
        found[:, i] = entering[:, 0]
    return found.reshape(-1, 2)[:size]


def marginals(odds: np.ndarray, starts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of all tokens, (tokens, 2), and of all pairs of neighbours, (tokens, 2, 2), by forward-backward.

    ``odds`` are the tokens' own log-odds of being toxic and ``links`` the log-weights of a tag after another.  The sequences
    begin at ``starts``; there the pair is a token with itself.
    """
    own = np.exp(np.column_stack([-np.maximum(odds, 0), np.minimum(odds, 0)]))
    steps = np.exp(links) * own[:, None, :]
    steps[starts] = own[starts][:, None, :]
    forward = carried(steps)
    # From the last token back; a sequence's first step is the same from either tag, so nothing passes into the one before.
    backward = np.concatenate([carried(steps[:0:-1].transpose(0, 2, 1))[::-1], np.full((1, 2), 0.5)])
    single = forward * backward
    single /= single.sum(axis=1, keepdims=True)
    before = np.concatenate([np.ones((1, 2)), forward[:-1]])
    pairs = before[:, :, None] * steps * backward[:, None, :]
    return single, pairs / pairs.sum(axis=(1, 2), keepdims=True)


def coded(texts: Iterable[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the word number of every token, and the number of tokens of each text."""
    place: dict[str, int] = defaultdict()
    place.default_factory = place.__len__
    codes = [np.fromiter(map(place.__getitem__, words), np.int32, len(words)) for words in texts]
    return list(place), np.concatenate(codes) if codes else np.zeros(0, np.int32), np.array([len(c) for c in codes], np.int64)


@dataclass
class ChainField:
    """Log-odds of every trait, and of every tag after another; ``bias`` is that of any word."""

    weights: dict[str, float]
    bias: float
    links: np.ndarray

    @classmethod
    def fit(cls, windows: list[list[str]], tags: list[list[bool]]) -> ChainField:
        """Maximise the chance of the tags, less a penalty on large weights, by adaptive gradient steps."""
        words, codes, lengths = coded(windows)
        truth = np.concatenate(tags).astype(float)
        starts = np.cumsum(lengths) - lengths
        uses = Counter(t for word in words for t in set(traits(word)))
        number = {trait: i for i, trait in enumerate(uses)}
        owner, held = np.array([(w, number[t]) for w, word in enumerate(words) for t in set(traits(word))]).T
        follows = np.ones(len(codes), bool)
        follows[starts] = False
        seen = np.zeros((2, 2))
        np.add.at(seen, (truth[:-1].astype(int)[follows[1:]], truth[1:].astype(int)[follows[1:]]), 1.0)
        values, spread = np.zeros(len(number) + 5), np.full(len(number) + 5, 1e-8)
        for _ in range(TRAINING_STEPS):
            odds = np.bincount(owner, values[held], len(words)) + values[-5]
            single, pairs = marginals(odds[codes], starts, values[-4:].reshape(2, 2))
            missing = truth - single[:, 1]
            by_word = np.bincount(codes, missing, len(words))
            slope = np.concatenate([np.bincount(held, by_word[owner], len(number)), [missing.sum()],
                                    (seen - pairs[follows].sum(axis=0)).ravel()]) - PENALTY * values
            spread += slope ** 2
            values += slope / np.sqrt(spread)
        kept = {trait: float(v) for trait, v in zip(number, values) if abs(v) > 0.01}
        return cls(kept, float(values[-5]), values[-4:].reshape(2, 2))

    def chances(self, texts: Iterable[list[str]]) -> list[np.ndarray]:
        """The chance of every token of every text to be toxic."""
        words, codes, lengths = coded(texts)
        if not len(codes):
            return [np.zeros(0)] * len(lengths)
        odds = np.fromiter((self.bias + sum(self.weights.get(t, 0.0) for t in traits(word)) for word in words), float, len(words))
        starts = (np.cumsum(lengths) - lengths)[lengths > 0]
        single, _ = marginals(odds[codes], starts, self.links)
        return np.split(single[:, 1], np.cumsum(lengths)[:-1])


def clues(chances: np.ndarray) -> tuple[float, float]:
    """Log-odds of the most suspicious token, and the logarithm of one plus the number of toxic tokens to be expected."""
    if not len(chances):
        return -FARTHEST, 0.0
    highest = min(float(chances.max()), 1.0 - 1e-9)
    return max(float(np.log(max(highest, 1e-9) / (1.0 - highest))), -FARTHEST), float(np.log1p(chances[chances > 0.01].sum()))


def spans(text: str, chances: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, highest chance) of each run of tokens that are rather toxic than not, in characters."""
    if not (chances > 0.5).any():
        return []
    found: list[tuple[int, int, float]] = []
    previous = False
    for token, chance in zip(re.finditer(r"\S+", text), chances.tolist()):
        if chance > 0.5:
            start, _, highest = found.pop() if previous else (token.start(), 0, 0.0)
            found.append((start, token.end(), max(highest, chance)))
        previous = chance > 0.5
    return found


@dataclass
class ToxicityModel:
    """A field and the logistic curve over the clues that it finds in a document."""

    field: ChainField | None
    curve: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(np.column_stack([np.ones(len(found)), found]) @ self.curve, -30, 30)))


def fitted_curve(found: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Intercept and slopes of a logistic regression, by Newton steps with a small penalty."""
    x = np.column_stack([np.ones(len(found)), found])
    curve = np.zeros(x.shape[1])
    for _ in range(50):
        chance = 1.0 / (1.0 + np.exp(-np.clip(x @ curve, -30, 30)))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + np.eye(len(curve)) * 0.1
        curve += np.linalg.solve(bend, x.T @ (toxic - chance) - 0.1 * curve)
    return curve


def signature(words: list[str]) -> np.ndarray:
    """Smallest hashes of a text's shingles, one for each of several ways to mix them."""
    shingles = {" ".join(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64, len(shingles))
    mixers = np.random.default_rng(0).integers(1, 2**63, SIGNATURE, dtype=np.uint64) | np.uint64(1)
    return np.array([((hashes * m) ^ (hashes * m >> np.uint64(31))).min() for m in mixers]).view(np.int64)


def voting_documents(labelled: DataFrame) -> DataFrame:
    """``labelled`` (id, text, toxic) with ``vote``: one, shared among near copies."""

    @F.pandas_udf("array<long>")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series([signature(text.split()) for text in texts])

    hashes = labelled.select("id", F.posexplode(signed("text")).alias("place", "hash"))
    shared = hashes.withColumn("shared", F.count("*").over(Window.partitionBy("place", "hash"))).groupBy("id").agg(F.max("shared").alias("shared"))
    return labelled.join(shared, "id").withColumn("vote", 1.0 / F.col("shared")).drop("shared")


def toxic_traits(voting: DataFrame) -> set[str]:
    """At most ``MARKS`` traits that mark toxic documents."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        votes: dict[str, list[float]] = defaultdict(lambda: [0.0, 0.0])
        for frame in frames:
            for text, toxic, vote in frame.itertuples(index=False):
                for trait in {t for word in set(text.split()) for t in traits(word)}:
                    votes[trait][toxic] += vote
                if len(votes) > 300_000:
                    yield pd.DataFrame([(t, *v) for t, v in votes.items()], columns=["trait", "fine", "toxic"])
                    votes.clear()
        yield pd.DataFrame([(t, *v) for t, v in votes.items()], columns=["trait", "fine", "toxic"])

    fine, toxic = voting.agg(F.sum(F.when(~F.col("toxic"), F.col("vote"))), F.sum(F.when(F.col("toxic"), F.col("vote")))).first()
    if not fine or not toxic:
        return set()
    counts = stored(voting.select("text", "toxic", "vote").mapInPandas(count, "trait string, fine double, toxic double").where("trait <> ''")
                    .groupBy("trait").agg(F.sum("fine").alias("fine"), F.sum("toxic").alias("toxic")), "trait-votes")
    needed = 2.0 * np.log(max(counts.count(), 1) / CHANCE_MARKS)
    both = F.col("fine") + F.col("toxic")
    # Twice the log-likelihood ratio of the trait's own share of toxic documents to the overall share.
    part = lambda seen, share: F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / (both * share))).otherwise(0.0)
    evidence = 2 * (part("fine", fine / (fine + toxic)) + part("toxic", toxic / (fine + toxic)))
    marks = counts.withColumn("evidence", evidence).where((F.col("toxic") > MARK_SHARE * both) & (F.col("evidence") > float(needed)))
    return {row.trait for row in marks.orderBy(F.desc("evidence"), "trait").limit(MARKS).select("trait").collect()}


def label_tokens(voting: DataFrame, marks: set[str]) -> DataFrame:
    """(words, tags) of windows: those of toxic documents that hold a mark, and all of other documents."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for text, toxic in frame.itertuples(index=False):
                words = text.split()
                tags = [toxic and any(t in marks for t in traits(word)) for word in words] if toxic else [False] * len(words)
                for start in range(0, len(words), WINDOW_TOKENS):
                    own = tags[start:start + WINDOW_TOKENS]
                    if not toxic or any(own):
                        found.append((words[start:start + WINDOW_TOKENS], own))
            yield pd.DataFrame(found, columns=["words", "tags"])

    return voting.select("text", "toxic").mapInPandas(cut, "words array<string>, tags array<boolean>")


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from documents (id, text, toxic), whose number the caller bounds.

    Three quarters of them, chosen by a hash of the id, label tokens for the field; the others fit the curve.
    """
    ship_package()
    spark = labelled.sparkSession
    unknown = ToxicityModel(None, np.array([-30.0, 0.0, 0.0]))
    quarter = F.pmod(F.xxhash64("id", F.lit("quarter")), F.lit(4))
    with arrow_batches_of(spark, BATCH):
        voting = stored(voting_documents(labelled).withColumn("quarter", quarter), "voting-documents")
        learning = voting.where("quarter > 0")
        marks = toxic_traits(learning)
        windows = stored(label_tokens(learning, marks).withColumn("marked", F.exists("tags", lambda t: t)), "token-windows")
        chosen = [windows.where(F.col("marked") == kind).dropDuplicates(["words"]).orderBy(F.xxhash64("words"), "words")
                  .limit(LABELLED_WINDOWS).collect() for kind in (True, False)]
        if not all(chosen):
            return unknown
        rows = chosen[0] + chosen[1]
        field = ChainField.fit([r.words for r in rows], [r.tags for r in rows])

        @F.pandas_udf("array<double>")
        def found_clues(texts: pd.Series) -> pd.Series:
            return pd.Series([np.array(clues(c)) for c in field.chances(text.split() for text in texts)])

        fitting = voting.where("quarter = 0").select(found_clues("text").alias("clues"), "toxic").toPandas()
    toxic = fitting["toxic"].to_numpy(dtype=float)
    if not 0 < toxic.sum() < len(toxic):
        return unknown
    return ToxicityModel(field, fitted_curve(np.stack(fitting["clues"]), toxic))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` from 0 to 1 and ``spans``, the toxic stretches with start, end (characters) and chance."""
    ship_package()

    @F.pandas_udf("score double, spans array<struct<start: int, end: int, chance: double>>")
    def judged(texts: pd.Series) -> pd.DataFrame:
        if model.field is None or not len(texts):
            return pd.DataFrame({"score": np.zeros(len(texts)), "spans": [[] for _ in texts]})
        texts = [text or "" for text in texts]
        chances = model.field.chances(text.split() for text in texts)
        return pd.DataFrame({"score": model.scores(np.array([clues(c) for c in chances])),
                             "spans": [[dict(zip(("start", "end", "chance"), s)) for s in spans(*pair)] for pair in zip(texts, chances)]})

    return judged.asNondeterministic()(text)  # evaluated once, however often its fields are used


def score_documents(docs: DataFrame, labels: DataFrame, learned: Column, max_documents: int = LABELLED_DOCUMENTS) -> DataFrame:
    """``docs`` (doc_id, text) with ``toxicity`` of each text, learned from labels (doc_id, toxic) where ``learned`` holds.

    The labelled documents are those with the smallest hash of their id, at most ``max_documents``.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(learned).groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").dropDuplicates(["doc_id"])
    model = fit_toxicity(texts.join(F.broadcast(chosen), "doc_id").withColumnRenamed("doc_id", "id"))  # at most max_documents small rows
    with arrow_batches_of(docs.sparkSession, BATCH):
        return stored(docs.select("doc_id", toxicity(F.col("text"), model).alias("found")), "toxicity").select("doc_id", "found.score", "found.spans")
