"""Collocations: phrases of two to four words that occur together far more often than apart, per language.

Phrases are counted in suffix trees that are cut off four words deep and built group by group.  A group takes all
suffixes that begin with certain prefixes, and its size is bounded by a memory budget.  A word that is more frequent
than the budget is no prefix by itself: its suffixes are divided by the next word, and so on while all words so far are
that frequent.  Since a prefix is at most as frequent as its rarest word, word counts alone give the division.  Each
group sorts its suffixes, which is the order of the tree's leaves, and reads the count of a phrase from the leaves below
it; phrases above a division get their count from several groups.

Texts are read once, into blocks of a million tokens.  Words too rare to be part of a result end a suffix, as
punctuation does.  Equal suffixes of a block travel together.

A-Z count as a-z.  Punctuation and line breaks end a piece, spaces and tabs a word.

Defined results: a null or empty text has no words; a null language counts as ``und``; repeated rows count each time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package
from boxline.llm.tables import arrow_batches_of, stored

MIN_COUNT = 30
# A longer phrase that makes up this percentage of a shorter one replaces it.
COVERED_PERCENT = 80
BLOCK_TOKENS = 1_000_000
# Suffixes that a group may hold in memory.
GROUP_SUFFIXES = 1_000_000
ID_BUCKETS = 1024
RANK_BUCKETS = 64
BATCH = "4m"

BREAK = b"."
BREAKS = bytes.maketrans(b",;:!?\n\v\f\r", BREAK * 9)
BLOCKS = "lang string, block long, tokens long, words array<binary>, uses array<long>, codes binary"
SUFFIXES = "part long, first binary, last binary, uses binary, depths binary"
# Two words of a suffix share an unsigned 64-bit integer; these select the first of them, or both.
UPPER, BOTH = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFFFFFFFFFF)


class OpenBlock:
    """Tokens of one language; each distinct word is kept once, and word 0 is the break between pieces."""

    def __init__(self) -> None:
        self.place: dict[bytes, int] = defaultdict()
        self.place.default_factory = self.place.__len__
        self.place[BREAK]
        self.codes: list[np.ndarray] = []
        self.tokens = 0

    def add(self, text: bytes | None) -> None:
        words = (text or b"").lower().translate(BREAKS).replace(BREAK, b" . ").split()
        words.append(BREAK)
        self.codes.append(np.fromiter(map(self.place.__getitem__, words), np.int32, len(words)))
        self.tokens += len(words)

    def closed(self, lang: str, number: int) -> pd.DataFrame:
        codes = np.concatenate(self.codes)
        uses = np.bincount(codes, minlength=len(self.place))[1:]
        row = lang, number, int(uses.sum()), list(self.place)[1:], uses, codes.tobytes()
        return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")])


def tokenised(docs: DataFrame, text: Column, lang: Column) -> DataFrame:
    """Blocks of tokens, each of one language."""

    def tokenise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        blocks: dict[str, OpenBlock] = defaultdict(OpenBlock)
        for frame in frames:
            for own_lang, own_text in frame.itertuples(index=False):
                blocks[own_lang].add(own_text)
                if blocks[own_lang].tokens >= BLOCK_TOKENS:
                    yield blocks.pop(own_lang).closed(own_lang, number)
                    number += 1
        for own_lang, block in blocks.items():
            yield block.closed(own_lang, number)
            number += 1

    rows = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), text.cast("binary").alias("text"))
    with arrow_batches_of(docs.sparkSession, BATCH):
        return stored(rows.mapInPandas(tokenise, BLOCKS), "phrase-tokens")


def frequent_words(blocks: DataFrame, min_count: int) -> DataFrame:
    """(lang, word, uses, id) of the words used at least ``min_count`` times; ids are small and unique over all languages."""
    counts = (blocks.select("lang", F.explode(F.arrays_zip("words", "uses")).alias("w")).groupBy("lang", F.col("w.words").alias("word"))
              .agg(F.sum("w.uses").alias("uses")).where(F.col("uses") >= min_count))
    bucketed = counts.withColumn("bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(ID_BUCKETS)))
    number = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    return stored(bucketed.select("lang", "word", "uses", (number * ID_BUCKETS + F.col("bucket")).alias("id")), "frequent-words")


def distinct_suffixes(first: np.ndarray, last: np.ndarray, uses: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same suffixes in order, each once, with their uses added up."""
    order = np.lexsort((last, first))
    first, last = first[order], last[order]
    starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (last[1:] != last[:-1])))
    return first[starts], last[starts], np.add.reduceat(uses[order], starts), depths[order][starts]


def block_suffixes(codes: np.ndarray, ids: np.ndarray, heavy: np.ndarray) -> tuple[np.ndarray, ...]:
    """The suffixes of two words or more in one block, as ``distinct_suffixes`` returns them.

    ``ids`` and ``heavy`` are by code, with id 0 for what ends a suffix.  The depth of a suffix is the number of words that
    decide its group: one more than the heavy words it begins with, up to four.
    """
    words = np.append(ids[codes], np.zeros(3, np.uint64))
    big = np.append(heavy[codes], np.zeros(3, bool))
    size = len(codes)
    a, b, c, d = (words[i:i + size] for i in range(4))
    c = np.where(b > 0, c, 0)
    d = np.where(c > 0, d, 0)
    depths = 1 + big[:size] * (1 + big[1:size + 1] * (1 + big[2:size + 2].astype(np.uint8)))
    used = np.flatnonzero((a > 0) & (b > 0))
    if not len(used):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64), np.zeros(0, np.uint8))
    shift = np.uint64(32)
    return distinct_suffixes((a << shift | b)[used], (c << shift | d)[used], np.ones(len(used), np.int64), depths[used].astype(np.uint8))


def prefix(first: np.ndarray, last: np.ndarray, depth: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``depth`` words of suffixes, with zeros in place of the others."""
    zero = np.uint64(0)
    return (first & np.where(np.equal(depth, 1), UPPER, BOTH),
            last & np.where(np.less(depth, 3), zero, np.where(np.equal(depth, 3), UPPER, BOTH)))


def group_of(first: np.ndarray, last: np.ndarray, depths: np.ndarray, groups: int) -> np.ndarray:
    """The group that a suffix's deciding words fall into."""
    head, tail = prefix(first, last, depths)
    mixed = (head * np.uint64(0x9E3779B97F4A7C15) ^ tail) * np.uint64(0xC2B2AE3D27D4EB4F)
    return ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) % np.uint64(groups)


def phrase_counts(first: np.ndarray, last: np.ndarray, uses: np.ndarray, depths: np.ndarray, min_count: int) -> pd.DataFrame:
    """The tree's nodes two to four words deep that are frequent, or that other groups may hold as well."""
    first, last, uses, depths = distinct_suffixes(first, last, uses, depths)
    found = []
    for depth in (2, 3, 4):
        head, tail = prefix(first, last, depth)
        starts = np.flatnonzero(np.append(True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])))
        deep = [None, None, head > 0, tail > np.uint64(0), (tail & ~UPPER) > 0][depth][starts]
        counts = np.add.reduceat(uses, starts)
        kept = deep & ((counts >= min_count) | (depths[starts] > depth))
        pairs = head[starts][kept], tail[starts][kept]
        words = [half for pair in pairs for half in (pair >> np.uint64(32), pair & ~UPPER)]
        found.append(pd.DataFrame(dict(zip("abcd", words)) | {"uses": counts[kept]}).astype("int64"))
    return pd.concat(found)


def frequent_phrases(blocks: DataFrame, words: DataFrame, min_count: int, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """(lang, words, uses) of all phrases of two to four words used at least ``min_count`` times."""
    total = words.agg(F.sum("uses")).first()[0] or 0
    groups = 1 + 2 * total // budget  # half full on average, since prefixes are dealt out whole

    def cut(own: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        columns = [c.split()[0] for c in SUFFIXES.split(", ")]
        if own.empty or found.empty:
            return pd.DataFrame(columns=columns)
        ids, heavy = np.zeros(len(own["words"][0]) + 1, np.uint64), np.zeros(len(own["words"][0]) + 1, bool)
        ids[found["code"]], heavy[found["code"]] = found["id"], found["uses"] > budget
        suffixes = block_suffixes(np.frombuffer(own["codes"][0], np.int32), ids, heavy)
        part = group_of(suffixes[0], suffixes[1], suffixes[3], groups)
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order], prepend=np.uint64(groups)))
        pieces = [np.split(column[order], starts[1:]) for column in (part, *suffixes)] if len(order) else [[]] * 5
        return pd.DataFrame([(int(p[0]), *(x.tobytes() for x in rest)) for p, *rest in zip(*pieces)], columns=columns)

    def grow(rows: pd.DataFrame) -> pd.DataFrame:
        kinds = {"first": np.uint64, "last": np.uint64, "uses": np.int64, "depths": np.uint8}
        return phrase_counts(*(np.frombuffer(b"".join(rows[c]), kind) for c, kind in kinds.items()), min_count)

    asked = (blocks.select(F.col("block").alias("asker"), "lang", F.posexplode("words").alias("code", "word")).join(words, ["lang", "word"])
             .select("asker", (F.col("code") + 1).alias("code"), "id", "uses"))
    with arrow_batches_of(blocks.sparkSession, BATCH):
        suffixes = blocks.select("block", "words", "codes").groupBy("block").cogroup(asked.groupBy("asker")).applyInPandas(cut, SUFFIXES)
        nodes = suffixes.groupBy("part").applyInPandas(grow, "a long, b long, c long, d long, uses long")
        counted = stored(nodes.groupBy(*"abcd").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= min_count), "phrase-counts")
    spelled = (counted.select("*", F.posexplode(F.array(*"abcd")).alias("place", "id")).where("id > 0")
               .join(words.select("id", "lang", F.col("word").cast("string").alias("word")), "id").groupBy(*"abcd", "uses", "lang")
               .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("found")))
    return spelled.select("lang", F.col("found.word").alias("words"), "uses")


def collocations(docs: DataFrame, text: Column, lang: Column, top: int, min_count: int = MIN_COUNT, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of every language by score.

    A phrase is as strong as its weakest division in two: score is 2,000,000 times its count ``a``, divided by the counts
    of both parts, ``l`` and ``r``, together.  Phrases that a longer one covers to ``COVERED_PERCENT`` are left out.  Returns
    lang, rank, phrase, a, l, r, n (words of the language) and score; ties go to the more frequent, then to the first in
    alphabetical order.
    """
    ship_package()
    blocks = tokenised(docs, text, lang)
    words = frequent_words(blocks, min_count)
    single = words.select("lang", F.array(F.col("word").cast("string")).alias("words"), "uses")
    known = stored(frequent_phrases(blocks, words, min_count, budget).union(single).select("*", F.array_join("words", " ").alias("phrase")), "phrases")
    size = F.size("words")
    phrases = known.where(size > 1)

    parts = phrases.select("lang", "phrase", F.col("uses").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    sides = parts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                         F.array_join(F.slice("words", F.col("k") + 1, size - F.col("k")), " ").alias("right"))
    divided = (sides.join(known.select("lang", F.col("phrase").alias("left"), F.col("uses").alias("l")), ["lang", "left"])
               .join(known.select("lang", F.col("phrase").alias("right"), F.col("uses").alias("r")), ["lang", "right"]))
    scored = divided.withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)"))  # exact beyond 64 bits
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest"))

    within = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.array_join(F.slice("words", start, n), " "))))
    covers = phrases.where(size > 2).select("lang", F.explode(within).alias("phrase"), "uses").groupBy("lang", "phrase").agg(F.max("uses").alias("longest"))
    left = weakest.join(covers, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longest") < COVERED_PERCENT * F.col("a"), F.lit(True)))

    # The best of each bucket first, so that one task ranks a bounded number of phrases for a language.
    order = F.desc("weakest.score"), F.desc("a"), F.col("phrase")
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(RANK_BUCKETS))
    ahead = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", bucket).orderBy(*order))).where(F.col("rank") <= top)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    sizes = blocks.groupBy("lang").agg(F.sum("tokens").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
