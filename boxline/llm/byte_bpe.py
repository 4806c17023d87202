"""Byte-level BPE encoding and decoding of documents.

Short texts are encoded where they lie.  A longer text is cut into chunks that overlap, so that several
tasks share it.  Each chunk pre-tokenises its overlaps and looks for the place where pre-token boundaries
resynchronise: wherever a scan starts, it has a boundary between a visible character and the space or line
break after it.  The two chunks of an overlap therefore find the same place without exchanging anything;
one encodes up to it, the other from it.  An overlap without such a place is widened, to the text's end if
need be, so a word of any length stays whole.  Decoding concatenates the bytes of the tokens.

Token ids are stored as little-endian unsigned 32-bit integers.

Defined results: a null or empty text has no tokens; special-token strings in a text are ordinary text;
repeated rows are encoded one by one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package

# How the vocabulary's texts are split into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256
# The tokeniser's own splitter fails on white space of about a million characters; long runs are split here.
LONG_SPACE = re.compile(r"\s{10000}")


class ByteBpe:
    """Encoder and decoder for the ranks in the content of a .tiktoken file."""

    def __init__(self, ranks_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}

    @cached_property
    def by_text(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def by_piece(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def encode(self, text: str) -> bytes:
        if LONG_SPACE.search(text):
            ids = [i for piece in regex.findall(SPLIT_PATTERN, text) for i in self.by_piece.encode_ordinary(piece)]
        else:
            ids = self.by_text.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def resynchronised(overlap: str) -> int | None:
    """The first pre-token boundary in ``overlap`` that does not depend on where the scan began."""
    for piece in regex.finditer(SPLIT_PATTERN, overlap):
        end = piece.end()
        if overlap[end:end + 1] in (" ", "\n") and end < len(overlap) and not overlap[end - 1].isspace():
            return end
    return None


def overlaps(text: str, chunk_chars: int, overlap_chars: int) -> list[tuple[int, int]]:
    """(start, length) of the overlap between each chunk and the next; each holds a place to stitch."""
    found, start = [], chunk_chars
    while start < len(text):
        length = overlap_chars
        while resynchronised(text[start:start + length]) is None and start + length < len(text):
            length *= 2
        if resynchronised(text[start:start + length]) is None:
            break
        found.append((start, min(length, len(text) - start)))
        start += max(length, chunk_chars)
    return found


def chunks(text: str, chunk_chars: int, overlap_chars: int) -> Iterator[tuple[str, int, int]]:
    """Chunks as (text, length of the overlap at its start, length of that at its end)."""
    shared = [(0, 0), *overlaps(text, chunk_chars, overlap_chars), (len(text), 0)]
    for (start, head), (end, tail) in zip(shared, shared[1:]):
        yield text[start:end + tail], head, tail


def own_part(chunk: str, head: int, tail: int) -> str:
    """The part of a chunk between the places where it is stitched to its neighbours."""
    start = resynchronised(chunk[:head]) if head else 0
    end = len(chunk) - tail + resynchronised(chunk[len(chunk) - tail:]) if tail else len(chunk)
    return chunk[start:end]


def _ranks(spark: SparkSession, ranks_path: str):
    """The vocabulary file, about a megabyte, for every task."""
    return spark.sparkContext.broadcast(Path(ranks_path).read_bytes())


def encode_documents(docs: DataFrame, ranks_path: str, chunk_chars: int = CHUNK_CHARS,
                     overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """(doc_id, token_ids) of every row; ``ranks_path`` is a .tiktoken file on the driver."""
    ship_package()
    ranks = _ranks(docs.sparkSession, ranks_path)
    key = ["doc_id", "row_hash", "row_check"]

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = ByteBpe(ranks.value)
        for batch in texts:
            yield batch.map(bpe.encode)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for *row, text in frame.itertuples(index=False):
                parts = list(chunks(text, chunk_chars, overlap_chars))
                for number, (chunk, head, tail) in enumerate(parts):
                    yield pd.DataFrame([(*row, len(parts), number, chunk, head, tail)],
                                       columns=[*key, "chunks", "chunk", "text", "head", "tail"])

    @F.pandas_udf("string")
    def stitched(texts: pd.Series, heads: pd.Series, tails: pd.Series) -> pd.Series:
        return pd.Series(list(map(own_part, texts, heads, tails)), dtype=object)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        """One result for each copy of the row: equal rows have equal chunks."""
        copies = len(rows) // int(rows["chunks"].iloc[0])
        ids = b"".join(rows.drop_duplicates("chunk").sort_values("chunk")["token_ids"])
        return pd.DataFrame({"doc_id": rows["doc_id"].iloc[:1].repeat(copies), "token_ids": [ids] * copies})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= chunk_chars).select("doc_id", encode("text").alias("token_ids"))
    # Ids travel as text: a column with nulls would otherwise lose digits on its way to pandas.
    long = (texts.where(F.length("text") > chunk_chars)
            .select(F.col("doc_id").cast("string"), F.xxhash64("doc_id", "text").alias("row_hash"), F.hash("doc_id", "text").alias("row_check"), "text")
            .mapInPandas(cut, "doc_id string, row_hash long, row_check int, chunks int, chunk int, text string, head int, tail int"))
    spread = long.repartition("row_hash", "chunk")
    encoded = spread.select(*key, "chunks", "chunk", encode(stitched("text", "head", "tail")).alias("token_ids"))
    joined = encoded.groupBy(*key).applyInPandas(join, "doc_id string, token_ids binary")
    return short.union(joined.withColumn("doc_id", F.col("doc_id").cast("long")))


def decoded(spark: SparkSession, token_ids: Column, ranks_path: str) -> Column:
    """The bytes that stored token ids stand for."""
    ship_package()
    ranks = _ranks(spark, ranks_path)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = ByteBpe(ranks.value)
        for batch in batches:
            yield batch.map(bpe.decode)

    return decode(token_ids)
