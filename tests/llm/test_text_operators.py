"""Quality rules, line removal, near-duplicates, tokenisation and language model against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe

from boxline.llm import byte_bpe, language_model, line_runs, quality, simhash
from boxline.session import scratch_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def ordered(found) -> list[tuple]:
    return sorted((tuple(r) for r in found), key=repr)


def counted(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_fixed_limits(documents, rows):
    verdict = quality.quality_verdict(F.col("text"), quality.QualityModel(None, 1.0))
    found = documents.select("doc_id", verdict.alias("v")).select("doc_id", "v.*").collect()
    expected = []
    for doc_id, text, *_ in rows:
        counts = counted(text)
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        expected.append((doc_id, *counts, failed, not failed))
    assert ordered(found) == ordered(expected)


def test_isolation_forest_sets_odd_statistics_apart():
    rng = np.random.default_rng(1)
    good = np.column_stack([rng.normal(5, 0.3, 2000), np.zeros(2000), np.zeros(2000), rng.exponential(0.02, 2000), rng.normal(6, 1, 2000)])
    bad = good[:200] + [0, 0.8, 0, 0, 0]
    x, is_good = np.vstack([good, bad]), np.arange(2200) < 2000
    forest = quality.grow_forest(good[::2], x)
    limit = quality.calibrate(forest.scores(x[1::2]), is_good[1::2])
    assert (forest.scores(good) <= limit).mean() > 0.95 and (forest.scores(bad) > limit).mean() > 0.95


def test_quality_model_without_labels_applies_fixed_limits_only(spark, documents, no_documents):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fit_quality_model(documents, labels).forest is None
    assert quality.fit_quality_model(no_documents, labels).forest is None


def line_key(line: str) -> str:
    return lowered(line.strip(" \t\n\v\f\r"))


def without_shared(rows: list[tuple], min_docs: int) -> list[tuple]:
    held = Counter(key for _, text, *_ in rows for key in {line_key(x) for x in (text or "").split("\n")} if key)
    result = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if held[line_key(x)] < min_docs]
        result.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return result


def test_shared_lines_are_dropped_from_every_document(spark, documents, rows):
    runs = line_runs.LineRuns(spark, scratch_dir(spark, "test-runs"))
    runs.add(documents, 0)
    found = line_runs.drop_shared_lines(documents, runs, 10)
    assert found.columns[:-1] == documents.columns
    digest = found.select("doc_id", "line_counts.n_lines", "line_counts.n_dropped", "text").collect()
    assert ordered(digest) == ordered(without_shared(rows, 10))


def test_line_runs_of_many_batches_are_compacted_and_equal_one_batch(spark, rows):
    runs = line_runs.LineRuns(spark, scratch_dir(spark, "test-runs"))
    usable = [r[:2] for r in rows]
    for batch in range(line_runs.FAN_IN + 1):
        part = spark.createDataFrame(usable[batch::line_runs.FAN_IN + 1], "doc_id long, text string")
        runs.add(part, batch)
        runs.add(part, batch)  # a repeated batch changes nothing
    assert sorted(r[0] for r in runs.live()) == [0, 1]
    whole = spark.createDataFrame(usable, "doc_id long, text string")
    found = line_runs.drop_shared_lines(whole, runs, 10).select("doc_id", "line_counts.n_lines", "line_counts.n_dropped", "text")
    assert ordered(found.collect()) == ordered(without_shared(rows, 10))


def fingerprint(text: str | None, size: int) -> int:
    words = WORD.findall(lowered(text))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_components_match_all_pairs(documents, rows):
    marks = [fingerprint(text, 3) for _, text, *_ in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(marks):
            root[i] = min(root[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 2)
    ids = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    expected = [(rows[i][0], marks[i] - (marks[i] >> 63 << 64), ids[root[i]]) for i in range(len(rows))]
    assert ordered(simhash.near_duplicate_components(documents, 3, 2).collect()) == ordered(expected)
    kept = simhash.keep_one_per_component(documents, 3, 2)
    assert kept.columns == documents.columns
    assert ordered(kept.select("doc_id").collect()) == ordered((i,) for i in ids.values())


@pytest.mark.parametrize("radius", [2, 4])
def test_covering_masks_catch_every_pair_within_the_radius(radius):
    rng = np.random.default_rng(0)
    masks = simhash.covering_masks(radius)
    for _ in range(2000):
        flips = sum(1 << int(b) for b in rng.choice(64, radius, replace=False))
        assert any(flips & m == 0 for m in masks)


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_chunked_encoding_equals_whole_text_encoding_and_round_trips(spark, documents, rows, ranks):
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(ranks), special_tokens={})
    for chunk, overlap in ((byte_bpe.CHUNK_CHARS, byte_bpe.OVERLAP_CHARS), (40, 8)):
        encoded = byte_bpe.encode_documents(documents, ranks, chunk, overlap)
        found = encoded.select("doc_id", "token_ids", byte_bpe.decoded(spark, F.col("token_ids"), ranks).alias("bytes")).collect()
        expected = [(i, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t, *_ in rows]
        digest = lambda r: (r[0], hashlib.md5(r[1]).digest(), hashlib.md5(r[2]).digest())
        assert ordered(map(digest, found)) == ordered(map(digest, expected))


@pytest.mark.parametrize("words", ["aa bb cc d e ", "a's  longer-word\n12 ", "unbrokenunbrokenunbroken b "])
def test_chunks_of_texts_of_any_length_hold_every_token_once(words, ranks):
    with open(ranks, "rb") as file:
        bpe = byte_bpe.ByteBpe(file.read())
    for length in range(24, 2 * 24 + 8 + 1):
        text = (words * length)[:length]
        parts = [byte_bpe.own_part(*chunk) for chunk in byte_bpe.chunks(text, 24, 8)]
        assert "".join(parts) == text
        assert b"".join(map(bpe.encode, parts)) == bpe.encode(text)


def test_language_model_base_score_and_even_mixture(documents, rows):
    """Without held-out texts the three shares weigh the same, which plain counting can follow."""
    learned = F.coalesce(F.col("doc_id"), F.lit(0)) % 4 != 1
    found = language_model.score_documents(documents.select("doc_id", "text"), learned, F.lit(False)).collect()
    tokens = [(i, (i or 0) % 4 != 1, ["\n", *WORD.findall(lowered(t)), "\n"]) for i, t, *_ in rows]
    words = Counter(w for _, use, ws in tokens if use for w in ws[1:])
    pairs = Counter(p for _, use, ws in tokens if use for p in zip(ws, ws[1:]))
    total, distinct = sum(words.values()), len(words)
    expected = []
    for i, use, ws in tokens:
        base = sum(math.log10((words[w] + 1) / (total + distinct + 1)) for w in ws[1:])
        mixed = 0.0
        for before, w in zip(ws, ws[1:]):
            word = words[w] / total
            bigram = pairs[before, w] / words[before] if words[before] else word
            mixed += math.log10((1 / (distinct + 1) + word + bigram) / 3)
        expected.append((i, use, len(ws) - 1, sum(words[w] > 0 for w in ws[1:]), total, round(base, 6), round(mixed, 6)))
    assert ordered((*r[:5], round(r[5], 6), round(r[6], 6)) for r in found) == ordered(expected)


def test_language_model_prefers_texts_like_those_it_learned(spark):
    """Texts that follow fixed word pairs score better than the unigram base; shuffled ones score worse."""
    rng = np.random.default_rng(2)
    follow = {f"w{i}": [f"w{(7 * i + j) % 50}" for j in (1, 2)] for i in range(50)}

    def text() -> str:
        words = [f"w{rng.integers(50)}"]
        while len(words) < 60:
            words.append(follow[words[-1]][rng.integers(2)])
        return " ".join(words)

    texts = [text() for _ in range(300)]
    texts += [" ".join(rng.permutation(t.split())) for t in texts[:50]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = language_model.score_documents(docs, F.col("doc_id") < 250, F.col("doc_id") % 5 == 0).where("doc_id >= 250").collect()
    usual, mixed = ([r for r in scored if (r.doc_id < 300) == side] for side in (True, False))
    assert sum(r.score - r.base_score for r in usual) / 50 > 30
    assert sum(r.score for r in usual) / 50 > sum(r.score for r in mixed) / 50 + 30


def test_mixture_weights_find_the_mixture_that_made_the_tokens():
    """Half of the tokens can only come from the bigram share, half only from the uniform one."""
    import pandas as pd
    reach = language_model.STEPS * language_model.REACH
    grid = pd.DataFrame({"bucket": [4, 4], "word": [-reach, -reach], "bigram": [80, -reach], "tokens": [5000, 5000]})
    assert language_model.mixture_weights(grid)[4] == pytest.approx([0.5, 0.0, 0.5], abs=0.01)


def test_text_operators_accept_empty_tables(spark, no_documents, ranks):
    runs = line_runs.LineRuns(spark, scratch_dir(spark, "test-runs"))
    runs.add(no_documents, 0)
    assert line_runs.drop_shared_lines(no_documents, runs, 10).count() == 0
    assert simhash.near_duplicate_components(no_documents, 3, 2).count() == 0
    assert simhash.keep_one_per_component(no_documents, 3, 2).count() == 0
    assert byte_bpe.encode_documents(no_documents, ranks).count() == 0
    assert language_model.score_documents(no_documents, F.lit(True), F.lit(False)).count() == 0
