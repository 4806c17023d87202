"""The corpus queries and the pipeline on a small folder with odd rows and columns whose names clash."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from boxline.llm import byte_bpe, catalog, line_runs, quality
from boxline.session import scratch_dir
from tests.llm.test_text_operators import WORD, counted, fingerprint, lowered, ordered, without_shared


def group(doc_id: int | None, groups: int) -> int:
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % groups


@pytest.fixture(scope="module")
def folder(spark, rows) -> str:
    """Made-up documents, labels and pages; every table has columns named like those of another."""
    path = scratch_dir(spark, "test-corpus")
    docs = [(i, t, s, ["en", "fr", None][(i or 0) % 3], len(t or ""), 1, "x") for i, t, s, *_ in rows]
    spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, n_chars long, quality int, verdict string").repartition(
        3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 4 > 0), int(i % 9 == 0), "x", "y") for i in range(0, 80, 2)] + [(1, None, None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int, url string, text string").write.parquet(f"{path}/labels.parquet")
    pages = [(i, f"HTTP://A{i % 3}.example.org/en/{i}", "<p>x</p>", 0, 1) for i in range(30)] + [(30, None, None, None, None), (31, "none", "", 1, 1)]
    spark.createDataFrame(pages, "page_id long, url string, html string, quality int, toxic int").write.parquet(f"{path}/pages.parquet")
    return path


def test_document_counts_lines_and_fingerprints(spark, folder, rows):
    verdicts = catalog.quality_verdicts(spark, folder).collect()
    assert ordered(r[:6] for r in verdicts) == ordered((i, *counted(t)) for i, t, *_ in rows)
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.kept and r.base_failed) for r in verdicts)
    lines = catalog.shared_line_removal(spark, folder).collect()
    assert ordered(lines) == ordered((*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in without_shared(rows, 10))
    marks = catalog.near_duplicates(spark, folder).collect()
    assert ordered((r.doc_id, r.fingerprint) for r in marks) == ordered((i, f"{fingerprint(t, 3):016x}") for i, t, *_ in rows)


def test_token_digests_are_those_of_the_tokeniser(spark, folder, rows):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks=tiktoken.load.load_tiktoken_bpe(ranks))
    expected = []
    for doc_id, text, *_ in rows:
        ids = np.array(known.encode_ordinary(text or ""), "<u4")
        expected.append((doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert ordered(catalog.token_digests(spark, folder).collect()) == ordered(expected)


def test_text_scores_learn_only_from_the_stated_documents(spark, folder, rows):
    tokens = [[*WORD.findall(lowered(t)), "\n"] for _, t, *_ in rows]
    uses = Counter(w for (i, *_), words in zip(rows, tokens) if group(i, 7) != 2 for w in words)
    total, expected = sum(uses.values()), []
    for (doc_id, *_), words in zip(rows, tokens):
        base = sum(math.log10((uses[w] + 1) / (total + len(uses) + 1)) for w in words)
        expected.append((doc_id, group(doc_id, 7) == 2, len(words), sum(uses[w] > 0 for w in words), total, round(base, 6)))
    found = catalog.text_scores(spark, folder).collect()
    assert ordered((*r[:5], round(r.base_score, 6)) for r in found) == ordered(expected)
    # The learned mixture predicts unseen and seen texts better than single words do.
    assert sum(r.score for r in found) > sum(r.base_score for r in found) and all(r.score <= 0 for r in found)


def test_urls_and_new_queries_run_on_odd_tables(spark, folder, rows):
    verdicts = {r.page_id: r for r in catalog.url_verdicts(spark, folder).collect()}
    assert len(verdicts) == 32 and verdicts[30].host == verdicts[31].path == "" and verdicts[31].verdict == "allow"
    assert (verdicts[12].host, verdicts[12].rule, verdicts[12].verdict) == ("a0.example.org", "example.org/en/1", "block")
    toxic = catalog.toxicity_scores(spark, folder).collect()
    assert ordered((r.doc_id, r.held_out) for r in toxic) == ordered((i, group(i, 4) == 2) for i, *_ in rows)
    assert {r.lang for r in catalog.common_phrases(spark, folder).collect()} <= {"en", "fr", "und"}
    assert catalog.filter_orders(spark, folder).count() == 3 * 600


def test_forest_learns_from_the_label_table(spark):
    """Made-up texts: bad ones are as long as good ones but full of symbols, or of very long words."""
    rng = random.Random(4)
    word = lambda bad: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9) * (5 if bad == 2 else 1))) + "#" * (bad == 1)
    rows = [(i, " ".join(word(i % 10 % 3 if i % 10 < 3 else 0) for _ in range(rng.randint(60, 300))), int(i % 10 in (1, 2))) for i in range(900)]
    docs = spark.createDataFrame([(i, t, 0) for i, t, _ in rows], "doc_id long, text string, quality int").repartition(3)
    labels = spark.createDataFrame([(i, 1 - bad, "x") for i, _, bad in rows if i % 2], "doc_id long, quality int, text string")
    labels = labels.union(spark.createDataFrame([(i, 1 - bad, "x") for i, _, bad in rows if i % 4 == 0], labels.schema))
    model = quality.fit_quality_model(docs, labels)
    kept = {r.doc_id: r.v.kept for r in docs.select("doc_id", quality.quality_verdict(F.col("text"), model).alias("v")).collect()}
    unseen = [(kept[i], bad) for i, _, bad in rows if i % 4 == 2]
    assert np.mean([k for k, bad in unseen if not bad]) > 0.9 and not any(k for k, bad in unseen if bad)


def test_the_first_document_keeps_its_copy_of_a_shared_line(spark):
    docs = spark.createDataFrame([(i, f"own {i}\n Shared\nShared\nrare {i % 9}") for i in range(40, 10, -1)], "doc_id long, text string")
    runs = line_runs.LineRuns(spark, scratch_dir(spark, "test-runs"))
    runs.add_in_batches(docs, catalog.LINE_BATCHES)
    assert sorted(r[0] for r in runs.live()) == [0] * (catalog.LINE_BATCHES - line_runs.FAN_IN) + [1]
    found = dict(line_runs.drop_shared_lines(docs, runs, 10, keep_first=True).select("doc_id", "text").collect())
    assert found == {i: f"own {i}\n" + (" Shared\nShared\n" if i == 11 else "") + f"rare {i % 9}" for i in range(11, 41)}


def test_pipeline_stages_take_effect(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        assert docs.columns == before.columns and 0 < docs.count() <= before.count(), name
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}
    texts = {i: t for i, t, *_ in rows}
    assert all(len(WORD.findall(texts[r.doc_id] or "")) >= 50 for r in packed if r.doc_id is not None)
    sizes = Counter()
    for r in packed:
        sizes[r.bin_id] += r.n_tokens
    assert max(sizes.values()) <= catalog.SEQUENCE_TOKENS


def test_pipeline_of_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
    assert docs.count() == 0
