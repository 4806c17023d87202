"""Packing, vector search, web archives, page extraction and URL rules."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from datetime import datetime
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from boxline.llm import catalog, html_content, packing, url_rules, vector_search, warc
from boxline.session import scratch_dir


def packed(docs, capacity: int) -> pd.DataFrame:
    pieces = packing.pack_documents(docs, packing.word_tokens(F.col("text")), F.col("source"), F.xxhash64(F.lower("text")), capacity)
    return pieces.withColumn("doc_id", F.col("doc_id").cast("string")).toPandas()  # pandas would round ids beside nulls


def test_packing_covers_every_token_once_and_keeps_conflicts_apart(documents, rows):
    found = packed(documents, 100)
    sizes = sorted(len((text or "").split()) + 1 for _, text, *_ in rows)
    assert found["n_tokens"].sum() == sum(sizes)
    assert set(found["doc_id"].dropna().astype(int)) == {r[0] for r in rows if r[0] is not None}
    assert (found.groupby("bin_id")["n_tokens"].sum() <= 100).all()
    assert (found.groupby("bin_id")["n_tokens"].sum() == found.groupby("bin_id")["bin_tokens"].first()).all()
    source = {i: s for i, _, s, *_ in rows if i is not None}
    known = found[found["doc_id"].notna()].assign(source=lambda f: f["doc_id"].astype(int).map(source))
    assert not known.duplicated(["bin_id", "source"]).any()


def test_each_piece_goes_to_the_tightest_bin_without_conflict():
    rng = np.random.default_rng(3)
    pieces = pd.DataFrame({"n_tokens": rng.integers(1, 60, 400), "source": rng.choice(list("aaabcdefgh"), 400), "cluster": rng.integers(0, 150, 400)})
    bins, filled = packing.pack_block(pieces, 64)
    order = np.argsort(-pieces["n_tokens"].to_numpy(), kind="stable")
    space, held = {}, {}
    for i in order:
        size, own = pieces["n_tokens"][i], {("s", pieces["source"][i]), ("c", pieces["cluster"][i])}
        open_bins = [space[b] for b in space if space[b] >= size and not held[b] & own]
        chosen = bins[i]
        if open_bins:
            assert space[chosen] == min(open_bins) and not held[chosen] & own
        else:
            assert chosen not in space
        space[chosen] = space.get(chosen, 64) - size
        held[chosen] = held.get(chosen, set()) | own
    assert len(filled) == len(space)


def test_packing_an_empty_table(no_documents):
    assert packed(no_documents, 100).empty


def test_near_copies_from_different_sources_do_not_share_a_sequence(spark, tmp_path):
    text = " ".join([" ".join(f"é{i}" for i in range(30))] * 3)
    rows = [(i, t, f"s{i}") for i, t in enumerate([text, text + " end", text + " fin", text.upper(), "something else"])]
    rows += [(None, text, "s5"), rows[0]]
    spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    found = catalog.packed_sequences(spark, str(tmp_path)).toPandas()
    assert len(found) == 7 and found["bin_id"].nunique() == 6


def true_neighbours(ids: np.ndarray, x: np.ndarray, query: int, wanted: int) -> list[tuple[int, float]]:
    scores = [(float(sum(float(a) * float(b) for a, b in zip(x[query], other))), int(i)) for i, other in zip(ids, x) if i != ids[query]]
    return [(i, s) for s, i in sorted(scores, key=lambda r: (-r[0], r[1]))[:wanted]]


def test_vector_search_finds_nine_of_ten_true_neighbours(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((1500, 24)).astype(np.float32) * rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<float>")
    found = vector_search.nearest_vectors(rows, "id", "v", F.col("id") % 20 == 0, 10).toPandas()
    assert found["query_id"].nunique() == 75 and (found.groupby("query_id")["rank"].max() == 10).all()
    hits = 0
    for query, own in found.groupby("query_id"):
        assert own.sort_values(["score", "id"], ascending=[False, True])["rank"].is_monotonic_increasing
        hits += len(set(own["id"]) & {i for i, _ in true_neighbours(np.arange(1500), x, query, 10)})
    assert hits / 750 >= 0.9


def test_vector_search_ties_copies_and_odd_vectors(spark):
    """Copies fill more than one block; null, zero, non-finite and shorter vectors lie among them."""
    copies = [(i, [1.0, 2.0, 0.1]) for i in range(2 * vector_search.CANDIDATE_BLOCK)]
    odd = [(9001, None), (9002, []), (9003, [0.0, 0.0, 0.0]), (9004, [1.0, None, 1.0]), (9005, [float("nan")] * 3),
           (9006, [float("inf"), 1.0, 1.0]), (None, [1.0, 2.0, 0.1]), (0, [1.0, 2.0, 0.1]), (9007, [1.0])]
    rows = spark.createDataFrame(copies + odd, "id long, v array<double>")
    found = vector_search.nearest_vectors(rows, "id", "v", F.col("id").isin(0, 7, 9003), 5).orderBy("query_id", "rank").collect()
    score = 1.0 * 1.0 + 2.0 * 2.0 + 0.1 * 0.1
    assert [tuple(r) for r in found] == [(0, r, r, score) for r in range(1, 6)] + [(7, r + 1, r, score) for r in range(5)]
    few = rows.where("id >= 9001 OR id < 3")
    assert vector_search.nearest_vectors(few, "id", "v", F.col("id") == 0, 20).count() == 3
    assert vector_search.nearest_vectors(rows.limit(0), "id", "v", F.lit(True), 20).count() == 0


def test_vector_search_returns_every_candidate_of_a_small_table(spark):
    x = np.array([[(1 + i / 10) * (-1) ** i] for i in range(15)])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    found = vector_search.nearest_vectors(rows, "id", "v", F.lit(True), 20).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.id) for r in found] == [(q, i) for q in range(15) for i, _ in true_neighbours(np.arange(15), x, q, 20)]


def test_vector_search_finds_neighbours_outside_tight_groups(spark):
    """Nearly all vectors have close copies; the others' neighbours are much less similar."""
    rng = np.random.default_rng(7)
    x = np.concatenate([np.repeat(rng.standard_normal((60, 16)), 30, axis=0), rng.standard_normal((40, 16))])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    found = vector_search.nearest_vectors(rows, "id", "v", F.col("id") >= 1800, 20).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.id) for r in found] == [(q, i) for q in range(1800, 1840) for i, _ in true_neighbours(np.arange(1840), x, q, 20)]


def test_best_neighbours_of_several_blocks():
    rng = np.random.default_rng(2)
    blocks = [(rng.integers(0, 5, 40), rng.integers(0, 30, 40)) for _ in range(4)]
    score = lambda q, i: (q * 7 + i * 11) % 13 / 4.0
    got = vector_search.best_of([(q, i, score(q, i)) for q, i in blocks], 6)
    pairs = {(int(q), int(i)) for block in blocks for q, i in zip(*block)}
    want = [(q, i) for q in range(5) for i in sorted((i for p, i in pairs if p == q), key=lambda i: (-score(q, i), i))[:6]]
    assert list(zip(got[0].tolist(), got[1].tolist())) == want and (got[2] == score(got[0], got[1])).all()


@pytest.mark.parametrize("grouped, most", [(True, 0.1), (False, 1.0)])
def test_vector_search_compares_less_than_brute_force(grouped, most):
    rng = np.random.default_rng(3)
    x = np.repeat(rng.standard_normal((100, 32)), 60, axis=0) + 0.05 * rng.standard_normal((6000, 32)) if grouped else rng.standard_normal((6000, 32))
    x = rng.permutation(x / np.linalg.norm(x, axis=1, keepdims=True))
    similarity = vector_search.expected_similarity(x[:5000], len(x), 20, 1.0)
    tables = vector_search.cheapest_tables(x[:5000], len(x), 1.0, similarity)
    queries = np.arange(0, len(x), 20)
    compared = tables.compared(x, x[queries])
    products = x[queries] @ x.T
    nearest = np.argsort(-products, axis=1)[:, 1:21]
    unsure = np.take_along_axis(products, nearest[:, -1:], axis=1)[:, 0] < similarity
    in_first = np.bincount(tables.buckets(x)[:, 0], minlength=tables.size)
    compared[unsure] += [len(x) - in_first[own[own < tables.size]].sum() for own, more in zip(tables.probes(x[queries]), unsure) if more]
    assert compared.mean() < most * len(x) + 1e-9 if grouped else compared.max() <= len(x)
    filed = tables.buckets(x)
    found = [np.isin(filed[near], own).any(axis=1).mean() for near, own in zip(nearest, tables.probes(x[queries]))]
    assert np.mean(np.where(unsure, 1.0, found)) >= 0.9


PAGES = [(0, "http://b.example.com/x?q=1", "<p>one</p>"), (1, "http://a.example.com/y", "<p>one</p>"), (2, None, None), (3, "http://a.example.com/y", ""),
         (4, "http://a.example.com/a\r\nb", "é" * 3000), (5, "no scheme", "x\r\n\r\nWARC/1.1\r\n"), (10**17 + 1, "http://b.example.com/x", "<p>one</p>"),
         (None, "http://b.example.com/z", "z"), (0, "http://b.example.com/x?q=1", "<p>one</p>")]


def test_archives_return_every_page_and_one_ordered_index(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    folder = scratch_dir(spark, "test-archives")
    archives = warc.write_archives(pages, folder, datetime(2024, 5, 6, 7, 8, 9))
    found = warc.merge_captures(warc.read_archives(archives, folder))
    rows = found.collect()
    first = {}
    for page_id, _, text in sorted((p for p in PAGES if p[0] is not None), key=lambda p: p[0]):
        first.setdefault(text or "", page_id)
    expected = []
    for page_id, _, text in PAGES:
        payload = (text or "").encode()
        revisit = first.get(text or "", page_id) != page_id
        expected.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         "revisit" if revisit else "response", first[text or ""] if revisit else None))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows), key=repr) == sorted(expected, key=repr)
    keys = [(r.url_key, r.captured_at, -1 if r.page_id is None else r.page_id) for r in rows]
    assert keys == sorted(keys)
    assert warc.read_archives(warc.write_archives(pages.limit(0), scratch_dir(spark, "test-archives"), datetime(2024, 1, 1)), folder).count() == 0


def test_crawls_in_one_folder_merge_into_one_history(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)
    folder = scratch_dir(spark, "test-archives")
    days = datetime(2024, 5, 6), datetime(2024, 5, 7)
    later, earlier = (warc.write_archives(pages, folder, day) for day in reversed(days))
    records = warc.read_archives(earlier.union(later), folder)
    merged = warc.merge_captures(records, range_records=4)
    assert merged.rdd.getNumPartitions() == 5
    rows = merged.collect()
    keys = [(r.url_key, r.captured_at, -1 if r.page_id is None else r.page_id) for r in rows]
    assert keys == sorted(keys) and len({(r.archive, r.offset) for r in rows}) == 2 * len(PAGES)
    assert [r.captured_at for r in rows if r.page_id == 1] == list(days)


def test_loser_tree_merges_runs_of_any_number():
    rng = np.random.default_rng(5)
    for count in range(8):
        runs = [sorted(map(tuple, rng.integers(0, 9, (int(rng.integers(0, 6)), 1)).tolist())) for _ in range(count)]
        assert list(warc.LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)


PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy  this</div><article><h1>Head &amp; line</h1>
<p>First <b>bold</b>word {0}</p><aside>Not this</aside><p>Second&nbsp;part</p><ul><li>Point</li></ul><div id="comments"><p>Reader says</p></div></article>
<div class="related"><p>{1}</p></div><footer>&copy; me</footer></body></html>"""


def test_pages_yield_their_article_and_nothing_else(spark):
    """Made-up pages, some with far more words around the article than in it."""
    rows = [(i, PAGE.format("w " * i, "other " * (50 - i))) for i in range(30)]
    rows += [(100, None), (101, ""), (102, "<nav>Only a menu</nav>"), (103, "plain words"), (None, rows[1][1]), (1, rows[1][1])]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    costs = html_content.learn_tag_costs(pages)
    found = pages.select("page_id", html_content.extracted_text(F.col("html"), costs).alias("text")).collect()
    expected = lambda i: " ".join(f"Head & line First boldword {'w ' * i} Second part Point".split())
    texts = {r.page_id: r.text for r in found if r.page_id is not None and r.page_id < 30}
    assert texts == {i: expected(i) for i in range(30)}
    assert {r.page_id: r.text for r in found if r.page_id is not None and r.page_id >= 100} == {100: "", 101: "", 102: "", 103: "plain words"}
    assert html_content.learn_tag_costs(pages.limit(0)) == {}


@pytest.mark.parametrize("div", ['<div class="ad">Buy this</div>', '<div class="quote">Said <b>so</b></div>', "<div><div>Said</div> so</div>"])
@pytest.mark.parametrize("around, place", [("<article>{}</article>", 0), ("<article>{}</article>", 1), ("<article>{}</article>", 2), ("<div>{}</div>", 1)])
def test_a_div_does_not_cut_the_article(div, place, around):
    """Made-up pages, with costs as learned where no article holds a div."""
    parts = ["<p>" + "first " * 9 + "</p>", "<p>" + "second " * 30 + "</p>"]
    parts.insert(place, div)
    page = "<div>Other</div>" + around.format("".join(parts)) + "<div>Other words</div>"
    said = [] if "ad" in div else ["Said", "so"]
    expected = ["first"] * 9 + ["second"] * 30
    at = (0, 9, 39)[place]
    assert html_content.main_text(page, {"div": 80.0, "article": 80.0}).split() == expected[:at] + said + expected[at:]


def test_end_tags_of_left_out_elements_do_not_count_as_outside_articles(spark):
    pages = spark.createDataFrame([(i, PAGE.format("w", "other")) for i in range(3)], "page_id long, html string")
    assert not {"div", "/div"} & html_content.learn_tag_costs(pages).keys()


@pytest.mark.parametrize("wrapper", ['<div class="content no-sidebar">{}</div>', '<div class="header-fixed">{}</div>', '<div id="search">{}</div>',
                                     "<form>{}</form>", '<main><div class="sidebar">{}</div></main>'])
def test_elements_around_the_article_are_not_left_out(wrapper):
    page = wrapper.format("<nav>Menu</nav><article><p>The text</p><aside>Not this</aside></article>")
    assert html_content.main_text(page, {"article": 80.0}) == "The text"


URLS = [(1, "HTTP://Sub.Example.ORG/es/x?y=1", "sub.example.org", "/es/x", "example.org/es/", "block"),
        (2, "http://example.org/en/12#top", "example.org", "/en/12", "example.org/en/1", "block"),
        (3, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (4, "http://a.com/de", "a.com", "/de", None, "allow"), (5, "http://a.com/de/", "a.com", "/de/", "com/de/", "block"),
        (6, None, "", "", None, "allow"), (7, "a.org/x", "", "", None, "allow"), (8, "http://org?x=/", "org", "", None, "allow"),
        (9, "x://y.net/spam/1", "y.net", "/spam/1", None, "block"), (9, "x://y.net/spam/1", "y.net", "/spam/1", None, "block")]


@pytest.mark.parametrize("labelled", [True, False])
def test_stated_rules_decide_before_mined_ones(spark, labelled):
    stated = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    seen = [(f"http://h{i}.net/{'spam' if i % 4 == 0 else 'good'}/{i}", i % 4 == 0) for i in range(400)] if labelled else []
    mined = url_rules.mine_rules(spark.createDataFrame(seen, "url string, bad boolean"))
    assert mined == ([frozenset({"path:spam"})] if labelled else [])
    found = url_rules.judge_urls(spark.createDataFrame([u[:2] for u in URLS], "page_id long, url string"), stated, mined).collect()
    expected = [(i, host, path, rule, verdict if labelled or "spam" not in path else "allow") for i, _, host, path, rule, verdict in URLS]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_mined_rules_equal_counting_all_combinations(spark):
    """Made-up labels: two hosts are bad, one only with a certain path, and some labels are wrong."""
    rng = np.random.default_rng(6)
    seen = []
    for i in range(3000):
        host, path, more = f"h{rng.integers(12)}.net", f"p{rng.integers(5)}", f"q{rng.integers(3)}"
        bad = host == "h1.net" or (host, path) == ("h2.net", "p3")
        seen.append((f"http://{host}/{path}/{more}/{i}", bool(bad ^ (rng.random() < 0.01))))
    found = url_rules.mine_rules(spark.createDataFrame(seen + seen[:500], "url string, bad boolean"), min_pages=20)
    tokens = [(frozenset([f"host:{u.split('/')[2]}", *[f"path:{s}" for s in u.split("/")[3:6]]]), bad) for u, bad in seen]
    matches, right = Counter(), Counter()
    for own, bad in tokens:
        for size in (1, 2, 3, 4):
            for rule in map(frozenset, combinations(sorted(own), size)):
                matches[rule] += 1
                right[rule] += bad
    sure = []
    for rule in sorted(matches, key=lambda r: (len(r), sorted(r))):
        n, share = matches[rule], right[rule] / matches[rule]
        low = (share + 2 / n - 2 * np.sqrt(share * (1 - share) / n + 1 / n**2)) / (1 + 4 / n)
        if right[rule] >= 20 and low >= 0.8 and not any(s <= rule for s in sure):
            sure.append(rule)
    assert {frozenset({"host:h1.net"}), frozenset({"host:h2.net", "path:p3"})} <= set(sure) and found == sure


def test_rules_are_found_among_any_number_of_tokens(spark):
    """Made-up labels: the 24 keys of one form are in every URL, and two rarer ones are bad together only."""
    form = "&".join(f"k{i}=1" for i in range(24))
    seen = [(f"http://h.net/{i}?{form}{'&x=1' * (i % 2)}{'&y=1' * (i // 2 % 2)}", i % 4 == 3) for i in range(400)]
    assert url_rules.mine_rules(spark.createDataFrame(seen, "url string, bad boolean")) == [frozenset({"key:x", "key:y"})]


def test_few_or_random_labels_give_no_rules(spark):
    rng = np.random.default_rng(8)
    for pages, share in ((19, 1.0), (100, 0.5), (100, 0.2)):
        seen = [(f"http://h{rng.integers(3)}.org/{rng.integers(4)}/{i}", bool(rng.random() < share)) for i in range(pages)]
        assert url_rules.mine_rules(spark.createDataFrame(seen, "url string, bad boolean")) == []


def test_names_of_headings_and_paragraphs_do_not_leave_them_out():
    page = """<article><h2 class="header">Head</h2><p class="search">Found</p><div class="ad">Buy</div><p>Text</p>
        <section id="comments"><p>Reader</p></section></article>"""
    assert html_content.main_text(page, {"article": 80.0}) == "Head Found Text"
