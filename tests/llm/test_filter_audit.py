"""The filter audit against a plain loop over all orders."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from boxline.llm.filter_audit import audit_documents, audit_orders

FILTERS = "ABCDE"


def failed(rows: list[tuple]) -> list[set[str]]:
    """The filters that each row (doc_id, text, ...) fails."""
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search("[#$%&*|]", text),
                 "E": doc_id is not None and any(o[0] is not None and o[0] < doc_id and (o[1] or "") == text for o in rows)}
        found.append({name for name, bad in tests.items() if bad})
    return found


def audited(rows: list[tuple], labels: dict[int, tuple]) -> set[tuple]:
    """The expected rows for documents (doc_id, text, lang)."""
    fails, found, shapley = failed(rows), {}, Counter()
    for part in {lang or "" for *_, lang in rows}:
        own = [(i, f) for (i, _, lang), f in zip(rows, fails) if (lang or "") == part]
        for order in permutations(FILTERS):
            left, gone = own, []
            for step, name in enumerate(order, 1):
                removed = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                marks = [labels.get(i, (None, None)) for i, _ in removed]
                found[part, "".join(order), step] = (
                    len(left), len(removed), sum(name in f for _, f in gone), sum(f == {name} for _, f in own),
                    sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks))
                shapley[part, name] += len(removed)
                gone += removed
    return {(*key, *values, shapley[key[0], key[1][key[2] - 1]]) for key, values in found.items()}


def test_every_order_equals_a_plain_loop(spark, documents, rows):
    langs = ["en", "fr", None, ""]
    docs = [(r[0], r[1], langs[(r[0] or 0) % 4]) for r in rows]
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 80, 3)} | {1: (None, None)}
    made = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, lang string, part int, GOOD string")
    marks = spark.createDataFrame([(i, *v, 1) for i, v in labels.items()], "doc_id long, quality int, toxic int, lang int")
    found = audit_documents(made.repartition(3), marks).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley").collect()
    assert len(found) == 600 * 3
    assert {tuple(r) for r in found} == audited(docs, labels)


def test_other_filters_and_an_empty_population(spark):
    population = spark.createDataFrame([(i, None, i == 1, False) for i in range(5)], "id long, part string, good boolean, toxic boolean")
    failing = {"x": population.where("id < 3"), "y": population.where("id > 1")}
    found = {(r.filter_order, r.step): r for r in audit_orders(population, failing).collect()}
    assert [(found[o, s].removed, found[o, s].redundant, found[o, s].kept) for o, s in (("xy", 1), ("xy", 2), ("yx", 1), ("yx", 2))] == [
        (3, 0, 2), (2, 1, 0), (3, 0, 2), (2, 1, 0)]
    assert found["xy", 1].shapley == 5 and found["xy", 1].good_lost == 1 and found["xy", 2].unique_fails == 2
    assert audit_orders(population.limit(0), {k: v.limit(0) for k, v in failing.items()}).count() == 0
