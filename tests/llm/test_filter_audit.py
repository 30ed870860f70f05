"""Filter overlaps against applying the filters one by one."""

import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np

from touchline.llm.filter_audit import filter_interactions, positional_popcount
from touchline.llm.queries import filter_overlaps

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def test_positional_popcount_counts_single_bits():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 3, 7, 100, 4_001):
        words = rng.integers(0, 1 << 32, size, dtype=np.uint32)
        assert positional_popcount(words).tolist() == [int(((words >> b) & 1).sum()) for b in range(32)]


def one_by_one(docs, names):
    """{(part, order, step): counts} of (part, failed filters, good, toxic) documents."""
    made, shapley = {}, defaultdict(int)
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        for order in permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                failing = sum(name in d[1] for d in own)
                made[part, "".join(order), step] = [
                    len(left), len(out), failing - len(out), sum(d[1] == {name} for d in own), sum(d[2] for d in out), sum(d[3] for d in out)]
                shapley[part, name] += len(out)
    return {(part, order, step): (*counts, shapley[part, order[step - 1]]) for (part, order, step), counts in made.items()}


def test_every_order_of_three_filters(spark):
    rng = random.Random(4)
    docs = [(rng.choice("pq"), {f for f in "XYZ" if rng.random() < 0.4}, rng.random() < 0.5, rng.random() < 0.2) for _ in range(300)]
    rows = [(p, "X" in f, "Y" in f or None, "Z" in f, g, t, "clash") for p, f, g, t in docs]
    frame = spark.createDataFrame(rows, "source string, X boolean, Y boolean, Z boolean, good boolean, toxic boolean, part string")
    args = {f: f for f in "XYZ"}, "source", {"good_lost": "good", "toxic_lost": "toxic"}
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in filter_interactions(frame, *args).collect()}
    assert got == one_by_one(docs, "XYZ") and len(got) == 2 * 6 * 3
    assert filter_interactions(frame.limit(0), *args).count() == 0


def failures(doc_id, text, docs):
    """The rules read off one whole text."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": re.search(r"[#$%&*|]", text), "E": any(i < doc_id and (t or "") == text for i, t, _ in docs),
    }
    return {name for name, fails in rules.items() if fails}


def test_documents_through_all_orders(spark, scratch):
    # Made-up texts: white space of all kinds, copies, NULLs, and one very long text.
    rng = random.Random(5)
    pool = ["tea", "Sun", "ü", "sea\x0b", "$5", "LOUD", "x y", *[f"w{i}" for i in range(60)]]
    texts = [None, "", " \n", *[rng.choice(" \t\n").join(rng.choices(pool[:7 + 12 * (i % 6)], k=rng.choice([3, 49, 50, 51, 90]))) for i in range(80)]]
    docs = [(i * 3, rng.choice(texts), rng.choice(["web", "book", None, ""])) for i in range(150)] + [(999, "many words " * 40_000, "web")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i, _, _ in docs if rng.random() < 0.7]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    marks = {i: (q == 1, t == 1) for i, q, t in labels}
    judged = [(s or "", failures(i, t, docs), *marks.get(i, (False, False))) for i, t, s in docs]
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in filter_overlaps(spark, scratch).collect()}
    assert got == one_by_one(judged, "ABCDE") and len(got) == 3 * 600
