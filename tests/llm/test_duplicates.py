"""Near-duplicates and repeated lines against brute-force versions, on rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from touchline.llm.cuckoo import CuckooFilter
from touchline.llm.line_dedup import build_index, delete_documents, insert_documents, remove_repeated_lines
from touchline.llm.near_duplicates import SignatureTest, least_matches, near_duplicate_groups

SCHEMA = "doc_id long, text string, component_id string"  # an extra column with a clashing name


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def expected_groups(rows, width, threshold):
    sets, parent = {i: shingles(t, width) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(80)]
        for _ in range(8):
            copy = [rng.choice(words) if rng.random() < rng.choice([0, 0.01, 0.03, 0.08]) else w for w in base]
            rows.append((len(rows), " ".join(copy)))
    odd = [None, "", " \n\t", "One", "one", "Two words", "é é é", "x " * 3000, "x " * 3000]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.85), (5, 0.8)])
def test_groups_equal_brute_force(spark, corpus, width, threshold):
    docs = spark.createDataFrame([(i, t, "x") for i, t in corpus], SCHEMA)
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, shingle_words=width, threshold=threshold).collect()}
    assert got == expected_groups(corpus, width, threshold)


def test_groups_of_no_rows(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_signature_test_keeps_similar_and_drops_different():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 2**16, 100, dtype=np.uint16)
    close = np.where(rng.random(100) < 0.1, 0, one).astype(np.uint16)
    far = rng.integers(0, 2**16, 100, dtype=np.uint16)
    assert SignatureTest(0.85, 1e-5, 100)(one, np.stack([close, far])).tolist() == [True, False]
    assert least_matches(100, 0.85, 1e-5) < 85


LINE = "this line is long enough to be counted as a repeated one {}"


def line_rows():
    rows = [(i, f"own {i}\n  {LINE.format('A').upper() if i % 2 else LINE.format('A')}\nshort\n{LINE.format(i)}") for i in range(6)]
    return [*rows, (6, None), (7, ""), (8, LINE.format("a") + "\n" + LINE.format("a")), (9, LINE.format(1))]


def test_repeated_lines_stay_in_the_last_document(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in line_rows()], SCHEMA)
    got = {r.doc_id: r for r in remove_repeated_lines(docs, build_index(docs)).collect()}
    for i in range(6):
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == (f"own {i}\nshort\n{LINE.format(i)}", 4, 1)
    assert (got[6].text, got[6].n_lines, got[7].text, got[7].n_lines) == (None, 1, "", 1)
    assert got[8].n_dropped == 0  # the largest id keeps both of its lines
    assert got[9].n_dropped == 0  # two documents are too few


def test_index_forgets_deleted_documents(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in line_rows()], SCHEMA)

    def state(index):
        marks = sorted((r.shard, np.count_nonzero(np.frombuffer(r["filter"], np.uint16))) for r in index.filters.collect())
        return sorted(map(tuple, index.repeated.collect())), [m for m in marks if m[1]]

    few = build_index(docs.where("doc_id < 5"))
    more = insert_documents(few, docs.where("doc_id >= 5"))
    assert state(more)[0] == state(build_index(docs))[0] != state(few)[0]
    assert state(delete_documents(more, docs.where("doc_id >= 5"))) == state(few)


def test_cuckoo_filter_inserts_finds_and_deletes():
    keys = np.array([int.from_bytes(hashlib.md5(str(i).encode()).digest()[:8], "little", signed=True) for i in range(3000)])
    held = CuckooFilter.sized(2000)
    held.insert(keys[:2000])
    assert held.contains(keys[:2000]).all()
    assert held.contains(keys[2000:]).mean() < 0.01
    held.delete(keys[:1000])
    assert CuckooFilter.from_bytes(held.to_bytes()).contains(keys[1000:2000]).all()
    assert held.contains(keys[:1000]).mean() < 0.01
