"""Shuffling into shards: a permutation, even shards, and places that can be computed."""

import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from touchline.llm.queries import sharded_documents
from touchline.llm.sharding import Shuffle, assign_shards


@pytest.mark.parametrize("rows", [1, 2, 5, 24, 97, 1009])
def test_places_are_a_permutation_that_can_be_undone(spark, rows):
    shuffle = Shuffle(rows, seed=rows)
    made = spark.range(rows).select("id", shuffle.place(F.col("id")).alias("place"))
    found = made.withColumn("row", shuffle.row_at(F.col("place"))).collect()
    assert sorted(r.place for r in found) == list(range(rows))
    assert all(r.row == r.id for r in found)
    if rows > 50:
        assert sum(r.place == r.id for r in found) < 10


def test_shards_are_even_and_do_not_depend_on_the_input_order(spark):
    # Made-up ids with gaps, a NULL, an exact repeat and a column that clashes with an output.
    rows = [(i * i, "x", 7) for i in range(99)] + [(None, "null id", 7), (25, "x", 7)]
    frame = spark.createDataFrame(rows, "key long, text string, shard int")
    first = assign_shards(frame, 7, ["key", "text"]).collect()
    again = assign_shards(frame.repartition(5, "text").orderBy(F.desc("key")), 7, ["key", "text"]).collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    slots = defaultdict(list)
    for r in first:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(7)) and {len(s) for s in slots.values()} == {14, 15}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [r.row_number for r in sorted(first, key=lambda r: r.row_number)] == list(range(101))
    assert next(r.key for r in first if r.row_number == 0) is None
    other = assign_shards(frame, 7, ["key", "text"], seed=1).collect()
    assert {(r.row_number, r.shard) for r in other} != {(r.row_number, r.shard) for r in first}
    assert assign_shards(frame.limit(0), 7, ["key"]).count() == 0


def test_documents_in_shards(spark, scratch):
    texts = {3: "é", 1: None, 2: "", 9: "long " * 50_000}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in sharded_documents(spark, scratch).collect()}
    for doc_id, text in texts.items():
        data = (text or "").encode()
        assert (got[doc_id].size, got[doc_id].text_crc32) == (len(data) + 8, zlib.crc32(data))
    assert len({r.shard for r in got.values()}) == 4 and {r.slot for r in got.values()} == {0}
