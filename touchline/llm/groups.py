"""Work on groups of rows that may be very large, in pieces of bounded size.

A group is never gathered whole.  Its rows are dealt into blocks, and every
pair of blocks meets in one task, so that any two rows of the group meet
somewhere while no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def meet_in_blocks(members: DataFrame, key: str, row_id: str, blocks: Column) -> DataFrame:
    """Copies of each member for every pair of blocks that its block takes part in.

    ``blocks`` is the number of blocks of the member's group.  Rows come out
    partitioned and sorted by group and pair of blocks.
    """
    own = F.pmod(F.xxhash64(row_id), blocks)
    dealt = members.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = dealt.withColumn("_low", F.least("_own", "_other")).withColumn("_high", F.greatest("_own", "_other"))
    dealt = dealt.withColumn("_group", F.xxhash64(key, "_low", "_high")).drop("_own", "_other", "_low", "_high")
    return dealt.repartition("_group").sortWithinPartitions("_group")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete ``_group`` runs of a sorted partition, with the runs' bounds."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("_group").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if waiting and (cut or waiting[-1].column("_group")[-1].as_py() != keys[0]):
            yield _runs([*waiting, batch.slice(0, cut)])
            waiting = []
        elif cut:
            yield _runs([batch.slice(0, cut)])
        waiting.append(batch.slice(cut))
    if waiting:
        yield _runs(waiting)


def _runs(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table.column("_group").to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect the same of ``n`` rows as all links together do.

    ``linked(i, others)`` tells which of ``others`` row ``i`` is linked to.
    Each row is compared only with rows not reached yet, so a group of copies
    costs about one comparison for each row.
    """
    links: list[tuple[int, int]] = []
    left = np.arange(n)
    while len(left) > 1:
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            row = reached.pop()
            hit = linked(row, left)
            found = left[hit].tolist()
            links += [(row, other) for other in found]
            reached += found
            left = left[~hit]
    return links
