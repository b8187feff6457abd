"""Exact set comparison inside cells of candidate sets.

A cell holds sets that may be alike, and large cells are cut into blocks. In a
large group of near copies nearly every set is linked with the cell's first
one, directly or through others, so comparing all pairs would be wasted work:

1. The first set of a cell goes to all its blocks, and every block is compared
   by itself. Sets that join the first one are settled.
2. Only the others, the strays, are compared with the rest of the cell.

The result is that of comparing all pairs. Memory is bounded by two blocks
however large a cell is, and no pair of sets is ever sent.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starmart import runtime
from starmart.llm.staging import stage

runtime.ship_with_tasks(__name__)

# Shingles of one side of a block comparison.
BLOCK_SHINGLES = 250_000
# Sets compared with a whole block before the largest group so far is left alone.
PIVOTS = 8

PLACED = "id long, place struct<cell: long, block: int, part: int, asks: boolean>, shingles array<long>"


def links(
    cells: DataFrame, send: Callable[[DataFrame], DataFrame], threshold: Fraction
) -> DataFrame:
    """Links ``id``, ``top`` between sets whose Jaccard similarity is ``threshold`` or more.

    ``cells`` has one row per ``cell`` and ``id``, with the set's size ``n``; a
    cell is named for one of its sets. ``send`` takes ``id`` and ``places`` and
    returns the shingles of every set once for each of its places, as PLACED.
    Links that join nothing new are left out: the components are those of all
    links.
    """
    blocks = cells.groupBy("cell").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    split = cells.join(blocks, "cell").withColumn("block", _dealt("blocks"))
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    spots = F.when(F.col("id") == F.col("cell"), everywhere).otherwise(F.array("block"))
    once = split.withColumn("block", F.explode(spots)).select("id", _place(F.lit(0), asks=False))
    first = stage(
        _grouped(send(_places(once)))
        .applyInArrow(lambda table: _settle(table, threshold), "id long, top long, stray_of long"),
        "cell-links",
    )
    found = first.where("top is not null").select("id", "top")
    left = first.select("id", F.col("stray_of").alias("cell"))
    strays = stage(split.where("blocks > 1").join(left, ["id", "cell"]), "strays")
    if strays.isEmpty():
        return found
    parts = strays.groupBy("cell").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("parts"))
    members = split.join(parts, "cell").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    asking = (
        strays.join(parts, "cell")
        .withColumns({"own": F.col("block"), "block": F.explode(everywhere)})
        .where("block != own")
        .withColumn("part", _dealt("parts"))
    )
    again = members.select("id", _place(F.col("part"), asks=False)).union(
        asking.select("id", _place(F.col("part"), asks=True))
    )
    return found.union(
        _grouped(send(_places(again))).applyInArrow(lambda table: _ask(table, threshold), "id long, top long")
    )


def _dealt(count: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")


def _place(part: Column, asks: bool) -> Column:
    return F.struct("cell", "block", part.alias("part"), F.lit(asks).alias("asks")).alias("place")


def _places(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.collect_list("place").alias("places"))


def _grouped(placed: DataFrame) -> GroupedData:
    return placed.select("id", "place.*", "shingles").groupBy("cell", "block", "part")


def _settle(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Links that join the sets of a block, and the sets that don't join the cell's first."""
    ids = table.column("id").to_numpy()
    cell = table.column("cell")[0].as_py()
    alike, common = _index(table, threshold)
    pairs, label = _join(ids, np.argsort(-common, kind="stable"), alike, PIVOTS)
    first = np.flatnonzero(ids == cell)
    strays = ids[label != label[first[0]]] if len(first) else ids
    none = pa.nulls(len(strays), pa.int64())
    return pa.table(
        {
            "id": np.concatenate([pairs[:, 0], strays]),
            "top": pa.concat_arrays([pa.array(pairs[:, 1]), none]),
            "stray_of": pa.concat_arrays(
                [pa.nulls(len(pairs), pa.int64()), pa.array(np.full(len(strays), cell, np.int64))]
            ),
        }
    )


def _ask(table: pa.Table, threshold: Fraction) -> pa.Table:
    """Links between the strays sent to a block and the block's own sets."""
    asks = table.column("asks").to_numpy()
    alike, _ = _index(table, threshold)
    strays = np.flatnonzero(asks)
    pairs, _ = _join(table.column("id").to_numpy(), strays, lambda x: alike(x) & ~asks, len(strays))
    return pa.table({"id": pairs[:, 0], "top": pairs[:, 1]})


def _index(table: pa.Table, threshold: Fraction) -> tuple[Callable[[int], np.ndarray], np.ndarray]:
    """A function that finds the sets linked with a set, and how common each set's shingles are."""
    column = table.column("shingles").combine_chunks()
    sizes = column.value_lengths().to_numpy().astype(np.int64)
    rows = len(sizes)
    member = np.repeat(np.arange(rows), sizes)
    _, token = np.unique(column.flatten().to_numpy(), return_inverse=True)
    length = np.bincount(token)
    common = np.bincount(member, length[token], minlength=rows) / np.maximum(sizes, 1)
    many = length[token] > 1
    member, token = member[many], token[many]
    lists = member[np.argsort(token, kind="stable")]
    length = np.bincount(token, minlength=len(length))
    begins = np.cumsum(length) - length
    mine = np.concatenate([[0], np.cumsum(np.bincount(member, minlength=rows))])
    num, den = threshold.numerator, threshold.denominator

    def alike(x: int) -> np.ndarray:
        tokens = token[mine[x] : mine[x + 1]]
        counts = length[tokens]
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        shared = np.bincount(lists[np.repeat(begins[tokens], counts) + step], minlength=rows)
        linked = (shared > 0) & (shared * (num + den) >= num * (sizes + sizes[x]))
        linked[x] = False
        return linked

    return alike, common


def _join(
    ids: np.ndarray, order: np.ndarray, alike: Callable[[int], np.ndarray], pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the sets in ``order`` with others, and every set's group.

    After the first ``pivots`` sets the largest group is home. Sets at home need
    no look of their own: those outside are compared with everything.
    """
    label = np.arange(len(ids))
    found, home = [], None
    for k, x in enumerate(order.tolist()):
        if k == pivots:
            home = int(np.flatnonzero(label == np.bincount(label).argmax())[0])
        if home is not None and label[x] == label[home]:
            continue
        near = np.flatnonzero(alike(x))
        groups, at = np.unique(label[near], return_index=True)
        new = groups != label[x]
        if new.any():
            found += [(ids[x], ids[y]) for y in near[at[new]].tolist()]
            label[np.isin(label, groups[new])] = label[x]
    return np.array(found, dtype=np.int64).reshape(-1, 2), label
