"""A Merkle tree over the rows of a dataset, and proofs for single rows.

Every row is a leaf, and the leaves of one group (a language, say) stand in
the order of their ids. A leaf's place is its rank among the group's ids. Ranks
come from bitmaps: 64 ids share a word, words carry the number of ids before
them, and the set bits below an id give the rest. So rows are never sorted.

With the places known, runs of 1,024 neighbours are hashed in one task each,
level by level, until one node is left; the way back down gives every row the
hashes beside its own path.
"""

from __future__ import annotations

from collections.abc import Sequence
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import runtime
from starmart.llm.ranks import with_row_key
from starmart.llm.staging import stage
from starmart.operators.ordered import global_row_number

runtime.ship_with_tasks(__name__)

# Levels of the tree that one task hashes at once, and the nodes these span.
STEP = 10
SPAN = 1 << STEP
# Bits of an id in a word, and those that each level of the count directory adds.
WORD_BITS = 6
DIRECTORY_BITS = (9, 15, 15, 15)

PATH = "run string, place long, subroot string, root string, path array<string>"


def leaf_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of values written as length, colon, text; a null is written as a dash."""
    parts = []
    for value in columns:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def prove(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    changed: dict[str, Column] | None = None,
    id_col: str = "doc_id",
    group_col: str = "lang",
) -> DataFrame:
    """Leaf, proof and verification of every row.

    A parent is the hash of two neighbours' hex digests, or of one where no
    second is left. Groups end in a ``subroot`` each, and these, ordered by
    group (null first, then by UTF-8 bytes), in the ``root``. ``proof_sha256``
    is the hash of all siblings from the leaf up to the root. ``changed`` gives
    columns the values that a copy to be verified holds now: ``folded_root``
    is what the copy's leaf and the stored siblings lead to, and ``verified``
    says whether that is the root.

    Rows without an id stand behind the others of their group, and rows with
    equal ids in an order that their content fixes. Columns beyond
    ``columns`` are ignored. An empty table gives no rows.
    """
    now = [(changed or {}).get(c, F.col(c)) for c in columns]
    rows = docs.select(
        F.col(id_col).alias("id"),
        # Sorts as the groups should, and is never null.
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("run"),
        leaf_hash([F.col(c) for c in columns]).alias("node"),
        leaf_hash(now).alias("copy"),
    )
    rows = stage(rows.withColumn("copy", F.when(F.col("copy") != F.col("node"), F.col("copy"))), "leaves")
    leaves = stage(_placed(rows), "placed-leaves")
    trees = _levels(leaves.select("run", "place", "total", "node"))
    tops = trees[-1].select(F.col("run").alias("group"), "node")
    ordered = stage(global_row_number(tops, ["group"], "place"), "subroots")
    size = ordered.count()
    whole = ordered.select(F.lit("").alias("run"), "place", F.lit(size).cast("long").alias("total"), "node")
    top_trees = _levels(whole)
    none = F.array().cast("array<string>")
    paths = top_trees[-1].select(
        "run", "place", F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"), none.alias("path")
    )
    for nodes in reversed(top_trees[:-1]):
        paths = _below(nodes, paths, _paths, PATH)
    paths = ordered.join(paths.drop("run"), "place").select(
        F.col("group").alias("run"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"), "root", "path"
    )
    for nodes in reversed(trees[1:-1]):
        paths = _below(nodes, paths, _paths, PATH)
    proofs = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    found = _below(leaves, paths, _proofs, proofs)
    return found.withColumnRenamed("id", id_col).withColumn("verified", F.col("folded_root") == F.col("root"))


def _placed(rows: DataFrame) -> DataFrame:
    """Add ``place``, the row's rank in its run, and ``total``, the run's rows."""
    words = _words(rows)
    odd = words.agg(F.sum("n").alias("rows"), F.sum(F.bit_count("bits")).alias("ids")).first()
    if odd["rows"] != odd["ids"]:
        # Some ids are missing or repeated: number the rows first.
        keyed = with_row_key(rows.withColumnRenamed("id", "own_id"), "own_id", "node", "id")
        return _ranked(keyed, _words(keyed)).drop("id").withColumnRenamed("own_id", "id")
    return _ranked(rows, words)


def _words(rows: DataFrame) -> DataFrame:
    """Bitmaps of the ids of each run, 64 ids to a word, merged from those of every task."""
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    return rows.groupBy("run", F.shiftright("id", WORD_BITS).alias("word")).agg(
        F.bit_or(bit).alias("bits"), F.count("*").alias("n")
    )


def _ranked(rows: DataFrame, words: DataFrame) -> DataFrame:
    words = stage(words.select("run", "word", "bits", "n"), "bitmaps")
    totals = words.groupBy("run").agg(F.sum("n").alias("total"))
    directory = _before(words.select("run", F.col("word").alias("key"), "n"), DIRECTORY_BITS)
    counted = words.join(directory.withColumnRenamed("key", "word"), ["run", "word"]).join(totals, "run")
    below = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))")
    return (
        rows.withColumn("word", F.shiftright("id", WORD_BITS))
        .join(counted, ["run", "word"])
        .select(*rows.columns, (F.col("before") + below).cast("long").alias("place"), "total")
    )


def _before(counts: DataFrame, bits: Sequence[int]) -> DataFrame:
    """Sum of ``n`` over all smaller keys of the run, for each ``run`` and ``key``.

    Keys are summed under the one they share without their lowest bits, and
    so on, so no window spans more than the keys of one such parent.
    """
    parent = F.shiftright("key", bits[0]) if bits else F.lit(0).cast("long")
    held = counts.withColumn("parent", parent)
    window = Window.partitionBy("run", "parent").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    own = held.withColumn("before", F.coalesce(F.sum("n").over(window), F.lit(0)))
    if not bits:
        return own.select("run", "key", "before")
    above = _before(held.groupBy("run", F.col("parent").alias("key")).agg(F.sum("n").alias("n")), bits[1:])
    above = above.select("run", F.col("key").alias("parent"), F.col("before").alias("far"))
    return own.join(above, ["run", "parent"]).select("run", "key", (F.col("before") + F.col("far")).alias("before"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, and the nodes ``STEP`` levels above them, until every run has one."""
    tables = [nodes]
    widest = nodes.agg(F.max("total")).first()[0] or 0
    while widest > 1:
        grouped = tables[-1].groupBy("run", F.shiftright("place", STEP).alias("block"))
        tables.append(stage(grouped.applyInArrow(_top, "run string, place long, total long, node string"), "nodes"))
        widest = -(-widest // SPAN)
    return tables


def _below(nodes: DataFrame, paths: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function`` to every block of nodes and the path of the node above it."""
    blocks = nodes.groupBy("run", F.shiftright("place", STEP).alias("block"))
    return blocks.cogroup(paths.groupBy("run", F.col("place").alias("block"))).applyInArrow(function, schema)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _hashed(table: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    """A block in order of its places, and the nodes of each of its levels."""
    table = table.sort_by("place")
    total = table.column("total")[0].as_py()
    levels = [table.column("node").to_pylist()]
    for _ in range(min(STEP, (total - 1).bit_length())):
        low = levels[-1]
        levels.append([_digest("".join(low[k : k + 2])) for k in range(0, len(low), 2)])
    return table, levels


def _top(table: pa.Table) -> pa.Table:
    table, levels = _hashed(table)
    place, total = table.column("place")[0].as_py(), table.column("total")[0].as_py()
    return pa.table(
        {
            "run": table.column("run").slice(0, 1),
            "place": pa.array([place >> STEP]),
            "total": pa.array([-(-total // SPAN)]),
            "node": pa.array(levels[-1]),
        }
    )


def _siblings(levels: list[list[str]], above: list[str]) -> list[list[str]]:
    """Per node, what stands beside its path: ``<`` or ``>`` and a digest, or nothing."""
    paths = [above]
    for nodes in reversed(levels[:-1]):
        beside = [
            "" if k ^ 1 >= len(nodes) else ("<" if k & 1 else ">") + nodes[k ^ 1] for k in range(len(nodes))
        ]
        paths = [[own, *paths[k >> 1]] for k, own in enumerate(beside)]
    return paths


def _paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    table, levels = _hashed(nodes)
    upper = above.to_pylist()[0]
    rows = table.num_rows
    return pa.table(
        {
            "run": table.column("run"),
            "place": table.column("place"),
            "subroot": pa.array([upper["subroot"]] * rows, pa.string()),
            "root": pa.array([upper["root"]] * rows),
            "path": pa.array(_siblings(levels, upper["path"]), pa.list_(pa.string())),
        }
    )


def _proofs(leaves: pa.Table, above: pa.Table) -> pa.Table:
    table, levels = _hashed(leaves)
    upper = above.to_pylist()[0]
    proofs, folded = [], []
    for leaf, copy, path in zip(levels[0], table.column("copy").to_pylist(), _siblings(levels, upper["path"])):
        proofs.append(_digest("".join([beside[1:] for beside in path])))
        node = copy or leaf
        for beside in path:
            node = _digest(beside[1:] + node if beside[:1] == "<" else node + beside[1:])
        folded.append(node)
    rows = table.num_rows
    return pa.table(
        {
            "id": table.column("id"),
            "leaf": table.column("node"),
            "subroot": pa.array([upper["subroot"]] * rows),
            "root": pa.array([upper["root"]] * rows),
            "proof_sha256": pa.array(proofs),
            "folded_root": pa.array(folded),
        }
    )
