"""Finds hard negatives: rows of another label that score almost like a positive.

Vectors are compared through short codes first. A vector is rotated and each
component replaced by its sign; stored with the code is how far the vector
reaches along it. What the code misses is rotated and coded again. Against a
query cut into bit planes, counting common bits then estimates the inner
product, and the length of what is still missed bounds the error (by
Cauchy-Schwarz), so every pair has an interval that surely holds its score.
Only pairs whose interval can matter are scored, in whole numbers.

Anchors meet all other rows in blocks: both sides are dealt into blocks of
bounded size, and each pair of blocks is one task's work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import runtime
from starmart.llm.staging import stage

runtime.ship_with_tasks(__name__)

# Codes per vector; each leaves about 0.6 of what the last one missed.
CODES = 6
# Bits to which a query's components are rounded.
PLANES = 8
# Vectors of one side of a block, and pairs looked at in one go.
BLOCK_ROWS = 65_536
PAIRS = 1 << 17
# Share of both lengths by which single precision may be wrong.
ROUNDING = 1e-5

ROW = "row long, id long, label int, anchor boolean, vector array<long>, codes array<long>, reach array<float>, rest float"


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    band: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The best negatives for every anchor and each of its positives.

    Components are multiplied by ``scale`` and rounded down; a score is the
    inner product of two such vectors. An anchor's positives are the
    ``positives`` best other rows of its label, and a positive's negatives the
    ``negatives`` best rows of other labels whose score is between ``band``
    per cent of the positive's. Equal scores are ordered by id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows take no part if the id, the label, the vector or a component is null, or a
    component isn't finite. A shorter vector counts as filled up with zeros.
    Repeated rows are rows of their own. Scores must fit 64 bits. Extra
    columns are ignored.
    """
    usable = vectors.select(
        F.col(id_col).alias("id"),
        F.col(label_col).cast("int").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    ).where(
        "id is not null and label is not null and vector is not null and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    widest = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    turns = rotations(-(-widest // 64) * 64)
    numbered = usable.select(F.monotonically_increasing_id().alias("row"), "*")
    coded = stage(numbered.mapInArrow(lambda found: _coded(found, turns, scale), ROW), "codes")
    anchors = coded.where("anchor")

    best = _in_blocks(coded, anchors, lambda a, r: _positives(a, r, turns, positives), "near long, id long, score long")
    chosen = _first(best, ["row"], positives, "near").drop("near")
    wanted = chosen.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    asking = stage(anchors.join(wanted, "row"), "anchors")
    found = _in_blocks(
        coded, asking, lambda a, r: _negatives(a, r, turns, negatives, band), "positive int, near long, id long, score long"
    )
    ranked = _first(found, ["row", "positive"], negatives, "near")
    known = asking.select("row", F.col("id").alias("anchor_id"), F.explode("positives").alias("p")).select(
        "row", "anchor_id", F.col("p.rank").alias("positive"), F.col("p.id").alias("positive_id"),
        F.col("p.score").alias("positive_score"),
    )
    return ranked.join(known, ["row", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


def _first(found: DataFrame, keys: list[str], count: int, tie: str) -> DataFrame:
    """The ``count`` best rows of each key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("id"), F.col(tie))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _in_blocks(
    rows: DataFrame, anchors: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``function`` to every block of anchors with every block of rows."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    down = max(1, -(-anchors.count() // BLOCK_ROWS))
    across = max(tasks, -(-rows.count() // BLOCK_ROWS))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumns({own: F.pmod(F.hash("row"), F.lit(parts)), other: F.explode(F.sequence(F.lit(0), F.lit(others - 1)))})

    left = dealt(anchors, "down", down, "across", across).groupBy("down", "across")
    right = dealt(rows.drop("anchor"), "across", across, "down", down).groupBy("down", "across")
    return left.cogroup(right).applyInArrow(function, f"row long, {schema}")


def rotations(width: int) -> list[np.ndarray]:
    """A random rotation for each code, always the same ones."""
    random = np.random.default_rng(20240229)
    return [np.linalg.qr(random.standard_normal((width, width)))[0] for _ in range(CODES)]


def _coded(found: Iterator[pa.RecordBatch], turns: list[np.ndarray], scale: int) -> Iterator[pa.RecordBatch]:
    """Whole-number vectors with their codes, and how far they reach along each."""
    width = len(turns[0])
    for batch in found:
        column = batch.column("vector")
        sizes, rows = column.value_lengths().to_numpy(), batch.num_rows
        whole = np.zeros((rows, width))
        whole[np.arange(width) < sizes[:, None]] = np.floor(column.flatten().to_numpy() * scale)
        missed = whole.copy()
        codes, reach = [], []
        for turn in turns:
            turned = missed @ turn
            signs = np.where(turned >= 0, 1.0, -1.0) / np.sqrt(width)
            reach.append((turned * signs).sum(axis=1))
            missed -= (reach[-1][:, None] * signs) @ turn.T
            codes.append(np.packbits(signs > 0, axis=1, bitorder="little").view("<i8"))
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in ("row", "id", "label", "anchor")),
                _rows(whole.astype(np.int64)),
                _rows(np.concatenate(codes, axis=1)),
                _rows(np.stack(reach, axis=1).astype(np.float32)),
                pa.array(np.linalg.norm(missed, axis=1).astype(np.float32)),
            ],
            ["row", "id", "label", "anchor", "vector", "codes", "reach", "rest"],
        )


def _rows(matrix: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    flat = table.column(name).combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1)


def intervals(
    queries: np.ndarray, codes: np.ndarray, reach: np.ndarray, rest: np.ndarray, turns: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner product of every query with every coded vector."""
    width = len(turns[0])
    length = np.linalg.norm(queries, axis=1)
    middle = np.zeros((len(queries), len(codes)), np.float32)
    error = np.zeros_like(middle)
    both, count, sums = np.empty(middle.shape, np.uint64), np.empty(middle.shape, np.uint8), np.empty_like(middle)
    words = np.ascontiguousarray(codes.view(np.uint64).T)
    for turn, code, along in zip(turns, np.split(words, len(turns)), reach.T):
        turned = queries @ turn
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum(turned.max(axis=1, keepdims=True) - low, 1e-9) / (2**PLANES - 1)
        level = np.rint((turned - low) / step).astype(np.uint8)
        rounded = low + step * level
        sums.fill(0)
        for plane in reversed(range(PLANES)):
            bits = np.packbits(level >> plane & 1, axis=1, bitorder="little").view("<u8")
            sums += sums
            for word in range(bits.shape[1]):
                np.bitwise_and(bits[:, word, None], code[word], out=both)
                np.bitwise_count(both, out=count)
                sums += count
        # Twice the components where the code has a one, less all components.
        scale = 2 / np.sqrt(width)
        ones = np.bitwise_count(code).sum(axis=0, dtype=np.float32)
        sums *= (scale * step).astype(np.float32)
        sums += (scale * low).astype(np.float32) * ones
        sums -= (scale / 2 * rounded.sum(axis=1, keepdims=True)).astype(np.float32)
        sums *= along
        middle += sums
        np.multiply(np.linalg.norm(turned - rounded, axis=1).astype(np.float32)[:, None], np.abs(along), out=sums)
        error += sums
    error += np.outer(length, rest + ROUNDING * (np.abs(reach).sum(axis=1) + rest)).astype(np.float32)
    return middle - error, middle + error


def _enough(values: np.ndarray, k: int) -> np.ndarray:
    """A value that at least ``k`` of each row's reach, as a column; minus infinity if there are fewer.

    It is the k-th largest of the maxima of many stretches of the row, and so
    at most the k-th largest value.
    """
    stretches = values.shape[1] // 8
    if stretches >= 8 * k:
        values = np.maximum.reduceat(values, np.arange(0, values.shape[1], 8), axis=1)
    if values.shape[1] < k:
        return np.full((len(values), 1), -np.inf, np.float32)
    return np.partition(values, values.shape[1] - k, axis=1)[:, -k, None]


def _parts(anchors: pa.Table, rows: pa.Table, turns: list[np.ndarray]) -> Iterator[tuple]:
    """Slices of a block's anchors, with their intervals and a function that scores pairs."""
    ours, theirs = _matrix(anchors, "vector"), _matrix(rows, "vector")
    codes, reach, rest = _matrix(rows, "codes"), _matrix(rows, "reach"), rows.column("rest").to_numpy()
    labels = rows.column("label").to_numpy()
    many = max(1, PAIRS // max(1, len(theirs)))
    for first in range(0, len(ours), many):
        some = slice(first, first + many)
        low, high = intervals(ours[some].astype(np.float64), codes, reach, rest, turns)
        same = anchors.column("label").to_numpy()[some, None] == labels

        def score(a: np.ndarray, r: np.ndarray, own: np.ndarray = ours[some]) -> np.ndarray:
            each = [np.einsum("ij,ij->i", own[a[k : k + PAIRS // 8]], theirs[r[k : k + PAIRS // 8]])
                    for k in range(0, len(a), PAIRS // 8)]
            return np.concatenate([np.zeros(0, np.int64), *each])

        yield some, same, low, high, score


def _first_of_each(group: np.ndarray, count: int) -> np.ndarray:
    """Positions of the first ``count`` entries of each group; ``group`` ascends."""
    return np.flatnonzero(np.arange(len(group)) - np.searchsorted(group, group) < count)


def _positives(anchors: pa.Table, rows: pa.Table, turns: list[np.ndarray], count: int) -> pa.Table:
    """The best rows of each anchor's own label in a block."""
    out = []
    number, ids = rows.column("row").to_numpy(), rows.column("id").to_numpy()
    mine = anchors.column("row").to_numpy()
    if len(mine) and len(number):
        for some, same, low, high, score in _parts(anchors, rows, turns):
            same &= mine[some, None] != number
            enough = _enough(np.where(same, low, -np.inf), count)
            a, r = np.nonzero(same & (high >= enough))
            found = score(a, r)
            order = np.lexsort((number[r], ids[r], -found, a))
            top = order[_first_of_each(a[order], count)]
            out.append(np.stack([mine[some][a[top]], number[r[top]], ids[r[top]], found[top]]))
    return pa.table(dict(zip(("row", "near", "id", "score"), np.concatenate([np.zeros((4, 0), np.int64), *out], axis=1))))


def _negatives(
    anchors: pa.Table, rows: pa.Table, turns: list[np.ndarray], count: int, band: tuple[int, int]
) -> pa.Table:
    """The best rows of other labels in a block, for each positive of each anchor."""
    out = []
    number, ids = rows.column("row").to_numpy(), rows.column("id").to_numpy()
    mine = anchors.column("row").to_numpy()
    if len(mine) and len(number):
        chosen = anchors.column("positives").combine_chunks()
        many = chosen.value_lengths().to_numpy()
        begin = np.cumsum(many) - many
        limits = chosen.flatten().field("score").to_numpy()
        for some, same, low, high, score in _parts(anchors, rows, turns):
            bands, wanted = [], np.zeros(same.shape, dtype=bool)
            for k in range(int(many[some].max())):
                limit = np.where(many[some] > k, limits[np.minimum(begin[some] + k, len(limits) - 1)], -1)[:, None]
                # Of a negative limit nothing is between half and nearly all.
                least, most = -(-band[0] * limit // 100), band[1] * limit // 100
                bands.append((least[:, 0], most[:, 0]))
                enough = _enough(np.where(~same & (low >= least) & (high <= most), low, -np.inf), count)
                wanted |= (high >= np.maximum(enough, least)) & (low <= most)
            a, r = np.nonzero(wanted & ~same)
            found = score(a, r)
            order = np.lexsort((number[r], ids[r], -found, a))
            a, r, found = a[order], r[order], found[order]
            for k, (least, most) in enumerate(bands):
                fits = np.flatnonzero((found >= least[a]) & (found <= most[a]))
                top = fits[_first_of_each(a[fits], count)]
                place = np.full(len(top), k + 1)
                out.append(np.stack([mine[some][a[top]], place, number[r[top]], ids[r[top]], found[top]]))
    names = ("row", "positive", "near", "id", "score")
    table = pa.table(dict(zip(names, np.concatenate([np.zeros((5, 0), np.int64), *out], axis=1))))
    return table.set_column(1, "positive", table.column("positive").cast(pa.int32()))
