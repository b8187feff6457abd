"""Hard negatives against a comparison of every anchor with every row."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
import pytest

from starmart.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, row string, codes int, rank int"


def frame(spark, rows: list[tuple]):
    """Rows with further columns whose names clash with the operator's own."""
    return spark.createDataFrame([(*r, "clash", 1, 1) for r in rows], SCHEMA).repartition(3)


def expected(rows: list[tuple], every: int) -> list[tuple]:
    width = max(len(v) for _, v, _ in rows)
    vectors = np.array([np.floor(256 * np.pad(v, (0, width - len(v)))) for _, v, _ in rows]).astype(np.int64)
    found = []
    for a, (anchor, _, label) in enumerate(rows):
        if anchor % every:
            continue
        scores = (vectors @ vectors[a]).tolist()
        order = sorted(range(len(rows)), key=lambda k: (-scores[k], rows[k][0]))
        for p in [k for k in order if rows[k][2] == label and k != a][:5]:
            fits = [k for k in order if rows[k][2] != label and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            found += [(anchor, rows[p][0], n + 1, rows[k][0], scores[p], scores[k]) for n, k in enumerate(fits[:3])]
    return sorted(found)


@pytest.mark.parametrize("width", [3, 64, 100])
def test_same_as_comparing_everything(spark, width):
    random = np.random.default_rng(width)
    middles = random.standard_normal((4, width))
    rows = []
    for k in range(400):
        vector = middles[k % 4] + random.standard_normal(width)
        # Ties, copies, zeros and shorter vectors.
        vector = np.round(vector) if k % 5 == 0 else np.zeros(width) if k % 41 == 0 else vector
        vector = rows[k - 4][1] if k % 7 == 6 else vector[: width - k % 2].tolist()
        rows.append((k, list(map(float, vector)), int(random.integers(3))))
    bad = [
        (400, None, 1), (420, [1.0] * width, None), (440, [float("nan")] * width, 1),
        (460, [float("inf")] * width, 1), (480, [None] * width, 1),
    ]
    got = hard_negatives.mine(frame(spark, rows + bad), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, 20)


def test_few_rows(spark):
    anchor = F.col("vec_id") == 0
    assert hard_negatives.mine(frame(spark, []), anchor).collect() == []
    assert hard_negatives.mine(frame(spark, [(0, [1.0], 1)]), anchor).collect() == []
    rows = [(0, [1.0], 1), (1, [1.0], 1), (2, [0.75], 2), (2, [0.75], 2), (None, [0.75], 3)]
    got = sorted(map(tuple, hard_negatives.mine(frame(spark, rows), anchor).collect()), key=lambda r: r[2])
    assert [r[2:4] for r in got] == [(1, 2), (2, 2)]


def test_intervals_hold_the_inner_product():
    random = np.random.default_rng(5)
    turns = hard_negatives.rotations(128)
    vectors = np.floor(random.standard_normal((300, 128)) * random.choice([1, 50, 9000], (300, 1)))
    columns = {"row": range(300), "id": range(300), "label": [1] * 300, "anchor": [True] * 300, "vector": vectors.tolist()}
    batch = pa.RecordBatch.from_pydict(columns)
    coded = pa.Table.from_batches(hard_negatives._coded(iter([batch]), turns, 1))
    codes, reach = (hard_negatives._matrix(coded, c) for c in ("codes", "reach"))
    low, high = hard_negatives.intervals(vectors, codes, reach, coded.column("rest").to_numpy(), turns)
    exact = vectors @ vectors.T
    assert (low <= exact).all() and (exact <= high).all()
    lengths = np.linalg.norm(vectors, axis=1)
    assert ((high - low) / np.outer(lengths, lengths)).mean() < 0.2
