"""Merkle proofs against a tree built in plain Python."""

import hashlib

from pyspark.sql import functions as F
import pytest

from starmart.llm import manifest
from tests.llm.corpora import texts

COLUMNS = ("doc_id", "lang", "text")
SCHEMA = "doc_id long, lang string, text string, node string, place int, run string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][k : k + 2]) for k in range(0, len(found[-1]), 2)])
    return found


def expected(rows: list[tuple]) -> dict[str, tuple]:
    """Subroot, root and proof by leaf; the leaves of ``rows`` differ."""
    groups: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(leaf(row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [levels(groups[name]) for name in names]
    top = levels([tree[-1][0] for tree in trees])
    found = {}
    for k, tree in enumerate(trees):
        for i, node in enumerate(tree[0]):
            beside = []
            for part, place in ((tree, i), (top, k)):
                for nodes in part[:-1]:
                    beside += nodes[place ^ 1 : (place ^ 1) + 1]
                    place >>= 1
            found[node] = (tree[-1][0], top[-1][0], digest(*beside))
    return found


def frame(spark, rows: list[tuple]):
    """Rows with further columns whose names clash with the operator's own."""
    return spark.createDataFrame([(*r, "clash", 1, "clash") for r in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("groups", [("xx",), (None, "", "é", "z", "a")])
def test_proofs_match_a_plain_tree(spark, groups):
    rows = [(k * k * 97 - 5000, groups[k % len(groups)], t) for k, t in enumerate(texts() * 30)]
    rows.append((2**62, "alone", "a group of one row"))
    want = expected(rows)
    got = manifest.prove(frame(spark, rows), COLUMNS).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.proof_sha256) == want[r.leaf] and r.verified and r.folded_root == r.root
    assert {(r.doc_id, r.leaf) for r in got} == {(r[0], leaf(r)) for r in rows}


def test_changed_rows_fail_and_only_they(spark):
    rows = [(k, "ab"[k % 2], str(k)) for k in range(50)]
    now = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    got = manifest.prove(frame(spark, rows), COLUMNS, changed={"text": now}).collect()
    assert {r.doc_id for r in got if not r.verified} == set(range(0, 50, 5))
    assert len({r.folded_root for r in got}) == 11


def test_missing_and_repeated_ids_give_one_root_in_any_order(spark):
    rows = [(None, "a", "x"), (None, "a", None), (7, "a", "x"), (7, "a", "y"), (7, "a", "y"), (7, None, "y")]
    one = manifest.prove(frame(spark, rows), COLUMNS).collect()
    two = manifest.prove(frame(spark, rows[::-1]), COLUMNS).collect()
    assert len(one) == len(rows) and all(r.verified for r in one)
    assert {r.root for r in one} == {r.root for r in two} and len({r.root for r in one}) == 1


def test_empty_and_single_tables(spark):
    assert manifest.prove(frame(spark, []), COLUMNS).collect() == []
    (only,) = manifest.prove(frame(spark, [(1, None, None)]), COLUMNS).collect()
    assert only.leaf == only.subroot == only.root == digest("1:1", "-", "-") and only.proof_sha256 == digest()
