"""Sources, the sink and the order stream, as round trips over inputs the tests write."""

from __future__ import annotations

from html.parser import HTMLParser
import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from starmart.sources.sink import read_table, replace_table


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _serve_files(root: str, n: int, records: dict[int, dict]) -> tuple[str, str]:
    os.makedirs(f"{root}/items", exist_ok=True)
    with open(f"{root}/count", "w") as f:
        json.dump({"number_stores": n}, f)
    for i, rec in records.items():
        with open(f"{root}/items/{i}", "w") as f:
            json.dump(rec, f)
    return f"file://{root}/count", f"file://{root}/items/{{store_number}}"


class _Cells(HTMLParser):
    """Brute-force table reader that the Spark version is checked against."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tables, self.row, self.cell = [], None, None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.row = []
        elif tag in ("td", "th"):
            self.cell = []
        elif tag == "br" and self.cell is not None:
            self.cell.append(" ")

    def handle_endtag(self, tag):
        if tag in ("td", "th") and self.cell is not None:
            self.row.append(" ".join("".join(self.cell).split()))
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.tables[-1].append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_html_tables_on_saved_store_pages(spark, scale):
    from starmart.plans import jobs
    from tests.conftest import data_dir

    got = jobs.run_source_html_tables(spark, data_dir(scale))
    mine = sorted((r.page_id, r.table_index, r.row_index, tuple(r.cells)) for r in got.collect())
    want = []
    for r in spark.read.parquet(f"{data_dir(scale)}/store_pages.parquet").select("page_id", "html").collect():
        p = _Cells()
        p.feed(r.html)
        for ti, t in enumerate(p.tables):
            for ri, row in enumerate(t):
                want.append((r.page_id, ti, ri, tuple(row)))
    assert mine == sorted(want)


def test_sink_replaces_whole_table(spark):
    target = os.path.join(fresh_dir(), "products")
    df = spark.createDataFrame([(1, "£1 long name"), (2, None), (2, None)], "k long, v string")
    replace_table(df, target)
    out = replace_table(df.where(F.col("k") == 2), target)
    assert out.columns == ["k", "v"] and sorted(map(tuple, out.collect())) == [(2, None), (2, None)]


def test_sink_leaves_other_files_and_unfinished_versions_alone(spark):
    target = os.path.join(fresh_dir(), "shared")
    os.makedirs(os.path.join(target, "version-9-stopped"))
    with open(os.path.join(target, "keep.txt"), "w") as f:
        f.write("made up for the test")
    replace_table(spark.createDataFrame([(1,)], "k long"), target)
    assert read_table(spark, target).collect() == [(1,)]
    assert os.path.exists(os.path.join(target, "keep.txt"))


ORDER_SCHEMA = (
    "index long, level_0 long, date_uuid string, first_name string, last_name string, "
    "user_uuid string, card_number string, store_code string, product_code string, "
    "col_1 double, product_quantity long"
)


def _order_rows(lo, hi):
    return [(i, i, f"d{i % 3}", None, None, "u", "c", "s", f"p{i % 2}", None, i) for i in range(lo, hi)]


def test_catalog_sink_replaces_the_table(spark):
    from starmart.sources.sink import replace_catalog_table

    name = f"sink_test_{uuid.uuid4().hex[:8]}"
    replace_catalog_table(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), name)
    out = replace_catalog_table(spark.createDataFrame([(3, "c")], "k long, v string"), name)
    assert [tuple(r) for r in out.collect()] == [(3, "c")]
