"""Drops rows that can't take part in a join before their texts are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import runtime

runtime.ship_with_tasks(__name__)

# Size of the filter in bits: four megabytes. With very many ids more rows
# pass that have no partner; rows with a partner always pass.
FILTER_BITS = 1 << 25


def with_partner(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` isn't in ``ids``.

    The result still has to be joined; this only saves sending long texts.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = (
        ids.select(place.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
        .toArrow()
    )
    wanted = np.zeros(FILTER_BITS // 64, np.int64)
    wanted[words.column("word").to_numpy()] = words.column("bits").to_numpy()

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            there = (wanted[bit >> 6] >> (bit & 63)) & 1
            yield batch.drop_columns(["bit"]).filter(pa.array(there == 1))

    return rows.withColumn("bit", place).mapInArrow(passing, rows.schema)
