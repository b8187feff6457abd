"""Copies a star for people who may not see personal data.

Buyers and cards get keys in place of their ids. A key is the HMAC-SHA-256 of
the id under a secret: equal ids have equal keys in all tables, so joins and
sales reports work as before, and without the secret a known id can't be
matched to its key. The secret is part of the running job's query plan, so
keep that job's plans and event logs as safe as the secret itself.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.tables import col
from starmart.plans import releases
from starmart.plans.loads import LOADS

# Ids that say who bought, and the keys that take their place.
REPLACED = {"user_uuid": "buyer_key", "card_number": "card_key"}
# Columns left out of each table.
LEFT_OUT = {
    "dim_users": (
        "first_name", "last_name", "date_of_birth", "company", "email_address", "address", "phone_number",
    ),
    "dim_card_details": ("expiry_date",),
}


def keyed(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text as lower-case hex; null stays null."""
    if not secret:
        raise ValueError("the secret is empty")
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in block)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def without_personal_data(table: str, rows: DataFrame, secret: bytes) -> DataFrame:
    """One star table with keys for ids and without personal columns."""
    return rows.select(*[
        keyed(col(c), secret).alias(REPLACED[c]) if c in REPLACED else col(c)
        for c in rows.columns
        if c not in LEFT_OUT.get(table, ())
    ])


def share_star(spark: SparkSession, star_dir: str, copy_dir: str, secret: bytes) -> DataFrame:
    """Store a copy of the star without personal data in ``copy_dir``; return its orders.

    The same secret gives the same keys in a later run. The star itself isn't
    changed. Readers of an earlier copy see the new tables all at once.
    """
    stored = releases.read_release(spark, star_dir)
    if not stored:
        raise FileNotFoundError(f"no finished star at {star_dir}")
    copied = {name: without_personal_data(name, stored[name], secret) for name in LOADS}
    releases.publish(spark, copy_dir, releases.write_tables(copied, copy_dir))
    return releases.read_release(spark, copy_dir)["orders_table"]
