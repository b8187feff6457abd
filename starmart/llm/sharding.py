"""Deals documents to shards through a fixed number of virtual slots.

A document's hash names its slot for good. A small, versioned map says which
shard owns each slot; growing or rebalancing edits the map and moves only
the slots whose owner changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.ranks import position_in_group

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """Owner shard of every virtual slot, with the version of the assignment."""

    version: int
    owners: tuple[int, ...]

    @property
    def shards(self) -> int:
        return max(self.owners) + 1

    @classmethod
    def even(cls, shards: int, slots: int = SLOTS) -> SlotMap:
        """The first version: slots dealt in turn."""
        return cls(1, tuple(s % shards for s in range(slots)))

    def grown(self) -> SlotMap:
        """One more shard, which takes an equal share of slots from every other."""
        owners, new = list(self.owners), self.shards
        for shard in range(new):
            mine = [s for s, owner in enumerate(self.owners) if owner == shard]
            for s in mine[:: new + 1]:
                owners[s] = new
        return SlotMap(self.version + 1, tuple(owners))

    def rebalanced(self, slot_bytes: dict[int, int]) -> SlotMap:
        """Move slots from the fullest to the emptiest shard while that evens them out."""
        owners, loads = list(self.owners), [0] * self.shards
        for s, owner in enumerate(owners):
            loads[owner] += slot_bytes.get(s, 0)
        while True:
            high, low = loads.index(max(loads)), loads.index(min(loads))
            gap = loads[high] - loads[low]
            fits = [s for s, o in enumerate(owners) if o == high and 0 < slot_bytes.get(s, 0) < gap]
            if not fits:
                return SlotMap(self.version + 1, tuple(owners))
            s = min(fits, key=lambda s: abs(2 * slot_bytes[s] - gap))
            owners[s] = low
            loads[high] -= slot_bytes[s]
            loads[low] += slot_bytes[s]

    def owner(self, slot: Column) -> Column:
        """The shard that owns a slot."""
        return F.element_at(F.lit(list(self.owners)), slot + 1)


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a key; a null key has a slot as well."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_bytes(docs: DataFrame, slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> dict[int, int]:
    """Bytes of text per virtual slot, which ``SlotMap.rebalanced`` takes; at most ``slots`` rows."""
    sizes = docs.groupBy(virtual_slot(F.col(id_col), slots).alias("slot")).agg(
        F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1).alias("size")
    )
    return {r["slot"]: r["size"] for r in sizes.collect()}


def shard(
    docs: DataFrame, slot_map: SlotMap, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Shard and place in it for every document, now and after growing by one shard.

    ``size`` is the text's UTF-8 bytes plus one (null: one) and
    ``text_crc32`` the checksum of its bytes. ``slot`` numbers the documents
    of a shard without gaps; ``virtual_slot`` is the fixed slot of the id, so
    id and slot map alone decide. Repeated ids share a shard. Extra columns
    are ignored.
    """
    virtual = virtual_slot(F.col(id_col), len(slot_map.owners))
    placed = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        virtual.alias("virtual_slot"),
    ).withColumns(
        {
            "shard": slot_map.owner(F.col("virtual_slot")),
            "grown_shard": slot_map.grown().owner(F.col("virtual_slot")),
            "map_version": F.lit(slot_map.version),
        }
    )
    return position_in_group(
        placed, "shard", F.col("virtual_slot"), ["doc_id", "text_crc32"], "slot"
    )
