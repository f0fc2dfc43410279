"""A merge-on-read table with periodic compaction, so write cost scales with batch size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.operators.joins import broadcast_if_small, is_broadcastable
from wastetrail.storage.scratch import materialise, snapshot_from_stored
from wastetrail.storage.workspace import Workspace

_LAYER_COLUMN = "layer"
_FOLDED, _RECENT = "folded", "recent"


class ChangeLog:
    """A keyed table stored as a compacted base layer and a delta layer of recent changes.

    ``reduce_fn`` reduces the rows of each key to a single row. Batches are appended to the delta
    layer (``recent``) until it would outgrow the base layer (``folded``), at which point both are
    compacted into a new base. This bounds write amplification: a compaction rewrites at most twice
    as many rows as have arrived since the previous one.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._table = workspace.table(
            name, partition_by=[_LAYER_COLUMN], rebalance=False
        )
        self._keys = keys
        self._fold = reduce_fn

    def merge(
        self, changes: DataFrame, batch_id: int, one_per_key: bool = True
    ) -> None:
        """Merge a batch into the table, unless it has already been committed.

        Set ``one_per_key`` to False if the batch may have several rows per key. Even then, only the
        first batch is reduced on its own, since the delta layer is always reduced on read.
        """
        layer, write = _FOLDED, self._table.replace
        if self._table.exists():
            changes = materialise(changes)
            delta = self._layer(_RECENT).unionByName(changes)
            base = self._layer(_FOLDED)
            if delta.count() > base.count():
                changes = self._fold(delta.unionByName(base))
            else:
                layer, write = _RECENT, self._table.append
        elif not one_per_key:
            changes = self._fold(changes)
        write(changes.withColumn(_LAYER_COLUMN, F.lit(layer)), batch_id)

    def current(self) -> DataFrame:
        """Return the current state, with one row per key."""
        return self._folded_with(self._layer(_RECENT))

    def _layer(self, name: str) -> DataFrame:
        return self._table.read([(name,)]).drop(_LAYER_COLUMN)

    def _folded_with(self, changes: DataFrame) -> DataFrame:
        """Merge changes with the base layer. For small change sets, shuffle only affected rows."""
        # Hash collisions are harmless here: reducing a key that has no changes is a no-op.
        key_hash = F.xxhash64(*self._keys)
        base = self._layer(_FOLDED)
        changed_keys = snapshot_from_stored(
            changes.select(key_hash.alias("changed_key"))
        )
        if not is_broadcastable(changed_keys):
            # Without a broadcast, the join would shuffle every row and cost as much as a full merge.
            return self._fold(changes.unionByName(base))
        broadcast_keys = broadcast_if_small(changed_keys)
        affected_rows = base.join(
            broadcast_keys, key_hash == F.col("changed_key"), "left_semi"
        )
        unchanged_rows = base.join(
            broadcast_keys, key_hash == F.col("changed_key"), "left_anti"
        )
        return self._fold(changes.unionByName(affected_rows)).unionByName(
            unchanged_rows
        )
