"""A persisted per-key summary, updated incrementally without reprocessing earlier input."""

from dataclasses import replace

from pyspark.sql import DataFrame

from patronscope.functions.expressions import quote
from patronscope.operators.measures import Measures
from patronscope.sources.store import Store

SUMMARY_TABLE = "summary"


class RunningSummary:
    """Incrementally maintains ``measures`` per ``key`` in a store's ``table``.

    Means and distinct counts cannot be updated from their final values alone, so the store also
    holds their partial aggregates, bucketed by key. A merge shuffles only the new rows and
    rewrites only the affected keys.

    Use ``sum_on_read`` when the summary is read in full once after each merge. Merges then read
    no stored rows, and :meth:`read` combines the partial aggregates within their buckets.
    """

    def __init__(
        self,
        store: Store,
        measures: Measures,
        key: str,
        table: str = SUMMARY_TABLE,
        sum_on_read: bool = False,
    ):
        self.store = store
        self.key = key
        self.table = table
        self._declared = measures
        self.sum_on_read = sum_on_read
        prefix = table.removesuffix(SUMMARY_TABLE)
        self._partials = f"{prefix}partial_totals"
        self._packing = f"{prefix}packing"

    @property
    def measures(self) -> Measures:
        """The declared measures with the vocabulary used to pack the stored rows."""
        return replace(self._declared, **self.store.properties.get(self._packing, {}))

    def exists(self) -> bool:
        """Return whether any rows have been merged yet."""
        return self._partials in self.store

    def merge(self, df: DataFrame) -> None:
        """Merge ``df`` into the summary as part of the store's open commit."""
        measures = self.measures.learn(df)
        self.merge_packed(measures.pack(df), measures)

    def merge_packed(self, packed: DataFrame, measures: Measures) -> None:
        """Merge rows packed by ``measures``, which must be fitted from :attr:`measures`."""
        store = self.store
        keys = [self.key]
        has_partials = self.exists()
        if self.table in store and not has_partials:
            raise ValueError(f"{store.folder} holds a summary that a stream keeps")
        partials = store.append(
            self._partials,
            measures.condense(packed.filter(f"{quote(self.key)} IS NOT NULL"), keys),
            bucket_by=keys,
            condense=lambda stored: self.measures.condense(stored, keys),
        )
        if self.sum_on_read:
            store.forget(self.table)
        else:
            if self.table in store:
                partials = store.matching(self._partials, partials, keys)
            elif has_partials:
                partials = self.condensed()
            store.upsert(self.table, measures.totals(partials, self.key), keys)
        store.properties[self._packing] = {
            "vocabulary": measures.vocabulary,
            "overflowed": measures.overflowed,
        }

    def condensed(self) -> DataFrame:
        """Return the stored partial aggregates, packed by :attr:`measures`."""
        return self.store.read(self._partials)

    def read(self) -> DataFrame:
        """Return the summary, with one row per key."""
        if self.sum_on_read:
            return self.measures.totals(self.condensed(), self.key)
        return self.store.read(self.table)

    def forget(self) -> None:
        """Unregister the summary and its partial aggregates as part of the store's open commit."""
        self.store.forget(self.table, self._partials)
        self.store.properties.pop(self._packing, None)
