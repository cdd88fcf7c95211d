"""Track the exported events applied to an aggregate table, so partial or redelivered exports load idempotently.

Aggregates do not identify their source events, so each ingestion batch (``intake``) is first written to a ledger
in the table's directory. The table then applies it one export at a time, under a label that identifies the batch.
That write is the only commit: ledger entries without a committed label come from an interrupted run and are ignored.
"""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweek.operators.frames import union_by_name
from tallyweek.operators.merge import missing_copies
from tallyweek.sources.versioned import AppendTable, VersionedTable

_EXPORT, _INTAKE = "export-", "intake-"


class Delivery(NamedTuple):
    """One version of an export's files and the ingestion batch that compared it with the ledger."""

    export_no: int
    fingerprint: str
    intake: int

    @property
    def label(self) -> str:
        return _EXPORT + "-".join(map(str, self))


class ExportLedger:
    """A ledger of the events applied to ``table``. Events are compared on the columns in ``schema``."""

    def __init__(self, table: VersionedTable, schema: str):
        self._table = table
        self._notes = AppendTable(
            table.spark, f"{table.path}/ledger", f"{schema}, export_no int, intake int"
        )
        self._intake = len(self._notes.labels(_INTAKE)) + 1

    def applied(self) -> list[Delivery]:
        """Return the deliveries committed to the table, oldest first."""
        parts = (label.split("-") for label in self._table.labels(_EXPORT))
        return [
            Delivery(int(export_no), fingerprint, int(batch_id))
            for export_no, fingerprint, batch_id in parts
        ]

    def waiting(self, fingerprints: Mapping[int, str]) -> list[Delivery]:
        """Return the pending deliveries for new or changed exports, ordered by export number."""
        processed = {
            (delivery.export_no, delivery.fingerprint) for delivery in self.applied()
        }
        return [
            Delivery(*export, self._intake)
            for export in sorted(fingerprints.items() - processed)
        ]

    def take_in(self, events: DataFrame, pending: Collection[Delivery]) -> DataFrame:
        """Record and return the unapplied ``events`` of the ``pending`` exports. Call only once per instance.

        Events have no key, so new events are found by multiset difference within each export, regardless of order.
        Events removed from an export are not retracted. An export's first delivery skips the comparison and shuffle.
        """
        pending_nos = {delivery.export_no for delivery in pending}
        previous = [
            delivery for delivery in self.applied() if delivery.export_no in pending_nos
        ]
        events = events.select(
            [name for name in self._notes.columns if name != "intake"]
        )
        if previous:
            is_redelivery = F.expr(
                f"export_no IN ({', '.join(str(delivery.export_no) for delivery in previous)})"
            )
            committed = ", ".join(
                f"({delivery.export_no}, {delivery.intake})" for delivery in previous
            )
            existing = (
                self._notes.read(is_redelivery)
                .filter(f"(export_no, intake) IN ({committed})")
                .drop("intake")
            )
            events = union_by_name(
                events.filter(~is_redelivery),
                missing_copies(existing, events.filter(is_redelivery)),
            )
        return self._notes.append(
            events.withColumn("intake", F.lit(self._intake)), f"{_INTAKE}{self._intake}"
        )
