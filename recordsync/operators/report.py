"""The report returned by a load."""

import logging
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame

from recordsync.operators.outcomes import count_outcomes

logger = logging.getLogger("recordsync")
Load = TypeVar("Load")


@dataclass(frozen=True)
class LoadReport(Generic[Load]):
    """Record counts and persisted outcomes of one attempt. Reading the outcomes does not resend any rows.

    ``load`` holds the request and its storage location, so that a retry can repeat it.
    On a retry, ``held_back`` lists the skipped rows, with ``superseded_by`` identifying the accepted
    row that replaces each one. Skipped rows are excluded from all counts.
    """

    load: Load
    attempt: int
    outcomes: DataFrame
    total_records: int
    successful_records: int
    failed_records: int
    in_doubt_records: int
    held_back: DataFrame | None = None

    @classmethod
    def of(cls, load: Load, attempt: int, outcomes: DataFrame) -> "LoadReport[Load]":
        counts = count_outcomes(outcomes).first().asDict()
        logger.info(
            "Attempt %d of the %s in %s: %s",
            attempt,
            load.operation,
            load.folder,
            counts,
        )
        return cls(load, attempt, outcomes, **counts)

    @property
    def successes(self) -> DataFrame:
        """Accepted rows, each with its ``record_id`` and ``original_record``."""
        return self.outcomes.where("success")

    @property
    def failures(self) -> DataFrame:
        """Unsuccessful rows, each with its ``error_message`` and ``original_record``."""
        return self.outcomes.where("NOT success")

    @property
    def batches(self) -> DataFrame:
        """Outcome counts per ``batch_no``."""
        return count_outcomes(self.outcomes, "batch_no")

    def counts(self) -> dict[str, int]:
        names = (
            "total_records",
            "successful_records",
            "failed_records",
            "in_doubt_records",
        )
        return {name: getattr(self, name) for name in names}
