"""Persistent log of the step statuses of each delivery, used to resume failed runs."""

from __future__ import annotations

import json
import logging
import time
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gridlake import storage
from gridlake.session import run_concurrently

logger = logging.getLogger(__name__)

SUCCESS = "Success"
FAILED = "Failed"
PENDING = "Pending"

_SCHEMA = (
    "file_date STRING, step STRING, entry INT, status STRING, error STRING, seconds DOUBLE, "
    "logged_at TIMESTAMP"
)


class DeliveryFailedError(RuntimeError):
    """Raised when steps of a delivery fail. Rerunning the delivery resumes from those steps."""

    def __init__(self, file_date: date, errors: Mapping[str, Exception]) -> None:
        super().__init__(f"delivery {file_date} failed in {', '.join(errors)}")
        self.file_date = file_date
        self.errors = dict(errors)


@dataclass(frozen=True)
class RunLog:
    """An append-only log that stores one small JSON file per step status update.

    Files are named `<step>.<entry>.<status>.json`, so resuming only needs a directory listing.
    """

    spark: SparkSession
    folder: str

    def dates(self) -> list[date]:
        """Return the sorted dates of deliveries with at least one attempted step."""
        folders = storage.list_names(self.spark, f"{self.folder}/steps")
        return [date.fromisoformat(name) for name in folders]

    def statuses(self, file_date: date) -> dict[str, str]:
        """Return the latest status of each attempted step of a delivery."""
        return {step: status for step, _, status in self._entries(file_date)}

    def unfinished(self, file_date: date, steps: Iterable[str]) -> list[str]:
        """Return the given steps that have not yet succeeded for a delivery."""
        statuses = self.statuses(file_date)
        return [step for step in steps if statuses.get(step) != SUCCESS]

    def run(self, file_date: date, steps: Mapping[str, Callable[[], object]]) -> None:
        """Run independent steps concurrently, skipping completed ones and logging each status.

        Raises:
            DeliveryFailedError: If any step fails. Raised after all other steps have finished.
        """
        pending_steps = self.unfinished(file_date, steps)
        entry_counts = Counter(step for step, _, _ in self._entries(file_date))
        errors: dict[str, Exception] = {}

        def mark_pending(step: str) -> None:
            self._record(file_date, step, entry_counts[step] + 1, PENDING)

        def run_step(step: str) -> None:
            start_time = time.monotonic()
            try:
                steps[step]()
            except Exception as error:
                logger.error("delivery %s: step %s failed: %s", file_date, step, error)
                errors[step] = error
            status, message = (
                (FAILED, str(errors[step])) if step in errors else (SUCCESS, None)
            )
            seconds = round(time.monotonic() - start_time, 3)
            self._record(
                file_date, step, entry_counts[step] + 2, status, seconds, message
            )

        # Mark the steps as pending first, so that a killed run does not appear complete.
        run_concurrently(self.spark, mark_pending, pending_steps)
        run_concurrently(self.spark, run_step, pending_steps)
        if errors:
            raise DeliveryFailedError(file_date, errors) from next(
                iter(errors.values())
            )

    def credit(self, file_date: date, steps: Iterable[str]) -> None:
        """Mark steps of a new delivery as successful when their work was done elsewhere."""
        for step in steps:
            self._record(file_date, step, 1, SUCCESS)

    def reopen(self, file_date: date) -> None:
        """Reset every step of a delivery to pending, so that the next run repeats them all."""
        for step, entry_count in Counter(
            step for step, _, _ in self._entries(file_date)
        ).items():
            self._record(file_date, step, entry_count + 1, PENDING)

    def remember(self, file_date: date, key: str, values: Collection) -> None:
        """Add values to a small set persisted under `key` for later steps of the delivery."""
        if values:
            path = f"{self.folder}/notes/{file_date}/{key}/{uuid4().hex}.json"
            storage.write_text(self.spark, path, json.dumps(list(values)))

    def recall(self, file_date: date, key: str) -> set:
        """Return the values persisted under `key` across all attempts of the delivery."""
        folder = f"{self.folder}/notes/{file_date}/{key}"
        texts = [
            storage.read_text(self.spark, f"{folder}/{name}")
            for name in self._files(folder)
        ]
        return {value for text in texts for value in json.loads(text)}

    def read(self) -> DataFrame:
        """Read all log entries as a DataFrame for monitoring."""
        if not storage.exists(self.spark, f"{self.folder}/steps"):
            return self.spark.createDataFrame([], _SCHEMA)
        return self.spark.read.json(
            f"{self.folder}/steps", _SCHEMA, recursiveFileLookup=True
        )

    def _files(self, folder: str) -> Iterable[str]:
        return (
            name
            for name in storage.list_names(self.spark, folder)
            if name.endswith(".json")
        )

    def _entries(self, file_date: date) -> list[tuple[str, int, str]]:
        name_parts = [
            name.split(".") for name in self._files(f"{self.folder}/steps/{file_date}")
        ]
        return sorted(
            (step, int(entry), status) for step, entry, status, _ in name_parts
        )

    def _record(
        self,
        file_date: date,
        step: str,
        entry: int,
        status: str,
        seconds: float | None = None,
        error: str | None = None,
    ) -> None:
        record = {
            "file_date": str(file_date),
            "step": step,
            "entry": entry,
            "status": status,
            "error": error,
            "seconds": seconds,
            "logged_at": datetime.now(timezone.utc).isoformat(),
        }
        path = f"{self.folder}/steps/{file_date}/{step}.{entry}.{status}.json"
        storage.write_text(self.spark, path, json.dumps(record))
