"""A log of job runs, used to resume an unfinished run after a restart."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from typing import Any, NamedTuple

from loanbook.storage.files import Location


class Run(NamedTuple):
    """A run's name and parameters. The name is the idempotency key for the run's table writes."""

    name: str
    details: dict[str, Any]


class RunLog:
    """The run history of one job. At most one run is open at a time."""

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._open = folder / "open.json"

    def unfinished(self) -> Run | None:
        """Return the run that started but never finished, if any."""
        return Run(**self._open.read_json()) if self._open.exists() else None

    def begin(self, **details: Any) -> Run:
        """Start a uniquely named run and persist the details needed to resume it."""
        run = Run(f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}", details)
        self._open.write_json(run._asdict())
        return run

    def finish(self, run: Run) -> None:
        """Mark the run as finished so that the next invocation starts a new one."""
        self._open.move_to(self._folder / f"{run.name}.json")
