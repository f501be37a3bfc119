"""Fault injection that simulates a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from loanbook.storage.files import Location


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopping(before: Callable[[str], bool]) -> Iterator[None]:
    """Raise `InjectedFailure` on any rename whose target URI satisfies ``before``.

    Patching renames is sufficient because all table changes are committed by rename.
    """
    original_move_to = Location.move_to

    def move_or_fail(source: Location, target: Location) -> None:
        if before(target.uri):
            raise InjectedFailure(f"stopped before {target}")
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_fail):
        yield
