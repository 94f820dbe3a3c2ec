"""Stopping a job in the middle of its work, the way that a lost machine would."""

import itertools
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from adgauge.storage.files import Folder

_WRITE_METHODS = (
    (DataFrameWriter, "save"),
    (DataFrameWriter, "parquet"),
    (Folder, "write_note"),
)


class InjectedStop(Exception):
    """The failure that the tests inject."""


def fail_after_writes(writes: int, work: Callable[[], object]) -> bool:
    """Run `work`, failing right after it has written that many tables or notes; say if it did."""
    written = itertools.count(1)

    def counted(write: Callable) -> Callable:
        def write_and_count(*args, **kwargs) -> None:
            write(*args, **kwargs)
            if next(written) == writes:
                raise InjectedStop

        return write_and_count

    with pytest.MonkeyPatch.context() as patch:
        for owner, name in _WRITE_METHODS:
            patch.setattr(owner, name, counted(getattr(owner, name)))
        try:
            work()
        except InjectedStop:
            return True
        except StreamingQueryException as error:
            if InjectedStop.__name__ not in str(error):
                raise
            return True
    return False


def retry_with_injected_failures(work: Callable[[], object]) -> int:
    """Retry `work`, stopping each try one write later than the last; return the number of stops."""
    stops = 0
    while fail_after_writes(stops + 1, work):
        stops += 1
    return stops
