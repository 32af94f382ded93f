"""Fault injection helpers that simulate a job crashing around a publish."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from boardtape.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_step(number: int, published: bool = False) -> Iterator[None]:
    """Simulate a crash in step ``number``, with all data written, just before or (if ``published``) after publishing."""
    original_publish = Warehouse._publish
    call_counter = count(1)

    def publish_or_crash(warehouse: Warehouse) -> None:
        should_crash = next(call_counter) == number
        if published or not should_crash:
            original_publish(warehouse)
        if should_crash:
            raise SimulatedCrash("stopped by the test")

    with patch.object(Warehouse, "_publish", publish_or_crash):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
