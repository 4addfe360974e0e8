"""Fault injection that simulates a load crashing between two catalog commands."""

from contextlib import ExitStack, contextmanager
from itertools import count
from unittest.mock import patch

from quayside.sinks import catalog

MUTATING_OPERATIONS = (
    "create_table",
    "create_view",
    "set_properties",
    "add_columns",
    "add_partition",
    "drop_partitions",
    "rename_table",
    "drop_table",
)


class Killed(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def killed_at(command_no):
    """Fail the catalog mutation at zero-based index `command_no`, and all later ones so that no cleanup succeeds."""
    counter = count()

    def inject_failure(command):
        def wrapper(*args, **kwargs):
            if next(counter) >= command_no:
                raise Killed
            return command(*args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for name in MUTATING_OPERATIONS:
            patches.enter_context(
                patch.object(catalog, name, inject_failure(getattr(catalog, name)))
            )
        yield
