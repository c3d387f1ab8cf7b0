"""Fault injection for database writes."""

from contextlib import contextmanager
from unittest.mock import patch

from gridbook.database import Database


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


@contextmanager
def crashing_write(method: str, table: str, afterwards: bool = False):
    """Make ``Database.append`` or ``Database.replace`` fail for one table, before or after the write."""
    original = getattr(Database, method)

    def patched_write(database, name, *args):
        if name != table or afterwards:
            original(database, name, *args)
        if name == table:
            raise SimulatedCrash(name)

    with patch.object(Database, method, patched_write):
        yield
