"""The library's jobs by name, for tests that run them all."""

from playerpulse.catalog import JOBS

__all__ = ["JOBS"]
