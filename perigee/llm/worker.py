"""What a Python worker keeps between tasks."""

from __future__ import annotations

import sys
import types


def worker_store() -> dict:
    """A dictionary that lives as long as the Python worker."""
    return sys.modules.setdefault("_perigee_worker", types.ModuleType("_perigee_worker")).__dict__
