"""Objects that a Python worker keeps from one task to the next."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any

_HOME = "keyjoin_worker_state"


def kept(name: str, make: Callable[[], Any]) -> Any:
    """The object made by the first call with ``name`` in this process.

    Spark sends functions to workers by value, so a module-level variable starts
    afresh with every task; what is kept here lasts as long as the process.
    """
    home = sys.modules.setdefault(_HOME, types.ModuleType(_HOME))
    if not hasattr(home, name):
        setattr(home, name, make())
    return getattr(home, name)
