"""A bounded memory of computed values, for per-word work inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any


class Memo(dict):
    """A dictionary that computes missing values and starts afresh once it holds ``limit`` of them.

    Texts repeat their words, so most look-ups stay inside the dictionary's
    own C code; the limit keeps a task's memory constant.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key: Hashable) -> Any:
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value
