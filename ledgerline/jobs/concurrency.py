"""Run independent Spark actions side by side.

Spark accepts jobs from several driver threads at once; small jobs then
share the executors instead of leaving most of them idle one job at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(actions: dict[str, Callable[[], T]], max_parallel: int = 4) -> dict[str, T]:
    """Run independent actions concurrently; return their results by name.

    The first failure is raised after all started actions have finished.
    """
    if max_parallel <= 1 or len(actions) <= 1:
        return {name: fn() for name, fn in actions.items()}
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
        return {name: f.result() for name, f in futures.items()}
