"""Run independent steps of a job side by side.

A daily load is many small Spark jobs that write different tables. Spark runs jobs
of several threads at once, so steps that do not read each other's output need not
wait for one another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

STEPS_AT_ONCE = 8


def run_together(steps: Iterable[Callable[[], None]]) -> None:
    """Run all steps and wait for them; the first failure is raised once all have ended."""
    with ThreadPoolExecutor(STEPS_AT_ONCE) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()
