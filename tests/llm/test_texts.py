"""Memory of steps on texts."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np

from ticketlake.llm.texts import releasing


def held_kb() -> int:
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])


def test_a_finished_step_holds_no_free_memory():
    kept = []

    def step(batches):
        for count in batches:
            np.ones(1 << 21)  # from here on, freed arrays of a megabyte stay with the process
            arrays = [np.ones(1 << 17) for _ in range(count)]
            kept.append(arrays[-1])
            yield len(arrays)

    before = held_kb()
    assert list(releasing(step)(iter([200]))) == [200]
    assert held_kb() - before < 50_000
