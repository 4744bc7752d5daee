"""Reading whole groups from sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups, each several small groups or one large one, from sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            values = batch.column(key).to_numpy()
            changed[1:] |= values[1:] != values[:-1]
            changed[0] |= bool(held) and held[-1].column(key)[-1].as_py() != values[0]
        cuts = np.flatnonzero(changed)
        if len(cuts):
            held.append(batch.slice(0, cuts[-1]))
            if any(b.num_rows for b in held):
                yield pa.Table.from_batches([b for b in held if b.num_rows])
            held = [batch.slice(cuts[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and the end."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.append(np.flatnonzero(new), len(new))
