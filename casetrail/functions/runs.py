"""Runs of rows with equal keys in sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _differs_from_previous(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """For each row but the first: whether any key differs from the row before; NULLs are equal."""
    found = np.zeros(max(rows.num_rows - 1, 0), dtype=bool)
    for key in keys:
        column = rows.column(key)
        here, before = column[1:], column[:-1]
        found |= pc.fill_null(pc.not_equal(here, before), False).to_numpy(zero_copy_only=False)
        found |= pc.not_equal(pc.is_null(here), pc.is_null(before)).to_numpy(zero_copy_only=False)
    return found


def run_offsets(rows: pa.RecordBatch, keys: Sequence[str]) -> pa.Array:
    """Where each run of equal keys starts, and the end of the last one."""
    starts = np.flatnonzero(_differs_from_previous(rows, keys)) + 1
    return pa.array(np.concatenate([[0], starts, [rows.num_rows]]), pa.int32())


def whole_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that never divide a run of equal keys.

    Only the last run of a batch is kept until the next one, so a long run is
    held once and short ones are passed on.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [held[-1].slice(held[-1].num_rows - 1)] if held else []
        near = pa.concat_batches([rows.select(list(keys)) for rows in (*last, batch)])
        starts = np.flatnonzero(_differs_from_previous(near, keys)) + 1 - len(last)
        if len(starts):
            cut = int(starts[-1])
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.concat_batches(held)
