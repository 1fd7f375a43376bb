"""Walking sorted partitions group by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], columns: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Regroup sorted batches so that no group of equal ``columns`` is torn; also give the groups' bounds."""
    held: list[pd.DataFrame] = []

    def bounds(rows: pd.DataFrame) -> np.ndarray:
        new = np.zeros(len(rows), bool)
        new[:1] = True
        for c in columns:
            values = rows[c].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.append(np.flatnonzero(new), len(rows))

    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if all(held[0][c].iloc[0] == batch[c].iloc[-1] for c in columns):
            continue  # still the first group
        rows = pd.concat(held, ignore_index=True)
        cuts = bounds(rows)
        held = [rows.iloc[cuts[-2]:]]
        yield rows.iloc[:cuts[-2]], cuts[:-1]
    if held:
        rows = pd.concat(held, ignore_index=True)
        yield rows, bounds(rows)
