"""Which mart rows a series of loads had to recompute."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fxlake import schemas

LAGS = (1, 7)


def _earlier(values: np.ndarray, n: int) -> np.ndarray:
    """For each date that has a value, the one n such dates before; 0 where there is none."""
    held = np.flatnonzero(values)
    out = np.zeros_like(values)
    out[held[n:]] = values[held[: max(len(held) - n, 0)]]
    return out


def _pair_scope(rows: pd.DataFrame) -> pd.DataFrame:
    """Follows one pair through its loads and compares its series before and after each."""
    dates, place = np.unique(rows["fx_date"].to_numpy(), return_inverse=True)
    # equal rates get equal numbers, from 1; a date without a rate yet has 0
    rates = pd.factorize(rows["rate"])[0] + 1
    loads = rows["load_date"].to_numpy()
    state, out = np.zeros(len(dates), np.int64), []
    for load in np.unique(loads):
        before, state = state, state.copy()
        state[place[loads == load]] = rates[loads == load]
        if (before == state).all():
            continue
        # where the rate is the same, a change differs exactly if the earlier rate does
        moved = np.logical_or.reduce([_earlier(before, n) != _earlier(state, n) for n in LAGS])
        reason = np.select([before == state, before == 0], [np.where(moved, "change", ""), "new"], "rate")
        listed = (state > 0) & (reason != "")
        out.append(pd.DataFrame({"load_date": load, "fx_date": dates[listed], "reason": reason[listed]}))
    found = pd.concat(out) if out else pd.DataFrame({"load_date": [], "fx_date": [], "reason": []})
    return found.assign(base=rows["base"].iloc[0], symbol=rows["symbol"].iloc[0])[["load_date", *schemas.KEY, "reason"]]


def refresh_scope(loaded: DataFrame) -> DataFrame:
    """(load_date, fx_date, base, symbol, reason) of the mart rows that are new or differ after each load.

    ``loaded`` has the last rate of each key on each ``load_date``.  The reason is 'new', 'rate', or 'change' where only
    an earlier rate of the pair is another.  A pair's history is followed in one pass, whatever the number of loads; it
    has one row for each of its dates and loads.
    """
    return loaded.select("load_date", *schemas.KEY, "rate").groupBy(*schemas.PAIR).applyInPandas(
        _pair_scope, "load_date date, fx_date date, base string, symbol string, reason string")
