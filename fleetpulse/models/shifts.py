"""Lasting shifts in each vehicle's health score, found by cutting its history into steady levels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MIN_DAYS = 5
"""Scored days of a level at least; a history of fewer than twice as many is one level."""
PENALTY = 4.0
"""What a cut must save, in units of the daily noise times the logarithm of the number of scores."""
TIE = 1e-9


def level_starts(scores: np.ndarray) -> list[int]:
    """Where the levels of a series begin.

    The cuts minimise the squared distances of all scores from their level's mean plus a price for each cut,
    which grows with the noise from day to day. Among equally good ways, the one with the fewest and
    earliest cuts is taken.
    """
    n = len(scores)
    if n < 2 * MIN_DAYS:
        return [0]
    price = PENALTY * float(np.mean(np.diff(scores) ** 2)) / 2 * np.log(n)
    centred = scores - scores.mean()
    total, squares = (np.append(0, np.cumsum(x)) for x in (centred, centred**2))
    # The best way to cut all scores from each place on: its cost, number of cuts, and first cut.
    cost, cuts, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    for start in range(n - MIN_DAYS, -1, -1):
        ends = np.append(np.arange(start + MIN_DAYS, n - MIN_DAYS + 1), n)
        spread = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (ends - start)
        later = np.where(ends < n, price + cost[ends], 0.0)
        every = spread + later
        best = np.flatnonzero(every <= every.min() + TIE)
        many = np.where(ends[best] < n, 1 + cuts[ends[best]], 0)
        chosen = best[np.argmin(many)]
        cost[start], cuts[start], cut[start] = every[chosen], many.min(), ends[chosen]
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(cut[at])
    return starts


def _levels(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("analysis_date")
    dates, scores = rows["analysis_date"].tolist(), rows["final_score"].to_numpy(np.float64)
    starts = level_starts(scores)
    ends = [*starts[1:], len(scores)]
    means = [float(scores[i:j].mean()) for i, j in zip(starts, ends)]
    return pd.DataFrame(
        {
            "vehicle_id": rows["vehicle_id"].iloc[0],
            "level_from": [dates[i] for i in starts],
            "level_to": [dates[j - 1] for j in ends],
            "days": [j - i for i, j in zip(starts, ends)],
            "mean_score": means,
            "change": pd.array([None, *np.diff(means)], "Float64"),
        }
    )


def score_shifts(scores: DataFrame) -> DataFrame:
    """Steady levels of each vehicle's final score: ``vehicle_id, level_from, level_to, days, mean_score,
    change`` (against the level before). ``scores`` has a row for each vehicle and day, so a vehicle's history
    is as long as the days on record."""
    known = scores.where("vehicle_id is not null and final_score is not null").select("vehicle_id", "analysis_date", "final_score")
    schema = "vehicle_id string, level_from date, level_to date, days long, mean_score double, change double"
    return known.groupBy("vehicle_id").applyInPandas(_levels, schema)
