"""Rate shifts against trying every cutting of made-up series."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np

from logwatch.plans import detection


def every_cutting(x: np.ndarray, size: int, penalty: float) -> list[int]:
    """The cheapest list of cuts at multiples of `size`."""
    def cost(cuts):
        runs = np.split(x, [c * size for c in cuts])
        return sum(((r - r.mean()) ** 2).sum() for r in runs) + penalty * len(cuts)

    hours = len(x) // size
    found = [(round(cost(c), 7), len(c), c) for n in range(hours) for c in combinations(range(1, hours), n)]
    return list(min(found)[2])


def test_cuts_equal_trying_all(spark):
    rng = np.random.default_rng(8)
    for levels in ([2] * 10, [0, 0, 0, 3, 3, 3, 3, 0, 0, 0], [1, 1, 5, 1, 1, 1, 4, 4, 4, 4], [0] * 10):
        x = np.log1p(rng.poisson(np.repeat(levels, 60)).astype(float))
        penalty = 4 * x.var() * math.log(len(x))
        by_hour = x.reshape(-1, 60)
        assert detection.cheapest_cuts(by_hour.sum(1), (by_hour ** 2).sum(1), 60, penalty) == every_cutting(x, 60, penalty)


def test_a_lasting_shift_is_found_and_a_spike_is_not(spark):
    first = dt.date(2026, 3, 1)
    rows = [("pay", first + dt.timedelta(days=d), f"{h:02}:{m:02}", 9 if (d, h) >= (1, 6) else 1)
            for d in range(2) for h in range(24) for m in range(60)]
    rows += [("web", first, "05:00", 5000)]
    counts = spark.createDataFrame(rows, "app string, log_date date, clock_minute string, n long")
    found = detection.rate_shifts(counts, first, first + dt.timedelta(days=1)).collect()
    assert [tuple(r) for r in found] == [("pay", dt.datetime(2026, 3, 2, 6), 1.0, 9.0)]
