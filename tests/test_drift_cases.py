import math

import pytest

from sevlab import presets
from sevlab.operators.cleaning import normalize_wind_direction
from sevlab.operators.drift import compare_tables


def plain(before, after, is_number):
    """Missing shares and distance of two lists of values."""
    gone = lambda v: v is None or v != v
    kept = [[v for v in side if not gone(v)] for side in (before, after)]
    missing = [1 - len(k) / len(side) for k, side in zip(kept, (before, after))]
    if not all(kept):
        return *missing, None
    share = lambda side, hit: sum(map(hit, side)) / len(side)
    values = {*kept[0], *kept[1]}
    if is_number:
        return *missing, max(abs(share(kept[0], lambda x: x <= v) - share(kept[1], lambda x: x <= v)) for v in values)
    return *missing, sum(abs(share(kept[0], lambda x: x == v) - share(kept[1], lambda x: x == v)) for v in values) / 2


def test_distances_match_a_plain_comparison(spark):
    nan = math.nan
    before = [(float(n % 7), nan, "a" if n % 3 else None, 1.0, "x") for n in range(40)]
    after = [(float(n % 5) + 3, 1.0, "ab"[n % 2], None, "y") for n in range(23)]
    schema = "one double, two double, three string, four double, five string"
    found = compare_tables(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), ["one", "two", "four"], ["three", "five"]).collect()
    names = ["one", "two", "three", "four", "five"]
    assert len(found) == 5
    for row in found:
        k = names.index(row.feature)
        expected = plain([r[k] for r in before], [r[k] for r in after], k in (0, 1, 3))
        assert tuple(row)[1:] == pytest.approx(expected)
