"""Cumulative usage merged batch by batch, in any order and however often, equals a scan of all days."""

import itertools

from powercohort.plans.usage_peaks import merge_usage_batch, usage_peaks
from tests.builders import D, daily


def day(device, d, seconds, platform="ROKU"):
    return dict(device_id=device, ds=D(2024, 3, d), platform=platform, platform_type="OTT", tvt_sec=seconds)


def found(spark, path):
    rows = usage_peaks(spark, path).where("measure = 'tvt_sec'").collect()
    return {(r.device_id, r.platform): (r.total, r.peak) for r in rows}


BATCHES = [
    [day(1, 1, 100), day(2, 1, None), day(3, 1, -5, None), day(3, 1, -5, None)],
    [day(1, 2, -30), day(2, 2, 7), day(4, 2, 50)],
    [day(1, 3, 20), day(1, 1, -60), day(4, 1, 3), day(2, 3, None)],  # corrections lower one peak and raise another
]
EXPECTED = {(1, "ROKU"): (30, 40), (2, "ROKU"): (7, 7), (3, None): (-10, -10), (4, "ROKU"): (53, 53)}


def test_peaks_of_ordered_days(spark, tmp_path):
    path = str(tmp_path)
    merge_usage_batch(spark, daily(spark, BATCHES[0]), 0, path)
    merge_usage_batch(spark, daily(spark, BATCHES[1]), 1, path)
    before = {(1, "ROKU"): (70, 100), (2, "ROKU"): (7, 7), (3, None): (-10, -10), (4, "ROKU"): (50, 50)}
    assert found(spark, path) == before
    merge_usage_batch(spark, daily(spark, []), 2, path)
    assert found(spark, path) == before and usage_peaks(spark, path).where("measure = 'visit_total_count' AND total IS NULL").count() == 4


def test_order_and_repeats_do_not_matter(spark, tmp_path):
    for order in itertools.islice(itertools.permutations(range(3)), 0, None, 2):
        path = str(tmp_path / "".join(map(str, order)))
        for i in (*order, order[0]):
            merge_usage_batch(spark, daily(spark, BATCHES[i]), i, path)
        assert found(spark, path) == EXPECTED, order
