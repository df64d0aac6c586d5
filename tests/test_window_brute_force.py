"""Window means against plain Python over the whole topic: split, judge, bucket, average."""

import os
from collections import defaultdict

import numpy as np
import pytest

from storefeed.plans import messages
from test_lenient_brute_force import judge
from test_records import split_message


def python_means(rows, seconds):
    sums, counts = defaultdict(float), defaultdict(int)
    for m in rows:
        start = int(m.publish_time.timestamp() // seconds) * seconds
        for record in split_message(m.value):
            outcome, _, typed = judge(record)
            if outcome == "kept" and typed["rating"] is not None:
                key = (start, typed["category"])
                sums[key] += float(np.float32(typed["rating"]))
                counts[key] += 1
    return {k: (sums[k] / counts[k], counts[k]) for k in counts}


@pytest.mark.parametrize("length,seconds", [("30 seconds", 30), ("1 day", 86400)])
def test_window_means_match_python(spark, data_dir, length, seconds):
    tables = os.path.join(data_dir, "sf0.001")
    feed = messages.feed_messages(spark, tables)
    want = python_means(feed.collect(), seconds)
    got = {}
    for r in messages.window_means(feed, length).collect():
        got[(int(r.window_start.timestamp()), r.category)] = (r.rating, r.n_ratings)
    assert set(got) == set(want)
    for key, (mean, n) in want.items():
        assert got[key][1] == n
        assert got[key][0] == pytest.approx(mean, abs=1e-9)
