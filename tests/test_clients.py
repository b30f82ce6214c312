"""The client history, against a loop over the records in arrival order."""

from __future__ import annotations

import random

from eventide.plans import vip
from tests.test_fixtures import feed, ts


def test_history_equals_a_loop_in_arrival_order(spark):
    rng = random.Random(52)
    # One client sends half of all records; several share a second, and some seconds lie hours apart.
    rows = []
    for offset in range(400):
        value = rng.choice([(None, None, None), ("Ana", 30, True), ("Ana", 30, None), ("Ana", 31, True), ("ana", 30, True)])
        rows.append((rng.choice(["hot", "hot", "a", "b", None]), *value, offset % 3, offset, ts(offset // 5 * 1_700)))
    want, last, open_version = [], {}, {}
    for key, *value, partition, offset, time in sorted(rows, key=lambda r: (r[6], r[4], r[5])):
        if key is None:
            continue
        gone = value == [None] * 3
        if gone or value != last.get(key):
            if key in open_version:
                want[open_version.pop(key)][5] = time
            if not gone:
                open_version[key] = len(want)
                want.append([key, *value, time, None, partition, offset])
        last[key] = value
    got = vip.client_versions(feed(spark, "client_feed", rows)).collect()
    naive = lambda t: t and t.replace(tzinfo=None)
    assert sorted(map(str, ([*r[:4], naive(r[4]), naive(r[5]), *r[6:]] for r in got))) == sorted(
        map(str, ([*r[:4], naive(r[4]), naive(r[5]), *r[6:]] for r in want)))
    assert sum(r.valid_to is None for r in got) == len(open_version)


def test_history_of_no_records_is_empty(spark):
    assert vip.client_versions(feed(spark, "client_feed", [])).count() == 0
