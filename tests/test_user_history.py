"""Versions of users and the upgrade funnel, on hand-made events and against plain Python."""

from __future__ import annotations

import random
from itertools import groupby

from starmart.plans.user_history import UPGRADE_STEPS, upgrade_funnel, user_history
from tests.events import event, log_table

NOVEMBER, DAY = 1_541_030_400_000, 86_400_000


def test_versions_are_unbroken_runs(spark):
    events = [
        event(NOVEMBER), event(NOVEMBER + 1), event(NOVEMBER + DAY, level="paid"), event(NOVEMBER + 3 * DAY, level="paid"),
        event(NOVEMBER + 4 * DAY, gender=None), event(NOVEMBER + 5 * DAY, gender=None),
        # Back to the first values, and a play in the same millisecond that counts less.
        event(NOVEMBER + 6 * DAY, sessionId=5), event(NOVEMBER + 6 * DAY, sessionId=4, level="paid"),
        event(NOVEMBER + 7 * DAY, page="Home", level="paid"), event(NOVEMBER, userId="", level="paid"), event(NOVEMBER, userId="8", firstName=None),
    ]
    first, second = log_table(spark, events[:4]), log_table(spark, events[3:])
    expected = [
        (7, 1, "free", "F", NOVEMBER, NOVEMBER + DAY), (7, 2, "paid", "F", NOVEMBER + DAY, NOVEMBER + 4 * DAY),
        (7, 3, "free", None, NOVEMBER + 4 * DAY, NOVEMBER + 6 * DAY), (7, 4, "free", "F", NOVEMBER + 6 * DAY, None), (8, 1, "free", "F", NOVEMBER, None),
    ]
    for log in (first.unionByName(second), second.unionByName(first).unionByName(first)):
        got = user_history(log).select("user_id", "version", "level", "gender", "valid_from", "valid_to").collect()
        assert sorted(map(tuple, got), key=lambda r: r[:2]) == expected


def test_history_equals_a_walk_over_all_plays(spark):
    rng = random.Random(3)
    events = [event(NOVEMBER + rng.randrange(20) * DAY // 4, userId=str(rng.randrange(4)), sessionId=i, level=rng.choice(["free", "free", "paid"])) for i in range(300)]
    counted = {(int(e["userId"]), e["ts"]): e["level"] for e in events}
    expected = set()
    for user, plays in groupby(sorted(counted.items()), key=lambda p: p[0][0]):
        runs = [next(run)[0][1] for _, run in groupby(plays, key=lambda p: p[1])]
        expected |= {(user, i, start, end) for i, (start, end) in enumerate(zip(runs, [*runs[1:], None]), 1)}
    got = user_history(log_table(spark, events)).select("user_id", "version", "valid_from", "valid_to").collect()
    assert set(map(tuple, got)) == expected and len(got) == len(expected)


def _step(name):
    return {"free_play": {}, "upgrade_page": {"page": "Upgrade"}, "upgrade_submitted": {"page": "Submit Upgrade"}, "paid_play": {"level": "paid"}, "other": {"page": "Home"}}[name]


def test_steps_must_follow_each_other_strictly(spark):
    def walk(user, *steps):
        return [event(NOVEMBER + at, userId=str(user), **_step(name)) for at, name in steps]

    events = [
        *walk(1, (0, "free_play"), (1, "other"), (2, "upgrade_page"), (3, "upgrade_submitted"), (4, "paid_play")),
        *walk(2, (0, "free_play"), (0, "upgrade_page"), (5, "upgrade_submitted"), (6, "paid_play")),
        *walk(3, (5, "free_play"), (2, "upgrade_page"), (7, "upgrade_page"), (6, "upgrade_submitted"), (9, "upgrade_submitted"), (9, "paid_play")),
        *walk("", (0, "free_play")),
        event(NOVEMBER + 40 * DAY, userId="1", page="Home"),
    ]
    got = {(r.month, r.step_name): r.users for r in upgrade_funnel(log_table(spark, [*events, *events])).collect()}
    assert got == {(11, s): n for s, n in zip(UPGRADE_STEPS, (3, 2, 2, 1))} | {(12, s): 0 for s in UPGRADE_STEPS}


def test_funnel_equals_a_walk_over_all_events(spark):
    rng = random.Random(5)
    events = [(rng.randrange(60), rng.randrange(50), rng.choice([*UPGRADE_STEPS, "other"])) for _ in range(400)]
    reached = [0] * 4
    for user in range(60):
        at = -1
        for i, step in enumerate(UPGRADE_STEPS):
            at = min((t for u, t, s in events if u == user and s == step and t > at), default=None)
            if at is None:
                break
            reached[i] += 1
    log = log_table(spark, [event(NOVEMBER + t, userId=str(u), **_step(s)) for u, t, s in events])
    assert [r.users for r in upgrade_funnel(log).orderBy("step").collect()] == reached
