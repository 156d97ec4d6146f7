"""Active listeners and shared accounts, against plain Python on made-up plays."""

from __future__ import annotations

import datetime as dt
import random

from starmart.plans.audience import active_listeners, shared_accounts
from tests.events import event, log_table

NOVEMBER, DAY, HOUR = 1_541_030_400_000, 86_400_000, 3_600_000


def test_active_listeners_equal_looking_back_from_every_day(spark):
    rng = random.Random(11)
    # Some weeks are quiet, and one day lies far behind the others.
    days = [*range(12), 15, 16, 40, 41, 130]
    plays = [(rng.choice(days), rng.randrange(15)) for _ in range(120)] + [(0, 1), (130, 2)]
    events = [event(NOVEMBER + d * DAY + rng.choice([0, DAY - 1]), userId=str(u)) for d, u in plays]
    events += [event(NOVEMBER - 5 * DAY, page="Home"), event(NOVEMBER + 200 * DAY, userId="")]
    expected = {}
    for d in range(131):
        counts = tuple(len({u for at, u in plays if d - n < at <= d}) for n in (1, 7, 30))
        if counts[2]:
            expected[dt.date(2018, 11, 1) + dt.timedelta(days=d)] = counts
    got = active_listeners(log_table(spark, [*events, *events])).collect()
    assert {r.day: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
    assert active_listeners(log_table(spark, events).limit(0)).count() == 0


def _shared_by_second(plays):
    """user -> (sessions, most at once, seconds, first) by asking for every second who plays."""
    expected = {}
    for user in {p[0] for p in plays}:
        playing = {}
        for _, session, at, length in (p for p in plays if p[0] == user):
            later = [t for u, s, t, _ in plays if (u, s) == (user, session) and t > at]
            for second in range(at, min([at + length, *later])):
                playing.setdefault(second, set()).add(session)
        shared = {second: sessions for second, sessions in playing.items() if len(sessions) > 1}
        if shared:
            expected[user] = len(set().union(*shared.values())), max(map(len, shared.values())), len(shared), NOVEMBER + 1000 * min(shared)
    return expected


def test_shared_accounts_equal_asking_for_every_second(spark):
    rng = random.Random(5)
    # Plays near full hours, where the windows of the job begin and end.
    plays = [(rng.randrange(12), rng.randrange(4), rng.randrange(4) * 3600 + rng.randrange(-300, 300) + 600, rng.choice([1, 60, 200, 5000])) for _ in range(150)]
    plays += [(50, 1, 0, 100), (50, 2, 100, 100), (51, 1, 0, 9000), (51, 2, 8000, 10), (51, 3, 20000, 5)]
    events = [event(NOVEMBER + 1000 * at, userId=str(u), sessionId=s, length=float(length)) for u, s, at, length in plays]
    events += [event(NOVEMBER, userId="50", sessionId=3, length=value) for value in (None, 0.0, -5.0)] + [event(NOVEMBER, userId="50", sessionId=None)]
    expected = _shared_by_second(plays)
    got = {r.user_id: (r.sessions, r.most_at_once, int(r.shared_seconds), r.first_shared) for r in shared_accounts(log_table(spark, [*events, *events])).collect()}
    assert got == expected and 50 not in got and got[51] == (2, 2, 10, NOVEMBER + 8_000_000)
