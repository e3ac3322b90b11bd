"""Curves, goals, breaks, reach, paths and mistyped addresses against brute
force. All names and addresses are made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from campaignstar.operators import breaks, confidence, curves, paths, reach, recipients
from rows import D, campaign, campaigns, event, events, message, messages, ts, user, users

DAY = D(2025, 3, 3)


def _later(minutes):
    return ts(DAY, 0) + datetime.timedelta(minutes=minutes)


def test_curves_count_messages_that_may_still_be_opened(spark):
    pick = random.Random(2)
    rows, waits, end = [], defaultdict(list), 60 * 24 * 9
    for i in range(200):
        sent, who = pick.randint(0, end - 10), pick.choice([10, 11, 12])
        rows.append(message(i, "sent", _later(sent), user_id=who))
        opened = sent + int(pick.expovariate(1 / 900)) - 3
        if opened <= end and pick.random() < 0.7:
            rows += [message(i, "open", _later(opened), user_id=who)] * 2 + [message(i, "open", None, user_id=who)]
            waits[who].append((max(0, opened - sent), True))
        else:
            waits[who].append((end - sent, False))
    rows += [message(900, "open", _later(3)), message(901, "sent", None), message(902, "sent", _later(3)), message(902, "open", None),
             message(903, "SENT", _later(end)), message(904, None, None)]
    people = users(spark, [user(10, device=" Mobile"), user(11, device="mobile"), user(12, device=None)])
    found = {(r.device, r.hours): (r.share_opened, r.waiting) for r in curves.time_to_open_curves(messages(spark, rows), people).collect()}
    groups = {"mobile": waits[10] + waits[11], None: waits[12]}
    assert len(found) == 2 * 168
    for (device, hours), (share, waiting) in found.items():
        group, left = groups[device], 1.0
        for w in {w for w, opened in group if opened and w <= hours * 60}:
            left *= 1 - sum(o and x == w for x, o in group) / sum(x >= w for x, _ in group)
        assert share == pytest.approx(1 - left) and waiting == sum(x > hours * 60 for x, _ in group)


def _likelihood(counts, a, b):
    def beta(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return sum(beta(a + s, b + n - s) - beta(a, b) for n, s in counts)


@pytest.mark.parametrize("counts", [[(50, 10), (200, 70), (3, 3), (1, 0), (1000, 240)], [(10, 0), (20, 0)], [(10, 5), (20, 10), (40, 20)]])
def test_fitted_rates_are_as_likely_as_any_others(spark, counts):
    a, b = confidence.fit_beta(spark.createDataFrame([(*c, 1) for c in counts], "attempts long, opens long, n long"))
    grid = [math.exp(x) for x in np.arange(-12, 12, 0.25)]
    assert _likelihood(counts, a, b) > max(_likelihood(counts, x, y) for x, y in itertools.product(grid, grid)) - 0.01
    assert 0 < a < math.inf and 0 < b < math.inf


def test_chances_equal_sums_over_the_beta_density():
    pick = random.Random(1)
    for _ in range(50):
        a, b, share = pick.uniform(1, 300), pick.uniform(1, 300), pick.random()
        x = (np.arange(200_000) + 0.5) / 200_000
        density = np.exp((a - 1) * np.log(x) + (b - 1) * np.log1p(-x) - math.lgamma(a) - math.lgamma(b) + math.lgamma(a + b))
        assert confidence.chance_at_least([a], [b], [share])[0] == pytest.approx(density[x >= share].mean() * (x >= share).mean()
                                                                                  if (x >= share).any() else 0, abs=1e-3)
    assert list(confidence.chance_at_least([2, 2, 1e8], [2, 2, 3e8], [0, 1, 0.25])) == pytest.approx([1, 0, 0.5], abs=1e-3)


def test_expected_rates_predict_held_out_events_better(spark):
    pick, first, second = random.Random(7), [], {}
    for i in range(60):
        rate = pick.betavariate(8, 24)
        first += [event(i, f"c{i}", u, "open", int(pick.random() < rate)) for u in range(pick.randint(1, 12))]
        second[i] = rate
    table = campaigns(spark, [campaign(i, f"c{i}", open_=20 if i else None) for i in range(60)])
    found = confidence.open_goal_confidence(events(spark, first + [event(stage="open", status=None)]), table).collect()
    assert len(found) == 59
    fair = sum((r.expected_percent / 100 - second[r.campaign_id]) ** 2 for r in found)
    assert 2 * fair < sum((r.opens / r.attempts - second[r.campaign_id]) ** 2 for r in found)


def test_breaks_equal_the_best_of_all_splits():
    pick = np.random.default_rng(3)

    def score(a, s):
        return sum(x * math.log(x / a) for x in (s, a - s) if x)

    for n in range(1, 10):
        tried = pick.integers(1, 60, n)
        won = pick.binomial(tried, np.where(np.arange(n) < n // 2, 0.1, 0.8))

        def total(starts):
            return sum(score(tried[i:j].sum(), won[i:j].sum()) for i, j in zip(starts, [*starts[1:], n])) - 3 * (len(starts) - 1)

        best = max(total([0, *cuts]) for k in range(n) for cuts in itertools.combinations(range(1, n), k))
        assert total(breaks.period_starts(tried.astype(float), won.astype(float), 3.0)) == pytest.approx(best)


def test_planted_break_is_found_and_steady_rates_have_none(spark):
    pick, rows = random.Random(5), []
    for d in range(60):
        for team, rate in (("org_a_x", 0.2 if d < 30 else 0.5), ("ORG_B_x", 0.3), (None, 0.3)):
            rows += [event(user_id=u, stage="open", status=int(pick.random() < rate), day=DAY + datetime.timedelta(d), team=team) for u in range(30)]
    found = defaultdict(list)
    for r in breaks.stage_rate_breaks(events(spark, rows + [event(status=None), event(stage="Open"), event(day=None, received=ts(DAY))])).collect():
        found[r.team].append(r)
    assert [len(found[t]) for t in ("ORG_A_X", "ORG_B_X", None)] == [2, 1, 1]
    second = max(found["ORG_A_X"], key=lambda r: r.first_date)
    assert abs((second.first_date - DAY).days - 30) <= 1 and second.rate == second.successes / second.attempts


def test_reach_is_close_to_exact_greedy_choice(spark):
    pick = random.Random(9)
    audiences = {c: {pick.randint(0, 3000) for _ in range(pick.randint(1, 700))} for c in range(30)}
    rows = [event(c, user_id=u, stage="sent") for c, people in audiences.items() for u in people] + [event(99, status=0, stage="sent")]
    found = sorted(map(tuple, reach.widest_reach_campaigns(events(spark, rows * 2)).collect()))
    best, chosen = set(), set()
    assert [r[0] for r in found] == list(range(1, 21)) and len({r[1] for r in found}) == 20
    for _, c, reached in found:
        best = max((best | people for people in audiences.values()), key=len)
        chosen |= audiences[c]
        assert reached == len(chosen) >= 0.95 * len(best)
    assert reach.widest_reach_campaigns(events(spark, rows[:3])).count() == 1


def test_paths_equal_a_search_through_every_sequence(spark):
    pick, rows = random.Random(4), []
    for who in range(25):
        rows += [message(i, pick.choice(["sent", "open", "unsubscribe", "OPEN"]), _later(pick.randint(0, 5)) if i else None, pick.choice([1, 2, 3]), who)
                 for i in range(7)]
    table = campaigns(spark, [campaign(1, team="a"), campaign(1, team="a"), campaign(2, team="b"), campaign(3, team=None)])
    found = {tuple(r.path): (r.recipients, r.left_after) for r in paths.recipient_paths(messages(spark, rows * 2), table, 0.2).collect()}
    followers, left = defaultdict(set), defaultdict(set)
    for who in range(25):
        steps = sorted({(r[4], f"{r[3]} {'ab'[r[1] - 1]}") for r in rows if r[2] == who and r[4] and r[1] < 3 and r[3] != "OPEN"})
        for k in range(1, len(steps) + 1):
            for run in itertools.combinations(steps, k):
                if all(a[0] < b[0] for a, b in zip(run, run[1:])):
                    path = tuple(step for _, step in run)
                    followers[path].add(who)
                    if any(at > run[-1][0] and step.startswith("unsubscribe") for at, step in steps):
                        left[path].add(who)
    assert found == {p: (len(f), len(left[p])) for p, f in followers.items() if len(f) >= 5} and max(map(len, found)) > 1


def test_all_addresses_one_character_apart_are_found(spark):
    pick = random.Random(6)
    rows = [(pick.randint(1, 20), pick.choice(["Ann", " ann ", "Bo"]), "".join(pick.choices("aB1é", k=pick.randint(1, 4)))) for _ in range(150)]
    rows += [(1, None, "x"), (1, "Ann", None), (1, "Ann", " "), (2, "Cy", "ab"), (3, "Cy", "ba"), (4, "Di", "x" * 300), (5, "Di", "x" * 301)]
    found = recipients.mistyped_addresses(users(spark, [user(i, n, e) for i, n, e in rows])).collect()
    holders = defaultdict(set)
    for i, n, e in rows:
        if n and e and e.strip():
            holders[n.strip().lower(), e.strip().lower()].add(i)

    def one_apart(a, b):
        a, b = sorted((a, b), key=len)
        same = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
        return same or len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    want = {(n, a, b, tuple(sorted(holders[n, a])), tuple(sorted(holders[n, b])))
            for (n, a), (m, b) in itertools.product(holders, holders) if n == m and a < b and one_apart(a, b)}
    assert {(r.name, r.address_a, r.address_b, tuple(r.users_a), tuple(r.users_b)) for r in found} == want and len(found) == len(want)
