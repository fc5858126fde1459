"""Championship and lap reports against plain Python, and small races worked out by hand."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.lake import new_lake
from paddock.plans import championship, effects, explore, lap_charts
from paddock.sources.tables import current_table, read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(spark, folder):
    """All rows of the tables used here, as dictionaries."""
    return {name: [r.asDict() for r in read_table(spark, folder, name).collect()] for name in ("results", "races", "lap_times", "pit_stops")}


def current(rows, up_to=None, distinct=True):
    rows = [r for r in rows if up_to is None or r["file_date"] <= up_to]
    latest = {}
    for r in rows:
        latest[r["raceId"]] = max(latest.get(r["raceId"], ""), r["file_date"])
    rows = [r for r in rows if r["file_date"] == latest[r["raceId"]]]
    return list({tuple(r.items()): r for r in rows}.values()) if distinct else rows


def calendar(races, *columns):
    latest = max(r["file_date"] for r in races)
    out = defaultdict(set)
    for r in races:
        key = tuple(r[c] for c in ("year", *columns))
        if r["file_date"] == latest and None not in (r["race_id"], *key):
            out[r["race_id"]].add(key)
    return out


def by_key(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def close(got, want):
    got, want = by_key(got), by_key(want)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == pytest.approx(b) if all(isinstance(v, (int, float)) for v in a) else a == b


def test_championship_gap(spark, folder, raw):
    rounds, points = calendar(raw["races"], "round"), defaultdict(float)
    for r in current(raw["results"]):
        for year, number in rounds.get(r["raceId"], ()):
            if r["driverId"] is not None:
                points[year, number, r["driverId"]] += r["points"] or 0
    want, totals = [], defaultdict(dict)
    for year, number in sorted({key[:2] for key in points}):
        own = {d: p for (y, n, d), p in points.items() if (y, n) == (year, number)}
        for driver, p in own.items():
            totals[year][driver] = totals[year].get(driver, 0) + p
        lead = max(totals[year].values())
        want += [(year, number, d, totals[year][d], lead, lead - totals[year][d]) for d in own]
    close(championship.championship_gap_job(spark, folder).collect(), want)


def test_an_absent_leader_still_leads(spark):
    # Driver 1 wins the first round, loses points in the second and misses the third.
    results = spark.createDataFrame([(1, 1, 10.0), (1, 2, 6.0), (2, 1, -5.0), (2, 2, 1.0), (3, 2, 0.0), (3, 3, None)],
                                    "raceId long, driverId long, points float")
    races = spark.createDataFrame([(k, 2020, k) for k in (1, 2, 3)], "race_id long, year int, round int")
    got = {(r["round"], r["driver_id"]): (r["total_points"], r["leader_points"], r["gap"]) for r in championship.championship_gap(results, races).collect()}
    assert got == {(1, 1): (10, 10, 0), (1, 2): (6, 10, 4), (2, 1): (5, 7, 2), (2, 2): (7, 7, 0), (3, 2): (7, 7, 0), (3, 3): (0, 7, 7)}
    alone = championship.championship_gap(results.filter("raceId <> 2 OR driverId = 1").filter("raceId < 3 OR driverId = 3"), races)
    assert {r["leader_points"] for r in alone.filter("round = 3").collect()} == {6.0}


def test_standings_ledger(spark, folder, raw):
    seasons = calendar(raw["races"])

    def standings(rows):
        out = defaultdict(float)
        for r in rows:
            for (year,) in seasons.get(r["raceId"], ()):
                if r["driverId"] is not None:
                    out[year, r["driverId"]] += r["points"] or 0
        return out

    want, seen = [], set()
    for date in sorted({r["file_date"] for r in raw["results"]}):
        earlier = [d for d in {r["file_date"] for r in raw["results"]} if d < date]
        after, before = current(raw["results"], date), current(raw["results"], max(earlier)) if earlier else []
        sent = {r["raceId"] for r in raw["results"] if r["file_date"] == date}
        new = standings(r for r in after if r["raceId"] in sent - seen)
        now, old = (standings(r for r in rows if r["raceId"] in sent & seen) for rows in (after, before))
        total = standings(after)
        for key in {*new, *now, *old}:
            moved = new[key], now[key] - old[key]
            if any(moved):
                want.append((date, *key, *moved, total[key]))
        seen |= sent
    close(championship.standings_ledger_job(spark, folder).collect(), want)


def test_constructor_reliability(spark, folder, raw):
    seasons, team, lost = calendar(raw["races"]), Counter(), Counter()
    for r in current(raw["results"]):
        for (year,) in seasons.get(r["raceId"], ()):
            if r["constructorId"] is not None:
                team[year, r["constructorId"]] += 1
                lost[year, r["constructorId"], r["statusId"]] += r["position"] is None
    want = [(*key, n, team[key[:2]], n / team[key[:2]]) for key, n in lost.items() if n]
    close(championship.constructor_reliability_job(spark, folder).collect(), want)


def test_rescored_standings(spark, folder, raw):
    seasons, seen, finishes = calendar(raw["races"]), defaultdict(Counter), defaultdict(list)
    for r in current(raw["results"]):
        for (year,) in seasons.get(r["raceId"], ()):
            if r["position"] is not None and r["points"] is not None:
                seen[year, r["position"]][r["points"]] += 1
            if r["driverId"] is not None:
                finishes[year, r["driverId"]].append(r["position"])
    rules = {key: max(counts, key=lambda p: (counts[p], p)) for key, counts in seen.items()}
    totals = {(year, rule, driver): sum(rules.get((rule, p), 0) for p in places)
              for (year, driver), places in finishes.items() for rule in {year for year, _ in rules}}
    groups = defaultdict(list)
    for (year, rule, _), total in totals.items():
        groups[year, rule].append(total)
    want = {key: (total, 1 + sum(other > total for other in groups[key[:2]])) for key, total in totals.items()}
    got = championship.rescored_standings_job(spark, folder).collect()
    assert {(r["race_year"], r["rules_year"], r["driver_id"]): (r["total_points"], r["rank"]) for r in got} == want


def times_of(laps):
    best = {}
    for r in current(laps, distinct=False):
        key = r["raceId"], r["driverId"], r["lap"]
        if None not in (*key, r["milliseconds"]) and r["lap"] >= 1:
            best[key] = min(best.get(key, r["milliseconds"]), r["milliseconds"])
    out = defaultdict(dict)
    for race, driver in {key[:2] for key in best}:
        total, lap = 0, 1
        while (race, driver, lap) in best:
            total += best[race, driver, lap]
            out[race, lap][driver] = total
            lap += 1
    return out


def test_lap_gaps(spark, folder, raw):
    want = []
    for (race, lap), times in times_of(raw["lap_times"]).items():
        for driver, t in times.items():
            ahead = [other for other in times.values() if other < t]
            want.append((race, driver, lap, t, t - min(times.values()), t - max(ahead) if ahead else None))
    assert by_key(lap_charts.lap_gaps_job(spark, folder).collect()) == by_key(want)


def test_close_battles(spark, folder, raw):
    near = defaultdict(dict)
    for (race, lap), times in times_of(raw["lap_times"]).items():
        for a, b in combinations(sorted(times), 2):
            if abs(times[a] - times[b]) <= 1000:
                near[race, a, b][lap] = times[a] - times[b]
    want = []
    for key, laps in near.items():
        for first in (lap for lap in laps if lap - 1 not in laps):
            last = first
            while last + 1 in laps:
                last += 1
            run = [laps[lap] for lap in range(first, last + 1)]
            if len(run) >= 5:
                want.append((*key, first, last, min(map(abs, run)), sum(d < 0 for d in run), sum(d > 0 for d in run)))
    assert by_key(lap_charts.close_battles_job(spark, folder).collect()) == by_key(want)


def test_lap_coverage(spark, folder, raw):
    claimed, recorded = {}, defaultdict(set)
    for r in current(raw["results"]):
        key = r["raceId"], r["driverId"]
        if None not in key:
            claimed[key] = max((n for n in (claimed.get(key), r["laps"]) if n is not None), default=None)
    for r in current(raw["lap_times"]):
        if None not in (r["raceId"], r["driverId"], r["lap"]):
            recorded[r["raceId"], r["driverId"]].add(r["lap"])
    want = []
    for key in {*claimed, *recorded}:
        span, laps = set(range(1, (claimed.get(key) or 0) + 1)), recorded.get(key, set())
        if span != laps:
            want.append((*key, claimed.get(key), len(laps), len(span - laps), len(laps - span)))
    assert by_key(lap_charts.lap_coverage_job(spark, folder).collect()) == by_key(want)


def test_pit_undercuts(spark, folder, raw):
    places, stops = {}, defaultdict(set)
    for r in current(raw["lap_times"]):
        key = r["raceId"], r["driverId"], r["lap"]
        if None not in (*key, r["position"]):
            places[key] = min(places.get(key, r["position"]), r["position"])
    for r in current(raw["pit_stops"]):
        if None not in (r["raceId"], r["driverId"], r["lap"]):
            stops[r["raceId"], r["driverId"]].add(r["lap"])
    on_lap = defaultdict(dict)
    for (race, driver, lap), place in places.items():
        on_lap[race, lap][driver] = place
    want = []
    for (race, driver), laps in stops.items():
        for a in laps:
            before = on_lap.get((race, a - 1), {})
            for rival, place in before.items():
                theirs = stops.get((race, rival), set())
                answer = min((lap for lap in theirs if lap > a), default=None)
                if (driver in before and place == before[driver] - 1 and a not in theirs and answer is not None
                        and sum(lap < a for lap in laps) == sum(lap < a for lap in theirs) and not any(a < lap <= answer for lap in laps)):
                    then = on_lap.get((race, answer + 1), {})
                    want.append((race, driver, a, rival, answer, then[driver] < then[rival] if {driver, rival} <= set(then) else None))
    assert by_key(lap_charts.pit_undercuts_job(spark, folder).collect()) == by_key(want)


def test_driver_car_split_is_the_least_squares_solution(spark, folder, raw):
    seasons, rows = calendar(raw["races"]), defaultdict(list)
    for r in current(raw["results"]):
        if None not in (r["driverId"], r["constructorId"], r["positionOrder"]):
            for (year,) in seasons.get(r["raceId"], ()):
                rows[r["raceId"], year].append((("driver", r["driverId"], None, None), ("car", None, r["constructorId"], year), r["positionOrder"]))
    flat = [(d, c, np.mean([p for *_, p in group]) - p) for group in rows.values() for d, c, p in group]
    column = {key: k for k, key in enumerate(sorted({key for d, c, _ in flat for key in (d, c)}, key=repr))}
    x = np.zeros((len(flat), len(column)))
    for k, (d, c, _) in enumerate(flat):
        x[k, column[d]] = x[k, column[c]] = 1
    effect = np.linalg.solve(x.T @ x + np.eye(len(column)), x.T @ np.array([s for *_, s in flat]))
    got = {tuple(r)[:4]: (r["results"], r["effect"]) for r in effects.driver_car_split_job(spark, folder).collect()}
    assert set(got) == set(column)
    assert all(got[key][0] == x[:, k].sum() and abs(got[key][1] - effect[k]) < 1e-3 for key, k in column.items())


def test_filter_ranges(spark, folder):
    drivers = current_table(spark, folder, "drivers")
    want = [(r.driverId, r.dob, r.name and r.name.forename and r.name.forename.upper(), r.name and r.name.surname and r.name.surname.upper())
            for r in drivers.collect() if r.driverId is not None and (1 <= r.driverId <= 20 or 30 <= r.driverId <= 31)]
    got = explore.filter_ranges_job(spark, folder, ranges=((5, 20), (1, 7), (30, 31), (9, 8))).collect()
    assert by_key(got) == by_key(want)
    assert explore.filter_ranges_job(spark, folder, ranges=()).count() == 0


def test_no_rows_no_effects(spark, folder):
    results = current_table(spark, folder, "results").filter(F.lit(False))
    races = current_table(spark, folder, "races")
    assert effects.driver_car_split(spark, results, races, new_lake(spark, "no_effects")).count() == 0
    assert championship.championship_gap(results, races).count() == 0
