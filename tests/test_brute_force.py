"""Queries with no exact SQL, checked against brute-force Python over the same rows."""

import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from paddock.lake import new_lake
from paddock.plans import analytics, changes, loads, model, ratings


def frame(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def current_facts(df, race="raceId"):
    latest = df.groupby(race, dropna=False)["file_date"].transform("max")
    return df[df["file_date"] == latest].drop_duplicates()


def current_dim(df):
    return df[df["file_date"] == df["file_date"].max()].drop_duplicates()


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_drivers(spark, mid_dir):
    res = current_facts(frame(mid_dir, "results"))
    races = current_dim(frame(mid_dir, "races"))
    j = res.merge(races[["race_id", "year"]], left_on="raceId", right_on="race_id")
    exact = j.dropna(subset=["driverId"]).groupby("year")["driverId"].nunique().to_dict()
    got = {r["race_year"]: r["drivers"] for r in analytics.approx_distinct_drivers_job(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert (got[year] == n) if n < 100 else abs(got[year] - n) <= 0.05 * n


def test_approx_lap_percentiles_rank_bounds(spark, mid_dir):
    laps = current_facts(frame(mid_dir, "lap_times"))
    races = current_dim(frame(mid_dir, "races"))
    j = laps.merge(races[["race_id", "circuitid"]], left_on="raceId", right_on="race_id").dropna(
        subset=["milliseconds"])
    values = {c: sorted(g["milliseconds"].astype(int)) for c, g in j.groupby("circuitid")}
    got = analytics.approx_lap_percentiles_job(spark, mid_dir).collect()
    assert {r["circuit_id"] for r in got} == set(values)
    for r in got:
        v = values[r["circuit_id"]]
        n = len(v)
        assert r["n_laps"] == n
        for q, x in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"])):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def brute_elo(folder):
    res = current_facts(frame(folder, "results"))
    races = current_dim(frame(folder, "races"))
    j = res.dropna(subset=["driverId", "positionOrder"]).merge(races[["race_id", "date"]], left_on="raceId",
                                                              right_on="race_id")
    entries = j.groupby(["raceId", "date", "driverId"], dropna=False)["positionOrder"].min().reset_index()
    rating, count = defaultdict(lambda: 1500.0), defaultdict(int)
    entries["_d"] = pd.to_datetime(entries["date"])
    for _, race in entries.sort_values(["_d", "raceId"], na_position="first").groupby(
            ["_d", "raceId"], sort=False, dropna=False):
        ids, po = list(race["driverId"]), list(race["positionOrder"])
        for i in ids:
            rating[i] += 0.0
        n = len(ids)
        if n < 2:
            continue
        pre = {i: rating[i] for i in ids}
        for a in range(n):
            s = 0.0
            for b in range(n):
                if a == b:
                    continue
                score = 1.0 if po[a] < po[b] else 0.5 if po[a] == po[b] else 0.0
                s += score - 1.0 / (1.0 + 10 ** ((pre[ids[b]] - pre[ids[a]]) / 400.0))
            rating[ids[a]] = pre[ids[a]] + 32.0 / (n - 1) * s
            count[ids[a]] += 1
    return {i: (rating[i], count[i]) for i in rating}


def test_elo_matches_brute_force(spark, small_dir):
    expected = brute_elo(small_dir)
    got = {r["driver_id"]: (r["rating"], r["races"]) for r in ratings.elo_ratings_job(spark, small_dir).collect()}
    assert set(got) == set(expected)
    for k, (rating, n) in expected.items():
        assert got[k][1] == n and math.isclose(got[k][0], rating, rel_tol=1e-9)


def auc(scores, labels):
    pairs = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg = (i + 1 + j) / 2.0
        rank_sum += avg * sum(lab for _, lab in pairs[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg)


def test_top10_model_beats_grid_baseline(spark, mid_dir):
    res = current_facts(frame(mid_dir, "results"))
    races = current_dim(frame(mid_dir, "races"))
    j = res.merge(races[["race_id", "year"]], left_on="raceId", right_on="race_id")
    test = j[(j["year"] >= 2021) & (j["year"] <= 2023)]
    got = model.finish_position_model_job(spark, mid_dir).toPandas()
    assert len(got) == len(test) and got["p_top10"].between(0, 1).all()
    merged = got.merge(test, left_on=["result_id", "race_id", "driver_id"], right_on=["resultId", "raceId", "driverId"])
    labels = merged["position"].between(1, 10).fillna(False).astype(int).tolist()
    grid = merged["grid"].where(merged["grid"].fillna(0) > 0, 10 ** 6)
    assert auc(merged["p_top10"].tolist(), labels) >= auc((-grid).tolist(), labels) - 0.01


def test_constructor_history_brute_force(spark, mid_dir):
    df = frame(mid_dir, "constructors").drop(columns=["url"]).drop_duplicates()
    snaps = sorted(df["file_date"].unique())
    picked = {}
    for (cid, d), g in df.groupby(["constructorId", "file_date"]):
        best = min((r.name, r.nationality, r.constructorRef) for r in g.itertuples())
        picked[(cid, d)] = best
    expected = set()
    for cid in df["constructorId"].unique():
        run_start, prev = None, None
        for i, d in enumerate(snaps + [None]):
            v = picked.get((cid, d)) if d else None
            if v != prev or v is None:
                if prev is not None:
                    expected.add((cid, prev[2], prev[0], prev[1], run_start, d, d is None))
                run_start = d if v is not None else None
            prev = v
    got = {tuple(r) for r in changes.constructor_history_job(spark, mid_dir).collect()}
    assert got == expected


def brute_merge(folder):
    df = frame(folder, "drivers")
    target = {}
    states = [dict()]
    for d in sorted(df["file_date"].unique()):
        batch = df[df["file_date"] == d].copy()
        batch["fn"] = batch["name"].map(lambda n: None if n is None else n["forename"])
        batch["sn"] = batch["name"].map(lambda n: None if n is None else n["surname"])
        batch = batch.drop(columns=["name"]).drop_duplicates()
        ids = batch["driverId"].dropna()
        if ids.duplicated().any():
            states.append(dict(target))
            continue
        target = dict(target)
        for r in batch.itertuples():
            dob = None if r.dob is None or pd.isna(r.dob) else str(r.dob)
            if r.driverId in target and not pd.isna(r.driverId):
                target[r.driverId] = (dob, r.fn, r.sn, target[r.driverId][3], d)
            else:
                target[r.driverId] = (dob, r.fn, r.sn, d, None)
        states.append(dict(target))
    return states


def test_versioned_driver_merge(spark, small_dir):
    states = brute_merge(small_dir)
    for version in (0, 2, len(states) - 1):
        got = {r[0]: (r[1], r[2], r[3], str(r[4]) if r[4] else None, str(r[5]) if r[5] else None)
               for r in changes.table_as_of_version_job(spark, small_dir, version).collect()}
        assert got == states[version]
    history = changes.table_history_job(spark, small_dir).collect()
    assert [r["version"] for r in history] == list(range(len(states) - 1, -1, -1))
    assert [r["rows_inserted"] for r in history[::-1]] == [0, *(len(b) - len(a) for a, b in zip(states, states[1:]))]


def test_replay_resumes_to_the_same_tables(spark, small_dir):
    full = new_lake(spark, "replay_full")
    loads.replay_drops(spark, small_dir, full, chunk=3)
    resumed = new_lake(spark, "replay_resumed")
    first = loads.replay_drops(spark, small_dir, resumed, stop_after=4)
    rest = loads.replay_drops(spark, small_dir, resumed)
    assert len(first) == 4 and not set(first) & set(rest)
    assert loads.replay_drops(spark, small_dir, resumed) == []
    a = sorted(tuple(r) for r in loads.replay_report(spark, full).collect())
    b = sorted(tuple(r) for r in loads.replay_report(spark, resumed).collect())
    assert a == b


def test_lower_median_exact_on_hot_group(spark):
    import random

    from paddock.plans.analytics import lower_median

    rng = random.Random(7)
    # Invented values: one hot group of 50k values with many ties, many small groups,
    # a NULL group key and NULL values.
    data = [(1, rng.randint(0, 5000)) for _ in range(50000)]
    data += [(g, rng.randint(0, 100)) for g in range(2, 40) for _ in range(rng.randint(1, 30))]
    data += [(None, 5), (None, 9), (None, None), (3, None)]
    got = {r[0]: r[1] for r in lower_median(spark.createDataFrame(data, "g INT, v INT"), ["g"], "v", "m").collect()}
    values = defaultdict(list)
    for g, v in data:
        if v is not None:
            values[g].append(v)
    assert got == {g: sorted(vs)[(len(vs) + 1) // 2 - 1] for g, vs in values.items()}


def test_stint_lengths_brute_force(spark, small_dir):
    laps = current_facts(frame(small_dir, "lap_times"))
    stops = current_facts(frame(small_dir, "pit_stops"))
    expected = set()
    laps = laps.dropna(subset=["raceId", "driverId", "lap"])
    for (race, driver), g in laps.groupby(["raceId", "driverId"]):
        last = int(g["lap"].max())
        mine = stops[(stops["raceId"] == race) & (stops["driverId"] == driver)]["lap"].dropna()
        ends = sorted({int(x) for x in mine if 1 <= x <= last} | {last})
        start = 1
        for i, end in enumerate(ends, 1):
            expected.add((int(race), int(driver), i, start, end, end - start + 1))
            start = end + 1
    got = {tuple(r) for r in analytics.stint_lengths_job(spark, small_dir).collect()}
    assert got == expected


def test_ratings_do_not_depend_on_the_period_size(spark, small_dir):
    from paddock.lake import new_lake
    from paddock.sources.tables import current_table

    entries = ratings.race_entries(current_table(spark, small_dir, "results"), current_table(spark, small_dir, "races"))
    size = entries.count() // 3
    several = ratings.elo_ratings(spark, entries, new_lake(spark, "elo_small"), size).collect()
    one = {r["driver_id"]: r for r in ratings.elo_ratings(spark, entries, new_lake(spark, "elo_one")).collect()}
    assert ratings.with_periods(entries, size).select("_period").distinct().count() > 2
    assert len(several) == len(one)
    assert all(abs(r["rating"] - one[r["driver_id"]]["rating"]) < 1e-6 and r["races"] == one[r["driver_id"]]["races"] for r in several)
