"""Statistics checked against NumPy on small groups built in the test, odd groups included."""

from __future__ import annotations

import math

import numpy as np
import pytest

from scorewright.operators import quantiles, stats

GROUPS = {
    "big": [0.1, 0.2, 0.2, 0.35, 0.4, 0.41, 0.5, 0.55, 0.6, 0.6, 0.6, 0.9, 1.7, -0.4],
    "pair": [0.3, 0.7],
    "single": [0.5],
    "constant": [0.25, 0.25, 0.25],
}


@pytest.fixture(scope="module")
def values(spark):
    rows = [(g, float(v), f"{g}{i}") for g, vs in GROUPS.items() for i, v in enumerate(vs)]
    rows.append(("big", None, "nullrow"))
    return spark.createDataFrame(rows, "g string, v double, sid string")


@pytest.mark.parametrize("n_blocks", [1, 4, 64])
def test_exact_quantiles_match_numpy(values, n_blocks):
    got = {r.g: r for r in quantiles.exact_quantiles(values, ["g"], "v", [0.1, 0.25, 0.5, 0.75, 0.9],
                                                     n_blocks=n_blocks).collect()}
    for g, vs in GROUPS.items():
        exp = np.percentile(vs, [10, 25, 50, 75, 90])
        row = got[g]
        assert row.n == len(vs)
        assert [row.q0_1, row.q0_25, row.q0_5, row.q0_75, row.q0_9] == pytest.approx(list(exp))


def test_block_count_does_not_change_quantiles(values):
    a = {r.g: tuple(r) for r in quantiles.exact_quantiles(values, ["g"], "v", [0.25, 0.5], n_blocks=1).collect()}
    b = {r.g: tuple(r) for r in quantiles.exact_quantiles(values, ["g"], "v", [0.25, 0.5], n_blocks=64).collect()}
    c = {r.g: tuple(r) for r in quantiles.exact_quantiles(values, ["g"], "v", [0.25, 0.5]).collect()}
    assert a == b == c


def test_an_extreme_value_leaves_the_blocks_even(spark):
    rows = spark.range(4000).selectExpr("'g' g", "if(id = 0, 1e12, id / 7.0) v")
    ranked, _, blocks = quantiles.ranked_values(rows, ["g"], "v", n_blocks=8)
    assert ranked.count() == 4000 and blocks.count() >= 7 and max(r["_total"] for r in blocks.collect()) < 1000
    vs = [1e12] + [i / 7 for i in range(1, 4000)]
    assert quantiles.exact_quantiles(rows, ["g"], "v", [0.5], ["q"]).first().q == pytest.approx(np.percentile(vs, 50))


def _box_numpy(vs):
    q1, med, q3 = np.percentile(vs, [25, 50, 75])
    lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside_lo = [v for v in vs if v >= lo_f]
    inside_hi = [v for v in vs if v <= hi_f]
    wlo, whi = min(min(inside_lo), q1), max(max(inside_hi), q3)
    return q1, med, q3, wlo, whi, sum(1 for v in vs if v < wlo or v > whi)


def test_box_summary_and_outliers(values):
    got = {r.g: r for r in quantiles.box_summary(values, ["g"], "v", n_blocks=3).collect()}
    outliers = quantiles.box_outliers(values, ["g"], "v", ["sid", "v"]).collect()
    for g, vs in GROUPS.items():
        q1, med, q3, wlo, whi, n_out = _box_numpy(vs)
        r = got[g]
        assert (r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi) == pytest.approx((q1, med, q3, wlo, whi))
        assert r.n_outliers == n_out
        assert sum(1 for o in outliers if o.g == g) == n_out


def test_approx_quantiles_within_rank_tolerance(values):
    got = {r.g: r for r in quantiles.approx_quantiles(values, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    for g, vs in GROUPS.items():
        s = sorted(vs)
        n = len(s)
        for p, val in zip([0.25, 0.5, 0.75], [got[g].q0_25, got[g].q0_5, got[g].q0_75]):
            ranks = [i + 1 for i, x in enumerate(s) if x == val]
            target = math.ceil(p * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_histogram_matches_numpy(values):
    rows = stats.histogram(values, ["g"], "v", bins=20).collect()
    for g, vs in GROUPS.items():
        mine = sorted((r.bin, r.n) for r in rows if r.g == g)
        if min(vs) == max(vs):
            assert mine == [(1, len(vs))]
            continue
        counts, _ = np.histogram(vs, bins=20, range=(min(vs), max(vs)))
        assert [n for _, n in mine] == list(counts)
        assert sum(n for _, n in mine) == len(vs)


def _kde(vs, grid):
    n = len(vs)
    h = np.std(vs, ddof=1) * n ** (-0.2)
    return np.array([np.exp(-0.5 * ((x - np.array(vs)) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
                     for x in grid]), h


def test_kernel_density_matches_numpy(values):
    rows = stats.kernel_density(values, ["g"], "v", grid_points=200, cut=3.0).collect()
    assert {r.g for r in rows} == {"big", "pair"}
    for g in ("big", "pair"):
        vs = GROUPS[g]
        mine = sorted((r.i, r.x, r.density) for r in rows if r.g == g)
        _, h = _kde(vs, [0.0])
        grid = np.linspace(min(vs) - 3 * h, max(vs) + 3 * h, 200)
        dens, _ = _kde(vs, grid)
        assert [x for _, x, _ in mine] == pytest.approx(list(grid), rel=1e-9, abs=1e-12)
        assert [d for _, _, d in mine] == pytest.approx(list(dens), rel=1e-9, abs=1e-12)


def test_correlation_and_fit(spark):
    rows = [("c", float(x), float(2 * x + 1 + (x % 3) * 0.1), 5.0) for x in range(10)]
    rows.append(("c", None, 3.0, 5.0))
    rows += [("one", 1.0, 2.0, 5.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double, k double")
    corr = {(r.g, r.a, r.b): r.r for r in stats.correlation_matrix(df, ["g"], ["x", "y", "k"]).collect()}
    xs = [float(x) for x in range(10)]
    ys = [2 * x + 1 + (x % 3) * 0.1 for x in range(10)]
    assert corr[("c", "x", "y")] == pytest.approx(np.corrcoef(xs, ys)[0, 1])
    assert corr[("c", "x", "y")] == corr[("c", "y", "x")]
    assert corr[("c", "x", "x")] == pytest.approx(1.0)
    assert corr[("c", "x", "k")] is None
    assert corr[("one", "x", "y")] is None
    fit = {r.g: r for r in stats.linear_fit(df, ["g"], "x", "y").collect()}
    slope, intercept = np.polyfit(xs, ys, 1)
    assert fit["c"].n == 10
    assert (fit["c"].slope, fit["c"].intercept) == pytest.approx((slope, intercept))
    assert fit["one"].slope is None


def test_bootstrap_band_brackets_the_fit(spark):
    rng = np.random.default_rng(7)
    xs = rng.uniform(0, 1, 60)
    rows = [("c", float(x), float(0.5 * x + 0.2 + rng.normal(0, 0.05)), f"s{i}") for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "g string, x double, y double, sid string")
    band = stats.bootstrap_fit_band(df, ["g"], "x", "y", "sid", n_boot=200, seed=1, points=100).collect()
    assert len(band) == 100
    assert all(r.lo <= r.fit <= r.hi for r in band)
    again = stats.bootstrap_fit_band(df, ["g"], "x", "y", "sid", n_boot=200, seed=1, points=100).collect()
    assert sorted(tuple(r) for r in band) == sorted(tuple(r) for r in again)


def test_bootstrap_band_equals_replicates_in_numpy(spark):
    draw = np.random.default_rng(3)
    x = draw.uniform(0.5, 1, 3000)
    y = 0.4 * x + draw.normal(0, 0.1, 3000)
    rows = [("c", float(a), float(b), f"s{i}") for i, (a, b) in enumerate(zip(x, y))] + [("one", 1.0, 2.0, "s0"), ("flat", 1.0, 2.0, "s1"), ("flat", 1.0, 3.0, "s2")]
    df = spark.createDataFrame(rows, "g string, x double, y double, sid string").repartition(4)
    band = stats.bootstrap_fit_band(df, ["g"], "x", "y", "sid", n_boot=300, seed=5, points=11).orderBy("i").collect()
    assert [(r.g, r.n_replicates) for r in band] == [("c", 300)] * 11
    hashes = df.where("g = 'c'").selectExpr("x", "y", "xxhash64(5, sid) h").toPandas()
    weights = stats.poisson1_weights(hashes["h"].to_numpy(), 300)
    assert abs(weights.mean() - 1) < 0.01 and abs(weights.var() - 1) < 0.02
    lines = [np.polyfit(hashes["x"], hashes["y"], 1, w=np.sqrt(w)) for w in weights.T]
    at = np.linspace(x.min(), x.max(), 11)
    low, high = np.percentile([np.polyval(line, at) for line in lines], [2.5, 97.5], axis=0)
    assert [r.lo for r in band] == pytest.approx(low.tolist()) and [r.hi for r in band] == pytest.approx(high.tolist())


def test_approximate_item_boxes_keep_rank_tolerance(spark, small_dir):
    from collections import defaultdict

    from scorewright.plans import analysis, jobs

    approx = {(r.course_id, r.item): r for r in jobs.box_by_item_approx(spark, small_dir).collect()}
    exact = {(r.course_id, r.item): r for r in jobs.box_by_item(spark, small_dir).collect()}
    points, _ = analysis.item_points(jobs.graded_students(spark, small_dir))
    values = defaultdict(list)
    for r in points.collect():
        values[(r.course_id, r.item)].append(r.points)
    assert set(approx) == set(exact) == set(values)
    for key, vs in values.items():
        s = sorted(vs)
        n = len(s)
        a = approx[key]
        assert a.n == exact[key].n == n
        assert a.max_points == exact[key].max_points
        for p, q in ((0.25, a.q1), (0.5, a.median), (0.75, a.q3)):
            target = p * (n - 1)
            ranks = [i for i, x in enumerate(s) if x == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
        assert a.whisker_lo <= a.q1 <= a.median <= a.q3 <= a.whisker_hi


@pytest.mark.parametrize("whole_rows", [0, 20_000])
def test_sums_of_large_and_small_groups(spark, monkeypatch, whole_rows):
    monkeypatch.setattr(stats, "WHOLE_ROWS", whole_rows)
    monkeypatch.setattr(stats, "VECTOR_ROWS", 7)
    rows = spark.range(500).selectExpr("id % 9 k", "id v").repartition(3)
    groups = spark.range(9).selectExpr("id k", "100 + id _gid", "55L _rows")

    def powers(part):
        v = part.column("v").to_numpy().astype(float)
        return np.stack([np.stack([v, v + 1], axis=1), np.stack([v * v, v * 0], axis=1)], axis=1)

    found = stats.sums_by_group(rows, groups, ["k"], "v", powers, ["a", "b"], 2).collect()
    expected = {100 + k: ([sum(range(k, 500, 9)), sum(x + 1 for x in range(k, 500, 9))], [sum(x * x for x in range(k, 500, 9)), 0]) for k in range(9)}
    assert len(found) == 9 and {r["_gid"]: (r.a, r.b) for r in found} == expected
