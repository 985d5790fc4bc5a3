"""Queries without reference SQL, checked against brute-force computations."""

import math

import numpy as np
import pytest

from conftest import data_dir
from dongflow import queries


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_population_quantiles_within_rank_bounds(spark, folder):
    got = {(r.dong_code, r.time_slot): r for r in queries.approx_population_quantiles(spark, folder).collect()}
    from dongflow.functions import hour_to_band

    people = queries.people_by_dong_time(spark, folder).where("living_population is not null")
    rows = people.select("dong_code", hour_to_band("time_slot").alias("b"), "living_population").collect()
    groups = {}
    for r in rows:
        if r.b is not None:
            groups.setdefault((r.dong_code, r.b), []).append(r.living_population)
    assert set(groups) == set(got)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[key].n == n
        for q, est in ((0.5, got[key].p50), (0.9, got[key].p90)):
            lo_rank = sum(v < est for v in vals) + 1
            hi_rank = sum(v <= est for v in vals)
            assert est in vals
            assert hi_rank >= (q - 0.01) * n and lo_rank <= (q + 0.01) * n


def test_heavy_hitters_are_exact(spark, folder):
    got = {r.station_name: r for r in queries.approx_station_heavy_hitters(spark, folder).collect()}
    rows = queries.clean_subway(spark, folder).where("boarding_type = '하차'").groupBy("station_name").sum(
        "passenger_count"
    ).collect()
    weights = {r[0]: (r[1] or 0) for r in rows}
    total = sum(weights.values())
    expected = {s for s, w in weights.items() if w > 0.01 * total}
    assert set(got) == expected
    for s in expected:
        assert got[s].est_alightings == weights[s]
        assert math.isclose(got[s].est_share, weights[s] / total)


def test_sales_response_model_matches_least_squares(spark, folder):
    got = {r.time_slot: r for r in queries.sales_response_model(spark, folder).collect()}
    mart = queries.analysis_mart_quarter(spark, folder).where(
        "sales_amount > 0 and subway_inflow > 0 and living_population > 0"
    ).collect()
    by_band = {}
    for r in mart:
        by_band.setdefault(r.time_slot, []).append(r)
    assert set(by_band) == set(got)
    for band, rows in by_band.items():
        y = np.log([float(r.sales_amount) for r in rows])
        X = np.column_stack([np.ones(len(rows)), np.log([r.subway_inflow for r in rows]), np.log([r.living_population for r in rows])])
        assert got[band].n == len(rows)
        if len(rows) < 3 or np.linalg.matrix_rank(X) < 3:
            assert got[band].intercept is None
            continue
        beta, *_ = np.linalg.lstsq(X, y, rcond=None)
        resid = y - X @ beta
        r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
        assert np.allclose([got[band].intercept, got[band].inflow_coef, got[band].population_coef], beta, rtol=1e-6, atol=1e-8)
        assert math.isclose(got[band].r2, r2, rel_tol=1e-6, abs_tol=1e-9)


def _inside(px, py, rings):
    crossings = 0
    for ring in rings:
        for a, b in zip(ring, ring[1:]):
            if (a["y"] > py) != (b["y"] > py):
                x_at = a["x"] + (py - a["y"]) * (b["x"] - a["x"]) / (b["y"] - a["y"])
                if px < x_at:
                    crossings += 1
    return crossings % 2 == 1


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_station_dong_by_shape_matches_brute_force(spark, name):
    folder = data_dir(name)
    got = {(r.station_name, r.line_name): r.dong_code for r in queries.station_dong_by_shape(spark, folder).collect()}
    shapes = [r.asDict(recursive=True) for r in spark.read.parquet(f"{folder}/dong_shapes.parquet").collect()]
    from dongflow.plans.stations import chosen_stations

    stations = chosen_stations(spark.read.parquet(f"{folder}/station_list.parquet")).collect()
    expected = {}
    for s in stations:
        try:
            lat, lon = float(s.lat_text), float(s.lon_text)
        except (TypeError, ValueError):
            continue
        hits = sorted(d["dong_code"] for d in shapes if _inside(lon, lat, d["rings"]))
        if hits:
            expected[(s.station_name, s.line_name)] = hits[0]
    assert got == expected
