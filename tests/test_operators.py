"""Hand-computed cases for the reusable operators and the mart rules."""

from pyspark.sql import functions as F

from dongflow.operators import fail_if_empty, first_by_order, group_top_k, ntile_desc, top_k, zscore
from dongflow.operators.spatial import points_in_polygons


def test_zscore_constant_and_null_groups(spark):
    df = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 2, 3.0), ("a", 3, None), ("b", 1, 5.0), ("b", 2, None)],
        "g string, i int, v double",
    )
    got = {(r.g, r.i): r.z for r in df.select("g", "i", zscore("v", ["g"]).alias("z")).collect()}
    assert got == {("a", 1): -1.0, ("a", 2): 1.0, ("a", 3): None, ("b", 1): 0.0, ("b", 2): 0.0}


def test_ntile_sizes(spark):
    seven = spark.createDataFrame([(f"d{i}", float(10 - i)) for i in range(7)], "k string, v double")
    tiles = [r.t for r in seven.select(ntile_desc("v", 5, ["k"]).alias("t"), "k").orderBy("k").collect()]
    assert tiles == [1, 1, 2, 2, 3, 4, 5]
    three = spark.createDataFrame([("a", None), ("b", 2.0), ("c", 3.0)], "k string, v double")
    got = {r.k: r.t for r in three.select("k", ntile_desc("v", 5, ["k"]).alias("t")).collect()}
    assert got == {"c": 1, "b": 2, "a": 3}


def test_top_k_ties_by_key(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", None), ("d", 0.5)], "k string, v double")
    got = [(r.rank, r.k) for r in top_k(df, "v", 2, ["k"]).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "b")]


def test_group_top_k_nulls_last(spark):
    df = spark.createDataFrame(
        [("x", "s1", None), ("x", "s2", 5), ("x", "s3", 5), ("y", "s1", 1)], "g string, k string, v long"
    )
    got = [(r.g, r.k, r.rank) for r in group_top_k(df, ["g"], "v", 2, ["k"]).orderBy("g", "rank").collect()]
    assert got == [("x", "s2", 1), ("x", "s3", 2), ("y", "s1", 1)]


def test_first_by_order_keeps_first_row_even_without_coordinates(spark):
    df = spark.createDataFrame(
        [("s", "l", "2", "37.1"), ("s", "l", "1", None), ("t", "l", "3", "37.2")],
        "name string, line string, id string, lat string",
    )
    out = first_by_order(df, ["name", "line"], [F.col("id").cast("int")], ["lat"])
    assert sorted((r.name, r.lat) for r in out.collect()) == [("s", None), ("t", "37.2")]


def test_fail_if_empty(spark):
    import pytest

    empty = spark.createDataFrame([], "a string")
    with pytest.raises(Exception, match="nothing here"):
        fail_if_empty(empty, "nothing here").collect()
    assert fail_if_empty(spark.createDataFrame([("x",)], "a string"), "m").count() == 1


def _square(x0, y0, x1, y1):
    return [
        {"x": x0, "y": y0},
        {"x": x1, "y": y0},
        {"x": x1, "y": y1},
        {"x": x0, "y": y1},
        {"x": x0, "y": y0},
    ]


def test_points_in_polygons_edges_and_holes(spark):
    shapes = spark.createDataFrame(
        [("A", [_square(0.0, 0.0, 10.0, 10.0)]), ("H", [_square(20.0, 0.0, 30.0, 10.0), _square(24.0, 4.0, 26.0, 6.0)])],
        "code string, rings array<array<struct<x: double, y: double>>>",
    )
    pts = spark.createDataFrame(
        [("in", 5.0, 5.0), ("corner", 0.0, 0.0), ("right", 10.0, 5.0), ("top", 5.0, 10.0),
         ("out", 11.0, 5.0), ("hole", 25.0, 5.0), ("ring", 21.0, 1.0)],
        "p string, x double, y double",
    )
    got = sorted((r.p, r.code) for r in points_in_polygons(pts, shapes, "x", "y", "code", cell_size=3.0).collect())
    assert got == [("corner", "A"), ("in", "A"), ("ring", "H")]


def test_points_in_polygons_large_units_stay_bounded(spark):
    # A made-up 50 km square in metres, probed with the default degree-sized cell.
    shapes = spark.createDataFrame(
        [("M", [_square(150000.0, 410000.0, 200000.0, 460000.0)])],
        "code string, rings array<array<struct<x: double, y: double>>>",
    )
    pts = spark.createDataFrame([("in", 160000.0, 420000.0), ("out", 140000.0, 420000.0)], "p string, x double, y double")
    got = [(r.p, r.code) for r in points_in_polygons(pts, shapes, "x", "y", "code").collect()]
    assert got == [("in", "M")]


def test_order_by_labels_puts_unknown_and_null_last(spark):
    from pyspark.sql import functions as F

    from dongflow.operators import order_by_labels

    df = spark.createDataFrame(
        [("b", 1), ("zz", 2), (None, 3), ("a", 4), ("b", 5), ("c", 6)], "t string, n int"
    )
    out = order_by_labels(df, "t", ["c", "a", "b"], F.col("n").desc()).collect()
    assert [(r.t, r.n) for r in out][:4] == [("c", 6), ("a", 4), ("b", 5), ("b", 1)]
    assert {r.t for r in out[4:]} == {"zz", None}


def test_subway_aggregate_from_wide_lines_equals_long_form(spark):
    from compare import normalise
    from dongflow.plans import clean, marts
    from dongflow.plans.clean import SUBWAY_SLOTS
    from dongflow.sources.feeds import FEED_SCHEMAS

    schema = spark.createDataFrame([], FEED_SCHEMAS["subway_riders"]).schema
    names = [f.name for f in schema.fields]

    def line(row_no, date, station, line_name, boarding, counts):
        base = {
            "row_no": row_no, "transport_date": date, "line_name": line_name, "station_no": "1",
            "station_name": station, "boarding_type": boarding, "passenger_type": "일반",
        }
        base.update({col: v for (_, col), v in zip(SUBWAY_SLOTS, counts)})
        return tuple(base.get(n) for n in names)

    # Made-up ridership lines: NULL and unparsable cells, padded names, a
    # boarding line, an undated line and a station with no dong.
    full = [str(i) for i in range(20)]
    holes = [None, "x", " 7 ", "1.9"] + ["3"] * 16
    rows = [
        line("1", "2025-01-02", "A", "L1", "하차", full),
        line("2", "2025-01-02", " A ", "L1", "하차", holes),
        line("3", "2025-01-02", "A", "L1", "승차", full),
        line("4", "2025-04-01", "B", "L2", "하차", [None] * 20),
        line("5", "bad", "A", "L1", "하차", full),
        line("6", "2025-01-02", "Z", "L9", "하차", full),
        line("7", "2025-01-02", "C", "L1", "하차", full),
    ]
    raw = spark.createDataFrame(rows, schema)
    bridge = spark.createDataFrame(
        [("A", "L1", "d1", "One", "reply"), ("B", "L2", "d2", "Two", "reply"), ("C", "L1", "d1", "One", "reply")],
        "station_name string, line_name string, dong_code string, dong_name string, source string",
    )
    long_form = marts.subway_by_dong_time(clean.clean_subway(raw), bridge)
    wide = marts.subway_by_dong_time_from_raw(raw, bridge)
    assert wide.schema == long_form.schema
    assert normalise(wide.collect()) == normalise(long_form.collect())
    assert wide.count() == 40


def test_sales_aggregate_from_wide_rows_equals_long_form(spark):
    from compare import normalise
    from dongflow.plans import clean, marts
    from dongflow.sources.feeds import FEED_SCHEMAS

    schema = spark.createDataFrame([], FEED_SCHEMAS["market_sales"]).schema
    names = [f.name for f in schema.fields]

    def row(quarter, market, amounts, counts):
        base = {
            "quarter_code_raw": quarter, "market_type_code": "A", "market_type_name": "t",
            "market_code": market, "market_name": "m", "service_code": "S1", "service_type": "svc",
        }
        for (band, a_col, c_col), a, c in zip(clean.SALES_BAND_COLUMNS, amounts, counts):
            base[a_col], base[c_col] = a, c
        return tuple(base.get(n) for n in names)

    # Made-up sales rows: NULL and unparsable cells, a market listed under two
    # dongs, a market with no dong and a row with no quarter.
    rows = [
        row("20251", "M1", ["10", "20", None, "x", "5", "6"], ["1", "2", "3", None, "4", "5"]),
        row("20251", "M2", ["1"] * 6, ["1"] * 6),
        row("20252", "M1", [None] * 6, [None] * 6),
        row("20251", "M9", ["100"] * 6, ["9"] * 6),
        row(None, "M1", ["7"] * 6, ["7"] * 6),
    ]
    raw = spark.createDataFrame(rows, schema)
    bridge = spark.createDataFrame(
        [("M1", "m", "d1", "One"), ("M1", "m", "d2", "Two"), ("M2", "m", "d1", "One")],
        "market_code string, market_name string, dong_code string, dong_name string",
    )
    long_form = marts.sales_by_dong_time(clean.clean_market_sales(raw), bridge)
    wide = marts.sales_by_dong_time_from_raw(raw, bridge)
    assert wide.schema == long_form.schema
    assert normalise(wide.collect()) == normalise(long_form.collect())
    assert wide.count() == 24
