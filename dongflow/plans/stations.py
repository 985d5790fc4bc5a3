"""Assigning stations to dongs: stored geocoder replies and boundary polygons.

A station is a (station_name, line_name) pair of the station master. Only its
first row counts (smallest integer station_id), even when that row lacks
coordinates and a later one has them. Its dong comes either from the stored
reply of a coordinate-to-region web service, or from the dong polygons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dongflow.functions import composed, is_blank, lenient_double, strip_ws
from dongflow.operators import fail_if_empty, first_by_order
from dongflow.operators.spatial import points_in_polygons

# Source tag of mappings taken from the stored geocoder replies.
REPLY_SOURCE = "kakao_coord2regioncode"

# Source tag of mappings taken from the dong polygons.
SHAPE_SOURCE = "shape"

# Source tag of bridge rows for stations that ridership spells differently.
SPELLING_SOURCE = "spelling"

# Region type of the administrative dong in a geocoder reply.
ADMIN_REGION = "H"

_REPLY_SCHEMA = (
    "struct<documents: array<struct<region_type: string, code: string, "
    "region_3depth_name: string>>>"
)
_MAX_LONG = 9223372036854775807


def chosen_stations(station_list: DataFrame) -> DataFrame:
    """First row per trimmed (station_name, line_name), blanks skipped.

    Returns station_name, line_name and the trimmed coordinate texts
    ``lat_text`` and ``lon_text`` of that first row.
    """
    trimmed = station_list.select(
        strip_ws("station_name").alias("station_name"),
        strip_ws("line_name").alias("line_name"),
        strip_ws("latitude").alias("lat_text"),
        strip_ws("longitude").alias("lon_text"),
        F.col("station_id"),
    ).where(~is_blank("station_name") & ~is_blank("line_name"))
    order = [
        F.coalesce(F.trim(F.col("station_id")).try_cast("bigint"), F.lit(_MAX_LONG)),
        F.col("station_id"),
    ]
    return first_by_order(
        trimmed, ["station_name", "line_name"], order, ["lat_text", "lon_text"]
    )


def parse_geocode_replies(geocode_replies: DataFrame) -> DataFrame:
    """Every stored reply with an outcome and, for good ones, the dong it names.

    outcome is ``error_status`` (status not 200), ``bad_body`` (not a JSON
    object), ``no_h_document``, ``short_code`` (code under 8 characters) or
    ``ok``.
    """
    body = F.col("body")
    docs = F.from_json(body, _REPLY_SCHEMA)["documents"]
    first_h = F.get(F.filter(docs, lambda d: d["region_type"] == F.lit(ADMIN_REGION)), 0)
    code = strip_ws(first_h["code"])
    outcome = (
        F.when(F.col("status_code") != 200, F.lit("error_status"))
        .when(F.json_object_keys(body).isNull(), F.lit("bad_body"))
        .when(first_h.isNull(), F.lit("no_h_document"))
        .when(F.coalesce(F.length(code), F.lit(0)) < 8, F.lit("short_code"))
        .otherwise(F.lit("ok"))
    )
    parsed = geocode_replies.select(
        "station_name",
        "line_name",
        "request_x",
        "request_y",
        "status_code",
        "fetched_at",
        outcome.alias("outcome"),
        F.substring(code, 1, 8).alias("_code"),
        F.coalesce(strip_ws(first_h["region_3depth_name"]), F.lit("")).alias("_name"),
    )
    ok = F.col("outcome") == F.lit("ok")
    return parsed.select(
        "station_name",
        "line_name",
        "request_x",
        "request_y",
        "status_code",
        "fetched_at",
        "outcome",
        F.when(ok, F.col("_code")).alias("dong_code"),
        F.when(ok, F.col("_name")).alias("dong_name"),
    )


def _latest_ok_status_replies(geocode_replies: DataFrame) -> DataFrame:
    """The latest status-200 reply per (trimmed names, request coordinates)."""
    parsed = parse_geocode_replies(geocode_replies).where(F.col("status_code") == 200)
    keyed = parsed.select(
        strip_ws("station_name").alias("station_name"),
        strip_ws("line_name").alias("line_name"),
        "request_x",
        "request_y",
        "fetched_at",
        "outcome",
        "dong_code",
        "dong_name",
    )
    payload = F.struct("outcome", "dong_code", "dong_name")
    order = F.struct(F.col("fetched_at"), F.col("outcome"), F.col("dong_code"), F.col("dong_name"))
    return keyed.groupBy("station_name", "line_name", "request_x", "request_y").agg(
        F.max_by(payload, order).alias("_r")
    ).select(
        "station_name",
        "line_name",
        "request_x",
        "request_y",
        F.col("_r.outcome").alias("outcome"),
        F.col("_r.dong_code").alias("dong_code"),
        F.col("_r.dong_name").alias("dong_name"),
    )


def stations_by_reply(station_list: DataFrame, geocode_replies: DataFrame) -> DataFrame:
    """Each station with coordinates, mapped to the dong of its latest good reply."""
    stations = chosen_stations(station_list).where(
        ~is_blank("lat_text") & ~is_blank("lon_text")
    )
    replies = _latest_ok_status_replies(geocode_replies)
    matched = stations.join(
        replies,
        (stations.station_name == replies.station_name)
        & (stations.line_name == replies.line_name)
        & (stations.lon_text == replies.request_x)
        & (stations.lat_text == replies.request_y),
        "inner",
    ).where(replies.outcome == F.lit("ok"))
    return matched.select(
        stations.station_name,
        stations.line_name,
        lenient_double("lat_text").alias("latitude"),
        lenient_double("lon_text").alias("longitude"),
        replies.dong_code,
        replies.dong_name,
        F.lit(REPLY_SOURCE).alias("source"),
    )


def station_dong_mapping(station_list: DataFrame, geocode_replies: DataFrame) -> DataFrame:
    """:func:`stations_by_reply`, but evaluation fails when no station is mapped."""
    mapping = stations_by_reply(station_list, geocode_replies)
    return fail_if_empty(mapping, "station_dong_mapping: no station could be mapped to a dong")


def completed_mapping(by_reply: DataFrame, by_shape: DataFrame) -> DataFrame:
    """The reply-based mapping, and from the polygons those stations that it lacks."""
    keys = ["station_name", "line_name"]
    return by_reply.unionByName(by_shape.join(by_reply.select(*keys), keys, "left_anti"))


def _bare_name(name: str) -> Column:
    """A station name without white space and without a remark in brackets behind it."""
    unspaced = F.regexp_replace(composed(name), r"(?U)[\s\x{1c}-\x{1f}]+", "")
    return F.regexp_replace(unspaced, r"(?s)^([^(]+)\(.*$", "$1")


def repaired_names(unmapped: DataFrame, bridge: DataFrame) -> DataFrame:
    """Stations of ridership without a dong, matched to mapped stations of the same line by bare name.

    ``unmapped`` has one row per station and line with its ``passengers``. ``outcome`` is
    ``repaired`` when all stations of that bare name lie in one dong, ``ambiguous`` when they lie
    in several and ``unknown`` when there is none; only repaired rows name a station and its dong.
    """
    known = bridge.select("line_name", _bare_name("station_name").alias("bare"), "station_name", "dong_code", "dong_name")
    known = known.groupBy("line_name", "bare").agg(
        F.min(F.struct("station_name", "dong_code", "dong_name")).alias("least"), (F.min("dong_code") == F.max("dong_code")).alias("single")
    )
    single = lambda field: F.when(F.col("single"), F.col(f"least.{field}"))
    outcome = F.when(F.col("single"), "repaired").when(F.col("single").isNull(), "unknown").otherwise("ambiguous")
    return unmapped.withColumn("bare", _bare_name("station_name")).join(known, ["line_name", "bare"], "left").select(
        "station_name", "line_name", outcome.alias("outcome"), single("station_name").alias("matched_name"),
        single("dong_code").alias("dong_code"), single("dong_name").alias("dong_name"), "passengers",
    )


def completed_bridge(bridge: DataFrame, repairs: DataFrame) -> DataFrame:
    """The station bridge with a further row for every repaired station, under its ridership name."""
    found = repairs.where("outcome = 'repaired'").withColumn("source", F.lit(SPELLING_SOURCE))
    return bridge.unionByName(found.select(*bridge.columns))


def station_dong_by_shape(
    station_list: DataFrame, dong_shapes: DataFrame, cell_size: float = 0.01
) -> DataFrame:
    """Each station mapped to the dong polygon containing it (lowest code wins)."""
    stations = chosen_stations(station_list).select(
        "station_name",
        "line_name",
        lenient_double("lat_text").alias("latitude"),
        lenient_double("lon_text").alias("longitude"),
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    shapes = dong_shapes.select("dong_code", "dong_name", "rings")
    hits = points_in_polygons(stations, shapes, "longitude", "latitude", "dong_code", "rings", cell_size)
    best = hits.groupBy("station_name", "line_name", "latitude", "longitude").agg(
        F.min(F.struct("dong_code", "dong_name")).alias("_d")
    )
    return best.select(
        "station_name",
        "line_name",
        "latitude",
        "longitude",
        F.col("_d.dong_code").alias("dong_code"),
        F.col("_d.dong_name").alias("dong_name"),
        F.lit(SHAPE_SOURCE).alias("source"),
    )


def geocode_backlog(station_list: DataFrame, geocode_replies: DataFrame) -> DataFrame:
    """Stations that still need a geocoder request, with the reason.

    ``no_reply``: no stored reply of any status; ``error_only``: replies but no
    status 200; otherwise the failed outcome of the latest status-200 reply.
    """
    stations = chosen_stations(station_list).where(
        ~is_blank("lat_text") & ~is_blank("lon_text")
    )
    any_reply = geocode_replies.select(
        strip_ws("station_name").alias("station_name"),
        strip_ws("line_name").alias("line_name"),
        F.col("request_x"),
        F.col("request_y"),
        F.col("status_code"),
    ).groupBy("station_name", "line_name", "request_x", "request_y").agg(
        F.count(F.lit(1)).alias("_n"),
    )
    latest = _latest_ok_status_replies(geocode_replies)
    keys_any = ["station_name", "line_name", "request_x", "request_y"]
    s = stations.withColumnRenamed("lon_text", "request_x").withColumnRenamed("lat_text", "request_y")
    joined = s.join(any_reply, keys_any, "left").join(latest, keys_any, "left")
    reason = (
        F.when(F.col("_n").isNull(), F.lit("no_reply"))
        .when(F.col("outcome").isNull(), F.lit("error_only"))
        .otherwise(F.col("outcome"))
    )
    return joined.select(
        "station_name",
        "line_name",
        F.col("request_y").alias("latitude"),
        F.col("request_x").alias("longitude"),
        reason.alias("reason"),
    ).where(F.col("reason") != F.lit("ok"))


def mapping_disagreement_audit(by_reply: DataFrame, by_shape: DataFrame) -> DataFrame:
    """Stations whose reply-based and polygon-based dongs differ, or exist on one side."""
    r = by_reply.select("station_name", "line_name", F.col("dong_code").alias("reply_dong_code"))
    s = by_shape.select("station_name", "line_name", F.col("dong_code").alias("shape_dong_code"))
    both = r.join(s, ["station_name", "line_name"], "full_outer")
    status = (
        F.when(F.col("reply_dong_code").isNull(), F.lit("shape_only"))
        .when(F.col("shape_dong_code").isNull(), F.lit("reply_only"))
        .otherwise(F.lit("differ"))
    )
    return both.where(
        ~F.col("reply_dong_code").eqNullSafe(F.col("shape_dong_code"))
    ).select(
        "station_name", "line_name", "reply_dong_code", "shape_dong_code", status.alias("status")
    )


def station_mapping_agreement(by_reply: DataFrame, by_shape: DataFrame) -> DataFrame:
    """Per line: how often the reply-based and polygon-based dongs of a station agree.

    Both inputs hold at most one row per station and line (bounded by the
    station master), so the full outer join and the per-line counts stay
    small at any volume of ridership. ``agreement_rate`` is the share of the
    line's stations that both methods assign to the same dong.
    """
    r = by_reply.select("station_name", "line_name", F.col("dong_code").alias("_reply"))
    s = by_shape.select("station_name", "line_name", F.col("dong_code").alias("_shape"))
    both = r.join(s, ["station_name", "line_name"], "full_outer")
    reply, shape = F.col("_reply"), F.col("_shape")
    counts = both.groupBy("line_name").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count_if(reply.isNotNull() & shape.isNotNull() & (reply == shape)).alias("agree"),
        F.count_if(reply.isNotNull() & shape.isNotNull() & (reply != shape)).alias("differ"),
        F.count_if(reply.isNotNull() & shape.isNull()).alias("reply_only"),
        F.count_if(reply.isNull() & shape.isNotNull()).alias("shape_only"),
        F.count_if(reply.isNull() & shape.isNull()).alias("unassigned"),
    )
    return counts.select(
        "line_name",
        "stations",
        "agree",
        "differ",
        "reply_only",
        "shape_only",
        "unassigned",
        (F.col("agree") / F.col("stations")).alias("agreement_rate"),
    )
