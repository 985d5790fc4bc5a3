"""Distribution summaries and models over the aggregates and the mart.

All of them aggregate on the executors: quantiles with Spark's streaming
percentile sketch, the regression with sufficient statistics per band, and the
clustering with MLlib's k-means over one feature row per dong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dongflow.functions import hour_to_band
from dongflow.functions.timecodes import BANDS
from dongflow.plans.clean import ALIGHTING


def approx_population_quantiles(
    people_agg: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of hourly population per dong and band.

    ``percentile_approx`` keeps a mergeable sketch per group, so the groups are
    never collected; with ``accuracy`` a the rank error is at most n / a.
    """
    rows = people_agg.where(F.col("living_population").isNotNull()).select(
        "dong_code", hour_to_band("time_slot").alias("time_slot"), "living_population"
    ).where(F.col("time_slot").isNotNull())
    q = rows.groupBy("dong_code", "time_slot").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("living_population", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "dong_code", "time_slot", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_station_heavy_hitters(subway: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations carrying more than ``share`` of all alightings.

    The weights are exact: one grouped sum per station (partially aggregated on
    every partition, so the hub station's rows collapse before the shuffle),
    and the total comes from the per-station rows. Exact weights satisfy any
    error bound an approximate counter would be held to.
    """
    per_station = (
        subway.where(F.col("boarding_type") == F.lit(ALIGHTING))
        .groupBy("station_name")
        .agg(F.coalesce(F.sum("passenger_count"), F.lit(0).cast("bigint")).alias("w"))
    )
    total = F.sum("w").over(Window.partitionBy())
    with_total = per_station.select("station_name", "w", total.alias("_t"))
    return with_total.where(F.col("w") > F.lit(share) * F.col("_t")).select(
        "station_name",
        F.col("w").alias("est_alightings"),
        (F.col("w") / F.col("_t")).alias("est_share"),
    )


def sales_response_model(mart: DataFrame, min_rows: int = 3) -> DataFrame:
    """Per band, least squares of ln(sales) on ln(inflow) and ln(population).

    Two aggregation passes: band means, then centred cross-products, so the
    normal equations are solved from well-conditioned sums. A band with fewer
    than ``min_rows`` rows, or with collinear regressors, gets NULL estimates.
    """
    rows = mart.where(
        (F.col("sales_amount") > 0) & (F.col("subway_inflow") > 0) & (F.col("living_population") > 0)
    ).select(
        "time_slot",
        F.log(F.col("subway_inflow")).alias("x1"),
        F.log(F.col("living_population")).alias("x2"),
        F.log(F.col("sales_amount").cast("double")).alias("y"),
    )
    means = rows.groupBy("time_slot").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x1").alias("m1"),
        F.avg("x2").alias("m2"),
        F.avg("y").alias("my"),
    )
    # One row per band: the band vocabulary is fixed, so this side is bounded.
    centred = rows.join(F.broadcast(means), "time_slot").select(
        "time_slot",
        "n",
        "m1",
        "m2",
        "my",
        (F.col("x1") - F.col("m1")).alias("d1"),
        (F.col("x2") - F.col("m2")).alias("d2"),
        (F.col("y") - F.col("my")).alias("dy"),
    )
    s = centred.groupBy("time_slot", "n", "m1", "m2", "my").agg(
        F.sum(F.col("d1") * F.col("d1")).alias("s11"),
        F.sum(F.col("d2") * F.col("d2")).alias("s22"),
        F.sum(F.col("d1") * F.col("d2")).alias("s12"),
        F.sum(F.col("d1") * F.col("dy")).alias("s1y"),
        F.sum(F.col("d2") * F.col("dy")).alias("s2y"),
        F.sum(F.col("dy") * F.col("dy")).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    ok = (F.col("n") >= min_rows) & (det > F.lit(1e-12) * F.col("s11") * F.col("s22")) & (
        F.col("s11") > 0
    ) & (F.col("s22") > 0)
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    fitted = s.select(
        "time_slot",
        F.col("n").cast("bigint").alias("n"),
        F.when(ok, F.col("my") - b1 * F.col("m1") - b2 * F.col("m2")).alias("intercept"),
        F.when(ok, b1).alias("inflow_coef"),
        F.when(ok, b2).alias("population_coef"),
        F.when(
            ok & (F.col("syy") > 0),
            F.lit(1.0) - (F.col("syy") - b1 * F.col("s1y") - b2 * F.col("s2y")) / F.col("syy"),
        ).alias("r2"),
    )
    return fitted.orderBy("time_slot")


def dong_profile_clusters(mart: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster dongs by their band profiles of inflow, population and sales.

    Features are the per-band means of log1p(inflow), log1p(population) and
    log1p(sales), standardised per feature; a band a dong lacks is set to the
    feature mean (0 after standardising). Returns dong_code, dong_name,
    cluster and the number of bands the dong has.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from pyspark.sql import Window

    measures = {
        "inflow": F.log1p(F.greatest(F.col("subway_inflow"), F.lit(0.0))),
        "population": F.log1p(F.greatest(F.col("living_population"), F.lit(0.0))),
        "sales": F.log1p(F.greatest(F.col("sales_amount").cast("double"), F.lit(0.0))),
    }
    # The mart never holds the early band (subway slots there are not hours).
    bands = [b for b in BANDS if b != "00_06"]
    aggs = [F.max("dong_name").alias("dong_name"), F.countDistinct("time_slot").alias("n_bands")]
    for b in bands:
        for name, expr in measures.items():
            aggs.append(F.avg(F.when(F.col("time_slot") == b, expr)).alias(f"{name}_{b}"))
    wide = mart.groupBy("dong_code").agg(*aggs)
    feats = [f"{name}_{b}" for b in bands for name in measures]
    # Standardise over all dongs (one row per dong, so the window is small).
    everyone = Window.partitionBy()
    std = wide.select(
        "dong_code",
        "dong_name",
        "n_bands",
        *[
            F.coalesce(
                F.when(
                    F.stddev_pop(c).over(everyone) > 0,
                    (F.col(c) - F.avg(c).over(everyone)) / F.stddev_pop(c).over(everyone),
                ),
                F.lit(0.0),
            ).alias(c)
            for c in feats
        ],
    )
    # k-means passes over its input once per iteration: cut the lineage of the
    # per-dong features (a reliable checkpoint in the session's shared
    # checkpoint folder) so the mart is computed once, not once per pass.
    vec = VectorAssembler(inputCols=feats, outputCol="features").transform(std).checkpoint()
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    out = model.transform(vec)
    return out.select(
        "dong_code", "dong_name", F.col("cluster").cast("int").alias("cluster"), "n_bands"
    )
