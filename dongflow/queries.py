"""Every query of the library as a function of ``(spark, folder)``.

``folder`` holds the raw feeds as ``<folder>/<table>.parquet``. Each function
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dongflow.plans import audits, evidence, quarantine, services, stations
from dongflow.plans.layers import Layers
from dongflow.plans.results import Results, as_read_back, labeled_evidence_from
from dongflow.sources.feeds import Feeds


def layers_for(spark: SparkSession, folder: str) -> Layers:
    return Layers(Feeds(spark, folder))


def results_for(spark: SparkSession, folder: str) -> Results:
    return Results(layers_for(spark, folder), materialize=True)


# --- clean layer, bridges, aggregates and marts --------------------------------


def clean_people(spark: SparkSession, folder: str) -> DataFrame:
    return layers_for(spark, folder).clean_people


def clean_subway(spark: SparkSession, folder: str) -> DataFrame:
    return layers_for(spark, folder).clean_subway


def clean_station_master(spark: SparkSession, folder: str) -> DataFrame:
    return layers_for(spark, folder).clean_station_master


def clean_market_area(spark: SparkSession, folder: str) -> DataFrame:
    return layers_for(spark, folder).clean_market_area


def clean_market_sales(spark: SparkSession, folder: str) -> DataFrame:
    return layers_for(spark, folder).clean_market_sales


def market_dong_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return layers_for(spark, folder).market_dong_bridge


def station_dong_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return layers_for(spark, folder).station_dong_bridge


def station_dong_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return layers_for(spark, folder).station_dong_mapping


def people_by_dong_time(spark: SparkSession, folder: str) -> DataFrame:
    return layers_for(spark, folder).people_by_dong_time


def subway_by_dong_time(spark: SparkSession, folder: str) -> DataFrame:
    return layers_for(spark, folder).subway_by_dong_time


def sales_by_dong_time(spark: SparkSession, folder: str) -> DataFrame:
    return layers_for(spark, folder).sales_by_dong_time


def analysis_mart_daily(spark: SparkSession, folder: str) -> DataFrame:
    return layers_for(spark, folder).analysis_mart_daily


def analysis_mart_quarter(spark: SparkSession, folder: str) -> DataFrame:
    return layers_for(spark, folder).analysis_mart_quarter


def day_type_mart(spark: SparkSession, folder: str) -> DataFrame:
    from dongflow.plans import jobs

    return jobs.store_day_type_mart(layers_for(spark, folder), _job_root(spark, "day_type_mart"))


# --- station mapping ------------------------------------------------------------


def geocode_reply_parse(spark: SparkSession, folder: str) -> DataFrame:
    return stations.parse_geocode_replies(Feeds(spark, folder).geocode_replies)


def station_dong_by_shape(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return stations.station_dong_by_shape(f.station_list, f.dong_shapes)


def geocode_backlog(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return stations.geocode_backlog(f.station_list, f.geocode_replies)


def mapping_disagreement_audit(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return stations.mapping_disagreement_audit(
        stations.station_dong_mapping(f.station_list, f.geocode_replies),
        stations.station_dong_by_shape(f.station_list, f.dong_shapes),
    )


def station_mapping_agreement(spark: SparkSession, folder: str) -> DataFrame:
    f = Feeds(spark, folder)
    return stations.station_mapping_agreement(
        stations.station_dong_mapping(f.station_list, f.geocode_replies),
        stations.station_dong_by_shape(f.station_list, f.dong_shapes),
    )


# --- analyses -------------------------------------------------------------------


def top_subway_inflow(spark: SparkSession, folder: str) -> DataFrame:
    return results_for(spark, folder).ranking("subway_inflow")


def top_living_population(spark: SparkSession, folder: str) -> DataFrame:
    return results_for(spark, folder).ranking("living_population")


def top_stay_index(spark: SparkSession, folder: str) -> DataFrame:
    return results_for(spark, folder).ranking("stay_index")


def top_consumption_index(spark: SparkSession, folder: str) -> DataFrame:
    return results_for(spark, folder).ranking("consumption_index")


def top_conversion_score(spark: SparkSession, folder: str) -> DataFrame:
    return results_for(spark, folder).ranking("conversion_score")


def time_slot_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return results_for(spark, folder).time_slot_pattern()


def dong_market_type(spark: SparkSession, folder: str) -> DataFrame:
    return results_for(spark, folder).dong_market_type()


def top_dong_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    return results_for(spark, folder).top_dong_time_profile()


def dong_service_sales_mix(spark: SparkSession, folder: str) -> DataFrame:
    return results_for(spark, folder).dong_service_sales_mix()


def top_dong_service_top5(spark: SparkSession, folder: str) -> DataFrame:
    return results_for(spark, folder).top_dong_service_top5()


def night_sales_pattern(spark: SparkSession, folder: str) -> DataFrame:
    return results_for(spark, folder).night_sales_pattern()


def result_interpretation_support(spark: SparkSession, folder: str) -> DataFrame:
    return results_for(spark, folder).result_interpretation_support()


def question_answer_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return results_for(spark, folder).question_answer_evidence()


def key_dong_service_mix(spark: SparkSession, folder: str) -> DataFrame:
    return services.key_dong_service_mix(results_for(spark, folder).dong_service_sales_mix())


# --- evidence rebuilt from results ------------------------------------------------


def _read_back_results(r: Results) -> dict[str, DataFrame]:
    names = [
        "top_subway_inflow",
        "top_living_population",
        "top_stay_index",
        "top_consumption_index",
        "top_conversion_score",
        "time_slot_pattern",
        "dong_market_type",
        "dong_service_sales_mix",
    ]
    return {n: as_read_back(r.result(n)) for n in names}


def labeled_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return labeled_evidence_from(_read_back_results(results_for(spark, folder)))


def labeled_winners(spark: SparkSession, folder: str) -> DataFrame:
    return evidence.labeled_winners(labeled_evidence(spark, folder))


def question_top10(spark: SparkSession, folder: str) -> DataFrame:
    return evidence.question_top10(labeled_evidence(spark, folder))


def question_top_answers(spark: SparkSession, folder: str) -> DataFrame:
    return evidence.question_top_answers(labeled_evidence(spark, folder))


def time_slot_winners(spark: SparkSession, folder: str) -> DataFrame:
    return evidence.time_slot_winners(labeled_evidence(spark, folder))


def market_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return evidence.market_type_counts(labeled_evidence(spark, folder))


def evidence_variant_diff(spark: SparkSession, folder: str) -> DataFrame:
    # Both variants come from one set of results, so the marts are built once.
    r = results_for(spark, folder)
    return evidence.evidence_variant_diff(
        r.question_answer_evidence(), labeled_evidence_from(_read_back_results(r))
    )


def report_figure_data(spark: SparkSession, folder: str) -> DataFrame:
    return evidence.report_figure_data(labeled_evidence(spark, folder))


# --- comparisons between signals, quarters, districts and ages -----------------------


# --- audits ---------------------------------------------------------------------


def raw_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.raw_quality_report(Feeds(spark, folder))


def raw_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine.quarantine_rows(Feeds(spark, folder), _job_root(spark, "raw_row_quarantine"))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_delivery_report(Feeds(spark, folder))


def unmapped_inflow_audit(spark: SparkSession, folder: str) -> DataFrame:
    L = layers_for(spark, folder)
    return audits.unmapped_inflow_audit(L.clean_subway, L.station_dong_bridge, L.feeds.station_list)


def dropped_slot_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.dropped_slot_audit(layers_for(spark, folder).subway_by_dong_time)


def dong_name_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    L = layers_for(spark, folder)
    return audits.dong_name_mismatch_audit(L.subway_by_dong_time, L.market_dong_bridge)


def market_multi_dong_audit(spark: SparkSession, folder: str) -> DataFrame:
    L = layers_for(spark, folder)
    return audits.market_multi_dong_audit(L.clean_market_area, L.clean_market_sales)


def mart_signal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    R = results_for(spark, folder)
    L = R.layers
    return audits.mart_signal_coverage(
        L.feeds.living_people, L.feeds.subway_riders, L.feeds.market_sales, L.market_dong_bridge, L.station_dong_bridge, R.mart
    )


def population_dong_coverage(spark: SparkSession, folder: str) -> DataFrame:
    L = layers_for(spark, folder)
    return audits.population_dong_coverage(
        L.feeds.living_people,
        L.clean_market_area,
        L.station_dong_bridge,
        L.analysis_mart_daily,
        L.analysis_mart_quarter,
    )



# --- whole jobs -------------------------------------------------------------------


def _job_root(spark: SparkSession, job: str) -> str:
    from dongflow.sources.storage import session_work_dir

    return f"{session_work_dir(spark)}/dongflow/{job}"


def preprocess_marts(spark: SparkSession, folder: str) -> DataFrame:
    from dongflow.plans import jobs

    return jobs.preprocess_marts(spark, folder, _job_root(spark, "preprocess_marts"))


def inflow_from_stored_mapping(spark: SparkSession, folder: str) -> DataFrame:
    from dongflow.plans import jobs

    feeds = Feeds(spark, folder)
    root = _job_root(spark, "inflow_from_stored_mapping")
    jobs.store_station_mapping(feeds, f"{root}/mapping")
    return jobs.inflow_from_stored_mapping(feeds.subway_riders, f"{root}/mapping", f"{root}/inflow")


def station_name_repair(spark: SparkSession, folder: str) -> DataFrame:
    from dongflow.plans import jobs

    repairs = jobs.repair_station_names(layers_for(spark, folder), _job_root(spark, "station_name_repair"))
    return repairs.drop("dong_name")


def analysis_results(spark: SparkSession, folder: str) -> DataFrame:
    from dongflow.plans import jobs

    prep_root = _job_root(spark, "preprocess_marts")
    jobs.preprocess_marts(spark, folder, prep_root)
    layers = jobs.stored_layers(spark, prep_root, folder)
    return jobs.analysis_results(spark, layers, _job_root(spark, "analysis_results"))


def evidence_export(spark: SparkSession, folder: str) -> DataFrame:
    from dongflow.plans import jobs

    analysis_results(spark, folder)
    return jobs.evidence_export(
        spark, _job_root(spark, "analysis_results"), _job_root(spark, "evidence_export")
    )


def staged_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from dongflow.plans import refresh

    return refresh.staged_refresh(spark, folder, f"{_job_root(spark, 'staged_refresh')}")


# --- distributions and models ---------------------------------------------------


def approx_population_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from dongflow.plans import statistics

    return statistics.approx_population_quantiles(layers_for(spark, folder).people_by_dong_time)


def approx_station_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    from dongflow.plans import statistics

    return statistics.approx_station_heavy_hitters(layers_for(spark, folder).clean_subway)


def sales_response_model(spark: SparkSession, folder: str) -> DataFrame:
    from dongflow.plans import statistics

    return statistics.sales_response_model(layers_for(spark, folder).analysis_mart_quarter)


def dong_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from dongflow.plans import statistics

    return statistics.dong_profile_clusters(layers_for(spark, folder).analysis_mart_quarter)
