"""Pairs of (job, reference SQL) and a comparison of their rows."""

import datetime as dt
import math
from decimal import Decimal

import duckdb

from offer_lake import jobs
from offer_lake.operators import call_plan
from offer_lake.operators import captures as C
from offer_lake.operators import details as D
from offer_lake.operators import gold as G
from offer_lake.operators import history as Hs
from offer_lake.operators import offers as O
from offer_lake.operators import openings as Op
from offer_lake.operators import search as S
from offer_lake.operators import technologies as Tech
from offer_lake.plans import landing_writer as LW

TABLES = ["captures", "offer_details", "search_keywords", "tech_terms", "occupation_codes", "departments"]

PAIRS = {
    "build_silver_offers": (jobs.silver_offers, O.SILVER_OFFERS_SQL),
    "dedupe_offers": (jobs.dedupe_offers, O.DEDUPE_OFFERS_SQL),
    "build_offer_query_map": (jobs.offer_query_map, O.OFFER_QUERY_MAP_SQL),
    "keyword_overlap": (jobs.keyword_overlap, G.KEYWORD_OVERLAP_SQL),
    "keyword_jaccard_matrix": (jobs.keyword_jaccard_matrix, G.KEYWORD_JACCARD_MATRIX_SQL),
    "salary_info": (jobs.salary_info, G.SALARY_INFO_SQL),
    "salary_ranges": (jobs.salary_ranges, G.SALARY_RANGES_SQL),
    "salary_coverage": (jobs.salary_coverage, G.SALARY_COVERAGE_SQL),
    "company_coverage": (jobs.company_coverage, G.COMPANY_COVERAGE_SQL),
    "salary_by_rome_code": (jobs.salary_by_rome_code, G.SALARY_BY_ROME_CODE_SQL),
    "offers_by_department": (jobs.offers_by_department, G.OFFERS_BY_DEPARTMENT_SQL),
    "offers_by_department_idf": (jobs.offers_by_department_idf, G.OFFERS_BY_DEPARTMENT_IDF_SQL),
    "salary_by_department": (jobs.salary_by_department, G.SALARY_BY_DEPARTMENT_SQL),
    "offers_near_point": (jobs.offers_near_point, G.OFFERS_NEAR_POINT_SQL),
    "department_contract_rollup": (jobs.department_contract_rollup, G.DEPARTMENT_CONTRACT_ROLLUP_SQL),
    "rome_profile": (jobs.rome_profile, G.ROME_PROFILE_SQL),
    "offer_skills": (jobs.offer_skills, G.OFFER_SKILLS_SQL),
    "contract_mix_by_keyword": (jobs.contract_mix_by_keyword, G.CONTRACT_MIX_BY_KEYWORD_SQL),
    "employer_top_offers": (jobs.employer_top_offers, G.EMPLOYER_TOP_OFFERS_SQL),
    "capture_metadata": (jobs.capture_metadata, C.CAPTURE_METADATA_SQL),
    "header_log": (jobs.header_log, C.HEADER_LOG_SQL),
    "credential_exposure_audit": (jobs.credential_exposure_audit, C.CREDENTIAL_EXPOSURE_AUDIT_SQL),
    "capture_error_rate": (jobs.capture_error_rate, C.CAPTURE_ERROR_RATE_SQL),
    "rate_limit_pressure": (jobs.rate_limit_pressure, C.RATE_LIMIT_PRESSURE_SQL),
    "page_limit_stability": (jobs.page_limit_stability, C.PAGE_LIMIT_STABILITY_SQL),
    "total_drift": (jobs.total_drift, C.TOTAL_DRIFT_SQL),
    "landing_partitions": (jobs.landing_partitions, C.LANDING_PARTITIONS_SQL),
    "plan_pages": (jobs.plan_pages, C.PLAN_PAGES_SQL),
    "daily_capture_completeness": (jobs.daily_capture_completeness, C.DAILY_CAPTURE_COMPLETENESS_SQL),
    "next_day_call_plan": (jobs.next_day_call_plan, call_plan.NEXT_DAY_CALL_PLAN_SQL),
    "offer_lifecycle": (jobs.offer_lifecycle, Hs.OFFER_LIFECYCLE_SQL),
    "daily_new_and_removed_offers": (jobs.daily_new_and_removed_offers, Hs.DAILY_NEW_AND_REMOVED_OFFERS_SQL),
    "offer_version_history": (jobs.offer_version_history, Hs.OFFER_VERSION_HISTORY_SQL),
    "rank_stability": (jobs.rank_stability, Hs.RANK_STABILITY_SQL),
    "data_quality_daily": (jobs.data_quality_daily, Hs.DATA_QUALITY_DAILY_SQL),
    "schema_drift_daily": (jobs.schema_drift_daily, Hs.SCHEMA_DRIFT_DAILY_SQL),
    "detail_refresh_queue": (jobs.detail_refresh_queue, D.DETAIL_REFRESH_QUEUE_SQL),
    "extract_technologies": (jobs.extract_technologies, Tech.EXTRACT_TECHNOLOGIES_SQL),
    "skill_source_coverage": (jobs.skill_source_coverage, Tech.SKILL_SOURCE_COVERAGE_SQL),
    "technology_cooccurrence": (jobs.technology_cooccurrence, Tech.TECHNOLOGY_COOCCURRENCE_SQL),
    "salary_by_technology": (jobs.salary_by_technology, Tech.SALARY_BY_TECHNOLOGY_SQL),
    "technology_demand_by_keyword": (jobs.technology_demand_by_keyword, Tech.TECHNOLOGY_DEMAND_BY_KEYWORD_SQL),
    "technology_weekly_trend": (jobs.technology_weekly_trend, Tech.TECHNOLOGY_WEEKLY_TREND_SQL),
    "search_offers": (jobs.search_offers, S.SEARCH_OFFERS_SQL),
    "search_smoke_count": (jobs.search_smoke_count, S.SEARCH_SMOKE_COUNT_SQL),
    "search_parity": (jobs.search_parity, S.SEARCH_PARITY_SQL),
    "rome_consistency": (jobs.rome_consistency, G.ROME_CONSISTENCY_SQL),
    "keyword_quality": (jobs.keyword_quality, G.KEYWORD_QUALITY_SQL),
    "enrich_offers_with_details": (jobs.enrich_offers_with_details, D.ENRICH_OFFERS_WITH_DETAILS_SQL),
    "ingest_run_report": (jobs.ingest_run_report, LW.INGEST_RUN_REPORT_SQL),
    "keyword_total_vs_local": (jobs.keyword_total_vs_local, S.KEYWORD_TOTAL_VS_LOCAL_SQL),
    "open_offers_daily": (jobs.open_offers_daily, Op.OPEN_OFFERS_DAILY_SQL),
    "offer_survival_curve": (jobs.offer_survival_curve, Op.OFFER_SURVIVAL_CURVE_SQL),
    "salary_trend_by_week": (jobs.salary_trend_by_week, G.SALARY_TREND_BY_WEEK_SQL),
}


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_value(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def compare(spark, folder, name):
    job, sql = PAIRS[name]
    df = job(spark, folder)
    cols, expected = duck(folder, sql)
    assert cols == df.columns, (cols, df.columns)
    got = sorted((tuple(_value(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_value(v) for v in r) for r in expected), key=_key)
    return got, want
