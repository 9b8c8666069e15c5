"""Runnable jobs: each reads a lake folder and returns one result table.

Every job has the signature ``job(spark, folder) -> DataFrame`` where
``folder`` holds the stored Parquet tables (``captures``, ``offer_details``,
``landing_files`` and the lookups).  Jobs that write (landing trees, bronze,
silver, exports) write below the session's shared folder, see
:func:`offer_lake.session.shared_dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.operators import call_plan
from offer_lake.operators import captures as C
from offer_lake.operators import details as D
from offer_lake.operators import forecast as Fc
from offer_lake.operators import gold as G
from offer_lake.operators import history as Hs
from offer_lake.operators import models as M
from offer_lake.operators import offers as O
from offer_lake.operators import openings as Op
from offer_lake.operators import search as S
from offer_lake.operators import similarity as Sim
from offer_lake.operators import technologies as Tech
from offer_lake.plans import bronze as B
from offer_lake.plans import landing_writer as LW
from offer_lake.plans import recovery as R
from offer_lake.plans import silver as Sv
from offer_lake.sources import tables as T


def _captures(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return T.captures(spark, folder)


def _silver(spark: SparkSession, folder: str) -> DataFrame:
    return O.silver_offers(_captures(spark, folder))


def _shared_silver(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_of(_captures(spark, folder))


def _silver_of(captures: DataFrame, *columns: str) -> DataFrame:
    """Silver offers, or some ``columns``, written once to the shared checkpoint folder.

    For jobs that read silver in several branches (titles and codes, pay
    and codes, words and counts): the response bodies are then parsed once
    per job, as when gold reads a stored silver table.  Jobs that read
    silver once use it lazily.
    """
    session.ensure_checkpoint_dir(captures.sparkSession)
    return O.silver_offers(captures).select(*columns or "*").checkpoint()


def _mapping(spark: SparkSession, folder: str) -> DataFrame:
    captures = _captures(spark, folder)
    return _keyed_mapping(captures)


def _keyed_mapping(captures: DataFrame) -> DataFrame:
    """The bridge table with each query's keyword attached."""
    return O.with_keywords(O.offer_query_map(captures), captures, "source_query")


def _keyed_sightings(captures: DataFrame) -> DataFrame:
    return O.with_keywords(O.sightings(captures), captures)


# --- capture log ---------------------------------------------------------

def landing_partitions(spark, folder):
    return C.landing_partitions(_captures(spark, folder))


def request_audit(spark, folder):
    return C.request_audit(_captures(spark, folder))


def capture_metadata(spark, folder):
    return C.capture_metadata(_captures(spark, folder))


def header_log(spark, folder):
    return C.header_log(_captures(spark, folder))


def credential_exposure_audit(spark, folder):
    return C.credential_exposure_audit(_captures(spark, folder))


def capture_error_rate(spark, folder):
    return C.capture_error_rate(_captures(spark, folder))


def rate_limit_pressure(spark, folder):
    return C.rate_limit_pressure(_captures(spark, folder))


def page_limit_stability(spark, folder):
    return C.page_limit_stability(_captures(spark, folder))


def total_drift(spark, folder):
    return C.total_drift(_captures(spark, folder))


def plan_pages(spark, folder):
    return C.plan_pages(_captures(spark, folder))


def next_day_call_plan(spark, folder):
    return call_plan.next_day_call_plan(_captures(spark, folder))


def daily_capture_completeness(spark, folder):
    return C.daily_capture_completeness(_captures(spark, folder))


def duplicate_ids_within_page(spark, folder):
    return C.duplicate_ids_within_page(_captures(spark, folder))


def page_overwrite_diff(spark, folder):
    return C.page_overwrite_diff(_captures(spark, folder))


# --- sightings and silver ------------------------------------------------

def type_offers(spark, folder):
    return O.type_offers(_captures(spark, folder))


def dedupe_offers(spark, folder):
    return O.dedupe_offers(_captures(spark, folder))


def silver_offers(spark, folder):
    return _silver(spark, folder).select(*O.SILVER_COLUMNS)


def offer_query_map(spark, folder):
    return O.offer_query_map(_captures(spark, folder))


def build_silver_offers(spark, folder):
    """Write the full silver table (typed fields and provenance) and read it back."""
    path = session.new_work_dir(spark, "silver") + "/offers"
    Sv.write_table(_silver(spark, folder), path)
    return Sv.read_table(spark, path).select(*O.SILVER_COLUMNS)


def build_offer_query_map(spark, folder):
    """Write the bridge table partitioned by search date and read it back."""
    path = session.new_work_dir(spark, "bridge") + "/offer_query_map"
    Sv.write_offer_query_map(O.offer_query_map(_captures(spark, folder)), path)
    return spark.read.parquet(path).select("offer_id", "source_query", "search_date", "range")


# --- gold ----------------------------------------------------------------

def keyword_overlap(spark, folder):
    return G.keyword_overlap(_mapping(spark, folder))


def keyword_jaccard_matrix(spark, folder):
    return G.keyword_jaccard_matrix(_mapping(spark, folder))


def salary_info(spark, folder):
    return G.salary_info(_silver(spark, folder))


def salary_ranges(spark, folder):
    return G.salary_ranges(_silver(spark, folder))


def salary_coverage(spark, folder):
    return G.salary_coverage(_silver(spark, folder))


def company_coverage(spark, folder):
    return G.company_coverage(_silver(spark, folder))


def salary_by_rome_code(spark, folder):
    return G.salary_by_rome_code(_silver(spark, folder), T.occupation_codes(spark, folder))


def approx_salary_quantiles_by_rome(spark, folder):
    return G.approx_salary_quantiles_by_rome(_silver(spark, folder))


def offers_by_department(spark, folder):
    return G.offers_by_department(_silver(spark, folder), T.departments(spark, folder))


def offers_by_department_idf(spark, folder):
    return G.offers_by_department_idf(_silver(spark, folder), T.departments(spark, folder))


def salary_by_department(spark, folder):
    return G.salary_by_department(_silver(spark, folder), T.departments(spark, folder))


def offers_near_point(spark, folder):
    return G.offers_near_point(_silver(spark, folder))


def department_contract_rollup(spark, folder):
    return G.department_contract_rollup(_silver(spark, folder))


def rome_profile(spark, folder):
    return G.rome_profile(_silver(spark, folder), T.occupation_codes(spark, folder))


def rome_consistency(spark, folder):
    return G.rome_consistency(
        _shared_silver(spark, folder), T.search_keywords(spark, folder), T.occupation_codes(spark, folder)
    )


def keyword_quality(spark, folder):
    captures = _captures(spark, folder)
    return G.keyword_quality(
        _keyed_mapping(captures), _silver_of(captures, "offer_id", "title", "rome_code"),
        T.search_keywords(spark, folder), T.occupation_codes(spark, folder),
    )


def keyword_portfolio(spark, folder):
    captures = _captures(spark, folder)
    return G.keyword_portfolio(
        _keyed_mapping(captures), _silver_of(captures, "offer_id", "title", "rome_code"),
        T.search_keywords(spark, folder), T.occupation_codes(spark, folder),
    )


def employer_top_offers(spark, folder):
    captures = _captures(spark, folder)
    return G.employer_top_offers(_silver_of(captures), _keyed_mapping(captures))


def contract_mix_by_keyword(spark, folder):
    captures = _captures(spark, folder)
    return G.contract_mix_by_keyword(_keyed_mapping(captures), O.silver_offers(captures))


def experience_by_keyword(spark, folder):
    captures = _captures(spark, folder)
    return G.experience_by_keyword(_keyed_mapping(captures), O.silver_offers(captures))


def offer_skills(spark, folder):
    return G.offer_skills(_silver(spark, folder))


# --- technologies --------------------------------------------------------

def _matches(spark, folder, silver):
    return Tech.extract_technologies(silver, T.tech_terms(spark, folder))


def extract_technologies(spark, folder):
    return _matches(spark, folder, _silver(spark, folder))


def skill_source_coverage(spark, folder):
    silver = _shared_silver(spark, folder)
    return Tech.skill_source_coverage(silver, _matches(spark, folder, silver))


def technology_demand_by_keyword(spark, folder):
    captures = _captures(spark, folder)
    silver = _silver_of(captures)
    return Tech.technology_demand_by_keyword(_keyed_mapping(captures), _matches(spark, folder, silver))


def technology_weekly_trend(spark, folder):
    captures = _captures(spark, folder)
    silver = _silver_of(captures)
    return Tech.technology_weekly_trend(O.sightings(captures), _matches(spark, folder, silver))


def technology_cooccurrence(spark, folder):
    return Tech.technology_cooccurrence(_matches(spark, folder, _silver(spark, folder)))


def salary_by_technology(spark, folder):
    silver = _shared_silver(spark, folder)
    return Tech.salary_by_technology(silver, _matches(spark, folder, silver))


# --- search --------------------------------------------------------------

def search_offers(spark, folder):
    captures = _captures(spark, folder)
    return S.search_offers(captures, O.silver_offers(captures))


def search_smoke_count(spark, folder):
    return S.search_smoke_count(_shared_silver(spark, folder))


def search_parity(spark, folder):
    captures = _captures(spark, folder)
    return S.search_parity(captures, O.sightings(captures), _silver_of(captures))


# --- history and profiling ------------------------------------------------

def _sightings(spark, folder):
    return _keyed_sightings(_captures(spark, folder))


def offer_lifecycle(spark, folder):
    captures = _captures(spark, folder)
    return Hs.offer_lifecycle(_keyed_sightings(captures), O.silver_offers(captures))


def daily_new_and_removed_offers(spark, folder):
    return Hs.daily_new_and_removed_offers(_sightings(spark, folder))


def offer_version_history(spark, folder):
    """Write (or merge into) the offer version history table and read it back."""
    path = session.new_work_dir(spark, "history") + "/offer_versions"
    versions = Hs.offer_versions(_sightings(spark, folder))
    table = Sv.merge_version_history(spark, path, versions)
    return table.select("offer_id", "valid_from", "valid_to", "is_current", "first_seen", "n_sightings")


def offer_field_changes(spark, folder):
    return Hs.offer_field_changes(O.sightings(_captures(spark, folder)))


def rank_stability(spark, folder):
    return Hs.rank_stability(_sightings(spark, folder))


def data_quality_daily(spark, folder):
    return Hs.data_quality_daily(_sightings(spark, folder), T.occupation_codes(spark, folder))


def schema_drift_daily(spark, folder):
    return Hs.schema_drift_daily(_sightings(spark, folder))


def profile_fields(spark, folder):
    return Hs.profile_fields(_sightings(spark, folder))


def approx_distinct_offers_by_keyword_day(spark, folder):
    return Hs.approx_distinct_offers_by_keyword_day(_sightings(spark, folder))


# --- detail records -------------------------------------------------------

def compare_details(spark, folder):
    return D.compare_details(_silver(spark, folder), T.offer_details(spark, folder))


def detail_refresh_queue(spark, folder):
    return D.detail_refresh_queue(_silver(spark, folder), T.offer_details(spark, folder))


def enrich_offers_with_details(spark, folder):
    """Write the enriched silver table and report title, description length and openings."""
    path = session.new_work_dir(spark, "enriched") + "/offers"
    Sv.write_table(D.enriched_silver(_silver(spark, folder), T.offer_details(spark, folder)), path)
    return Sv.read_table(spark, path).select(
        "offer_id",
        F.col("intitule").alias("title"),
        F.length("description").cast("int").alias("description_length"),
        F.col("nombrePostes").alias("positions"),
        "source",
    )


def open_offers_daily(spark, folder):
    captures = _captures(spark, folder)
    silver = _silver_of(captures, "offer_id", "rome_code", "date_created", "positions", "first_seen", "last_seen")
    return Op.open_offers_daily(silver, T.offer_details(spark, folder))


def offer_survival_curve(spark, folder):
    return Op.offer_survival_curve(_silver(spark, folder), T.offer_details(spark, folder))


# --- similarity -----------------------------------------------------------

def repost_groups(spark, folder):
    return Sim.repost_groups(_shared_silver(spark, folder))


def offer_repost_timeline(spark, folder):
    captures = _captures(spark, folder)
    return Sim.repost_timeline(_keyed_sightings(captures), Sim.repost_groups(_silver_of(captures)))


def near_duplicate_offers(spark, folder):
    return Sim.near_duplicate_offers(_silver(spark, folder))


def distinctive_terms_by_keyword(spark, folder):
    captures = _captures(spark, folder)
    return Sim.distinctive_terms_by_keyword(_keyed_mapping(captures), _silver_of(captures, "offer_id", "description"))


# --- landing and bronze ---------------------------------------------------

BRONZE_COLUMNS_OUT = [
    "raw_directory_path", "offer_id", "search_date", "query", "range", "source", "saved_at", "payload",
]


def land_captures(spark, folder):
    """Land every capture into a new landing tree; one row per directory written."""
    root = session.new_work_dir(spark, "landing")
    return LW.land_captures(_captures(spark, folder), root)


def ingest_run_report(spark, folder):
    """Land the captures, then report batches and offers per day and keyword."""
    return LW.run_report(land_captures(spark, folder))


def _collect(spark, folder):
    work = session.new_work_dir(spark, "collect")
    root = f"{work}/landing"
    landed = LW.land_captures(_captures(spark, folder), root)
    table = f"bronze_{work.rsplit('-', 1)[-1]}.offers"
    rejected = B.load_bronze(spark, root, table, f"{work}/lake", strict=False, zone_depth=0)
    rejected.write.parquet(f"{work}/rejected_batches")
    # A batch with an empty id is valid, but an empty id names no offer.
    return work, landed, spark.table(table).where("offer_id <> ''")


def collect_to_bronze(spark, folder):
    """Land the captures and load the tree into a new bronze table."""
    _, _, offers = _collect(spark, folder)
    return offers.select(*BRONZE_COLUMNS_OUT)


def recover_lost_offers(spark, folder):
    """Collect to bronze, then save every returned offer that did not get there."""
    work, landed, offers = _collect(spark, folder)
    R.lost_sightings(_captures(spark, folder), landed, offers).write.parquet(f"{work}/lost_offers")
    return spark.read.parquet(f"{work}/lost_offers")


def export_bronze_jsonl(spark, folder):
    """Collect to bronze, export it as JSON lines per date, and read the export back."""
    work, _, offers = _collect(spark, folder)
    out = f"{work}/export"
    B.export_bronze_jsonl(offers, out)
    return B.read_export(spark, out)


# --- learned tables -------------------------------------------------------


def salary_model(spark, folder):
    silver = _shared_silver(spark, folder)
    return M.salary_model(silver, _matches(spark, folder, silver))


def rome_code_classifier(spark, folder):
    return M.rome_code_classifier(_silver(spark, folder), T.occupation_codes(spark, folder))


def forecast_new_offers(spark, folder):
    silver = _silver_of(_captures(spark, folder), "rome_code", "date_created", "first_seen", "last_seen")
    return Fc.forecast_new_offers(silver, T.occupation_codes(spark, folder))


def description_topic_clusters(spark, folder):
    captures = _captures(spark, folder)
    return M.description_topic_clusters(O.silver_offers(captures), _keyed_mapping(captures))


# --- added tables ---------------------------------------------------------

def keyword_total_vs_local(spark, folder):
    captures = _captures(spark, folder)
    return S.keyword_total_vs_local(captures, O.silver_offers(captures), O.query_keywords(captures))


def salary_trend_by_week(spark, folder):
    captures = _captures(spark, folder)
    return G.salary_trend_by_week(O.sightings(captures), O.silver_offers(captures))
