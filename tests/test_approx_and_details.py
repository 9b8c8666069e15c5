import json
import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from offer_lake import jobs
from offer_lake.operators import details as D
from offer_lake.operators import gold as G
from offer_lake.operators import offers as O
from offer_lake.operators.history import approx_distinct_offers_by_keyword_day
from tests.helpers import body, capture, captures_df, offer


def test_approx_distinct_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    sights = jobs._sightings(spark, folder)
    got = {(r.keyword, r.search_date): r.approx_offers for r in approx_distinct_offers_by_keyword_day(sights).collect()}
    exact = {
        (r.keyword, r.search_date): r.n
        for r in sights.groupBy("keyword", "search_date").agg(F.count_distinct("offer_id").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_approx_quartiles_rank_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    silver = jobs._silver(spark, folder)
    pay = G.annual_pay(silver).join(silver.select("offer_id", "rome_code"), "offer_id")
    mids = {}
    for r in pay.collect():
        mids.setdefault(r.rome_code, []).append(r.midpoint)
    for r in G.approx_salary_quantiles_by_rome(silver).collect():
        values = sorted(mids[r.rome_code])
        n = len(values)
        assert r.n_offers == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def _details(spark, rows):
    return spark.createDataFrame(rows, "fetch_id bigint, offer_id string, fetched_at timestamp, status_code int, body string")


def test_compare_and_enrich_with_details(spark):
    def t(h):
        return datetime(2026, 3, 2, h, tzinfo=timezone.utc)

    search = offer("A", description="short text", nombrePostes=1, contact={"nom": "x"}, secteurActivite="62")
    caps = captures_df(spark, [capture(1, saved=t(9), body_text=body(search, offer("B")))])
    detail = dict(search, description="short text and more", nombrePostes=2, qualitesProfessionnelles=[])
    detail.pop("contact")
    dets = _details(spark, [
        (1, "A", t(10), 200, json.dumps(detail)),
        (2, "A", t(8), 200, json.dumps(search)),
        (3, "B", t(11), 404, '{"message": "Offre introuvable"}'),
        (4, "A", t(12), 200, json.dumps(search) + " xyz"),  # newer, but no JSON object
    ])
    silver = O.silver_offers(caps)
    got = sorted(tuple(r) for r in D.compare_details(silver, dets).collect())
    assert got == [
        ("A", "contact", "missing_in_detail"), ("A", "description", "truncated"),
        ("A", "nombrePostes", "different"), ("A", "qualitesProfessionnelles", "missing_in_search"),
    ]
    enriched = {r.offer_id: r for r in D.enrich_offers_with_details(silver, dets).collect()}
    assert enriched["A"].source == "detail" and enriched["A"].positions == 2
    assert enriched["A"].description_length == len("short text and more")
    assert enriched["B"].source == "search"
    queue = {r.offer_id: r.reason for r in D.detail_refresh_queue(silver, dets).collect()}
    assert queue == {"B": "never_fetched"}
