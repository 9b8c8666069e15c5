"""Landing captures, loading them and profiling them; all captures are made up for the tests."""

import json
import os
from datetime import datetime, timezone

from offer_lake import jobs
from offer_lake.operators import gold as G
from offer_lake.operators import history as Hs
from offer_lake.operators import offers as O
from offer_lake.plans.landing_writer import land_captures
from tests.helpers import body, capture, captures_df, offer


def lake(spark, root, rows):
    folder = os.path.join(root, "tables")
    captures_df(spark, rows).write.parquet(f"{folder}/captures.parquet")
    return folder


def test_landing_writes_four_documents_without_credentials(spark, tmp_root):
    headers = [{"name": "AUTHORIZATION", "value": "Bearer made-up-token"}, {"name": "Accept", "value": "application/json"}]
    answer = [{"name": "Content-Range", "value": "offres 0-1/2"}, {"name": "accept-range", "value": "150"}]
    page = body(offer("A"), offer("B", intitule="Développeur"))
    rows = [
        capture(7, query="Data  Engineer", body_text=page, request_headers=headers, response_headers=answer,
                url="https://api.jobsearch.example/v2/offres/search?motsCles=C%2B%2B&range=0-149"),
        capture(8, query="broken", body_text="{"),
    ]
    written = land_captures(captures_df(spark, rows), tmp_root).collect()
    folder = f"{tmp_root}/offres_api/offres/search_date=2026-03-02/query=data_engineer/range=0-149"
    assert [(r.batch_dir, r.capture_id, r.slug, r.result_count) for r in written] == [(folder, 7, "data_engineer", 2)]

    def texts():
        return {name: open(f"{folder}/{name}", encoding="utf-8").read() for name in os.listdir(folder) if name[0] != "."}

    first = texts()
    assert sorted(first) == ["headers.json", "metadata.json", "request.json", "response.json"]
    assert first["response.json"] == page
    assert json.loads(first["headers.json"]) == {"Content-Range": "offres 0-1/2", "accept-range": "150"}
    request = json.loads(first["request.json"])
    assert request["headers"] == {"Accept": "application/json"} and request["params"]["motsCles"] == "C++"
    assert json.loads(first["metadata.json"]) == {
        "source": "offres_api", "endpoint": json.loads(first["metadata.json"])["endpoint"], "query": "Data  Engineer",
        "range": "0-149", "status_code": 200, "content_range": "offres 0-1/2", "accept_range": "150",
        "result_count": 2, "saved_at": "2026-03-02T10:00:00.000000+00:00",
    }
    land_captures(captures_df(spark, rows), tmp_root)
    assert texts() == first


def test_every_returned_offer_is_in_bronze_or_reported_lost(spark, tmp_root):
    early, late = (datetime(2026, 3, 2, hour, tzinfo=timezone.utc) for hour in (8, 9))
    no_id = {"intitule": "no id"}
    rows = [
        capture(1, rng="all", body_text=body(offer("A"), offer("B"))),
        capture(2, saved=early, body_text=body(offer("A", v=1), offer("A", v=2), offer("C"))),
        capture(3, query="Data  ENGINEER", saved=late, body_text=body(offer("A"))),
        capture(4, rng="150-299", saved=early, body_text=body(offer("D"), offer("E"))),
        capture(5, rng="150-299", saved=late, body_text=body(offer("D"), offer(""), no_id)),
        capture(6, rng="300-449", saved=early, body_text=body(offer("F"))),
        capture(7, rng="300-449", saved=late, body_text=body()),
        capture(8, rng="450-599", body_text="{"),
    ]
    folder = lake(spark, tmp_root, [*rows, rows[0], rows[3]])
    lost = jobs.recover_lost_offers(spark, folder).collect()
    assert sorted((r.capture_id, r.offer_id, r.reason, r.elsewhere) for r in lost) == [
        (1, "A", "bad_range", True), (1, "B", "bad_range", False), (2, "C", "overwritten", False),
        (4, "D", "rejected", False), (4, "E", "overwritten", False), (5, "D", "rejected", False), (6, "F", "overwritten", False),
    ]
    assert {r.slug for r in lost} == {"data_engineer"} and all(json.loads(r.payload)["id"] == r.offer_id for r in lost)


def test_collected_offers_reach_bronze_and_the_export(spark, tmp_root):
    rows = [
        capture(1, body_text=body(offer("A", v=1), offer(""), offer("A", v=2))),
        capture(2, rng="150-299", body_text=body(offer("B"), {"intitule": "no id"})),
        capture(3, rng="300-449", body_text=body(offer("A", v=3))),
    ]
    folder = lake(spark, tmp_root, rows)
    stored = {(r.range, r.offer_id): json.loads(r.payload)["v"] for r in jobs.collect_to_bronze(spark, folder).collect()}
    assert stored == {("0-149", "A"): 1, ("300-449", "A"): 3}
    lines = jobs.export_bronze_jsonl(spark, folder).collect()
    assert sorted((str(r.search_date), r.offer_id, json.loads(r.line)["v"]) for r in lines) == [("2026-03-02", "A", 1), ("2026-03-02", "A", 3)]


def test_profile_counts_presence_nulls_and_values(spark):
    payloads = ['{"id":"a","x":1,"y":null}', '{"id":"b","x":1}', '{"id":"c","x":{"k":2}}', "{}"]
    sights = spark.createDataFrame([(p,) for p in payloads], "payload string")
    found = {r.field: (r.n_payloads, r.n_present, r.n_null, r.n_distinct) for r in Hs.profile_fields(sights).collect()}
    assert found == {"id": (4, 3, 0, 3), "x": (4, 3, 0, 2), "y": (4, 1, 1, 0)}


def test_experience_by_keyword(spark):
    offers = [offer("A", experienceLibelle="3 An(s)"), offer("B", experienceLibelle="5 An(s)"), offer("C", experienceLibelle="3 An(s)"), offer("D")]
    captures = captures_df(spark, [capture(1, body_text=body(*offers))])
    mapping = O.with_keywords(O.offer_query_map(captures), captures, "source_query")
    found = G.experience_by_keyword(mapping, O.silver_offers(captures)).collect()
    assert {r.keyword for r in found} == {"data_engineer"}
    assert {r.years: r.n_offers for r in found} == {3: 2, 5: 1, None: 1}
    assert all(abs(r.avg_years - 11 / 3) < 1e-9 for r in found)
