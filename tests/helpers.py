"""Builders of small capture tables for tests; every value is made up."""

import json
from datetime import date, datetime, timezone

CAPTURE_DDL = (
    "capture_id bigint, query string, range string, search_date date, saved_at timestamp, "
    "method string, url string, request_headers array<struct<name:string,value:string>>, "
    "status_code int, response_headers array<struct<name:string,value:string>>, body string"
)


def offer(oid, updated="2026-03-02T10:00:00.000Z", **fields):
    o = {"id": oid, "intitule": f"Data engineer {oid}", "dateActualisation": updated}
    o.update(fields)
    return o


def body(*offers, extra=None):
    doc = {"resultats": list(offers), "filtresPossibles": []}
    if extra:
        doc.update(extra)
    return json.dumps(doc, ensure_ascii=False)


def capture(cid, query="data engineer", rng="0-149", day=date(2026, 3, 2), saved=None, status=200,
            body_text=None, response_headers=None, request_headers=None, url=None):
    saved = saved or datetime(2026, 3, 2, 10, 0, tzinfo=timezone.utc)
    return (
        cid, query, rng, day, saved, "GET",
        url or f"https://api.jobsearch.example/v2/offres/search?motsCles={query}&range={rng}",
        request_headers or [{"name": "Authorization", "value": "Bearer made-up-token"}],
        status, response_headers or [{"name": "content-range", "value": "offres 0-1/2"}], body_text,
    )


def captures_df(spark, rows):
    return spark.createDataFrame(rows, CAPTURE_DDL)
