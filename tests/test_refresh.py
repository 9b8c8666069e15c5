"""Refreshing the lake from an earlier zone and new captures; every value is made up."""

import os
from datetime import date, datetime, timezone

from offer_lake import session
from offer_lake.plans.refresh import Lake, refresh_lake
from offer_lake.plans.search_index import search_index
from tests.helpers import body, capture, captures_df, offer
from tests.test_landing import OFFERS, batch

PAID = {"romeCode": "M1", "salaire": {"libelle": "Annuel de 40000 Euros à 50000 Euros sur 12 mois"}}


def stored_files(root):
    return sorted(os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.startswith("part-"))


def test_refresh_adds_only_what_is_new(spark, tmp_root):
    session.prepare(spark)
    batch(tmp_root, f"{OFFERS}/search_date=2026-06-03/query=q/range=0-149", results=[offer("a", romeCode="OLD"), offer("b"), {"id": ""}])
    batch(tmp_root, f"{OFFERS}/search_date=2026-06-03/query=bad/range=0-149", results=[{"x": 1}])
    saved = datetime(2026, 6, 9, tzinfo=timezone.utc)
    found = capture(1, day=date(2026, 6, 9), saved=saved, body_text=body(offer("a", "2026-06-08T00:00:00Z", **PAID), offer("c", **PAID)))
    lake = Lake("bronze_refresh.offers", tmp_root + "-lake")

    def run(*rows):
        return {(str(r.week_start), r.rome_code): tuple(r[2:]) for r in refresh_lake(captures_df(spark, rows), tmp_root, lake).collect()}

    first = run(found)
    assert first == {
        ("2026-06-01", "M1"): (1, 1, 1, 45000.0), ("2026-06-01", None): (1, 1, 0, None), ("2026-06-08", "M1"): (2, 1, 2, 45000.0),
    }
    files = stored_files(lake.folder)
    assert run(found) == first and stored_files(lake.folder) == files
    later = capture(2, day=date(2026, 6, 10), saved=saved, body_text=body(offer("b", "2026-06-09T00:00:00Z", romeCode="M2")))
    changed = run(found, later)
    searches = spark.createDataFrame([("ENGINEER b", "0-9"), ("data", "0-9")], "query string, range string")
    assert sorted((r.query, r.offer_id) for r in search_index(spark, lake.path("search_index"), searches).collect()) == [
        ("ENGINEER b", "b"), ("data", "a"), ("data", "b"), ("data", "c"),
    ]
    assert changed[("2026-06-01", "M2")] == (1, 1, 0, None) and ("2026-06-01", None) not in changed
    assert set(files) < set(stored_files(lake.folder))
