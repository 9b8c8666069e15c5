from datetime import date

from offer_lake.operators import call_plan
from offer_lake.operators import captures as C
from tests.helpers import body, capture, captures_df, offer


def test_landing_partitions_collisions(spark):
    rows = [
        capture(1, query="C++"), capture(2, query="C#"), capture(3, query="data & ml"),
        capture(4, query="!!!"), capture(5, query="data engineer", rng="0_149"),
        capture(5, query="data engineer", rng="0_149"),
    ]
    got = {r.capture_id: r for r in C.landing_partitions(captures_df(spark, rows)).collect()}
    assert len(got) == 5
    assert got[1].batch_dir == "offres_api/offres/search_date=2026-03-02/query=c/range=0-149"
    assert got[1].n_same_dir == 2 and got[2].n_same_dir == 2
    assert got[3].slug == "data__ml" and got[4].slug == ""
    assert got[5].batch_dir is None and got[5].n_same_dir is None


def test_capture_metadata_result_count(spark):
    rows = [
        capture(1, body_text=body(offer("A"), offer("B"))),
        capture(2, body_text='{"filtresPossibles": []}'),
        capture(3, body_text='{"resultats": null}'),
        capture(4, body_text='{"resultats": [1,'),
        capture(5, body_text=None, status=204),
        capture(6, body_text='{"resultats": [{"id": "A"}]} , "x": 1'),
        capture(7, body_text='{"resultats": [{"id": "A"}]}], [{"resultats": []}'),
    ]
    got = {r.capture_id: r.result_count for r in C.capture_metadata(captures_df(spark, rows)).collect()}
    assert got == {1: 2, 2: 0, 3: None, 4: None, 5: None, 6: None, 7: None}


def test_request_audit_drops_authorization(spark):
    # Made-up headers; the bearer tokens are fake.
    hdrs = [{"name": "AUTHORIZATION", "value": "Bearer x1"}, {"name": "accept", "value": "json"}]
    rows = [capture(1, request_headers=hdrs, url="https://x/s?motsCles=data%20engineer&range=0-149&range=1-2")]
    r = C.request_audit(captures_df(spark, rows)).first()
    assert r.headers == {"accept": "json"}
    assert r.params == {"motsCles": "data engineer", "range": "0-149"}
    assert "Bearer" not in str(r)


def test_plan_pages_496(spark):
    hdr = [{"name": "Content-Range", "value": "offres 0-149/496"}]
    rows = [
        capture(1, rng="0-149", response_headers=hdr),
        capture(2, rng="150-299", response_headers=hdr, status=429),
        capture(3, query="x", rng="0-149", response_headers=[{"name": "content-range", "value": "0-100"}]),
    ]
    pages = C.plan_pages(captures_df(spark, rows)).orderBy("page_start").collect()
    assert [(p.range, p.landed) for p in pages] == [
        ("0-149", True), ("150-299", False), ("300-449", False), ("450-495", False)
    ]
    done = C.daily_capture_completeness(captures_df(spark, rows)).collect()
    assert [(d.pages_needed, d.pages_landed, d.complete, d.total) for d in done] == [(4, 1, False, 496)]


def test_a_page_is_landed_when_one_capture_covers_it(spark):
    def planned(total, *ranges, **limits):
        hdr = [{"name": "content-range", "value": f"offres 0-0/{total}"}]
        rows = [capture(i, rng=rng, response_headers=hdr) for i, rng in enumerate(ranges)]
        return {p.range: p.landed for p in C.plan_pages(captures_df(spark, rows), **limits).collect()}

    assert planned(12, "0-149") == {"0-11": True}
    assert planned(400, "0-100", "101-149", "100-320") == {"0-149": False, "150-299": True, "300-399": False}
    assert planned(400, "0-99999999999999999999", "0_9", "200-100") == {"0-149": True, "150-299": True, "300-399": True}
    assert planned(400, "150-299", max_pages=2) == {"0-149": False, "150-299": True}
    assert planned(100, "", max_pages=2) == {"0-99": False}
    assert planned(0, "0-149") == planned(400, "0-149", max_pages=0) == {}


def test_next_day_calls_start_with_the_pages_that_bring_new_offers(spark):
    def found(cid, query, rng, total, *ids):
        return capture(cid, query=query, rng=rng, response_headers=[{"name": "content-range", "value": f"offres 0-0/{total}"}],
                       body_text=body(*map(offer, ids)))

    rows = [found(1, "a", "0-149", 300, "x", "y"), found(2, "a", "0-149", 300, "x", "z"), found(3, "a", "150-299", 300, "y"), found(4, "b", "0-9", 200, "x")]
    plan = call_plan.next_day_call_plan(captures_df(spark, [*rows, rows[0]]))
    assert [tuple(r)[1:] for r in plan.orderBy("call_no").collect()] == [
        ("a", "0-149", 0, 2, 3, 1.5, 1), ("a", "150-299", 150, 1, 0, 0.0, 2), ("b", "0-149", 0, 1, 0, 0.0, 3), ("b", "150-199", 150, 0, 0, 0.0, 4),
    ]
    short = call_plan.next_day_call_plan(captures_df(spark, rows), max_pages=1, max_calls=2).orderBy("call_no").collect()
    assert [(r.slug, r.range, str(r.search_date)) for r in short] == [("a", "0-149", "2026-03-03"), ("b", "0-149", "2026-03-03")]


def test_total_drift_matches_window(spark):
    rows = []
    for i in range(40):
        total = 100 + (i * 7) % 13
        hdr = [{"name": "content-range", "value": f"offres 0-149/{total}"}]
        q = "data engineer" if i % 4 else "ml engineer"
        rows.append(capture(i, query=q, response_headers=hdr, day=date(2026, 3, 2)))
    df = captures_df(spark, rows)
    got = {r.capture_id: r.prev_total for r in C.total_drift(df).collect()}
    by_q = {}
    for r in sorted(rows, key=lambda r: (r[4], r[0])):
        by_q.setdefault(r[1], []).append(r)
    expected = {}
    for lst in by_q.values():
        prev = None
        for r in lst:
            expected[r[0]] = prev
            prev = int(r[9][0]["value"].split("/")[1])
    assert got == expected


def test_page_overwrite_diff(spark):
    from datetime import datetime, timezone
    t1 = datetime(2026, 3, 2, 9, tzinfo=timezone.utc)
    t2 = datetime(2026, 3, 2, 10, tzinfo=timezone.utc)
    rows = [
        capture(1, saved=t1, body_text=body(offer("A"), offer("B"), offer("C"))),
        capture(2, saved=t2, body_text=body(offer("A"), offer("C", intitule="changed"), offer("D"))),
    ]
    got = sorted((r.offer_id, r.change) for r in C.page_overwrite_diff(captures_df(spark, rows)).collect())
    assert got == [("B", "removed"), ("C", "changed"), ("D", "added")]


def test_duplicate_ids_within_page(spark):
    rows = [capture(1, body_text=body(offer("A"), offer("A"), offer("B"), offer("B", intitule="x"), offer("C")))] * 2
    got = sorted(tuple(r) for r in C.duplicate_ids_within_page(captures_df(spark, rows)).collect())
    assert got == [(1, "A", 2, True), (1, "B", 2, False)]
