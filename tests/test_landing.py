import json
import os

import pytest

from offer_lake import session
from offer_lake.plans import bronze as B
from offer_lake.sources import landing as L

OFFERS = "lz00/offres_api/offres"
META = {"source": "offres_api", "endpoint": "e", "query": "data engineer", "range": "0-149",
        "status_code": 206, "content_range": "offres 0-100/478", "accept_range": "150",
        "result_count": 3, "saved_at": "2026-06-15T09:03:16.846571+00:00"}


def put(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def batch(root, rel_dir, results=None, meta=None, response_text=None, meta_text=None):
    put(root, f"{rel_dir}/response.json",
        response_text if response_text is not None else json.dumps({"resultats": results if results is not None else []}, indent=2))
    put(root, f"{rel_dir}/metadata.json", meta_text if meta_text is not None else json.dumps(meta or META, indent=2))


def test_discover_sorted_and_complete_only(spark, tmp_root):
    batch(tmp_root, f"{OFFERS}/search_date=2026-06-15/query=data_engineer/range=150-299")
    batch(tmp_root, f"{OFFERS}/search_date=2026-06-15/query=data_engineer/range=1050-1199")
    put(tmp_root, f"{OFFERS}/search_date=2026-06-16/query=data_scientist/range=0-149/response.json", "{}")
    batch(tmp_root, f"{OFFERS}/search_date=2026-06-16/query=x/range=0-149/extra")  # too deep
    batch(tmp_root, f"{OFFERS}/search_date=2026-06-16/query=y")  # too shallow
    put(tmp_root, f"{OFFERS}/search_date=2026-06-17/query=z/range=0-149/response.json", "{}")
    put(tmp_root, f"{OFFERS}/search_date=2026-06-17/query=z/range=0-149/metadata.json", "")  # empty file
    got = [(r.batch_dir.rsplit("/", 1)[1], r.ordinal) for r in L.discover_batches(spark, tmp_root).orderBy("ordinal").collect()]
    assert got == [("range=1050-1199", 1), ("range=150-299", 2)]


def test_empty_and_missing_roots(spark, tmp_root):
    assert L.discover_batches(spark, tmp_root).count() == 0
    assert L.discover_batches(spark, os.path.join(tmp_root, "nope")).count() == 0
    assert L.read_landing(spark, os.path.join(tmp_root, "nope")).count() == 0


def test_validate_reasons(spark, tmp_root):
    d = f"{OFFERS}/search_date=2026-06-15/query=q"
    batch(tmp_root, "lz00/offres_api/offres/no_date/query=q/range=0-149")
    put(tmp_root, f"{d}/range=1-1/response.json", "{}")
    batch(tmp_root, f"{d}/range=2-2", response_text="{not json")
    batch(tmp_root, f"{d}/range=3-3", response_text='{"resultats": null}')
    batch(tmp_root, f"{d}/range=4-4", results=[{"id": "a"}, {"intitule": "no id"}])
    batch(tmp_root, f"{d}/range=5-5", results=[{"id": "a"}], meta={k: v for k, v in META.items() if k != "range"})
    batch(tmp_root, f"{d}/range=6-6", results=[{"id": 5}])
    batch(tmp_root, f"{OFFERS}/search_date=2026-02-30/query=q/range=7-7", results=[{"id": "a"}])
    batch(tmp_root, f"{d}/range=8-8", results=[{"id": "a"}], meta=dict(META, saved_at="yesterday"))
    batch(tmp_root, f"{d}/range=9-9", results=[])  # valid, empty
    batch(tmp_root, f"{d}/range=10-10", results=[{"id": "a"}])  # valid
    got = {r.batch_dir.rsplit("=", 1)[1] if "range=" in r.batch_dir else r.batch_dir: r.reason
           for r in L.validate_batches(spark, tmp_root).collect()}
    assert got == {
        "0-149": "missing_search_date", "1-1": "incomplete", "2-2": "malformed_json",
        "3-3": "missing_results", "4-4": "missing_offer_id", "5-5": "missing_metadata_field",
        "6-6": "invalid_value", "7-7": "invalid_value", "8-8": "invalid_value",
    }


def test_validate_whole_json_objects_and_dates(spark, tmp_root):
    # File texts made up for the test.
    session.prepare(spark)
    d = f"{OFFERS}/search_date=2026-06-15/query=q"
    batch(tmp_root, f"{d}/range=1-1", response_text='{"resultats":[{"id":"a","x":1,"x":2}]}')  # valid
    batch(tmp_root, f"{d}/range=2-2", response_text=r'{"resultats":["{\"id\":\"STR\"}"]}')
    batch(tmp_root, f"{d}/range=3-3", response_text='{"resultats":[{"id":"a"}]} xyz')
    batch(tmp_root, f"{d}/range=4-4", results=[{"id": "a"}], meta_text=json.dumps(META) + " xyz")
    batch(tmp_root, f"{d}/range=5-5", results=[{"id": "a"}], meta=dict(META, saved_at="10:15"))
    batch(tmp_root, f"{d}/range=6-6", results=[{"id": "a"}], meta=dict(META, saved_at="2026"))
    batch(tmp_root, f"{d}/range=7-7", response_text='{"resultats":[{"id":"a"}]} , "x":1')
    batch(tmp_root, f"{d}/range=8-8", response_text="[]")
    got = {r.batch_dir.rsplit("=", 1)[1]: r.reason for r in L.validate_batches(spark, tmp_root).collect()}
    assert got == {
        "2-2": "missing_offer_id", "3-3": "malformed_json", "4-4": "malformed_json", "7-7": "malformed_json", "8-8": "missing_results",
        "5-5": "invalid_value", "6-6": "invalid_value",
    }
    assert [r.offer_id for r in L.read_landing(spark, tmp_root).collect()] == ["a"]


def test_read_landing_rows_in_order(spark, tmp_root):
    d = f"{OFFERS}/search_date=2026-06-15/query=data_engineer/range=0-100"
    batch(tmp_root, d, results=[{"id": "id1"}, {"id": "id2", "x": "é"}, {"id": "id3"}])
    rows = L.read_landing(spark, tmp_root).orderBy("position").collect()
    assert [(r.position, r.offer_id) for r in rows] == [(0, "id1"), (1, "id2"), (2, "id3")]
    r = rows[1]
    assert r.query == "data engineer" and r.range == "0-149" and str(r.search_date) == "2026-06-15"
    assert json.loads(r.payload) == {"id": "id2", "x": "é"}
    assert str(r.saved_at) == "2026-06-15 09:03:16.846571"


def test_load_bronze_idempotent_and_first_write_wins(spark, tmp_root):
    d = f"{OFFERS}/search_date=2026-06-14/query=data_engineer/range=0-149"
    batch(tmp_root, d, results=[{"id": "209NMRK", "v": 1}, {"id": "209PCPR"}, {"id": "209NMRK", "v": 2}])
    batch(tmp_root, f"{OFFERS}/search_date=2026-06-14/query=bad/range=0-149", results=[{"x": 1}])
    lake = tmp_root + "-lake"
    table = "bronze_t1.offers"
    with pytest.raises(ValueError) as error:
        B.load_bronze(spark, tmp_root, table, lake, strict=True)
    assert spark.read.parquet(str(error.value).rsplit(" ", 1)[1]).count() == 1
    assert spark.table(table).count() == 0
    rejected = B.load_bronze(spark, tmp_root, table, lake, strict=False)
    assert [r.reason for r in rejected.collect()] == ["missing_offer_id"]
    first = {r.offer_id: json.loads(r.payload) for r in spark.table(table).collect()}
    assert first == {"209NMRK": {"id": "209NMRK", "v": 1}, "209PCPR": {"id": "209PCPR"}}
    # overwrite the page: one changed, one new, one removed; reload twice
    batch(tmp_root, d, results=[{"id": "209NMRK", "v": 3}, {"id": "NEW"}])
    B.load_bronze(spark, tmp_root, table, lake, strict=False)
    B.load_bronze(spark, tmp_root, table, lake, strict=False)
    after = {r.offer_id: json.loads(r.payload) for r in spark.table(table).collect()}
    assert after == {"209NMRK": {"id": "209NMRK", "v": 1}, "209PCPR": {"id": "209PCPR"}, "NEW": {"id": "NEW"}}
    B.init_bronze(spark, table, lake)
    assert spark.table(table).count() == 3


def test_second_load_opens_only_what_changed(spark, tmp_root):
    folders = [f"{OFFERS}/search_date=2026-06-14/query=q{i}/range=0-149" for i in range(3)]
    batch(tmp_root, folders[0], results=[{"id": "a"}])
    batch(tmp_root, folders[1], results=[{"id": "b"}])
    batch(tmp_root, folders[2], results=[{"x": "no id"}])
    table, lake = "bronze_ledger.offers", tmp_root + "-lake"

    def load(**options):
        rejected = B.load_bronze(spark, tmp_root, table, lake, strict=False, **options)
        return sorted(r.offer_id for r in spark.table(table).collect()), [r.batch_dir.split("/")[-2] for r in rejected.collect()]

    assert load() == (["a", "b"], ["query=q2"])
    # New content under the old size and time: a load that opened the file would find "z".
    response = os.path.join(tmp_root, folders[0], "response.json")
    times = os.stat(response)
    with open(response, "r+") as file:
        text = file.read().replace('"a"', '"z"')
        file.seek(0)
        file.write(text)
    os.utime(response, ns=(times.st_atime_ns, times.st_mtime_ns))
    batch(tmp_root, folders[1], results=[{"id": "b"}, {"id": "c"}])
    assert load() == (["a", "b", "c"], ["query=q2"])
    with pytest.raises(ValueError):
        B.load_bronze(spark, tmp_root, table, lake)
    batch(tmp_root, folders[2], results=[{"id": "d"}])
    assert load() == (["a", "b", "c", "d"], [])
    assert load(reread=True) == (["a", "b", "c", "d", "z"], [])
    assert spark.table(f"{table}_batches").count() == 5


def test_load_of_chosen_dates(spark, tmp_root):
    for day in ("2026-06-14", "2026-06-15", "2026-06-16"):
        batch(tmp_root, f"{OFFERS}/search_date={day}/query=q/range=0-149", results=[{"id": f"of {day}"}])
    put(tmp_root, "lz00/offres_api/offres/search_date=2026-06-15/query=q/_old/response.json", "{}")
    table, lake = "bronze_dates.offers", tmp_root + "-lake"
    B.load_bronze(spark, tmp_root, table, lake, dates=["2026-06-15", "2026-06-16"])
    assert sorted(r.offer_id for r in spark.table(table).collect()) == ["of 2026-06-15", "of 2026-06-16"]
    B.load_bronze(spark, tmp_root, table, lake)
    assert spark.table(table).count() == 3
    assert [r.ordinal for r in L.discover_batches(spark, tmp_root, dates=["2026-06-14"]).collect()] == [1]


def test_conform_refuses_nulls(spark, tmp_root):
    df = spark.createDataFrame(
        [("d", 0, None, None, "q", "r", "s", None, "{}")],
        "batch_dir string, position int, offer_id string, search_date date, query string, range string, "
        "source string, saved_at timestamp, payload string",
    )
    with pytest.raises(Exception, match="offer_id"):
        B.conform_bronze(df).collect()


def test_orphan_files(spark, tmp_root):
    batch(tmp_root, f"{OFFERS}/search_date=2026-06-15/query=q/range=0-149")
    put(tmp_root, f"{OFFERS}/search_date=2026-06-15/query=q/range=0-149/headers.json", "{}")
    put(tmp_root, "lz00/offres_api/.DS_Store", "xx")
    put(tmp_root, f"{OFFERS}/search_date=2026-06-15/query=q/range=1-1/response.json", "")
    put(tmp_root, f"{OFFERS}/search_date=2026-06-15/query=q/range=2-2/metadata.json", "{}")
    put(tmp_root, f"{OFFERS}/search_date=2026-06-15/query=q/headers.json", "{}")
    got = {r.file_path.split("offres/")[-1]: (r.kind, r.size_bytes) for r in L.landing_orphan_files(spark, tmp_root).collect()}
    assert got == {
        "lz00/offres_api/.DS_Store": ("stray", 2),
        "search_date=2026-06-15/query=q/range=1-1/response.json": ("incomplete", 0),
        "search_date=2026-06-15/query=q/range=2-2/metadata.json": ("incomplete", 2),
        "search_date=2026-06-15/query=q/headers.json": ("wrong_depth", 2),
    }


def test_documents_that_disagree(spark, tmp_root):
    # Every document is made up for the test.
    session.prepare(spark)
    good = dict(META, result_count=1)
    headers = {"Content-Range": META["content_range"], "accept-range": "150"}

    def place(number, meta=good, headers=headers, request={"headers": {"Accept": "x"}}, query="data_engineer", **response):
        d = f"{OFFERS}/search_date=2026-06-15/query={query}/range={number}-{number}"
        batch(tmp_root, d, results=[{"id": "a"}], meta=meta and dict(meta, range=meta["range"] and f"{number}-{number}"), **response)
        if headers is not None:
            put(tmp_root, f"{d}/headers.json", json.dumps(headers))
        put(tmp_root, f"{d}/request.json", json.dumps(request))

    place(1)
    place(2, meta=dict(good, result_count=2), headers=None)
    place(3, headers={"accept-range": "100"})
    place(4, query="other", request={"headers": {"AUTHORIZATION": "made up"}})
    place(5, meta=dict(good, query=None, range=None), request=[])
    place(6, response_text="{} x")
    place(7, response_text="{}")
    place(8, response_text='{"resultats": null}')
    found = {}
    for row in L.consistency_audit(spark, tmp_root).collect():
        found.setdefault(int(row.batch_dir.rsplit("-", 1)[1]), set()).add(row.problem)
    assert found == {
        2: {"result_count", "unreadable_headers"}, 3: {"content_range", "accept_range"}, 4: {"query", "authorization"},
        5: {"query", "range", "unreadable_request"}, 6: {"unreadable_response"}, 7: {"result_count"}, 8: {"result_count"},
    }


def test_backfill_by_month(spark, tmp_root):
    for day, ids in (("2026-05-30", ["a", "b"]), ("2026-06-01", ["c"]), ("2026-06-02", [5]), ("2026-02-30", ["d"])):
        batch(tmp_root, f"{OFFERS}/search_date={day}/query=q/range=0-149", results=[{"id": i} for i in ids])
    table, places = "bronze_months.offers", (tmp_root + "-lake", tmp_root + "-rejected")
    runs = B.backfill_by_month(spark, tmp_root, table, *places).collect()
    assert [(str(r.month), *r[1:]) for r in runs] == [("2026-06-01", 2, 1, 1, 1), ("2026-05-01", 1, 0, 2, 3)]
    assert [r.n_rows for r in B.backfill_by_month(spark, tmp_root, table, *places).collect()] == [0, 0]
    assert [r.reason for r in spark.read.parquet(places[1]).collect()] == ["invalid_value"]
