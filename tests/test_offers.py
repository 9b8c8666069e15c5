import glob
import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.operators import offers as O
from offer_lake.operators.captures import capture_metadata
from offer_lake.sources import tables as T
from tests.helpers import body, capture, captures_df, offer


def ts(h, day=2):
    return datetime(2026, 3, day, h, 0, tzinfo=timezone.utc)


def test_sightings_rules(spark):
    rows = [
        # a capture and its exact copy; id A repeated inside the page
        capture(1, body_text=body(offer("A"), offer("B"), offer("A", intitule="second"))),
        capture(1, body_text=body(offer("A"), offer("B"), offer("A", intitule="second"))),
        # an element without id, a numeric id, a null id, an empty id and a string element
        capture(2, body_text=body({"intitule": "no id"}, {"id": 7}, {"id": None}, {"id": ""}, "text", offer("C"))),
        capture(3, body_text='{"resultats": null}'),
        capture(4, body_text='{"resultats": [{"id": "D"}'),  # truncated
        capture(5, body_text=None, status=204),
        capture(6, body_text='{"filtresPossibles": []}'),
    ]
    s = O.sightings(captures_df(spark, rows))
    got = sorted((r.capture_id, r.offer_id, r.position) for r in s.collect())
    assert got == [(1, "A", 0), (1, "B", 1), (2, "C", 5)]
    payload = s.where("offer_id = 'A'").first().payload
    assert '"intitule":"Data engineer A"' in payload


def test_silver_keeps_newest_version(spark):
    rows = [
        capture(1, saved=ts(9), body_text=body(offer("A", "2026-03-01T00:00:00.000Z", intitule="old"))),
        capture(2, saved=ts(8), body_text=body(offer("A", "2026-03-02T00:00:00.000Z", intitule="  new  "))),
        capture(3, saved=ts(10), body_text=body(offer("A", "not a date", intitule="undated"))),
        # same update time: later saved_at wins; then smaller capture id
        capture(4, saved=ts(7), body_text=body(offer("B", intitule="b4"))),
        capture(5, saved=ts(11), body_text=body(offer("B", intitule="b5"))),
        capture(7, saved=ts(12), body_text=body(offer("C", intitule="c7"))),
        capture(6, saved=ts(12), body_text=body(offer("C", intitule="c6"))),
    ]
    silver = O.silver_offers(captures_df(spark, rows))
    got = {r.offer_id: r for r in silver.collect()}
    assert got["A"].title == "new"
    assert got["A"].n_sightings == 3
    assert got["A"].first_seen == datetime(2026, 3, 2, 8, 0)
    assert got["A"].last_seen == datetime(2026, 3, 2, 10, 0)
    assert got["B"].title == "b5"
    assert got["C"].title == "c6"


def test_typed_fields_cleaning(spark):
    o = offer(
        "A", nombrePostes="3", alternance=True, lieuTravail={"codePostal": " 75001 ", "latitude": 48.8},
        entreprise={}, salaire={"libelle": "   "}, competences=[{"libelle": "SQL"}, {"code": " 1 ", "libelle": "Python"}],
        dateCreation="garbage", typeContrat="",
    )
    t = O.type_offers(captures_df(spark, [capture(1, body_text=body(o))])).first()
    assert t.nombrePostes == 3 and t.alternance is True
    assert t.lieuTravail.codePostal == "75001" and t.lieuTravail.latitude == 48.8
    assert t.entreprise.nom is None
    assert t.salaire.libelle is None
    assert [(c.code, c.libelle) for c in t.competences] == [(None, "SQL"), ("1", "Python")]
    assert t.dateCreation is None and t.typeContrat is None


def test_silver_ids_equal_sighted_ids_and_partitioning(spark, sf001):
    caps = T.captures(spark, sf001)
    silver_ids = {r.offer_id for r in O.silver_offers(caps).select("offer_id").collect()}
    sighted = {r.offer_id for r in O.sightings(caps).select("offer_id").distinct().collect()}
    assert silver_ids == sighted
    one = O.silver_offers(caps.coalesce(1)).select("offer_id", "title", "capture_id", "n_sightings")
    many = O.silver_offers(caps.repartition(7)).select("offer_id", "title", "capture_id", "n_sightings")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_offer_query_map_keeps_query_spelling(spark):
    rows = [
        capture(1, query="data engineer", body_text=body(offer("A"))),
        capture(2, query="Data Engineer", body_text=body(offer("A"), offer("A"))),
        capture(2, query="Data Engineer", body_text=body(offer("A"), offer("A"))),
    ]
    m = O.offer_query_map(captures_df(spark, rows))
    assert sorted(r.source_query for r in m.collect()) == ["Data Engineer", "data engineer"]
    assert F is not None


def test_version_history_merge_equals_full_history(spark, sf001, tmp_root):
    from offer_lake.operators import history as Hs
    from offer_lake.plans import silver as Sv

    caps = T.captures(spark, sf001)
    early = caps.where(F.col("search_date") < "2026-05-01")
    late = caps.where(F.col("search_date") >= "2026-05-01")
    path = f"{tmp_root}/history"
    Sv.merge_version_history(spark, path, Hs.offer_versions(O.sightings(early)))
    merged = Sv.merge_version_history(spark, path, Hs.offer_versions(O.sightings(late)))
    full = Hs.offer_version_history(O.sightings(caps)).select(*merged.columns)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_silver_upsert_equals_full_silver(spark, sf001, tmp_root):
    from offer_lake.plans import silver as Sv

    caps = T.captures(spark, sf001)
    path = f"{tmp_root}/silver"
    Sv.write_table(O.silver_offers(caps.where(F.col("search_date") < "2026-05-01")), path)
    cols = ["offer_id", "title", "date_updated", "first_seen", "last_seen", "n_sightings", "capture_id"]
    merged = Sv.upsert_silver(spark, path, caps.where(F.col("search_date") >= "2026-05-01")).select(*cols)
    full = O.silver_offers(caps).select(*cols)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    runs = spark.read.parquet(f"{path}/_runs").collect()
    assert len(runs) == 1 and runs[0].n_inserted + runs[0].n_updated > 0
    Sv.compact(spark, path, f"{tmp_root}/compacted")
    assert merged.exceptAll(Sv.read_table(spark, f"{tmp_root}/compacted").select(*cols)).count() == 0


def test_upsert_of_one_offer_leaves_stored_files_alone(spark, tmp_root):
    from offer_lake.plans import silver as Sv

    path = f"{tmp_root}/silver"
    first = capture(1, body_text=body(*[offer(f"O{i}") for i in range(20)]))
    Sv.write_table(O.silver_offers(captures_df(spark, [first])), path)
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/run=*/*.parquet")}
    changed = capture(2, body_text=body(offer("O3", updated="2026-03-09T10:00:00.000Z", intitule="changed")))
    merged = Sv.upsert_silver(spark, path, captures_df(spark, [changed]))
    assert {f: os.stat(f).st_mtime_ns for f in files} == files
    added = spark.read.parquet(path).where("run = 1").collect()
    assert [(r.offer_id, r.title, r.n_sightings) for r in added] == [("O3", "changed", 2)]
    assert merged.count() == 20 and [r.title for r in merged.where("offer_id = 'O3'").collect()] == ["changed"]


def test_offer_with_a_repeated_key_is_sighted(spark):
    session.prepare(spark)
    text = '{"resultats":[{"id":"DUP","x":1,"x":2},{"id":"B"}]}'  # made up for the test
    found = O.sightings(captures_df(spark, [capture(1, body_text=text)])).collect()
    assert sorted(r.offer_id for r in found) == ["B", "DUP"]


def test_only_objects_of_whole_bodies_are_offers(spark):
    # Bodies made up for the test: a JSON string that looks like an offer, and text after the object.
    rows = [
        capture(1, body_text=r'{"resultats":["{\"id\":\"STR\"}",3,null,[1],{"id":"A"}]}'),
        capture(2, body_text='{"resultats":[{"id":"B"}]} xyz'),
        capture(3, body_text='{"resultats":[{"id":"C"}]}} '),
        capture(4, body_text=' {"resultats":[{"id":"D"}]}\n'),
        capture(5, body_text='{"resultats":[{"id":"E"}]} , "x":1'),
        capture(6, body_text='{"resultats":[{"id":"F"}]}],[{"resultats":[]}'),
        capture(7, body_text=r'{"resultats":["\u007b\"id\":\"STR\"}",[{"id":"LIST"}],{"id":"G","contact":{"nom":"{x"}}]}'),
        capture(8, body_text="{'resultats':[{'id':'H'}]}"),
    ]
    caps = captures_df(spark, rows)
    assert sorted((r.offer_id, r.position) for r in O.sightings(caps).collect()) == [("A", 4), ("D", 0), ("G", 2)]
    counts = {r.capture_id: r.result_count for r in capture_metadata(caps).collect()}
    assert counts == {1: 5, 2: None, 3: None, 4: 1, 5: None, 6: None, 7: 3, 8: None}


def test_only_texts_with_a_date_are_instants(spark):
    rows = [("10:15",), ("2026",), ("2026-03-02T10:15:00.000Z",), ("soon",)]
    found = spark.createDataFrame(rows, "t string").select(O.instant(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.ok for r in found] == [False, False, True, False]
