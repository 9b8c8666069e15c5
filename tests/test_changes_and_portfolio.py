"""Field changes and keyword choice on small captures; every value is made up."""

from datetime import datetime, timezone

from offer_lake import session
from offer_lake.operators import gold as G
from offer_lake.operators import history as Hs
from offer_lake.operators import offers as O
from tests.helpers import body, capture, captures_df, offer

MAY, JUNE = "2026-05-01T08:00:00Z", "2026-06-01T08:00:00Z"


def test_changes_between_versions(spark):
    session.prepare(spark)
    early, late = (datetime(2026, 6, day, tzinfo=timezone.utc) for day in (1, 2))
    old = offer("a", MAY, romeCode="M1", lieu={"x": 1, "y": [1, 2]}, gone=None, same=1)
    stale = offer("a", JUNE, romeCode="M9")
    new = '{"resultats":[{"id":"a","intitule":"other","intitule":"Data engineer \\u0061","same": 1,"dateActualisation":"%s",' \
          '"romeCode":"M2","lieu":{"y":[2,1],"x":1},"fresh":null}]}' % JUNE
    rows = [
        capture(1, saved=early, body_text=body(old, offer("b", MAY))), capture(2, saved=early, body_text=body(stale)),
        capture(3, saved=late, body_text=new), capture(3, saved=late, body_text=new),
    ]
    found = Hs.offer_field_changes(O.sightings(captures_df(spark, rows))).collect()
    assert {(r.offer_id, r.valid_from.month) for r in found} == {("a", 6)}
    assert {r.field: (r.change, r.old_value, r.new_value) for r in found} == {
        "romeCode": ("changed", '"M1"', '"M2"'), "lieu": ("changed", '{"x":1,"y":[1,2]}', '{"x":1,"y":[2,1]}'),
        "gone": ("removed", "null", None), "fresh": ("added", None, "null"),
    }


def test_portfolio_takes_what_adds_most(spark):
    # r: relevant offers, o: others.
    returned = {"a": "r1 r2 r3 o1", "b": "r3 r4 o2 o3", "c": "r4 r5 o4", "d": "r1 r2 r3", "e": "o5", "f": "r5"}
    pairs = [(k, offer_id) for k, ids in returned.items() for offer_id in ids.split()]
    mapping = spark.createDataFrame(pairs * 2, "keyword string, offer_id string")
    silver = spark.createDataFrame([(i, None, "M1" if i[0] == "r" else "X") for i in {i for _, i in pairs}], "offer_id string, title string, rome_code string")
    keywords = spark.createDataFrame([(1, "data")], "keyword_id long, keyword string")
    codes = spark.createDataFrame([("M1", "", True), ("X", "", False)], "rome_code string, label string, is_target boolean")
    chosen = G.keyword_portfolio(mapping, silver, keywords, codes).collect()
    assert [tuple(r) for r in chosen] == [(1, "d", 3, 0, 0.6), (2, "c", 2, 1, 1.0)]
    assert G.keyword_portfolio(mapping, silver, keywords, codes.where("not is_target")).count() == 0
