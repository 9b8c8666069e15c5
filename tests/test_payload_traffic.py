"""How payloads travel while they are written, read and loaded."""

import os

import pyarrow as pa

from offer_lake import session
from offer_lake.plans import bronze as B
from offer_lake.plans import landing_writer as LW
from offer_lake.plans.recovery import lost_sightings
from offer_lake.sources import landing as L
from tests.helpers import body, capture, captures_df, offer


def test_python_gets_long_texts_a_few_at_a_time(spark):
    session.prepare(spark)
    texts = spark.range(0, 40, 1, 1).selectExpr("repeat('x', 1000000) as text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    found = [row.n for row in texts.mapInArrow(sizes, "n long").collect()]
    assert sum(found) == 40 and max(found) <= 10


def test_reading_batches_shuffles_no_text(spark, tmp_root):
    session.prepare(spark)
    LW.land_captures(captures_df(spark, [capture(1, body_text=body(offer("A"), offer("A", intitule="again"), offer("B")))]), tmp_root + "/z")
    checked = L.checked_batches(spark, tmp_root)
    rows = L.first_offer_rows(checked)
    assert sorted((r.offer_id, r.position) for r in rows.collect()) == [("A", 0), ("B", 2)]
    exchanges = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate" in line]
    assert exchanges and not any("content" in line or "response" in line for line in exchanges)


def test_first_load_of_a_day_finds_new_keys_without_repeats(spark, tmp_root):
    rows = LW.bronze_rows(LW.winners(captures_df(spark, [capture(1, body_text=body(offer("A"), offer("A", intitule="again"), offer("B")))])))
    table = f"traffic_{os.path.basename(tmp_root).replace('-', '_')}.offers"
    B.init_bronze(spark, table, tmp_root)
    for _ in range(2):
        B.append_unique(spark, rows, table, rows)
    assert sorted(r.offer_id for r in spark.table(table).collect()) == ["A", "B"]


def stored_bytes(folder):
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def test_loading_keeps_no_second_copy_of_the_texts(spark, tmp_root):
    session.prepare(spark)
    day = [capture(i, query=f"q{i}", body_text=body(offer(f"A{i}", description="long text " * 50_000))) for i in range(4)]
    LW.land_captures(captures_df(spark, day), tmp_root + "/z")
    kept = session.ensure_checkpoint_dir(spark).removeprefix("file:")
    before = stored_bytes(kept)
    table = f"copies_{os.path.basename(tmp_root).replace('-', '_')}.offers"
    assert B.load_bronze(spark, tmp_root, table, tmp_root + "-lake").isEmpty()
    assert sorted(r.offer_id for r in spark.table(table).collect()) == ["A0", "A1", "A2", "A3"]
    assert stored_bytes(kept) - before < 500_000
    dates = os.path.join(tmp_root + "-lake", table.split(".")[0] + ".db", "offers")
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(dates) for name in names) == 1


def test_export_writes_rows_where_they_are_read(spark, tmp_root):
    bronze = spark.range(0, 4, 1, 2).selectExpr("concat('{\"id\":\"', id, '\"}') as payload", "date'2026-06-01' as search_date")
    for _ in range(2):
        B.export_bronze_jsonl(bronze, tmp_root + "/export")
    assert sorted(r.offer_id for r in B.read_export(spark, tmp_root + "/export").collect()) == ["0", "1", "2", "3"]
    assert sum(name.startswith("part-") for name in os.listdir(tmp_root + "/export/search_date=2026-06-01")) == 2


def test_payloads_are_fetched_for_lost_sightings_only(spark, tmp_root):
    session.prepare(spark)
    page = captures_df(spark, [capture(1, body_text=body(offer("A"), offer("B"), offer("B", intitule="again")))])
    landed = LW.land_captures(page, tmp_root)
    bronze = LW.bronze_rows(LW.winners(page)).where("offer_id = 'A'").withColumnRenamed("batch_dir", "raw_directory_path")
    lost = lost_sightings(page.union(page), landed, bronze)
    assert [(r.offer_id, r.reason, "again" in r.payload) for r in lost.collect()] == [("B", "rejected", False)]
    plan = lost._jdf.queryExecution().optimizedPlan().toString().split("\n")
    grouped = next(i for i, line in enumerate(plan) if "min_by" in line)
    assert "Join LeftSemi" in "".join(plan[grouped:])
