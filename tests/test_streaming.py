import os

from pyspark.sql import functions as F

from offer_lake.operators import captures as C
from offer_lake.sources import tables as T
from offer_lake.functions.text import slug
from offer_lake.streaming import captures as SC
from tests.helpers import body, capture, captures_df, offer


def _split(spark, sf001, folder, pieces):
    caps = T.captures(spark, sf001).withColumn("_k", F.monotonically_increasing_id())
    keys = sorted(r._k for r in caps.select("_k").collect())
    bounds = [keys[len(keys) * i // pieces] for i in range(pieces)] + [keys[-1] + 1]
    for i in range(pieces):
        part = caps.where((F.col("_k") >= bounds[i]) & (F.col("_k") < bounds[i + 1])).drop("_k")
        yield part, os.path.join(folder, f"piece={i:03d}")


def test_hourly_counts_survive_restart(spark, sf001, tmp_root):
    src = os.path.join(tmp_root, "src")
    parts = list(_split(spark, sf001, src, 4))
    for i, (part, path) in enumerate(parts):
        part.coalesce(1).write.parquet(path)
        if i in (1, 3):
            q = SC.run_hourly_capture_counts(
                SC.read_capture_stream(spark, src, files_per_batch=1),
                os.path.join(tmp_root, "out"), os.path.join(tmp_root, "ckpt"),
            )
            q.awaitTermination()
    got = spark.read.parquet(os.path.join(tmp_root, "out"))
    meta = C.capture_metadata(T.captures(spark, sf001)).select(
        slug("query").alias("keyword"), F.date_trunc("hour", "saved_at").alias("window_start"),
        F.coalesce("result_count", F.lit(0)).alias("n"),
    )
    expected = meta.groupBy("keyword", "window_start").agg(
        F.count("*").alias("n_captures"), F.sum("n").cast("bigint").alias("n_offers")
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_first_sightings_equal_batch_after_restart(spark, sf001, tmp_root):
    from offer_lake.operators import offers as O

    src = os.path.join(tmp_root, "src")
    out, ckpt = os.path.join(tmp_root, "first"), os.path.join(tmp_root, "first_ckpt")
    parts = list(_split(spark, sf001, src, 4))
    # feed the later pieces first so that earlier sightings arrive late
    for i, (part, path) in enumerate(reversed(parts)):
        part.coalesce(1).write.parquet(path.replace("piece=", f"arrival={i:03d}-piece="))
        if i in (1, 3):
            SC.run_first_sightings(SC.read_capture_stream(spark, src, files_per_batch=1), out, ckpt).awaitTermination()
    announced = spark.read.parquet(out).where("not late")
    assert announced.count() == announced.select("offer_id").distinct().count()
    got = SC.read_first_sightings(spark, out)
    s = O.sightings(T.captures(spark, sf001))
    expected = s.groupBy("offer_id").agg(F.min(F.struct("saved_at", "capture_id", "query")).alias("b")).select(
        "offer_id", F.col("b.saved_at").alias("first_saved_at"), F.col("b.capture_id").alias("first_capture_id"),
        F.col("b.query").alias("first_query"),
    )
    assert got.count() == got.select("offer_id").distinct().count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_captures_reach_bronze_once_across_a_restart(spark, tmp_root):
    # Captures made up for the test: the second part repeats a capture and holds a page without an id.
    page = capture(1, body_text=body(offer("A"), offer("B")))
    parts = [
        [page, capture(2, rng="150-299", body_text=body(offer("C")))],
        [page, capture(3, rng="300-449", body_text=body(offer("A"), offer("D"))),
         capture(4, rng="450-599", body_text=body({"intitule": "no id"}, offer("E")))],
    ]
    src, table = os.path.join(tmp_root, "src"), "stream_restart.offers"
    for i, rows in enumerate(parts):
        captures_df(spark, rows).write.parquet(os.path.join(src, f"piece={i}"))
        SC.run_captures_to_bronze(
            SC.read_capture_stream(spark, src), os.path.join(tmp_root, "landing"), table,
            os.path.join(tmp_root, "lake"), os.path.join(tmp_root, "ckpt"),
        ).awaitTermination()
    got = sorted((r.raw_directory_path.rsplit("range=", 1)[1], r.offer_id) for r in spark.table(table).collect())
    assert got == [("0-149", "A"), ("0-149", "B"), ("150-299", "C"), ("300-449", "A"), ("300-449", "D")]
