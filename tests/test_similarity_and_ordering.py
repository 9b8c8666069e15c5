import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from offer_lake.operators.ordering import previous_in_group, rank_within
from offer_lake.sources import tables as T


def test_rank_and_lag_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.4 else f"g{rnd.randint(0, 20)}", i, rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    w = Window.partitionBy("g").orderBy("id")
    expected = df.select("g", "id", (F.row_number().over(w) - 1).alias("rank"), F.lag("v").over(w).alias("prev"))
    got = rank_within(df, ["g"], ["id"]).join(previous_in_group(df, ["g"], ["id"], "v", "prev"), ["g", "id", "v"])
    got = got.select("g", "id", "rank", "prev")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def _all_pairs(sh):
    ids = sorted(sh)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            yield a, b, len(sh[a] & sh[b]) / len(sh[a] | sh[b])
