import os

from pyspark.sql import functions as F

from offer_lake import jobs
from offer_lake.operators import gold as G
from offer_lake.sources import tables as T


def test_salary_model_not_worse_than_code_means(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    pred = {r.offer_id: r for r in jobs.salary_model(spark, folder).collect()}
    silver = jobs._silver(spark, folder)
    labels = sorted(
        (r.offer_id, r.rome_code, r.midpoint)
        for r in G.annual_pay(silver).join(silver.select("offer_id", "rome_code"), "offer_id").collect()
    )
    cut = int(0.8 * len(labels))
    train, test = labels[:cut], labels[cut:]
    sums = {}
    for _, code, mid in train:
        s = sums.setdefault(code, [0.0, 0])
        s[0] += mid
        s[1] += 1
    overall = sum(m for _, _, m in train) / len(train)
    base = sum(abs((sums[c][0] / sums[c][1] if c in sums else overall) - m) for _, c, m in test) / len(test)
    model = sum(abs(pred[o].predicted - m) for o, _, m in test) / len(test)
    assert model <= base + 1e-6
    assert all(r.predicted > 0 for r in pred.values())
    assert sum(r.labelled for r in pred.values()) == len(labels)


def test_topic_shares_sum_to_one(spark, sf001):
    out = jobs.description_topic_clusters(spark, sf001)
    sums = out.groupBy("keyword").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
    assert all(len(r.top_terms) > 0 for r in out.collect())
