"""A stored inverted index of the words of offers, which grows by runs.

``words`` has a row for each offer and distinct word of its title and
description, in folders by a hash of the word, so that a search reads only
the folders of its own words.  ``offers`` says which run wrote an offer's
current words.  A later run adds the words of new and changed offers; older
rows of these offers no longer count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.operators.search import answer_searches, offer_words, search_words

#: Folders that words are dealt to.
SHARDS = 64


def _shard(token: str) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(SHARDS)).cast("int")


def update_index(silver: DataFrame, path: str) -> int:
    """Bring the index at ``path`` up to date with the titles and descriptions of ``silver``; returns the offers indexed."""
    spark = silver.sparkSession
    session.ensure_checkpoint_dir(spark)
    texts = silver.select("offer_id", "title", "description", F.xxhash64("title", "description").alias("version"))
    run = 0
    if session.exists(spark, f"{path}/offers"):
        run = spark.read.parquet(f"{path}/words").agg(F.max("run")).first()[0] + 1
        texts = texts.join(indexed_offers(spark, path), ["offer_id", "version"], "left_anti")
    texts = texts.checkpoint()
    count = texts.count()
    if count or not run:
        entries = offer_words(texts).select("token", F.col("doc_id").alias("offer_id"), F.lit(run).alias("run"), _shard("token").alias("shard"))
        entries.hint("rebalance", "shard").write.mode("append").partitionBy("run", "shard").parquet(f"{path}/words")
        # Last: words of a run that was stopped are superseded by the next one.
        texts.select("offer_id", "version", F.lit(run).alias("run")).write.mode("append").parquet(f"{path}/offers")
    return count


def indexed_offers(spark: SparkSession, path: str) -> DataFrame:
    """(offer_id, version, run): the newest words of every offer."""
    stored = spark.read.parquet(f"{path}/offers")
    return stored.groupBy("offer_id").agg(F.max_by("version", "run").alias("version"), F.max("run").alias("run"))


def search_index(spark: SparkSession, path: str, searches: DataFrame) -> DataFrame:
    """Answer ``searches`` (query, range) from the index alone, as :func:`answer_searches` does."""
    tokens = search_words(searches).select(F.explode("words").alias("token"))
    return answer_searches(read_words(spark, path, tokens), searches)


def read_words(spark: SparkSession, path: str, tokens: DataFrame) -> DataFrame:
    """(doc_id, token): the offers that hold each of ``tokens`` (token)."""
    wanted = tokens.select("token", _shard("token").alias("shard")).distinct()
    shards = [row.shard for row in wanted.select("shard").distinct().collect()]
    entries = spark.read.parquet(f"{path}/words").where(F.col("shard").isin(shards)).join(wanted, ["shard", "token"], "left_semi")
    later = spark.read.parquet(f"{path}/offers").where("run > 0").groupBy("offer_id").agg(F.max("run").alias("latest"))
    current = entries.join(later, "offer_id", "left").where("latest is null or run = latest")
    return current.select(F.col("offer_id").alias("doc_id"), "token")
