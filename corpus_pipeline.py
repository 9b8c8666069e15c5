"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder) and works on all that the stage before
it kept; ``folder`` holds the stored tables, from which the first stage reads
its labels.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.llm.bpe_lexicon import encode_and_decode, ship_lexicon
from offer_lake.llm.line_dedup import remove_repeated_lines
from offer_lake.llm.quality_rules import fit_quality, quality_rules
from offer_lake.llm.simhash import first_of_each_group
from offer_lake.llm.source_mixing import mix_sources
from offer_lake.llm.texts import text_version
from offer_lake.sources.tables import read

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents the quality rules reject."""
    session.prepare(spark)
    model = fit_quality(docs, read(spark, folder, "labels"))
    return quality_rules(docs, model).where("kept").select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Deletes passages an earlier document holds, and documents that held nothing else."""
    cleaned = remove_repeated_lines(docs).where("removed_lines = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    length = F.when(F.col("removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return first_of_each_group(docs).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats or drops documents so that the sources reach their target weights.

    A document of which the mix takes 1.3 times its words appears once, and a
    second time in three of ten cases, settled by a hash of its id.
    """
    chance = F.pmod(F.xxhash64("doc_id", "version"), F.lit(1_000_000)) / 1_000_000
    copies = (
        mix_sources(docs).where("taken > 0").dropDuplicates(["doc_id", "version"])
        .select(F.col("doc_id").alias("mixed"), "version", F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("copies"))
        .where("copies > 0")
    )
    versioned = docs.withColumn("_version", text_version())
    same = F.col("doc_id").eqNullSafe(F.col("mixed")) & (F.col("_version") == F.col("version"))
    repeated = versioned.join(copies.hint("shuffle_hash"), same)
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    return encode_and_decode(docs, ship_lexicon(docs)).select("doc_id", "source", "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("source mixing", mix),
    ("bpe encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again by the next."""
    docs = read(spark, folder, "documents")
    work = session.new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
