"""Jobs of the text operators over the stored tables of a folder.

Each job reads ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality) or ``embeddings`` (vec_id, embedding) whole and returns one
row for each document or vector.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.llm.bpe_lexicon import encode_and_decode, ship_lexicon
from offer_lake.llm.centroid_clusters import cluster_vectors
from offer_lake.llm.decontamination import find_benchmark_text, join_items
from offer_lake.llm.language_id import fit_languages, identify_language
from offer_lake.llm.line_dedup import remove_repeated_lines
from offer_lake.llm.positive_unlabelled import fit_positive_unlabelled, score_quality
from offer_lake.llm.quality_rules import fit_quality, quality_rules
from offer_lake.llm.simhash import simhash_groups
from offer_lake.llm.source_mixing import WORD, mix_sources
from offer_lake.llm.token_counts import count_tokens
from offer_lake.llm.token_files import read_token_files, write_token_files
from offer_lake.llm.vector_dedup import near_duplicate_vectors
from offer_lake.sources.tables import read

#: Id that closes every document in token files.
END_ID = 2


def held_out() -> Column:
    """Every fifth document by checksum of its id; models never learn from these."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return count_tokens(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "n_tokens")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(documents.where(~held_out()).select("text", "lang"))
    found = identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from trusted good and unlabelled texts."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", "quality")
    model = fit_positive_unlabelled(documents.where(~held_out()), labels.where(~held_out()))
    return score_quality(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every document, counted in the passages taken."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "source")
    taken = F.regexp_count(F.array_join("passages.text", " "), F.lit(WORD)).cast("long")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-duplicate vectors."""
    return near_duplicate_vectors(read(spark, folder, "embeddings").select("vec_id", "embedding"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, score and verdict of the quality rules for every document."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(documents, read(spark, folder, "labels"))
    return quality_rules(documents, model).drop("text")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    coded = encode_and_decode(documents, ship_lexicon(documents))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages an earlier one holds."""
    return remove_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all token ids to files and reads back each document's place and checksum."""
    target = session.new_work_dir(spark, "token-files")
    return read_token_files(write_token_files(read(spark, folder, "documents"), target, END_ID), target)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of each cluster and of all, and a digest of its centroid."""
    embeddings = read(spark, folder, "embeddings").select("vec_id", "embedding")
    session.ensure_checkpoint_dir(spark)
    draw = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found, centroids = cluster_vectors(embeddings, draw)
    found = found.checkpoint()
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    inertia = {row.cluster: row.inertia for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in digests],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that also occur in benchmark items, and which items these are."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    marked, items = find_benchmark_text(documents, read(spark, folder, "benchmark").select("item_id", "text"))
    return marked.join(join_items(items), "item_set", "left").select(
        "doc_id", "n_words", "n_hit", F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
