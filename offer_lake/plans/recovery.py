"""Offers that the API returned and bronze does not hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offer_lake.functions.text import slug
from offer_lake.operators.captures import batch_dir
from offer_lake.operators.offers import CAPTURE_KEYS, elements, sightings

#: Lost sightings that may be sent to every executor.
FEW = 100_000


def lost_sightings(captures: DataFrame, landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Every sighting whose offer is not in bronze under the capture's landing directory, with its payload.

    ``landed`` names in ``capture_id`` the captures whose files were written
    last in their directories.  The ``reason`` is ``bad_range`` if the
    capture's range gives it no directory, ``overwritten`` if the capture
    that took the directory does not return the offer, and ``rejected`` if it
    does but its batch was not loaded.  ``elsewhere`` tells whether bronze
    holds the offer under another directory.  Payloads are fetched for lost
    sightings only.
    """
    sighting = F.struct(*CAPTURE_KEYS, "offer_id")
    seen = sightings(captures).drop("payload").withColumn("slug", slug("query")).withColumn(
        "directory", batch_dir(F.col("search_date"), F.col("slug"), F.col("range"))
    )
    stored = bronze.select(F.col("raw_directory_path").alias("directory"), "offer_id")
    lost = seen.join(stored, ["directory", "offer_id"], "left_anti").select(
        "capture_id", "offer_id", "search_date", "slug", "directory", sighting.alias("sighting")
    ).checkpoint()
    wanted = lost.select("sighting")
    if lost.count() <= FEW:  # Spark can't tell, and would shuffle every payload to find these
        wanted = F.broadcast(wanted)
    payloads = elements(captures).withColumn("sighting", sighting).join(wanted, "sighting", "left_semi").groupBy("sighting").agg(
        F.min_by("element", "position").alias("payload")
    )
    # If the last capture of a directory returns an offer that bronze lacks there, that sighting is lost as well.
    rejected = lost.join(landed.select("capture_id"), "capture_id", "left_semi").select(
        "directory", "offer_id", F.lit(True).alias("rejected")
    )
    held = stored.select("offer_id", F.lit(True).alias("held")).distinct()
    reason = F.when(F.col("directory").isNull(), "bad_range").when(F.col("rejected"), "rejected").otherwise("overwritten")
    return lost.join(rejected, ["directory", "offer_id"], "left").join(held, "offer_id", "left").join(payloads, "sighting").select(
        "capture_id", "offer_id", "search_date", "slug", reason.alias("reason"),
        F.coalesce("held", F.lit(False)).alias("elsewhere"), "payload",
    )
