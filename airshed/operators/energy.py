"""The renewable-energy feed: typing, current values and restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.dates import iso_date
from airshed.functions.rounding import r1


def typed_energy(energy: DataFrame) -> DataFrame:
    """Energy rows with ``date_text`` kept and ``date`` parsed strictly."""
    return energy.select("city", iso_date("date").alias("date"),
                         F.col("date").alias("date_text"), "renewable_pct", "published_at")


def ingest_energy(energy: DataFrame) -> DataFrame:
    """Every energy row with a ``reason``: ``bad_date``, ``bad_value``
    (outside 0..100) or null for valid rows; a null share is valid."""
    t = typed_energy(energy)
    pct = F.col("renewable_pct")
    reason = (F.when(F.col("date").isNull(), "bad_date")
              .when((pct < 0) | (pct > 100), "bad_value"))
    return t.select("city", "date", "date_text", "renewable_pct", "published_at",
                    reason.alias("reason"))


def energy_for_join(energy: DataFrame) -> DataFrame:
    """Every energy row with a valid date, as published (repeats kept)."""
    return typed_energy(energy).where(F.col("date").isNotNull()) \
        .select("city", "date", "renewable_pct")


def latest_energy(energy_rows: DataFrame) -> DataFrame:
    """Current value per (city, date): the latest publication.

    ``energy_rows`` needs city, date, renewable_pct, published_at and may
    carry ``n_versions`` from an earlier merge.  Rows equal in city, date and
    published_at are copies, so the pick is deterministic, and merging
    batches in any order ends in the same table.
    """
    latest = F.max_by(F.struct("renewable_pct", "published_at"), "published_at")
    return (energy_rows.groupBy("city", "date")
            .agg(latest.alias("v"), F.count_distinct("published_at").alias("n_versions"))
            .select("city", "date", "v.renewable_pct", "v.published_at", "n_versions"))


def energy_latest(energy: DataFrame) -> DataFrame:
    """Latest publication per city and valid day, with its version count."""
    rows = typed_energy(energy).where(F.col("date").isNotNull())
    return latest_energy(rows)


def merge_latest_energy(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw energy rows into a stored latest-value table.

    The stored table keeps, beside the current value, the set of publication
    times merged so far (``versions``), so a publication split across
    batches is counted once and an older one never replaces a newer one:
    any split or order of the feed ends in the same table.
    """
    rows = typed_energy(batch).where(F.col("date").isNotNull()).select(
        "city", "date", "renewable_pct", "published_at",
        F.array("published_at").alias("versions"))
    if current is not None:
        rows = current.select("city", "date", "renewable_pct", "published_at",
                              "versions").unionByName(rows)
    latest = F.max_by(F.struct("renewable_pct", "published_at"), "published_at")
    merged = rows.groupBy("city", "date").agg(
        latest.alias("v"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"))
    return merged.select("city", "date", "v.renewable_pct", "v.published_at", "versions",
                         F.size("versions").cast("long").alias("n_versions"))


def energy_restatements(energy: DataFrame) -> DataFrame:
    """City-days published more than once, with first and final values."""
    rows = typed_energy(energy).where(F.col("date").isNotNull()) \
        .dropDuplicates(["city", "date", "published_at"])
    v = F.struct("renewable_pct", "published_at")
    g = (rows.groupBy("city", "date")
         .agg(F.count_distinct("published_at").alias("n_versions"),
              F.min_by(v, "published_at").alias("first"),
              F.max_by(v, "published_at").alias("final"))
         .where(F.col("n_versions") > 1))
    return g.select("city", "date", "n_versions",
                    F.col("first.renewable_pct").alias("first_value"),
                    F.col("first.published_at").alias("first_published_at"),
                    F.col("final.renewable_pct").alias("final_value"),
                    F.col("final.published_at").alias("final_published_at"),
                    r1(F.col("final.renewable_pct") - F.col("first.renewable_pct")).alias("change"))
