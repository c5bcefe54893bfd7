"""Records that other systems and files deliver, split by kind into the inputs of the jobs.

The table ``deliveries`` holds all kinds together, one record per subject, kind and arrival
day. A few records arrive twice; each input holds them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens import config
from fundlens.functions.columns import lookup

_NOTCH_OF_SCORE = dict(zip(config.RATING_SCORES, config.RATING_NOTCHES))


def _of_kind(deliveries: DataFrame, kind: str, *columns) -> DataFrame:
    return deliveries.where(F.col("kind") == kind).select(*columns).distinct()


def esg_forms(deliveries: DataFrame) -> DataFrame:
    """Governance questionnaires with their date, score and answers."""
    return _of_kind(
        deliveries, "esg_form",
        F.col("subject_id").alias("issuer_id"), "date", F.col("score").alias("original_score"), "data",
    )


def gscore_upload(deliveries: DataFrame) -> DataFrame:
    """The scores of the newest upload file; earlier files were loaded when they came."""
    files = deliveries.where(F.col("kind") == "gscore_upload")
    newest = files.agg(F.max("file_date")).scalar()
    return _of_kind(
        files.where(F.col("file_date") == newest), "gscore_upload",
        F.col("subject_id").alias("issuer_id"), F.col("score").alias("g_score"), "date",
    )


def security_log(deliveries: DataFrame) -> DataFrame:
    """Securities by the day on which they were recorded in the master."""
    return _of_kind(deliveries, "new_security", F.col("subject_id").alias("security_id"), "date")


def rating_migrations(deliveries: DataFrame) -> DataFrame:
    """Changes of external ratings, as scores and letters; null stands for unrated."""
    grades = [F.col(c).cast("int").alias(a) for c, a in (("new_grade", "grade_new"), ("old_grade", "grade_old"))]
    letters = [
        lookup(_NOTCH_OF_SCORE, F.col(c).cast("int")).alias(a)
        for c, a in (("new_grade", "rating_new"), ("old_grade", "rating_old"))
    ]
    return _of_kind(deliveries, "rating_migration", F.col("subject_id").alias("security_id"), "date", *grades, *letters)


def equity_volumes(deliveries: DataFrame) -> DataFrame:
    """Traded volumes of equities in USD."""
    return _of_kind(deliveries, "equity_volume", F.col("subject_id").alias("security_id"), "date", "volume_usd")


def bond_volumes(deliveries: DataFrame) -> DataFrame:
    """Traded volumes of bonds in USD."""
    return _of_kind(deliveries, "bond_volume", F.col("subject_id").alias("security_id"), "date", "volume_usd")


INPUTS = {
    split.__name__: split
    for split in (esg_forms, gscore_upload, security_log, rating_migrations, equity_volumes, bond_volumes)
}
