"""Complete rejected feed rows from what the history knows of their customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scdflow.functions import cleanse
from scdflow.operators.history import current_per_key
from scdflow.operators.profiling import cleanse_feed
from scdflow.spec import CUSTOMER, EntitySpec


def recovered_rejects(landing: DataFrame, history: DataFrame, spec: EntitySpec = CUSTOMER) -> DataFrame:
    """Every rejected feed row with its missing required values filled in, and whether it is complete now.

    Values come from the key's current version and are never overwritten; without a key nothing is filled.
    """
    required = [c for c, _ in spec.required]
    known = current_per_key(history, spec.key).select(F.col(spec.key).alias("known_key"), *[cleanse(c).alias(f"known_{c}") for c in required])
    rejected = cleanse_feed(landing, spec).filter(F.col("reject_reason").isNotNull())
    filled = rejected.join(known, F.col(spec.key) == F.col("known_key"), "left").withColumns(
        {c: F.coalesce(c, f"known_{c}") for c in required}).select(*rejected.columns)
    complete = F.lit(True)
    for c in (spec.key, *required):
        complete = complete & F.col(c).isNotNull()
    return filled.withColumn("outcome", F.when(complete, "RECOVERED").otherwise("REJECTED"))
