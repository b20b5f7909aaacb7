"""Exact distinct job counts that add up: a stored bitmap of job ids per skill, board and six-hour slot.

A job can have versions in many slots and boards, so counts of slots can't be summed.  Bitmaps can be merged
instead: those of a day, a week or all boards follow from the slots, and what a load brought is merged into what
is there.  Adding the same facts again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.dates import GRAINS, bucket, bucket_6h
from hirescope.operators.provenance import skill_facts

VIEW = ("environment", "source", "skill")


def slot_bitmaps(facts: DataFrame) -> DataFrame:
    """(slot, environment, source, skill, part, jobs): the jobs of skill facts as bitmaps, one for each range of ids."""
    return facts.groupBy(bucket_6h(F.col("ingested_at")).alias("slot"), *VIEW, F.bitmap_bucket_number("job_id").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("job_id")).alias("jobs"))


def new_facts(added_skills: DataFrame, added_versions: DataFrame, skills: DataFrame, jobs: DataFrame,
              versions: DataFrame) -> DataFrame:
    """The skill facts that added skill pairs and versions bring: each of them with all that the stores hold on the other."""
    return skill_facts(added_skills, jobs, versions).unionByName(skill_facts(skills, jobs, added_versions))


def trend_counts(bitmaps: DataFrame) -> DataFrame:
    """(grain, bucket, environment, source, skill, jobs): distinct jobs per slot, day and week.

    Rows without a source count all boards together.
    """
    def merged(rows: DataFrame, *keys) -> DataFrame:
        return rows.groupBy(*keys, "part").agg(F.bitmap_or_agg("jobs").alias("jobs"))

    out = None
    for grain in GRAINS:
        # Slots nest in days and weeks, so each grain starts from the one before.
        bitmaps = merged(bitmaps, bucket(F.col("slot"), grain).alias("slot"), *VIEW)
        every = merged(bitmaps, "slot", "environment", "skill").withColumn("source", F.lit(None).cast("string"))
        counts = bitmaps.unionByName(every).groupBy(F.lit(grain).alias("grain"), F.col("slot").alias("bucket"), *VIEW).agg(
            F.sum(F.bitmap_count("jobs")).alias("jobs"))
        out = counts if out is None else out.unionByName(counts)
    return out
