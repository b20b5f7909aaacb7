"""Corrections of stored jobs: edits that their boards made later, dates that were not read, tags without a skill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.dates import iso_date, posted_date
from hirescope.functions.hashing import fingerprint
from hirescope.functions.text import non_blank, strip_ws
from hirescope.operators.provenance import provenance
from hirescope.operators.tagging import tag_skills
from hirescope.session import checkpoint_root
from hirescope.sources.tables import unique_versions

EDITED = ("title", "company", "location", "posted_at", "description")


def edited_jobs(jobs: DataFrame, versions: DataFrame, skills: DataFrame, skill_terms: DataFrame,
                dictionary: str = "default") -> DataFrame:
    """Jobs whose latest version differs from what is stored, with their new values.

    The latest version is the one with the highest id that has the job's URL and a title.  Its posting date counts if it is
    an ISO date, else the job keeps its own.  ``skills_added`` and ``skills_removed`` bring the dictionary's skills in line
    with the new description.  ``url`` and ``hash`` are the stored ones, by which later loads know the posting.
    """
    titled = versions.where(non_blank(F.col("url")) & F.col("title").isNotNull())
    # Ids are compared first, so that only the latest versions' texts are moved.
    latest = titled.groupBy("url").agg(F.max("id").alias("latest")).join(jobs.select("id", "url"), "url")
    new = unique_versions(titled.select(F.col("id").alias("latest"), *(F.col(c).alias(f"new_{c}") for c in EDITED))
                          .join(latest.select("latest"), "latest", "left_semi"))
    both = jobs.join(latest.select("id", "latest"), "id").join(new, "latest").withColumn(
        "new_posted_at", F.coalesce(iso_date(F.col("new_posted_at")), "posted_at"))
    same = F.lit(True)
    for name in EDITED:
        same = same & F.col(name).eqNullSafe(F.col(f"new_{name}"))
    changed = both.where(~same).select("id", "url", "hash", *(F.col(f"new_{name}").alias(name) for name in EDITED))

    own = skill_terms.where(F.col("dictionary") == dictionary).select("skill").distinct()
    stored = skills.join(changed.select(F.col("id").alias("job_id")), "job_id", "left_semi").join(own, "skill", "left_semi")
    named = tag_skills(changed, skill_terms, dictionary).withColumn("named", F.lit(True))
    pairs = named.join(stored.select("job_id", "skill").distinct().withColumn("stored", F.lit(True)), ["job_id", "skill"], "full")
    lists = pairs.groupBy(F.col("job_id").alias("id")).agg(  # no more than the dictionary has skills
        F.sort_array(F.collect_list(F.when(F.col("stored").isNull(), F.col("skill")))).alias("skills_added"),
        F.sort_array(F.collect_list(F.when(F.col("named").isNull(), F.col("skill")))).alias("skills_removed"))
    none = F.array().cast("array<string>")
    return changed.join(lists, "id", "left").withColumns(
        {name: F.coalesce(name, none) for name in ("skills_added", "skills_removed")})


def redated_jobs(jobs: DataFrame, versions: DataFrame) -> DataFrame:
    """(id, posted_at, hash, kept_id) of every job, with dates also read from datetimes and epoch seconds.

    A job that has a date keeps it; others get the day that their own version names, if any.  ``hash`` is the fingerprint
    with that date.  Jobs that now have the same one are one posting, and ``kept_id`` is the first of them.
    """
    undated = jobs.where(F.col("posted_at").isNull()).select("id")
    sent = unique_versions(versions.select("id", F.col("posted_at").alias("sent"))).join(undated, "id", "left_semi")
    dated = jobs.join(sent, "id", "left").withColumn("posted_at", F.coalesce("posted_at", posted_date(F.col("sent"), lenient=True)))
    keyed = dated.select("id", "posted_at", fingerprint(*map(F.col, ("title", "company", "location", "posted_at"))).alias("hash"))
    return keyed.join(keyed.groupBy("hash").agg(F.min("id").alias("kept_id")), "hash").select("id", "posted_at", "hash", "kept_id")


def skill_candidates(jobs: DataFrame, versions: DataFrame, skill_terms: DataFrame, environment: str = "production",
                     dictionary: str = "default") -> DataFrame:
    """Board tags that a skill dictionary lacks, with the jobs that they would reach.

    ``tagged_jobs`` counts the jobs with a version in ``environment`` that has the tag, ``named_jobs`` those whose
    description names it as a whole word.  Tags are compared without case and surrounding white space.
    """
    checkpoint_root(jobs.sparkSession)
    tags = F.array_distinct(F.transform("tags", lambda tag: F.lower(strip_ws(tag))))
    tagged = versions.where(F.col("environment") == environment).select("id", "url", tags.alias("tags"))
    base = provenance(jobs, tagged, version_cols=("tags",)).select("job_id", "tags").checkpoint()
    known = skill_terms.where(F.col("dictionary") == dictionary).select(F.explode(F.array("skill", "term")).alias("tag"))
    pairs = base.select("job_id", F.explode("tags").alias("tag")).where(non_blank(F.col("tag"))).distinct()
    counts = pairs.groupBy("tag").agg(F.count("*").alias("tagged_jobs")).join(known, "tag", "left_anti").checkpoint()
    terms = counts.select(F.lit("tags").alias("dictionary"), F.col("tag").alias("skill"), F.col("tag").alias("term"))
    seen = jobs.select("id", "description").join(base.select(F.col("job_id").alias("id")), "id", "left_semi")
    named = tag_skills(seen, terms, "tags").groupBy(F.col("skill").alias("tag")).agg(F.count("*").alias("named_jobs"))
    return counts.join(named, "tag", "left").select("tag", "tagged_jobs", F.coalesce("named_jobs", F.lit(0)).alias("named_jobs"))
