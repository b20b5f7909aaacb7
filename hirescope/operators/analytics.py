"""Market analytics over the posting store: KPIs, skill rankings, board comparisons and trends.

Rankings count distinct jobs.  Instead of joining every provenance row to every skill pair and
de-duplicating, each operator first reduces the raw versions to the smallest key set it needs
(the URLs in scope, or distinct (url, source) / (url, bucket) pairs), semi-joins jobs to it and
only then meets the skill pairs, so the wide job columns never enter a shuffle and the hot keys
(few skills, few boards) are aggregated map-side before any exchange.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.dates import bucket, resolve_grain, utc_date
from hirescope.functions.text import non_blank, strip_ws
from hirescope.operators.filters import (ViewFilter, date_value, ingested_predicate, posted_predicate, scope_predicate,
                                         search_predicate)
from hirescope.operators.provenance import provenance
from hirescope.operators.runs import current_run_status
from hirescope.sources.tables import unique_versions



def latest_ingest_day(versions: DataFrame) -> Column:
    """The UTC day of the newest raw version, as a scalar subquery ('today' for stored data)."""
    return versions.select(F.max(utc_date(F.col("ingested_at")))).scalar()


def _and(*preds: Column | None) -> Column | None:
    out = None
    for p in preds:
        if p is not None:
            out = p if out is None else out & p
    return out


def _where(df: DataFrame, pred: Column | None) -> DataFrame:
    return df if pred is None else df.filter(pred)


def jobs_in_view(jobs: DataFrame, versions: DataFrame, view: ViewFilter, with_dates: bool = True,
                 with_search: bool = True) -> DataFrame:
    """Ids of jobs with at least one raw version in the view's environment and boards, and
    whose own columns pass the view's date range and search."""
    job_pred = _and(posted_predicate(view.date_from, view.date_to) if with_dates else None,
                    search_predicate(view.search) if with_search else None)
    scoped = versions.filter(view.version_predicate()).select("url")
    return _where(jobs, job_pred).select("id", "url").join(scoped, "url", "left_semi").select("id")


def rank_top(counts: DataFrame, limit: int | None, value: str = "n", key: str = "skill",
             partition: str | None = None) -> DataFrame:
    """Rank rows by value descending then key ascending; keep the first ``limit`` (per partition)."""
    order = [F.col(value).desc(), F.col(key).asc()]
    if partition is None:
        top = counts.orderBy(*order)
        if limit is not None:
            top = top.limit(limit)
        # The window sees only the kept rows (at most ``limit``), never the full input.
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        return ranked
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy(partition).orderBy(*order)).cast("int"))
    if limit is not None:
        ranked = ranked.filter(F.col("rank") <= limit)
    return ranked


def top_skills(skills: DataFrame, jobs: DataFrame, versions: DataFrame, view: ViewFilter = ViewFilter(),
               limit: int | None = 20) -> DataFrame:
    """(rank, skill, n): skills by the number of distinct jobs in the view that ask for them."""
    in_view = jobs_in_view(jobs, versions, view).withColumnRenamed("id", "job_id")
    counts = (skills.join(in_view, "job_id", "left_semi")
              .groupBy("skill").agg(F.countDistinct("job_id").alias("n")))
    return rank_top(counts, limit).select("rank", "skill", "n")


def skill_demand_by_company(skills: DataFrame, jobs: DataFrame, versions: DataFrame,
                            view: ViewFilter = ViewFilter()) -> DataFrame:
    """(company, rank, skill, n): each company's skills by the number of its distinct jobs in the view.

    Companies are told apart as in fingerprints, without outer white space and case; jobs without one are
    left out.  A company's ranking holds at most one row per skill, so its window is bounded.
    """
    in_view = jobs_in_view(jobs, versions, view)
    named = (jobs.join(in_view, "id", "left_semi")
             .select(F.col("id").alias("job_id"), F.lower(strip_ws(F.col("company"))).alias("company"))
             .filter(F.col("company") != ""))
    counts = named.join(skills, "job_id").groupBy("company", "skill").agg(F.count_distinct("job_id").alias("n"))
    return rank_top(counts, None, partition="company").select("company", "rank", "skill", "n")


def skills_asked_together(skills: DataFrame, jobs: DataFrame, versions: DataFrame,
                          view: ViewFilter = ViewFilter()) -> DataFrame:
    """(skill_a, skill_b, jobs, jobs_a, jobs_b, lift) for every two skills that one job of the view asks for.

    ``lift`` compares the jobs with both skills to what chance would give (1).  Pairs are formed within a
    job, whose skills are bounded by the dictionary, and summed map-side.
    """
    in_view = jobs_in_view(jobs, versions, view).withColumnRenamed("id", "job_id")
    asked = (skills.join(in_view, "job_id", "left_semi")
             .groupBy("job_id").agg(F.collect_set("skill").alias("skills")))
    each = asked.select("skills", F.explode("skills").alias("skill_a"))
    pairs = (each.select("skill_a", F.explode(F.filter("skills", lambda other: other > F.col("skill_a"))).alias("skill_b"))
             .groupBy("skill_a", "skill_b").agg(F.count("*").alias("jobs")))
    alone = each.groupBy("skill_a").agg(F.count("*").alias("jobs_a"))
    total = asked.select(F.count("*")).scalar()
    # Doubles, as the products of large counts leave the range of a long.
    chance = F.col("jobs_a").cast("double") * F.col("jobs_b")
    return (pairs.join(alone, "skill_a").join(alone.toDF("skill_b", "jobs_b"), "skill_b")
            .select("skill_a", "skill_b", "jobs", "jobs_a", "jobs_b",
                    (F.col("jobs").cast("double") * total / chance).alias("lift")))


def top_skills_all_envs(skills: DataFrame, limit: int | None = 20) -> DataFrame:
    """(rank, skill, n): skills by number of stored pairs, every environment together."""
    counts = skills.groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    return rank_top(counts, limit).select("rank", "skill", "n")


def _board_jobs(jobs: DataFrame, versions: DataFrame, view: ViewFilter, with_dates: bool = True) -> DataFrame:
    """Distinct (source, job_id) pairs of the view: a job counts for every board that carried it."""
    boards = versions.filter(scope_predicate(view.environment)).select("url", "source").distinct()
    job_pred = _and(posted_predicate(view.date_from, view.date_to) if with_dates else None,
                    search_predicate(view.search))
    return (_where(jobs, job_pred).select(F.col("id").alias("job_id"), "url")
            .join(boards, "url", "inner").select("source", "job_id").distinct())


def top_skills_by_source(skills: DataFrame, jobs: DataFrame, versions: DataFrame,
                         view: ViewFilter = ViewFilter(), limit: int | None = 10) -> DataFrame:
    """(source, rank, skill, n): the ranking of top_skills computed separately per board."""
    counts = (_board_jobs(jobs, versions, view).join(skills.select("job_id", "skill"), "job_id", "inner")
              .groupBy("source", "skill").agg(F.countDistinct("job_id").alias("n")))
    return rank_top(counts, limit, partition="source").select("source", "rank", "skill", "n")


def source_facet(versions: DataFrame, environment: str = "production") -> DataFrame:
    """Distinct non-blank boards of an environment, ascending."""
    return (versions.filter((F.col("environment") == environment) & non_blank(F.col("source")))
            .select("source").distinct().orderBy("source"))


def skill_facet(skills: DataFrame, jobs: DataFrame, versions: DataFrame, environment: str = "production",
                limit: int | None = 200) -> DataFrame:
    """First ``limit`` distinct skills (code-point order) among the environment's skill facts."""
    in_env = jobs_in_view(jobs, versions, ViewFilter(environment=environment)).withColumnRenamed("id", "job_id")
    out = skills.join(in_env, "job_id", "left_semi").select("skill").distinct().orderBy("skill")
    return out.limit(limit) if limit is not None else out


def _all_values(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row with the distinct values of a column in an array called ``name``."""
    return df.agg(F.sort_array(F.collect_set(col)).alias(name))


def skill_source_matrix(skills: DataFrame, jobs: DataFrame, versions: DataFrame,
                        view: ViewFilter = ViewFilter(), limit: int | None = 10) -> DataFrame:
    """(skill, source, n): every skill of any board's top list against every board of the
    environment; 0 where the skill is outside that board's top list."""
    top = top_skills_by_source(skills, jobs, versions, view, limit).select("skill", "source", "n")
    boards = _all_values(source_facet(versions, view.environment), "source", "boards")
    grid = top.select("skill").distinct().crossJoin(F.broadcast(boards)).select("skill", F.explode("boards").alias("source"))
    return (grid.join(top, ["skill", "source"], "left")
            .select("skill", "source", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def skill_trends(skills: DataFrame, jobs: DataFrame, versions: DataFrame,
                 wanted: Iterable[str] | DataFrame | None, source=None, date_from=None, date_to=None,
                 granularity: str = "auto", environment: str = "production") -> DataFrame:
    """(bucket, skill, count): distinct jobs per ingest-time bucket for the chosen skills.

    ``wanted`` is a list of skill names or a one-column DataFrame of them.  A job counts once
    per bucket it has a version in; only observed buckets appear.
    """
    grain = resolve_grain(granularity, _plain_date(date_from), _plain_date(date_to))
    if isinstance(wanted, DataFrame):
        chosen = skills.join(wanted.select("skill"), "skill", "left_semi")
    else:
        names = [s for s in (wanted or []) if s is not None]
        if not names:
            return skills.sparkSession.createDataFrame([], "bucket timestamp, skill string, count bigint")
        chosen = skills.filter(F.col("skill").isin(names))
    version_pred = _and(scope_predicate(environment, source), ingested_predicate(date_from, date_to))
    slots = (versions.filter(version_pred)
             .select("url", bucket(F.col("ingested_at"), grain).alias("bucket")).distinct())
    job_slots = (jobs.select(F.col("id").alias("job_id"), "url").join(slots, "url", "inner")
                 .select("job_id", "bucket").distinct())
    return (job_slots.join(chosen.select("job_id", "skill"), "job_id", "inner")
            .groupBy("bucket", "skill").agg(F.countDistinct("job_id").alias("count"))
            .select("bucket", "skill", "count"))


def _plain_date(value):
    from hirescope.functions.dates import as_date
    return None if value is None or isinstance(value, Column) else as_date(value)


def top_skill_trends(skills: DataFrame, jobs: DataFrame, versions: DataFrame, environment: str = "production",
                     source=None, date_from=None, date_to=None, granularity: str = "auto", k: int = 5) -> DataFrame:
    """Trends of the k skills ranking highest in the view (posting dates, no search text)."""
    view = ViewFilter(environment=environment, sources=source, date_from=date_from, date_to=date_to)
    leaders = top_skills(skills, jobs, versions, view, limit=k).select("skill")
    return skill_trends(skills, jobs, versions, leaders, source=source, date_from=date_from, date_to=date_to,
                        granularity=granularity, environment=environment)


def trend_matrix(trends: DataFrame, wanted: Iterable[str] | None = None) -> DataFrame:
    """Complete (bucket, skill) grid of observed buckets by observed skills, 0 in missing cells."""
    seen = trends if wanted is None else trends.filter(F.col("skill").isin([s for s in wanted if s is not None]))
    grid = trends.select("bucket").distinct().crossJoin(F.broadcast(_all_values(seen, "skill", "skills"))).select(
        "bucket", F.explode("skills").alias("skill"))
    return (grid.join(trends, ["bucket", "skill"], "left")
            .select("bucket", "skill", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def market_kpis(jobs: DataFrame, versions: DataFrame, events: DataFrame, view: ViewFilter = ViewFilter(),
                as_of=None) -> DataFrame:
    """One row of headline numbers for the view.

    total_jobs counts provenance rows (an edited job counts per version), distinct_jobs their
    jobs, jobs_last_7d the rows posted within 7 days of ``as_of`` (ignoring the date range),
    unique_companies the distinct non-null companies (exact text), and sources_count the boards
    whose runs in the environment last ended in success.
    """
    as_of_col = date_value(as_of) if as_of is not None else latest_ingest_day(versions)
    rows = provenance(jobs, versions, job_cols=("posted_at", "company", "title", "location"))
    rows = _where(rows.filter(view.version_predicate()), search_predicate(view.search))
    in_range = posted_predicate(view.date_from, view.date_to)
    in_range = F.lit(True) if in_range is None else F.coalesce(in_range, F.lit(False))
    recent = F.coalesce(F.col("posted_at") >= F.date_sub(as_of_col, 7), F.lit(False))
    runs = current_run_status(events)
    sources_count = (runs.filter((F.col("status") == "success") & (F.col("environment") == view.environment))
                     .select(F.countDistinct("source")).scalar())
    return rows.agg(
        F.count_if(in_range).alias("total_jobs"),
        F.countDistinct(F.when(in_range, F.col("job_id"))).alias("distinct_jobs"),
        F.count_if(recent).alias("jobs_last_7d"),
        F.countDistinct(F.when(in_range, F.col("company"))).alias("unique_companies"),
    ).select(
        F.col("total_jobs").cast("long"), F.col("distinct_jobs").cast("long"), F.col("jobs_last_7d").cast("long"),
        F.col("unique_companies").cast("long"), sources_count.cast("long").alias("sources_count"))


def skill_demand_shift(skills: DataFrame, jobs: DataFrame, versions: DataFrame, environment: str = "production",
                       days: int = 30, as_of=None) -> DataFrame:
    """How the share of jobs that ask for a skill changed between two periods of ``days`` days.

    The recent period ends with ``as_of`` (by default the latest ingest day of the environment) and the earlier one
    comes before it.  A job counts on the day it was posted or, if undated, first ingested.  Shares are of all jobs of
    a period, with or without skills, so a change in the volume of ingest does not look like a change in demand.
    """
    own = versions.where(F.col("environment") == environment)
    last = date_value(as_of) if as_of is not None else latest_ingest_day(own)
    dated = (provenance(jobs, own, job_cols=("posted_at",)).groupBy("job_id", "posted_at")
             .agg(F.min(utc_date(F.col("ingested_at"))).alias("ingested")))
    age = F.date_diff(last, F.coalesce("posted_at", "ingested"))
    counted = dated.select("job_id", age.alias("age")).where(F.col("age").between(0, 2 * days - 1)).select(
        "job_id", (F.col("age") < days).alias("recent"))
    recent, earlier = F.count_if("recent"), F.count_if(~F.col("recent"))
    totals = counted.agg(recent.alias("all_recent"), earlier.alias("all_earlier"))
    asked = counted.join(skills.select("job_id", "skill"), "job_id").dropDuplicates(["job_id", "skill"])
    shares = (asked.groupBy("skill").agg(recent.alias("jobs_recent"), earlier.alias("jobs_earlier"))
              .join(F.broadcast(totals))  # one row
              .withColumn("share_recent", F.try_divide("jobs_recent", "all_recent"))
              .withColumn("share_earlier", F.try_divide("jobs_earlier", "all_earlier")))
    return shares.select("skill", "jobs_recent", "jobs_earlier", "share_recent", "share_earlier",
                         F.try_divide("share_recent", "share_earlier").alias("growth"))
