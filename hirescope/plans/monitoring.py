"""Monitoring and audit jobs: ingest runs, raw-store health and per-version derived columns.

Each job takes ``(spark, tables_dir)``; ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hirescope.operators import runs as R
from hirescope.operators import versions as V
from hirescope.operators.integrity import store_integrity
from hirescope.operators.tagging import stale_skill_pairs, tag_skills
from hirescope.plans.etl import rebuild_raw_store, version_outcomes
from hirescope.sources.tables import read_table

log = logging.getLogger(__name__)


def current_run_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every ingest run."""
    return R.current_run_status(read_table(spark, tables_dir, "run_events"))


_CURRENT_RUNS_CTE = """
cur as (select * from run_events
        qualify row_number() over (partition by run_id order by state_seq desc) = 1),
runs as (select run_id, source, nullif(search, '') as search, run_limit, environment, status,
                timezone('UTC', started_at) as started_at,
                case when status <> 'running' then timezone('UTC', finished_at) end as finished_at,
                case when status <> 'running' then fetched end as fetched,
                case when status <> 'running' then inserted_raw end as inserted_raw,
                case when status <> 'running' then inserted_jobs end as inserted_jobs,
                case when status <> 'running' then inserted_skills end as inserted_skills,
                case when len(warnings) > 0 then warnings end as warnings, error
         from cur)
"""

CURRENT_RUN_STATUS_SQL = "with" + _CURRENT_RUNS_CTE + "select * from runs"


def recent_runs_job(spark: SparkSession, tables_dir: str, environment: str = "production", n: int = 20) -> DataFrame:
    """The latest runs of an environment with status, duration and counts."""
    return R.recent_runs(read_table(spark, tables_dir, "run_events"), environment, n).drop("error", "warnings")


_RECENT_CTE = _CURRENT_RUNS_CTE + """,
recent as (select * from runs where environment = 'production' order by started_at desc, run_id desc limit 20)
"""

RECENT_RUNS_SQL = "with" + _RECENT_CTE + """
select run_id, status, source, coalesce(search, '') as search, started_at,
       (epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0 as duration_s,
       fetched, inserted_jobs, inserted_skills, coalesce(len(warnings), 0)::integer as warning_count
from recent
"""


def run_issues_job(spark: SparkSession, tables_dir: str, environment: str = "production", n: int = 20) -> DataFrame:
    """Errors of failed runs and every warning among the latest runs of an environment."""
    return R.run_issues(read_table(spark, tables_dir, "run_events"), environment, n)


RUN_ISSUES_SQL = "with" + _RECENT_CTE + """
select run_id, source, started_at, 'error' as kind, 0 as pos,
       case when error is null or error = '' then 'No error message recorded' else error end as message
from recent where status = 'failed'
union all
select run_id, source, started_at, 'warning' as kind, cast(generate_subscripts(warnings, 1) - 1 as integer) as pos,
       unnest(warnings) as message
from recent where warnings is not null
"""


def source_run_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per board and environment: how runs ended and what they brought in."""
    return R.source_run_health(read_table(spark, tables_dir, "run_events"))


SOURCE_RUN_HEALTH_SQL = "with" + _CURRENT_RUNS_CTE + """
select source, environment, count(*)::bigint as runs,
       count(*) filter (where status = 'success')::bigint as succeeded,
       count(*) filter (where status = 'failed')::bigint as failed,
       count(*) filter (where status = 'running')::bigint as running,
       coalesce(sum(fetched) filter (where status = 'success'), 0)::bigint as fetched,
       coalesce(sum(inserted_raw) filter (where status = 'success'), 0)::bigint as inserted_raw,
       coalesce(sum(inserted_jobs) filter (where status = 'success'), 0)::bigint as inserted_jobs,
       coalesce(sum(coalesce(len(warnings), 0)), 0)::bigint as warnings,
       avg((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0)
         filter (where finished_at is not null) as mean_duration_s
from runs group by source, environment
"""


def run_throughput_trend_job(spark: SparkSession, tables_dir: str, granularity: str = "day") -> DataFrame:
    """What successful runs brought in per board, environment and start day, for spotting
    source regressions."""
    return R.run_throughput_trend(read_table(spark, tables_dir, "run_events"), granularity)


RUN_THROUGHPUT_TREND_SQL = "with" + _CURRENT_RUNS_CTE + """
select source, environment, timezone('UTC', to_timestamp(floor(epoch(started_at) / 86400) * 86400)) as bucket,
       count(*)::bigint as runs, coalesce(sum(fetched), 0)::bigint as fetched,
       coalesce(sum(inserted_raw), 0)::bigint as inserted_raw, coalesce(sum(inserted_jobs), 0)::bigint as inserted_jobs,
       coalesce(sum(inserted_skills), 0)::bigint as inserted_skills,
       coalesce(sum(coalesce(len(warnings), 0)), 0)::bigint as warnings,
       case when coalesce(sum(fetched), 0) > 0 then coalesce(sum(inserted_jobs), 0) / sum(fetched) end as job_yield
from runs where status = 'success'
group by all
"""


def environment_audit_job(spark: SparkSession, tables_dir: str, current_environment: str = "production") -> DataFrame:
    """Raw versions and runs per environment with an ok / warning / error verdict."""
    return R.environment_audit(read_table(spark, tables_dir, "posting_versions"),
                               read_table(spark, tables_dir, "run_events"), current_environment)


ENVIRONMENT_AUDIT_SQL = "with" + _CURRENT_RUNS_CTE + """,
counts as (select 'posting_versions' as table_name, environment, count(*)::bigint as n
           from (select distinct id, environment from posting_versions) group by environment
           union all
           select 'run_events' as table_name, environment, count(*)::bigint as n from runs group by environment),
bad as (select count(*) as k from counts where environment is null or environment <> 'production')
select table_name, environment, n, case when (select k from bad) = 0 then 'ok' else 'error' end as verdict
from counts
"""


def ingest_volume_trend_job(spark: SparkSession, tables_dir: str, granularity: str = "6h") -> DataFrame:
    """Raw versions ingested per board, environment and time bucket."""
    return V.ingest_volume_trend(read_table(spark, tables_dir, "posting_versions"), granularity)


INGEST_VOLUME_TREND_SQL = """
select timezone('UTC', to_timestamp(floor(epoch(ingested_at) / 21600) * 21600)) as bucket, source, environment,
       count(*)::bigint as n, count(distinct url)::bigint as distinct_urls
from (select distinct id, ingested_at, source, environment, url from posting_versions)
group by all
"""


def version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: versions sharing its URL and their ingest period."""
    return V.version_history(read_table(spark, tables_dir, "posting_jobs"),
                             read_table(spark, tables_dir, "posting_versions"))


VERSION_HISTORY_SQL = """
with v as (select distinct id, url, ingested_at, environment, title from posting_versions)
select j.id as job_id, count(distinct v.id)::bigint as versions,
       timezone('UTC', min(v.ingested_at)) as first_ingested_at, timezone('UTC', max(v.ingested_at)) as last_ingested_at,
       count(distinct v.environment)::bigint as environments, count(distinct v.title)::bigint as titles
from posting_jobs j join v on v.url = j.url group by j.id
"""


def posting_edit_log_job(spark: SparkSession, tables_dir: str, environment: str = "production") -> DataFrame:
    """What each stored version of a posting changed, and when it was the current one."""
    return V.posting_edit_log(read_table(spark, tables_dir, "posting_versions"), environment)


POSTING_EDIT_LOG_SQL = """
with v as (select distinct id, url, ingested_at, company, description, external_id, location, posted_at, source, title
           from posting_versions where environment = 'production' and url <> ''),
n as (select *, row_number() over w as version_no, lead(ingested_at) over w as next_from, lag(company) over w as company0,
             lag(description) over w as description0, lag(external_id) over w as external_id0, lag(location) over w as location0,
             lag(posted_at) over w as posted_at0, lag(source) over w as source0, lag(title) over w as title0
      from v window w as (partition by url order by ingested_at, id))
select id, url, version_no::integer as version_no, timezone('UTC', ingested_at) as current_from,
       timezone('UTC', next_from) as current_until,
       case when version_no = 1 then [] else list_filter([
         case when company is distinct from company0 then 'company' end,
         case when description is distinct from description0 then 'description' end,
         case when external_id is distinct from external_id0 then 'external_id' end,
         case when location is distinct from location0 then 'location' end,
         case when posted_at is distinct from posted_at0 then 'posted_at' end,
         case when source is distinct from source0 then 'source' end,
         case when title is distinct from title0 then 'title' end], lambda x: x is not null) end as changed
from n
"""


def uncredited_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per board and environment, stored versions whose URL matches no job."""
    return V.uncredited_versions(read_table(spark, tables_dir, "posting_versions"),
                                 read_table(spark, tables_dir, "posting_jobs"))


UNCREDITED_VERSIONS_SQL = """
with v as (select distinct id, source, environment, url from posting_versions)
select source, environment, count(*)::bigint as versions,
       count(*) filter (where url is null or url not in (select url from posting_jobs where url is not null))::bigint
         as uncredited,
       count(*) filter (where url is null or url = '')::bigint as blank_url
from v group by source, environment
"""


def board_cross_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of boards: versions one board lost as cross-posts of a job credited to the other."""
    return V.board_cross_posts(read_table(spark, tables_dir, "posting_versions"),
                               read_table(spark, tables_dir, "posting_jobs"))


def approx_company_reach_job(spark: SparkSession, tables_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct hiring companies per board and environment."""
    return V.approx_company_reach(read_table(spark, tables_dir, "posting_versions"), relative_sd)


def time_buckets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six-hour, day and week ingest buckets of every stored version."""
    return V.time_buckets(read_table(spark, tables_dir, "posting_versions"))


TIME_BUCKETS_SQL = """
select distinct id,
  timezone('UTC', to_timestamp(floor(epoch(ingested_at) / 21600) * 21600)) as bucket_6h,
  timezone('UTC', to_timestamp(floor(epoch(ingested_at) / 86400) * 86400)) as bucket_day,
  cast(date_trunc('week', cast(timezone('UTC', ingested_at) as date)) as timestamp) as bucket_week
from posting_versions
"""


def first_n_per_batch_job(spark: SparkSession, tables_dir: str, n: int | None = 50) -> DataFrame:
    """The first ``n`` rows of each ingest batch (board, environment, six-hour slot)."""
    return V.first_n_per_batch(read_table(spark, tables_dir, "posting_versions"), n)


FIRST_N_PER_BATCH_SQL = """
with v as (select distinct id, seq, source, environment,
                  timezone('UTC', to_timestamp(floor(epoch(ingested_at) / 21600) * 21600)) as slot_start
           from posting_versions),
r as (select id, source, environment, slot_start,
             cast(row_number() over (partition by source, environment, slot_start order by seq, id) as integer) as rank
      from v)
select * from r where rank <= 50
"""


def keyword_filter_job(spark: SparkSession, tables_dir: str, search: str = "python") -> DataFrame:
    """Stored postings matching the boards' literal ingest search."""
    return V.keyword_filter(read_table(spark, tables_dir, "posting_versions"), search)


KEYWORD_FILTER_SQL = """
select id, source, title, company from posting_versions
where contains(lower(concat_ws(' ', coalesce(title, ''), coalesce(company, ''), coalesce(description, ''))), 'python')
"""


def parse_posted_dates_job(spark: SparkSession, tables_dir: str, lenient: bool = False) -> DataFrame:
    """Posting date of every stored version, read strictly as an ISO date (``lenient`` also
    reads datetimes and epoch seconds)."""
    return V.parse_posted_dates(read_table(spark, tables_dir, "posting_versions"), lenient)


def content_hash_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version hash of every stored posting, and the hash in effect."""
    return V.content_hash_versions(read_table(spark, tables_dir, "posting_versions"))


def fingerprint_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-board fingerprint of every stored version."""
    return V.fingerprint_versions(read_table(spark, tables_dir, "posting_versions"))


def clean_board_html_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-text descriptions of stored board HTML."""
    return V.clean_board_html(read_table(spark, tables_dir, "posting_versions"))


def listing_display_text_job(spark: SparkSession, tables_dir: str, width: int = 500) -> DataFrame:
    """Listing label, full text and preview of every job."""
    return V.listing_display_text(read_table(spark, tables_dir, "posting_jobs"), width)


def tag_skills_full_job(spark: SparkSession, tables_dir: str, dictionary: str = "default",
                        method: str = "join") -> DataFrame:
    """Every (job, skill) the chosen dictionary finds in the job descriptions (for ``method`` see ``tag_skills``)."""
    return tag_skills(read_table(spark, tables_dir, "posting_jobs"), read_table(spark, tables_dir, "skill_terms"),
                      dictionary, method)


def stale_skill_pairs_job(spark: SparkSession, tables_dir: str, dictionary: str = "default") -> DataFrame:
    """Stored skill pairs the dictionary no longer supports, or whose job is gone."""
    return stale_skill_pairs(read_table(spark, tables_dir, "posting_skills"),
                             read_table(spark, tables_dir, "posting_jobs"),
                             read_table(spark, tables_dir, "skill_terms"), dictionary)


STALE_SKILL_PAIRS_SQL = """
select distinct job_id, skill,
       case when skill not in (select skill from skill_terms where dictionary = 'default') then 'unknown_skill'
            else 'missing_job' end as reason
from posting_skills
where skill not in (select skill from skill_terms where dictionary = 'default')
   or job_id not in (select id from posting_jobs)
"""


def rebuild_raw_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows an insert-if-absent load in id order would keep."""
    return rebuild_raw_store(read_table(spark, tables_dir, "posting_versions"))


def version_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each stored version is a job or not, and which job stands in its place."""
    outcomes, null_titles = version_outcomes(read_table(spark, tables_dir, "posting_versions"),
                                             read_table(spark, tables_dir, "posting_jobs"))
    log.warning("set aside %d postings without a title", null_titles.count())
    return outcomes


def store_integrity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of the stores break their keys, references or required values."""
    return store_integrity(*(read_table(spark, tables_dir, name) for name in (
        "posting_versions", "posting_jobs", "posting_skills", "run_events")))


STORE_INTEGRITY_SQL = """
select 'posting_versions' as table_name, 'repeated_id' as check_name, count(id) - count(distinct id) as violations
from posting_versions
union all select 'posting_versions', 'null_environment', count(*) from posting_versions where environment is null
union all select 'posting_jobs', 'repeated_id', count(id) - count(distinct id) from posting_jobs
union all select 'posting_jobs', 'repeated_url', count(url) - count(distinct url) from posting_jobs
union all select 'posting_jobs', 'repeated_hash', count(hash) - count(distinct hash) from posting_jobs
union all select 'posting_skills', 'repeated_pair', count(*) - count(distinct (job_id, skill)) from posting_skills
          where job_id is not null and skill is not null
union all select 'posting_skills', 'missing_job', count(*) from posting_skills k
          where not exists (select 1 from posting_jobs j where j.id = k.job_id)
union all select 'run_events', 'repeated_state', count(*) - count(distinct (run_id, state_seq)) from run_events
          where run_id is not null and state_seq is not null
union all select 'run_events', 'null_environment', count(*) from run_events where environment is null
"""
