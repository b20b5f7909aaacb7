"""Analytics jobs over a folder of posting tables (``<name>.parquet``).

Each job takes ``(spark, tables_dir)`` plus keyword parameters with the defaults of the
analytics view: the production environment, every board, no date range, no search text, and
"today" taken as the UTC day of the newest stored version.  The ``*_SQL`` constants state the
same results in plain SQL over the same tables; the tests compare the two.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.text import display_text as _display_text
from hirescope.operators import analytics as A
from hirescope.operators import filters as FL
from hirescope.operators.provenance import attach_skill_list, provenance, skill_facts
from hirescope.operators.rollup import slot_bitmaps, trend_counts
from hirescope.operators.upkeep import skill_candidates
from hirescope.session import work_dir
from hirescope.sources.tables import read_table

# Skills charted by the trend jobs unless others are asked for.
DEFAULT_TREND_SKILLS = ("python", "sql", "aws", "docker")
# Skills the skill-facet search looks for unless others are asked for.
DEFAULT_SEARCH_SKILLS = ("python", "docker")


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def _as_of(versions: DataFrame, as_of):
    return FL.date_value(as_of) if as_of is not None else A.latest_ingest_day(versions)


# ------------------------------------------------------------------ KPIs and rankings

def market_kpis_job(spark: SparkSession, tables_dir: str, environment: str = "production", source=None,
                    date_from=None, date_to=None, search: str = "", as_of=None) -> DataFrame:
    """Headline numbers of the filtered market view (one row)."""
    jobs, versions, events = _tables(spark, tables_dir, "posting_jobs", "posting_versions", "run_events")
    view = FL.ViewFilter(environment, source, date_from, date_to, search)
    return A.market_kpis(jobs, versions, events, view, as_of)


MARKET_KPIS_SQL = """
with v as (select distinct id, url, environment from posting_versions where environment = 'production'),
p as (select j.id as job_id, j.company, j.posted_at from posting_jobs j join v on v.url = j.url),
as_of as (select max(cast(timezone('UTC', ingested_at) as date)) as d from posting_versions),
runs as (select run_id, arg_max(status, state_seq) as status, arg_max(environment, state_seq) as environment,
                arg_max(source, state_seq) as source from run_events group by run_id)
select count(*)::bigint as total_jobs, count(distinct job_id)::bigint as distinct_jobs,
       (count(*) filter (where posted_at >= (select d from as_of) - 7))::bigint as jobs_last_7d,
       count(distinct company)::bigint as unique_companies,
       (select count(distinct source) from runs where status = 'success' and environment = 'production')::bigint
         as sources_count
from p
"""


def top_skills_job(spark: SparkSession, tables_dir: str, environment: str = "production", source=None,
                   date_from=None, date_to=None, search: str = "", limit: int = 20) -> DataFrame:
    """Skills ranked by distinct jobs of the filtered view."""
    skills, jobs, versions = _tables(spark, tables_dir, "posting_skills", "posting_jobs", "posting_versions")
    return A.top_skills(skills, jobs, versions, FL.ViewFilter(environment, source, date_from, date_to, search), limit)


TOP_SKILLS_SQL = """
with j as (select id from posting_jobs
           where url in (select url from posting_versions where environment = 'production')),
c as (select skill, count(distinct job_id) as n from posting_skills where job_id in (select id from j) group by skill)
select cast(row_number() over (order by n desc, skill) as integer) as rank, skill, n::bigint as n
from c order by n desc, skill limit 20
"""


def top_skills_all_envs_job(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """Skills ranked by stored pairs over every environment."""
    (skills,) = _tables(spark, tables_dir, "posting_skills")
    return A.top_skills_all_envs(skills, limit)


TOP_SKILLS_ALL_ENVS_SQL = """
with c as (select skill, count(*) as n from posting_skills group by skill)
select cast(row_number() over (order by n desc, skill) as integer) as rank, skill, n::bigint as n
from c order by n desc, skill limit 20
"""


def top_skills_by_source_job(spark: SparkSession, tables_dir: str, environment: str = "production",
                             date_from=None, date_to=None, search: str = "", limit: int = 10) -> DataFrame:
    """The skill ranking computed separately for each board."""
    skills, jobs, versions = _tables(spark, tables_dir, "posting_skills", "posting_jobs", "posting_versions")
    view = FL.ViewFilter(environment, None, date_from, date_to, search)
    return A.top_skills_by_source(skills, jobs, versions, view, limit)


_BY_SOURCE_CTE = """
b as (select distinct url, source from posting_versions where environment = 'production'),
sj as (select distinct b.source, j.id as job_id from posting_jobs j join b on b.url = j.url),
c as (select sj.source, k.skill, count(distinct sj.job_id) as n
      from sj join posting_skills k on k.job_id = sj.job_id group by sj.source, k.skill),
r as (select source, cast(row_number() over (partition by source order by n desc, skill) as integer) as rank,
             skill, n::bigint as n from c),
top as (select * from r where rank <= 10)
"""

TOP_SKILLS_BY_SOURCE_SQL = "with" + _BY_SOURCE_CTE + "select source, rank, skill, n from top order by source, rank"


def skill_source_matrix_job(spark: SparkSession, tables_dir: str, environment: str = "production",
                            date_from=None, date_to=None, search: str = "", limit: int = 10) -> DataFrame:
    """Every skill of any board's top list against every board of the environment (0 outside)."""
    skills, jobs, versions = _tables(spark, tables_dir, "posting_skills", "posting_jobs", "posting_versions")
    view = FL.ViewFilter(environment, None, date_from, date_to, search)
    return A.skill_source_matrix(skills, jobs, versions, view, limit)


SKILL_SOURCE_MATRIX_SQL = "with" + _BY_SOURCE_CTE + """,
boards as (select distinct source from posting_versions
           where environment = 'production' and source is not null and source <> ''),
sk as (select distinct skill from top)
select sk.skill, boards.source, coalesce(top.n, 0)::bigint as n
from sk, boards left join top on top.skill = sk.skill and top.source = boards.source
"""


def skill_trends_job(spark: SparkSession, tables_dir: str, skills=DEFAULT_TREND_SKILLS, source=None,
                     date_from=None, date_to=None, granularity: str = "auto",
                     environment: str = "production") -> DataFrame:
    """Distinct jobs per ingest-time bucket for the chosen skills."""
    pairs, jobs, versions = _tables(spark, tables_dir, "posting_skills", "posting_jobs", "posting_versions")
    return A.skill_trends(pairs, jobs, versions, list(skills or []), source, date_from, date_to, granularity,
                          environment)


_TRENDS_CTE = """
slots as (select distinct url, timezone('UTC', to_timestamp(floor(epoch(ingested_at) / 21600) * 21600)) as bucket
          from posting_versions where environment = 'production' and url is not null),
js as (select distinct j.id as job_id, s.bucket from posting_jobs j join slots s on s.url = j.url),
trends as (select js.bucket, k.skill, count(distinct js.job_id)::bigint as count
           from js join posting_skills k on k.job_id = js.job_id
           where k.skill in ('python', 'sql', 'aws', 'docker') group by js.bucket, k.skill)
"""

SKILL_TRENDS_SQL = "with" + _TRENDS_CTE + "select bucket, skill, count from trends order by bucket, skill"


def skill_trend_matrix_job(spark: SparkSession, tables_dir: str, skills=DEFAULT_TREND_SKILLS, source=None,
                           date_from=None, date_to=None, granularity: str = "auto",
                           environment: str = "production") -> DataFrame:
    """Skill trends as a complete grid of observed buckets by observed skills (0 in gaps)."""
    trends = skill_trends_job(spark, tables_dir, skills, source, date_from, date_to, granularity, environment)
    return A.trend_matrix(trends, list(skills or []))


SKILL_TREND_MATRIX_SQL = "with" + _TRENDS_CTE + """,
b as (select distinct bucket from trends), s as (select distinct skill from trends)
select b.bucket, s.skill, coalesce(t.count, 0)::bigint as count
from b, s left join trends t on t.bucket = b.bucket and t.skill = s.skill
"""


def top_skill_trends_job(spark: SparkSession, tables_dir: str, environment: str = "production", source=None,
                         date_from=None, date_to=None, granularity: str = "auto") -> DataFrame:
    """Trends of the five skills ranking highest in the view."""
    skills, jobs, versions = _tables(spark, tables_dir, "posting_skills", "posting_jobs", "posting_versions")
    return A.top_skill_trends(skills, jobs, versions, environment, source, date_from, date_to, granularity)


TOP_SKILL_TRENDS_SQL = """
with j as (select id from posting_jobs
           where url in (select url from posting_versions where environment = 'production')),
c as (select skill, count(distinct job_id) as n from posting_skills where job_id in (select id from j) group by skill),
top as (select skill from c order by n desc, skill limit 5),
slots as (select distinct url, timezone('UTC', to_timestamp(floor(epoch(ingested_at) / 21600) * 21600)) as bucket
          from posting_versions where environment = 'production' and url is not null),
js as (select distinct j.id as job_id, s.bucket from posting_jobs j join slots s on s.url = j.url)
select js.bucket, k.skill, count(distinct js.job_id)::bigint as count
from js join posting_skills k on k.job_id = js.job_id
where k.skill in (select skill from top) group by js.bucket, k.skill
"""


def skill_demand_by_company_job(spark: SparkSession, tables_dir: str, environment: str = "production", source=None,
                                date_from=None, date_to=None, search: str = "") -> DataFrame:
    """Which employers drive the demand for each skill: every company's skills, ranked by its jobs."""
    skills, jobs, versions = _tables(spark, tables_dir, "posting_skills", "posting_jobs", "posting_versions")
    return A.skill_demand_by_company(skills, jobs, versions,
                                     FL.ViewFilter(environment, source, date_from, date_to, search))


# Python's white space at both ends of a text, which str.strip() removes.
_OUTER_WS = r"^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_OUTER_WS += "|" + _OUTER_WS[1:] + "$"

SKILL_DEMAND_BY_COMPANY_SQL = f"""
with j as (select id, lower(regexp_replace(company, '{_OUTER_WS}', '', 'g')) as company from posting_jobs
           where url in (select url from posting_versions where environment = 'production')),
c as (select j.company, k.skill, count(distinct j.id)::bigint as n
      from j join posting_skills k on k.job_id = j.id where j.company <> '' group by j.company, k.skill)
select company, cast(row_number() over (partition by company order by n desc, skill) as integer) as rank, skill, n from c
"""


def skills_asked_together_job(spark: SparkSession, tables_dir: str, environment: str = "production", source=None,
                              date_from=None, date_to=None, search: str = "") -> DataFrame:
    """Which skills employers ask for together, and how much more often than chance would have it."""
    skills, jobs, versions = _tables(spark, tables_dir, "posting_skills", "posting_jobs", "posting_versions")
    return A.skills_asked_together(skills, jobs, versions,
                                   FL.ViewFilter(environment, source, date_from, date_to, search))


SKILLS_ASKED_TOGETHER_SQL = """
with k as (select distinct job_id, skill from posting_skills where job_id in (
             select id from posting_jobs where url in (select url from posting_versions where environment = 'production'))),
s as (select skill, count(*)::bigint as n from k group by skill),
p as (select a.skill as skill_a, b.skill as skill_b, count(*)::bigint as jobs
      from k a join k b on a.job_id = b.job_id and a.skill < b.skill group by a.skill, b.skill)
select p.skill_a, p.skill_b, p.jobs, a.n as jobs_a, b.n as jobs_b,
       p.jobs::double * (select count(distinct job_id) from k) / (a.n::double * b.n) as lift
from p join s a on a.skill = p.skill_a join s b on b.skill = p.skill_b
"""


def skill_demand_shift_job(spark: SparkSession, tables_dir: str, environment: str = "production", days: int = 30,
                           as_of=None) -> DataFrame:
    """Skills that employers ask for more or less often than in the period before, as a share of jobs."""
    skills, jobs, versions = _tables(spark, tables_dir, "posting_skills", "posting_jobs", "posting_versions")
    return A.skill_demand_shift(skills, jobs, versions, environment, days, as_of)


SKILL_DEMAND_SHIFT_SQL = """
with v as (select url, cast(timezone('UTC', ingested_at) as date) as day from posting_versions where environment = 'production'),
j as (select j.id, (select max(day) from v) - coalesce(j.posted_at, min(v.day)) as age
      from posting_jobs j join v on v.url = j.url group by j.id, j.posted_at),
c as (select id, age < 30 as recent from j where age between 0 and 59),
t as (select count(*) filter (where recent) as n1, count(*) filter (where not recent) as n0 from c),
s as (select skill, count(distinct id) filter (where recent) as j1, count(distinct id) filter (where not recent) as j0
      from c join posting_skills k on k.job_id = c.id group by skill)
select skill, j1::bigint as jobs_recent, j0::bigint as jobs_earlier, j1 / nullif(n1, 0)::double as share_recent,
       j0 / nullif(n0, 0)::double as share_earlier,
       (j1 / nullif(n1, 0)::double) / nullif(j0 / nullif(n0, 0)::double, 0) as growth
from s, t
"""


def source_facet_job(spark: SparkSession, tables_dir: str, environment: str = "production") -> DataFrame:
    """Boards available for filtering in an environment."""
    (versions,) = _tables(spark, tables_dir, "posting_versions")
    return A.source_facet(versions, environment)


SOURCE_FACET_SQL = """
select distinct source from posting_versions
where environment = 'production' and source is not null and source <> '' order by source
"""


def skill_facet_job(spark: SparkSession, tables_dir: str, environment: str = "production",
                    limit: int = 200) -> DataFrame:
    """Skill names offered for filtering in an environment."""
    skills, jobs, versions = _tables(spark, tables_dir, "posting_skills", "posting_jobs", "posting_versions")
    return A.skill_facet(skills, jobs, versions, environment, limit)


SKILL_FACET_SQL = """
select distinct skill from posting_skills
where job_id in (select id from posting_jobs
                 where url in (select url from posting_versions where environment = 'production'))
order by skill limit 200
"""


# ------------------------------------------------------------------ provenance and filters

def posting_provenance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job with every raw version sharing its URL."""
    jobs, versions = _tables(spark, tables_dir, "posting_jobs", "posting_versions")
    return provenance(jobs, versions)


POSTING_PROVENANCE_SQL = """
select distinct j.id as job_id, v.id as raw_id, v.source, v.environment, timezone('UTC', v.ingested_at) as ingested_at
from posting_jobs j join posting_versions v on v.url = j.url
"""


def update_skill_trends(spark: SparkSession, root: str, facts: DataFrame) -> DataFrame:
    """Add skill facts to the stored trend table under ``root`` and return its counts (see ``trend_counts``).

    Each update leaves the counts of its time in ``root``/counts/update=N; the highest N holds the present ones.
    """
    slot_bitmaps(facts).write.mode("append").parquet(f"{root}/slots")
    counts = trend_counts(spark.read.parquet(f"{root}/slots"))
    folder = f"{root}/counts/update={time.time_ns()}"
    counts.write.parquet(folder)
    return spark.read.schema(counts.schema).parquet(folder)


def skill_trend_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct jobs per skill, board and time bucket, kept as a stored table."""
    skills, jobs, versions = _tables(spark, tables_dir, "posting_skills", "posting_jobs", "posting_versions")
    return update_skill_trends(spark, work_dir(spark, "skill-trends"), skill_facts(skills, jobs, versions))


SKILL_TREND_ROLLUP_SQL = """
with facts as (
  select distinct s.job_id, s.skill, v.source, v.environment, timezone('UTC', v.ingested_at) as ts
  from posting_skills s join posting_jobs j on j.id = s.job_id join posting_versions v on v.url = j.url),
cells as (
  select unnest(['6h', 'day', 'week']) as grain, unnest([time_bucket(interval 6 hours, ts), date_trunc('day', ts),
         date_trunc('week', ts)]) as bucket, environment, source, skill, job_id from facts)
select grain, bucket, environment, source, skill, count(distinct job_id)::bigint as jobs
from (select * from cells union all select grain, bucket, environment, null, skill, job_id from cells)
group by all
"""


def skill_candidates_job(spark: SparkSession, tables_dir: str, environment: str = "production",
                         dictionary: str = "default") -> DataFrame:
    """Board tags that the skill dictionary lacks, with the jobs each would reach."""
    tables = (read_table(spark, tables_dir, name) for name in ("posting_jobs", "posting_versions", "skill_terms"))
    return skill_candidates(*tables, environment, dictionary)


def skill_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill pairs joined to their jobs and raw versions."""
    skills, jobs, versions = _tables(spark, tables_dir, "posting_skills", "posting_jobs", "posting_versions")
    return skill_facts(skills, jobs, versions)


SKILL_FACTS_SQL = """
select distinct j.id as job_id, v.id as raw_id, k.skill, v.source, v.environment,
       timezone('UTC', v.ingested_at) as ingested_at, j.posted_at
from posting_jobs j join posting_versions v on v.url = j.url join posting_skills k on k.job_id = j.id
"""


def scope_filter_job(spark: SparkSession, tables_dir: str, environment: str = "production",
                     sources=None) -> DataFrame:
    """Provenance rows of one environment and, optionally, some boards."""
    jobs, versions = _tables(spark, tables_dir, "posting_jobs", "posting_versions")
    return FL.filter_scope(provenance(jobs, versions), environment, sources).select("job_id", "raw_id", "source")


SCOPE_FILTER_SQL = """
select distinct j.id as job_id, v.id as raw_id, v.source
from posting_jobs j join posting_versions v on v.url = j.url where v.environment = 'production'
"""


def posted_range_filter_job(spark: SparkSession, tables_dir: str, date_from=None, date_to=None,
                            preset_days: int | None = 30, as_of=None) -> DataFrame:
    """Provenance rows whose job was posted within a date range (by default the last 30 days)."""
    jobs, versions = _tables(spark, tables_dir, "posting_jobs", "posting_versions")
    if preset_days and date_from is None and date_to is None:
        date_from = FL.preset_from(_as_of(versions, as_of), preset_days)
    rows = provenance(jobs, versions, job_cols=("posted_at",))
    return FL.filter_posted(rows, date_from, date_to).select("job_id", "raw_id", "posted_at")


POSTED_RANGE_FILTER_SQL = """
with as_of as (select max(cast(timezone('UTC', ingested_at) as date)) as d from posting_versions)
select distinct j.id as job_id, v.id as raw_id, j.posted_at
from posting_jobs j join posting_versions v on v.url = j.url
where j.posted_at >= (select d from as_of) - 30
"""


def ingested_range_filter_job(spark: SparkSession, tables_dir: str, date_from=None, date_to=None) -> DataFrame:
    """Raw versions ingested within whole UTC days (open bounds by default)."""
    (versions,) = _tables(spark, tables_dir, "posting_versions")
    rows = versions.select("id", "ingested_at").dropDuplicates(["id"])
    return FL.filter_ingested(rows, date_from, date_to)


INGESTED_RANGE_FILTER_SQL = """
select distinct id, timezone('UTC', ingested_at) as ingested_at from posting_versions
"""


def text_search_filter_job(spark: SparkSession, tables_dir: str, text: str = "",
                           include_description: bool = False) -> DataFrame:
    """Jobs whose title, company or location (optionally description) contain the pattern."""
    (jobs,) = _tables(spark, tables_dir, "posting_jobs")
    return FL.filter_search(jobs, text, include_description).select("id")


TEXT_SEARCH_FILTER_SQL = "select id from posting_jobs"


def recent_jobs_filter_job(spark: SparkSession, tables_dir: str, days: int = 30, as_of=None) -> DataFrame:
    """Provenance rows posted (or, if undated, ingested) within the last ``days`` days."""
    jobs, versions = _tables(spark, tables_dir, "posting_jobs", "posting_versions")
    rows = provenance(jobs, versions, job_cols=("posted_at",))
    return FL.filter_recent(rows, days, _as_of(versions, as_of)) \
        .select("job_id", "raw_id", FL.effective_date().alias("effective_date"))


RECENT_JOBS_FILTER_SQL = """
with as_of as (select max(cast(timezone('UTC', ingested_at) as date)) as d from posting_versions),
p as (select distinct j.id as job_id, v.id as raw_id,
             coalesce(j.posted_at, cast(timezone('UTC', v.ingested_at) as date)) as effective_date
      from posting_jobs j join posting_versions v on v.url = j.url)
select * from p where effective_date >= (select d from as_of) - 30
"""


def location_filter_job(spark: SparkSession, tables_dir: str, text: str = "us") -> DataFrame:
    """Jobs whose location matches the text; 'us', 'usa' or 'united states' use the wide US match."""
    (jobs,) = _tables(spark, tables_dir, "posting_jobs")
    return FL.filter_location(jobs, text).select("id")


LOCATION_FILTER_SQL = "select id from posting_jobs where " + " or ".join(
    f"location ilike '{p}'" for p in FL.US_LOCATION_PATTERNS)


def jobs_with_any_skill_job(spark: SparkSession, tables_dir: str, skills=DEFAULT_SEARCH_SKILLS) -> DataFrame:
    """Jobs tagged with at least one of the skills."""
    jobs, pairs = _tables(spark, tables_dir, "posting_jobs", "posting_skills")
    return FL.jobs_with_any_skill(jobs, pairs, skills).select("id")


JOBS_WITH_ANY_SKILL_SQL = """
select id from posting_jobs where id in (select job_id from posting_skills where skill in ('python', 'docker'))
"""


def attach_skill_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job with its skills as one sorted, comma-separated text."""
    jobs, pairs = _tables(spark, tables_dir, "posting_jobs", "posting_skills")
    return attach_skill_list(jobs, pairs)


ATTACH_SKILL_LIST_SQL = """
select j.id, coalesce((select string_agg(distinct k.skill, ', ' order by k.skill)
                       from posting_skills k where k.job_id = j.id), '') as skills
from posting_jobs j
"""

# Python's white space for str.split(), as an RE2 character class.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
DISPLAY_TEXT_SQL_EXPR = (
    "regexp_replace(regexp_replace(regexp_replace(coalesce(description, ''), '<[^>]+>', '', 'g'), "
    f"'{_WS}+', ' ', 'g'), '^ | $', '', 'g')")


def latest_jobs_search(jobs: DataFrame, versions: DataFrame, skills: DataFrame, environment: str = "production",
                       n: int = 50, keyword: str | None = None, sources=None, skill_filter=None,
                       days_back: int | None = None, location: str | None = None, as_of=None) -> DataFrame:
    """Faceted search: the newest ``n`` (job, board) pairs matching every facet, enriched with
    the job's skills and listing text.  Enrichment runs after the top-n, on ``n`` rows only."""
    rows = provenance(jobs, versions, job_cols=("title", "company", "location", "description", "posted_at"))
    rows = FL.filter_scope(rows, environment, sources)
    pred = A._and(FL.recent_predicate(days_back, _as_of(versions, as_of) if days_back else None),
                  FL.search_predicate(keyword, include_description=True), FL.location_predicate(location))
    rows = A._where(rows, pred)
    if skill_filter:
        tagged = skills.filter(F.col("skill").isin(list(skill_filter))).select("job_id")
        rows = rows.join(tagged, "job_id", "left_semi")
    top = rows.select("job_id", "source").distinct().orderBy(F.col("job_id").desc(), F.col("source").asc()).limit(n)
    top_jobs = jobs.join(top.select(F.col("job_id").alias("id")).distinct(), "id", "left_semi")
    skill_text = attach_skill_list(top_jobs.select("id"), skills.join(top.select("job_id").distinct(), "job_id",
                                                                        "left_semi"))
    return (top.withColumnRenamed("job_id", "id").join(top_jobs, "id", "inner").join(skill_text, "id", "left")
            .select("id", "source", "title", "company", "location", "posted_at",
                    F.coalesce("skills", F.lit("")).alias("skills"), "url",
                    _display_text(F.col("description")).alias("description_full")))


def latest_jobs_search_job(spark: SparkSession, tables_dir: str, environment: str = "production", n: int = 50,
                           keyword: str | None = None, sources=None, skills=None, days_back: int | None = None,
                           location: str | None = None, as_of=None) -> DataFrame:
    """Faceted job search returning the newest matching jobs with board, skills and text."""
    jobs, versions, pairs = _tables(spark, tables_dir, "posting_jobs", "posting_versions", "posting_skills")
    return latest_jobs_search(jobs, versions, pairs, environment, n, keyword, sources, skills, days_back, location,
                              as_of)


LATEST_JOBS_SEARCH_SQL = f"""
with c as (select distinct j.id, v.source from posting_jobs j join posting_versions v on v.url = j.url
           where v.environment = 'production'),
top as (select * from c order by id desc, source asc limit 50)
select j.id, top.source, j.title, j.company, j.location, j.posted_at,
       coalesce((select string_agg(distinct k.skill, ', ' order by k.skill) from posting_skills k
                 where k.job_id = j.id), '') as skills,
       j.url, {DISPLAY_TEXT_SQL_EXPR} as description_full
from top join posting_jobs j on j.id = top.id
"""


def approx_skill_demand_job(spark: SparkSession, tables_dir: str, environment: str = "production",
                            relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct jobs per board and skill (HyperLogLog++ sketches merged map-side)."""
    skills, jobs, versions = _tables(spark, tables_dir, "posting_skills", "posting_jobs", "posting_versions")
    facts = skill_facts(skills, jobs, versions, job_cols=()).filter(F.col("environment") == environment)
    return (facts.groupBy("source", "skill").agg(F.approx_count_distinct("job_id", relative_sd).alias("jobs"))
            .select("source", "skill", F.col("jobs").cast("long")))


def analytics_dashboard_job(spark: SparkSession, tables_dir: str, environment: str = "production", source=None,
                            date_from=None, date_to=None, search: str = "", granularity: str = "auto",
                            as_of=None) -> DataFrame:
    """One refresh of the analytics view, as one long table of (panel, key, skill, source, value).

    Panels: 'kpi' (one row per KPI), 'top_skills', 'by_source', 'matrix' and 'trends'.  All
    panels share one filter set and are planned as one query, so the scans are shared.
    """
    skills, jobs, versions, events = _tables(spark, tables_dir, "posting_skills", "posting_jobs",
                                             "posting_versions", "run_events")
    view = FL.ViewFilter(environment, source, date_from, date_to, search)
    kpis = A.market_kpis(jobs, versions, events, view, as_of)
    kpi_rows = kpis.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("key"), F.col(c).cast("long").alias("value")) for c in kpis.columns])).alias("k")) \
        .select(F.lit("kpi").alias("panel"), F.col("k.key").alias("key"), F.lit(None).cast("string").alias("skill"),
                F.lit(None).cast("string").alias("source"), F.lit(None).cast("timestamp").alias("bucket"),
                F.col("k.value").alias("value"))

    def panel(df: DataFrame, name: str, key: str | None, value: str) -> DataFrame:
        return df.select(F.lit(name).alias("panel"),
                         (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
                         (F.col("skill") if "skill" in df.columns else F.lit(None).cast("string")).alias("skill"),
                         (F.col("source") if "source" in df.columns else F.lit(None).cast("string")).alias("source"),
                         (F.col("bucket") if "bucket" in df.columns else F.lit(None).cast("timestamp")).alias("bucket"),
                         F.col(value).cast("long").alias("value"))

    board_view = FL.ViewFilter(environment, None, date_from, date_to, search)
    top = panel(A.top_skills(skills, jobs, versions, view, 20), "top_skills", "rank", "n")
    by_source = panel(A.top_skills_by_source(skills, jobs, versions, board_view, 10), "by_source", "rank", "n")
    matrix = panel(A.skill_source_matrix(skills, jobs, versions, board_view, 10), "matrix", None, "n")
    trends = panel(A.top_skill_trends(skills, jobs, versions, environment, source, date_from, date_to, granularity),
                   "trends", None, "count")
    return kpi_rows.unionByName(top).unionByName(by_source).unionByName(matrix).unionByName(trends)
