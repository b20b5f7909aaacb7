"""Filters of the analytics views and job search.

All filters are column predicates, so Catalyst pushes each one to the side of a join that
owns its columns and, for plain comparisons, into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.dates import as_date, utc_date, utc_midnight
from hirescope.functions.text import ilike_contains, literal_contains_ci

# Location texts that switch on the wide United States match.
US_ALIASES = ("us", "usa", "united states")
# ILIKE patterns of the wide United States match: country spellings, a trailing ", XX"
# state code, and major US cities and areas.
US_LOCATION_PATTERNS = (
    "%United States%", "%USA%", "%US%", "%, __",
    "%New York%", "%Los Angeles%", "%San Francisco%", "%Bay Area%", "%Chicago%", "%Boston%",
    "%Seattle%", "%Austin%", "%Denver%", "%Portland%", "%Miami%", "%Atlanta%", "%Dallas%",
    "%Houston%", "%Phoenix%", "%Philadelphia%", "%San Diego%", "%Washington%",
)


def source_list(sources: str | Iterable[str] | None) -> list[str]:
    """Normalise a source argument: a name or a list; blank or empty means all."""
    if sources is None:
        return []
    if isinstance(sources, str):
        return [sources] if sources.strip() else []
    return [s for s in sources if s is not None and s != ""]


def date_value(value) -> Column | None:
    """A date argument as a Column (a date, ISO text or an existing Column)."""
    if value is None or isinstance(value, Column):
        return value
    day = as_date(value)
    return None if day is None else F.lit(day)


def scope_predicate(environment: str, sources=None, env_col: str = "environment",
                    source_col: str = "source") -> Column:
    pred = F.col(env_col) == F.lit(environment)
    names = source_list(sources)
    if names:
        pred = pred & F.col(source_col).isin(names)
    return pred


def filter_scope(df: DataFrame, environment: str = "production", sources=None) -> DataFrame:
    """Rows of one environment (exact; null matches nothing) and, if given, of some boards."""
    return df.filter(scope_predicate(environment, sources))


def posted_predicate(date_from=None, date_to=None, col: str = "posted_at") -> Column | None:
    lo, hi = date_value(date_from), date_value(date_to)
    pred = None
    if lo is not None:
        pred = F.col(col) >= lo
    if hi is not None:
        upper = F.col(col) <= hi
        pred = upper if pred is None else pred & upper
    return pred


def filter_posted(df: DataFrame, date_from=None, date_to=None, col: str = "posted_at") -> DataFrame:
    """Inclusive posting-date range; any bound drops undated rows."""
    pred = posted_predicate(date_from, date_to, col)
    return df if pred is None else df.filter(pred)


def preset_from(as_of, days: int) -> Column:
    """Lower bound of a 'last N days' preset."""
    return F.date_sub(date_value(as_of), days)


def ingested_predicate(date_from=None, date_to=None, col: str = "ingested_at") -> Column | None:
    """Whole UTC days: at or after date_from 00:00 and before date_to + 1 day 00:00."""
    pred = None
    lo, hi = as_date(date_from), as_date(date_to)
    if lo is not None:
        pred = F.col(col) >= F.lit(utc_midnight(lo))
    if hi is not None:
        upper = F.col(col) < F.lit(utc_midnight(hi + dt.timedelta(days=1)))
        pred = upper if pred is None else pred & upper
    return pred


def filter_ingested(df: DataFrame, date_from=None, date_to=None, col: str = "ingested_at") -> DataFrame:
    pred = ingested_predicate(date_from, date_to, col)
    return df if pred is None else df.filter(pred)


def search_predicate(text: str | None, include_description: bool = False) -> Column | None:
    """ILIKE '%text%' on title, company or location (and description if asked)."""
    if text is None or text == "":
        return None
    cols = ["title", "company", "location"] + (["description"] if include_description else [])
    pred = None
    for name in cols:
        hit = F.coalesce(ilike_contains(F.col(name), text), F.lit(False))
        pred = hit if pred is None else pred | hit
    return pred


def filter_search(df: DataFrame, text: str | None, include_description: bool = False) -> DataFrame:
    pred = search_predicate(text, include_description)
    return df if pred is None else df.filter(pred)


def effective_date(posted_col: str = "posted_at", ingested_col: str = "ingested_at") -> Column:
    """Posting date, or the UTC ingest date when the job is undated."""
    return F.coalesce(F.col(posted_col), utc_date(F.col(ingested_col)))


def recent_predicate(days: int | None, as_of) -> Column | None:
    if not days:
        return None
    return effective_date() >= F.date_sub(date_value(as_of), int(days))


def filter_recent(df: DataFrame, days: int | None, as_of) -> DataFrame:
    pred = recent_predicate(days, as_of)
    return df if pred is None else df.filter(pred)


def location_predicate(text: str | None, col: str = "location",
                       aliases: dict[str, list[str]] | None = None) -> Column | None:
    """Rows whose location matches ``text``.

    ``aliases`` maps a trimmed, lower-cased search text to the ILIKE patterns it stands for; by
    default 'us', 'usa' and 'united states' expand to the wide United States patterns.  Any other
    text is a case-insensitive substring (ILIKE '%text%').
    """
    if text is None or text == "":
        return None
    if aliases is None:
        aliases = {alias: list(US_LOCATION_PATTERNS) for alias in US_ALIASES}
    loc = F.col(col)
    patterns = aliases.get(text.strip().lower())
    if patterns:
        pred = None
        for pattern in patterns:
            hit = loc.ilike(pattern)
            pred = hit if pred is None else pred | hit
        return F.coalesce(pred, F.lit(False))
    return F.coalesce(ilike_contains(loc, text), F.lit(False))


def filter_location(df: DataFrame, text: str | None, col: str = "location",
                    aliases: dict[str, list[str]] | None = None) -> DataFrame:
    pred = location_predicate(text, col, aliases)
    return df if pred is None else df.filter(pred)


def keyword_predicate(search: str | None) -> Column | None:
    """The boards' ingest search: lower(search) as a literal substring of
    lower(title + ' ' + company + ' ' + description), nulls read as ''."""
    if search is None or search == "":
        return None
    blob = F.concat_ws(" ", *(F.coalesce(F.col(c), F.lit("")) for c in ("title", "company", "description")))
    return literal_contains_ci(blob, search)


def filter_keyword(df: DataFrame, search: str | None) -> DataFrame:
    pred = keyword_predicate(search)
    return df if pred is None else df.filter(pred)


def jobs_with_any_skill(jobs: DataFrame, skills: DataFrame, wanted: Iterable[str] | None) -> DataFrame:
    """Jobs having a pair with any listed skill (exact names); an empty list keeps every job."""
    names = [s for s in (wanted or []) if s is not None]
    if not names:
        return jobs
    tagged = skills.filter(F.col("skill").isin(names)).select(F.col("job_id").alias("id"))
    return jobs.join(tagged, "id", "left_semi")


@dataclass(frozen=True)
class ViewFilter:
    """The filter set of the analytics view."""

    environment: str = "production"
    sources: tuple[str, ...] | str | None = None
    date_from: object = None
    date_to: object = None
    search: str = ""

    def job_predicate(self, with_dates: bool = True) -> Column | None:
        preds = [p for p in (posted_predicate(self.date_from, self.date_to) if with_dates else None,
                             search_predicate(self.search)) if p is not None]
        if not preds:
            return None
        out = preds[0]
        for p in preds[1:]:
            out = out & p
        return out

    def version_predicate(self) -> Column:
        return scope_predicate(self.environment, self.sources)
