"""Ingest and reprocessing jobs that write the posting store.

Writes always go raw versions -> jobs -> skill pairs, each delta materialized (checkpointed)
before it is appended because its anti-join reads the table it is appended to.  Every step is
an insert-if-absent set difference, so rerunning a job, or resuming one that stopped between
writes, appends nothing twice.  Steps work on rows that are new since their last run (see ``Store``):
what a step has decided about a version or job stays decided, because stores only grow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.dates import bucket_6h, posted_date, utc_date
from hirescope.functions.hashing import fingerprint, version_hash_of, version_hash_of_object
from hirescope.functions.ordering import ordered_ids
from hirescope.functions.skills import dictionary_terms
from hirescope.functions.strict_json import one_json
from hirescope.functions.text import non_blank
from hirescope.operators.dedup import accept_in_order, first_versions
from hirescope.operators.filters import ingested_predicate
from hirescope.operators.tagging import new_skill_pairs, tag_skills
from hirescope.operators.upkeep import EDITED, edited_jobs, redated_jobs
from hirescope.sources.feed import feed_quarantine, feed_payloads, require_loadable
from hirescope.sources.store import Store
from hirescope.sources.tables import POSTING_VERSIONS, SCHEMAS, unique_versions
from hirescope.session import checkpoint_root

_SIX_HOURS = 6 * 3600
JOB_COLUMNS = ("id", "title", "company", "location", "url", "posted_at", "description", "hash")


def stored_version_keys(versions: DataFrame) -> DataFrame:
    """(id, hash, url) of stored versions; the hash is the stored content_hash, or the version hash
    of the row's fields where none was stored."""
    cols = ("id", "source", "external_id", "url", "title", "company", "location", "description", "posted_at", "content_hash")
    return versions.select(*cols).select("id", F.coalesce("content_hash", version_hash_of()).alias("hash"), "url")


def version_keys(store: Store) -> DataFrame:
    """``stored_version_keys`` of the whole store, computed once for each version."""
    versions, newest = store.unseen("posting_versions", "version_keys")
    store.append("version_keys", stored_version_keys(versions))
    store.note("version_keys", newest)
    return store.read("version_keys")


def next_ingest_slot(versions: DataFrame) -> Column:
    """Start of the six-hour slot after the newest stored version: the next scheduled ingest."""
    newest = versions.select(F.max("ingested_at")).scalar()
    return F.timestamp_seconds(F.unix_seconds(bucket_6h(newest)) + _SIX_HOURS)


def _time_value(value, versions: DataFrame) -> Column:
    if value is None:
        return next_ingest_slot(versions)
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def next_id_after(df: DataFrame, col: str = "id") -> Column:
    return F.coalesce(df.select(F.max(col)).scalar(), F.lit(0)) + 1


# ---------------------------------------------------------------- jobs from raw versions

@dataclass
class JobBuild:
    """New jobs and the raw rows set aside because they have no title."""

    new_jobs: DataFrame
    null_titles: DataFrame


def raw_to_jobs(versions: DataFrame, jobs: DataFrame | None, lenient_dates: bool = False,
                apart: str | None = None) -> JobBuild:
    """New jobs from raw versions: in raw-id order, a version becomes a job unless its URL or its
    cross-board fingerprint already belongs to a job or to an earlier accepted version.

    Versions without a URL (null or '') are skipped; versions without a title are set aside.
    ``lenient_dates`` also reads datetimes and epochs as posting dates (see ``posted_date``).  Versions that differ in the
    column ``apart`` never compete: each of its values gets jobs of its own, from an empty job store.
    """
    kept_apart = [] if apart is None else [apart]
    columns = ("id", "title", "company", "location", "url", "posted_at", *kept_apart)

    def keyed(rows: DataFrame) -> DataFrame:
        rows = rows.filter(F.col("title").isNotNull()).withColumn("posted_at", posted_date(F.col("posted_at"), lenient_dates))
        return rows.withColumn("hash", fingerprint(F.col("title"), F.col("company"), F.col("location"), F.col("posted_at")))

    with_url = versions.filter(non_blank(F.col("url")))
    rows = unique_versions(with_url.select(*columns))
    null_titles = rows.filter(F.col("title").isNull()).select("id", "url")
    if apart is None:
        accepted = accept_in_order(keyed(rows).select("id", "url", "hash"), claimed_urls=jobs.select("url"),
                                   claimed_keys=jobs.select("hash"), key_col="hash")
    else:
        accepted = accept_in_order(keyed(rows).select("id", *(F.struct(apart, key).alias(key) for key in ("url", "hash"))),
                                   key_col="hash")
    # Descriptions are read for accepted rows only; those of the whole store never enter a shuffle for distinct rows.
    whole = unique_versions(with_url.select(*columns, "description").join(accepted, "id", "left_semi"))
    new_jobs = keyed(whole).select(*JOB_COLUMNS, *kept_apart)
    return JobBuild(new_jobs, null_titles)


def build_jobs(store: Store, lenient_dates: bool = False) -> JobBuild:
    """Append the jobs ``raw_to_jobs`` accepts over the whole raw store; return what was appended.

    A version that was turned down before is not looked at again, since jobs keep their keys.
    """
    versions, newest = store.unseen("posting_versions", "jobs")
    build = raw_to_jobs(versions, store.read("posting_jobs"), lenient_dates)
    delta = build.new_jobs.checkpoint()
    store.append("posting_jobs", delta)
    store.note("jobs", newest)
    return JobBuild(delta, build.null_titles)


def tag_jobs(store: Store, skill_terms: DataFrame, dictionary: str = "default") -> DataFrame:
    """Append the dictionary's skill pairs not yet stored, over every job; return them.

    Jobs tagged before are tagged again only when the terms of the dictionary have changed.
    """
    terms = dictionary_terms(skill_terms, dictionary)
    version = terms.agg(F.sum(F.xxhash64("skill", "term").cast("decimal(38,0)"))).first()[0]
    step = f"skills of {dictionary} {version}"
    jobs, newest = store.unseen("posting_jobs", step)
    delta = new_skill_pairs(jobs, store.read("posting_skills"), skill_terms, dictionary).checkpoint()
    store.append("posting_skills", delta)
    store.note(step, newest)
    return delta


def reprocess(store: Store, skill_terms: DataFrame, lenient_dates: bool = False) -> DataFrame:
    """Full pass: jobs from every stored raw version, then tags for every job lacking pairs.
    One row of counts; a second pass returns zeros."""
    jobs = build_jobs(store, lenient_dates).new_jobs
    pairs = tag_jobs(store, skill_terms)
    spark = store.spark
    return spark.range(1).select(jobs.select(F.count(F.lit(1))).scalar().cast("long").alias("inserted_jobs"),
                                 pairs.select(F.count(F.lit(1))).scalar().cast("long").alias("inserted_skills"))


# ---------------------------------------------------------------- raw loads

def raw_rows(payloads: DataFrame, environment: str, ingested_at: Column) -> DataFrame:
    """Raw-store rows for payloads that already carry ``id``, ``seq``, ``hash`` and ``payload_json``."""
    out = (payloads.withColumn("ingested_at", ingested_at)
           .withColumn("ingest_date", utc_date(F.col("ingested_at")))
           .withColumn("environment", F.lit(environment))
           .withColumn("content_hash", F.col("hash")))
    return out.select(*[F.col(f.name).cast(f.dataType) if f.name in out.columns else
                        F.lit(None).cast(f.dataType).alias(f.name) for f in POSTING_VERSIONS.fields])


#: Payloads of a load whose hashes may be sent to every task: 64 characters each, so some 50 MB.
SMALL_LOAD = 500_000


def plan_new_versions(stored: DataFrame, payloads: DataFrame, order_cols: list[str], ingested_at=None,
                      seq_col: str | None = None, keys: DataFrame | None = None) -> DataFrame:
    """The payloads an insert-if-absent load in ``order_cols`` order would store on top of
    ``stored``, with new ``id`` (following the order, above every stored id), ``seq`` and
    ``ingested_at``; materialized.

    ``payloads`` carries the payload columns, ``hash`` (its own content hash, or null to use the
    version hash) and ``payload_json``.  ``seq`` is ``seq_col`` when given (the payload's position
    in its run), else the position in this load.  ``keys`` are the ``stored_version_keys``, if at hand.
    """
    start = next_id_after(stored)
    when = _time_value(ingested_at, stored)
    hashed = payloads.withColumn("hash", F.coalesce(F.col("hash"), version_hash_of())).checkpoint()
    # Of the stored keys, only those that the load has too are compared; a small load finds them without a shuffle.
    hashes = hashed.select("hash")
    if hashed.count() <= SMALL_LOAD:
        hashes = F.broadcast(hashes)
    known = (stored_version_keys(stored) if keys is None else keys).select("hash", "url").join(hashes, "hash", "left_semi")
    # The load order as one comparable key: group minima over it need no global sort.
    ordered = hashed.withColumn("ord", F.struct(*order_cols))
    kept = first_versions(ordered, known.checkpoint(), order="ord")
    inserted = ordered_ids(kept.drop("ord"), order_cols, "id", start=start)
    seq = F.col(seq_col).cast("long") if seq_col else F.col("id") - start
    return inserted.withColumn("seq", seq).withColumn("ingested_at", when).checkpoint()


def load_new_versions(store: Store, payloads: DataFrame, order_cols: list[str], environment: str,
                      ingested_at=None, seq_col: str | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Insert-if-absent load of payloads into the raw store (see ``plan_new_versions``);
    returns the inserted payload rows with their new ``id``."""
    keys = version_keys(store) if keys is None else keys
    inserted = plan_new_versions(store.read("posting_versions"), payloads, order_cols, ingested_at, seq_col, keys)
    store.append("posting_versions", raw_rows(inserted, environment, F.col("ingested_at")))
    return inserted


def feed_payload_rows(lines: DataFrame) -> DataFrame:
    """Loadable feed payloads (source not blank) shaped for ``plan_new_versions``."""
    payloads = feed_payloads(lines).filter(non_blank(F.col("source")))
    typed = one_json(F.col("line"), "{", "map<string,variant>")
    return (payloads.withColumn("hash", F.coalesce("content_hash", version_hash_of_object(typed))).drop("content_hash")
            .withColumnRenamed("line", "payload_json"))


def feed_load_raw(store: Store, lines: DataFrame, environment: str = "production", ingested_at=None,
                  strict: bool = False) -> DataFrame:
    """Load JSONL feed lines into the raw store, quarantining unreadable lines.

    Returns one row per inserted line: file_name, line_no, source, url, title, content_hash,
    environment, ingested_at.  The quarantine is written beside the store tables.  With
    ``strict`` an unreadable line fails the load before anything is written.
    """
    checkpoint_root(store.spark)
    if strict:
        lines = require_loadable(lines).checkpoint()
    feed_quarantine(lines).write.mode("append").parquet(f"{store.root}/feed_quarantine")
    inserted = load_new_versions(store, feed_payload_rows(lines), ["file_name", "line_no"], environment, ingested_at)
    return inserted.select("file_name", "line_no", "source", "url", "title", F.col("hash").alias("content_hash"),
                           F.lit(environment).alias("environment"), "ingested_at")


def feed_etl_run(store: Store, lines: DataFrame, skill_terms: DataFrame, environment: str = "production",
                 ingested_at=None, lenient_dates: bool = False) -> DataFrame:
    """Raw load, job dedup and skill tagging of a feed in one job: one row of inserted counts."""
    raw = feed_load_raw(store, lines, environment, ingested_at)
    jobs = build_jobs(store, lenient_dates).new_jobs
    pairs = tag_jobs(store, skill_terms)
    counts = [d.select(F.count(F.lit(1))).scalar().cast("long") for d in (raw, jobs, pairs)]
    return store.spark.range(1).select(counts[0].alias("inserted_raw"), counts[1].alias("inserted_jobs"),
                                       counts[2].alias("inserted_skills"))


# ---------------------------------------------------------------- corrections of stored jobs

def refresh_edited_jobs(store: Store, skill_terms: DataFrame) -> DataFrame:
    """Bring a store's own jobs and their skills up to date with the latest version of each posting; the changes.

    A second run finds nothing to change.
    """
    skills = store.read("posting_skills")
    changes = edited_jobs(store.read("posting_jobs"), store.read("posting_versions"), skills, skill_terms).checkpoint()
    removed = changes.select(F.col("id").alias("job_id"), F.explode("skills_removed").alias("skill"))
    added = changes.select(F.col("id").alias("job_id"), F.explode("skills_added").alias("skill"))
    pairs = (skills.join(changes.select(F.col("id").alias("job_id")), "job_id", "left_semi")
             .join(removed, ["job_id", "skill"], "left_anti").unionByName(added))
    # Jobs come last: a run that stops before finds the same changes again.
    store.correct("posting_skills", changes, pairs)
    store.correct("posting_jobs", changes, changes)
    return changes.select("id", *EDITED, "skills_added", "skills_removed")


def redate_job_store(store: Store, target: Store) -> DataFrame:
    """Write a store's jobs to ``target`` with the dates that ``redated_jobs`` reads; what became of each job.

    Of jobs that turn out to be one posting only the first is kept, with the skills of all.  Later loads into ``target``
    should read dates the same way (``lenient_dates``).
    """
    jobs = store.read("posting_jobs")
    found = redated_jobs(jobs, store.read("posting_versions")).checkpoint()
    kept = found.where("id = kept_id").select("id", "posted_at", "hash")
    target.append("posting_jobs", jobs.drop("posted_at", "hash").join(kept, "id"))
    moved = store.read("posting_skills").join(found.select(F.col("id").alias("job_id"), "kept_id"), "job_id", "left")
    target.append("posting_skills", moved.select(F.coalesce("kept_id", "job_id").alias("job_id"), "skill").distinct())
    return found


def _skill_lists(pairs: DataFrame) -> DataFrame:
    """(id, skills) of every job with a skill; a job has no more of them than the dictionary."""
    return pairs.groupBy(F.col("job_id").alias("id")).agg(F.sort_array(F.collect_set("skill")).alias("skills"))


def _with_skills(jobs: DataFrame, pairs: DataFrame) -> DataFrame:
    return jobs.join(_skill_lists(pairs), "id", "left").withColumn(
        "skills", F.coalesce("skills", F.array().cast("array<string>")))


def withdraw_ingest(store: Store, target: Store, skill_terms: DataFrame, source: str, environment: str,
                    date_from=None, date_to=None) -> DataFrame:
    """Write a store to ``target`` without what one board sent to one environment within whole UTC days.

    Jobs that stand on a withdrawn version go, with their skills.  Postings that these jobs had blocked become jobs, and so
    does any older backlog.  Run events are history and stay.  ``target`` starts without keys and progress marks, so a later
    load accepts the withdrawn payloads again.  Returns (id, action, url, skills) of every job 'removed' or 'added'.
    """
    versions, jobs, skills = (store.read(name) for name in ("posting_versions", "posting_jobs", "posting_skills"))
    faulty = (F.col("source") == source) & (F.col("environment") == environment)
    within = ingested_predicate(date_from, date_to)
    faulty = F.coalesce(faulty if within is None else faulty & within, F.lit(False))
    removed = jobs.join(versions.where(faulty).select("id"), "id", "left_semi").select("id", "url").checkpoint()
    gone = removed.select(F.col("id").alias("job_id"))
    target.append("posting_versions", versions.where(~faulty))
    target.append("posting_jobs", jobs.join(removed, "id", "left_anti"))
    target.append("posting_skills", skills.join(gone, "job_id", "left_anti"))
    target.append("run_events", store.read("run_events"))
    added = build_jobs(target).new_jobs
    named = tag_skills(added, skill_terms).checkpoint()
    target.append("posting_skills", named.join(target.read("posting_skills"), ["job_id", "skill"], "left_anti").checkpoint())
    parts = [_with_skills(rows.select("id", F.lit(action).alias("action"), "url"), pairs)
             for rows, action, pairs in ((removed, "removed", skills.join(gone, "job_id", "left_semi")), (added, "added", named))]
    return parts[0].unionByName(parts[1])


def split_environments(versions: DataFrame, events: DataFrame, skill_terms: DataFrame, root: str) -> DataFrame:
    """Write a store of its own for every environment, and return the jobs of all with their skills.

    URLs and fingerprints block others in their own environment only.  Rows without an environment get the one of
    ``with_environment``.  All stores are written in one pass; ``environment_store`` opens one of them.
    """
    versions, events = with_environment(versions), with_environment(events)
    jobs = raw_to_jobs(versions, None, apart="environment").new_jobs.checkpoint()
    pairs = tag_skills(jobs, skill_terms).checkpoint()
    owners = jobs.select(F.col("id").alias("job_id"), "environment")
    for name, rows in (("posting_versions", versions), ("posting_jobs", jobs), ("run_events", events),
                       ("posting_skills", pairs.join(owners, "job_id"))):
        own = rows.select(*SCHEMAS[name].names, F.concat(F.lit("x"), F.hex("environment")).alias("store"))
        own.write.mode("errorifexists").partitionBy("store").parquet(f"{root}/{name}")
    return _with_skills(jobs.select("environment", "id", "title", "url", "posted_at", "hash"), pairs)


def environment_store(spark: SparkSession, root: str, environment: str) -> Store:
    """One of the stores that ``split_environments`` wrote; the name is in hexadecimal, as it may hold any character."""
    return Store.open(spark, root, part=f"/store=x{environment.encode().hex().upper()}")


def rebuild_raw_store(versions: DataFrame) -> DataFrame:
    """(id, hash) of the stored rows an insert-if-absent load in id order would keep."""
    rows = unique_versions(versions.select("id", "source", "external_id", "url", "title", "company", "location",
                                           "description", "posted_at", "content_hash"))
    keyed = rows.select("id", "url", F.coalesce("content_hash", version_hash_of()).alias("hash"))
    return first_versions(keyed, None, order="id").select("id", "hash")


def version_outcomes(versions: DataFrame, jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What becomes of every stored version, and the versions set aside because they have no title.

    The first result has (id, source, environment, outcome, job_id).  ``outcome`` is 'new' (``raw_to_jobs``
    accepts it), 'stored' (a job has its id), 'no_url', 'no_title', 'url_taken' or 'fingerprint_taken';
    ``job_id`` is the job that the version is or that holds its key.  An accepted version holds its keys
    against later ones only.
    """
    build = raw_to_jobs(versions, jobs)
    new = build.new_jobs.select("id", "url", "hash").checkpoint()
    owners = jobs.select("id", "url", "hash", F.lit(None).cast("long").alias("since")).unionByName(
        new.withColumn("since", F.col("id")))

    def holders(key: str) -> DataFrame:
        return owners.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("id").alias(f"{key}_job"),
                                                                      F.min("since").alias(f"{key}_since"))

    def held(key: str) -> Column:
        return F.col(f"{key}_job").isNotNull() & F.coalesce(F.col(f"{key}_since") < F.col("id"), F.lit(True))

    rows = unique_versions(versions.select("id", "source", "environment", "url", "title", "company", "location", "posted_at"))
    rows = rows.withColumn("hash", fingerprint(F.col("title"), F.col("company"), F.col("location"),
                                               posted_date(F.col("posted_at"))))
    own = new.select("id", F.lit("new").alias("own")).unionByName(
        jobs.select("id", F.lit("stored").alias("own")).join(new, "id", "left_anti"))
    outcome = (F.when(F.col("own").isNotNull(), F.col("own")).when(~non_blank(F.col("url")), "no_url")
               .when(F.col("title").isNull(), "no_title").when(held("url"), "url_taken")
               .when(held("hash"), "fingerprint_taken"))
    job = (F.when(F.col("own").isNotNull(), F.col("id")).when(F.col("outcome") == "url_taken", F.col("url_job"))
           .when(F.col("outcome") == "fingerprint_taken", F.col("hash_job")))
    found = (rows.join(own, "id", "left").join(holders("url"), "url", "left").join(holders("hash"), "hash", "left")
             .withColumn("outcome", outcome))
    return found.select("id", "source", "environment", "outcome", job.alias("job_id")), build.null_titles


def with_environment(rows: DataFrame) -> DataFrame:
    """The rows with a missing environment filled: 'test' for source 'sample', else 'production'."""
    rule = F.when(F.col("source") == "sample", F.lit("test")).otherwise(F.lit("production"))
    return rows.withColumn("environment", F.coalesce(F.col("environment"), rule))


def backfill_environment(versions: DataFrame, events: DataFrame, out_root: str) -> DataFrame:
    """Fill the missing environment of raw versions and run events (see ``with_environment``), writing both
    tables anew under ``out_root``; returns the row summary."""
    new_versions, new_events = with_environment(versions), with_environment(events)
    new_versions.write.mode("errorifexists").parquet(f"{out_root}/posting_versions")
    new_events.write.mode("errorifexists").parquet(f"{out_root}/run_events")
    spark = versions.sparkSession
    v = spark.read.parquet(f"{out_root}/posting_versions")
    e = spark.read.parquet(f"{out_root}/run_events")
    return (v.select(F.lit("posting_versions").alias("table_name"), F.col("id").alias("row_id"), "source", "environment")
            .unionByName(e.select(F.lit("run_events").alias("table_name"), F.col("run_id").alias("row_id"), "source",
                                  "environment")))
