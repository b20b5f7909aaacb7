"""Normalizers of landed job-board responses.

Each board's API response is landed as text, one row per fetched page
(``batch_id, source, page, landed_at, body``).  A normalizer turns the pages of one board into
canonical postings.  Items are parsed as ``map<string,string>`` so a key that is absent can be
told from a JSON null, which the boards' fallbacks depend on; nested values arrive as JSON text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions.hashing import url_key16
from hirescope.functions.strict_json import one_json
from hirescope.functions.text import clean_board_description, is_blank, literal_contains_ci, non_blank, python_str
from hirescope.sources.tables import unique_pages

ITEM = "map<string,string>"
STRING_ARRAY = "array<string>"
# Fallback URL prefix remoteok uses for items without a url.
REMOTEOK_JOB_URL = "https://remoteok.com/remote-jobs/"
# The paged board is read for at most this many pages per batch.
ARBEITNOW_MAX_PAGES = 10

CANONICAL_COLUMNS = ("batch_id", "page", "item_pos", "source", "external_id", "url", "title", "company", "location",
                     "posted_at", "description", "tags", "job_type", "category", "remote", "content_hash")


# A landed response file: <board>/<batch_id>/<page>.json below the landing folder.
LANDED_FILE = r"/([^/]+)/([0-9]+)/([0-9]+)\.json$"


def landed_pages_of_files(files: DataFrame) -> DataFrame:
    """Landed pages from whole response files read with their ``_metadata`` (``_path``,
    ``landed_at`` = modification time, ``body``); files outside the layout are skipped."""
    files = files.filter(F.col("_path").rlike(LANDED_FILE))
    return files.select(
        F.regexp_extract("_path", LANDED_FILE, 2).cast("long").alias("batch_id"),
        F.regexp_extract("_path", LANDED_FILE, 1).alias("source"),
        F.regexp_extract("_path", LANDED_FILE, 3).cast("int").alias("page"),
        "landed_at", "body")


def response_file_columns() -> list[Column]:
    return [F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("body")]


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages ``(batch_id, source, page, landed_at, body)`` from response files laid out as
    ``<folder>/<board>/<batch_id>/<page>.json``; ``landed_at`` is the file's modification time.

    Each file is one fetched page and is read whole (a page is one API response, so a row is
    bounded by the response size); files are spread over tasks like any file scan.  Files that
    do not follow the layout are skipped.  A missing folder raises.
    """
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
             .option("wholetext", "true").text(folder).select(*response_file_columns()))
    return landed_pages_of_files(files)


def _board_pages(pages: DataFrame, board: str) -> DataFrame:
    return unique_pages(pages.filter(F.col("source") == board).select("batch_id", "page", "body"))


def _field(m: Column, key: str) -> Column:
    return m.getItem(key)


def _has(m: Column, key: str) -> Column:
    return F.map_contains_key(m, key)


def _cap_per_batch(items: DataFrame, limit: int | None) -> DataFrame:
    if limit is None:
        return items
    w = Window.partitionBy("batch_id").orderBy("page", "item_pos")
    return items.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= limit).drop("_n")


def _search_text(*parts: Column) -> Column:
    return F.concat_ws(" ", *parts)


def normalize_remotive(pages: DataFrame, limit: int | None = 100) -> DataFrame:
    """Canonical postings of landed remotive responses: the first ``limit`` items per batch.

    ``external_id`` is the id as text ('None' when missing); the description is cleaned of HTML
    (tags to spaces, entities decoded once, no-break spaces to spaces, ends stripped).
    """
    body = F.col("body")
    parsed = one_json(body, "{", f"struct<jobs: {STRING_ARRAY}>").getField("jobs")
    items = (_board_pages(pages, "remotive")
             .select("batch_id", "page", F.posexplode(parsed).alias("item_pos", "item"))
             .withColumn("m", F.from_json("item", ITEM)).filter(F.col("m").isNotNull()))
    items = _cap_per_batch(items, limit)
    m = F.col("m")
    return items.select(
        "batch_id", "page", F.col("item_pos").cast("int"), F.lit("remotive").alias("source"),
        python_str(_field(m, "id")).alias("external_id"),
        _field(m, "url").alias("url"), _field(m, "title").alias("title"),
        _field(m, "company_name").alias("company"), _field(m, "candidate_required_location").alias("location"),
        _field(m, "publication_date").alias("posted_at"),
        clean_board_description(_field(m, "description")).alias("description"),
        F.from_json(_field(m, "tags"), STRING_ARRAY).alias("tags"),
        _field(m, "job_type").alias("job_type"), _field(m, "category").alias("category"))


def _or_else(col: Column, fallback: Column) -> Column:
    return F.when(non_blank(col), col).otherwise(fallback)


def normalize_remoteok(pages: DataFrame, search: str | None = None, limit: int | None = 100) -> DataFrame:
    """Canonical postings of landed remoteok responses.

    The response is an array whose element 0 is metadata; elements 1.. are items.  The first
    ``limit`` items of a batch are taken, then the keyword search is applied.  Blank fields take
    the board's fallbacks: url from the id, position then title, location 'Remote', date then
    epoch, tags [] when absent.
    """
    body = F.col("body")
    arr = one_json(body, "[", STRING_ARRAY)
    arr = F.when(F.size(arr) >= 2, arr)
    items = (_board_pages(pages, "remoteok")
             .select("batch_id", "page", F.posexplode(arr).alias("item_pos", "item"))
             .filter(F.col("item_pos") >= 1)
             .withColumn("m", F.from_json("item", ITEM)).filter(F.col("m").isNotNull()))
    items = _cap_per_batch(items, limit)
    m = F.col("m")
    item_id = _field(m, "id")
    out = items.select(
        "batch_id", "page", F.col("item_pos").cast("int"), F.lit("remoteok").alias("source"),
        F.when(~_has(m, "id"), F.lit("")).otherwise(python_str(item_id)).alias("external_id"),
        _or_else(_field(m, "url"), F.concat(F.lit(REMOTEOK_JOB_URL), python_str(item_id))).alias("url"),
        _or_else(_field(m, "position"), _or_else(_field(m, "title"), F.lit(""))).alias("title"),
        _or_else(_field(m, "company"), F.lit("")).alias("company"),
        _or_else(_field(m, "location"), F.lit("Remote")).alias("location"),
        _or_else(_field(m, "date"), _field(m, "epoch")).alias("posted_at"),
        _or_else(_field(m, "description"), F.lit("")).alias("description"),
        F.when(_has(m, "tags"), F.from_json(_field(m, "tags"), STRING_ARRAY))
        .otherwise(F.array().cast(STRING_ARRAY)).alias("tags"))
    if search:
        out = out.filter(literal_contains_ci(_search_text(F.col("title"), F.col("company"), F.col("description")), search))
    return out


def _utc_iso_seconds(seconds: Column) -> Column:
    """ISO text of epoch seconds in UTC with '+00:00', microseconds shown only when non-zero
    (as Python's isoformat does); null outside years 1..9999."""
    micros = F.round(seconds * 1_000_000).cast("long")
    days = F.floor(micros / 86_400_000_000)
    rem = micros - days * 86_400_000_000
    secs = F.floor(rem / 1_000_000)
    frac = rem - secs * 1_000_000

    def two(v):
        return F.lpad(v.cast("string"), 2, "0")

    clock = F.concat(two(F.floor(secs / 3600)), F.lit(":"), two(F.floor(secs / 60) % 60), F.lit(":"), two(secs % 60))
    frac_text = F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    text = F.concat(F.date_from_unix_date(days.cast("int")).cast("string"), F.lit("T"), clock, frac_text,
                    F.lit("+00:00"))
    in_range = (seconds >= -62135596800) & (seconds < 253402300800)
    return F.when(in_range, text)


def arbeitnow_page_chain(pages: DataFrame) -> DataFrame:
    """Per landed arbeitnow page: whether a reader following ``links.next`` from page 1 reads it
    (``included``), whether it would ask for the next page (``goes_on``) and its ``data`` items.

    A page is read when every earlier page 1..p-1 is present, a JSON object with a non-empty
    ``data`` array and a non-blank ``links.next``, and p is at most the page limit.  Pages
    outside 1..limit are never read and have no row.
    """
    body = F.col("body")
    parsed = one_json(body, "{", f"struct<data: {STRING_ARRAY}, links: {ITEM}>")
    # Only pages 1..limit can be read, so each batch's window holds at most the page limit.
    p = pages.filter(F.col("page").between(1, ARBEITNOW_MAX_PAGES)).select("batch_id", "page", parsed.alias("doc"))
    valid = F.col("doc").isNotNull() & F.coalesce(F.size(F.col("doc.data")) > 0, F.lit(False))
    goes_on = valid & non_blank(F.col("doc.links").getItem("next")) & (F.col("page") < ARBEITNOW_MAX_PAGES)
    w = Window.partitionBy("batch_id").orderBy("page")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    p = (p.withColumn("_valid", valid).withColumn("goes_on", goes_on)
         .withColumn("_rn", F.row_number().over(w))
         .withColumn("_prior_ok", F.coalesce(F.min(goes_on.cast("int")).over(earlier), F.lit(1))))
    included = (F.col("_valid") & (F.col("page") == F.col("_rn")) & (F.col("_prior_ok") == 1)
                & (F.col("page") <= ARBEITNOW_MAX_PAGES))
    return p.select("batch_id", "page", included.alias("included"), "goes_on", F.col("doc.data").alias("data"))


def _arbeitnow_included_pages(pages: DataFrame) -> DataFrame:
    return arbeitnow_page_chain(pages).filter(F.col("included")).select("batch_id", "page", "data")


def batch_completeness(pages: DataFrame) -> DataFrame:
    """(batch_id, source, complete): whether a batch's landed pages are all a reader would fetch.

    Single-response boards are complete once page 1 is there.  For the paged board the reader
    follows links from page 1; the batch is complete when the last page it reads asks for no
    next page, or the next page has landed (and ends the chain by being unusable).
    """
    pages = unique_pages(pages.select("batch_id", "source", "page", "body"))
    chain = arbeitnow_page_chain(pages.filter(F.col("source") == "arbeitnow"))
    paged = chain.groupBy("batch_id").agg(
        F.max(F.when(F.col("included"), F.col("page"))).alias("last"),
        F.max_by(F.col("goes_on"), F.when(F.col("included"), F.col("page"))).alias("last_goes_on"),
        F.collect_set("page").alias("pages"))
    paged_complete = paged.select(
        "batch_id", (F.array_contains("pages", 1)
                     & (F.col("last").isNull() | ~F.col("last_goes_on")
                        | F.array_contains("pages", F.col("last") + 1))).alias("paged_complete"))
    summary = pages.groupBy("batch_id").agg(F.min("source").alias("source"),
                                            F.max((F.col("page") == 1).cast("int")).alias("has_first"))
    return summary.join(paged_complete, "batch_id", "left").select(
        "batch_id", "source",
        F.when(F.col("source") == "arbeitnow", F.coalesce("paged_complete", F.lit(False)))
        .otherwise(F.col("has_first") == 1).alias("complete"))


def arbeitnow_items(pages: DataFrame, every_page: bool = False) -> DataFrame:
    """Items of landed arbeitnow pages as (batch_id, page, item_pos, m, t) with the item map and
    its typed fields; by default only the pages a link-following reader reaches."""
    board = _board_pages(pages, "arbeitnow")
    if every_page:
        body = F.col("body")
        data = one_json(body, "{", f"struct<data: {STRING_ARRAY}>").getField("data")
        read = board.select("batch_id", "page", data.alias("data"))
    else:
        read = _arbeitnow_included_pages(board)
    return (read.select("batch_id", "page", F.posexplode("data").alias("item_pos", "item"))
            .withColumn("m", F.from_json("item", ITEM))
            .withColumn("t", F.from_json("item", "struct<created_at: double, remote: boolean>"))
            .filter(F.col("m").isNotNull()))


def arbeitnow_external_id(m: Column) -> Column:
    url = _field(m, "url")
    return _or_else(_field(m, "slug"), url_key16(url))


def arbeitnow_content_hash(m: Column) -> Column:
    """MD5 of title|company_name|description: an absent field reads '', a JSON null 'None'."""
    def text(key):
        return F.when(~_has(m, key), F.lit("")).otherwise(python_str(_field(m, key)))
    return F.md5(F.concat_ws("|", text("title"), text("company_name"), text("description")))


def normalize_arbeitnow(pages: DataFrame, search: str | None = None, limit: int | None = 100) -> DataFrame:
    """Canonical postings of landed arbeitnow pages, following page links.

    Items without url or title are dropped; the keyword search applies before the cap of
    ``limit`` kept postings per batch.  created_at (epoch seconds) becomes UTC ISO text; tags
    and job_types are joined (null if empty); remote defaults to false when absent.
    """
    items = arbeitnow_items(pages)
    m = F.col("m")
    items = items.filter(non_blank(_field(m, "url")) & non_blank(_field(m, "title")))
    description = F.when(~_has(m, "description"), F.lit("")).otherwise(_field(m, "description"))
    if search:
        blob = _search_text(_field(m, "title"), python_str(_field(m, "company_name")), python_str(description))
        items = items.filter(literal_contains_ci(blob, search))
    items = _cap_per_batch(items, limit)
    created = F.col("t.created_at")
    tags = F.concat(F.coalesce(F.from_json(_field(m, "tags"), STRING_ARRAY), F.array().cast(STRING_ARRAY)),
                    F.coalesce(F.from_json(_field(m, "job_types"), STRING_ARRAY), F.array().cast(STRING_ARRAY)))
    return items.select(
        "batch_id", "page", F.col("item_pos").cast("int"), F.lit("arbeitnow").alias("source"),
        arbeitnow_external_id(m).alias("external_id"), _field(m, "url").alias("url"),
        _field(m, "title").alias("title"), _field(m, "company_name").alias("company"),
        _field(m, "location").alias("location"),
        F.when(created != 0, _utc_iso_seconds(created)).alias("posted_at"),
        description.alias("description"),
        F.when(F.size(tags) > 0, tags).alias("tags"),
        F.when(~_has(m, "remote"), F.lit(False)).otherwise(F.col("t.remote")).alias("remote"),
        arbeitnow_content_hash(m).alias("content_hash"))


def arbeitnow_keys(pages: DataFrame) -> DataFrame:
    """Board id and content hash of every landed arbeitnow item with a URL, on every page."""
    items = arbeitnow_items(pages, every_page=True).filter(non_blank(_field(F.col("m"), "url")))
    m = F.col("m")
    return items.select("batch_id", "page", F.col("item_pos").cast("int"),
                        arbeitnow_external_id(m).alias("external_id"),
                        arbeitnow_content_hash(m).alias("content_hash"))


Normalizer = Callable[[DataFrame, "str | None", "int | None"], DataFrame]

NORMALIZERS: dict[str, Normalizer] = {
    "remotive": lambda pages, search, limit: normalize_remotive(pages, limit),
    "arbeitnow": normalize_arbeitnow,
    "remoteok": normalize_remoteok,
}
# Order of the boards in the merged feed; the earlier board wins a cross-post.
FEED_ORDER = ("remotive", "arbeitnow", "remoteok")


def canonical(df: DataFrame) -> DataFrame:
    """Conform a normalizer's output to the canonical feed columns (absent ones null)."""
    types = {"batch_id": "bigint", "page": "int", "item_pos": "int", "tags": STRING_ARRAY, "remote": "boolean"}
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(types.get(c, "string")).alias(c)
                       for c in CANONICAL_COLUMNS])


def board_postings(pages: DataFrame, search: str | None = None, limit: int | None = 100,
                   boards: tuple[str, ...] = FEED_ORDER, normalizers: dict[str, Normalizer] | None = None) -> DataFrame:
    """The canonical postings of several boards in no order, with the number of their board in ``_board``.
    An unknown board name raises ValueError."""
    registry = dict(NORMALIZERS)
    registry.update(normalizers or {})
    unknown = [b for b in boards if b not in registry]
    if unknown:
        raise ValueError(f"unknown board(s) {unknown}; known: {sorted(registry)}")
    parts = [canonical(registry[b](pages, search, limit)).withColumn("_board", F.lit(i))
             for i, b in enumerate(boards)]
    feed = parts[0]
    for part in parts[1:]:
        feed = feed.unionByName(part)
    return feed


def union_board_feeds(pages: DataFrame, search: str | None = None, limit: int | None = 100,
                      boards: tuple[str, ...] = FEED_ORDER,
                      normalizers: dict[str, Normalizer] | None = None) -> DataFrame:
    """One canonical feed of several boards with ``feed_rank`` ordering it: boards in the given
    order, then batch_id, page, item_pos.  An unknown board name raises ValueError."""
    from hirescope.functions.ordering import ordered_ids

    feed = board_postings(pages, search, limit, boards, normalizers)
    ranked = ordered_ids(feed, ["_board", "batch_id", "page", "item_pos"], "feed_rank")
    return ranked.select("batch_id", "page", "item_pos", "feed_rank", *CANONICAL_COLUMNS[3:])


def missing_keys(*named: tuple[str, Column]) -> Column:
    """', '-joined names of the blank columns (null or ''), in the given order; '' if none."""
    return F.concat_ws(", ", F.array_compact(F.array(*[F.when(is_blank(col), F.lit(name)) for name, col in named])))
