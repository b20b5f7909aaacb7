"""JSONL feed files dropped for manual load, one row per line (``file_name, line_no, line``).

Each line should hold one payload object.  Lines that are empty or white space are skipped;
lines that do not parse as one JSON object, or whose source is blank, are quarantined with a
reason; the rest are payloads.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions.strict_json import one_json
from hirescope.functions.text import is_blank, strip_ws
from hirescope.sources.landed import ITEM, STRING_ARRAY, missing_keys

PAYLOAD_FIELDS = ("source", "external_id", "url", "title", "company", "location", "description", "posted_at",
                  "job_type", "category", "content_hash")


# Scheme and authority of a URI ("file:", "hdfs://namenode", "s3a://bucket"), removed to compare paths.
_URI_HEAD = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def read_feed_files(spark: SparkSession, folder: str, name_glob: str = "*.jsonl") -> DataFrame:
    """(file_name, line_no, line) for every line of the files under ``folder`` (any depth) whose
    name matches ``name_glob``; ``file_name`` is the path below ``folder``, ``line_no`` counts from 1.

    Files are read in parallel splits.  A line belongs to the split it starts in and the lines of
    a split are numbered in order by the scan, so a line's number is the count of lines in the
    file's earlier splits (one small row per split) plus its place in its own split: no sort or
    shuffle of the lines, and a large file never sits in one task.  A missing folder raises.
    """
    root = re.sub(_URI_HEAD, "", folder).rstrip("/") + "/"
    scan = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", name_glob).text(folder)
            .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"),
                    F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line")))
    splits = scan.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    path = F.regexp_replace(F.col("_path"), _URI_HEAD, "")
    below = F.when(path.startswith(root), F.substring(path, F.lit(len(root) + 1), F.length(path))).otherwise(path)
    return scan.join(splits, ["_path", "_block"], "inner").select(
        below.alias("file_name"), (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"), "line")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their parsed object ``m`` (null when the line is not one JSON object)."""
    text = F.col("line")
    body = one_json(text, "{", ITEM)
    return (lines.filter(strip_ws(text) != "")
            .select("file_name", "line_no", "line", body.alias("m")))


def feed_payloads(lines: DataFrame) -> DataFrame:
    """Payload rows of the feed: every non-blank line that is one JSON object, blank source or not.

    ``has_content_hash`` tells whether the line carried a non-null content_hash.
    """
    rows = parsed_lines(lines).filter(F.col("m").isNotNull())
    m = F.col("m")
    cols = [m.getItem(f).alias(f) for f in PAYLOAD_FIELDS]
    return rows.select(
        "file_name", "line_no", "line", *cols,
        F.from_json(m.getItem("tags"), STRING_ARRAY).alias("tags"),
        F.when(F.lower(m.getItem("remote")) == "true", True).when(F.lower(m.getItem("remote")) == "false", False)
        .alias("remote"))


def feed_quarantine(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, reason, line): 'bad_json' for a line that is not one JSON object,
    'missing_source' for one whose source is absent, null or ''."""
    rows = parsed_lines(lines)
    reason = (F.when(F.col("m").isNull(), F.lit("bad_json"))
              .when(is_blank(F.col("m").getItem("source")), F.lit("missing_source")))
    return rows.select("file_name", "line_no", reason.alias("reason"), "line").filter(F.col("reason").isNotNull())


def require_loadable(lines: DataFrame) -> DataFrame:
    """The non-blank lines, failing the job at the first line that ``feed_quarantine`` would set
    aside (strict loading); the check runs inside the scan, with no separate pass."""
    rows = parsed_lines(lines)
    reason = (F.when(F.col("m").isNull(), F.lit("bad_json"))
              .when(is_blank(F.col("m").getItem("source")), F.lit("missing_source")))
    message = F.concat(F.lit("cannot load feed line "), F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"),
                       F.lit(" ("), reason, F.lit(")"))
    check = F.when(reason.isNotNull(), F.raise_error(message)).cast("boolean")
    return rows.filter(F.coalesce(check, F.lit(True))).select("file_name", "line_no", "line")


def validate_feed_payloads(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed's payloads into (valid, warnings).

    A payload misses a key among source, url, title when it is absent, null or ''.  Each
    warning reads ``[file] Payload i: Missing required keys: ...`` with i the 0-based line.
    """
    payloads = feed_payloads(lines)
    missing = missing_keys(("source", F.col("source")), ("url", F.col("url")), ("title", F.col("title")))
    flagged = payloads.withColumn("missing", missing)
    warnings = flagged.filter(F.col("missing") != "").select(
        "file_name", "line_no", "missing",
        F.concat(F.lit("["), F.col("file_name"), F.lit("] Payload "), (F.col("line_no") - 1).cast("string"),
                 F.lit(": Missing required keys: "), F.col("missing")).alias("warning"))
    valid = flagged.filter(F.col("missing") == "").drop("missing")
    return valid, warnings
