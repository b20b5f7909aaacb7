"""Quality rules for documents: the shape of each text, and lines that many documents of a host share.

Templates leave the same lines in many documents of one host.  Normalised lines are hashed and the
distinct documents behind each line are counted per host.  Lines above the limit are removed, and a
document that consists mostly of such lines is rejected.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hirescope.llm.carried import packed, unpacked

MIN_WORDS = 50


def text_shape(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated three-word windows."""
    text = text or ""
    data = text.encode()
    words = data.split()  # ends words at ASCII white space only
    white = len(data) - sum(map(len, words))
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, twice = set(), set()
        for window in windows:
            (twice if window in seen else seen).add(window)
        covered = bytearray(len(words))
        for i, window in enumerate(windows):
            if window in twice:
                covered[i:i + 3] = b"\1\1\1"
        repeated = sum(covered)
    return (len(words), len(text) - white, len(data) - len(data.translate(None, b"#*$%&|<>")),
            len(lines) - len(set(lines)), repeated)


SHAPE = StructType([StructField(name, LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")])


@F.pandas_udf(SHAPE)
def shape(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_shape(text) for text in texts], columns=SHAPE.names)


def normalised(line: Column) -> Column:
    """A line in lower case, with each run of white space as one space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))


def hashed_lines(text: Column) -> Column:
    """Hash and length of every line of a text that is not blank."""
    lines = F.transform(F.split(text, "\n"), normalised)
    return F.transform(F.filter(lines, lambda line: line != ""),
                       lambda line: F.struct(F.xxhash64(line).alias("line"), F.length(line).alias("chars")))


def frequent_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """(host, line) of the normalised lines that stand in at least ``min_documents`` documents of a host.

    Copies of a document count once, else any text copied often would look like a template.  Documents are copies
    if all their normalised lines agree; one line of its own makes a document another one, however much is shared.
    """
    hashes = F.array_sort(F.array_distinct(hashed_lines(F.col("text")).getField("line")))
    marked = docs.select("host", hashes.alias("lines"))
    each = marked.select("host", F.xxhash64("lines").alias("document"), F.explode("lines").alias("line"))
    return (each.distinct().groupBy("host", "line").agg(F.count("*").alias("documents"))
            .where(F.col("documents") >= min_documents).select("host", "line"))


def check_quality(docs: DataFrame, host: str = "source", min_documents: int = 20,
                  max_removed: float = 0.7) -> DataFrame:
    """The shape of every text, its template lines, and whether the document is kept.

    Returns doc_id, text, the columns of ``SHAPE``; template_lines, the hashes of its lines that are frequent at
    its host; removed_share, the share of the text's characters in those lines; base_failed (under 50 words,
    or over half of the words in repeated windows); kept, which is false for failed and for depleted
    documents, those with over ``max_removed`` of the text in template lines; and the other columns inside
    ``carried``.  Null texts count as empty.  Rows without a host are taken as one host.  Rows with one doc_id
    share their template lines.
    """
    named = docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"))
    lines = named.select("doc_id", "host", F.explode(hashed_lines(F.col("text")).getField("line")).alias("line"))
    found = lines.join(frequent_lines(named, min_documents), ["host", "line"], "left_semi").groupBy("doc_id").agg(
        F.collect_set("line").alias("template_lines"))
    parts = packed(docs, "doc_id", "text").withColumns(
        {"shape": shape("text"), "lines": F.coalesce(hashed_lines(F.col("text")), F.array())})

    def total(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda chars, line: chars + line["chars"])

    template = F.filter("lines", lambda line: F.array_contains("template_lines", line["line"]))
    share = F.when(F.col("template_lines").isNull(), 0.0).otherwise(total(template) / total(F.col("lines")))
    failed = (F.col("shape.n_words") < MIN_WORDS) | (100 * F.col("shape.n_repeat_words") > 50 * F.col("shape.n_words"))
    return (parts.join(found, "doc_id", "left")
            .select("doc_id", "text", "carried", "shape.*", "template_lines", share.alias("removed_share"),
                    failed.alias("base_failed"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("removed_share") <= max_removed)))


def clean_documents(docs: DataFrame, **limits) -> DataFrame:
    """The documents that pass, without their template lines, in the columns of ``docs``."""
    rest = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("template_lines", F.xxhash64(normalised(line))))
    text = F.when(F.col("template_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return (check_quality(docs, **limits).where("kept").withColumn("text", text)
            .select(*unpacked(docs.columns, "doc_id", "text")))
