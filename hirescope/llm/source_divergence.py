"""How far the sources of a corpus diverge in their use of words.

Each source of a language is compared with every other one by a triangular distance over all terms of the
language.  Most terms are missing from most sources, and many terms have the same few counts.  So the terms are
kept as rows of (source, share) for the sources that have them, in the order of the sources, and the rows form a
frequent-pattern tree: rows that begin alike share nodes.  The distance of two sources is what it would be if all terms
were missing from both, corrected for each term that one of them has, and again for each term that both have.  This last
correction is computed once for every node of the tree and each node above it, times the terms that pass through.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.session import checkpoint_root

SCALE = 1_000_000_000
#: Letters A to Z in lower case, white space for other ASCII characters; characters beyond ASCII stay.
LETTERS = bytes(ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(128)) + bytes(range(128, 256))
#: Words that a task counts before it hands the counts on, and places in the tree that it computes at once.
WORDS_AT_ONCE, PLACES_AT_ONCE = 10_000_000, 500_000


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, uses, documents), in part: a term has a row for each task that met it, or more."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                        ("uses", pa.int64()), ("documents", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, documents, words = defaultdict(Counter), defaultdict(Counter), 0

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in uses.items():
                terms = list(found)
                yield pa.RecordBatch.from_arrays([
                    pa.repeat(pa.scalar(lang), len(terms)), pa.repeat(pa.scalar(source), len(terms)),
                    pa.array(terms, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64()),
                    pa.array(map(documents[lang, source].get, terms), pa.int64())], schema=schema)

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.encode().translate(LETTERS).split()
                uses[lang, source].update(terms)
                documents[lang, source].update(set(terms))
                words += len(terms)
                if words > WORDS_AT_ONCE:
                    yield from counted()
                    uses.clear(), documents.clear()
                    words = 0
        yield from counted()

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, uses long, documents long")


def distance(p, q):
    """Triangular distance of two shares, rounded down: of whole numbers, arrays of them, or columns."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) * (p - q) // (p + q)


def shared_terms(rows: Iterator[tuple[str, list[tuple[str, int, int]], int]]) -> Iterator[tuple[str, str, str, int]]:
    """Corrections for terms that two sources both have, as (lang, source, other, value), in part.

    ``rows`` are (lang, path, terms) in ascending order: the sources that have these terms, each with the share of
    the term and the share that it would give to a missing term.  The rows in order are a walk through their tree, so
    only the path to the present node is kept.
    """
    numbers: dict[tuple[str, str], int] = {}
    path, passing, language = [], [], None
    names, shares, zeros = [], [], []  # of the nodes on the path
    above, nodes = ([], [], []), []  # nodes that were left, and those that stood above each of them

    def corrections() -> Iterator[tuple[str, str, str, int]]:
        depths = [node[-1] for node in nodes]
        name, share, zero, through, _ = np.repeat(np.array(nodes, np.int64), depths, axis=0).T
        other, p, missing = (np.array(column, np.int64) for column in above)
        values = through * (distance(p, share) - distance(p, zero) - distance(missing, share) + distance(missing, zero))
        pairs, pair = np.unique(other * len(numbers) + name, return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, pair, values)
        known = list(numbers)
        for found, value in zip(pairs.tolist(), sums.tolist()):
            (lang, source), (_, item) = known[found // len(known)], known[found % len(known)]
            yield lang, source, item, value

    for lang, items, terms in chain(rows, [(None, [], 0)]):
        common = 0
        if lang == language:
            while common < min(len(path), len(items)) and path[common] == items[common]:
                common += 1
        while len(path) > common:  # leave the nodes that this row does not share
            path.pop()
            node, through = (names.pop(), shares.pop(), zeros.pop()), passing.pop()
            if path:
                passing[-1] += through
                nodes.append((*node, through, len(path)))
                for column, values in zip(above, (names, shares, zeros)):
                    column.extend(values)
        language = lang
        for source, share, missing in items[common:]:
            path.append((source, share, missing))
            names.append(numbers.setdefault((lang, source), len(numbers)))
            shares.append(share)
            zeros.append(missing)
            passing.append(0)
        if passing:
            passing[-1] += terms
        if nodes and (lang is None or len(above[0]) > PLACES_AT_ONCE):
            yield from corrections()
            nodes.clear()
            for column in above:
                column.clear()


def source_divergence(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language, and list the terms that set a source apart from its language.

    ``docs`` has text, lang and source; nulls count as ''.  Terms are runs of letters, those in at least ``min_documents``
    documents of their language are kept.  Each kept term has a share in every source and in the language as a whole,
    smoothed as if it stood there twice more, in whole parts of ``SCALE``.  Returns lang, source, part, item, value, rank:

    * part 'pair': item is another source of the language, value their distance summed over all kept terms;
    * part 'term': item is a term that the source uses more than its language does, value its distance from the
      language; only the first ``top_terms``.

    Ranks go from 1 down the values, equal values in the order of the items.  Each row of ``docs`` is a document of
    its own.  A language without kept terms has distance 0 between all its sources.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    counts = term_counts(docs).groupBy("lang", "term", "source").agg(F.sum("uses").alias("uses"),
                                                                      F.sum("documents").alias("documents"))
    # A term has one entry for each source of its language.
    terms = counts.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "uses")).alias("uses"), F.sum("uses").alias("all_uses"),
        F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents).drop("documents").checkpoint()
    # Sorted joins only: this table grows with the corpus, and the planner takes it for small after a checkpoint.
    uses = terms.select("lang", "term", "all_uses", F.inline("uses")).hint("merge")

    def share(n: Column, total: Column) -> Column:
        exact = F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")
        return 1 + F.call_function("div", exact, F.nullif(total + 2 * F.col("kept"), F.lit(0)).cast("decimal(20,0)"))

    languages = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all_uses").alias("lang_total"))
    sources = (docs.select("lang", "source").distinct().join(languages, "lang", "left")
               .join(uses.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left")
               .fillna(0, ["kept", "total"])
               .withColumn("missing", share(F.lit(0), F.col("total"))).checkpoint())
    placed = uses.join(sources, ["lang", "source"]).withColumn("share", share(F.col("uses"), F.col("total")))

    item = F.struct("source", "share", "missing")
    rows = (placed.groupBy("lang", "term").agg(F.sort_array(F.collect_list(item)).alias("path"))
            .groupBy("lang", "path").agg(F.count("*").alias("terms"))
            .repartitionByRange("lang", "path").sortWithinPartitions("lang", "path"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ordered() -> Iterator[tuple[str, list[tuple], int]]:
            for batch in batches:
                paths = batch.column(1)
                nodes, start = list(zip(*(field.to_pylist() for field in paths.flatten().flatten()))), 0
                for lang, length, n in zip(batch.column(0).to_pylist(), paths.value_lengths().to_pylist(),
                                           batch.column(2).to_pylist()):
                    yield lang, nodes[start:start + length], n
                    start += length

        if found := list(shared_terms(ordered())):
            yield pa.RecordBatch.from_pydict(dict(zip(("lang", "source", "item", "value"), zip(*found))))

    both = rows.mapInArrow(walk, "lang string, source string, item string, value long")
    others = sources.select("lang", F.col("source").alias("item"), F.col("missing").alias("item_missing"))
    none = sources.join(others, "lang").where("source < item").select(
        "lang", "source", "item", F.coalesce(F.col("kept") * distance(F.col("missing"), F.col("item_missing")), F.lit(0))
        .alias("value"))
    one = (placed.groupBy("lang", "source", "share", "missing").agg(F.count("*").alias("terms"))
           .join(others, "lang").where("source != item").select(
               "lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"),
               (F.col("terms") * (distance(F.col("share"), F.col("item_missing"))
                                  - distance(F.col("missing"), F.col("item_missing")))).alias("value")))
    distances = none.union(one).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = distances.select("lang", "value", F.inline(F.array(
        F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))))

    usual = share(F.col("all_uses"), F.col("lang_total"))
    marked = placed.withColumn("usual", usual).where("share > usual").select(
        "lang", "source", F.col("term").alias("item"), distance(F.col("share"), F.col("usual")).alias("value"))

    def ranked(found: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(pairs, "pair").unionByName(ranked(marked, "term").where(F.col("rank") <= top_terms))
