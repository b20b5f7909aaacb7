"""Skill tagging: dictionary matching over job descriptions and the skill-pair set differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.skills import (WORD_RUN, compile_terms, dictionary_terms, framed, named_skills, parts_from,
                                        symbols_fit, term_shapes, word_grams, word_runs)


def tag_skills(jobs: DataFrame, skill_terms: DataFrame, dictionary: str = "default",
               method: str = "join") -> DataFrame:
    """(job_id, skill) for every skill of the dictionary the job's description names as a whole word.

    Matching runs on the raw description (HTML is not removed), lower-cased; one row per pair.
    ``method`` is ``join`` (word grams joined with the terms, for dictionaries of any size) or, on request,
    ``compiled`` (one regex per skill in the plan, which suits small dictionaries only).
    """
    if method not in ("compiled", "join"):
        raise ValueError(f"unknown tagging method {method!r}")
    terms = dictionary_terms(skill_terms, dictionary)
    if method == "compiled":
        compiled = compile_terms(terms)
        tagged = jobs.select(F.col("id").alias("job_id"),
                             F.explode(named_skills(F.col("description"), compiled)).alias("skill"))
    else:
        tagged = _tag_by_join(jobs, terms)
    return tagged.filter(F.col("job_id").isNotNull()).dropDuplicates(["job_id", "skill"])


#: First words of a dictionary that the plan may hold; beyond that, every run of words meets the terms.
MAX_FIRST_WORDS = 2_000
#: First words that one regex looks for, trying each at every word; with more, it is faster to look up all words.
FEW_FIRST_WORDS = 100


def _tag_by_join(jobs: DataFrame, terms: DataFrame) -> DataFrame:
    shapes = term_shapes(terms)
    worded = shapes.filter(F.col("core") != "")
    # Terms of symbols only have no word to join on; they are matched by the compiled regex.
    symbolic = compile_terms(shapes.filter(F.col("core") == "").select("skill", "term"))
    max_words = worded.agg(F.max("words")).first()[0] or 0
    parts = []
    if max_words:
        first = [r[0] for r in worded.select(F.regexp_extract("core", WORD_RUN, 0)).distinct().limit(MAX_FIRST_WORDS + 1).collect()]
        texts = jobs.select(F.col("id").alias("job_id"), framed(F.col("description")).alias("text"))
        if len(first) <= FEW_FIRST_WORDS:
            parts_of = texts.select("job_id", parts_from(F.col("text"), first, max_words).alias("texts"))
            texts = parts_of.select("job_id", F.explode("texts").alias("text"))
        words, seps = word_runs(F.col("text"))
        runs = texts.select("job_id", words.alias("words"), seps.alias("seps"))
        grams = runs.select("job_id", F.explode(word_grams(
            F.col("words"), F.col("seps"), max_words, first if len(first) <= MAX_FIRST_WORDS else None)).alias("g")) \
            .select("job_id", "g.*")
        hits = grams.join(worded, grams["gram"] == worded["core"], "inner").filter(
            symbols_fit(F.col("prefix"), F.col("suffix"), F.col("before"), F.col("after")))
        parts.append(hits.select("job_id", "skill"))
    if symbolic:
        parts.append(jobs.select(F.col("id").alias("job_id"),
                                 F.explode(named_skills(F.col("description"), symbolic)).alias("skill")))
    if not parts:
        return jobs.select(F.col("id").alias("job_id"), F.lit(None).cast("string").alias("skill")).limit(0)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def new_skill_pairs(jobs: DataFrame, skills: DataFrame, skill_terms: DataFrame, dictionary: str = "default") -> DataFrame:
    """Pairs the dictionary finds that are not stored yet; stored pairs are never removed."""
    return tag_skills(jobs, skill_terms, dictionary).join(skills.select("job_id", "skill"), ["job_id", "skill"],
                                                          "left_anti")


def stale_skill_pairs(skills: DataFrame, jobs: DataFrame, skill_terms: DataFrame,
                      dictionary: str = "default") -> DataFrame:
    """Stored pairs the dictionary no longer supports ('unknown_skill') or whose job is gone
    ('missing_job'); an unknown skill wins when both apply."""
    known = skill_terms.filter(F.col("dictionary") == dictionary).select("skill").distinct() \
        .withColumn("known", F.lit(True))
    job_ids = jobs.select(F.col("id").alias("job_id")).distinct().withColumn("has_job", F.lit(True))
    rows = skills.select("job_id", "skill").join(known, "skill", "left").join(job_ids, "job_id", "left")
    reason = F.when(F.col("known").isNull(), F.lit("unknown_skill")).when(F.col("has_job").isNull(), F.lit("missing_job"))
    return rows.select("job_id", "skill", reason.alias("reason")).filter(F.col("reason").isNotNull()) \
        .dropDuplicates(["job_id", "skill"])
