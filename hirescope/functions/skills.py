"""Whole-word skill matching against a dictionary of terms.

A skill is named when the lower-cased text holds one of its terms with no letter, digit or
underscore (any script) directly before or after it.

Two exact ways to evaluate that rule:

* A small dictionary is read once and compiled into one JVM regex per skill, so tagging stays
  inside whole-stage code generation and needs no shuffle.
* A dictionary of any size is matched by a join.  A term splits into a prefix of symbols, a
  core that starts and ends with a word character, and a suffix of symbols.  A text yields its
  word grams: every run of 1..M consecutive words with the separators between them, plus the
  separator runs on either side.  The term occurs as a whole word exactly where its core equals
  a gram, the separator before the gram ends with the prefix and the one after starts with the
  suffix, and neither symbol part swallows a whole separator that borders another word.
  Terms made of symbols only have no core; they stay on the compiled regex.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_CHAR = r"[\p{L}\p{N}_]"
WORD_RUN = r"[\p{L}\p{N}_]+"
_NON_WORD = r"[^\p{L}\p{N}_]"


def _quote(term: str) -> str:
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"


def skill_pattern(terms: list[str]) -> str:
    alternatives = "|".join(_quote(t) for t in sorted(set(terms), key=lambda t: (-len(t), t)))
    return f"(?<!{_WORD_CHAR})(?:{alternatives})(?!{_WORD_CHAR})"


def _mentions_any(lowered: Column, terms: list[str]) -> Column:
    """Cheap substring pre-check so the word-boundary regex only runs on texts holding a term."""
    out = None
    for term in terms:
        hit = F.instr(lowered, term) > 0
        out = hit if out is None else out | hit
    return out


def dictionary_terms(skill_terms: DataFrame, dictionary: str) -> DataFrame:
    """(skill, term) of one dictionary, terms lower-cased, without blanks or repeats."""
    return (skill_terms.filter(F.col("dictionary") == dictionary)
            .select("skill", F.lower("term").alias("term"))
            .filter(F.col("skill").isNotNull() & F.col("term").isNotNull() & (F.col("term") != ""))
            .distinct())


def compile_terms(terms: DataFrame) -> dict[str, list[str]]:
    """``terms`` (skill, term) as {skill: [terms]}."""
    out: dict[str, list[str]] = defaultdict(list)
    for row in terms.collect():
        out[row.skill].append(row.term)
    return dict(out)


def load_dictionary(skill_terms: DataFrame, dictionary: str) -> dict[str, list[str]]:
    """Terms of one dictionary as {skill: [terms]}, for compiling."""
    return compile_terms(dictionary_terms(skill_terms, dictionary))


def named_skills(text: Column, dictionary: dict[str, list[str]]) -> Column:
    """array<string> of the skills whose terms appear as whole words in lower(text); [] for null."""
    lowered = F.lower(text)
    hits = [F.when(_mentions_any(lowered, terms) & lowered.rlike(skill_pattern(terms)), F.lit(skill))
            for skill, terms in sorted(dictionary.items())]
    if not hits:
        return F.array().cast("array<string>")
    return F.coalesce(F.array_compact(F.array(*hits)), F.array().cast("array<string>"))


# ---------------------------------------------------------------- matching by join

def term_shapes(terms: DataFrame) -> DataFrame:
    """(skill, term, prefix, core, suffix, words): the symbol prefix, the core from the first to
    the last word character, the symbol suffix and the number of word runs in the core."""
    term = F.col("term")
    core = F.regexp_extract(term, f"(?s){_WORD_CHAR}(?:.*{_WORD_CHAR})?", 0)
    return terms.select(
        "skill", "term",
        F.regexp_extract(term, f"^{_NON_WORD}*", 0).alias("prefix"),
        core.alias("core"),
        F.regexp_extract(term, f"{_NON_WORD}*$", 0).alias("suffix"),
        F.size(F.regexp_extract_all(core, F.lit(WORD_RUN), 0)).alias("words"))


def word_runs(text: Column) -> tuple[Column, Column]:
    """(words, separators) of a text: its maximal runs of word characters, and the
    len(words) + 1 runs between them (the first before the first word, the last after the last)."""
    return F.regexp_extract_all(text, F.lit(WORD_RUN), 0), F.split(text, WORD_RUN, -1)


def framed(text: Column) -> Column:
    """The lower-cased text between two line breaks, so that every word of it has a separator on both sides."""
    return F.concat(F.lit("\n"), F.lower(text), F.lit("\n"))


def parts_from(text: Column, first_words: list[str], max_words: int) -> Column:
    """array<string>: the parts of a framed text that start with one of ``first_words``, each with up to
    ``max_words`` words and the whole separators around and between them.  Parts may overlap."""
    start = f"{_NON_WORD}++(?:{'|'.join(first_words)})(?!{_WORD_CHAR})"
    more = f"(?:{_NON_WORD}++{_WORD_CHAR}++){{0,{max_words - 1}}}{_NON_WORD}++"
    return F.regexp_extract_all(text, F.lit(f"(?=({start}{more})){start}"), 1)


def word_grams(words: Column, seps: Column, max_words: int, first_words: list[str] | None = None) -> Column:
    """array<struct<gram, before, after>>: every run of 1..max_words consecutive words with its inner
    separators, and the separator runs around it.

    ``first_words`` leaves out the runs that start with any other word.

    ``words`` and ``seps`` come from ``word_runs``; pass them as columns of an earlier projection
    so the lambda indexes arrays instead of re-reading the text.
    """
    n = F.size(words)

    def grams_of_width(m: int):
        def gram_at(k: Column) -> Column:
            parts = [F.get(words, k)]
            for j in range(1, m):
                parts += [F.get(seps, k + j), F.get(words, k + j)]
            return F.struct(F.concat(*parts).alias("gram"), F.get(seps, k).alias("before"), F.get(seps, k + m).alias("after"))
        return gram_at

    def starts(m: int) -> Column:
        places = F.sequence(F.lit(0), n - m)
        return places if first_words is None else F.filter(places, lambda k: F.get(words, k).isin(first_words))

    per_width = [F.when(n >= m, F.transform(starts(m), grams_of_width(m)))
                 for m in range(1, max_words + 1)]
    return F.flatten(F.array(*[F.coalesce(g, F.array().cast("array<struct<gram:string,before:string,after:string>>"))
                               for g in per_width]))


def symbols_fit(prefix: Column, suffix: Column, before: Column, after: Column) -> Column:
    """The prefix ends the separator before the gram and the suffix starts the one after it,
    each leaving a non-word character beyond it, which ``framed`` adds at the text's edges."""
    head = (prefix == "") | (before.endswith(prefix) & (F.length(before) > F.length(prefix)))
    tail = (suffix == "") | (after.startswith(suffix) & (F.length(after) > F.length(suffix)))
    return head & tail
