"""Find personal data in texts, and the words that give it away.

Addresses and numbers are found by their form.  A word can reveal them too: if the lines that hold it
nearly always hold one address, whoever reads the word knows the address.  The corpus tells how strongly: the
information that a word gives about an entity, their pointwise mutual information, is compared with all
the information in the entity.  Words above the limit are removed from documents with that entity.

Everything here is built from column expressions, so it runs inside Spark's own operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.carried import packed, unpacked
from hirescope.llm.repeats import with_spans
from hirescope.session import checkpoint_root

# Quantifiers are possessive where nothing after them could need a shorter match, so that long runs of such
# characters take linear time and constant stack.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What stands in a text where a span was.
MARKS = {kind: f"[{kind.upper()}]" for kind in (*KINDS, "term")}
#: How many standard deviations an estimate must stay on the safe side: 95% of estimates do by chance.
CONFIDENCE = 1.645
EMPTY = "array<struct<start:int,kind_order:int,end:int,kind:string,value:string>>"


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(match, r"\."), lambda part: F.right(part, F.lit(3)).cast("int") <= 255)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def spans_of(text: Column, kind: str, pattern: Column) -> Column:
    """Spans of all matches of a pattern, leftmost first and without overlap, that are valid for their kind.

    Positions count code points.  They follow from the lengths of the matches and of the text between them.
    """
    order = F.lit([*MARKS].index(kind))
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("value"))
    none = F.array().cast(EMPTY)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), order.alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"),
                        pair["value"].alias("value"))
        valid = pair["value"].isNotNull() & _valid(kind, pair["value"])
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(valid, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def personal_spans(text: Column) -> Column:
    """All spans of personal data in a text by form, by start and then by kind."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(spans_of(text, kind, F.lit(pattern)) for kind, pattern in KINDS.items())))


def words_of(line: Column) -> Column:
    """The distinct words of letters in a line, in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(line), r"[^\p{L}]+")), "")


def blanked(text: Column, spans: Column) -> Column:
    """A text with spaces in place of its spans, so that all else keeps its position."""
    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        blank = F.repeat(F.lit(" "), span["end"] - F.greatest(state["at"], span["start"]))
        return F.struct(F.concat(state["out"], gap, blank).alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step,
                       lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def least_share(part: Column, whole: Column) -> Column:
    """The lower end of Wilson's interval for a share that was seen as ``part`` of ``whole``."""
    square = CONFIDENCE ** 2
    spread = CONFIDENCE * F.sqrt(part * (whole - part) / whole + square / 4)
    return (part + square / 2 - spread) / (whole + square)


def revealing_terms(docs: DataFrame, max_disclosure: float = 0.9) -> DataFrame:
    """(doc_id, terms) with the words of each document that give away one of its entities.

    ``docs`` has doc_id, text and spans.  With n lines in the corpus, an entity in e different lines, a word in t
    and both in b, the word tells log(b n / (e t)) of the log(n / e) that the entity holds.  For b / t stands
    the least share that so few lines leave likely, so entities in any number of lines are judged, and copies
    of a line prove nothing.  Words inside an entity do not count as words of the line.
    """
    held = docs.where(F.size("spans") > 0).withColumn("rest", blanked(F.col("text"), F.col("spans"))).checkpoint()
    pairs = F.arrays_zip(F.split("text", "\n").alias("line"), F.split("rest", "\n").alias("rest"))

    def values(spans: Column) -> Column:
        return F.array_distinct(F.transform(spans, lambda span: span["value"]))

    entity_lines = (held.select(F.explode(F.filter(pairs, lambda pair: pair["line"] != pair["rest"])).alias("pair"))
                    .select("pair.*").distinct()
                    .select(F.xxhash64("line").alias("id"), values(personal_spans(F.col("line"))).alias("entities"),
                            words_of(F.col("rest")).alias("words"), words_of(F.col("line")).alias("all_words")).checkpoint())
    # Entities that stand in the same lines are judged as one, so a long list of addresses is not paired with all its words.
    places = entity_lines.select("id", F.explode("entities").alias("entity"))
    groups = places.groupBy("entity").agg(F.count("*").alias("entity_lines"), F.bit_xor("id").alias("group")).checkpoint()
    together = (places.join(groups, "entity").select("group", "entity_lines", "id").distinct()
                .join(entity_lines.select("id", "words"), "id").select("group", "entity_lines", F.explode("words").alias("term"))
                .groupBy("group", "entity_lines", "term").agg(F.count("*").alias("both")))
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).distinct()
    inside = entity_lines.select(F.explode(F.array_except("all_words", "words")).alias("term"), F.lit(-1).alias("lines"))
    terms = (lines.select(F.explode(words_of(F.col("line"))).alias("term"), F.lit(1).alias("lines")).union(inside)
             .groupBy("term").agg(F.sum("lines").alias("term_lines")))
    size = docs.agg(F.sum(F.size(F.split("text", "\n"))).alias("n"))
    holds = F.log(F.col("n") / F.col("entity_lines"))
    told = holds + F.log(least_share(F.col("both"), F.col("term_lines")))
    revealing = (together.join(terms, "term").crossJoin(F.broadcast(size)).where(told >= max_disclosure * holds)
                 .select("group", "term").checkpoint())
    own = held.select("doc_id", F.explode(values(F.col("spans"))).alias("entity")).join(groups, "entity").select("doc_id", "group")
    return (held.select("doc_id", F.explode(words_of(F.col("rest"))).alias("term")).join(revealing, "term")
            .join(own, ["doc_id", "group"], "left_semi").groupBy("doc_id").agg(F.sort_array(F.collect_set("term")).alias("terms")))


def find_personal_data(docs: DataFrame, max_disclosure: float = 0.9) -> DataFrame:
    """Spans of personal data, and of words that reveal it, in every text.

    ``docs`` has doc_id, text and any columns of other names than spans and terms, which are added: start, end,
    kind and value of each span, by start and then by kind.  Revealing words are of kind term.  There is one
    row for each input row; a null text has no spans.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), personal_spans(F.col("text")).alias("spans"))
    near, rest = with_spans(docs, revealing_terms(marked, max_disclosure).checkpoint())
    quoted = F.array_join(F.transform("terms", lambda term: F.concat(F.lit(r"\Q"), term, F.lit(r"\E"))), "|")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), quoted, F.lit(r")(?!\p{L})"))
    text = F.coalesce("text", F.lit(""))
    terms = spans_of(blanked(text, personal_spans(text)), "term", F.coalesce(pattern, F.lit("(?!)")))
    every = near.withColumn("terms", terms).unionByName(rest.withColumn("terms", F.array().cast(EMPTY)))
    return every.withColumn("spans", personal_spans(F.col("text")))


def sanitise(docs: DataFrame, **limits) -> DataFrame:
    """The documents with a mark such as [EMAIL] in place of each span, in the columns of ``docs``.

    A null text stays null.  Of overlapping spans the first is marked, and the rest of the others goes too.
    """
    marks = F.create_map(*(F.lit(x) for pair in MARKS.items() for x in pair))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, marks[span["kind"]])).otherwise(state["out"])
        return F.struct(out.alias("out"), F.greatest(state["at"], span["end"]).alias("at"))

    clean = F.aggregate(F.array_sort(F.concat("spans", "terms")), F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step,
                        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    found = find_personal_data(packed(docs, "doc_id", "text"), **limits)
    text = F.when(F.size("spans") + F.size("terms") > 0, clean).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*unpacked(docs.columns, "doc_id", "text"))
