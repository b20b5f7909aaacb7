"""Mix documents to target shares of sources, languages and topics.

Iterative proportional fitting ("raking") scales the token weights of the cells (source, language, topic)
to the target of one marginal after the other until all hold.  Documents are then sampled with
probabilities in proportion to the weights of their cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.carried import packed, unpacked
from hirescope.session import checkpoint_root

MARGINALS = ("source", "lang", "topic")
#: Tables of cells up to this size are sent to every executor; larger ones are joined by shuffle.
BROADCAST_CELLS = 100_000
#: A text belongs to the first topic with one of its words, else to "general".
TOPICS = {
    "legal": ("license", "licence", "copyright", "rights reserved", "warranty", "terms of"),
    "code": ("function", "return", "import", "public static", "def ", "</"),
    "contact": ("@", "http://", "https://", "www."),
}


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] = TOPICS) -> Column:
    found, low = F.lit("general"), F.lower(text)
    for topic, words in reversed(topics.items()):
        hit = F.lit(False)
        for word in words:
            hit = hit | F.contains(low, F.lit(word))
        found = F.when(hit, topic).otherwise(found)
    return F.coalesce(found, F.lit("general"))


def held_tokens(cells: DataFrame) -> DataFrame:
    """(marginal, value, held) with the tokens of every value of every marginal."""
    sums = None
    for name in MARGINALS:
        one = cells.groupBy(F.lit(name).alias("marginal"), F.col(name).alias("value")).agg(
            F.sum("tokens").cast("double").alias("held"))
        sums = one if sums is None else sums.union(one)
    return sums


def token_targets(cells: DataFrame, targets: DataFrame, size: float) -> DataFrame:
    """(marginal, value, goal) with the tokens to draw of each value, ``size`` in all for each marginal.

    A value that holds less than its share is taken whole, and the others make up for it in proportion to their
    shares.  In order of tokens held to share, such values come first; the scale of the others is the largest that
    any end of this row would give.
    """
    each = Window.partitionBy("marginal")
    order = each.orderBy("reach", "value")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    scale = (F.lit(size) - F.coalesce(F.sum("held").over(before), F.lit(0.0))) / F.sum("share").over(onward)
    known = held_tokens(cells).join(targets.where("share > 0"), ["marginal", "value"])
    return (known.withColumn("reach", F.col("held") / F.col("share")).withColumn("scale", scale)
            .select("marginal", "value", F.least("held", F.col("share") * F.max("scale").over(each)).alias("goal")))


def rake(cells: DataFrame, targets: DataFrame, size: float, tolerance: float = 1e-3, max_rounds: int = 50) -> DataFrame:
    """Fit the weights of cells to target shares of each marginal, no weight being above the tokens of its cell.

    ``cells`` has the columns of ``MARGINALS`` and tokens; ``targets`` has marginal, value and share.  Returns
    the cells with a column weight, the tokens to draw of each, ``size`` in all.  Where a cell is taken whole, the
    others of its value are fitted to what is left.  Each round is a few small aggregates over the cells,
    which never reach the driver; only the tokens that the round moved do, and rounds end when these are a share
    of up to ``tolerance``.
    """
    checkpoint_root(cells.sparkSession)
    goals = token_targets(cells, targets, size).checkpoint()
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for name in MARGINALS:
        goal = goals.where(F.col("marginal") == name).select(F.col("value").alias(name), F.col("goal").alias(f"{name}_goal"))
        cells = cells.join(goal, name)
    cells = cells.checkpoint()
    for _ in range(max_rounds):
        cells = cells.withColumn("last", F.col("weight"))
        for name in MARGINALS:
            goal, total = F.max(f"{name}_goal"), F.sum("weight")
            free = F.sum(F.when(F.col("weight") < F.col("tokens"), F.col("weight")).otherwise(0.0))
            factor = F.when(total >= goal, goal / total).when(free > 0, (goal - total + free) / F.nullif(free, F.lit(0.0))).otherwise(1.0)
            # Merged, as a broadcast table takes a whole memory page on the driver however small it is.
            cells = cells.join(cells.groupBy(name).agg(factor.alias("factor")).hint("merge"), name).withColumn(
                "weight", F.least(F.col("tokens").cast("double"), F.col("weight") * F.col("factor"))).drop("factor")
        cells = cells.checkpoint()
        moved = cells.agg(F.sum(F.abs(F.col("weight") - F.col("last")))).first()[0]
        if moved is None or moved <= tolerance * size:
            break
    return cells.select(*MARGINALS, "tokens", "weight")


def flattened_targets(cells: DataFrame, power: float) -> DataFrame:
    """Target shares that lie between the present ones (power 1) and equal ones (power 0)."""
    sums = held_tokens(cells).withColumn("mass", F.pow("held", F.lit(power)))
    totals = sums.groupBy("marginal").agg(F.sum("mass").alias("total"))
    return sums.join(totals, "marginal").select("marginal", "value", (F.col("mass") / F.col("total")).alias("share"))


def mix(docs: DataFrame, power: float = 0.5, targets: DataFrame | None = None, size: float = 0.6, seed: int = 7) -> DataFrame:
    """Documents with their sampling probability and whether they are drawn.

    Returns doc_id, text, source, lang, topic, tokens (words, at least 1), probability, drawn, and the other
    columns inside ``carried``.  Expected tokens of the drawn documents have the target shares, ``targets`` or
    else those of ``flattened_targets``, and are the share ``size`` of all tokens.  Cells too small for their part are
    taken whole and the others make up for them.  The draw depends on doc_id and ``seed`` alone, so copies of a row are drawn together.  A
    null source or language is a value of its own in the marginals.  Values without a target are not drawn.
    """
    checkpoint_root(docs.sparkSession)
    words = F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+"))
    sized = packed(docs, "doc_id", "text", "source", "lang").withColumns(
        {"topic": topic_of(F.col("text")), "tokens": words.cast("long")})
    keys = {name: F.coalesce(F.col(name).cast("string"), F.lit("(none)")) for name in MARGINALS}
    cells = sized.groupBy(*(key.alias(name) for name, key in keys.items())).agg(F.sum("tokens").alias("tokens")).checkpoint()
    targets = (flattened_targets(cells, power) if targets is None else targets).checkpoint()
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    fitted = rake(cells, targets, size * total)
    rates = fitted.select(F.struct(*MARGINALS).alias("cell"), (F.col("weight") / F.col("tokens")).alias("probability"))
    if fitted.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    cell = F.struct(*(key.alias(name) for name, key in keys.items()))
    return (sized.withColumn("cell", cell).join(rates, "cell", "left").drop("cell")
            .withColumn("probability", F.coalesce("probability", F.lit(0.0)))
            .withColumn("drawn", chance < F.col("probability")))


def sample(docs: DataFrame, **settings) -> DataFrame:
    """The drawn documents, in the columns of ``docs``."""
    used = ("doc_id", "text", "source", "lang")
    return mix(docs, **settings).where("drawn").select(*unpacked(docs.columns, *used))
