"""Mix a corpus to target weights by iterative proportional fitting.

Documents fall into cells of source, language and topic. The cells' token
weights are raked to the target shares of each of the three in turn until all
hold; a document is then kept with its cell's calibrated probability. Only
DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefeed.llm.shared import written

MARGINS = ("source", "lang", "topic")
# Words that tell a document's topic, looked for in this order.
TOPICS = {
    "licences": ("license", "licence", "copyright"),
    "contacts": ("@", "phone", "tel:"),
    "tables": (" | ",),
}
ROUNDS_PER_STEP = 4
MAX_STEPS = 25


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] = TOPICS) -> Column:
    """The first topic one of whose words occurs in the text, in any case, else 'general'."""
    lowered = F.lower(text)
    topic = F.lit("general")
    for name, words in reversed(topics.items()):
        found = F.lit(False)
        for word in words:
            found = found | F.contains(lowered, F.lit(word))
        topic = F.when(found, F.lit(name)).otherwise(topic)
    return topic


def rake(cells: DataFrame, margins: tuple[str, ...] = MARGINS, targets: dict[str, dict] | None = None,
         flatten: float = 0.7, keep: float | None = None, tolerance: float = 1e-3) -> DataFrame:
    """(the margins, ``probability``, ``gap``) of ``cells`` (the margins and ``tokens``).

    ``targets`` gives the wanted share of each value of a margin; values it does
    not name share the rest by size. A margin without targets thins out groups
    above its average size only: one of x times the average aims at x to the power
    ``flatten`` times the average. Kept tokens come to the share ``keep`` of all; by
    default that is the largest share at which no group needs more tokens than it
    has. No probability exceeds 1: a cell at its limit stays there, and others of
    its groups make up for it in later rounds. Where targets can't be met together,
    the closest weights reached are used; ``gap`` is the largest difference that
    remains between a group's share and its target.
    """
    total = Window.partitionBy()
    size = F.sum("tokens").over(total)
    state = cells.withColumn("all", size.cast("double")).withColumn("weight", F.col("tokens").cast("double"))
    for margin in margins:
        group = Window.partitionBy(margin)
        named = (targets or {}).get(margin)
        state = state.withColumn("group", F.sum("tokens").over(group).cast("double"))
        if named:
            wanted = F.lit(None).cast("double")
            for value, share in named.items():
                wanted = F.when(F.col(margin).eqNullSafe(F.lit(value)), F.lit(float(share))).otherwise(wanted)
            state = state.withColumn("wanted", wanted)
            free = F.sum(F.when(F.col("wanted").isNull(), F.col("tokens"))).over(total)
            rest = max(0.0, 1 - sum(named.values()))
            state = state.withColumn("aim", F.coalesce("wanted", F.try_divide(F.lit(rest) * F.col("group"), free), F.lit(0.0)))
        else:
            own = F.when(F.col("group") > 0, F.col("tokens") / F.col("group"))
            average = size / F.greatest(F.sum(own).over(total), F.lit(1.0))
            state = state.withColumn("average", average).withColumn("aim", F.when(
                F.col("group") > F.col("average"), F.col("average") * F.pow(F.col("group") / F.col("average"), F.lit(flatten)))
                .otherwise(F.col("group")))
        # Shares of the groups present add up to 1.
        each = F.sum(F.col("aim") * F.when(F.col("group") > 0, F.col("tokens") / F.col("group")).otherwise(0)).over(total)
        state = (state.withColumn(f"aim_{margin}", F.coalesce(F.try_divide("aim", each), F.lit(0.0)) * F.col("all"))
                 .withColumn(f"most_{margin}", F.when(F.col("group") > 0, F.try_divide("group", f"aim_{margin}"))))
    if keep is None:
        state = written(state, "aims")
        keep = min(1.0, state.agg(F.min(F.least(*(f"most_{m}" for m in margins)))).first()[0] or 1.0)
    state = state.drop("group", "wanted", "aim", "average", *(f"most_{m}" for m in margins))
    last = worst = None
    for _ in range(MAX_STEPS):
        for _ in range(ROUNDS_PER_STEP):
            for margin in margins:
                now = F.sum("weight").over(Window.partitionBy(margin))
                state = state.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"aim_{margin}") / now)
                                         .otherwise(F.lit(0.0)))
            state = state.withColumn("weight", F.least("weight", F.col("tokens") / F.lit(keep)))
        state = written(state, "raked")
        off = [state.groupBy(F.col(m).cast("string")).agg(
            F.try_divide(F.abs(F.sum("weight") - F.first(f"aim_{m}")), F.first("all")).alias("off")).select("off") for m in margins]
        worst = reduce(DataFrame.union, off).agg(F.max("off")).first()[0]
        if worst is None or worst < tolerance or (last is not None and last - worst < tolerance / 10):
            break
        last = worst
    share = F.when(F.col("tokens") > 0, F.col("weight") * F.lit(keep) / F.col("tokens")).otherwise(F.lit(keep))
    return state.select(*margins, F.least(share, F.lit(1.0)).alias("probability"), F.lit(worst or 0.0).alias("gap"))


def mixed(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          lang_col: str = "lang", **raking) -> DataFrame:
    """(id_col, source, lang, topic, n_tokens, probability, gap, sampled) for every document.

    Tokens are words between white space. Null sources and languages are groups
    of their own; a null text has no tokens. The draw depends on id and
    probability alone, so it can be repeated, and copies of a row share it.
    """
    text = F.col(text_col)
    rows = documents.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(lang_col).alias("lang"),
        F.coalesce(topic_of(text), F.lit("general")).alias("topic"),
        F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens"))
    rows = written(rows, "weighed")
    cells = rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens"))
    rates = rake(written(cells, "cells"), **raking)
    keys = [F.struct(F.coalesce(F.col(m), F.lit("")), F.col(m).isNull()) for m in MARGINS]
    joined = (rows.withColumn("key", F.array(*keys))
              .join(rates.withColumn("key", F.array(*keys)).select("key", "probability", "gap"), "key"))
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit("mix")), 11) / F.lit(float(2**53))
    return joined.select(F.col("id").alias(id_col), *MARGINS, "n_tokens", "probability", "gap",
                         (draw < F.col("probability")).alias("sampled"))
