"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are summed per cell of source, language and topic. The cells are then raked: scaled to the
target share of every source, then of every language, then of every topic, and again until all
three hold. No cell is scaled beyond the tokens it has. A document is drawn with the probability
that its cell's new weight calls for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.operators.joins import sized_broadcast
from tollgate.tables.locations import stored

MISSING = "unknown"
TOPICS = ["legal", "contact", "table", "prose"]


def topic_by_form(text: Column) -> Column:
    """A coarse topic told from what a text contains: licence terms, contact details, tables or prose."""
    return (F.when(F.contains(text, F.lit("icense")) | F.contains(text, F.lit("opyright")), TOPICS[0])
            .when(F.contains(text, F.lit("@")), TOPICS[1]).when(F.contains(text, F.lit(" | ")), TOPICS[2])
            .otherwise(TOPICS[3]))


def flattened_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares in proportion to the observed ones raised to ``power``: 1 keeps the mix as it
    is, 0 gives every value the same weight."""
    return cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target")).where("target > 0")


def rake(cells: DataFrame, targets: Mapping[str, DataFrame], keep_share: float, rounds: int, tolerance: float) -> DataFrame:
    """Add ``weight`` to the cells: how many of their tokens to draw, never more than they have, so
    that the share of every value of every target column is within ``tolerance`` (relative) of its
    target.

    The weights add up to ``keep_share`` of all tokens, or down to half of that where a value has too
    few tokens for its target. Values too rare even then are drawn whole, and the others share the
    rest by their targets. If ``rounds`` rounds don't meet all targets together, less is drawn, down
    to a quarter; targets that contradict each other are only approached. Values without a target
    get weight 0; targets without tokens are left out."""
    cells = stored(cells.where("tokens > 0"), "mix-cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    goals, enough = {}, keep_share
    for column, target in targets.items():
        found = target.where("target > 0").join(cells.groupBy(column).agg(F.sum("tokens").alias("there")), column)
        whole = found.agg(F.sum("target")).first()[0] or 1.0
        goals[column] = stored(found.select(column, (F.col("target") / whole * total).alias("goal"), "there"), "mix-targets")
        enough = min(enough, goals[column].agg(F.min(F.col("there") / F.col("goal"))).first()[0] or enough)
    share = max(enough, keep_share / 2)
    least = share / 4
    while True:
        reachable = {c: g.select(c, F.least("there", F.col("goal") * F.lit(
            share if share <= enough else _factor(g, share * total))).alias("goal")) for c, g in goals.items()}
        raked = cells.withColumn("weight", F.col("tokens") * F.lit(share))
        for _ in range(rounds):
            raked = stored(_scaled(raked, reachable), "mix-cells")
            off, full = raked.agg(F.max("off"), F.max(F.col("weight") >= F.col("tokens"))).first()
            if (off or 0.0) <= tolerance:
                break
        if (off or 0.0) <= tolerance or not full or share <= least:
            return raked.select(*cells.columns, F.least("weight", "tokens").alias("weight"))
        share *= 0.7


def _factor(goals: DataFrame, amount: float) -> float:
    """The factor on the goals at which they add up to ``amount``, none counting for more than is there."""
    factor = 0.0
    while True:
        short = F.col("there") <= F.col("goal") * F.lit(factor)
        whole, rest = goals.agg(F.sum(F.when(short, F.col("there")).otherwise(0.0)),
                                F.sum(F.when(short, 0.0).otherwise(F.col("goal")))).first()
        higher = (amount - whole) / rest if rest else factor
        if higher <= factor * (1 + 1e-6):
            return factor
        factor = higher


def _scaled(cells: DataFrame, goals: Mapping[str, DataFrame]) -> DataFrame:
    """Scale the weights once to every column's goals; ``off`` is how far the values of a cell were
    from them. A weight may pass the cell's tokens but counts only up to them, so what a full cell
    lacks comes from the others of the same value."""
    off = F.lit(0.0)
    for column, goal in goals.items():
        free = F.col("weight") < F.col("tokens")
        sums = (cells.groupBy(column).agg(F.sum(F.when(free, F.col("weight")).otherwise(0.0)).alias("free"),
                                          F.sum(F.when(free, 0.0).otherwise(F.col("tokens"))).alias("full"))
                .join(goal, column, "left"))
        now = F.col("free") + F.col("full")
        scale = (F.when(F.col("goal").isNull() | (now <= 0), 0.0)
                 .when((F.col("goal") > now) & (F.col("free") > 0), (F.col("goal") - F.col("full")) / F.col("free"))
                 .otherwise(F.col("goal") / now))
        miss = F.when(F.col("goal").isNotNull() & (now > 0), F.abs(F.col("goal") / now - 1)).otherwise(0.0)
        cells = cells.withColumn("off", off).join(sums.select(column, scale.alias("scale"), miss.alias("miss")), column).select(
            *[c for c in cells.columns if c not in ("weight", "off")], (F.col("weight") * F.col("scale")).alias("weight"),
            F.greatest("off", "miss").alias("off"))
        off = F.col("off")
    return cells


def mix_documents(docs: DataFrame, powers: Mapping[str, float], source: str = "source", language: str = "lang",
                  text_column: str = "text", id_column: str = "doc_id", topic: Column | None = None, output: str = "mix",
                  keep_share: float = 0.7, rounds: int = 12, tolerance: float = 0.01, seed: int = 11) -> DataFrame:
    """Draw documents so that the drawn tokens follow target shares of source, language and topic.

    Returns every input row with all its columns and the struct ``output``: ``source``, ``lang``,
    ``topic``, ``tokens`` (a quarter of the UTF-8 bytes, rounded up), ``probability`` and ``drawn``.
    About ``keep_share`` of all tokens are drawn, or fewer where a value would run out of tokens
    before its target is met (see ``rake``). ``powers`` flattens the observed shares of
    ``source``, ``lang`` and ``topic`` into their targets. NULL values of the three form the value
    ``unknown``. Empty and NULL texts weigh nothing and are not drawn. The draw hashes identifier and
    text, so it repeats, and rows that agree in both are drawn together."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    dimensions = {"source": F.col(source), "lang": F.col(language), "topic": topic_by_form(text) if topic is None else topic}
    uniform = F.shiftrightunsigned(F.xxhash64(id_column, text, F.lit(seed)), 11) / F.lit(float(1 << 53))
    sized = docs.select(F.struct("*").alias("doc"), uniform.alias("uniform"),
                        F.ceil(F.octet_length(text) / 4).cast("long").alias("tokens"),
                        *[F.coalesce(c.cast("string"), F.lit(MISSING)).alias(n) for n, c in dimensions.items()])
    cells = stored(sized.groupBy(*dimensions).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    raked = rake(cells, {c: flattened_shares(cells, c, powers[c]) for c in dimensions}, keep_share, rounds, tolerance)
    chances = stored(raked.select(*dimensions, (F.col("weight") / F.col("tokens")).alias("chance")), "mix-chances")
    probability = F.when(F.col("tokens") > 0, F.col("chance")).otherwise(0.0)
    return (sized.join(sized_broadcast(chances), list(dimensions), "left")
            .select("doc.*", F.struct(*dimensions, "tokens", probability.alias("probability"),
                                      (F.col("uniform") < probability).alias("drawn")).alias(output)))
