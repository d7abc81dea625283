"""Mixing sources to target weights by iterative proportional fitting.

The corpus is summed once into a table of tokens per source, language and topic. Raking scales
the wanted tokens of each cell until every marginal meets its target, never beyond what a cell
holds. Each document is then kept with its cell's probability, decided by a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.words import fresh_name
from barwise.session import run_dir
from barwise.sources import sinks

DIMENSIONS = ("source", "lang", "topic")

#: The first topic with a phrase that the lower-cased text holds; other texts are prose.
TOPICS = (
    ("licensed", ("licensed under", "released under", "all rights reserved")),
    ("contact", ("@",)),
    ("markup", ("{", "</")),
)


def topic(text: Column, phrases: tuple[tuple[str, tuple[str, ...]], ...] = TOPICS) -> Column:
    out, lower = F.lit("prose"), F.lower(text)
    for name, known in reversed(phrases):
        test = lower.contains(known[0])
        for phrase in known[1:]:
            test = test | lower.contains(phrase)
        out = F.when(test, F.lit(name)).otherwise(out)
    return out


def estimated_tokens(text: Column) -> Column:
    """A token for each four bytes, at least one a text."""
    return F.greatest(F.ceil(F.octet_length(text) / 4), F.lit(1)).cast("long")


def tempered_targets(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Shares (value, share) of one marginal, flattened: in proportion to tokens ** ``power``."""
    sums = cells.groupBy(F.col(column).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
    total = sums.agg(F.sum("size")).scalar()
    return sums.select("value", (F.col("size") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], fraction: float, rounds: int = 8) -> DataFrame:
    """``cells`` (the dimensions and ``tokens``) with ``wanted`` tokens, at most ``tokens`` each.

    ``targets`` gives (value, share) per dimension; a value without a target gets nothing.
    ``fraction`` of all tokens is wanted. Marginals are met as far as the cells hold enough.
    """
    total = cells.agg(F.sum("tokens")).scalar()
    out = cells.withColumn("wanted", F.col("tokens") * fraction)
    for name, shares in targets.items():
        shares = shares.select(F.col("value").alias(name), (F.col("share") * fraction * total).alias(f"goal_{name}"))
        out = out.join(shares, name, "left")
    out = sinks.write_and_read(out, run_dir(cells.sparkSession, "mixture"))
    for k in range(rounds):
        for name in targets:
            now = F.sum("wanted").over(Window.partitionBy(name))
            scaled = F.col("wanted") * F.coalesce(f"goal_{name}", F.lit(0.0)) / F.when(now > 0, now).otherwise(1.0)
            out = out.withColumn("wanted", F.least(scaled, F.col("tokens").cast("double")))
        if k % 4 == 3:
            out = sinks.write_and_read(out, run_dir(cells.sparkSession, "mixture"))
    return out.drop(*(f"goal_{name}" for name in targets))


def sample(docs: DataFrame, targets: dict[str, DataFrame] | None = None, fraction: float = 0.75, power: float = 0.7,
           seed: int = 11) -> tuple[DataFrame, str]:
    """``docs`` with a struct column: source, lang, topic, tokens, probability, kept; and its name.

    ``targets`` maps source, lang or topic to a table (value, share); a missing one is flattened
    from the corpus by ``power``. Null in a dimension is the value ``(none)``. Every text counts
    for one token at least, so null and empty texts are sampled as well. Rows with equal doc_id are
    kept or dropped together. An empty table gives an empty table.
    """
    name = fresh_name(docs.columns, "mixture")
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("(none)")) if c in docs.columns else F.lit("(none)")
    text = F.coalesce("text", F.lit(""))
    keys = F.struct(value("source").alias("source"), value("lang").alias("lang"), topic(text).alias("topic"),
                    estimated_tokens(text).alias("tokens"))
    cells = docs.select(keys.alias("k")).groupBy(*(F.col(f"k.{c}").alias(c) for c in DIMENSIONS)).agg(F.sum("k.tokens").alias("tokens"))
    cells = sinks.write_and_read(cells, run_dir(docs.sparkSession, "mixture"))
    targets = {c: (targets or {}).get(c) or tempered_targets(cells, c, power) for c in DIMENSIONS}
    rates = rake(cells, targets, fraction).select(*(F.col(c).alias(f"_{c}") for c in DIMENSIONS),
                                                  (F.col("wanted") / F.col("tokens")).alias("_rate"))
    out = docs.withColumn(name, keys)
    out = out.join(rates, [F.col(f"{name}.{c}") == F.col(f"_{c}") for c in DIMENSIONS], "left")
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 53)) / float(1 << 53)
    struct = F.struct(f"{name}.*", F.col("_rate").alias("probability"), (chance < F.col("_rate")).alias("kept"))
    return out.withColumn(name, struct).select(*docs.columns, name), name


def keep_sampled(docs: DataFrame, targets: dict[str, DataFrame] | None = None, fraction: float = 0.75) -> DataFrame:
    """The sampled rows of ``docs`` with their own columns."""
    drawn, name = sample(docs, targets, fraction)
    return drawn.where(F.col(f"{name}.kept")).drop(name)
