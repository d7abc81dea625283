"""URL filter: host and path rules, and a character language-model ratio for the rest.

Two smoothed variable-order Markov models, one of accepted and one of rejected URLs, give each
character a probability after the two before it, backing off to shorter contexts. A URL's score
is the mean log ratio of the two; a quantile of the scores of accepted URLs that the models have
not seen sets the threshold. Characters fall into 40 classes, so a model has 64,000 numbers at
any size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.words import fresh_name

#: Characters with a class of their own, from 1; others are 0 and the start of a URL is the last class.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789/-"
CLASSES = len(ALPHABET) + 2
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is host/path-prefix: it fits the host with its subdomains and paths that start so."""

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, prefix = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{prefix}")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A to Z lower-cased, and path without query and fragment; both empty without ``://``."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (pattern, verdict) of the longest rule that fits, else null."""
    out = F.lit(None).cast("struct<pattern:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        out = F.when(rule.fits(host, path), F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def trigrams(text: Column) -> Column:
    """Array with a number below CLASSES ** 3 per character: its class and those of the two before; null if empty."""
    one = F.transform(F.split(F.lower(text), ""), lambda c: F.position(c, F.lit(ALPHABET)))
    start = F.lit(CLASSES - 1)
    two = F.zip_with(F.concat(F.array(start, start), one), F.concat(F.array(start), one), lambda a, b: a * CLASSES + b)
    grams = F.filter(F.zip_with(two, one, lambda ab, c: ab * CLASSES + c), lambda g: g.isNotNull())
    return F.when(text != "", grams)


def _smoothed(name: str, context: list[str], shorter: Column) -> Column:
    """Probability of ``c`` after ``context`` from the counts in ``name``.

    The share kept for what the context has not seen grows with how many different characters
    follow it, and is spread by the shorter context's probabilities.
    """
    same = Window.partitionBy(*context)
    n, kinds = F.sum(name).over(same), F.count_if(F.col(name) > 0).over(same)
    return F.when(n > 0, (F.col(name) + kinds * shorter) / (n + kinds)).otherwise(shorter)


def log_ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio) of every trigram number: log probability if accepted minus if rejected.

    ``grams`` has ``gram`` and its ``accepted`` and ``rejected`` counts, at most CLASSES ** 3 rows.
    """
    number = F.col("id").cast("int").alias("gram")
    out = grams.sparkSession.range(CLASSES**3).select(number).join(grams, "gram", "left").fillna(0)
    out = out.withColumns({"a": F.floor(F.col("gram") / CLASSES**2), "b": F.floor(F.col("gram") / CLASSES) % CLASSES,
                           "c": F.col("gram") % CLASSES})
    for name in ("accepted", "rejected"):
        single = out.groupBy("c").agg(F.sum(name).alias(name)).withColumn("all", F.lit(0))
        single = single.select("c", _smoothed(name, ["all"], F.lit(1 / CLASSES)).alias("p1"))
        double = out.groupBy("b", "c").agg(F.sum(name).alias(name)).join(single, "c")
        double = double.select("b", "c", _smoothed(name, ["b"], F.col("p1")).alias("p2"))
        out = out.join(double, ["b", "c"]).withColumn(f"p_{name}", _smoothed(name, ["a", "b"], F.col("p2"))).drop("p2")
    return out.select("gram", F.log(F.col("p_accepted") / F.col("p_rejected")).alias("ratio"))


def judge(pages: DataFrame, rules: list[Rule], max_lost: float = 0.02) -> tuple[DataFrame, str]:
    """``pages`` with a struct column host, path, rule, verdict, score; and that column's name.

    ``rules`` decide first, the longest that fits. URLs that rules allow or block are the examples
    of the two models; a fifth of the examples is left out of them. The threshold lets the models
    block at most ``max_lost`` of the left-out accepted URLs. A null URL, or one without ``://``,
    has an empty host and path and score 0. Without examples of both kinds all scores are 0.
    Only score 0 or less can be blocked. Repeated URLs get the same verdict; other columns pass.
    """
    name = fresh_name(pages.columns, "judged")
    host, path = host_and_path(F.col("url"))
    parsed = pages.withColumn(name, F.struct(host.alias("host"), path.alias("path")))
    rule = matching_rule(F.col(f"{name}.host"), F.col(f"{name}.path"), rules)
    site = F.concat(f"{name}.host", f"{name}.path")
    parsed = parsed.withColumn(name, F.struct(f"{name}.*", rule.alias("rule"), site.alias("site")))

    sites = parsed.groupBy(F.col(f"{name}.site").alias("site")).agg(F.max(f"{name}.rule.verdict").alias("verdict"))
    sites = sites.withColumn("left_out", F.pmod(F.xxhash64("site"), F.lit(5)) == 0)
    each = sites.select("*", F.explode(trigrams(F.col("site"))).alias("gram"))
    counts = each.where(F.col("verdict").isNotNull() & ~F.col("left_out")).groupBy("gram").agg(
        F.count_if(F.col("verdict") == ALLOW).alias("accepted"), F.count_if(F.col("verdict") == BLOCK).alias("rejected"))
    both = counts.agg((F.sum("accepted") > 0) & (F.sum("rejected") > 0)).scalar()
    # 64,000 rows at most, whatever the corpus
    model = F.broadcast(log_ratios(counts).withColumn("ratio", F.when(both, F.col("ratio")).otherwise(0.0)))
    scores = each.join(model, "gram").groupBy("site", "verdict", "left_out").agg(F.avg("ratio").alias("score"))
    lost = scores.where(F.col("left_out") & (F.col("verdict") == ALLOW)).agg(F.percentile_approx("score", max_lost, 1000))
    threshold = F.least(F.coalesce(lost.scalar(), F.lit(0.0)), F.lit(0.0))

    scores = scores.select(F.col("site").alias("_site"), F.col("score").alias("_score"))
    out = parsed.join(scores, F.col(f"{name}.site") == F.col("_site"), "left")
    score = F.coalesce("_score", F.lit(0.0))
    verdict = F.coalesce(f"{name}.rule.verdict", F.when(score < threshold, F.lit(BLOCK)).otherwise(ALLOW))
    fields = F.struct(f"{name}.host", f"{name}.path", F.col(f"{name}.rule.pattern").alias("rule"), verdict.alias("verdict"), score.alias("score"))
    return out.withColumn(name, fields).select(*pages.columns, name), name
