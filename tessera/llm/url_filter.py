"""Judge URLs by rules, and the rest by two character models of accepted and rejected URLs.

URLs that a rule decides are the training data.  For either kind, a Markov model gives
the probability of each character after the two before it, smoothed with shorter
contexts (Witten-Bell).  A URL's score is the mean log ratio of the two models over
its characters; a threshold calibrated on the training URLs turns it into a verdict.
All of it is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.tables import read_table

#: Characters that the models tell apart; digits count as one, all others as another.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-_:?=&#%"
_SYMBOLS = len(ALPHABET) + 2  # code 0: any other character; the last: the URL's start or end
_EDGE = _SYMBOLS - 1
#: Scores are compared on a grid of so many steps a nat when the threshold is calibrated.
_STEPS = 100


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text between the host and ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> tuple[Column, Column]:
    """The longest fitting rule as text and its verdict; null where none fits."""
    fits = {r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in sorted(rules, key=lambda r: -len(str(r)))}
    pick = lambda value: F.coalesce(F.lit(None).cast("string"), *(F.when(fit, F.lit(value(r))) for r, fit in fits.items()))
    return pick(str), pick(lambda r: r.verdict)


def _codes(url: Column) -> Column:
    """The URL as character codes with an edge before and after."""
    plain = F.translate(F.lower(F.coalesce(url, F.lit(""))), "123456789", "000000000")
    letters = F.filter(F.split(plain, ""), lambda c: c != "")
    edge = F.array(F.lit(_EDGE))
    return F.concat(edge, edge, F.transform(letters, lambda c: F.instr(F.lit(ALPHABET), c)), edge)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once; inside a lambda function, Spark would
    evaluate it again for every item."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _trigrams(codes: Column) -> Column:
    """Each character with the two before it, as one number."""

    def numbers(c: Column) -> Column:
        at = lambda i: F.element_at(c, i.cast("int"))
        return F.transform(F.sequence(F.lit(3), F.size(c)), lambda i: (at(i - 2) * _SYMBOLS + at(i - 1)) * _SYMBOLS + at(i))

    return _once(codes, numbers)


def train(labelled: DataFrame) -> DataFrame:
    """One row with ``weights``: for every trigram code, the log ratio of the accepted
    URLs' model and the rejected ones'.

    ``labelled`` has columns ``url`` and ``accepted``.  The array has a fixed number of
    items (about 60,000), whatever the number of URLs.
    """
    grams = labelled.select("accepted", F.explode(_trigrams(_codes(F.col("url")))).alias("gram")).groupBy("gram").agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")
    )
    table = labelled.sparkSession.range(_SYMBOLS**3).select(F.col("id").alias("gram")).join(grams, "gram", "left").fillna(0)
    table = table.withColumns({"last": F.col("gram") % _SYMBOLS, "pair": F.col("gram") % _SYMBOLS**2, "context": F.floor(F.col("gram") / _SYMBOLS)})

    def shorter(key: str, context: Column) -> DataFrame:
        """Counts of a shorter sequence, with its context's total and number of followers."""
        sums = table.groupBy(key).agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).withColumn("c", context)
        all_ = sums.groupBy("c").agg(*(f(n).alias(f"{n}_{a}") for n in ("yes", "no") for a, f in (("n", F.sum), ("t", lambda n: F.count_if(F.col(n) > 0)))))
        return sums.join(all_, "c").drop("c")

    one = shorter("last", F.lit(0))
    two = shorter("pair", F.floor(F.col("pair") / _SYMBOLS)).withColumn("last", F.col("pair") % _SYMBOLS)
    three = shorter("gram", F.floor(F.col("gram") / _SYMBOLS)).withColumn("pair", F.col("gram") % _SYMBOLS**2)

    def smoothed(kind: str, lower: Column) -> Column:
        """Witten-Bell: the more different followers a context had, the more the shorter one counts."""
        followers = F.greatest(F.col(f"{kind}_t"), F.lit(1))
        return (F.col(kind) + followers * lower) / (F.col(f"{kind}_n") + followers)

    for kind in ("yes", "no"):
        one = one.withColumn(f"p_{kind}", smoothed(kind, F.lit(1 / _SYMBOLS)))
    for kind in ("yes", "no"):
        two = two.join(one.select("last", F.col(f"p_{kind}").alias("lower")), "last").withColumn(f"p_{kind}", smoothed(kind, F.col("lower"))).drop("lower")
    for kind in ("yes", "no"):
        three = three.join(two.select("pair", F.col(f"p_{kind}").alias("lower")), "pair").withColumn(f"p_{kind}", smoothed(kind, F.col("lower"))).drop("lower")
    ratio = F.struct("gram", F.ln(F.col("p_yes") / F.col("p_no")).alias("w"))
    return three.agg(F.transform(F.array_sort(F.collect_list(ratio)), lambda s: s["w"]).alias("weights"))


def score(url: Column, weights: Column) -> Column:
    """Mean log ratio over the URL's characters: above zero, it is more like accepted ones."""
    add = lambda sum_, g: sum_ + F.element_at(weights, (g + 1).cast("int"))
    return _once(_trigrams(_codes(url)), lambda grams: F.aggregate(grams, F.lit(0.0), add) / F.size(grams))


def _threshold(scored: DataFrame) -> DataFrame:
    """The score from which URLs count as accepted, with the fewest wrong verdicts on
    ``scored``, weighing both kinds alike; one row."""
    steps = scored.groupBy(F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "score")) * _STEPS).alias("step")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no")
    )
    total = steps.agg(F.greatest(F.sum("yes"), F.lit(1)).alias("yes"), F.greatest(F.sum("no"), F.lit(1)).alias("no"))
    share = steps.select("step", (F.col("yes") / total.select("yes").scalar()).alias("yes"), (F.col("no") / total.select("no").scalar()).alias("no"))
    # At most 4,001 steps, however many URLs: each is a candidate for the threshold.
    ordered = F.array_sort(F.collect_list(F.struct("step", "yes", "no")))
    wrong = lambda s, all_: F.aggregate(all_, F.lit(0.0), lambda sum_, x: sum_ + F.when(x["step"] < s["step"], x["yes"]).otherwise(x["no"]))
    # Halfway to the next lower step, so that URLs a little unlike the known ones pass.
    middle = lambda s, i, all_: (s["step"] + F.coalesce(F.get(all_, i - 1)["step"], s["step"] - 1)) / 2
    options = F.transform("all", lambda s, i: F.struct(wrong(s, F.col("all")).alias("wrong"), middle(s, i, F.col("all")).alias("at")))
    best = share.agg(ordered.alias("all")).select(F.array_min(options).alias("best"))
    return best.select(F.coalesce(F.col("best.at") / _STEPS, F.lit(0.0)).alias("threshold"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score``, ``threshold`` and ``verdict`` (``allow`` or
    ``block``), replacing columns of those names.

    The longest fitting rule decides.  Where none fits, the models do; without training
    URLs of either kind they are neutral and allow.  A null URL counts as an empty one.
    """
    host, path = host_of(F.coalesce(url, F.lit(""))), path_of(F.coalesce(url, F.lit("")))
    rule, verdict = matching_rule(host, path, rules)
    known = pages.select(F.col(url).alias("url"), (verdict == "allow").alias("accepted")).filter(F.col("accepted").isNotNull())
    weights = _stored(train(known), "url-model")
    limit = _stored(_threshold(known.withColumn("_w", weights.scalar()).withColumn("score", score(F.col("url"), F.col("_w")))), "url-threshold")
    w = "_weights"
    while w in pages.columns:
        w += "_"
    out = pages.withColumn(w, weights.scalar()).withColumns({"host": host, "path": path, "rule": rule, "score": score(F.col(url), F.col(w)), "threshold": limit.scalar()})
    return out.withColumn("verdict", F.coalesce(verdict, F.when(F.col("score") >= F.col("threshold"), "allow").otherwise("block"))).drop(w)


def _stored(model: DataFrame, name: str) -> DataFrame:
    """The one-row model, trained once and read from the shared folder."""
    path = run_dir(model.sparkSession, name)
    model.write.parquet(path)
    return model.sparkSession.read.parquet(path)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict", "score")
