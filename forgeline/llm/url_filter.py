"""Accept or reject web addresses by host rules and two character language models.

A rule names a host and a path prefix (``example.net/en/``); it fits that host
and its subdomains, and the longest fitting rule decides.  Addresses that no
rule fits are judged by how their characters run: one variable-order Markov
model is learned from addresses the rules accept, one from those they reject,
and the difference of their log-likelihoods per character is held against a
threshold calibrated on addresses that neither model has seen.

Both models interpolate orders 0 to ``ORDER`` with Witten-Bell weights: a
context seen often and with few continuations counts for more, and an unseen
context leaves the shorter one's estimate as it is.

The models are fitted on at most ``SAMPLE`` labelled addresses of each kind
(the ones with the smallest hashes, so every run takes the same), which bounds
what is sent to the executors.  Every address is judged.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
SAMPLE = 5_000
#: An unseen character has the probability of one out of so many.
ALPHABET = 256
EDGE = "\x02"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


class MarkovModel:
    """Character model that blends context lengths 0 to ``order`` by Witten-Bell weights."""

    def __init__(self, texts: list[str], order: int = ORDER):
        self.order = order
        follow: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        for text in texts:
            chars = EDGE * order + text + EDGE
            for i in range(order, len(chars)):
                for k in range(order + 1):
                    follow[chars[i - k : i]][chars[i]] += 1
        # Per context: total, total plus distinct continuations, and each continuation's count.
        self.contexts = {c: (len(n), sum(n.values()) + len(n), dict(n)) for c, n in follow.items()}

    def log10(self, text: str) -> float:
        """Log10 probability of the text and its end."""
        total, chars, order, contexts = 0.0, EDGE * self.order + text + EDGE, self.order, self.contexts
        for i in range(order, len(chars)):
            p, char = 1 / ALPHABET, chars[i]
            for k in range(order + 1):
                seen = contexts.get(chars[i - k : i])
                if seen is None:
                    break
                kinds, weight, counts = seen
                p = (counts.get(char, 0) + kinds * p) / weight
            total += math.log10(p)
        return total


def likelihood_ratio(accepted: MarkovModel, rejected: MarkovModel, url: str) -> float:
    """How much likelier per character the address is among accepted ones (log10)."""
    return (accepted.log10(url) - rejected.log10(url)) / (len(url) + 1)


def calibrate(accepted: list[float], rejected: list[float]) -> float:
    """The threshold with the fewest errors, each class weighing the same; halfway between neighbours."""
    if not accepted or not rejected:
        return 0.0
    scored = sorted([(s, 1 / len(accepted)) for s in accepted] + [(s, -1 / len(rejected)) for s in rejected])
    # Everything above the threshold is accepted: start with the threshold below all scores.
    error = best = 1.0
    threshold = scored[0][0] - 1e-9
    for i, (score, weight) in enumerate(scored):
        error += weight
        above = scored[i + 1][0] if i + 1 < len(scored) else score + 2e-9
        if above > score and error < best:
            best, threshold = error, (score + above) / 2
    return threshold


def fit(labelled: DataFrame, order: int = ORDER, sample: int = SAMPLE) -> tuple[MarkovModel, MarkovModel, float]:
    """Both models and the threshold from ``url, accepted`` rows; every fifth address calibrates."""
    kinds = {}
    for accepted in (True, False):
        rows = labelled.where(F.col("accepted") == accepted).select("url").distinct()
        kinds[accepted] = [r.url for r in rows.orderBy(F.xxhash64("url"), "url").limit(sample).collect()]
    models = {a: MarkovModel([u for i, u in enumerate(urls) if i % 5], order) for a, urls in kinds.items()}
    held = {a: [likelihood_ratio(models[True], models[False], u) for u in urls[::5]] for a, urls in kinds.items()}
    return models[True], models[False], calibrate(held[True], held[False])


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict, ratio`` for every row; ``rules`` maps ``host/path`` to allow or block.

    A null address has an empty host and path and is judged as an empty text.  Repeated rows are
    judged alike, extra columns are left out, and an empty table gives an empty result.  Without
    labelled addresses of both kinds the models can't tell them apart: the ratio is then held
    against 0, and a tie is accepted.
    """
    url = F.col(url_col)
    split = pages.select(F.col(id_col), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = ruled.where(F.col("rule").isNotNull()).select("url", (verdicts[F.col("rule")] == "allow").alias("accepted"))
    accepted, rejected, threshold = fit(labelled)
    models = pages.sparkSession.sparkContext.broadcast((accepted, rejected))

    @F.pandas_udf("double")
    def ratio(urls: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one, other = models.value
        for batch in urls:
            yield batch.map(lambda u: likelihood_ratio(one, other, u))

    scored = ruled.withColumn("ratio", ratio(F.coalesce("url", F.lit(""))))
    by_model = F.when(F.col("ratio") >= threshold, "allow").otherwise("block")
    return scored.select(
        id_col, "host", "path", "rule", F.coalesce(verdicts[F.col("rule")], by_model).alias("verdict"), "ratio"
    )
