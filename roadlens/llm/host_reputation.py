"""URL filter by host reputation: labelled page outcomes, shrunk from host to registered domain to suffix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.session import ensure_checkpoint_dir

# Common suffixes of two labels under which names are registered, for callers without a list of their own; all others have one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """The host (with any port) of a URL in lower case; empty where there is no ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix(host: Column, two_label: Sequence[str] = TWO_LABEL_SUFFIXES) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(two.isin(*two_label), two).otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column, two_label: Sequence[str] = TWO_LABEL_SUFFIXES) -> Column:
    """The suffix and one label more; a numeric address is its own domain."""
    labels = F.when(F.substring_index(host, ".", -2).isin(*two_label), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))
    return F.when(host.rlike(r"^[0-9.]+(:[0-9]+)?$|^\["), host).otherwise(labels)


def _prior_weight(counts: DataFrame) -> float:
    """How many pages the prior counts as, by the method of moments.

    Rates that differ from their ``prior_mean`` no more than chance makes them
    get a heavy prior, scattered ones a light one.
    """
    chance = F.col("prior_mean") * (1 - F.col("prior_mean"))
    spread = F.pow(F.col("bad") - F.col("n") * F.col("prior_mean"), 2) / F.col("n")
    above, expected = counts.where("n > 0").agg(F.sum(spread - chance), F.sum((F.col("n") - 1) * chance)).first()
    correlation = above / expected if expected else 0.0
    return 1 / min(max(correlation, 1e-3), 0.5) - 1


def _shrunk(counts: DataFrame) -> DataFrame:
    """``counts`` with the parameters ``alpha`` and ``beta`` of each row's posterior rate and its mean, ``rate``."""
    weight = _prior_weight(counts)
    alpha, beta = F.col("prior_mean") * weight + F.col("bad"), (1 - F.col("prior_mean")) * weight + F.col("n") - F.col("bad")
    return counts.withColumns({"alpha": alpha, "beta": beta}).withColumn("rate", F.col("alpha") / (F.col("alpha") + F.col("beta")))


def host_reputations(outcomes: DataFrame, two_label: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """The posterior rate of bad pages of every host.

    ``outcomes`` has ``host`` and ``bad`` (0, 1, or null for a page without a
    label), a row per page. The prior of a suffix is centred on the overall
    rate, a domain's on its suffix and a host's on its domain, so a host
    without labels has its domain's reputation. ``two_label`` lists the suffixes
    of two labels; under one that it lacks, all names count as one domain. Returns ``host``, ``rate`` and
    the posterior's standard deviation, ``deviation``.
    """
    ensure_checkpoint_dir(outcomes.sparkSession)
    totals = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    bad = F.col("bad").cast("double")
    hosts = (outcomes.groupBy("host").agg(F.count("bad").cast("double").alias("n"), F.coalesce(F.sum(bad), F.lit(0.0)).alias("bad"))
             .withColumns({"domain": registered_domain(F.col("host"), two_label), "suffix": suffix(F.col("host"), two_label)}).checkpoint())
    domains = hosts.groupBy("suffix", "domain").agg(*totals)
    overall = hosts.agg((F.coalesce(F.sum("bad"), F.lit(0.0)) + 0.5) / (F.coalesce(F.sum("n"), F.lit(0.0)) + 1)).first()[0]
    prior = F.col("rate").alias("prior_mean")
    suffixes = _shrunk(domains.groupBy("suffix").agg(*totals).withColumn("prior_mean", F.lit(overall))).select("suffix", prior)
    shrunk = _shrunk(_shrunk(domains.join(suffixes, "suffix")).select("domain", prior).join(hosts, "domain"))
    whole = F.col("alpha") + F.col("beta")
    return shrunk.select("host", "rate", F.sqrt(F.col("alpha") * F.col("beta") / (whole * whole * (whole + 1))).alias("deviation"))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null where none does.

    A rule (verdict, host, path) fits its host and all subdomains where the
    path starts with the rule's. Of equally long rules the first one given wins.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, name, start in sorted(reversed(rules), key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, bad: Column, rules: Sequence[tuple[str, str, str]] = (), url_col: str = "url", threshold: float = 0.5,
               deviations: float = 1.645, two_label: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``rate``, ``bound`` and ``verdict`` (allow or block) to pages.

    ``bad`` says which pages are labelled as bad (1), good (0) or not at all
    (null). A page's rule decides where one fits. Other pages are blocked where
    their host's rate of bad pages is above ``threshold`` beyond doubt: ``bound``
    is the rate less ``deviations`` standard deviations. ``two_label`` lists the
    suffixes of two labels (such as co.uk) under which names are registered. A null URL, or one
    without ``://``, has an empty host, which is judged like any other. Columns
    of these names are replaced; an empty table gives no rows.
    """
    added = ("host", "path", "rule", "rate", "bound", "verdict")
    own = pages.withColumn("_bad", bad)
    own = own.select(*(c for c in own.columns if c not in {*added} - {url_col}), host(F.col(url_col)).alias("_host"), path(F.col(url_col)).alias("_path"))
    known = host_reputations(own.select(F.col("_host").alias("host"), F.col("_bad").alias("bad")), two_label)
    known = known.select(F.col("host").alias("_host"), F.struct("rate", (F.col("rate") - deviations * F.col("deviation")).alias("bound")).alias("_known"))
    rule = matching_rule(F.col("_host"), F.col("_path"), rules)
    verdict = F.coalesce(F.col("_rule.verdict"), F.when(F.col("_known.bound") > threshold, "block").otherwise("allow"))
    return (own.join(known, "_host").withColumn("_rule", rule)
            .select(*(c for c in own.columns if c not in ("_bad", "_host", "_path")), F.col("_host").alias("host"), F.col("_path").alias("path"),
                    "_rule.rule", "_known.rate", "_known.bound", verdict.alias("verdict")))
