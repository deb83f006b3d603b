"""URL filtering by empirical-Bayes host reputation, with explicit rules as overrides.

Bad-page rates follow a hierarchical beta model: a host's rate is drawn around its registered
domain's rate, the domain's around its suffix's, and the suffix's around the global rate. Each
level's overdispersion is estimated from the labelled pages. A host with many labels stays close to
its observed rate, while one with few or none is shrunk toward its parent levels.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    pi,
    sin,
    sqrt,
    struct,
    when,
)

from intentcast.llm.frames import with_struct_fields, with_lookup_columns, join_lookup
from intentcast.llm.urls import (
    PUBLIC_SUFFIXES,
    domain_and_suffix,
    host_name,
    url_host,
    url_path,
)
from intentcast.session import materialize

_LEVELS = ("host", "domain", "suffix")
# A level's overdispersion (scatter) is 1 / (1 + its prior's effective sample size in pages).
_LEAST_SCATTER = 0.001
_USUAL_SCATTER = 0.1
_MOST_SCATTER = 0.5


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Mapping[str, str] | None = None,
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Assign each page a `verdict` of "allow" or "block" based on its `url`.

    `rules` maps a host and path prefix, such as "example.org/ads/", to a verdict. A rule matches
    its host and all subdomains. The longest matching rule applies, with ties broken by the longer
    host. If no rule matches, a page is blocked when its host's `bad_rate_low` (see
    `compute_host_reputation`) exceeds `max_bad_rate`.

    Adds `host`, `path`, `rule`, `verdict` and the host's reputation, replacing columns of the same
    names. All rows are preserved, including duplicates, and empty input produces empty output. A
    null URL or one without `://` has an empty host and path, and matches no rule.
    """
    reputation = materialize(
        compute_host_reputation(pages, labels, confidence, suffixes)
    )
    salt_key = struct(
        *(pages[n] for n in pages.columns if n.lower() in ("page_id", "url"))
    )
    scored = with_lookup_columns(pages, host_name("url"), reputation, salt_key)
    scored = scored.withColumns({"host": url_host("url"), "path": url_path("url")})
    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, "block").otherwise(
        "allow"
    )
    fallback = _decision(lit(None).cast("string"), reputation_verdict)
    return with_struct_fields(
        scored, coalesce(*_decisions_by_rule(rules or {}), fallback)
    )


def _decision(rule: Column, verdict: Column) -> Column:
    return struct(rule.alias("rule"), verdict.alias("verdict"))


def _decisions_by_rule(rules: Mapping[str, str]) -> list[Column]:
    """Return one decision column per rule in priority order, null where the rule does not match."""
    decisions = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), -rule.find("/"))):
        host, slash, path = rule.partition("/")
        if not host or rules[rule] not in ("allow", "block"):
            raise ValueError(
                f"rule {rule!r} needs a host and the verdict 'allow' or 'block'"
            )
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        rule_matches = host_matches & col("path").startswith(slash + path)
        decisions.append(when(rule_matches, _decision(lit(rule), lit(rules[rule]))))
    return decisions


def compute_host_reputation(
    pages: DataFrame,
    labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return one row per `host` in `pages`, with `n_labelled`, `bad_rate` and `bad_rate_low`.

    `labels` holds the `url` and `bad` flag of each labelled page. Each row is one observation; rows
    with a null `bad` are ignored. `bad_rate` is the posterior mean, and `bad_rate_low` is an
    approximate lower credible bound at the given confidence. With no labels, every rate is 0.5.
    """

    def with_parent_levels(hosts: DataFrame) -> DataFrame:
        domain, suffix = domain_and_suffix(col("host"), suffixes)
        return hosts.withColumns({"domain": domain, "suffix": suffix})

    host = host_name("url").alias("host")
    is_bad = col("bad").cast("boolean")
    counts = labels.filter(is_bad.isNotNull()).groupBy(host)
    counts = with_parent_levels(
        counts.agg(count("*").alias("n"), count_if(is_bad).alias("bad"))
    )
    hosts = with_parent_levels(materialize(pages.select(host).distinct()))

    dispersion = {}
    for depth, level in enumerate(_LEVELS):
        parents = _LEVELS[depth + 1 :]
        counts = materialize(counts)
        dispersion[level] = _estimate_overdispersion(counts, parents)
        level_counts = counts.selectExpr(
            level, f"n AS n_{level}", f"bad AS bad_{level}"
        )
        hosts = join_lookup(hosts, level_counts, level, "host").fillna(0)
        weight = _effective_page_weight(col("n"), dispersion[level])
        counts = counts.groupBy(*parents).agg(
            F.sum(weight * col("n")).alias("n"), F.sum(weight * col("bad")).alias("bad")
        )

    totals = counts.fillna(0).first()
    hosts = _propagate_beta_prior(
        hosts, (totals.bad + 0.5) / (totals.n + 1), totals.n + 1, dispersion
    )
    lower_bound = _beta_lower_bound(
        col("mean"), col("strength"), NormalDist().inv_cdf(confidence)
    )
    reputation = hosts.select("host", "n_host", "mean", lower_bound)
    return reputation.toDF("host", "n_labelled", "bad_rate", "bad_rate_low")


def _effective_page_weight(n: Column, dispersion: float) -> Column:
    """Return the per-page weight (inverse design effect), so no large host dominates its parent."""
    return 1 / (1 + (greatest(n, lit(1)) - 1) * dispersion)


def _estimate_overdispersion(counts: DataFrame, parents: tuple[str, ...]) -> float:
    """Estimate the overdispersion of rates within parent groups by the method of moments."""
    n = col("n").cast("double")
    bad = col("bad").cast("double")
    total, dof = F.sum(n), count("*") - 1
    rate = F.sum(bad) / total
    variance = rate * (1 - rate)
    group_stats = counts.groupBy(*parents).agg(
        (F.sum(bad * bad / n) - total * rate * rate - variance * dof).alias("excess"),
        (variance * (total - F.sum(n * n) / total - dof)).alias("possible"),
    )
    excess, max_excess = group_stats.agg(F.sum("excess"), F.sum("possible")).first()
    if max_excess is None or max_excess < 1:
        return _USUAL_SCATTER
    return min(max(excess / max_excess, _LEAST_SCATTER), _MOST_SCATTER)


def _propagate_beta_prior(
    hosts: DataFrame, mean: float, strength: float, dispersion: Mapping[str, float]
) -> DataFrame:
    """Propagate a beta prior (`mean`, `strength`) from the global level down to each host.

    At each level the prior is widened by that level's overdispersion, then updated with the level's
    pages, excluding those counted at the next level.
    """
    hosts = hosts.withColumns({"mean": lit(mean), "strength": lit(strength)})
    for depth, level in reversed(list(enumerate(_LEVELS))):
        n = col(f"n_{level}")
        bad = col(f"bad_{level}")
        if depth:
            child = _LEVELS[depth - 1]
            weight = _effective_page_weight(col(f"n_{child}"), dispersion[child])
            n = n - weight * col(f"n_{child}")
            bad = bad - weight * col(f"bad_{child}")
        prior = (
            col("strength")
            * (1 - dispersion[level])
            / (1 + col("strength") * dispersion[level])
        )
        posterior = {
            "mean": (col("mean") * prior + bad) / (prior + n),
            "strength": prior + n,
        }
        hosts = hosts.withColumns(posterior)
    return hosts


def _beta_lower_bound(mean: Column, strength: Column, z: float) -> Column:
    """Approximate a lower beta quantile using the near-normal arcsine transform asin(sqrt(x))."""
    effective_n = greatest(strength - 0.5, lit(1e-9))
    center = least(greatest((strength * mean - 0.25) / effective_n, lit(0.0)), lit(1.0))
    angle = asin(sqrt(center)) - z / (2 * sqrt(effective_n))
    return sin(least(greatest(angle, lit(0.0)), pi() / 2)) ** 2
