"""URL filtering by allow/block rules and empirical Bayes host reputation, using only DataFrame expressions.

Bad-page rates follow a hierarchical model: a host has a beta prior centered on its registered domain's rate, a domain
on its suffix's, and a suffix on the whole crawl's. The shrinkage at each level is estimated from the variance between
its members. A host is blocked only if the lower bound of its posterior exceeds the threshold, so a few bad pages do
not block it, while a new host under a bad domain inherits that domain's reputation.

Page counts are pre-aggregated per host map-side. Every join goes through ``lookup``, which salts hot hosts and domains.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.fields import lower_ascii
from fleetledger.operators.skew import lookup
from fleetledger.sources.scratch import materialize

# Common multi-label public suffixes. For any other host, the suffix is its last label.
LONG_SUFFIXES = tuple(
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr gov.uk org.uk".split()
)

_LEVELS = ("crawl", "suffix", "domain", "host")

# Default prior strength in pages, and its weight against the empirical estimate (equivalent to a few members).
_DEFAULT_PRIOR = 10.0
_DEFAULT_WEIGHT = 10.0


class Rule(NamedTuple):
    """An allow/block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to a ``/``, ``?`` or ``#``; empty if there is none."""
    return lower_ascii(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to a ``?`` or ``#``; empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url.cast("string"), "://([^/?#]*)([^?#]*)", group), F.lit("")
    )


def host_reputation(
    outcomes: DataFrame,
    *,
    confidence: float = 0.95,
    long_suffixes: Sequence[str] = LONG_SUFFIXES,
) -> DataFrame:
    """Return ``domain``, ``suffix``, ``pages``, ``bad_pages``, ``bad_rate`` and ``bad_rate_bound`` per ``host``.

    ``outcomes`` has a ``url`` and a boolean ``bad`` per page. Pages with a null ``bad`` are not counted, but their host
    still gets a row. ``bad_rate`` is the posterior mean and ``bad_rate_bound`` is the lower bound at the given
    confidence. Rows are not deduplicated. URLs without a host are grouped under the empty string.
    """
    host_counts = outcomes.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count("bad").alias("pages"), F.count_if("bad").alias("bad_pages")
    )
    level_counts = {
        "host": materialize(
            host_counts.withColumns(_host_ancestors(F.col("host"), long_suffixes))
        )
    }
    strengths = {}
    for depth in range(len(_LEVELS) - 1, 0, -1):
        level, ancestors = _LEVELS[depth], _LEVELS[:depth]
        strengths[level] = _prior_strength(level_counts[level], ancestors[-1])
        level_counts[ancestors[-1]] = materialize(
            level_counts[level]
            .groupBy(*ancestors)
            .agg(
                *(
                    F.sum(_effective_count(name, strengths[level])).alias(name)
                    for name in ("pages", "bad_pages")
                )
            )
        )

    posterior = level_counts["crawl"].withColumns(
        {"alpha": F.expr("bad_pages + 1"), "weight": F.expr("pages + 2")}
    )
    for parent, level in zip(_LEVELS, _LEVELS[1:]):
        posterior = _shrink_to_parent(
            level_counts[level],
            posterior.select(parent, "alpha", "weight"),
            parent,
            strengths[level],
        )
    return posterior.select(
        *("host", "domain", "suffix", "pages", "bad_pages"),
        F.expr("alpha / weight").alias("bad_rate"),
        _wilson_lower_bound(F.col("alpha"), F.col("weight"), confidence).alias(
            "bad_rate_bound"
        ),
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` per row.

    The matching rule with the longest combined host and path applies; ties go to the longer host, then to a block.
    If no rule matches, a page is blocked when its host's bound exceeds ``max_bad_rate``; hosts without a reputation are
    allowed. A null URL has an empty host and path. ``rules`` are inlined into the query plan, so keep the list short.
    """
    host, path = F.col("host"), F.col("path")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    )
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in reversed(sorted_rules)
    ]
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    decision = F.coalesce(
        *rule_matches, F.array(F.lit(None).cast("string"), reputation_verdict)
    )
    parsed = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    return lookup(
        parsed, reputation.select("host", "bad_rate", "bad_rate_bound"), "host"
    ).select(
        *parsed.columns,
        decision[0].alias("rule"),
        decision[1].alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def lacks_prose(
    html: Column, *, min_letters: int = 200, min_letter_share: float = 0.9
) -> Column:
    """Flag pages with too little visible text or too many symbols, to label unreviewed crawls. Null for null input."""
    markup_pattern = r"(?is)<(?:script\b.*?(?:</script|\z)|style\b.*?(?:</style|\z))?[^>]*>?|&#?\w{1,32};"
    visible_text = F.regexp_replace(html.cast("string"), markup_pattern, "")
    symbol_count = F.regexp_count(visible_text, F.lit(r"[^\p{L}\p{M}\s]"))
    letter_count = (
        F.length(F.replace(F.replace(visible_text, F.lit(" ")), F.lit("\n")))
        - symbol_count
    )
    return (letter_count < min_letters) | (
        letter_count < min_letter_share * (letter_count + symbol_count)
    )


def _host_ancestors(host: Column, long_suffixes: Sequence[str]) -> dict[str, Column]:
    """Derive a host's ancestors, ignoring userinfo, port and trailing dot. An IP is its own domain, with no suffix."""
    hostname = F.regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    labels = F.split(hostname, r"\.")

    def join_last_labels(count: Column) -> Column:
        return F.array_join(
            F.slice(labels, F.greatest(F.size(labels) - count + 1, F.lit(1)), count),
            ".",
        )

    suffix_length = F.lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in long_suffixes}):
        suffix_length = F.when(
            join_last_labels(F.lit(count)).isin(*long_suffixes), count
        ).otherwise(suffix_length)
    is_ip_address = hostname.rlike(r"^(\[.*\]|[0-9.]+)$")
    return {
        "domain": F.when(is_ip_address, hostname).otherwise(
            join_last_labels(suffix_length + 1)
        ),
        "suffix": F.when(is_ip_address, "").otherwise(join_last_labels(suffix_length)),
        "crawl": F.lit(0),
    }


def _prior_strength(members: DataFrame, parent_col: str) -> float:
    """Estimate alpha + beta of the siblings' beta-binomial distribution by weighted moments (Kleinman, 1973).

    The variance of sibling rates is split into sampling variance and overdispersion. Weights saturate with the page
    count, so no single large member dominates, and a level with few members stays near the default.
    """
    sibling_stats = (
        members.filter("pages > 0")
        .withColumns(
            {
                "w": _effective_count("pages", _DEFAULT_PRIOR),
                "p": F.expr("bad_pages / pages"),
            }
        )
        .groupBy(parent_col)
        .agg(
            F.expr("sum(w * p) / sum(w) AS rate"),
            F.expr("sum(w * p * p) - pow(sum(w * p), 2) / sum(w) AS spread"),
            F.expr("sum(w / pages) - sum(w * w / pages) / sum(w) AS freedom"),
            F.expr("sum(w) - sum(w * w) / sum(w) AS room"),
        )
    )
    excess, max_excess = sibling_stats.selectExpr(
        "sum(spread - freedom * rate * (1 - rate))",
        "sum((room - freedom) * rate * (1 - rate))",
    ).first()
    correlation = (max(excess or 0, 0) + _DEFAULT_WEIGHT / (1 + _DEFAULT_PRIOR)) / (
        (max_excess or 0) + _DEFAULT_WEIGHT
    )
    return max(1 / correlation - 1, 1.0)


def _effective_count(count_col: str, strength: float) -> Column:
    """Discount a member's count for use in its parent, since even a large member is only one draw from the prior."""
    return (
        F.col(count_col) * (strength + 1) / (strength + F.greatest("pages", F.lit(1)))
    )


def _shrink_to_parent(
    members: DataFrame, parents: DataFrame, parent_col: str, strength: float
) -> DataFrame:
    """Compute member posteriors, using the parent's leave-one-out posterior as the prior to avoid double counting."""
    leave_one_out_weight = F.col("weight") - _effective_count("pages", strength)
    prior_rate = (
        F.col("alpha") - _effective_count("bad_pages", strength)
    ) / leave_one_out_weight
    prior_weight = (
        strength * leave_one_out_weight / (strength + leave_one_out_weight + 1)
    )
    return lookup(members, parents, parent_col).withColumns(
        {
            "alpha": prior_rate * prior_weight + F.col("bad_pages"),
            "weight": prior_weight + F.col("pages"),
        }
    )


def _wilson_lower_bound(alpha: Column, weight: Column, confidence: float) -> Column:
    """Compute the continuity-corrected Wilson lower bound, which lies just below the beta posterior's quantile."""
    rate = F.greatest(alpha - 0.5, F.lit(0)) / weight
    z2_over_n = NormalDist().inv_cdf(confidence) ** 2 / weight
    return (
        rate + z2_over_n / 2 - F.sqrt(z2_over_n * (rate * (1 - rate) + z2_over_n / 4))
    ) / (1 + z2_over_n)
