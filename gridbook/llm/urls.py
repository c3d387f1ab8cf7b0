"""URL classification by explicit rules, falling back to host reputation when no rule matches.

Reputation is an empirical Bayes estimate of the share of bad pages. A beta prior shrinks each suffix towards the
global share, each registered domain towards its suffix and each host towards its domain. The prior strength at
each level is estimated from the overdispersion among siblings, i.e. their variance beyond binomial noise.
"""

from collections.abc import Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbook.functions.sql import collection_literal
from gridbook.llm.frames import column, with_derived_columns, with_lookup_columns
from gridbook.workspace import scratch_folder, stage

ALLOW, BLOCK = "allow", "block"
LEVELS = ("suffix", "domain", "host")
# Common two-label public suffixes. For any other hostname, the suffix is the last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)
# Prior strength as a pseudo-count of pages: minimum, maximum, and the default when siblings give no estimate.
WEAKEST_PRIOR = 2.0
STRONGEST_PRIOR = 1000.0
DEFAULT_PRIOR = 10.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing only A-Z.

    Returns an empty string if the URL has no ``://``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    bad_col: str = "bad",
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``bad_share`` and ``bad_bound`` to ``pages``.

    ``labelled_pages`` must have ``url_col`` and the boolean ``bad_col``. The longest matching rule applies, with ties
    going to the longer host and then to a block rule. If no rule matches, a page is blocked when the posterior
    lower bound of its host's bad share at ``confidence`` exceeds ``max_bad_share``.

    A host with no labels inherits the reputation of its domain or suffix. Null labels are ignored and duplicates are
    all counted. If there are no labels at all, only rules can block a page. Null or malformed URLs have an empty
    host and path, match no rule, and share a single reputation.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError("a rule needs a host and the verdict allow or block")
    url = column(url_col)
    reputation_df = compute_host_reputation(
        pages.select(
            url_host(url).alias("host"), F.lit(None).cast("boolean").alias("bad")
        ).union(labelled_pages.select(url_host(url), column(bad_col).cast("boolean"))),
        confidence,
        suffixes,
    )
    scored_df = with_lookup_columns(
        pages.withColumns({"host": url_host(url), "path": url_path(url)}),
        F.col("host"),
        reputation_df,
        lambda reputation: {
            "bad_share": reputation["bad_share"],
            "bad_bound": reputation["bad_bound"],
        },
    )
    reputation_verdict = F.when(F.col("bad_bound") > max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    return with_derived_columns(
        scored_df,
        _match_longest_rule(rules, F.col("host"), F.col("path")),
        lambda rule: {
            "rule": F.concat(rule.host, rule.path),
            "verdict": F.coalesce(rule.verdict, reputation_verdict),
        },
    )


def compute_host_reputation(
    pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute and stage one reputation row per ``host`` in ``pages``, where ``bad`` is null for unlabelled pages.

    The result has the counts ``labelled`` and ``bad``, the beta posterior parameters ``alpha`` and ``beta``, the
    posterior mean ``bad_share``, and ``bad_bound``, which the true share exceeds with probability ``confidence``.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least 0.5 and below 1")
    with scratch_folder(pages.sparkSession) as scratch_dir:
        counts_df = pages.groupBy("host").agg(
            F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")
        )
        hosts_df = stage(_with_domain_and_suffix(counts_df, suffixes), scratch_dir)
        agg_exprs = [F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")]
        posterior_df = hosts_df.groupBy(F.col("world").alias("name")).agg(*agg_exprs)
        posterior_df = posterior_df.selectExpr(
            "name", "(bad + 1) / (labelled + 2) AS bad_share"
        )
        for parent, level in zip(("world", *LEVELS), LEVELS):
            level_df = hosts_df.groupBy(
                F.col(parent).alias("parent"), F.col(level).alias("name")
            )
            level_df = stage(level_df.agg(*agg_exprs), scratch_dir)
            prior_strength = _estimate_prior_strength(level_df)
            posterior_df = (
                level_df.join(
                    stage(
                        posterior_df.selectExpr("name AS parent", "bad_share AS prior"),
                        scratch_dir,
                    ),
                    "parent",
                )
                .withColumn("alpha", F.col("bad") + prior_strength * F.col("prior"))
                .withColumn("beta", F.col("labelled") + prior_strength - F.col("alpha"))
                .withColumn("bad_share", F.expr("alpha / (alpha + beta)"))
            )
        bound = beta_lower_bound(F.col("alpha"), F.col("beta"), confidence).alias(
            "bad_bound"
        )
        return stage(
            posterior_df.select(
                F.col("name").alias("host"),
                "labelled",
                "bad",
                "alpha",
                "beta",
                "bad_share",
                bound,
            )
        )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of a beta distribution at ``confidence``, using Paulson's approximation.

    The error is about 0.01 when a shape parameter is at most 1, and about 0.001 when both are at least 2.
    """
    z = NormalDist().inv_cdf(confidence)
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    numerator = F.greatest(F.greatest(1 - a, F.lit(0.0)) ** 2 - z * z * a, F.lit(0.0))
    denominator = F.greatest(
        (1 - a) * (1 - b) + z * F.sqrt(a * (1 - b) ** 2 + b * numerator), F.lit(0.0)
    )
    return F.coalesce(
        F.try_divide(
            alpha * numerator**3, alpha * numerator**3 + beta * denominator**3
        ),
        F.lit(0.0),
    )


def _with_domain_and_suffix(hosts_df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the registered ``domain`` and public ``suffix``, ignoring userinfo, port and any trailing dot.

    An IP address is treated as its own domain.
    """
    name = F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    num_labels = F.lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        num_labels = F.when(
            F.substring_index("name", ".", -count).isin(list(suffixes)), count
        ).otherwise(num_labels)
    parsed_df = hosts_df.withColumn("name", name).withColumns(
        {"labels": num_labels, "address": name.rlike(r"^(\[|[\d.]+\z)")}
    )
    return parsed_df.selectExpr(
        *hosts_df.columns,
        "IF(address, name, substring_index(name, '.', -labels - 1)) AS domain",
        "IF(address, '/', substring_index(name, '.', -labels)) AS suffix",
        "'' AS world",
    )


def _estimate_prior_strength(level_df: DataFrame) -> float:
    """Estimate the beta-binomial concentration within parent groups by the method of moments (Kleinman, 1973)."""
    parent_stats_df = (
        level_df.where("labelled > 0")
        .groupBy("parent")
        .agg(
            F.expr("sum(bad) / sum(labelled) AS share"),
            F.expr(
                "sum(bad / labelled * bad) - sum(bad) / sum(labelled) * sum(bad) AS scatter"
            ),
            F.expr("count(*) - 1 AS freedom"),
            F.expr("sum(labelled) - sum(pow(labelled, 2)) / sum(labelled) AS weight"),
        )
        .where("freedom > 0")
    )
    excess_var, max_excess_var = parent_stats_df.selectExpr(
        "sum(scatter - share * (1 - share) * freedom)",
        "sum(share * (1 - share) * (weight - freedom))",
    ).first()
    if not max_excess_var:
        return DEFAULT_PRIOR
    return (
        STRONGEST_PRIOR
        if excess_var <= 0
        else min(max(max_excess_var / excess_var - 1, WEAKEST_PRIOR), STRONGEST_PRIOR)
    )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the longest matching rule, or null. Rules are configuration, so they are inlined in the query plan."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_dicts = [
        rule._replace(host=rule.host.lower())._asdict() for rule in sorted_rules
    ]
    matching_rules = F.filter(
        F.expr(
            collection_literal(
                rule_dicts, "array<struct<verdict: string, host: string, path: string>>"
            )
        ),
        lambda rule: path.startswith(rule["path"])
        & ((host == rule["host"]) | host.endswith(F.concat(F.lit("."), rule["host"]))),
    )
    return F.get(matching_rules, 0)
