import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridbook.llm.queries import URL_RULES, url_verdicts
from gridbook.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
)
from gridbook.operators.rows import create_small_df
from tests.llm.odd_rows import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

OUTCOME_SCHEMA = "url string, bad boolean"


def reference_url_verdict(url):
    without_scheme = (url or "").partition("://")[2]
    host, path = re.match("([^/?#]*)([^?#]*)", without_scheme).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return host, path, rule and rule.host + rule.path, rule.verdict if rule else ALLOW


def make_outcomes_df(spark, counts):
    rows = [
        (f"http://{host}/", i < bad_count)
        for host, (bad_count, total) in counts.items()
        for i in range(total)
    ]
    return create_small_df(spark, rows, OUTCOME_SCHEMA)


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://a.org",
        "http://a.org?x=/",
        "http://a.org/",
        "http://aorg/",
    ]
    urls += [
        "HTTP://WWW.Example.ORG/es/1#x",
        "http://example.org/ES/",
        "http://example.org/en/19?a=b",
    ] * 2
    urls += [
        "http://notexample.org/es/",
        "http://a.org:80/",
        "x://É.com/de/\n/z://b.org/",
        "ftp://com/fr/",
    ]
    pages_df = add_conflicting_columns(
        create_small_df(spark, [(url, 7) for url in urls], "url string, verdict int")
    )
    rows = check_and_drop_conflicting_columns(
        classify_urls(pages_df, create_small_df(spark, [], OUTCOME_SCHEMA), URL_RULES)
    )
    assert len(rows) == len(urls)
    assert all(
        (row.host, row.path, row.rule, row.verdict) == reference_url_verdict(row.url)
        for row in rows
    )


def test_reputation_propagates_to_subdomains(spark):
    # Synthetic hosts mapped to (bad page count, labelled page count).
    counts = {f"{name}.spam.co.uk": (38, 40) for name in "abc"} | {
        f"{name}.fine.co.uk": (1, 40) for name in "abc"
    }
    counts |= {
        "once.fine.co.uk": (1, 1),
        "hacked.fine.co.uk": (200, 200),
        "10.0.0.1": (40, 40),
        "10.9.0.1": (0, 40),
    }
    expected = {
        "a.spam.co.uk": BLOCK,
        "a.fine.co.uk": ALLOW,
        "once.fine.co.uk": ALLOW,
        "hacked.fine.co.uk": BLOCK,
        "b.spam.co.uk": ALLOW,
        "10.0.0.1": BLOCK,
        "10.9.0.1": ALLOW,
        "user@new.spam.co.uk:8080": BLOCK,
        "unknown.test": ALLOW,
    }
    pages_df = create_small_df(
        spark, [(f"https://{host}/",) for host in expected], "url string"
    )
    outcomes_df = make_outcomes_df(spark, counts).union(
        create_small_df(spark, [(None, True), ("http://x/", None)], OUTCOME_SCHEMA)
    )
    classified_df = classify_urls(
        pages_df, outcomes_df, [UrlRule(ALLOW, "b.spam.co.uk")]
    )
    assert dict(classified_df.select("host", "verdict").collect()) == expected


def test_recovers_prior_strength(spark):
    rng = np.random.default_rng(1)
    bad_rates = rng.beta(6, 14, 600)
    rows = [
        (f"h{n}.site.test", bool(bad))
        for n, rate in enumerate(bad_rates)
        for bad in rng.random(40) < rate
    ]
    hosts = compute_host_reputation(
        create_small_df(spark, rows, "host string, bad boolean")
    ).collect()
    assert hosts[0].alpha + hosts[0].beta - hosts[0].labelled == pytest.approx(
        20, rel=0.2
    )
    true_rates = [bad_rates[int(row.host.split(".")[0][1:])] for row in hosts]
    smoothed_rates, raw_rates = np.array(
        [(row.bad_share, row.bad / row.labelled) for row in hosts]
    ).T
    assert (
        np.square(smoothed_rates - true_rates).mean()
        < 0.8 * np.square(raw_rates - true_rates).mean()
    )


def test_lower_bound_matches_beta_quantile(spark):
    shape_params = [
        (0.01, 3.0),
        (0.5, 0.5),
        (1.0, 1.0),
        (2.0, 9.0),
        (30.0, 1.0),
        (400.0, 700.0),
        (50.0, 0.05),
    ]
    params_df = create_small_df(spark, shape_params, "a double, b double")
    for a, b, bound in params_df.select(
        "*", beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    ).collect():
        quantile = np.quantile(np.random.default_rng(0).beta(a, b, 200_000), 0.05)
        assert bound == pytest.approx(quantile, abs=0.012 if min(a, b) <= 1 else 0.002)


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            create_small_df(spark, [], "url string"),
            create_small_df(spark, [], OUTCOME_SCHEMA),
        ).count()
        == 0
    )


def test_sample_page_verdicts_match_reference(spark, sample_dir):
    pages = pq.read_table(
        sample_dir / "pages.parquet", columns=["page_id", "url"]
    ).to_pylist()
    actual = {
        row.page_id: row[1:5] for row in url_verdicts(spark, str(sample_dir)).collect()
    }
    assert actual == {
        page["page_id"]: reference_url_verdict(page["url"]) for page in pages
    }
