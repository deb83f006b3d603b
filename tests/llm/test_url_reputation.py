"""All hosts and outcomes in these tests are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from intentcast.llm.jobs import url_verdicts
from intentcast.llm.url_reputation import (
    _beta_lower_bound,
    filter_urls,
    compute_host_reputation,
)
from intentcast.llm.urls import PUBLIC_SUFFIXES, domain_and_suffix, host_name
from intentcast.session import session_settings
from tests.llm import corpora
from tests.llm.corpora import LARGE_DATA_CONF, collect_by_id, make_df

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    cases = {
        "HTTP://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://É.com/fr/a\nb://c": ("É.com", "/fr/a\nb://c", "com/fr/", "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://a.org/"
        + "x" * 100_000: ("a.org", "/" + "x" * 100_000, "org/", "allow"),
    }
    data_dir = corpora.write_data_dir(tmp_path / "data", pages=list(enumerate(cases)))
    rows = collect_by_id(url_verdicts(spark, data_dir))
    assert [rows[i][1:5] for i in range(len(cases))] == list(cases.values())


def test_extracts_registered_domains_and_suffixes(spark):
    cases = {
        "http://me:pw@www.shop.co.uk.:8080/": ("shop.co.uk", "co.uk"),
        "http://a.b.example.com/": ("example.com", "com"),
        "http://192.0.2.7/": ("192.0.2.7", ""),
        "http://[2001:db8::1]:80/": ("[2001:db8::1]", ""),
    }
    domain_cols = domain_and_suffix(host_name("url"), PUBLIC_SUFFIXES)
    rows = (
        make_df(spark, [(url,) for url in cases], "url string")
        .select("url", *domain_cols)
        .collect()
    )
    assert {row[0]: row[1:] for row in rows} == cases


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["broadcast", "salted"])
def test_hosts_with_few_labels_inherit_domain_reputation(spark, settings):
    outcomes = [("http://unlucky.good0.com/", True), ("http://new.bad0.com/", True)] * 2
    outcomes += [(None, True), ("http://x.good0.com/", None)]
    outcomes += [("http://hacked.good1.com/", True)] * 60
    for domain in [*(f"good{k}.com" for k in range(8)), "bad0.com", "bad1.com"]:
        n_bad = 19 if domain.startswith("bad") else 1
        outcomes += [
            (f"http://h{h}.{domain}/", k < n_bad) for h in range(6) for k in range(20)
        ]
    expected = {
        "http://new.bad0.com/": "block",
        "http://hacked.good1.com/": "block",
        "http://h0.good1.com/": "allow",
        "http://unlucky.good0.com/": "allow",
        "http://unknown.net/": "allow",
        "http://h0.bad1.com/legal/terms": "allow",
    }
    pages_df = make_df(spark, [(None, url) for url in expected] * 5, PAGES)
    pages_df = corpora.with_conflicting_columns(
        pages_df, "host", "Verdict", "bad_rate", "domain"
    )
    with session_settings(spark, settings):
        rules = {"bad1.com/legal/": "allow"}
        rows = filter_urls(
            pages_df, make_df(spark, outcomes, OUTCOMES), rules
        ).collect()
    assert sorted((row.url, row.verdict) for row in rows) == sorted(
        [*expected.items()] * 5
    )
    assert {row.n_labelled for row in rows if "hacked" in row.url} == {60}
    corpora.assert_conflicting_columns_preserved(rows[0])


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = random.Random(0)
    true_rates = {}
    outcomes = []
    for domain in range(60):
        domain_mean = rng.betavariate(2, 4)
        for host in (f"h{k}.d{domain}.com" for k in range(8)):
            true_rates[host] = rng.betavariate(15 * domain_mean, 15 * (1 - domain_mean))
            outcomes += [
                (f"http://{host}/", rng.random() < true_rates[host]) for _ in range(6)
            ]
    labelled_df = make_df(spark, outcomes, OUTCOMES)
    rows = collect_by_id(compute_host_reputation(labelled_df, labelled_df))
    raw_rates = dict(
        labelled_df.groupBy(host_name("url")).agg(avg(col("bad").cast("int"))).collect()
    )
    mse = np.mean(
        [(rows[host].bad_rate - rate) ** 2 for host, rate in true_rates.items()]
    )
    assert mse < 0.5 * np.mean(
        [(raw_rates[host] - rate) ** 2 for host, rate in true_rates.items()]
    )
    assert (
        0.9
        < np.mean([rows[host].bad_rate_low < rate for host, rate in true_rates.items()])
        < 0.99
    )


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (3.6, 0.4),
        (2.0, 2.0),
        (10.0, 2.0),
        (2.0, 10.0),
        (60.0, 1.0),
        (300.0, 200.0),
    ]
    lower_bound_col = _beta_lower_bound(expr("a / (a + b)"), expr("a + b"), z=1.645)
    for a, b, bound in (
        make_df(spark, shapes, "a double, b double")
        .select("*", lower_bound_col)
        .collect()
    ):
        quantile = np.quantile(np.random.default_rng(0).beta(a, b, 100_000), 0.05)
        assert bound == pytest.approx(quantile, abs=0.04)


def test_rejects_rule_with_unknown_verdict(spark):
    with pytest.raises(ValueError, match="allow"):
        filter_urls(
            make_df(spark, [], PAGES), make_df(spark, [], OUTCOMES), {"org/": "maybe"}
        )
