"""Tests for URL parsing and rule matching, and for host reputation on synthetic crawls with known bad-page rates."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetledger.llm.queries import URL_RULES
from fleetledger.llm.url_filter import host_reputation, classify_urls, lacks_prose
from tests.llm.corpora import collect_by_id, random_text, with_conflicting_columns


def crawl(spark, host_counts: dict[str, tuple[int, int]]):
    """Build a DataFrame with the given (bad, good) page counts per host, plus one unlabelled page per host."""
    labels = [
        (host, is_bad)
        for host, (n_bad, n_good) in host_counts.items()
        for is_bad in [True] * n_bad + [False] * n_good + [None]
    ]
    rows = [
        (i, f"https://{host}/{i}", is_bad) for i, (host, is_bad) in enumerate(labels)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, bad boolean")
    )


def test_urls_are_parsed_and_longest_matching_rule_applies(spark):
    expected = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://example.net?u=http://b.org/fr/": ("example.net", "", None, "allow"),
        "https://example.com/de/\nx": (
            "example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            list(enumerate(expected)) * 2, "page_id bigint, url string"
        )
    )
    classified_df = classify_urls(
        pages_df, host_reputation(pages_df.withColumn("bad", F.lit(False))), URL_RULES
    )
    expected_rows = [(i, *row) for i, row in enumerate(expected.values())]
    assert sorted(row[:5] for row in classified_df.collect()) == sorted(
        expected_rows * 2
    )


def test_host_reputation_shrinks_towards_domain_rate(spark, at_large_scale):
    host_counts = {f"h{i}.good{i % 6}.com": (i % 5, 20) for i in range(300)}
    host_counts |= {f"h{i}.spam.co.uk": (20, i % 3) for i in range(20)}
    cases = {
        "new.spam.co.uk": ((0, 0), "block"),
        "me@lucky.spam.co.uk.:80": ((0, 1), "block"),
        "new.other.co.uk": ((0, 0), "allow"),
        "unlucky.good1.com": ((2, 0), "allow"),
        "hacked.good2.com": ((500, 5), "block"),
        "new.good2.com": ((0, 0), "allow"),
        "10.0.0.1": ((1, 0), "allow"),
    }
    pages_df = crawl(
        spark, host_counts | {host: counts for host, (counts, _) in cases.items()}
    )
    reputation_df = host_reputation(pages_df)
    verdicts = dict(
        classify_urls(pages_df, reputation_df).select("host", "verdict").collect()
    )
    assert {host: verdicts[host] for host in cases} == {
        host: verdict for host, (_, verdict) in cases.items()
    }
    reputations = collect_by_id(reputation_df)
    assert reputations["me@lucky.spam.co.uk.:80"][1:5] == ("spam.co.uk", "co.uk", 1, 0)
    assert reputations["10.0.0.1"][1:3] == ("10.0.0.1", "")


def test_posteriors_outperform_raw_rates_and_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(2, 4, 30)
    true_rates = {
        f"h{i}.d{i % 30}.com": rng.beta(
            20 * domain_rates[i % 30], 20 * (1 - domain_rates[i % 30])
        )
        for i in range(600)
    }
    bad_counts = {host: int(rng.binomial(6, rate)) for host, rate in true_rates.items()}
    reputations = collect_by_id(
        host_reputation(
            crawl(
                spark, {host: (count, 6 - count) for host, count in bad_counts.items()}
            )
        )
    )
    raw_error = sum(
        (bad_counts[host] / 6 - rate) ** 2 for host, rate in true_rates.items()
    )
    assert (
        sum(
            (reputations[host].bad_rate - rate) ** 2
            for host, rate in true_rates.items()
        )
        < raw_error / 3
    )
    assert np.mean(
        [reputations[host].bad_rate_bound < rate for host, rate in true_rates.items()]
    ) == pytest.approx(0.95, abs=0.04)


def test_classify_urls_handles_empty_input(spark):
    assert (
        classify_urls(
            crawl(spark, {}), host_reputation(crawl(spark, {})), URL_RULES
        ).collect()
        == []
    )


def test_only_visible_letters_count_as_prose(spark):
    text = random_text(1, 30_000)
    expected = {
        f"<p>{text} &amp; <b>more</b>.</p>": False,
        f"<SCRIPT>a='</p>';{text}</script><style>{text}</style><p>Hello": True,
        f"<p>{text.replace(' ', '$$ ')}": True,
        "": True,
        None: None,
    }
    pages_df = spark.createDataFrame([(html,) for html in expected], "html string")
    assert (
        dict(pages_df.select("html", lacks_prose(F.col("html"))).collect()) == expected
    )
