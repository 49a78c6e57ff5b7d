"""Test URL filtering rules and character-level models. All URLs are synthetic."""

from collections import Counter, defaultdict
from math import log
from random import Random

import pytest

from coverbook.llm.corpus import Corpus
from coverbook.llm.jobs import URL_RULES, url_verdicts
from coverbook.llm.url_filter import BLOCK, UrlRule, filter_urls
from coverbook.llm.url_model import ALPHABET, fit_url_model, score_urls
from tests.llm.samples import assert_extra_columns_unchanged, frame, random_prose

EXPECTED_URL_PARTS = {
    "https://A.Example.COM/en/x?y=/z": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/#a": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/es/a://com/\n": ("net", "/es/a://com/\n", "net/es/", "block"),
    "http://example.com": ("example.com", "", None),
    "http://É.net:80/fr/": ("É.net:80", "/fr/", None),
    "http://a.net?/es/": ("a.net", "", None),
    "http://a.org/" + "long/" * 100_000: ("a.org", "/" + "long/" * 100_000, None),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_applies_rules_to_edge_case_urls(spark):
    pages_df = frame(spark, [(url,) for url in EXPECTED_URL_PARTS] * 2, "url string")
    rows = filter_urls(pages_df, URL_RULES).collect()
    assert len(rows) == 2 * len(set(rows)) == 2 * len(EXPECTED_URL_PARTS)
    for row in rows:
        assert (row.host, row.path, row.rule, row.verdict)[
            : len(EXPECTED_URL_PARTS[row.url])
        ] == EXPECTED_URL_PARTS[row.url]
        assert row.verdict in ("allow", "block") and 0 <= row.accept_probability <= 1
    assert_extra_columns_unchanged(rows)


@pytest.mark.parametrize(
    ("rules", "verdict"), [([], "allow"), ([UrlRule(BLOCK, "a", "/")], "block")]
)
def test_empty_or_single_class_rules_give_constant_verdict(spark, rules, verdict):
    pages_df = frame(spark, [("x://a/",), ("x://b/",)], "url string")
    assert {row.verdict for row in filter_urls(pages_df, rules).collect()} == {verdict}


def generate_urls(count):
    rng = Random(6)
    for _ in range(count):
        is_legitimate = rng.random() < 0.7
        spam_host = "-".join(rng.choices(["win", "bets", "cheap", "777", "ka"], k=2))
        legitimate_host = random_prose(rng, 1)
        host = legitimate_host if is_legitimate == (rng.random() < 0.9) else spam_host
        yield f"https://{host}.example.org/{random_prose(rng, 1)}", is_legitimate


def reference_log_likelihood(url, examples):
    def get_transitions(text):
        normalized = [
            "0" if c.isdigit() else c if c in ALPHABET[2:] else "*"
            for c in text.lower()
        ]
        padded = "$$$" + "".join(normalized) + "$"
        return [(padded[i - 3 : i], padded[i]) for i in range(3, len(padded))]

    transition_counts = defaultdict(Counter)
    for context, symbol in (
        pair for example in examples for pair in get_transitions(example)
    ):
        for order in range(4):
            transition_counts[context[3 - order :]][symbol] += 1
    log_likelihood = 0
    for context, symbol in get_transitions(url):
        prob = 1 / len(ALPHABET)
        for counts in (transition_counts[context[3 - order :]] for order in range(4)):
            if counts.total() >= 3:
                prob = (counts[symbol] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        log_likelihood += log(prob)
    return log_likelihood / (len(url) + 1)


def test_scores_match_reference_markov_models_and_are_calibrated_on_holdout(spark):
    rows = list(generate_urls(6_000))
    train, holdout = rows[:4_000], rows[4_000:]
    model = fit_url_model(
        frame(spark, [*train, ("x", None)], "url string, accepted boolean")
    )
    scored = score_urls(
        frame(spark, [("", True), *holdout], "url string, good boolean"), model
    )
    scored = scored.collect()
    accepted, rejected = (
        [url for url, label in train if label == target] for target in (True, False)
    )
    for row in scored[:4]:
        expected_ratio = reference_log_likelihood(
            row.url, accepted
        ) - reference_log_likelihood(row.url, rejected)
        assert row.log_ratio == pytest.approx(expected_ratio, abs=1e-5)
    assert sum(
        (row.accept_probability >= 0.5) == row.good for row in scored
    ) > 0.87 * len(scored)
    for prediction in (True, False):
        bin_rows = [
            row for row in scored if (row.accept_probability >= 0.5) == prediction
        ]
        assert abs(
            sum(row.accept_probability - row.good for row in bin_rows)
        ) < 0.05 * len(bin_rows)


def test_job_classifies_every_page(spark, medium_dir):
    rows = url_verdicts(spark, medium_dir).collect()
    assert (
        len({row.page_id for row in rows}) == Corpus(spark, medium_dir).pages().count()
    )
    unmatched_rows = [row for row in rows if row.rule is None]
    assert {(row.verdict, row.accept_probability >= 0.5) for row in unmatched_rows} == {
        ("allow", True),
        ("block", False),
    }
