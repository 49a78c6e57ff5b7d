"""Tests for trigram queries, the trigram index and secret scanning. All credentials are fake."""

import re
from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverbook.llm.corpus import Corpus
from coverbook.llm.jobs import secret_scan
from coverbook.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    detect_secrets,
    mask_secrets,
)
from coverbook.llm.sieve import prefilter_by_id
from coverbook.llm.trigram_index import build_index, find_candidates
from coverbook.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, derive_query
from tests.comparison import get_final_plan
from tests.llm.samples import assert_extra_columns_unchanged, frame, random_prose

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
TEXTS = [
    None,
    "",
    "to",
    "the token is kept secret",
    f'😀é TOKEN" = "{HEX}" and {ACCESS}.\ufeff tail',
    f"{HEX}\ufeffafter a byte order mark",
    "token=token: abcdefgh",
    "Passwd:abcde api_key='abcdef' APIKEY = abcdef \u212a to\u212aen=abcdefgh",
    f"{HEX[:23]} {HEX[:24]} {ACCESS[:19]} {ACCESS.lower()}",
    *(" " * padding + "secret=abcdefg" for padding in range(1_018, 1_026)),
    "ghp_"
    + "x" * 36
    + " xoxb-"
    + "1-" * 12
    + " eyJmadeupone.eyJmadeuptwo.madeupmadeupmade",
    "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "é" * 300_000 + f" {HEX} password=hunter22\n" * 3_000,
]


def holds(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(part, text) for part in query.parts
    )


def brute_force_scan(text, rules=DEFAULT_RULES):
    spans = sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.least_length
    )
    return tuple((kind, start, end) for start, _, end, kind in spans)


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", AllOf(("aki", "kia"))),
        ("(abc|xyz).*end", AllOf((AnyOf(("abc", "xyz")), "end"))),
        ("a[bc]d", AnyOf(("abd", "acd"))),
        ("(key)+s?", "key"),
        ("[0-9a-f]{24,}", MATCH_ALL),
        ("abc|x", MATCH_ALL),
        ("(abc)*", MATCH_ALL),
        (r"\p{L}abc", MATCH_ALL),
        ("[a[b]]cd", MATCH_ALL),
        ("(?iu)secret", MATCH_ALL),
        ("(?iu:secret)", MATCH_ALL),
    ],
)
def test_derives_trigram_query_from_regex(pattern, query):
    assert derive_query(pattern) == query


PATTERNS = st.recursive(
    st.sampled_from(
        ["abc", "Bca", "b", "[ab]", "[^a]", "[a-c]", ".", "é", r"\d", "(?i:cab)"]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}{}".format, inner, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])
        ),
    ),
    max_leaves=6,
)


@settings(deadline=None, derandomize=True, database=None)
@given(st.data(), PATTERNS)
def test_every_regex_match_satisfies_derived_query(data, pattern):
    assert holds(
        derive_query(pattern), data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    )


def test_full_index_returns_exactly_the_documents_matching_each_query(spark):
    rng = Random(1)
    rows = [(n - 70, random_prose(rng, 12)) for n in range(200)] + [
        (2**63 - 1, "KALOMI"),
        (999, None),
    ]
    queries = [derive_query("kalomi"), derive_query("(sa|vo)ne.*pudi")]
    candidates = find_candidates(build_index(frame(spark, rows)), queries).collect()
    matches = {
        doc_id: [holds(query, text or "") for query in queries] for doc_id, text in rows
    }
    assert dict(candidates) == {
        doc_id: flags for doc_id, flags in matches.items() if any(flags)
    }


def test_spans_match_brute_force_with_null_and_duplicate_ids(spark):
    rows = [
        *enumerate(TEXTS),
        (4, TEXTS[4]),
        (4, "clean"),
        (None, TEXTS[7]),
        (None, None),
    ]
    result_df = detect_secrets(frame(spark, rows))
    actual = result_df.collect()
    assert Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.secrets))) for row in actual
    ) == (Counter((doc_id, text, brute_force_scan(text)) for doc_id, text in rows))
    assert {span.kind for row in actual for span in row.secrets} == {
        r.kind for r in DEFAULT_RULES
    }
    assert_extra_columns_unchanged(actual)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))


def test_detect_secrets_supports_string_ids(spark):
    docs = frame(spark, [("a", ACCESS), ("b", "clean")], "doc_id string, text string")
    result_df = detect_secrets(docs).select("doc_id", "secrets.kind")
    assert dict(result_df.collect()) == {"a": ["access"], "b": []}


def test_scans_only_index_candidates_unless_rule_has_no_trigrams(spark):
    docs = frame(spark, [(1, f"pin 1234 {HEX}"), (2, f"pin 1234 {HEX}")])
    rules = [SecretRule("pin", r"pin \d+"), SecretRule("hex", "[0-9a-f]{24,}")]
    result_df = detect_secrets(docs, rules, build_index(docs.where("doc_id = 1")))
    assert dict(result_df.select("doc_id", "secrets.kind").collect()) == {
        1: ["pin", "hex"],
        2: ["hex"],
    }
    for rule in rules:
        assert detect_secrets(docs, [rule]).select("secrets.kind").first()[0] == [
            rule.kind
        ]


def test_masking_replaces_only_secrets(spark):
    def reference_mask(text):
        parts, last_end = [], 0
        for _, start, end in brute_force_scan(text):
            parts += [text[last_end:start], "<SECRET>"] if start >= last_end else []
            last_end = max(last_end, end)
        return text and "".join(parts) + text[last_end:]

    docs = frame(spark, list(enumerate(TEXTS)))
    result_df = mask_secrets(docs)
    rows = result_df.collect()
    assert result_df.columns == docs.columns
    assert {row.doc_id: row.text for row in rows} == dict(
        enumerate(map(reference_mask, TEXTS))
    )
    assert reference_mask(TEXTS[4]) == '😀é <SECRET>" and <SECRET>.\ufeff tail'
    assert_extra_columns_unchanged(rows)


@pytest.mark.parametrize("words", [1, 2**22])
def test_prefilter_has_no_false_negatives(spark, words):
    df = spark.range(-300, 300)
    ids_df = spark.range(-300, 300, 37)
    candidates, excluded = (
        sorted(split.collect()) for split in prefilter_by_id(df, df.id, ids_df, words)
    )
    assert set(ids_df.collect()) <= set(candidates) and len(candidates) < 200
    assert sorted(candidates + excluded) == df.collect()


def test_job_reports_counts_and_digests(spark, medium_dir):
    base_rules = [
        DEFAULT_RULES[0],
        SecretRule("access", "AKIA[A-Z0-9]+", least_length=20),
        SecretRule("hex", "[0-9a-f]+", least_length=24),
    ]
    expected = []
    for doc in Corpus(spark, medium_dir).documents().collect():
        base_spans, all_spans = (
            ",".join(
                ":".join(map(str, span)) for span in brute_force_scan(doc.text, rules)
            )
            for rules in (base_rules, DEFAULT_RULES)
        )
        counts = [base_spans.count(rule.kind) for rule in base_rules]
        expected.append(
            (doc.doc_id, *counts, sha256(base_spans.encode()).hexdigest(), all_spans)
        )
    assert sorted(secret_scan(spark, medium_dir).collect()) == sorted(expected)
    assert any(row[-1] for row in expected)
