"""Finding and masking credentials in texts, in built-in functions only.

Each rule's regular expression is turned into a Boolean query on a trigram index, and is run only
on the documents that meet the query. A rule without mandatory trigrams is run on all of them.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.llm.columns import let, array_scan, unique_column_name, text_or_empty
from coverbook.llm.sieve import prefilter_by_id
from coverbook.llm.trigram_index import build_index, find_candidates, posting_id
from coverbook.llm.trigram_query import MATCH_ALL, derive_query, trigrams_of
from coverbook.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression that never matches the empty string.

    A match counts if its ``group``, by default all of it, has ``least_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


# Values given to names such as "password", cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials in published formats, which give themselves away by a prefix or a frame.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[^-]++|-(?!----))*+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

_MATCH_LENGTHS = (
    "struct<rule:int,gaps:array<int>,matches:array<int>,counted:array<boolean>>"
)


def detect_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    secrets: str = "secrets",
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of every match, by start, then rule.

    Offsets count code points from 0, the end excluded. A rule's matches are leftmost and do not
    overlap; those of different rules may. ``index`` is a stored :func:`build_index` of ``docs``;
    without one, just the trigrams that the rules ask about are indexed. Only candidates have
    their texts shuffled, as far as :func:`sift` can tell them from the rest.

    Every row comes back once, a null or empty text with no secrets. Texts of any length are
    scanned whole. Null, repeated or non-integer ids only cause more rows to be verified.
    An empty table stays empty. Columns with the added names are replaced; all others pass.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    queries = {number: derive_query(rule.pattern) for number, rule in enumerate(rules)}
    indexed = {number: query for number, query in queries.items() if query != MATCH_ALL}
    always = {number: F.lit(True) for number in queries if number not in indexed}
    unindexed_spans = _find_spans(text_or_empty(text), rules, always)
    if not indexed:
        return docs.withColumn(secrets, unindexed_spans)
    if index is None:
        index = build_index(
            docs, set().union(*map(trigrams_of, indexed.values())), doc_id, text
        )
    key = unique_column_name(docs, "id")
    meets = unique_column_name(docs, "meets")
    found = find_candidates(index, list(indexed.values()))
    candidates = materialize(found, "candidates").toDF(key, meets)
    suspects, others = prefilter_by_id(
        docs, posting_id(docs[doc_id]), candidates.select(key)
    )
    suspects = suspects.join(
        candidates, posting_id(F.col(doc_id)) == F.col(key), "left"
    )
    applies = always | {
        number: F.col(meets)[place] for place, number in enumerate(indexed)
    }
    verified = suspects.withColumn(
        secrets, _find_spans(text_or_empty(text), rules, applies)
    )
    return verified.drop(key, meets).union(others.withColumn(secrets, unindexed_spans))


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = "<SECRET>",
    doc_id: str = "doc_id",
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Put ``marker`` in place of all that :func:`find_secrets` finds; overlaps share one marker.

    A column ``length`` gets the new number of characters. A row without secrets, one with a null
    text included, stays as it is, and so do all other columns.
    """
    secrets = unique_column_name(docs, "secrets")
    found = detect_secrets(docs, rules, doc_id=doc_id, text=text, secrets=secrets)
    masked = found.withColumn(text, _mask_spans(F.col(text), F.col(secrets), marker))
    if length:
        recounted = F.when(F.size(secrets) > 0, F.length(text)).otherwise(F.col(length))
        masked = masked.withColumn(length, recounted)
    return masked.drop(secrets)


def _mask_spans(text: Column, secrets: Column, marker: str) -> Column:
    def rebuild(wide: Column, reach: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            piece = F.substring(wide, start * 4 + 1, (end - start) * 4)
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), piece), "UTF-32")

        def lead_in(span: Column, at: Column) -> Column:
            fresh = span["start"] >= reach[at]
            return F.when(
                fresh, F.concat(between(reach[at], span["start"]), F.lit(marker))
            )

        tail = between(F.element_at(reach, -1), F.shiftright(F.length(wide), 2))
        return F.concat(F.array_join(F.transform(secrets, lead_in), ""), tail)

    # In UTF-32 a piece is found without counting the characters before it.
    parts = F.struct(
        F.encode(text, "UTF-32").alias("wide"),
        array_scan(secrets["end"], F.greatest).alias("reach"),
    )
    masked = let(parts, lambda bound: rebuild(bound["wide"], bound["reach"]))
    return F.when(F.size(secrets) > 0, masked).otherwise(text)


def _find_spans(
    text: Column, rules: Sequence[SecretRule], applies: Mapping[int, Column]
) -> Column:
    """The sorted matches of the rules whose numbers have a true condition in ``applies``."""
    measured = [
        F.when(
            condition & text.rlike(rules[number].pattern),
            _match_lengths(text, number, rules[number]),
        )
        for number, condition in applies.items()
    ]
    matching = F.array_compact(F.array(*measured).cast(f"array<{_MATCH_LENGTHS}>"))
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    return F.transform(
        F.sort_array(F.flatten(F.transform(matching, _lengths_to_offsets))),
        lambda span: F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def _match_lengths(text: Column, number: int, rule: SecretRule) -> Column:
    """The lengths of a rule's matches and of the text before each, and which of them count."""
    pattern = F.lit(rule.pattern)
    groups = F.regexp_extract_all(text, pattern, rule.group)
    return F.struct(
        F.lit(number),
        F.transform(F.split(text, rule.pattern), F.length),
        F.transform(F.regexp_extract_all(text, pattern, 0), F.length),
        F.transform(groups, lambda group: F.length(group) >= rule.least_length),
    )


def _lengths_to_offsets(lengths: Column) -> Column:
    """Offsets from lengths, since no built-in function gives the places of all matches."""

    def spans(ends: Column) -> Column:
        return F.transform(
            lengths["matches"],
            lambda size, at: F.struct(
                (ends[at + 1] - size).alias("start"),
                lengths["rule"].alias("rule"),
                ends[at + 1].alias("end"),
            ),
        )

    strides = F.transform(
        lengths["matches"], lambda size, at: lengths["gaps"][at] + size
    )
    located = let(array_scan(strides, lambda end, stride: end + stride), spans)
    return F.filter(located, lambda _, at: lengths["counted"][at])
