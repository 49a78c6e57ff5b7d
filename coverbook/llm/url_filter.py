"""Allow or block URLs by rule, falling back to a model trained on the rule-labelled URLs."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.llm.columns import text_or_empty
from coverbook.llm.url_model import UrlModel, fit_url_model, score_urls

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for a ``path`` prefix on a lower-case ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def apply_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    The host follows the first ``://``, with ASCII letters lower-cased. The path ends before ``?``
    or ``#``. Both are empty for a null URL or one without ``://``. Ties on rule length go to the
    rule listed first.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    host, path = (
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")), F.lit([rule.name, rule.verdict])
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    parts = {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    return pages.withColumns(parts).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add the columns of :func:`apply_rules` and :func:`score_urls`, with a verdict for every row.

    A URL that matches no rule is allowed if its acceptance probability is at least ``threshold``.
    If no ``model`` is given, one is fitted on all pages that match a rule. Fitting reads only the
    URL column and shuffles no input rows.

    Null URLs are scored as the empty string, long URLs are not truncated, and duplicates get the
    same score. If the rules produce only one verdict, all pages get it; if they produce none, all
    pages are allowed. Empty input gives empty output. Existing columns with the output names are
    replaced; other columns are kept.
    """
    labelled = apply_rules(pages, rules, url_col)
    if model is None:
        accepted = (F.col("verdict") == ALLOW).alias("accepted")
        model = fit_url_model(labelled.select(F.col(url_col).alias("url"), accepted))
    prediction = F.when(F.col("accept_probability") >= threshold, ALLOW).otherwise(
        BLOCK
    )
    return score_urls(labelled, model, url_col).withColumn(
        "verdict", F.coalesce("verdict", prediction)
    )
