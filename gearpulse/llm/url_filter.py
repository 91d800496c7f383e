"""Allow or block URLs using a broadcast trie of reversed host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gearpulse.llm.columns import pack, unpack
from gearpulse.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Limits the size of each broadcast trie, which has at most one node per rule character.
MAX_RULE_CHARS = 4_000_000

# Schema of a rule's trie entry. Entries compare field by field; the greater takes precedence.
ENTRY_SCHEMA = (
    "length int, host_length int, blocks boolean, rule string, verdict string"
)

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Trie nodes are dicts keyed by label or segment. Neither contains a slash, so these cannot collide.
PATHS, ENDINGS = "/", "//"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = ALLOW,
    url_col: str = "url",
    max_rule_chars: int = MAX_RULE_CHARS,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the best matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, is ASCII-lowercased, and
    includes any port or user name. The path runs from there to the next ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``.

    The longest matching rule takes precedence, with ties broken by longer host, then block over
    allow. If no rule matches, ``rule`` is null and the verdict is ``default``. Rows are evaluated
    independently without a shuffle, so duplicate rows and empty tables need no special handling.
    Rules beyond ``max_rule_chars`` go into additional tries, each requiring a separate pass.
    """
    _validate_verdict(default)
    url = F.coalesce(url_col, F.lit(""))
    host = F.regexp_extract(url, HOST_AND_PATH, 1)
    parsed = pack(
        pages,
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
    )
    first_batch, *remaining_batches = _batch_rules(rules, max_rule_chars)
    matched = parsed.withColumn("match", _lookup_best_entry(pages, first_batch))
    for batch in remaining_batches:
        best_match = F.greatest("match", _lookup_best_entry(pages, batch))
        matched = materialize(matched).withColumn("match", best_match)
    return unpack(
        matched,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("match.rule"),
        verdict=F.coalesce("match.verdict", F.lit(default)),
    )


def build_trie(rules: Iterable[Rule]) -> dict:
    """Index rules by reversed host labels, then by path segments.

    The text after a path's last slash is a segment prefix, so it is indexed separately by length.
    """
    root: dict = {}
    for verdict, host, path in rules:
        _validate_verdict(verdict)
        if not host or "/" in host or path[:1] not in ("", "/"):
            raise ValueError(f"Not a host and an absolute path: {host!r}, {path!r}.")
        pattern = host.translate(LOWER_ASCII) + path
        *segments, prefix = path.split("/")
        node = root
        for key in (
            *reversed(pattern[: len(host)].split(".")),
            PATHS,
            *segments,
            ENDINGS,
        ):
            node = node.setdefault(key, {})
        entries_by_prefix = node.setdefault(len(prefix), {})
        entry = (len(pattern), len(host), verdict == BLOCK, pattern, verdict)
        entries_by_prefix[prefix] = max(entry, entries_by_prefix.get(prefix, entry))
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple | None:
    """Return the highest-precedence matching entry (see ``ENTRY_SCHEMA``), or ``None``."""
    return max(_iter_matching_entries(trie, host, path.split("/")), default=None)


def _batch_rules(rules: Iterable[Rule], max_chars: int) -> Iterator[list[Rule]]:
    batch, n_chars = [], 0
    for rule in map(Rule._make, rules):
        size = len(rule.host) + len(rule.path)
        if batch and n_chars + size > max_chars:
            yield batch
            batch, n_chars = [], 0
        batch.append(rule)
        n_chars += size
    yield batch


def _lookup_best_entry(pages: DataFrame, rules: list[Rule]) -> Column:
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    entry_type = to_arrow_type(StructType.fromDDL(ENTRY_SCHEMA))

    @F.arrow_udf(ENTRY_SCHEMA)
    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        root = broadcast_trie.value
        return pa.array([longest_match(root, *url) for url in urls], entry_type)

    return match_urls(F.make_valid_utf8("host"), F.make_valid_utf8("path"))


def _iter_matching_entries(
    trie: dict, host: str, segments: list[str]
) -> Iterator[tuple]:
    host_node = trie
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(PATHS)
        for segment in segments:
            if path_node is None:
                break
            for length, entries_by_prefix in path_node.get(ENDINGS, {}).items():
                if entry := entries_by_prefix.get(segment[:length]):
                    yield entry
            path_node = path_node.get(segment)


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is {ALLOW!r} or {BLOCK!r}, not {verdict!r}.")
