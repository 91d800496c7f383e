"""Small synthetic corpora and helpers for the corpus tests."""

import random
import re
from collections import Counter

import duckdb

from gearpulse.workspace import create_small_df
from tests.compare import assert_same_rows

# Possible input column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row id variant data offset spans cut digest place size rate draw origin host match "
    "prediction removed winner N_Removed score with.dot"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed, n_words, n_distinct=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(n_distinct)}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    """Randomly replace, delete or duplicate words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[f"new{rng.randrange(3)}"], [], [words[i]] * 2])
    return " ".join(words)


def make_edge_case_documents():
    """Generate nulls, blanks, duplicate rows and IDs, repetitive and long texts, and special characters."""
    shared_text = make_random_text(1, 120)
    long_text = make_random_text(2, 60_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n "),
        (4, "one"),
        (5, "ONE"),
        (6, shared_text),
        (7, shared_text.replace(" ", " \t", 30) + "\n"),
        (8, make_random_text(3, 100)),
        (8, make_random_text(3, 100)),
        (9, make_random_text(4, 90)),
        (9, f"{make_random_text(5, 40)} {shared_text}"),
        (None, make_random_text(6, 100)),
        (None, f"é {shared_text} ü"),
        (None, None),
        (-(2**63), "again " * 3000),
        (2**63 - 1, "x" * 70_000),
        (10, long_text),
        (11, f"{make_random_text(7, 30)}\n{long_text[100_000:103_000]}"),
        (12, "日本語\u00a0текст \x00 🙂 " * 50),
    ]


def create_documents_df(spark, rows, schema="doc_id long, text string"):
    return create_small_df(spark, rows, schema).repartition(3)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(result, *replaced_columns):
    """Assert that the conflicting columns are unchanged, except for ``replaced_columns``."""
    preserved_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced_columns
    ]
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    values = (
        result.select(*(f"`{name}`" for name in preserved_columns)).distinct().collect()
    )
    assert values == [("mine",) * len(preserved_columns)]


def remove_repeated_windows(sequences, window_size):
    """Remove duplicated windows by brute force, yielding each sequence's remainder and keep mask."""
    start_ranges = [range(len(items) - window_size + 1) for items in sequences]
    counts = Counter(
        s[i : i + window_size]
        for s, starts in zip(sequences, start_ranges)
        for i in starts
    )
    for items, starts in zip(sequences, start_ranges):
        keep_mask = bytearray([1]) * len(items)
        for i in starts:
            if counts[items[i : i + window_size]] > 1:
                keep_mask[i : i + window_size] = bytes(window_size)
        yield [item for item, is_kept in zip(items, keep_mask) if is_kept], keep_mask


def find_component_min_ids(ids, neighbours):
    """Return the minimum non-null ID in each node's connected component."""
    min_id_by_node = {}
    for start in range(len(ids)):
        if start not in min_id_by_node:
            component, frontier = set(), {start}
            while frontier:
                component |= frontier
                frontier = {
                    neighbour for node in frontier for neighbour in neighbours[node]
                } - component
            min_id = min(
                (ids[node] for node in component if ids[node] is not None), default=None
            )
            min_id_by_node |= dict.fromkeys(component, min_id)
    return [min_id_by_node[node] for node in range(len(ids))]


def run_query(data_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


def assert_matches_query(result, data_dir, sql):
    assert_same_rows(result.collect(), run_query(data_dir, sql))
