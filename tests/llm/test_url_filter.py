"""Tests that trie lookup matches a linear scan of the rules. All URLs are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gearpulse.llm import jobs, jobs_sql
from gearpulse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    build_trie,
    apply_url_rules,
    longest_match,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    assert_columns_preserved,
    assert_matches_query,
    create_documents_df,
    with_conflicting_columns,
)

HOSTS = st.text("ab.", min_size=1, max_size=4)
PATHS = st.just("") | st.text("a/", max_size=4).map("/".__add__)
RULES = st.lists(
    st.builds(Rule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), max_size=25
)


@settings(deadline=None, database=None, max_examples=300)
@given(RULES, HOSTS, PATHS)
def test_selects_longest_matching_rule(rules, host, path):
    matches = [
        (
            len(r.host + r.path),
            len(r.host),
            r.verdict == BLOCK,
            r.host + r.path,
            r.verdict,
        )
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    assert longest_match(build_trie(rules), host, path) == max(matches, default=None)


@pytest.mark.parametrize("max_rule_chars", [20, 1000])
def test_classifies_edge_case_urls_with_single_or_multiple_tries(spark, max_rule_chars):
    long_path = "/es/" + "x/" * 50_000
    long_host = "a." * 50_000 + "com"
    expected = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        ("http://example.org", "example.org", "", None, ALLOW),
        ("http://example.org?q=/es/", "example.org", "", None, ALLOW),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
        ("http://example.org/es", "example.org", "/es", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        (
            "x://É.EXAMPLE.org/en/12#a://b",
            "É.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            BLOCK,
        ),
        (f"http://{long_host}/de/\n", long_host, "/de/\n", "com/de/", BLOCK),
    ] * 2
    pages = with_conflicting_columns(
        create_documents_df(spark, [row[:1] for row in expected], "url string")
    )
    result = apply_url_rules(pages, jobs.URL_RULES, max_rule_chars=max_rule_chars)
    assert_same_rows(
        result.select("url", "host", "path", "rule", "verdict").collect(), expected
    )
    assert_columns_preserved(result, "host")
    assert (
        apply_url_rules(pages, [], default=BLOCK).filter("verdict != 'block'").collect()
        == []
    )
    assert apply_url_rules(pages.limit(0), jobs.URL_RULES).collect() == []


@pytest.mark.parametrize(
    "rule", [Rule("maybe", "org"), Rule(ALLOW, ""), Rule(ALLOW, "org", "x")]
)
def test_rejects_malformed_rules(rule):
    with pytest.raises(ValueError):
        build_trie([rule])


def test_job_matches_reference_sql_without_shuffle(spark, data_dir):
    result = jobs.url_verdicts(spark, data_dir)
    assert "Exchange" not in get_physical_plan(
        result
    ) and "html" not in get_physical_plan(result)
    assert_matches_query(result, data_dir, jobs_sql.URL_VERDICTS)
