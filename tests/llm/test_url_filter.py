import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.llm import expected, queries
from tallyhouse.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    TreeSettings,
    filter_urls,
    label_by_keywords,
)
from tests.llm.support import by_id, with_conflicting_columns
from tests.support.compare import assert_matches_sql
from tests.support.frames import get_query_plan, collect_sorted

# All URLs in this module are synthetic test data.
PAGE_SCHEMA = "page_id bigint, url string"
LABEL_SCHEMA = "page_id bigint, is_bad boolean"


def assert_rules_match_sql(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir).drop("template", "purity")
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    )
    assert_matches_sql(rule_verdicts_df, expected.URL_RULE_VERDICTS_SQL, data_dir)


def test_rule_verdicts_match_sql(spark, sample_dir):
    assert_rules_match_sql(spark, sample_dir)


def test_templates_generalise_merge_and_classify_unlabelled_pages(frame, as_if_large):
    slugs = [first + second for first in "ghijk" for second in "uvwxyz"]
    sections = {
        "a.test/news": False,
        "a.test/blog": False,
        "a.test/promo": True,
        "b.test/promo": False,
    }
    pages = [
        (f"http://{section}/{slug}", is_bad)
        for section, is_bad in sections.items()
        for slug in slugs
    ]
    pages += [(f"http://c.test/u/{i}.html", i % 2 == 0) for i in range(30)] + [
        ("http://d.test/x", True)
    ]
    unlabelled = {
        "http://a.test/blog/new": ("/{blog+1}/*", 1 / 62, ALLOW),
        "http://a.test/promo/new/": ("/promo/*", 31 / 33, BLOCK),
        "http://a.test/promo/fine": ("/promo/*", 31 / 33, ALLOW),
        "http://b.test/promo/new": ("/promo/*", 1 / 32, ALLOW),
        "http://c.test/u/123456.html?x": ("/u/{n}.html", 1 / 2, ALLOW),
        "http://d.test/y": ("/*", 2 / 3, ALLOW),
        **{
            f"http://e.test/{i:08x}-aaaa-bbbb-cccc": ("/{id}", 1 / 2, ALLOW)
            for i in range(5)
        },
    }
    labels_df = frame(LABEL_SCHEMA, enumerate(is_bad for _, is_bad in pages))
    pages_df = frame(PAGE_SCHEMA, enumerate([*(url for url, _ in pages), *unlabelled]))
    result_df = filter_urls(pages_df, [Rule(ALLOW, "a.test", "/promo/fine")], labels_df)
    actual = [
        (row.template, pytest.approx(row.purity), row.verdict)
        for row in sorted(result_df.collect())[len(pages) :]
    ]
    assert actual == list(unlabelled.values())
    assert not any(
        keyword in get_query_plan(result_df)
        for keyword in ("Python", "Pandas", "InArrow")
    )


@pytest.mark.parametrize(
    "stem", ["/a/b/c/d/e", "/x" * 20_000], ids=["deep", "very deep"]
)
def test_distinguishes_branches_at_any_depth(frame, stem):
    urls = [
        f"http://a.test{stem}/{section}/{slug}"
        for section in ("promo", "news")
        for slug in "ghijklmnopqr"
    ]
    labels_df = frame(
        LABEL_SCHEMA, [(page_id, page_id < 12) for page_id in range(24) if page_id % 12]
    )
    results = by_id(filter_urls(frame(PAGE_SCHEMA, enumerate(urls)), labels=labels_df))
    assert [results[page_id].verdict for page_id in range(24)] == [BLOCK] * 12 + [
        ALLOW
    ] * 12
    assert (results[0].template, results[12].template) == (
        f"{stem}/promo/*",
        f"{stem}/news/*",
    )


def test_templates_match_breadth_first_reference_tree(frame, as_if_large):
    rng = random.Random(0)
    choices = [
        "a",
        "bc",
        "d",
        "ghijklmnopqrstuvwxyz",
        "e",
        "f",
        "ggggh",
        "ijklmnopqrstuvwxyz",
        "k",
        "lm",
    ]
    paths = [
        [rng.choice(letters) for letters in choices[: rng.randint(1, 14)]]
        for _ in range(120)
    ]
    templates = [""] * len(paths)
    for level in range(len(choices)):
        branches = {
            page_id: (templates[page_id], path[level])
            for page_id, path in enumerate(paths)
            if level < len(path)
        }
        page_counts = Counter(branches.values())
        for page_id, branch in branches.items():
            templates[page_id] += "/" + (
                branch[1] if page_counts[branch] >= TreeSettings().min_pages else "*"
            )
    results = by_id(
        filter_urls(
            frame(
                PAGE_SCHEMA,
                enumerate("http://a.test/" + "/".join(path) for path in paths),
            )
        )
    )
    assert [results[page_id].template for page_id in range(len(paths))] == templates


def test_handles_edge_case_rows(frame):
    expected_by_url = {
        None: ("", "", None),
        "": ("", "", None),
        "example.org/es/1": ("", "", None),
        "http://example.org": ("example.org", "", None),
        "http://ORG/?q=/es/": ("org", "/", "org/"),
        "x://É.Example.ORG/en/17#a://b": (
            "É.example.org",
            "/en/17",
            "example.org/en/1",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None),
        "http://example.com/DE/\n": ("example.com", "/DE/\n", None),
        "http://a.com/de/"
        + "x/" * 100_000: ("a.com", "/de/" + "x/" * 100_000, "com/de/"),
    }
    pages_df = with_conflicting_columns(
        frame(PAGE_SCHEMA, [*enumerate(expected_by_url), (1, ""), (None, "")]),
        "host",
        "rule",
        "is_bad",
    )
    labels_df = frame(LABEL_SCHEMA, [(0, None), (None, True), (99, True)])
    results = by_id(
        filter_urls(pages_df, queries.URL_RULES, labels_df, TreeSettings(levels=2))
    )
    assert [results[page_id][1:4] for page_id in range(len(results))] == list(
        expected_by_url.values()
    )
    assert {page_id for page_id, row in results.items() if row.verdict == BLOCK} == {
        5,
        9,
    }


def test_empty_input_returns_no_rows(frame):
    assert filter_urls(frame(PAGE_SCHEMA, [])).collect() == []


def test_keyword_labels_match_whole_words_only(frame):
    pages_df = frame(
        PAGE_SCHEMA,
        enumerate(
            ["http://best-ADS.test/", "http://roads.test/", "http://a.test/ads2", None]
        ),
    )
    assert collect_sorted(label_by_keywords(pages_df, ["ads"])) == [
        (0, True),
        (2, True),
    ]
