"""URL filter tests. All URLs are synthetic."""

import math
import random
from collections import defaultdict

import pytest

from filingtone.llm import queries
from filingtone.llm.queries_sql import URL_RULE_MATCHES_SQL
from filingtone.llm.url_filter import Rule, TemplateTree, classify_urls
from tests.compare import assert_matches_sql, assert_rows_equal, recorded_plans
from tests.llm.conftest import with_clashing_columns
from tests.llm.prose import random_words


@pytest.fixture(scope="module")
def pages(table):
    return lambda *rows: with_clashing_columns(
        table("page_id long, url string, bad boolean", *rows)
    )


def test_query_applies_rules_and_classifies_remaining_pages(spark, corpus_dir):
    verdicts = queries.url_verdicts(spark, corpus_dir).checkpoint()
    assert_matches_sql(
        verdicts.filter("rule IS NOT NULL").drop("template", "purity"),
        URL_RULE_MATCHES_SQL,
        corpus_dir,
    )
    valid = verdicts.filter("verdict IN ('allow', 'block') AND purity BETWEEN 0 AND 1")
    assert_rows_equal(
        valid.select("page_id"),
        spark.read.parquet(f"{corpus_dir}/pages.parquet").select("page_id"),
    )


def test_edge_case_urls_and_rule_boundaries(pages):
    deep_path = "/x" * 50_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("a.net/x", "", "", None, "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://a.net?next=http://b.org/fr/", "a.net", "", None, "allow"),
        ("://NET/", "net", "/", "net/", "block"),
        (
            "x://É.Example.NET/en/a\n#b?c",
            "É.example.net",
            "/en/a\n",
            "example.net/en/",
            "allow",
        ),
        ("x://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("x://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("x://a.net:80/", "a.net:80", "/", None, "allow"),
        ("x://planet/", "planet", "/", None, "allow"),
        ("x://a.org/fr/", "a.org", "/fr/", "a.org/f", "block"),
        (f"x://a.net{deep_path}", "a.net", deep_path, "net/", "block"),
    ] * 2
    pages_df = pages(*((n % 5 or None, url, None) for n, (url, *_) in enumerate(cases)))
    verdicts = classify_urls(
        pages_df, [*queries.URL_RULES, Rule("block", "a.org", "/f")]
    )
    expected = [(n % 5 or None, *outcome) for n, (_, *outcome) in enumerate(cases)]
    assert_rows_equal(verdicts.drop("template", "purity"), expected)


def test_tree_generalises_merges_and_blocks_templates(pages):
    slugs = iter(random_words(999, 1))
    groups = [
        ("a.example/news/{slug}", [False] * 20, "/{blog|+1}/*", "allow"),
        ("a.example/blog/{slug}", [False] * 19 + [True], "/{blog|+1}/*", "allow"),
        ("a.example/blog/login", [True] * 3 + [None], "/{blog|+1}/login", "allow"),
        ("a.example/news/login", [None] * 2, "/{blog|+1}/login", "allow"),
        ("a.example/tag/{slug}", [True] * 12 + [None] * 5, "/{search|+1}/*", "block"),
        ("a.example/search/{slug}", [True] * 11 + [False], "/{search|+1}/*", "block"),
        (
            "a.example/shop/item-{number}.html",
            [None] * 9,
            "/shop/item-{n}.html",
            "allow",
        ),
        ("a.example/{number:x}0123456789abcdef", [True] + [None] * 5, "/{id}", "allow"),
        ("b.example/tag/{slug}", [False] * 40, "/tag/*", "allow"),
    ]
    rows, expected = [], []
    for pattern, labels, *outcome in groups:
        for bad in labels:
            expected.append((len(rows), *outcome))
            rows.append(
                (
                    len(rows),
                    "https://" + pattern.format(slug=next(slugs), number=len(rows)),
                    bad,
                )
            )
    verdicts = classify_urls(pages(*rows)).checkpoint()
    assert_rows_equal(verdicts.select("page_id", "template", "verdict"), expected)
    assert_rows_equal(
        verdicts.filter("verdict = 'block'").select("purity").distinct(),
        [((23 + 10 * 28 / 108) / 34,)],
    )


def test_small_directories_on_large_host_are_classified_independently(spark):
    directory = (
        "CASE WHEN id < 19 THEN 'casino' WHEN id < 38 THEN 'recipes' ELSE 'news' END"
    )
    url = f"concat('https://a.example/', {directory}, '/', id) AS url"
    verdicts = classify_urls(
        spark.range(200_000).selectExpr("id AS page_id", url, "id < 19 AS bad")
    )
    expected = [
        ("/casino/{n}", "block", 19),
        ("/recipes/{n}", "allow", 19),
        ("/news/{n}", "allow", 199_962),
    ]
    assert_rows_equal(verdicts.groupBy("template", "verdict").count(), expected)


@pytest.mark.parametrize("depth", [6, 2000])
def test_tree_splits_on_deeply_nested_segments(pages, depth):
    paths = [
        (prefix * depth + suffix, suffix == "/spam")
        for prefix in ("/a", "/b")
        for suffix in ("/spam", "/news")
    ] * 10
    verdicts = classify_urls(
        pages(
            *(
                (n, f"https://a.example{path}/{n}", bad)
                for n, (path, bad) in enumerate(paths)
            )
        )
    )
    prefix = "/{a|+1}" * depth
    expected = [
        (prefix + "/spam/{n}", "block", 20),
        (prefix + "/news/{n}", "allow", 20),
    ]
    assert_rows_equal(verdicts.groupBy("template", "verdict").count(), expected)


def reference_branches(labels_by_segment, tree):
    """Map each frequent path segment under a tree node to its branch name."""
    frequent = (
        item for item in labels_by_segment.items() if len(item[1]) >= tree.min_pages
    )
    labelled = {
        segment: [bad for bad in labels if bad is not None]
        for segment, labels in frequent
    }
    pooled = sum(map(sum, labelled.values())) / max(sum(map(len, labelled.values())), 1)
    groups = defaultdict(list)
    for segment, labels in sorted(labelled.items()):
        rate = sum(labels) / max(len(labels), 1)
        std_err = math.sqrt(pooled * (1 - pooled) / max(len(labels), 1))
        bucket = (
            (rate > pooled, max(math.ceil(rate * 5), 1))
            if abs(rate - pooled) > tree.max_z * std_err
            else None
        )
        groups[bucket if len(labels) >= tree.min_labels else segment].append(segment)
    names = (
        (group, f"{{{group[0]}|+{len(group) - 1}}}" if len(group) > 1 else group[0])
        for group in groups.values()
    )
    return {segment: name for group, name in names for segment in group}


@pytest.mark.parametrize("labelled_share", [0.02, 0.7])
def test_templates_and_verdicts_match_level_order_reference(pages, labelled_share):
    rng, tree = random.Random(1), TemplateTree()
    segments = ["a"] * 30 + ["b", "c", "spam", "ads"] * 6 + random_words(12, 1)
    paths = [rng.choices(segments, k=rng.randint(0, 10)) for _ in range(400)]
    hosts = [f"{rng.choice('xxy')}.example" for _ in paths]
    templates = [""] * len(paths)
    is_bad = (
        rng.random() < (0.95 if {"spam", "ads"} & set(path[:2]) else 0.1)
        for path in paths
    )
    labels = [bad if rng.random() < labelled_share else None for bad in is_bad]
    for level in range(10):
        node_by_page = {
            n: (hosts[n], templates[n])
            for n, path in enumerate(paths)
            if level < len(path)
        }
        labels_by_node = defaultdict(lambda: defaultdict(list))
        for n, node in node_by_page.items():
            labels_by_node[node][paths[n][level]].append(labels[n])
        for n, node in node_by_page.items():
            templates[n] += "/" + reference_branches(labels_by_node[node], tree).get(
                paths[n][level], "*"
            )

    expected = []
    labelled = [
        (hosts[n], templates[n], bad) for n, bad in enumerate(labels) if bad is not None
    ]
    for n, node in enumerate(zip(hosts, templates, strict=True)):
        node_labels = [bad for *node_key, bad in labelled if tuple(node_key) == node]
        purity = (
            sum(node_labels) + 10 * sum(bad for *_, bad in labelled) / len(labelled)
        ) / (len(node_labels) + 10)
        expected.append(
            (
                n,
                "block" if node_labels and purity >= 0.4 else "allow",
                templates[n],
                purity,
            )
        )
    pages_df = pages(
        *(
            (n, "/".join([f"https://{hosts[n]}", *path]), labels[n])
            for n, path in enumerate(paths)
        )
    )
    assert_rows_equal(
        classify_urls(pages_df, tree=TemplateTree(min_purity=0.4)).drop(
            "host", "path", "rule"
        ),
        expected,
    )
    assert labelled_share < 0.5 or {verdict for _, verdict, *_ in expected} == {
        "allow",
        "block",
    }


def test_query_count_is_independent_of_branching_crawler_trap_depth(spark, pages):
    query_counts = set()
    for depth in (5, 200):
        paths = ["/a" * level + "/b/x" for level in range(depth)]
        pages_df = pages(
            *((n, f"https://a.example{path}", None) for n, path in enumerate(paths * 5))
        )
        with recorded_plans(spark) as plans:
            assert_rows_equal(
                classify_urls(pages_df).select("template"), zip(paths * 5)
            )
        query_counts.add(len(plans))
    assert len(query_counts) == 1


def test_query_blocks_low_quality_template(spark, table, tmp_path):
    urls = (
        (n, f"https://a.example/{'offers' if n < 30 else 'articles'}/{n}.html")
        for n in range(100)
    )
    table("page_id long, url string", *urls).write.parquet(f"{tmp_path}/pages.parquet")
    labels = ((n, int(n >= 30), 0) for n in range(100) if n % 3)
    table("doc_id long, quality int, toxic int", *labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    blocked = queries.url_verdicts(spark, str(tmp_path)).filter("verdict = 'block'")
    assert_rows_equal(
        blocked.select("page_id", "rule", "template"),
        [(n, None, "/offers/{n}.html") for n in range(30)],
    )


def test_empty_table(pages):
    assert classify_urls(pages(), queries.URL_RULES).isEmpty()
