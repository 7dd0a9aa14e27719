"""URL filter tests. All URLs are synthetic."""

from pyspark.sql import functions as F

from starforge.llm.jobs import URL_RULES, read_table, url_verdicts
from starforge.llm.url_filter import TemplateTreeConfig, filter_urls, label_by_keywords
from tests.llm.corpus import generate_text, uses_python_workers
from tests.support import to_multiset

LABELLED_SCHEMA = "url string, label boolean"


def classify_urls(frame, rows, tree_config=TemplateTreeConfig()):
    result = filter_urls(frame(LABELLED_SCHEMA, *rows), [], F.col("label"), tree_config)
    return {row.url: row for row in result.collect()}


def test_applies_longest_rule_matching_host_and_path(frame):
    cases = [
        (
            "http://A.Example.NET/en/1?x=/de/#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("http://badexample.net/en/1", "badexample.net", "/en/1", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "x://example.com/de/\n://org/fr/",
            "example.com",
            "/de/\n://org/fr/",
            "example.com/de/",
            "block",
        ),
        ("https://É.org/fr/", "É.org", "/fr/", "org/fr/", "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result = filter_urls(
        frame("url string", *((case[0],) for case in cases)), URL_RULES
    )
    assert to_multiset(result, "url", "host", "path", "rule", "verdict") == to_multiset(
        cases
    )
    assert not uses_python_workers(result)


def test_unlabelled_url_inherits_template_verdict(frame):
    names = sorted(set(generate_text(1, 40).split()))
    rows = [(f"http://a/promo/{name}/{i}", True) for i, name in enumerate(names)]
    rows += [(f"http://a/news/{i}.html", i == 0) for i in range(20)]
    unlabelled_urls = [
        "http://a/promo/fresh/7",
        "http://a/news/99.html",
        "http://b/promo/fresh/7",
        "http://a/about",
    ]
    result = classify_urls(frame, rows + [(url, None) for url in unlabelled_urls])
    assert [(result[url].template, result[url].verdict) for url in unlabelled_urls] == [
        ("/promo/*/{n}", "block"),
        ("/news/{n}.html", "allow"),
        ("/promo/fresh/{n}", "allow"),
        ("/about", "allow"),
    ]
    assert result["http://a/news/99.html"].purity == (1 + 1) / (20 + 2)


def test_similar_branches_are_merged_to_pool_sparse_labels(frame):
    rows = [
        (f"http://a/{branch}/{i}", True)
        for branch in ("bets", "dice", "slots")
        for i in range(4)
    ]
    rows += [(f"http://a/help/{i}", False) for i in range(4)]
    rows += [(f"http://b/bets/{i}", True) for i in range(4)]
    result = classify_urls(frame, rows, TemplateTreeConfig(min_purity=0.9))
    assert (
        result["http://a/slots/0"].template,
        result["http://a/slots/0"].verdict,
    ) == ("/{bets,...}/{n}", "block")
    assert (result["http://a/help/0"].verdict, result["http://b/bets/0"].verdict) == (
        "allow",
        "allow",
    )


def test_significantly_different_branch_is_not_merged(frame):
    rows = [(f"http://a/{branch}/{i}", i < 190) for branch in "xyz" for i in range(200)]
    rows += [(f"http://a/mixed/{i}", i < 12) for i in range(20)]
    result = classify_urls(frame, rows)
    assert (
        result["http://a/mixed/0"].template,
        result["http://a/mixed/0"].verdict,
    ) == ("/mixed/{n}", "allow")
    assert (result["http://a/z/0"].template, result["http://a/z/0"].verdict) == (
        "/{x,...}/{n}",
        "block",
    )


def test_segments_beyond_max_depth_collapse_to_one_wildcard(frame):
    url = "http://a/0123456789abcdef-0000" + "/deep" * 20_000
    (row,) = classify_urls(frame, [(url, None)], TemplateTreeConfig(depth=2)).values()
    assert (row.template, row.path) == ("/{id}/deep/**", url.removeprefix("http://a"))


def test_keywords_match_whole_words_only(frame):
    urls = frame(
        "url string",
        ("http://free-BETS.example/",),
        ("http://alphabets.example/",),
        (None,),
    )
    assert to_multiset(
        urls.select(label_by_keywords(F.col("url"), ["bets"]))
    ) == to_multiset([(True,), (None,), (None,)])


def test_handles_conflicting_columns_and_empty_input(frame):
    schema = "url string, host int, shape int, is_bad int, page int, verdict int"
    (row,) = filter_urls(
        frame(schema, ("http://a.net/", 1, 2, 3, 4, 5)), URL_RULES
    ).collect()
    assert (row.host, row.shape, row.is_bad, row.page, row.verdict) == (
        "a.net",
        2,
        3,
        4,
        "block",
    )
    assert filter_urls(frame(schema), URL_RULES).count() == 0


def test_job_classifies_every_page(spark, medium_tables):
    rows = url_verdicts(spark, medium_tables).collect()
    assert (
        len({row.page_id for row in rows})
        == len(rows)
        == read_table(spark, medium_tables, "pages").count()
    )
    assert {row.verdict for row in rows} == {"allow", "block"}
