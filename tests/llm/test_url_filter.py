import re

import pyarrow as pa
import pyarrow.parquet as pq

from filmweld.llm import queries
from filmweld.llm.url_filter import classify_urls, rule_table
from tests.llm.corpus import create_partitioned_df
from tests.support import assert_same_rows, executed_plan, create_df

# All URLs are synthetic test data.
RULES = [
    *queries.URL_RULES,
    ("block", "tie.test/"),
    ("allow", "tie.test/"),
    (None, "com/"),
    ("block", None),
]


def create_pages_df(spark, rows):
    return create_partitioned_df(
        spark, rows, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    )


def apply_url_rules(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda match: match[0].lower(), url_match[1]), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule), verdict == "allow", rule, verdict)
        for verdict, rule in rules
        if verdict and rule
        if f".{host}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://NET/",
        "http://a.net?x=/",
        "http://internet/",
    ]
    urls += [
        "https://WWW.Example.NET/en/1?a#b",
        "https://example.net/EN/",
        "https://badexample.net/en/",
    ]
    urls += [
        "http://example.com/de",
        "http://m.example.com/de/#x",
        "http://a.com/?to=http://b.net/",
    ]
    urls += ["x://É.org/fr/", "http://tie.test/"]
    urls += [
        "http://example.net:80/",
        "http://" + "a." * 5_000 + "net/" + "b" * 50_000,
        "http://a.net/line\nbreak",
    ]
    rows = [(n, url, None) for n, url in enumerate(urls)] + [
        (None, urls[5], ""),
        (5, urls[5], None),
    ]
    result_df = classify_urls(create_pages_df(spark, rows), rule_table(spark, RULES))
    assert_same_rows(
        result_df,
        [(page_id, *apply_url_rules(url, RULES), None) for page_id, url, _ in rows],
    )


def test_handles_rules_and_pages_skewed_to_one_domain(
    spark, like_a_cluster, written_plans
):
    rules = [
        ("allow" if n % 3 else "block", f"forum.test/user/{n}")
        for n in range(0, 1_500, 2)
    ] + RULES
    rules += [("block", "m.forum.test/user/"), ("allow", "test/")]
    hosts = ["forum.test", "m.forum.test", "www.forum.test", "other.test"]
    rows = [(n, f"http://{hosts[n % 4]}/user/{7 * n}", None) for n in range(400)]
    rows += [(400 + n, "http://forum.test/user/12", None) for n in range(200)]

    result_df = classify_urls(
        create_pages_df(spark, rows),
        create_df(spark, rules, "verdict string, rule string"),
    )

    assert_same_rows(
        result_df,
        [(page_id, *apply_url_rules(url, rules), None) for page_id, url, _ in rows],
    )
    collect_calls = {
        call
        for plan in written_plans
        for call in re.findall(r"collect_(?:list|set)\(\w+", plan)
    }
    assert collect_calls == {"collect_set(length"}


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, like_a_cluster, written_plans
):
    def build_canonical_html(href):
        return f'<html><head><link rel="canonical" href="{href}"></head>'

    blocked = {
        "http://bad.net/1": build_canonical_html("https://mirror.test/pointed-at"),
        "https://MIRROR.test/pointed-at#top": None,
        "http://a.test/uncrawled": "<p>"
        + "long " * 100_000
        + "<LINK\nHREF='//other.net/x' REL=canonical>",
        "http://a.test/refresh": '<meta content="0; URL=\'/uncrawled\'" http-equiv="Refresh">',
        "http://a.test/deep/er/page": build_canonical_html("../.././refresh"),
        "http://a.test/q?x=1&y=2": build_canonical_html("http://bad.net/2"),
        "http://a.test/q": build_canonical_html("?x=1&amp;y=2"),
        "http://a.test/beyond-the-allowed": build_canonical_html(
            "http://example.org/fr/1"
        ),
        "http://chain.test/0": None,
        **{
            f"http://fan.test/{n}": build_canonical_html("http://a.test/q")
            for n in range(120)
        },
    }
    allowed = {
        "http://example.org/fr/1": build_canonical_html("http://bad.net/3"),
        "http://a.test/q?x=2": build_canonical_html("#top"),
        "http://a.test/pair": build_canonical_html("http://b.test/pair"),
        "http://b.test/pair": build_canonical_html("http://a.test/pair"),
        "http://a.test/hidden": f"<!-- {build_canonical_html('//bad.net/1')} --><script>'{build_canonical_html('//bad.net/1')}'</script>",
        "http://a.test/other": '<link rel="stylesheet" href="//bad.net/1"><a href="//bad.net/1">'
        + build_canonical_html("tel:1"),
        None: build_canonical_html("http://bad.net/1"),
    }
    rows = [(n, url, html) for n, (url, html) in enumerate((blocked | allowed).items())]
    redirects = [(f"http://chain.test/{n}", f"/{n + 1}") for n in range(12)]
    redirects += [("http://chain.test/12", "http://example.com/de/")]
    redirects += [(None, "http://bad.net/1"), ("http://a.test/pair", None)]

    result_df = classify_urls(
        create_pages_df(spark, rows),
        rule_table(spark, RULES),
        create_df(spark, redirects, "url string, location string"),
    )

    results_by_url = {rows[row.page_id][1]: row for row in result_df.collect()}
    expected = dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")
    assert {url: row.verdict for url, row in results_by_url.items()} == expected
    assert results_by_url["http://chain.test/0"].blocked_alias == "example.com/de/"
    assert not any(
        "Python" in plan or "Arrow" in plan
        for plan in [*written_plans, executed_plan(result_df)]
    )


def test_empty_pages_and_rules(spark):
    assert (
        classify_urls(create_pages_df(spark, []), rule_table(spark, [])).collect() == []
    )


def test_query_applies_url_rules(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected = [
        (row["page_id"], *apply_url_rules(row["url"], queries.URL_RULES), None)
        for row in rows
    ]
    assert_same_rows(queries.url_verdicts(spark, sample_dir), expected)
