"""URL rules, and the whole pipeline on small tables."""

import re

import corpus_pipeline
from pyspark.sql import functions as F

from paymart.llm import url_filter
from paymart.llm.jobs import URL_RULES

URLS = [
    "http://Blog.Example.ORG/es/5?x=1",
    "https://example.org/en/12#top",
    "http://a.example.com/de/1",
    "http://a.com/fr/x://y",
    "http://notexample.org",
    "http://example.org?x=/es/",
    "HTTP://x.net/a b\n/c",
    "no scheme/es/",
    "://host/p",
    "",
    None,
]


def plain_parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host) :])[0]


def plain_rule(host, path):
    fits = [
        (len(rule), rule, verdict)
        for verdict, rule in URL_RULES
        for name, rest in [rule.split("/", 1)]
        if (host == name or host.endswith("." + name)) and path.startswith("/" + rest)
    ]
    return max(fits)[1:] if fits else (None, "allow")


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {r.page_id: tuple(r)[1:5] for r in url_filter.judge_urls(pages, labels, URL_RULES).collect()}
    expected = {i: (*(parts := plain_parts(u)), *plain_rule(*parts)) for i, u in enumerate(URLS)}
    assert found == expected
    assert url_filter.judge_urls(pages.limit(0), labels).count() == 0


def test_learned_combinations(spark):
    # Made-up addresses: only casino and win together mark bad pages.
    kinds = ["casino/win", "casino/news", "sport/win", "sport/news"]
    pages = [(i, f"http://h{i % 3}.net/{kinds[i % 4]}/{i}") for i in range(400)]
    labels = [(i, int(i % 4 != 0), 0) for i in range(200)] + [(5, None, None)]
    found = url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    )
    assert {r.page_id for r in found.filter("verdict = 'block'").collect()} == set(range(0, 400, 4))


def test_a_bad_host_is_found_among_many_pages(spark):
    # Made-up addresses: 30 of 20,030 labelled pages are bad, all on one host.
    pages = spark.range(20_050).selectExpr("id AS page_id", "concat('http://', if(id < 50, 'spam', 'fine'), '.net/', id) AS url")
    labels = spark.range(20, 20_050).selectExpr("id AS doc_id", "int(id >= 50) AS quality", "0 AS toxic")
    found = url_filter.judge_urls(pages, labels).filter("verdict = 'block'")
    assert {r.page_id for r in found.collect()} == set(range(50))


def test_pipeline_keeps_what_it_should(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    packed = corpus_pipeline.run(spark, odd)
    ids = packed.select("doc_id").distinct().join(docs, "doc_id")
    assert 0.5 * docs.count() < ids.count() < docs.count()
    texts = ids.select(F.lower(F.col("text")))
    assert texts.distinct().count() == texts.count()


def test_stages_return_the_columns_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(40)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd).columns == docs.columns
