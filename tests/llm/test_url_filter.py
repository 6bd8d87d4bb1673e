"""Test URL filtering rules and the URL classifier. All URLs are synthetic."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from edgemate.llm import UrlRule, judge_urls, learn_url_model, queries, starter_urls
from edgemate.llm.url_examples import BLOCKED_KEYWORDS
from edgemate.llm.url_filter import HASH_MULTIPLIER
from tests.frames import table
from tests.llm.corpus import (
    sort_rows,
    make_prose,
    collect_sorted_rows,
    with_clashing_columns,
)

LONG_PATH = "/" + "a" * 600_000
PARSED_URLS = {
    None: ("", "", None),
    "": ("", "", None),
    "example.com/en/": ("", "", None),
    "://": ("", "", None),
    "https://COM/": ("com", "/", "com/"),
    "https://a.com": ("a.com", "", None),
    "https://a.com?x=/en/": ("a.com", "", None),
    "https://a.com:80/": ("a.com:80", "/", None),
    "https://telecom/": ("telecom", "/", None),
    "https://Example.COM/en/x#y?z": ("example.com", "/en/x", "example.com/en/"),
    "https://example.com/EN/": ("example.com", "/EN/", "com/"),
    "https://myexample.com/en/": ("myexample.com", "/en/", "com/"),
    "ftp://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/"),
    "x?y://É.net/fr/\n😀://b.com/": ("É.net", "/fr/\n😀://b.com/", "net/fr/"),
    "https://a.net/es": ("a.net", "/es", None),
    f"https://a.org{LONG_PATH}": ("a.org", LONG_PATH, None),
}


def make_pages(spark, urls):
    return table(spark, enumerate(urls), "page_id long, url string")


def make_labelled_urls(spark, rows):
    return table(spark, rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def model(spark):
    return learn_url_model(starter_urls(spark))


def reference_probability(model, host, path):
    logit = model.weights[-1]
    for seed, text in enumerate((host, path), 1):
        padded = text and f"^{text.encode().lower().decode()}$"
        for ngram in (
            padded[i : i + n] for n in model.widths for i in range(len(padded) - n + 1)
        ):
            hash_value = seed << 32
            for char in ngram:
                hash_value = (hash_value + ord(char)) * int(HASH_MULTIPLIER) % 2**64
            logit += model.weights[hash_value >> 46] / (3 * max(len(padded), 64)) ** 0.5
    return 1 / (1 + np.exp(-logit))


def test_query_matches_sql_rules_with_model_fallback(spark, corpus_dir, model):
    conn = duckdb.connect()
    conn.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
    expected = [
        (
            *row,
            verdict
            or ("block" if reference_probability(model, *row[1:3]) > 0.5 else "allow"),
        )
        for *row, verdict in conn.sql(queries.URL_RULES_SQL).fetchall()
    ]
    actual_df = queries.url_verdicts(spark, corpus_dir).drop("block_probability")
    assert collect_sorted_rows(actual_df) == sort_rows(expected)


def test_handles_edge_case_urls_duplicates_and_column_name_collisions(spark, model):
    pages_df = with_clashing_columns(make_pages(spark, PARSED_URLS)).selectExpr(
        "*", "1 host", "2 rule"
    )
    results = (
        judge_urls(pages_df.unionAll(pages_df), model, queries.URL_RULES)
        .orderBy("page_id")
        .collect()
    )
    assert results[::2] == results[1::2]
    assert [tuple(row[1:4]) for row in results[::2]] == list(PARSED_URLS.values())
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for row in results[:-2]:
        assert row.block_probability == pytest.approx(
            reference_probability(model, row.host, row.path)
        )
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == verdict_by_rule.get(row.rule, model_verdict)
    assert results[0].verdict == "allow"
    assert judge_urls(make_pages(spark, []), model).isEmpty()


def test_model_classifies_unseen_sites(spark, model):
    spam_names = "megacasino vegas-slots cheap-viagra xxx-cams warez4u fast-loans poker-bonus".split()
    benign_names = (
        "evening-herald town-library biology tramway cookbook poetry geography".split()
    )
    urls = [f"http://{name}.example.org/de/77" for name in spam_names + benign_names]
    urls += [
        "http://example.org/casino/free-spins",
        "http://example.org/history/essays",
    ]
    results = judge_urls(make_pages(spark, urls), model).orderBy("page_id").collect()
    assert [row.verdict for row in results] == ["block"] * 7 + ["allow"] * 7 + [
        "block",
        "allow",
    ]


def test_model_blocks_unseen_urls_with_one_blocked_keyword(spark, model):
    fillers = make_prose(1, 10, "aa").split()
    templates = (
        "http://{0}{1}.example.org/",
        "http://{1}-{0}.example/a",
        "http://a.example/{0}/{1}",
    )
    urls = [
        template.format(word, filler)
        for word in BLOCKED_KEYWORDS
        for filler in fillers
        for template in templates
    ]
    blocked_count = (
        judge_urls(make_pages(spark, urls), model).filter("verdict = 'block'").count()
    )
    assert blocked_count >= 0.9 * len(urls)


def test_model_allows_neutral_hostnames_across_domains(spark, model):
    names = [
        name for lang in ("aa", "bb", "dd") for name in make_prose(0, 200, lang).split()
    ]
    urls = [
        f"https://{name}.{domain}/x/9"
        for name in names
        for domain in ("example.com", "test")
    ]
    assert (
        judge_urls(make_pages(spark, urls), model).filter("verdict = 'block'").count()
        < 12
    )


def test_training_minimizes_regularized_loss(spark):
    hosts = {"spam.example": True, "scam.example": True, "news.example": False}
    rows = [(f"http://{host}/a", blocked) for host, blocked in hosts.items()]
    edge_case_rows = [rows[0], (rows[0][0], False), (None, True), ("http://x/", None)]
    fitted = learn_url_model(
        make_labelled_urls(spark, edge_case_rows + rows), hash_bits=6, penalty=0.05
    )
    features = fitted.features(pa.table({"host": list(hosts), "path": ["/a"] * 3}))
    matrix = np.hstack([np.zeros((3, 64)), np.ones((3, 1))])
    np.add.at(matrix, features[:2], features.values)

    def compute_loss(weights):
        log_losses = np.logaddexp(0, np.array([-1, -1, 1]) * (matrix @ weights))
        return log_losses @ [0.25, 0.25, 0.5] + 0.05 * weights[:-1] @ weights[:-1] / 2

    perturbations = np.vstack([np.eye(65), -np.eye(65)]) * 1e-3
    assert all(
        compute_loss(fitted.weights + delta) > compute_loss(fitted.weights)
        for delta in perturbations
    )


def test_fewer_than_two_classes_yield_zero_weights_and_block_rule_wins_ties(spark):
    for training_df in (make_labelled_urls(spark, []), starter_urls(spark)):
        untrained_model = learn_url_model(training_df, sample_rows=1)
        assert not untrained_model.weights.any()
    rules = [UrlRule("a.org", "/", "allow"), UrlRule("org", "/x/", "block")]
    actual_df = judge_urls(
        make_pages(spark, ["http://a.org/x/", "http://casino.net/"]),
        untrained_model,
        rules,
    )
    assert collect_sorted_rows(actual_df, "rule", "verdict") == [
        ("org/x/", "block"),
        (None, "allow"),
    ]
