from lapwing.llm.urls import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, TextGenerator

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        UrlRule(BLOCK, "test"),
        *(UrlRule(verdict, "site.test", "/en/") for verdict in (ALLOW, BLOCK)),
    ]
    cases = {
        "https://A.Site.TEST/en/X?q=/y#z": (
            "a.site.test",
            "/en/X",
            "site.test/en/",
            ALLOW,
        ),
        "https://site.test/EN/": ("site.test", "/EN/", "test/", BLOCK),
        "https://mysite.test/en/": ("mysite.test", "/en/", "test/", BLOCK),
        "https://site.test?/en/": ("site.test", "", None, ALLOW),
        "x://Él.contest/\n://b/": ("Él.contest", "/\n://b/", None, ALLOW),
        "http://test/" + "a" * 100_000: ("test", "/" + "a" * 100_000, "test/", BLOCK),
        "site.test/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    extra_columns = [*CONFLICTING_COLUMN_NAMES, "host"]
    pages = spark.createDataFrame(
        [(url, *extra_columns) for url in cases], ["url", *extra_columns]
    )
    untrained_model = fit_url_model(
        spark.createDataFrame([(None, True), ("a", None)], LABELLED_URL_SCHEMA)
    )
    classified = classify_urls(pages.union(pages), untrained_model, rules).collect()
    assert len(classified) == 2 * len(cases)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified
    } == cases
    assert classify_urls(pages.limit(0), untrained_model).collect() == []


def test_model_generalizes_to_unseen_hosts_and_paths(spark):
    # These URLs are synthetic test data.
    generator = TextGenerator(1)

    def make_labelled_url(index: int) -> tuple[str, bool]:
        host, path = generator.word(), generator.word()
        if index % 10 == 0:
            host += generator.choice(["-jackpot", "lottery"])
        if index % 10 == 1:
            path = f"warez/{path}"
        return f"https://{host}.example/{path}/{index}", index % 10 < 2

    rows = [make_labelled_url(index) for index in range(700)]
    weights = fit_url_model(
        spark.createDataFrame(rows[:500], LABELLED_URL_SCHEMA), max_examples=400
    )
    classified = classify_urls(
        spark.createDataFrame(rows[500:], LABELLED_URL_SCHEMA), weights
    )
    is_correct = [row.blocked == (row.verdict == BLOCK) for row in classified.collect()]
    assert sum(is_correct) >= 0.98 * len(is_correct)
