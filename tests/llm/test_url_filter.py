import random

import pytest
from pyspark.sql import functions as F

from flagfall.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from flagfall.session import create_local_df
from tests.compare import collect_sorted_tuples
from tests.llm.texts import prose, with_clashing_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "test"),
    UrlRule(BLOCK, "news.test", "/es/"),
    UrlRule(BLOCK, "news.test", "/en/1"),
]
# Synthetic URLs with their expected host, path, rule and verdict under an allow-all model.
CASES = [
    ("https://News.TEST/es/1?q=/x#y", "news.test", "/es/1", "news.test/es/", BLOCK),
    ("http://m.news.test/en/17", "m.news.test", "/en/17", "news.test/en/1", BLOCK),
    ("http://news.test/ES/", "news.test", "/ES/", "test/", ALLOW),
    ("http://fakenews.test/es/", "fakenews.test", "/es/", "test/", ALLOW),
    ("http://news.test?/es/", "news.test", "", None, ALLOW),
    ("http://news.test:80/es/", "news.test:80", "/es/", None, ALLOW),
    ("x?y://ÉA.contest#/a://b", "Éa.contest", "", None, ALLOW),
    ("a://b\n/c\n", "b\n", "/c\n", None, ALLOW),
    ("a://b/" + "c" * 600_000, "b", "/" + "c" * 600_000, None, ALLOW),
    ("news.test/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    *[(None, "", "", None, ALLOW)] * 2,
]


def made_up_url(seed: int) -> tuple[str, bool]:
    """Return a synthetic ``(url, blocked)`` pair. One in five has a spam keyword in its host or path and is blocked."""
    rng, name = random.Random(seed), prose(seed, 1)
    host = rng.choice(["daily", "wiki", "shop"]) + name
    path = rng.choice(["news", "about", "blog"])
    if seed % 10 == 0:
        host = rng.choice([f"{name}casino", f"pills-{name}"])
    if seed % 10 == 1:
        path = "freespins"
    return f"https://{host}.invalid/{path}/{rng.randrange(1000)}", seed % 10 < 2


def test_longest_matching_host_and_path_rule_takes_precedence(spark):
    pages = with_clashing_columns(
        create_local_df(spark, [case[:1] for case in CASES], "url string")
    )
    classified_df = classify_urls(
        pages, fit_url_model(create_local_df(spark, [], LABELLED_URL_SCHEMA)), RULES
    )
    assert sorted(
        collect_sorted_tuples(classified_df, "url", "host", "path", "rule", "verdict"),
        key=repr,
    ) == sorted(CASES, key=repr)


def test_model_classifies_unseen_urls_and_rules_override_it(spark):
    training_rows = [
        *map(made_up_url, range(1000)),
        (None, True),
        ("https://a.invalid/", None),
    ] * 2
    model = fit_url_model(
        create_local_df(spark, training_rows, LABELLED_URL_SCHEMA), max_examples=600
    )
    held_out_df = create_local_df(
        spark, map(made_up_url, range(1000, 2000)), LABELLED_URL_SCHEMA
    )

    assert (
        classify_urls(held_out_df, model)
        .filter((F.col("verdict") == BLOCK) != F.col("blocked"))
        .count()
        <= 10
    )
    assert (
        classify_urls(held_out_df, model, [UrlRule(ALLOW, "invalid")])
        .filter(F.col("verdict") == BLOCK)
        .isEmpty()
    )
    assert classify_urls(held_out_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("arguments", [("maybe", "test"), (ALLOW, "Test")])
def test_rejects_invalid_rule(arguments):
    with pytest.raises(ValueError):
        UrlRule(*arguments)
