import pytest

from kestrel.operators.features import assemble_features, category_dictionary, numeric_block, one_hot_category
from kestrel.plans import page_jobs
from kestrel.sources.pages import unquoted
from tests.sqlcheck import assert_matches_sql

SCHEMA = "urlid long, url string, alchemy_category string, f1 string, f2 string, label string"


def _pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_hand_features(spark):
    pages = _pages(spark, [(1, '"u1"', '"news"', '"0.5"', '"?"', '"1"'), (2, '"u2"', '"?"', '"?"', '"3"', '"0"')])
    d = {r["category"]: r["category_idx"] for r in category_dictionary(pages).collect()}
    assert d == {"?": 0, "news": 1}
    feats = {r["urlid"]: (r["label"], r["features"]) for r in assemble_features(pages, category_dictionary(pages)).collect()}
    assert feats == {1: (1.0, [0.0, 1.0, 0.5, 0.0]), 2: (0.0, [1.0, 0.0, 0.0, 3.0])}


def test_unseen_category_fails(spark):
    pages = _pages(spark, [(1, '"u1"', '"news"', '"1"', '"1"', '"1"'), (2, '"u2"', '"sport"', '"1"', '"1"', None)])
    with pytest.raises(Exception, match="dictionary"):
        one_hot_category(pages, category_dictionary(pages)).collect()


@pytest.mark.parametrize("bad", ['"abc"', None, '""'])
def test_bad_number_fails(spark, bad):
    pages = _pages(spark, [(1, '"u1"', '"news"', bad, '"1"', '"1"')])
    with pytest.raises(Exception):
        numeric_block(pages).collect()


def test_scientific_numbers(spark):
    pages = _pages(spark, [(1, '"u1"', '"news"', '"1.0E-4"', '"-1"', '"1"')])
    assert numeric_block(pages).first()["numeric"] == [1e-4, -1.0]


def test_strip_quotes_is_idempotent(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/web_pages.parquet")
    once = unquoted(pages)
    assert once.exceptAll(unquoted(once)).count() == 0


@pytest.mark.parametrize("fn,sql", [
    (page_jobs.strip_quotes, page_jobs.UNQUOTED_PAGES_SQL),
    (page_jobs.impute_numeric, page_jobs.IMPUTED_PAGE_NUMBERS_SQL),
    (page_jobs.category_dictionary, page_jobs.PAGE_CATEGORY_DICTIONARY_SQL),
    (page_jobs.one_hot_category, page_jobs.PAGE_CATEGORY_ONE_HOT_SQL),
    (page_jobs.assemble_features, page_jobs.PAGE_FEATURES_SQL),
    (page_jobs.page_random_split, page_jobs.PAGE_SPLITS_SQL),
])
def test_page_queries_match_sql(spark, sf001, fn, sql):
    assert_matches_sql(fn(spark, sf001), sf001, sql)


def test_read_page_records_keeps_quotes(spark, scratch):
    import os

    from kestrel.sources.pages import read_page_records

    path = os.path.join(scratch, "pages.tsv")
    with open(path, "w") as fh:  # made-up page records in the raw layout
        fh.write('url\turlid\talchemy_category\tf1\tlabel\n')
        fh.write('"http://a.example/x"\t"1"\t"news"\t"0.5"\t"1"\n')
        fh.write('"http://b.example/y"\t"2"\t"?"\t"?"\t"0"\n')
    rows = read_page_records(spark, path).collect()
    assert [r["alchemy_category"] for r in rows] == ['"news"', '"?"']
    assert rows[0]["url"] == '"http://a.example/x"'
