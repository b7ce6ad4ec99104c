"""Reports over ratings and pages, against plain versions and reference SQL."""

import os

import numpy as np
import pytest
from kestrel.operators.features import add_categories, read_dictionary
from kestrel.plans import page_jobs, text_jobs
from kestrel.sources.tables import page_fields


def test_page_drift_against_full_distributions(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/web_pages.parquet")
    found, rows = page_jobs.page_drift_report(spark, sf001).collect(), pages.collect()
    assert [r["field"] for r in found] == page_fields(pages)
    for r in found:
        texts = [[p[r["field"]].replace('"', "") for p in rows if (p["label"] is None) == to_score] for to_score in (False, True)]
        a, b = (np.sort([float(v) for v in own if v != "?"]) for own in texts)
        assert r["missing_labelled"] == pytest.approx(1 - len(a) / len(texts[0])) and r["missing_to_score"] == pytest.approx(1 - len(b) / len(texts[1]))
        values = np.concatenate([a, b])
        exact = np.abs(np.searchsorted(a, values, "right") / len(a) - np.searchsorted(b, values, "right") / len(b)).max()
        assert r["distance"] == pytest.approx(exact, abs=0.03)
        for median, own in ((r["median_labelled"], a), (r["median_to_score"], b)):
            assert (own < median).mean() <= 0.52 and (own > median).mean() <= 0.52


def test_dictionary_grows_without_changing_entries(spark, scratch):
    def pages(*categories):
        return spark.createDataFrame([(f'"{c}"', "1") for c in categories], "alchemy_category string, label string")

    folder, plain = os.path.join(scratch, "dictionary"), lambda rows: sorted(map(tuple, rows.collect()))
    first = [("b", 0, 1), ("c", 1, 1)]
    assert plain(add_categories(pages("c", "b", "c"), folder, 1)) == first
    assert plain(add_categories(pages("b"), folder, 2)) == first
    third = sorted([*first, ("?", 2, 3), ("a", 3, 3)])
    for _ in range(2):
        assert plain(add_categories(pages("a", "?", "b"), folder, 3)) == third
    assert plain(read_dictionary(spark, folder, 2)) == first


def test_word_counts_are_not_begun_when_the_folder_exists(spark, sf0001, scratch):
    spark.range(1).selectExpr("'x' AS value").write.text(os.path.join(scratch, "out"))
    before = set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    with pytest.raises(FileExistsError):
        text_jobs.word_count_job(spark, sf0001, os.path.join(scratch, "out"))
    assert set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:"))) == before
