"""Jobs on feeds that the stored tables don't show: made-up lines with odd characters, all good or all bad."""

import pytest

from kestrel.operators.recommend import fit_als, recommend_all_users
from kestrel.plans import text_jobs


def test_words_with_line_ends_are_counted(spark, scratch):
    spark.createDataFrame([("f", 1, "a\rb a\rb c")], "file string, line_no long, line string").write.parquet(f"{scratch}/text_lines.parquet")
    got = {r.word: r.cnt for r in text_jobs.word_count_job(spark, scratch, f"{scratch}/out").collect()}
    assert got == {"a\rb": 2, "c": 1}


def test_lists_do_not_depend_on_shuffle_partitions(spark):
    rated = spark.range(3000).selectExpr("id % 97 AS user_id", "id * 7 % 61 AS item_id", "double(1 + id % 5) AS rating").persist()
    lists, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("3", before):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        lists.append({(r.user_id, r.rank): r.item_id for r in recommend_all_users(fit_als(rated, rank=4, iterations=4)[0], 3).collect()})
    assert lists[0] == lists[1]
