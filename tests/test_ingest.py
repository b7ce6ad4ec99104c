from kestrel.sources.rating_lines import parse_lines, good_ratings, rejected_lines

# Made-up raw feed lines, each with the outcome it must get.
LINES = [
    ("1\t2\t3\t99", None),
    ("1\t3\t4", None),
    ("1\t2\t3\t99\textra", None),
    ("5\t6\t4.5\t100\r", None),
    ("1\t2", "too_few_fields"),
    ("", "too_few_fields"),
    ("1 2 3 4", "too_few_fields"),
    ("user\titem\trating\tts", "bad_user"),
    ("x\t2\t3", "bad_user"),
    ("1.5\t2\t3", "bad_user"),
    ("2147483648\t2\t3", "bad_user"),
    ("-2147483648\t2\t3", None),
    ("1\tb\t3", "bad_item"),
    ("1\t2\tfour", "bad_rating"),
    ("1\t2\tNaN", "bad_rating"),
    ("1\t2\t", "bad_rating"),
    ("1\t2\t?", "bad_rating"),
    ("1\t2\t4.", "bad_rating"),
    ("1\t2\t5\r\r", "bad_rating"),
    ("7\t8\t-1\tnot-a-time", None),
]


def _lines(spark):
    return spark.createDataFrame([("f", i + 1, s) for i, (s, _) in enumerate(LINES)], "file string, line_no long, line string")


def test_reasons_follow_check_order(spark):
    parsed = parse_lines(_lines(spark))
    got = {r["line_no"]: r["reason"] for r in parsed.collect()}
    assert got == {i + 1: reason for i, (_, reason) in enumerate(LINES)}


def test_good_and_rejected_partition_the_input(spark):
    parsed = parse_lines(_lines(spark))
    good = {r["line_no"] for r in good_ratings(parsed).collect()}
    bad = {r["line_no"] for r in rejected_lines(parsed).collect()}
    assert good.isdisjoint(bad) and good | bad == set(range(1, len(LINES) + 1))


def test_typed_values(spark):
    rows = {r["line_no"]: r for r in good_ratings(parse_lines(_lines(spark))).collect()}
    assert (rows[1]["user_id"], rows[1]["item_id"], rows[1]["rating"], rows[1]["ts"]) == (1, 2, 3.0, 99)
    assert rows[2]["ts"] is None
    assert (rows[4]["rating"], rows[4]["ts"]) == (4.5, 100)
    assert rows[20]["rating"] == -1.0 and rows[20]["ts"] is None
