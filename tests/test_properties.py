"""Property tests against brute-force versions written in plain Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.operators.ordering import contiguous_blocks, with_positions
from kestrel.operators.splits import user_holdout
from kestrel.operators.text import tokenize


def java_space_split(line: str) -> list[str]:
    """Tokens as Java's String.split(" ") gives them, after one trailing CR is dropped."""
    if line.endswith("\r"):
        line = line[:-1]
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINE = st.text(alphabet=st.sampled_from([" ", "a", "B", "\t", "\r", " ", "é", "文", ",", "\n"]), max_size=12)
SLOW = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(LINE, min_size=1, max_size=20))
def test_tokens_match_java_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no long, line string")
    got = {}
    for r in tokenize(df).collect():
        got.setdefault(r["line_no"], []).append((r["token_no"], r["token"]))
    for i, s in enumerate(lines):
        assert [t for _, t in sorted(got.get(i, []))] == java_space_split(s)


KEYS = st.lists(st.integers(min_value=0, max_value=60), min_size=1, max_size=120)


@SLOW
@given(KEYS, st.integers(min_value=1, max_value=7))
def test_blocks_and_positions_match_sorting(spark, keys, k):
    df = spark.createDataFrame([(v,) for v in keys], "seq long").repartition(3)
    ordered = sorted(keys)
    n = len(keys)
    blocks, _ = contiguous_blocks(df, k, "seq", rows_per_bucket=7)
    assert sorted((r["seq"], r["block"]) for r in blocks.collect()) == sorted(
        (v, (i * k) // n + 1) for i, v in enumerate(ordered))
    numbered, _ = with_positions(df, "seq", "pos", rows_per_bucket=7)
    assert sorted((r["pos"], r["seq"]) for r in numbered.collect()) == [(i + 1, v) for i, v in enumerate(ordered)]


@SLOW
@given(st.lists(st.integers(min_value=1, max_value=4), min_size=1, max_size=40),
       st.integers(min_value=1, max_value=4), st.integers(min_value=0, max_value=3), st.integers(min_value=0, max_value=6))
def test_holdout_matches_walk_in_log_order(spark, users, start, width, cap):
    stop = start + width
    rows = spark.createDataFrame([(i + 1, u, 3.0) for i, u in enumerate(users)], "seq long, user_id long, rating double")
    seen, taken, want = {}, 0, {}
    for i, u in enumerate(users):
        seen[u] = seen.get(u, 0) + 1
        eligible = start <= seen[u] <= stop
        is_test = eligible and (cap <= 0 or taken < cap)
        taken += is_test
        want[i + 1] = "test" if is_test else "base"
    got = {r["seq"]: r["role"] for r in user_holdout(rows, start, stop, cap).collect()}
    assert got == want


@SLOW
@given(KEYS, st.lists(st.integers(min_value=1, max_value=130), max_size=4))
def test_blocks_at_arbitrary_starts(spark, keys, starts):
    from kestrel.operators.ordering import blocks_at

    df = spark.createDataFrame([(v,) for v in keys], "seq long").repartition(2)
    got = sorted((r["seq"], r["block"]) for r in blocks_at(df, starts, "seq", rows_per_bucket=9).collect())
    cuts = sorted(p for p in starts if 1 < p <= len(keys))
    want = sorted((v, 1 + sum(1 for p in cuts if i + 1 >= p)) for i, v in enumerate(sorted(keys)))
    assert got == want
