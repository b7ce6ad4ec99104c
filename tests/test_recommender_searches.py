"""Recommender searches and wide ids, each against a plain version of its rules."""

import os
from kestrel.plans import recommender_jobs

SMALL_GRID = {"rank": [3, 5], "iterations": [2, 4], "reg_param": [0.1, 5.0]}


def test_fits_get_more_blocks_as_the_log_grows():
    assert [recommender_jobs.fit_blocks(n) for n in (0, 500_000, 500_001, 80_000_000)] == [1, 1, 2, 8]
    assert [recommender_jobs.fits_at_once(n) for n in (1, 2, 8)] == [8, 8, 2]
