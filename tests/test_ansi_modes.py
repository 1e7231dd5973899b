"""The parsing and validation jobs give the same rows with ANSI mode off as with it on."""

from __future__ import annotations

import pytest

from minelab.plans import classify, ratings, weblogs

from support import assert_same_rows, duck, sf_dir

CASES = [
    (weblogs.parse_access_log, weblogs.PARSE_ACCESS_LOG_SQL),
    (weblogs.malformed_log_lines, weblogs.MALFORMED_LOG_LINES_SQL),
    (ratings.load_tags, ratings.LOAD_TAGS_SQL),
    (ratings.rejected_tags, ratings.REJECTED_TAGS_SQL),
    (ratings.rating_folds, ratings.RATING_FOLDS_SQL),
    (classify.label_counts, classify.LABEL_COUNTS_SQL),
    (classify.sample_challenges, classify.SAMPLE_CHALLENGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_with_ansi_off(spark, job, sql):
    d = sf_dir("odd")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(job(spark, d), duck(d), sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
