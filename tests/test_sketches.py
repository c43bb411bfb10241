"""Sketch-based queries stay within their error bounds of the exact queries."""

import math
import os

import numpy as np
import pytest

from tessera.plans import phrases, posts, series, vocabulary


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_ngrams(spark, mid_dir):
    exact = {r.n: r.distinct_ngrams for r in phrases.distinct_ngrams_per_order(spark, mid_dir).collect()}
    approx = {r.n: r.approx_distinct for r in phrases.approx_distinct_ngrams(spark, mid_dir).collect()}
    assert set(approx) == {1, 2, 3, 4, 5}
    for n, e in exact.items():
        assert (approx[n] == 0) == (e == 0)
        assert abs(approx[n] - e) <= 0.05 * e


def test_approx_top_phrases(spark, mid_dir):
    eps, k = 0.001, 5
    counts = {}
    for r in phrases.ngram_counts(spark, mid_dir).collect():
        counts.setdefault(r.n, {})[r.ngram] = r.cnt
    reported = {}
    for r in phrases.approx_top_phrases(spark, mid_dir).collect():
        reported.setdefault(r.n, {})[r.ngram] = r.est_cnt
    for n, c in counts.items():
        total = sum(c.values())
        kth = sorted(c.values(), reverse=True)[min(k, len(c)) - 1]
        got = reported.get(n, {})
        assert len(got) <= k
        for ngram, est in got.items():
            assert abs(est - c[ngram]) <= eps * total
            assert c[ngram] >= kth - 2 * eps * total
        for ngram, true in c.items():
            if true > kth + 2 * eps * total:
                assert ngram in got


def test_approx_users_and_reach(spark, mid_dir):
    exact = posts.distinct_post_users(spark, mid_dir).collect()[0].users
    approx = posts.approx_distinct_post_users(spark, mid_dir).collect()[0].approx_users
    assert abs(approx - exact) <= 0.05 * exact
    reach = {r.token: r.users for r in vocabulary.token_reach(spark, mid_dir).collect()}
    est = {r.token: r.approx_users for r in vocabulary.approx_token_reach(spark, mid_dir).collect()}
    for token, users in reach.items():
        if users >= 100:
            assert token in est
        if token in est:
            assert abs(est[token] - users) <= max(0.05 * users, 10)


def test_approx_tail_bounds_rank_error(spark, mid_dir):
    long = series.long_form(series.all_series(series._history(spark, mid_dir)))
    values = {}
    for r in long.select("measurement", "value").collect():
        values.setdefault(r.measurement, []).append(r.value)
    for row in series.approx_series_tail_bounds(spark, mid_dir).collect():
        v = np.sort(np.array(values[row.measurement]))
        n = len(v)
        for name, q in series.TAILS:
            exact_rank = math.ceil(q * n - 1e-9)
            lo = np.searchsorted(v, row[name], "left") + 1
            hi = np.searchsorted(v, row[name], "right")
            slack = math.ceil(0.0001 * n)
            assert row[name] in set(v.tolist())
            assert lo - slack <= exact_rank <= hi + slack
