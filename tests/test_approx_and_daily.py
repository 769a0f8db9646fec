"""Queries without one reference query: per-day recounts and approximate answers within bounds."""

from __future__ import annotations

import os

import numpy as np
import pytest

from changeflow.plans import balances, colours, words
from compare import duckdb_result

FOLDERS = ["sf0.01", "odd"]


def _dir(data_root, folder):
    d = f"{data_root}/{folder}"
    if not os.path.isdir(d):
        pytest.skip(f"{d} missing")
    return d


@pytest.mark.parametrize("folder", FOLDERS)
def test_colour_counts_daily_equals_recount_per_day(spark, data_root, folder):
    d = _dir(data_root, folder)
    got = colours.colour_counts_daily(spark, d).toPandas()
    for day in sorted(got.day.unique()):
        cut = ("FROM r WHERE line LIKE '%,%' AND "
               f"CAST(timezone('UTC', log_time) AS DATE) <= DATE '{day}'")
        sql = colours.FAVOURITE_COLOUR_SQL.replace("FROM r WHERE line LIKE '%,%'", cut)
        expect = duckdb_result(d, sql).set_index("colour")["count"].to_dict()
        assert got[got.day == day].set_index("colour")["count"].to_dict() == expect, day


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_word_answers(spark, data_root, folder):
    d = _dir(data_root, folder)
    exact = duckdb_result(d, words.WORD_COUNT_SQL)
    est = words.approx_distinct_words(spark, d).first()["words"]
    assert abs(est - len(exact)) <= 0.05 * len(exact)
    n = exact["count"].sum()
    hh = words.approx_heavy_hitter_words(spark, d).toPandas().set_index("word")["count_estimate"]
    must = set(exact[exact["count"] >= 0.005 * n].word)
    never = set(exact[exact["count"] < 0.0025 * n].word)
    assert must <= set(hh.index) and not (set(hh.index) & never)
    truth = exact.set_index("word")["count"]
    assert all(abs(hh[w] - truth[w]) <= 0.01 * truth[w] for w in hh.index)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_voters_per_colour(spark, data_root, folder):
    d = _dir(data_root, folder)
    exact = duckdb_result(d, colours.VALID_VOTES_SQL + ' SELECT colour, count(DISTINCT "user") AS n FROM ok GROUP BY 1')
    est = colours.approx_voters_per_colour(spark, d).toPandas().set_index("colour")["voters"]
    for colour, n in zip(exact.colour, exact.n):
        assert abs(est[colour] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_account_answers(spark, data_root, folder):
    d = _dir(data_root, folder)
    daily = duckdb_result(d, balances.DAILY_TRANSACTION_VOLUME_SQL)
    est = balances.approx_daily_active_accounts(spark, d).toPandas()
    est["day"] = est["day"].astype(str)
    daily["day"] = daily["day"].astype(str)
    m = daily.merge(est, on="day", suffixes=("", "_est"))
    assert len(m) == len(daily) == len(est)
    assert (abs(m.accounts_est - m.accounts) <= 0.05 * m.accounts).all()
    bal = np.sort(duckdb_result(d, balances.BANK_BALANCE_SQL)["balance"].to_numpy())
    n = len(bal)
    q = balances.approx_balance_quantiles(spark, d).toPandas()
    assert sorted(q.p.round(1)) == [round(0.1 * i, 1) for i in range(1, 10)]
    for p, v in zip(q.p, q.balance):
        assert np.min(np.abs(bal - v)) <= 1e-6 + 1e-9 * abs(v)  # a balance some account has
        rank = np.searchsorted(bal, v + 1e-6, side="right")
        assert abs(rank - p * n) <= 0.01 * n + 1
