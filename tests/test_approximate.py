"""The sketch-based metrics stay within 5% of the exact ones."""

from __future__ import annotations

import os

import pytest

from pulse.plans import jobs
from tests.conftest import scale_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_users_within_bound(spark, folder):
    location = scale_dir(folder)
    if not os.path.isdir(location):
        pytest.skip(f"no {folder} tables")
    exact = {(r.date, r.app): r.users for r in jobs.daily_active_users(spark, location).collect()}
    approx = {(r.date, r.app): r.users for r in jobs.daily_active_users_approx(spark, location).collect()}
    assert set(approx) == set(exact)
    for key, users in exact.items():
        assert approx[key] >= 1
        assert abs(approx[key] - users) <= 0.05 * users


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_actions_per_user_within_bound(spark, folder):
    location = scale_dir(folder)
    if not os.path.isdir(location):
        pytest.skip(f"no {folder} tables")
    exact = {r.date: r for r in jobs.actions_per_user(spark, location).collect()}
    approx = {r.date: r for r in jobs.actions_per_user_approx(spark, location).collect()}
    assert set(approx) == set(exact)
    for day, row in exact.items():
        for name in ("likes_per_user", "views_per_user", "messages_per_user"):
            want, got = getattr(row, name), getattr(approx[day], name)
            if want == 0.0:
                assert got == 0.0
            else:
                assert abs(got - want) <= 0.05 * want
