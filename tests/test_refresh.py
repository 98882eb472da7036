"""Tests for stage ordering, retries and event logging in a refresh run."""

from __future__ import annotations

import pytest

from tillhouse.jobs.refresh import DataQualityError, RefreshRun
from tillhouse.sources.tables import TableSet


@pytest.fixture
def home(spark, tmp_path):
    return TableSet(spark, str(tmp_path))


def make_stub_stages(calls: list[str], **errors: list[Exception]):
    """Return three stub stages that record each call and raise their `errors`, one per call, before succeeding."""

    def make_stage(name):
        def run():
            calls.append(name)
            if errors.get(name):
                raise errors[name].pop()

        return run

    return {name: make_stage(name) for name in ("silver", "gold", "tests")}


def logged_outcomes(run: RefreshRun) -> list[str]:
    return [
        f"{event.stage} {event.outcome}"
        for event in run.events().sort("recorded_at").collect()
    ]


def test_exhausted_retries_block_downstream_stages_until_resume(home):
    calls = []
    stages = make_stub_stages(calls, gold=[OSError()] * 4)
    assert RefreshRun(home, "one").execute(stages) == "failed"
    assert logged_outcomes(RefreshRun(home, "one")) == [
        "silver succeeded",
        *["gold failed"] * 3,
        "tests blocked",
        "run failed",
    ]

    calls.clear()
    assert RefreshRun(home, "one").execute(stages) == "succeeded"
    assert calls == ["gold", "gold", "tests"]


def test_stopped_run_resumes_and_new_run_starts_from_first_stage(home):
    calls = []
    assert (
        RefreshRun(home, "one").execute(make_stub_stages(calls), stop_after="silver")
        == "stopped"
    )
    assert RefreshRun(home, "one").execute(make_stub_stages(calls)) == "succeeded"
    assert (
        RefreshRun(home, "two").execute(make_stub_stages(calls), stop_after="silver")
        == "stopped"
    )
    assert calls == ["silver", "gold", "tests", "silver"]
    with pytest.raises(ValueError, match="unknown stage"):
        RefreshRun(home, "two").execute(make_stub_stages(calls), stop_after="bronze")


def test_data_quality_error_fails_run_without_retry(home):
    calls = []
    assert (
        RefreshRun(home, "one").execute(
            make_stub_stages(calls, tests=[DataQualityError()])
        )
        == "failed"
    )
    assert calls == ["silver", "gold", "tests"]
