"""Job parameters given on the command line."""

from datetime import datetime

import pytest

from serialstock.__main__ import job_parameters, main
from serialstock.plans import fulfilment, reports


def test_parameters_are_typed_like_the_defaults():
    assert job_parameters(reports.monthly_report, ["cutoff=2025-06-20"]) == {
        "cutoff": datetime(2025, 6, 20)}
    assert job_parameters(reports.recent_log, ["n=5"]) == {"n": 5}
    assert job_parameters(fulfilment.order_sync, ["now=2025-07-11T19:00:00Z"]) == {
        "now": "2025-07-11T19:00:00Z"}


@pytest.mark.parametrize("settings", [[], ["when=2025-01-01"]])
def test_unknown_names_and_missing_times_are_refused(settings):
    with pytest.raises(ValueError):
        job_parameters(fulfilment.order_sync, settings)


def test_order_batch_without_a_time_does_not_start(capsys):
    with pytest.raises(SystemExit):
        main(["order_sync", "/no/such/folder"])
    assert "needs a time" in capsys.readouterr().err
