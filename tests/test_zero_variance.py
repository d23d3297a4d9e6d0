"""Arms in which every user converts at the control's ratio have no variance to test."""

import pytest

from funnelab.operators.report import experiment_report
from funnelab.spec import DEFAULT_SPEC
from conftest import expand, make_events


@pytest.mark.parametrize("ratio", [5, 10])
def test_users_on_one_ratio_give_no_p_value(spark, ratio):
    users = [("e", arm, f"{arm}{k}", [ratio * k, k, 0, 0, 0]) for arm in "AB" for k in (1, 2, 3)]
    spec = DEFAULT_SPEC.replace(kappa_scope="experiment", missing="zero")
    rows = {r.metric_name: r for r in experiment_report(make_events(spark, expand(users)), spec).collect()}
    assert rows["hv2pv"].p_value is None and rows["hv2pv"].val_a == rows["hv2pv"].val_b == 1 / ratio
