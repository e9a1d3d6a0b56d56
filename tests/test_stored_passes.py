"""Work that passes over the admissions several times reads stored rows, not the landed text again."""

from __future__ import annotations

import pytest

from wardline.plans import queries as q

from .conftest import data_dir


@pytest.mark.parametrize("report", [ q.care_episodes, q.patient_linkage])
def test_result_does_not_depend_on_the_landed_text(spark, report):
    result = report(spark, data_dir("sf0.001"))
    assert result.count() > 0
    assert not [path for path in result.inputFiles() if "landed_lines" in path]
