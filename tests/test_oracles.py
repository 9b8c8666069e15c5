import os

import pytest

from tests.oracles import PAIRS, compare


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, sf001, name):
    got, want = compare(spark, sf001, name)
    assert got == want


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name):
    got, want = compare(spark, os.path.join(data_dir, "odd"), name)
    assert got == want
