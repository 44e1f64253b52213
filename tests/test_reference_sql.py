"""Jobs with reference SQL agree with it on the small and the irregular sample tables."""

import pytest

from mentionscope.plans import catalog, sql as library_sql
from tests.compare import diff, duck

NAMES = library_sql.available()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, small_dir, odd_dir, name):
    job = getattr(catalog, name)
    for base in (small_dir, odd_dir):
        assert diff(job(spark, base), duck(base), library_sql.load(name)) is None, (name, base)
