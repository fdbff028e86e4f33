"""Every job with reference SQL returns exactly the SQL's rows, on the tables
with odd rows (NULLs, repeated rows, repeated keys)."""

import pytest

from linkscope.jobs_index import JOBS
from linkscope.plans.reference_sql import reference_queries
from tests.helpers import compare

# The dictionary jobs generate the same 1.24M-row keyspace at every scale;
# they are compared once, at the smallest scale.
GENERATED = {"id_number_md5_dictionary", "id_keyed_table_load", "id_keyed_table_add_region",
             "phone_md5_dictionary", "key_range_skew_report"}
SQL = reference_queries()


@pytest.mark.parametrize("name", sorted(n for n in SQL if n not in GENERATED))
def test_matches_reference_sql(spark, odd, name):
    diff = compare(JOBS[name](spark, odd), odd, SQL[name])
    assert diff is None, diff


@pytest.mark.parametrize("name", sorted(GENERATED))
def test_generated_tables_match_reference_sql(spark, sf0001, name):
    diff = compare(JOBS[name](spark, sf0001), sf0001, SQL[name])
    assert diff is None, diff
