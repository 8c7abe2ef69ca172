import pytest

from starmart.operators.validation import RejectedRowsError
from starmart.plans.sql import REVIEW_LOG_PAIRS
from starmart.reports import queries
from tests.operators.test_components import find_components_by_traversal
from tests.support import query_duckdb, assert_rows_equal, collect_tuples

CONTACTS_SQL = f"""
    SELECT user_id, 'ip ' || ip FROM ({REVIEW_LOG_PAIRS}) WHERE ip <> ''
    UNION SELECT user_id, 'phone ' || phone_number FROM ({REVIEW_LOG_PAIRS}) WHERE phone_number <> ''
    UNION SELECT user_id, 'self ' || user_id FROM movie_review
"""


@pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", "empty_dir", "crowded_dir"]
)
def test_linked_accounts_match_components_of_user_contact_graph(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = [
        pair
        for pair in collect_tuples(query_duckdb(data_dir, CONTACTS_SQL))
        if None not in pair
    ]
    groups = [
        [n for n in nodes if isinstance(n, int)]
        for nodes in find_components_by_traversal(edges)
    ]
    expected = [
        (user_id, min(group), len(group)) for group in groups for user_id in group
    ]
    assert_rows_equal(queries.linked_reviewer_accounts(spark, data_dir), expected)


def test_strict_required_field_error_includes_column_name(spark, odd_dir):
    with pytest.raises(RejectedRowsError, match="movie_review, bad user_id"):
        queries.required_field_violations(spark, odd_dir, strict=True)
