"""Every query that has reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, rows_of, tables
from tallyweave.plans import activity_tables as at
from tallyweave.plans import record_tables as rt


# The record SQL spells out the rules of profile 'main' as the regular tables define it.
RECORD_PAIRS = [
    (rt.parse_tagged_lines, rt.PARSE_TAGGED_LINES_SQL),
    (rt.tagged_line_errors, rt.TAGGED_LINE_ERRORS_SQL),
    (rt.filter_record_types, rt.FILTER_RECORD_TYPES_SQL),
    (rt.check_non_null, rt.CHECK_NON_NULL_SQL),
    (rt.check_positive, rt.CHECK_POSITIVE_SQL),
    (rt.validate_records, rt.VALIDATE_RECORDS_SQL),
    (rt.account_completeness, rt.ACCOUNT_COMPLETENESS_SQL),
    (rt.validation_rule_report, rt.VALIDATION_RULE_REPORT_SQL),
    (rt.cogroup_exact, rt.COGROUP_EXACT_SQL),
    (rt.merge_records, rt.MERGE_RECORDS_SQL),
    (rt.union_composites, rt.UNION_COMPOSITES_SQL),
    (rt.cast_fields, rt.CAST_FIELDS_SQL),
    (rt.nest_records, rt.NEST_RECORDS_SQL),
    (rt.record_preparation, rt.RECORD_PREPARATION_SQL),
    (rt.merge_rejections, rt.MERGE_REJECTIONS_SQL),
    (rt.profile_check, rt.PROFILE_CHECK_SQL),
    (rt.target_schemas, rt.TARGET_SCHEMAS_SQL),
]


@pytest.mark.parametrize("query,sql", RECORD_PAIRS, ids=[q.__name__ for q, _ in RECORD_PAIRS])
def test_record_query_matches_reference_sql(spark, query, sql):
    assert_same_rows(rows_of(query(spark, tables("sf0.01"))), duck(sql, tables("sf0.01")))
