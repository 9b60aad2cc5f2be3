"""Record preparation over the tables ``tagged_lines``, ``prep_layouts`` and ``prep_actions``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.config import read_table
from tallyweave.operators import records as rec
from tallyweave.sources import tagged
from tallyweave.sources.profile import Grouping, Profile, load_profile, profile_check as check_profiles

MAIN = "main"


def profile(spark: SparkSession, tables_dir: str, profile_id: str = MAIN, constraints=(),
            strict: bool = False) -> Profile:
    """The profile of the two profile tables of ``tables_dir``.

    Step-by-step queries load it leniently (a rule that names no layout applies to no
    record); jobs pass ``strict=True`` so a faulty profile stops them before any data is read.
    """
    return load_profile(read_table(spark, tables_dir, "prep_layouts"),
                        read_table(spark, tables_dir, "prep_actions"), profile_id, constraints, strict)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tagged_lines")


def _parsed(spark: SparkSession, tables_dir: str, prof: Profile) -> DataFrame:
    return tagged.parse_tagged_lines(_lines(spark, tables_dir), prof)


def _validated(spark: SparkSession, tables_dir: str, prof: Profile) -> DataFrame:
    return rec.validate_records(_parsed(spark, tables_dir, prof), prof)


def _grouping(prof: Profile, result_name: str) -> Grouping:
    return next(g for g in prof.groupings if g.result_name == result_name)


def profile_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_profiles(read_table(spark, tables_dir, "prep_layouts"),
                          read_table(spark, tables_dir, "prep_actions"))


def parse_tagged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir, profile(spark, tables_dir))


def tagged_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagged.tagged_line_errors(_lines(spark, tables_dir), profile(spark, tables_dir))


def filter_record_types(spark: SparkSession, tables_dir: str, types=("USER", "ACCOUNT")) -> DataFrame:
    return rec.filter_record_types(parse_tagged_lines(spark, tables_dir), types)


def check_non_null(spark: SparkSession, tables_dir: str, record_type: str = "USER",
                   field_name: str = "name") -> DataFrame:
    return rec.check_non_null(parse_tagged_lines(spark, tables_dir), record_type, field_name)


def check_positive(spark: SparkSession, tables_dir: str, record_type: str = "ACCOUNT",
                   field_name: str = "balance") -> DataFrame:
    prof = profile(spark, tables_dir)
    return rec.check_positive(_parsed(spark, tables_dir, prof), prof, record_type, field_name)


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = profile(spark, tables_dir)
    return _validated(spark, tables_dir, prof)


def validation_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = profile(spark, tables_dir)
    return rec.validation_rule_report(_parsed(spark, tables_dir, prof), prof)


def account_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = profile(spark, tables_dir)
    return rec.account_completeness(_parsed(spark, tables_dir, prof), prof)


def cogroup_exact(spark: SparkSession, tables_dir: str, types=("USER", "ACCOUNT"),
                  key: str = "accountId") -> DataFrame:
    prof = profile(spark, tables_dir)
    return rec.cogroup_exact(_validated(spark, tables_dir, prof), types, key)


def merge_records(spark: SparkSession, tables_dir: str, result_name: str = "USER_ACCOUNT") -> DataFrame:
    prof = profile(spark, tables_dir)
    return rec.merge_records(_validated(spark, tables_dir, prof), prof, _grouping(prof, result_name))


def union_composites(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = profile(spark, tables_dir)
    return rec.union_composites(_validated(spark, tables_dir, prof), prof)


def cast_fields(spark: SparkSession, tables_dir: str, layout: str = "USER_ACCOUNT") -> DataFrame:
    prof = profile(spark, tables_dir)
    composites = rec.union_composites(_validated(spark, tables_dir, prof), prof)
    return rec.cast_fields(composites.filter(F.col("recordType") == layout), prof, layout, on_error="drop")


def nest_records(spark: SparkSession, tables_dir: str, source_layout: str = "USER_ACCOUNT") -> DataFrame:
    prof = profile(spark, tables_dir)
    composites = rec.union_composites(_validated(spark, tables_dir, prof), prof)
    mapping = next(m for m in prof.mappings if m.source_layout == source_layout)
    return rec.nest_records(composites, prof, mapping, "accountId", on_error="drop")


def target_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = rec.target_schemas(profile(spark, tables_dir))
    return spark.createDataFrame(
        rows, "target_name string, entity string, entity_no int, field string, field_no int, type string")


def merge_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    prof = profile(spark, tables_dir)
    return rec.merge_rejections(_validated(spark, tables_dir, prof), prof)


def prepared_rows(composites: DataFrame, prof: Profile) -> DataFrame:
    """All targets' rows in one frame: ``target``, the key, and every entity struct.

    Each mapping types and nests its source layout's composites; a composite whose mapped
    fields do not all convert is dropped from that target only.
    """
    key = composites.columns[1]
    parts = []
    for m in prof.mappings:
        nested = rec.nest_records(composites, prof, m, key, on_error="drop")
        parts.append(nested.select(F.lit(m.target_name).alias("target"), "*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def record_preparation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of every prepared target of profile 'main', as the preparation job writes them."""
    prof = profile(spark, tables_dir)
    composites = rec.union_composites(_validated(spark, tables_dir, prof), prof)
    return prepared_rows(composites, prof)


# Reference SQL (DuckDB dialect) over ``tagged_lines`` and the profile tables, profile 'main'.
# Lines are split at commas after trailing commas are cut; values are stripped of characters
# up to U+0020; the tag picks the layout whose fields name the values in position order.
_TOKENS_SQL = r"""
WITH lay AS (
  SELECT layout, list(field ORDER BY position) AS names
  FROM (SELECT DISTINCT layout, position, field FROM prep_layouts WHERE profile_id = 'main')
  GROUP BY layout
), tok AS (
  SELECT line_id, source_file, line_no, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS t
  FROM tagged_lines
), tagged AS (
  SELECT tok.*, t[1] AS tag, len(t) - 1 AS n, lay.names
  FROM tok JOIN lay ON lay.layout = t[1]
), parsed AS (
  SELECT line_id, tag AS recordType,
         map_from_entries(list_transform(range(1, n + 1), lambda i: struct_pack(
             k := names[i], v := regexp_replace(t[i + 1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')))) AS fields,
         value AS raw
  FROM tagged WHERE n <= len(names)
)
"""

PARSE_TAGGED_LINES_SQL = _TOKENS_SQL + "SELECT * FROM parsed"

TAGGED_LINE_ERRORS_SQL = _TOKENS_SQL + """
SELECT line_id, source_file, line_no, tag AS recordType, CAST(n AS INTEGER) AS "values",
       CAST(len(names) AS INTEGER) AS expected
FROM tagged WHERE n > len(names)
"""

FILTER_RECORD_TYPES_SQL = _TOKENS_SQL + "SELECT * FROM parsed WHERE recordType IN ('USER', 'ACCOUNT')"

_NON_NULL = "(fields[{f}] IS NOT NULL AND fields[{f}] NOT IN ('', 'null'))"
_POSITIVE = ("(coalesce(regexp_full_match(fields[{f}], '\\+?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false)"
             " AND coalesce(regexp_matches(fields[{f}], '^[^eE]*[1-9]'), false))")

CHECK_NON_NULL_SQL = _TOKENS_SQL + (
    "SELECT * FROM parsed WHERE recordType <> 'USER' OR " + _NON_NULL.format(f="'name'"))

CHECK_POSITIVE_SQL = _TOKENS_SQL + (
    "SELECT * FROM parsed WHERE recordType <> 'ACCOUNT' OR " + _POSITIVE.format(f="'balance'"))

# The eight rules of profile 'main', written out: non-null USER accountId and name, positive
# USER age, non-null ACCOUNT accountId and enabled, positive ACCOUNT balance, non-null COMPANY
# accountId and brand.
_MAIN_VALID = ("(recordType <> 'USER' OR (" + _NON_NULL.format(f="'accountId'") + " AND "
               + _NON_NULL.format(f="'name'") + " AND " + _POSITIVE.format(f="'age'") + "))"
               " AND (recordType <> 'ACCOUNT' OR (" + _NON_NULL.format(f="'accountId'") + " AND "
               + _NON_NULL.format(f="'enabled'") + " AND " + _POSITIVE.format(f="'balance'") + "))"
               " AND (recordType <> 'COMPANY' OR (" + _NON_NULL.format(f="'accountId'") + " AND "
               + _NON_NULL.format(f="'brand'") + "))")

VALIDATE_RECORDS_SQL = _TOKENS_SQL + "SELECT * FROM parsed WHERE " + _MAIN_VALID

ACCOUNT_COMPLETENESS_SQL = _TOKENS_SQL + """
SELECT fields['accountId'] AS accountId,
       CAST(count(*) FILTER (WHERE recordType = 'USER') AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE recordType = 'ACCOUNT') AS BIGINT) AS accounts,
       CAST(count(*) FILTER (WHERE recordType = 'COMPANY') AS BIGINT) AS companies,
       CAST(count(*) FILTER (WHERE """ + _MAIN_VALID + """) AS BIGINT) AS valid
FROM parsed WHERE fields['accountId'] IS NOT NULL
GROUP BY fields['accountId']
"""

_RULES = [(1, "USER", "accountId", "NonNullConstraint"), (2, "USER", "age", "PositiveConstraint"),
          (3, "USER", "name", "NonNullConstraint"), (4, "ACCOUNT", "accountId", "NonNullConstraint"),
          (5, "ACCOUNT", "balance", "PositiveConstraint"), (6, "ACCOUNT", "enabled", "NonNullConstraint"),
          (7, "COMPANY", "accountId", "NonNullConstraint"), (8, "COMPANY", "brand", "NonNullConstraint")]

VALIDATION_RULE_REPORT_SQL = _TOKENS_SQL + "\nUNION ALL\n".join(
    f"SELECT {no} AS action_no, '{rtype}' AS record_type, '{fname}' AS field, '{cname}' AS \"constraint\", "
    f"CAST(count(*) FILTER (WHERE recordType = '{rtype}') AS BIGINT) AS checked, "
    f"CAST(count(*) FILTER (WHERE recordType = '{rtype}' AND NOT "
    f"{(_NON_NULL if cname == 'NonNullConstraint' else _POSITIVE).format(f=repr(fname))}) AS BIGINT) AS failed "
    f"FROM parsed"
    for no, rtype, fname, cname in _RULES)

# Merge, typing and nesting of profile 'main' in DuckDB: validated records grouped by their
# accountId text; a key is kept when its group has exactly as many records as types listed;
# per field the value of the first record (type position, then raw) that holds it wins.
_USER_ACCOUNT_FIELDS = ("accountId", "name", "age", "description", "enabled", "balance")
_EMPLOYEE_FIELDS = _USER_ACCOUNT_FIELDS + ("country", "brand")


def _merge_sql(result: str, types: tuple, names: tuple) -> str:
    rank = "CASE recordType " + " ".join(f"WHEN '{t}' THEN {i + 1}" for i, t in enumerate(types)) + " END"
    member = "recordType IN (" + ", ".join(f"'{t}'" for t in types) + ")"
    values = ", ".join(
        f"struct_pack(k := '{n}', v := arg_min(fields['{n}'], struct_pack(r := {rank}, w := raw)) "
        f"FILTER (WHERE fields['{n}'] IS NOT NULL))" for n in names)
    return (f"SELECT '{result}' AS recordType, fields['accountId'] AS accountId, "
            f"map_from_entries(list_filter([{values}], lambda e: e.v IS NOT NULL)) AS fields "
            f"FROM valid WHERE {member} AND fields['accountId'] IS NOT NULL "
            f"GROUP BY fields['accountId'] HAVING count(*) = {len(types)}")


_VALID_SQL = _TOKENS_SQL + ", valid AS (SELECT * FROM parsed WHERE " + _MAIN_VALID + ")\n"

COGROUP_EXACT_SQL = _VALID_SQL + """
SELECT fields['accountId'] AS accountId,
       list(struct_pack(recordType := recordType, raw := raw)
            ORDER BY CASE recordType WHEN 'USER' THEN 1 ELSE 2 END, raw) AS records
FROM valid WHERE recordType IN ('USER', 'ACCOUNT') AND fields['accountId'] IS NOT NULL
GROUP BY fields['accountId'] HAVING count(*) = 2
"""

MERGE_RECORDS_SQL = (_VALID_SQL + "SELECT accountId, recordType, fields FROM ("
                     + _merge_sql("USER_ACCOUNT", ("USER", "ACCOUNT"), _USER_ACCOUNT_FIELDS) + ")")

UNION_COMPOSITES_SQL = (_VALID_SQL + _merge_sql("USER_ACCOUNT", ("USER", "ACCOUNT"), _USER_ACCOUNT_FIELDS)
                        + "\nUNION ALL\n" + _merge_sql("EMPLOYEE", ("USER", "ACCOUNT", "COMPANY"), _EMPLOYEE_FIELDS))

# Typed value of a text field: a long is an optional sign and ASCII digits within range; a
# boolean is true only for 'true' in any case; absent text fails every type but boolean.
_LONG = "CASE WHEN regexp_full_match(fields['{f}'], '[+-]?[0-9]+') THEN TRY_CAST(fields['{f}'] AS BIGINT) END"
_BOOL = "coalesce(lower(fields['{f}']) = 'true', false)"

CAST_FIELDS_SQL = (_VALID_SQL + ", comp AS (" + _merge_sql("USER_ACCOUNT", ("USER", "ACCOUNT"), _USER_ACCOUNT_FIELDS)
                   + "), typed AS (SELECT fields['name'] AS name, " + _LONG.format(f="age") + " AS age, "
                   "fields['accountId'] AS accountId, fields['description'] AS description, "
                   + _LONG.format(f="balance") + " AS balance, " + _BOOL.format(f="enabled") + " AS enabled "
                   "FROM comp) SELECT * FROM typed WHERE name IS NOT NULL AND age IS NOT NULL "
                   "AND accountId IS NOT NULL AND description IS NOT NULL AND balance IS NOT NULL")

_NESTED = ("struct_pack(name := fields['name'], age := " + _LONG.format(f="age") + ") AS \"User\", "
           "struct_pack(accountId := fields['accountId'], description := fields['description'], balance := "
           + _LONG.format(f="balance") + ", enabled := " + _BOOL.format(f="enabled") + ") AS \"Account\"")
_NESTED_OK = ("fields['name'] IS NOT NULL AND (" + _LONG.format(f="age") + ") IS NOT NULL AND "
              "fields['accountId'] IS NOT NULL AND fields['description'] IS NOT NULL AND ("
              + _LONG.format(f="balance") + ") IS NOT NULL")

NEST_RECORDS_SQL = (_VALID_SQL + ", comp AS (" + _merge_sql("USER_ACCOUNT", ("USER", "ACCOUNT"), _USER_ACCOUNT_FIELDS)
                    + ") SELECT accountId, " + _NESTED + " FROM comp WHERE " + _NESTED_OK)

RECORD_PREPARATION_SQL = (
    _VALID_SQL + ", ua AS (" + _merge_sql("USER_ACCOUNT", ("USER", "ACCOUNT"), _USER_ACCOUNT_FIELDS)
    + "), emp AS (" + _merge_sql("EMPLOYEE", ("USER", "ACCOUNT", "COMPANY"), _EMPLOYEE_FIELDS) + ")\n"
    "SELECT 'CreditFile.avro' AS target, accountId, " + _NESTED + ", NULL AS \"Company\" FROM ua WHERE " + _NESTED_OK
    + "\nUNION ALL\nSELECT 'CorporateData.avro' AS target, accountId, " + _NESTED
    + ", struct_pack(country := fields['country'], brand := fields['brand']) AS \"Company\" FROM emp WHERE "
    + _NESTED_OK + " AND fields['country'] IS NOT NULL AND fields['brand'] IS NOT NULL")


def _sizes_sql(result: str, types: tuple) -> str:
    member = "recordType IN (" + ", ".join(f"'{t}'" for t in types) + ")"
    return (f"SELECT '{result}' AS result_name, fields['accountId'] AS accountId, CAST(count(*) AS BIGINT) AS records "
            f"FROM valid WHERE {member} AND fields['accountId'] IS NOT NULL GROUP BY fields['accountId']")


MERGE_REJECTIONS_SQL = (
    _VALID_SQL + ", sizes AS (" + _sizes_sql("USER_ACCOUNT", ("USER", "ACCOUNT")) + " UNION ALL "
    + _sizes_sql("EMPLOYEE", ("USER", "ACCOUNT", "COMPANY")) + "), ua AS ("
    + _merge_sql("USER_ACCOUNT", ("USER", "ACCOUNT"), _USER_ACCOUNT_FIELDS) + "), emp AS ("
    + _merge_sql("EMPLOYEE", ("USER", "ACCOUNT", "COMPANY"), _EMPLOYEE_FIELDS) + "), typed AS ("
    "SELECT 'USER_ACCOUNT' AS result_name, accountId FROM ua WHERE " + _NESTED_OK
    + " UNION ALL SELECT 'EMPLOYEE', accountId FROM emp WHERE " + _NESTED_OK
    + " AND fields['country'] IS NOT NULL AND fields['brand'] IS NOT NULL)\n"
    """SELECT s.result_name, s.accountId, s.records,
       CASE WHEN s.records < (CASE s.result_name WHEN 'USER_ACCOUNT' THEN 2 ELSE 3 END) THEN 'too_few'
            WHEN s.records > (CASE s.result_name WHEN 'USER_ACCOUNT' THEN 2 ELSE 3 END) THEN 'too_many'
            ELSE 'cast_failed' END AS reason
FROM sizes s LEFT JOIN typed t ON t.result_name = s.result_name AND t.accountId = s.accountId
WHERE t.accountId IS NULL
""")

PROFILE_CHECK_SQL = """
WITH lay AS (SELECT DISTINCT profile_id, layout, field, field_type FROM prep_layouts),
names AS (SELECT DISTINCT profile_id, layout FROM lay),
act AS (SELECT DISTINCT ON (profile_id, action_no) * FROM prep_actions),
entries AS (
  SELECT profile_id, action_no, source_layout, m.field AS field, upper(split_part(m.source, '.', 1)) AS layout
  FROM (SELECT *, unnest(mapping) AS m FROM act WHERE action_type = 'mapToAvro')
),
refs AS (
  SELECT profile_id, action_no, record_type AS layout FROM act WHERE action_type = 'validate'
  UNION ALL SELECT profile_id, action_no, unnest(record_types) FROM act WHERE action_type = 'groupBy'
  UNION ALL SELECT profile_id, action_no, source_layout FROM act WHERE action_type = 'mapToAvro'
  UNION ALL SELECT profile_id, action_no, layout FROM entries WHERE field IS NOT NULL
),
field_refs AS (
  SELECT profile_id, action_no, record_type AS layout, field FROM act WHERE action_type = 'validate'
  UNION ALL SELECT profile_id, action_no, unnest(record_types), grouping_key FROM act WHERE action_type = 'groupBy'
),
problems AS (
  SELECT profile_id, action_no, 'unknown_action' AS problem FROM act
  WHERE action_type IS NULL OR action_type NOT IN ('validate', 'groupBy', 'mapToAvro')
  UNION ALL
  SELECT profile_id, action_no, 'unknown_constraint' FROM act
  WHERE action_type = 'validate' AND coalesce(string_split(constraint_name, '.')[-1], '')
        NOT IN ('NonNullConstraint', 'PositiveConstraint')
  UNION ALL
  SELECT r.profile_id, r.action_no, 'unknown_layout' FROM refs r
  LEFT JOIN names n ON n.profile_id = r.profile_id AND n.layout = r.layout WHERE n.layout IS NULL
  UNION ALL
  SELECT f.profile_id, f.action_no, 'unknown_field' FROM field_refs f
  JOIN names n ON n.profile_id = f.profile_id AND n.layout = f.layout
  LEFT JOIN lay l ON l.profile_id = f.profile_id AND l.layout = f.layout AND l.field = f.field
  WHERE l.field IS NULL
  UNION ALL
  SELECT e.profile_id, e.action_no, 'unsupported_type' FROM entries e
  JOIN lay l ON l.profile_id = e.profile_id AND l.layout = e.layout AND l.field = e.field
  WHERE l.field_type NOT IN ('string', 'byte', 'short', 'int', 'long', 'float', 'double', 'boolean')
  UNION ALL
  SELECT profile_id, action_no, 'duplicate_mapping' FROM (
    SELECT profile_id, action_no, min(action_no) OVER (PARTITION BY profile_id, source_layout) AS first_no
    FROM act WHERE action_type = 'mapToAvro') WHERE action_no > first_no
)
SELECT DISTINCT profile_id, CAST(action_no AS INTEGER) AS action_no, problem FROM problems
"""

TARGET_SCHEMAS_SQL = """
WITH act AS (SELECT DISTINCT ON (action_no) * FROM prep_actions WHERE profile_id = 'main'),
lay AS (SELECT DISTINCT layout, field, field_type FROM prep_layouts WHERE profile_id = 'main'),
entries AS (
  SELECT target_name, pos, mapping[pos].field AS field, split_part(mapping[pos].source, '.', 1) AS prefix
  FROM (SELECT target_name, mapping, unnest(range(1, len(mapping) + 1)) AS pos FROM act
        WHERE action_type = 'mapToAvro')
),
named AS (
  SELECT e.*, upper(substr(prefix, 1, 1)) || substr(prefix, 2) AS entity,
         min(pos) OVER (PARTITION BY target_name, prefix) AS first_pos
  FROM entries e
),
typed AS (
  SELECT n.*, l.field_type FROM named n JOIN lay l ON l.layout = upper(n.prefix) AND l.field = n.field
)
SELECT target_name, entity,
       CAST(dense_rank() OVER (PARTITION BY target_name ORDER BY first_pos) AS INTEGER) AS entity_no,
       field, CAST(row_number() OVER (PARTITION BY target_name, entity ORDER BY pos) AS INTEGER) AS field_no,
       CASE field_type WHEN 'byte' THEN 'tinyint' WHEN 'short' THEN 'smallint' WHEN 'long' THEN 'bigint'
            ELSE field_type END AS type
FROM typed
"""
