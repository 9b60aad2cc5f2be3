"""Record preparation: parsing, validation, exact merges, typing, nesting and targets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, rows_of, tables
from tallyweave.operators import records as rec
from tallyweave.plans import record_jobs as rj
from tallyweave.plans import record_tables as rt
from tallyweave.sources import profile as prof_mod
from tallyweave.sources import tagged

# Invented extract lines covering trimming, trailing commas, null spellings, zero and
# fractional numbers, key groups of the wrong size, unknown tags and a surplus value.
EXTRACT = [
    "USER,k1,Ash,30",
    "ACCOUNT, k1 , Open ,TRUE,500,,",
    "COMPANY,NL,Acme,k1",
    "USER,k2,NULL,41",
    "ACCOUNT,k2,,yes,7",
    "USER,k3,Cam,0",
    "ACCOUNT,k3,Open,true,10",
    "USER,k4,Dev,22",
    "ACCOUNT,k4,Open,true,1",
    "ACCOUNT,k4,Shut,false,2",
    "ACCOUNT,k5,Shut,false,4",
    "ACCOUNT,k5,Open,true,3",
    "USER,k6,Eli,1.5",
    "ACCOUNT,k6,Open,true,9",
    "USER,k7,null,20",
    "USER,k8,Fin",
    "user,k9,Gale,20",
    "VENDOR,k9,x",
    ",,,",
    "USER,k10,Hal,20,surplus",
]


@pytest.fixture(scope="module")
def main_profile(spark):
    return rt.profile(spark, tables("sf0.01"))


@pytest.fixture(scope="module")
def extract(spark):
    rows = [(i, "extract.csv", i + 1, v) for i, v in enumerate(EXTRACT)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_no int, value string")


def test_parsing(spark, extract, main_profile):
    parsed = {r.line_id: r for r in tagged.parse_tagged_lines(extract, main_profile).collect()}
    assert len(parsed) == 16
    assert parsed[1].fields == {"accountId": "k1", "description": "Open", "enabled": "TRUE", "balance": "500"}
    assert parsed[4].fields["description"] == ""
    assert parsed[15].fields == {"accountId": "k8", "name": "Fin"}
    errors = tagged.tagged_line_errors(extract, main_profile).collect()
    assert [(e.line_id, e.recordType, e.values, e.expected) for e in errors] == [(19, "USER", 4, 3)]


def test_validation(spark, extract, main_profile):
    parsed = tagged.parse_tagged_lines(extract, main_profile)
    valid = {r.line_id for r in rec.validate_records(parsed, main_profile).collect()}
    assert len(valid) == 13
    assert {5, 14, 15}.isdisjoint(valid)
    assert 3 in valid  # 'NULL' is a value, not a null


def test_positive_rule_cases(spark, main_profile):
    values = {"0": False, "-4": False, "NaN": False, "0e5": False, "": False, "7": True, "1e3": True,
              "12.25": True, "123456789012345678901": True, "0.001": True, "1e-400": True}
    lines = spark.createDataFrame([(i, f"ACCOUNT,a{i},d,true,{v}") for i, v in enumerate(values)],
                                  "line_id long, value string")
    passed = {r.line_id for r in rec.check_positive(tagged.parse_tagged_lines(lines, main_profile), main_profile,
                                                    "ACCOUNT", "balance").collect()}
    assert passed == {i for i, ok in enumerate(values.values()) if ok}


def test_merge_type_and_nest(spark, extract, main_profile):
    validated = rec.validate_records(tagged.parse_tagged_lines(extract, main_profile), main_profile)
    composites = rec.union_composites(validated, main_profile)
    keys = {(r.recordType, r.accountId) for r in composites.collect()}
    assert keys == {("USER_ACCOUNT", k) for k in ("k1", "k2", "k5", "k6")} | {("EMPLOYEE", "k1"), ("EMPLOYEE", "k4")}
    k5 = composites.filter((F.col("accountId") == "k5") & (F.col("recordType") == "USER_ACCOUNT")).first()
    assert k5.fields["description"] == "Open"
    rows = rows_of(rj.prepared_rows(composites, main_profile))
    got = {(r["target"], r["accountId"]) for r in rows}
    assert got == {("CreditFile.avro", "k1"), ("CreditFile.avro", "k2"), ("CorporateData.avro", "k1")}
    k1 = next(r for r in rows if r["target"] == "CreditFile.avro" and r["accountId"] == "k1")
    assert k1["User"] == {"name": "Ash", "age": 30}
    assert k1["Account"] == {"accountId": "k1", "description": "Open", "balance": 500, "enabled": True}
    k2 = next(r for r in rows if r["accountId"] == "k2")
    assert k2["User"]["name"] == "NULL" and k2["Account"]["enabled"] is False and k2["Account"]["description"] == ""


def test_cast_failure_stops_job_when_asked(spark, extract, main_profile):
    validated = rec.validate_records(tagged.parse_tagged_lines(extract, main_profile), main_profile)
    composites = rec.union_composites(validated, main_profile).filter(F.col("recordType") == "USER_ACCOUNT")
    with pytest.raises(Exception):
        rec.cast_fields(composites, main_profile, "USER_ACCOUNT", on_error="fail").collect()
    dropped = rec.cast_fields(composites, main_profile, "USER_ACCOUNT", on_error="drop").collect()
    assert sorted(r.accountId for r in dropped) == ["k1", "k2"]


def test_cogroup_counts_records_not_types(spark, extract, main_profile):
    validated = rec.validate_records(tagged.parse_tagged_lines(extract, main_profile), main_profile)
    groups = {r.accountId: [x.recordType for x in r.records]
              for r in rec.cogroup_exact(validated, ["USER", "ACCOUNT"], "accountId").collect()}
    assert groups == {"k1": ["USER", "ACCOUNT"], "k2": ["USER", "ACCOUNT"], "k5": ["ACCOUNT", "ACCOUNT"],
                      "k6": ["USER", "ACCOUNT"]}


def test_rejections_cover_every_key(spark, extract, main_profile):
    validated = rec.validate_records(tagged.parse_tagged_lines(extract, main_profile), main_profile)
    rejected = {(r.result_name, r.accountId): r.reason
                for r in rec.merge_rejections(validated, main_profile).collect()}
    assert rejected[("USER_ACCOUNT", "k4")] == "too_many"
    assert rejected[("USER_ACCOUNT", "k3")] == "too_few"
    assert rejected[("USER_ACCOUNT", "k5")] == "cast_failed"
    assert rejected[("USER_ACCOUNT", "k6")] == "cast_failed"
    assert rejected[("EMPLOYEE", "k4")] == "cast_failed"
    assert ("USER_ACCOUNT", "k1") not in rejected


def test_profile_check(spark):
    problems = {(r.profile_id, r.action_no, r.problem) for r in rt.profile_check(spark, tables("sf0.01")).collect()}
    assert problems == {("draft", 4, "unknown_action"), ("draft", 3, "unknown_constraint"),
                        ("draft", 6, "unsupported_type"), ("draft", 7, "duplicate_mapping")}
    with pytest.raises(ValueError):
        rt.profile(spark, tables("sf0.01"), "draft", strict=True)


def test_yaml_profile(spark, scratch):
    # An invented two-layout profile written as YAML.
    text = """
layouts:
  USER: {accountId: string, name: string, age: long}
  ACCOUNT: {accountId: string, balance: long}
  USER_ACCOUNT: {name: string, age: long, accountId: string, balance: long}
actions:
  - {type: validate, recordType: USER, field: name, constraint: rules.NonNullConstraint}
  - {type: groupBy, recordTypes: [USER, ACCOUNT], groupingKey: accountId, resultRecordName: USER_ACCOUNT}
  - type: mapToAvro
    sourceLayout: USER_ACCOUNT
    targetSchema: Out.avro
    mapping: {name: user.name, balance: account.balance, accountId: account.accountId}
"""
    path = f"{scratch}/profile.yaml"
    with open(path, "w") as fh:
        fh.write(text)
    profile = rj.load_profile_from(spark, path)
    assert profile.field_names("USER") == ["accountId", "name", "age"]
    assert [e.entity for e in profile.mappings[0].entries] == ["User", "Account", "Account"]
    assert [(r[1], r[3], r[5]) for r in rec.target_schemas(profile)] == [
        ("User", "name", "string"), ("Account", "balance", "bigint"), ("Account", "accountId", "string")]


def test_laws_on_tables(spark):
    d = tables("odd")
    report = rt.validation_rule_report(spark, d)
    assert report.filter(F.col("failed") > F.col("checked")).count() == 0
    complete = rt.account_completeness(spark, d)
    assert complete.filter(F.col("valid") > F.col("users") + F.col("accounts") + F.col("companies")).count() == 0
    prof = rt.profile(spark, d)
    validated = rec.validate_records(tagged.parse_tagged_lines(spark.read.parquet(d + "/tagged_lines.parquet"), prof),
                                     prof)
    out = rj.prepared_rows(rec.union_composites(validated, prof), prof)
    rejected = rec.merge_rejections(validated, prof)
    for g, m in (("USER_ACCOUNT", "CreditFile.avro"), ("EMPLOYEE", "CorporateData.avro")):
        grouping = next(x for x in prof.groupings if x.result_name == g)
        keys = (validated.filter(F.col("recordType").isin(*grouping.record_types)
                                 & rec.field("accountId").isNotNull())
                .select(rec.field("accountId")).distinct().count())
        assert out.filter(F.col("target") == m).count() + rejected.filter(F.col("result_name") == g).count() == keys


def test_job_and_upsert_equal_full_preparation(spark):
    full = rows_of(rt.record_preparation(spark, tables("sf0.01")))
    assert_same_rows(rows_of(rj.record_preparation_job_rows(spark, tables("sf0.01"))), full)
    assert_same_rows(rows_of(rj.prepared_targets_upsert(spark, tables("sf0.01"))), full)


def test_target_schemas_of_main(spark):
    rows = {(r.target_name, r.entity, r.entity_no, r.field, r.field_no, r.type)
            for r in rt.target_schemas(spark, tables("sf0.01")).collect()}
    assert ("CreditFile.avro", "User", 1, "age", 2, "bigint") in rows
    assert ("CreditFile.avro", "Account", 2, "enabled", 4, "boolean") in rows
    assert ("CorporateData.avro", "Company", 3, "brand", 2, "string") in rows
    assert len(rows) == 14


def test_custom_constraint(spark, extract, main_profile):
    def name_differs_from_key(fields, rule, profile):
        return fields.getItem("name") != fields.getItem("accountId")

    rule = prof_mod.Rule(50, "USER", "name", "NameNotKeyConstraint")
    profile = prof_mod.Profile(main_profile.profile_id, main_profile.layouts, main_profile.rules + (rule,),
                               main_profile.groupings, main_profile.mappings)
    lines = spark.createDataFrame([(100, "USER,Zed,Zed,5"), (101, "USER,Zed,Ann,5")], "line_id long, value string")
    kept = {r.line_id for r in rec.validate_custom(tagged.parse_tagged_lines(lines, profile), profile,
                                                   {"NameNotKeyConstraint": name_differs_from_key}).collect()}
    assert kept == {101}
    with pytest.raises(ValueError):
        rec.validate_records(tagged.parse_tagged_lines(lines, profile), profile)


def test_surplus_values_fail_when_asked(spark, extract, main_profile):
    with pytest.raises(Exception, match="surplus"):
        tagged.parse_tagged_lines(extract, main_profile, on_error="fail").collect()


def test_preparation_job_from_csv_files(spark, scratch, main_profile):
    import json
    import os

    path = f"{scratch}/extract.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(EXTRACT) + "\n")
    out = f"{scratch}/prepared"
    rj.record_preparation_job(spark, path, out, main_profile, debug_path=f"{scratch}/debug")
    rows = rows_of(rj.read_targets(spark, out, main_profile).select(*rj.PREPARED_COLUMNS))
    assert sorted((r["target"], r["accountId"]) for r in rows) == [
        ("CorporateData.avro", "k1"), ("CreditFile.avro", "k1"), ("CreditFile.avro", "k2")]
    schema = json.loads(open(f"{out}/CreditFile.avro.avsc").read())
    assert [f["name"] for f in schema["fields"]] == ["User", "Account"]
    assert spark.read.parquet(f"{out}/_rejected/surplus_values").count() == 1
    assert sorted(r.accountId for r in spark.read.parquet(f"{out}/_rejected/CreditFile.avro").collect()) == ["k5", "k6"]
    for stage in ("generic_records", "validated_records", "grouped_records"):
        assert os.path.isdir(f"{scratch}/debug/{stage}")
    with pytest.raises(ValueError):
        rj.record_preparation_job(spark, path, f"{scratch}/strict", main_profile, on_error="fail")


def test_change_history_replays_to_each_load(spark, main_profile, scratch):
    user = lambda k, name, age, enabled="true": [f"USER,{k},{name},{age}", f"ACCOUNT,{k},Open,{enabled},5"]
    loads = {1: [*user("k1", "Ash", 30), *user("k2", "Bo", 40), *user("k3", "Cam", 20)],
             3: [*user("k3", "Cam", 20, "TRUE"), "COMPANY,NL,Acme,k1", *user("k1", "Ash", 31)],
             7: [*user("k4", "Dev", 1), *user("k1", "Ash", 31), "COMPANY,NL,Acme,k1"]}
    run = lambda no: rj.append_load_changes(spark, lines_of(spark, loads[no]), main_profile, scratch, no)
    for load_no in (1, 3, 3, 7, 3):  # one load is run again at once, and once more after a later one
        run(load_no)
    history = [tuple(r) for r in rj.read_changes(spark, scratch).collect()]
    assert sorted((h[0], h[2], h[3]) for h in history if h[1] == "CreditFile.avro") == [
        (1, "k1", "inserted"), (1, "k2", "inserted"), (1, "k3", "inserted"), (3, "k1", "changed"), (3, "k2", "removed"),
        (7, "k3", "removed"), (7, "k4", "inserted")]
    replayed = {}
    for load_no in loads:
        for _, target, account, change, *values in (h for h in history if h[0] == load_no):
            assert (change == "inserted") == ((target, account) not in replayed)
            replayed.pop((target, account), None)
            if change != "removed":
                replayed[target, account] = values
        validated = rec.validate_records(tagged.parse_tagged_lines(lines_of(spark, loads[load_no]), main_profile), main_profile)
        full = rj.prepared_rows(rec.union_composites(validated, main_profile), main_profile)
        assert replayed == {(r.target, r.accountId): [r.User, r.Account, r.Company] for r in full.collect()}


def lines_of(spark, values):
    rows = [(i, "file", i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_no int, value string")
