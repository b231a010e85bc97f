"""Tests for reading file, catalog and JDBC sources and enforcing their declared schemas."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

import pytest

from tests.awkward import generate_edge_case_tables
from tests.building import parse_time
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from uptally import Inputs, Rules
from uptally.definitions import load_definition
from uptally.jobs.publish import publish_payroll
from uptally.sources.readers import CatalogSource, FileSource, JdbcSource
from uptally.sources.schemas import SchemaError, conform_to_schema


def test_conform_to_schema_normalizes_column_names_and_types(spark):
    raw_df = spark.sql(
        "SELECT '01.02.2013 09:05:00' AS CREATED, 7.0 AS ID, '8' AS IssueId, NULL AS AUTHOR, 0 AS x"
    )
    assert_same_rows(
        conform_to_schema(raw_df, "changegroup"),
        [(7, 8, None, parse_time("02-01 09:05"))],
    )


def test_timezone_aware_timestamp_is_read_as_utc(spark):
    raw_df = spark.sql("SELECT TIMESTAMP '2013-10-20 00:30:00.5Z' AS created")
    assert_same_rows(
        conform_to_schema(raw_df, "edits", "created timestamp_ntz"),
        [(parse_time("10-20 00:30:00.5"),)],
    )


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        ("1 AS id", "lacks the columns: username"),
        ("array(1) id, 'a' username", "userbase.id"),
    ],
)
def test_incompatible_schema_fails_fast(spark, columns, message):
    with pytest.raises(SchemaError, match=message):
        conform_to_schema(spark.sql(f"SELECT {columns}"), "userbase")


@pytest.mark.parametrize("value", ["'seven'", "7.5", "1e30"])
def test_cast_error_includes_column_name(spark, value):
    with pytest.raises(Exception, match="userbase.id cannot be converted"):
        conform_to_schema(
            spark.sql(f"SELECT {value} AS id, 'a' AS username"), "userbase"
        ).collect()


@pytest.mark.parametrize("kind", ["orc", "json", "csv"])
def test_reads_non_parquet_formats(spark, awkward, tmp_path, kind):
    source = FileSource(str(tmp_path), kind, {"header": "true"})
    edits = awkward["changegroup"].filter("author = 'Пётр'")
    edits.write.format(kind).options(**source.options).save(source.path("changegroup"))
    assert_same_rows(Inputs(spark, source)["changegroup"], edits)
    assert_same_rows(Inputs(spark, source).verified()["changegroup"], edits)


def test_predicate_pushdown_on_upcast_column(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    source = FileSource(str(tmp_path), verify=True)
    spark.sql("SELECT 7 AS id, 'ann' AS username").write.parquet(
        source.path("userbase")
    )
    accounts = Inputs(spark, source)["userbase"].filter("id >= 5L")
    assert "GreaterThanOrEqual(id,5)" in get_physical_plan(accounts)
    assert_same_rows(accounts, [(7, "ann")])


def test_catalog_source_maps_table_names(spark):
    spark.sql("SELECT 1 AS ID, 'ann' AS USERNAME").createOrReplaceGlobalTempView(
        "people"
    )
    inputs = Inputs(spark, CatalogSource("global_temp", {"userbase": "people"}))
    assert_same_rows(inputs["userbase"], [(1, "ann")])


def test_jdbc_source_uses_partitioned_reads(spark, awkward):
    load_calls = []

    class RecordingJdbcSource(JdbcSource):
        def _load(self, spark, **options):
            load_calls.append(options)
            return (
                spark.sql("SELECT 10, 90") if "query" in options else awkward["alerts"]
            )

    source = RecordingJdbcSource(
        "jdbc:example:made-up", names={"alerts": "sent"}, connections=4
    )
    assert Inputs(spark, source)["alerts"].columns == awkward["alerts"].columns
    assert load_calls == [
        {"query": "SELECT MIN(clock) AS low, MAX(clock) AS high FROM sent"},
        {
            "dbtable": "sent",
            "partitionColumn": "clock",
            "lowerBound": "10",
            "upperBound": "90",
            "numPartitions": "4",
        },
    ]


def test_rules_load_overrides_from_toml(tmp_path):
    path = tmp_path / "rules.toml"
    path.write_text(
        'late_fine = 100\ncutover = 2015-01-01\ndeadline_exempt = ["A-1"]\n'
    )
    expected = Rules(late_fine=100, cutover=date(2015, 1, 1), deadline_exempt=("A-1",))
    assert Rules.from_toml(str(path)) == expected


def test_payroll_is_unchanged_with_remapped_codes_and_matching_rules(
    make_inputs, awkward_dir, tmp_path
):
    site = generate_edge_case_tables(seed=1)
    offset = 5000
    code_columns = {
        "issues": ["issuetype", "priority", "resolution", "issuestatus", "project"],
        "issue_codes": ["code"],
        "customfieldvalue": ["customfield"],
        "sla_factor": ["priority_id"],
        "sla_owner": ["sla_type"],
    }
    for table, columns in code_columns.items():
        for row in site[table]:
            row.update(
                {name: row[name] + offset for name in columns if row[name] is not None}
            )
    for item in site["changeitem"]:
        item["newvalue"] = {"1": "5001", "5": "5005"}.get(
            item["newvalue"], item["newvalue"]
        )

    suffixes = ("_status", "_type", "_resolution", "_field", "_code", "_project")
    codes = {
        name: code + offset
        for name, code in asdict(Rules()).items()
        if name.endswith(suffixes)
    }
    payroll = publish_payroll(
        make_inputs(site).with_rules(**codes), str(tmp_path), "2014-07-15"
    )
    assert_matches_sql(payroll, awkward_dir, load_definition("person_monthly_payroll"))
