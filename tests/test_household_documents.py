"""Test household document processing against Python's JSON parser and the SQL portfolio review."""

import json

import pytest

from plumbline.plans.household_documents import review_household_documents
from plumbline.queries import portfolios, portfolios_sql
from plumbline.session import reliable_checkpoint
from plumbline.sources.warehouse import Warehouse
from tests.builders import AS_OF, day, write_tables
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    collect_rows,
    run_sql,
)
from tests.odd_tables import generate_edge_case_tables
from tests.plans import expect_crash_before_write

NUMERIC_TYPES = int, float


def get_typed_value(obj: dict | None, key: str, *allowed_types: type):
    value = (obj or {}).get(key)
    return value if type(value) in allowed_types else None


def parse_class_entries(obj: dict | None, key: str, value_field: str) -> list[dict]:
    mapping = get_typed_value(obj, key, dict) or {}
    return [
        {
            "asset_class": name,
            value_field: get_typed_value(mapping, name, *NUMERIC_TYPES),
        }
        for name in mapping
    ]


def reference_parse_documents(rows: list[dict]) -> tuple[dict, list[dict], list[dict]]:
    statuses, holdings, documents = {}, [], []
    for row in rows:
        try:
            sections = get_typed_value(
                {"all": json.loads(row["document"] or "")}, "all", dict
            )
        except ValueError:
            sections = None
        entries = (
            get_typed_value(
                get_typed_value(sections, "portfolio", dict), "holdings", list
            )
            or []
        )
        entries = [entry for entry in entries if type(entry) is dict]
        error_status = "unreadable" if sections is None else "no_holdings"
        statuses[row["portfolio_id"]] = "ok" if entries else error_status
        for entry in entries:
            string_fields = {
                name: get_typed_value(entry, name, str)
                for name in ("symbol", "asset_class")
            }
            numeric_fields = {
                name: get_typed_value(entry, name, *NUMERIC_TYPES)
                for name in ("quantity", "price")
            }
            holdings.append(
                {**row, "holding_id": len(holdings), **string_fields, **numeric_fields}
            )

        templates = get_typed_value(sections, "action_templates", dict)
        limit_keys = (
            "rebalance_threshold",
            "max_single_position",
            "monthly_contribution",
        )
        notes = [
            note
            for note in get_typed_value(templates, "notes", list) or []
            if type(note) is str
        ]
        scenarios = [
            {
                "scenario": name,
                "shocks": parse_class_entries(scenario, "shocks", "shock"),
            }
            for name, scenario in (
                get_typed_value(sections, "stress_tests", dict) or {}
            ).items()
            if type(scenario) is dict
        ]
        settings = {
            "policy_targets": parse_class_entries(
                sections, "policy_targets", "target_weight"
            ),
            "expected_returns": parse_class_entries(
                sections, "expected_returns", "annual_return"
            ),
            "stress_tests": scenarios,
            "action_templates": {"notes": notes}
            | {k: get_typed_value(templates, k, *NUMERIC_TYPES) for k in limit_keys},
        }
        documents.append(row | settings)
    return statuses, holdings, documents


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_document_review_matches_sql_review_of_parsed_tables(spark, tmp_path, tables):
    input_dir = (
        write_tables(tmp_path, **generate_edge_case_tables())
        if tables == "odd"
        else data_dir("sf0.1")
    )
    rows = run_sql(input_dir, "FROM household_documents").to_pylist()
    statuses, holdings, documents = reference_parse_documents(rows)
    parsed_dir = write_tables(
        tmp_path / "parsed", holdings=holdings, portfolios=documents
    )

    result_df = reliable_checkpoint(
        portfolios.household_documents_run(spark, input_dir)
    )
    assert_rows_equal(
        collect_rows(result_df, "portfolio_id", "status"), list(statuses.items())
    )
    assert set(
        collect_rows(result_df.filter("status != 'ok'"), *result_df.columns[4:])
    ) == {(None,) * 7}
    expected_sql = f"""
        SELECT review.*, message AS first_action FROM ({portfolios_sql.PORTFOLIO_REVIEW_RUN}) review
        LEFT JOIN (FROM ({portfolios_sql.ACTION_PLAN}) WHERE seq = 1) USING (portfolio_id)
    """
    assert_matches_sql(
        result_df.filter("status = 'ok'").drop("status"), parsed_dir, expected_sql
    )


def test_rerun_picks_up_changed_documents_and_preserves_other_dates(spark, tmp_path):
    def run_review(as_of, *documents: str) -> dict:
        rows = [
            {"portfolio_id": i, "document": document}
            for i, document in enumerate(documents)
        ]
        warehouse = Warehouse(spark, write_tables(tmp_path, household_documents=rows))
        return review_household_documents(warehouse, as_of, f"{tmp_path}/out")

    # Synthetic test data; one copy is deliberately truncated.
    portfolio = {"holdings": [{"price": 2}, 1, {}]}
    valid_json = json.dumps(
        {"policy_targets": {"z": 1, "a": "1"}, "portfolio": portfolio}
    )
    run_review(day("2025-12-30"), valid_json, valid_json)
    with expect_crash_before_write("statements/as_of"):
        run_review(AS_OF, valid_json, valid_json[:-1])
    tables = run_review(AS_OF, "{}", valid_json)
    quarantined = collect_rows(
        tables["quarantined_documents"], "portfolio_id", "document", "reason"
    )
    assert quarantined == [(0, "{}", "no_holdings")]
    assert collect_rows(tables["document_holdings"].orderBy("holding_id"), "price") == [
        (2,),
        (None,),
    ]
    assert tables["document_portfolios"].first().policy_targets == [
        ("z", 1),
        ("a", None),
    ]
    statements_df = spark.read.parquet(f"{tmp_path}/out/statements")
    assert sorted(collect_rows(statements_df, "portfolio_id")) == [(0,), (1,), (1,)]
