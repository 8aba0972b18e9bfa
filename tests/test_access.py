"""Tests for row filters and column masks. All personal data is synthetic."""

from hashlib import sha256

import pyarrow as pa
import pytest

from ledgerlake import cli
from ledgerlake.operators.access import AccessPolicy, acting_as, visible_totals
from ledgerlake.tables.warehouse import SILVER, Warehouse
from tests.helpers import assert_rows

SSN = "900-00-1234"
PEOPLE = [(1, "qa ", SSN), (2, "QB", SSN), (3, None, None)]


@pytest.fixture
def grants(frame):
    return frame(
        "principal string, role_name string, state string",
        ("chief", "analyst", "QA"),
        ("chief", "compliance", " * "),
        ("desk", "support", " qa"),
        ("desk", "analyst", "QA"),
        ("stats", "analyst", "QB"),
        ("guest", "Support", None),
    )


@pytest.fixture
def warehouse(spark, frame, grants) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.table(SILVER, "grants").append(grants)
    warehouse.table(SILVER, "people").append(
        frame("id int, state string, ssn string", *PEOPLE)
    )
    warehouse.protect(
        SILVER, "people", AccessPolicy("silver.grants", "state", {"ssn": "ssn"})
    )
    return warehouse


def query_as_principal(
    warehouse: Warehouse, principal: str, condition: str = "true"
) -> pa.Table:
    session = warehouse.spark.newSession()
    table_name = warehouse.sql_name(SILVER, "people")
    with acting_as(session, principal):
        return session.sql(f"SELECT * FROM {table_name} WHERE {condition}").toArrow()


def test_applies_row_filters_and_masks_per_principal(warehouse):
    assert_rows(query_as_principal(warehouse, "chief"), *PEOPLE)
    assert_rows(
        query_as_principal(warehouse, "stats"),
        (2, "QB", sha256(SSN.encode()).hexdigest()),
    )
    assert_rows(query_as_principal(warehouse, "guest"))
    assert_rows(query_as_principal(warehouse, "CHIEF"))
    assert_rows(query_as_principal(warehouse, "desk"), (1, "qa ", "XXX-XX-1234"))
    assert_rows(query_as_principal(warehouse, "desk", f"ssn = '{SSN}'"))
    assert_rows(warehouse.read(SILVER, "people"), *PEOPLE)


def test_policy_persists_across_writes_restores_and_catalog_prefixes(
    spark, frame, warehouse, capsys
):
    grants_table = warehouse.table(SILVER, "grants")
    user_grant_df = frame(
        grants_table.read().schema.toDDL(),
        (spark.sparkContext.sparkUser(), "trainee", "QB"),
    )
    grants_table.replace(user_grant_df)
    warehouse.publish(SILVER, "grants")
    assert_rows(query_as_principal(warehouse, "chief"))

    warehouse.table(SILVER, "people").restore(0)
    new_prefix_args = [
        "--warehouse",
        warehouse.root,
        "--prefix",
        f"new_{warehouse.prefix}",
    ]
    statement = f"SELECT concat_ws('/', *) FROM new_{warehouse.prefix}silver.people"
    assert cli.main(["sql", *new_prefix_args, statement]) == 0
    output = capsys.readouterr().out
    assert "2/QB " in output and "1/qa" not in output and SSN not in output


def test_rejects_policy_with_unknown_column(warehouse):
    with pytest.raises(ValueError, match="sns"):
        warehouse.protect(
            SILVER, "people", AccessPolicy("silver.grants", masks={"sns": "ssn"})
        )


def test_overlapping_grants_count_rows_once(frame, grants):
    state_counts_df = frame(
        "state string, rows int", ("QA", 1), ("QB", 10), (None, 100), ("*", 1000)
    )
    expected = [("chief", 1111), ("desk", 1), ("stats", 10), ("guest", None)]
    assert_rows(visible_totals(state_counts_df, grants), *expected)
