"""Tests for database-to-database loads, using the embedded Derby engine bundled with Spark."""

from uuid import uuid4

import pytest
from hydrostar.plans.warehouse import expected_sql as sql
from hydrostar.sources import schema
from hydrostar.sources.jdbc import Database


def make_database(**settings):
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    return Database(url, connections=2, text_type="CLOB", **settings)


def test_ddl_includes_constraints_and_repr_hides_password():
    # The URL and password are dummy values.
    database = Database(
        "jdbc:postgresql://db.example/dw", {"password": "not-a-real-one"}
    )
    statement = database.create_statement(schema.FACT_FAULT)
    assert '"fault_type" VARCHAR(100),' in statement
    assert 'FOREIGN KEY ("date_id") REFERENCES dim_date' in statement
    assert "not-a-real-one" not in repr(database)
