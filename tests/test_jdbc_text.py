"""What the database connectors send, checked without a database: options, read types,
DDL types and the SQL of the staged swaps."""

import duckdb

from keyfold.schema import DATABASE_SCHEMA, KEY_COLUMNS
from keyfold.sinks.jdbc import (
    CREATE_COLUMN_TYPES,
    create_column_types_option,
    replace_statements,
    upsert_statements,
)
from keyfold.sources.jdbc import JdbcConnection, custom_schema, quoted


def test_connection_options_come_from_the_caller():
    # Made-up connection settings for the test.
    conn = JdbcConnection("jdbc:test://db/x", user="u", password="p", driver="d.Driver", extra={"fetchsize": "5"})
    assert conn.options() == {"url": "jdbc:test://db/x", "user": "u", "password": "p", "driver": "d.Driver", "fetchsize": "5"}
    assert JdbcConnection("jdbc:test://db/x").options() == {"url": "jdbc:test://db/x"}
    hidden = JdbcConnection("jdbc:test://db/x", user="u", password="made-up-secret", extra={"token": "made-up-token"})
    assert "made-up" not in repr(hidden)


def test_custom_schema_parses_as_spark_ddl(spark):
    text = custom_schema(DATABASE_SCHEMA)
    parsed = spark.createDataFrame([], text).schema
    assert [(f.name, f.dataType) for f in parsed] == [(f.name, f.dataType) for f in DATABASE_SCHEMA]


def test_create_types_option_parses_as_spark_ddl(spark):
    option = create_column_types_option()
    columns = spark.sparkContext._jvm.org.apache.spark.sql.types.StructType.fromDDL(option).fieldNames()
    assert list(columns) == list(CREATE_COLUMN_TYPES)
    assert quoted('a"b') == '"a""b"'


def _run(statements, target_rows, staging_rows):
    con = duckdb.connect()
    con.execute('CREATE TABLE tgt ("k1" INT, "k2" INT, "v" VARCHAR)')
    con.execute('CREATE TABLE stg ("k1" INT, "k2" INT, "v" VARCHAR)')
    con.executemany("INSERT INTO tgt VALUES (?, ?, ?)", target_rows)
    con.executemany("INSERT INTO stg VALUES (?, ?, ?)", staging_rows)
    con.execute("BEGIN")
    for s in statements:
        con.execute(s)
    con.execute("COMMIT")
    return sorted(con.execute("SELECT * FROM tgt").fetchall(), key=str)


def test_swap_and_upsert_statements_do_what_they_say():
    target = [(1, 1, "a"), (1, None, "b"), (2, 2, "c"), (2, 2, "c2")]
    staging = [(1, None, "B"), (2, 2, "C"), (3, 3, "D")]
    cols = ["k1", "k2", "v"]
    assert _run(replace_statements("tgt", "stg", cols), target, staging) == sorted(staging, key=str)
    upserted = _run(upsert_statements("tgt", "stg", cols, ["k1", "k2"]), target, staging)
    assert upserted == sorted([(1, 1, "a"), (1, None, "B"), (2, 2, "C"), (3, 3, "D")], key=str)
    assert len(upsert_statements("T", "S", cols, KEY_COLUMNS)[0].split(" OR ")) == 6
