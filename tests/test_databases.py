"""Live-database sources: URL translation and catalog assembly from made-up
information-schema rows (no database is contacted)."""

import pytest

from tablecairn.operators.catalog import catalog_foreign_keys
from tablecairn.sources.databases import assemble_catalog, connection

URL_CASES = [
    ("postgresql+psycopg2://reader:s%40cret@db.example:6543/shop",
     "jdbc:postgresql://db.example:6543/shop", {"user": "reader", "password": "s@cret"}, "public"),
    ("postgres://db.example/shop", "jdbc:postgresql://db.example:5432/shop", {}, "public"),
    ("mysql+pymysql://etl@db.example/sales", "jdbc:mysql://db.example:3306/sales", {"user": "etl"}, "sales"),
    ("mssql+pyodbc://analyst@db.example:1433/reports", "jdbc:sqlserver://db.example:1433;databaseName=reports",
     {"user": "analyst"}, "dbo"),
    ("sqlite:////var/data/app.db", "jdbc:sqlite:/var/data/app.db", {}, None),
    (" sqlite:///app.db ", "jdbc:sqlite:app.db", {}, None),
]


@pytest.mark.parametrize("url,jdbc,credentials,schema", URL_CASES)
def test_connection(url, jdbc, credentials, schema):
    conn = connection(url)
    assert conn.url == jdbc
    assert {k: v for k, v in conn.properties.items() if k != "driver"} == credentials
    assert conn.properties["driver"]
    assert conn.default_schema == schema


def test_unknown_dialect_is_refused():
    with pytest.raises(ValueError):
        connection("parquet:///warehouse/shared")


COLUMNS = "table_schema string, table_name string, column_name string, ordinal_position int, " \
          "data_type string, is_nullable string, column_default string"
TABLE_CONSTRAINTS = "constraint_schema string, constraint_name string, table_schema string, table_name string, " \
                    "constraint_type string"
KEY_COLUMN_USAGE = "constraint_schema string, constraint_name string, table_schema string, table_name string, " \
                   "column_name string, ordinal_position int, position_in_unique_constraint int"
REFERENTIAL = "constraint_schema string, constraint_name string, unique_constraint_schema string, " \
              "unique_constraint_name string"


def _views(spark, mysql=False):
    """Made-up information-schema rows for a small shop database, plus one
    table in another schema that must be left out."""
    pk = (lambda t: "PRIMARY") if mysql else (lambda t: f"{t}_pk")
    columns = [("s", "region", "code", 1, "varchar", "NO", None), ("s", "region", "year", 2, "int", "NO", None),
               ("s", "shop", "id", 1, "int", "NO", None), ("s", "shop", "region_code", 2, "varchar", "YES", None),
               ("s", "shop", "region_year", 3, "int", "YES", "2020"), ("s", "shop", "name", 4, "text", "YES", None),
               ("other", "secret", "id", 1, "int", "NO", None)]
    constraints = [("s", pk("region"), "s", "region", "PRIMARY KEY"), ("s", pk("shop"), "s", "shop", "PRIMARY KEY"),
                   ("s", "shop_name_uq", "s", "shop", "UNIQUE"), ("s", "shop_region_fk", "s", "shop", "FOREIGN KEY"),
                   ("other", pk("secret"), "other", "secret", "PRIMARY KEY")]
    usage = [("s", pk("region"), "s", "region", "code", 1, None), ("s", pk("region"), "s", "region", "year", 2, None),
             ("s", pk("shop"), "s", "shop", "id", 1, None), ("s", "shop_name_uq", "s", "shop", "name", 1, None),
             # the key lists year second in the table but the foreign key names it first
             ("s", "shop_region_fk", "s", "shop", "region_year", 1, 2),
             ("s", "shop_region_fk", "s", "shop", "region_code", 2, 1),
             ("other", pk("secret"), "other", "secret", "id", 1, None)]
    referential = [("s", "shop_region_fk", "s", pk("region")) + (("region",) if mysql else ())]
    schema = REFERENTIAL + (", referenced_table_name string" if mysql else "")
    return (spark.createDataFrame(columns, COLUMNS), spark.createDataFrame(constraints, TABLE_CONSTRAINTS),
            spark.createDataFrame(usage, KEY_COLUMN_USAGE), spark.createDataFrame(referential, schema))


@pytest.mark.parametrize("mysql", [False, True])
def test_catalog_from_information_schema(spark, mysql):
    raw = assemble_catalog(7, "s", *_views(spark, mysql))
    cols = {(r.table_name, r.ordinal): (r.column_name, r.data_type, r.nullable, r.default_value)
            for r in raw["raw_catalog_columns"].collect()}
    assert cols == {("region", 1): ("code", "varchar", False, None), ("region", 2): ("year", "int", False, None),
                    ("shop", 1): ("id", "int", False, None), ("shop", 2): ("region_code", "varchar", True, None),
                    ("shop", 3): ("region_year", "int", True, "2020"), ("shop", 4): ("name", "text", True, None)}
    keys = {(r.table_name, r.kind): (r.from_columns, r.to_table, r.to_columns)
            for r in raw["raw_catalog_constraints"].collect()}
    assert keys == {("region", "PRIMARY KEY"): (["code", "year"], None, None),
                    ("shop", "PRIMARY KEY"): (["id"], None, None),
                    ("shop", "UNIQUE"): (["name"], None, None),
                    ("shop", "FOREIGN KEY"): (["region_year", "region_code"], "region", ["year", "code"])}
    edges = {(r.key_seq, r.from_column, r.to_table, r.to_column)
             for r in catalog_foreign_keys(raw["raw_catalog_constraints"]).collect()}
    assert edges == {(1, "region_year", "region", "year"), (2, "region_code", "region", "code")}
