"""Loading a database over JDBC, with Spark's own tables standing in for the database: they run
the statements that the store sends, and one write task inserts its rows twice."""

import pytest
from pyspark.sql import functions as F

from lakeferry.functions.naming import qualified
from lakeferry.operators.schema import create_statement, estate_catalog_rows, target_ddl
from lakeferry.plans.load import target_create
from lakeferry.sources.estate import Estate
from lakeferry.sources.stores import LOAD_ROW, JdbcSource, JdbcStore

SPACE = "database_target_test"


class StandIn(JdbcStore):
    def __init__(self, spark):
        super().__init__(spark, "jdbc:none:", {})
        self.statements = []
        self.lost = False

    def query(self, sql):
        return self.spark.sql(sql)

    def execute(self, *statements):
        for statement in statements:
            self.statements.append(statement)
            if " SWAP WITH " in statement:
                table, other = statement.removeprefix("ALTER TABLE ").split(" SWAP WITH ")
                for old, new in ((table, f"`{SPACE}`.`aside`"), (f"`{SPACE}`.{other}", table), (f"`{SPACE}`.`aside`", f"`{SPACE}`.{other}")):
                    self.spark.sql(f"ALTER TABLE {old} RENAME TO {new}")
            elif "ENGINE=OLAP" not in statement:
                self.spark.sql(statement)

    def write_rows(self, df, namespace, table, batch_size):
        again = df.where(F.col(LOAD_ROW) % 2 == 0)
        rows = df.where(F.col(LOAD_ROW) > 0) if self.lost else df.unionByName(again)
        rows.write.saveAsTable(qualified(namespace, table))


@pytest.fixture
def store(spark):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {SPACE}")
    spark.sql(f"CREATE OR REPLACE TEMP VIEW seed AS SELECT 1L AS id, 'old' AS `odd name`")
    spark.sql(f"DROP TABLE IF EXISTS {SPACE}.goods")
    spark.table("seed").write.saveAsTable(f"{SPACE}.goods")
    return StandIn(spark)


def rows(store):
    return sorted(map(tuple, store.read(SPACE, "goods").collect()))


def fresh(spark, n=40):
    return spark.range(n).select("id", F.lit("new").alias("odd name"))


def test_a_repeated_task_adds_no_row_twice(spark, store):
    store.append(fresh(spark), SPACE, "goods", writers=3)
    assert rows(store) == sorted([(1, "old"), *[(k, "new") for k in range(40)]])
    assert [r["tableName"] for r in spark.sql(f"SHOW TABLES IN {SPACE}").collect() if r["tableName"].startswith("goods")] == ["goods"]


def test_a_replaced_table_has_the_new_rows_only(spark, store):
    store.overwrite(fresh(spark, 5), SPACE, "goods")
    assert rows(store) == [(k, "new") for k in range(5)]
    store.overwrite(fresh(spark, 0), SPACE, "goods")
    assert rows(store) == []


def test_a_failed_load_leaves_the_old_rows(spark, store):
    store.lost = True
    for load in (store.append, store.overwrite):
        with pytest.raises(RuntimeError, match="rows arrived"):
            load(fresh(spark), SPACE, "goods")
        assert rows(store) == [(1, "old")]


def test_tables_are_created_by_the_generated_statement(spark, sf001, store):
    e = Estate(spark, sf001)
    columns = estate_catalog_rows(e.src_columns)
    made = [r for r in target_ddl(e.src_objects, e.src_columns).collect() if r["ddl"] is not None]
    for r in made:
        space = f"{r['table_catalog']}_{r['table_schema']}".lower()
        assert create_statement(space, r["table_name"], columns[r["table_catalog"], r["table_schema"], r["table_name"]]) == r["ddl"]
    r = made[0]
    target_create(store, "space", r["table_name"], columns[r["table_catalog"], r["table_schema"], r["table_name"]])
    assert store.statements == ["CREATE DATABASE IF NOT EXISTS `space`", r["ddl"].replace(f"`{r['table_catalog']}_{r['table_schema']}`.".lower(), "`space`.", 1)]


def test_many_ranges_share_few_connections(spark, monkeypatch):
    """Every partition of the stand-in is one range."""
    monkeypatch.setattr(JdbcSource, "ranges", lambda self, options, predicates: spark.range(0, 20_000, 1, len(predicates)))
    df = JdbcSource(spark, "jdbc:none:", {}, connections=50).read("a", "b", "c", [f"id = {k}" for k in range(10_000)])
    assert df.select(F.spark_partition_id()).distinct().count() == 50
    assert df.distinct().count() == df.count() == 20_000
