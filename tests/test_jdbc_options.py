"""JDBC source and target settings (no database is contacted): identifiers are
escaped, fetch and batch sizes and isolation follow the load rules."""

from lakeferry.sources.stores import JdbcSource, JdbcStore, range_predicates


def test_source_options_and_quoting(spark):
    # made-up connection settings, for the test only
    src = JdbcSource(spark, "jdbc:sqlserver://db.invalid:1433", {"user": "u", "password": "p"})
    opts = src.options("Core", "dbo", "Odd]Name")
    assert opts["dbtable"] == "[Core].[dbo].[Odd]]Name]"
    assert opts["fetchsize"] == "50000" and opts["preferTimestampNTZ"] == "true"
    assert opts["user"] == "u"


def test_store_names_are_back_quoted(spark):
    store = JdbcStore(spark, "jdbc:mysql://db.invalid:9030", {})
    assert store.name("core_dbo", "Ledger`Lines") == "`core_dbo`.`Ledger``Lines`"
    assert store.batch_size == 500_000


def test_split_predicates_are_sql(spark):
    preds = range_predicates("Line Id", [10, 20], JdbcSource(None, "", {}).quote)
    assert preds == [
        "[Line Id] < 10 OR [Line Id] IS NULL",
        "[Line Id] >= 10 AND [Line Id] < 20",
        "[Line Id] >= 20",
    ]


def test_catalog_queries_give_the_metadata_shapes(spark, sf001):
    """Each catalog query names every column the metadata table of that name has."""
    import re

    for name, query in JdbcSource.CATALOG_QUERIES.items():
        aliases = {a.lower() for a in re.findall(r"AS (\w+)", query)} | {
            w.lower() for w in re.findall(r"\b(partition_id|index_id|partition_number|rows|schema_id|create_date|modify_date)\b", query)
        }
        cols = set(spark.read.parquet(f"{sf001}/{name}.parquet").columns)
        assert cols <= aliases, (name, cols - aliases)
    target_cols = set(spark.read.parquet(f"{sf001}/target_tables.parquet").columns)
    assert target_cols <= set(re.findall(r"\w+", JdbcStore.TABLES_QUERY))
