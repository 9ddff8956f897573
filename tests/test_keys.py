"""Key tables in buckets: the same violations as plain SQL, and no shuffle once they are stored."""

from geomart.plans.keys import KEY_VIOLATIONS_SQL, KeyTables, key_violations
from geomart.plans.models import Marts
from geomart.sources.bucketed import BucketedStore
from tests.conftest import data_dir
from tests.oracle import assert_same


def test_violations_equal_reference_sql(spark, sf001, scratch):
    assert_same(key_violations(spark, sf001, scratch), sf001, KEY_VIOLATIONS_SQL)


def test_violations_equal_reference_sql_on_odd_rows(spark, scratch):
    odd = data_dir("odd")
    keys = KeyTables(spark, scratch)
    marts = Marts(spark, odd)
    keys.build(marts)
    assert keys.repeated("dim_estado", "id_estado").count() == (
        marts.model("dim_estado").where("id_estado is not null").groupBy("id_estado").count().where("count > 1").count())


def test_stored_key_tables_are_joined_without_a_shuffle(spark, sf001, scratch):
    keys = KeyTables(spark, scratch)
    keys.build(Marts(spark, sf001))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        plan = keys.violations()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_a_session_that_never_saw_the_table_reads_it_in_its_buckets(spark, scratch):
    store = BucketedStore(spark, scratch, buckets=3)
    assert not store.exists("pairs")
    path = store.write("pairs", spark.createDataFrame([(1, "a"), (2, None), (None, "c")], "valor long, nome string"))
    spark.sql(f"drop table {store._declared_name('pairs', path)}")
    again = BucketedStore(spark, scratch).read("pairs")
    assert sorted(map(tuple, again.collect()), key=str) == [(1, "a"), (2, None), (None, "c")]
    assert "Exchange" not in again.groupBy("valor").count()._jdf.queryExecution().executedPlan().toString()


def test_a_second_load_replaces_the_first(spark, scratch):
    store = BucketedStore(spark, scratch, buckets=2)
    for rows in ([(1, 1), (2, 1)], [(3, 1)]):
        store.write("t", spark.createDataFrame(rows, "valor long, linhas long"))
    assert [r.valor for r in store.read("t").collect()] == [3]
