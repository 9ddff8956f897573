"""Key tables: how many rows of a model hold each value of a key column, stored in buckets of the value.

Uniqueness and foreign keys are questions about key values alone. One stored key table
per tested column answers all of them: as a parent it says which values exist, as a
child how many rows hold each. The rows are counted before they are shuffled, so a
value that a third of all rows hold is one row here, and all later tests join bucket
with bucket, without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.operators.constraints import key_counts
from geomart.plans.checks import HIERARCHY_EDGES, UNIQUE_TESTS
from geomart.plans.models import MARTS_SQL, Marts
from geomart.session import concurrently
from geomart.sources.bucketed import BucketedStore
from geomart.streaming.common import run_folder


class KeyTables:
    """The stored key tables of the marts' ids and parent references."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.store = BucketedStore(spark, root, buckets)

    def build(self, marts: Marts) -> None:
        """Store the key table of every tested column, replacing earlier ones."""
        tested = {*UNIQUE_TESTS, *((c, col) for c, col, _, _ in HIERARCHY_EDGES), *((p, col) for _, _, p, col in HIERARCHY_EDGES)}

        def one(test):
            model, column = test
            rows = key_counts(marts.model(model).select(F.col(column).cast("bigint")), column)  # keys of one type meet unshuffled
            self.store.write(f"{model}_{column}", rows, "valor")

        concurrently(one, sorted(tested))

    def rows(self, model: str, column: str) -> DataFrame:
        """``(valor, linhas)`` of one column, the null value included."""
        return self.store.read(f"{model}_{column}").where(F.col("valor").isNotNull())

    def repeated(self, model: str, column: str) -> DataFrame:
        return self._named(self.rows(model, column).where("linhas > 1"), model, column, "unique")

    def orphans(self, child: str, column: str, parent: str, parent_column: str) -> DataFrame:
        lost = self.rows(child, column).join(self.rows(parent, parent_column), "valor", "left_anti")
        return self._named(lost, child, column, "relationships")

    def _named(self, rows: DataFrame, model: str, column: str, test: str) -> DataFrame:
        return rows.select(F.lit(model).alias("modelo"), F.lit(column).alias("coluna"), F.lit(test).alias("teste"), "valor", "linhas")

    def violations(self) -> DataFrame:
        """Every key value that breaks a uniqueness test or one of the seven parent references."""
        return reduce(DataFrame.unionByName, [self.repeated(*t) for t in UNIQUE_TESTS] + [self.orphans(*e) for e in HIERARCHY_EDGES])


def key_violations(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Store the key tables of the marts, then list all key values that break a test, with the rows that hold them."""
    keys = KeyTables(spark, root or run_folder(spark, "chaves"))
    keys.build(Marts(spark, tables))
    return keys.violations()


KEY_VIOLATIONS_SQL = MARTS_SQL + "\n" + "\nunion all\n".join(
    [f"select '{model}' as modelo, '{col}' as coluna, 'unique' as teste, {col} as valor, count(*) as linhas "
     f"from {model} where {col} is not null group by {col} having count(*) > 1" for model, col in UNIQUE_TESTS]
    + [f"select '{child}', '{col}', 'relationships', {col}, count(*) from {child} "
       f"where {col} is not null and {col} not in (select {pcol} from {parent} where {pcol} is not null) group by {col}"
       for child, col, parent, pcol in HIERARCHY_EDGES])
