"""JSON sources and sinks and the reshaping operators, on rows built here."""

import os
import tempfile

from pyspark.sql import functions as F

from geomart.operators.reshape import explode_nested, flatten_struct, union_batches, unpivot_years
from geomart.plans.entities import entity
from geomart.sources.files import read_nested_dump, read_records, write_records


def test_records_round_trip_keeps_accents_and_nulls(spark):
    df = spark.createDataFrame([(1, "São Tomé", None), (2, None, "Ñandú")], "id long, a string, b string")
    path = os.path.join(tempfile.mkdtemp(prefix="rec-", dir="/tmp"), "t")
    write_records(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path)
                   if f.endswith(".json"))
    assert '"b":null' in text and "São Tomé" in text
    assert sorted(read_records(spark, path, df.schema).collect()) == sorted(df.collect())


def test_indented_dump_flattens_to_landing_columns(spark):
    folder = tempfile.mkdtemp(prefix="dump-", dir="/tmp")
    # Made up for the test: an indented API dump of two immediate regions, one without its parent.
    with open(os.path.join(folder, "imediatas.json"), "w", encoding="utf-8") as fh:
        fh.write("""[
  {"id": 110001, "nome": "Jaú",
   "regiao-intermediaria": {"id": 1101, "nome": "X", "UF": {"id": 11, "sigla": "AQ", "nome": "Aquirá"}}},
  {"id": 110002, "nome": "Ipê", "regiao-intermediaria": null}
]""")
    rows = read_nested_dump(spark, folder, "imediatas").collect()
    assert [tuple(r) for r in rows] == [(110001, "Jaú", 1101, "AQ", "Aquirá"), (110002, "Ipê", None, None, None)]
    assert rows[0].__fields__ == entity("imediatas").column_names


def test_flatten_explode_union_unpivot(spark):
    df = spark.createDataFrame([(1, (2, (3, "x")))], "k int, a struct<b:int, c:struct<d:int, e:string>>")
    assert flatten_struct(df, "a").columns == ["k", "a.b", "a.c.d", "a.c.e"]
    nested = spark.createDataFrame([(1, [([10, 11],), ([],), (None,)])], "k int, r array<struct<s:array<int>>>")
    assert sorted(r.item for r in explode_nested(nested, "r", "s").collect()) == [10, 11]
    u = union_batches(spark.createDataFrame([(1, "a")], "x int, y string"), spark.createDataFrame([(2,)], "x int"))
    assert sorted(tuple(r) for r in u.collect()) == [(1, "a"), (2, None)]
    wide = spark.createDataFrame([("1", "5", None)], "id string, serie_2014 string, serie_2015 string")
    assert [tuple(r) for r in unpivot_years(wide, ["id"], [2014, 2015]).collect()] == [("1", 2014, "5")]
    assert unpivot_years(wide, ["id"], [2014, 2015]).where(F.col("ano") == 2015).count() == 0
