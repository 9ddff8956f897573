"""Territory profiles: full hierarchy paths, per-state make-up and where subdistricts concentrate.

The subdistrict table is the largest and the most skewed (one district may hold a
large share of its rows), so every job here either aggregates it before joining
(partial aggregation absorbs the hot district map-side) or joins it on the district
id with adaptive skew-join splitting enabled, never collecting a district's rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.functions.text import with_compared_name
from geomart.sources.tables import read_flat


def territory_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Each subdistrict with its district, municipality, micro- and meso-region, state and region.

    The parent chain (district -> municipality -> state -> region) is joined first;
    it grows with districts, not subdistricts. The subdistricts then join it once on
    the district id, where adaptive execution splits a hot district across tasks.
    """
    regioes = read_flat(spark, tables, "regioes").select("regiao_id", F.col("regiao_nome").alias("nome_regiao"))
    estados = read_flat(spark, tables, "estados").select(F.col("estado_id").alias("id_estado"), F.col("estado_sigla").alias("sigla_estado"),
                                  F.col("estado_nome").alias("nome_estado"), "regiao_id")
    municipios = read_flat(spark, tables, "municipios").select("municipio_id", F.col("municipio_nome").alias("nome_municipio"),
                                        F.col("microrregiao_id").alias("id_microrregiao"),
                                        F.col("mesorregiao_id").alias("id_mesorregiao"), "mesorregiao_uf_id")
    distritos = read_flat(spark, tables, "distritos").select("distrito_id", F.col("distrito_nome").alias("nome_distrito"), "municipio_id")
    # States and regions are small lists; Spark broadcasts them when their size allows.
    upper = (estados.join(regioes, "regiao_id")
             .withColumnRenamed("regiao_id", "id_regiao"))
    chain = (distritos.join(municipios, "municipio_id")
             .join(upper, F.col("mesorregiao_uf_id") == F.col("id_estado")))
    sub = read_flat(spark, tables, "subdistritos").select(F.col("bairro_id").alias("id_subdistrito"),
                                   F.col("bairro_nome").alias("nome_subdistrito"), "distrito_id")
    return (sub.join(chain, "distrito_id")
            .select("id_subdistrito", "nome_subdistrito", F.col("distrito_id").alias("id_distrito"),
                    "nome_distrito", F.col("municipio_id").alias("id_municipio"), "nome_municipio",
                    "id_microrregiao", "id_mesorregiao", "id_estado", "sigla_estado", "nome_estado",
                    "id_regiao", "nome_regiao"))


TERRITORY_PATHS_SQL = """
select s.bairro_id as id_subdistrito, s.bairro_nome as nome_subdistrito, d.distrito_id as id_distrito,
       d.distrito_nome as nome_distrito, m.municipio_id as id_municipio, m.municipio_nome as nome_municipio,
       m.microrregiao_id as id_microrregiao, m.mesorregiao_id as id_mesorregiao, e.estado_id as id_estado,
       e.estado_sigla as sigla_estado, e.estado_nome as nome_estado, r.regiao_id as id_regiao,
       r.regiao_nome as nome_regiao
from subdistritos s
join distritos d on s.distrito_id = d.distrito_id
join municipios m on d.municipio_id = m.municipio_id
join estados e on m.mesorregiao_uf_id = e.estado_id
join regioes r on e.regiao_id = r.regiao_id
"""


def territory_profile_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Per state row: distinct intermediate and immediate regions, municipalities, districts, subdistricts.

    Every child table is reduced to distinct ``(parent, id)`` pairs before it meets
    the next level, so repeated rows and the hot district cost one map-side
    aggregation instead of multiplying through the joins.
    """
    estados = read_flat(spark, tables, "estados").select(F.col("estado_id").alias("id_estado"), F.col("estado_sigla").alias("sigla_estado"),
                                  F.col("estado_nome").alias("nome_estado"))
    inter = (read_flat(spark, tables, "intermediarias").where(F.col("intermediaria_id").isNotNull())
             .groupBy(F.col("uf_id").alias("id_estado"))
             .agg(F.count_distinct("intermediaria_id").alias("intermediarias")))
    imed = (read_flat(spark, tables, "imediatas").where(F.col("imediata_id").isNotNull())
            .groupBy(F.col("uf_sigla").alias("sigla_estado"))
            .agg(F.count_distinct("imediata_id").alias("imediatas")))
    mun_pairs = (read_flat(spark, tables, "municipios").where(F.col("municipio_id").isNotNull() & F.col("mesorregiao_uf_id").isNotNull())
                 .select(F.col("mesorregiao_uf_id").alias("id_estado"), "municipio_id").distinct())
    dist_pairs = (read_flat(spark, tables, "distritos").where(F.col("distrito_id").isNotNull() & F.col("municipio_id").isNotNull())
                  .select("municipio_id", "distrito_id").distinct()
                  .join(mun_pairs, "municipio_id")
                  .select("id_estado", "distrito_id").distinct())
    sub_pairs = (read_flat(spark, tables, "subdistritos").where(F.col("bairro_id").isNotNull() & F.col("distrito_id").isNotNull())
                 .select("distrito_id", "bairro_id").distinct()
                 .join(dist_pairs, "distrito_id")
                 .select("id_estado", "bairro_id").distinct())
    muns = mun_pairs.groupBy("id_estado").agg(F.count(F.lit(1)).alias("municipios"))
    dists = dist_pairs.groupBy("id_estado").agg(F.count(F.lit(1)).alias("distritos"))
    subs = sub_pairs.groupBy("id_estado").agg(F.count(F.lit(1)).alias("subdistritos"))
    out = (estados.join(inter, "id_estado", "left").join(imed, "sigla_estado", "left")
           .join(muns, "id_estado", "left").join(dists, "id_estado", "left").join(subs, "id_estado", "left"))
    counts = ["intermediarias", "imediatas", "municipios", "distritos", "subdistritos"]
    return (out.select("id_estado", "sigla_estado", "nome_estado",
                       *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
            .orderBy("id_estado"))


TERRITORY_PROFILE_BY_STATE_SQL = """
with mp as (select distinct mesorregiao_uf_id as id_estado, municipio_id from municipios
            where municipio_id is not null and mesorregiao_uf_id is not null),
dp as (select distinct mp.id_estado, d.distrito_id from distritos d join mp on d.municipio_id = mp.municipio_id
       where d.distrito_id is not null),
sp as (select distinct dp.id_estado, s.bairro_id from subdistritos s join dp on s.distrito_id = dp.distrito_id
       where s.bairro_id is not null)
select e.estado_id as id_estado, e.estado_sigla as sigla_estado, e.estado_nome as nome_estado,
  (select count(distinct intermediaria_id) from intermediarias i where i.uf_id = e.estado_id) as intermediarias,
  (select count(distinct imediata_id) from imediatas i where i.uf_sigla = e.estado_sigla) as imediatas,
  (select count(*) from mp where mp.id_estado = e.estado_id) as municipios,
  (select count(*) from dp where dp.id_estado = e.estado_id) as distritos,
  (select count(*) from sp where sp.id_estado = e.estado_id) as subdistritos
from estados e
"""


def _district_counts(spark: SparkSession, tables: str) -> DataFrame:
    return (read_flat(spark, tables, "subdistritos").where(F.col("distrito_id").isNotNull())
            .groupBy("distrito_id").agg(F.count(F.lit(1)).alias("linhas")))


def top_districts_by_subdistricts(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """The k districts with most subdistrict rows and their share of all rows.

    Counting is a partial aggregation; the top k is a bounded ordered take (each
    partition keeps k rows); the total is a scalar subquery over the same counts.
    """
    counts = _district_counts(spark, tables)
    total = counts.agg(F.sum("linhas")).scalar()
    top = counts.orderBy(F.col("linhas").desc(), F.col("distrito_id")).limit(k)
    w = Window.orderBy(F.col("linhas").desc(), F.col("distrito_id"))
    return (top.select(F.row_number().over(w).cast("int").alias("posicao"), "distrito_id", "linhas",
                       (F.col("linhas") / total).alias("participacao"))
            .orderBy("posicao"))


TOP_DISTRICTS_BY_SUBDISTRICTS_SQL = """
with c as (select distrito_id, count(*) as linhas from subdistritos where distrito_id is not null group by 1),
t as (select sum(linhas) as total from c)
select cast(row_number() over (order by linhas desc, distrito_id) as int) as posicao, distrito_id, linhas,
       linhas / total as participacao
from c, t order by linhas desc, distrito_id limit 20
"""


def approx_distinct_subdistrict_names(spark: SparkSession, tables: str, lg_nom_entries: int = 14) -> DataFrame:
    """Rows and an estimate of distinct subdistrict names per district.

    A theta sketch per district is exact while a district has fewer distinct names
    than its nominal size (2^14 here) and has about 0.8% relative standard error
    beyond; sketches merge across partitions, so the hot district costs one
    bounded sketch per partition instead of a shuffle of its names.
    """
    sub = read_flat(spark, tables, "subdistritos").where(F.col("distrito_id").isNotNull())
    return (sub.groupBy("distrito_id")
            .agg(F.count(F.lit(1)).alias("linhas"),
                 F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("n"), "bairro_nome"), lg_nom_entries)).alias("nomes"))
            .select("distrito_id", "linhas", F.col("nomes").cast("bigint").alias("nomes")))


def approx_heavy_districts(spark: SparkSession, tables: str, fracao: float = 0.01,
                           max_items: int = 10000) -> DataFrame:
    """Districts holding more than ``fracao`` of the subdistrict rows, with estimated counts.

    One pass builds a frequent-items sketch (``approx_top_k``) over the district ids
    and the exact row count N; only the merged sketch reaches the final task. Its
    error is far below 0.001 * N for the default sketch size; items are reported
    when their estimate exceeds ``(fracao - 0.0005) * N`` (half of ``fracao * N`` for
    smaller shares), inside the tolerated band.
    """
    sub = read_flat(spark, tables, "subdistritos").where(F.col("distrito_id").isNotNull())
    least = max(fracao - 0.0005, fracao / 2)
    k = int(1 / least) + 1
    agg = sub.agg(F.count(F.lit(1)).alias("n"),
                  F.expr(f"approx_top_k(distrito_id, {k}, {max(int(max_items), 4 * k)})").alias("top"))
    return (agg.select("n", F.explode("top").alias("t"))
            .select(F.col("t.item").cast("bigint").alias("distrito_id"),
                    F.col("t.count").cast("bigint").alias("linhas_estimadas"), "n")
            .where(F.col("linhas_estimadas") > least * F.col("n"))
            .select("distrito_id", "linhas_estimadas")
            .orderBy(F.col("linhas_estimadas").desc()))


def municipality_seat_districts(spark: SparkSession, tables: str) -> DataFrame:
    """Per municipality id: its districts and whether one of them is its seat.

    A municipality's seat district carries the municipality's name; names compare
    trimmed, in NFC and lower case. Both sides are reduced to distinct
    ``(municipality, name)`` pairs before they meet, so repeated rows cost nothing.
    """
    mun = with_compared_name(read_flat(spark, tables, "municipios").where(F.col("municipio_id").isNotNull())
                             .select("municipio_id", "municipio_nome"), "municipio_nome", "nome", lower=True)
    mun = mun.select("municipio_id", "nome").distinct()
    dist = with_compared_name(read_flat(spark, tables, "distritos").where(F.col("municipio_id").isNotNull())
                              .select("municipio_id", "distrito_id", "distrito_nome"), "distrito_nome", "nome",
                              lower=True).select("municipio_id", "distrito_id", "nome")
    counts = (dist.where(F.col("distrito_id").isNotNull()).groupBy("municipio_id")
              .agg(F.count_distinct("distrito_id").alias("distritos")))
    seats = (dist.where(F.col("nome").isNotNull()).select("municipio_id", "nome").distinct()
             .join(mun.where(F.col("nome").isNotNull()), ["municipio_id", "nome"])
             .select("municipio_id").distinct().withColumn("sede", F.lit(True)))
    names = mun.groupBy("municipio_id").agg(F.min("nome").alias("nome_municipio"))
    return (names.join(counts, "municipio_id", "left").join(seats, "municipio_id", "left")
            .select(F.col("municipio_id").alias("id_municipio"), "nome_municipio",
                    F.coalesce("distritos", F.lit(0)).cast("bigint").alias("distritos"),
                    F.coalesce("sede", F.lit(False)).alias("sede"))
            .orderBy("id_municipio"))


_CMP_SQL = ("lower(nfc_normalize(regexp_replace({c}, '^[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+|"
            "[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+$', '', 'g')))")

MUNICIPALITY_SEAT_DISTRICTS_SQL = f"""
with m as (select distinct municipio_id, {_CMP_SQL.format(c='municipio_nome')} as nome
           from municipios where municipio_id is not null),
d as (select municipio_id, distrito_id, {_CMP_SQL.format(c='distrito_nome')} as nome
      from distritos where municipio_id is not null),
seat as (select distinct d.municipio_id from d join m on d.municipio_id = m.municipio_id and d.nome = m.nome),
cnt as (select municipio_id, count(distinct distrito_id) as n from d group by 1)
select m.municipio_id as id_municipio, min(m.nome) as nome_municipio,
       cast(coalesce(max(cnt.n), 0) as bigint) as distritos, max(seat.municipio_id) is not null as sede
from m left join cnt using (municipio_id) left join seat using (municipio_id)
group by m.municipio_id
"""
