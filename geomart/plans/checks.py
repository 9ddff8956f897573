"""Warehouse tests and data profiling: the 47 declared constraints, orphan keys,
conflicting hierarchy rows, text defects, namesakes and landing duplicates."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.text import maybe_not_nfc, nfc, trim_ws, with_compared_name
from geomart.operators.constraints import duplicate_keys, null_counts, orphan_summary, orphan_values
from geomart.operators.quality import duplicate_stats, gate_report
from geomart.plans.entities import ENTITIES
from geomart.plans.models import MARTS_SQL, Marts
from geomart.session import concurrently
from geomart.sources.tables import read_flat

# The eight models with a not-null test on every column.
NOT_NULL_MODELS = ("dim_regiao", "dim_estado", "dim_intermediaria", "dim_imediata", "dim_municipio",
                   "dim_distrito", "dim_subdistrito", "fato_populacao")

# Declared uniqueness tests: (model, column).
UNIQUE_TESTS = (("dim_regiao", "id_regiao"), ("dim_estado", "id_estado"),
                ("dim_intermediaria", "id_intermediaria"), ("dim_imediata", "id_imediata"),
                ("dim_municipio", "id_municipio"))

# Declared foreign keys: (child model, column, parent model, parent column).
RELATIONSHIP_TESTS = (("dim_estado", "id_regiao", "dim_regiao", "id_regiao"),
                      ("dim_imediata", "id_intermediaria", "dim_intermediaria", "id_intermediaria"),
                      ("dim_distrito", "id_municipio", "dim_municipio", "id_municipio"),
                      ("dim_subdistrito", "id_distrito", "dim_distrito", "id_distrito"))

# Every parent edge of the snowflake, declared or not, the fact's state key included.
HIERARCHY_EDGES = (("dim_estado", "id_regiao", "dim_regiao", "id_regiao"),
                   ("dim_intermediaria", "id_uf", "dim_estado", "id_estado"),
                   ("dim_imediata", "id_intermediaria", "dim_intermediaria", "id_intermediaria"),
                   ("dim_municipio", "id_uf", "dim_estado", "id_estado"),
                   ("dim_distrito", "id_municipio", "dim_municipio", "id_municipio"),
                   ("dim_subdistrito", "id_distrito", "dim_distrito", "id_distrito"),
                   ("fato_populacao", "id_estado", "dim_estado", "id_estado"))


def _union(frames):
    return reduce(DataFrame.unionByName, frames)


def check_not_null(spark: SparkSession, tables: str) -> DataFrame:
    """Null count of every column of the seven dimensions and the state fact (38 tests)."""
    m = Marts(spark, tables)
    out = _union([null_counts(m.model(name), name) for name in NOT_NULL_MODELS])
    return out.withColumn("aprovado", F.col("nulos") == 0)


def check_unique(spark: SparkSession, tables: str) -> DataFrame:
    """Id values held by more than one row, for the five declared uniqueness tests."""
    m = Marts(spark, tables)
    return _union([duplicate_keys(m.model(model), model, col) for model, col in UNIQUE_TESTS])


def check_relationships(spark: SparkSession, tables: str) -> DataFrame:
    """Child key values with no parent row, for the four declared foreign keys."""
    m = Marts(spark, tables)
    return _union([orphan_values(m.model(c), col, m.model(p), pcol, c) for c, col, p, pcol in RELATIONSHIP_TESTS])


def constraint_tests(model_rows: Callable[[str], DataFrame]) -> DataFrame:
    """All 47 declared tests over the marts that ``model_rows`` gives by name, with their violation counts."""
    nn = _union([null_counts(model_rows(name), name) for name in NOT_NULL_MODELS]).select(
        "modelo", "coluna", F.lit("not_null").alias("teste"), F.col("nulos").alias("violacoes"))
    un = [duplicate_keys(model_rows(model), model, col).agg(F.count(F.lit(1)).alias("violacoes"))
          .select(F.lit(model).alias("modelo"), F.lit(col).alias("coluna"), F.lit("unique").alias("teste"),
                  "violacoes")
          for model, col in UNIQUE_TESTS]
    rel = [orphan_values(model_rows(c), col, model_rows(p), pcol, c)
           .agg(F.coalesce(F.sum("linhas"), F.lit(0)).alias("violacoes"))
           .select(F.lit(c).alias("modelo"), F.lit(col).alias("coluna"), F.lit("relationships").alias("teste"),
                   "violacoes")
           for c, col, p, pcol in RELATIONSHIP_TESTS]
    out = _union([nn, *un, *rel]).withColumn("violacoes", F.col("violacoes").cast("bigint"))
    return out.withColumn("aprovado", F.col("violacoes") == 0)


def test_warehouse(spark: SparkSession, tables: str) -> DataFrame:
    """All 47 declared tests with their violation counts: 38 not-null, 5 unique, 4 foreign keys."""
    return constraint_tests(Marts(spark, tables).model)


def orphan_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Dangling and null parent references on all seven hierarchy edges."""
    m = Marts(spark, tables)
    return _union([orphan_summary(m.model(c), col, m.model(p), pcol)
                   .select(F.lit(c).alias("filho"), F.lit(col).alias("coluna"), F.lit(p).alias("pai"), "*")
                   for c, col, p, pcol in HIERARCHY_EDGES])


CHECK_NOT_NULL_SQL = MARTS_SQL + "\n" + "\nunion all\n".join(
    f"select '{model}' as modelo, '{col}' as coluna, count(*) filter (where {col} is null) as nulos, "
    f"count(*) filter (where {col} is null) = 0 as aprovado from {model}"
    for model, cols in (
        ("dim_regiao", ("id_regiao", "sigla_regiao", "nome_regiao")),
        ("dim_estado", ("id_estado", "sigla_estado", "nome_estado", "id_regiao")),
        ("dim_intermediaria", ("id_intermediaria", "nome_intermediaria", "id_uf", "sigla_uf")),
        ("dim_imediata", ("id_imediata", "nome_imediata", "id_intermediaria", "sigla_uf", "nome_uf")),
        ("dim_municipio", ("id_municipio", "nome_municipio", "id_microrregiao", "nome_microrregiao",
                           "id_mesorregiao", "nome_mesorregiao", "id_uf", "sigla_uf", "nome_uf")),
        ("dim_distrito", ("id_distrito", "nome_distrito", "id_municipio", "nome_uf")),
        ("dim_subdistrito", ("id_subdistrito", "nome_subdistrito", "id_distrito", "nome_municipio")),
        ("fato_populacao", ("id_estado", "nome_estado", "nivel_estado", "ano", "populacao")))
    for col in cols)

CHECK_UNIQUE_SQL = MARTS_SQL + "\n" + "\nunion all\n".join(
    f"select '{model}' as modelo, '{col}' as coluna, {col} as valor, count(*) as ocorrencias "
    f"from {model} where {col} is not null group by {col} having count(*) > 1"
    for model, col in UNIQUE_TESTS)

CHECK_RELATIONSHIPS_SQL = MARTS_SQL + "\n" + "\nunion all\n".join(
    f"select '{c}' as modelo, '{col}' as coluna, {col} as valor, count(*) as linhas from {c} "
    f"where {col} is not null and {col} not in (select {pcol} from {p} where {pcol} is not null) group by {col}"
    for c, col, p, pcol in RELATIONSHIP_TESTS)

ORPHAN_KEYS_SQL = MARTS_SQL + "\n" + "\nunion all\n".join(
    f"select '{c}' as filho, '{col}' as coluna, '{p}' as pai, "
    f"count(*) filter (where {col} is not null and {col} not in (select {pcol} from {p} where {pcol} is not null)) "
    f"as linhas_orfas, "
    f"count(distinct {col}) filter (where {col} is not null and {col} not in "
    f"(select {pcol} from {p} where {pcol} is not null)) as valores_orfos, "
    f"count(*) filter (where {col} is null) as linhas_nulas from {c}"
    for c, col, p, pcol in HIERARCHY_EDGES)


# --- landed hierarchy consistency ----------------------------------------------------------

# Functional dependencies the landed tables should honour: (table, key, dependents).
DEPENDENCIES = (("intermediarias", "intermediaria_id", ("intermediaria_nome", "uf_id")),
                ("imediatas", "imediata_id", ("imediata_nome", "regiao_intermediaria_id")),
                ("municipios", "municipio_id", ("municipio_nome", "microrregiao_id")),
                ("municipios", "microrregiao_id", ("microrregiao_nome", "mesorregiao_id")),
                ("municipios", "mesorregiao_id", ("mesorregiao_nome", "mesorregiao_uf_id")),
                ("distritos", "distrito_id", ("distrito_nome", "municipio_id")),
                ("subdistritos", "bairro_id", ("bairro_nome", "distrito_id")))


def hierarchy_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Key values whose rows disagree on a dependent column (null counts as a value).

    Least, greatest and missing values tell which keys disagree, combined before the
    shuffle; only the rows of those few keys go on to the counting of variants.
    """
    frames = []
    for table, key, deps in DEPENDENCIES:
        rows = read_flat(spark, tables, table).where(F.col(key).isNotNull()).select(F.col(key).alias("valor"), *deps)
        differs = reduce(lambda a, b: a | b, [
            (F.min(d) != F.max(d)) | ((F.count(d) > 0) & (F.count(d) < F.count(F.lit(1)))) for d in deps])
        keys = rows.groupBy("valor").agg(F.coalesce(differs, F.lit(False)).alias("difere")).where("difere").select("valor")
        variants = [(F.count_distinct(d) + F.max(F.col(d).isNull().cast("int"))).alias(d) for d in deps]
        counted = rows.join(keys, "valor", "left_semi").groupBy("valor").agg(F.count(F.lit(1)).alias("linhas"), *variants)
        long = counted.unpivot(["valor", "linhas"], list(deps), "dependente", "variantes")
        frames.append(long.where(F.col("variantes") > 1).select(
            F.lit(table).alias("tabela"), F.lit(key).alias("chave"), "dependente", "valor",
            F.col("variantes").cast("bigint"), F.col("linhas").cast("bigint")))
    return _union(frames)


HIERARCHY_CONFLICTS_SQL = "\nunion all\n".join(
    f"select '{t}' as tabela, '{k}' as chave, '{d}' as dependente, {k} as valor, "
    f"count(distinct {d}) + max(case when {d} is null then 1 else 0 end) as variantes, count(*) as linhas "
    f"from {t} where {k} is not null group by {k} "
    f"having count(distinct {d}) + max(case when {d} is null then 1 else 0 end) > 1"
    for t, k, deps in DEPENDENCIES for d in deps)


# --- text defects ---------------------------------------------------------------------------

NAME_COLUMNS = (("regioes", "regiao_nome"), ("estados", "estado_nome"),
                ("intermediarias", "intermediaria_nome"), ("imediatas", "imediata_nome"),
                ("municipios", "municipio_nome"), ("distritos", "distrito_nome"),
                ("subdistritos", "bairro_nome"), ("subdistritos", "municipio_nome"),
                ("populacao", "localidade_nome"))


def text_defects(c):
    """Defect flags of a text value that need no Python, as (name, condition) pairs."""
    letters = F.length(F.regexp_replace(c, r"[^\p{L}]", ""))
    return (("espacos", trim_ws(c) != c),
            ("mojibake", c.rlike("[ÃÂ][\u0080-¿]")),
            ("interrogacao", c.contains("¿")),
            ("maiusculas", (letters >= 2) & ~c.rlike(r"\p{Ll}")),
            ("longo", F.length(c) > 100))


def text_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per table, name column and defect: outer blanks, non-NFC, mojibake, stray '¿',
    all capitals and overlong values.

    One aggregation per table counts every defect but the NFC form, which has a branch of
    its own: only values with a character that NFC could change reach the Python normaliser.
    """
    frames = []
    by_table: dict[str, list[str]] = {}
    for t, c in NAME_COLUMNS:
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        df = read_flat(spark, tables, t)
        aggs, names = [], []
        for c in cols:
            for defect, cond in text_defects(F.col(c)):
                alias = f"{c}|{defect}"
                aggs.append(F.count_if(F.col(c).isNotNull() & cond).alias(alias))
                names.append(alias)
        wide = df.agg(*aggs)
        long = wide.unpivot([], [f"`{n}`" for n in names], "chave", "linhas")
        frames.append(long.select(F.lit(t).alias("tabela"),
                                  F.split("chave", r"\|").getItem(0).alias("coluna"),
                                  F.split("chave", r"\|").getItem(1).alias("defeito"),
                                  F.col("linhas").cast("bigint")))
        values = F.inline(F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("valor")) for c in cols]))
        frames.append(df.select(values).where(maybe_not_nfc(F.col("valor"))).where(nfc("valor") != F.col("valor"))
                      .groupBy("coluna").agg(F.count(F.lit(1)).alias("linhas"))
                      .select(F.lit(t).alias("tabela"), "coluna", F.lit("nao_nfc").alias("defeito"), "linhas"))
    return _union(frames).where(F.col("linhas") > 0)


def namesake_municipalities(spark: SparkSession, tables: str) -> DataFrame:
    """Municipality names (trimmed, NFC, case kept) shared by two or more municipality ids."""
    mun = read_flat(spark, tables, "municipios").where(
        F.col("municipio_id").isNotNull() & F.col("municipio_nome").isNotNull())
    return (with_compared_name(mun, "municipio_nome", "nome")
            .groupBy("nome")
            .agg(F.count_distinct("municipio_id").alias("municipios"),
                 F.count_distinct("mesorregiao_uf_id").alias("estados"),
                 F.count(F.lit(1)).alias("linhas"))
            .where(F.col("municipios") >= 2)
            .orderBy(F.col("municipios").desc(), "nome"))


NAMESAKE_MUNICIPALITIES_SQL = """
select nfc_normalize(regexp_replace(municipio_nome, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) as nome,
       count(distinct municipio_id) as municipios, count(distinct mesorregiao_uf_id) as estados, count(*) as linhas
from municipios where municipio_id is not null and municipio_nome is not null
group by 1 having count(distinct municipio_id) >= 2
"""


# --- landing-table gate and duplicates -------------------------------------------------------

LANDING_TABLES = tuple(ENTITIES)


def dq_duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Whole-row duplicates of every landing table: rows, distinct rows, surplus copies, top multiplicity."""
    return _union([duplicate_stats(read_flat(spark, tables, t)).select(
        F.lit(t).alias("tabela"), "linhas", "distintas", "excedentes", "max_repeticoes")
        for t in LANDING_TABLES])


DQ_DUPLICATE_ROWS_SQL = "\nunion all\n".join(
    f"select '{t}' as tabela, coalesce(sum(n), 0)::bigint as linhas, count(*) as distintas, "
    f"coalesce(sum(n) - count(*), 0)::bigint as excedentes, coalesce(max(n), 0) as max_repeticoes "
    f"from (select count(*) as n from {t} group by {', '.join(ENTITIES[t].column_names)})"
    for t in LANDING_TABLES)


def dq_report(spark: SparkSession, tables: str, entidades=LANDING_TABLES) -> DataFrame:
    """The quality gate's report for each named landing table against its contract."""
    def one(name):
        contract = [(f.name, f.dataType) for f in ENTITIES[name].schema.fields]
        return gate_report(read_flat(spark, tables, name), name, contract)

    return _union(concurrently(one, entidades))


TEST_WAREHOUSE_SQL = MARTS_SQL + ",\nnn as (\n" + CHECK_NOT_NULL_SQL[len(MARTS_SQL):] + "\n)\n" + """
select modelo, coluna, 'not_null' as teste, nulos as violacoes, nulos = 0 as aprovado from nn
union all
""" + "\nunion all\n".join(
    f"select '{model}', '{col}', 'unique', count(*), count(*) = 0 from "
    f"(select {col} from {model} where {col} is not null group by {col} having count(*) > 1)"
    for model, col in UNIQUE_TESTS) + "\nunion all\n" + "\nunion all\n".join(
    f"select '{c}', '{col}', 'relationships', count(*), count(*) = 0 from {c} "
    f"where {col} is not null and {col} not in (select {pcol} from {p} where {pcol} is not null)"
    for c, col, p, pcol in RELATIONSHIP_TESTS)

_WS_SQL = r"[\s\x{0B}\x{85}\p{Z}]"

TEXT_ANOMALIES_SQL = "select * from (\n" + "\nunion all\n".join(
    f"select '{t}' as tabela, '{c}' as coluna, '{d}' as defeito, count(*) filter (where {c} is not null and ({cond})) "
    f"as linhas from {t}"
    for t, c in NAME_COLUMNS
    for d, cond in (
        ("espacos", f"regexp_replace({c}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') <> {c}"),
        ("nao_nfc", f"nfc_normalize({c}) <> {c}"),
        ("mojibake", f"regexp_matches({c}, '[ÃÂ][\\x{{80}}-\\x{{BF}}]')"),
        ("interrogacao", f"contains({c}, '¿')"),
        ("maiusculas", f"length(regexp_replace({c}, '[^\\p{{L}}]', '', 'g')) >= 2 "
                       f"and not regexp_matches({c}, '\\p{{Ll}}')"),
        ("longo", f"length({c}) > 100"))) + "\n) where linhas > 0"


def _dq_report_sql() -> str:
    parts = []
    for name in LANDING_TABLES:
        cols = ENTITIES[name].column_names
        all_null = " and ".join(f"{c} is null" for c in cols)
        parts.append(f"select '{name}' as entidade, 'vazio' as verificacao, null as coluna, 'erro' as severidade, "
                     f"case when count(*) = 0 then 1 else 0 end as falhas from {name}")
        parts.append(f"select '{name}', 'linhas_nulas', null, 'aviso', count(*) filter (where {all_null}) from {name}")
        parts.append(f"select '{name}', 'duplicadas', null, 'aviso', "
                     f"count(*) - (select count(*) from (select distinct * from {name})) from {name}")
        for c in cols:
            parts.append(f"select '{name}', 'coluna', '{c}', 'erro', 0")
            parts.append(f"select '{name}', 'tipo', '{c}', 'erro', case when count({c}) = 0 then 1 else 0 end "
                         f"from {name}")
    body = "\nunion all\n".join(parts)
    return (f"select entidade, verificacao, coluna, severidade, cast(falhas as bigint) as falhas, "
            f"falhas = 0 or severidade = 'aviso' as aprovado from (\n{body}\n)")


DQ_REPORT_SQL = _dq_report_sql()
