"""Extraction: the used responses of one entity flattened into its landing shape.

Each element of a used body becomes one flat row; the columns are read by JSON path
as the entity spec lists them. A non-object element (a bare ``7``) gives a row of
nulls that the quality gate then reports. Population bodies nest the series two
arrays deep; their country and region totals (levels N1 and N2) are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.functions.json import get_bigint, get_text
from geomart.operators.responses import body_elements, pages_without_usable, used_exchanges
from geomart.plans.entities import BIGINT, TOTAL_LEVEL_IDS, Entity, entity


def _columns(v, ent: Entity):
    return [(get_bigint(v, c.path) if c.dtype == BIGINT else get_text(v, c.path)).alias(c.name)
            for c in ent.columns]


def population_series(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Series elements (``resultados[].series[]``) of population body elements.

    Null or non-array ``resultados`` / ``series`` give no rows.
    """
    res = F.try_variant_get(F.col("elemento"), "$.resultados", "array<variant>")
    out = elements.select(*keep, F.explode(res).alias("_resultado"))
    ser = F.try_variant_get(F.col("_resultado"), "$.series", "array<variant>")
    return out.select(*keep, F.explode(ser).alias("elemento"))


def records(elements: DataFrame, ent: Entity | str, keep: tuple[str, ...] = (), with_totals: bool = False) -> DataFrame:
    """The entity's records as ``elemento``: body elements, or population series.

    Population totals (country and regions) are dropped, unless ``with_totals``
    keeps them with ``_linha`` false (they count as records but give no flat row).
    """
    ent = entity(ent) if isinstance(ent, str) else ent
    if ent.name != "populacao":
        out = elements.select(*keep, "elemento")
        return out.withColumn("_linha", F.lit(True)) if with_totals else out
    series = population_series(elements, keep)
    level = get_text(F.col("elemento"), ("localidade", "nivel", "id"))
    row = level.isNull() | ~level.isin(*TOTAL_LEVEL_IDS)
    if with_totals:
        return series.withColumn("_linha", row)
    return series.where(row)


_NO_SERIES = "cast(array() as array<variant>)"
_SERIES = ("flatten(transform(try_variant_get(elemento, '$.resultados', 'array<variant>'), "
           f"r -> coalesce(try_variant_get(r, '$.series', 'array<variant>'), {_NO_SERIES})))")


def entity_records(elements: DataFrame, keep: tuple[str, ...] = (), marker: str | None = None) -> DataFrame:
    """Records of every entity at once: body elements, or population series elements.

    One projection serves all entities: population elements expand to their
    ``resultados[].series[]`` elements, the others stay as they are. ``_linha`` is
    false for the population totals, which are records but give no flat row.
    Rows flagged by the boolean column ``marker`` pass through unexpanded, kept,
    with ``_linha`` false.
    """
    pop = F.col("entidade") == "populacao"
    expand = F.when(pop, F.expr(_SERIES)).otherwise(F.array(F.col("elemento")))
    if marker is not None:
        expand = F.when(F.col(marker), F.array(F.col("elemento"))).otherwise(expand)
        keep = (*keep, marker)
    recs = elements.select("entidade", *keep, F.explode(expand).alias("elemento"))
    level = get_text(F.col("elemento"), ("localidade", "nivel", "id"))
    linha = ~pop | level.isNull() | ~level.isin(*TOTAL_LEVEL_IDS)
    if marker is not None:
        linha = ~F.col(marker) & linha
    return recs.withColumn("_linha", linha)


def record_columns(ent: Entity | str) -> list:
    """The flat contract columns read from a record ``elemento`` by JSON path."""
    ent = entity(ent) if isinstance(ent, str) else ent
    return _columns(F.col("elemento"), ent)


def flatten_records(elements: DataFrame, ent: Entity | str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat rows from body elements (column ``elemento``) of one entity."""
    return records(elements, ent, keep).select(*keep, *record_columns(ent))


def extract_entity(respostas: DataFrame, ent: Entity | str, keep_page: bool = False) -> DataFrame:
    """The entity's flat rows from its used responses (optionally with url and pagina)."""
    ent = entity(ent) if isinstance(ent, str) else ent
    elements = body_elements(used_exchanges(respostas, ent.name))
    keep = ("url", "pagina") if keep_page else ()
    return flatten_records(elements, ent, keep)


def missing_pages(respostas: DataFrame, ent: Entity | str) -> DataFrame:
    """Pages of the entity that were requested but have no usable exchange."""
    name = ent if isinstance(ent, str) else ent.name
    return pages_without_usable(respostas.where(F.col("entidade") == name))




def _duck_path(keys) -> str:
    return "$" + "".join(f'."{k}"' for k in keys)


def extracted_elements_sql(entidade: str) -> str:
    """Reference SQL of an entity's body elements, as common table expressions."""
    return f"""used as (
  select * from (
    select r.*, row_number() over (partition by url, pagina order by recebido_em desc, resposta_id desc) as rn
    from respostas r
    where entidade = '{entidade}' and status = 200
      and case when json_valid(corpo) then json_type(corpo) = 'ARRAY' else false end) t
  where rn = 1),
elements as (select unnest(from_json(corpo, '["JSON"]')) as el from used)"""


def extract_sql(ent: Entity | str) -> str:
    """Reference SQL (DuckDB JSON functions) for an entity's extraction."""
    ent = entity(ent) if isinstance(ent, str) else ent
    if ent.name == "populacao":
        cols = ",\n  ".join(
            f"json_extract_string(s, '{_duck_path(c.path)}') as {c.name}" for c in ent.columns)
        return f"""with {extracted_elements_sql(ent.name)},
res as (select unnest(from_json(json_extract(el, '$.resultados'), '["JSON"]')) as r from elements
        where json_type(el, '$.resultados') = 'ARRAY'),
ser as (select unnest(from_json(json_extract(r, '$.series'), '["JSON"]')) as s from res
        where json_type(r, '$.series') = 'ARRAY')
select {cols}
from ser
where json_extract_string(s, '$.localidade.nivel.id') is null
   or json_extract_string(s, '$.localidade.nivel.id') not in ('N1', 'N2')"""
    cols = []
    for c in ent.columns:
        p = _duck_path(c.path)
        if c.dtype == BIGINT:
            cols.append(f"case when json_type(el, '{p}') in ('BIGINT', 'UBIGINT') "
                        f"then cast(json_extract(el, '{p}') as bigint) end as {c.name}")
        else:
            cols.append(f"json_extract_string(el, '{p}') as {c.name}")
    return f"with {extracted_elements_sql(ent.name)}\nselect " + ",\n  ".join(cols) + "\nfrom elements"


# Reference SQL of each entity's extraction.
EXTRACT_REGIOES_SQL = extract_sql("regioes")
EXTRACT_ESTADOS_SQL = extract_sql("estados")
EXTRACT_INTERMEDIARIAS_SQL = extract_sql("intermediarias")
EXTRACT_IMEDIATAS_SQL = extract_sql("imediatas")
EXTRACT_MUNICIPIOS_SQL = extract_sql("municipios")
EXTRACT_DISTRITOS_SQL = extract_sql("distritos")
EXTRACT_SUBDISTRITOS_SQL = extract_sql("subdistritos")
EXTRACT_POPULACAO_SQL = extract_sql("populacao")
