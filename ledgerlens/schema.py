"""Data model of the investment-project register.

A project record is a flat set of scalar fields plus seven list columns of nested
structs. Raw scalars are kept as text exactly as the listing service returned them;
typing happens in :mod:`ledgerlens.operators.clean`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

ROW_ID = "row_id"
KEY = "idUnico"

# The seven list columns of a project record, in record order.
LIST_COLUMNS = (
    "tomadores",
    "executores",
    "repassadores",
    "eixos",
    "tipos",
    "subTipos",
    "fontesDeRecurso",
)

# Organisation lists and the role each one stands for.
ORGANIZATION_ROLES = (
    ("tomadores", "recipient"),
    ("executores", "executor"),
    ("repassadores", "funder"),
)

ORGANIZATION = "struct<name: string, codigo: bigint>"
AXIS_OR_TYPE = "struct<id: bigint, descricao: string>"
SUBTYPE = "struct<id: bigint, descricao: string, idTipo: bigint>"
FUNDING = "struct<origin: string, amount: double>"

# Fields of one record as the listing service sends it (no row_id).
_RECORD_PARTS = (
    "idUnico string",
    "name string",
    "descricao string",
    "uf string",
    "cep string",
    "endereco string",
    "situacao string",
    "natureza string",
    "investment double",
    "planned_start string",
    "planned_end string",
    "dataCadastro string",
    "qdtEmpregosGerados string",
    "populacaoBeneficiada string",
    "descPopulacaoBeneficiada string",
    "descPlanoNacionalPoliticaVinculado string",
    "isModeladaPorBim boolean",
    f"tomadores array<{ORGANIZATION}>",
    f"executores array<{ORGANIZATION}>",
    f"repassadores array<{ORGANIZATION}>",
    f"eixos array<{AXIS_OR_TYPE}>",
    f"tipos array<{AXIS_OR_TYPE}>",
    f"subTipos array<{SUBTYPE}>",
    f"fontesDeRecurso array<{FUNDING}>",
)

RECORD_DDL = ", ".join(_RECORD_PARTS)
RECORD_FIELDS = tuple(part.split(" ", 1)[0] for part in _RECORD_PARTS)


def record_schema() -> StructType:
    return StructType.fromDDL(RECORD_DDL)


def array_columns(df: DataFrame) -> list[str]:
    """Columns whose declared type is a list; decided by the schema, no scan."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)]


def scalar_columns(df: DataFrame, exclude: tuple[str, ...] = (ROW_ID,)) -> list[str]:
    """Columns that are not lists, in schema order, minus identity columns."""
    return [
        f.name
        for f in df.schema.fields
        if not isinstance(f.dataType, ArrayType) and f.name not in exclude
    ]


def comparison_lists(df: DataFrame) -> list[str]:
    """The record's list columns that are present in ``df``."""
    present = set(df.columns)
    return [c for c in LIST_COLUMNS if c in present]


def sql_type(dt) -> str:
    """A Spark type in SQL form, e.g. ``ARRAY<STRUCT<name: STRING, codigo: BIGINT>>``."""
    from pyspark.sql.types import MapType

    if isinstance(dt, ArrayType):
        return f"ARRAY<{sql_type(dt.elementType)}>"
    if isinstance(dt, StructType):
        inner = ", ".join(f"{f.name}: {sql_type(f.dataType)}" for f in dt.fields)
        return f"STRUCT<{inner}>"
    if isinstance(dt, MapType):
        return f"MAP<{sql_type(dt.keyType)}, {sql_type(dt.valueType)}>"
    return dt.simpleString().upper()
