"""Input table schemas and join keys.

Table and column names match the billing database and are in Portuguese. The database declares no
constraints, so every column is nullable and rows or keys may be duplicated.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(19, 4)
RATE = DecimalType(7, 4)

SLIP_NUMBER = "nossonumcnab"
UNIT_KEY = ["idcond", "numloja"]


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


_SLIP_FIELDS = {
    "nossonumcnab": StringType(),
    "situacao": IntegerType(),
    "mesreferencia": StringType(),
    "datavencimento": DateType(),
    "datapagamento": DateType(),
    "valor": MONEY,
    "valorpagamento": MONEY,
}

SLIP_COLUMNS = list(_SLIP_FIELDS)

SCHEMAS = {
    "boleto": _build_schema(**_SLIP_FIELDS),
    "boleto_posterior": _build_schema(**_SLIP_FIELDS),
    "contas": _build_schema(
        nossonumcnab=StringType(), idcond=LongType(), numloja=StringType()
    ),
    "condominios": _build_schema(idcond=LongType(), resumo=StringType()),
    "lojas": _build_schema(idcond=LongType(), numloja=StringType()),
    "controle": _build_schema(condominio=StringType(), ativo=BooleanType()),
    "planilhas": _build_schema(
        arquivo=StringType(), modificado_em=TimestampNTZType(), conteudo=BinaryType()
    ),
    "arquivos_saida": _build_schema(
        arquivo=StringType(), tamanho=LongType(), modificado_em=TimestampNTZType()
    ),
    "encargos": _build_schema(
        termo=LongType(),
        idcond=LongType(),
        vigente_desde=DateType(),
        taxa_multa=RATE,
        taxa_juros=RATE,
    ),
    "boleto_alteracoes": _build_schema(
        seq=LongType(),
        operacao=StringType(),
        alterado_em=TimestampNTZType(),
        recebido_em=TimestampNTZType(),
        **_SLIP_FIELDS,
    ),
}

# Alternative source types per column that are preserved instead of cast to the schema type.
_TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)
PRESERVED_SOURCE_TYPES = {
    "nossonumcnab": (NumericType,),
    "numloja": (NumericType,),
    "idcond": (NumericType, StringType),
    "mesreferencia": (NumericType, DateType, *_TIMESTAMP_TYPES),
    "datavencimento": _TIMESTAMP_TYPES,
    "datapagamento": _TIMESTAMP_TYPES,
}

BILLING_TABLES = ("boleto", "contas", "condominios", "lojas")
