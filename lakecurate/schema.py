"""Declared schemas and column names of the customer registry.

The registry keeps one row per *version* of a customer.  Column names are the
registry's own (Portuguese) names, so files written in that layout load
unchanged; operators take names as arguments and pass other columns through.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "cod_cliente"
NAME = "nm_cliente"
COUNTRY = "nm_pais_cliente"
CITY = "nm_cidade_cliente"
STREET = "nm_rua_cliente"
HOUSE_NUMBER = "num_casa_cliente"
PHONE_RAW = "telefone_cliente"
PHONE = "num_telefone_cliente"
BIRTH = "dt_nascimento_cliente"
UPDATED = "dt_atualizacao"
PERSON_TYPE = "tp_pessoa"
INCOME = "vl_renda"
RUN_DATE = "anomesdia"
AGE = "idade_cliente"

# The eleven columns of a raw customer version, in file order.
CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.LongType()),
        T.StructField(NAME, T.StringType()),
        T.StructField(COUNTRY, T.StringType()),
        T.StructField(CITY, T.StringType()),
        T.StructField(STREET, T.StringType()),
        T.StructField(HOUSE_NUMBER, T.IntegerType()),
        T.StructField(PHONE_RAW, T.StringType()),
        T.StructField(BIRTH, T.DateType()),
        T.StructField(UPDATED, T.DateType()),
        T.StructField(PERSON_TYPE, T.StringType()),
        T.StructField(INCOME, T.DoubleType()),
    ]
)
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]

# Curated layers rename the phone and add the run-date partition column.
CURATED_COLUMNS = [PHONE if c == PHONE_RAW else c for c in CUSTOMER_COLUMNS]
CURATED_SCHEMA = T.StructType(
    [T.StructField(PHONE if f.name == PHONE_RAW else f.name, f.dataType) for f in CUSTOMER_SCHEMA.fields]
    + [T.StructField(RUN_DATE, T.StringType())]
)
LAYER_COLUMNS = CURATED_COLUMNS + [RUN_DATE]

# The row image carried by a change event: every customer column but the key.
IMAGE_COLUMNS = CUSTOMER_COLUMNS[1:]

# Change-log columns.
SOURCE_TABLE = "source_table"
CHANGE_SEQ = "change_seq"
OP = "op"
COMMIT_TS = "commit_ts"
INGEST_TS = "ingest_ts"
LANDING_FILE = "arquivo"
SNAPSHOT_TS = "snapshot_ts"
CDC_KEY = [SOURCE_TABLE, KEY]
CDC_ORDER = [COMMIT_TS, CHANGE_SEQ]
CDC_COLUMNS = [CHANGE_SEQ, OP, COMMIT_TS, INGEST_TS, LANDING_FILE, SOURCE_TABLE, KEY] + IMAGE_COLUMNS

CDC_SCHEMA = T.StructType(
    [
        T.StructField(CHANGE_SEQ, T.LongType()),
        T.StructField(OP, T.StringType()),
        T.StructField(COMMIT_TS, T.TimestampType()),
        T.StructField(INGEST_TS, T.TimestampType()),
        T.StructField(LANDING_FILE, T.StringType()),
        T.StructField(SOURCE_TABLE, T.StringType()),
    ]
    + list(CUSTOMER_SCHEMA.fields)
)

# Operation codes of the change log.
OP_INSERT = "I"
OP_UPDATE = "U"
OP_DELETE = "D"

# Columns of the current source-table state rebuilt from the change log.
STATE_COLUMNS = CDC_KEY + IMAGE_COLUMNS + ["last_commit_ts"]
