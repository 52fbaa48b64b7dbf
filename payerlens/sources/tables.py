"""Declared schemas of the payer tables and the reader that binds table names to stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order, type and declared text width of the four payer tables.  Loads
# from CSV are positional, so the order matters; a width of None means the
# column is not text.
PAYER_COLUMNS: dict[str, list[tuple[str, str, int | None]]] = {
    "members": [
        ("member_id", "string", 20),
        ("name", "string", 100),
        ("dob", "date", None),
        ("gender", "string", 10),
        ("plan_id", "string", 20),
        ("plan_name", "string", 100),
        ("plan_type", "string", 20),
        ("pcp", "string", 100),
        ("chronic_condition", "string", 50),
        ("smoker_ind", "boolean", None),
        ("enrollment_start", "date", None),
        ("enrollment_end", "date", None),
    ],
    "medical_claims": [
        ("claim_id", "string", 20),
        ("member_id", "string", 20),
        ("service_date", "date", None),
        ("provider_id", "string", 20),
        ("icd10_code", "string", 10),
        ("procedure_code", "string", 10),
        ("billed_amt", "decimal(10,2)", None),
        ("allowed_amt", "decimal(10,2)", None),
        ("paid_amt", "decimal(10,2)", None),
        ("claim_status", "string", 20),
        ("service_type", "string", 30),
    ],
    "pharmacy_claims": [
        ("rx_id", "string", 20),
        ("member_id", "string", 20),
        ("drug_name", "string", 100),
        ("ndc_code", "string", 15),
        ("drug_class", "string", 50),
        ("days_supply", "int", None),
        ("paid_amt", "decimal(10,2)", None),
        ("fill_date", "date", None),
        ("prescriber_id", "string", 20),
    ],
    "providers": [
        ("provider_id", "string", 20),
        ("name", "string", 100),
        ("specialty", "string", 50),
        ("npi", "string", 15),
        ("network_status", "string", 20),
        ("location", "string", 100),
        ("avg_cost_per_visit", "decimal(10,2)", None),
    ],
}

PAYER_TABLES = ("members", "providers", "medical_claims", "pharmacy_claims")

_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "int": T.IntegerType(),
    "decimal(10,2)": T.DecimalType(10, 2),
}


def payer_schema(table: str) -> T.StructType:
    """The Spark schema of one payer table, in file order."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind, _ in PAYER_COLUMNS[table]])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from the folder ``base`` (one Parquet dataset per table)."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazily bound tables of one folder; ``tables.members`` reads ``<base>/members.parquet``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.base, name)
        # One DataFrame per table, so every use shares the same scan and Spark can reuse its exchanges.
        setattr(self, name, df)
        return df
