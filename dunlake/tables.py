"""Schemas, required keys and cleaning rules for the extracts of a debt collection portfolio.

Table and column names match the source systems and remain in Spanish.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class TableSpec:
    """Schema and cleaning rules for one extract.

    Attributes:
        name: The table's name in every layer of the lake.
        schema: The raw schema, with columns in file order. Dates are unparsed strings.
        required: Key columns that must be non-null for a row to reach Silver.
        date: The column that is parsed into a date.
        amount: The monetary amount column.
        codes: Columns that are trimmed and upper-cased.
        labels: Columns that are only trimmed.
    """

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    date: str | None = None
    amount: str | None = None
    codes: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id(self) -> str:
        """The record ID column. Extracts contain duplicate IDs, so it is not a unique key."""
        return self.columns[0]

    @property
    def silver_schema(self) -> StructType:
        return self.schema_with(self.date, DateType())

    def schema_with(self, column: str | None, data_type: DataType) -> StructType:
        """Return the schema with the type of `column`, if present, replaced by `data_type`."""
        return _build_schema(
            **{
                f.name: data_type if f.name == column else f.dataType
                for f in self.schema
            }
        )


CLIENTES = TableSpec(
    "clientes",
    _build_schema(
        customer_id=LONG,
        dni=TEXT,
        nombre=TEXT,
        telefono=TEXT,
        direccion=TEXT,
        fecha_registro=TEXT,
    ),
    required=("customer_id",),
    date="fecha_registro",
)
DEUDA = TableSpec(
    "deuda",
    _build_schema(
        debt_id=LONG,
        customer_id=LONG,
        product_id=LONG,
        monto_deuda=DOUBLE,
        fecha_vencimiento=TEXT,
        estado=TEXT,
    ),
    required=("debt_id", "customer_id"),
    date="fecha_vencimiento",
    amount="monto_deuda",
    codes=("estado",),
)
PAGOS = TableSpec(
    "pagos",
    _build_schema(
        payment_id=LONG,
        debt_id=LONG,
        customer_id=LONG,
        monto_pago=DOUBLE,
        fecha_pago=TEXT,
    ),
    required=("payment_id", "customer_id"),
    date="fecha_pago",
    amount="monto_pago",
)
GESTIONES = TableSpec(
    "gestiones_cobranza",
    _build_schema(
        gestion_id=LONG,
        customer_id=LONG,
        resultado=TEXT,
        canal=TEXT,
        fecha_gestion=TEXT,
    ),
    required=("gestion_id", "customer_id"),
    date="fecha_gestion",
    codes=("resultado", "canal"),
)
PRODUCTOS = TableSpec(
    "productos",
    _build_schema(product_id=LONG, producto=TEXT, categoria=TEXT),
    required=("product_id",),
    codes=("categoria",),
    labels=("producto",),
)
PROMESAS = TableSpec(
    "promesas_pago",
    _build_schema(
        promesa_id=LONG,
        customer_id=LONG,
        debt_id=LONG,
        monto_prometido=DOUBLE,
        fecha_promesa=TEXT,
    ),
    required=("promesa_id", "customer_id"),
    date="fecha_promesa",
    amount="monto_prometido",
)
GESTORES = TableSpec(
    "gestores",
    _build_schema(
        gestor_id=LONG, nombre=TEXT, equipo=TEXT, fecha_ingreso=TEXT, activo=FLAG
    ),
    required=("gestor_id",),
    date="fecha_ingreso",
    codes=("equipo",),
)
CALENDARIO = TableSpec(
    "dim_calendario",
    _build_schema(fecha=TEXT, anio=LONG, mes=LONG, dia_semana=TEXT, es_habil=FLAG),
    date="fecha",
)

# Archive tables for a delivery: one holds each file's path and header line, the other all remaining lines.
ARCHIVED_FILES = TableSpec("archivos_csv", _build_schema(ruta=TEXT, cabecera=TEXT))
ARCHIVED_LINES = TableSpec(
    "lineas_csv", _build_schema(linea_id=LONG, ruta=TEXT, linea=TEXT)
)

# Tables that a refresh cleans and loads into Silver.
TYPED_TABLES = (CLIENTES, DEUDA, PAGOS, GESTIONES, PRODUCTOS, PROMESAS)

# Tables that the schema-agnostic pipeline deduplicates, in processing order.
GENERIC_TABLES = tuple(
    table.name
    for table in (
        CLIENTES,
        DEUDA,
        PAGOS,
        PRODUCTOS,
        GESTORES,
        GESTIONES,
        PROMESAS,
        CALENDARIO,
    )
)


def get_typed_table(name: str) -> TableSpec:
    """Return the spec of the typed table with the given name."""
    for table in TYPED_TABLES:
        if table.name == name:
            return table
    raise ValueError(
        f"Unknown table {name!r}; choose from {', '.join(table.name for table in TYPED_TABLES)}"
    )
