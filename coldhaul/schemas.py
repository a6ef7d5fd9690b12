"""Schema definitions for the sales, logistics and Gold tables.

Column names are in Spanish, as exported by the source systems.
"""

from dataclasses import dataclass, replace

TEXT = "string"
NUMBER = "double"
TIME = "timestamp_ntz"
INTEGER = "int"

# Event labels that a tracker assigns to a reading.
NORMAL = "OK"
CRITICAL = "TEMP_CRITICA"

# Order statuses that indicate whether a delivery should have occurred.
DELIVERED = "ENTREGADO"
CANCELLED = "CANCELADO"


@dataclass(frozen=True)
class Field:
    """A column definition. If `positive`, data quality checks require values greater than zero.

    A `measured` number is machine-generated, so it may use scientific notation.
    """

    name: str
    kind: str = TEXT
    max_length: int | None = None
    positive: bool = False
    measured: bool = False

    @property
    def sql_type(self) -> str:
        return f"varchar({self.max_length})" if self.max_length else self.kind


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the column of the same name in table `parent`."""

    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and declared keys. Keys are checked by quality rules, never assumed."""

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.kind}" for field in self.fields)

    @property
    def text_ddl(self) -> str:
        return ", ".join(f"`{name}` {TEXT}" for name in self.columns)


CUSTOMERS = TableSpec(
    "clientes",
    (
        Field("id_cliente", max_length=10),
        Field("nombre", max_length=100),
        Field("zona", max_length=50),
        Field("tipo_cliente", max_length=50),
    ),
    key="id_cliente",
)
PRODUCTS = TableSpec(
    "catalogo",
    (
        Field("id_producto", max_length=10),
        Field("categoria", max_length=50),
        Field("precio", NUMBER),
        Field("tipo_entrega", max_length=50),
    ),
    key="id_producto",
)
ORDERS = TableSpec(
    "pedidos",
    (
        Field("id_pedido", max_length=10),
        Field("id_cliente", max_length=10),
        Field("id_producto", max_length=10),
        Field("fecha", TIME),
        Field("monto", NUMBER, positive=True),
        Field("estado", max_length=50),
    ),
    key="id_pedido",
    foreign_keys=(
        ForeignKey("id_cliente", "clientes"),
        ForeignKey("id_producto", "catalogo"),
    ),
)
SALES_TABLES = (CUSTOMERS, PRODUCTS, ORDERS)

DELIVERIES = TableSpec(
    "entregas",
    (
        Field("id_pedido"),
        Field("hora_programada", TIME),
        Field("hora_real", TIME),
        Field("zona"),
        Field("conductor"),
        Field("vehiculo"),
    ),
    foreign_keys=(ForeignKey("id_pedido", "pedidos"),),
)
TELEMETRY = TableSpec(
    "sensores",
    (
        Field("vehiculo"),
        Field("timestamp", TIME),
        Field("latitud", NUMBER, measured=True),
        Field("longitud", NUMBER, measured=True),
        Field("temperatura", NUMBER, measured=True),
        Field("evento"),
    ),
    foreign_keys=(ForeignKey("vehiculo", "entregas"),),
)
LOGISTICS_TABLES = (DELIVERIES, TELEMETRY)

CALENDAR_COLUMNS = ("anio", "mes", "dia", "hora", "dia_semana")

DIM_CUSTOMER = replace(CUSTOMERS, name="dim_cliente")
DIM_PRODUCT = replace(PRODUCTS, name="dim_producto")
DIM_TIME = TableSpec(
    "dim_tiempo",
    (Field("fecha", TIME), *(Field(name, INTEGER) for name in CALENDAR_COLUMNS)),
    key="fecha",
)
DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_TIME)
FACT_ORDERS = replace(
    ORDERS,
    name="fact_pedidos",
    foreign_keys=tuple(
        ForeignKey(dimension.key, dimension.name) for dimension in DIMENSIONS
    ),
)
GOLD_TABLES = (*DIMENSIONS, FACT_ORDERS)

ORDER_LOADS_DDL = f"id_fila bigint, carga date, {ORDERS.text_ddl}"
PRODUCT_LOADS_DDL = f"carga date, {PRODUCTS.text_ddl}"
UPLOADS_DDL = "id_archivo bigint, carga date, tabla string, contenido string"
ENVELOPES_DDL = (
    "id_sobre bigint, recibido timestamp_ntz, records array<struct<"
    "kinesis: struct<partition_key: string, sequence_number: string, data: string>>>"
)
MESSAGES_DDL = "key string, seq bigint, value string, publication string"
ADDRESSES_DDL = "id_direccion bigint, id_pedido string, latitud double, longitud double"
DEPOTS_DDL = "id_base bigint, vehiculo string, latitud double, longitud double"
