"""Source table builders for tests. All rows, names and corrupted messages are synthetic."""

import base64
import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coldhaul.schemas import (
    CUSTOMERS,
    DELIVERIES,
    ORDERS,
    PRODUCTS,
    TELEMETRY,
    TableSpec,
)

_TIMESTAMP_TYPE = pa.timestamp("us")
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": _TIMESTAMP_TYPE,
}
_POSITION_FIELDS = [("latitud", pa.float64()), ("longitud", pa.float64())]
_MESSAGE_TYPE = pa.struct(
    [(name, pa.string()) for name in ("partition_key", "sequence_number", "data")]
)


def _string_fields(spec: TableSpec) -> list[tuple]:
    return [(name, pa.string()) for name in spec.columns]


SCHEMAS = {
    **{spec.name: _string_fields(spec) for spec in (CUSTOMERS, PRODUCTS, ORDERS)},
    **{
        s.name: [(f.name, _ARROW_TYPES[f.kind]) for f in s.fields]
        for s in (DELIVERIES, TELEMETRY)
    },
    "pedidos_lotes": [
        ("id_fila", pa.int64()),
        ("carga", pa.date32()),
        *_string_fields(ORDERS),
    ],
    "catalogo_cargas": [("carga", pa.date32()), *_string_fields(PRODUCTS)],
    "archivos": [
        ("id_archivo", pa.int64()),
        ("carga", pa.date32()),
        ("tabla", pa.string()),
        ("contenido", pa.string()),
    ],
    "sobres": [
        ("id_sobre", pa.int64()),
        ("recibido", _TIMESTAMP_TYPE),
        ("records", pa.list_(pa.struct([("kinesis", _MESSAGE_TYPE)]))),
    ],
    "direcciones": [
        ("id_direccion", pa.int64()),
        ("id_pedido", pa.string()),
        *_POSITION_FIELDS,
    ],
    "bases": [("id_base", pa.int64()), ("vehiculo", pa.string()), *_POSITION_FIELDS],
}

# Chosen so that the following hours cross midnight and the start of DST in New York.
BASE_TIME = datetime(2025, 3, 8, 21)


def write_rows(path: Path, table: str, rows: Sequence[Sequence]) -> None:
    schema = pa.schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every source table as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_extracts(data_dir: Path, *extra_orders: str) -> dict[str, str]:
    """Write the customer, product and order CSV extracts and return their paths by table name.

    The orders include a duplicate and a row with an invalid timestamp, a missing amount and an
    unknown customer.
    """
    first_order = "O1,007,P1,2026-01-04T18:30:00-05:00,12.50,CREADO"
    lines = {
        CUSTOMERS: ['007,"Café ""Sol"", S.A.", Norte,Hotel'],
        PRODUCTS: ["P1,Frío,5,Hoy"],
        ORDERS: [first_order, first_order, "O2,C9,P1,someday,,", *extra_orders],
    }
    return {
        spec.name: write_lines(
            data_dir / f"{spec.name}.csv", ",".join(spec.columns), *rows
        )
        for spec, rows in lines.items()
    }


def encode(content: dict | str | bytes) -> str:
    """Base64-encode a payload, converting dicts to JSON first."""
    text = json.dumps(content) if isinstance(content, dict) else content
    return base64.b64encode(text.encode() if isinstance(text, str) else text).decode()


def record(
    data: str | None,
    partition_key: str | None = "V1",
    sequence_number: str | None = "1",
) -> dict:
    return {
        "kinesis": {
            "partition_key": partition_key,
            "sequence_number": sequence_number,
            "data": data,
        }
    }


def make_payload(**overrides) -> dict:
    """Build a complete critical-temperature payload, with optional field overrides."""
    defaults = {
        "vehiculo": "V1",
        "timestamp": "2026-01-05 10:00:00",
        "latitud": 5.5,
        "longitud": -71.25,
        "temperatura": 9.5,
        "evento": "TEMP_CRITICA",
    }
    return defaults | overrides


def generate_edge_case_tables(
    seed: int, pass_gate: bool = False
) -> dict[str, list[tuple]]:
    """Generate small, low-cardinality tables with many ties, duplicates and boundary values."""
    rng = _RandomDataGenerator(seed, pass_gate)
    days = [date(2025, 3, day) for day in (7, 8, 10, 11)]
    months = [date(2024, 12, 1), *(date(2025, month, 1) for month in (1, 2, 3, 4))]
    return {
        "clientes": rng.rows(40, rng.customer),
        "catalogo": rng.rows(12, rng.product),
        "pedidos": rng.rows(400, rng.order),
        "pedidos_lotes": [
            (i * 30_000, day, *rng.order(sound=day != days[1], ids=12))
            for i, day in enumerate(rng.choices(days, k=150))
        ],
        "catalogo_cargas": [
            (month, *rng.product(sound=month != months[2]))
            for month in months
            for _ in range(12)
        ],
        "archivos": [(i, rng.choice(days), *rng.upload()) for i in range(30)],
        "entregas": rng.rows(300, rng.delivery),
        "sensores": rng.rows(900, rng.reading),
        "sobres": [(i, *rng.envelope()) for i in range(150)],
        "direcciones": [(i, rng.key("O", 200), *rng.site()) for i in range(250)],
        "bases": [(i, rng.vehicle(), *rng.site()) for i in range(5)],
    }


class _RandomDataGenerator(random.Random):
    def __init__(self, seed: int, pass_gate: bool):
        super().__init__(seed)
        self.pass_gate = pass_gate

    def rows(self, count: int, row_factory) -> list[tuple]:
        base_rows = [row_factory() for _ in range(count)]
        return base_rows + self.choices(base_rows, k=count // 5)

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def key(self, prefix: str, cardinality: int, sound: bool = False) -> str | None:
        value = f"{prefix}{self.randrange(cardinality)}"
        missing = () if sound else (None, "")
        return self.mostly(value, value.lower(), f" {value}", "007", "ñ😀", *missing)

    def label(self, *values: str) -> str | None:
        return self.mostly(
            self.choice(values), None, "", values[0] + " ", 'a,"b"', "x\r\ny", "\\"
        )

    def time(self, minutes: int = 480, step: int = 5) -> datetime:
        aligned_time = BASE_TIME + timedelta(minutes=self.randrange(0, minutes, step))
        return aligned_time + timedelta(
            microseconds=self.mostly(0, 1, -1, 120_000_000, 500_000)
        )

    def time_text(self) -> str | None:
        day = self.choice(
            ["2024-11-30", "2024-12-31", "2025-02-01", "2025-03-09", "2025-04-02"]
        )
        suffixes = [
            "",
            "T23:59:59.999999",
            " 22:00:00-05:00",
            "T00:10:00+05:30",
            "T02:30:00Z ",
        ]
        invalid = [
            "2025-02-30",
            "09/03/2025",
            f"{day} 24:00:00",
            f"{day} 10:00",
            "2025-3-9",
        ]
        return self.mostly(
            day + self.choice([" 02:30:00", *suffixes]), None, "", *invalid
        )

    def amount(self, sound: bool) -> str | None:
        value = self.choice(
            ["1.005", "2.675", "10", "10.00", "+10", " 12.5 ", "0.004", "19.99"]
        )
        invalid = (
            ()
            if sound
            else ("0", "-3.125", "NaN", "12,50", "1e3", ".5", "1234567890123")
        )
        return self.mostly(value, None, "", "2500", "007.10", *invalid)

    def customer(self) -> tuple:
        name = self.choice(["Café Sol", "Café sol", "CAFÉ-SOL", "Ñu", "a"])
        name += self.choice(["", "", "a", "b", "ab", "abc", ", S.A."])
        zone = self.label("Norte", "Sur")
        segment = self.label("Tienda", "Hotel")
        return (
            self.key("C", 30, self.pass_gate),
            self.mostly(name, None, "¿?"),
            zone,
            segment,
        )

    def product(self, sound: bool = False) -> tuple:
        price = self.mostly(self.choice(["5", "5.0", "7.25"]), None, "0", "cinco")
        key = self.key("P", 8, sound or self.pass_gate)
        return key, self.label("Frío"), price, self.label("Hoy", "Hoy", "Mañana")

    def order(self, sound: bool = False, ids: int = 200) -> tuple:
        sound = sound or self.pass_gate
        keys = self.key("O", ids, sound), self.key("C", 12), self.key("P", 9)
        return (
            *keys,
            self.time_text(),
            self.amount(sound),
            self.label("CREADO", "ENTREGADO"),
        )

    def upload(self) -> tuple:
        column_names = [*ORDERS.columns, "Monto", "monto", "a.b `c`", ""]
        header = self.sample(column_names, self.randint(1, 7))
        lines = [",".join(self.mostly(name, f'"{name}"') for name in header)]
        for _ in range(self.randrange(8)):
            defaults = {"fecha": "2025-03-09 02:30:00", "monto": "2.50", "Monto": "007"}
            cells = [
                self.mostly(defaults.get(name, "x"), "", '""', '"1"') for name in header
            ]
            edge_cases = '"a,""b"""', " y ", '"open', 'in"side', '"a"b', "one,more"
            lines.append(
                self.mostly(
                    ",".join([*cells[:-1], self.mostly(cells[-1], *edge_cases)]), ""
                )
            )
        newline = self.choice(["\n", "\r\n"])
        content = (
            self.mostly("", "﻿", newline)
            + newline.join(lines)
            + self.mostly(newline, "")
        )
        return self.choice(["pedidos", "pedidos", "../otra tabla"]), self.mostly(
            content, ""
        )

    def vehicle(self) -> str | None:
        return self.mostly(
            self.choice(["V0", "V0", "V1", "V2", "V3"]), None, "v0", "", "D1"
        )

    def site(self) -> tuple:
        coords = 5 + self.randrange(9) / 50, -71 - self.randrange(9) / 50
        return self.mostly(coords, (0.0, 0.0), (None, -71.0), (95.0, -71.0))

    def delivery(self) -> tuple:
        planned, actual = (self.mostly(self.time(2400, 30), None) for _ in range(2))
        vehicle = self.vehicle()
        driver = self.mostly(f"D{(vehicle or '')[-1:]}", None, f"R{vehicle}")
        return (
            self.key("O", 200),
            planned,
            actual,
            self.label("Norte", "Sur"),
            driver,
            vehicle,
        )

    def reading(self) -> tuple:
        coords = 5.5 + self.randrange(12) * 0.002, -71.3 + self.randrange(12) * 0.002
        edge_cases = (
            (0.0, 0.0),
            (0.0, 179.999),
            (0.0, -179.999),
            (90.0, 10.0),
            (91.0, 0.5),
            (None, 1.0),
        )
        temperature = self.mostly(
            self.randrange(-4, 24) / 2, None, float("nan"), -127.0, 60.0, 1e-5
        )
        event_type = self.label("TEMP_CRITICA", "OK")
        event_time = self.mostly(self.time(), None, self.time() - timedelta(days=400))
        return (
            self.vehicle(),
            event_time,
            *self.mostly(coords, *edge_cases),
            temperature,
            event_type,
        )

    def envelope(self) -> tuple:
        arrival_time = self.time(720)
        records = [self.record(arrival_time) for _ in range(self.randint(1, 6))]
        return arrival_time, self.mostly(records, None, [], records * 2)

    def record(self, arrival_time: datetime) -> dict | None:
        lag = self.choice([0, 60, 900, 1800, 3600, 86_400, 86_400.000001, -0.000001])
        event_time = arrival_time - timedelta(seconds=lag)
        vehicle = self.vehicle()
        payload = make_payload(
            vehiculo=self.mostly(vehicle, vehicle, 7),
            timestamp=self.mostly(
                str(event_time), event_time.isoformat() + "Z", None, "09/03/2025", 5
            ),
            temperatura=self.mostly(
                9.5, "9.50", 25, 25.0, None, "ERR", True, 1.005, 85, 123456.7
            ),
            latitud=self.mostly(5.5, " 5.1234565 ", "", [1]),
            evento=self.mostly("TEMP_CRITICA", "OK", "OK", "temp_critica", None),
        )
        text = json.dumps(payload)
        incomplete = {
            name: value for name, value in payload.items() if name != "longitud"
        }
        latin1 = (text[:-1] + ', "nota": "frío"}').encode("latin-1")
        malformed = (
            incomplete,
            {},
            f"[{text}]",
            text[:-9],
            "",
            "7",
            encode(text),
            latin1,
        )
        data = self.mostly(encode(text), None, "a", *map(encode, malformed))
        return self.mostly(
            record(data, vehicle, self.choice(["1", None])), None, {"kinesis": None}
        )
