"""Shared test data. All people, IDs, phone numbers and malformed lines here are synthetic."""

from __future__ import annotations

import random
from datetime import date, timedelta

from dunlake.tables import GENERIC_TABLES, GESTIONES, PAGOS, TYPED_TABLES

NAN, INFINITY = float("nan"), float("inf")

SMALL_DELIVERY = {
    "bronze/clientes.csv": """customer_id,dni,nombre,telefono,direccion,fecha_registro
1,00000001,Cliente_1,900000001,Calle 1,2024-01-31
2,00000002,Cliente_2,900000002,Calle 2,31/01/2024
3,00000003,Cliente_3,900000003,Calle 3,01/31/2024
4,00000004,Cliente_4,900000004,Calle 4,abc
4,00000004,Cliente_4,900000004,Calle 4,abc
5,00000005,Cliente_5
6.0,00000006,Cliente_6,900000006,Calle 6,2024-01-01
""",
    "bronze/deuda.csv": """debt_id,customer_id,product_id,monto_deuda,fecha_vencimiento,estado
10,1,1,100,2024-01-31, vencida
10,1,1,100,2024-01-31, vencida
11,1,2,200,03/04/2024,Pagada
12,2,99,50,01/31/2024,vigente
13,3,3,abc,abc,vigente
14,5,,80,2024-06-01,vigente
15,9,1,70,2024-05-01,vigente
,1,1,999,2024-05-01,vigente
""",
    "bronze/pagos.csv": """payment_id,debt_id,customer_id,monto_pago,fecha_pago
20,10,1,25,2024-02-01
20,10,1,25,2024-02-01
21,,1,50,15/02/2024
22,10,2,75,2024-03-01
23,13,3,10,2024-03-02,extra
24,10,,5,2024-03-03
""",
    "bronze/gestiones_cobranza.csv": """gestion_id,customer_id,resultado,canal,fecha_gestion
30,1,contactado, sms,2024-02-01
30,1,contactado,SMS,2024-02-01
31,1,promesa,Email,20/02/2024
32,2,sin respuesta,,abc
,2,promesa,sms,2024-02-02
""",
    "bronze/productos.csv": """ID,Wrong Name,Other Name
1, Producto_1, Crédito
2,Producto_2,Tarjeta
2,Producto_2,tarjeta
3,Producto_3,Consumo
4,Producto_4,Hipoteca
,Producto_5,Consumo
""",
    "bronze/promesas_pago.csv": """promesa_id,customer_id,debt_id,monto_prometido,fecha_promesa
40,1,,60,31/03/2024
41,,10,60,2024-03-31
""",
}

_JAN_31 = date(2024, 1, 31)
_MAR_1 = date(2024, 3, 1)
_MAR_2 = date(2024, 3, 2)
_JUN_1 = date(2024, 6, 1)
_NOTHING = (0.0, None, None, None)
_UNCONTACTED = (0, 0, None)

# Hand-computed Gold tables for SMALL_DELIVERY. Column groups: identity, debts, payments, balance and rate, contacts.
SMALL_CUSTOMER_KPIS = [
    (1, "00000001", "Cliente_1")
    + (400.0, 2, _JAN_31, date(2024, 4, 3))
    + (100.0, 2, date(2024, 2, 1), date(2024, 2, 15))
    + (300.0, 0.25)
    + (3, 2, date(2024, 2, 20)),
    (
        2,
        "00000002",
        "Cliente_2",
        50.0,
        1,
        _JAN_31,
        _JAN_31,
        75.0,
        1,
        _MAR_1,
        _MAR_1,
        -25.0,
        1.5,
        1,
        0,
        None,
    ),
    (
        3,
        "00000003",
        "Cliente_3",
        0.0,
        1,
        None,
        None,
        10.0,
        1,
        _MAR_2,
        _MAR_2,
        -10.0,
        None,
        *_UNCONTACTED,
    ),
    (4, "00000004", "Cliente_4", *_NOTHING, *_NOTHING, 0.0, None, *_UNCONTACTED),
    (4, "00000004", "Cliente_4", *_NOTHING, *_NOTHING, 0.0, None, *_UNCONTACTED),
    (
        5,
        "00000005",
        "Cliente_5",
        80.0,
        1,
        _JUN_1,
        _JUN_1,
        *_NOTHING,
        80.0,
        0.0,
        *_UNCONTACTED,
    ),
]
SMALL_CATEGORY_KPIS = [
    ("CRÉDITO", 270.0, 2),
    ("TARJETA", 400.0, 1),
    ("CONSUMO", None, 1),
    (None, 130.0, 2),
]

_BOUNDARY_DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2025, 9, 30),
    date(2025, 12, 1),
]
_BOUNDARY_DAYS += [
    date(2025, 12, 2),
    date(2025, 12, 17),
    date(2025, 12, 31),
    date(1900, 1, 1),
    date(2099, 12, 31),
]
_EDGE_CASE_DATES = [
    None,
    None,
    "",
    "  ",
    "sin fecha",
    "3/4/2024",
    "2024/01/31",
    "20240131",
    "2025-02-30",
    "2025",
    "2025-11",
]
_EDGE_CASE_AMOUNTS = [
    None,
    None,
    0.0,
    -0.0,
    -50.0,
    0.004,
    0.005,
    1.005,
    2.675,
    -0.125,
    NAN,
    INFINITY,
    1e13,
]
_EDGE_CASE_CELLS = [
    "1",
    "2",
    "007",
    "+3",
    "-4",
    '"5"',
    "7.0",
    " 7",
    "s/n",
    "",
    '""',
    "9223372036854775808",
    "1e2",
    " 9.5 ",
]
_EDGE_CASE_CELLS += [
    '"9,50"',
    "NaN",
    "-Inf",
    "12d",
    "2025-01-31",
    "03/04/2025",
    " sms",
    '"a ""b"", c"',
    "NA",
    "#N/A",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate random low-cardinality rows that cover nearly every tie, duplicate and boundary case.

    Customer 1 is a hot key with about a third of the rows.
    """
    rng = random.Random(seed)

    def random_id(upper_bound: int) -> int | None:
        return None if rng.random() < 0.06 else rng.randrange(-2, upper_bound)

    def random_customer_id() -> int | None:
        return 1 if rng.random() < 0.33 else random_id(60)

    def random_amount() -> float | None:
        return rng.choice(
            _EDGE_CASE_AMOUNTS
            if rng.random() < 0.15
            else [10.1, 20.2, 30.3, 50.0, 50.0, 100.0, 250.75]
        )

    def random_date() -> str | None:
        if rng.random() < 0.1:
            return rng.choice(_EDGE_CASE_DATES)
        day = rng.choice(_BOUNDARY_DAYS) - timedelta(
            days=rng.choice([0, 0, 0, -1, 1, 6, 7, 8, 14, 15, 30, 31, 90])
        )
        return day.strftime(
            rng.choice(
                ["%Y-%m-%d", "%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", " %Y-%m-%dT10:00 "]
            )
        )

    def random_text(*variants: str) -> str | None:
        return rng.choice([*variants, *variants, None, "", " "])

    def random_dni_or_phone() -> str | None:
        digits = f"{rng.randrange(160):08}"
        return rng.choice(
            [
                digits,
                f"{digits[:3]}-{digits[3:]}",
                digits[1:],
                "00000000",
                "999 999 999",
                None,
            ]
        )

    def random_debt_and_customer_ids() -> tuple[int | None, int | None]:
        if rng.random() < 0.7:
            return rng.choice(deuda)[:2]
        return random_id(140) if rng.random() < 0.5 else None, random_customer_id()

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows, k=len(rows) // 10)

    statuses = "En mora", "cancelada ", "Por vencer", "\tVía judicial"
    deuda = [
        (
            random_id(130),
            random_customer_id(),
            random_id(10),
            random_amount(),
            random_date(),
            random_text(*statuses),
        )
        for _ in range(220)
    ]
    pagos = [
        (
            random_id(400),
            *random_debt_and_customer_ids(),
            random_amount(),
            random_date(),
        )
        for _ in range(150)
    ]
    pagos += [(random_id(400), *row[1:]) for row in rng.choices(pagos, k=15)]
    tables = {
        "clientes": [
            (
                random_customer_id(),
                random_dni_or_phone(),
                random_text("Ana Paz", "Ána Paz"),
                random_dni_or_phone(),
                random_text('Av. "Sol", 1', "Jr. \\"),
                random_date(),
            )
            for _ in range(110)
        ],
        "deuda": deuda,
        "pagos": pagos,
        "gestiones_cobranza": [
            (
                random_id(150),
                random_customer_id(),
                random_text("Buzón", "se niega"),
                random_text("Sms", " sms", "\tSms", "Locución"),
                random_date(),
            )
            for _ in range(600)
        ],
        "promesas_pago": [
            (
                random_id(150),
                *random_debt_and_customer_ids()[::-1],
                random_amount(),
                random_date(),
            )
            for _ in range(200)
        ],
        "productos": [
            (
                random_id(8),
                random_text(" Plan A "),
                random_text("Salud", "salud ", "Educación"),
            )
            for _ in range(14)
        ],
        "gestores": [
            (
                random_id(5),
                "Agente",
                random_text("Legal"),
                random_date(),
                rng.choice([True, False, None]),
            )
            for _ in range(12)
        ],
        "dim_calendario": [
            (
                random_date(),
                2025,
                1,
                random_text("lunes"),
                rng.choice([True, False, None]),
            )
            for _ in range(120)
        ],
    }
    return {
        name: add_duplicates(rows) for name, rows in tables.items()
    } | _make_edge_case_archive(rng)


def _make_edge_case_archive(rng: random.Random) -> dict[str, list[tuple]]:
    files = {
        f"bronze/{table.name}.csv": [' Customer ID ,,"a, b",Fec. Venc.,É,ESTADO,Nota']
        for table in TYPED_TABLES
    }
    for lines in files.values():
        for _ in range(65):
            cells = rng.choices(_EDGE_CASE_CELLS[:8], k=3) + rng.choices(
                _EDGE_CASE_CELLS, k=4
            )
            lines.append(",".join(cells[: rng.randint(1, 7)]))
        lines += ["", " \t", lines[0]]

    files |= {
        f"raw/{name}.csv": ["Id, Nombre Completo ", "1,a", "1,a", "2,NA"]
        for name in GENERIC_TABLES
    }
    files |= {
        "raw/pagos.csv": [
            ",".join(PAGOS.columns).title(),
            "1,2,3,5.0, 2025-01 ",
            "01,2,3,5.00, 2025-01 ",
            "#N/A,,4",
            ",NA,4,",
        ],
        "raw/gestiones_cobranza.csv": [
            ",".join(GESTIONES.columns),
            '+1,None,"se niega, ""hoy""",sms,ayer',
            "2, 3 ",
        ],
        "raw/tipos [2025].csv": [
            'n,"big, n",x.y,flag,mixed,none,día,short',
            " 007 ,9223372036854775808,1e3,TRUE,1,NA,2025-01-31",
            '"-5",1,.5,false,true,,"a ""b"""',
            "",
            "null,2,3",
        ],
        "raw/a.csv.csv": ["only", "x"],
        "raw/vacío.csv": [""],
        "raw/castigos.csv": ["debt_id,Motivo", "  "],
        "raw/OTRO.CSV": ["a", "1"],
        "raw/viejo.csv/pagos.csv": ["a", "1"],
    }
    lines = [
        (path, line) for path, (_, *data_lines) in files.items() for line in data_lines
    ] + [("raw/unlisted.csv", "1")]
    return {
        "archivos_csv": [(path, header) for path, (header, *_) in files.items()],
        "lineas_csv": [(line_id, *line) for line_id, line in enumerate(lines)],
    }
