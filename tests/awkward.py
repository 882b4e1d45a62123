"""Small raw tables covering edge cases: ties, nulls, duplicates and malformed values.

All phone numbers, tax IDs, names and corrupted text are synthetic.
"""

import random

from dealerlake.columns import AMOUNTS
from dealerlake.sources.inputs import CLAIM_FIELDS, REPORT_FIELDS
from tests.support import day, load

_BLANKS = [None, "", " ", "   "]
_PHONES = [f"9000000{number:02}" for number in range(40)]
_TAX_IDS = [f"2000000000{number}" for number in range(6)]
_AMOUNTS = ["10", "10,00", "11.80", "12,5", "9.99", "5", "3", "2"] * 4 + [
    *(
        "-0,005",
        "1,005",
        "1e3",
        "1,5E+02",
        "+.5",
        "7.",
        "\t8,20\n",
        " 4 ",
        "-20",
        "0",
        "1e-9",
    ),
    *(
        "1.234,56",
        "1,234.50",
        "S/ 12,50",
        "(3,00)",
        "NaN",
        "Infinity",
        "-",
        "1d",
        "１２",
        "\t",
    ),
    *(
        "9999999999999999.99",
        "9999999999999999.995",
        "99999999999999999",
        "1e40",
        "1_0",
    ),
]
_VALUES = {
    "telf_cliente": _PHONES
    + ["999999999"] * 12
    + [
        "51900000001",
        "+51 900-000-002",
        " 900000003 ",
        "0051900000004",
        "519000000",
        "S/N",
    ]
    + ["９００００００００", "900000005\n", "900000006 / 900000007", "#900000008"],
    "fecha": ["01/03/2025", "09/03/2025", "28/02/2025", "30/12/2024", "31/05/2025"] * 4
    + [
        "01/06/2025",
        "02/11/2025",
        "01/01/2025",
        "29/02/2024",
        "01/01/1900",
        "15/07/2052",
    ]
    + [
        "29/02/2025",
        "1/3/2025",
        " 01/03/2025",
        "2025-03-01",
        "00/00/0000",
        "01/03/2025\n",
    ]
    + ["01/03/2025 10:00", "10/10/1582"],
    "hora": ["10:00"] * 8
    + ["12:00", "12:01", "08:00", "00:00", "23:59", "02:30", "01:30"] * 2
    + ["24:00", "9:05", "10:60", "10:00:00", "10.00", "10:00 "],
    **dict.fromkeys(AMOUNTS, _AMOUNTS),
    "ruc_entidad": _TAX_IDS * 3
    + ["20-00000000-1", "RUC 20000000002", "2000000000", "S/R"],
    "entidad": [
        "ALFA S.A.",
        "Alfa SA",
        "ALFA  S.A.",
        "BETA",
        "BETA\t",
        "GAMMA",
        ". .",
        "😀",
        "Ｚ",
    ],
    "canal": ["WEB", "web", " WEB ", "WEB\t", "WEB\xa0", "MÓDULO", "MÓDULO", "TIENDA"],
    "estado": ["BAJA", "RETENIDO"] * 4
    + ["baja", "Retenido ", "BAJA\t", "PENDIENTE", "ANULADO"],
    "usuario": ["u1", "U1", "u2", "u3", "u4", "u5 "],
    "ejecutivo": ["ANA", "LUIS"],
    "nombre_cliente": ["Eva", "EVA", " José "],
    "cliente": [f"C{number}" for number in range(5000)] + ["c1", "c2"] * 10,
    "motivo": ["PRECIO", "precio", "MUDANZA"],
    "plan_tarifa": ["A", "B"],
    "observacion": [
        '"urgente" ya',
        'a"b',
        '""',
        "a\tb",
        "a\\",
        '\\"',
        "a || b",
        "a\nb",
        "a\r\nb",
    ]
    + ["a\rb", "NULL", "x" * 5000, "😀 "],
}
_VALUES["ruc"] = _VALUES["ruc_entidad"]

# Covers out-of-order load IDs, tied arrival times, empty loads at every position within a period,
# a one-month gap, and a period that is not a valid month.
_LOADS = [
    (load(1, "2024-12", -80), 0),
    (load(2, "2024-12", -70), 150),
    (load(3, "2025-01", -50), 100),
    (load(4, "2025-01", 5), 0),
    (load(9, "2025-03", 1), 300),
    (load(8, "2025-03", 10), 0),
    (load(6, "2025-03", 20), 300),
    (load(7, "2025-03", 20), 500),
    (load(10, "2025-04", -5), 0),
    (load(11, "2025-05", 70), 200),
    (load(-12, "2025-06", 100), 200),
    (load(2**40, "2025/7: x%41", 130), 30),
]


def _generate_record(rng: random.Random, fields: tuple[str, ...]) -> dict:
    return {
        name: rng.choice(_BLANKS if rng.random() < 0.12 else _VALUES[name])
        for name in fields
    }


def _generate_report_rows(rng: random.Random) -> list[dict]:
    records = [_generate_record(rng, REPORT_FIELDS) for _ in range(700)]
    records += [dict.fromkeys(REPORT_FIELDS, blank) for blank in _BLANKS] * 3
    records += [{name: name for name in REPORT_FIELDS}] * 3
    load_sizes = [(entry["load_id"], size) for entry, size in _LOADS] + [(404, 20)]
    rows = [
        {"load_id": load_id, **record}
        for load_id, size in load_sizes
        for record in rng.choices(records, k=size)
    ]
    rng.shuffle(rows)
    return rows


def _generate_claim_rows(rng: random.Random) -> list[dict]:
    records = [_generate_record(rng, CLAIM_FIELDS) for _ in range(300)]
    return [
        {
            "source_file": "raw/claims.tsv",
            "periodo": rng.choice(["2025-02", "2025-03", "2025-05"]),
            "received_at": day(rng.randrange(3)),
            **record,
        }
        for record in rng.choices(records, k=500)
    ]


def _generate_office_file(rng: random.Random) -> bytes:
    optional_columns = [
        "MONTO TOTAL",
        " TOTAL ",
        "Monto_Rp",
        "RUC",
        "Ruc_Entidad",
        "CANAL",
        "_caja",
        "",
    ]
    header = [
        rng.choice(["TELF_CLIENTE", "TELF CLIENTE", "Telf_Cliente"]),
        "FECHA",
        "Hora\xa0",
    ]
    header += rng.sample([*optional_columns, "ENTIDAD", "ESTADO", "AÑO"], 5)
    rng.shuffle(header)
    lines = ["\t".join(header)]
    for _ in range(rng.randrange(12)):
        pools = (
            _VALUES.get("_".join(name.lower().split()), ["x", "é"]) for name in header
        )
        values = [rng.choice([*pool[:60], "", " "]).replace("\n", "") for pool in pools]
        values = [f'"{v}"' if "\t" in v or rng.random() < 0.1 else v for v in values]
        malformed_rows = [values[:3], [*values, "", "extra"], [" ", ""], header]
        lines.append("\t".join(rng.choice([values] * 6 + malformed_rows)))
    text = rng.choice(["\n", "\r\n"]).join([*rng.choice([[], ["", " \t"]]), *lines])
    text += rng.choice(["", "\n", "\r"])
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "latin-1"]), "replace")


def _generate_landing_files(rng: random.Random) -> list[dict]:
    malformed_files = [
        b"",
        b"\n \t\n",
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbfFECHA\tHORA\t\xff",
    ]
    malformed_files += [b"FECHA;HORA\n1;2"]
    malformed_files += [
        b"TELF_CLIENTE\tFECHA\tHORA\tRuc\tRUC\n1",
        b"TELF_CLIENTE\tFECHA\tHORA\t\t\n1",
    ]
    contents = [_generate_office_file(rng) for _ in range(40)] + malformed_files
    paths = [
        f"raw/{office}/{month}/{office}.tsv"
        for office in ("north", " north", "a.b")
        for month in ("2024/11", "2024/12", "2025/01", "2025/03", "2025/05")
    ] * 3
    paths += [
        "raw/a.b/2025/03/aXb.tsv",
        "raw/north/2025/13/north.tsv",
        "raw/north.tsv",
        "",
    ]
    paths += [
        "raw/north/2025/03/North.tsv",
        "raw/north/2025/03/north.tsv\n",
        "raw//2025/03/.tsv",
    ]
    return [
        {
            "file_id": file_id,
            "file_path": rng.choice(paths),
            "received_at": day(rng.randrange(3)),
            "file_bytes": content,
        }
        for file_id, content in enumerate(contents + rng.choices(contents, k=30))
    ]


def _generate_payments(rng: random.Random) -> list[dict]:
    return [
        {
            "payment_id": payment_id,
            "periodo": rng.choice(["2024-06", "2025-03", "2025-05"]),
            "ordered_at": day(rng.randrange(3)),
            "ruc": rng.choice([*_VALUES["ruc"], *_BLANKS, "29999999999"]),
            "amount_cents": rng.choice([1, 1050, 1050, -399, None, 2**63 - 1]),
            "status": rng.choice(
                ["paid"] * 6 + ["PAID", "paid ", "rejected", "pending", None]
            ),
        }
        for payment_id in range(150)
    ]


def tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "report_loads": [entry for entry, _ in _LOADS],
        "report_rows": _generate_report_rows(rng),
        "claim_rows": _generate_claim_rows(rng),
        "landing_files": _generate_landing_files(rng),
        "dealer_payments": _generate_payments(rng),
    }
