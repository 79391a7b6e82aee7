"""Small test tables in which nearly every row is an edge case.

All data is synthetic, including the names, the tax codes and the deliberately malformed dates and
JSON. Values are drawn from short lists, so ties, duplicates and collisions are common. Foreign keys
are often orphaned, and each table is skewed so that one key holds about a third of the rows.
"""

import hashlib
import json
import random
from datetime import date, datetime, timedelta

from fitsync.sources.schemas import RECORD_FIELDS

COMBINING_GRAVE = "\N{COMBINING GRAVE ACCENT}"
COMPANIES = [189, 189, 189, 1, 2, 3, 4, -5]
NAMES = ["Ada", "ADA ", "Adà", "Ugo", ""]
SURNAMES = [
    *[
        "Verdi",
        "VERDI ",
        "Verdì",
        f"Verdi{COMBINING_GRAVE}",
        "Verde",
        "Verd",
        "Vedi",
        "Veerdi",
        "Evrdi",
    ],
    *[
        " Zeta",
        "D'Oro",
        "de Oro",
        "Doro",
        "#Uno",
        "",
        "x",
        "Ørn",
        "Зуев",
        "Зуева",
        "岫",
        "澜",
    ],
]
LABELS = [
    "Umidità",
    "UMIDITÀ ",
    f"umidita{COMBINING_GRAVE}",
    "Fumi, nebbie",
    'Zona "A"',
    "",
    " ",
    "zinco",
]
CODES = [None, "", " ", "ab1", "AB1", " AB1", "AB3", "AB3 ", "AB7", "xxxxxxxxxxxxxxx0"]
TEXTS = [
    *[
        None,
        "",
        "  ",
        "\t",
        "\xa0",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        "\r\n",
        "-",
        "null",
    ],
    *[
        " a, b ",
        '"',
        '""',
        'q"q',
        "x\ry\r\nz\n",
        "\\",
        '\\"',
        "\\u001F",
        "🌡 è",
        "\x01\x7f",
    ],
]
DATE_STRINGS = [
    *[
        None,
        None,
        "0000-00-00",
        "0000-00-00 00:00:00",
        "",
        "2025-02-30",
        "2025-05-00",
        "2025-1-5",
    ],
    *[
        "2026-03-31",
        "2026-04-01",
        "2026-05-31",
        "2026-06-01",
        "2024-02-29",
        "0001-01-01",
    ],
    *[" 2025-01-05", "2025-01-05\n", "0000-01-01", "2025-01-05 10:00:00"],
]
TIMESTAMP_STRINGS = DATE_STRINGS + [
    *[
        "2025-01-05T00:30:00+02:00",
        "2025-01-05T23:30:00.123456-01:00",
        "2025-01-05T10:00:00.5Z",
    ],
    *[
        "2025-01-05T24:00:00",
        "2025-01-05 10:00",
        "2025-01-05Z",
        "05/01/2025",
        "da firmare",
    ],
]
TIMESTAMPS = [
    datetime(2017, 5, 5, 8),
    datetime(2020, 12, 31, 23, 30),
    datetime(2024, 1, 31, 0, 20),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 30),
    datetime(2025, 3, 30, 0, 59, 59, 999000),
    datetime(2025, 3, 30, 1),
    datetime(2025, 7, 1),
    datetime(2025, 10, 26, 0, 30),
    datetime(2025, 10, 26, 1, 30, 0, 120000),
    datetime(2026, 2, 1, 9),
]
VERSIONS = [f"2026-03-{day}T03:00:00.000Z" for day in (26, 27, 28)]


def fingerprint_of(record: dict) -> str:
    def to_iso_string(value):
        timestamp = (
            value if isinstance(value, datetime) else datetime(*value.timetuple()[:3])
        )
        return timestamp.isoformat(timespec="milliseconds") + "Z"

    fields = {name: record.get(name) for name in RECORD_FIELDS}
    payload = json.dumps(
        fields, separators=(",", ":"), ensure_ascii=False, default=to_iso_string
    )
    return hashlib.sha1(payload.encode()).hexdigest()


class RandomDataGenerator(random.Random):
    def link(self, max_id: int) -> int:
        """Return a foreign key that is skewed towards 1 and sometimes matches no row."""
        return 1 if self.random() < 0.33 else self.randint(1, max_id + 1 + max_id // 20)

    def rarely(self, value, probability: float = 0.15):
        return value if self.random() < probability else None

    def deleted(self):
        return self.rarely(self.choice(TIMESTAMPS))


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    return _generate_source_tables(rng) | {
        "stored_rows": _generate_stored_rows(rng),
        "sync_runs": _generate_sync_runs(rng),
    }


def _generate_source_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    pick = rng.choice

    def make_table(num_rows: int, make_row) -> list[dict]:
        return [
            {"id": id_, "deleted_at": rng.deleted(), **make_row()}
            for id_ in range(1, num_rows + 1)
        ]

    def make_patient():
        return {
            "name": pick(NAMES),
            "surname": pick(SURNAMES),
            "fiscal_code": pick(
                [pick(CODES), f"C{rng.randrange(70)}", f"c{rng.randrange(70)}"]
            ),
            "email": pick(
                [None, "", "ab1", *[f"{rng.randrange(60)}@posta.invalid "] * 6]
            ),
            "birthdate": pick([None, date(1980, 1, 1), date(1990, 2, 2)]),
            "company_id": pick(COMPANIES),
        }

    def make_employment():
        return {
            "office_id": rng.link(len(COMPANIES)),
            "patient_id": rng.link(120),
            "duty_id": rng.rarely(rng.link(10), 0.85),
            "duty_alias": pick([None, None, "", "Capo"]),
            "end_date": rng.rarely(
                pick([date(2020, 12, 31), date(2021, 1, 1), date(2099, 1, 1)])
            ),
        }

    def make_examination():
        return {
            "assumption_id": rng.link(240),
            "user_id": rng.link(4),
            "description": pick([None, "Periodica", "Prima, visita"]),
            "no_show": pick([0] * 8 + [1, 2]),
            "start_date": pick(TIMESTAMPS),
            "result": pick([None, "", " ", "Non idoneo", "idoneo", *["Idoneo"] * 6]),
            "result_file_date": pick([None, pick(TIMESTAMP_STRINGS)]),
            "release_date": pick(DATE_STRINGS),
            "expiration_date": pick([None, pick(DATE_STRINGS)]),
            "transmission_date": pick(DATE_STRINGS),
            "prescription_to_company": pick(TEXTS),
            "created_at": rng.rarely(pick(TIMESTAMPS), 0.9),
        }

    def make_examination_detail():
        return {"examination_id": rng.link(800), "test_id": rng.randint(95, 121)}

    def make_medical_test():
        return {
            "description": pick(LABELS),
            "periodicity": pick([-1, 0, 1, 12, 1200, 2**31 - 1]),
        }

    def make_duty():
        return {
            "office_id": rng.rarely(rng.link(8), 0.9),
            "base_periodicity": pick([None, 0, 6]),
        }

    offices = make_table(
        len(COMPANIES), lambda: {"name": pick(LABELS), "business_name": pick(TEXTS)}
    )
    return {
        "patients": make_table(120, make_patient),
        "assumptions": make_table(240, make_employment),
        "examinations": make_table(800, make_examination),
        "examination_details": make_table(3000, make_examination_detail),
        "offices": [
            row | {"company_id": company_id}
            for row, company_id in zip(offices, COMPANIES)
        ],
        "duties": make_table(10, make_duty),
        "duty_has_risk": make_table(
            40, lambda: {"duty_id": rng.link(10), "risk_id": rng.link(20)}
        ),
        "risks": make_table(20, lambda: {"description": pick(LABELS)}),
        "tests": make_table(120, make_medical_test),
        "users": make_table(
            4, lambda: {"name": pick(NAMES), "surname": pick(SURNAMES)}
        ),
    }


def _generate_stored_rows(rng: RandomDataGenerator) -> list[dict]:
    pick = rng.choice
    mutable_fields = {
        "prescriptions": TEXTS,
        "judgement_date": TIMESTAMP_STRINGS,
        "office_location": [None, "", "Sede"],
        "expiration_date": [None, date(2026, 1, 1)],
        "last_visit_date": [None, *TIMESTAMPS],
        "base_periodicity": [None, 0, 12],
    }

    def make_employee_variants() -> list[dict]:
        """Return two variants of an employee record, which it switches between across versions."""
        base_record = {
            name: pick(values) for name, values in mutable_fields.items()
        } | {
            "last_name": pick([None, *SURNAMES]),
            "first_name": pick([None, *NAMES]),
            "fiscal_code": (
                pick(CODES) if rng.random() < 0.25 else f"C{rng.randrange(200)}"
            ),
        }
        changed_fields = rng.sample(list(mutable_fields), pick([1, 1, 2]))
        return [
            base_record,
            base_record | {name: pick(mutable_fields[name]) for name in changed_fields},
        ]

    rows = []
    for company_id, num_employees, num_exports, num_snapshots in [
        *[(189, 110, 3, 2), (1, 30, 3, 1), (2, 30, 2, 0), (3, 12, 1, 2)],
        *[(4, 25, 2, 1), (-5, 25, 3, 1), (6, 5, 0, 1)],
    ]:
        employees = [make_employee_variants() for _ in range(num_employees)]
        employees += [employees[0]] * (num_employees // 2)
        for version in rng.sample(VERSIONS, num_exports):
            metadata = {"company_id": company_id, "kind": "export", "version": version}
            rows += [
                pick(variants) | metadata
                for variants in employees
                if rng.random() < 0.9
            ]
        for version in rng.sample(VERSIONS, num_snapshots):
            metadata = {
                "company_id": company_id,
                "kind": "snapshot",
                "version": version,
            }
            for record in [
                pick(pick(employees[1:num_employees])) for _ in range(num_employees)
            ]:
                correct_hash = fingerprint_of(record)
                stored_hash = pick(
                    [None, "", correct_hash.upper(), *[correct_hash] * 9]
                )
                rows.append(record | metadata | {"_hash": stored_hash})
    unchanged = make_employee_variants()[0] | {"company_id": 8, "version": VERSIONS[0]}
    rows += [
        unchanged | {"kind": "snapshot", "_hash": h}
        for h in (fingerprint_of(unchanged), "")
    ]
    rows.append(unchanged | {"kind": "export"})
    rng.shuffle(rows)
    # These rows are as sparse as the run log's records, so some log entries confirm them as accepted.
    minimal_row = {"company_id": 9, "kind": "export", "version": VERSIONS[0]}
    rows += [minimal_row | {"fiscal_code": f"C{i % 8}"} for i in range(12)]
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows, 1)]


def _generate_sync_runs(rng: RandomDataGenerator) -> list[dict]:
    pick = rng.choice
    codes = CODES + [f"C{i}" for i in range(12)]
    malformed_results = [
        None,
        0,
        [],
        "fine",
        '{"taxIdCode":"AB1","success":true}',
        {},
        {"success": True},
    ]

    def maybe_corrupt(body: str, key: str):
        if rng.random() < 0.8:
            return body
        non_list_bodies = [json.dumps({key: value}) for value in (None, {}, "[]")]
        return pick(
            [
                None,
                "",
                "<html>",
                body[:-2],
                body + "]",
                body + body,
                f"[{body}]",
                *non_list_bodies,
            ]
        )

    runs = []
    for run_id in rng.sample(range(1, 1000), 260):
        sent_codes = [pick(codes) for _ in range(rng.randrange(7))]
        entries = [
            {
                "taxIdCode": code,
                "visitFrequency": pick([None, 6]),
                "prescriptionsLimitations": "-",
            }
            for code in sent_codes
        ]
        success_values = [True, True, True, "true", False, "TRUE", 1, None]
        results = [
            {"taxIdCode": code, "success": pick(success_values)}
            for code in sent_codes + [pick(sent_codes + codes), 7]
            if rng.random() < 0.75
        ]
        results.insert(rng.randint(0, len(results)), pick(malformed_results))
        request = json.dumps(
            {"employeeDataList": entries + (rng.rarely([None, {}], 0.05) or [])}
        )
        response = json.dumps({"saveResultList": results}, indent=pick([None, 1]))
        run_at = datetime(
            2026, 3, rng.randint(10, 31), pick([2, 22, 23]), 0, 0, pick([0, 999999])
        )
        run = {
            "run_id": run_id,
            "company_id": pick([*COMPANIES, 8, 9]),
            "execution_id": pick(["a", "b"]),
            "run_at": run_at,
            "logged_at": run_at + timedelta(days=rng.randrange(9)),
            "dry_run": rng.random() < 0.1,
            "compare_version": rng.rarely(pick(["", *VERSIONS])),
            "written_version": rng.rarely(pick(VERSIONS), 0.4),
            "request_body": rng.rarely(
                maybe_corrupt(request, "employeeDataList"), 0.92
            ),
            "status_code": pick([None, 199, 299, 300, 500, *[200] * 20]),
            "response_body": maybe_corrupt(response, "saveResultList"),
        }
        runs += [run] * pick([1, 1, 1, 2, 3])
    rng.shuffle(runs)
    return runs
