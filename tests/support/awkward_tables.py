"""Generators for small source tables full of edge cases. All data is synthetic, and much of it is deliberately malformed."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

TEXTS = [
    "",
    " ",
    "plain",
    " padded ",
    "NULL",
    "None",
    "a,b",
    "a;b",
    '"',
    '""',
    'say "hi"',
    '"quoted"',
    '",',
    "back\\slash",
    "ends\\",
    '\\"',
    "line\nbreak",
    "crlf\r\nbreak",
    "\r",
    "\n",
    "\r\n",
    "tab\t",
    "#hash",
    "æøå",
    "a\u030a",
    "🙂",
    "O'Hara",
    "\u00a0",
    "\u2028",
    "${x}",
    "x" * 5000,
    '"\n' * 1500,
]
CODES = ["MAIN", "MAIN", "MAIN", "main", "MAIN ", "SØR", "O'HARA", ""]
PERIODS = ["2024-01", "2024-02", "2024-13", "", "2024/03=x"]
IDS = [-(2**63), -5, 0, 2**53 + 1, 2**63 - 2, 2**63 - 1]
AMOUNTS = [
    "0",
    "0.00000001",
    "0.000005",
    "-0.000005",
    "1.00000499",
    "-7.5",
    "12.5",
    "99999999999999999999.99999999",
]
MONEY = ["0", "-0.50", "0.50", "12.50", "-2.49", "9999999999999999.99"]
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 4, 1),
    datetime(2024, 7, 1),
    datetime(2024, 9, 24),
    datetime(2024, 9, 30, 23, 59, 59, 999999),
    datetime(2024, 10, 1),
    datetime(2024, 10, 27, 2, 30),
    datetime(2025, 1, 1),
    datetime(1582, 10, 10),
    datetime(9999, 6, 1, 0, 0, 0, 1),
]
NUMERIC_STRINGS = [
    "12",
    "-120.50",
    "0.1",
    "007",
    "1.234565",
    "-1.234565",
    "NaN",
    "1.2E7",
    "1 200,50",
    " 3",
    "4\n",
    "",
    "1.",
    ".5",
    "+1",
    "9" * 16,
    "9" * 17,
    "9" * 20 + ".9999999",
    "9" * 21,
    "0." + "4" * 60,
    "\u0663",
]
JSON_VALUES = [
    "null",
    "true",
    "false",
    "1",
    "1.0",
    "1e0",
    "100",
    "1E2",
    "-0",
    "0.0",
    "2.5",
    "2.50",
    "0.00001",
    "1e-5",
    "10.005",
    "-10.005",
    "1e30",
    "12345678901234567890",
    '"1"',
    '"true"',
    '"a"',
    '"A"',
    '"\\u0061"',
    '""',
    '"-12.345"',
    '"on request"',
    '"2024-02-29"',
    '"2023-02-29"',
    '"2024-2-9"',
    '" x\\r\\n\\"\\\\"',
    "[]",
    "[1,2]",
    "[2,1]",
    "[1.0,2e0]",
    "{}",
    '{"Name":"N","Code":1}',
    '{"Code":1e0,"Name":"N"}',
    '{"Name":5}',
    '{"name":"n"}',
    '[{"Amount":1.005},{"Amount":"2"},null,{"Amount":1e30},{"Amount":-2.5E1},7]',
]


class RandomDataGenerator(random.Random):
    def maybe(self, value, null_rate=0.12):
        return None if self.random() < null_rate else value

    def any_of(self, options):
        return self.maybe(self.choice(options))

    def mostly(self, default, edge_cases, edge_case_rate=0.1):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def time(self):
        timestamp = datetime(2024, 1, 1) + timedelta(
            days=self.randrange(390), hours=self.choice([0, 1, 23])
        )
        return self.mostly(
            timestamp + timedelta(microseconds=self.choice([0, 0, 1, 120000])),
            BOUNDARY_TIMESTAMPS,
            0.25,
        )

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 6) + rows[:1] * 20
        self.shuffle(rows)
        return rows

    def csv(self, records):
        def format_field(text):
            should_quote = any(char in text for char in ',"\r\n') or self.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if should_quote else text

        line_endings = ["\n", "\r\n", "\n", "\r\n", "\n\n", "\r\n\r\n"]
        text = self.mostly("", ["\n", "\r\n\n"]) + "".join(
            ",".join(map(format_field, r)) + self.choice(line_endings) for r in records
        )
        offset = self.randrange(len(text) + 1)
        corrupted_texts = [
            text[:offset] + fragment + text[offset:]
            for fragment in ('"', '"x"', "\r", ",")
        ]
        return self.mostly(
            self.mostly(text, [text.rstrip("\r\n")], 0.3), corrupted_texts, 0.15
        )


def generate_edge_case_tables(seed):
    pick = RandomDataGenerator(seed)
    generators = (
        _generate_ledger,
        _generate_invoices,
        _generate_payments,
        _generate_exports,
        _generate_views,
        _generate_source_columns,
        _runs,
    )
    tables = {
        name: rows for generate in generators for name, rows in generate(pick).items()
    }
    return tables | {"payment_blocks": _generate_blocks(pick, tables["payment_files"])}


def _generate_blocks(pick, files):
    """Split each file into blocks at random byte offsets, encoding a few files as Latin-1."""
    blocks = []
    for file in files:
        content = (file["content"] or "").encode(
            pick.mostly("utf-8", ["latin-1"]), "replace"
        )
        offsets = [
            0,
            *sorted(pick.choices(range(len(content) + 1), k=pick.choice([0, 3, 12]))),
            len(content),
        ]
        for block_no, (start, end) in enumerate(zip(offsets, offsets[1:])):
            blocks.append(
                {
                    "file_id": file["file_id"],
                    "block_no": block_no,
                    "content": content[start:end],
                }
            )
    return pick.with_copies(blocks)


def _generate_ledger(pick):
    accounts = [
        {
            "account_id": i,
            "account_code": pick.mostly(f"{i % 30:05}", [""]),
            "account_name": pick.any_of(TEXTS),
            "parent_id": (
                i - 1
                if i < 22
                else {22: 23, 23: 24, 24: 22, 25: 25}.get(i, pick.any_of(range(45)))
            ),
        }
        for i in range(40)
    ]
    journals = [
        {
            "journal_id": i,
            "ledger_code": pick.choice(CODES),
            "period_name": pick.any_of(PERIODS),
            "origin": pick.any_of(TEXTS),
            "status": pick.any_of(["P", "P", "P", "U", "u"]),
            "title": pick.any_of(TEXTS),
            "control_total": pick.maybe(Decimal(pick.choice(MONEY))),
            "created_at": pick.time(),
            "corrects_id": (
                i - 1
                if 0 < i < 20
                else pick.maybe(pick.mostly(pick.randrange(90), [i]), 0.3)
            ),
            "posted_at": pick.maybe(pick.time()),
        }
        for i in [*range(1, 80), *IDS]
    ]
    lines = []
    for line_id in [*range(1, 250), *IDS]:
        for revision in pick.sample(range(1, 6), pick.choice([1, 1, 2, 3])):
            journal = pick.choice(journals)
            boundary_times = [
                journal["created_at"] + offset
                for offset in (timedelta(hours=-1), timedelta(0), timedelta(days=30))
            ]
            committed_at = pick.mostly(pick.time(), boundary_times, 0.5)
            lag = pick.choice(
                [
                    timedelta(0),
                    timedelta(hours=1),
                    timedelta(days=7),
                    timedelta(days=40),
                    -timedelta(1),
                ]
            )
            lines.append(
                {
                    "line_id": line_id,
                    "revision": revision,
                    "journal_id": pick.mostly(journal["journal_id"], [500, 501]),
                    "ledger_code": pick.any_of(CODES),
                    "period_name": pick.any_of(PERIODS),
                    "account_id": pick.any_of(range(43)),
                    "cost_centre": pick.any_of(["0110", "110", ""]),
                    "debit": pick.maybe(Decimal(pick.choice(AMOUNTS)), 0.4),
                    "credit": pick.maybe(Decimal(pick.choice(AMOUNTS)), 0.4),
                    "currency": pick.any_of(["NOK ", "NOK", ""]),
                    "description": pick.any_of(TEXTS),
                    "updated_at": pick.maybe(committed_at - lag),
                    "committed_at": committed_at,
                }
            )
    load_marks = [
        {
            "mark_id": i,
            "mark_set": pick.choice(["backfill", "backfill", "reopen", "Backfill"]),
            "ledger_code": pick.any_of(CODES),
            "period_name": pick.any_of(PERIODS),
            "after_ts": pick.maybe(pick.time(), 0.3),
            "until_ts": pick.maybe(pick.time(), 0.3),
        }
        for i in range(60)
    ]
    lines = pick.with_copies(lines)
    return {
        "ledger_accounts": accounts,
        "ledger_journals": journals,
        "ledger_lines": lines,
        "load_marks": load_marks,
        "ledger_replica": _generate_replica(lines),
    }


def _generate_replica(lines):
    """Return the ledger lines with load-time rounding applied and four injected discrepancies.

    One row is dropped, one duplicated, one moved to another period and one assigned to another account.
    """

    def round_amount(amount):
        return (
            amount
            if amount is None
            else amount.quantize(Decimal("0.00001"), ROUND_HALF_UP)
        )

    _, duplicated, moved, modified, *rest = (
        line
        | {
            "debit": round_amount(line["debit"]),
            "credit": round_amount(line["credit"]),
            "_load__run_id": "r",
        }
        for line in lines
    )
    return [
        *rest,
        duplicated,
        duplicated,
        moved | {"period_name": "2023-11"},
        modified | {"account_id": -1},
    ]


def _generate_invoices(pick):
    def generate_fields():
        return {
            "invoice_no": pick.any_of(
                ["F-1", "f-1", " F-2 ", "ø-3", "Ø-3", "", "  ", "F-4\t", 'F;"5']
            ),
            "supplier_id": pick.any_of([*range(25), *IDS]),
            "status": pick.any_of(["paid", "paid ", "Paid", ""]),
            "amount": pick.maybe(Decimal(pick.choice(MONEY))),
            "modified_at": pick.maybe(pick.time()),
        }

    def apply_random_updates(row):
        return row | dict(
            pick.sample(sorted(generate_fields().items()), pick.choice([0, 0, 1, 1, 2]))
        )

    def generate_raw_json():
        defaults = {
            "cost_centre": '"0110"',
            "is_credit_note": "true",
            "terms_days": "30",
            "amount": '"-12.50"',
        }
        members = (
            f'"{k}":{pick.mostly(v, [*JSON_VALUES, "2147483648"], 0.4)}'
            for k, v in defaults.items()
        )
        text = "{" + ",".join(member for member in members if pick.random() < 0.9) + "}"
        return pick.mostly(
            text,
            [None, "", "null", "[1]", text[:-1], text + "x", text + text, text.upper()],
            0.3,
        )

    loads = [
        (f"run-{i % 11}", time)
        for i, time in enumerate(sorted({pick.time() for _ in range(25)}))
    ]
    invoices, history = [], []
    for invoice_id in [*range(1, 90), *IDS]:
        row = generate_fields()
        for run_id, load_time in sorted(
            pick.sample(loads, pick.choice([0, 1, 3, 9])), key=lambda load: load[1]
        ):
            row = apply_random_updates(row)
            history.append(
                {
                    "invoice_id": invoice_id,
                    **row,
                    "_load__raw": generate_raw_json(),
                    "_load__load_time": load_time,
                    "_load__source_env": (
                        pick.mostly("prod", ["test"], 0.5)
                        if run_id == "run-3"
                        else "prod"
                    ),
                    "_load__run_id": pick.mostly(run_id, ["twin"]),
                    "_load__job_name": "invoices",
                    "_load__version": "1",
                    "modified_at": row["modified_at"]
                    and min(row["modified_at"], datetime(2024, 10, 1)),
                }
            )
        if pick.random() < 0.85:
            invoices.append(
                {
                    "invoice_id": invoice_id,
                    **apply_random_updates(row),
                    "supplier_name": pick.any_of(TEXTS),
                    "cost_centre": pick.any_of(["0110", ""]),
                    "terms_days": pick.any_of([0, -1, 2**31 - 1]),
                    "is_credit_note": pick.any_of([True, False]),
                    "remark": pick.any_of(TEXTS),
                    "due_date": pick.any_of([date(2024, 2, 29), date(9999, 12, 31)]),
                    "scan_score": pick.any_of(
                        [0.1, 1e-9, 1e22, float("nan"), float("-inf")]
                    ),
                }
            )
    return {"invoices": invoices, "invoice_history": pick.with_copies(history)}


def _generate_payments(pick):
    valid_times = ["2024-03-31 02:30:00", "2024-02-29 23:59:59", ""]
    invalid_times = [
        "2024-02-30 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01",
        "0000-01-01 00:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00:00 ",
        "2024-01-01 10:00:00\n",
    ]
    field_generators = {
        "payment_ref": lambda: pick.choice(["P1", "P2", ""]),
        "invoice_no": lambda: pick.choice(["F-1", " f-1", "F-2", "ø-3", "", " ", "X"]),
        "paid_at": lambda: pick.mostly(pick.choice(valid_times), invalid_times, 0.04),
        "amount": lambda: pick.mostly(pick.choice([*MONEY, ""]), NUMERIC_STRINGS, 0.06),
        "is_reversal": lambda: pick.mostly(
            pick.choice(["true", "FALSE", "tRuE", ""]), ["t", "1", " true"], 0.04
        ),
        "note": lambda: pick.choice(TEXTS),
        "channel": lambda: pick.choice(TEXTS),
    }
    files = []
    for file_id in range(120):
        columns = pick.sample(
            sorted(field_generators), pick.choice([1, 4, 6, 7])
        ) + pick.mostly([], [["amount"]])
        header = [
            pick.mostly(name, [name.upper(), name.title(), f" {name}"], 0.3)
            for name in columns
        ]
        content = pick.csv(
            [
                header,
                *(
                    [field_generators[name]() for name in columns]
                    for _ in range(pick.randrange(6))
                ),
            ]
        )
        file = {
            "file_name": f"payments_{file_id % 50}.csv",
            "content": pick.mostly(content, [None, "", "\n"], 0.06),
        }
        files.append(
            {
                **pick.mostly(file, files or [file], 0.15),
                "file_id": file_id,
                "landed_at": pick.time(),
            }
        )
    return {"payment_files": files}


def _generate_exports(pick):
    columns_by_export = {
        "budget": ["Cost Centre", "Account", "Period", "Beløp", "Locked?", "Comment"],
        "forecast": [
            "Cost Centre",
            "Account",
            "2024-11",
            "2024-12",
            "2024-1",
            "2024-10\n",
            "Comment",
        ],
        "staffing": ["Cost Centre", "Role, grade", "Årsverk", "Start date"],
        "centres": ["Cost Centre"],
    }
    values_by_column = {
        "Account": ["00001", "00002", "99999", ""],
        "Period": PERIODS,
        "Beløp": NUMERIC_STRINGS,
        "2024-11": NUMERIC_STRINGS,
    }
    tasks, chunks = [], []
    for task_id in range(130):
        export_name = pick.choice(["budget", *columns_by_export])
        columns = pick.sample(
            columns_by_export[export_name], len(columns_by_export[export_name])
        )
        columns = pick.mostly(
            columns,
            [
                columns[1:],
                [*columns, columns[0]],
                [*columns, "account"],
                [*columns, None],
            ],
            0.3,
        )
        header = pick.mostly(
            [name or "" for name in columns],
            [["other, header"], ["two\nlines", "b"]],
            0.3,
        )
        records = [
            [pick.choice(values_by_column.get(name, TEXTS)) for name in columns]
            for _ in range(pick.choice([0, 1, 4, 9]))
        ]
        text = pick.mostly("", ["\ufeff"], 0.3) + pick.mostly(
            pick.csv([header, *records]), [""], 0.05
        )
        data = text.encode()
        data = pick.mostly(
            data,
            [
                text.encode("latin-1", "replace"),
                data + b"\xc3",
                b'"\xed\xa0\x80' + data,
            ],
            0.08,
        )
        offsets = sorted(
            pick.choices(range(len(data) + 1), k=pick.choice([0, 1, 3, 12]))
        )
        offsets = pick.mostly(offsets, [[*range(min(len(data), 40))]])
        parts = [
            data[start:stop]
            for start, stop in zip([0, *offsets], [*offsets, len(data)])
        ]
        chunk_ids = [str(i) for i in pick.sample(range(len(parts)), len(parts))]
        stored_chunks = [*zip(chunk_ids, parts), ("unlisted", b'\xff"')][
            pick.mostly(0, [1], 0.05) :
        ]
        chunks += [
            {"task_id": task_id, "chunk_id": chunk_id, "content": part}
            for chunk_id, part in stored_chunks
        ]
        tasks.append(
            {
                "task_id": task_id,
                "model_id": pick.randrange(12),
                "export_name": export_name,
                "requested_at": pick.choice(BOUNDARY_TIMESTAMPS),
                "header_names": pick.maybe(columns, 0.04),
                "task_state": pick.mostly(
                    "COMPLETE", [None, "complete", "IN_PROGRESS"], 0.06
                ),
                "data_types": pick.mostly(
                    ["TEXT"] * len(columns), [None, [], ["NUMBER", None]]
                ),
                "chunk_ids": (
                    pick.choice([None, [], chunk_ids])
                    if len(chunk_ids) == 1
                    else pick.mostly(chunk_ids, [chunk_ids * 2, [*chunk_ids, None]])
                ),
            }
        )
    return {"export_tasks": tasks, "export_chunks": pick.with_copies(chunks)}


def _generate_views(pick):
    defaults = {
        "Building": '"B"',
        "CostCentre": '"0110"',
        "AnnualRent": "10.005",
        "ValidFrom": '"2024-02-29"',
        "Active": "true",
        "Landlord": '{"Name":"N","Code":1}',
        "Charges": JSON_VALUES[-1],
        "Note": "100",
        "note": "1",
        "Ref.No": "[1,2]",
        "Målt av": "null",
        "": "2.5",
        "🙂": "1",
        "\uff5e": "1",
        "it's `x`": "1",
    }

    def generate_record():
        members = [
            (key, pick.mostly(value, JSON_VALUES, 0.08))
            for key, value in defaults.items()
            if pick.random() < 0.97
        ]
        members.append(
            (
                "Id",
                pick.mostly(
                    str(pick.randrange(5)),
                    ['"1"', "null", "1.5", str(2**63), str(2**63 - 1)],
                ),
            )
        )
        members.append(
            ("Text", pick.mostly('"t"', [json.dumps(text) for text in TEXTS], 0.3))
        )
        members += pick.mostly([], [[("Building", '"twice"')], [("id", "3")]])
        pick.shuffle(members)
        text = ", ".join(
            f"{json.dumps(key, ensure_ascii=pick.random() < 0.5)}: {value}"
            for key, value in members
        )
        return pick.mostly("{" + text + "}", JSON_VALUES)

    responses = []
    for response_id in range(150):
        records = [generate_record() for _ in range(pick.choice([0, 2, 6]))]
        table = '{"table": [' + ",".join(records) + "]}"
        malformed_tables = [
            None,
            7,
            {"table": []},
            table[:-2],
            table + "]",
            '{"table": {}}',
            '{"Table": []}',
            "[]",
            "",
        ]
        malformed_tables += [
            '{"table": 1, ' + table[1:],
            table[:-1] + ', "table": 1}',
            table[:-1] + ', "x": NaN}',
        ]
        envelope = {
            "Success": pick.mostly(True, [False, "true", 1, None]),
            "Message": pick.choice([None, "No access", "", 404]),
            "TotalNumberOfRecords": pick.mostly(
                len(records), [None, 99, "2", 2.5, 2**63], 0.3
            ),
            "DataTable": pick.mostly(table, malformed_tables, 0.12),
        }
        body = json.dumps(
            {key: value for key, value in envelope.items() if pick.random() < 0.97}
        )
        malformed_bodies = [
            None,
            "",
            "<html>",
            "null",
            "[]",
            body[:-9],
            body + " x",
            body + ",1",
            f" {body}\n",
        ]
        malformed_bodies += [
            body.lower(),
            f"{body},{body}",
            body + ',"x":1',
            '{"x": [1,,2], ' + body[1:],
        ]
        responses.append(
            {
                "response_id": response_id,
                "site_id": pick.randrange(4),
                "fetched_at": pick.choice(BOUNDARY_TIMESTAMPS),
                "view_name": pick.mostly(
                    pick.choice(["leases", "work_orders"]), ["Leases"]
                ),
                "body": pick.mostly(body, malformed_bodies, 0.12),
            }
        )
    return {"view_responses": responses}


def _generate_source_columns(pick):
    names = [
        "ID",
        "id",
        "FÅR",
        "FAR",
        "BÆR",
        "BAER",
        "Ö",
        "A\u030a",
        "1A",
        "A B",
        "A$",
        "",
        "_X",
        "\u212a",
        "İ",
        "A\n",
    ]
    types = [
        "NUMBER",
        "number",
        "DATE",
        "VARCHAR",
        "TIMESTAMP",
        "int",
        "Decimal",
        "bit",
        "bool",
        "str",
        "datetime",
    ]
    rows = []
    for table_id in range(30):
        source_kind = pick.choice(["oracle", "oracle", "mssql", "export", "Oracle"])
        for described_at in pick.sample(BOUNDARY_TIMESTAMPS, pick.choice([1, 2, 5])):
            for column_no in pick.sample(range(1, 8), pick.choice([1, 4, 6])):
                rows.append(
                    {
                        "table_id": table_id,
                        "source_kind": source_kind,
                        "source_table": "t",
                        "described_at": described_at,
                        "column_no": column_no,
                        "source_name": pick.mostly(names[column_no], names, 0.4),
                        "source_type": pick.mostly(
                            types[table_id % len(types)], types, 0.3
                        ),
                        "num_precision": pick.mostly(10, [None, 0, 3, 126, -1], 0.3),
                        "num_scale": pick.mostly(2, [None, 0, -127, 11], 0.3),
                        "is_nullable": pick.any_of([True, False]),
                    }
                )
    return {"source_columns": rows}


def _runs(pick):
    rows = []
    for i in range(500):
        source_kind = pick.any_of(["oracle", "export"])
        started_at = pick.time()
        batch_sizes = [
            pick.choice([0, 100, 101, 250, 10**6])
            for _ in range(pick.choice([0, 1, 1, 1, 3]))
        ]
        duration_seconds = (40 if source_kind == "export" else 10) + sum(
            batch_sizes
        ) / 1e4
        rows.append(
            {
                "run_id": pick.choice(["a", "Z", "🙂", "\uff5e"]) + str(i),
                "created_at": started_at,
                "job_name": pick.mostly(
                    pick.choice(["nightly", "Nightly", "hourly"]), [f"rare-{i % 9}"]
                ),
                "source_env": pick.mostly("prod", ["test", "Prod", ""], 0.2),
                "source_kind": source_kind,
                "status": pick.mostly(
                    "done", ["error", "error", "running", "Done"], 0.35
                ),
                "started_at": pick.maybe(started_at, 0.05),
                "error_message": pick.any_of(TEXTS),
                "stopped_at": pick.maybe(
                    started_at
                    + timedelta(
                        seconds=pick.mostly(duration_seconds, [0, -5, 1e-6, 86400])
                    ),
                    0.05,
                ),
                "batches": pick.maybe(
                    [
                        pick.maybe(
                            {
                                "file_no": 0,
                                "n_rows": pick.maybe(size, 0.03),
                                "size_bytes": size * 300,
                            },
                            0.03,
                        )
                        for size in batch_sizes
                    ]
                ),
            }
        )
    return {"load_runs": rows}
