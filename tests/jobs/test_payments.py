"""Test the payment jobs against a plain Python reference implementation that parses each file."""

from collections import defaultdict

from quayside.jobs.payments import loads
from tests.support.plain_parsers import validate_payment_file
from tests.support.tables import assert_same_rows, dicts, read_rows


def accepted_records(content):
    valid_records, errors = validate_payment_file(content)
    return [] if errors else valid_records


def test_only_valid_files_are_loaded(spark, data_dir):
    files = read_rows(data_dir, "payment_files")
    expected = [
        {"file_id": file["file_id"], **record}
        for file in files
        for record in accepted_records(file["content"])
    ]
    assert_same_rows(dicts(loads.payment_files_load(spark, data_dir)), expected)


def test_rejected_files_are_listed_with_first_error(spark, awkward_dir, database):
    loads.payment_files_load(spark, awkward_dir, database)
    expected = [
        {
            "file_id": file["file_id"],
            "reason": errors[0][1],
            "n_bad_records": len(errors),
        }
        for file in read_rows(awkward_dir, "payment_files")
        if (errors := validate_payment_file(file["content"])[1])
    ]
    assert_same_rows(
        dicts(spark.table(f"{database}.payments__rejected").select(*expected[0])),
        expected,
    )


def test_every_record_is_either_loaded_or_quarantined(spark, data_dir, database):
    loaded, quarantined = [], []
    for file in read_rows(data_dir, "payment_files"):
        valid_records, errors = validate_payment_file(file["content"])
        loaded += [{"file_id": file["file_id"], **record} for record in valid_records]
        quarantined += [
            dict(
                zip(
                    ("file_id", "record_no", "reason", "bad_value"),
                    (file["file_id"], *error),
                )
            )
            for error in errors
        ]
    assert_same_rows(
        dicts(loads.payment_rows_quarantine(spark, data_dir, database)), quarantined
    )
    assert_same_rows(
        dicts(spark.table(f"{database}.payment_records__transient")), loaded
    )


def test_files_split_into_blocks_load_same_as_unsplit_files(spark, data_dir, database):
    blocks_by_file = defaultdict(dict)
    loaded = []
    quarantined = []
    for block in read_rows(data_dir, "payment_blocks"):
        blocks_by_file[block["file_id"]][block["block_no"]] = block["content"]
    for file_id, blocks in blocks_by_file.items():
        try:
            valid_records, errors = validate_payment_file(
                b"".join(blocks[block_no] for block_no in sorted(blocks)).decode()
            )
        except UnicodeDecodeError:
            valid_records, errors = [], [(0, "bad_csv", None)]
        loaded += [{"file_id": file_id, **record} for record in valid_records]
        quarantined += [
            dict(
                zip(("file_id", "record_no", "reason", "bad_value"), (file_id, *error))
            )
            for error in errors
        ]
    assert_same_rows(
        dicts(loads.payment_archive_load(spark, data_dir, database)), loaded
    )
    assert_same_rows(
        dicts(spark.table(f"{database}.payment_archive__quarantine__transient")),
        quarantined,
    )


def test_stream_deduplicates_redelivered_files(spark, data_dir):
    files = {
        (file["file_name"], file["content"])
        for file in read_rows(data_dir, "payment_files")
    }
    expected = [
        {"file_name": name, **record}
        for name, content in files
        for record in accepted_records(content)
    ]
    assert_same_rows(dicts(loads.stream_payment_files(spark, data_dir)), expected)


def test_payments_are_matched_by_normalized_invoice_number(spark, data_dir):
    def normalize_invoice_no(text):
        return (text or "").strip(" ").encode().upper().decode()

    amounts_by_invoice_no = defaultdict(lambda: ([], []))
    for invoice in read_rows(data_dir, "invoices"):
        amounts_by_invoice_no[normalize_invoice_no(invoice["invoice_no"])][0].append(
            invoice["amount"] or 0
        )
    payments = {
        (
            record["payment_ref"],
            record["invoice_no"],
            record["amount"],
            record["is_reversal"],
        )
        for file in read_rows(data_dir, "payment_files")
        for record in accepted_records(file["content"])
    }
    for _, invoice_no, amount, is_reversal in payments:
        amounts_by_invoice_no[normalize_invoice_no(invoice_no)][1].append(
            (amount or 0) * (-1 if is_reversal else 1)
        )

    def get_reconciliation_status(billed, paid):
        if not billed or not paid:
            return "unpaid" if billed else "no_invoice"
        return "settled" if sum(billed) == sum(paid) else "differs"

    expected = [
        {"invoice_no": key, "n_invoices": len(billed), "billed": sum(billed)}
        | {
            "n_payments": len(paid),
            "paid": sum(paid),
            "finding": get_reconciliation_status(billed, paid),
        }
        for key, (billed, paid) in amounts_by_invoice_no.items()
        if key
    ]
    assert_same_rows(dicts(loads.invoice_payment_match(spark, data_dir)), expected)
