"""Small test cases with hand-calculated results. All phone numbers and tax IDs are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

from dealerlake.analytics import queries as analytics
from dealerlake.quality.queries import amount_consistency, amount_recovery
from tests.support import day, make_report_row, load, collect_sorted, write_tables

MARCH, APRIL = 3, 4
LOADS = [load(MARCH, "2025-03", 1), load(APRIL, "2025-04", 31)]


def make_phone(number: int) -> str:
    return f"9{number:08}"


def date_after(days: int) -> str:
    return f"{date(2025, 1, 1) + timedelta(days):%d/%m/%Y}"


def test_each_claim_gets_one_settlement_status(spark, tmp_path):
    def make_claim(
        month: int, phone: str | None, dealer: str | None, total: str = "10"
    ) -> dict:
        return load(0, f"2025-0{month}", 1) | make_report_row(
            0, phone, ruc=dealer, total=total
        )

    report_rows = [
        make_report_row(APRIL, make_phone(1), ruc_entidad="1", total="8"),
        make_report_row(MARCH, make_phone(2), ruc_entidad="2", total="10"),
        make_report_row(APRIL, make_phone(2), ruc_entidad="2", total="10"),
        make_report_row(MARCH, make_phone(3), ruc_entidad="9", total="10"),
        make_report_row(MARCH, "999999999", ruc_entidad="5", total="10"),
        make_report_row(MARCH, make_phone(6), total="10"),
        make_report_row(MARCH, make_phone(7), total="10"),
    ]
    claims = [
        make_claim(MARCH, make_phone(1), "1"),
        make_claim(MARCH, make_phone(2), "2"),
        make_claim(APRIL, make_phone(2), "2"),
        make_claim(MARCH, make_phone(3), "3"),
        make_claim(MARCH, make_phone(4), "4"),
        make_claim(MARCH, "999999999", "5"),
        make_claim(MARCH, make_phone(6), "6"),
        make_claim(MARCH, make_phone(7), None),
        make_claim(MARCH, None, "8"),
    ]
    data_dir = write_tables(
        tmp_path, report_loads=LOADS, report_rows=report_rows, claim_rows=claims
    )
    actual = {
        (row.pop("ruc_entidad"), row.pop("_periodo")): {
            key: row[key] for key in row if row[key]
        }
        for row in analytics.claim_settlements(spark, data_dir).toArrow().to_pylist()
    }
    base_metrics = {"claims": 1, "claimed_total": 10}
    assert actual == {
        ("1", "2025-03"): base_metrics
        | {"granted": 1, "granted_total": 8, "open_balance": 2},
        ("2", "2025-03"): base_metrics | {"granted": 1, "granted_total": 10},
        ("2", "2025-04"): base_metrics | {"repeated": 1, "repeated_total": 10},
        ("3", "2025-03"): base_metrics | {"disputed": 1, "open_balance": 10},
        ("4", "2025-03"): base_metrics | {"unreported": 1, "open_balance": 10},
        ("5", "2025-03"): base_metrics | {"unverifiable": 1, "unchecked_total": 10},
        ("6", "2025-03"): base_metrics | {"unverifiable": 1, "unchecked_total": 10},
        (None, "2025-03"): base_metrics | {"unverifiable": 1, "unchecked_total": 10},
        ("8", "2025-03"): base_metrics | {"without_key": 1, "unchecked_total": 10},
    }


def test_clawback_window_includes_day_90_and_counts_recent_retentions_separately(
    spark, tmp_path
):
    def make_request(dealer: int, outcome: str, days: int) -> dict:
        fields = {
            "ruc_entidad": str(dealer),
            "estado": outcome,
            "fecha": date_after(days),
        }
        return make_report_row(APRIL, make_phone(dealer), **fields)

    report_rows = [make_request(days, "RETENIDO", 0) for days in (89, 90, 91)]
    report_rows += [make_request(days, "BAJA", days) for days in (89, 90, 91)]
    # 30 April, the last reported day, is day 119.
    report_rows += [make_request(1, "RETENIDO", 29), make_request(2, "RETENIDO", 30)]
    data_dir = write_tables(tmp_path, report_loads=LOADS, report_rows=report_rows)
    assert collect_sorted(
        analytics.retention_clawbacks(spark, data_dir).drop("_periodo")
    ) == [
        ("1", 1, 0, 0, 10, 0),
        ("2", 1, 0, 1, 10, 0),
        ("89", 1, 1, 0, 10, 10),
        ("90", 1, 1, 0, 10, 10),
        ("91", 1, 0, 0, 10, 0),
    ]


def test_gap_over_30_days_opens_new_cancellation_case(spark, tmp_path):
    report_rows = [
        make_report_row(
            MARCH, make_phone(1), fecha=date_after(0), estado="BAJA", ruc_entidad="1"
        ),
        make_report_row(
            MARCH, make_phone(1), fecha=date_after(30), estado="BAJA", ruc_entidad="2"
        ),
        make_report_row(
            APRIL,
            make_phone(1),
            fecha=date_after(30),
            estado="Retenido",
            ruc_entidad="2",
        ),
        make_report_row(APRIL, make_phone(1), None, fecha=date_after(60), estado=" "),
        make_report_row(APRIL, make_phone(1), None, fecha=date_after(91)),
        make_report_row(APRIL, "999999999"),
    ]
    data_dir = write_tables(tmp_path, report_loads=LOADS, report_rows=report_rows)
    assert collect_sorted(analytics.cancellation_cases(spark, data_dir)) == [
        (make_phone(1), date(2025, 1, 1), date(2025, 3, 2), 4, 3, 2, 1, "RETENIDO", 30),
        (make_phone(1), date(2025, 4, 2), date(2025, 4, 2), 1, 1, 0, 0, None, 0),
    ]


def test_amounts_due_are_aggregated_across_dealer_tax_ids(spark, tmp_path):
    old_ruc, new_ruc = "20000000001", "20000000002"
    cancellation_fields = {"estado": "BAJA", "fecha": date_after(99)}
    report_rows = [
        make_report_row(
            MARCH,
            make_phone(1),
            "30",
            ruc_entidad=old_ruc,
            entidad="ALFA S.A.",
            estado="RETENIDO",
        ),
        make_report_row(MARCH, make_phone(2), "50", ruc_entidad=old_ruc),
        make_report_row(
            APRIL,
            make_phone(1),
            "5",
            ruc_entidad=new_ruc,
            entidad="Alfa SA",
            **cancellation_fields,
        ),
    ]
    transfers = [
        ("20-00000000-2", 6025, "paid"),
        (old_ruc, 999, "rejected"),
        ("21", -100, "paid"),
    ]
    payments = [
        {
            "payment_id": n,
            "periodo": "2025-03",
            "ruc": ruc,
            "amount_cents": cents,
            "status": status,
        }
        for n, (ruc, cents, status) in enumerate(transfers)
    ]
    tables = {
        "report_loads": LOADS,
        "report_rows": report_rows,
        "dealer_payments": payments,
    }
    data_dir = write_tables(tmp_path, **tables)
    assert [
        row[1:] for row in collect_sorted(analytics.dealer_amounts_due(spark, data_dir))
    ] == [
        ("2025-03", 0, 0, 1, -1, 1, 1),
        ("2025-03", 80, 30, 1, Decimal("60.25"), Decimal("-10.25"), Decimal("-10.25")),
        ("2025-04", 5, 0, 0, 0, 5, Decimal("-5.25")),
    ]


def test_amount_consistency_allows_five_cent_tolerance(spark, tmp_path):
    shares = {"monto_operador": "50", "monto_rp": "30", "monto_retail": "20"}
    amounts = [
        ("100,05", "118,06"),
        ("100,06", "118,07"),
        ("100", "118,05"),
        ("100", "118,06"),
    ]
    report_rows = [
        make_report_row(
            MARCH,
            make_phone(dealer),
            amount,
            ruc_entidad=str(dealer),
            total=total_with_tax,
            **shares,
        )
        for dealer, (amount, total_with_tax) in enumerate([*amounts, ("10000", "118")])
    ]
    data_dir = write_tables(tmp_path, report_loads=LOADS, report_rows=report_rows)
    assert collect_sorted(
        amount_consistency(spark, data_dir).drop("_periodo", "events")
    ) == [
        ("0", 0, 0, 0, 0),
        ("1", 1, 0, 0, 0),
        ("2", 0, 0, 0, 0),
        ("3", 0, 1, 0, 0),
        ("4", 1, 1, 1, 9900),
    ]


def test_recovers_only_amounts_with_currency_formatting(spark, tmp_path):
    amounts = ["S/ 12,50", "1.234.567", "(0,50)", "12 50", "NaN", "7", " ", None]
    report_rows = [
        make_report_row(MARCH, make_phone(number), amount)
        for number, amount in enumerate(amounts)
    ]
    data_dir = write_tables(tmp_path, report_loads=LOADS, report_rows=report_rows)
    assert collect_sorted(amount_recovery(spark, data_dir)) == [
        ("2025-03", None, 5, 3, 1234579)
    ]
