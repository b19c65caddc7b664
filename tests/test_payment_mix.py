"""Payments per type and installment count, against a brute force."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from basketflow.operators import metrics

SCHEMA = "order_id string, payment_sequential int, payment_type string, payment_installments int, " \
         "payment_value decimal(12,2)"


def brute_force(rows):
    groups = defaultdict(list)
    for oid, _, ptype, inst, value in rows:
        groups[(ptype, inst)].append((oid, value))
    type_total = defaultdict(Decimal)
    for (ptype, _), items in groups.items():
        type_total[ptype] += sum((v for _, v in items if v is not None), Decimal(0))
    q = Decimal("0.01")
    out = []
    for (ptype, inst), items in groups.items():
        values = [v for _, v in items if v is not None]
        paid = sum(values, Decimal(0)) if values else None
        avg = float((paid / len(values)).quantize(q, ROUND_HALF_UP)) if values else None
        total = type_total[ptype]
        pct = float((100 * (paid or 0) / total).quantize(q, ROUND_HALF_UP)) if total else None
        out.append((ptype, inst, len(items), len({o for o, _ in items}),
                    float(paid) if paid is not None else None, avg, pct))
    return sorted(out, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0))


def test_hand_made_rows(spark):
    d = Decimal
    # Made-up payments: a repeated row, voucher splits of one order, a zero
    # value type, a NULL value, a NULL type and a NULL installment count.
    rows = [
        ("o1", 1, "credit_card", 3, d("100.00")),
        ("o1", 1, "credit_card", 3, d("100.00")),
        ("o2", 1, "credit_card", 3, d("33.33")),
        ("o3", 1, "credit_card", 1, d("0.01")),
        ("o4", 1, "voucher", 1, d("10.00")),
        ("o4", 2, "voucher", 1, d("5.00")),
        ("o4", 3, "voucher", 1, None),
        ("o5", 1, "not_defined", 1, d("0.00")),
        ("o6", 1, None, 2, d("12.34")),
        ("o7", 1, "boleto", None, d("7.50")),
    ]
    got = [tuple(r) for r in metrics.payment_installment_mix(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == brute_force(rows)
    by_key = {(r[0], r[1]): r for r in got}
    assert by_key[("not_defined", 1)][6] is None
    assert by_key[("voucher", 1)][2:4] == (3, 1)
