"""Known answers of the spending reports on small hand-made ledgers."""

from __future__ import annotations

from decimal import Decimal

from ledgerlens.operators import categories, compare, merchants
from ledgerlens.operators.filters import FilterSpec, apply_filters, default_months
from ledgerlens.operators.shaping import shape_ledger
from tests import fixtures as fx


def shaped(spark, rows):
    return shape_ledger(fx.ledger(spark, rows), fx.labels(spark), fx.aliases(spark))


def test_year_over_year(spark):
    df = shaped(spark, [fx.line(1, "2025-01-05", "2025-01-01", "A", "1000"), fx.line(2, "2025-02-05", "2025-02-01", "A", "800"),
                        fx.line(3, "2026-01-05", "2026-01-01", "A", "1200"), fx.line(4, "2026-02-05", "2026-02-01", "A", "900")])
    rows = {r.month_name: r for r in compare.year_over_year(df).collect()}
    assert rows["Jan"].delta_pct == 20.0 and rows["Jan"].current_year == 2026


def test_period_comparison_without_previous(spark):
    df = shape_ledger(fx.small_sample(spark), fx.labels(spark), fx.aliases(spark))
    r = compare.period_comparison_totals(df, ["2026-02"]).first()
    assert r.current_total == Decimal("50.00") and r.previous_total == Decimal("780.50") and r.has_data
    r = compare.period_comparison_totals(df, ["2026-01"]).first()
    assert not r.has_data and r.previous_months == []


def test_recurring_subscription(spark):
    rows = [fx.line(i, f"2026-0{i}-05", f"2026-0{i}-01", "STREAMING", "39.90") for i in range(1, 4)]
    rows.append(fx.line(9, "2026-01-05", "2026-01-02", "LOJA", "150"))
    r = merchants.recurring_merchants(shaped(spark, rows)).collect()
    assert len(r) == 1 and r[0].id == "STREAMING" and r[0].status == "Stable"


def test_anomaly(spark):
    costs = [100, 101, 99, 100, 100, 98, 102, 9000]
    rows = [fx.line(i, "2026-01-05", "2026-01-01", f"M{i}", c) for i, c in enumerate(costs)]
    rows += [fx.line(100 + i, "2026-01-05", "2026-01-01", f"M{i}", c) for i, c in enumerate(costs[:-1])]
    got = categories.spending_anomalies(shaped(spark, rows), z=2.5).collect()
    assert [r.cost for r in got] == [Decimal("9000.00")]


def test_momentum_rising_and_short_category_dropped(spark):
    rows = [fx.line(1, "2026-01-05", "2026-01-01", "A", "100"), fx.line(2, "2026-02-05", "2026-02-01", "A", "150"),
            fx.line(3, "2026-03-05", "2026-03-01", "A", "200"),
            fx.line(4, "2026-03-05", "2026-03-01", "B", "10", category="food")]
    got = categories.category_momentum(shaped(spark, rows)).collect()
    assert len(got) == 1 and got[0].direction == "rising" and got[0].streak == 3


def test_frequency_change(spark):
    rows, n = [], 0
    for m in range(1, 7):
        n += 1
        rows.append(fx.line(n, f"2025-{m:02d}-05", f"2025-{m:02d}-01", "CAFE", "10"))
    for m in (7, 8):
        for day in (1, 2, 3):
            n += 1
            rows.append(fx.line(n, f"2025-{m:02d}-05", f"2025-{m:02d}-0{day}", "CAFE", "10"))
    got = merchants.merchant_frequency_change(shaped(spark, rows)).collect()
    assert len(got) == 1 and got[0].change_pct == 200.0 and got[0].direction == "increased"


def test_repeats_dropped_first_copy_kept(spark):
    rows = [fx.line(1, "2026-01-05", "2026-01-01", "LOJA", "10", ingested="2026-01-10 00:00:00"),
            fx.line(2, "2026-01-05", "2026-01-01", "LOJA", "10", ingested="2026-01-09 00:00:00"),
            fx.line(3, "2026-01-05", None, "LOJA", "10"), fx.line(4, "2026-01-05", None, "LOJA", "10")]
    got = sorted(r.line_id for r in shaped(spark, rows).collect())
    assert got == [2, 3]


def test_shaping_rules(spark):
    rows = [fx.line(1, "2026-01-05", "2026-01-03", "casa-alfa centro", "10", category=" FOOD ", holder=None),
            fx.line(2, "2026-01-05", "2026-01-03", "Pagto Debito", "-10", category="misc"),
            fx.line(3, "2026-01-05", "2026-01-03", "LOJA", "-5", category="")]
    got = {r.line_id: r for r in shaped(spark, rows).collect()}
    assert got[1].id == "CASA ALFA" and got[1].category == "food" and got[1].holder == ""
    assert got[1].day_of_week == "Saturday" and got[2].is_payment and not got[2].is_refund
    assert got[2].category == "not_found" and got[3].is_refund and got[3].category_label == "Uncategorized"


def test_filters(spark):
    df = shape_ledger(fx.small_sample(spark), fx.labels(spark), fx.aliases(spark))
    spec = FilterSpec(months=default_months(df, "3"), categories=["shopping"], method="installments")
    assert [r.line_id for r in apply_filters(df, spec).collect()] == [2]
    assert apply_filters(df, FilterSpec(search="  corrida ")).count() == 1
