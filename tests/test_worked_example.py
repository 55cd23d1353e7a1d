"""One invented firm over two years, pushed through the whole panel_build.

All amounts are made up for the test; the expected ratios are worked out by
hand from the ratio definitions.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from finpanel.constants import RATIO_NAMES
from finpanel.operators.aggregation import industry_panel
from finpanel.operators.taxonomy import parse_ranges
from finpanel.plans import panel_build
from finpanel.sources.schemas import DIVIDENDS, FUNDAMENTALS, LINK_HISTORY, PENSION, SECURITY_MONTH

D = dt.date
TAXONOMY_TEXT = [
    "          0050-0051 before any header",
    " 1 Farm   Farming",
    "          0100-0199 crops",
    "          2048-2048",
    "",
    " 2 Meal   Packaged Meals",
    "          2040-2049 overlaps 2048",
    "note without a number",
    " 3 Tool",
    "          3572-3570 reversed",
    "49 Other  Almost Nothing",
    "          4950-4959 listed",
]

ITEMS_2020 = dict(
    act=500, ajex=2, ap=110, at=1200, ceq=570, che=120, cogs=600, csho=50, dlc=60, dltt=300, dp=50, dpc=55,
    dvc=30, epspi=5, epspx=4, ib=120, ibadj=100, ibc=125, idit=5, invt=180, lct=200, lt=610, ni=110, oibdp=250,
    pi=160, prcc_f=30, pstk=10, pstkl=15, pstkrv=20, rect=140, sale=1000, seq=600, txditc=30, txpd=40, xint=27,
    xrd=70,
)
ITEMS_2019 = dict(ITEMS_2020, act=400, ap=90, at=800, che=40, invt=140, rect=110, sale=800, seq=400)

EXPECTED_2020 = dict(
    eps_exi=2, eps_inci=2.5, mcap=2000, ep=0.1, pe=10, ps=2, bm=0.4, dvy=0.05, dpr=0.3,
    gpm=0.4, opmad=0.2, ptpm=0.16, npm=0.12, cfm=0.18, roe=0.22, roa=0.137, ros=11 / 90,
    rect_turn=8, pay_turn=10, inv_turn=6.25, nwc_turn=4, at_turn=1, cash_turn=12.5,
    der=0.15, der1=0.18, der2=0.5, der3=1, intcov=0.2, rds=0.07,
    curr_ratio=2.5, quick_ratio=1.6, cashr=0.6, invtonwc=0.6,
)
LAGGED = ["roe", "roa", "ros", "rect_turn", "pay_turn", "inv_turn", "nwc_turn", "at_turn", "cash_turn"]


def statement(gvkey, datadate, fyear, sich=100, **items):
    row = dict.fromkeys(FUNDAMENTALS.fieldNames())
    row.update(gvkey=gvkey, datadate=datadate, fyear=fyear, indfmt="INDL", datafmt="STD", popsrc="D",
               consol="C", curcd="USD", fic="USA", sich=sich)
    row.update({k: (None if v is None else float(v)) for k, v in items.items()})
    return row


def price(permno, day, mthprc=40.0, shrout=50000.0, mthcumfacpr=2.0, siccd=2049, **flags):
    row = dict.fromkeys(SECURITY_MONTH.fieldNames())
    row.update(permno=permno, mthcaldt=day, mthprc=mthprc, shrout=shrout, mthcumfacpr=mthcumfacpr, siccd=siccd,
               sharetype="NS", securitytype="EQTY", securitysubtype="COM", usincflg="Y", issuertype="CORP")
    row.update(flags)
    return row


def link(gvkey="000001", lpermno=10001, linkdt=None, linkenddt=None, linktype="LC", linkprim="P"):
    return dict(gvkey=gvkey, lpermno=lpermno, linktype=linktype, linkprim=linkprim, linkdt=linkdt,
                linkenddt=linkenddt)


def default_inputs():
    return dict(
        statements=[statement("000001", D(2019, 12, 31), 2019, **ITEMS_2019),
                    statement("000001", D(2020, 12, 31), 2020, **ITEMS_2020)],
        links=[link()],
        pension=[dict(gvkey="000001", datadate=d, indfmt="INDL", datafmt="STD", popsrc="D", consol="C", prba=10.0)
                 for d in (D(2019, 12, 31), D(2020, 12, 31))],
        dividends=[dict(gvkey="000001", iid="01", datadate=D(2020, 12, 31), curcddvm=c, dvrate=v)
                   for c, v in (("USD", 0.75), ("USD", 0.25), ("CAD", 9.0))],
        prices=[price(10001, D(2021, 3, 31))],
    )


def run(spark, beg_yr=2020, end_yr=2020, **overrides):
    inputs = default_inputs()
    inputs.update(overrides)
    make = spark.createDataFrame
    screened = panel_build.screen_tables(
        make(inputs["statements"], FUNDAMENTALS),
        make(inputs["prices"], SECURITY_MONTH),
        make(inputs["links"], LINK_HISTORY),
        make(inputs["pension"], PENSION),
        make(inputs["dividends"], DIVIDENDS),
        beg_yr, end_yr,
    )
    lines = spark.createDataFrame(
        [("tax.txt", i + 1, line) for i, line in enumerate(TAXONOMY_TEXT)], "file_name string, line_no int, line string"
    )
    firm = panel_build.firm_panel_from_tables(screened, parse_ranges(lines))
    return firm, {(r["gvkey"], r["datadate"]): r.asDict() for r in firm.collect()}


def approx(a, b):
    return a == pytest.approx(b, rel=1e-12, abs=1e-12)


def test_worked_example_ratios(spark):
    firm, rows = run(spark)
    r = rows[("000001", D(2020, 12, 31))]
    assert r["permno"] == 10001 and r["ff49"] == 1 and r["ff49_abbr"] == "Farm" and r["ff49_desc"] == "Farming"
    assert r["sich"] == 100.0 and r["siccd"] == 2049.0
    for name, value in EXPECTED_2020.items():
        assert approx(r[name], value), name
    first = rows[("000001", D(2019, 12, 31))]
    for name in LAGGED + ["intcov", "mcap", "ep", "pe", "ps", "dvy", "der", "der1"]:
        assert first[name] is None, name
    assert firm.columns[:9] == ["gvkey", "permno", "datadate", "fyear", "sich", "siccd", "ff49", "ff49_abbr",
                                "ff49_desc"]
    assert firm.columns[9:] == RATIO_NAMES


@pytest.mark.parametrize("aggregate", ["mean", "median"])
def test_industry_panel_of_worked_example(spark, aggregate):
    firm, _ = run(spark)
    ind = industry_panel(firm, 2020, 2020, aggregate).collect()
    assert len(ind) == 1
    row = ind[0].asDict()
    assert (row["fyear"], row["ff49"]) == (2020, 1)
    for name, value in EXPECTED_2020.items():
        assert approx(row[name], value), name


def test_unknown_aggregate_is_rejected_before_any_job(spark):
    with pytest.raises(ValueError):
        industry_panel(spark.range(1), 2020, 2020, "sum")


def test_no_link_keeps_rows_without_security(spark):
    _, rows = run(spark, links=[])
    assert len(rows) == 2 and all(r["permno"] is None for r in rows.values())
    _, rows = run(spark, links=[link(linktype="LX")])
    assert len(rows) == 2 and all(r["permno"] is None and r["mcap"] is None for r in rows.values())


def test_link_ending_before_a_report_drops_that_report(spark):
    _, rows = run(spark, links=[link(linkenddt=D(2019, 12, 31))])
    assert list(rows) == [("000001", D(2019, 12, 31))]


def test_second_valid_link_keeps_one_row_with_smallest_security(spark):
    _, rows = run(spark, links=[link(lpermno=10002), link()])
    assert len(rows) == 2 and rows[("000001", D(2020, 12, 31))]["permno"] == 10001


def test_book_equity_fallbacks(spark):
    def bv_ratio(**changes):
        items = dict(ITEMS_2020, **changes)
        _, rows = run(spark, statements=[statement("000001", D(2019, 12, 31), 2019, **ITEMS_2019),
                                         statement("000001", D(2020, 12, 31), 2020, **items)])
        return rows[("000001", D(2020, 12, 31))]

    # bv = bv_raw + txditc - prba; der2 = dltt / bv
    assert approx(bv_ratio(pstkrv=None)["der2"], 300 / 605)
    assert approx(bv_ratio(pstkrv=None, pstkl=None)["der2"], 300 / 610)
    assert approx(bv_ratio(pstkrv=None, pstkl=None, pstk=None)["der2"], 300 / 20)
    r = bv_ratio(seq=None, ceq=None, at=None)
    assert r["bm"] == 0.0 and r["der2"] == float("inf")
    r = bv_ratio(seq=-1)
    assert r["bm"] is None and r["roe"] is None and r["der2"] is None


def test_zero_adjustment_factor_gives_infinite_eps(spark):
    items = dict(ITEMS_2020, ajex=0)
    _, rows = run(spark, statements=[statement("000001", D(2019, 12, 31), 2019, **ITEMS_2019),
                                     statement("000001", D(2020, 12, 31), 2020, **items)])
    r = rows[("000001", D(2020, 12, 31))]
    assert r["eps_exi"] == float("inf") and r["ep"] == float("inf") and r["pe"] == 0.0


def test_price_screen_removes_prices_not_firms(spark):
    _, rows = run(spark, prices=[price(10001, D(2021, 3, 31), sharetype="X")])
    r = rows[("000001", D(2020, 12, 31))]
    for name in ["mcap", "ep", "pe", "ps", "dvy", "der", "der1", "siccd"]:
        assert r[name] is None, name
    assert approx(r["bm"], 0.4)


def test_publication_month_match_is_by_calendar_month(spark):
    _, rows = run(spark, prices=[price(10001, D(2021, 3, 26))])
    assert approx(rows[("000001", D(2020, 12, 31))]["mcap"], 2000)
    _, rows = run(spark, prices=[price(10001, D(2021, 2, 26))])
    assert rows[("000001", D(2020, 12, 31))]["mcap"] is None


def test_negative_price_keeps_sign_in_market_value_only(spark):
    _, rows = run(spark, prices=[price(10001, D(2021, 3, 31), mthprc=-40.0)])
    r = rows[("000001", D(2020, 12, 31))]
    assert approx(r["mcap"], -2000) and approx(r["pe"], 10)


def test_all_null_usd_dividends_give_null_yield(spark):
    divs = [dict(gvkey="000001", iid="01", datadate=D(2020, 12, 31), curcddvm="USD", dvrate=None)]
    _, rows = run(spark, dividends=divs)
    assert rows[("000001", D(2020, 12, 31))]["dvy"] is None


def test_year_gap_masks_lagged_ratios_but_not_interest_coverage(spark):
    statements = [statement("000001", D(2018, 12, 31), 2018, **ITEMS_2019),
                  statement("000001", D(2020, 12, 31), 2020, **ITEMS_2020)]
    _, rows = run(spark, beg_yr=2019, end_yr=2020, statements=statements)
    r = rows[("000001", D(2020, 12, 31))]
    assert all(r[n] is None for n in LAGGED)
    assert approx(r["intcov"], 0.2)


def test_two_reports_in_one_fiscal_year(spark):
    statements = [statement("000001", D(2020, 6, 30), 2020, **ITEMS_2019),
                  statement("000001", D(2020, 12, 31), 2020, **ITEMS_2020)]
    firm, rows = run(spark, statements=statements)
    assert all(rows[("000001", D(2020, 12, 31))][n] is None for n in LAGGED)
    counts = firm.groupBy("fyear", "ff49").count().collect()
    assert [(c["fyear"], c["ff49"], c["count"]) for c in counts] == [(2020, 1, 2)]


def test_zero_codes_fall_back_then_vanish(spark):
    items = dict(ITEMS_2020)
    _, rows = run(spark, statements=[statement("000001", D(2020, 12, 31), 2020, sich=0, **items)])
    r = rows[("000001", D(2020, 12, 31))]
    assert r["sich"] is None and r["ff49"] == 2 and r["ff49_abbr"] == "Meal"
    firm, rows = run(spark, statements=[statement("000001", D(2020, 12, 31), 2020, sich=0, **items)],
                     prices=[price(10001, D(2021, 3, 31), siccd=0)])
    assert rows[("000001", D(2020, 12, 31))]["ff49"] is None
    assert industry_panel(firm, 2020, 2020, "median").count() == 0


def test_padding_year_stays_in_firm_panel_only(spark):
    statements = default_inputs()["statements"] + [statement("000001", D(2021, 12, 31), 2021, **ITEMS_2020)]
    firm, rows = run(spark, statements=statements,
                     prices=[price(10001, D(2021, 3, 31)), price(10001, D(2022, 3, 31))])
    assert rows[("000001", D(2021, 12, 31))]["mcap"] is None
    assert [r["fyear"] for r in industry_panel(firm, 2020, 2020, "mean").collect()] == [2020]


def test_result_does_not_depend_on_row_order(spark):
    firm_a, _ = run(spark)
    inputs = default_inputs()
    firm_b, _ = run(spark, statements=list(reversed(inputs["statements"])),
                    dividends=list(reversed(inputs["dividends"])))
    assert sorted(map(str, firm_a.collect())) == sorted(map(str, firm_b.collect()))
    assert firm_a.where(F.col("fyear") == 2020).count() == 1
