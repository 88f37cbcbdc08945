"""The star and its reports on a small made-up order table with known answers, and the
stored load's rerun and validation behaviour."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans import load, reports, rfm
from tillroll.plans.staging import staging_lines
from tillroll.plans.star import build_star, read_star
from tillroll.sources.store import TableStore

D = decimal.Decimal
COLUMNS = ("row_id long, order_id string, order_date string, customer_id string, "
           "customer_name string, segment string, city string, state string, region string, "
           "product_id string, category string, sub_category string, product_name string, "
           "sales string, ingested_at timestamp")
PRINTER = 'Printer 24", wide'
T = dt.datetime(2022, 6, 1)
# Made-up order lines for the test: a half cent, a renamed product, a customer who moved,
# an unpadded date, a zero and a missing month, shared names, a NULL order id, an NA amount.
ROWS = [
    (1, "O-1", "02/01/2021", "C1", "Ada Park", "Consumer", "Austin", "Texas", "Central", "P1", "Technology", "Machines", PRINTER, "100.005", T),
    (2, "O-1", "02/01/2021", "C1", "Ada Park", "Consumer", "Austin", "Texas", "Central", "P2", "Furniture", "Chairs", "Task Chair", "50.00", T),
    (3, "O-2", "04/01/2021", "C2", "Bo Lin", "Corporate", "Seattle", "Washington", "West", "P2", "Furniture", "Chairs", "Task Chair v2", "49.99", T),
    (4, "O-3", "1/2/2021", "C1", "Ada Park", "Consumer", "Boston", "Massachusetts", "East", "P3", "Office Supplies", "Paper", "Copy Paper", "300.00", T),
    (5, "O-4", "07/03/2021", "C3", "Cy Roy", "Home Office", "Miami", "Florida", "South", "P3", "Office Supplies", "Paper", "Copy Paper", "0.00", T),
    (6, "O-5", "10/05/2021", "C4", "Bo Lin", "Corporate", "Portland", "Oregon", "West", "P4", "Office Supplies", "Paper", "Copy Paper", "80.00", T),
    (7, None, "11/05/2021", "C5", "Di Wu", "Consumer", "Albany", "New York", "East", "P1", "Technology", "Machines", PRINTER, "20.00", T),
    (8, "O-7", "03/01/2022", "C5", "Di Wu", "Consumer", "Albany", "New York", "East", "P2", "Furniture", "Chairs", "Task Chair", "150.00", T),
    (9, "O-7", "03/01/2022", "C5", "Di Wu", "Consumer", "Albany", "New York", "East", "P2", "Furniture", "Chairs", "Task Chair", "NA", T),
    (10, "O-8", "05/02/2022", "C2", "Bo Lin", "Corporate", "Seattle", "Washington", "West", "P1", "Technology", "Machines", PRINTER, "75.00", T),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


@pytest.fixture(scope="module")
def star(raw):
    return build_star(staging_lines(raw))


def test_star_sizes_and_weekend_keys(star):
    assert star.factsales.count() == 10
    assert star.dimdate.count() == 8
    assert star.dimcustomer.count() == 5
    assert star.dimproduct.count() == 4
    total = star.factsales.agg(F.sum("totalsales")).first()[0]
    assert total == D("825.00")
    weekend = sorted(r.datekey for r in star.dimdate.where("isweekend").collect())
    assert weekend == [20210102, 20210307, 20220205]
    assert star.factsales.select("saleskey").distinct().count() == 10


def test_first_line_wins(star):
    c1 = star.dimcustomer.where("customerid = 'C1'").first()
    assert (c1.region, c1.city) == ("Central", "Austin")
    p2 = star.dimproduct.where("productid = 'P2'").first()
    assert p2.productname == "Task Chair"


def test_revenue_by_category_and_region(star):
    got = [(r.category, r.total_revenue, r.total_orders, r.total_profit)
           for r in reports.revenue_by_category(star).collect()]
    assert got == [("Office Supplies", D("380.00"), 3, None), ("Furniture", D("249.99"), 4, None),
                   ("Technology", D("195.01"), 3, None)]
    by_orders = {r.category: r.total_orders for r in
                 reports.revenue_by_category(star, count_order_ids=True).collect()}
    assert by_orders["Technology"] == 2
    region = [(r.region, r.total_revenue, r.total_orders) for r in reports.revenue_by_region(star).collect()]
    assert region == [("Central", D("450.01"), 3), ("West", D("204.99"), 3), ("East", D("170.00"), 2),
                      ("South", D("0.00"), 1)]


def test_top_reports_merge_by_name(star):
    tc = [(r.customername, r.total_spent) for r in reports.top_customers(star).collect()]
    assert tc == [("Ada Park", D("450.01")), ("Bo Lin", D("204.99")), ("Di Wu", D("170.00")),
                  ("Cy Roy", D("0.00"))]
    tp = [(r.productname, r.total_revenue) for r in reports.top_products(star).collect()]
    assert tp == [("Copy Paper", D("380.00")), ("Task Chair", D("249.99")), (PRINTER, D("195.01"))]


def test_running_total_and_growth(star):
    cum = [r.cumulative_revenue for r in reports.cumulative_revenue(star).collect()]
    assert cum == [D(x) for x in ["150.01", "200.00", "500.00", "500.00", "580.00", "600.00",
                                  "750.00", "825.00"]]
    mom = [(r.year, r.monthofyear, r.revenue, r.prev_month_revenue, r.mom_growth_pct)
           for r in reports.mom_revenue(star).collect()]
    assert mom == [(2021, 1, D("200.00"), None, None), (2021, 2, D("300.00"), D("200.00"), D("50.00")),
                   (2021, 3, D("0.00"), D("300.00"), D("-100.00")), (2021, 5, D("100.00"), D("0.00"), None),
                   (2022, 1, D("150.00"), D("100.00"), D("50.00")), (2022, 2, D("75.00"), D("150.00"), D("-50.00"))]
    first_2022 = reports.mom_revenue(star, start_year=2022).first()
    assert (first_2022.prev_month_revenue, first_2022.mom_growth_pct) == (None, None)


def test_rfm_codes_and_both_label_directions(star):
    seg = {r.customerkey: r for r in rfm.rfm_segments(star, "2022-03-01").collect()}
    keys = {r.customerid: r.customerkey for r in star.dimcustomer.collect()}
    want = {"C1": (393, 3, D("450.01"), "411", "Potential Loyalists"),
            "C5": (57, 3, D("170.00"), "111", "Lost / Inactive"),
            "C2": (24, 2, D("124.99"), "122", "Lost / Inactive"),
            "C4": (295, 1, D("80.00"), "243", "At Risk"),
            "C3": (359, 1, D("0.00"), "334", "Champions")}
    for cid, (rec, freq, mon, code, label) in want.items():
        r = seg[keys[cid]]
        assert (r.recency_days, r.frequency, r.monetary, r.rfm_segment, r.segment_label) == (
            rec, freq, mon, code, label)
    aligned = {r.customerkey: r.segment_label for r in rfm.rfm_segments_aligned(star, "2022-03-01").collect()}
    assert aligned[keys["C1"]] == "At Risk" and aligned[keys["C3"]] == "Lost / Inactive"
    assert aligned[keys["C5"]] == "Champions" and aligned[keys["C4"]] == "Potential Loyalists"


def test_load_twice_equals_once_and_bad_input_keeps_tables(spark, raw, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "warehouse"))
    audit = {r.table_name: r.row_count for r in load.warehouse_load(spark, raw, store).collect()}
    assert audit == {"staging": 10, "dimdate": 8, "dimcustomer": 5, "dimproduct": 4, "factsales": 10}
    first = {n: sorted(map(tuple, df.collect()), key=str) for n, df in read_star(store).tables().items()}
    load.warehouse_load(spark, raw, store)
    second = {n: sorted(map(tuple, df.collect()), key=str) for n, df in read_star(store).tables().items()}
    assert first == second
    # A made-up impossible date: the load must fail before writing anything.
    bad = raw.union(spark.createDataFrame([(11, "O-9", "31/02/2021", "C1", "Ada Park", "Consumer", "Austin",
                                            "Texas", "Central", "P1", "Technology", "Machines", PRINTER,
                                            "1.00", T)], COLUMNS))
    with pytest.raises(ValueError):
        load.warehouse_load(spark, bad, store)
    third = {n: sorted(map(tuple, df.collect()), key=str) for n, df in read_star(store).tables().items()}
    assert third == first


def test_null_customer_id_is_one_member_and_finds_its_lines(spark):
    rows = [(1, "O-1", "01/01/2021", None, "X", "S", "c", "s", "R", "P1", "C", "SC", "N", "5.00", T),
            (2, "O-2", "02/01/2021", None, "Y", "S", "c", "s", "R2", "P1", "C", "SC", "N", "7.00", T),
            (3, "O-3", "02/01/2021", "A", "Z", "S", "c", "s", "R", "P1", "C", "SC", "N", "NA", T)]
    star = build_star(staging_lines(spark.createDataFrame(rows, COLUMNS)))
    dim = {r.customerid: (r.customerkey, r.customername) for r in star.dimcustomer.collect()}
    assert dim == {"A": (1, "Z"), None: (2, "X")}
    assert star.factsales.where(F.col("customerkey").isNull()).count() == 0
    top = reports.top_customers(star).collect()
    assert top[-1].total_spent is None
