"""A small dirty data set through the CSV reader, loaders and reports, with hand-derived results."""

import os
from decimal import Decimal as D

import pytest

from starmart.plans import reports
from starmart.plans.warehouse import Warehouse
from starmart.sources.feeds import Feeds

# Made-up feed rows for this test: members, orders and statuses are invented.
CSV = {
    "members.csv": """Id,Name,MembershipType,JoinDate,ExpirationDate
M1,Ada Park,Gold,06/01/2023,12/01/2024
M2,"Bo O'Neil",Silver,2023-03-30,28/03/2024
M3,Cy Diaz,Bronze,1/2/2023,29/02/2024
M4,Di Roy,Gold,31/02/2023,01/03/2024
M1,Ada Again,Bronze,01/01/2023,01/01/2024
""",
    "preferences.csv": """MemberID,Preference
M1,No Salt
M1,No Salt
M2,Add Cheese
M3,
,Extra Sauce
""",
    "marketing.csv": """CampaignID,TargetAudience,StoreID,CampaignStartDate,CampaignEndDate
C1,"Silver,Gold",S1,01/02/2023,30/04/2024
C2,Bronze,S2,01/03/2023,31/03/2023
C3,Gold,S1,soon,31/03/2024
""",
    "order.csv": """OrderID,MemberID,StoreID,CampaignID,OrderDate,SubTotal,Total
O1,M1,S1,C1,05/05/2023,10.00,11.00
O2,M2,S1,C1,06/05/2023,10.00,11.00
O3,M3,S1,C2,07/05/2023,4.00,4.505
O4,,S2,,2023-05-08,90.00,99.00
O5,M1,,,01/09/2023,20.00,22.00
O6,M2,S3,C1,99/99/2023,5.00,5.50
O1,M3,S2,C2,09/05/2023,70.00,77.00
""",
    "order_items.csv": """OrderID,ItemName,Price
O1,Burger,5.00
O1,Burger,5.00
O2,Burger,5.00
O2,Fries,2.50
O2,Soda,2.50
O3,Fries,2.00
O3,Soda,2.00
O4,Platter,90.00
O5,Salad,20.00
,Shake,3.00
O5,,1.00
""",
    "order_status.csv": """OrderID,Status,StatusTimestamp
O1,Submitted,05/05/2023 12:00:00
O1,In Progress,05/05/2023 12:01:30
O1,In Progress,05/05/2023 12:09:00
O1,Delivered,05/05/2023 12:20:00
O2,Submitted,06/05/2023
O2,In Progress,06/05/2023 00:10:00
O2,Delivered,06/05/2023 00:05:00
O3,Submitted,07/05/2023 09:00:00
O3,In Progress,07/05/2023 09:05:00
O3,Delivered,2023-05-07 09:30:00
O4,Submitted,08/05/2023 18:00:00
O4,In Progress,08/05/2023 18:04:00
O4,Delivered,08/05/2023 18:34:00
O5,Submitted,
""",
}


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    for name, text in CSV.items():
        (d / name).write_text(text, encoding="utf-8")
    return Warehouse(Feeds.from_csv(spark, str(d)))


def test_row_counts(wh):
    want = {
        "dim_dates": 2192, "dim_stores": 4, "dim_members": 3, "dim_member_preferences": 3, "dim_campaigns": 3,
        "dim_items": 6, "fact_orders": 5, "fact_order_items": 9, "fact_order_status": 12,
    }
    assert {t: df.count() for t, df in wh.tables().items()} == want


def test_items_numbered_by_first_appearance(wh):
    got = sorted((r.item_id, r.item_name) for r in wh.dim_items.collect())
    assert got == list(enumerate(["Burger", "Fries", "Soda", "Platter", "Salad", "Shake"], start=1))


def test_first_valid_row_wins(wh):
    o1 = wh.fact_orders.where("order_id = 'O1'").first()
    assert (o1.member_id, o1.store_id, o1.total) == ("M1", "S1", D("11.00"))
    assert wh.dim_members.where("member_id = 'M1'").first().member_name == "Ada Park"
    assert wh.dim_members.where("member_id = 'M2'").first().member_name == "Bo O'Neil"


def test_revenue_by_store_campaign(wh):
    rows = reports.revenue_by_store_campaign(wh).collect()
    got = [(r.store_id, r.campaign_id, r.gross_revenue, r.total_orders, round(r.average_order_value, 2)) for r in rows]
    assert got == [
        ("NONE", "NONE", D("22.00"), 1, 22.0),
        ("S1", "C1", D("22.00"), 2, 11.0),
        ("S1", "C2", D("4.51"), 1, 4.51),
        ("S2", "NONE", D("99.00"), 1, 99.0),
    ]


def test_monthly_spender_extremes(wh):
    rows = reports.monthly_spender_extremes(wh).collect()
    got = sorted((r.month, r.spending_category, r.member_id, r.total_spent) for r in rows)
    assert got == [
        (5, "Highest Spender", "M1", D("11.00")),
        (5, "Highest Spender", "M2", D("11.00")),
        (5, "Lowest Spender", "M3", D("4.51")),
        (9, "Highest Spender", "M1", D("22.00")),
        (9, "Lowest Spender", "M1", D("22.00")),
    ]
    assert {r.month_name for r in rows} == {"May      ", "September"}


def test_monthly_item_popularity(wh):
    rows = reports.monthly_item_popularity(wh).collect()
    got = [(r.month, r.popularity_category, r.rank, r.item_name, r.order_count, r.total_revenue) for r in rows]
    assert got == [
        (5, "Least Popular", 1, "Platter", 1, D("90.00")),
        (5, "Least Popular", 2, "Fries", 2, D("4.50")),
        (5, "Least Popular", 2, "Soda", 2, D("4.50")),
        (5, "Most Popular", 1, "Burger", 3, D("15.00")),
        (5, "Most Popular", 2, "Fries", 2, D("4.50")),
        (5, "Most Popular", 2, "Soda", 2, D("4.50")),
        (9, "Least Popular", 1, "Salad", 1, D("20.00")),
        (9, "Most Popular", 1, "Salad", 1, D("20.00")),
    ]


def test_store_fulfilment_times(wh):
    rows = reports.store_fulfilment_times(wh).collect()
    got = [(r.store_id, r.avg_processing_time_minutes, r.avg_delivery_time_minutes, r.avg_total_time_minutes, r.total_orders) for r in rows]
    assert got == [("S1", 5.75, 6.75, 12.5, 2), ("S2", 4.0, 30.0, 34.0, 1)]


def test_revenue_by_member_and_tier(wh):
    members = {r.member_id: (r.gross_revenue, r.total_orders) for r in reports.revenue_by_member(wh).collect()}
    assert members == {"M1": (D("33.00"), 2), "M2": (D("11.00"), 1), "M3": (D("4.51"), 1)}
    tiers = {r.membership_type: r.gross_revenue for r in reports.revenue_by_membership_type(wh).collect()}
    assert tiers == {"Gold": D("33.00"), "Silver": D("11.00"), "Bronze": D("4.51")}


def test_csv_reader_binds_by_header_and_keeps_file_order(spark, tmp_path):
    # Columns in another order and an extra column; rows must keep file order.
    text = "Extra,Price,ItemName,OrderID\n" + "".join(f"x,{i}.00,Item {i},O{i}\n" for i in range(50))
    (tmp_path / "order_items.csv").write_text(text, encoding="utf-8")
    from starmart.sources.feeds import read_csv_feed

    rows = read_csv_feed(spark, str(tmp_path / "order_items.csv"), "raw_order_items").orderBy("feed_row").collect()
    assert [r.feed_row for r in rows] == list(range(1, 51))
    assert [r.ItemName for r in rows] == [f"Item {i}" for i in range(50)]
    assert os.path.exists(tmp_path / "order_items.csv")


def test_csv_reader_multiline_cells(spark, tmp_path):
    # Made-up member rows; one name holds a quoted line break and a quoted quote.
    text = 'Id,Name,MembershipType,JoinDate,ExpirationDate\nM1,"Ada\nPark",Gold,06/01/2023,12/01/2024\nM2,"Bo ""B"" O\'Neil",Silver,1/2/2023,1/2/2024\n'
    (tmp_path / "members.csv").write_text(text, encoding="utf-8")
    from starmart.sources.feeds import read_csv_feed

    rows = read_csv_feed(spark, str(tmp_path / "members.csv"), "raw_members", multiline=True).orderBy("feed_row").collect()
    assert [(r.feed_row, r.Id, r.Name) for r in rows] == [(1, "M1", "Ada\nPark"), (2, "M2", 'Bo "B" O\'Neil')]
