"""Analytic reports over the warehouse: members, campaigns, statuses, baskets and calendar.

Same conventions as starmart.plans.reports: aggregate before joining a
dimension on a group key, test calendar membership as a range, and keep
every rank or limit expressible to the optimizer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import join_dimension
from starmart.operators.ranking import top_k_with_ties
from starmart.plans.reports import (
    average_order_value,
    calendar_lines,
    fulfilled_orders,
    fulfilment_measures,
    member_orders,
    revenue_measures,
    status_milestones,
)

LIFECYCLE = {"submitted": "Submitted", "in_progress": "In Progress", "delivered": "Delivered", "cancelled": "Cancelled"}

LINES_PER_PART = 500_000


def _month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d) - 1


# Members ----------------------------------------------------------------------

def member_lifetime_value(wh) -> DataFrame:
    """Per member: first and last order date, orders, revenue and active months."""
    per_member = wh.fact_orders.where(F.col("member_id").isNotNull()).groupBy("member_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total").cast("decimal(20,2)").alias("gross_revenue"),
        F.count_distinct(_month_index("order_date")).alias("active_months"),
    )
    return per_member.join(wh.dim_members.select("member_id", "membership_type"), "member_id").select(
        "member_id", "membership_type", "first_order_date", "last_order_date", "total_orders", "gross_revenue", "active_months"
    )


def _member_months(wh) -> DataFrame:
    """Distinct (member_id, month index) of member orders on calendar days, with the member's first month."""
    months = member_orders(wh, in_calendar=True).select("member_id", _month_index("order_date").alias("m")).distinct()
    first = Window.partitionBy("member_id")
    return months.withColumn("first_m", F.min("m").over(first))


def member_cohort_retention(wh) -> DataFrame:
    """Monthly retention of members grouped by the month of their first order."""
    mm = _member_months(wh)
    active = mm.groupBy("first_m", (F.col("m") - F.col("first_m")).alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_members")
    )
    sizes = active.where(F.col("months_since_first") == 0).select("first_m", F.col("active_members").alias("cohort_size"))
    cohort = F.format_string("%04d-%02d", (F.col("first_m") / 12).cast("int"), (F.col("first_m") % 12 + 1).cast("int"))
    return active.join(sizes, "first_m").select(
        cohort.alias("cohort_month"),
        F.col("months_since_first").cast("int"),
        "cohort_size",
        "active_members",
    )


def repeat_customer_rate_by_month(wh) -> DataFrame:
    """Per month: ordering members, those who ordered in an earlier month, and new ones."""
    mm = _member_months(wh)
    per_month = mm.groupBy("m").agg(
        F.count(F.lit(1)).alias("ordering_members"),
        F.count_if(F.col("m") > F.col("first_m")).alias("returning_members"),
    )
    return per_month.select(
        (F.col("m") / 12).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        "ordering_members",
        "returning_members",
        (F.col("ordering_members") - F.col("returning_members")).alias("new_members"),
    )


def active_members_by_month(wh) -> DataFrame:
    """Members holding a valid membership in each calendar month, by tier.

    Each member expands to the months it covers (clipped to the calendar),
    so the work is proportional to the output, with no range join.
    """
    cal = wh.calendar
    first_month = F.trunc(F.lit(cal.start), "month")
    last_month = F.trunc(F.lit(cal.end), "month")
    m = wh.dim_members.where(F.col("expiration_date") >= F.col("join_date"))
    start = F.greatest(F.trunc("join_date", "month"), first_month)
    end = F.least(F.trunc("expiration_date", "month"), last_month)
    months = m.where(start <= end).select(
        "membership_type", F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    return months.groupBy(
        F.year("month_start").alias("year"), F.month("month_start").alias("month"), "membership_type"
    ).agg(F.count(F.lit(1)).alias("active_members"))


def orders_outside_membership(wh) -> DataFrame:
    """Member orders placed before joining or after the membership expired."""
    o = wh.fact_orders.where(F.col("member_id").isNotNull()).select("order_id", "member_id", "order_date")
    j = o.join(wh.dim_members.select("member_id", "join_date", "expiration_date"), "member_id")
    position = F.when(F.col("order_date") < F.col("join_date"), F.lit("before_join")).when(
        F.col("order_date") > F.col("expiration_date"), F.lit("after_expiry")
    )
    return j.select("order_id", "member_id", "order_date", "join_date", "expiration_date", position.alias("position")).where(
        F.col("position").isNotNull()
    )


def preference_counts_by_tier(wh) -> DataFrame:
    """How many members of each tier hold each preference, and how many rows."""
    p = wh.dim_member_preferences.select("member_id", "preference_description")
    per_member = p.groupBy("member_id", "preference_description").agg(F.count(F.lit(1)).alias("_rows"))
    j = per_member.join(wh.dim_members.select("member_id", "membership_type"), "member_id")
    return j.groupBy("membership_type", "preference_description").agg(
        F.count(F.lit(1)).alias("members"), F.sum("_rows").cast("bigint").alias("preference_rows")
    )


def membership_tier_monthly_revenue(wh) -> DataFrame:
    """Revenue, orders and ordering members per tier and calendar month."""
    orders = wh.fact_orders.where(F.col("member_id").isNotNull() & wh.calendar.contains("order_date"))
    per_member = orders.groupBy(
        "member_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_rev"))
    j = per_member.join(wh.dim_members.select("member_id", "membership_type"), "member_id")
    return j.groupBy("year", "month", "membership_type").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("_n").cast("bigint").alias("total_orders"),
        F.sum("_rev").cast("decimal(20,2)").alias("gross_revenue"),
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "membership_type", "members", "total_orders", "gross_revenue")


def top_members_by_store(wh, k: int = 3) -> DataFrame:
    """The k biggest-spending members of each store, ties included."""
    spent = member_orders(wh).groupBy("store_id", "member_id").agg(F.sum("total").cast("decimal(20,2)").alias("spent"))
    ranked = top_k_with_ties(spent.where(F.col("spent").isNotNull()), ["store_id"], "spent", k, True, "spend_rank")
    return ranked.select("store_id", "member_id", "spent", F.col("spend_rank").cast("int"))


def dormant_members(wh, days: int = 90) -> DataFrame:
    """Members with a live membership and no order in the last `days` days of order history."""
    ref = wh.fact_orders.where(wh.calendar.contains("order_date")).agg(F.max("order_date").alias("d")).first()["d"]
    members = wh.dim_members.select("member_id", "membership_type", "expiration_date")
    if ref is None:
        return members.where(F.lit(False)).select("member_id", "membership_type", F.lit(None).cast("date").alias("last_order_date"))
    orders = wh.fact_orders.where(F.col("member_id").isNotNull()).select("member_id", "order_date")
    recent = orders.where(F.col("order_date").between(F.date_sub(F.lit(ref), days - 1), F.lit(ref))).select("member_id")
    last = orders.groupBy("member_id").agg(F.max("order_date").alias("last_order_date"))
    live = members.where(F.col("expiration_date") >= F.lit(ref)).join(recent, "member_id", "left_anti")
    return live.join(last, "member_id", "left").select("member_id", "membership_type", "last_order_date")


# Campaigns and revenue ------------------------------------------------------------

def campaign_window_compliance(wh) -> DataFrame:
    """Per campaign: orders, those inside its dates, at its store, both, and revenue."""
    camps = wh.dim_campaigns.where(F.col("campaign_id") != "NONE").select(
        "campaign_id", F.col("store_id").alias("_cstore"), "campaign_start_date", "campaign_end_date"
    )
    per_day = wh.fact_orders.where(F.col("campaign_id") != "NONE").groupBy("campaign_id", "store_id", "order_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("total")
    )
    j = join_dimension(per_day, camps, "campaign_id")
    orders_where = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    in_window = F.col("order_date").between(F.col("campaign_start_date"), F.col("campaign_end_date"))
    at_store = F.coalesce(F.col("store_id") == F.col("_cstore"), F.lit(False))
    return j.groupBy("campaign_id").agg(
        F.sum("n").alias("orders"),
        orders_where(in_window).alias("in_window"),
        orders_where(at_store).alias("at_campaign_store"),
        orders_where(in_window & at_store).alias("compliant"),
        F.sum("total").cast("decimal(20,2)").alias("revenue"),
    )


def campaign_uplift_by_store(wh) -> DataFrame:
    """Revenue per order inside and outside each campaign's dates, over all orders of its store.

    Orders are totalled per store and day first. A campaign reads running sums of those
    at two points, before its first day and after its last, so overlapping campaigns
    don't read any order again. A campaign that ends before it starts has no days.
    """
    days = wh.fact_orders.groupBy("store_id", "order_date").agg(F.count("*").alias("orders"), F.sum("total").alias("revenue"))
    days = days.select("store_id", F.col("order_date").alias("day"), F.lit(1).alias("place"), "orders", "revenue")
    campaigns = wh.dim_campaigns.where((F.col("campaign_id") != "NONE") & F.col("store_id").isNotNull())
    first, last = F.col("campaign_start_date"), F.col("campaign_end_date")
    point = lambda day, place, sign: F.struct(day.alias("day"), F.lit(place).alias("place"), F.lit(sign).alias("sign"))
    points = campaigns.select(
        "campaign_id", "store_id", F.explode(F.array(point(first, 0, -1), point(F.greatest(last, F.date_sub(first, 1)), 2, 1))).alias("p")
    ).select("campaign_id", "store_id", "p.*")

    of_store = Window.partitionBy("store_id")
    so_far = of_store.orderBy("day", "place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {"orders": F.sum("orders"), "revenue": F.sum("revenue"), "priced": F.count("revenue")}
    read = (
        days.unionByName(points, allowMissingColumns=True)
        .withColumns({f"{at}_{c}": s.over(w) for c, s in sums.items() for at, w in (("all", of_store), ("now", so_far))})
        .where(F.col("campaign_id").isNotNull() & (F.col("all_orders") > 0))
    )
    zero = F.lit(0).cast("decimal(30,2)")
    inside = {c: F.sum(F.col("sign") * F.coalesce(F.col(f"now_{c}"), zero)).alias(f"inside_{c}") for c in sums}
    found = read.groupBy("campaign_id", "store_id").agg(*inside.values(), *[F.max(f"all_{c}").alias(f"all_{c}") for c in sums])
    outside = lambda c: F.coalesce(F.col(f"all_{c}"), zero) - F.col(f"inside_{c}")
    average = lambda revenue, orders, priced: F.when(priced > 0, revenue.cast("double") / orders.cast("double"))
    return found.select(
        "campaign_id",
        "store_id",
        F.col("inside_orders").cast("bigint").alias("inside_orders"),
        outside("orders").cast("bigint").alias("outside_orders"),
        average(*[F.col(f"inside_{c}") for c in ("revenue", "orders", "priced")]).alias("inside_revenue_per_order"),
        average(*[outside(c) for c in ("revenue", "orders", "priced")]).alias("outside_revenue_per_order"),
    ).withColumn(
        "uplift", F.col("inside_revenue_per_order") / F.nullif(F.col("outside_revenue_per_order"), F.lit(0.0))
    )


def monthly_revenue_by_store(wh) -> DataFrame:
    """Gross revenue and order count per store and calendar month."""
    o = wh.fact_orders.where(wh.calendar.contains("order_date"))
    per = o.groupBy("store_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.sum("total").cast("decimal(20,2)").alias("gross_revenue"), F.count(F.lit(1)).alias("total_orders")
    )
    per = per.join(wh.dim_stores.select("store_id"), "store_id", "left_semi")
    return per.select("store_id", F.col("year").cast("int"), F.col("month").cast("int"), "gross_revenue", "total_orders")


def store_revenue_rank_by_month(wh) -> DataFrame:
    """Stores ranked by gross revenue within each month (nulls first, ties share a rank)."""
    per = monthly_revenue_by_store(wh)
    w = Window.partitionBy("year", "month").orderBy(F.col("gross_revenue").desc_nulls_first())
    return per.select("store_id", "year", "month", "gross_revenue", F.rank().over(w).cast("int").alias("revenue_rank"))


def revenue_by_campaign_audience(wh) -> DataFrame:
    """Gross revenue, orders and average order value per campaign audience string."""
    per_campaign = wh.fact_orders.groupBy("campaign_id").agg(F.sum("total").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    j = join_dimension(per_campaign, wh.dim_campaigns.select("campaign_id", "target_audience"), "campaign_id")
    per = j.groupBy("target_audience").agg(
        F.sum("_rev").cast("decimal(20,2)").alias("gross_revenue"), F.sum("_n").cast("bigint").alias("total_orders")
    )
    return per.select("target_audience", "gross_revenue", "total_orders", average_order_value())


def guest_revenue_share_by_month(wh) -> DataFrame:
    """Per month: orders and revenue from guests against member accounts."""
    o = wh.fact_orders.where(wh.calendar.contains("order_date"))
    guest = F.col("member_id").isNull()
    zero = F.lit(0).cast("decimal(20,2)")
    return o.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count_if(guest).alias("guest_orders"),
        F.coalesce(F.sum(F.when(guest, F.col("total"))).cast("decimal(20,2)"), zero).alias("guest_revenue"),
        F.count_if(~guest).alias("member_orders"),
        F.coalesce(F.sum(F.when(~guest, F.col("total"))).cast("decimal(20,2)"), zero).alias("member_revenue"),
    ).select(F.col("year").cast("int"), F.col("month").cast("int"), "guest_orders", "guest_revenue", "member_orders", "member_revenue")


def weekday_revenue_by_store(wh) -> DataFrame:
    """Orders and revenue per store by day of week (Monday 0), with day name and weekend flag."""
    o = wh.fact_orders.where(wh.calendar.contains("order_date"))
    dow = F.weekday("order_date")
    per = o.groupBy("store_id", dow.alias("day_of_week")).agg(*revenue_measures())
    names = F.element_at(
        F.array(*[F.lit(n) for n in ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")]),
        F.col("day_of_week") + 1,
    )
    return per.select(
        "store_id", F.col("day_of_week").cast("int"), names.alias("day_name"),
        (F.col("day_of_week") >= 5).alias("is_weekend"), "total_orders", "gross_revenue",
    )


# Statuses and fulfilment ----------------------------------------------------------------

def order_status_milestones(wh) -> DataFrame:
    """One row per order in the status table with the first time of each lifecycle status."""
    s = wh.statuses
    known = F.col("status").isin(*LIFECYCLE.values())
    return s.groupBy("order_id").agg(
        *[F.min(F.when(F.col("status") == F.lit(v), F.col("status_timestamp"))).alias(f"{k}_at") for k, v in LIFECYCLE.items()],
        F.count(F.lit(1)).alias("status_rows"),
        F.count_if(~known).alias("other_status_rows"),
    )


def status_funnel_by_store(wh) -> DataFrame:
    """Per store: orders, orders reaching each status, cancelled, and with no status row."""
    s = wh.statuses.select("order_id", "status")
    flags = s.groupBy("order_id").agg(
        *[F.max((F.col("status") == F.lit(v)).cast("int")).alias(k) for k, v in LIFECYCLE.items()]
    )
    j = wh.fact_orders.select("order_id", "store_id").join(flags, "order_id", "left")
    return j.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.count_if(F.col(k) == 1).alias(k) for k in LIFECYCLE],
        F.count_if(F.col("submitted").isNull()).alias("no_status"),
    )


def status_sequence_anomalies(wh) -> DataFrame:
    """Orders whose milestones are out of order, or that were both delivered and cancelled."""
    m = order_status_milestones(wh)
    s, i, d, c = (F.col(x) for x in ("submitted_at", "in_progress_at", "delivered_at", "cancelled_at"))
    labels = F.array_compact(F.array(
        F.when(i < s, F.lit("in_progress_before_submitted")),
        F.when(d < i, F.lit("delivered_before_in_progress")),
        F.when(d < s, F.lit("delivered_before_submitted")),
        F.when(d.isNotNull() & c.isNotNull(), F.lit("delivered_and_cancelled")),
    ))
    return m.select("order_id", "submitted_at", "in_progress_at", "delivered_at", "cancelled_at", F.array_join(labels, ",").alias("anomalies")).where(
        F.col("anomalies") != ""
    )


def store_monthly_fulfilment_times(wh) -> DataFrame:
    """Average processing, delivery and total minutes per store and month of submission."""
    f = fulfilled_orders(wh)
    per = f.groupBy("store_id", F.year("submitted_at").alias("year"), F.month("submitted_at").alias("month")).agg(*fulfilment_measures())
    return per.select(
        "store_id", F.col("year").cast("int"), F.col("month").cast("int"), "avg_processing_time_minutes",
        "avg_delivery_time_minutes", "avg_total_time_minutes", "total_orders",
    )


def hourly_order_profile(wh) -> DataFrame:
    """Orders per store by weekday (Monday 0) and hour of their first 'Submitted' time."""
    sub = status_milestones(wh.statuses, {"submitted": "Submitted"})
    j = sub.where(F.col("submitted_at").isNotNull()).join(wh.fact_orders.select("order_id", "store_id"), "order_id")
    return j.groupBy(
        "store_id", F.weekday("submitted_at").cast("int").alias("day_of_week"), F.hour("submitted_at").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("orders"))


# Baskets and items ---------------------------------------------------------------------

def _lines_per_order(wh) -> DataFrame:
    return wh.lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("price").cast("decimal(20,2)").alias("lines_total")
    )


def basket_size_by_store(wh) -> DataFrame:
    """Per store: orders with lines, lines, average lines and average line value per order."""
    j = _lines_per_order(wh).join(wh.fact_orders.select("order_id", "store_id"), "order_id")
    per = j.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("orders_with_lines"),
        F.sum("line_count").cast("bigint").alias("lines"),
        F.coalesce(F.sum("lines_total"), F.lit(0)).alias("_value"),
    )
    return per.select(
        "store_id", "orders_with_lines", "lines",
        (F.col("lines") / F.col("orders_with_lines")).alias("avg_lines_per_order"),
        (F.col("_value").cast("double") / F.col("orders_with_lines")).alias("avg_basket_value"),
    )


def order_amount_reconciliation(wh) -> DataFrame:
    """Each order's subtotal against the sum of its line prices."""
    j = _lines_per_order(wh).join(wh.fact_orders.select("order_id", "subtotal"), "order_id")
    return j.select(
        "order_id", "subtotal", "lines_total", "line_count",
        (F.col("subtotal") - F.col("lines_total")).cast("decimal(20,2)").alias("difference"),
    )


def item_revenue_by_month(wh) -> DataFrame:
    """Units, distinct orders and revenue for every item in every calendar month.

    An order's lines meet their order in one of as many parts as there are
    `LINES_PER_PART` lines, so a task holds no more of them when the feed grows. They
    are summed per order and item there, which makes counting orders a plain count.
    """
    parts = math.ceil(wh.lines.count() / LINES_PER_PART) or 1
    per_order = calendar_lines(wh, parts).groupBy("order_id", "year", "month", "item_name").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue")
    )
    per = per_order.groupBy("year", "month", "item_name").agg(
        F.sum("units").alias("units"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )
    return per.select(F.col("year").cast("int"), F.col("month").cast("int"), "item_name", "units", "orders", "revenue")


def store_peak_open_orders(wh) -> DataFrame:
    """The most orders each store had open at one moment of each day, and the first such moment.

    An order is open from its first submission until it is first delivered or cancelled.
    Openings and closings are summed per store and second. Daily totals carry the open
    orders over midnight, so that each day of a store is counted by itself.
    """
    times = status_milestones(wh.statuses, {"start": "Submitted", "delivered": "Delivered", "cancelled": "Cancelled"})
    spans = times.select("order_id", "start_at", F.least("delivered_at", "cancelled_at").alias("end_at")).where("end_at > start_at")
    changes = F.explode(
        F.array(F.struct(F.col("start_at").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end_at").alias("at"), F.lit(-1).alias("change")))
    )
    moments = (
        spans.join(wh.fact_orders.select("order_id", "store_id"), "order_id")
        .select("store_id", changes.alias("c"))
        .groupBy("store_id", "c.at")
        .agg(F.sum("c.change").alias("change"))
    )

    by_day = Window.partitionBy("store_id").orderBy("day")
    days = moments.groupBy("store_id", F.to_date("at").alias("day")).agg(F.sum("change").alias("change")).select(
        "store_id", "day", "change",
        F.sum("change").over(by_day).alias("open_after"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "day").alias("last_day"),
    )
    # A day's first count is that of the night before; days without changes keep it throughout.
    midnights = days.select("store_id", "day", (F.col("open_after") - F.col("change")).alias("change")).unionByName(
        days.where("open_after > 0 and last_day > day").select(
            "store_id", F.explode(F.sequence(F.date_add("day", 1), "last_day")).alias("day"), F.col("open_after").alias("change")
        )
    )
    changes = moments.unionByName(midnights.select("store_id", F.col("day").cast("timestamp_ntz").alias("at"), "change"))
    within_day = Window.partitionBy("store_id", "day").orderBy("at")
    counted = changes.groupBy("store_id", F.to_date("at").alias("day"), "at").agg(F.sum("change").alias("change")).select(
        "store_id", "day", "at", F.sum("change").over(within_day).alias("open_orders")
    )
    return counted.where("open_orders > 0").groupBy("store_id", "day").agg(
        F.max("open_orders").alias("peak_open_orders"),
        F.min_by("at", F.struct(-F.col("open_orders"), F.col("at"))).alias("peak_at"),
    )
