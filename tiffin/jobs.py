"""Runnable jobs: each takes a session and the folder holding the stored tables.

Reports also take a loaded warehouse (:class:`tiffin.warehouse.WarehouseStore`) in place of the folder.

A job reads the tables it needs with their declared schemas, builds the
report's plan and returns it as a lazy DataFrame; the caller writes, shows or
collects it.  Parameters keep the defaults the reports have always used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin import warehouse, withdrawal
from tiffin.functions import rules
from tiffin.operators import audits
from tiffin.operators.staging import file_week, master_rows_by_file_week
from tiffin.plans import churn, drivers, estimates, insights, rebalancing, recommendations, reports, views
from tiffin.session import fresh_work_dir
from tiffin.sources import extract
from tiffin.sources.tables import Tables, Warehouse, open_tables


def _order_rows(w: Tables) -> DataFrame:
    return views.order_deliveries(w.order_fact, w.delivery_fact)


def _customer_orders(w: Tables) -> DataFrame:
    return views.customer_orders(w.customer_dim, w.order_fact)


# ---------------------------------------------------------------- views


def customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders joined to their known customers: the view behind weekly volume, cost and item reports."""
    return _customer_orders(open_tables(spark, folder))


def restaurant_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders joined to their known restaurants, with place, cuisines and rating."""
    w = open_tables(spark, folder)
    return views.restaurant_orders(w.restaurant_dim, w.order_fact)


def order_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows: each order paired with each of its deliveries, week and courier from the order."""
    return _order_rows(open_tables(spark, folder))


def restaurant_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries joined to their known restaurants: the view behind cancellation-by-place reports."""
    w = open_tables(spark, folder)
    return views.restaurant_deliveries(w.restaurant_dim, w.delivery_fact)


def city_orders(spark: SparkSession, folder: str, city: str = "Dubai") -> DataFrame:
    """Orders placed with restaurants of one city (default Dubai), matched ignoring case and accents."""
    w = open_tables(spark, folder)
    return views.city_orders(w.order_fact, w.restaurant_dim, city)


# ---------------------------------------------------------------- row rules


def order_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue of every order row under the standard revenue rule."""
    rows = _order_rows(open_tables(spark, folder))
    return rows.select(
        "order_id",
        "delivery_id",
        "order_cost",
        "discount",
        "delivery_status",
        rules.net_revenue("order_cost", "discount", "delivery_status").alias("net_revenue"),
    )


def delivery_status_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery's status code in words."""
    d = open_tables(spark, folder).delivery_fact
    return d.select("delivery_id", "delivery_status", rules.status_label("delivery_status").alias("status_label"))


def order_cost_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's cost band (Low, Medium, High)."""
    o = open_tables(spark, folder).order_fact
    return o.select("order_id", "order_cost", rules.cost_band("order_cost").alias("cost_band"))


def discount_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's discount band (LOW, Medium, HIGH)."""
    o = open_tables(spark, folder).order_fact
    return o.select("order_id", "discount", rules.discount_band("discount").alias("discount_band"))


def star_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery's star band (LOW, MEDIUM, HIGH)."""
    d = open_tables(spark, folder).delivery_fact
    return d.select("delivery_id", "star_rating", rules.star_band("star_rating").alias("star_band"))


def restaurant_rating_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each restaurant's rating band (low, medium, high)."""
    r = open_tables(spark, folder).restaurant_dim
    return r.select(
        "restaurant_id", "restaurant_rating", rules.restaurant_band("restaurant_rating").alias("rating_band")
    )


def cancelled_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery flagged 1 when cancelled, else 0."""
    d = open_tables(spark, folder).delivery_fact
    return d.select("delivery_id", "delivery_status", rules.cancelled_flag("delivery_status").alias("cancelled"))


# ---------------------------------------------------------------- weekly reports


def weekly_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with a known customer per week: the order volume trend."""
    return reports.weekly_order_count(_customer_orders(open_tables(spark, folder)))


def weekly_avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery stars per week."""
    return reports.weekly_avg_rating(_order_rows(open_tables(spark, folder)))


def weekly_avg_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Mean order cost before discount per week."""
    return reports.weekly_avg_cost(_customer_orders(open_tables(spark, folder)))


def weekly_avg_items(spark: SparkSession, folder: str) -> DataFrame:
    """Mean items per order per week."""
    return reports.weekly_avg_items(_customer_orders(open_tables(spark, folder)))


def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per week."""
    return reports.weekly_revenue(_order_rows(open_tables(spark, folder)))


def weekly_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's share of all net revenue, in percent."""
    return reports.weekly_revenue_share(_order_rows(open_tables(spark, folder)))


def weekly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week net revenue change in percent: the headline trend."""
    return reports.weekly_revenue_growth(_order_rows(open_tables(spark, folder)))


def top_revenue_week(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """The k weeks with the most net revenue (default 1)."""
    return reports.top_revenue_week(_order_rows(open_tables(spark, folder)), k)


def weekly_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One dashboard row per week: volume, revenue, growth, cost, items, rating, cancellations."""
    w = open_tables(spark, folder)
    return reports.weekly_kpi_summary(_customer_orders(w), _order_rows(w))


# ---------------------------------------------------------------- customers


def customer_cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, cancellations and whole-percent cancellation rate per customer."""
    return reports.customer_cancellation_rate(_order_rows(open_tables(spark, folder)))


def customer_avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stars each customer gave, highest first."""
    return reports.customer_avg_rating(_order_rows(open_tables(spark, folder)))


def dissatisfied_customers(spark: SparkSession, folder: str, max_rating: float = 3) -> DataFrame:
    """Customers whose mean rating is at most a limit (default 3)."""
    return reports.dissatisfied_customers(_order_rows(open_tables(spark, folder)), max_rating)


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime orders, deliveries, revenue, cancellations, weeks and rating per customer."""
    return reports.customer_lifetime_summary(_order_rows(open_tables(spark, folder)))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly retention of customers grouped by the week of their first order."""
    w = open_tables(spark, folder)
    known = w.order_fact.join(w.customer_dim.select("customer_id"), "customer_id", "left_semi")
    return reports.customer_retention_cohorts(known)


# ---------------------------------------------------------------- discounts and bands


def discount_rating_mix(spark: SparkSession, folder: str, band: str = "HIGH") -> DataFrame:
    """How star bands split among rows of one discount band (default HIGH)."""
    return reports.discount_rating_mix(_order_rows(open_tables(spark, folder)), band)


def discount_rating_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Star-band mix within every discount band."""
    return reports.discount_rating_matrix(_order_rows(open_tables(spark, folder)))


def cost_band_weekly_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, cancellations and revenue per week and cost band."""
    return reports.cost_band_weekly_mix(_order_rows(open_tables(spark, folder)))


def status_weekly_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries per week and status label, with each label's share of the week."""
    return reports.status_weekly_mix(open_tables(spark, folder).delivery_fact)


# ---------------------------------------------------------------- couriers


def courier_weekly_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries per courier and week."""
    return reports.courier_weekly_deliveries(_order_rows(open_tables(spark, folder)))


def courier_weekly_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stars per courier and week."""
    return reports.courier_weekly_rating(_order_rows(open_tables(spark, folder)))


def overworked_couriers(
    spark: SparkSession, folder: str, threshold: int = 150, distinct: bool = False
) -> DataFrame:
    """Number of courier-weeks above a delivery threshold (default 150)."""
    return reports.overworked_couriers(_order_rows(open_tables(spark, folder)), threshold, distinct)


def courier_workload_share(spark: SparkSession, folder: str, threshold: int = 150) -> DataFrame:
    """Each courier's deliveries, share, overloaded weeks and rank."""
    return reports.courier_workload_share(_order_rows(open_tables(spark, folder)), threshold)


# ---------------------------------------------------------------- places and restaurants


def country_customer_count(spark: SparkSession, folder: str, distinct: bool = False) -> DataFrame:
    """Order rows with a customer per restaurant country (or distinct customers)."""
    w = open_tables(spark, folder)
    return reports.country_customer_count(w.restaurant_dim, w.order_fact, distinct)


def locality_courier_count(spark: SparkSession, folder: str, distinct: bool = False) -> DataFrame:
    """Deliveries with a courier per restaurant locality (or distinct couriers)."""
    w = open_tables(spark, folder)
    return reports.locality_courier_count(w.restaurant_dim, w.delivery_fact, distinct)


def rating_band_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Cancelled fraction of deliveries per restaurant rating band."""
    w = open_tables(spark, folder)
    return reports.rating_band_cancellations(w.restaurant_dim, w.delivery_fact)


def restaurant_cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, cancellations and cancelled fraction per known restaurant."""
    w = open_tables(spark, folder)
    return reports.restaurant_cancellation_rate(w.restaurant_dim, w.delivery_fact)


def city_restaurant_count(spark: SparkSession, folder: str) -> DataFrame:
    """Restaurants per city."""
    return reports.city_restaurant_count(open_tables(spark, folder).restaurant_dim)


def high_cancellation_cities(spark: SparkSession, folder: str, min_rate: float = 0.1) -> DataFrame:
    """Cities where at least a given fraction (default a tenth) of deliveries were cancelled."""
    w = open_tables(spark, folder)
    return reports.high_cancellation_cities(w.restaurant_dim, w.delivery_fact, min_rate)


def city_weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, cancellations and net revenue per city and week."""
    w = open_tables(spark, folder)
    return reports.city_weekly_revenue(w.restaurant_dim, _order_rows(w))


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct customers with an order at a known restaurant."""
    w = open_tables(spark, folder)
    return reports.active_customers(w.restaurant_dim, w.order_fact)


# ---------------------------------------------------------------- revenue from master


def restaurant_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per restaurant and name from master, highest first."""
    return reports.restaurant_revenue(open_tables(spark, folder).master)


def country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per country from master, highest first."""
    return reports.country_revenue(open_tables(spark, folder).master)


def city_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per city from master, highest first."""
    return reports.city_revenue(open_tables(spark, folder).master)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue from master by city within country, with country subtotals and a grand total."""
    return reports.revenue_rollup(open_tables(spark, folder).master)


def restaurant_weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and net revenue per restaurant and week from master, with the previous week's revenue."""
    return reports.restaurant_weekly_revenue(open_tables(spark, folder).master)


# ---------------------------------------------------------------- headline figures


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """All net revenue over the order rows."""
    return reports.total_revenue(_order_rows(open_tables(spark, folder)))


def overall_cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of order rows cancelled, to 2 places."""
    return reports.overall_cancellation_rate(_order_rows(open_tables(spark, folder)))


def overall_avg_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delivery stars over all order rows, to 2 places."""
    return reports.overall_avg_rating(_order_rows(open_tables(spark, folder)))


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One board-level row: revenue, active customers, cancellation rate, rating and top week."""
    w = open_tables(spark, folder)
    return reports.executive_summary(_order_rows(w), w.restaurant_dim, w.order_fact)




# ---------------------------------------------------------------- extract intake and staging


def extract_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Raw extract lines parsed into typed rows; only lines passing every rule."""
    lines = open_tables(spark, folder).extract_lines.select("file_name", "line_no", "line")
    return extract.accepted_rows(extract.parse_lines(lines))


def extract_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw extract lines that fail parsing, typing, width or key rules, one reason each."""
    lines = open_tables(spark, folder).extract_lines.select("file_name", "line_no", "line")
    return extract.rejected_lines(extract.parse_lines(lines))


def _fresh_store(spark: SparkSession, folder: str, purpose: str) -> warehouse.WarehouseStore:
    """A new warehouse in the shared work folder that starts from the folder's tables."""
    return warehouse.WarehouseStore(spark, fresh_work_dir(spark, purpose), base=Warehouse(spark, folder))


def staging_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Staging after taking in the extract files: the first row of each staging key within each file."""
    store = _fresh_store(spark, folder, "staging")
    warehouse.stage_files(store, store.base.order_feed)
    return store.table("staging")


# ---------------------------------------------------------------- loads


def master_append(spark: SparkSession, folder: str) -> DataFrame:
    """Master after appending every staged file in load order; conflicting keys are quarantined."""
    store = _fresh_store(spark, folder, "master")
    warehouse.stage_files(store, store.base.order_feed)
    warehouse.append_staging(store, store.load_number("all files"))
    return store.master


def _dimension_load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    store = _fresh_store(spark, folder, name)
    warehouse.load_dimension(store, name, store.base.master, store.load_number("master"))
    return store.table(name)


def customer_dim_load(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension after inserting customers first seen in master."""
    return _dimension_load(spark, folder, "customer_dim")


def restaurant_dim_load(spark: SparkSession, folder: str) -> DataFrame:
    """The restaurant dimension after inserting restaurants first seen in master."""
    return _dimension_load(spark, folder, "restaurant_dim")


def _fact_load(spark: SparkSession, folder: str, name: str, week: int) -> DataFrame:
    store = _fresh_store(spark, folder, name)
    warehouse.load_facts(store, name, store.base.master.where(F.col("week_number") == week))
    return store.table(name)


def order_fact_load(spark: SparkSession, folder: str, week: int = 6) -> DataFrame:
    """The order facts after loading one week (default 6) from master."""
    return _fact_load(spark, folder, "order_fact", week)


def delivery_fact_load(spark: SparkSession, folder: str, week: int = 6) -> DataFrame:
    """The delivery facts after loading one week (default 6) from master."""
    return _fact_load(spark, folder, "delivery_fact", week)


def weekly_load(spark: SparkSession, folder: str, weeks: tuple[int, ...] = (4, 5, 6, 7, 8)) -> DataFrame:
    """Run the full weekly load for weeks 4-8 into a fresh warehouse; row counts per table."""
    store = _fresh_store(spark, folder, "weekly-load")
    for week in weeks:
        warehouse.weekly_load(store, store.base.order_feed, week)
    return store.counts(warehouse.WEEKLY_TABLES)


def extract_file_withdrawal(
    spark: SparkSession,
    folder: str,
    week: int = 7,
    ending: str = "-supplement.csv",
    weeks: tuple[int, ...] = (4, 5, 6, 7, 8),
) -> DataFrame:
    """Load weeks 4-8, withdraw a week's files by the end of their name, list the stored rows that left or entered."""
    store = _fresh_store(spark, folder, "before-withdrawal")
    feed = store.base.order_feed
    for loaded in weeks:
        warehouse.weekly_load(store, feed, loaded)
    withdrawn = (file_week("source_file") == week) & F.col("source_file").endswith(ending)
    root = fresh_work_dir(spark, "after-withdrawal")
    return withdrawal.changed_rows(store, withdrawal.load_without(store, root, feed, withdrawn, list(weeks)))


def late_week_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the weeks that late rows belong to; each late row with whether it reached the facts."""
    store = _fresh_store(spark, folder, "late-weeks")
    return warehouse.rebuild_late_weeks(store, master_rows_by_file_week(store.base.order_feed))


# ---------------------------------------------------------------- audits


def key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that would break a primary key, with their variant counts."""
    w = open_tables(spark, folder)
    return audits.key_audit(w.master, w.order_fact, w.delivery_fact, w.customer_dim, w.restaurant_dim)


def referential_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows that the reporting views' inner joins drop or mismatch."""
    w = open_tables(spark, folder)
    return audits.referential_audit(w.order_fact, w.delivery_fact, w.customer_dim, w.restaurant_dim)


def dimension_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Known customers and restaurants whose master attributes differ from the stored dimension."""
    w = open_tables(spark, folder)
    return audits.dimension_drift(w.master, w.customer_dim, w.restaurant_dim)


def extract_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract file: repeats, nulls, unknown statuses, late rows, long text, negative revenue."""
    return audits.extract_quality_report(open_tables(spark, folder).order_feed)


def late_row_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Late master rows by their own week and the week of the file that carried them."""
    return audits.late_row_summary(master_rows_by_file_week(open_tables(spark, folder).order_feed))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly net revenue from the facts next to revenue from master, and the difference."""
    w = open_tables(spark, folder)
    return audits.revenue_reconciliation(_order_rows(w), w.master)


# ---------------------------------------------------------------- estimates and planning


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers with an order at a known restaurant (HLL sketch)."""
    w = open_tables(spark, folder)
    return estimates.approx_active_customers(w.restaurant_dim, w.order_fact)


def approx_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and approximate median and 90th percentile of order cost per city."""
    w = open_tables(spark, folder)
    return estimates.approx_cost_quantiles(w.restaurant_dim, w.order_fact)


def approx_top_restaurants(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Approximate top restaurants by number of orders (frequent-items sketch)."""
    return estimates.approx_top_restaurants(open_tables(spark, folder).order_fact, k)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Known customers segmented by order frequency, spend, cancellations and ratings."""
    w = open_tables(spark, folder)
    return insights.customer_segments(_order_rows(w), w.customer_dim)


def weekly_demand_forecast(spark: SparkSession, folder: str, horizon: int = 2) -> DataFrame:
    """Forecast weekly order volume per city for the next weeks (least-squares trend)."""
    w = open_tables(spark, folder)
    return insights.weekly_demand_forecast(w.restaurant_dim, w.order_fact, horizon)


def cancellation_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation probability of every order row from a logistic regression, 20% held out."""
    w = open_tables(spark, folder)
    return insights.cancellation_risk_model(_order_rows(w), w.restaurant_dim)


def restaurant_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name each restaurant id carried in master, to follow renames."""
    return reports.restaurant_name_history(open_tables(spark, folder).master)


def courier_weekly_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, cancelled, late and on-time rows per courier and week, with rates."""
    return reports.courier_weekly_cancellations(_order_rows(open_tables(spark, folder)))


def customer_weekly_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per week and how many did not order again in the next week present."""
    return reports.customer_weekly_churn(_customer_orders(open_tables(spark, folder)))


def cuisine_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows and net revenue per single cuisine, highest first."""
    w = open_tables(spark, folder)
    return reports.cuisine_revenue(w.restaurant_dim, _order_rows(w))


def weekly_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's change in net revenue by customers won, returning, spending more or less, and lost."""
    return reports.weekly_revenue_bridge(_order_rows(open_tables(spark, folder)))


def weekly_master_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly dashboard rows next to the net revenue of master's rows of each week."""
    return reports.weekly_master_summary(weekly_kpi_summary(spark, folder), open_tables(spark, folder).master)


def restaurant_recommendations(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Up to k untried restaurants (default 5) for every customer, learned from what similar customers ordered."""
    w = open_tables(spark, folder)
    return recommendations.restaurant_recommendations(w.order_fact, w.restaurant_dim, k)


def revenue_decline_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each week's change in net revenue by order volume, cancellations, cost and discounts, overall and per city."""
    w = open_tables(spark, folder)
    return drivers.revenue_decline_drivers(_order_rows(w), w.restaurant_dim)


def customer_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's chance of not ordering in the last week, with what they did, and in the next one."""
    w = open_tables(spark, folder)
    return churn.customer_churn_risk(w.order_fact, w.order_feed)


def courier_rebalancing(spark: SparkSession, folder: str, threshold: int = 150) -> DataFrame:
    """Every order row with the courier who should take it, so that fewer have more than the threshold a week."""
    w = open_tables(spark, folder)
    return rebalancing.courier_rebalancing(spark, _order_rows(w), w.restaurant_dim, threshold)


def dimension_load_audit(spark: SparkSession, folder: str, weeks: tuple[int, ...] = (4, 5, 6, 7, 8)) -> DataFrame:
    """Customers and restaurants that each weekly load inserted, refused and already knew."""
    store = _fresh_store(spark, folder, "dimension-loads")
    for week in weeks:
        warehouse.weekly_dimension_load(store, store.base.order_feed, week)
    figures = ["entity", "ids", "known", "inserted", "quarantined", "dimension_rows"]
    return store.table("dimension_loads").select(warehouse.load_week("load_name").alias("load_week"), *figures)
