"""Reports over the star: revenue, channels, store footprint and staffing.

Every report is a function of star DataFrames and returns a lazy DataFrame.

Join plan: order lines are the only table that grows without bound, so they
are summed before they are joined: per product and store, or per sale
(``date_uuid``) where a report needs sale times. The dimensions carry no join
hints; Spark broadcasts those it estimates to be small and otherwise shuffles,
with adaptive execution splitting skewed keys.
Revenue is ``product_quantity * product_price`` in exact
decimal arithmetic; null factors give null, which the sums skip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType

from starmart import runtime
from starmart.functions.dates import assemble_timestamp
from starmart.operators.ordered import running_total


MONEY = "decimal(38,2)"

# Store type of the web shop; every other store type is sold offline.
WEB_STORE_TYPE = "Web Portal"


def channel(store_type: Column | str = "store_type") -> Column:
    """``Web`` for the web shop, ``Offline`` for everything else, null included."""
    st = F.col(store_type) if isinstance(store_type, str) else store_type
    return F.when(st == F.lit(WEB_STORE_TYPE), F.lit("Web")).otherwise(F.lit("Offline"))


def _asc(name: str) -> Column:
    return F.col(name).asc_nulls_first()


def _desc(name: str) -> Column:
    return F.col(name).desc_nulls_first()


def sales_facts(
    orders: DataFrame,
    products: DataFrame,
    stores: DataFrame | None = None,
    times: DataFrame | None = None,
    product_cols: Sequence[str] = (),
    store_cols: Sequence[str | tuple[str, Column]] = (),
    time_cols: Sequence[str] = (),
    store_filter: Column | None = None,
) -> DataFrame:
    """Order lines joined to the dimensions, as partial sums ready for grouping.

    Returns rows with the requested dimension columns and three measures:
    ``revenue`` (decimal), ``units`` and ``lines`` (joined row count).
    Summing the measures over any grouping of the dimension columns gives
    the same result as summing over joined lines, including the
    multiplication of lines by duplicated keys: within a group of lines
    that share a product row, revenue is the price times the summed
    quantity, exactly.
    """
    prod = products.select("product_code", "product_price", *product_cols)
    st = None
    store_names: list[str] = []
    if stores is not None:
        st = stores if store_filter is None else stores.filter(store_filter)
        exprs = []
        for item in store_cols:
            if isinstance(item, tuple):
                exprs.append(item[1].alias(item[0]))
                store_names.append(item[0])
            else:
                exprs.append(F.col(item))
                store_names.append(item)
        st = st.select("store_code", *exprs)
    keys = list(product_cols) + store_names

    if times is None:
        # Sum lines per product and store first, so the joins see one row per
        # pair, not one per line, whatever the size of the dimensions.
        pairs = orders.groupBy("product_code", *(["store_code"] if st is not None else [])).agg(
            F.sum("product_quantity").alias("units"),
            F.count(F.lit(1)).alias("lines"),
        )
        df = pairs.join(prod, "product_code")
        if st is not None:
            df = df.join(st, "store_code")
        return df.select(
            *keys,
            (F.col("units") * F.col("product_price")).alias("revenue"),
            F.col("units").cast("bigint").alias("units"),
            F.col("lines").cast("bigint").alias("lines"),
        )

    lines = orders.select("date_uuid", "product_code", "store_code", "product_quantity")
    df = lines.join(prod, "product_code")
    if st is not None:
        df = df.join(st, "store_code")
    df = df.withColumn("revenue", F.col("product_quantity") * F.col("product_price"))

    # Sum per sale before the shuffle join to the sale times.
    per_sale = df.groupBy("date_uuid", *keys).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("product_quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    tm = times.select("date_uuid", *time_cols)
    joined = per_sale.join(tm, "date_uuid")
    return joined.select(*keys, *time_cols, "revenue", "units", "lines")


def _totals(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return facts.groupBy(*keys).agg(
        F.sum("revenue").cast(MONEY).alias("total_sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("lines").cast("bigint").alias("order_rows"),
    )


def sales_sums(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sums per sale and store, from which many reports can be made with one scan.

    Holds ``revenue``, ``units`` and ``lines`` as ``sales_facts`` returns
    them, and ``all_lines``, which also counts lines without a known product.
    """
    prices = products.groupBy("product_code").agg(
        F.sum("product_price").alias("price"), F.count(F.lit(1)).alias("copies")
    )
    return (
        orders.join(prices, "product_code", "left")
        .groupBy("date_uuid", "store_code")
        .agg(
            F.sum(F.col("product_quantity") * F.col("price")).alias("revenue"),
            F.sum(F.col("product_quantity") * F.col("copies")).alias("units"),
            F.sum("copies").alias("lines"),
            F.count(F.lit(1)).alias("all_lines"),
        )
    )


def stores_by_country(stores: DataFrame) -> DataFrame:
    """Stores per country code; null codes form one group. Unordered."""
    return stores.groupBy("country_code").agg(F.count(F.lit(1)).alias("total_no_stores"))


def stores_by_locality(stores: DataFrame) -> DataFrame:
    """Stores per locality, most first; ties by locality, null first."""
    return (
        stores.groupBy("locality")
        .agg(F.count(F.lit(1)).alias("total_no_stores"))
        .orderBy(_desc("total_no_stores"), _asc("locality"))
    )


def staff_by_country(stores: DataFrame) -> DataFrame:
    """Total staff per country code, highest first with null totals first."""
    return (
        stores.groupBy("country_code")
        .agg(F.sum("staff_numbers").cast("bigint").alias("total_staff_numbers"))
        .select("total_staff_numbers", "country_code")
        .orderBy(_desc("total_staff_numbers"), _asc("country_code"))
    )


def sales_by_month(orders: DataFrame, products: DataFrame, times: DataFrame) -> DataFrame:
    """Revenue per calendar month with all years pooled, highest first."""
    return month_totals(sales_facts(orders, products, times=times, time_cols=["month"]))


def month_totals(facts: DataFrame) -> DataFrame:
    """Revenue per calendar month from sums that carry the month, highest first."""
    return (
        _totals(facts, ["month"])
        .select("total_sales", "month")
        .orderBy(_desc("total_sales"), _asc("month"))
    )


def sales_by_channel(orders: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Order lines and units sold on the web versus offline, most lines first.

    The product join stays although no product column is used: it removes
    lines whose product is unknown.
    """
    return channel_totals(sales_facts(orders, products, stores, store_cols=[("location", channel())]))


def channel_totals(facts: DataFrame) -> DataFrame:
    """Lines and units per ``location`` from sums that carry it, most lines first."""
    return (
        facts.groupBy("location")
        .agg(
            F.sum("lines").cast("bigint").alias("number_of_sales"),
            F.sum("units").cast("bigint").alias("product_quantity_count"),
        )
        .select("number_of_sales", "product_quantity_count", "location")
        .orderBy(_desc("number_of_sales"), _asc("location"))
    )


def sales_share_by_store_type(
    orders: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Revenue per store type and its percentage of all revenue, highest first.

    The grand total is a window over the already aggregated rows, one per
    store type, so the single-partition window stays tiny.
    """
    return type_shares(sales_facts(orders, products, stores, store_cols=["store_type"]))


def type_shares(facts: DataFrame) -> DataFrame:
    """Revenue and share per store type from sums that carry the type, highest first."""
    per_type = _totals(facts, ["store_type"])
    grand = F.sum("total_sales").over(Window.partitionBy())
    pct = F.try_divide(F.col("total_sales").cast("double") * 100.0, grand.cast("double"))
    return per_type.select(
        "store_type", "total_sales", pct.alias("percentage_total(%)")
    ).orderBy(_desc("total_sales"), _asc("store_type"))


def top_sales_months(
    orders: DataFrame, products: DataFrame, times: DataFrame, n: int = 10
) -> DataFrame:
    """The ``n`` year-month pairs with the highest revenue overall."""
    return best_months(sales_facts(orders, products, times=times, time_cols=["year", "month"]), n)


def best_months(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best months from sums that carry year and month."""
    return (
        _totals(facts, ["year", "month"])
        .select("total_sales", "year", "month")
        .orderBy(_desc("total_sales"), _asc("year"), _asc("month"))
        .limit(n)
    )


def country_sales_by_store_type(
    orders: DataFrame, products: DataFrame, stores: DataFrame, country: str = "DE"
) -> DataFrame:
    """Revenue per store type among stores of one country. Unordered."""
    return type_sales_in(sales_facts(
        orders, products, stores,
        store_cols=["store_type"],
        store_filter=F.col("country_code") == F.lit(country),
    ), country)


def type_sales_in(facts: DataFrame, country: str = "DE") -> DataFrame:
    """Revenue per store type from sums of one country's stores."""
    return _totals(facts, ["store_type"]).select(
        "total_sales", "store_type", F.lit(country).alias("country_code")
    )


def country_store_type_sales(
    orders: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Revenue per store type and country, every country at once."""
    facts = sales_facts(orders, products, stores, store_cols=["store_type", "country_code"])
    return _totals(facts, ["store_type", "country_code"]).select(
        "total_sales", "store_type", "country_code"
    )


def revenue_by_store(orders: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, units and lines per store, with its type and country."""
    facts = sales_facts(
        orders, products, stores,
        store_cols=[("store_key", F.col("store_code")), "store_type", "country_code"],
    )
    keys = ["store_key", "store_type", "country_code"]
    return _totals(facts, keys).select(
        F.col("store_key").alias("store_code"),
        "store_type", "country_code", "total_sales", "units", "order_rows",
    )


def revenue_by_country_year(
    orders: DataFrame, products: DataFrame, stores: DataFrame, times: DataFrame
) -> DataFrame:
    """Revenue per store country and sale year, in key order with nulls first."""
    facts = sales_facts(
        orders, products, stores, times, store_cols=["country_code"], time_cols=["year"]
    )
    return (
        _totals(facts, ["country_code", "year"])
        .select("country_code", "year", "total_sales")
        .orderBy(_asc("country_code"), _asc("year"))
    )


def sales_by_time_period(orders: DataFrame, products: DataFrame, times: DataFrame) -> DataFrame:
    """Revenue and lines per part of the day, highest revenue first."""
    facts = sales_facts(orders, products, times=times, time_cols=["time_period"])
    return (
        _totals(facts, ["time_period"])
        .select("time_period", "total_sales", "order_rows")
        .orderBy(_desc("total_sales"), _asc("time_period"))
    )


def monthly_sales(orders: DataFrame, products: DataFrame, times: DataFrame) -> DataFrame:
    """Revenue and units for every year and month found, as a time series."""
    facts = sales_facts(orders, products, times=times, time_cols=["year", "month"])
    return (
        _totals(facts, ["year", "month"])
        .select("year", "month", "total_sales", "units")
        .orderBy(_asc("year"), _asc("month"))
    )


def top_products_by_revenue(orders: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, with their smallest name.

    Lines are summed per product code first (map-side partial aggregate), so
    the join to the catalogue sees one row per product whatever its size; a
    code listed twice in the catalogue still counts its lines twice.
    """
    per_product = orders.groupBy("product_code").agg(F.sum("product_quantity").alias("units"))
    prod = products.select("product_code", "product_price", "product_name")
    joined = per_product.join(prod, "product_code")
    return (
        joined.groupBy("product_code")
        .agg(
            F.min("product_name").alias("product_name"),
            F.sum(F.col("units") * F.col("product_price")).cast(MONEY).alias("total_sales"),
            F.sum("units").cast("bigint").alias("units"),
        )
        .orderBy(_desc("total_sales"), _asc("product_code"))
        .limit(n)
    )


def sales_by_category(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per product category, highest revenue first."""
    facts = sales_facts(orders, products, product_cols=["category"])
    return (
        _totals(facts, ["category"])
        .select("category", "total_sales", "units")
        .orderBy(_desc("total_sales"), _asc("category"))
    )


def channel_sales_by_year(
    orders: DataFrame, products: DataFrame, stores: DataFrame, times: DataFrame
) -> DataFrame:
    """Web versus offline lines and revenue for each sale year."""
    facts = sales_facts(
        orders, products, stores, times,
        store_cols=[("location", channel())], time_cols=["year"],
    )
    return (
        _totals(facts, ["year", "location"])
        .select(
            "year", "location",
            F.col("order_rows").alias("number_of_sales"),
            "total_sales",
        )
        .orderBy(_asc("year"), _asc("location"))
    )


def card_provider_mix(cards: DataFrame) -> DataFrame:
    """Card rows and distinct card numbers per provider; unknown providers are null."""
    return cards.groupBy("card_provider").agg(
        F.count(F.lit(1)).alias("card_rows"),
        F.countDistinct("card_number").alias("cards"),
    )


def users_by_country(users: DataFrame) -> DataFrame:
    """User rows and distinct user ids per country code."""
    return users.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("user_rows"),
        F.countDistinct("user_uuid").alias("users"),
    )


def orphan_order_lines(
    orders: DataFrame, products: DataFrame, stores: DataFrame, times: DataFrame
) -> DataFrame:
    """Order lines whose product, store or sale time has no dimension row.

    Lines are first counted per key value with a partial aggregate, so the
    anti join compares one row per key value rather than one per line. A null
    key is always an orphan.
    """
    parts = []
    for name, dim, key in (
        ("product", products, "product_code"),
        ("store", stores, "store_code"),
        ("date_time", times, "date_uuid"),
    ):
        per_key = orders.groupBy(key).agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.sum("product_quantity").cast("bigint").alias("units"),
        )
        known = dim.select(key).where(F.col(key).isNotNull()).distinct()
        orphans = per_key.join(known, key, "left_anti")
        parts.append(
            orphans.select(
                F.lit(name).alias("dimension"),
                F.col(key).cast("string").alias("key_value"),
                "order_rows",
                "units",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def sales_by_weekday(orders: DataFrame, products: DataFrame, times: DataFrame) -> DataFrame:
    """Revenue and lines per day of the week of the sale, Monday first.

    The day comes from the sale's year, month and day; impossible dates form
    a null group, listed first.
    """
    day = F.try_make_timestamp_ntz(
        F.col("year").try_cast("int"), F.col("month").try_cast("int"), F.col("day").try_cast("int"),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"),
    )
    days = times.select(
        "date_uuid",
        (F.weekday(day) + F.lit(1)).alias("day_number"),
        F.date_format(day, "EEEE").alias("weekday"),
    )
    facts = sales_facts(orders, products, times=days, time_cols=["day_number", "weekday"])
    return (
        _totals(facts, ["day_number", "weekday"])
        .select("day_number", "weekday", "total_sales", "order_rows")
        .orderBy(_asc("day_number"))
    )


def revenue_by_buyer_country(orders: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Revenue, units and lines per country of the buyer, highest revenue first.

    Lines are summed per buyer before the shuffle join to the users, so a
    buyer with very many lines is one row in that join.
    """
    lines = orders.select("user_uuid", "product_code", "product_quantity")
    prod = products.select("product_code", "product_price")
    df = lines.join(prod, "product_code")
    per_buyer = df.groupBy("user_uuid").agg(
        F.sum(F.col("product_quantity") * F.col("product_price")).alias("revenue"),
        F.sum("product_quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )
    joined = per_buyer.join(users.select("user_uuid", "country_code"), "user_uuid")
    return (
        _totals(joined, ["country_code"])
        .select("country_code", "total_sales", "units", "order_rows")
        .orderBy(_desc("total_sales"), _asc("country_code"))
    )


def sales_by_store_opening_year(
    orders: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Revenue, units and lines per opening year of the selling store, oldest first."""
    facts = sales_facts(
        orders, products, stores,
        store_cols=[("opening_year", F.year("opening_date"))],
    )
    return (
        _totals(facts, ["opening_year"])
        .select("opening_year", "total_sales", "units", "order_rows")
        .orderBy(_asc("opening_year"))
    )


def basket_size_by_channel(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales, lines and units per channel, with the mean lines and units per sale.

    A sale is one ``date_uuid``; lines are counted per sale and channel with
    a map-side partial aggregate first, so a very large sale is one row
    before the final grouping.
    """
    st = stores.select("store_code", channel().alias("location"))
    per_sale = (
        orders.select("date_uuid", "store_code", "product_quantity")
        .join(st, "store_code")
        .groupBy("location", "date_uuid")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("product_quantity").alias("units"))
    )
    return (
        per_sale.groupBy("location")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("units").cast("bigint").alias("units"),
        )
        .select(
            "location", "sales", "lines", "units",
            (F.col("lines") / F.col("sales")).alias("lines_per_sale"),
            F.try_divide(F.col("units").cast("double"), F.col("sales").cast("double")).alias("units_per_sale"),
        )
        .orderBy(_asc("location"))
    )


def repeat_buyers(orders: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Registered buyers with two or more sales: sales, lines and revenue, most sales first.

    A sale is one ``date_uuid``. Only lines with a known product count, and
    only buyers present in the users dimension (a semi join, so a buyer
    listed twice is still one row).
    """
    prod = products.select("product_code", "product_price")
    lines = orders.select("user_uuid", "date_uuid", "product_code", "product_quantity").join(
        prod, "product_code"
    )
    per_buyer = lines.groupBy("user_uuid").agg(
        F.countDistinct("date_uuid").alias("sales"),
        F.count(F.lit(1)).alias("order_rows"),
        F.sum(F.col("product_quantity") * F.col("product_price")).cast(MONEY).alias("total_sales"),
    )
    known = users.select("user_uuid").where(F.col("user_uuid").isNotNull())
    return (
        per_buyer.where(F.col("sales") >= 2)
        .join(known, "user_uuid", "left_semi")
        .select("user_uuid", "sales", "order_rows", "total_sales")
        .orderBy(F.col("sales").desc(), _desc("total_sales"), _asc("user_uuid"))
    )


# Card expiry written as MM/YY.
EXPIRY = r"^([0-9]{2})/([0-9]{2})\z"


def card_expiry_profile(cards: DataFrame) -> DataFrame:
    """Card rows and distinct cards per expiry year (20YY from MM/YY) and provider."""
    year = F.when(
        F.col("expiry_date").rlike(EXPIRY),
        F.lit(2000) + F.regexp_extract("expiry_date", EXPIRY, 2).cast("int"),
    )
    return (
        cards.select(year.alias("expiry_year"), "card_provider", "card_number")
        .groupBy("expiry_year", "card_provider")
        .agg(F.count(F.lit(1)).alias("card_rows"), F.countDistinct("card_number").alias("cards"))
        .orderBy(_asc("expiry_year"), _asc("card_provider"))
    )


def store_density_by_locality(
    orders: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Stores, staff and revenue per locality. Unordered.

    Stores are counted before sales are joined, so busy stores don't count
    more; a locality that sold nothing keeps its row with null revenue.
    """
    towns = stores.groupBy("locality").agg(
        F.count(F.lit(1)).alias("total_no_stores"),
        F.sum("staff_numbers").cast("bigint").alias("total_staff_numbers"),
    )
    facts = sales_facts(orders, products, stores, store_cols=[("town", F.col("locality"))])
    sold = _totals(facts, ["town"]).select("town", "total_sales")
    return towns.join(sold, F.col("locality").eqNullSafe(F.col("town")), "left").drop("town")


def product_removal_impact(orders: DataFrame, products: DataFrame, times: DataFrame) -> DataFrame:
    """Revenue per year from products since removed and those still available. Unordered."""
    facts = sales_facts(orders, products, times=times, product_cols=["removed"], time_cols=["year"])
    return _totals(facts, ["year", "removed"]).select("year", "removed", "total_sales")


def buyer_retention(orders: DataFrame, times: DataFrame, users: DataFrame) -> DataFrame:
    """How many of the buyers won in each year buy in that year and later ones. Unordered.

    Only registered buyers and sales with a year count. Visits shrink to one
    row per buyer and year before anything is grouped by year.
    """
    years = times.select("date_uuid", F.col("year").try_cast("int").alias("year")).where("year is not null")
    active = (
        orders.select("user_uuid", "date_uuid")
        .distinct()
        .join(years, "date_uuid")
        .select("user_uuid", "year")
        .distinct()
        .join(users.select("user_uuid"), "user_uuid", "left_semi")
    )
    per_buyer = active.groupBy("user_uuid").agg(
        F.min("year").alias("first_year"), F.collect_set("year").alias("years")
    )
    per_year = (
        per_buyer.select("first_year", F.explode("years").alias("year"))
        .groupBy("first_year", "year")
        .agg(F.count(F.lit(1)).alias("active_buyers"))
    )
    # All buyers won in a year are active in it.
    cohort = F.max(F.when(F.col("year") == F.col("first_year"), F.col("active_buyers")))
    return per_year.select(
        "first_year",
        "year",
        cohort.over(Window.partitionBy("first_year")).alias("cohort_buyers"),
        "active_buyers",
    )


def products_bought_together(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products sold in one sale, and how much more often than chance. Unordered.

    ``lift`` is 1 when two products meet as often as their own sales suggest.
    A sale holds each product once, so its pairs are bounded by the catalogue
    however many lines it has.
    """
    baskets = (
        orders.where("date_uuid is not null")
        .select("date_uuid", "product_code")
        .distinct()
        .join(products.select("product_code"), "product_code", "left_semi")
    )
    sales = baskets.groupBy("product_code").agg(F.count(F.lit(1)).alias("sales"))
    all_sales = baskets.agg(F.count_distinct("date_uuid")).scalar()
    first = baskets.select("date_uuid", F.col("product_code").alias("product_a"))
    second = baskets.select("date_uuid", F.col("product_code").alias("product_b"))
    return (
        first.join(second, "date_uuid")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("sales_together"))
        .join(sales.select(F.col("product_code").alias("product_a"), F.col("sales").alias("sales_a")), "product_a")
        .join(sales.select(F.col("product_code").alias("product_b"), F.col("sales").alias("sales_b")), "product_b")
        .select(
            "product_a", "product_b", "sales_together", "sales_a", "sales_b",
            (
                F.col("sales_together").cast("double") * all_sales
                / (F.col("sales_a").cast("double") * F.col("sales_b"))
            ).alias("lift"),
        )
    )


def answers(report: DataFrame, name: str, groups: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """A report's rows in one common form: a row per result row and measure.

    Returns ``report``, ``group_1``, ``group_2``, ``measure`` and ``value``;
    times between sales are in seconds.
    """
    def number(column: str) -> Column:
        value = F.col(column)
        if not isinstance(report.schema[column].dataType, DayTimeIntervalType):
            return value.cast("double")
        parts = {"DAY": 86400, "HOUR": 3600, "MINUTE": 60, "SECOND": 1}
        return sum((F.extract(F.lit(p), value) * n for p, n in parts.items()), F.lit(0)).cast("double")

    group = [F.col(g).cast("string") for g in groups] + [F.lit(None).cast("string")]
    rows = F.array(*(F.struct(F.lit(m).alias("measure"), number(m).alias("value")) for m in measures))
    return report.select(
        F.lit(name).alias("report"), group[0].alias("group_1"), group[1].alias("group_2"), F.inline(rows)
    )


CUBE = ("year", "country_code", "store_type", "category")


def sales_cube(
    orders: DataFrame, products: DataFrame, stores: DataFrame, times: DataFrame
) -> DataFrame:
    """Revenue, units and lines for every combination of year, country, store type and category.

    Each set of these attributes, the empty one included, has its rows;
    ``grouped_by`` names the set, and attributes outside it are null. Lines
    are summed by all four first, so the subtotals are made of few rows.
    """
    facts = sales_facts(
        orders, products, stores, times, product_cols=["category"],
        store_cols=["store_type", "country_code"], time_cols=["year"],
    )
    full = facts.groupBy(*CUBE).agg(*[F.sum(c).alias(c) for c in ("revenue", "units", "lines")])
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE]
    return full.cube(*CUBE).agg(
        F.concat_ws(",", *names).alias("grouped_by"),
        F.sum("revenue").cast(MONEY).alias("total_sales"),
        F.sum("units").cast("bigint").alias("units"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("order_rows"),
    ).select("grouped_by", *CUBE, "total_sales", "units", "order_rows").where("order_rows > 0")


def score_buyers(
    orders: DataFrame, products: DataFrame, times: DataFrame, users: DataFrame, levels: int = 5
) -> DataFrame:
    """Registered buyers rated by how recently, how often and for how much they bought.

    A score is ``levels`` times the share of buyers whose figure isn't above
    the buyer's own, rounded up. Buyers are counted per figure first, so a
    figure that very many share is one row when the counts are added up.
    """
    instants = times.select(
        "date_uuid", assemble_timestamp("year", "month", "day", "timestamp").alias("sold_at")
    )
    sums = (
        orders.join(products.select("product_code", "product_price"), "product_code")
        .groupBy("user_uuid", "date_uuid")
        .agg(F.sum(F.col("product_quantity") * F.col("product_price")).alias("revenue"))
    )
    buyers = (
        sums.join(instants, "date_uuid")
        .groupBy("user_uuid")
        .agg(
            F.max("sold_at").alias("last_sale"),
            F.countDistinct("date_uuid").alias("sales"),
            F.sum("revenue").cast(MONEY).alias("total_sales"),
        )
        .join(users.select("user_uuid"), "user_uuid", "left_semi")
    )
    buyers = runtime.stage(buyers, "buyers")
    total = buyers.count()
    for figure, score in (
        ("last_sale", "recency_score"), ("sales", "frequency_score"), ("total_sales", "value_score")
    ):
        buyers = buyers.join(_scores(buyers, figure, score, levels, total), buyers[figure].eqNullSafe(F.col("figure"))).drop("figure")
    return buyers


def _scores(buyers: DataFrame, figure: str, score: str, levels: int, total: int) -> DataFrame:
    """The score of each value of ``figure``; null is below all others."""
    counts = buyers.groupBy(F.col(figure).alias("figure")).agg(F.count(F.lit(1)).alias("n"))
    summed = running_total(counts, "figure", "n", "reached")
    return summed.select("figure", F.ceil(F.col("reached") * levels / F.lit(total)).cast("int").alias(score))
