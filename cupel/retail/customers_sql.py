"""DuckDB reference queries for independently validating :mod:`cupel.retail.customers`."""

PURCHASE_TOTALS = """
SELECT
    customer_key,
    sum(sales_amount)::DOUBLE AS total_sales_amount,
    sum(order_quantity)::BIGINT AS total_order_quantity,
    count(DISTINCT sales_order_number) AS orders,
    sum(total_product_cost)::DOUBLE AS total_product_cost,
    min(order_date_key) AS first_order_date,
    max(order_date_key) AS last_order_date
FROM fact_internet_sales
GROUP BY customer_key
ORDER BY customer_key NULLS FIRST
"""

_LINES = """
SELECT * FROM fact_internet_sales LEFT JOIN dim_date ON order_date_key = date_key
WHERE customer_key IS NOT NULL
"""
_LINES_BEFORE_2025 = f"{_LINES} AND full_date < DATE '2025-01-01'"

_LOCATIONS = """
SELECT customer_key, city, state_province_name, country_name
FROM dim_customer LEFT JOIN dim_geography USING (geography_key)
QUALIFY row_number() OVER (
    PARTITION BY customer_key ORDER BY _ingest_ts DESC, geography_key DESC NULLS LAST
) = 1
"""


def _order_gaps_sql(lines_query: str) -> str:
    return f"""
    SELECT
        customer_key,
        ordered_on,
        ordered_on - lag(ordered_on) OVER (PARTITION BY customer_key ORDER BY ordered_on) AS gap
    FROM (
        SELECT customer_key, min(full_date) AS ordered_on
        FROM ({lines_query})
        WHERE sales_order_number IS NOT NULL AND full_date IS NOT NULL
        GROUP BY customer_key, sales_order_number
    )
    """


LIFETIME_VALUE = f"""
SELECT *
FROM (
    SELECT
        customer_key,
        min(full_date) AS first_purchase,
        max(full_date) AS last_purchase,
        count(DISTINCT sales_order_number) AS orders,
        sum(sales_amount)::DOUBLE AS revenue,
        sum(sales_amount - total_product_cost)::DOUBLE AS gross_margin
    FROM ({_LINES})
    GROUP BY ALL
)
LEFT JOIN (
    SELECT customer_key, avg(gap) AS avg_inter_order_days FROM ({_order_gaps_sql(_LINES)}) GROUP BY ALL
) USING (customer_key)
LEFT JOIN ({_LOCATIONS}) USING (customer_key)
"""

VALUE_BY_REGION = f"""
SELECT
    country_name,
    state_province_name,
    count(*) AS customers,
    count(*) FILTER (orders >= 2) AS repeat_customers,
    sum(spend)::DOUBLE AS revenue,
    sum(spend)::DOUBLE / count(*) AS mean_value,
    median(spend::DOUBLE) AS median_value
FROM (
    SELECT
        customer_key,
        coalesce(sum(sales_amount), 0) AS spend,
        count(DISTINCT sales_order_number) AS orders
    FROM fact_internet_sales
    WHERE customer_key IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN ({_LOCATIONS}) USING (customer_key)
GROUP BY ALL
"""

COHORT_RETENTION = f"""
WITH activity AS (
    SELECT DISTINCT customer_key, make_date(calendar_year, month_number_of_year, 1) AS active
    FROM ({_LINES})
    WHERE calendar_year IS NOT NULL AND month_number_of_year IS NOT NULL
), cells AS (
    SELECT
        strftime(cohort, '%Y%m') AS cohort_yyyymm,
        date_diff('month', cohort, active)::INT AS months_since,
        count(*) AS active_customers
    FROM (SELECT *, min(active) OVER (PARTITION BY customer_key) AS cohort FROM activity)
    GROUP BY ALL
)
SELECT *, active_customers / cohort_size AS retention
FROM cells
JOIN (
    SELECT cohort_yyyymm, active_customers AS cohort_size FROM cells WHERE months_since = 0
) USING (cohort_yyyymm)
"""

RFM_MEASURES = f"""
SELECT
    customer_key,
    (DATE '2025-01-01' - max(full_date))::INT AS recency_days,
    count(DISTINCT sales_order_number) AS frequency,
    coalesce(sum(sales_amount), 0)::DOUBLE AS monetary
FROM ({_LINES_BEFORE_2025})
GROUP BY ALL
"""

RFM_SCORES = f"""
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM ({RFM_MEASURES})
"""

INACTIVITY_FLAGS = f"""
SELECT
    customer_key,
    count(*) AS orders,
    max(ordered_on) AS last_order,
    (DATE '2025-01-01' - last_order)::INT AS days_silent,
    avg(gap) AS mean_gap_days,
    days_silent > 2 * mean_gap_days AS at_risk
FROM ({_order_gaps_sql(_LINES_BEFORE_2025)})
GROUP BY customer_key
"""

OUTCOMES_FROM_MID_2024 = f"""
SELECT
    customer_key,
    max(full_date) FILTER (ahead < 0) AS last_purchase,
    (DATE '2024-07-01' - last_purchase)::INT AS days_silent,
    count(*) FILTER (ahead BETWEEN 0 AND 179) = 0 AS churned,
    coalesce(sum(sales_amount) FILTER (ahead < 0), 0)::DOUBLE AS past_revenue,
    coalesce(sum(sales_amount) FILTER (ahead BETWEEN 0 AND 179), 0)::DOUBLE AS actual_revenue
FROM (SELECT *, full_date - DATE '2024-07-01' AS ahead FROM ({_LINES}))
GROUP BY customer_key
HAVING last_purchase IS NOT NULL
"""

DUPLICATE_GROUPS = r"""
WITH RECURSIVE accounts AS (FROM dim_customer WHERE customer_key IS NOT NULL),
contacts AS (
    SELECT customer_key, lower(trim(email_address, ' ')) AS contact
    FROM accounts WHERE contains(contact, '@')
    UNION
    SELECT customer_key, regexp_replace(phone, '\D', '', 'g') AS contact
    FROM accounts WHERE length(contact) >= 7
), personal AS (FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) <= 5),
reached (customer_key, other) AS (
    SELECT customer_key, customer_key FROM accounts
    UNION
    SELECT reached.customer_key, theirs.customer_key
    FROM reached
    JOIN personal AS ours ON ours.customer_key = reached.other
    JOIN personal AS theirs ON theirs.contact = ours.contact
)
SELECT customer_key, min(other) AS group_key, count(DISTINCT other) AS group_size
FROM reached
GROUP BY ALL
"""
