"""Reference SQL (DuckDB dialect) for the reports, used as independent tests.

Each constant is one complete statement over the raw tables registered as views under
their own names (``order_lines``, ``shoppers``, ``catalog`` ...).  The statements restate
the cleaning rules and report definitions directly in SQL, without sharing code with the
Spark implementation, so agreement between the two is evidence that both are right.

Conventions shared with the Spark side: money is summed as ``DECIMAL(18,4)`` and cast to
double in the result; percentages are ``a / b * 100`` in double; rounding is half away from
zero on the decimal form of the value.
"""

from __future__ import annotations

RAW_LINE = ["order_number", "line_item", "order_date", "stock_date", "product_key", "customer_key", "territory_key", "quantity", "feed"]


def _parse_date(c: str) -> str:
    return (
        f"(case when regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') then cast(try_strptime({c}, '%Y-%m-%d') as date) "
        f"when regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') then cast(try_strptime({c}, '%m/%d/%Y') as date) end)"
    )


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _title(c: str) -> str:
    return f"array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), lambda x: upper(x[1]) || lower(x[2:])), '')"


def _r(x: str, places: int = 2) -> str:
    return f"cast(round(cast(({x}) as decimal(38,10)), {places}) as double)"


def _pct(a: str, b: str, places: int | None = 2) -> str:
    ratio = f"(cast({a} as double) / nullif(cast({b} as double), 0) * 100)"
    return ratio if places is None else _r(ratio, places)


def _money(c: str) -> str:
    return f"cast({c} as decimal(18,4))"


def _missing(c: str, fill: str) -> str:
    return f"(case when {c} is null or {c} = 'NA' then '{fill}' else {c} end)"


def _age_band(c: str) -> str:
    return (
        f"(case when {c} < 25 then 'Under 25' when {c} < 35 then '25-34' when {c} < 45 then '35-44' "
        f"when {c} < 55 then '45-54' when {c} < 65 then '55-64' when {c} is not null then '65+' end)"
    )


def _income_band(c: str) -> str:
    return (
        f"(case when {c} < 40000 then 'Low (<40K)' when {c} <= 80000 then 'Mid (40K-80K)' "
        f"when {c} <= 120000 then 'High (80K-120K)' when {c} is not null then 'Premium (>120K)' end)"
    )


# Cleaned tables and the three wide views, as CTEs every statement starts with.
BASE = f"""
with
clean_sales as (
  select order_number, line_item, {_parse_date('order_date')} as order_date, {_parse_date('stock_date')} as stock_date,
         product_key, customer_key, territory_key, quantity,
         try_cast(regexp_extract(feed, '(\\d{{4}})', 1) as integer) as source_year,
         cast(year({_parse_date('order_date')}) as integer) as year,
         cast(month({_parse_date('order_date')}) as integer) as month,
         strftime({_parse_date('order_date')}, '%b') as month_name,
         strftime({_parse_date('order_date')}, '%Y-%m') as year_month,
         isodow({_parse_date('order_date')}) >= 6 as is_weekend
  from order_lines
  where {_parse_date('order_date')} is not null and quantity is not null
),
valid_shoppers as (
  select *, try_cast({_strip('customer_key')} as bigint) as key_value
  from shoppers where regexp_full_match({_strip('customer_key')}, '[0-9]+')
),
picked_shoppers as (
  select * from valid_shoppers
  qualify row_number() over (partition by key_value order by customer_key nulls last, prefix nulls last,
      first_name nulls last, last_name nulls last, birth_date nulls last, marital_status nulls last,
      gender nulls last, annual_income nulls last, total_children nulls last, education_level nulls last,
      occupation nulls last, home_owner nulls last) = 1
),
customer_rows as (
  select key_value as customer_key, prefix,
         {_title(_strip('first_name'))} as first_name, {_title(_strip('last_name'))} as last_name,
         {_title(_strip('first_name'))} || ' ' || {_title(_strip('last_name'))} as full_name,
         {_parse_date('birth_date')} as birth_date,
         {_missing('marital_status', 'U')} as marital_status, {_missing('gender', 'U')} as gender,
         annual_income, total_children,
         {_missing('education_level', 'Unknown')} as education_level, {_missing('occupation', 'Unknown')} as occupation,
         {_missing('home_owner', 'U')} as home_owner,
         cast(trunc(datediff('day', {_parse_date('birth_date')}, (select max(order_date) from clean_sales)) / 365.25) as integer) as age
  from picked_shoppers
),
clean_customers as (
  select customer_key, prefix, first_name, last_name, full_name, birth_date, marital_status, gender, annual_income,
         total_children, education_level, occupation, home_owner, age, {_age_band('age')} as age_band,
         {_income_band('annual_income')} as income_band
  from customer_rows
),
clean_products as (
  select c.product_key, c.subcategory_key, c.product_sku, c.product_name, c.model_name,
         {_missing('c.product_color', 'Unknown')} as product_color, c.product_cost, c.product_price,
         c.product_price - c.product_cost as product_margin,
         {_r('(c.product_price - c.product_cost) / nullif(c.product_price, 0) * 100')} as product_margin_pct,
         s.subcategory_name, s.category_key, k.category_name
  from catalog c
  left join product_subcats s on c.subcategory_key = s.subcategory_key
  left join product_cats k on s.category_key = k.category_key
),
clean_returns as (
  select {_parse_date('return_date')} as return_date, territory_key, product_key, return_quantity
  from product_returns where {_parse_date('return_date')} is not null
),
e as (
  select s.order_date, s.order_number, s.line_item, s.quantity, s.product_key, p.product_name, p.model_name,
         p.product_color, p.product_cost, p.product_price, p.product_margin, p.subcategory_name, p.category_name,
         s.customer_key, cu.full_name as customer_name, cu.gender, cu.marital_status, cu.annual_income, cu.income_band,
         cu.age, cu.occupation, cu.education_level, t.area_name as region, t.country, t.continent,
         cast(year(d.cal_date) as integer) as year, cast(quarter(d.cal_date) as integer) as quarter,
         cast(month(d.cal_date) as integer) as month, strftime(d.cal_date, '%b') as month_name,
         s.quantity * {_money('p.product_price')} as revenue,
         s.quantity * {_money('p.product_cost')} as cogs,
         s.quantity * ({_money('p.product_price')} - {_money('p.product_cost')}) as profit
  from clean_sales s
  join clean_products p on s.product_key = p.product_key and p.subcategory_name is not null and p.category_name is not null
  join sales_areas t on s.territory_key = t.territory_key
  join calendar_days d on s.order_date = d.cal_date
  join clean_customers cu on s.customer_key = cu.customer_key
),
r as (
  select x.return_date, x.return_quantity, x.product_key, c.product_name, s.subcategory_name, k.category_name,
         t.area_name as region, t.country, x.return_quantity * {_money('c.product_price')} as returned_value
  from clean_returns x
  join catalog c on x.product_key = c.product_key
  join product_subcats s on c.subcategory_key = s.subcategory_key
  join product_cats k on s.category_key = k.category_key
  join sales_areas t on x.territory_key = t.territory_key
),
m as (
  select s.order_number, s.line_item, s.order_date, s.year, s.month, s.year_month, s.is_weekend, s.quantity,
         s.product_key, c.product_name, k.category_name, c.product_price, c.product_cost, s.customer_key,
         cu.full_name, cu.gender, cu.annual_income, cu.age, cu.age_band, cu.income_band, s.territory_key,
         t.area_name as region, t.country, t.continent,
         s.quantity * {_money('c.product_price')} as revenue,
         s.quantity * {_money('c.product_cost')} as cogs,
         s.quantity * ({_money('c.product_price')} - {_money('c.product_cost')}) as profit,
         cu.occupation, c.product_price - c.product_cost as product_margin
  from clean_sales s
  left join catalog c on s.product_key = c.product_key
  left join product_subcats sc on c.subcategory_key = sc.subcategory_key
  left join product_cats k on sc.category_key = k.category_key
  left join sales_areas t on s.territory_key = t.territory_key
  left join clean_customers cu on s.customer_key = cu.customer_key
),
product_rev as (select product_name, sum(revenue) as rev from e group by product_name),
product_rows as (
  select product_name, rev,
         sum(rev) over (order by rev desc, product_name rows between unbounded preceding and current row) as cum_rows,
         sum(rev) over (order by rev desc range between unbounded preceding and current row) as cum_range,
         row_number() over (order by rev desc, product_name) as pos,
         count(*) over () as n, sum(rev) over () as total
  from product_rev
),
rfm_base as (
  select customer_key, max(customer_name) as customer_name,
         cast(datediff('day', max(order_date), (select max(order_date) from e)) as integer) as recency,
         count(distinct order_number) as frequency, sum(revenue) as monetary
  from e group by customer_key
),
rfm_tiles as (
  select *, cast(6 - ntile(5) over (order by recency asc, customer_key asc) as integer) as r_score,
         cast(6 - ntile(5) over (order by frequency desc, customer_key asc) as integer) as f_score,
         cast(6 - ntile(5) over (order by monetary desc, customer_key asc) as integer) as m_score
  from rfm_base
)
"""

SALES_ENRICHED_SQL = BASE + """
select order_date, order_number, line_item, quantity, product_key, product_name, model_name, product_color,
       product_cost, product_price, product_margin, subcategory_name, category_name, customer_key, customer_name,
       gender, marital_status, annual_income, income_band, age, occupation, education_level, region, country,
       continent, year, quarter, month, month_name, cast(revenue as double) as revenue, cast(cogs as double) as cogs,
       cast(profit as double) as profit
from e
"""

RETURNS_ENRICHED_SQL = BASE + """
select return_date, return_quantity, product_key, product_name, subcategory_name, category_name, region, country,
       cast(returned_value as double) as returned_value
from r
"""

MASTER_TABLE_SQL = BASE + """
select order_number, line_item, order_date, year, month, year_month, is_weekend, quantity, product_key, product_name,
       category_name, product_price, product_cost, customer_key, full_name, gender, annual_income, age, age_band,
       income_band, territory_key, region, country, continent, cast(revenue as double) as revenue,
       cast(cogs as double) as cogs, cast(profit as double) as profit
from m
"""

CLEAN_SALES_SQL = BASE + "select * from clean_sales"

CLEAN_CUSTOMERS_SQL = BASE + "select * from clean_customers"

CLEAN_PRODUCTS_SQL = BASE + "select * from clean_products"

PRODUCT_HIERARCHY_SQL = BASE + """
select product_key, product_name, subcategory_key, subcategory_name, category_key, category_name from clean_products
"""

PRODUCT_MARGINS_SQL = BASE + "select product_key, product_margin, product_margin_pct from clean_products"

CALENDAR_DIM_SQL = """
select cal_date, cast(year(cal_date) as integer) as year, cast(quarter(cal_date) as integer) as quarter,
       cast(month(cal_date) as integer) as month, strftime(cal_date, '%b') as month_name,
       case when isodow(cal_date) <= 5 then 1 else 0 end as weekday_flag
from calendar_days
"""

SPLIT_INVALID_CUSTOMER_KEYS_SQL = f"""
select customer_key as raw_key,
       coalesce(regexp_full_match({_strip('customer_key')}, '[0-9]+') and try_cast({_strip('customer_key')} as bigint) is not null, false) as is_valid,
       case when regexp_full_match({_strip('customer_key')}, '[0-9]+') then try_cast({_strip('customer_key')} as bigint) end as key_value
from shoppers
"""

PARSE_FEED_DATES_SQL = f"""
select date_text, {_parse_date('date_text')} as parsed from (
  select order_date as date_text from order_lines union select stock_date from order_lines
  union select birth_date from shoppers union select return_date from product_returns
) where date_text is not null
"""

FILL_MISSING_CUSTOMER_FIELDS_SQL = BASE + """
select * from (
  select 'gender' as column_name, 'U' as fill_value, count(*) filter (where gender is null or gender = 'NA') as filled_count from valid_shoppers
  union all select 'marital_status', 'U', count(*) filter (where marital_status is null or marital_status = 'NA') from valid_shoppers
  union all select 'home_owner', 'U', count(*) filter (where home_owner is null or home_owner = 'NA') from valid_shoppers
  union all select 'education_level', 'Unknown', count(*) filter (where education_level is null or education_level = 'NA') from valid_shoppers
  union all select 'occupation', 'Unknown', count(*) filter (where occupation is null or occupation = 'NA') from valid_shoppers
)
"""

_PROFILED = ["order_lines", "shoppers", "catalog", "product_subcats", "product_cats", "sales_areas", "calendar_days", "product_returns"]

def _null_union(stage: str, tables: dict[str, list[str]]) -> str:
    parts = []
    for table, cols in tables.items():
        for col in cols:
            parts.append(
                f"select '{stage}' as stage, '{table}' as table_name, '{col}' as column_name, "
                f"count(*) filter (where \"{col}\" is null) as null_count, count(*) as n from {table}"
            )
    return " union all ".join(parts)


_RAW_COLUMNS = {
    "order_lines": ["order_number", "line_item", "order_date", "stock_date", "product_key", "customer_key", "territory_key", "quantity", "feed"],
    "shoppers": ["customer_key", "prefix", "first_name", "last_name", "birth_date", "marital_status", "gender", "annual_income", "total_children", "education_level", "occupation", "home_owner"],
    "catalog": ["product_key", "subcategory_key", "product_sku", "product_name", "model_name", "product_color", "product_cost", "product_price"],
    "product_returns": ["return_date", "territory_key", "product_key", "return_quantity"],
    "price_scenarios": ["scenario", "price_change"],
    "product_subcats": ["subcategory_key", "subcategory_name", "category_key"],
    "product_cats": ["category_key", "category_name"],
    "sales_areas": ["territory_key", "area_name", "country", "continent"],
    "calendar_days": ["cal_date"],
}

_CLEAN_COLUMNS = {
    "clean_sales": ["order_number", "line_item", "order_date", "stock_date", "product_key", "customer_key", "territory_key", "quantity", "source_year", "year", "month", "month_name", "year_month", "is_weekend"],
    "clean_customers": ["customer_key", "prefix", "first_name", "last_name", "full_name", "birth_date", "marital_status", "gender", "annual_income", "total_children", "education_level", "occupation", "home_owner", "age", "age_band", "income_band"],
    "clean_products": ["product_key", "subcategory_key", "product_sku", "product_name", "model_name", "product_color", "product_cost", "product_price", "product_margin", "product_margin_pct", "subcategory_name", "category_key", "category_name"],
}

NULL_REPORT_SQL = BASE + f"""
select stage, table_name, column_name, null_count, {_r('null_count / n * 100')} as null_pct from (
  {_null_union('raw', {t: _RAW_COLUMNS[t] for t in ['order_lines', 'shoppers', 'catalog', 'product_returns']})}
  union all {_null_union('clean', _CLEAN_COLUMNS)}
) where null_count > 0
"""

TABLE_PROFILE_SQL = (
    "select table_name, column_name, data_type, row_count, cast(column_count as integer) as column_count, non_null from ("
    + " union all ".join(
        f"select '{t}' as table_name, '{c}' as column_name, "
        f"(select case data_type when 'VARCHAR' then 'string' when 'BIGINT' then 'bigint' when 'INTEGER' then 'int' "
        f"when 'DOUBLE' then 'double' when 'DATE' then 'date' else lower(data_type) end "
        f"from information_schema.columns where table_name = '{t}' and column_name = '{c}') as data_type, "
        f"count(*) as row_count, {len(cols)} as column_count, count(\"{c}\") as non_null from {t}"
        for t in _PROFILED
        for cols in [_RAW_COLUMNS[t]]
        for c in cols
    )
    + ")"
)

DUPLICATE_AUDIT_SQL = """
select 'full_row' as check_name, count(*) as rows, count(*) - (select count(*) from (select distinct * from order_lines)) as duplicates from order_lines
union all
select 'line_key', count(*), count(*) - (select count(*) from (select distinct order_number, product_key, line_item from order_lines)) from order_lines
union all
select 'order_number', count(*), count(*) - (select count(*) from (select distinct order_number from order_lines)) from order_lines
"""


def _iqr(name: str, source: str, col: str) -> str:
    return f"""
select '{name}' as column_name, q1, q3, q1 - 1.5 * (q3 - q1) as lower_bound, q3 + 1.5 * (q3 - q1) as upper_bound,
       (select count(*) from {source} where {col} < q1 - 1.5 * (q3 - q1) or {col} > q3 + 1.5 * (q3 - q1)) as outliers,
       {_r(f"(select count(*) from {source} where {col} < q1 - 1.5 * (q3 - q1) or {col} > q3 + 1.5 * (q3 - q1)) / nullif(n, 0) * 100")} as outlier_pct
from (select quantile_cont({col}, 0.25) as q1, quantile_cont({col}, 0.75) as q3, count({col}) as n from {source})
"""


IQR_OUTLIERS_SQL = BASE + _iqr("quantity", "clean_sales", "quantity") + " union all " + _iqr("annual_income", "clean_customers", "annual_income")


def _orphans(name: str, child: str, ccol: str, parent: str, pcol: str) -> str:
    return (
        f"select '{name}' as relationship, count(*) as child_rows, "
        f"count(*) filter (where x.{ccol} is not null and not exists (select 1 from {parent} p where p.{pcol} = x.{ccol})) as orphan_rows, "
        f"count(*) filter (where x.{ccol} is null) as null_rows from {child} x"
    )


FOREIGN_KEY_AUDIT_SQL = BASE + " union all ".join(
    _orphans(*c)
    for c in [
        ("sales.customer_key to clean_customers", "clean_sales", "customer_key", "clean_customers", "customer_key"),
        ("sales.product_key to catalog", "clean_sales", "product_key", "catalog", "product_key"),
        ("sales.territory_key to sales_areas", "clean_sales", "territory_key", "sales_areas", "territory_key"),
        ("sales.order_date to calendar_days", "clean_sales", "order_date", "calendar_days", "cal_date"),
        ("returns.product_key to catalog", "clean_returns", "product_key", "catalog", "product_key"),
        ("returns.territory_key to sales_areas", "clean_returns", "territory_key", "sales_areas", "territory_key"),
        ("catalog.subcategory_key to product_subcats", "catalog", "subcategory_key", "product_subcats", "subcategory_key"),
        ("product_subcats.category_key to product_cats", "product_subcats", "category_key", "product_cats", "category_key"),
    ]
)


def _money_text(x: str) -> str:
    return f"cast(cast(round(cast(({x}) as decimal(38,10)), 2) as decimal(38,2)) as varchar)"


DATASET_SUMMARY_SQL = BASE + f"""
select * from (
  select 'records' as metric, cast(count(*) as varchar) as value from m
  union all select 'first_date', strftime(min(order_date), '%Y-%m-%d') from m
  union all select 'last_date', strftime(max(order_date), '%Y-%m-%d') from m
  union all select 'customers', cast(count(*) as varchar) from clean_customers
  union all select 'products', cast(count(*) as varchar) from catalog
  union all select 'orders', cast(count(distinct order_number) as varchar) from m
  union all select 'units', cast(sum(quantity) as varchar) from m
  union all select 'revenue', {_money_text('sum(revenue)')} from m
  union all select 'profit', {_money_text('sum(profit)')} from m
  union all select 'margin_pct', {_money_text(_pct('sum(profit)', 'sum(revenue)', None))} from m
  union all select 'returned_units', cast(sum(return_quantity) as varchar) from clean_returns
  union all select 'return_rate_pct', {_money_text(_pct('(select sum(return_quantity) from clean_returns)', 'sum(quantity)', None))} from m
  union all select 'territories', cast(count(*) as varchar) from sales_areas
  union all select 'countries', cast(count(distinct country) as varchar) from sales_areas
)
"""

DESCRIBE_MARGIN_SQL = BASE + """
select count(product_margin_pct) as count, avg(product_margin_pct) as mean,
       case when count(product_margin_pct) >= 2 then stddev_samp(product_margin_pct) end as std,
       min(product_margin_pct) as min, quantile_cont(product_margin_pct, 0.25) as q25,
       quantile_cont(product_margin_pct, 0.5) as median, quantile_cont(product_margin_pct, 0.75) as q75,
       max(product_margin_pct) as max
from clean_products where product_margin_pct is not null
"""


def _histogram(name: str, col: str, bins: int) -> str:
    return f"""
select '{name}' as column_name, cast(b.bin as integer) as bin, lo + (b.bin - 1) * (hi - lo) / {bins} as lo, lo + b.bin * (hi - lo) / {bins} as hi,
       coalesce(c.cnt, 0) as count
from (select case when min(v) = max(v) then min(v) - 0.5 else min(v) end as lo,
             case when min(v) = max(v) then max(v) + 0.5 else max(v) end as hi
      from (select cast({col} as double) as v from clean_customers where {col} is not null)) s
cross join (select unnest(range(1, {bins} + 1)) as bin) b
left join (
  select least(cast(floor((v - s2.lo) / (s2.hi - s2.lo) * {bins}) as integer) + 1, {bins}) as bin, count(*) as cnt
  from (select cast({col} as double) as v from clean_customers where {col} is not null) x,
       (select case when min(v) = max(v) then min(v) - 0.5 else min(v) end as lo,
               case when min(v) = max(v) then max(v) + 0.5 else max(v) end as hi
        from (select cast({col} as double) as v from clean_customers where {col} is not null)) s2
  group by 1
) c on c.bin = b.bin
where s.lo is not null
"""


VALUE_HISTOGRAMS_SQL = BASE + _histogram("annual_income", "annual_income", 30) + " union all " + _histogram("age", "age", 25)


def _box(select_name: str, source: str, col: str, group: str | None = None) -> str:
    g = group or "'_all'"
    return f"""
select {select_name}, q.q1, q.median, q.q3,
       min(case when v >= q.q1 - 1.5 * (q.q3 - q.q1) and v <= q.q3 + 1.5 * (q.q3 - q.q1) then v end) as whisker_low,
       max(case when v >= q.q1 - 1.5 * (q.q3 - q.q1) and v <= q.q3 + 1.5 * (q.q3 - q.q1) then v end) as whisker_high,
       count(*) filter (where v < q.q1 - 1.5 * (q.q3 - q.q1) or v > q.q3 + 1.5 * (q.q3 - q.q1)) as outliers
from (select {g} as g, cast({col} as double) as v from {source} where {col} is not null) x
join (select {g} as g, quantile_cont(cast({col} as double), 0.25) as q1, quantile_cont(cast({col} as double), 0.5) as median,
             quantile_cont(cast({col} as double), 0.75) as q3
      from {source} where {col} is not null group by 1) q on x.g = q.g
group by x.g, q.q1, q.median, q.q3
"""


BOX_STATS_SQL = BASE + " union all ".join(
    [
        _box("'annual_income' as column_name", "clean_customers", "annual_income"),
        _box("'quantity'", "clean_sales", "quantity"),
        _box("'product_margin_pct'", "clean_products", "product_margin_pct"),
    ]
)

BOX_STATS_BY_GROUP_SQL = BASE + " union all ".join(
    [
        _box("'revenue_by_category' as kind, x.g as group_name", "(select * from m where category_name is not null)", "revenue", "category_name"),
        _box("'age_by_income_band', x.g", "(select * from clean_customers where income_band is not null)", "age", "income_band"),
    ]
)

_CORR_COLUMNS = ["quantity", "product_price", "product_cost", "product_margin", "annual_income", "age", "revenue", "profit"]

CORRELATION_MATRIX_SQL = BASE + " union all ".join(
    f"select '{a}' as column_a, '{b}' as column_b, "
    f"regr_sxy(cast({b} as double), cast({a} as double)) / nullif(sqrt(regr_sxx(cast({b} as double), cast({a} as double)) * regr_syy(cast({b} as double), cast({a} as double))), 0) as corr from m"
    for a in _CORR_COLUMNS
    for b in _CORR_COLUMNS
)

CUSTOMER_INCOME_REVENUE_SQL = BASE + """
select x.customer_key, cast(x.rev as double) as total_revenue, c.annual_income
from (select customer_key, sum(revenue) as rev from m where revenue is not null group by customer_key) x
left join clean_customers c on x.customer_key = c.customer_key
"""

INCOME_REVENUE_CORRELATION_SQL = BASE + f"""
select {_r('regr_sxy(total_revenue, annual_income) / nullif(sqrt(regr_sxx(total_revenue, annual_income) * regr_syy(total_revenue, annual_income)), 0)', 3)} as corr,
       count(*) as n
from (select x.customer_key, cast(x.rev as double) as total_revenue, c.annual_income
      from (select customer_key, sum(revenue) as rev from m where revenue is not null group by customer_key) x
      left join clean_customers c on x.customer_key = c.customer_key) where annual_income is not null
"""

MONTHLY_SALES_SQL = BASE + """
select year, month, month_name, cast(sum(revenue) as double) as total_revenue, cast(sum(profit) as double) as total_profit,
       count(distinct order_number) as total_orders, cast(sum(quantity) as bigint) as total_units
from e group by year, month, month_name
"""

KPI_SUMMARY_SQL = BASE + f"""
select cast(sum(revenue) as double) as total_revenue, cast(sum(profit) as double) as total_profit,
       count(distinct order_number) as total_orders, cast(sum(quantity) as bigint) as total_units_sold,
       count(distinct customer_key) as total_customers,
       {_pct('round(sum(profit), 2)', 'sum(revenue)', None)} as profit_margin_pct
from e
"""

YEARLY_TREND_SQL = BASE + """
select year, cast(sum(revenue) as double) as total_revenue, cast(sum(profit) as double) as total_profit,
       count(distinct order_number) as total_orders
from e group by year
"""

MONTHLY_TREND_SQL = BASE + "select year, month, month_name, cast(sum(revenue) as double) as total_revenue from e group by year, month, month_name"

WEEKDAY_WEEKEND_SQL = BASE + """
select case when isodow(order_date) <= 5 then 1 else 0 end as weekday_flag,
       case when isodow(order_date) <= 5 then 'Weekday' else 'Weekend' end as day_type,
       cast(sum(revenue) as double) as total_revenue, count(distinct order_number) as total_orders
from e group by 1, 2
"""

SEASONALITY_MONTHLY_SQL = BASE + """
select month, month_name, avg(cast(total as double)) as avg_monthly_revenue
from (select year, month, month_name, sum(revenue) as total from e group by year, month, month_name)
group by month, month_name
"""

SEASONALITY_LINE_SQL = BASE + "select month, avg(cast(revenue as double)) as avg_line_revenue from m where revenue is not null group by month"

CATEGORY_PERFORMANCE_SQL = BASE + """
select category_name, cast(sum(revenue) as double) as total_revenue, cast(sum(profit) as double) as total_profit,
       cast(sum(quantity) as bigint) as units_sold
from e group by category_name
"""

REVENUE_BY_GENDER_SQL = BASE + f"""
select gender, cast(sum(revenue) as double) as total_revenue, count(distinct customer_key) as customer_count,
       {_r('cast(sum(revenue) as double) / nullif(cast(count(distinct customer_key) as double), 0)')} as revenue_per_customer
from e group by gender
"""

REVENUE_BY_INCOME_BAND_SQL = BASE + """
select income_band, cast(sum(revenue) as double) as total_revenue, count(distinct customer_key) as customer_count
from e group by income_band
"""

REVENUE_BY_AGE_BAND_SQL = BASE + f"""
select {_age_band('age')} as age_band, cast(sum(revenue) as double) as total_revenue, count(distinct customer_key) as customer_count
from e group by 1
"""

ORDERED_BAND_TOTALS_SQL = BASE + """
select l.band_kind, cast(l.position as integer) as position, l.label, cast(t.rev as double) as total_revenue
from (values ('income', 1, 'Low (<40K)'), ('income', 2, 'Mid (40K-80K)'), ('income', 3, 'High (80K-120K)'),
             ('income', 4, 'Premium (>120K)'), ('age', 1, 'Under 25'), ('age', 2, '25-34'), ('age', 3, '35-44'),
             ('age', 4, '45-54'), ('age', 5, '55-64'), ('age', 6, '65+')) l(band_kind, position, label)
left join (
  select 'income' as band_kind, income_band as label, sum(revenue) as rev from m where revenue is not null and income_band is not null group by 2
  union all
  select 'age', age_band, sum(revenue) from m where revenue is not null and age_band is not null group by 2
) t on l.band_kind = t.band_kind and l.label = t.label
"""

REVENUE_BY_OCCUPATION_EDUCATION_SQL = BASE + """
select occupation, education_level, cast(sum(revenue) as double) as total_revenue from e group by occupation, education_level
"""

REVENUE_BY_OCCUPATION_SQL = BASE + """
select occupation, cast(sum(revenue) as double) as total_revenue from m
where occupation is not null and revenue is not null group by occupation
"""

BUYER_FREQUENCY_SQL = BASE + """
select case when n = 1 then 'One-Time Buyer' else 'Repeat Buyer' end as customer_type, count(*) as customer_count
from (select customer_key, count(distinct order_number) as n from e group by customer_key) group by 1
"""

AVERAGE_ORDER_VALUE_SQL = BASE + """
select marital_status, cast(sum(revenue) as double) / nullif(cast(count(distinct order_number) as double), 0) as avg_order_value
from e group by marital_status
"""

TOP_CUSTOMERS_SQL = BASE + """
select cast(row_number() over (order by rev desc, customer_name asc nulls last) as integer) as rank_pos, customer_name,
       cast(rev as double) as lifetime_revenue, order_count
from (select customer_name, sum(revenue) as rev, count(distinct order_number) as order_count from e group by customer_name)
order by rev desc, customer_name asc nulls last limit 10
"""

REVENUE_BY_COUNTRY_SQL = BASE + """
select country, cast(sum(revenue) as double) as total_revenue, cast(sum(profit) as double) as total_profit from e group by country
"""

REVENUE_BY_REGION_SQL = BASE + "select country, region, cast(sum(revenue) as double) as total_revenue from e group by country, region"

TERRITORY_SHARE_SQL = BASE + f"""
select region, cast(rev as double) as total_revenue, {_pct('rev', 'sum(rev) over ()')} as contribution_pct
from (select region, sum(revenue) as rev from e group by region)
"""

TOP_CATEGORY_PER_CONTINENT_SQL = BASE + """
select continent, category_name, cast(rev as double) as total_revenue
from (select continent, category_name, sum(revenue) as rev from e group by continent, category_name)
qualify row_number() over (partition by continent order by rev desc, category_name asc) = 1
"""

TOP_REGIONS_SQL = BASE + """
select cast(row_number() over (order by rev desc, country, region) as integer) as rank_pos, country, region,
       cast(rev as double) as total_revenue
from (select country, region, sum(revenue) as rev from m where region is not null and revenue is not null group by country, region)
order by rev desc, country, region limit 10
"""

RETURN_RATE_SQL = BASE + f"""
select cast(ret as bigint) as total_units_returned, cast(sold as bigint) as total_units_sold, {_pct('ret', 'sold')} as return_rate_pct
from (select (select sum(return_quantity) from clean_returns) as ret, (select sum(quantity) from clean_sales) as sold)
"""

RETURN_RATE_BY_CATEGORY_SQL = BASE + f"""
select s.category_name, cast(coalesce(x.ret, 0) as bigint) as units_returned, cast(s.sold as bigint) as units_sold,
       {_pct('coalesce(x.ret, 0)', 's.sold')} as return_rate_pct
from (select category_name, sum(quantity) as sold from e group by category_name) s
left join (select category_name, sum(return_quantity) as ret from r group by category_name) x on s.category_name = x.category_name
"""

RETURN_RATE_BY_PRODUCT_SQL = BASE + f"""
select s.product_key, c.product_name, cast(coalesce(x.ret, 0) as bigint) as units_returned, cast(s.sold as bigint) as units_sold,
       {_pct('coalesce(x.ret, 0)', 's.sold')} as return_rate_pct
from (select product_key, sum(quantity) as sold from e group by product_key) s
left join (select product_key, sum(return_quantity) as ret from r group by product_key) x on s.product_key = x.product_key
left join catalog c on s.product_key = c.product_key
"""

RETURN_RATE_BY_TERRITORY_SQL = BASE + f"""
select s.country, s.region, cast(coalesce(x.ret, 0) as bigint) as units_returned, cast(s.sold as bigint) as units_sold,
       {_pct('coalesce(x.ret, 0)', 's.sold')} as return_rate_pct
from (select country, region, sum(quantity) as sold from e group by country, region) s
left join (select country, region, sum(return_quantity) as ret from r group by country, region) x
  on s.country = x.country and s.region = x.region
"""

ORDER_SIZE_DISTRIBUTION_SQL = BASE + f"""
select cast(lines as integer) as lines_per_order, cast(units as bigint) as units_per_order, count(*) as orders,
       {_pct('count(*)', 'sum(count(*)) over ()')} as share_of_orders_pct, cast(sum(rev) as double) as revenue
from (select order_number, count(*) as lines, sum(quantity) as units, sum(revenue) as rev from e group by order_number)
group by lines, units
"""

COHORT_REPEAT_REVENUE_SQL = BASE + f"""
select strftime(first_date, '%Y-%m') as cohort_month, count(*) as customers,
       count(*) filter (where n_orders > 1) as repeat_customers,
       {_pct('count(*) filter (where n_orders > 1)', 'count(*)')} as repeat_rate_pct,
       cast(sum(first_rev) as double) as first_order_revenue, cast(sum(total_rev - first_rev) as double) as later_revenue
from (select customer_key, count(*) as n_orders, sum(rev) as total_rev,
             min(d) filter (where seq = 1) as first_date, sum(rev) filter (where seq = 1) as first_rev
      from (select customer_key, order_number, d, rev,
                   row_number() over (partition by customer_key order by d, order_number) as seq
            from (select customer_key, order_number, min(order_date) as d, sum(revenue) as rev
                  from e group by customer_key, order_number))
      group by customer_key)
group by 1
"""

RETURNS_VS_SALES_MONTHLY_SQL = BASE + """
select x.year, x.month, x.month_name, cast(x.ret as bigint) as units_returned, cast(s.sold as bigint) as units_sold
from (select cast(year(return_date) as integer) as year, cast(month(return_date) as integer) as month,
             strftime(min(return_date), '%b') as month_name, sum(return_quantity) as ret
      from clean_returns where return_date in (select cal_date from calendar_days) group by 1, 2) x
left join (select year, month, sum(quantity) as sold from e group by year, month) s on x.year = s.year and x.month = s.month
"""

MONTHLY_RETURNS_SQL = BASE + """
select strftime(return_date, '%Y-%m') as year_month, cast(sum(return_quantity) as bigint) as units_returned
from clean_returns group by 1
"""

TOP_RETURNED_PRODUCTS_SQL = BASE + """
select cast(row_number() over (order by total_returned desc, value desc, product_name) as integer) as rank_pos, product_name,
       total_returned, cast(value as double) as returned_value
from (select product_name, cast(sum(return_quantity) as bigint) as total_returned, sum(returned_value) as value from r group by product_name)
order by total_returned desc, value desc, product_name limit 10
"""

CUSTOMER_QUARTILES_SQL = BASE + """
select customer_key, customer_name, cast(rev as double) as lifetime_revenue,
       cast(ntile(4) over (order by rev desc, customer_key asc) as integer) as revenue_quartile
from (select customer_key, customer_name, sum(revenue) as rev from e group by customer_key, customer_name)
"""

RFM_METRICS_SQL = BASE + """
select customer_key, customer_name, recency, frequency, cast(monetary as double) as monetary from rfm_base
"""

RFM_SCORES_SQL = BASE + """
select customer_key, customer_name, recency, frequency, cast(monetary as double) as monetary, r_score, f_score, m_score,
       cast(r_score + f_score + m_score as integer) as rfm_total
from rfm_tiles
"""

RFM_SEGMENTS_SQL = BASE + """
select customer_key, customer_name, r_score, f_score, m_score,
       case when r_score >= 4 and f_score >= 4 and m_score >= 4 then 'Champions'
            when r_score >= 3 and f_score >= 3 then 'Loyal Customers'
            when r_score <= 2 and f_score >= 3 then 'At Risk'
            when r_score <= 2 and f_score <= 2 then 'Lost'
            else 'Potential Loyalist' end as rfm_segment
from rfm_tiles
"""

DAYS_TO_REPEAT_SQL = BASE + """
select customer_key, min(order_date) filter (where seq = 1) as first_purchase_date,
       min(order_date) filter (where seq = 2) as second_purchase_date,
       cast(datediff('day', min(order_date) filter (where seq = 1), min(order_date) filter (where seq = 2)) as integer) as days_to_repeat
from (select customer_key, order_date, row_number() over (partition by customer_key order by order_date, order_number) as seq
      from (select distinct customer_key, order_number, order_date from e))
group by customer_key
"""

TOP_SUBCATEGORIES_SQL = BASE + """
select cast(row_number() over (order by rev desc, subcategory_name, category_name) as integer) as rank_pos, subcategory_name,
       category_name, cast(rev as double) as total_revenue
from (select subcategory_name, category_name, sum(revenue) as rev from e group by subcategory_name, category_name)
order by rev desc, subcategory_name, category_name limit 15
"""

TOP_PRODUCTS_SQL = BASE + """
select product_name, cast(rnk as integer) as revenue_rank, cast(rev as double) as total_revenue, units_sold
from (select product_name, rev, units_sold, rank() over (order by rev desc) as rnk
      from (select product_name, sum(revenue) as rev, cast(sum(quantity) as bigint) as units_sold from e group by product_name))
order by rev desc, product_name limit 10
"""

BOTTOM_PRODUCTS_SQL = BASE + """
select cast(row_number() over (order by rev asc, product_name) as integer) as rank_pos, product_name,
       cast(rev as double) as total_revenue, units_sold
from (select product_name, sum(revenue) as rev, cast(sum(quantity) as bigint) as units_sold from e group by product_name)
order by rev asc, product_name limit 10
"""

TOP_PRODUCT_PER_CATEGORY_SQL = BASE + """
select category_name, product_name, cast(rev as double) as total_revenue
from (select category_name, product_name, sum(revenue) as rev from e group by category_name, product_name)
qualify row_number() over (partition by category_name order by rev desc, product_name) = 1
"""

TOP_PRODUCTS_PER_YEAR_SQL = BASE + """
select year, cast(row_number() over (partition by year order by rev desc, product_name) as integer) as rank_in_year,
       product_name, cast(rev as double) as total_revenue
from (select year, product_name, sum(revenue) as rev from e group by year, product_name)
qualify rank_in_year <= 5
"""

MARGIN_RANKING_SQL = f"""
select product_key, product_name, product_price, product_cost,
       {_r('(product_price - product_cost) / nullif(product_price, 0) * 100')} as margin_pct
from catalog
"""

SALES_BY_DATE_RANGE_SQL = BASE + """
select category_name, cast(sum(revenue) as double) as total_revenue, cast(sum(profit) as double) as total_profit,
       count(distinct order_number) as total_orders
from e where order_date between date '2021-01-01' and date '2021-12-31' group by category_name
"""

PRICE_VS_QUANTITY_SQL = BASE + """
select product_name, avg(product_price) as avg_price, cast(sum(quantity) as bigint) as total_quantity
from m where product_name is not null group by product_name
"""

BASKET_PAIRS_SQL = BASE + """
select a.product_name as product_a, b.product_name as product_b, count(*) as times_paired
from e a join e b on a.order_number = b.order_number and a.product_name < b.product_name
group by 1, 2 having count(*) >= 2
"""

ADJUSTED_PROFIT_SQL = BASE + """
select s.scenario, s.price_change, c.category_name,
       cast(c.rev as double) * (1 + s.price_change) as adjusted_revenue,
       cast(c.rev as double) * (1 + s.price_change) - cast(c.cogs as double) as adjusted_profit
from (select category_name, sum(revenue) as rev, sum(cogs) as cogs from e group by category_name) c
cross join price_scenarios s
"""

_PARETO_SHARE = f"""
select count(*) filter (where cum_rows * 100 <= total * 80) as products_within, count(*) as product_count,
       {_pct('count(*) filter (where cum_rows * 100 <= total * 80)', 'count(*)')} as share_pct
from product_rows
"""

PARETO_SHARE_SQL = BASE + _PARETO_SHARE

PARETO_SQL = BASE + f"""
select product_name, cast(rev as double) as total_revenue,
       {_r('cast(cum_range as double) / cast(total as double) * 100')} as cumulative_revenue_pct,
       {_r('pos / n * 100')} as product_rank_pct
from product_rows
"""

ABC_CLASSES_SQL = BASE + """
select product_name, cast(rev as double) as total_revenue,
       case when cum_range * 100 <= total * 70 then 'A' when cum_range * 100 <= total * 90 then 'B' else 'C' end as abc_class
from product_rows
"""

ABC_SUMMARY_SQL = BASE + f"""
select abc_class, count(*) as product_count, cast(sum(rev) as double) as total_revenue,
       {_pct('sum(rev)', 'max(total)', 1)} as revenue_pct
from (select rev, total, case when cum_rows * 100 <= total * 70 then 'A' when cum_rows * 100 <= total * 90 then 'B' else 'C' end as abc_class
      from product_rows)
group by abc_class
"""

KEY_INSIGHTS_SQL = BASE + f"""
select cast(sum(revenue) as double) as total_revenue, cast(sum(profit) as double) as total_profit,
       {_pct('sum(profit)', 'sum(revenue)', 1)} as margin_pct,
       (select category_name from e group by 1 order by sum(revenue) desc, 1 limit 1) as top_category,
       (select cast(sum(revenue) as double) from e group by category_name order by sum(revenue) desc, category_name limit 1) as top_category_revenue,
       (select country from e group by 1 order by sum(revenue) desc, 1 limit 1) as top_country,
       (select cast(sum(revenue) as double) from e group by country order by sum(revenue) desc, country limit 1) as top_country_revenue,
       (select product_name from e group by 1 order by sum(revenue) desc, 1 limit 1) as top_product,
       (select cast(sum(revenue) as double) from e group by product_name order by sum(revenue) desc, product_name limit 1) as top_product_revenue,
       (select {_pct('(select sum(return_quantity) from clean_returns)', '(select sum(quantity) from clean_sales)')}) as return_rate_pct,
       (select share_pct from ({_PARETO_SHARE})) as pareto_share_pct
from e
"""

YOY_GROWTH_SQL = BASE + f"""
select year, rev as total_revenue, prior as prior_year_revenue, rev - prior as yoy_change,
       {_pct('rev - prior', 'prior')} as yoy_growth_pct, profit as total_profit,
       {_pct('profit - prior_profit', 'prior_profit')} as profit_growth_pct
from (select year, rev, profit, lag(rev) over (order by year) as prior, lag(profit) over (order by year) as prior_profit
      from (select year, cast(sum(revenue) as double) as rev, cast(sum(profit) as double) as profit from e group by year))
"""

MOM_GROWTH_SQL = BASE + f"""
select year, month, month_name, rev as total_revenue, prior as prior_month_revenue, {_pct('rev - prior', 'prior')} as mom_growth_pct
from (select year, month, month_name, rev, lag(rev) over (partition by year order by month) as prior
      from (select year, month, month_name, cast(sum(revenue) as double) as rev from e group by year, month, month_name))
"""

CUMULATIVE_REVENUE_SQL = BASE + """
select year, month, month_name, cast(rev as double) as monthly_revenue,
       cast(sum(rev) over (order by year, month rows between unbounded preceding and current row) as double) as cumulative_revenue
from (select year, month, month_name, sum(revenue) as rev from e group by year, month, month_name)
"""

ROLLING_REVENUE_SQL = BASE + """,
daily as (select order_date, sum(revenue) as rev from e group by order_date)
select d.order_date, cast(d.rev as double) as daily_revenue, cast(sum(d2.rev) as double) as rolling_revenue
from daily d join daily d2 on d2.order_date > d.order_date - 90 and d2.order_date <= d.order_date
group by d.order_date, d.rev
"""

YTD_REVENUE_SQL = BASE + """
select year, month, cast(rev as double) as monthly_revenue,
       cast(sum(rev) over (partition by year order by month rows between unbounded preceding and current row) as double) as ytd_revenue
from (select year, month, sum(revenue) as rev from e group by year, month)
"""

TARGET_ATTAINMENT_SQL = BASE + f""",
monthly as (select year, month, cast(sum(revenue) as double) as rev from e group by year, month)
select a.year, a.month, a.rev as monthly_revenue, p.rev * (1 + 0.10) as target, a.rev - p.rev * (1 + 0.10) as gap,
       {_pct('a.rev', 'p.rev * (1 + 0.10)')} as attained_pct
from monthly a
left join monthly p on make_date(p.year, p.month, 1) + interval 1 month = make_date(a.year, a.month, 1)
"""

STREAMING_MONTHLY_REVENUE_SQL = BASE + """
select s.year_month, cast(sum(s.quantity * cast(c.product_price as decimal(18,4))) as double) as revenue,
       cast(sum(s.quantity) as bigint) as units, count(*) as lines
from clean_sales s join catalog c on s.product_key = c.product_key group by s.year_month
"""

STREAMING_SALES_INGEST_SQL = CLEAN_SALES_SQL

CONSOLIDATE_SALES_FILES_SQL = "select count(*) as rows_written from order_lines"

# Statement per report name, for the test suite.
NET_SALES_SQL = BASE + """
, gross as (
  select strftime(order_date, '%Y-%m') as month, region, category_name, sum(revenue) as rev, sum(profit) as prof from e group by all
), back as (
  select strftime(r.return_date, '%Y-%m') as month, r.region, r.category_name, sum(r.returned_value) as rev,
         sum(r.return_quantity * (cast(c.product_price as decimal(18,4)) - cast(c.product_cost as decimal(18,4)))) as prof
  from r join calendar_days d on r.return_date = d.cal_date join catalog c on r.product_key = c.product_key group by all
)
select month, t.territory_key, k.category_key, region, category_name,
       cast(coalesce(g.rev, 0) as double) as gross_revenue, cast(coalesce(b.rev, 0) as double) as returned_revenue,
       cast(coalesce(g.rev, 0) - coalesce(b.rev, 0) as double) as net_revenue, cast(coalesce(g.prof, 0) as double) as gross_profit,
       cast(coalesce(b.prof, 0) as double) as returned_profit, cast(coalesce(g.prof, 0) - coalesce(b.prof, 0) as double) as net_profit
from gross g full join back b using (month, region, category_name)
join sales_areas t on t.area_name = region join product_cats k using (category_name)
"""

REVENUE_BRIDGE_SQL = BASE + """
, ends as (select max(order_date) as d, date_trunc('year', max(order_date)) as start from e),
dated as (
  select e.*, order_date >= start as cur, order_date between start - interval 1 year and d - interval 1 year as prev, order_date < start as before
  from e, ends
), kinds as (
  select customer_key, case when bool_or(cur) and bool_or(prev) then 'kept' when bool_or(prev) then 'lost'
                            when bool_or(before) then 'returning' else 'new' end as customer_group
  from dated group by customer_key
)
select category_name, customer_group, count(distinct customer_key) as customers,
       coalesce(cast(sum(revenue) filter (prev) as double), 0) as previous_revenue, coalesce(cast(sum(revenue) filter (cur) as double), 0) as current_revenue,
       cast(coalesce(sum(revenue) filter (cur), 0) - coalesce(sum(revenue) filter (prev), 0) as double) as change
from dated join kinds using (customer_key) where cur or prev group by all
"""

SALES_RECONCILIATION_SQL = BASE + f"""
, numbered as (select *, {_parse_date('order_date')} as day, row_number() over (partition by {', '.join(RAW_LINE)}) > 1 as again from order_lines),
judged as (
  select n.feed, n.quantity, n.again, coalesce(n.quantity * {_money('c.product_price')}, 0) as rev,
         case when n.day is null then 'bad_date' when n.quantity is null then 'no_quantity'
              when n.customer_key not in (select customer_key from clean_customers) then 'unknown_customer' when c.product_key is null then 'unknown_product'
              when k.category_key is null then 'no_category' when n.territory_key not in (select territory_key from sales_areas) then 'unknown_territory'
              when n.day not in (select cal_date from calendar_days) then 'outside_calendar' else 'reported' end as outcome
  from numbered n left join catalog c using (product_key) left join product_subcats s using (subcategory_key) left join product_cats k on k.category_key = s.category_key
)
select feed, outcome, count(*) as lines, cast(coalesce(sum(quantity), 0) as bigint) as units, cast(sum(rev) as double) as revenue,
       count(*) filter (again) as repeated_lines, coalesce(cast(sum(rev) filter (again) as double), 0) as repeated_revenue
from judged group by all
"""

RFM_HISTORY_SQL = BASE + """
, quarters as (
  select cast(unnest(generate_series(date_trunc('quarter', min(order_date)), date_trunc('quarter', max(order_date)), interval 3 month)) + interval 3 month - interval 1 day as date) as q from e
), known as (
  select q, customer_key, datediff('day', max(order_date), max(max(order_date)) over (partition by q)) as recency, count(distinct order_number) as frequency,
         sum(revenue) as monetary, coalesce(sum(revenue) filter (date_trunc('quarter', order_date) = date_trunc('quarter', q)), 0) as own
  from quarters join e on order_date <= q group by q, customer_key
), scored as (
  select *, 6 - ntile(5) over (partition by q order by recency, customer_key) as r, 6 - ntile(5) over (partition by q order by frequency desc, customer_key) as f,
         6 - ntile(5) over (partition by q order by monetary desc, customer_key) as m
  from known
), named as (
  select *, case when r >= 4 and f >= 4 and m >= 4 then 'Champions' when r >= 3 and f >= 3 then 'Loyal Customers' when r <= 2 and f >= 3 then 'At Risk'
                 when r <= 2 and f <= 2 then 'Lost' else 'Potential Loyalist' end as rfm_segment
  from scored
)
select q as quarter_end, customer_key, rfm_segment, lag(rfm_segment) over (partition by customer_key order by q) as previous_segment, cast(own as double) as quarter_revenue
from named
"""

PRODUCT_RECOMMENDATIONS_SQL = BASE + """
, bought as (select distinct customer_key, product_key, product_name from e),
buyers as (select product_key, product_name, count(*) as n from bought group by all),
near as (
  select a.product_key as a, b.product_key as b, count(*) / sqrt(any_value(x.n) * any_value(y.n)) as s
  from bought a join bought b using (customer_key) join buyers x on x.product_key = a.product_key join buyers y on y.product_key = b.product_key
  where a.product_key <> b.product_key group by all
), scored as (select customer_key, b as product_key, round(sum(s), 9) as score from bought join near on product_key = a group by all)
select customer_key, cast(row_number() over (partition by customer_key order by score desc, product_key) as integer) as rank, product_key, product_name, score
from scored join buyers using (product_key) anti join bought using (customer_key, product_key) where score > 0 qualify rank <= 10
"""

REFERENCE_SQL = {
    "sales_enriched": SALES_ENRICHED_SQL,
    "returns_enriched": RETURNS_ENRICHED_SQL,
    "master_table": MASTER_TABLE_SQL,
    "clean_sales": CLEAN_SALES_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
    "product_hierarchy": PRODUCT_HIERARCHY_SQL,
    "product_margins": PRODUCT_MARGINS_SQL,
    "calendar_dim": CALENDAR_DIM_SQL,
    "split_invalid_customer_keys": SPLIT_INVALID_CUSTOMER_KEYS_SQL,
    "parse_feed_dates": PARSE_FEED_DATES_SQL,
    "fill_missing_customer_fields": FILL_MISSING_CUSTOMER_FIELDS_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "null_report": NULL_REPORT_SQL,
    "duplicate_audit": DUPLICATE_AUDIT_SQL,
    "iqr_outliers": IQR_OUTLIERS_SQL,
    "foreign_key_audit": FOREIGN_KEY_AUDIT_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "describe_margin": DESCRIBE_MARGIN_SQL,
    "value_histograms": VALUE_HISTOGRAMS_SQL,
    "box_stats": BOX_STATS_SQL,
    "box_stats_by_group": BOX_STATS_BY_GROUP_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "customer_income_revenue": CUSTOMER_INCOME_REVENUE_SQL,
    "income_revenue_correlation": INCOME_REVENUE_CORRELATION_SQL,
    "monthly_sales": MONTHLY_SALES_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "yearly_trend": YEARLY_TREND_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "weekday_weekend": WEEKDAY_WEEKEND_SQL,
    "seasonality_monthly": SEASONALITY_MONTHLY_SQL,
    "seasonality_line": SEASONALITY_LINE_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "revenue_by_gender": REVENUE_BY_GENDER_SQL,
    "revenue_by_income_band": REVENUE_BY_INCOME_BAND_SQL,
    "revenue_by_age_band": REVENUE_BY_AGE_BAND_SQL,
    "ordered_band_totals": ORDERED_BAND_TOTALS_SQL,
    "revenue_by_occupation_education": REVENUE_BY_OCCUPATION_EDUCATION_SQL,
    "revenue_by_occupation": REVENUE_BY_OCCUPATION_SQL,
    "buyer_frequency": BUYER_FREQUENCY_SQL,
    "average_order_value": AVERAGE_ORDER_VALUE_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "revenue_by_country": REVENUE_BY_COUNTRY_SQL,
    "revenue_by_region": REVENUE_BY_REGION_SQL,
    "territory_share": TERRITORY_SHARE_SQL,
    "top_category_per_continent": TOP_CATEGORY_PER_CONTINENT_SQL,
    "top_regions": TOP_REGIONS_SQL,
    "return_rate": RETURN_RATE_SQL,
    "return_rate_by_category": RETURN_RATE_BY_CATEGORY_SQL,
    "return_rate_by_product": RETURN_RATE_BY_PRODUCT_SQL,
    "returns_vs_sales_monthly": RETURNS_VS_SALES_MONTHLY_SQL,
    "monthly_returns": MONTHLY_RETURNS_SQL,
    "top_returned_products": TOP_RETURNED_PRODUCTS_SQL,
    "customer_quartiles": CUSTOMER_QUARTILES_SQL,
    "rfm_metrics": RFM_METRICS_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "rfm_segments": RFM_SEGMENTS_SQL,
    "days_to_repeat": DAYS_TO_REPEAT_SQL,
    "top_subcategories": TOP_SUBCATEGORIES_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "bottom_products": BOTTOM_PRODUCTS_SQL,
    "top_product_per_category": TOP_PRODUCT_PER_CATEGORY_SQL,
    "top_products_per_year": TOP_PRODUCTS_PER_YEAR_SQL,
    "margin_ranking": MARGIN_RANKING_SQL,
    "sales_by_date_range": SALES_BY_DATE_RANGE_SQL,
    "price_vs_quantity": PRICE_VS_QUANTITY_SQL,
    "basket_pairs": BASKET_PAIRS_SQL,
    "adjusted_profit": ADJUSTED_PROFIT_SQL,
    "key_insights": KEY_INSIGHTS_SQL,
    "yoy_growth": YOY_GROWTH_SQL,
    "mom_growth": MOM_GROWTH_SQL,
    "cumulative_revenue": CUMULATIVE_REVENUE_SQL,
    "rolling_revenue": ROLLING_REVENUE_SQL,
    "ytd_revenue": YTD_REVENUE_SQL,
    "target_attainment": TARGET_ATTAINMENT_SQL,
    "pareto": PARETO_SQL,
    "pareto_share": PARETO_SHARE_SQL,
    "abc_classes": ABC_CLASSES_SQL,
    "abc_summary": ABC_SUMMARY_SQL,
    "streaming_monthly_revenue": STREAMING_MONTHLY_REVENUE_SQL,
    "streaming_sales_ingest": STREAMING_SALES_INGEST_SQL,
    "return_rate_by_territory": RETURN_RATE_BY_TERRITORY_SQL,
    "order_size_distribution": ORDER_SIZE_DISTRIBUTION_SQL,
    "cohort_repeat_revenue": COHORT_REPEAT_REVENUE_SQL,
    "net_sales": NET_SALES_SQL,
    "revenue_bridge": REVENUE_BRIDGE_SQL,
    "sales_reconciliation": SALES_RECONCILIATION_SQL,
    "rfm_history": RFM_HISTORY_SQL,
    "product_recommendations": PRODUCT_RECOMMENDATIONS_SQL,
}
