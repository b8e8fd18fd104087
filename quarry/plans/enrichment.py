"""Store enrichment: workforce roll-up, county profile, competitor travel, opinions.

Each store site is enriched from several extracts keyed differently: staff
rows by location id, county facts by a ``<County> County, <State>`` name,
sales rows by store code, and sites by postal code.  All of them are
grouped aggregates or equi-joins; the large sales extract is aggregated to
one row per store before it meets the site list.  The site and county lists
are fixed-size dimension tables, so Spark may broadcast them (AQE decides
from their measured size; nothing here forces a broadcast of a growing side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import col_of, normalize_postal, parse_compact_date, parse_us_date, strip_ws
from quarry.session import work_dir
from quarry.sources.tables import read_table

# The ten age bands of the county poverty counts, youngest first.
AGE_BANDS = ["u5", "5_17", "18_24", "25_34", "35_44", "45_54", "55_64", "65_74", "75_84", "85p"]
# Income-to-poverty-line ratio bands below 1.0.
UNDER_POVERTY = ["lt050", "050_074", "075_099"]

# US state and District of Columbia postal codes with their full names.
STATE_NAMES = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California",
    "CO": "Colorado", "CT": "Connecticut", "DE": "Delaware", "DC": "District of Columbia",
    "FL": "Florida", "GA": "Georgia", "HI": "Hawaii", "ID": "Idaho", "IL": "Illinois", "IN": "Indiana",
    "IA": "Iowa", "KS": "Kansas", "KY": "Kentucky", "LA": "Louisiana", "ME": "Maine", "MD": "Maryland",
    "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota", "MS": "Mississippi", "MO": "Missouri",
    "MT": "Montana", "NE": "Nebraska", "NV": "Nevada", "NH": "New Hampshire", "NJ": "New Jersey",
    "NM": "New Mexico", "NY": "New York", "NC": "North Carolina", "ND": "North Dakota", "OH": "Ohio",
    "OK": "Oklahoma", "OR": "Oregon", "PA": "Pennsylvania", "RI": "Rhode Island", "SC": "South Carolina",
    "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VT": "Vermont",
    "VA": "Virginia", "WA": "Washington", "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
}

DISTANCE_UNKNOWN_MILES = 2900.0
FEET_MILES = 0.1
DRIVE_CAP_MINUTES = 1440
_MILES_RE = r"^([0-9][0-9,]*(\.[0-9]+)?|\.[0-9]+)\s*mi$"
_FEET_RE = r"^([0-9][0-9,]*(\.[0-9]+)?|\.[0-9]+)\s*ft$"
_DRIVE_RE = r"^(?:([0-9]+)\s*days?)?\s*(?:([0-9]+)\s*hours?)?\s*(?:([0-9]+)\s*mins?)?$"


# ---- workforce ---------------------------------------------------------------


def workforce_by_store(staff: DataFrame) -> DataFrame:
    """Per location over open rows: staff count, tenures in years, pay, termination and part-time rates."""
    s = staff.dropDuplicates(["EMP_ID"])
    as_of = parse_us_date("TM_DIM_KY_DTE")
    opened, closed = parse_us_date("LOC_OPN_DTE"), parse_us_date("LOC_CLO_DTE")
    hired, ended = parse_us_date("HIR_DTE"), parse_us_date("TRMNTN_DTE")
    rows = s.select(F.col("LOC_ID").alias("store_id"), as_of.alias("as_of"), opened.alias("opened"),
                    closed.alias("closed"), hired.alias("hired"), ended.alias("ended"),
                    "CMPSN_RT_AMT", "ANNL_RT_AMT", strip_ws("EMPT_STAT_CTG_CDE").alias("code"),
                    normalize_postal("PSTL_CDE").alias("postal5"))
    open_rows = rows.filter((F.col("opened") <= F.col("as_of"))
                            & (F.col("closed").isNull() | (F.col("as_of") < F.col("closed"))))
    code = F.col("code")
    return open_rows.groupBy("store_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.avg(F.datediff("as_of", "opened") / 365.0).alias("store_tenure_years"),
        F.avg(F.datediff(F.coalesce("ended", "as_of"), "hired") / 365.0).alias("staff_tenure_years"),
        F.avg("CMPSN_RT_AMT").alias("mean_hourly_pay"),
        F.avg("ANNL_RT_AMT").alias("mean_annual_pay"),
        (F.count_if(F.col("ended").isNotNull()) / F.count(F.lit(1))).alias("termination_rate"),
        F.try_divide(F.count_if(code == "P").cast("double"), F.count_if(code.isin("F", "P")).cast("double")).alias("part_time_rate"),
        F.min("postal5").alias("postal5"),
    )


def workforce_with_county(staff: DataFrame, sites: DataFrame) -> DataFrame:
    """Workforce figures with the county of every site sharing the store's postal code."""
    counties = sites.select(normalize_postal("postal_code").alias("postal5"), "county").filter(F.col("postal5").isNotNull())
    return workforce_by_store(staff).join(counties, "postal5", "left").select(
        "store_id", "employees", "store_tenure_years", "staff_tenure_years", "mean_hourly_pay",
        "mean_annual_pay", "termination_rate", "part_time_rate", "postal5", "county")


# ---- county facts ------------------------------------------------------------


def _pov_under(band: str) -> Column:
    return sum((F.col(f"pov_{band}_{r}") for r in UNDER_POVERTY), F.lit(0))


def county_band_profile(facts: DataFrame) -> DataFrame:
    """One row per (county, age band): poverty share with the county's population figures."""
    bands = F.explode(F.array(*[F.struct(F.lit(b).alias("age_band"), _pov_under(b).alias("under"),
                                         F.col(f"pov_{b}_total").alias("total")) for b in AGE_BANDS])).alias("b")
    return facts.select("geography", "population", "housing_units", "pct_high_school", "pct_bachelor", bands).select(
        "geography", "b.age_band",
        F.try_divide(F.col("b.under").cast("double"), F.col("b.total").cast("double")).alias("poverty_share"),
        F.col("population").cast("bigint"), "pct_high_school", "pct_bachelor",
        F.try_divide(F.col("population").cast("double"), F.col("housing_units").cast("double")).alias("persons_per_unit"))


def county_totals(facts: DataFrame) -> DataFrame:
    """Per county: population and the poverty share over all bands together."""
    under = sum((_pov_under(b) for b in AGE_BANDS), F.lit(0))
    total = sum((F.col(f"pov_{b}_total") for b in AGE_BANDS), F.lit(0))
    return facts.select("geography", F.col("population").cast("bigint"),
                        F.try_divide(under.cast("double"), total.cast("double")).alias("poverty_share"))


# ---- competitor travel -------------------------------------------------------


def distance_miles(text: str | Column) -> Column:
    """Miles from text: feet give 0.1, 'N mi' gives N (commas allowed), anything else 2900."""
    t = F.lower(strip_ws(col_of(text)))
    num = F.regexp_replace(F.regexp_extract(t, _MILES_RE, 1), ",", "").try_cast("double")
    return (F.when(t.rlike(_FEET_RE), F.lit(FEET_MILES))
            .when(t.rlike(_MILES_RE), num)
            .otherwise(F.lit(DISTANCE_UNKNOWN_MILES)))


def drive_minutes(text: str | Column) -> Column:
    """Minutes from 'D days H hours M mins' (each part optional), capped at a day."""
    t = F.lower(strip_ws(col_of(text)))
    ok = t.rlike(_DRIVE_RE) & (t != "")

    def part(i: int) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(t, _DRIVE_RE, i), F.lit("")).cast("int"), F.lit(0))

    total = part(1) * 1440 + part(2) * 60 + part(3)
    return F.when(ok, F.least(total, F.lit(DRIVE_CAP_MINUTES))).cast("int")


def travel_table(sites: DataFrame) -> DataFrame:
    return sites.select("store_id", distance_miles("competitor_distance").alias("miles"),
                        drive_minutes("competitor_drive_time").alias("drive_minutes"))


# ---- enrichment and opinions -------------------------------------------------


def county_geography(county: str | Column, state: str | Column) -> Column:
    """'<Name> County, <State name>' from a site's county and state code."""
    c = strip_ws(col_of(county))
    name = F.when(c.rlike(r"(?i)\bcounty$"), c).otherwise(F.concat(c, F.lit(" County")))
    states = F.create_map(*[F.lit(x) for kv in STATE_NAMES.items() for x in kv])
    return F.concat(name, F.lit(", "), F.element_at(states, strip_ws(col_of(state))))


def store_sales_totals(sales: DataFrame, start: str = "2016-01-01", end: str = "2017-12-31") -> DataFrame:
    d = parse_compact_date("TM_DIM_KY_DTE")
    return (sales.filter(d.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .groupBy(strip_ws("STR_ID").alias("store_id"))
            .agg(F.sum("SALES_UNITS").alias("total_units"), F.sum("SALES_NET_DLRS").alias("total_net_dollars")))


def enrich_sites(sites: DataFrame, staff: DataFrame, facts: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per site with travel, workforce, county and 2016-2017 sales figures."""
    work = workforce_by_store(staff).select("store_id", "employees", "mean_hourly_pay", "part_time_rate")
    base = sites.select("store_id", normalize_postal("postal_code").alias("postal5"),
                        distance_miles("competitor_distance").alias("miles"),
                        drive_minutes("competitor_drive_time").alias("drive_minutes"),
                        county_geography("county", "state").alias("county_geography"))
    geo = county_totals(facts).withColumnRenamed("geography", "county_geography")
    totals = store_sales_totals(sales)
    out = (base.join(work, "store_id", "left").join(geo, "county_geography", "left")
           .join(totals, "store_id", "left"))
    return out.select("store_id", "postal5", "miles", "drive_minutes", "employees", "mean_hourly_pay",
                      "part_time_rate", "county_geography", "population", "poverty_share",
                      F.coalesce("total_units", F.lit(0)).cast("bigint").alias("total_units"),
                      F.coalesce("total_net_dollars", F.lit(0.0)).alias("total_net_dollars"))


def opinions_with_sales(opinions: DataFrame, staff: DataFrame, sales: DataFrame) -> DataFrame:
    """Each opinion joined to its store's sales rows of the item within the opinion period.

    The join is an equi-join on (store, item) with the date range as a
    residual filter, so it shuffles on both keys; a hot store still spreads
    over its items.
    """
    emp = staff.select(F.col("EMP_ID").alias("employee_id"), F.col("LOC_ID").alias("store_id")).distinct()
    ops = (opinions.filter(F.col("End_Date").isNotNull())
           .select("opinion_id", F.col("Employee_ID").alias("employee_id"), F.col("Item_ID").alias("item_id"),
                   F.lower(strip_ws("opinion")).alias("opinion"), "Start_Date", "End_Date")
           .join(emp, "employee_id"))
    rows = sales.select(strip_ws("STR_ID").alias("store_id"), F.col("SKU_NBR").alias("item_id"),
                        parse_compact_date("TM_DIM_KY_DTE").alias("sale_date"), "SALES_UNITS", "BOH_UNITS", "PRICE",
                        "SALES_REG_DLRS").filter(F.col("sale_date").isNotNull())
    j = ops.join(rows, ["store_id", "item_id"]).filter(F.col("sale_date").between(F.col("Start_Date"), F.col("End_Date")))
    return j.select(F.col("opinion_id").cast("bigint"), "employee_id", "store_id", "item_id", "opinion", "sale_date",
                    F.col("SALES_UNITS").cast("bigint").alias("units_sold"), F.col("BOH_UNITS").cast("bigint").alias("on_hand"),
                    F.col("PRICE").cast("double").alias("price"),
                    F.try_divide(F.col("SALES_REG_DLRS").cast("double"), F.col("SALES_UNITS").cast("double")).alias("regular_price"))


def opinions_by_store(opinions: DataFrame, staff: DataFrame) -> DataFrame:
    """Every opinion of a known employee with that employee's store."""
    emp = staff.select(F.col("EMP_ID").alias("Employee_ID"), F.col("LOC_ID").alias("store_id")).distinct()
    return opinions.join(emp, "Employee_ID").select("store_id", F.col("Item_ID").alias("item_id"), "opinion_id",
                                                    F.lower(strip_ws("opinion")).alias("opinion"), "comment", "Start_Date", "End_Date")


def restock_summary(opinions: DataFrame, sales: DataFrame) -> DataFrame:
    """Per store and item with an opinion: how many, the main one, and the sales in the periods they cover.

    Sales are summed per day before they meet the periods, so a busy item
    brings one row a day, and a day counts once however many periods hold it.
    """
    key = ["store_id", "item_id"]
    votes = opinions.groupBy(*key, "opinion").count()
    told = votes.groupBy(*key).agg(F.sum("count").alias("opinions"), F.min(F.when(F.col("opinion").isNotNull(), F.struct((-F.col("count")).alias("n"), "opinion"))).alias("main"))
    days = (sales.select(strip_ws("STR_ID").alias("store_id"), F.col("SKU_NBR").alias("item_id"), parse_compact_date("TM_DIM_KY_DTE").alias("day"),
                         "SALES_UNITS", "BOH_UNITS", (F.col("SALES_REG_DLRS") - F.col("SALES_NET_DLRS")).alias("discount"))
            .where("day IS NOT NULL").groupBy(*key, "day")
            .agg(F.count("*").alias("rows"), F.sum("SALES_UNITS").alias("units"), F.sum("discount").alias("discount"),
                 F.sum("BOH_UNITS").alias("on_hand"), F.count("BOH_UNITS").alias("counted")))
    periods = opinions.where("End_Date >= Start_Date").select(*[F.col(k).alias(f"of_{k}") for k in key], "Start_Date", "End_Date").distinct()
    covered = days.join(periods, (F.col("store_id") == F.col("of_store_id")) & (F.col("item_id") == F.col("of_item_id"))
                        & F.col("day").between(F.col("Start_Date"), F.col("End_Date")), "left_semi")
    sold = covered.groupBy(*key).agg(*[F.sum(c).alias(c) for c in ("rows", "units", "discount", "on_hand", "counted")])
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return told.join(sold, key, "left").select(
        *key, "opinions", F.col("main.opinion").alias("main_opinion"), whole("rows").alias("sales_rows"), whole("units").alias("units_sold"),
        F.round(F.coalesce("discount", F.lit(0.0)), 2).alias("discount_dollars"), F.try_divide(F.col("on_hand").cast("double"), "counted").alias("mean_on_hand"))


def write_store_reports(summary: DataFrame, opinions: DataFrame, path: str) -> None:
    """One text file per store under ``path/store_id=<id>/``, replacing all earlier reports.

    Each item has a line of figures, then a line per opinion with its period and comment.
    """
    text = lambda c: F.coalesce(F.regexp_replace(F.col(c).cast("string"), r"\s+", " "), F.lit("-"))
    figures = F.format_string("Item %s: %s (%s opinions), %s sold, %s discount, %s on hand", text("item_id"), text("main_opinion"), text("opinions"),
                              text("units_sold"), text("discount_dollars"), F.coalesce(F.round("mean_on_hand", 1).cast("string"), F.lit("-")))
    told = F.format_string("  %s to %s: %s. %s", text("Start_Date"), text("End_Date"), text("opinion"), text("comment"))
    lines = (summary.select("store_id", "item_id", F.lit(None).cast("bigint").alias("opinion_id"), figures.alias("value"))
             .unionByName(opinions.select("store_id", "item_id", F.col("opinion_id").cast("bigint"), told.alias("value"))))
    (lines.repartition("store_id").sortWithinPartitions("store_id", "item_id", F.col("opinion_id").asc_nulls_first()).select("store_id", "value")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("store_id").text(path))


# ---- queries over a tables folder -------------------------------------------------


def workforce_rollup(spark: SparkSession, tables: str) -> DataFrame:
    return workforce_with_county(read_table(spark, tables, "store_staff"), read_table(spark, tables, "store_sites"))


def county_profile(spark: SparkSession, tables: str) -> DataFrame:
    return county_band_profile(read_table(spark, tables, "county_facts"))


def store_travel_normalized(spark: SparkSession, tables: str) -> DataFrame:
    return travel_table(read_table(spark, tables, "store_sites"))


def store_enrichment(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """The enriched store table, written as Parquet and read back."""
    out_dir = out_dir or work_dir(spark, "store_enrichment")
    enriched = enrich_sites(read_table(spark, tables, "store_sites"), read_table(spark, tables, "store_staff"),
                            read_table(spark, tables, "county_facts"), read_table(spark, tables, "store_sku_days"))
    enriched.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def opinion_report(spark: SparkSession, tables: str) -> DataFrame:
    return opinions_with_sales(read_table(spark, tables, "staff_opinions"), read_table(spark, tables, "store_staff"),
                               read_table(spark, tables, "store_sku_days"))


def store_restock_review(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """What the staff says about each item beside how it sells, with a written report for every store manager."""
    opinions = opinions_by_store(read_table(spark, tables, "staff_opinions"), read_table(spark, tables, "store_staff")).checkpoint()
    summary = restock_summary(opinions, read_table(spark, tables, "store_sku_days")).checkpoint()
    write_store_reports(summary, opinions, out_dir or work_dir(spark, "restock_reports"))
    return summary


# ---- the same results as DuckDB statements ---------------------------------------

_US_DATE = "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND trim({c}) <> '9/9/9999' THEN try_strptime(trim({c}), '%m/%d/%Y')::DATE END"
_POSTAL = ("CASE WHEN {c} IS NULL OR regexp_matches(left(trim({c}), 5), '[A-Z]') THEN NULL "
           "WHEN length(left(trim({c}), 5)) = 4 THEN '0' || left(trim({c}), 5) ELSE left(trim({c}), 5) END")

_WORKFORCE_SQL = f"""
WITH s AS (SELECT * FROM store_staff QUALIFY row_number() OVER (PARTITION BY EMP_ID) = 1),
r AS (
  SELECT LOC_ID AS store_id, {_US_DATE.format(c='TM_DIM_KY_DTE')} AS as_of, {_US_DATE.format(c='LOC_OPN_DTE')} AS opened,
         {_US_DATE.format(c='LOC_CLO_DTE')} AS closed, {_US_DATE.format(c='HIR_DTE')} AS hired,
         {_US_DATE.format(c='TRMNTN_DTE')} AS ended, CMPSN_RT_AMT, ANNL_RT_AMT, trim(EMPT_STAT_CTG_CDE) AS code,
         {_POSTAL.format(c='PSTL_CDE')} AS postal5
  FROM s
), o AS (SELECT * FROM r WHERE opened <= as_of AND (closed IS NULL OR as_of < closed)),
w AS (
  SELECT store_id, count(*)::BIGINT AS employees, avg((as_of - opened) / 365.0) AS store_tenure_years,
         avg((coalesce(ended, as_of) - hired) / 365.0) AS staff_tenure_years,
         avg(CMPSN_RT_AMT) AS mean_hourly_pay, avg(ANNL_RT_AMT) AS mean_annual_pay,
         count(ended) / count(*) AS termination_rate,
         CASE WHEN count(*) FILTER (WHERE code IN ('F', 'P')) > 0
              THEN (count(*) FILTER (WHERE code = 'P'))::DOUBLE / count(*) FILTER (WHERE code IN ('F', 'P')) END AS part_time_rate,
         min(postal5) AS postal5
  FROM o GROUP BY store_id
)
"""

WORKFORCE_ROLLUP_SQL = _WORKFORCE_SQL + f"""
SELECT w.store_id, employees, store_tenure_years, staff_tenure_years, mean_hourly_pay, mean_annual_pay,
       termination_rate, part_time_rate, w.postal5, c.county
FROM w LEFT JOIN (SELECT {_POSTAL.format(c='postal_code')} AS postal5, county FROM store_sites) c
  ON c.postal5 = w.postal5
"""

COUNTY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT geography, '{b}' AS age_band,
  CASE WHEN pov_{b}_total <> 0 THEN (pov_{b}_lt050 + pov_{b}_050_074 + pov_{b}_075_099)::DOUBLE / pov_{b}_total END AS poverty_share,
  population::BIGINT AS population, pct_high_school, pct_bachelor,
  CASE WHEN housing_units <> 0 THEN population::DOUBLE / housing_units END AS persons_per_unit
FROM county_facts""" for b in AGE_BANDS)

_MILES_SQL = r"""
CASE WHEN regexp_full_match(lower(trim(competitor_distance)), '([0-9][0-9,]*(\.[0-9]+)?|\.[0-9]+)\s*ft') THEN 0.1
     WHEN regexp_full_match(lower(trim(competitor_distance)), '([0-9][0-9,]*(\.[0-9]+)?|\.[0-9]+)\s*mi')
     THEN replace(regexp_extract(lower(trim(competitor_distance)), '^([0-9][0-9,]*(\.[0-9]+)?|\.[0-9]+)', 1), ',', '')::DOUBLE
     ELSE 2900.0 END"""
_DRIVE_SQL = r"""
CASE WHEN regexp_full_match(lower(trim(competitor_drive_time)), '(?:([0-9]+)\s*days?)?\s*(?:([0-9]+)\s*hours?)?\s*(?:([0-9]+)\s*mins?)?')
       AND trim(competitor_drive_time) <> ''
     THEN least(1440,
       coalesce(nullif(regexp_extract(lower(trim(competitor_drive_time)), '([0-9]+)\s*days?', 1), '')::INT, 0) * 1440
     + coalesce(nullif(regexp_extract(lower(trim(competitor_drive_time)), '([0-9]+)\s*hours?', 1), '')::INT, 0) * 60
     + coalesce(nullif(regexp_extract(lower(trim(competitor_drive_time)), '([0-9]+)\s*mins?', 1), '')::INT, 0))::INT END"""

STORE_TRAVEL_NORMALIZED_SQL = f"SELECT store_id, {_MILES_SQL} AS miles, {_DRIVE_SQL} AS drive_minutes FROM store_sites"

_STATES_SQL = ", ".join(f"('{k}', '{v}')" for k, v in STATE_NAMES.items())

STORE_ENRICHMENT_SQL = _WORKFORCE_SQL + f"""
, st(code, name) AS (VALUES {_STATES_SQL}),
geo AS (
  SELECT geography, population::BIGINT AS population,
    CASE WHEN ({' + '.join(f'pov_{b}_total' for b in AGE_BANDS)}) <> 0 THEN
      ({' + '.join(f'pov_{b}_{r}' for b in AGE_BANDS for r in UNDER_POVERTY)})::DOUBLE
      / ({' + '.join(f'pov_{b}_total' for b in AGE_BANDS)}) END AS poverty_share
  FROM county_facts
), sales AS (
  SELECT regexp_replace(STR_ID, '^\\s+|\\s+$', '', 'g') AS store_id, sum(SALES_UNITS) AS u, sum(SALES_NET_DLRS) AS d
  FROM store_sku_days
  WHERE regexp_full_match(TM_DIM_KY_DTE, '[0-9]{{8}}')
    AND try_strptime(TM_DIM_KY_DTE, '%Y%m%d')::DATE BETWEEN DATE '2016-01-01' AND DATE '2017-12-31'
  GROUP BY 1
), base AS (
  SELECT store_id, {_POSTAL.format(c='postal_code')} AS postal5, {_MILES_SQL} AS miles, {_DRIVE_SQL} AS drive_minutes,
    CASE WHEN regexp_matches(trim(county), '(?i)\\bcounty$') THEN trim(county) ELSE trim(county) || ' County' END
      || ', ' || (SELECT name FROM st WHERE code = trim(state)) AS county_geography
  FROM store_sites
)
SELECT b.store_id, b.postal5, miles, drive_minutes, employees, mean_hourly_pay, part_time_rate, county_geography,
       geo.population, geo.poverty_share, coalesce(sales.u, 0)::BIGINT AS total_units,
       coalesce(sales.d, 0)::DOUBLE AS total_net_dollars
FROM base b LEFT JOIN w USING (store_id) LEFT JOIN geo ON geo.geography = b.county_geography
LEFT JOIN sales ON sales.store_id = b.store_id
"""

OPINION_REPORT_SQL = r"""
WITH emp AS (SELECT DISTINCT EMP_ID, LOC_ID FROM store_staff),
s AS (
  SELECT regexp_replace(STR_ID, '^\s+|\s+$', '', 'g') AS store_id, SKU_NBR,
         CASE WHEN regexp_full_match(TM_DIM_KY_DTE, '[0-9]{8}') THEN try_strptime(TM_DIM_KY_DTE, '%Y%m%d')::DATE END AS sale_date,
         SALES_UNITS, BOH_UNITS, PRICE, SALES_REG_DLRS
  FROM store_sku_days
)
SELECT o.opinion_id::BIGINT AS opinion_id, o.Employee_ID AS employee_id, emp.LOC_ID AS store_id, o.Item_ID AS item_id,
       lower(regexp_replace(o.opinion, '^\s+|\s+$', '', 'g')) AS opinion, s.sale_date,
       s.SALES_UNITS::BIGINT AS units_sold, s.BOH_UNITS::BIGINT AS on_hand, s.PRICE::DOUBLE AS price,
       CASE WHEN s.SALES_UNITS <> 0 THEN s.SALES_REG_DLRS / s.SALES_UNITS END AS regular_price
FROM staff_opinions o JOIN emp ON emp.EMP_ID = o.Employee_ID
JOIN s ON s.store_id = emp.LOC_ID AND s.SKU_NBR = o.Item_ID
WHERE s.sale_date BETWEEN o.Start_Date AND o.End_Date
"""

STORE_RESTOCK_REVIEW_SQL = r"""
WITH emp AS (SELECT DISTINCT EMP_ID, LOC_ID FROM store_staff),
o AS (SELECT emp.LOC_ID AS store_id, Item_ID AS item_id, lower(regexp_replace(opinion, '^\s+|\s+$', '', 'g')) AS opinion, Start_Date, End_Date
      FROM staff_opinions JOIN emp ON EMP_ID = Employee_ID),
votes AS (SELECT store_id, item_id, opinion, count(*) AS n FROM o GROUP BY ALL),
told AS (SELECT store_id, item_id, sum(n)::BIGINT AS opinions, first(opinion ORDER BY n DESC, opinion) AS main_opinion FROM votes GROUP BY ALL),
s AS (SELECT regexp_replace(STR_ID, '^\s+|\s+$', '', 'g') AS store_id, SKU_NBR AS item_id,
        CASE WHEN regexp_full_match(TM_DIM_KY_DTE, '[0-9]{8}') THEN try_strptime(TM_DIM_KY_DTE, '%Y%m%d')::DATE END AS day,
        SALES_UNITS, BOH_UNITS, SALES_REG_DLRS - SALES_NET_DLRS AS discount FROM store_sku_days),
c AS (SELECT * FROM s WHERE EXISTS (SELECT 1 FROM o WHERE o.store_id = s.store_id AND o.item_id = s.item_id AND s.day BETWEEN o.Start_Date AND o.End_Date))
SELECT store_id, item_id, any_value(opinions) AS opinions, any_value(main_opinion) AS main_opinion, count(c.day) AS sales_rows,
  coalesce(sum(SALES_UNITS), 0)::BIGINT AS units_sold, round(coalesce(sum(discount), 0), 2) AS discount_dollars, avg(BOH_UNITS) AS mean_on_hand
FROM told LEFT JOIN c USING (store_id, item_id) GROUP BY store_id, item_id
"""
