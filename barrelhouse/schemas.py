"""Typed schemas of the staging and star tables, and the declared text widths.

Declared widths are kept as plain numbers: Spark's string type has no length, so the
loaders check widths explicitly and fail instead of truncating.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


_SIMPLE_TYPES = {
    "string": T.StringType(), "date": T.DateType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    return T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[name]


def schema_from_pairs(pairs: list[tuple[str, str]]) -> T.StructType:
    """A nullable struct from (name, type name) pairs."""
    return T.StructType([T.StructField(n, _type(t), True) for n, t in pairs])


def _schema(spec: str) -> T.StructType:
    """A nullable struct from ``"name type, ..."`` (usable before any session exists)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, type_name = part.split()
        fields.append(T.StructField(name, _type(type_name), True))
    return T.StructType(fields)


# Raw tables as delivered (column order matters for loads by position).
RAW_INVOICE_COLUMNS = [
    "invoice_num", "date", "store_num", "store_name", "address", "city", "zip",
    "store_location", "county_num", "county_name", "category", "category_name",
    "vendor_num", "vendor_name", "item_num", "item_name", "pack", "bottle_volume",
    "state_bottle_cost", "state_bottle_retail", "bottle_sold", "sale",
    "volume_sold_ltr", "volume_sold_gal", "file_name", "received_at",
]

STAGING_LIQUOR_SALES = _schema(
    "invoice_num string, date date, store_num int, store_name string, address string, "
    "city string, zip string, store_location string, county_num int, county_name string, "
    "category string, category_name string, vendor_num int, vendor_name string, "
    "item_num int, item_name string, pack int, bottle_volume int, "
    "state_bottle_cost string, state_bottle_retail string, bottle_sold int, sale string, "
    "volume_sold_ltr decimal(18,2), volume_sold_gal decimal(18,2)"
)

# The same 24 columns as they appear in delivered text files, before typing.
RAW_SALES_TEXT = _schema(
    "invoice_num string, date string, store_num bigint, store_name string, address string, "
    "city string, zip string, store_location string, county_num bigint, county_name string, "
    "category string, category_name string, vendor_num bigint, vendor_name string, "
    "item_num bigint, item_name string, pack int, bottle_volume int, "
    "state_bottle_cost string, state_bottle_retail string, bottle_sold int, sale string, "
    "volume_sold_ltr decimal(12,2), volume_sold_gal decimal(12,2)"
)

STAGING_TEMPERATURE = _schema(
    "region string, country string, state string, city string, month int, day int, "
    "year int, temperature decimal(4,1)"
)

_PCT = "decimal(4,1)"
STAGING_CENSUS = _schema(
    "county_id int, state string, county string, total_pop int, men int, women int, "
    f"hispanic {_PCT}, white {_PCT}, black {_PCT}, native {_PCT}, asian {_PCT}, pacific {_PCT}, "
    "voting_age_citizen int, income int, income_err int, income_per_cap int, "
    f"income_per_cap_err int, poverty {_PCT}, child_poverty {_PCT}, professional {_PCT}, "
    f"service {_PCT}, office {_PCT}, construction {_PCT}, production {_PCT}, drive {_PCT}, "
    f"carpool {_PCT}, transit {_PCT}, walk {_PCT}, other_transp {_PCT}, work_at_home {_PCT}, "
    f"mean_commute {_PCT}, employed int, private_work {_PCT}, public_work {_PCT}, "
    f"self_employed {_PCT}, family_work {_PCT}, unemployment {_PCT}"
)

STAGING_CRIME = _schema(
    "county_name string, crime_rate_per_100000 decimal(7,1), index_1 int, edition int, "
    "part int, idno int, cpoparst int, cpopcrim int, ag_arrst int, ag_off int, "
    "covind decimal(18,4), index_2 int, modindx int, murder int, rape int, robbery int, "
    "agasslt int, burglry int, larceny int, mvtheft int, arson int, population int, "
    "fips_st int, fips_cty int"
)

SALES_FACT = _schema(
    "sales_id bigint, date date, store_id int, brand_id int, item_id int, sold_count int, "
    "volume_sold int, sales decimal(8,2), county string, city string"
)
STORE_DIM = _schema(
    "store_id int, store_name string, address string, city string, zip_code string, county string"
)
ITEM_DIM = _schema(
    "item_id int, brand_id int, item_name string, brand_name string, bottle_volume int, "
    "state_bottle_cost decimal(8,2), state_bottle_retail decimal(8,2)"
)
TIME_DIM = _schema("date date, year int, month int, day int, weekday int")
TEMPERATURE_DIM = _schema("date date, city string, temperature decimal(4,1)")
COUNTY_CENSUS_DIM = _schema(
    f"county string, total_pop int, men int, women int, hispanic {_PCT}, white {_PCT}, "
    f"black {_PCT}, native {_PCT}, asian {_PCT}, pacific {_PCT}, voting_age_citizen int, "
    f"income int, income_per_cap int, poverty {_PCT}, child_poverty {_PCT}, "
    f"unemployment {_PCT}, crime_rate_per_100000 decimal(7,1)"
)

STAGING_TABLES = {
    "staging_liquor_sales": STAGING_LIQUOR_SALES,
    "staging_temperature": STAGING_TEMPERATURE,
    "staging_census": STAGING_CENSUS,
    "staging_crime": STAGING_CRIME,
}
STAR_TABLES = {
    "store_dim": STORE_DIM,
    "item_dim": ITEM_DIM,
    "time_dim": TIME_DIM,
    "temperature_dim": TEMPERATURE_DIM,
    "county_census_dim": COUNTY_CENSUS_DIM,
    "sales_fact": SALES_FACT,
}
WAREHOUSE_TABLES = {**STAGING_TABLES, **STAR_TABLES}

# Declared maximum text widths of the raw columns, in characters, per raw table.
RAW_TEXT_WIDTHS = {
    "liquor_invoices": {
        "invoice_num": 30, "store_name": 100, "address": 200, "city": 25, "zip": 10,
        "store_location": 200, "county_name": 25, "category_name": 100, "vendor_name": 50,
        "item_name": 100, "state_bottle_cost": 10, "state_bottle_retail": 10, "sale": 12,
    },
    "temperature_readings": {"region": 20, "country": 50, "state": 20, "city": 30},
    "county_census": {"state": 30, "county": 80},
    "county_crime": {"county_name": 50},
}

# Star columns that are narrower than the staged text they come from.
STORE_DIM_WIDTHS = {"zip_code": 5, "city": 25, "county": 25}
TEMPERATURE_DIM_WIDTHS = {"city": 25}

# Declared keys of the five dimensions.
DIMENSION_KEYS = {
    "store_dim": ["store_id"],
    "item_dim": ["item_id"],
    "time_dim": ["date"],
    "temperature_dim": ["date", "city"],
    "county_census_dim": ["county"],
}

# Invoice lines as delivered, with the delivery file and arrival time.
RAW_INVOICES = T.StructType(
    RAW_SALES_TEXT.fields
    + [T.StructField("file_name", T.StringType(), True),
       T.StructField("received_at", T.TimestampNTZType(), True)]
)

# Columns whose equal values mean the rows are exact copies: the delivery file and line
# number for invoice lines; the unique first column for census and crime. Counting distinct
# rows on these keys gives the full-row answer while shuffling only the keys.
RAW_COPY_KEYS = {
    "liquor_invoices": ["file_name", "invoice_num"],
    "county_census": ["county_id"],
    "county_crime": ["county_name"],
}
