"""Declared schemas of the raw loan files and the lookup tables.

Raw files are always read under these schemas, never by inference: the
postal code must stay text (leading zeros), and a schema pass over the
fact table would cost a full extra scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LOAN_COMMON = [
    T.StructField("City", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("Zip", T.StringType()),
    T.StructField("NAICSCode", T.IntegerType()),
    T.StructField("BusinessType", T.StringType()),
    T.StructField("RaceEthnicity", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("Veteran", T.StringType()),
    T.StructField("NonProfit", T.StringType()),
    T.StructField("JobsRetained", T.IntegerType()),
    T.StructField("DateApproved", T.DateType()),
    T.StructField("Lender", T.StringType()),
    T.StructField("CD", T.StringType()),
]

SMALL_LOANS = T.StructType([T.StructField("LoanAmount", T.DoubleType())] + _LOAN_COMMON)

# Small loans as a daily feed delivers them.
LOAN_FEED = T.StructType([T.StructField("DateReceived", T.DateType()), *SMALL_LOANS.fields])

LARGE_LOANS = T.StructType(
    [
        T.StructField("LoanRange", T.StringType()),
        T.StructField("BusinessName", T.StringType()),
        T.StructField("Address", T.StringType()),
    ]
    + _LOAN_COMMON
)

SECTOR_CODES = T.StructType(
    [T.StructField("NAICS_Sector_Code", T.IntegerType()), T.StructField("NAICS_Sector", T.StringType())]
)
INDUSTRY_GROUP_CODES = T.StructType(
    [
        T.StructField("NAICS_Industry_Group_Code", T.IntegerType()),
        T.StructField("NAICS_Industry_Group", T.StringType()),
    ]
)
INDUSTRY_CODES = T.StructType(
    [T.StructField("NAICSCode", T.IntegerType()), T.StructField("NAICS_Industry", T.StringType())]
)
STATE_BUSINESS_COUNTS = T.StructType(
    [T.StructField("State", T.StringType()), T.StructField("NAICS_Business_count", T.LongType())]
)
SECTOR_BUSINESS_COUNTS = T.StructType(
    [T.StructField("NAICS_Sector", T.StringType()), T.StructField("NAICS_Sector_Count", T.LongType())]
)
INDUSTRY_GROUP_BUSINESS_COUNTS = T.StructType(
    [
        T.StructField("NAICS_Industry_Group", T.StringType()),
        T.StructField("NAICS_Industry_Group_Count", T.LongType()),
    ]
)
INDUSTRY_BUSINESS_COUNTS = T.StructType(
    [T.StructField("NAICS_Industry", T.StringType()), T.StructField("NAICS_Industry_Count", T.LongType())]
)

STATE_SECTOR_BUSINESS_COUNTS = T.StructType(
    [
        T.StructField("State", T.StringType()),
        T.StructField("NAICS_Sector", T.StringType()),
        T.StructField("NAICS_State_Sector_Count", T.LongType()),
    ]
)
STATE_POPULATION = T.StructType([T.StructField("State", T.StringType()), T.StructField("Population", T.LongType())])

# Every table a data folder may hold, by file stem.
TABLES: dict[str, T.StructType] = {
    "small_loans": SMALL_LOANS,
    "large_loans": LARGE_LOANS,
    "loan_feed": LOAN_FEED,
    "sector_codes": SECTOR_CODES,
    "industry_group_codes": INDUSTRY_GROUP_CODES,
    "industry_codes": INDUSTRY_CODES,
    "state_business_counts": STATE_BUSINESS_COUNTS,
    "sector_business_counts": SECTOR_BUSINESS_COUNTS,
    "industry_group_business_counts": INDUSTRY_GROUP_BUSINESS_COUNTS,
    "industry_business_counts": INDUSTRY_BUSINESS_COUNTS,
    "state_sector_business_counts": STATE_SECTOR_BUSINESS_COUNTS,
    "state_population": STATE_POPULATION,
}

# Columns added by labelling, in output order.
HIERARCHY_FIELDS = [
    T.StructField("NAICS_Sector_Code", T.IntegerType()),
    T.StructField("NAICS_Sector", T.StringType()),
    T.StructField("NAICS_Industry_Group_Code", T.IntegerType()),
    T.StructField("NAICS_Industry_Group", T.StringType()),
    T.StructField("NAICS_Industry", T.StringType()),
]
HIERARCHY_COLUMNS = [f.name for f in HIERARCHY_FIELDS]

# Demographic columns whose non-response is the literal answer below.
DEMOGRAPHIC_COLUMNS = ["RaceEthnicity", "Gender", "Veteran"]
UNANSWERED = "Unanswered"
