"""Small hand-built tables for unit tests. All names and values are made up."""

from __future__ import annotations

import datetime as dt

from loanlens import schemas

DAY = dt.date(2020, 4, 10)


def loan(
    amount=1000.0,
    city="Alpha",
    state="AA",
    zip_code="01234",
    code=541110,
    business_type="Corporation",
    race="Unanswered",
    gender="Unanswered",
    veteran="Unanswered",
    nonprofit=None,
    jobs=1,
    day=DAY,
    lender="Lender One",
    cd="AA-01",
):
    return (amount, city, state, zip_code, code, business_type, race, gender, veteran, nonprofit, jobs, day, lender, cd)


def small_loans(spark, rows):
    return spark.createDataFrame(rows, schemas.SMALL_LOANS)


def lookups(spark, sectors=None, groups=None, industries=None):
    sectors = sectors if sectors is not None else [(54, "Professional")]
    groups = groups if groups is not None else [(5411, "Legal")]
    industries = industries if industries is not None else [(541110, "Lawyers")]
    return (
        spark.createDataFrame(sectors, schemas.SECTOR_CODES),
        spark.createDataFrame(groups, schemas.INDUSTRY_GROUP_CODES),
        spark.createDataFrame(industries, schemas.INDUSTRY_CODES),
    )
