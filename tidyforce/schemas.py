"""Schema definitions for the layoff and staff tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LAID_OFF_COUNT_COL = "total_laid_off"
LAID_OFF_FRACTION_COL = "percentage_laid_off"
LAYOFF_DATE_COL = "layoff_date"
FUNDS_RAISED_COL = "funds_raised_millions"


def build_schema(**column_types: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


LAYOFF_RECORDS = build_schema(
    company=StringType(),
    location=StringType(),
    industry=StringType(),
    total_laid_off=IntegerType(),
    percentage_laid_off=DecimalType(5, 4),
    layoff_date=DateType(),
    stage=StringType(),
    country=StringType(),
    funds_raised_millions=IntegerType(),
)

LAYOFF_FEED_A = build_schema(
    company=StringType(),
    location=StringType(),
    industry=StringType(),
    total_laid_off=IntegerType(),
    percentage_laid_off=StringType(),
    layoff_date=StringType(),
    stage=StringType(),
    country=StringType(),
    funds_raised_millions=IntegerType(),
)

LAYOFF_FEED_B = build_schema(
    company=StringType(),
    location=StringType(),
    total_laid_off=StringType(),
    layoff_date=StringType(),
    percentage_laid_off=StringType(),
    industry=StringType(),
    source_url=StringType(),
    stage=StringType(),
    funds_raised=StringType(),
    country=StringType(),
    date_added=StringType(),
)

FILE_LINES = build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

COMPANY_FIXES = build_schema(
    company=StringType(),
    location=StringType(),
    country=StringType(),
    layoff_date=DateType(),
    industry=StringType(),
)

EMPLOYEE_DEMOGRAPHICS = build_schema(
    employee_id=LongType(),
    first_name=StringType(),
    last_name=StringType(),
    age=IntegerType(),
    gender=StringType(),
    birth_date=DateType(),
)

EMPLOYEE_SALARY = build_schema(
    employee_id=LongType(),
    first_name=StringType(),
    last_name=StringType(),
    occupation=StringType(),
    salary=IntegerType(),
    dept_id=LongType(),
)

DEPARTMENTS = build_schema(department_id=LongType(), department_name=StringType())

SALARY_INSERTS = StructType(
    build_schema(insert_id=LongType(), inserted_at=TimestampNTZType()).fields
    + EMPLOYEE_SALARY.fields
)

DEMOGRAPHIC_UPDATES = build_schema(
    update_id=LongType(),
    updated_at=TimestampNTZType(),
    employee_id=LongType(),
    age=IntegerType(),
    birth_date=DateType(),
)

TABLES = {
    "layoff_records": LAYOFF_RECORDS,
    "layoff_feed_a": LAYOFF_FEED_A,
    "layoff_feed_b": LAYOFF_FEED_B,
    "layoff_csv_lines": FILE_LINES,
    "company_fixes": COMPANY_FIXES,
    "employee_demographics": EMPLOYEE_DEMOGRAPHICS,
    "employee_salary": EMPLOYEE_SALARY,
    "departments": DEPARTMENTS,
    "salary_inserts": SALARY_INSERTS,
    "demographic_updates": DEMOGRAPHIC_UPDATES,
}
