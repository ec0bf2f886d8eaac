"""Jobs over the employee JSON file and the department file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigflow.operators import employees
from sigflow.sources.tables import read_table


# Employee records in SQL: one JSON object per non-empty line; age may be a digit string.
_EMPLOYEES_SQL = """
WITH e AS (
  SELECT value AS v FROM employee_json WHERE value <> '' AND json_valid(value) AND json_type(value) = 'OBJECT'
), p AS (
  SELECT json_extract_string(v, '$.name') AS name, json_extract_string(v, '$."job number"') AS job,
         CASE WHEN json_type(v, '$.age') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(v, '$.age') AS BIGINT)
              WHEN json_type(v, '$.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.age'), '[+-]?[0-9]+')
                THEN TRY_CAST(json_extract_string(v, '$.age') AS BIGINT) END AS age,
         json_extract_string(v, '$.gender') AS gender,
         CASE WHEN json_type(v, '$.depId') IN ('BIGINT', 'UBIGINT')
              THEN CAST(json_extract_string(v, '$.depId') AS BIGINT) END AS "depId"
  FROM e
)
"""

EMPLOYEE_RECORDS_SQL = _EMPLOYEES_SQL + 'SELECT name, job AS id, age, gender, "depId" FROM p'

EMPLOYEE_NAME_EXPORT_SQL = _EMPLOYEES_SQL + "SELECT name AS value FROM p"

EMPLOYEE_DEPARTMENT_JOIN_SQL = _EMPLOYEES_SQL + """
SELECT p.name, p.job AS job_number, p.age, p.gender, p."depId", d."depId" AS dept_id, d.name AS dept_name
FROM p FULL OUTER JOIN departments d ON p."depId" = d."depId"
"""

DEPARTMENT_REPORT_SQL = _EMPLOYEES_SQL + """
SELECT d.name, max(p.age) AS max_age, count(p.gender) AS gender_count
FROM p FULL OUTER JOIN departments d ON p."depId" = d."depId" GROUP BY d.name
"""

OLDEST_EMPLOYEE_PER_DEPARTMENT_SQL = _EMPLOYEES_SQL + """
SELECT "depId", name, job AS job_number, age FROM (
  SELECT *, row_number() OVER (PARTITION BY "depId" ORDER BY age DESC, job DESC NULLS LAST,
                                                        name DESC NULLS LAST) AS n
  FROM p WHERE "depId" IS NOT NULL AND age IS NOT NULL) WHERE n = 1
"""

DEPARTMENT_TABLE_SQL = 'SELECT "depId", name FROM departments'


def _employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employees.parse_employees(read_table(spark, tables_dir, "employee_json"))


def department_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department name: highest age and count of known genders over a full outer join."""
    return employees.department_report(_employees(spark, tables_dir),
                                       read_table(spark, tables_dir, "departments"))


def employee_department_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees and departments joined on department id, keeping the unmatched of both."""
    return employees.join_departments(_employees(spark, tables_dir),
                                      read_table(spark, tables_dir, "departments"))


def oldest_employee_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The oldest employee of each department id (ties by job number, then name)."""
    return employees.oldest_per_department(_employees(spark, tables_dir))


def employee_name_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name of every employee record as one text line."""
    return employees.employee_names(_employees(spark, tables_dir))


def employee_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with 'job number' renamed to id: the content of the Parquet and JSON exports."""
    return employees.with_id(_employees(spark, tables_dir))


def department_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department file's rows, as saved to the catalog table."""
    return read_table(spark, tables_dir, "departments").select("depId", "name")
