"""Employee records (JSON lines) and the department file: joins, reports and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigflow.functions import json as J
from sigflow.operators.common import compute_once

EMPLOYEE_COLUMNS = ["name", "job number", "age", "gender", "depId"]


def parse_employees(lines: DataFrame) -> DataFrame:
    """One record per line holding a JSON object; other lines are ignored.

    age is a JSON integer or a string of digits, depId a JSON integer; other
    values and missing members are null.  'job number' keeps its space.
    """
    obj = F.col("_obj")
    return (compute_once(lines, [], "_obj", J.parse_json_object("value"))
            .where(obj.isNotNull())
            .select(J.as_text(J.member(obj, "name")).alias("name"),
                    J.as_text(J.member(obj, "job number")).alias("job number"),
                    J.as_integer(J.member(obj, "age"), allow_string=True).alias("age"),
                    J.as_text(J.member(obj, "gender")).alias("gender"),
                    J.as_integer(J.member(obj, "depId")).alias("depId")))


def with_id(employees: DataFrame) -> DataFrame:
    """Records for export, 'job number' renamed to id."""
    return employees.withColumnsRenamed({"job number": "id"}).select("name", "id", "age", "gender", "depId")


def _departments(departments: DataFrame) -> DataFrame:
    return departments.select(F.col("depId").alias("dept_id"), F.col("name").alias("dept_name"))


def join_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Full outer join on depId: matched pairs, unmatched employees, departments without staff.

    Staff are skewed toward a few departments, and a shuffled full outer join
    cannot split a hot key.  A left join can, whether Spark broadcasts the
    departments or shuffles them; the staffless ones are added by an anti join
    against the distinct staffed ids (a small aggregate).
    """
    depts = _departments(departments)
    emp = employees.select("name", F.col("job number").alias("job_number"), "age", "gender", "depId")
    matched = emp.join(depts, emp["depId"] == depts["dept_id"], "left")
    staffed = emp.where(F.col("depId").isNotNull()).select(F.col("depId").alias("dept_id")).distinct()
    empty = depts.join(staffed, "dept_id", "left_anti")
    blank = [F.lit(None).cast(t).alias(c) for c, t in
             [("name", "string"), ("job_number", "string"), ("age", "bigint"), ("gender", "string"), ("depId", "bigint")]]
    return matched.unionByName(empty.select(*blank, "dept_id", "dept_name"))


def department_report(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department name: highest age and count of known genders over the full outer join.

    Employees are first reduced to one row per depId (max age, gender count),
    so the join and the regrouping by name see one row per department id;
    departments sharing a name merge, staffless ones give (name, null, 0), and
    employees with no matching department form the null-named row.
    """
    per_dep = employees.groupBy("depId").agg(F.max("age").alias("_max_age"),
                                             F.count("gender").alias("_genders"))
    depts = _departments(departments)
    joined = per_dep.join(depts, per_dep["depId"] == depts["dept_id"], "full_outer")
    return (joined.groupBy(F.col("dept_name").alias("name"))
            .agg(F.max("_max_age").alias("max_age"),
                 F.coalesce(F.sum("_genders"), F.lit(0)).cast("bigint").alias("gender_count")))


def oldest_per_department(employees: DataFrame) -> DataFrame:
    """Per depId: the record with the highest age; ties to the greater job number, then name.

    Nulls compare lowest inside the struct, and `max` over it combines map-side.
    """
    best = F.max(F.struct("age", "job number", "name")).alias("_best")
    return (employees.where(F.col("depId").isNotNull() & F.col("age").isNotNull())
            .groupBy("depId").agg(best)
            .select("depId", F.col("_best.name").alias("name"),
                    F.col("_best.`job number`").alias("job_number"), F.col("_best.age").alias("age")))


def employee_names(employees: DataFrame) -> DataFrame:
    """The name of every record as a text line in `value`."""
    return employees.select(F.col("name").alias("value"))
