"""Tests for each constraint check, using synthetic violations and hand-computed results."""

import pytest

from taskfolio.catalog import QUERIES
from tests import small
from tests.small import (
    make_company,
    make_customer,
    make_employee,
    make_project,
    make_task,
)
from tests.support import to_sorted_strings, write_export

INSERT_ROWS = [
    (1, "departments", {"department_id": "D5", "department_name": None}),
    (
        1,
        "projects",
        make_project(
            "P4", cost="1" + "0" * 17, end_date="2024-02-30", progress="999.99"
        ),
    ),
    (1, "companies", make_company("CO1", address="x" * 21, city="Aldo" + " " * 60)),
    (
        2,
        "customers",
        make_customer("C4", gender="male", birthday="0000-12-31", phone="C1"),
    ),
    (2, "customers", make_customer("C4", job="", birthday="0001-01-01", phone="E1")),
    (3, "employees", make_employee("E6", "E7", "D5")),
    (3, "employees", make_employee("E7", "E8", "D404")),
    (3, "tasks", make_task("T6", "P4", "E8")),
    (4, "employees", make_employee("E8", None)),
    (4, "plans", make_project("P1", project_name=None)),
]
DELETE_REQUESTS = [
    ("projects", "P1", None),
    ("projects", "P3", None),
    ("employees", "E1", None),
    ("employees", "E1", "E9"),
    ("employees", "E404", None),
]

EXPECTED = {
    "check_not_null": [
        "1 departments D5 company_id True",
        "1 departments D5 department_name False",
    ],
    "check_type_bounds": [
        f"2 projects P4 cost 1{'0' * 17} overflow",
        "2 projects P4 end_date 2024-02-30 unreadable",
        f"3 companies CO1 address {'x' * 21} too_long",
    ],
    "check_allowed_values": ["4 customers C4 gender male"],
    "check_date_range": ["4 customers C4 birthday 0000-12-31"],
    "check_primary_key": [
        "3 companies CO1 True 1",
        "4 customers C4 False 2",
        "5 customers C4 False 2",
    ],
    "check_unique": [
        "4 customers C4 email C4@mail.example 2",
        "4 customers C4 phone C1 2",
        "5 customers C4 email C4@mail.example 2",
    ],
    "check_foreign_key": [
        "7 employees E7 department_id D404",
        "8 tasks T6 employee_id E8",
    ],
    "check_manager_reference": ["7 3 E7 E8"],
    "check_parent_delete": [
        "1 tasks project_id 3",
        "3 employees manager_id 2",
        "3 tasks employee_id 1",
        "4 employees manager_id 3",
        "4 tasks employee_id 1",
    ],
}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    columns = ("request_id", "table_name", "row_key", "new_key")
    feeds = {
        "insert_rows": [
            small.make_insert_row(row_id, *row)
            for row_id, row in enumerate(INSERT_ROWS, 1)
        ],
        "key_removals": [
            dict(zip(columns, (n, *request)))
            for n, request in enumerate(DELETE_REQUESTS, 1)
        ],
    }
    return write_export(tmp_path_factory.mktemp("checks"), {**small.TABLES, **feeds})


@pytest.mark.parametrize("query", EXPECTED)
def test_check_reports_expected_violations(spark, export, query):
    assert to_sorted_strings(QUERIES[query](spark, export)) == EXPECTED[query]
