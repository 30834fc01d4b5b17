"""A sample portfolio small enough to verify by hand, plus builders for test rows.

All people, phone numbers and addresses are synthetic test data.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

START = datetime(2024, 1, 1)
DEADLINE = datetime(2024, 6, 30)
SENT_AT = datetime(2025, 3, 1, 12)


def _make_person(key, name, birthday):
    first_name, last_name = name.split(" ", 1)
    return {
        "first_name": first_name,
        "last_name": last_name,
        "nationality": "Arvenian",
        "gender": "Female",
        "birthday": birthday,
        "job": f"Job of {key}",
        "phone": key,
        "email": f"{key}@mail.example",
    }


def make_customer(key, name="Ana Example", birthday=date(1990, 1, 1), **overrides):
    return {"customer_id": key, **_make_person(key, name, birthday), **overrides}


def make_employee(key, manager=None, department="D1", name="Ana Example", **overrides):
    return {
        "employee_id": key,
        **_make_person(key, name, date(1990, 1, 1)),
        "salary": Decimal("1000.00"),
        "manager_id": manager,
        "department_id": department,
        **overrides,
    }


def make_company(key, name="Some Firm", **overrides):
    defaults = {
        "country": "Arvenia",
        "city": "Aldo",
        "address": "1 Way",
        "company_type": "Hosting",
    }
    return {"company_id": key, "company_name": name, **defaults, **overrides}


def make_department(key, company_id):
    return {"department_id": key, "department_name": "Works", "company_id": company_id}


def make_requirement(key, customer_id, fund="500.00", **overrides):
    fields = {
        "requirement": f"Wish {key}",
        "fund": Decimal(fund),
        "customer_id": customer_id,
    }
    return {"requirement_id": key, **fields, **overrides}


def make_project(key, requirement_id="R1", cost="100.00", **overrides):
    return {
        "project_id": key,
        "project_name": f"Project {key}",
        "cost": Decimal(cost),
        "requirement_id": requirement_id,
        "start_date": START,
        "end_date": DEADLINE,
        **overrides,
    }


def make_task(
    key, project_id="P1", employee_id="E1", status="Queued", finish=None, **overrides
):
    return {
        "task_id": key,
        "task_name": f"Task {key}",
        "accept_time": START,
        "finish_time": finish,
        "status": status,
        "project_id": project_id,
        "employee_id": employee_id,
        **overrides,
    }


def upsert(seq, row, changed_at=SENT_AT):
    return {
        "seq": seq,
        "op": "upsert",
        **row,
        "changed_at": changed_at,
        "received_at": SENT_AT,
    }


def delete(seq, task_id, changed_at=SENT_AT):
    return {**upsert(seq, {"task_id": task_id}, changed_at), "op": "delete"}


def make_insert_row(row_id, batch_id, table_name, row):
    """Convert a row from one of the builders above into an ``insert_rows`` feed record."""
    return {
        "row_id": row_id,
        "batch_id": batch_id,
        "table_name": table_name,
        "column_names": list(row),
        "literals": [None if value is None else str(value) for value in row.values()],
        "sent_at": SENT_AT,
    }


TABLES = {
    "companies": [
        make_company("CO1", "Alder Works"),
        make_company("CO2", "Birch_Labs"),
        make_company("CO10", "Cedar Holding"),
    ],
    "departments": [
        make_department("D1", "CO1"),
        make_department("D2", "CO1"),
        make_department("D3", "CO2"),
        make_department("D4", "CO2"),
    ],
    "employees": [
        make_employee("E1", "E1", "D1", "Ada Ito"),
        make_employee("E2", "E1", "D1", "Bo Khan"),
        make_employee("E3", "E2", "D2", "Dara Lund"),
        make_employee("E4", None, "D3", "Eli Mora"),
        make_employee("E5", "E1", "D3", "Dara Lund"),
    ],
    "customers": [
        make_customer("C1", "Farah Novak", date(2000, 2, 29)),
        make_customer("C2", "Gus Ito", date(1990, 3, 1)),
        make_customer("C3", "Cyrus Mora", date(1985, 2, 28)),
    ],
    "requirements": [
        make_requirement("R1", "C1"),
        make_requirement("R2", "C2"),
        make_requirement("R3", "C2"),
    ],
    "projects": [
        make_project("P1"),
        make_project("P2"),
        make_project("P3", "R2", "40.00"),
    ],
    "tasks": [
        make_task("T1", "P1", "E2", "Complete", DEADLINE),
        make_task("T2", "P1", "E3", "Complete", DEADLINE + timedelta(microseconds=1)),
        make_task("T3", "P1", "E3", "Queued", None),
        make_task("T4", "P2", "E1", "complete", datetime(2024, 5, 1)),
        make_task("T5", "P2", "E4", "Complete", datetime(2024, 5, 1)),
    ],
}
