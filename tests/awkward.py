"""A random, low-cardinality export with frequent ties, key collisions and dangling references.

All names, phone numbers and emails are synthetic, and the malformed literals are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from taskfolio.reports.definitions import REPORTS
from tests import small

TABLE_SIZES = {
    "customers": ("C", 14),
    "requirements": ("R", 16),
    "projects": ("P", 22),
    "companies": ("CO", 11),
    "departments": ("D", 14),
    "employees": ("E", 45),
    "tasks": ("T", 160),
}
NAMES = [
    "Alex Øvrin",
    "Emma d'Orvu",
    "ÉLOVI 100%",
    "𠮷ノ辺 a_b",
    " Мира\\вел ",
    "Emma Lin\nSecond",
]
SEARCH_ARGUMENTS = [
    None,
    "",
    "%",
    "_",
    "\\_",
    "0\\",
    "\\\\",
    "\\emma",
    "élo",
    "𠮷_辺",
    "a%d",
]
SEARCH_ARGUMENTS += ["ex", "E1", "e1", "C1", "CO1", "R2", "T1", "МИРА", "' OR ''='"]
STATUSES = [
    "Complete",
    "Complete",
    "Complete",
    "complete",
    " COMPLETE ",
    "Queued",
    "Blocked",
    "",
]
AMOUNTS = ["0.00", "-10.01", "0.01", "100.00", "100.00", "33.35", "99999999999999.99"]
BIRTHDAYS = [date(2000, 2, 29), date(2000, 2, 28), date(1990, 3, 1), date(1, 1, 1)]
BIRTHDAYS += [date(2025, 12, 1), date(2028, 2, 29), date(2027, 4, 1), date(1970, 6, 1)]
TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 17, 2, 30),
]
TIMESTAMPS += [datetime(2024, 3, 11), datetime(2024, 7, 1)]
TIMESTAMPS += [datetime(2025, 2, 28), datetime(2025, 3, 14)]
BAD_LITERALS = {
    "birthday": [
        "0000-02-29",
        "0000-00-00",
        "2023-02-29",
        "1990-1-1",
        "1990-01-01 ",
        "1582-10-10",
    ],
    "gender": ["male", "", "Male ", "x" * 51, "Trans" + " " * 50],
    "accept_time": [
        "2024-01-01",
        "2024-01-01 24:00:00",
        "0000-01-01",
        "2024-01-01T00:00:00",
    ],
    "finish_time": ["", "2024-01-01 00:00:60", "2024-01-01\n", "2024-03-10 02:30:00"],
    "cost": [
        "1e3",
        "-0.005",
        ".5",
        "99999999999999999.995",
        "99999999999999999.994",
        "+1",
        "١٢",
    ],
    "progress": ["999.994", "999.995", "-12.345", "half", None],
    "status": ["𠮷" * 20, "𠮷" * 21, "Complete" + " " * 20, "x" * 20 + "\t"],
    "age": ["old", None],
}


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of all tables and feeds."""
    generator = _RandomDataGenerator(seed)
    tables = {
        name: [
            generator.row(name, f"{prefix}{number}") for number in range(1, size + 1)
        ]
        for name, (prefix, size) in TABLE_SIZES.items()
    }
    for i in range(8):
        tables["tasks"].append(
            {**generator.choice(tables["tasks"][:4]), "task_id": f"T0{i}"}
        )
    calls = [
        (report, search_by, argument)
        for report in [*REPORTS, "unknown"]
        for search_by in (
            ["ID", "Name", "id", None] if report == "timeliness_search" else [None]
        )
        for argument in SEARCH_ARGUMENTS
    ]
    employee_removals = [
        {"request_id": 100 + number, "table_name": "employees", "row_key": f"E{number}"}
        for number in range(30, 45)
    ]
    return {
        **tables,
        "task_changes": generator.log(
            [generator.task_change(seq * 7) for seq in range(-20, 260)]
        ),
        "person_changes": generator.log(
            [generator.person_change(seq) for seq in range(80)]
        ),
        "key_removals": [generator.removal(number) for number in range(70)]
        + employee_removals,
        "insert_rows": [generator.offered_row(number) for number in range(500)],
        "report_calls": [
            dict(zip(("call_id", "report", "search_by", "argument"), (number, *call)))
            for number, call in enumerate(calls)
        ],
    }


class _RandomDataGenerator(random.Random):
    def rarely(self, probability=0.1):
        return self.random() < probability

    def key(self, table, reach=1.05):
        """Return a random key. ``reach`` scales the key range; above 1, the key may not exist."""
        prefix, size = TABLE_SIZES[table]
        return f"{prefix}{self.randint(1, round(size * reach))}"

    def moment(self):
        return self.choice(TIMESTAMPS) + timedelta(
            microseconds=self.choice([0, 0, 0, 1, -1])
        )

    def person(self, key):
        values = {"name": self.choice(NAMES), "birthday": self.choice(BIRTHDAYS)}
        if self.rarely():
            values["phone"] = self.choice(["", "555", "556"])
        if self.rarely():
            values["email"] = self.choice(["", "É@mail.example", "é@mail.example"])
        if self.rarely(0.03):
            values["gender"] = "male"
        if self.rarely(0.05):
            values["job"] = key.ljust(self.choice([50, 51]), "x") + "  "
        return values

    def row(self, table, key, reach=1.05):
        def pick_foreign_key(parent_table):
            return self.key(parent_table, reach)

        amount = self.choice(AMOUNTS)
        match table:
            case "customers":
                return small.make_customer(key, **self.person(key))
            case "requirements":
                return small.make_requirement(
                    key,
                    pick_foreign_key("customers"),
                    amount,
                    requirement=' "a"\\\r\n\t',
                )
            case "projects":
                times = {"start_date": self.moment(), "end_date": self.moment()}
                return small.make_project(
                    key, pick_foreign_key("requirements"), amount, **times
                )
            case "companies":
                return small.make_company(key, self.choice([*NAMES, "", key]))
            case "departments":
                return small.make_department(key, pick_foreign_key("companies"))
            case "employees":
                manager = (
                    self.choice([None, key])
                    if self.rarely(0.15)
                    else pick_foreign_key("employees")
                )
                values = {"salary": Decimal(amount), **self.person(key)}
                return small.make_employee(
                    key, manager, pick_foreign_key("departments"), **values
                )
        finish_time = None if self.rarely(0.2) else self.moment()
        foreign_keys = pick_foreign_key("projects"), pick_foreign_key("employees")
        values = {
            "accept_time": self.moment(),
            "task_name": self.choice(["", "Audit dock", "Patch"]),
        }
        return small.make_task(
            key, *foreign_keys, self.choice(STATUSES), finish_time, **values
        )

    def log(self, changes):
        """Return the changes in random order, with some duplicated."""
        with_duplicates = changes + self.sample(changes, len(changes) // 8)
        return self.sample(with_duplicates, len(with_duplicates))

    def task_change(self, seq):
        key = self.choice(
            ["T1", "T999", self.key("tasks", 0.1), self.key("tasks", 1.3)]
        )
        if self.rarely(0.15):
            return small.delete(seq, key, self.moment())
        row = small.make_task(key) if self.rarely(0.3) else self.row("tasks", key)
        for column in self.sample(list(row)[1:], self.choice([0, 0, 0, 0, 1, 6])):
            row[column] = None
        return {
            **small.upsert(seq, row, self.moment()),
            "op": self.choice(["upsert", "DELETE"]),
        }

    def person_change(self, seq):
        table = self.choice(["customers", "employees"])
        return {
            "seq": seq,
            "table_name": "customers" if self.rarely() else table,
            "person_id": self.key(table),
            "birthday": self.choice([None, None, None, *BIRTHDAYS]),
            "job": self.choice([None, "", f"Job {seq}"]),
            "changed_at": self.moment(),
            "received_at": small.SENT_AT,
        }

    def removal(self, request_id):
        table = self.choice([*TABLE_SIZES, "tasks", "tasks", "employees"])
        return {
            "request_id": request_id,
            "table_name": self.choice([None, "Tasks"]) if self.rarely() else table,
            "row_key": None if self.rarely(0.05) else self.key(table),
            "new_key": self.choice(
                [None, "NEW", f"N{request_id}", "X" * 11, "", self.key(table)]
            ),
            "requested_at": small.SENT_AT,
        }

    def offered_row(self, row_id):
        table = self.choice([*TABLE_SIZES, "employees", "projects", "tasks"])
        row = self.row(table, self.key(table, 3), reach=self.choice([1, 3]))
        row = {
            k: v.replace(microsecond=0) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        derived_column = {
            "projects": "progress",
            "customers": "age",
            "employees": "age",
        }.get(table)
        for column, literals in BAD_LITERALS.items():
            if column in (*row, derived_column) and self.rarely(0.15):
                row[column] = self.choice(literals)
        column = self.choice(list(row))
        if self.rarely():
            row[column] = self.choice([None, f"{row[column]}{' ' * 60}"])
        elif self.rarely(0.05):
            del row[column]
        shuffled = dict(self.sample(list(row.items()), len(row)))
        insert_row = small.make_insert_row(row_id, self.randrange(400), table, shuffled)
        if self.rarely(0.08):
            columns = insert_row["column_names"]
            invalid_overrides = [
                {"table_name": None},
                {"table_name": "task"},
                {"literals": None},
                {"column_names": None, "literals": None},
                {"column_names": [], "literals": []},
                *[
                    {"column_names": [*columns[1:], last]}
                    for last in (columns[1], None, "unknown")
                ],
                {"column_names": columns[1:]},
            ]
            insert_row.update(self.choice(invalid_overrides))
        return insert_row
