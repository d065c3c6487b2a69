"""Generate a small synthetic warehouse with deliberately corrupted rows and frequent key collisions.

Keys and dates have low cardinality to produce duplicate rows, overlapping and adjacent windows,
orders that span windows, tied versions, and values shared by accounts, track codes and plants. The
data is skewed: one (material, plant) key accounts for a third of the commitments and order lines.
"""

from datetime import date, datetime, time, timedelta
from itertools import cycle, product
from random import Random

from earmark.sources.schemas import SCHEMAS

MATERIALS = [
    *(f"M{number}" for number in range(12)),
    "m1",
    "M1 ",
    "",
    " ",
    "Mé",
    "M😀",
    "Mﬁ",
]
UNSOLD_MATERIALS = ["OLD1", "OLD2"]
PLANTS = ["A1", "A1", "A2", "A3", "A4", "A5", "B1", "a1"]
ACCOUNTS = ["0001", "0002", "0003", "0012", "0102", "0110", "A1", "T1", "0é01", "000"]
MISTYPED_ACCOUNTS = ["", "1", " 0002 ", "001", "00033", "0021", "0e01", "0", "zz"]
TRACK_CODES = ["T1", "T2", "T3", "A1", "0001", ""]
RATES = [
    ("0.3335", "0.000125", 5, 10),
    (2, None, None, 200),
    (None, "0.5", -1, None),
    (-1, 0, 0, 0),
    (7, 1, 90, 3),
]
LANE_COSTS = ["0.05", None, 0, 2, -1, "0.4"]
USERS = [f"u{number}" for number in range(14)]
DAYS = sorted(
    {
        date(year, month, 1) + timedelta(days=offset)
        for year in (2022, 2023, 2024, 2025)
        for month in range(1, 13)
        for offset in (-2, -1, 0, 14, 28)
        if (2022, 10) <= (year, month) <= (2025, 8)
    }
)
WEEKS = [
    *(date(2023, 1, 2) + timedelta(weeks=13 * n) for n in range(10)),
    date(2025, 6, 23),
    date(2025, 6, 30),
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomRowGenerator(seed)
    rows_by_table = {
        "commitments": [rng.commitment() for _ in range(1300)],
        "order_lines": [rng.order_line() for _ in range(5000)],
        "stock_balances": [rng.stock_balance() for _ in range(110)],
        "material_weeks": [
            row
            for material in MATERIALS[:-1] + UNSOLD_MATERIALS
            for row in rng.prices(material)
        ],
        "item_master": [rng.item() for _ in range(24)],
        "customer_accounts": [rng.customer() for _ in range(14)],
        "customer_master": [
            [rng.choice(ACCOUNTS), rng.maybe(["Acme", "Bolt", ""], 0.15)]
            for _ in range(16)
        ],
        "seller_alignment": [rng.seller() for _ in range(18)],
        "employees": [rng.employee() for _ in range(20)],
        "plants": [
            [plant, rng.maybe(["Branch", "Depot"]), rng.maybe(["East", "West"], 0.3)]
            for plant in PLANTS[:5]
        ],
        "material_costs": [
            [material, *rates]
            for material, rates in zip(MATERIALS[:-2] + MATERIALS[:3], cycle(RATES))
        ],
        "transfer_lanes": [
            [*lane, cost]
            for lane, cost in zip(product(PLANTS[:5], repeat=2), cycle(LANE_COSTS))
        ],
    }
    return {
        table: [
            dict(zip(SCHEMAS[table].names, row, strict=True))
            for row in rows + rng.sample(rows, len(rows) // 10)
        ]
        for table, rows in rows_by_table.items()
    }


class _RandomRowGenerator(Random):
    def maybe(self, values, null_rate=0.04):
        return None if self.random() < null_rate else self.choice(values)

    def mostly(self, typical_values, edge_cases):
        return (
            self.choice(typical_values)
            if self.random() < 0.92
            else self.choice([*edge_cases, None])
        )

    def arrival(self, day: date) -> datetime:
        lag = timedelta(days=self.choice([0, 0, 0, 1, -3, 14, 15, 30, 70]))
        return datetime.combine(
            day + lag, self.choice([time(0), time(2), time(23, 59, 59, 999_999)])
        )

    def date_text(self, day: date) -> str | None:
        return self.mostly(
            [f"{day:%Y%m%d}"],
            ["", "00000000", "20240230", str(day), f"{day:%Y%m%d}\n", "20991231"],
        )

    def note(self) -> str | None:
        promised_qty = self.mostly(
            ["3", "9", "40", "100", "900"],
            [" 12 ", "12.5", "-30", "1e2", "1,200", "TBD", "", "0"],
        )
        frequency = self.mostly(
            ["52", "26", "12", "6", "255"], ["4", "25.5", " 52", "wk", ""]
        )
        note = f"{self.choice(['bid', 'Spare part', '', 'a,\"b\"\n😀'])}_{promised_qty}_{frequency}_{self.choice(USERS)}"
        return self.mostly(
            [note], [f"rev_{note}", "plain", f"{note} ", note.upper(), "a_1_u1"]
        )

    def commitment(self) -> list:
        is_hot_key = self.random() < 1 / 3
        start_index = self.randrange(len(DAYS))
        end_date = DAYS[
            max(
                0,
                min(
                    start_index + self.choice([-3, 0, 1, 4, 10, 15, 20, 30, 60]),
                    len(DAYS) - 1,
                ),
            )
        ]
        return [
            f"{self.choice('gGé')}{self.randrange(700)}",
            self.mostly(["Active", "Active", "Expired"], ["ACTIVE", "Withdrawn"]),
            "M0" if is_hot_key else self.maybe(MATERIALS + UNSOLD_MATERIALS),
            "A1" if is_hot_key else self.maybe(PLANTS),
            self.mostly([1, 5, 10, 20, 75, "2.5"], [0, -4, 10**9]),
            (
                90019
                if is_hot_key
                else self.mostly([90003, 90005, 90012, 90013, 90019], [90014, 90001])
            ),
            self.maybe(["Reason"]),
            self.date_text(DAYS[start_index]),
            self.date_text(end_date),
            self.maybe(ACCOUNTS * 4 + MISTYPED_ACCOUNTS),
            self.mostly(USERS[:3], ["U1", " u2"]),
            self.note(),
            self.arrival(
                self.choice(
                    [
                        DAYS[start_index],
                        DAYS[start_index],
                        date(2024, 12, 31),
                        date(2025, 5, 31),
                    ]
                )
            ),
        ]

    def order_line(self) -> list:
        is_hot_key = self.random() < 1 / 3
        day = self.choice(DAYS)
        materials = MATERIALS + (UNSOLD_MATERIALS if day < date(2024, 6, 1) else [])
        return [
            f"O{self.randrange(300)}",
            self.choice([10, 20]),
            self.mostly(["ZOR", "ZFOR", "ZFIL", "ZISU"], ["zor", "ZRE"]),
            self.maybe([day]),
            self.maybe([day.year - (day.month == 1)]),
            self.mostly(["2900"], ["2901"]),
            self.mostly(["WC", "CO", "SH"], ["PU"]),
            self.mostly(
                ACCOUNTS,
                [*MISTYPED_ACCOUNTS, *(f"ONCE{self.randrange(200)}" for _ in range(5))],
            ),
            self.maybe(TRACK_CODES, 0.4),
            "M0" if is_hot_key else self.maybe(materials),
            "A1" if is_hot_key else self.maybe(PLANTS),
            self.mostly([1, 2, 5, 10, "0.125", 30], [0, -5, -20, 10**9]),
            self.maybe(["30", "32", "35", "65", "99", ""], 0.75),
            self.arrival(day),
        ]

    def stock_balance(self) -> list:
        quantities = [
            self.maybe([0, 5, 10, 20, 75, "7.5", -3]),
            self.maybe([0, 0, 5, -2]),
            self.maybe([0, 0, 10]),
        ]
        return [
            self.choice(MATERIALS + UNSOLD_MATERIALS),
            self.choice(PLANTS),
            *quantities,
        ]

    def prices(self, material: str) -> list[list]:
        rows, state = [], self.price_state()
        for week in WEEKS:
            for _ in range(self.choice([0, 1, 1, 1, 1, 1, 2])):
                state = self.price_state() if self.random() < 0.4 else state
                rows.append([material, self.mostly(["2900"], ["2901"]), week, *state])
        return rows

    def price_state(self) -> list:
        amount = self.maybe(["0.0049", "1.005", "10", "333.3333"], 0.1)
        units = self.mostly([1, 3, 7, 1000], [0])
        return [
            amount,
            units,
            self.maybe(["AC", "AC", "AC", "DV", "DG", "dv", ""], 0.1),
            self.maybe(DAYS, 0.15),
        ]

    def item(self) -> list:
        codes = [
            ["C81", "C44", "P00"],
            ["D1", "W2", "CS", "d1", "Z9", "Z9"],
            ["C11", "C12"],
            ["ED", "RH", "SI", "XX"],
        ]
        return [
            self.choice(MATERIALS),
            *(self.maybe(values, 0.1) for values in [["Nut"], ["Écrou"], *codes]),
        ]

    def customer(self) -> list:
        attributes = [
            self.maybe(["Acme", "Bolt"]),
            self.maybe(TRACK_CODES, 0.5),
            self.maybe(["Group"], 0.3),
        ]
        return [self.choice(ACCOUNTS), self.mostly(["CAN"], ["can"]), *attributes]

    def seller(self) -> list:
        seller = self.maybe(USERS[:6], 0.1)
        manager = self.maybe(USERS[6:8], 0.3)
        team = self.mostly(["AM East", "AM West"], ["am", "Inside"])
        return [
            self.maybe(ACCOUNTS),
            team,
            seller,
            seller,
            None,
            manager,
            manager,
            None,
        ]

    def employee(self) -> list:
        manager = self.maybe(USERS, 0.1)
        senior_manager = self.maybe(USERS[:2], 0.3)
        name = self.maybe(["Sam", "EX-EMPLOYEE"], 0.3)
        return [
            self.maybe(USERS[:-2]),
            name,
            self.maybe(["sam@staff.invalid"]),
            manager,
            manager,
            senior_manager,
            senior_manager,
        ]
