"""Row-by-row Python reference implementation of the data generator, excluding free-text columns."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from orderhouse.generation.vocabulary import Vocabulary

CURRENT_DATE = date(1995, 6, 17)


def draw(seed: int, n: int, low: int, high: int) -> int:
    return low + int(
        seed * pow(16807, n, 2147483647) % 2147483647 / 2147483647 * (high - low + 1)
    )


def money(cents: int) -> Decimal:
    return Decimal(cents).scaleb(-2)


def compute_retail_price_cents(part_key: int) -> int:
    return 90000 + part_key // 10 % 20001 + 100 * (part_key % 1000)


def generate_phone_number(seed: int, key: int, nation_key: int) -> str:
    area_code, exchange = (draw(seed, 3 * key - offset, 100, 999) for offset in (2, 1))
    return f"{10 + nation_key}-{area_code}-{exchange}-{draw(seed, 3 * key, 1000, 9999)}"


class ReferenceGenerator:
    """Generates expected rows. Each table method returns the rows for one key or order number."""

    def __init__(self, supplier_count: int, vocabulary: Vocabulary):
        self.size = supplier_count
        self.lists = vocabulary.lists

    def code(self, list_name: str, seed: int, n: int) -> str:
        return self.lists[list_name][draw(seed, n, 1, len(self.lists[list_name]))].token

    def seller(self, part_key: int, supplier_index: int) -> int:
        return (
            part_key + supplier_index * (self.size // 4 + (part_key - 1) // self.size)
        ) % self.size + 1

    def supplier(self, key: int) -> list[tuple]:
        nation_key = draw(110356601, key, 0, 24)
        balance = money(draw(962338209, key, -99999, 999999))
        return [
            (
                key,
                f"Supplier#{key:09d}",
                nation_key,
                generate_phone_number(884434366, key, nation_key),
                balance,
            )
        ]

    def customer(self, key: int) -> list[tuple]:
        nation_key = draw(1489529863, key, 0, 24)
        balance = money(draw(298370230, key, -99999, 999999))
        contact = (
            f"Customer#{key:09d}",
            nation_key,
            generate_phone_number(1521138112, key, nation_key),
        )
        return [(key, *contact, balance, self.code("segments", 1140279430, key))]

    def part(self, key: int) -> list[tuple]:
        colours = {
            position: entry.token for position, entry in self.lists["colours"].items()
        }
        for i in range(1, 6):
            j = draw(709314158, 92 * (key - 1) + i, i, 92)
            colours[i], colours[j] = colours[j], colours[i]
        name = " ".join(colours[i] for i in range(1, 6))
        mfgr_no = draw(1, key, 1, 5)
        mfgr_and_brand = (
            f"Manufacturer#{mfgr_no}",
            f"Brand#{mfgr_no}{draw(46831694, key, 1, 5)}",
        )
        part_type = self.code("types", 1841581359, key)
        size = draw(1193163244, key, 1, 50)
        container = self.code("containers", 727633698, key)
        return [
            (
                key,
                name,
                *mfgr_and_brand,
                part_type,
                size,
                container,
                money(compute_retail_price_cents(key)),
            )
        ]

    def partsupp(self, part_key: int) -> list[tuple]:
        rows = []
        for supplier_index, n in enumerate(range(4 * part_key - 3, 4 * part_key + 1)):
            available_qty = draw(1671059989, n, 1, 9999)
            supply_cost = money(draw(1051288424, n, 100, 100000))
            rows.append(
                (
                    part_key,
                    self.seller(part_key, supplier_index),
                    available_qty,
                    supply_cost,
                )
            )
        return rows

    def order_date(self, order_no: int) -> date:
        return date(1992, 1, 1) + timedelta(draw(1066728069, order_no, 0, 2405))

    def lineitem(self, order_no: int) -> list[tuple]:
        order_date = self.order_date(order_no)
        offset = 7 * (order_no - 1)
        return_flags = ("RA"[draw(717419739, offset + i, 0, 1)] for i in range(1, 8))
        line_items = []
        for n in range(offset + 1, offset + 1 + draw(1434868289, order_no, 1, 7)):
            part_key = draw(1808217256, n, 1, 20 * self.size)
            quantity = draw(209208115, n, 1, 50)
            ship_date = order_date + timedelta(draw(1769349045, n, 1, 121))
            receipt_date = ship_date + timedelta(draw(373135028, n, 1, 30))
            supplier_key = self.seller(part_key, draw(2095021727, n, 0, 3))
            keys = (32 * (order_no // 8) + order_no % 8, part_key, supplier_key)
            unscaled_values = (
                100 * quantity,
                quantity * compute_retail_price_cents(part_key),
            )
            unscaled_values += (draw(554590007, n, 0, 10), draw(721958466, n, 0, 8))
            status_flags = (
                next(return_flags) if receipt_date <= CURRENT_DATE else "N",
                "F" if ship_date <= CURRENT_DATE else "O",
            )
            dates = (
                ship_date,
                order_date + timedelta(draw(904914315, n, 30, 90)),
                receipt_date,
            )
            shipping_fields = (
                self.code("instructions", 1371272478, n),
                self.code("modes", 675466456, n),
            )
            line_items.append(
                (
                    *keys,
                    n - offset,
                    *map(money, unscaled_values),
                    *status_flags,
                    *dates,
                    *shipping_fields,
                )
            )
        return line_items

    def orders(self, order_no: int) -> list[tuple]:
        line_items = self.lineitem(order_no)
        customer_key = draw(851767375, order_no, 1, 15 * self.size)
        if customer_key % 3 == 0:
            customer_key += -1 if customer_key == 15 * self.size else 1
        pricing_fields = (item[5:8] for item in line_items)
        total_cents = sum(
            int(int(100 * price * (1 - discount)) * (1 + tax))
            for price, discount, tax in pricing_fields
        )
        status = line_items[0][9] if len({item[9] for item in line_items}) == 1 else "P"
        clerk = f"Clerk#{draw(1171034773, order_no, 1, max(1000, self.size // 10)):09d}"
        fulfilment_fields = (self.code("priorities", 591449447, order_no), clerk, 0)
        return [
            (
                line_items[0][0],
                customer_key,
                status,
                money(total_cents),
                self.order_date(order_no),
                *fulfilment_fields,
            )
        ]
