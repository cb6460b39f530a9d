"""The seeds, ranges and dates that define a standard warehouse."""

from datetime import date

from orderhouse.schema import (
    CUSTOMER,
    LINEITEM,
    NATION,
    ORDERS,
    PART,
    PARTSUPP,
    REGION,
    SUPPLIER,
)

# Standard seed for each RNG stream. The published query results depend on these values.
SEEDS = {
    "s_address": 706178559,
    "s_nationkey": 110356601,
    "s_phone": 884434366,
    "s_acctbal": 962338209,
    "is_reviewed": 202794285,
    "review_kind": 753643799,
    "p_name": 709314158,
    "p_mfgr": 1,
    "p_brand": 46831694,
    "p_type": 1841581359,
    "p_size": 1193163244,
    "p_container": 727633698,
    "ps_availqty": 1671059989,
    "ps_supplycost": 1051288424,
    "c_address": 881155353,
    "c_nationkey": 1489529863,
    "c_phone": 1521138112,
    "c_acctbal": 298370230,
    "c_mktsegment": 1140279430,
    "o_custkey": 851767375,
    "o_orderdate": 1066728069,
    "o_orderpriority": 591449447,
    "o_clerk": 1171034773,
    "line_count": 1434868289,
    "l_partkey": 1808217256,
    "l_suppkey": 2095021727,
    "l_quantity": 209208115,
    "l_discount": 554590007,
    "l_tax": 721958466,
    "l_returnflag": 717419739,
    "l_shipdate": 1769349045,
    "l_commitdate": 904914315,
    "l_receiptdate": 373135028,
    "l_shipinstruct": 1371272478,
    "l_shipmode": 675466456,
}
# Valid ranges for line item values, in units, hundredths, or days since the preceding event.
LINE_RANGES = {
    "l_quantity": (1, 50),
    "l_discount": (0, 10),
    "l_tax": (0, 8),
    "l_shipdate": (1, 121),
    "l_commitdate": (30, 90),
    "l_receiptdate": (1, 30),
}
# Vocabulary list name and required number of codes for each categorical column.
CODE_LISTS = {
    "p_type": ("types", 150),
    "p_container": ("containers", 40),
    "c_mktsegment": ("segments", 5),
    "o_orderpriority": ("priorities", 5),
    "l_shipinstruct": ("instructions", 4),
    "l_shipmode": ("modes", 7),
}
# Minimum and maximum comment length for each table.
COMMENT_LENGTHS = {
    REGION: (28, 115),
    NATION: (28, 115),
    SUPPLIER: (25, 100),
    PART: (5, 22),
    PARTSUPP: (49, 198),
    CUSTOMER: (29, 116),
    ORDERS: (19, 78),
    LINEITEM: (10, 43),
}
# Standard address characters, indexed by 6-bit value.
ADDRESS_ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ,"

FIRST_DAY = date(1992, 1, 1)
LAST_ORDER_DAY = date(1998, 8, 2)
# As-of date for flags and statuses.
CURRENT_DAY = date(1995, 6, 17)
NATION_COUNT = 25
COLOUR_COUNT = 92
COLOURS_PER_NAME = 5
OFFERS_PER_PART = 4
MAX_LINES_PER_ORDER = 7
