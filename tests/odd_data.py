"""Build a copy of the smallest retail dataset with edge-case files and rows added.

All data is synthetic, including the names, the contact details and the deliberately corrupted
text.
"""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EARLY = datetime(2022, 6, 1)
AT_CUTOFF = datetime(2024, 1, 1)
LATE = datetime(2024, 12, 30, 1, 2, 3, 4)

_WEB_HEADER = (
    "product_key,order_date_key,customer_key,sales_order_number,sales_order_line_number,"
    "order_quantity,sales_amount,total_product_cost"
)
_RESELLER_HEADER = _WEB_HEADER.replace("customer", "reseller").replace(",", "|")
_PRODUCT_HEADER = "product_key;product_subcategory_key;product_code;english_product_name;description;list_price"
_RETURNS_HEADER = (
    "return_id,sales_order_number,returned_on,quantity,refund_amount,approved,reason"
)
_LONG_TEXT = 'sturdy; ""wide""\n' * 9000
_PLAIN_TIERS = '{"loyalty_tier":"plus"}\n' * 20

FILES = [
    (
        "FactInternetSales/odd/100% {a,b}*?.csv",
        EARLY,
        f"{_WEB_HEADER}\n1,20220105,7,X1,1,2,18.4,3\n\n  \n001,20220105,+7,X1,1,2,18.40,3.0\n{_WEB_HEADER}\n"
        ',,,,,,,\n""\n1,20220105,7,"X,""2""",1,2,1.00005,-1.00005\n1,20220105, 7,X3 ,1,2.0,1e2,.5',
    ),
    (
        "FactInternetSales/odd/é+ü%41.CSV",
        AT_CUTOFF,
        f"{_WEB_HEADER.upper()},Coupon_Code\r\n1,20220105,7,X1,1,2,18.4,3,\r\n\r\n"
        "1,20220105,7,X1,1,5,40,3,TEN\r\n"
        "9223372036854775808,1,7,X4,2147483648,1,1,1,A,B\r\n1,2\r\n",
    ),
    (
        "FactInternetSales/0 first.csv",
        LATE,
        f"{_WEB_HEADER}\n1,20220105,7,X1,1,2,18.4,3\n",
    ),
    (
        "FactInternetSales/odd/narrow.csv",
        LATE,
        '"sales_amount",sales_order_number\n5,X5\n',
    ),
    ("FactInternetSales/odd/header only.csv", LATE, _WEB_HEADER),
    ("FactInternetSales/odd/stray.json", LATE, '{"product_key": 1}\n'),
    (
        "FactInternetSales/_day=1/hidden.csv",
        EARLY,
        f"{_WEB_HEADER}\n9,9,9,H1,9,9,9,9\n",
    ),
    ("FactInternetSales/day=1/shown.csv", EARLY, f"{_WEB_HEADER}\n9,9,9,H2,9,9,9,9\n"),
    ("FactInternetSales/_metadata.csv", EARLY, f"{_WEB_HEADER}\n9,9,9,H3,9,9,9,9\n"),
    ("FactInternetSales.csv", LATE, f"{_WEB_HEADER}\n2,20220106,8,R1,1,1,1,1\n"),
    (
        "factinternetsales/other spelling.csv",
        EARLY,
        f"{_WEB_HEADER}\n2,20220106,8,S1,1,1,1,1\n",
    ),
    (
        "FactResellerSales/odd.csv",
        LATE,
        f'{_RESELLER_HEADER}\r\n1|20220105|3|"T|1"|1|n/a|12,50|1\r\n1|20220105|3|T2|1|1|1|1|\r\n'
        '1|20220105|3|T3|1|1|1|1||"a""b"|c\\|d|e\r\n1|20220105|3\r\n|||||||\r\nword\r\n'
        "1|20220105|3|T4|1|1|999999999999999.99995|1\r\n1|20220105|3\r\n",
    ),
    (
        "DimProduct/odd/Product List.csv",
        LATE,
        f'{_PRODUCT_HEADER}\r\n1;1;007; padded ;"two\r\nlines\n\nand ""quotes"";";1.5\r\n\r\n'
        f'2;2;008;x;"{_LONG_TEXT}";2\r\n\n\n"3;lonely"\r\n4\r\n;;;;;\r\n'
        '5;1;a;b;c;"3"\r\n6;1;a;b;c;1;7',
    ),
    (
        "DimCustomer/odd/lines.json",
        EARLY,
        '{"Customer_Key": 1, "FULL_NAME": "A \\"B\\": \\u00c7", "Address": {"City": "X"}}\r\n'
        '{"address":{"city":"X"},"full_name":"A \\"B\\": Ç","customer_key":1,"tags":null}\r\n\r\n'
        '{"customer_key":"2","yearly_income":1.5,"full_name":7,"tags":["a",null,"b"]}\n'
        '{"customer_key":9223372036854775808,"address":"unknown","tags":"none"}\n'
        '{"customer_key":3} trailing\n{"customer_key":3}{"customer_key":4}\n[{"customer_key":5}]\n'
        'null\n{\'customer_key\':6}\n{}\n{"full_name":"","address":{},"tags":[]}\n{"cut": ',
    ),
    (
        "DimCustomer/odd/later.json",
        LATE,
        '{"customer_key":"x","address":{"city":"Y","geo":{"lat":1.5}},'
        '"referrer":{"z":1,"a":[true]}}\n'
        '{"odd name.with `marks`":1,"deep":[[{"a":{"b":[{"c":1}]}}]],"_source_format":"mine"}\n',
    ),
    ("DimCustomer/odd/empty array.json", LATE, "[]"),
    ("DimCustomer/odd/mixed array.json", LATE, '[{"customer_key": 8}, 5]\n'),
    ("DimCustomer/odd/array with null.json", LATE, '[{"customer_key": 8}, null]\n'),
    ("DimCustomer/odd/strings.json", LATE, '["{\\"customer_key\\": 8}"]'),
    (
        "DimCustomer/odd/two arrays.json",
        LATE,
        '[{"customer_key": 8}]\n[{"customer_key": 9}]\n',
    ),
    ("DimCustomer/odd/cut.json", EARLY, '[\r\n {"customer_key": 8},\r\n {"custom'),
    (
        "DimCustomer/odd/cut first.json",
        LATE,
        '{"customer_key": \n{"customer_key": 9}\n',
    ),
    (
        "DimCustomer/odd/padded.json",
        LATE,
        '\n {"customer_key": 10,\n "full_name": "{x"}\n\n',
    ),
    (
        "DEALER returns/odd.csv",
        LATE,
        f"{_RETURNS_HEADER}\n1,S,2024-02-29,1,18.40,TRUE,\n"
        "2,S,2023-02-29,1,1,yes,x\n2,S,2023-2-1,1,1,t,x\n",
    ),
    (
        "DEALER returns/odd.json",
        EARLY,
        '[{"return_id":1,"sales_order_number":"S","returned_on":"2024-02-29","Quantity":"1",'
        '"refund_amount":18.4,"approved":true,"reason":""},{"return_id":3,"quantity":1.5}]',
    ),
    ("DEALER returns/cut.json", LATE, '{"return_id":4}\n{"return_id":\n{}\n'),
    (
        "DimProductCategory/later.json",
        LATE,
        '{"product_category_key":1,"english_product_category_name":"Renamed"}\n'
        '{"product_category_key":"two"}\n{"product_category_key":3,"english\n',
    ),
    ("DimDate/later.csv", LATE, "calendar_year,date_key\n2030,20220105\nx,20220106\n"),
    ("DimProduct/stray.json", LATE, '{"product_key": 1}'),
    (
        "DimCustomer/odd/tier.json",
        LATE,
        '{"loyalty_tier":{"level":1}}\n' + _PLAIN_TIERS,
    ),
    ("turns csv/a.json", EARLY, '{"a": 1}\n{"a": 2}\n'),
    ("turns csv/b.json", LATE, '{"a": 3}\n'),
    ("turns csv/c.csv", LATE, "a,b\nword,\n"),
    (
        "Kinds.CSV",
        EARLY,
        "n,x,t,d,Odd Name.`,void\n1,1e3,2024-01-01,2024-01-01,True,\n",
    ),
    ("kinds/more.csv", LATE, "t,n,x\n2024-01-01 23:59:59,99999999999999999999,-.5\n"),
    ("no extension", LATE, "notes"),
    ("dotted.folder/plain", LATE, "notes"),
]


def build(source_dir: str, target_dir: Path) -> str:
    """Write the mutated dataset to ``target_dir`` and return its path."""
    rng = random.Random(5)
    for name, mutate in _MUTATIONS.items():
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        rows = mutate(table.to_pylist(), rng)
        mutated_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(mutated_table, target_dir / f"{name}.parquet")
    return str(target_dir)


def _add_files(rows, _):
    return rows + [
        {"rel_path": path, "landed_at": landed_at, "body": body}
        for path, landed_at, body in FILES
    ]


def _inject_nulls_and_duplicates(rows, chance):
    """Append row copies with a null field or a new ingest timestamp, some exactly on a cutoff."""
    timestamps = [
        AT_CUTOFF,
        datetime(2023, 1, 1),
        datetime(2024, 7, 1),
        datetime(2024, 12, 1),
        LATE,
    ]
    for row in chance.sample(rows, len(rows) // 5):
        column = chance.choice([column for column in row if column != "_ingest_ts"])
        rows += [
            {**row, column: None},
            {**row, "_ingest_ts": chance.choice(timestamps)},
        ]
    return rows


def _skew_lines(rows, chance):
    overrides = [
        {"sales_order_number": text} for text in ("", " ", 'q"\\\t', "é", "\U0001f600")
    ]
    overrides += [
        {"discount_pct": -5},
        {"discount_pct": 101},
        {"sales_amount": Decimal("0.0001")},
    ]
    extra_rows = [{**chance.choice(rows), **override} for override in overrides]
    return (
        _inject_nulls_and_duplicates(rows, chance)
        + extra_rows
        + [rows[0]] * (len(rows) // 2)
    )


def _link_customers(rows, chance):
    """Add accounts linked by shared contact details: a chain of 40 and groups of five and six."""
    customer_keys = chance.sample(range(1, 1000), 51)
    chained_contacts = [
        (f"link{i // 2}@example.test", f"555-01-{(i + 1) // 2:04}") for i in range(40)
    ]
    shared_contacts = [(" Five@Example.test ", "123456")] * 5 + [
        ("six@example.test", None)
    ] * 6
    extra_rows = [
        {**rows[0], "customer_key": key, "email_address": email, "phone": phone}
        for key, (email, phone) in zip(
            customer_keys, chained_contacts + shared_contacts, strict=True
        )
    ]
    return _inject_nulls_and_duplicates(rows, chance) + extra_rows


def _add_edge_case_warehouses(rows, chance):
    names = ["", " ", "007", "a/b=c%41", "Case", "case", "_x", "null", "it's [1]"]
    return _inject_nulls_and_duplicates(rows, chance) + [
        {**rows[0], "warehouse": name} for name in names
    ]


def _blank_attributes(rows, chance):
    for row in chance.sample(rows, len(rows) // 7):
        row[chance.choice(list(row)[1:])] = None
    return rows


_MUTATIONS = {
    "landing_files": _add_files,
    "fact_internet_sales": _skew_lines,
    "fact_reseller_sales": _skew_lines,
    "dim_customer": _link_customers,
    "stock_counts": _add_edge_case_warehouses,
    "dim_date": _blank_attributes,
    "dim_geography": _blank_attributes,
    "dim_product": _blank_attributes,
    "dim_product_subcategory": _blank_attributes,
    "dim_product_category": _blank_attributes,
}
