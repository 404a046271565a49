"""The whole extract from CSV files to JSON documents, on generated files shaped like the
small delivery: three series, all sales in the first days of 2018, text with leading zeros,
padding and CRLF line ends (all rows made up for the test)."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from salesweek.__main__ import main

FIRST_KEY = 7301  # datekey of 2018-01-01 in these files

# (product code, store code, number of sales, net sales total, units total)
SERIES = [
    ("00910400000017", "9001", 24, Decimal("4210.35"), 83),
    ("00910400000024", "9003", 6, Decimal("998.10"), 27),
    ("00910400000031", "9004", 15, Decimal("2755.25"), 64),
]


def _write(path, lines, newline):
    with open(path, "w", newline="") as f:
        f.write(newline.join(lines) + newline)


@pytest.fixture()
def csv_inputs(scratch_dir):
    cal = ["datekey,datecalendarday,datecalendaryear,weeknumberofseason"]
    day = dt.date(2018, 1, 1)
    for i in range(365):
        d = day + dt.timedelta(days=i)
        cal.append(f"{FIRST_KEY + i},{d.day},{d.year},{(i // 7) % 13 + 1}")
    products = ["productid,division,gender,category",
                "00910400000017,APPAREL,KIDS,CRICKET",
                "00910400000024,FOOTWEAR,MENS,COLLECTIONS",
                "00910400000031,APPAREL,KIDS,COLLECTIONS",
                "00910400000048,APPAREL,WOMENS, TRAINING"]
    stores = ["storeid,channel,country", "9001,Digital,INDIA     ", "9003,Digital,CHINA",
              "9004,Digital,JAPAN  ", "9005,Store,PERU"]
    sales = ["saleId,netSales,salesUnits,storeId,dateId,productId"]
    sale_id = 1
    for product, store, n, net, units in SERIES:
        # Split each total over n sales on 1 to 4 January; the last sale takes the rest.
        per_net = (net / n).quantize(Decimal("0.01"))
        per_units = units // n
        for i in range(n):
            last = i == n - 1
            amount = net - per_net * (n - 1) if last else per_net
            count = units - per_units * (n - 1) if last else per_units
            sales.append(f"{sale_id},{amount},{count},{store},{FIRST_KEY + i % 4},{product}")
            sale_id += 1
    paths = {}
    for name, lines, newline in (("calendar", cal, "\r\n"), ("product", products, "\r\n"),
                                 ("store", stores, "\r\n"), ("sales", sales, "\n")):
        paths[name] = os.path.join(scratch_dir, f"{name}.csv")
        _write(paths[name], lines, newline)
    return paths


def _run(paths, output, *extra):
    args = ["extract", "--format", "csv", "--output", output]
    for name in ("calendar", "product", "sales", "store"):
        args += [f"--{name}", paths[name]]
    assert main(args + list(extra)) == 0


def test_extract_by_key_from_csv(spark, csv_inputs, scratch_dir):
    out = os.path.join(scratch_dir, "by_key")
    _run(csv_inputs, out, "--by-key")
    folders = sorted(d for d in os.listdir(out) if d.startswith("folder_key="))
    assert len(folders) == 3


def test_strict_extract_fails_on_unreadable_measures(spark, csv_inputs, scratch_dir):
    with open(csv_inputs["sales"], "a") as f:
        # A made-up sale line whose amount does not read as a number.
        f.write("999,12,50,1,9001,7301,00910400000017\n".replace("12,50", '"12,50"'))
    lenient = os.path.join(scratch_dir, "lenient")
    _run(csv_inputs, lenient)
    with pytest.raises(Exception):
        _run(csv_inputs, os.path.join(scratch_dir, "strict"), "--strict")
