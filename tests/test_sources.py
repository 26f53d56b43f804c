"""Decoding delivered files: shop-list text and order and cost workbooks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shopkpi.sources.workbooks import scan_cost_workbooks, scan_order_workbooks
from shopkpi.tables import read_table
from xlsx_builder import workbook

ORDER_HEADER = ["discount_currency", "order_id", "order_date", "year", "month", "day", "shop_id",
                "product_category", "revenue_before_discount (in euro)", "discount"]

# 2022-10-01 12:30:00 in the 1900 system, and the same instant in the 1904 system.
SERIAL_1900 = 44835.520833333336
SERIAL_1904 = SERIAL_1900 - 1462


def _files(spark, *contents):
    rows = [(f"file{i}.xlsx", bytes(c)) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_name string, content binary")


def _order_row(label, order_id, serial, shop, category, gross, disc):
    return [label, order_id, serial, 2022, 10, 1, shop, category, gross, disc]


def test_order_workbooks_bind_by_header(spark):
    shared = workbook([
        ("Orders", [ORDER_HEADER,
                    _order_row("EUR", 1, SERIAL_1900, 7, "Audio", 10.5, -1.0),
                    _order_row(None, 2, SERIAL_1900, 7, " Audio ", 3.0, None),
                    [None] * 10]),
        ("Notes", [["ignored"], ["x"]]),
    ])
    inline = workbook([("Orders", [ORDER_HEADER[::-1],
                                   _order_row("Kč", 3, SERIAL_1904, 8, "Garden", 1.0, 0.0)[::-1]])],
                      shared_strings=False, with_refs=False, date1904=True)
    header_only = workbook([("Orders", [ORDER_HEADER])])
    rows = scan_order_workbooks(_files(spark, shared, inline, header_only)).orderBy("order_id").collect()
    assert [r.order_id for r in rows] == [1, 2, 3]
    assert {r.order_date for r in rows} == {dt.datetime(2022, 10, 1, 12, 30)}
    assert rows[0].discount_currency == "EUR" and rows[1].discount_currency is None
    assert rows[1].product_category == " Audio " and rows[1].discount is None
    assert rows[2].discount_currency == "Kč" and rows[2].revenue_before_discount == 1.0
    assert rows[0].file_name == "file0.xlsx" and rows[2].file_name == "file1.xlsx"


def test_cost_workbooks_bind_by_position(spark):
    book = workbook([("Spend", [["Day", "Shop", "Amount"], [44835, 7, 12.5], [44835, 7, 12.5],
                                [44836, None, None]])])
    rows = scan_cost_workbooks(_files(spark, book)).collect()
    assert [(r.date, r.shop_id, r.adv_cost_local_currency) for r in rows] == [
        (dt.date(2022, 10, 1), 7, 12.5), (dt.date(2022, 10, 1), 7, 12.5), (dt.date(2022, 10, 2), None, None)
    ]


def test_cost_workbook_with_a_fourth_column_fails(spark):
    book = workbook([("Spend", [["Day", "Shop", "Amount", "Note"], [44835, 7, 12.5, "x"]])])
    with pytest.raises(Exception, match="columns"):
        scan_cost_workbooks(_files(spark, book)).collect()


# Shop-list text as a shop system delivers it (made up for the tests).
SHOP_TEXT = ('﻿Shop ID;Shop Name;Local Currency Abbreviation\r\n'
             '1;store.de ;EUR\r\n'
             '2;"semi;colon.hu";HUF\r\n'
             '\r\n'
             ';"quote "" inside.cz";\r\n'
             '4;store.co.uk;GBP')


def _shop_files(spark, *texts):
    rows = [(f"shops{i}.csv", dt.datetime(2022, 1, 1), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp_ntz, content string")


def test_sample_workbooks_decode(spark, tables_small):
    orders = scan_order_workbooks(read_table(spark, tables_small, "order_workbooks"))
    costs = scan_cost_workbooks(read_table(spark, tables_small, "cost_workbooks"))
    assert orders.count() > 0 and costs.count() > 0
    assert orders.where(F.col("order_date").isNull()).count() == 0
