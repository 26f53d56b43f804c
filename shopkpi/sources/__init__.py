"""Readers that turn delivered files into typed tables: shop-list text, order and cost
workbooks, and stored exchange-rate replies (see ``operators.rates``)."""
