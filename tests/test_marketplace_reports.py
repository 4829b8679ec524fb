"""Seller statements, open orders, product classes, complaint words and data retention on made-up orders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from emporium.operators import assortment, backlog, complaints, payments, retention
from emporium.plans import jobs
from emporium.plans.build import Warehouse
from emporium.session import checkpoint_root, warehouse_root
from emporium.sources.warehouse import Layer
from tests.handmade import CUSTOMERS, raw_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def order(order_id, status, bought, shipped=None, arrived=None, promised="2017-01-03", customer="c1"):
    times = [day and f"{day} 12:00:00" for day in (bought, None, shipped, arrived, promised)]
    return (order_id, customer, status, *times)


def test_every_cent_goes_to_a_seller(spark):
    shipped = "2017-01-01 00:00:00"
    items = [
        ("o1", "1", "p1", "s2", shipped, "10.00", None),
        ("o1", "2", "p1", "s1", shipped, "10.00", None),
        ("o1", "2", "p1", "s1", shipped, "10.00", None),
        ("o1", "3", "p1", None, shipped, "10.00", None),
        ("o2", "1", "p1", "s1", shipped, None, None),
        ("o2", "2", "p1", "s2", shipped, "0.00", "0.00"),
        ("o3", "1", "p1", "s2", shipped, "7.00", "1.00"),
        ("o4", "1", "p1", "s2", shipped, "7.00", "1.00"),
    ]
    paid = [("o1", "1", "voucher", "1", "0.05"), ("o1", "1", "voucher", "1", "0.05"), ("o2", "1", "voucher", "1", "0.03"), ("o4", "1", "voucher", "1", "9.00")]
    orders = [order("o1", "delivered", "2017-01-01"), order("o2", "delivered", "2017-01-31"), order("o3", "delivered", None), order("o4", "shipped", "2017-01-01")]
    wh = Warehouse(raw_tables(spark, {"order_items": items, "order_payments": paid, "order_headers": orders}))
    january = dt.date(2017, 1, 1)
    assert rows(payments.seller_statements(wh.stg_orders, wh.stg_order_items, wh.stg_order_payments)) == [
        ("s1", january, 2, D("10.00"), D("0.04")),
        ("s2", None, 1, D("8.00"), D("0.00")),
        ("s2", january, 2, D("10.00"), D("0.03")),
        (None, january, 1, D("10.00"), D("0.01")),
    ]


def test_orders_are_open_until_they_arrive(spark):
    orders = [
        order("o1", "delivered", "2017-01-01", "2017-01-02", "2017-01-06"),
        order("o2", "delivered", "2017-01-04", "2017-01-09", "2017-01-02"),
        order("o3", "shipped", "2017-01-04", "2017-01-05", promised="2017-02-01"),
        order("o4", "canceled", "2016-01-01"),
        order("o5", "shipped", None),
    ]
    wh = Warehouse(raw_tables(spark, {"order_headers": orders}))
    assert rows(backlog.open_orders_by_day(wh.stg_orders)) == [
        (dt.date(2017, 1, day), *counts)
        for day, counts in [(1, (1, 0, 1, 0, 0)), (2, (0, 0, 1, 1, 0)), (3, (0, 0, 1, 1, 0)), (4, (2, 1, 2, 1, 1)), (5, (0, 0, 2, 2, 1)), (6, (0, 1, 1, 1, 0))]
    ]
    assert rows(backlog.open_orders_by_day(wh.stg_orders.limit(0))) == []


def test_products_are_classed_by_what_was_reached_before_them(spark):
    checkpoint_root(spark)
    prices = {"p1": "80.00", "p2": "15.00", "p3": "2.50", "p4": "2.50", "p5": None}
    items = [("o1", str(n), product, "s1", None, price, None) for n, (product, price) in enumerate(prices.items())]
    wh = Warehouse(raw_tables(spark, {"order_items": items}))
    classes = assortment.product_abc_classes(wh.fact_order_items, wh.fact_orders, wh.dim_products)
    assert rows(classes) == [
        ("p1", "toys", D("80.00"), 1, D("80.00"), "A"),
        ("p2", "unknown", D("15.00"), 2, D("95.00"), "B"),
        ("p3", "unknown", D("2.50"), 3, D("97.50"), "C"),
        ("p4", "unknown", D("2.50"), 4, D("100.00"), "C"),
        ("p5", "unknown", D("0.00"), 5, D("100.00"), "C"),
    ]
    free = assortment.product_abc_classes(wh.fact_order_items.where("price IS NULL"), wh.fact_orders, wh.dim_products)
    assert rows(free) == [("p5", "unknown", D("0.00"), 1, None, "C")]


def test_words_of_bad_reviews(spark):
    # Made-up reviews.
    messages = [("1", "Não chegou, não!"), ("2", "NAO funciona 100%"), ("5", "chegou bem"), ("5", "bem"), (None, "nada"), ("1", None)]
    reviews = [(f"r{n}", "o1", score, None, message, "2017-01-03 00:00:00", None) for n, (score, message) in enumerate(messages)]
    wh = Warehouse(raw_tables(spark, {"order_reviews": reviews + reviews[:1]}))
    assert rows(complaints.review_complaint_words(wh.stg_order_reviews, wh.stg_order_items, wh.dim_products)) == [
        ("toys", 1, "nao", 2, 2, D("1.00")),
        ("toys", 2, "100", 1, 1, D("0.50")),
        ("toys", 3, "funciona", 1, 1, D("0.50")),
    ]


def test_inactive_persons_lose_their_data(spark):
    # Made-up persons: u1 owns two customer ids, u2 stayed away, u3 never ordered, and one row has no person.
    customers = [*CUSTOMERS, ("c4", "u1", "01001", "sao paulo", "SP"), ("c5", "u2", "20001", "niteroi", "RJ"), ("c6", None, "20001", "niteroi", "RJ")]
    orders = [
        order("o1", "delivered", "2015-01-01", customer="c1"),
        order("o2", "canceled", "2015-01-02", customer="c4"),
        order("o3", "delivered", "2015-01-01", customer="c2"),
        order("o4", "delivered", "2017-01-01", customer="c6"),
    ]
    reviews = [(f"r{n}", order_id, "5", "title", "text", "2017-01-03 00:00:00", None) for n, order_id in enumerate(["o1", "o3", "o3", "o9"])]
    wh = Warehouse(raw_tables(spark, {"customers": customers, "order_headers": orders, "order_reviews": reviews}))
    kept = retention.without_inactive_buyers(wh.stg_customers, wh.stg_orders)
    found = {r.customer_id: r for r in kept.collect()}
    assert {c for c, r in found.items() if r.inactive} == {"c2", "c3", "c5"}
    assert [tuple(found[c])[1:5] for c in ("c1", "c4", "c6")] == [("u1", "01001", "sao paulo", "SP"), ("u1", "01001", "sao paulo", "SP"), (None, "20001", "niteroi", "RJ")]
    assert tuple(found["c2"])[2:5] == (None, None, "RJ")
    new = [found[c].customer_unique_id for c in ("c2", "c5", "c3")]
    assert new[0] == new[1] != new[2] and not {"u2", "u3"} & set(new)
    texts = retention.without_their_texts(wh.stg_order_reviews, wh.stg_orders, kept)
    assert texts.columns == wh.stg_order_reviews.columns
    assert [(r.order_id, r.review_comment_title, r.review_comment_message) for r in texts.orderBy("review_id").collect()] == [
        ("o1", "title", "text"), ("o3", None, None), ("o3", None, None), ("o9", "title", "text")
    ]


def test_retention_stores_what_it_returns(spark, sf_small):
    returned = jobs.buyer_data_retention(spark, sf_small)
    stored = Layer(spark, warehouse_root(spark), "retention").open()
    assert rows(returned) == rows(stored["stg_customers"])
    before, after = jobs.stg_customers(spark, sf_small), stored["stg_customers"]
    assert before.select("customer_unique_id").distinct().count() == after.select("customer_unique_id").distinct().count()
    assert stored["stg_order_reviews"].count() == jobs.stg_order_reviews(spark, sf_small).count()
