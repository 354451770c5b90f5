"""Sales lines of a large store are joined in pieces of bounded size, with the same rows."""

from shelfwise.plans import facts
from shelfwise.sources.tables import Tables


def test_more_lines_make_more_pieces(spark, monkeypatch):
    orders = spark.range(50).selectExpr("id AS order_id", "id % 7 AS customer_id", "timestamp_ntz'2024-05-01' AS order_date",
                                        "if(id % 5 = 0, 'cancelled', 'shipped') AS status")
    lines = spark.range(150).selectExpr("id AS order_item_id", "id % 50 AS order_id", "id % 9 AS book_id", "2 AS quantity",
                                        "cast(3.5 AS decimal(8,2)) AS unit_price")
    t = Tables(spark, book_orders=orders, order_items=lines.unionAll(lines.filter("order_item_id < 20")))
    whole = sorted(map(tuple, facts.sales(t).collect()))
    monkeypatch.setattr(facts, "PIECE_LINES", 1)
    cut = facts.sales(t)
    assert cut.rdd.getNumPartitions() == 170
    assert sorted(map(tuple, cut.collect())) == whole and len(whole) == 120
