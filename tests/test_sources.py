"""Delivered CSV files read as text feeds, with landing columns from file metadata."""

from __future__ import annotations

from ledgerline.contracts import ORDERS
from ledgerline.operators import quality
from ledgerline.sources.feeds import read_landing_csv, read_typed_csv


def test_csv_feed_keeps_raw_text_and_numbers_lines(spark, tmp_path):
    # Made-up delivery: two files of the order feed, with padded and faulty values.
    folder = tmp_path / "landing" / "orders"
    folder.mkdir(parents=True)
    (folder / "orders-20240101-s000.csv").write_text(
        "order_id,customer_id,order_date,status,total_amount,discount_pct\n"
        "O1,C1,2024-01-01,Shipped , 10.50 ,\n"
        "O2, ,01/01/2024,pending,n/a,5\n"
    )
    (folder / "orders-20240102-s000.csv").write_text(
        "order_id,customer_id,order_date,status,total_amount,discount_pct\n"
        "O3,C2,2024-1-2,shipped,1,0\n"
    )
    df = read_landing_csv(spark, str(folder), ORDERS)
    rows = {r["order_id"]: r for r in df.collect()}
    assert rows["O1"]["status"] == "Shipped " and rows["O1"]["total_amount"] == " 10.50 "
    assert rows["O2"]["customer_id"] == " "
    assert {(r["order_id"], r["source_line"]) for r in rows.values()} == {("O1", 2), ("O2", 3), ("O3", 2)}
    assert rows["O1"]["source_file"].endswith("orders-20240101-s000.csv")
    assert all(r["loaded_at"] is not None for r in rows.values())
    reasons = {r["order_id"]: r["rejection_reason"] for r in quality.quarantined(df, ORDERS).collect()}
    assert reasons == {
        "O2": "missing_required_customer_id; invalid_numeric_total_amount",
        "O3": "invalid_order_date",
    }


def test_typed_csv_turns_bad_values_into_nulls(spark, tmp_path):
    # Made-up delivery with one unparsable amount.
    folder = tmp_path / "orders"
    folder.mkdir()
    (folder / "orders.csv").write_text(
        "order_id,customer_id,order_date,status,total_amount,discount_pct\n"
        "O1,C1,2024-01-01,shipped,10.505,5\n"
        "O2,C1,2024-01-01,shipped,abc,5\n"
    )
    rows = {r["order_id"]: r for r in read_typed_csv(spark, str(folder), ORDERS).collect()}
    assert str(rows["O1"]["total_amount"]) == "10.51"
    assert rows["O2"]["total_amount"] is None
