"""Delivery analytics on Spark: build partner and requestor summaries from an order status event log."""
