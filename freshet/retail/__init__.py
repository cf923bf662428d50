"""The retail star schema: sales, payments, stores and items."""
