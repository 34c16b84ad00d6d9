"""tradeflow: order, catalogue and inventory analytics for a web shop, on Spark.

Reports, derived tables, bulk changes, order workflows, audits, sketches and streaming jobs over
eight shop tables (customers, categories, products, inventory, product_categories, shop_orders,
order_items, payments) and four request feeds, all as DataFrame plans that Spark distributes.
"""
