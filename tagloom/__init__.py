"""tagloom: customer-profile tags for an online shop, computed with Spark.

From accounts, orders, order lines and page hits it derives demographic,
purchasing and browsing tags, merges them into one profile per account,
reports how each tag is distributed, selects audience segments, ranks buyers
by spending power and recommends categories and products.
"""

__version__ = "0.1.0"
