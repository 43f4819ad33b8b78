"""starmart: a Spark-native order-analytics warehouse.

It cleans six raw text feeds of a restaurant chain (members, preferences,
campaigns, orders, order lines and order status changes) into a nine-table
star schema, checks keys, references and column domains at scale, and
reports on revenue, spenders, item popularity and fulfilment times.

Everything runs as DataFrame plans: nothing passes whole through the driver.
"""

__version__ = "0.1.0"
