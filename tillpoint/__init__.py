"""tillpoint: Spark-native analytics for a network of neighbourhood payment shops.

Raw landing tables (payment feed, shop roster, promotion calendar, provider
incident log) are cleaned into a star schema, checked and loaded into a
versioned warehouse, and turned into revenue, wallet, churn, cohort,
concentration, RFM, outage and campaign reports.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions.
"""

__version__ = "0.1.0"
