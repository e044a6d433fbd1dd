"""mizan: sales analytics for online-shop order-line exports, built on Spark.

Raw exports (English or Arabic headers, every value as text) are bound to
analysis roles by their headers, cleaned into one canonical ``sales`` table,
and turned into KPIs, breakdowns, customer value and churn scores, forecasts,
anomalies, market-basket rules, inventory signals and rule-based findings.

Every operator is a function from DataFrame to DataFrame, so Catalyst plans
the whole job; jobs in :mod:`mizan.plans` read the tables and run them.
"""

__version__ = "0.1.0"
