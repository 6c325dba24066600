"""eventlens: event analytics for a web shop, written as plain PySpark DataFrame jobs.

The library turns raw shop feeds (user behavior, web server log, ad clicks, app
marketing events, login attempts, order events and payment receipts) into
trending rankings, traffic and visitor counts, click-fraud caps, login-failure
alerts, order-timeout results and payment reconciliation.  Every job is a
function from DataFrames to a DataFrame, so it runs the same on a laptop and on
a large cluster; the streaming forms live in :mod:`eventlens.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
