"""pricepulse: keyed price-tick analytics on Spark.

The library turns raw market-feed payloads and landed tick files into typed
ticks, learns per-asset baselines, filters outliers (an adaptive chunked
sigma filter and an exponentially weighted filter), computes technical
indicators and daily summaries, and serves latest-value, trend, latency and
data-quality views.  Every operator is a DataFrame-to-DataFrame function;
the ``plans`` package wires them to the stored tables and the ``streaming``
package runs the same logic as Structured Streaming queries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
