"""touchline: last-paid-click marketing attribution on Spark DataFrames.

The library reads four raw tables (web visits, CRM leads and two daily ad-spend
reports), credits every visitor to their last paid click, attaches at most one
lead, and builds the campaign mart and dashboard reports from that attribution.
Every operator is a function from DataFrames to a DataFrame built from built-in
Spark expressions, so the same plan runs on a laptop or a cluster.
"""

from touchline.config import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
