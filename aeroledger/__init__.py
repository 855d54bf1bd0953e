"""aeroledger: a flight-operations data warehouse built on Spark.

Raw carrier, airport, aircraft-registry and flight extracts are cleansed into
typed operational tables, conformed into a star schema (calendar, clock,
airport, carrier and slowly changing aircraft dimensions; flight, aircraft-day
and turnaround facts), loaded incrementally, and queried with cube-style
rollups and reports. Every job is a DataFrame transformation that Catalyst
plans and the cluster executes.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
