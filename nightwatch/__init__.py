"""Security-log analytics on Spark.

Turns broker records, firewall lines and web-server access lines into typed
security-log tables, measures each source's activity over trailing event-time
ranges, labels and scores threats, and reports, stores and publishes them.
Every operation is a lazy ``DataFrame -> DataFrame`` function so Catalyst plans
whole jobs end to end.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
