"""saleslane: Spark jobs for a stream of shop sales published as keyed JSON messages.

The package parses the sales topic into typed rows, adds revenue, lands rows in a
document collection (or files standing in for it) and builds the reports, data
quality checks, streaming jobs and models that a data team runs on that feed.
"""

__all__ = ["schema"]
