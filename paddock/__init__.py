"""paddock: a motor-racing lakehouse on Spark.

Loads the eight racing feeds (circuits, races, constructors, drivers, results,
pit stops, lap times, qualifying) from dated drops into curated tables, keeps
them current by partition replacement, keyed upserts and row changes with a
version history, and derives race results, standings, dominance rankings,
lap and pit analytics, and bronze/silver/gold layers, with load auditing and
reconciliation.  Everything is expressed with Spark's DataFrame and SQL APIs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
