"""admart: advertising event analytics on Spark.

Raw ad-serving copies are cleaned and deduplicated into staged events, joined
to publisher, campaign and ad-unit dimensions, rolled up into a daily fact and
kept current by incremental, backfill and streaming jobs.  Metrics, reports,
data tests and traffic audits read those tables.  Every transform is a plain
DataFrame function, so Catalyst plans, prunes and pushes down the whole job.
"""

from admart.config import RunConfig

__all__ = ["RunConfig"]
