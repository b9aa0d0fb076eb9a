"""Win-back campaign audience, suppression and attribution on Spark DataFrames.

The library turns a shop's web analytics, customer snapshot, opt-out sheet,
orders and send ledger into:

* today's ranked, suppressed, one-per-phone audience (``plans.audience``),
* attribution of later orders to earlier sends and the campaign report
  (``plans.measurement``),
* cooldown status of the send ledger (``plans.history``),
* web-analytics jobs over raw hits (``plans.web``) and their streaming
  counterparts (``streaming``).

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so the same code runs on a laptop or a cluster.
"""

from ebbtide.config import Policy, RunConfig

__all__ = ["Policy", "RunConfig"]
